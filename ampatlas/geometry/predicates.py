"""Geometric predicates and measurements on point arrays of shape (n, 2)."""

from fractions import Fraction

import numpy as np

# Relative rounding error of the orientation determinant; Shewchuk, "Adaptive Precision Floating-Point
# Arithmetic and Fast Robust Geometric Predicates" (1997).
_ERROR_BOUND = 4 * 2.0**-53


def orientation(a: np.ndarray, b: np.ndarray, p: np.ndarray) -> np.ndarray:
    """Return the exact orientation of p relative to the line from a to b: 1 if left, 0 if collinear, -1 if right."""
    with np.errstate(over="ignore", invalid="ignore"):
        left = (b[:, 0] - a[:, 0]) * (p[:, 1] - a[:, 1])
        right = (b[:, 1] - a[:, 1]) * (p[:, 0] - a[:, 0])
        signs = np.sign(left - right)
        is_reliable = np.abs(left - right) >= _ERROR_BOUND * (
            np.abs(left) + np.abs(right)
        )
    at_endpoint = (p[:, 0] == b[:, 0]) & (p[:, 1] == b[:, 1])
    signs[at_endpoint] = 0
    for i in np.flatnonzero(~is_reliable & ~at_endpoint):
        ax, ay, bx, by, px, py = map(Fraction, (*a[i], *b[i], *p[i]))
        determinant = (bx - ax) * (py - ay) - (by - ay) * (px - ax)
        signs[i] = (determinant > 0) - (determinant < 0)
    return signs


def _in_box(a: np.ndarray, b: np.ndarray, p: np.ndarray) -> np.ndarray:
    in_range = (np.minimum(a, b) <= p) & (p <= np.maximum(a, b))
    return in_range[:, 0] & in_range[:, 1]


def on_edge(a: np.ndarray, b: np.ndarray, p: np.ndarray) -> np.ndarray:
    """Test whether p lies on the edge from a to b, including its endpoints."""
    mask = _in_box(a, b, p)
    candidates = np.flatnonzero(mask)
    mask[candidates] = orientation(a[candidates], b[candidates], p[candidates]) == 0
    return mask


def edges_cross(
    a: np.ndarray, b: np.ndarray, c: np.ndarray, d: np.ndarray
) -> np.ndarray:
    """Test whether edges ab and cd intersect at a single point that is not an endpoint of either."""
    # Skip consecutive edges: they cannot cross, and along a straight border they would all need exact arithmetic.
    mask = (b != c).any(axis=1)
    indices = np.flatnonzero(mask)
    a = a[indices]
    b = b[indices]
    c = c[indices]
    d = d[indices]
    mask[indices] = (orientation(a, b, c) * orientation(a, b, d) < 0) & (
        orientation(c, d, a) * orientation(c, d, b) < 0
    )
    return mask


def intersect_ray(
    a: np.ndarray, b: np.ndarray, p: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return whether an eastward ray from p crosses the edge from a to b, and whether p lies on that edge."""
    side = orientation(a, b, p)
    straddles = (a[:, 1] > p[:, 1]) != (b[:, 1] > p[:, 1])
    return straddles & (side == np.where(b[:, 1] > a[:, 1], 1, -1)), (
        side == 0
    ) & _in_box(a, b, p)


def ring_encloses(outer: np.ndarray, inner: np.ndarray) -> bool:
    """Test whether `inner` is inside the closed ring `outer`, using its first vertex that is not on `outer`."""
    for vertex in inner:
        crosses, touches = intersect_ray(
            outer[:-1], outer[1:], np.broadcast_to(vertex, outer[1:].shape)
        )
        if not touches.any():
            return bool(crosses.sum() % 2)
    return True


def signed_area(ring: np.ndarray) -> float:
    """Return the signed area of a ring, positive for counter-clockwise winding."""
    x, y = (ring - ring[:1]).T
    return float(x[:-1] @ y[1:] - x[1:] @ y[:-1]) / 2
