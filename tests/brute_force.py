"""Brute-force reference geometry, independent of the library code. Uses exact arithmetic where precision matters."""

import math
import struct
from fractions import Fraction
from itertools import combinations, pairwise


def project(longitude, latitude):
    semi_major_axis = 6378137.0
    flattening = 1 / 298.257222101
    e = math.sqrt(2 * flattening - flattening**2)

    def q(degrees):
        s = math.sin(math.radians(degrees))
        return (1 - e * e) * (
            s / (1 - (e * s) ** 2) - math.log((1 - e * s) / (1 + e * s)) / (2 * e)
        )

    def m(degrees):
        return math.cos(math.radians(degrees)) / math.sqrt(
            1 - (e * math.sin(math.radians(degrees))) ** 2
        )

    n = (m(-18) ** 2 - m(-36) ** 2) / (q(-36) - q(-18))

    def rho(degrees):
        return (
            semi_major_axis * math.sqrt(m(-18) ** 2 + n * q(-18) - n * q(degrees)) / n
        )

    theta = n * math.radians((longitude - 132 + 180) % 360 - 180)
    return rho(latitude) * math.sin(theta), rho(0) - rho(latitude) * math.cos(theta)


def transform_points(shape, transform):
    return [
        [[transform(*point) for point in ring] for ring in rings] for rings in shape
    ]


def get_edges(shape):
    return [
        edge
        for rings in shape
        for ring in rings
        for edge in pairwise(ring)
        if edge[0] != edge[1]
    ]


def orientation(a, b, p):
    ax, ay, bx, by, px, py = map(Fraction, (*a, *b, *p))
    return (bx - ax) * (py - ay) - (by - ay) * (px - ax)


def is_on_edge(a, b, p):
    return (
        all(min(a[i], b[i]) <= p[i] <= max(a[i], b[i]) for i in (0, 1))
        and orientation(a, b, p) == 0
    )


def bboxes_intersect(a, b, c, d):
    return all(
        min(a[i], b[i]) <= max(c[i], d[i]) and min(c[i], d[i]) <= max(a[i], b[i])
        for i in (0, 1)
    )


def edges_cross(a, b, c, d):
    return (
        bboxes_intersect(a, b, c, d)
        and orientation(a, b, c) * orientation(a, b, d) < 0
        and orientation(c, d, a) * orientation(c, d, b) < 0
    )


def find_touch_points(a, b, c, d):
    return {p for p in (a, b) if is_on_edge(c, d, p)} | {
        p for p in (c, d) if is_on_edge(a, b, p)
    }


def locate_point_in_ring(ring, p):
    if any(is_on_edge(a, b, p) for a, b in pairwise(ring)):
        return "on"
    crossings = sum(
        (a[1] > p[1]) != (b[1] > p[1]) and (orientation(a, b, p) > 0) == (b[1] > a[1])
        for a, b in pairwise(ring)
    )
    return "in" if crossings % 2 else "out"


def place(shape, p):
    """Return the point's location relative to the shape: 'in', 'on' (the boundary) or 'out'."""
    locations = [
        [locate_point_in_ring(ring, p) for ring in rings] for rings in shape if rings
    ]
    if any("on" in ring_locations for ring_locations in locations):
        return "on"
    return (
        "in"
        if any(shell == "in" and "in" not in holes for shell, *holes in locations)
        else "out"
    )


def edge_distance(a, b, p):
    dx, dy = b[0] - a[0], b[1] - a[1]
    t = max(
        0, min(1, ((p[0] - a[0]) * dx + (p[1] - a[1]) * dy) / (dx * dx + dy * dy or 1))
    )
    return math.dist(p, (a[0] + t * dx, a[1] + t * dy))


def distance_to_shape_metres(shape, point):
    projected = transform_points(shape, project)
    p = project(*point)
    return (
        0.0
        if place(projected, p) != "out"
        else min(edge_distance(a, b, p) for a, b in get_edges(projected))
    )


def assign(shapes, point, tolerance=10.0):
    """Assign the point to a region and return (code, method, reason)."""
    containing = [code for code, shape in shapes.items() if place(shape, point) == "in"]
    if containing:
        return (
            (containing[0], "within", None)
            if len(containing) == 1
            else (None, None, "overlap")
        )
    (min_distance, code), *others = sorted(
        (distance_to_shape_metres(shape, point), code) for code, shape in shapes.items()
    )
    if min_distance > tolerance:
        return None, None, "too_far"
    return (
        (None, None, "tie")
        if others and others[0][0] - min_distance <= 0.001
        else (code, "nearest_fallback", None)
    )


def area(shape):
    def ring_area(ring):
        return abs(sum(orientation(ring[0], a, b) for a, b in pairwise(ring))) / 2

    return float(
        sum(ring_area(shell) - sum(map(ring_area, holes)) for shell, *holes in shape)
    )


def parse_wkb(data):
    """Parse WKB into a shape. Return None unless the bytes are exactly one complete polygon or multipolygon."""
    remaining = memoryview(bytes(data))

    def read_values(fmt):
        nonlocal remaining
        values, remaining = (
            struct.unpack_from(fmt, remaining),
            remaining[struct.calcsize(fmt) :],
        )
        return values

    def read_geometry():
        byte_order = "><"[read_values("B")[0]]
        geometry_type, count = read_values(byte_order + "II")
        if geometry_type == 6:
            return [read_geometry()[0] for _ in range(count)]
        if geometry_type != 3:
            raise IndexError(geometry_type)
        return [
            [
                [
                    read_values(byte_order + "dd")
                    for _ in range(read_values(byte_order + "I")[0])
                ]
                for _ in range(count)
            ]
        ]

    try:
        shape = read_geometry()
    except (struct.error, IndexError):
        return None
    return None if remaining else shape


def _self_intersects(ring):
    edges = list(pairwise(ring))
    for (i, (a, b)), (j, (c, d)) in combinations(enumerate(edges), 2):
        shared_vertices = ({b} if j == i + 1 else set()) | (
            {a} if (i, j) == (0, len(edges) - 1) else set()
        )
        if bboxes_intersect(a, b, c, d) and (
            edges_cross(a, b, c, d) or find_touch_points(a, b, c, d) - shared_vertices
        ):
            return True
    return False


def classify_validity(data):
    if data is None:
        return "missing"
    shape = parse_wkb(data)
    if shape is None:
        return "unreadable"
    shape = [
        [ring[:1] + [b for a, b in pairwise(ring) if a != b] for ring in rings]
        for rings in shape
        if rings
    ]
    rings = [ring for polygon in shape for ring in polygon]
    if not rings:
        return "empty"
    if any(
        len(r) < 4 or r[0] != r[-1] or not all(math.isfinite(v) for p in r for v in p)
        for r in rings
    ):
        return "bad_ring"
    if any(map(_self_intersects, rings)):
        return "self_intersection"
    if any(
        edges_cross(*e, *f)
        for r, s in combinations(rings, 2)
        for e in pairwise(r)
        for f in pairwise(s)
    ):
        return "rings_cross"
    if any(
        locate_point_in_ring(shell, p) == "out"
        for shell, *holes in shape
        for hole in holes
        for p in hole
    ):
        return "hole_outside"
    if any(
        place([other], p) == "in"
        for polygon in shape
        for other in shape
        if other is not polygon
        for p in polygon[0]
    ):
        return "nested_shell"
    return "valid"


def classify_intersection(first, second):
    """Return True if the shapes overlap, False if they only touch, or None if they are disjoint.

    Tests one point in every face of their overlay.
    """
    first, second = (
        transform_points(shape, lambda x, y: (Fraction(x), Fraction(y)))
        for shape in (first, second)
    )
    edge_pairs = [(*e, *f) for e in get_edges(first) for f in get_edges(second)]
    edges = get_edges(first) + get_edges(second)
    x_breakpoints = {a[0] for a, _ in edges}
    x_breakpoints |= {
        a[0]
        + (b[0] - a[0])
        * orientation(c, d, a)
        / (orientation(c, d, a) - orientation(c, d, b))
        for a, b, c, d in edge_pairs
        if edges_cross(a, b, c, d)
    }
    for x in ((west + east) / 2 for west, east in pairwise(sorted(x_breakpoints))):
        y_crossings = {
            a[1] + (b[1] - a[1]) * (x - a[0]) / (b[0] - a[0])
            for a, b in edges
            if (a[0] < x) != (b[0] < x)
        }
        for y in (
            (south + north) / 2 for south, north in pairwise(sorted(y_crossings))
        ):
            if place(first, (x, y)) == place(second, (x, y)) == "in":
                return True
    return False if any(find_touch_points(*pair) for pair in edge_pairs) else None


def components(nodes, is_adjacent):
    """Map each node to its connected component by comparing every pair of nodes."""
    component_by_node = {node: {node} for node in nodes}
    for a, b in combinations(nodes, 2):
        if component_by_node[a] is not component_by_node[b] and is_adjacent(a, b):
            merged = component_by_node[a] | component_by_node[b]
            component_by_node |= dict.fromkeys(merged, merged)
    return component_by_node
