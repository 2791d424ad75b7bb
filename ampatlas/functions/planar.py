"""Planar geometry expressions, built as SQL strings so they work inside array lambdas as well as on columns.

An edge is a struct with the fields x1, y1, x2 and y2.
"""


def orientation(edge: str, x: str, y: str) -> str:
    """Compute the cross product: positive if the point is left of the edge, negative if right, zero if collinear."""
    return f"(({edge}.x2 - {edge}.x1) * ({y} - {edge}.y1) - ({edge}.y2 - {edge}.y1) * ({x} - {edge}.x1))"


def on_edge(edge: str, x: str, y: str) -> str:
    """Test whether the point lies on the edge, including its endpoints."""
    return (
        f"({orientation(edge, x, y)} = 0"
        f" AND ({x} - {edge}.x1) * ({x} - {edge}.x2) <= 0 AND ({y} - {edge}.y1) * ({y} - {edge}.y2) <= 0)"
    )


def edges_cross(edge_a: str, edge_b: str) -> str:
    """Test whether two edges intersect at a single point that is not an endpoint of either."""

    def straddles(edge: str, line: str) -> str:
        start = orientation(line, f"{edge}.x1", f"{edge}.y1")
        end = orientation(line, f"{edge}.x2", f"{edge}.y2")
        return f"sign({start}) * sign({end}) < 0"

    return f"({straddles(edge_a, edge_b)} AND {straddles(edge_b, edge_a)})"


def edge_distance(edge: str, x: str, y: str) -> str:
    """Compute the shortest distance from the point to the edge."""
    dx = f"({edge}.x2 - {edge}.x1)"
    dy = f"({edge}.y2 - {edge}.y1)"
    px = f"({x} - {edge}.x1)"
    py = f"({y} - {edge}.y1)"
    fraction = f"least(1, greatest(0, try_divide({px} * {dx} + {py} * {dy}, {dx} * {dx} + {dy} * {dy})))"
    return f"hypot({px} - {fraction} * {dx}, {py} - {fraction} * {dy})"


def point_wkt(x: str, y: str) -> str:
    """Format a point as well-known text (WKT) that round-trips to the same two doubles."""
    return f"concat('POINT (', string({x}), ' ', string({y}), ')')"


def point_wkb_hex(x: str, y: str) -> str:
    """Encode a point as 21 bytes of little-endian WKB, in upper-case hex."""

    def to_little_endian_hex(value: str) -> str:
        bits = f"bigint(reflect('java.lang.Double', 'doubleToRawLongBits', {value}))"
        return f"lpad(hex(bigint(reflect('java.lang.Long', 'reverseBytes', {bits}))), 16, '0')"

    return f"if({x} IS NULL OR {y} IS NULL, NULL, concat('0101000000', {to_little_endian_hex(x)}, {to_little_endian_hex(y)}))"
