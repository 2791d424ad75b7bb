"""Convert polygon WKB and Spark's nested geometry arrays to and from lists of NumPy rings."""

import struct
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa

# A ring is an (n, 2) array, a polygon is its shell followed by its holes, and a shape is a list of polygons.
Ring = np.ndarray
Shape = list[list[Ring]]

POLYGON = 3
MULTIPOLYGON = 6
TYPE_NAMES = {POLYGON: "Polygon", MULTIPOLYGON: "MultiPolygon"}
_BYTE_ORDERS = {0: ">", 1: "<"}
_HEADER_BYTES = 9


def _read_header(data: bytes, offset: int) -> tuple[str, int, int]:
    byte_order = _BYTE_ORDERS[data[offset]]
    return byte_order, *struct.unpack_from(byte_order + "II", data, offset + 1)


def _read_polygon(data: bytes, offset: int) -> tuple[list[Ring], int]:
    byte_order, geometry_type, ring_count = _read_header(data, offset)
    if geometry_type != POLYGON:
        raise ValueError(f"WKB type {geometry_type} is no two-dimensional polygon")
    rings, offset = [], offset + _HEADER_BYTES
    for _ in range(ring_count):
        (count,) = struct.unpack_from(byte_order + "I", data, offset)
        rings.append(
            np.frombuffer(data, byte_order + "f8", 2 * count, offset + 4).reshape(
                count, 2
            )
        )
        offset += 4 + 16 * count
    return rings, offset


def decode(data: bytes | None) -> tuple[str, Shape | None]:
    """Decode WKB to (type name, shape). Return ('missing', None) for null and ('unreadable', None) for invalid data."""
    if data is None:
        return "missing", None
    try:
        _, geometry_type, count = _read_header(data, 0)
        count, offset = (
            (count, _HEADER_BYTES) if geometry_type == MULTIPOLYGON else (1, 0)
        )
        shape = []
        for _ in range(count):
            rings, offset = _read_polygon(data, offset)
            shape.append(rings)
    except (LookupError, ValueError, struct.error):
        return "unreadable", None
    return (
        (TYPE_NAMES[geometry_type], shape)
        if offset == len(data)
        else ("unreadable", None)
    )


def encode(shape: Shape | None) -> bytes | None:
    """Encode a shape as little-endian MultiPolygon WKB, preserving vertex order and exact coordinates."""
    if shape is None:
        return None
    parts = [struct.pack("<BII", 1, MULTIPOLYGON, len(shape))]
    for rings in shape:
        parts.append(struct.pack("<BII", 1, POLYGON, len(rings)))
        parts.extend(
            struct.pack("<I", len(ring)) + ring.astype("<f8", copy=False).tobytes()
            for ring in rings
        )
    return b"".join(parts)


def vertex_count(shape: Shape) -> int:
    """Count the stored vertices, including closing and duplicate vertices."""
    return sum(len(ring) for rings in shape for ring in rings)


def stack_rings(rings: Sequence[Ring]) -> np.ndarray:
    """Concatenate the vertices of all rings into one (n, 2) array in native byte order."""
    return np.concatenate([np.empty((0, 2)), *rings], dtype=np.float64)


def to_arrow(shapes: Sequence[Shape | None]) -> pa.Array:
    """Convert a batch of shapes to an Arrow array for a Spark geometry column."""

    def to_list_array(groups: Sequence, values: pa.Array) -> pa.Array:
        offsets = np.cumsum(
            [0, *(0 if group is None else len(group) for group in groups)],
            dtype=np.int32,
        )
        null_mask = pa.array([group is None for group in groups], pa.bool_())
        return pa.ListArray.from_arrays(offsets, values, mask=null_mask)

    polygons = [polygon for shape in shapes for polygon in shape or ()]
    rings = [ring for polygon in polygons for ring in polygon]
    vertices = pa.StructArray.from_arrays(
        [pa.array(axis) for axis in stack_rings(rings).T], ["x", "y"]
    )
    return to_list_array(
        shapes, to_list_array(polygons, to_list_array(rings, vertices))
    )


def from_arrow(geometries: pa.Array) -> list[Shape | None]:
    """Convert an Arrow batch of a Spark geometry column to shapes. Null coordinates become NaN."""

    def split(groups: pa.Array, values: Sequence) -> list:
        ends = np.cumsum(groups.value_lengths().fill_null(0).to_numpy())
        return [values[start:end] for start, end in pairwise([0, *ends])]

    polygons = geometries.flatten()
    rings = polygons.flatten()
    vertices = np.column_stack(
        [axis.to_numpy(zero_copy_only=False) for axis in rings.flatten().flatten()]
    )
    shapes = split(geometries, split(polygons, split(rings, vertices)))
    return [
        shape if present else None
        for shape, present in zip(shapes, geometries.is_valid().tolist(), strict=True)
    ]
