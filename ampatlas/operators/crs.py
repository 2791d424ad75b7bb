"""Coordinate reference system (CRS) handling. Geometry columns store their EPSG code in column metadata."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ampatlas.functions.expressions import with_columns
from ampatlas.functions.projection import albers
from ampatlas.operators.checks import CheckFailed

WGS84 = 4326
GDA94 = 4283
GDA2020 = 7844

# These systems are treated as equivalent, so converting between them only updates the metadata.
EQUIVALENT_CRS = (WGS84, GDA2020)


def with_epsg(df: DataFrame, column: str, epsg: int) -> DataFrame:
    """Set the EPSG code in a geometry column's metadata."""
    return df.withMetadata(column, {"epsg": epsg})


def get_epsg(df: DataFrame, column: str) -> int:
    """Return a geometry column's EPSG code. Raise `CheckFailed` if it is missing."""
    epsg = df.schema[column].metadata.get("epsg")
    if epsg is None:
        raise CheckFailed(
            "missing_crs", f"column {column} has no coordinate reference system"
        )
    return epsg


def align_crs(df: DataFrame, column: str, target: int) -> DataFrame:
    """Relabel a geometry column with the `target` CRS. Raise `CheckFailed` if that would need a datum shift."""
    source = get_epsg(df, column)
    if source not in EQUIVALENT_CRS or target not in EQUIVALENT_CRS:
        raise CheckFailed(
            "unsupported_crs", f"cannot move EPSG:{source} to EPSG:{target}"
        )
    return df if source == target else with_epsg(df, column, target)


def make_points(df: DataFrame) -> DataFrame:
    """Add `point`, a struct of x (longitude) and y (latitude) in WGS 84. It is null for invalid coordinates."""
    point = expr("if(coordinate_invalid, NULL, struct(longitude AS x, latitude AS y))")
    return df.select("*", point.alias("point", metadata={"epsg": WGS84}))


def project_points(df: DataFrame) -> DataFrame:
    """Project `longitude` and `latitude` to EPSG:9473, adding `x_m` and `y_m`."""
    x, y = albers("longitude", "latitude")
    return with_columns(df, x_m=x, y_m=y)


def project_edges(edges: DataFrame) -> DataFrame:
    """Project both endpoints of each edge from degrees to EPSG:9473."""
    (x1, y1), (x2, y2) = albers("x1", "y1"), albers("x2", "y2")
    return with_columns(edges, x1=x1, y1=y1, x2=x2, y2=y2)
