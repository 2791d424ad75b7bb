"""Read and write GeoParquet: Parquet with a WKB column and its coordinate reference system (CRS) in each footer.

Spark's writer cannot add footer metadata, so each task writes its partition with Arrow. Reads use a regular scan.
"""

import json
from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack
from typing import NamedTuple
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from ampatlas.functions.expressions import quoted
from ampatlas.operators.checks import CheckFailed
from ampatlas.operators.crs import GDA2020, WGS84, get_epsg, with_epsg
from ampatlas.sources import storage
from ampatlas.sources.parts import (
    file_schema,
    qualify_empty_folders,
    part_writer,
    iter_row_groups,
)
from ampatlas.sources.storage import AnyPath
from ampatlas.sources.tables import read_table
from ampatlas.sources.widening import Origin

GEOMETRY_COLUMN = "geometry"

_ROW_GROUP_BYTES = 32 * 2**20

# Name, datum, ellipsoid and inverse flattening of each supported output CRS, from the EPSG registry.
_CRS_DEFINITIONS = {
    WGS84: ("WGS 84", "World Geodetic System 1984", "WGS 84", 298.257223563),
    GDA2020: (
        "GDA2020",
        "Geocentric Datum of Australia 2020",
        "GRS 1980",
        298.257222101,
    ),
}


def _build_projjson(epsg: int) -> dict:
    if epsg not in _CRS_DEFINITIONS:
        raise CheckFailed("unsupported_crs", f"cannot describe EPSG:{epsg}")
    name, datum, ellipsoid, inverse_flattening = _CRS_DEFINITIONS[epsg]
    return {
        "type": "GeographicCRS",
        "name": name,
        "datum": {
            "type": "GeodeticReferenceFrame",
            "name": datum,
            "ellipsoid": {
                "name": ellipsoid,
                "semi_major_axis": 6378137,
                "inverse_flattening": inverse_flattening,
            },
        },
        "coordinate_system": {
            "subtype": "ellipsoidal",
            "axis": [
                {
                    "name": "Geodetic latitude",
                    "abbreviation": "Lat",
                    "direction": "north",
                    "unit": "degree",
                },
                {
                    "name": "Geodetic longitude",
                    "abbreviation": "Lon",
                    "direction": "east",
                    "unit": "degree",
                },
            ],
        },
        "id": {"authority": "EPSG", "code": epsg},
    }


class OutputSubset(NamedTuple):
    """The column projection and SQL filter condition that define one output."""

    columns: Sequence[str]
    condition: str = "true"


def _build_geoparquet_schema(df: DataFrame, geometry_types: Sequence[str]) -> pa.Schema:
    column_meta = {
        "encoding": "WKB",
        "geometry_types": list(geometry_types),
        "crs": _build_projjson(get_epsg(df, GEOMETRY_COLUMN)),
    }
    geo_meta = {
        "version": "1.1.0",
        "primary_column": GEOMETRY_COLUMN,
        "columns": {GEOMETRY_COLUMN: column_meta},
    }
    return file_schema(df).with_metadata({"geo": json.dumps(geo_meta)})


def write_subsets(
    df: DataFrame,
    subsets: Mapping[AnyPath, OutputSubset],
    geometry_types: Sequence[str] = (),
    metrics: Sequence[Column] = (),
    origin: Origin | None = None,
) -> dict:
    """Write multiple subsets of a DataFrame in one pass, each to its own new folder, with one file per partition.

    Files are named by partition ID and become visible only when complete, so task retries are idempotent.
    Returns the values of the named aggregates in `metrics`, observed on the input rows during the write.
    If `origin` is given, the rows carry row addresses into it, and the subsets may also select its columns.
    """
    folders = qualify_empty_folders(df.sparkSession, subsets)
    wide_df = origin.layout(df) if origin else df
    schemas = [
        _build_geoparquet_schema(
            wide_df.selectExpr(*map(quoted, subset.columns)), geometry_types
        )
        for subset in subsets.values()
    ]
    flags = [
        f"{subset.condition} AS _in_share_{index}"
        for index, subset in enumerate(subsets.values())
    ]

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        writers = {}
        with ExitStack() as stack:
            for row_group in (
                origin.complete(batches)
                if origin
                else iter_row_groups(batches, _ROW_GROUP_BYTES)
            ):
                for index, schema in enumerate(schemas):
                    rows = row_group.select(schema.names).filter(
                        row_group[f"_in_share_{index}"]
                    )
                    if rows.num_rows:
                        if index not in writers:
                            writers[index] = stack.enter_context(
                                part_writer(folders[index], partition_id, schema)
                            )
                        writers[index].write_table(rows.cast(schema))
        yield pa.record_batch({"share": pa.array(list(writers), pa.int32())})

    flagged = df.selectExpr("*", *flags)
    observation = Observation()
    observed = flagged.observe(observation, *metrics) if metrics else flagged
    written = observed.mapInArrow(write_partition, "share int").collect()
    # Write one empty file for each subset with no rows, to preserve its schema and CRS.
    for index in set(range(len(folders))) - {row.share for row in written}:
        with part_writer(folders[index], 0, schemas[index]) as writer:
            writer.write_table(schemas[index].empty_table())
    return observation.get if metrics else {}


def write_geoparquet(
    df: DataFrame, folder: AnyPath, geometry_types: Sequence[str] = ()
) -> None:
    """Write a DataFrame to a new folder as GeoParquet. Its `geometry` column must be WKB with a declared CRS."""
    write_subsets(df, {folder: OutputSubset(df.columns)}, geometry_types)


def _read_footers(paths: pa.Array) -> pa.Array:
    def read_footer(path: str) -> tuple[str | None, int | None, int]:
        with storage.open_file(unquote(path)) as file:
            footer = pq.read_metadata(file)
        geo_meta = json.loads((footer.metadata or {}).get(b"geo", "{}"))
        column = geo_meta.get("primary_column")
        crs = geo_meta.get("columns", {}).get(column, {}).get("crs")
        crs_id = crs.get("id", {}) if isinstance(crs, dict) else {}
        return (
            column,
            int(crs_id["code"]) if crs_id.get("authority") == "EPSG" else None,
            footer.num_rows,
        )

    result_type = pa.struct(
        {"column": pa.string(), "epsg": pa.int32(), "rows": pa.int64()}
    )
    return pa.array([read_footer(path) for path in paths.to_pylist()], result_type)


def read_geoparquet(
    spark: SparkSession, folder: AnyPath, allow_empty: bool = False
) -> DataFrame:
    """Read a GeoParquet table and tag its WKB column with the EPSG code, which must be the same in all files."""
    df = read_table(spark, folder)
    footers = (
        spark.read.format("binaryFile")
        .load(str(folder))
        .select(
            arrow_udf(_read_footers, "column string, epsg int, rows bigint")(
                "path"
            ).alias("footer")
        )
    )
    crs_groups = (
        footers.groupBy("footer.column", "footer.epsg")
        .agg(F.sum("footer.rows"))
        .take(2)
    )
    if len(crs_groups) != 1 or crs_groups[0].epsg is None:
        raise CheckFailed(
            "missing_crs",
            f"the files in {folder} do not all declare one coordinate reference system",
        )
    column, epsg, row_count = crs_groups[0]
    if not row_count and not allow_empty:
        raise CheckFailed("empty_input", f"{folder} has no rows")
    return with_epsg(df, column, epsg)
