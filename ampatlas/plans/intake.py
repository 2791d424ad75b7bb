"""Ingest a folder of downloaded files into the input tables for a rebuild.

    register/          CSV files with the twelve register headers
    boundaries/        one shapefile, zipped or extracted
    population/        one XLSX workbook
    correspondence/    CSV files that map old regions to new ones
    operator_aliases/  optional CSV files with the headers operator_alias and standard_name

Provenance sidecars may be anywhere in the folder. A workbook or correspondence file with a sidecar must match it.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ampatlas.functions.expressions import with_columns
from ampatlas.operators.checks import CheckFailed, log_skipped_counts, require_equal
from ampatlas.operators.crs import GDA2020, get_epsg
from ampatlas.operators.downloads import verify_downloads, with_checksums
from ampatlas.operators.joins import skew_safe_left_join
from ampatlas.operators.ranking import number_rows
from ampatlas.plans.landing import LINE_ID, boundaries_from_shapefile
from ampatlas.schemas import INPUT_COLUMNS
from ampatlas.session import checkpoint
from ampatlas.sources import storage
from ampatlas.sources.delimited import (
    decode_correspondences,
    decode_csv,
    decode_registers,
)
from ampatlas.sources.files import accepted, read_folder, rejected_files
from ampatlas.sources.published import VersionedOutput
from ampatlas.sources.shapefiles import (
    decode_shapefile_folder,
    decode_zipped_shapefiles,
)
from ampatlas.sources.sidecars import parse_sidecars, read_sidecar_folder
from ampatlas.sources.storage import AnyPath
from ampatlas.sources.tables import input_path
from ampatlas.sources.workbooks import decode_workbooks


def _require_readable(decoded: DataFrame, folder: str) -> DataFrame:
    decoded = checkpoint(decoded)
    if rejected := rejected_files(decoded).first():
        raise CheckFailed("unreadable_file", f"{rejected.problem} in {folder}")
    return accepted(decoded)


def _register(spark: SparkSession, folder: str) -> DataFrame:
    """Load each file as a dataset. Files come from many publishers, so invalid ones are logged and skipped."""
    files = read_folder(spark, folder, "*.csv")
    decoded = checkpoint(decode_registers(files))
    log_skipped_counts(rejected_files(decoded), "problem", "register files")
    datasets = files.selectExpr(
        "file_id AS lookup_key",
        "file_path AS dataset_id",
        "timestamp(NULL) AS published_at",
        "retrieved_at",
    )
    return skew_safe_left_join(
        number_rows(accepted(decoded), LINE_ID, "record_id"), "file_id", datasets
    )


def _aliases(spark: SparkSession, folder: str) -> DataFrame:
    columns = INPUT_COLUMNS["operator_aliases"]
    if not storage.exists(folder):
        return spark.range(0).selectExpr(*(f"'' AS {name}" for name in columns))
    return _require_readable(
        decode_csv(read_folder(spark, folder, "*.csv"), columns), folder
    )


def _load_boundaries(spark: SparkSession, folder: str) -> DataFrame:
    archives = read_folder(spark, folder, "*.zip")
    decoded = (
        decode_shapefile_folder(spark, folder)
        if archives.isEmpty()
        else decode_zipped_shapefiles(archives)
    )
    boundaries = boundaries_from_shapefile(decoded)
    require_equal("wrong_crs", get_epsg(boundaries, "geometry"), GDA2020)
    return boundaries


def _cells(spark: SparkSession, folder: str) -> DataFrame:
    workbooks = read_folder(spark, folder, "*.xlsx")
    require_equal("one_workbook", workbooks.count(), 1)
    return _require_readable(decode_workbooks(workbooks), folder)


def _load_correspondence(spark: SparkSession, folder: str) -> DataFrame:
    return _require_readable(
        decode_correspondences(read_folder(spark, folder, "*.csv")), folder
    )


_Source = tuple[str, Callable[[SparkSession, str], DataFrame]]

# Maps each input table to its source subfolder and reader.
_SILVER_SOURCES: dict[str, _Source] = {
    "charging_locations": ("register", _register),
    "operator_aliases": ("operator_aliases", _aliases),
    "sa4_boundaries": ("boundaries", _load_boundaries),
}
_ANALYSIS_SOURCES: dict[str, _Source] = {
    "population_cells": ("population", _cells),
    "sa4_correspondence": ("correspondence", _load_correspondence),
    "provenance_sidecars": ("", read_sidecar_folder),
}
# Glob patterns for the population inputs, whose provenance is verified.
_VERIFIED_FILE_PATTERNS = {"population_cells": "*.xlsx", "sa4_correspondence": "*.csv"}


def _verify_provenance(spark: SparkSession, folder: str, pattern: str) -> str:
    """Return the source URLs of the few files in `folder`. Fail on an unreadable sidecar or checksum mismatch."""
    files = with_checksums(read_folder(spark, folder, pattern)).select(
        "file_path", "file_id", "source_url", "sha256"
    )
    files = with_columns(files, file_path=f"substr(file_path, {len(folder) + 2})")
    sidecars = checkpoint(parse_sidecars(read_sidecar_folder(spark, folder)))
    urls = sidecars.selectExpr("file_path", "source_url AS recorded_url")
    results = (
        verify_downloads(files, sidecars)
        .filter("file_id IS NOT NULL")
        .join(urls, "file_path", "left")
        .collect()
    )
    for file in results:
        if file.status in ("unreadable_sidecar", "checksum_mismatch"):
            raise CheckFailed(file.status, f"{folder}/{file.file_path}")
    return " ".join(sorted(file.recorded_url or file.source_url for file in results))


def import_downloads(
    downloads: AnyPath, tables: VersionedOutput, from_silver: bool = False
) -> str:
    """Publish the input tables and return their folder. With `from_silver`, publish only the analysis inputs."""
    downloads, version = storage.qualify_path(tables.spark, downloads), tables.begin()
    version.facts["sources"] = {
        name: _verify_provenance(
            tables.spark, f"{downloads}/{_ANALYSIS_SOURCES[name][0]}", pattern
        )
        for name, pattern in _VERIFIED_FILE_PATTERNS.items()
    }
    for name, (subfolder, read) in (
        _ANALYSIS_SOURCES if from_silver else _SILVER_SOURCES | _ANALYSIS_SOURCES
    ).items():
        table = read(tables.spark, f"{downloads}/{subfolder}")
        table.selectExpr(*INPUT_COLUMNS[name]).write.parquet(
            input_path(version.folder, name)
        )
    version.publish()
    return version.folder
