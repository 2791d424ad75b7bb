"""Ingest, read and audit downloaded files. Jobs that write use a new scratch path in the shared folder."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ampatlas.operators.downloads import (
    build_manifest,
    current_resources,
    verify_downloads,
)
from ampatlas.plans import bronze, landing
from ampatlas.queries import views
from ampatlas.session import checkpoint, new_scratch_path
from ampatlas.sources.archives import unpack
from ampatlas.sources.delimited import decode_correspondences, decode_registers
from ampatlas.sources.files import accepted, rejected_files
from ampatlas.sources.shapefiles import decode_zipped_shapefiles, shapefile_problems
from ampatlas.sources.sidecars import parse_sidecars
from ampatlas.sources.tables import read_input
from ampatlas.sources.workbooks import decode_workbooks

# Downloads are merged into the manifest in batches by retrieval hour, as inclusive (start hour, end hour) ranges.
LOAD_HOUR_RANGES = ((0, 7), (8, 15), (16, 23))

logger = logging.getLogger(__name__)


def _record_file_problems(
    decoded: DataFrame, get_problems: Callable[[DataFrame], DataFrame] = rejected_files
) -> DataFrame:
    """Write a report of problem files to the shared folder, and return the accepted rows."""
    decoded, folder = checkpoint(decoded), new_scratch_path(
        decoded.sparkSession, "file-problems"
    )
    get_problems(decoded).hint("rebalance").write.json(folder)
    logger.info("Files with problems are listed in %s", folder)
    return accepted(decoded)


def select_current_resource(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each catalogue dataset's current CSV resource, skipping other formats and retired files."""
    return current_resources(
        read_input(spark, data_dir, "catalog_datasets")
    ).selectExpr(
        "dataset_id",
        "dataset_title",
        "candidate_count",
        "resource_position",
        "resource.resource_id",
        "resource.resource_name",
        "resource.url",
    )


def acquire_registers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each dataset's current CSV download in Bronze, and report its provenance."""
    catalogue = read_input(spark, data_dir, "catalog_datasets")
    return bronze.acquire_registers(
        catalogue,
        views.read_landed_files(spark, data_dir, "register"),
        new_scratch_path(spark, "bronze"),
    )


def acquire_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every boundary archive, and extract the valid ones into Bronze."""
    return bronze.acquire_boundaries(
        views.read_landed_files(spark, data_dir, "boundaries"),
        new_scratch_path(spark, "bronze"),
    )


def acquire_population_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify each saved workbook and correspondence file against its recorded checksum and source."""
    files = views.read_landed_files(spark, data_dir, "population", "correspondence")
    sidecars = read_input(spark, data_dir, "provenance_sidecars")
    return bronze.acquire_population_inputs(
        files, sidecars, new_scratch_path(spark, "bronze")
    )


def upsert_file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all landed files into the manifest, one batch per hour range, and return the stored manifest."""
    files = read_input(spark, data_dir, "landed_files")
    manifest = bronze.Manifest(spark, new_scratch_path(spark, "manifest"))
    for start_hour, end_hour in LOAD_HOUR_RANGES:
        manifest.merge(
            files.filter(f"hour(retrieved_at) BETWEEN {start_hour} AND {end_hour}")
        )
    return manifest.read()


def verify_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify every landed path against its sidecar, and report orphaned sidecars."""
    manifest = build_manifest(read_input(spark, data_dir, "landed_files"))
    provenance = parse_sidecars(read_input(spark, data_dir, "provenance_sidecars"))
    return verify_downloads(manifest, provenance).selectExpr(
        "file_path", "file_id", "kind", "status"
    )


def read_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all saved provenance sidecars into one typed table, flagging malformed ones."""
    return parse_sidecars(
        read_input(spark, data_dir, "provenance_sidecars").distinct()
    ).drop("body")


def read_register_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the records of all downloaded register files as strings."""
    return _record_file_problems(
        decode_registers(views.read_landed_files(spark, data_dir, "register"))
    )


def read_correspondence_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the region mappings from all downloaded correspondence files."""
    return _record_file_problems(
        decode_correspondences(
            views.read_landed_files(spark, data_dir, "correspondence")
        )
    )


def unpack_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the members of every boundary archive, flagging unreadable archives."""
    return unpack(views.read_landed_files(spark, data_dir, "boundaries"))


def read_shapefiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the features of all zipped shapefiles, with attributes, CRS and geometry."""
    decoded = decode_zipped_shapefiles(
        views.read_landed_files(spark, data_dir, "boundaries")
    )
    features = _record_file_problems(decoded, shapefile_problems)
    return features.selectExpr(
        "* EXCEPT (geometry_wkb)", "hex(geometry_wkb) AS geometry_hex"
    )


def read_workbook_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the cells of all downloaded workbooks."""
    return _record_file_problems(
        decode_workbooks(views.read_landed_files(spark, data_dir, "population"))
    )


def file_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every unusable download with the reason and source URL, so it can be fetched again."""
    return landing.find_problems(read_input(spark, data_dir, "landed_files"))


def reconcile_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each workbook's regional populations with its state total, and publish the workbooks that match."""
    return landing.publish_workbooks(
        views.read_landed_files(spark, data_dir, "population"),
        new_scratch_path(spark, "populations"),
    )


def register_files_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the records in the downloaded register files, assign regions, and publish the result."""
    return landing.publish_register_files(
        views.read_landed_files(spark, data_dir, "register"),
        views.read_aliases(spark, data_dir),
        views.regions(spark, data_dir),
        new_scratch_path(spark, "register-files"),
    )


def boundary_files_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the regions from boundary archives that pass all checks, and return each archive's status."""
    archives = views.read_landed_files(spark, data_dir, "boundaries")
    return landing.publish_boundary_files(
        archives, new_scratch_path(spark, "boundary-files")
    )
