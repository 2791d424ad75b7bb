"""Export a consistent snapshot of all outputs to stable paths, for tools that are not version-aware.

`current/` has a folder for each table, such as `current/gold/sa4_ev_summary`, for the Silver CSV, and for the evidence.
A new snapshot is staged and validated separately, and then swapped in as a whole. The previous one is moved back to
its numbered folder under `snapshots/`, where `Warehouse.superseded` finds it; nothing is deleted.
Where the file system supports it, snapshot files are hard links to the versioned files, so treat them as read-only.
"""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from ampatlas.operators.checks import require_equal
from ampatlas.operators.profiling import row_counts
from ampatlas.plans.warehouse import Warehouse
from ampatlas.session import checkpoint
from ampatlas.sources import storage
from ampatlas.sources.files import for_each_file, read_folder
from ampatlas.sources.published import VersionedOutput

CURRENT_FOLDER = "current"
SNAPSHOT_MANIFEST = "_SNAPSHOT"


def export_path(warehouse: Warehouse, output: VersionedOutput) -> str:
    """Return the stable path from which any Parquet or CSV reader can load an output's current rows."""
    return f"{warehouse.folder}/{CURRENT_FOLDER}{output.path.removeprefix(warehouse.folder)}"


def _copy_versions(warehouse: Warehouse, folders: list[str], target: str) -> None:
    """Copy each version's files byte for byte to its output's path under `target`, using Spark tasks."""
    root = warehouse.folder

    def copy_file(file_path: str) -> None:
        (version,) = (
            folder for folder in folders if file_path.startswith(f"{folder}/")
        )
        destination = (
            target
            + version.removeprefix(root).rpartition("/")[0]
            + file_path.removeprefix(version)
        )
        storage.link_or_copy(file_path, destination)

    for_each_file(read_folder(warehouse.spark, folders).select("file_path"), copy_file)


def export_snapshot(warehouse: Warehouse) -> DataFrame:
    """Replace `current/` with the published outputs, and return the `table_name` and `row_count` of its tables.

    Inconsistent lineage or a row count mismatch leaves the old snapshot in place. On a file system with atomic
    renames, an interrupted run leaves the old snapshot, the new one or, if it stops between the two renames, none.
    In that case, the next run recreates it.
    """
    spark = warehouse.spark
    current = f"{warehouse.folder}/{CURRENT_FOLDER}"
    outputs = [*warehouse.tables, warehouse.locations_csv, warehouse.evidence]
    warehouse.require_consistent(*outputs)
    snapshot = warehouse.snapshots.begin()
    staged = f"{snapshot.folder}/files"
    folders = [output.current().folder for output in outputs]
    _copy_versions(warehouse, folders, staged)

    copies, expected = {}, {}
    for table in warehouse.tables:
        name = warehouse.name_of(table)
        version = table.current()
        reader = spark.read.schema(StructType.fromJson(version.facts["schema"]))
        copies[name], expected[name] = (
            reader.parquet(staged + table.path.removeprefix(warehouse.folder)),
            version.rows,
        )
    counts = checkpoint(row_counts(copies))
    require_equal("exported_rows", dict(counts.collect()), expected)

    archive_path, *versions = (
        folder.removeprefix(f"{warehouse.folder}/") for folder in (staged, *folders)
    )
    storage.write_json(
        f"{staged}/{SNAPSHOT_MANIFEST}", {"home": archive_path, "versions": versions}
    )
    if storage.exists(current):
        storage.rename(
            spark,
            current,
            f"{warehouse.folder}/{storage.read_json(f'{current}/{SNAPSHOT_MANIFEST}')['home']}",
        )
    storage.rename(spark, staged, current)
    snapshot.publish()
    return counts
