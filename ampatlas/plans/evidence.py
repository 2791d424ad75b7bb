"""Export the findings together with everything needed to audit them.

Each evidence version contains `findings.json`, the density CSV, and two JSON Lines folders: download provenance
and the hash of every Silver input file. These two grow with the data, so they are written by the executors.
"""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from ampatlas.operators.findings import compute_headline_metrics, top_operators
from ampatlas.operators.summaries import (
    COVERAGE_COLUMNS,
    PLUG_MEASURES,
    POWER_MEASURES,
    aggregate_locations,
)
from ampatlas.plans.silver import POPULATION_SIDECAR
from ampatlas.plans.warehouse import Warehouse
from ampatlas.session import checkpoint, run_concurrently
from ampatlas.settings import DEFAULT_STUDY, StudyConfig
from ampatlas.sources import storage
from ampatlas.sources.files import hash_files
from ampatlas.sources.published import CSV_OPTIONS
from ampatlas.sources.sidecars import parse_sidecars

FINDINGS_FILE = "findings.json"
DENSITY_FILE = "sa4_population_density.csv"
PROVENANCE_OUTPUT = "download_provenance"
INPUT_HASHES_OUTPUT = "input_sha256"

SCOPE = "Location records of the published Silver snapshot whose status is known not to be upcoming"


def _hash_inputs(warehouse: Warehouse) -> DataFrame:
    folders = [
        table.current().folder for table in (warehouse.enriched, warehouse.population)
    ]
    hashes = hash_files(warehouse.spark, folders)
    return hashes.selectExpr(
        "substring_index(path, '/', -4) AS file", "size_bytes", "sha256"
    )


def publish_evidence(
    warehouse: Warehouse,
    sidecars: DataFrame,
    study: StudyConfig = DEFAULT_STUDY,
    location_stats: DataFrame | None = None,
) -> DataFrame:
    """Publish the evidence for the current Silver and Gold tables, and return the row of headline metrics.

    Pass the `location_stats` that Gold was built from, if available, to avoid rescanning the located records.
    """
    warehouse.require_consistent(
        warehouse.enriched, warehouse.population, warehouse.region_summary
    )
    if location_stats is None:
        location_stats = checkpoint(
            aggregate_locations(warehouse.enriched.read()).drop(
                *PLUG_MEASURES, *POWER_MEASURES
            )
        )
    # There is only one row per region of one state, so it is safe to write a single sorted CSV file.
    density = (
        warehouse.region_summary.read()
        .selectExpr(*COVERAGE_COLUMNS)
        .coalesce(1)
        .sortWithinPartitions("sa4_code")
    )
    readable_sidecars = parse_sidecars(sidecars.distinct()).filter("readable")
    # Valid JSON that Spark cannot store as a VARIANT (too large, or with duplicate keys) is kept as raw text.
    downloads = readable_sidecars.selectExpr(
        "file_path",
        "written_at",
        "try_parse_json(body) AS provenance",
        "if(provenance IS NULL, body, NULL) AS body",
    )
    version = warehouse.evidence.begin()
    headline_metrics, top_operator_rows, *_ = run_concurrently(
        warehouse.spark,
        lambda: checkpoint(
            compute_headline_metrics(location_stats, warehouse.population.read(), study)
        ),
        lambda: sorted(top_operators(location_stats).collect()),
        lambda: density.write.csv(f"{version.folder}/{DENSITY_FILE}", **CSV_OPTIONS),
        lambda: downloads.write.json(f"{version.folder}/{PROVENANCE_OUTPUT}"),
        lambda: _hash_inputs(warehouse).write.json(
            f"{version.folder}/{INPUT_HASHES_OUTPUT}"
        ),
    )
    document = {
        "scope": SCOPE,
        "study": vars(study),
        "findings": headline_metrics.first().asDict(),
        "top_three_operators": [row.asDict() for row in top_operator_rows],
        "population_provenance": storage.read_json(
            f"{warehouse.population.current().folder}/{POPULATION_SIDECAR}"
        ),
        "attachments": {
            "density": DENSITY_FILE,
            "download_provenance": PROVENANCE_OUTPUT,
            "input_sha256": INPUT_HASHES_OUTPUT,
        },
    }
    storage.write_json(f"{version.folder}/{FINDINGS_FILE}", document)
    version.facts = {"density_schema": density.schema.jsonValue()}
    version.facts |= warehouse.lineage(
        warehouse.enriched, warehouse.population, warehouse.region_summary
    )
    version.publish()
    return headline_metrics


def read_density(warehouse: Warehouse) -> DataFrame:
    """Read the published density CSV with its stored schema, so that codes remain strings."""
    version = warehouse.evidence.current()
    schema = StructType.fromJson(version.facts["density_schema"])
    return warehouse.spark.read.csv(
        f"{version.folder}/{DENSITY_FILE}", schema, multiLine=True, **CSV_OPTIONS
    )
