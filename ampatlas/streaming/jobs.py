"""Streaming jobs that incrementally update tables from incoming register records.

Each job stores its checkpoint and tables under `folder`, resumes from that checkpoint, and returns the stored table.
No job uses a watermark: downloads can be weeks late or undated, and no record may be dropped. The first run fixes
`state_partitions`, which defaults to the session's shuffle partition count; size it for the expected state growth.
"""

from pyspark.sql import DataFrame

from ampatlas.functions.expressions import aliased_columns
from ampatlas.operators import cleaning
from ampatlas.operators.duplicates import DUPLICATE_KEY
from ampatlas.operators.regions import RegionIndex
from ampatlas.operators.summaries import (
    IS_EXISTING,
    IS_EXISTING_DC,
    with_coverage_rates,
)
from ampatlas.schemas import MATCH_COLUMNS
from ampatlas.session import checkpoint
from ampatlas.sources.published import KeyedTable
from ampatlas.sources.storage import AnyPath
from ampatlas.streaming.arrivals import upsert_totals, run_available_now

_MICROS_PER_DAY = 24 * 60 * 60 * 10**6

LOCATED_COLUMNS = (
    "record_id",
    "dataset_id",
    "station_address",
    "operator_standardised",
    "number_of_plugs",
    "charger_type",
    "is_upcoming",
    "charger_power_kw",
    "latitude",
    "longitude",
    "postcode_conflict",
    "sa4_code",
    "gcc_code",
    *MATCH_COLUMNS,
)


def enrich_locations(
    arrivals: DataFrame, aliases_df: DataFrame, index: RegionIndex, folder: AnyPath
) -> DataFrame:
    """Append cleaned records to `records/outcome=placed`, and rejected ones to `records/outcome=quarantined`.

    Both partitions share one file sink, whose commit log guarantees exactly-once writes. Returns the records from
    both partitions, including `reject_reason`.
    """
    enriched_df = index.describe(
        index.assign(
            cleaning.standardise_operators(cleaning.clean_rows(arrivals), aliases_df)
        )
    )
    records_df = enriched_df.selectExpr(
        *LOCATED_COLUMNS,
        "reject_reason",
        "if(reject_reason IS NULL, 'placed', 'quarantined') AS outcome",
    )
    spark = arrivals.sparkSession
    path = f"{folder}/records"
    run_available_now(
        spark,
        records_df.writeStream.format("parquet")
        .partitionBy("outcome")
        .option("path", path),
        folder,
    )
    return spark.read.schema(records_df.schema).parquet(path)


def track_region_coverage(
    arrivals: DataFrame,
    index: RegionIndex,
    population_df: DataFrame,
    folder: AnyPath,
    state_partitions: int | None = None,
) -> DataFrame:
    """Maintain location counts and rates per 10,000 residents for each region."""
    residents_df = checkpoint(population_df.select("sa4_code", "resident_population"))
    totals_df = (
        cleaning.parse_charger_type(index.assign(cleaning.parse_coordinates(arrivals)))
        .filter("reject_reason IS NULL")
        .groupBy("sa4_code")
        .agg(
            *aliased_columns(
                charging_location_count="count(*)",
                existing_charging_location_count=f"count_if({IS_EXISTING})",
                existing_dc_location_count=f"count_if({IS_EXISTING_DC})",
            )
        )
    )
    table = KeyedTable(arrivals.sparkSession, f"{folder}/coverage", ["sa4_code"])
    upsert_totals(
        totals_df,
        lambda batch_df: table.upsert(with_coverage_rates(batch_df, residents_df)),
        folder,
        state_partitions,
    )
    return table.read()


def track_daily_quality(
    arrivals: DataFrame, folder: AnyPath, state_partitions: int | None = None
) -> DataFrame:
    """Maintain volume, lateness and data quality metrics per UTC publication day. Undated records have a null day."""
    published = "unix_micros(published_at)"
    retrieved = "unix_micros(retrieved_at)"
    day_expr = f"date_from_unix_date(int(({published} - pmod({published}, {_MICROS_PER_DAY})) DIV {_MICROS_PER_DAY}))"
    totals_df = (
        cleaning.clean_rows(arrivals)
        .groupBy(*aliased_columns(published_day=day_expr))
        .agg(
            *aliased_columns(
                record_count="count(*)",
                late_count=f"count_if({retrieved} - {published} > {_MICROS_PER_DAY})",
                invalid_coordinate_count="count_if(coordinate_invalid)",
                invalid_plug_count="count_if(number_of_plugs_invalid)",
                rating_review_count="count_if(charger_rating_needs_review)",
                postcode_conflict_count="count_if(postcode_conflict)",
            )
        )
    )
    table = KeyedTable(arrivals.sparkSession, f"{folder}/days", ["published_day"])
    upsert_totals(totals_df, table.upsert, folder, state_partitions)
    return table.read()


def track_current_editions(
    arrivals: DataFrame, folder: AnyPath, state_partitions: int | None = None
) -> DataFrame:
    """Maintain each dataset's latest edition and its counts. Redelivered records are deduplicated by `record_id`."""
    edition_key = ("dataset_id", "published_at", "retrieved_at")
    count_exprs = {
        "record_count": "count(*)",
        "existing_count": f"count_if({IS_EXISTING})",
        "dc_count": "count_if(charger_type = 'DC')",
    }
    records_df = cleaning.parse_charger_type(arrivals).select(
        "record_id", *edition_key, "charger_type", "is_upcoming"
    )
    totals_df = (
        records_df.dropDuplicates(["record_id"])
        .groupBy(*edition_key)
        .agg(*aliased_columns(**count_exprs))
    )

    editions_table = KeyedTable(
        arrivals.sparkSession, f"{folder}/editions", edition_key
    )
    datasets_table = KeyedTable(
        arrivals.sparkSession, f"{folder}/datasets", ["dataset_id"]
    )

    def upsert_batch(batch_df: DataFrame) -> None:
        updated_ids_df = editions_table.upsert(batch_df).select("dataset_id")
        latest_df = (
            editions_table.read()
            .join(updated_ids_df, "dataset_id", "left_semi")
            .groupBy("dataset_id")
            .agg(
                *aliased_columns(
                    latest=f"max(struct(published_at, retrieved_at, {', '.join(count_exprs)}))",
                    edition_count="count(*)",
                )
            )
        )
        datasets_table.upsert(
            latest_df.select("dataset_id", "latest.*", "edition_count")
        )

    upsert_totals(totals_df, upsert_batch, folder, state_partitions)
    return datasets_table.read()


def watch_duplicates(
    arrivals: DataFrame, folder: AnyPath, state_partitions: int | None = None
) -> DataFrame:
    """Maintain groups of potential duplicates. State holds four values per group, regardless of group size."""
    groups_df = (
        cleaning.parse_equipment(cleaning.parse_coordinates(arrivals))
        .filter("NOT coordinate_invalid")
        .groupBy(*DUPLICATE_KEY)
        .agg(
            *aliased_columns(
                record_count="count(*)",
                first_record_id="min(record_id)",
                first_seen="min(retrieved_at)",
                last_seen="max(retrieved_at)",
            )
        )
    )
    table = KeyedTable(arrivals.sparkSession, f"{folder}/groups", DUPLICATE_KEY)
    upsert_totals(
        groups_df.filter("record_count > 1"), table.upsert, folder, state_partitions
    )
    return table.read()
