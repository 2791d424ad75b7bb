"""Compare query results across engines."""

import math
from collections.abc import Mapping
from pathlib import Path

import duckdb
import pyarrow as pa

from ampatlas.schemas import INPUT_COLUMNS

# These columns are rounded, and engines may round halfway values in different directions.
ROUNDING_TOLERANCES = {
    "avg_plugs_per_location": 0.01,
    "avg_charger_power_kw": 0.01,
    "x_m": 0.001,
    "y_m": 0.001,
    "distance_m": 0.001,
}


def run_duckdb(query: str, data_dir: Path) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in INPUT_COLUMNS:
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
            )
        return connection.sql(query).to_arrow_table()


def _normalise_timestamps(table: pa.Table) -> pa.Table:
    """Cast timestamp columns to epoch integers, since engines attach different time zones to them."""
    columns = [
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    ]
    return pa.table(columns, table.column_names)


def assert_same_rows(
    actual: pa.Table,
    expected: pa.Table,
    tolerances: Mapping[str, float] = ROUNDING_TOLERANCES,
) -> None:
    actual, expected = _normalise_timestamps(actual), _normalise_timestamps(expected)
    assert actual.schema == expected.schema
    assert actual.num_rows == expected.num_rows
    sort_keys = [
        (field.name, "ascending")
        for field in sorted(actual.schema, key=lambda f: pa.types.is_floating(f.type))
    ]
    for actual_row, expected_row in zip(
        actual.sort_by(sort_keys).to_pylist(),
        expected.sort_by(sort_keys).to_pylist(),
        strict=True,
    ):
        for name in () if actual_row == expected_row else actual_row:
            if isinstance(actual_row[name], float) and expected_row[name] is not None:
                tolerance = tolerances.get(name, 0) * 1.001 + 1e-12
                assert math.isclose(
                    actual_row[name],
                    expected_row[name],
                    rel_tol=1e-11,
                    abs_tol=tolerance,
                ), (name, actual_row, expected_row)
            else:
                assert actual_row[name] == expected_row[name], (
                    name,
                    actual_row,
                    expected_row,
                )
