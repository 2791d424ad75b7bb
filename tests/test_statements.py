"""Compare each query with its DuckDB statement on the sample tables, with and without injected nulls and duplicates."""

import importlib
import pkgutil
import random
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import ampatlas.queries
from ampatlas.queries.sql import load_statement, list_statement_names
from ampatlas.schemas import INPUT_COLUMNS, SOURCE_COLUMNS
from tests.compare import assert_same_rows, run_duckdb

MODULES = [
    importlib.import_module(f"ampatlas.queries.{module_info.name}")
    for module_info in pkgutil.iter_modules(ampatlas.queries.__path__)
]
QUERIES = {
    name: function
    for module in MODULES
    for name, function in vars(module).items()
    if name in list_statement_names() and function.__module__ == module.__name__
}
PUBLISHING_QUERIES = [
    name for name, function in QUERIES.items() if function.__module__.endswith(".jobs")
]
CASES = [(name, "sample") for name in QUERIES] + [
    (name, "damaged") for name in QUERIES if name not in PUBLISHING_QUERIES
]

NULLABLE_COLUMNS = {
    "charging_locations": ("published_at", *SOURCE_COLUMNS),
    "sa4_boundaries": ("areasqkm26", "geometry"),
    "sa4_correspondence": INPUT_COLUMNS["sa4_correspondence"],
    "population_cells": ("text_value", "number_value"),
    "catalog_datasets": ("title", "resources"),
}


def _inject_nulls_and_duplicates(table_name: str, table: pa.Table) -> pa.Table:
    """Set random values to null and make a third of the register rows duplicates of one record."""
    rows = table.to_pylist()
    for row_index, row in enumerate(rows):
        # Seed from the row contents so that existing duplicates get the same nulls.
        rng = random.Random(repr(row)[:200])
        if table_name == "charging_locations" and row_index % 3 == 0:
            row.update({column: rows[1][column] for column in SOURCE_COLUMNS})
        if row.get("row_no", 7) >= 7:
            row.update(
                {
                    column: None
                    for column in NULLABLE_COLUMNS.get(table_name, ())
                    if rng.random() < 0.04
                }
            )
    return pa.Table.from_pylist(rows, table.schema)


@pytest.fixture(scope="module")
def results(request, spark, data_root, tmp_path_factory):
    """Yield a mapping from each selected case to a future of its Spark and DuckDB results.

    Query planning dominates runtime at this data size, so cases run concurrently.
    """
    data_dirs = {
        "sample": data_root / "sf0.001",
        "damaged": tmp_path_factory.mktemp("damaged"),
    }
    for table_name in INPUT_COLUMNS:
        sample_table = pq.read_table(data_dirs["sample"] / f"{table_name}.parquet")
        pq.write_table(
            _inject_nulls_and_duplicates(table_name, sample_table),
            data_dirs["damaged"] / f"{table_name}.parquet",
        )

    def run_case(name, tables):
        actual = QUERIES[name](spark, str(data_dirs[tables])).toArrow()
        return actual, run_duckdb(load_statement(name), data_dirs[tables])

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.function is test_query_matches_statement
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        (case["name"], case["tables"]): pool.submit(run_case, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "tables"), CASES)
def test_query_matches_statement(results, name, tables):
    assert_same_rows(*results[name, tables].result())
