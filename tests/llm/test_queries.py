import re
from html.parser import HTMLParser

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

from ampatlas.llm import queries, statements
from tests.llm.samples import collect_row_counts
from tests.llm.test_neighbours import validate_and_compute_recall

SQL_BY_QUERY = {
    queries.ngram_jaccard_join: statements.JACCARD_CLASSES,
    queries.license_scan: statements.LICENCE_NAMES,
    queries.substring_dedup: statements.WORDS_WITHOUT_REPEATS,
    queries.line_dedup: statements.TEXTS_WITHOUT_COMMON_LINES,
    queries.benchmark_decontamination: statements.BENCHMARK_HITS,
}


@pytest.fixture
def folder(data_root):
    return str(data_root / "sf0.01")


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, folder, query):
    with duckdb.connect() as connection:
        for table in "documents", "benchmark":
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{folder}/{table}.parquet'"
            )
        expected = connection.sql(SQL_BY_QUERY[query])
        assert sorted(
            collect_row_counts(query(spark, folder), *expected.columns).elements()
        ) == sorted(expected.fetchall())


def test_toxicity_recall_and_precision_on_held_out_labels(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    labels_df = queries.read_corpus(spark, data_dir, "labels")
    confusion_matrix = collect_row_counts(
        queries.toxicity(spark, data_dir).where("held_out").join(labels_df, "doc_id"),
        "toxic",
        "predicted",
    )
    assert (
        confusion_matrix[1, 1] / (confusion_matrix[1, 1] + confusion_matrix[1, 0]) > 0.9
    )
    assert (
        confusion_matrix[1, 1] / (confusion_matrix[1, 1] + confusion_matrix[0, 1])
        > 0.95
    )


def test_neighbour_recall(spark, data_root):
    vectors = (
        pq.read_table(data_root / "sf0.1" / "embeddings.parquet")
        .sort_by("vec_id")["embedding"]
        .to_pylist()
    )
    neighbours = queries.nearest_neighbours(spark, str(data_root / "sf0.1")).collect()
    assert {row.query_id for row in neighbours} == set(range(0, len(vectors), 20))
    assert validate_and_compute_recall(neighbours, np.array(vectors), 20) >= 0.95


def test_html_extraction_words_match_stdlib_parser(spark, folder):
    class WordExtractor(HTMLParser):
        def handle_data(self, data):
            if self.lasttag not in ("script", "style", "title"):
                self.words += re.findall(r"\w+", data)

    pages = pq.read_table(f"{folder}/pages.parquet").to_pylist()
    text_by_page_id = dict(
        queries.html_extraction(spark, folder).select("page_id", "text").collect()
    )
    assert len(text_by_page_id) == len(pages)
    for page in pages:
        parser = WordExtractor()
        parser.words = []
        parser.feed(page["html"])
        parser.close()
        assert re.findall(r"\w+", text_by_page_id[page["page_id"]]) == parser.words


def test_source_mixing_meets_targets_without_python_udfs(spark, folder):
    usage_df = queries.source_mixing(spark, folder)
    plan = usage_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Arrow|Pandas|Cartesian|NestedLoop", plan)
    totals = usage_df.groupBy("source", "target").sum("taken", "size").collect()
    assert all(
        abs(sampled_size - target) <= 0.5 for _, target, sampled_size, _ in totals
    )
    assert sum(row.target for row in totals) == pytest.approx(
        sum(row[3] for row in totals)
    )
