import math
from collections import defaultdict

import numpy as np
import pytest

from ampatlas.llm import neighbours
from ampatlas.llm.neighbours import ProjectionIndex, chi_square_quantile
from tests.llm.samples import corpus

SCHEMA = "vec_id bigint, embedding array<float>"


def validate_and_compute_recall(results, vectors, k):
    """Validate the ranks and scores in `results`, and return mean recall@k against a brute-force search."""
    rows_by_query = defaultdict(list)
    vectors = vectors.astype(float)
    hits = 0
    for row in sorted(results):
        rows_by_query[row.query_id].append(row)
    for query_id, rows in rows_by_query.items():
        scores = (vectors * vectors[query_id]).sum(axis=1)
        assert [row.rank for row in rows] == list(range(1, k + 1))
        assert [row.score for row in rows] == pytest.approx(
            [scores[row.vec_id] for row in rows], rel=1e-12
        )
        assert rows == sorted(rows, key=lambda row: (-row.score, row.vec_id))
        exact_top_k = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")
            if vec_id != query_id
        ][:k]
        hits += len({row.vec_id for row in rows} & set(exact_top_k))
    return hits / k / len(rows_by_query)


@pytest.mark.parametrize(
    ("probability", "freedom", "value"),
    [(0.95, 1, 3.841), (0.5, 7, 6.346), (0.99, 8, 20.090)],
)
def test_chi_square_quantiles(probability, freedom, value):
    assert chi_square_quantile(probability, freedom) == pytest.approx(value, abs=1e-3)


def test_recall_with_varying_norms_and_duplicate_vectors(spark, either_scale):
    rng = np.random.default_rng(10)
    vectors = (rng.standard_normal((900, 24)) * rng.uniform(0.2, 3, (900, 1))).astype(
        np.float32
    )
    vectors[::3] = vectors[0]
    vectors_df = corpus(spark, list(enumerate(vectors.tolist())), SCHEMA)
    results = (
        ProjectionIndex(vectors_df)
        .search(vectors_df.filter("vec_id % 20 = 0"), k=10)
        .collect()
    )
    assert len(results) == 45 * 10
    assert validate_and_compute_recall(results, vectors, 10) >= 0.95


def test_early_termination_skips_most_points_in_clustered_data(spark, monkeypatch):
    rng = np.random.default_rng(11)
    vectors = rng.standard_normal((40, 32)).repeat(
        100, axis=0
    ) + 0.1 * rng.standard_normal((4000, 32))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    index = ProjectionIndex(
        spark.createDataFrame(list(enumerate(vectors.tolist())), SCHEMA)
    )
    queries = (
        index.rows.filter("id % 100 = 0")
        .selectExpr("*", "1D AS length", "double('-infinity') AS floor")
        .toArrow()
    )
    scanned_points = []
    original_outwards = neighbours._Cell.outwards
    monkeypatch.setattr(
        neighbours._Cell,
        "outwards",
        lambda *args: (
            scanned_points.extend(batch[0]) or batch
            for batch in original_outwards(*args)
        ),
    )
    results = neighbours._search_cell(
        index._space, 10, chi_square_quantile(0.97, 8), index.rows.toArrow(), queries
    )
    assert (
        results["query_id"].to_numpy() // 100 == results["vec_id"].to_numpy() // 100
    ).sum() == 400
    assert len(scanned_points) < 0.1 * 40 * 4000


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (3, [2.0, 1.0]),
        (2, [2.0, 5.0]),
        (2, [9.0, 9.0]),
        (1, [-1.0]),
    ]
    rows += enumerate(
        [None, [], [0.0, 0.0], [1.0, None], [math.nan, 1.0], [math.inf, 1.0]], 4
    )
    vectors_df = corpus(spark, [*rows, (None, [1.0, 1.0])], SCHEMA)
    results = sorted(
        map(tuple, ProjectionIndex(vectors_df).search(vectors_df).collect())
    )
    assert results[:3] == [(0, 1, 2, 2.0), (0, 2, 3, 2.0), (0, 3, 1, -1.0)]
    assert len(results) == 4 * 3


def test_empty_index_returns_no_results(spark):
    assert (
        ProjectionIndex(corpus(spark, [], SCHEMA))
        .search(corpus(spark, [(1, [1.0, 2.0])], SCHEMA))
        .collect()
        == []
    )
