"""Tests for connected components, site clustering and operator grouping, including a brute-force pairwise check."""

import math
import random
from collections import Counter
from itertools import pairwise

import pytest

from ampatlas.operators.cleaning import parse_coordinates
from ampatlas.operators.components import connected_components
from ampatlas.operators.joins import skew_safe_left_join
from ampatlas.operators.labels import find_case_variants, suggest_alias_groups
from ampatlas.operators.sites import cluster_sites
from tests import brute_force
from tests.builders import make_aliases_df, at, make_df, register, values


@pytest.mark.parametrize("key_rows", ["count", None])
def test_skewed_join_key_is_spread_across_partitions(spark, monkeypatch, key_rows):
    monkeypatch.setattr("ampatlas.operators.joins.MAX_BROADCAST_BYTES", -1)
    skewed_df = spark.range(30_000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN id END AS key"
    )
    lookup_df = (
        skewed_df.dropna().groupBy("key").count().withColumnRenamed("key", "lookup_key")
    )
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        joined_rows = (
            skew_safe_left_join(skewed_df, "key", lookup_df, ["id"], key_rows)
            .selectExpr("count", "spark_partition_id()")
            .collect()
        )
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert Counter(count for count, _ in joined_rows) == {
        10_000: 10_000,
        1: 10_000,
        None: 10_000,
    }
    assert (
        max(Counter(partition_id for _, partition_id in joined_rows).values())
        < 30_000 / 4
    )


@pytest.mark.parametrize("max_task_links", [1000, 20])
def test_chain_and_star_graphs_form_one_component_each(spark, max_task_links):
    chain = random.Random(7).sample(range(200), 200)
    edges = [
        *pairwise(chain),
        *((1000, leaf) for leaf in range(1001, 1100)),
        (2000, 2001),
        (2001, 2000),
        (3000, 3000),
    ]
    labels = connected_components(
        make_df(spark, edges, "a long, b long"), max_task_links
    ).collect()
    components = {
        frozenset(node for node, label in labels if label == component)
        for _, component in labels
    }
    assert len(labels) == 302
    assert components == {
        frozenset(chain),
        frozenset(range(1000, 1100)),
        frozenset((2000, 2001)),
    }


def test_sites_match_brute_force(spark, either_join):
    rng = random.Random(8)

    def make_random_points(count, x, y, width, height):
        return [
            (x + rng.uniform(0, width), y + rng.uniform(0, height))
            for _ in range(count)
        ]

    chain = [(149 + 9e-5 * step, -31) for step in range(60)]
    # Dense diagonal strips: bounding boxes are within the distance threshold, but points are just inside or outside it.
    strips = [
        (149.1 + gap + 1e-7 * step, -31 + 1e-7 * step)
        for gap in (0, 1.38e-4, 2.75e-4)
        for step in range(200)
    ]
    points = [
        *chain,
        *strips,
        *make_random_points(400, 149.2, -31, 0.002, 0.002),
        *[chain[0]] * 50,
    ]
    records = [(point, "Zap") for point in points] + [
        (chain[0], operator) for operator in ("Amp", "", "", None, None)
    ]
    raw_df = register(
        spark,
        [
            *(at(*point, operator=operator) for point, operator in records),
            {"operator": "Zap"},
        ],
    )
    sites_df = cluster_sites(
        parse_coordinates(raw_df).withColumnRenamed("operator", "operator_standardised")
    )

    projected = [brute_force.project(*point) for point, _ in records]

    def are_linked(a, b):
        return (
            records[a][1]
            and records[a][1] == records[b][1]
            and math.dist(projected[a], projected[b]) <= 10
        )

    groups = brute_force.components(range(len(records)), are_linked)
    expected = [
        (min(group) + 1, len(group), len({projected[member] for member in group}))
        for group in groups.values()
    ]
    assert values(sites_df, "site_id", "site_records", "site_positions") == expected


def test_case_variants_use_full_case_folding(spark):
    composed, decomposed = "CAF\u00c9", "CAFE\u0301"
    labels = [
        "Fließvolk",
        "FLIESSVOLK",
        "FLIESSVOLK",
        "Zap",
        "Café",
        composed,
        decomposed,
        None,
    ]
    actual = find_case_variants(register(spark, operator=labels), "operator").collect()
    assert sorted(map(tuple, actual)) == [
        ("café", "CAFÉ | Café", 2, 2),
        ("fliessvolk", "FLIESSVOLK | Fließvolk", 2, 3),
    ]


def test_labels_are_grouped_transitively_by_case_word_prefix_and_alias(spark):
    labels = [
        "Zap",
        "ZAP Motors",
        "ZAP Motors",
        "Zapper",
        "Old Name",
        "Amp One",
        "Amp Two",
        "",
        None,
    ]
    aliases_df = make_aliases_df(
        spark,
        {"Old Name": "ZAP Motors", "Amp One": "Amp", "Amp Two": "Amp", "zapper": "Zap"},
    )
    groups_df = suggest_alias_groups(register(spark, operator=labels), aliases_df)
    assert values(
        groups_df,
        "label",
        "suggested_name",
        "group_labels",
        "group_records",
        order="label",
    ) == [
        ("Amp One", "Amp One", 1, 1),
        ("Amp Two", "Amp Two", 1, 1),
        ("Old Name", "ZAP Motors", 3, 4),
        ("ZAP Motors", "ZAP Motors", 3, 4),
        ("Zap", "ZAP Motors", 3, 4),
        ("Zapper", "Zapper", 1, 1),
    ]
