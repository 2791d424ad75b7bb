"""Tests for boundary validity, measurement, overlap and repair. The invalid geometries are synthetic."""

import math
import random
from collections import defaultdict
from itertools import combinations, product

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ampatlas.geometry.validity import validate_shapes
from ampatlas.geometry.wkb import decode, encode, from_arrow, to_arrow
from ampatlas.operators import boundaries
from ampatlas.operators.checks import CheckFailed
from ampatlas.operators.overlaps import find_overlaps
from ampatlas.operators.redrawing import dissolve, clean_rings
from ampatlas.operators.repair import repair_features, assess_release_repairability
from ampatlas.queries import boundaries as queries
from ampatlas.queries.spatial import join_intersects
from tests import brute_force
from tests.builders import (
    box,
    collect_by_key,
    make_draft_features_df,
    regions,
    values,
    wkb,
)

SQUARE = box(0, 0, 4, 4)
BOW_TIE = [(0, 0), (4, 4), (4, 0), (0, 4), (0, 0)]
VALIDITY_CASES = [
    (None, "missing"),
    (b"", "unreadable"),
    (wkb([[SQUARE]])[:-3], "unreadable"),
    (bytes.fromhex("0101000000") + bytes(16), "unreadable"),
    (bytes.fromhex("0106000000FFFFFFFF"), "unreadable"),
    (wkb([]), "empty"),
    (wkb([[]], multi=False), "empty"),
    (wkb([[[]]]), "bad_ring"),
    (wkb([[SQUARE[:-1]]]), "bad_ring"),
    (wkb([[[(0, 0), (1, 1), (1, 1), (0, 0)]]]), "bad_ring"),
    (wkb([[[(0, 0), (math.nan, 1), (4, 4), (0, 4), (0, 0)]]]), "bad_ring"),
    (wkb([[BOW_TIE]]), "self_intersection"),
    (wkb([[[(0, 0), (1, 1), (3, 3), (0, 0)]]]), "self_intersection"),
    (wkb([[[(0, 0), (4, 0), (4, 4), (2, 0), (0, 4), (0, 0)]]]), "self_intersection"),
    (wkb([[SQUARE, box(3, 1, 5, 2)]]), "rings_cross"),
    (wkb([[SQUARE, box(5, 5, 6, 6)]]), "hole_outside"),
    (wkb([[SQUARE], [box(1, 1, 2, 2)]]), "nested_shell"),
    (wkb([[SQUARE, box(1, 1, 3, 3)], [box(1.5, 1.5, 2, 2)]]), "valid"),
    (
        wkb(
            [[[SQUARE[0], *SQUARE, SQUARE[-1]], [(0, 0), (2, 1), (1, 2), (0, 0)]]],
            order=">",
            multi=False,
        ),
        "valid",
    ),
]

# The lattice is small enough that most rings touch, cross or share edge segments.
lattice_points = st.tuples(st.integers(0, 5), st.integers(0, 5))
lattice_rings = st.one_of(
    st.lists(lattice_points, min_size=3, max_size=6).map(
        lambda points: [*points, points[0]]
    ),
    st.tuples(lattice_points, lattice_points).map(
        lambda corners: box(*corners[0], *corners[1])
    ),
)
lattice_shapes = st.lists(
    st.lists(lattice_rings, min_size=1, max_size=2), min_size=1, max_size=2
)


@pytest.fixture(scope="module")
def sample(data_root):
    """Return the sample directory and its draft features by ID, each with its brute-force validity status."""
    data_dir = data_root / "sf0.01"
    rows = pq.read_table(data_dir / "draft_boundaries.parquet").to_pylist()
    return str(data_dir), {
        row["feature_id"]: row
        | {"status": brute_force.classify_validity(row["geometry_wkb"])}
        for row in rows
    }


def test_inspect_geometries_reports_each_validity_status(spark):
    inspected_df = boundaries.inspect_geometries(
        make_draft_features_df(
            spark, [{"geometry_wkb": data} for data, _ in VALIDITY_CASES]
        )
    )
    assert values(inspected_df, "status", order="feature_id") == [
        status for _, status in VALIDITY_CASES
    ]


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(lattice_shapes, max_size=6))
def test_validity_matches_brute_force(shapes):
    encoded = [wkb(shape) for shape in shapes]
    assert validate_shapes([decode(data)[1] for data in encoded]) == [
        brute_force.classify_validity(data) for data in encoded
    ]


@settings(max_examples=50, deadline=None, database=None)
@given(
    st.lists(
        st.one_of(st.none(), st.just([]), st.just([[], [[]]]), lattice_shapes),
        max_size=5,
    )
)
def test_wkb_and_arrow_round_trip(shapes):
    decoded = [
        None if shape is None else decode(wkb(shape, order=">"))[1] for shape in shapes
    ]
    round_tripped = from_arrow(to_arrow([[], *decoded])[1:])
    assert list(map(encode, round_tripped)) == [
        None if shape is None else wkb(shape) for shape in shapes
    ]


def test_detects_single_defect_in_large_geometry():
    circle = [
        (math.cos(step * math.tau / 20_000), math.sin(step * math.tau / 20_000))
        for step in range(20_000)
    ]
    self_intersecting = [*circle[:9000], circle[9001], circle[9000], *circle[9002:]]
    hole = box(0.8, 0.8, 0.9, 0.9)
    shapes = [
        [[[*circle, circle[0]]]],
        [],
        [[[*self_intersecting, circle[0]]]],
        [[SQUARE]],
        [[[*circle, circle[0]], hole]],
    ]
    statuses = validate_shapes([decode(wkb(shape))[1] for shape in shapes])
    assert statuses == ["valid", "empty", "self_intersection", "valid", "hole_outside"]


def test_sample_statuses_and_profile_match_brute_force(spark, sample):
    data_dir, features = sample
    actual = collect_by_key(
        queries.check_geometry_validity(spark, data_dir), "feature_id"
    )
    assert {key: row.status for key, row in actual.items()} == {
        key: row["status"] for key, row in features.items()
    }

    profile = queries.geometry_profile(spark, data_dir).collect()
    shapes = [
        brute_force.parse_wkb(row["geometry_wkb"] or b"") or []
        for row in features.values()
    ]
    assert sum(row.vertex_count for row in profile) == sum(
        len(ring) for shape in shapes for rings in shape for ring in rings
    )
    assert sum(row.invalid_count for row in profile) == sum(
        row["status"] not in ("valid", "empty") for row in features.values()
    )


def test_sample_measurements_match_brute_force(spark, sample):
    data_dir, features = sample
    actual = collect_by_key(queries.project_boundaries(spark, data_dir), "feature_id")
    assert set(actual) == {
        key
        for key, row in features.items()
        if row["status"] == "valid" and row["epsg"] in (4326, 7844)
    }
    for key, row in actual.items():
        projected = brute_force.transform_points(
            brute_force.parse_wkb(features[key]["geometry_wkb"]), brute_force.project
        )
        edges = brute_force.get_edges(projected)
        xs, ys = zip(*(start for start, _ in edges), strict=True)
        assert row[1:5] == pytest.approx((min(xs), min(ys), max(xs), max(ys)), abs=1e-6)
        assert row.area_sqkm == pytest.approx(
            brute_force.area(projected) / 1e6, rel=1e-9
        )
        assert row.perimeter_m == pytest.approx(
            sum(math.dist(*edge) for edge in edges), rel=1e-9
        )


def test_sample_geoparquet_round_trip_is_lossless(spark, sample):
    data_dir, features = sample
    actual = collect_by_key(
        queries.geoparquet_round_trip(spark, data_dir), "feature_id"
    )
    assert {
        key: (row.epsg, row.sa4_name26, bytes.fromhex(row.geometry_hex))
        for key, row in actual.items()
    } == {
        key: (7844, row["sa4_name26"], wkb(brute_force.parse_wkb(row["geometry_wkb"])))
        for key, row in features.items()
        if row["status"] == "valid" and row["epsg"] == 7844
    }


def test_releases_are_validated_independently(spark):
    valid = {"geometry_wkb": wkb([[SQUARE]]), "sa4_code26": "101"}
    features_df = make_draft_features_df(
        spark,
        [
            valid,
            {"geometry_wkb": wkb([[BOW_TIE]]), "ste_code26": "2", "epsg": None},
            valid
            | {"release_id": 2, "epsg": 4283, "areasqkm26": 0.0, "sa4_name26": "Same"},
            valid | {"release_id": 2, "areasqkm26": math.nan, "sa4_name26": "Same"},
            {
                "release_id": 2,
                "geometry_wkb": wkb([[BOW_TIE]]),
                "sa4_code26": None,
                "epsg": None,
            },
            {"release_id": 3, "geometry_wkb": None},
        ],
    )
    report = boundaries.check_releases(features_df, "1").collect()
    violations = {
        release_id: [row.violations for row in report if row.release_id == release_id]
        for release_id in (1, 2, 3)
    }
    assert violations == {
        1: [0] * 7,
        2: [0, 2, 2, 1, 1, 1, 1],
        3: [1, 0, 0, 0, 0, 0, 0],
    }
    with pytest.raises(CheckFailed, match="wrong_crs"):
        boundaries.check_releases(
            features_df.filter("release_id < 3"), "1", strict=True
        )
    reasons = values(
        boundaries.find_unsupported_crs(features_df), "reason", order="feature_id"
    )
    assert reasons == ["missing_crs", "unsupported_crs", "missing_crs"]


def test_overlaps_match_brute_force(spark):
    rng = random.Random(5)
    shapes = [
        [[box(20, 0, 26, 6), box(22, 2, 24, 4)]],
        [[box(22, 2, 24, 4)]],
        [[box(22, 2, 24, 4)[::-1]]],
        [[box(20.5, 0.5, 21, 1)]],
        [[box(19.999, 3, 20, 3.001)]],
        [[box(19.999, 4, 20.0001, 4.001)]],
        [[box(26, 1, 27, 2)], [box(26, 6, 27, 7)]],
        [[[(22, 3), (23, 2), (24, 3), (23, 4), (22, 3)]]],
    ]
    while len(shapes) < 45:
        x, y = rng.randrange(7), rng.randrange(7)
        ring = [
            (x + rng.randrange(4), y + rng.randrange(4))
            for _ in range(rng.randrange(3, 6))
        ]
        if brute_force.classify_validity(wkb([[[*ring, ring[0]]]])) == "valid":
            shapes.append([[[*ring, ring[0]]]])
    shapes_by_code = {str(180 + i): shape for i, shape in enumerate(shapes)}
    relations = [
        (
            a,
            b,
            brute_force.classify_intersection(shapes_by_code[a], shapes_by_code[b]),
            a[0] == b[0],
        )
        for a, b in combinations(shapes_by_code, 2)
    ]
    actual = sorted(map(tuple, find_overlaps(regions(spark, shapes_by_code)).collect()))
    assert actual == [r for r in relations if r[2] is not None]


def test_sample_overlaps_include_regions_sharing_vertex_or_location(spark, data_root):
    data_dir = data_root / "sf0.01"
    actual = {
        (row.code_a, row.code_b): row.interiors_overlap
        for row in queries.region_overlaps(spark, str(data_dir)).collect()
    }
    codes_by_vertex = defaultdict(set)
    codes_by_location = defaultdict(set)
    for region in pq.read_table(data_dir / "sa4_boundaries.parquet").to_pylist():
        for start, _ in brute_force.get_edges(region["geometry"] or []):
            codes_by_vertex[start["x"], start["y"]].add(region["sa4_code26"])
    for record_id, code, _ in (
        join_intersects(spark, str(data_dir)).filter("NOT on_boundary").collect()
    ):
        codes_by_location[record_id].add(code)

    def get_code_pairs(groups):
        return {
            pair for codes in groups.values() for pair in combinations(sorted(codes), 2)
        }

    assert get_code_pairs(codes_by_vertex) and get_code_pairs(codes_by_vertex) <= set(
        actual
    )
    assert get_code_pairs(codes_by_location) <= {
        pair for pair, overlaps in actual.items() if overlaps
    }


def test_dissolve_preserves_covered_area(spark):
    rng = random.Random(14)

    def make_random_box():
        x, y, width, height = (rng.randrange(5) for _ in range(4))
        return box(x, y, x + width + 1, y + height + 1)

    shapes = [
        [
            [make_random_box() for _ in range(rng.randint(1, 3))]
            for _ in range(rng.randint(1, 3))
        ]
        for _ in range(150)
    ]
    features_df = make_draft_features_df(
        spark,
        [
            {"geometry_wkb": wkb(shape), "release_id": shape_id}
            for shape_id, shape in enumerate(shapes)
        ],
    )
    decoded_df = features_df.select(
        features_df.release_id.alias("shape"),
        boundaries.from_wkb("geometry_wkb").alias("geometry"),
    )
    actual = dict(
        dissolve(clean_rings(decoded_df))
        .select("shape", boundaries.to_wkb("geometry"))
        .collect()
    )
    for shape_id, shape in enumerate(shapes):
        dissolved_wkb = actual.get(shape_id, wkb([]))
        assert brute_force.classify_validity(dissolved_wkb) in ("valid", "empty")
        for point in product([i + 0.5 for i in range(11)], repeat=2):
            assert brute_force.place(
                brute_force.parse_wkb(dissolved_wkb), point
            ) == brute_force.place(shape, point)


def test_repair_restores_large_ring_with_many_self_intersections(spark):
    circle = [
        (150 + math.cos(step * math.tau / 2000), -30 + math.sin(step * math.tau / 2000))
        for step in range(2000)
    ]
    self_intersecting = list(circle)
    for i in range(1, 2000, 5):
        self_intersecting[i], self_intersecting[i + 1] = (
            self_intersecting[i + 1],
            self_intersecting[i],
        )
    feature = {
        "geometry_wkb": wkb([[self_intersecting + self_intersecting[:1]]]),
        "areasqkm26": None,
    }
    repaired = repair_features(make_draft_features_df(spark, [feature])).first()
    assert (repaired.repair_method, repaired.geometry_wkb) == (
        "vertices_reordered",
        wkb([[circle + circle[:1]]]),
    )


def test_repair_recovers_intended_area(spark):
    sqkm_per_square_degree = 111.32**2
    cases = [
        ([[SQUARE]], None, None, 16),
        ([[SQUARE[:-1]]], None, "rings_tidied", 16),
        (
            [[[(0, 0), (math.nan, 0), *SQUARE[1:]], [(1, 1), (2, 2), (1, 1)]]],
            None,
            "rings_tidied",
            16,
        ),
        ([[BOW_TIE]], None, "vertices_reordered", 16),
        ([[BOW_TIE]], 8 * sqkm_per_square_degree, "overlaps_dissolved", 8),
        ([[SQUARE, box(3, 1, 5, 2)]], None, "overlaps_dissolved", 15),
        ([[SQUARE], [box(3, 1, 5, 2)]], None, "overlaps_dissolved", 17),
        ([[SQUARE, box(5, 5, 6, 6)]], None, "overlaps_dissolved", 16),
        ([[SQUARE], [box(1, 1, 2, 2)]], None, "overlaps_dissolved", 16),
    ]
    unrepairable = [
        None,
        b"\x01",
        wkb([]),
        wkb([[[(0, 0), (1, 0), (3, 0), (0, 0)]]]),
        wkb([[[(0, 0), (1, 1), (0, 0)]]]),
    ]
    features = [
        {"geometry_wkb": wkb(shape), "areasqkm26": declared_area}
        for shape, declared_area, *_ in cases
    ]
    repaired_df = repair_features(
        make_draft_features_df(
            spark, features + [{"geometry_wkb": data} for data in unrepairable]
        )
    )
    rows = repaired_df.orderBy("feature_id").collect()
    for row, (*_, method, area) in zip(rows, cases, strict=False):
        assert (
            brute_force.classify_validity(row.geometry_wkb)
            == row.status_after
            == "valid"
        )
        assert (
            row.repair_method,
            brute_force.area(brute_force.parse_wkb(row.geometry_wkb)),
        ) == (method, area)
    actual = [(row.outcome, row.geometry_wkb) for row in rows[len(cases) :]]
    assert actual == [("unrepairable", data) for data in unrepairable]


def test_sample_repairs_are_valid_and_preserve_valid_features(spark, sample):
    data_dir, features = sample
    actual = collect_by_key(queries.repair_geometries(spark, data_dir), "feature_id")
    assert set(actual) == set(features)
    for key, row in actual.items():
        if row.outcome == "repaired":
            assert (
                brute_force.classify_validity(bytes.fromhex(row.geometry_hex))
                == "valid"
            )
        elif row.outcome == "unchanged":
            assert bytes.fromhex(row.geometry_hex) == features[key]["geometry_wkb"]
        else:
            shape = brute_force.parse_wkb(features[key]["geometry_wkb"] or b"") or []
            assert brute_force.area(filter(None, shape)) == 0


def test_classifies_releases_by_repairability(spark):
    valid = {"geometry_wkb": wkb([[SQUARE]])}
    self_intersecting = {"geometry_wkb": wkb([[BOW_TIE]])}
    releases = [
        [valid, self_intersecting | {"ste_code26": "2"}],
        [valid, self_intersecting],
        [self_intersecting | {"epsg": None}, {"geometry_wkb": b""}],
    ]
    features = [
        feature | {"release_id": release_id}
        for release_id, release in enumerate(releases)
        for feature in release
    ]
    assert sorted(
        map(
            tuple,
            assess_release_repairability(
                make_draft_features_df(spark, features), "1"
            ).collect(),
        )
    ) == [
        (0, 1, 0, "", "publishable"),
        (1, 2, 1, "", "publishable_after_repair"),
        (2, 2, 1, "wrong_crs,invalid_geometry", "rejected"),
    ]
