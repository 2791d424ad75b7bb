"""Test point-in-polygon, fallback and nearest-neighbour joins against brute-force reference implementations."""

import math
import random
import struct
from itertools import product

import pytest

from ampatlas.functions.planar import point_wkb_hex, point_wkt
from ampatlas.operators.checks import CheckFailed
from ampatlas.operators.cleaning import parse_charger_type, parse_coordinates
from ampatlas.operators.containment import count_locations_in_features
from ampatlas.operators.crs import GDA94, make_points, project_points
from ampatlas.operators.nearest import add_nearest_distance, find_nearest_regions
from ampatlas.operators.regions import (
    RegionIndex,
    join_intersects,
    filter_regions_with_geometry,
    sweep_tolerances,
)
from tests import brute_force
from tests.builders import (
    at,
    box,
    make_draft_features_df,
    positions,
    regions,
    register,
    values,
    wkb,
)

TWO_BOXES = {
    "101": [[box(151.00, -34.00, 151.01, -33.99)]],
    "102": [[box(151.02, -34.00, 151.03, -33.99)]],
}


def make_star_ring(rng, x, y, radius, num_vertices):
    """Return a random concave ring with no self-intersections."""
    polar_coords = [
        (math.tau * (i + rng.random() / 2) / num_vertices, radius * rng.uniform(0.4, 1))
        for i in range(num_vertices)
    ]
    ring = [
        (x + distance * math.cos(angle), y + distance * math.sin(angle))
        for angle, distance in polar_coords
    ]
    return [*ring, ring[0]]


def make_edge_case_shapes():
    """Return shapes with shared boundaries, an enclave, an island in a hole, an overlap and grid-aligned edges."""
    rng = random.Random(1)
    return {
        "101": [
            [
                box(148, -32, 149, -31),
                box(148.25, -31.75, 148.5, -31.5),
                box(148.625, -31.375, 148.875, -31.125),
            ]
        ],
        "102": [
            [box(149, -32, 150, -31)[::-1]],
            [box(148.6875, -31.3125, 148.75, -31.25)],
        ],
        "103": [[box(148.25, -31.75, 148.5, -31.5)]],
        "104": [
            [
                [
                    (149.875, -31.5),
                    (150.5, -32.125),
                    (151, -31.5),
                    (150.5, -31.625),
                    (150.5, -31),
                    (149.875, -31.5),
                ]
            ]
        ],
        "105": [
            [
                make_star_ring(rng, 149, -33, 0.8, 90),
                make_star_ring(rng, 149, -33, 0.2, 12),
            ]
        ],
    }


def make_edge_case_points(shapes):
    rng = random.Random(2)
    grid_points = list(
        product(
            [147.875 + i / 8 for i in range(27)], [-32.25 + i / 8 for i in range(12)]
        )
    )
    vertices = [
        start for shape in shapes.values() for start, _ in brute_force.get_edges(shape)
    ]
    jittered_points = [
        (x + rng.uniform(-1e-4, 1e-4), y + rng.uniform(-1e-4, 1e-4))
        for x, y in vertices + grid_points[::3]
    ]
    random_points = [(rng.uniform(148, 150), rng.uniform(-34, -32)) for _ in range(150)]
    vertex_latitude_points = [(rng.uniform(148, 150), y) for _, y in vertices]
    near_edge_midpoints = [(148.5, -31 + 3e-4), (148.5, -32 - 3e-4)]
    return (
        grid_points
        + vertices
        + jittered_points
        + random_points
        + vertex_latitude_points
        + near_edge_midpoints
        + [(0, 0), (-170, 80)]
    )


def test_projection_has_expected_origin_and_preserves_area(spark):
    points = [(132, 0), *box(140, -30.01, 140.01, -30), (-170, 45), (180, -90)]
    actual = values(project_points(positions(spark, points)), "x_m", "y_m")
    assert actual[0] == pytest.approx((0, 0), abs=1e-6)
    assert actual == [
        pytest.approx(brute_force.project(*point), abs=1e-6) for point in points
    ]
    # At 30 degrees from the equator, one degree spans 96,486 m in longitude and 110,852 m in latitude.
    assert brute_force.area([[actual[1:6]]]) == pytest.approx(
        964.86 * 1108.52, rel=1e-4
    )


def test_point_serialisation_is_lossless(spark):
    points = [(151.2093, -33.8688), (0, 0), (-1e-7, 5e-324), (180, -90)]
    serialised_df = positions(spark, points).selectExpr(
        "record_id",
        f"{point_wkb_hex('longitude', 'latitude')} AS hex",
        f"{point_wkt('longitude', 'latitude')} AS text",
    )
    for point, (wkb_hex, wkt) in zip(
        points, values(serialised_df, "hex", "text"), strict=True
    ):
        assert bytes.fromhex(wkb_hex) == struct.pack("<BIdd", 1, 1, *point)
        assert (
            tuple(map(float, wkt.removeprefix("POINT (").removesuffix(")").split()))
            == point
        )


@pytest.mark.parametrize(
    ("tolerance", "near_miss"),
    [
        (10, ("101", "nearest_fallback", 1.838, None)),
        (0.1, (None, None, None, "too_far")),
    ],
)
def test_unmatched_point_falls_back_to_nearest_region_within_tolerance(
    spark, tolerance, near_miss
):
    points_df = positions(
        spark,
        [(151.005, -33.995), (151.025, -33.995), (151.01002, -33.995), (151, -95)],
    )
    assigned_df = RegionIndex(regions(spark, TWO_BOXES), tolerance).assign(points_df)
    assert values(
        assigned_df,
        "sa4_code",
        "sa4_match_method",
        "sa4_match_distance_m",
        "reject_reason",
    ) == [
        ("101", "within", None, None),
        ("102", "within", None, None),
        near_miss,
        (None, None, None, "invalid_coordinates"),
    ]


def test_assignment_matches_brute_force(spark, either_join):
    shapes = make_edge_case_shapes()
    points = make_edge_case_points(shapes)
    assigned_df = RegionIndex(regions(spark, shapes)).assign(positions(spark, points))
    expected = [brute_force.assign(shapes, point) for point in points]
    assert {reason for *_, reason in expected} == {None, "overlap", "tie", "too_far"}
    assert (
        values(assigned_df, "sa4_code", "sa4_match_method", "reject_reason") == expected
    )


@pytest.mark.parametrize("cell_degrees", [1 / 64, 1 / 8, 1, 64])
def test_containment_is_independent_of_cell_size(spark, monkeypatch, cell_degrees):
    monkeypatch.setattr(RegionIndex, "_measure", lambda _: (1, cell_degrees))
    shapes = make_edge_case_shapes()
    points = make_edge_case_points(shapes)
    index = RegionIndex(regions(spark, shapes))
    actual = values(
        join_intersects(index.points_of(positions(spark, points)), index),
        "record_id",
        "sa4_code",
        "on_boundary",
    )
    expected = []
    for record_id, point in enumerate(points, 1):
        relations = {
            code: brute_force.place(shape, point) for code, shape in shapes.items()
        }
        matches = [
            (record_id, code, relation == "on")
            for code, relation in relations.items()
            if relation != "out"
        ]
        expected += matches or [(record_id, None, None)]
    assert sorted(actual) == expected


def test_nearest_regions_match_brute_force(spark, either_join):
    shapes = make_edge_case_shapes()
    points = make_edge_case_points(shapes)
    nearest_df = find_nearest_regions(
        positions(spark, points), RegionIndex(regions(spark, shapes))
    )
    expected = []
    for record_id, point in enumerate(points, 1):
        if all(brute_force.place(shape, point) != "in" for shape in shapes.values()):
            distances_m = {
                code: brute_force.distance_to_shape_metres(shape, point)
                for code, shape in shapes.items()
            }
            tied_codes = [
                code
                for code in distances_m
                if distances_m[code] - min(distances_m.values()) <= 0.001
            ]
            expected.append(
                (
                    record_id,
                    min(tied_codes),
                    pytest.approx(min(distances_m.values()), abs=0.00051),
                    len(tied_codes),
                )
            )
    assert (
        values(nearest_df, "record_id", "sa4_code", "distance_m", "tied_regions")
        == expected
    )


def test_nearest_neighbour_is_exact_among_clusters_and_outliers(spark, either_join):
    rng = random.Random(3)

    def make_random_points(points_per_cluster):
        return [
            (149 + rng.gauss(0, stddev), -31 + rng.gauss(0, stddev))
            for stddev in (1e-4, 0.02, 3)
            for _ in range(points_per_cluster)
        ]

    dc_points = make_random_points(100)
    ac_points = [*make_random_points(100), *[dc_points[0]] * 150, (0, 0)]
    rows = [at(*point, charger_type="AC") for point in ac_points] + [
        at(*point, charger_type="DC") for point in dc_points
    ]
    distances_df = add_nearest_distance(
        parse_coordinates(register(spark, rows)),
        "charger_type = 'AC'",
        "charger_type = 'DC'",
    )
    targets = [brute_force.project(*point) for point in dc_points]
    expected = [
        min(math.dist(origin, target) for target in targets)
        for origin in (brute_force.project(*p) for p in ac_points)
    ]
    assert values(distances_df, "distance_m") == pytest.approx(expected, abs=0.00051)


def test_distance_is_null_without_any_destination(spark):
    assert values(
        add_nearest_distance(positions(spark, [(149, -31)]), "true", "false"),
        "distance_m",
    ) == [None]


def test_tolerance_sweep_returns_one_row_per_tolerance(spark):
    points = [(151.01002, -33.995), (151.0199, -33.995), (152, -33), (151.005, -33.995)]
    for input_points, expected in (
        (points, [(0, 3, 0), (1, 2, 1), (2, 1, 2)]),
        (points[3:], [(0, 0, 0)] * 3),
    ):
        sweep_df = sweep_tolerances(
            positions(spark, input_points), regions(spark, TWO_BOXES), [10, 200, 1000]
        )
        assert (
            values(
                sweep_df,
                "recovered",
                "too_far",
                "regions_gaining",
                order="tolerance_cm",
            )
            == expected
        )


def test_many_overlapping_features_match_brute_force(spark, either_join):
    rng = random.Random(4)
    shapes = [
        [
            [
                make_star_ring(
                    rng, 149 + rng.gauss(0, size), -33 + rng.gauss(0, size), size, 12
                )
            ]
        ]
        for size in (0.01, 0.1, 2) * 5
    ]
    shapes += [
        *make_edge_case_shapes().values(),
        shapes[0],
        shapes[0],
        [[box(10, 10, 11, 11)]],
    ]
    points = [
        (149 + rng.gauss(0, stddev), -33 + rng.gauss(0, stddev))
        for stddev in (0.01, 0.1, 1) * 80
    ]
    points += [(148.5, -31.25)] * 100 + [(148, -31.5), (148.25, -31.75)]
    rows = [
        at(*point, charger_type="DC" if i % 4 == 0 else "AC")
        for i, point in enumerate(points)
    ]
    locations_df = parse_charger_type(parse_coordinates(register(spark, [*rows, {}])))
    counts_df = count_locations_in_features(
        locations_df,
        make_draft_features_df(
            spark, [{"geometry_wkb": wkb(shape)} for shape in shapes]
        ),
    )
    containment_masks = [
        [brute_force.place(shape, point) == "in" for point in points]
        for shape in shapes
    ]
    actual = values(
        counts_df, "location_count", "existing_dc_count", order="feature_id"
    )
    assert actual == [(sum(mask), sum(mask[::4])) for mask in containment_masks]


def test_points_are_rejected_as_too_far_without_regions(spark):
    empty_regions_df = filter_regions_with_geometry(
        regions(spark, {"197": None, "198": [], "199": [[]], "201": TWO_BOXES["101"]}),
        "1",
    )
    assert values(
        RegionIndex(empty_regions_df).assign(positions(spark, [(151.005, -33.995)])),
        "reject_reason",
    ) == ["too_far"]


def test_rejects_missing_mismatched_or_unsupported_crs(spark):
    points_df = positions(spark, [(151.005, -33.995)])
    with pytest.raises(CheckFailed, match="missing_crs"):
        RegionIndex(regions(spark, TWO_BOXES, epsg=None))
    with pytest.raises(CheckFailed, match="crs_mismatch"):
        RegionIndex(regions(spark, TWO_BOXES)).locate(make_points(points_df))
    with pytest.raises(CheckFailed, match="unsupported_crs"):
        RegionIndex(regions(spark, TWO_BOXES, epsg=GDA94)).assign(points_df)
