"""Repair invalid boundary polygons with the smallest change that makes them valid.

Geometries that are missing, unparseable or have no area are left unchanged and flagged as unrepairable.
"""

from pyspark.sql import DataFrame

from ampatlas.functions.expressions import (
    with_columns,
    with_columns_no_pushdown,
    double,
    aliased_columns,
)
from ampatlas.functions.numbers import array_sum
from ampatlas.functions.projection import METRES_PER_DEGREE
from ampatlas.operators.boundaries import (
    REGION_CHECKS,
    from_wkb,
    inspect_geometries,
    count_release_violations,
    to_wkb,
)
from ampatlas.operators.joins import skew_safe_left_join
from ampatlas.operators.redrawing import dissolve, clean_rings, uncross_edges
from ampatlas.session import checkpoint

REPAIRABLE_STATUSES = (
    "bad_ring",
    "self_intersection",
    "rings_cross",
    "hole_outside",
    "nested_shell",
)

_REPAIR_KEY = (
    f"if(status IN {REPAIRABLE_STATUSES}, unhex(sha2(geometry_wkb, 256)), NULL)"
)


def _approx_area_sqkm_expr() -> str:
    shoelace_term = "(v.x - ring[0].x) * (ring[least(i + 1, size(ring) - 1)].y - ring[greatest(i - 1, 0)].y)"
    ring_area = f"abs({array_sum(f'transform(ring, (v, i) -> {shoelace_term})')}) / 2"
    polygon_area = array_sum(
        f"transform(rings, (ring, place) -> if(place = 0, 1, -1) * {ring_area})"
    )
    square_degrees = array_sum(f"transform(geometry, rings -> {polygon_area})")
    return f"{square_degrees} * cos(radians(geometry[0][0][0].y)) * {double((METRES_PER_DEGREE / 1000) ** 2)}"


def _validate_shapes(shapes: DataFrame) -> DataFrame:
    inspected = inspect_geometries(
        with_columns_no_pushdown(shapes, geometry_wkb=to_wkb("geometry"))
    )
    return checkpoint(inspected.select("shape", "geometry", "geometry_wkb", "status"))


def _build_repair_candidates(inspected: DataFrame) -> DataFrame:
    """Return up to two valid repair candidates (`readings`) for each distinct repairable geometry."""
    repairable = (
        inspected.filter(f"status IN {REPAIRABLE_STATUSES}")
        .select(*aliased_columns(shape=_REPAIR_KEY), "geometry_wkb")
        .distinct()
    )
    cleaned = _validate_shapes(
        clean_rings(
            with_columns_no_pushdown(repairable, geometry=from_wkb("geometry_wkb"))
        )
    )
    uncrossed = _validate_shapes(
        uncross_edges(cleaned.filter("status = 'self_intersection'"))
    )
    candidates = with_columns(
        cleaned, method="if(status = 'valid', 'rings_tidied', 'overlaps_dissolved')"
    ).union(with_columns(uncrossed, method="'vertices_reordered'"))
    candidates = with_columns(candidates, shape="struct(shape AS digest, method)").drop(
        "method"
    )
    valid = candidates.union(
        _validate_shapes(dissolve(candidates.filter("status != 'valid'")))
    ).filter("status = 'valid'")
    candidate_struct = (
        f"struct(shape.method, {_approx_area_sqkm_expr()} AS sqkm, geometry_wkb AS wkb)"
    )
    return valid.groupBy(*aliased_columns(lookup_key="shape.digest")).agg(
        *aliased_columns(readings=f"collect_list({candidate_struct})")
    )


def repair_features(features: DataFrame) -> DataFrame:
    """Replace `geometry_wkb` where a repair succeeds. Valid and unrepairable features keep their original WKB.

    Adds `status_before`, `status_after`, `outcome` ('unchanged', 'repaired' or 'unrepairable') and `repair_method`:

    * `rings_tidied`: rings were closed, and non-finite vertices and degenerate rings were dropped.
    * `vertices_reordered`: the vertices of a self-intersecting ring were reordered.
    * `overlaps_dissolved`: loops were separated, overlapping shells merged, and holes clipped to their shell.
    """
    inspected = checkpoint(inspect_geometries(features))
    # A self-intersecting ring may have misordered vertices or be several polygons. Disambiguate by the declared area.
    area_error = "if(areasqkm26 > 0, abs(one.sqkm - areasqkm26), 0)"
    ranking_struct = f"struct({area_error}, one.method != 'vertices_reordered', one.method AS method, one.wkb AS wkb)"
    with_candidates = skew_safe_left_join(
        inspected, _REPAIR_KEY, _build_repair_candidates(inspected), ["feature_id"]
    )
    return with_columns(
        with_columns(
            with_candidates,
            repair=f"array_min(transform(readings, one -> {ranking_struct}))",
        ),
        geometry_wkb="ifnull(repair.wkb, geometry_wkb)",
        status_before="status",
        status_after="if(repair.wkb IS NULL, status, 'valid')",
        outcome="if(status = 'valid', 'unchanged', if(repair.wkb IS NULL, 'unrepairable', 'repaired'))",
        repair_method="repair.method",
    ).drop("readings", "repair", "status", "geometry_type", "vertex_count")


def assess_release_repairability(features: DataFrame, state: str) -> DataFrame:
    """Return each release's `outlook` and the `failed_checks` that remain after repair.

    `outlook` is 'publishable' (no repair needed), 'publishable_after_repair' or 'rejected'.
    """
    repaired = repair_features(features).withColumnRenamed("status_after", "status")
    failed_checks = ", ".join(
        f"if({check} > 0, '{check}', NULL)" for check in REGION_CHECKS
    )
    return count_release_violations(
        repaired, state, repaired_count="outcome = 'repaired'"
    ).selectExpr(
        "release_id",
        "region_count",
        "repaired_count",
        f"concat_ws(',', {failed_checks}) AS failed_checks",
        """CASE
            WHEN failed_checks != '' THEN 'rejected'
            WHEN repaired_count > 0 THEN 'publishable_after_repair'
            ELSE 'publishable' END AS outlook""",
    )
