"""Estimate the locations of postcodes, localities and councils, and flag records with inconsistent coordinates.

Each place has a centre and a radius. Both are medians, so they are robust to the outliers being detected.
A postcode or council may span several distant towns, so each place also has a *footprint*: the grid cells where its
records cluster. Positions are deduplicated so that a default point shared by many records cannot form a cluster.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame

from ampatlas.functions.expressions import (
    with_columns_no_pushdown,
    let_binding,
    aliased_columns,
)
from ampatlas.functions.projection import albers
from ampatlas.functions.text import extract_first_group
from ampatlas.models.medians import quantile_from_counts
from ampatlas.operators.crs import project_points
from ampatlas.operators.joins import skew_safe_left_join
from ampatlas.session import checkpoint

PLACE_TYPES = ("postcode", "locality", "council")

# Minimum number of distinct positions required to fit a place.
MIN_POSITIONS = 3

# A position outside the footprint is far from a place if its distance exceeds this many radii plus the margin.
RADIUS_MULTIPLIER = 5
MARGIN_M = 10_000

# A cell is in the footprint if its 3x3 neighbourhood holds at least `MIN_POSITIONS` and this share of the place's
# positions. This limits a footprint to 9 / FOOTPRINT_MIN_SHARE cells.
FOOTPRINT_CELL_M = 12_000
FOOTPRINT_MIN_SHARE = 0.02

# Positions are binned to this size to bound the number of distinct values, even for the largest place.
_BIN_M = 500

# The locality follows a comma or street type and ends the address, apart from an optional state, postcode and country.
_ADDRESS_TAIL = r"(?:,? [A-Z]{2,3})?(?:,? ?\d{4})?(?:,? (?i:Australia))?\z"
_STREET_TYPES = "Street|St|Road|Rd|Avenue|Ave|Drive|Dr|Highway|Hwy|Lane|Parade"
_LOCALITY = rf"(?:\A|, ?| (?:{_STREET_TYPES}) )([^,0-9]+?){_ADDRESS_TAIL}"

# Possible coordinate entry errors, each mapped to the corrected (longitude, latitude).
_COORDINATE_CORRECTIONS = {
    "latitude_sign": ("longitude", "-latitude"),
    "longitude_sign": ("-longitude", "latitude"),
    "both_signs": ("-longitude", "-latitude"),
    "swapped_axes": ("latitude", "longitude"),
}


def _ascii_lower(text: str) -> str:
    return f"translate({text}, '{ascii_uppercase}', '{ascii_lowercase}')"


def extract_places(cleaned: DataFrame) -> DataFrame:
    """Return each assigned record's position and the `postcode`, `locality` and `council` from its text fields."""
    place_columns = aliased_columns(
        postcode="ifnull(address_postcode, postcode)",
        locality=_ascii_lower(extract_first_group("station_address", _LOCALITY)),
        council=_ascii_lower("nullif(lga_name, '')"),
    )
    return cleaned.select(
        "record_id",
        "sa4_code",
        "latitude",
        "longitude",
        "coordinate_invalid",
        *place_columns,
    )


def _cell_id(x: str, y: str, x_offset: str = "0", y_offset: str = "0") -> str:
    """Build SQL for the ID of the grid cell at the given cell offset from the one containing (x, y)."""
    return f"(floor({x} / {FOOTPRINT_CELL_M}) + {x_offset}) * 100000 + floor({y} / {FOOTPRINT_CELL_M}) + {y_offset}"


def _count_positions(records: DataFrame) -> DataFrame:
    """Count distinct positions per place and (x, y) bin, excluding records without a region."""
    place_structs = ", ".join(
        f"named_struct('kind', '{kind}', 'name', {kind})" for kind in PLACE_TYPES
    )
    return (
        project_points(records.filter("sa4_code IS NOT NULL"))
        .selectExpr("x_m", "y_m", f"explode(array({place_structs})) AS place")
        .filter("place.name IS NOT NULL")
        .distinct()
        .groupBy(
            "place",
            *aliased_columns(
                x=f"rint(x_m / {_BIN_M}) * {_BIN_M}",
                y=f"rint(y_m / {_BIN_M}) * {_BIN_M}",
            ),
        )
        .count()
    )


def _compute_centres(bins: DataFrame) -> DataFrame:
    by_axis = bins.unpivot(["place", "count"], ["x", "y"], "axis", "value")
    counts = by_axis.groupBy("place", "axis", "value").agg(
        *aliased_columns(count="sum(count)")
    )
    medians = quantile_from_counts(counts, ["place", "axis"])
    return medians.groupBy(*aliased_columns(lookup_key="place")).agg(
        *aliased_columns(
            positions="max(support)",
            centre_x="max(if(axis = 'x', value, NULL))",
            centre_y="max(if(axis = 'y', value, NULL))",
        )
    )


def _compute_radii(bins: DataFrame) -> DataFrame:
    group_keys = ["place", "centre_x", "centre_y"]
    distance = f"ceil(hypot(x - centre_x, y - centre_y) / {_BIN_M}) * {_BIN_M}"
    counts = bins.groupBy(*group_keys, *aliased_columns(value=distance)).agg(
        *aliased_columns(count="sum(count)")
    )
    return quantile_from_counts(counts, group_keys).selectExpr(
        *group_keys, "support AS positions", "value AS radius_m"
    )


def _compute_footprints(bins: DataFrame) -> DataFrame:
    cells = bins.groupBy(
        "place", "positions", *aliased_columns(cell=_cell_id("x", "y"))
    ).agg(*aliased_columns(x="min(x)", y="min(y)", count="sum(count)"))
    return (
        cells.selectExpr(
            "*", "explode(array(-1, 0, 1)) AS east", "explode(array(-1, 0, 1)) AS north"
        )
        .groupBy(
            "place",
            "positions",
            *aliased_columns(home=_cell_id("x", "y", "east", "north")),
        )
        .agg(*aliased_columns(nearby="sum(count)"))
        .filter(
            f"nearby >= greatest({MIN_POSITIONS}, {FOOTPRINT_MIN_SHARE} * positions)"
        )
        .groupBy("place")
        .agg(*aliased_columns(homes="collect_list(home)"))
    )


def fit_places(records: DataFrame) -> DataFrame:
    """Estimate the centre (`centre_x`, `centre_y`), `radius_m` and footprint cells (`homes`) of each place."""
    bins = checkpoint(_count_positions(records))
    with_centres = skew_safe_left_join(
        bins, "place", _compute_centres(bins), ["x", "y"]
    ).filter(f"positions >= {MIN_POSITIONS}")
    return (
        _compute_radii(with_centres)
        .join(_compute_footprints(with_centres), "place", "left")
        .selectExpr("place.*", "* EXCEPT (place)")
    )


def _distance(kind: str, x: str, y: str) -> str:
    return f"hypot({x} - {kind}_place.centre_x, {y} - {kind}_place.centre_y)"


def _count_votes(x: str, y: str) -> tuple[str, str]:
    """Build SQL counting a record's places whose footprint contains (x, y), and those far from (x, y)."""
    footprint_votes, far_votes = [], []
    for kind in PLACE_TYPES:
        in_footprint = (
            f"ifnull(array_contains({kind}_place.homes, {_cell_id(x, y)}), false)"
        )
        is_distant = f"ifnull({_distance(kind, x, y)} > {RADIUS_MULTIPLIER} * {kind}_place.radius_m + {MARGIN_M}, false)"
        footprint_votes.append(f"int({in_footprint})")
        far_votes.append(f"int({is_distant} AND NOT {in_footprint})")
    return " + ".join(footprint_votes), " + ".join(far_votes)


def _infer_coordinate_error() -> str:
    corrections = ", ".join(
        f"named_struct('name', '{name}', 'x', {x}, 'y', {y})"
        for name, (x, y) in _COORDINATE_CORRECTIONS.items()
    )
    x, y = albers("slip.x", "slip.y")
    _, far_votes = _count_votes("meant.x", "meant.y")
    is_consistent = let_binding(
        "meant", f"struct({x} AS x, {y} AS y)", f"{far_votes} = 0"
    )
    return f"get(filter(array({corrections}), slip -> abs(slip.x) <= 180 AND abs(slip.y) <= 90 AND {is_consistent}), 0).name"


def flag_misplaced(records: DataFrame, places: DataFrame) -> DataFrame:
    """Validate each record's coordinates against its postcode, locality and council.

    `verdict` is 'misplaced' if the places far from the record outnumber those whose footprint contains it. Otherwise,
    if any place is far, the text is more likely wrong than the position, and the verdict is 'address_conflict'. The
    other verdicts are 'consistent', 'unknown_place' and 'no_coordinates'. `likely_slip` names a sign flip or axis
    swap that would correct a misplaced or invalid position.
    """
    records = project_points(records)
    for kind in PLACE_TYPES:
        lookup = places.filter(f"kind = '{kind}'").selectExpr(
            "name AS lookup_key",
            f"struct(centre_x, centre_y, radius_m, homes) AS {kind}_place",
        )
        records = skew_safe_left_join(records, kind, lookup)
    footprint_votes, far_votes = _count_votes("x_m", "y_m")
    with_votes = with_columns_no_pushdown(
        records,
        places_known=" + ".join(
            f"int({kind}_place IS NOT NULL)" for kind in PLACE_TYPES
        ),
        places_at_home=f"if(coordinate_invalid, 0, {footprint_votes})",
        places_far=f"if(coordinate_invalid, 0, {far_votes})",
    )
    distances_km = {
        kind: f"rint({_distance(kind, 'x_m', 'y_m')}) / 1000" for kind in PLACE_TYPES
    }
    return with_votes.selectExpr(
        "record_id",
        "sa4_code",
        *PLACE_TYPES,
        *(
            f"if(coordinate_invalid, NULL, {distances_km[kind]}) AS {kind}_distance_km"
            for kind in PLACE_TYPES
        ),
        "places_known",
        "places_at_home",
        "places_far",
        """CASE
            WHEN coordinate_invalid THEN 'no_coordinates'
            WHEN places_known = 0 THEN 'unknown_place'
            WHEN places_far > places_at_home THEN 'misplaced'
            WHEN places_far > 0 THEN 'address_conflict'
            ELSE 'consistent' END AS verdict""",
        "verdict = 'misplaced' AS is_misplaced",
        f"if(is_misplaced OR coordinate_invalid AND places_known > 0, {_infer_coordinate_error()}, NULL) AS likely_slip",
    )
