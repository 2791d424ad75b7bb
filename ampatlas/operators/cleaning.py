"""Clean the raw register. Suspect values are flagged, and rows are never dropped.

Each step reads raw columns and adds or replaces cleaned ones, so steps can be chained with `DataFrame.transform`.
All steps except the outlier and duplicate flags are row-level, so they also work on streaming DataFrames.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from ampatlas.functions.expressions import (
    with_columns,
    with_layered_columns,
    with_columns_no_pushdown,
    double,
    literal,
    aliased_columns,
)
from ampatlas.functions.numbers import finite_or_null, to_number, to_whole_number
from ampatlas.functions.text import (
    extract_first_group,
    contains_pattern,
    equals_word,
    normalise_whitespace,
)
from ampatlas.operators.checks import require_columns
from ampatlas.operators.duplicates import (
    flag_duplicates,
    flag_solitary,
    sift_positions,
    take_census,
)
from ampatlas.operators.joins import RECORD_ID, SizedTable, skew_safe_left_join, measure
from ampatlas.operators.quantiles import exact_quantiles
from ampatlas.schemas import REGISTER_HEADERS, SILVER_COLUMNS, SOURCE_COLUMNS
from ampatlas.session import checkpoint, run_concurrently

# Patterns for normalised addresses and power ratings. Digits and word boundaries are ASCII.
LOCALITY_ONLY = r"\A[A-Za-z .'-]+,\s*\d{4}\z"
STATED_POSTCODE = r"(\d{4})"
# The greedy leading `.*` makes the search start from the end, where the postcode appears.
ADDRESS_POSTCODE = r"(?s)\A.*(\d(?<!\w\d)\d\d\d)(?:,\s*Australia)?\s*\z"
SIMPLE_RATING = r"(?i)\A(\d+(?:\.\d+)?)\s*(?:kW)?\z"
COMPOUND_RATING = r"(?i)\d\s*x\s*\d+\s*kW"
POWER_FIGURE = r"(?i)(?<!\d)(\d+(?:\.\d+)?)\s*kW"

# Misspelt operator labels and their correct form.
OPERATOR_SPELLINGS = {"Non-Networked": "Non-networked"}

# A plug count is an outlier if it lies more than this many interquartile ranges above the upper quartile.
OUTLIER_IQR_MULTIPLIER = 1.5

# Fast path: most type labels match exactly and need no regex.
_IS_EXACT_TYPE = "charger_type IN ('AC', 'DC')"
_POWER_FIGURES = f"cast(regexp_extract_all(charger_rating, {literal(POWER_FIGURE)}) AS array<double>)"

_COORDINATES = {"latitude": to_number("latitude"), "longitude": to_number("longitude")}

# Row-level steps, defined as layers for `with_layered_columns`.
_OBJECT_ID = [{"source_object_id": to_whole_number("objectid")}]
_OPERATOR = [{"operator_raw": "operator", "operator": normalise_whitespace("operator")}]
_ADDRESS = [
    {"station_address": f"btrim({normalise_whitespace('station_address')}, ', ')"},
    {"address_needs_review": contains_pattern("station_address", LOCALITY_ONLY)},
]
_NAMES = [
    {
        "station_name": normalise_whitespace("station_name"),
        "source": normalise_whitespace("source"),
        "lga_name": normalise_whitespace("lganame"),
        "lga_name_raw": "lganame",
    }
]
_POSTCODES = [
    {
        "postcode_raw": "pcode",
        "postcode": extract_first_group("pcode", STATED_POSTCODE),
    },
    {"address_postcode": extract_first_group("station_address", ADDRESS_POSTCODE)},
    {"postcode_conflict": "ifnull(postcode != address_postcode, false)"},
]
_CHARGER_TYPE = [
    {
        "charger_type_raw": "charger_type",
        "charger_type": f"""CASE
            WHEN {_IS_EXACT_TYPE} THEN charger_type
            WHEN {equals_word("charger_type", "AC")} THEN 'AC'
            WHEN {equals_word("charger_type", "DC")} THEN 'DC' END""",
        "is_upcoming": f"NOT {_IS_EXACT_TYPE} AND {equals_word('charger_type', 'UPCOMING')}",
    }
]
_RATING = [
    {
        "charger_rating_raw": "charger_rating",
        "charger_rating": normalise_whitespace("charger_rating"),
    },
    {
        "charger_power_kw": finite_or_null(
            f"try_cast({extract_first_group('charger_rating', SIMPLE_RATING)} AS double)"
        ),
        "charger_rating_is_complex": contains_pattern(
            "charger_rating", COMPOUND_RATING
        ),
    },
    {
        "charger_power_min_kw": f"if(charger_rating_is_complex, array_min({_POWER_FIGURES}), NULL)",
        "charger_power_max_kw": f"if(charger_rating_is_complex, array_max({_POWER_FIGURES}), NULL)",
        "charger_rating_needs_review": (
            "charger_rating_raw IS NOT NULL AND charger_power_kw IS NULL AND NOT charger_rating_is_complex"
        ),
    },
]
_PLUG_COUNT = [
    {"number_of_plugs": to_whole_number("number_of_plugs")},
    {
        "number_of_plugs": "if(number_of_plugs > 0, number_of_plugs, NULL)",
        "number_of_plugs_invalid": "ifnull(number_of_plugs <= 0, true)",
    },
]


def rename_raw_columns(frame: DataFrame) -> DataFrame:
    """Rename CSV header columns to match the raw table schema. Missing columns are ignored."""
    present = set(frame.columns)
    return frame.withColumnsRenamed(
        {header: header.lower() for header in REGISTER_HEADERS if header in present}
    )


def clean_addresses(frame: DataFrame) -> DataFrame:
    """Normalise address whitespace, strip leading and trailing commas, and flag locality-only addresses."""
    return with_layered_columns(frame, _ADDRESS)


def clean_text_fields(frame: DataFrame) -> DataFrame:
    """Clean the address and normalise whitespace in the station name, source and council."""
    return with_layered_columns(clean_addresses(frame), _NAMES)


def parse_postcodes(frame: DataFrame) -> DataFrame:
    """Extract postcodes from `pcode` and the end of the cleaned address. Conflicts are flagged, not resolved."""
    return with_layered_columns(frame, _POSTCODES)


def parse_charger_type(frame: DataFrame) -> DataFrame:
    """Split the source's type field into a technology (AC, DC or null) and the status `is_upcoming`."""
    return with_layered_columns(frame, _CHARGER_TYPE)


def parse_ratings(frame: DataFrame) -> DataFrame:
    """Parse '22 kW' as a single value and '2x150kW & 2x60kW' as a range. Other formats are flagged for review."""
    return with_layered_columns(frame, _RATING)


def parse_plug_counts(frame: DataFrame) -> DataFrame:
    """Parse plug counts. Values that are not positive integers are set to null and flagged."""
    return with_layered_columns(frame, _PLUG_COUNT)


def _plug_outlier_expr(frame: DataFrame, counts: DataFrame | None = None) -> str:
    q1, q3 = exact_quantiles(frame, "number_of_plugs", (0.25, 0.75), counts=counts)
    upper_fence = (
        "NULL" if q3 is None else double(q3 + OUTLIER_IQR_MULTIPLIER * (q3 - q1))
    )
    return f"ifnull(number_of_plugs > {upper_fence}, false)"


def flag_plug_outliers(frame: DataFrame) -> DataFrame:
    """Flag parsed plug counts above the table's upper IQR fence. Computing the fence scans that one column."""
    return with_columns(frame, number_of_plugs_high_outlier=_plug_outlier_expr(frame))


def parse_coordinates(frame: DataFrame) -> DataFrame:
    """Parse coordinates and flag those that are missing, out of range or outside the south-eastern quadrant."""
    return _flag_coordinates(with_columns_no_pushdown(frame, **_COORDINATES))


def _flag_coordinates(parsed: DataFrame) -> DataFrame:
    return with_columns(
        parsed,
        coordinate_invalid="NOT ifnull(abs(latitude) <= 90 AND abs(longitude) <= 180, false)",
        coordinate_direction_suspicious="ifnull(latitude >= 0 OR longitude <= 0, false)",
    )


def normalise_operator_labels(frame: DataFrame) -> DataFrame:
    """Normalise whitespace in the operator label, keeping the original as `operator_raw`."""
    return with_layered_columns(frame, _OPERATOR)


def correct_spellings(
    frame: DataFrame, spellings: Mapping[str, str] = OPERATOR_SPELLINGS
) -> DataFrame:
    """Replace known misspellings in normalised operator labels."""
    return frame.replace(dict(spellings), subset=["operator"]) if spellings else frame


def _build_alias_lookup(aliases: DataFrame) -> SizedTable:
    return measure(
        aliases.selectExpr(
            "operator_alias AS lookup_key", "standard_name AS operator_standardised"
        )
    )


def _apply_aliases(
    frame: DataFrame, alias_lookup: SizedTable, row_id: Sequence[str]
) -> DataFrame:
    joined = skew_safe_left_join(
        correct_spellings(frame), "operator", alias_lookup, row_id
    )
    return with_columns(
        joined, operator_standardised="ifnull(operator_standardised, operator)"
    )


def standardise_operators(
    frame: DataFrame, aliases: DataFrame, row_id: Sequence[str] = RECORD_ID
) -> DataFrame:
    """Correct misspelt normalised labels, then apply aliases non-recursively to produce `operator_standardised`."""
    return _apply_aliases(frame, _build_alias_lookup(aliases), row_id)


def parse_equipment(frame: DataFrame) -> DataFrame:
    """Parse the equipment fields: operator, type, status, power and plug count."""
    return parse_plug_counts(
        parse_ratings(parse_charger_type(normalise_operator_labels(frame)))
    )


def _clean_non_coordinate_fields(frame: DataFrame) -> DataFrame:
    steps = (
        _OBJECT_ID,
        _ADDRESS,
        _NAMES,
        _POSTCODES,
        _OPERATOR,
        _CHARGER_TYPE,
        _RATING,
        _PLUG_COUNT,
    )
    return with_layered_columns(frame, *steps)


def clean_rows(frame: DataFrame) -> DataFrame:
    """Apply all row-level cleaning steps."""
    return _clean_non_coordinate_fields(parse_coordinates(frame))


def _clean_in_two_scans(raw: DataFrame, row_id: Sequence[str]) -> tuple[DataFrame, int]:
    cleaned = clean_rows(raw)
    stats = take_census(cleaned)
    flagged, is_outlier = run_concurrently(
        raw.sparkSession,
        lambda: flag_duplicates(cleaned, row_id, stats),
        lambda: _plug_outlier_expr(cleaned, stats.frame),
    )
    return with_columns(flagged, number_of_plugs_high_outlier=is_outlier), stats.weight


def _clean_materialised(raw: DataFrame, row_id: Sequence[str]) -> tuple[DataFrame, int]:
    def clean_and_flag_duplicates() -> DataFrame:
        # The split pushes no filter down, so skip `with_columns_no_pushdown` and decode other columns only for kept rows.
        with_coordinates = _flag_coordinates(with_columns(raw, **_COORDINATES))
        candidates, unique_records = map(
            _clean_non_coordinate_fields, sift_positions(with_coordinates)
        )
        return flag_solitary(unique_records).unionByName(
            flag_duplicates(checkpoint(candidates), row_id)
        )

    def compute_plug_stats() -> tuple[str, int]:
        counts = measure(
            parse_plug_counts(
                raw.groupBy("number_of_plugs").agg(*aliased_columns(records="count(*)"))
            ),
            "records",
        )
        return _plug_outlier_expr(parse_plug_counts(raw), counts.frame), counts.weight

    flagged, (is_outlier, raw_count) = run_concurrently(
        raw.sparkSession, clean_and_flag_duplicates, compute_plug_stats
    )
    return with_columns(flagged, number_of_plugs_high_outlier=is_outlier), raw_count


def clean_and_count(
    raw: DataFrame,
    aliases: DataFrame,
    row_id: Sequence[str] = RECORD_ID,
    stored: bool = False,
) -> tuple[DataFrame, int]:
    """Return the Silver table (see `clean_register`) and the raw row count.

    By default the input is assumed to be expensive to compute, such as decoded files. It is scanned once eagerly and
    once to build the table, and a large register is fully shuffled. Set `stored` if `raw` is cheap to re-read:
    positions and plug counts are then scanned separately, and only records that may share a position are shuffled.
    """
    raw, required_columns = rename_raw_columns(raw), list(
        dict.fromkeys([*row_id, *SOURCE_COLUMNS])
    )
    require_columns(raw, required_columns, "the register")
    clean = _clean_materialised if stored else _clean_in_two_scans
    (flagged, raw_count), alias_lookup = run_concurrently(
        raw.sparkSession,
        lambda: clean(raw.selectExpr(*required_columns), row_id),
        lambda: _build_alias_lookup(aliases),
    )
    return (
        _apply_aliases(flagged, alias_lookup, row_id).selectExpr(
            *row_id, *SILVER_COLUMNS
        ),
        raw_count,
    )


def clean_register(
    raw: DataFrame,
    aliases: DataFrame,
    row_id: Sequence[str] = RECORD_ID,
    stored: bool = False,
) -> DataFrame:
    """Build the Silver table: `row_id` and the 33 cleaned columns, with one row per raw row.

    Duplicates are flagged before aliases are applied, so two spellings of one operator count as different records.
    See `clean_and_count` for `stored`.
    """
    return clean_and_count(raw, aliases, row_id, stored)[0]
