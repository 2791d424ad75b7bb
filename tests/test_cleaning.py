"""Tests for the cleaning rules. The addresses and malformed text are synthetic."""

import pytest

from ampatlas.functions.numbers import format_fixed, to_number, to_whole_number
from ampatlas.functions.text import strip, url_file_name
from ampatlas.operators import cleaning
from ampatlas.operators.checks import CheckFailed
from ampatlas.schemas import REGISTER_HEADERS, SILVER_COLUMNS
from tests.builders import make_aliases_df, at, make_df, register, values


def evaluate(spark, build_expr, inputs, data_type="string"):
    df = make_df(spark, list(enumerate(inputs)), f"record_id long, given {data_type}")
    return dict(
        zip(
            inputs,
            values(df.selectExpr("*", f"{build_expr('given')} AS found"), "found"),
            strict=True,
        )
    )


def test_to_number_accepts_only_finite_decimal_strings(spark):
    expected = {
        "4.0": 4.0,
        "+2": 2.0,
        "1e1": 10.0,
        "\xa0-.5\t": -0.5,
        "7.": 7.0,
        "-0.0": 0.0,
    }
    invalid_inputs = [
        "NaN",
        "Infinity",
        "1d",
        "7,4",
        "1e999",
        "0x10",
        "２２",
        "",
        ".",
        "1 2",
        None,
    ]
    actual = evaluate(spark, to_number, [*expected, *invalid_inputs])
    assert actual == expected | dict.fromkeys(invalid_inputs)
    assert str(actual["-0.0"]) == "0.0"


def test_to_whole_number_is_exact_up_to_64_bits(spark):
    expected = {
        "17.0": 17,
        "1.7e1": 17,
        "04": 4,
        "-3": -3,
        "0.0": 0,
        "9007199254740993.0": 2**53 + 1,
        str(2**63 - 1): 2**63 - 1,
    }
    invalid_inputs = [
        "17-b",
        "2.5",
        "1e-30",
        str(2**63),
        "9007199254740993.5",
        "1e999999999",
        None,
    ]
    assert evaluate(
        spark, to_whole_number, [*expected, *invalid_inputs]
    ) == expected | dict.fromkeys(invalid_inputs)


def test_format_fixed_rounds_half_away_from_zero(spark):
    expected = {
        1.005: "1.01",
        -0.125: "-0.13",
        -0.001: "0.00",
        12345.0: "12345.00",
        None: None,
    }
    assert (
        evaluate(spark, lambda value: format_fixed(value, 2), list(expected), "double")
        == expected
    )


def test_url_file_name_ignores_query_fragment_and_host(spark):
    expected = {
        " https://portal.example/a/b%20c.csv?from=x/y#z/w\xa0": "b%20c.csv",
        "https://portal.example/a/": "",
        "https://portal.example": "",
    }
    assert (
        evaluate(spark, lambda url: url_file_name(strip(url)), list(expected))
        == expected
    )


def test_text_is_normalised_and_locality_only_addresses_are_flagged(spark):
    raw_df = register(
        spark,
        station_name=["  Town \n Hall\xa0", "  ", None, "🔌  点"],
        station_address=[
            ", Port Zorwira, 2333 ",
            "1 High St,\nZorwira, 2333,, ",
            None,
            "Zorwiré, 2333",
        ],
    )
    cleaned_df = cleaning.clean_text_fields(raw_df)
    expected = [
        ("Town Hall", "Port Zorwira, 2333", True),
        ("", "1 High St, Zorwira, 2333", False),
        (None, None, False),
        ("🔌 点", "Zorwiré, 2333", False),
    ]
    for df in (cleaned_df, cleaning.clean_text_fields(cleaned_df)):
        assert (
            values(df, "station_name", "station_address", "address_needs_review")
            == expected
        )


def test_long_text_is_not_truncated(spark):
    address = ", " * 20_000 + "7" * 50_000 + " Long Road " * 20_000 + "Zorwira 2500"
    row = cleaning.clean_rows(
        register(
            spark, station_address=[address], charger_rating=["9" * 50_000 + " 2x7kW"]
        )
    ).first()
    assert (row.address_postcode, row.charger_power_max_kw) == ("2500", 7.0)
    assert row.station_address == " ".join(address.split()).strip(", ")


def test_postcode_conflicts_are_flagged_but_not_corrected(spark):
    cases = [
        ("VLD 0812", "Zorwira VLD 0812, Australia", ("0812", "0812", False)),
        ("25000", "Zorwira 2001", ("2500", "2001", True)),
        ("250", "Zorwira VLD2500", (None, None, False)),
        (None, "Zorwira 2500, australia", (None, None, False)),
        ("2500.0", "Zorwiré2501", ("2500", "2501", True)),
    ]
    raw_df = register(
        spark,
        [
            {"pcode": postcode, "station_address": address}
            for postcode, address, _ in cases
        ],
    )
    actual = values(
        cleaning.parse_postcodes(raw_df),
        "postcode",
        "address_postcode",
        "postcode_conflict",
    )
    assert actual == [expected for *_, expected in cases]


def test_charger_type_is_split_into_type_and_status(spark):
    raw_df = register(
        spark, charger_type=["Ac\n", "DC\xa0", " upcoming ", "AC/DC", " ", None]
    )
    assert values(
        cleaning.parse_charger_type(raw_df), "charger_type", "is_upcoming"
    ) == [
        ("AC", False),
        ("DC", False),
        (None, True),
        (None, False),
        (None, False),
        (None, None),
    ]


def test_ratings_parse_to_power_or_range_or_are_flagged_for_review(spark):
    unparsed = (None, None, None, False, True)
    expected = {
        "22 kW": (22.0, None, None, False, False),
        " 7.4\xa0KW ": (7.4, None, None, False, False),
        "50": (50.0, None, None, False, False),
        "2x350kW & 2x175kW": (None, 175.0, 350.0, True, False),
        "2 X 22KW + 1x7.4kW": (None, 7.4, 22.0, True, False),
        None: (None, None, None, False, False),
        **dict.fromkeys(["", "AC", "2x7.4kW", "50kW & 11kW", "２２ kW"], unparsed),
    }
    columns = (
        "power_kw",
        "power_min_kw",
        "power_max_kw",
        "rating_is_complex",
        "rating_needs_review",
    )
    parsed_df = cleaning.parse_ratings(register(spark, charger_rating=list(expected)))
    assert values(parsed_df, *(f"charger_{name}" for name in columns)) == list(
        expected.values()
    )


@pytest.mark.parametrize(
    ("plugs", "counts", "outliers"),
    [
        (
            ["1", "2", "4.0", "20", "0", "-1", "2.5", "unknown"],
            [1, 2, 4, 20, None, None, None, None],
            [20],
        ),
        (["2", "2", "4", "4", "7"], [2, 2, 4, 4, 7], []),
        (["0", None], [None, None], []),
    ],
)
def test_plug_counts_above_outlier_threshold_are_flagged(
    spark, plugs, counts, outliers
):
    flagged_df = cleaning.flag_plug_outliers(
        cleaning.parse_plug_counts(register(spark, number_of_plugs=plugs))
    )
    actual = values(
        flagged_df,
        "number_of_plugs",
        "number_of_plugs_invalid",
        "number_of_plugs_high_outlier",
    )
    assert actual == [(count, count is None, count in outliers) for count in counts]


def test_invalid_or_suspicious_coordinates_are_flagged_but_retained(spark):
    raw_df = register(
        spark,
        latitude=["-33.86", "120", "-34", "0", None, "-90", "-31,6"],
        longitude=["151.21", "151", "-151", "0", "150", "180", "-1"],
    )
    actual = values(
        cleaning.parse_coordinates(raw_df),
        "latitude",
        "coordinate_invalid",
        "coordinate_direction_suspicious",
    )
    assert actual == [
        (-33.86, False, False),
        (120.0, True, True),
        (-34.0, False, True),
        (0.0, False, True),
        (None, True, False),
        (-90.0, False, False),
        (None, True, True),
    ]


def test_aliases_require_exact_match_and_do_not_chain(spark):
    raw_df = register(
        spark,
        operator=["Non-Networked", " Zap  Motors", "Old Zap", "zap motors", " ", None],
    )
    aliases_df = make_aliases_df(spark, {"Zap Motors": "Zap", "Old Zap": "Zap Motors"})
    actual = values(
        cleaning.standardise_operators(
            cleaning.normalise_operator_labels(raw_df), aliases_df
        ),
        "operator_standardised",
    )
    assert actual == ["Non-networked", "Zap", "Zap Motors", "zap motors", "", None]


def test_silver_accepts_csv_headers_and_flags_duplicates_before_aliases(spark):
    raw_df = register(
        spark,
        [
            at(151, -33, operator="Zap", objectid="17.0"),
            at(151, -33, operator="Zap Motors"),
            {},
        ],
    )
    csv_headers_df = raw_df.withColumnsRenamed(
        {header.lower(): header for header in REGISTER_HEADERS}
    )
    silver_df = cleaning.clean_register(
        csv_headers_df, make_aliases_df(spark, {"Zap Motors": "Zap"})
    )
    assert silver_df.columns == ["record_id", *SILVER_COLUMNS]
    actual = values(
        silver_df, "source_object_id", "operator_standardised", "potential_duplicate"
    )
    assert actual == [(17, "Zap", False), (None, "Zap", False), (None, None, False)]


def test_missing_column_error_includes_column_name(spark):
    with pytest.raises(CheckFailed, match="pcode"):
        cleaning.clean_register(
            register(spark, [{}]).drop("pcode"), make_aliases_df(spark)
        )
