"""SQL expressions for parsing and formatting numbers. Non-numeric strings become null instead of failing the job."""

from ampatlas.functions.expressions import let_binding
from ampatlas.functions.text import SPACE, extract_first_group, matches

# Stricter than a cast, which would also accept 'NaN', 'Infinity', '1d' and hexadecimal notation.
NUMBER = rf"\A{SPACE}*+([+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?){SPACE}*+\z"
PLAIN_INTEGER = r"\A[0-9]{1,18}\z"
POINTED_INTEGER = r"\A[0-9]{1,18}\.0\z"
PLAIN_DECIMAL = r"\A-?[0-9]{1,18}\.[0-9]+\z"


def all_finite(*values: str) -> str:
    """Test that none of the doubles is infinite or NaN. The result is null if any input is null."""
    return f"abs({' + '.join(values)}) < double('inf')"


def finite_or_null(value: str) -> str:
    """Replace an infinite double with null. Unlike a CASE, this evaluates an expensive `value` only once."""
    return f"get(array_remove(array_remove(array({value}), double('inf')), double('-inf')), 0)"


def to_number(text: str) -> str:
    """Parse a finite decimal number with optional sign, exponent and padding as a double. Normalise -0 to 0."""
    fallback = finite_or_null(
        f"try_cast({extract_first_group(text, NUMBER)} AS double)"
    )
    return f"(if({matches(text, PLAIN_DECIMAL)}, try_cast({text} AS double), {fallback}) + 0D)"


def to_whole_number(text: str) -> str:
    """Parse a 64-bit integer in any notation: '17', '17.0' and '1.7e1' all give 17."""
    # Doubles lose precision on large integers, so use the double only to range-check the exact decimal.
    magnitude = "abs(try_cast(digits AS double))"
    exact = "try_cast(digits AS decimal(38, 18))"
    as_bigint = f"""CASE
        WHEN {magnitude} = 0 THEN 0
        WHEN {magnitude} >= 1 AND {magnitude} < 1e19 AND {exact} % 1 = 0 THEN try_cast({exact} AS bigint) END"""
    fallback = let_binding("digits", extract_first_group(text, NUMBER), as_bigint)
    return f"""CASE
        WHEN {matches(text, PLAIN_INTEGER)} IS NOT false THEN try_cast({text} AS bigint)
        WHEN {matches(text, POINTED_INTEGER)} THEN try_cast(substring_index({text}, '.', 1) AS bigint)
        ELSE {fallback} END"""


def array_sum(values: str) -> str:
    """Sum a numeric array as a double."""
    return f"aggregate({values}, 0D, (so_far, term) -> so_far + term)"


def round_to_millimetres(metres: str) -> str:
    """Round to three decimal places, avoiding the per-row decimal conversion in `round`."""
    return f"(rint({metres} * 1000) / 1000 + 0D)"


def format_fixed(value: str, places: int) -> str:
    """Format with exactly `places` decimals and no digit grouping. Ties round away from zero; nulls are preserved."""
    # The first cast removes floating-point error, so a ratio that is exactly halfway is rounded as a tie.
    return f"string(round(cast({value} AS decimal(38, 11)), {places}))"
