"""SQL expressions for text cleaning. Whitespace always means Unicode whitespace, including non-breaking spaces."""

from string import ascii_lowercase, ascii_uppercase

from ampatlas.functions.expressions import literal

SPACE = r"\p{IsWhite_Space}"


def strip(text: str) -> str:
    """Remove leading and trailing whitespace."""
    padding = rf"\A{SPACE}++|(?<!{SPACE}){SPACE}++\z"
    return f"regexp_replace({text}, {literal(padding)}, '')"


def normalise_whitespace(text: str) -> str:
    """Collapse each run of whitespace to one space and trim the ends. Blank text becomes '', not null."""
    # Fast path: most text has only single ASCII spaces, and checking for that is cheaper than replacing each one.
    is_normalised = matches(text, r"\A[!-~]++(?: [!-~]++)*+\z")
    return f"if({is_normalised}, {text}, trim(regexp_replace({text}, {literal(SPACE + '+')}, ' ')))"


def lower_case(text: str) -> str:
    """Convert text to lower case. The ASCII fast path skips the Unicode tables, which take a JVM seconds to load."""
    ascii_lowered = f"translate({text}, '{ascii_uppercase}', '{ascii_lowercase}')"
    return f"if(octet_length({text}) = length({text}), {ascii_lowered}, lower({text}))"


def matches(text: str, pattern: str) -> str:
    """Test whether `pattern` occurs in the text. Null input gives null."""
    return f"regexp_like({text}, {literal(pattern)})"


def contains_pattern(text: str, pattern: str) -> str:
    """Test whether `pattern` occurs in the text. Null input gives false."""
    return f"ifnull({matches(text, pattern)}, false)"


def equals_word(text: str, word: str) -> str:
    """Test whether the text equals `word`, ignoring case and surrounding whitespace. Null input gives null."""
    return matches(text, rf"(?iu)\A{SPACE}*+\Q{word}\E{SPACE}*+\z")


def extract_first_group(text: str, pattern: str) -> str:
    """Extract the first capture group of the first match, or null if it is missing or empty."""
    # Inside a condition or a lambda, `nullif` would evaluate the regex twice.
    return f"get(array_remove(array(regexp_extract({text}, {literal(pattern)}, 1)), ''), 0)"


def url_file_name(url: str) -> str:
    """Extract the last segment of a URL's path without decoding it, excluding the query and fragment."""
    path_pattern = r"\A(?:[A-Za-z][A-Za-z0-9+.-]*:)?(?://[^/?#]*)?([^?#]*)"
    return (
        f"substring_index(regexp_extract({url}, {literal(path_pattern)}, 1), '/', -1)"
    )
