"""Small test corpora with edge-case rows. All texts are synthetic."""

import random
import re
from collections import Counter
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

# Column names the operators also use, included to test for name collisions.
CONFLICTING_COLUMNS = (
    "text_hash row row_key lookup_key size tokens spans lost lines line count score shard part others cut key "
    "n_words n_dropped contaminated row_number start is_first a.b"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "Éa ÉA \xa0 日本語 \U0001f600 a\0b",
    "x" * 300 + " " + "y" * 70,
]

_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def spaced_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def bare_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def random_text(rng: random.Random, n_words: int, vocabulary: int = 5000) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def apply_random_edits(
    rng: random.Random, text: str, n_edits: int, vocabulary: int = 5000
) -> str:
    """Return the text with random word substitutions, deletions and insertions."""
    words = text.split()
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randrange(2)] = random_text(
            rng, rng.randrange(2), vocabulary
        ).split()
    return " ".join(words)


def make_document_rows(rng: random.Random, texts: list[str | None]) -> list[tuple]:
    """Build shuffled (doc_id, text) rows with random ids from `texts` and `EDGE_CASE_TEXTS`.

    Also includes a duplicate row, a duplicate id, null ids and the minimum and maximum bigint ids.
    """
    texts = [*texts, *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    rows = list(
        zip(rng.sample(range(-5, 3 * len(texts)), len(texts)), texts, strict=True)
    )
    rows += [rows[0], (rows[1][0], texts[2]), (None, texts[3]), (None, None)]
    rows += [(-(2**63), texts[4]), (2**63 - 1, texts[4])]
    rng.shuffle(rows)
    return rows


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def corpus(
    spark,
    rows: list[tuple],
    schema: str = "doc_id bigint, text string",
    partitions: int = 3,
) -> DataFrame:
    """Create a DataFrame from the rows and append `CONFLICTING_COLUMNS`."""
    return with_conflicting_columns(
        spark.createDataFrame(rows, schema).coalesce(partitions)
    )


def collect_row_counts(df: DataFrame, *columns: str) -> Counter:
    """Count each distinct row of the given columns (all by default) for order-independent comparison."""
    return Counter(map(tuple, df.select(*columns or "*").collect()))
