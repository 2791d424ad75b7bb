"""Find the training documents that contain passages of a benchmark."""

from pyspark.sql import DataFrame

from ampatlas.functions.expressions import with_columns, aliased_columns
from ampatlas.llm.corpus import join_annotations, with_row_key, unnest_rows
from ampatlas.llm.positional_index import PositionalIndex
from ampatlas.session import new_scratch_path

_COVERED_WORD_COUNT = """
    aggregate(
        spans,
        struct(0L AS words, 0L AS reach),
        (seen, span) -> struct(
            seen.words + greatest(span.end_word - greatest(span.first_word, seen.reach), 0) AS words,
            greatest(span.end_word, seen.reach) AS reach
        )
    ).words
"""


def index_corpus(documents: DataFrame) -> PositionalIndex:
    """Build a positional index of `documents` in shared scratch storage."""
    return PositionalIndex.build(
        documents, new_scratch_path(documents.sparkSession, "postings")
    )


def measure_contamination(
    index: PositionalIndex,
    benchmark: DataFrame,
    width: int = 13,
    min_percent: int = 5,
    slop: int = 0,
) -> DataFrame:
    """Measure each indexed document's contamination by counting words covered by `PositionalIndex.search` matches.

    Returns one row per indexed row: `doc_id`, `text_hash`, `n_words`, `n_hit`, the distinct matching `item_ids` sorted
    as strings, and `contaminated`, which is true if `n_hit` is positive and at least `min_percent`% of `n_words`.

    Null and empty texts, on either side, have no words and match nothing; long texts are not truncated. Rows with a
    duplicate or null `doc_id` are each scored on their own text. Duplicate items count once, and an item without an
    id counts towards `n_hit` but is omitted from `item_ids`. Other columns are ignored. An empty benchmark flags no
    documents, and an empty index returns no rows.
    """
    agg_exprs = aliased_columns(
        spans="sort_array(collect_set(struct(first_word, end_word)))",
        item_ids="sort_array(collect_set(item_id))",
    )
    hits = (
        with_row_key(index.search(benchmark, width, slop))
        .groupBy("row_key")
        .agg(*agg_exprs)
    )
    joined = with_row_key(index.documents()).join(
        with_columns(hits, n_hit=_COVERED_WORD_COUNT).drop("spans"), "row_key", "left"
    )
    hit_counts = joined.selectExpr(
        "row_key.*",
        "n_words",
        "ifnull(n_hit, 0) AS n_hit",
        "ifnull(item_ids, array()) AS item_ids",
    )
    return with_columns(
        hit_counts, contaminated=f"n_hit > 0 AND 100 * n_hit >= {min_percent} * n_words"
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, width: int = 13, min_percent: int = 5
) -> DataFrame:
    """Drop the rows flagged by `measure_contamination` and return the rest unchanged."""
    scores = measure_contamination(
        index_corpus(documents), benchmark, width, min_percent
    )
    contaminated_keys = (
        scores.filter("contaminated")
        .select("doc_id", "text_hash", "contaminated")
        .distinct()
    )
    return unnest_rows(
        join_annotations(documents, contaminated_keys).filter("contaminated IS NULL")
    )
