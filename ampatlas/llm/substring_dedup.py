"""Remove substrings that already occur in an earlier document, using suffix automata built from reference shards.

The reference text is partitioned into shards of bounded size, and a suffix automaton is built for each. Documents are
streamed through the automata to compute matching statistics, and every maximal span covered by matches that reach the
length threshold is removed.

Matching every document against every shard would take quadratic time, so fingerprints first identify the candidate
*pages* of text that share a window with an earlier page. Only those earlier pages are indexed in a shard, and a page
is queried only against shards that can match it. The automata then verify the candidates by exact word comparison.

The automata are broadcast if their measured size is small. Otherwise each is sent only to the tasks that query it.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, broadcast

from ampatlas.functions.expressions import with_columns, aliased_columns
from ampatlas.llm.arrays import first_occurrence_indices, locate, run_starts
from ampatlas.llm.corpus import (
    join_annotations,
    select_keyed_text,
    releasing_shuffles,
    unnest_rows,
    materialise_and_clean_shuffles,
)
from ampatlas.llm.exchange import Columns, exchange_by_key
from ampatlas.llm.suffix_automaton import SuffixAutomaton, build_automaton
from ampatlas.llm.words import WHITESPACE_TOKEN_TABLE, TokenisedTexts, chunks
from ampatlas.operators.joins import skew_safe_left_join, measure

# A page is this many consecutive windows of one text.
PAGE_WINDOWS = 32
SHARD_PAGES = 1024
# Bytes of text one task matches against one automaton. Shards with more query text are salted into several lanes.
LANE_BYTES = 2**20
MAX_BROADCAST_BYTES = 32 * 2**20

_PAGES_PER_GROUP = 128
_CANDIDATE_COLUMNS = ("doc_id", "page", "source_id", "source_page")
_PASSAGE_SCHEMA = "shard bigint, is_reference boolean, doc_id bigint, text_hash bigint, first_word bigint, passage binary"
_SPAN_COLUMNS = ("doc_id", "text_hash", "first_word", "end_word")


def _bigint_schema(column_names: tuple[str, ...]) -> str:
    return ", ".join(f"{name} bigint" for name in column_names)


def _first_in_chunk(
    min_words: int, page_windows: int, chunk: pa.RecordBatch
) -> tuple[Columns, list[Columns]]:
    """Return each window's first occurrence for the shuffle, and the local duplicates paired with that occurrence."""
    keys, rows, positions = TokenisedTexts(
        chunk["text"], WHITESPACE_TOKEN_TABLE
    ).windows(min_words)
    ids = chunk["doc_id"].to_numpy()[rows]
    pages = positions // page_windows
    first = first_occurrence_indices(keys)
    is_first = first == np.arange(len(keys))
    duplicates = np.flatnonzero(~is_first)
    local_matches = [
        keys[duplicates],
        ids[duplicates],
        pages[duplicates],
        ids[first[duplicates]],
        pages[first[duplicates]],
    ]
    return [keys[is_first], ids[is_first], pages[is_first]], [local_matches]


def _first_in_corpus(
    keys: np.ndarray, ids: np.ndarray, pages: np.ndarray
) -> tuple[np.ndarray, Columns]:
    order = np.argsort(ids, kind="stable")
    first = order[first_occurrence_indices(keys[order])]
    is_duplicate = ids[first] < ids[order]
    duplicates = order[is_duplicate]
    first = first[is_duplicate]
    return duplicates, [
        keys[duplicates],
        ids[duplicates],
        pages[duplicates],
        ids[first],
        pages[first],
    ]


def _deduplicate_candidates(answers: list[np.ndarray], noted: np.ndarray) -> pa.Table:
    global_matches = np.hstack([noted[:, :0], *answers])
    local_indices, global_indices = locate(noted[0], global_matches[0])
    noted[3:, local_indices] = global_matches[3:, global_indices]
    candidates = np.hstack([global_matches[1:], noted[1:, noted[3] < noted[1]]])
    candidates = candidates[:, np.lexsort(candidates[::-1])]
    return pa.table(
        list(candidates.take(run_starts(*candidates), axis=1)), _CANDIDATE_COLUMNS
    )


def _build_page_requests(candidates: DataFrame) -> DataFrame:
    """List each document's reference pages and query pages by shard."""
    num_shards = (
        candidates.selectExpr(
            "approx_count_distinct(xxhash64(source_id, source_page))"
        ).first()[0]
        // SHARD_PAGES
        + 1
    )
    sharded_pages = candidates.selectExpr(
        f"pmod(xxhash64(source_id, source_page DIV {_PAGES_PER_GROUP}), {num_shards}) AS shard",
        "stack(2, false, doc_id, page, true, source_id, source_page) AS (is_reference, doc_id, page)",
    )
    page_lists = sharded_pages.groupBy("doc_id", "shard", "is_reference").agg(
        *aliased_columns(pages="sort_array(collect_set(page))")
    )
    return page_lists.groupBy("doc_id").agg(
        *aliased_columns(requests="collect_list(struct(shard, is_reference, pages))")
    )


def _merge_spans(spans: list[tuple[int, int]]) -> list[list[int]]:
    """Merge overlapping or adjacent [start, end) spans. The input must be in ascending order."""
    merged = []
    for start, end in spans:
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged


def _extract_passages(
    min_words: int, page_windows: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    column_names = [field.split()[0] for field in _PASSAGE_SCHEMA.split(",")]
    for chunk in chunks(batches):
        passages = []
        for row in chunk.set_column(
            2, "text", chunk["text"].cast(pa.binary())
        ).to_pylist():
            words = row["text"].split()
            for request in row["requests"]:
                for page, end_page in _merge_spans(
                    [(page, page + 1) for page in request["pages"]]
                ):
                    passage = b" ".join(
                        words[
                            page * page_windows : end_page * page_windows
                            + min_words
                            - 1
                        ]
                    )
                    location = row["doc_id"], row["text_hash"], page * page_windows
                    passages.append(
                        (request["shard"], request["is_reference"], *location, passage)
                    )
        yield pa.record_batch(
            [list(column) for column in zip(*passages, strict=True)], column_names
        )


def _build_shard_automaton(passages: pa.Table) -> pa.Table:
    sorted_passages = sorted(
        zip(
            passages["doc_id"].to_pylist(), passages["passage"].to_pylist(), strict=True
        )
    )
    automaton = build_automaton(
        (doc_id, passage.split()) for doc_id, passage in sorted_passages
    )
    return pa.table({"shard": passages["shard"][:1], "automaton": [automaton]})


def _match_passages(
    min_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for serialised, passages in zip(
            batch["automaton"], batch["passages"], strict=True
        ):
            automaton = SuffixAutomaton(serialised.as_py())
            spans = []
            for doc_id, text_hash, word_offset, passage in map(
                dict.values, passages.as_py()
            ):
                for start, end in automaton.matched_spans(
                    passage.split(), doc_id, min_words
                ):
                    spans.append(
                        (doc_id, text_hash, word_offset + start, word_offset + end)
                    )
            yield pa.record_batch(
                list(np.array(spans, np.int64).reshape(-1, 4).T.copy()),
                list(_SPAN_COLUMNS),
            )


def _with_automata(queries: DataFrame, references: DataFrame) -> DataFrame:
    """Group query `passages` into batches of bounded size and join each to its shard's `automaton`."""
    by_shard = (
        references.select("shard", "doc_id", "passage").distinct().groupBy("shard")
    )
    with releasing_shuffles(references.sparkSession):
        automata = measure(
            by_shard.applyInArrow(
                _build_shard_automaton, "shard bigint, automaton binary"
            )
        )
    lane_count_expr = (
        f"least(count(*), sum(octet_length(passage)) DIV {LANE_BYTES} + 1)"
    )
    lane_counts = materialise_and_clean_shuffles(
        queries.groupBy("shard").agg(*aliased_columns(lanes=lane_count_expr))
    )
    with_lane_counts = skew_safe_left_join(
        queries,
        "shard",
        lane_counts.withColumnRenamed("shard", "lookup_key"),
        ["doc_id"],
        key_rows="lanes",
    )
    query_batches = with_lane_counts.groupBy(
        "shard", *aliased_columns(lane="pmod(xxhash64(doc_id, first_word), lanes)")
    ).agg(
        *aliased_columns(
            passages="collect_set(struct(doc_id, text_hash, first_word, passage))"
        )
    )
    if automata.size_bytes <= MAX_BROADCAST_BYTES:
        return query_batches.join(broadcast(automata.frame), "shard")
    replicated_automata = with_columns(
        automata.frame.join(lane_counts, "shard"),
        lane="explode(sequence(0L, lanes - 1))",
    ).drop("lanes")
    return query_batches.join(replicated_automata.hint("merge"), ["shard", "lane"])


def find_repeated_spans(documents: DataFrame, min_words: int = 13) -> DataFrame:
    """Return the word spans [`first_word`, `end_word`) duplicated from earlier documents. Spans may overlap."""
    if min_words < 1:
        raise ValueError("min_words must be positive")
    keyed_texts = select_keyed_text(documents).filter(
        "doc_id IS NOT NULL AND text IS NOT NULL"
    )
    window_args = (min_words, PAGE_WINDOWS)
    candidates = exchange_by_key(
        keyed_texts,
        partial(_first_in_chunk, *window_args),
        _first_in_corpus,
        _deduplicate_candidates,
        _bigint_schema(_CANDIDATE_COLUMNS),
    )
    with_requests = keyed_texts.join(
        _build_page_requests(materialise_and_clean_shuffles(candidates)).hint("merge"),
        "doc_id",
    )
    passages = materialise_and_clean_shuffles(
        with_requests.mapInArrow(
            partial(_extract_passages, *window_args), _PASSAGE_SCHEMA
        )
    )
    query_batches = _with_automata(
        passages.filter("NOT is_reference"), passages.filter("is_reference")
    )
    return query_batches.mapInArrow(
        partial(_match_passages, min_words), _bigint_schema(_SPAN_COLUMNS)
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    results = []
    for chunk in chunks(
        [pa.record_batch({"text": texts.cast(pa.binary()), "spans": spans})]
    ):
        words, cleaned_texts, removed_counts = (
            TokenisedTexts(chunk["text"], WHITESPACE_TOKEN_TABLE),
            [None] * len(chunk),
            np.zeros(len(chunk), np.int64),
        )
        for row in np.flatnonzero(chunk["spans"].is_valid()):
            merged = _merge_spans(
                [tuple(span.values()) for span in chunk["spans"][row].as_py()]
            )
            text = chunk["text"][row].as_py()
            boundaries = [
                0,
                *(offset for span in merged for offset in words.byte_range(row, *span)),
                len(text),
            ]
            head, *rest = (
                text[start:stop]
                for start, stop in zip(boundaries[::2], boundaries[1::2], strict=True)
            )
            cleaned_texts[row] = head + b"".join(segment.lstrip() for segment in rest)
            removed_counts[row] = sum(end - start for start, end in merged)
        fields = [
            pa.array(cleaned_texts, pa.binary()).view(pa.string()),
            pa.array(words.counts),
            pa.array(removed_counts),
        ]
        results.append(
            pa.StructArray.from_arrays(fields, ["text", "n_words", "n_removed"])
        )
    return pa.concat_arrays(results)


def dedup_substrings(documents: DataFrame, min_words: int = 13) -> DataFrame:
    """Remove every word covered by an n-gram of `min_words` words that also occurs under a smaller `doc_id`.

    Words are split on ASCII whitespace and compared exactly, and matches are computed on the original input. Each span
    is removed with its trailing whitespace; all other whitespace is preserved. Texts are never truncated.

    Returns all rows and columns, with the deduplicated `text`, `n_words` and `n_removed` overwriting any columns of
    those names. Null and empty texts are unchanged and have zero words. Repeats within one text or between rows with
    the same id are not removed. Rows with a null id are neither deduplicated nor used as references. Empty input
    returns an empty DataFrame.
    """
    grouped_spans = find_repeated_spans(documents, min_words).groupBy(
        "doc_id", "text_hash"
    )
    document_spans = grouped_spans.agg(
        *aliased_columns(spans="sort_array(collect_set(struct(first_word, end_word)))")
    )
    remove_spans_udf = arrow_udf(
        _remove_spans, "text string, n_words bigint, n_removed bigint"
    )
    deduplicated = with_columns(
        join_annotations(documents, document_spans),
        cut=remove_spans_udf("row.text", "spans"),
    )
    return unnest_rows(
        deduplicated,
        text="ifnull(cut.text, row.text)",
        n_words="cut.n_words",
        n_removed="cut.n_removed",
    )
