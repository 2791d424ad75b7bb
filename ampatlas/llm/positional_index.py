"""A distributed positional inverted index with phrase and proximity search.

The index is partitioned by document. Each chunk of the corpus is a *segment* whose words are numbered consecutively,
and the table has one row per segment and term, holding that term's delta-encoded positions. Indexing therefore needs
no shuffle, and no posting list is longer than a segment, even for the most frequent term. The row for the empty term
holds the segment's document directory.

A search indexes the query texts in the same way, in blocks, and joins the two indexes on the term. For each segment
and block, a task then takes every window's rarest term, shifts its positions by the term's offset in the window, and
intersects them with those of the next rarest until no candidates remain or all terms match.
"""

from collections.abc import Iterator
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from ampatlas.llm.arrays import (
    Postings,
    segment_indices,
    list_array,
    offsets,
    run_starts,
)
from ampatlas.llm.corpus import select_keyed_text
from ampatlas.llm.words import LOWER_ALNUM_TOKEN_TABLE, TokenisedTexts, chunks
from ampatlas.operators.joins import measure
from ampatlas.sources.storage import AnyPath

SEGMENT_BYTES = 8 * 2**20
TEST_BLOCK_BYTES = 2**19
# Target number of candidate start positions that a task intersects per batch.
SLAB_CANDIDATES = 2**19

_POSTINGS_SCHEMA_TEMPLATE = "segment bigint, term binary, gaps binary, directory array<struct<{}, n_words: bigint>>"
_CORPUS_POSTINGS_SCHEMA = _POSTINGS_SCHEMA_TEMPLATE.format(
    "doc_id: bigint, text_hash: bigint"
)
_BENCHMARK_POSTINGS_SCHEMA = _POSTINGS_SCHEMA_TEMPLATE.format("item_id: string")
_MATCH_SCHEMA = "doc_id bigint, text_hash bigint, item_id string, first_word bigint, end_word bigint"


def _invert_batches(
    limit: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in chunks(batches, limit):
        words = TokenisedTexts(chunk["text"], LOWER_ALNUM_TOKEN_TABLE)
        encoded = words.spelled().dictionary_encode()
        terms = encoded.indices.to_numpy().astype(np.int64)
        positions = np.sort(terms << 32 | np.arange(len(terms))).astype(np.uint32)
        starts = offsets(np.bincount(terms))
        gaps = np.diff(positions, prepend=np.uint32(0))
        gaps[starts[:-1]] = positions[starts[:-1]]

        n_rows = len(starts)
        buffers = [
            None,
            pa.py_buffer((4 * np.append(0, starts)).astype(np.int32)),
            pa.py_buffer(gaps),
        ]
        directory = chunk.drop_columns(["row_number", "text"]).append_column(
            "n_words", pa.array(words.counts)
        )
        yield pa.record_batch(
            {
                "segment": np.full(n_rows, chunk["row_number"][0].as_py()),
                "term": pa.concat_arrays(
                    [pa.array([b""]), encoded.dictionary.cast(pa.binary())]
                ),
                "gaps": pa.Array.from_buffers(pa.binary(), n_rows, buffers),
                "directory": list_array(
                    directory.to_struct_array(), len(chunk) * (np.arange(n_rows) == 0)
                ),
            }
        )


def _build_postings(texts: DataFrame, limit: int, schema: str) -> DataFrame:
    numbered = texts.selectExpr("monotonically_increasing_id() AS row_number", "*")
    return numbered.mapInArrow(partial(_invert_batches, limit), schema)


def _decode_postings(gap_lists: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Decode delta-encoded posting lists into each posting's term row index and position."""
    counts = pc.binary_length(gap_lists).to_numpy() // 4
    prefix_sums = offsets(np.frombuffer(b"".join(gap_lists.to_pylist()), np.uint32))
    return np.repeat(np.arange(len(counts)), counts), prefix_sums[1:] - np.repeat(
        prefix_sums[offsets(counts)[:-1]], counts
    )


def _build_query_windows(
    gap_lists: pa.ChunkedArray, sizes: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the item, terms and offsets of each window with no missing term. Short windows repeat their last term."""
    rows, positions = _decode_postings(gap_lists)
    sequence = np.full(sizes.sum(), -1)
    sequence[positions] = rows
    items, window_starts = segment_indices(
        np.maximum(sizes - width + 1, np.minimum(sizes, 1))
    )
    term_offsets = np.minimum(np.arange(width), sizes[items, None] - 1)
    terms = sequence[(offsets(sizes)[items] + window_starts)[:, None] + term_offsets]
    has_all_terms = (terms >= 0).all(axis=1)
    return items[has_all_terms], terms[has_all_terms], term_offsets[has_all_terms]


def _intersect_postings(
    postings: Postings, terms: np.ndarray, term_offsets: np.ndarray, slop: int
) -> Iterator[list[np.ndarray]]:
    """Yield the window index, first position and last position of every match, in bounded batches."""
    counts = postings.counts(np.arange(terms.max(initial=0) + 1))[terms]
    by_frequency = np.argsort(counts, axis=1)
    batch_ids = np.cumsum(counts.min(axis=1) * (slop + 1)) // SLAB_CANDIDATES
    for batch in np.split(np.arange(len(terms)), run_starts(batch_ids))[1:]:
        batch_rows, positions = postings.occurrences(
            terms[batch, by_frequency[batch, 0]]
        )
        starts = (
            (positions - term_offsets[batch, by_frequency[batch, 0]][batch_rows])[
                :, None
            ]
            - np.arange(slop + 1)
        ).ravel()
        windows = np.repeat(batch[batch_rows], slop + 1)[starts >= 0]
        starts = starts[starts >= 0]
        for rank in range(1, terms.shape[1]):
            word = by_frequency[windows, rank]
            expected = starts + term_offsets[windows, word]
            is_match = postings.next(terms[windows, word], expected) <= expected + slop
            windows = windows[is_match]
            starts = starts[is_match]

        last_positions = starts + term_offsets[windows, -1]
        for word in range(terms.shape[1] if slop else 0):
            earliest = (
                last_positions
                + term_offsets[windows, word]
                - term_offsets[windows, word - 1]
                if word
                else starts
            )
            last_positions = postings.next(terms[windows, word], earliest)
            in_order = last_positions <= starts + term_offsets[windows, word] + (
                slop if word else 0
            )
            windows = windows[in_order]
            starts = starts[in_order]
            last_positions = last_positions[in_order]
        yield [windows, starts, last_positions]


def _merge_overlaps(
    items: np.ndarray, starts: np.ndarray, last_positions: np.ndarray
) -> np.ndarray:
    """Merge each item's overlapping matches. Return stacked arrays of items, first positions and last positions."""
    order = np.lexsort((starts, items))
    items = items[order]
    starts = starts[order]
    last_positions = last_positions[order]
    running_max = np.maximum.accumulate(np.append(-1, items << 32 | last_positions))
    group_starts = np.flatnonzero(items << 32 | starts > running_max[:-1])
    return np.stack(
        [
            items[group_starts],
            starts[group_starts],
            np.maximum.reduceat(last_positions, group_starts),
        ]
    )


def _search_segment(joined: pa.Table, width: int, slop: int) -> pa.Table:
    documents, queries = (
        pc.list_flatten(joined[name]).combine_chunks()
        for name in ("directory", "test_directory")
    )
    doc_offsets = offsets(documents.field("n_words").to_numpy())
    items, terms, term_offsets = _build_query_windows(
        joined["test_gaps"], queries.field("n_words").to_numpy(), width
    )
    matches = [np.empty((3, 0), np.int64)]
    for windows, starts, last_positions in _intersect_postings(
        Postings(*_decode_postings(joined["gaps"])), terms, term_offsets, slop
    ):
        in_same_doc = (
            last_positions < doc_offsets[np.searchsorted(doc_offsets, starts, "right")]
        )
        matches.append(
            _merge_overlaps(
                items[windows[in_same_doc]],
                starts[in_same_doc],
                last_positions[in_same_doc],
            )
        )
    items, starts, last_positions = _merge_overlaps(*np.hstack(matches))
    rows = np.searchsorted(doc_offsets, starts, "right") - 1
    return pa.table(
        {
            "doc_id": documents.field("doc_id").take(rows),
            "text_hash": documents.field("text_hash").take(rows),
            "item_id": queries.field("item_id").take(items),
            "first_word": starts - doc_offsets[rows],
            "end_word": last_positions + 1 - doc_offsets[rows],
        }
    )


class PositionalIndex:
    """A positional inverted index stored as Parquet and reusable across searches.

    Terms are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased.
    """

    def __init__(self, spark: SparkSession, path: AnyPath):
        self.postings = spark.read.schema(_CORPUS_POSTINGS_SCHEMA).parquet(str(path))

    @classmethod
    def build(cls, documents: DataFrame, path: AnyPath) -> Self:
        """Index every word of `documents` and write the index to `path`, which must not exist yet."""
        _build_postings(
            select_keyed_text(documents), SEGMENT_BYTES, _CORPUS_POSTINGS_SCHEMA
        ).write.parquet(str(path), compression="zstd")
        return cls(documents.sparkSession, path)

    def documents(self) -> DataFrame:
        """Return the `doc_id`, `text_hash` and `n_words` of every indexed row."""
        return self.postings.selectExpr("inline(directory)")

    def search(self, items: DataFrame, width: int = 13, slop: int = 0) -> DataFrame:
        """Search for every `width`-word n-gram in the `text` of `items`. Shorter texts with any words match in full.

        With a `slop` of 0 the words must be consecutive. Otherwise they must appear in order with at most `slop`
        intervening words in total, and each match ends at the earliest possible position.

        Returns `doc_id`, `text_hash`, `item_id` as a string, and the span from `first_word` to `end_word` (exclusive).
        Overlapping matches from the same item are merged.
        """
        if width < 1 or slop < 0:
            raise ValueError("width must be positive and slop not negative")

        def search_segment(joined: pa.Table) -> pa.Table:
            return _search_segment(joined, width, slop)

        query_postings = _build_postings(
            items.selectExpr("string(item_id) AS item_id", "text"),
            TEST_BLOCK_BYTES,
            _BENCHMARK_POSTINGS_SCHEMA,
        )
        query_index = measure(
            query_postings.toDF("block", "term", "test_gaps", "test_directory")
        ).for_join()
        joined = self.postings.join(query_index, "term").drop("term")
        return joined.groupBy("segment", "block").applyInArrow(
            search_segment, _MATCH_SCHEMA
        )
