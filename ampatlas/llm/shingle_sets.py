"""Represent documents as sets of word shingles, sorted by ascending document frequency.

A shingle unique to one row adds to the set's size but never to an intersection, so it is only counted. Shared shingles
are encoded as *tokens*: the low 57 bits come from the hash, and the high bits hold the log2 of the document frequency.
"""

import hashlib
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ampatlas.llm.arrays import (
    first_occurrence_indices,
    list_array,
    locate,
    offsets,
    run_starts,
)
from ampatlas.llm.corpus import select_keyed_text, materialise_and_clean_shuffles
from ampatlas.llm.exchange import Columns, exchange_by_key
from ampatlas.llm.words import LOWER_WHITESPACE_TOKEN_TABLE, TokenisedTexts

HASH_BITS = 57

_SHINGLE_SET_SCHEMA = (
    "doc_id bigint, text_hash bigint, size bigint, tokens array<bigint>, "
    "set_id binary, family bigint, centrality double"
)


def _count_in_chunk(width: int, chunk: pa.RecordBatch) -> tuple[Columns, list[Columns]]:
    """Emit one request per distinct shingle, for the first row containing it, and record the other rows separately."""
    keys, rows, _ = TokenisedTexts(chunk["text"], LOWER_WHITESPACE_TOKEN_TABLE).windows(
        width, short_texts=True
    )
    first_idx = first_occurrence_indices(keys)
    distinct_idx = np.flatnonzero(first_idx == np.arange(len(keys)))
    cross_row_idx = np.flatnonzero(rows[first_idx] != rows)
    pairs = np.sort(first_idx[cross_row_idx] * len(chunk) + rows[cross_row_idx])
    shared_idx, other_rows = np.divmod(pairs[run_starts(pairs)], len(chunk))
    counts = 1 + np.bincount(shared_idx, minlength=len(keys))[distinct_idx]
    sizes = np.bincount(
        np.concatenate([rows[distinct_idx], other_rows]), minlength=len(chunk)
    )
    ids = chunk["doc_id"]
    doc_metadata = [
        ids.fill_null(0),
        ids.is_null().cast(pa.int64()),
        chunk["text_hash"],
    ]
    return [keys[distinct_idx], rows[distinct_idx], counts], [
        [*map(np.asarray, doc_metadata), sizes],
        [keys[shared_idx], other_rows],
    ]


def _count_in_corpus(
    keys: np.ndarray, rows: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, Columns]:
    first_idx = first_occurrence_indices(keys)
    doc_freqs = np.bincount(first_idx, counts)[first_idx]
    shared_idx = np.flatnonzero(doc_freqs > 1)
    return shared_idx, [
        keys[shared_idx],
        rows[shared_idx],
        np.frexp(doc_freqs[shared_idx])[1],
    ]


def _compute_set_signature(
    tokens: np.ndarray, size: int, text_hash: int, min_percent: int
) -> tuple[bytes, int, float]:
    """Return a set's id, family and centrality.

    The family is a grouping key derived from the longest posting list the set is likely to appear in and the log2 of
    its size. This groups sets that would skew the same list. The set with the most frequent shingles is most central.
    """
    header = np.array([size, text_hash if size > len(tokens) else 0])
    set_id = hashlib.blake2b(
        header.tobytes() + tokens.tobytes(), digest_size=16
    ).digest()
    log_freqs = tokens >> HASH_BITS
    prefix_end = len(tokens) + min_percent * size // -100
    family = (
        tokens[np.searchsorted(log_freqs, log_freqs[prefix_end])] + size.bit_length()
    )
    return set_id, family, (log_freqs - 1).sum() / size


def _assemble_sets(
    min_percent: int,
    answers: list[np.ndarray],
    described: np.ndarray,
    others: np.ndarray,
) -> pa.Table:
    ids, id_is_null, text_hashes, sizes = described
    keys, rows, log_freqs = np.hstack([np.empty((3, 0), np.int64), *answers])
    tokens = log_freqs << HASH_BITS | keys & (2**HASH_BITS - 1)
    tokens = np.concatenate([tokens, tokens[locate(others[0], keys)[1]]])
    rows = np.concatenate([rows, others[1]])

    shared_counts = np.bincount(rows, minlength=len(sizes))
    shared_counts[100 * shared_counts < min_percent * sizes] = 0
    candidate_idx = np.flatnonzero(shared_counts[rows])
    tokens = tokens[candidate_idx[np.argsort(rows[candidate_idx])]]
    bounds = offsets(shared_counts)
    signatures = [(None, None, None)] * len(sizes)
    for row in np.flatnonzero(shared_counts):
        row_tokens = tokens[bounds[row] : bounds[row + 1]]
        row_tokens.sort()
        signatures[row] = _compute_set_signature(
            row_tokens, int(sizes[row]), text_hashes[row], min_percent
        )
    set_ids, families, centralities = zip(*signatures, strict=True)
    return pa.table(
        {
            "doc_id": pa.array(ids, mask=id_is_null.astype(bool)),
            "text_hash": text_hashes,
            "size": sizes,
            "tokens": list_array(tokens, shared_counts),
            "set_id": pa.array(set_ids, pa.binary()),
            "family": pa.array(families, pa.int64()),
            "centrality": pa.array(centralities, pa.float64()),
        }
    )


def shingle_sets(documents: DataFrame, width: int, min_percent: int) -> DataFrame:
    """Return each row's `doc_id`, `text_hash`, shingle set `size`, and `tokens` in ascending order.

    Identical sets have the same `set_id`. A set that shares less than `min_percent` of its shingles with all other rows
    combined cannot meet the similarity threshold, so it gets no tokens and a null `set_id`, `family` and `centrality`.
    """
    if width < 1 or not 0 < min_percent <= 100:
        raise ValueError("width must be positive, and min_percent from 1 to 100")
    build_requests = partial(_count_in_chunk, width)
    assemble_results = partial(_assemble_sets, min_percent)
    return materialise_and_clean_shuffles(
        exchange_by_key(
            select_keyed_text(documents),
            build_requests,
            _count_in_corpus,
            assemble_results,
            _SHINGLE_SET_SCHEMA,
        )
    )
