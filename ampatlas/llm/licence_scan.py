"""Detect licence text in documents using a positional inverted index of each template's rarest terms.

The first pass computes the document frequency of every template term. Each template is then indexed by its terms with
the highest inverse document frequency, along with their offsets. It uses one more anchor term than a match is allowed
to miss, so every match contains an anchor and the frequencies only affect performance. Each occurrence of an anchor
yields candidate alignments. These are intersected with the postings of the other terms by relative position, rarest
first, and the remaining candidates must match every key phrase exactly. Neither pass shuffles any text.
"""

import re
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ampatlas.llm.arrays import Postings, segment_indices, list_array
from ampatlas.llm.licence_templates import NAMES, NOTICES, Template
from ampatlas.llm.words import LOWER_ALNUM_TOKEN_TABLE, TokenisedTexts, chunks

# Matches with fewer words than this are weaker evidence, so their score is scaled down proportionally.
MIN_CONFIDENT_WORDS = 10

_SCAN_SCHEMA = "n_words bigint, matches array<struct<template: bigint, label: string, first_word: bigint, score: double>>"


def _split_template(template: Template) -> list[list[bytes]]:
    """Split a template into tokenised segments that alternate between plain text and key phrases."""
    return [
        part.encode().translate(LOWER_ALNUM_TOKEN_TABLE).split()
        for part in re.split(r"[{}]", template.text)
    ]


def _tokenise_chunk(
    chunk: pa.RecordBatch, vocabulary: pa.Array
) -> tuple[TokenisedTexts, np.ndarray, np.ndarray, np.ndarray]:
    """Return the tokenised texts, plus the term id, row index and position of each in-vocabulary token."""
    tokens = TokenisedTexts(chunk["text"], LOWER_ALNUM_TOKEN_TABLE)
    term_ids = pc.index_in(tokens.spelled(), vocabulary).fill_null(-1).to_numpy()
    positions = np.flatnonzero(term_ids >= 0)
    return (
        tokens,
        term_ids[positions].astype(np.int64),
        np.searchsorted(tokens.bounds, positions, "right") - 1,
        positions,
    )


def _count_documents(
    vocabulary: pa.Array, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(len(vocabulary), np.int64)
    for chunk in chunks(batches):
        _, term_ids, row_indices, _ = _tokenise_chunk(chunk, vocabulary)
        counts += np.bincount(
            np.unique(row_indices * len(counts) + term_ids) % len(counts),
            minlength=len(counts),
        )
    yield pa.record_batch({"term": np.arange(len(counts)), "texts": counts})


class _IndexedTemplate:
    """A template's term ids, term offsets in ascending document frequency order, and key phrase offsets."""

    def __init__(
        self,
        template: Template,
        term_to_id: dict[bytes, int],
        doc_frequencies: np.ndarray,
    ):
        parts = _split_template(template)
        end_offsets = list(accumulate(map(len, parts)))
        self.phrases = [
            range(end_offsets[i - 1], end_offsets[i]) for i in range(1, len(parts), 2)
        ]
        self.terms = np.array([term_to_id[word] for part in parts for word in part])
        self.by_rarity = np.argsort(doc_frequencies[self.terms], kind="stable")
        self.may_lack = len(self.terms) * (100 - template.min_percent) // 100
        self.drift = template.drift

    def _alignments(self, postings: Postings) -> np.ndarray:
        """Return every candidate start position that puts an anchor term within `drift` of one of its occurrences."""
        anchor_offsets = self.by_rarity[: self.may_lack + 1]
        anchor_indices, positions = postings.occurrences(self.terms[anchor_offsets])
        window_starts = (
            np.unique(positions - anchor_offsets[anchor_indices]) - self.drift
        )
        window_indices, offsets = segment_indices(
            np.minimum(np.diff(window_starts, append=2**62), 2 * self.drift + 1)
        )
        return window_starts[window_indices] + offsets

    def _phrase_starts(
        self, postings: Postings, phrase: range, starts: np.ndarray
    ) -> np.ndarray:
        """For each alignment, return the phrase's first position within `drift` of its expected position, or -1."""
        phrase_starts = np.full(len(starts), -1)
        for shift in range(self.drift, -self.drift - 1, -1):
            candidates = np.arange(len(starts))
            for offset in phrase:
                expected = starts[candidates] + shift + offset
                candidates = candidates[
                    postings.next(self.terms[offset], expected) == expected
                ]
            phrase_starts[candidates] = starts[candidates] + shift + phrase.start
        return phrase_starts

    def matches(self, postings: Postings) -> tuple[np.ndarray, np.ndarray]:
        """Return the position of each match's first key phrase and the matched word count of its best alignment."""
        starts = self._alignments(postings)
        n_missing = np.zeros(len(starts), np.int64)
        for offset in self.by_rarity:
            expected = starts + offset
            n_missing += (
                postings.next(self.terms[offset], expected - self.drift)
                > expected + self.drift
            )
            starts, n_missing = (
                starts[n_missing <= self.may_lack],
                n_missing[n_missing <= self.may_lack],
            )
            if not len(starts):
                return starts, n_missing
        phrase_starts = np.array(
            [self._phrase_starts(postings, phrase, starts) for phrase in self.phrases]
        )
        verified = np.flatnonzero((phrase_starts >= 0).all(axis=0))
        verified = verified[np.argsort(n_missing[verified], kind="stable")]
        positions, best_indices = np.unique(
            phrase_starts[0, verified], return_index=True
        )
        return positions, len(self.terms) - n_missing[verified[best_indices]]


def _scan(
    vocabulary: pa.Array,
    templates: list[_IndexedTemplate],
    labels: pa.Array,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    # Leave a position gap between documents so that no alignment crosses a document boundary.
    gap = max(len(template.terms) + 2 * template.drift for template in templates) + 1
    score_denominators = np.array(
        [max(len(template.terms), MIN_CONFIDENT_WORDS) for template in templates]
    )
    for chunk in chunks(batches):
        tokens, term_ids, row_indices, positions = _tokenise_chunk(chunk, vocabulary)
        postings = Postings(term_ids, positions + gap * (row_indices + 1))
        template_matches = [template.matches(postings) for template in templates]
        template_ids = np.repeat(
            np.arange(len(template_matches)),
            [len(positions) for positions, _ in template_matches],
        )
        positions, n_matched = np.hstack(template_matches)
        order = np.argsort(positions, kind="stable")
        template_ids, positions, n_matched = (
            template_ids[order],
            positions[order],
            n_matched[order],
        )
        doc_starts = tokens.bounds[:-1] + gap * np.arange(1, len(chunk) + 1)
        row_indices = np.searchsorted(doc_starts, positions, "right") - 1
        matches = pa.record_batch(
            {
                "template": template_ids,
                "label": labels.take(template_ids),
                "first_word": positions - doc_starts[row_indices],
                "score": n_matched / score_denominators[template_ids],
            }
        )
        matches_by_doc = list_array(
            matches.to_struct_array(), np.bincount(row_indices, minlength=len(chunk))
        )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_words": tokens.counts,
                "matches": matches_by_doc,
            }
        )


def scan_licences(
    documents: DataFrame, templates: Sequence[Template] = (*NAMES, *NOTICES)
) -> DataFrame:
    """Find all matches of `templates` in the full text of each row.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased.

    Returns one row per input row with `doc_id`, `n_words` and `matches`, which is sorted by position and then template.
    Each match has its `template` index, its `label`, the `first_word` of its first key phrase, and a `score` from 0 to
    1: the fraction of template words matched, scaled down for short templates. Null and empty texts have no words and
    no matches. Ids are passed through, so they may be null or duplicated. Other columns are ignored, and empty input
    produces empty output.
    """
    split_templates = [_split_template(template) for template in templates]
    if not split_templates or not all(
        parts[1::2] and all(parts[1::2]) for parts in split_templates
    ):
        raise ValueError(
            "There must be templates, and each needs a key phrase in braces"
        )
    terms = sorted(
        {word for parts in split_templates for part in parts for word in part}
    )
    vocabulary = pa.array(terms, pa.large_binary())
    term_to_id = {term: term_id for term_id, term in enumerate(terms)}

    partial_counts = documents.select("text").mapInArrow(
        partial(_count_documents, vocabulary), "term bigint, texts bigint"
    )
    doc_frequencies = np.zeros(len(terms), np.int64)
    for term_id, count in partial_counts.groupBy("term").sum("texts").collect():
        doc_frequencies[term_id] = count

    indexed_templates = [
        _IndexedTemplate(template, term_to_id, doc_frequencies)
        for template in templates
    ]
    scan = partial(
        _scan,
        vocabulary,
        indexed_templates,
        pa.array([template.label for template in templates]),
    )
    return documents.selectExpr("bigint(doc_id) AS doc_id", "text").mapInArrow(
        scan, f"doc_id bigint, {_SCAN_SCHEMA}"
    )
