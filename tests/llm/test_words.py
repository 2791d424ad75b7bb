import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from ampatlas.llm.arrays import compress_matrix, unpack
from ampatlas.llm.words import (
    LOWER_ALNUM_TOKEN_TABLE,
    LOWER_WHITESPACE_TOKEN_TABLE,
    WHITESPACE_TOKEN_TABLE,
    TokenisedTexts,
    chunks,
)
from tests.llm.samples import bare_words, lower, spaced_words

TEXT_FRAGMENTS = st.sampled_from(
    [*"aAbZ09 \t\n\v\f\r\0\x1c\x85\xa0.,_`{Éß日\U0001f600", "long" * 4, "longer" * 12]
)
TEXTS = st.lists(
    st.none() | st.lists(TEXT_FRAGMENTS, max_size=30).map("".join), max_size=6
)


@settings(deadline=None)
@given(TEXTS)
def test_tokenisation_matches_regex_reference(texts):
    for token_table, tokenise in (WHITESPACE_TOKEN_TABLE, spaced_words), (
        LOWER_ALNUM_TOKEN_TABLE,
        bare_words,
    ):
        tokenised = TokenisedTexts(
            pa.array(["skipped", *texts], pa.string())[1:], token_table
        )
        assert tokenised.counts.tolist() == [len(tokenise(text)) for text in texts]
        assert tokenised.spelled().to_pylist() == [
            word.encode() for text in texts for word in tokenise(text)
        ]


@settings(deadline=None)
@given(TEXTS, st.integers(1, 4))
def test_ngram_hashes_are_equal_iff_tokens_are_equal(texts, ngram_size):
    texts = [*texts, *reversed(texts)]
    hashes, row_indices, starts = TokenisedTexts(
        pa.array(texts, pa.string()), LOWER_WHITESPACE_TOKEN_TABLE
    ).windows(ngram_size, short_texts=True)
    words_by_row = [spaced_words(lower(text)) for text in texts]
    assert len(hashes) == sum(
        max(len(words) - ngram_size + 1, 1) for words in words_by_row if words
    )
    ngrams = [
        tuple(words_by_row[row][start : start + ngram_size])
        for row, start in zip(row_indices, starts, strict=True)
    ]
    assert (
        len(set(hashes))
        == len(set(ngrams))
        == len(set(zip(hashes, ngrams, strict=True)))
    )


@settings(deadline=None)
@given(st.lists(TEXTS, max_size=4), st.integers(1, 400))
def test_chunks_preserve_all_rows_in_order(batches, size_limit):
    output_chunks = list(
        chunks(
            [
                pa.record_batch({"text": pa.array(texts, pa.string())})
                for texts in batches
            ],
            size_limit,
        )
    )
    assert [
        text for chunk in output_chunks for text in chunk["text"].to_pylist()
    ] == sum(batches, [])
    assert all(
        len(chunk)
        and sum(len(text or "") for text in chunk["text"].to_pylist()[:-1]) < size_limit
        for chunk in output_chunks
    )


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(-(2**63), 2**63 - 1), st.integers(0, 9))))
def test_matrix_compression_round_trip(rows):
    matrix = np.array(rows, np.int64).reshape(-1, 2).T
    assert np.array_equal(unpack(compress_matrix(matrix)), matrix)
