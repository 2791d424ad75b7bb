import random
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from ampatlas.llm.substring_dedup import dedup_substrings
from ampatlas.llm.suffix_automaton import SuffixAutomaton, build_automaton
from tests.llm.samples import (
    collect_row_counts,
    corpus,
    apply_random_edits,
    make_document_rows,
    random_text,
    spaced_words,
)

TEXTS = st.text("abc", max_size=25)


@settings(deadline=None)
@given(
    st.lists(TEXTS, min_size=1, max_size=5),
    st.text("abcd", max_size=25),
    st.integers(0, 5),
)
def test_matching_statistics_count_only_earlier_documents(passages, text, doc_id):
    def tokenise(chars):
        return [char.encode() for char in chars]

    def longest_match_length(end):
        return max(
            length
            for length in range(end + 1)
            if text[end - length : end] in " ".join(passages[:doc_id])
        )

    automaton = SuffixAutomaton(build_automaton(enumerate(map(tokenise, passages))))
    assert list(automaton.matching_statistics(tokenise(text), doc_id)) == [
        longest_match_length(end + 1) for end in range(len(text))
    ]


def brute_force_substring_dedup(rows, ngram_size):
    def enumerate_ngrams(words):
        return enumerate(zip(*(words[offset:] for offset in range(ngram_size))))

    min_doc_id_by_ngram, expected = {}, Counter()
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: row[0]
    ):
        for _, ngram in enumerate_ngrams(spaced_words(text)):
            min_doc_id_by_ngram.setdefault(ngram, doc_id)
    for doc_id, text in rows:
        words = spaced_words(text)
        starts = [
            start
            for start, ngram in enumerate_ngrams(words)
            if doc_id is not None and min_doc_id_by_ngram[ngram] < doc_id
        ]
        removed_indices = {
            start + offset for start in starts for offset in range(ngram_size)
        }
        expected[
            doc_id,
            len(words),
            len(removed_indices),
            *(word for i, word in enumerate(words) if i not in removed_indices),
        ] += 1
    return expected


def test_substring_dedup_matches_brute_force(spark, either_scale):
    rng = random.Random(3)
    shared_text = random_text(rng, 60)
    long_text = random_text(rng, 9000)
    texts = [
        f"{random_text(rng, rng.randrange(40))} {shared_text} {random_text(rng, rng.randrange(3))}"
        for _ in range(50)
    ]
    texts += [apply_random_edits(rng, shared_text, 3) for _ in range(10)] + [
        random_text(rng, 150, vocabulary=2) for _ in range(20)
    ]
    texts += [
        long_text,
        apply_random_edits(rng, long_text, 300),
        shared_text.upper(),
        shared_text.replace(" ", "\r\n"),
        "a " * 200,
        "a " * 13,
    ]
    texts += [
        " ".join(long_text.split()[start : start + rng.randrange(11, 16)])
        for start in range(0, 900, 30)
    ]
    rows = make_document_rows(rng, [*texts, " ".join([random_text(rng, 20)] * 3)])
    actual = dedup_substrings(corpus(spark, rows)).collect()
    assert Counter(
        (row.doc_id, row.n_words, row.n_removed, *spaced_words(row.text))
        for row in actual
    ) == brute_force_substring_dedup(rows, 13)
    assert {(row.spans, row.cut, row["a.b"]) for row in actual} == {
        ("spans", "cut", "a.b")
    }


def test_preserves_whitespace_outside_removed_spans(spark):
    rows = [(1, "é b  c"), (2, " x\ty\né\nb c  z\n"), (3, None), (4, "é b c")]
    assert set(
        collect_row_counts(
            dedup_substrings(corpus(spark, rows), min_words=3),
            "doc_id",
            "text",
            "n_removed",
        )
    ) == {
        (1, "é b  c", 0),
        (2, " x\ty\nz\n", 3),
        (3, None, 0),
        (4, "", 3),
    }


def test_handles_empty_input(spark):
    assert dedup_substrings(corpus(spark, [])).collect() == []
