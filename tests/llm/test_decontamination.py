import random
from collections import Counter

import pytest

from ampatlas.llm.decontamination import measure_contamination, index_corpus
from ampatlas.llm.positional_index import PositionalIndex
from tests.llm.samples import (
    collect_row_counts,
    bare_words,
    corpus,
    apply_random_edits,
    make_document_rows,
    random_text,
)

ITEMS_SCHEMA = "item_id bigint, text string"


def occurrences(words, ngram, slop):
    for start in (pos for pos, word in enumerate(words) if word == ngram[0]):
        remaining = list(ngram)
        for pos, word in enumerate(words[start : start + len(ngram) + slop], start):
            if word == remaining[0] and not (remaining := remaining[1:]):
                yield range(start, pos + 1)
                break


def brute_force_decontaminate(rows, items, width, slop):
    expected = Counter()
    for doc_id, text in rows:
        words = bare_words(text)
        hit_positions = set()
        matched_ids = set()
        for item_id, item_words in (
            (item_id, bare_words(item_text)) for item_id, item_text in items
        ):
            for start in range(max(len(item_words) - width + 1, bool(item_words))):
                for span in occurrences(words, item_words[start : start + width], slop):
                    hit_positions.update(span)
                    matched_ids.add(item_id)
        item_ids = tuple(sorted(map(str, matched_ids - {None})))
        expected[
            doc_id,
            len(words),
            len(hit_positions),
            item_ids,
            bool(hit_positions) and 20 * len(hit_positions) >= len(words),
        ] += 1
    return expected


@pytest.mark.parametrize(("width", "slop"), [(13, 0), (6, 2)])
def test_contamination_matches_brute_force(spark, either_scale, width, slop):
    rng = random.Random(7)
    item_texts = [random_text(rng, size) for size in (13, 14, 30, 40, 12, 5, 20)]
    item_texts += [
        random_text(rng, 25, vocabulary=2),
        "w1 w1 w0",
        "One!",
        "日本語",
        None,
        "?!",
    ]
    items = [
        *enumerate(item_texts),
        (2, item_texts[2]),
        (100, item_texts[2]),
        (None, random_text(rng, 15)),
    ]
    texts = [
        f"{random_text(rng, rng.randrange(400))} {apply_random_edits(rng, rng.choice(item_texts[:7]), 2)}"
        for _ in range(40)
    ]
    texts += [random_text(rng, 200, vocabulary=2) for _ in range(8)] + [
        item_texts[3].upper().replace(" ", ",\n"),
        items[-1][1],
    ]
    texts += [f"{item_texts[0]} {'pad ' * size}" for size in (247, 248, 5000)]
    item_words = item_texts[6].split()
    rows = [
        (1000, " ".join(item_words[:4])),
        (1001, " ".join(item_words[4:])),
        *make_document_rows(rng, texts),
    ]
    actual = measure_contamination(
        index_corpus(corpus(spark, rows)),
        corpus(spark, items, ITEMS_SCHEMA),
        width,
        slop=slop,
    ).collect()
    assert Counter(
        (row.doc_id, row.n_words, row.n_hit, tuple(row.item_ids), row.contaminated)
        for row in actual
    ) == brute_force_decontaminate(rows, items, width, slop)


def test_saved_index_can_be_reloaded_and_searched(spark, tmp_path):
    PositionalIndex.build(
        corpus(spark, [(1, "a b c x a b y c"), (2, "..."), (3, None)]),
        tmp_path / "index",
    )
    index = PositionalIndex(spark, tmp_path / "index")
    items_df = corpus(spark, [(9, "A b, c")], ITEMS_SCHEMA)
    span_columns = "doc_id", "item_id", "first_word", "end_word"
    assert set(collect_row_counts(index.search(items_df), *span_columns)) == {
        (1, "9", 0, 3)
    }
    assert set(collect_row_counts(index.search(items_df, slop=1), *span_columns)) == {
        (1, "9", 0, 3),
        (1, "9", 4, 8),
    }
    assert collect_row_counts(
        measure_contamination(index, corpus(spark, [], ITEMS_SCHEMA)),
        "n_hit",
        "contaminated",
    ) == {(0, False): 3}
