import random
from collections import Counter
from itertools import combinations

import pytest

from ampatlas.llm import jaccard_join
from ampatlas.llm.jaccard_join import jaccard_classes, jaccard_pairs
from ampatlas.llm.shingle_sets import shingle_sets
from tests.llm.samples import (
    collect_row_counts,
    corpus,
    apply_random_edits,
    lower,
    make_document_rows,
    random_text,
    spaced_words,
)


def shingles(text, width=5):
    words = spaced_words(lower(text))
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    )


def find_similar_pairs(sets, threshold_percent=80):
    return [
        (a, b)
        for a, b in combinations(set(sets) - {frozenset()}, 2)
        if 100 * len(a & b) >= threshold_percent * len(a | b)
    ]


def make_near_duplicate_rows():
    """Build clusters of near-duplicates at varying edit distances.

    Also includes a chain of successive edits, a shared passage, short texts and a very long near-duplicate.
    """
    rng, texts = random.Random(1), []
    for n_words, n_copies, edit_limit in (
        (60, 12, 3),
        (150, 70, 7),
        (30, 10, 2),
        (400, 8, 20),
    ):
        base_text = random_text(rng, n_words)
        texts += [
            apply_random_edits(rng, base_text, rng.randrange(edit_limit), vocabulary=4)
            for _ in range(n_copies)
        ]
    for _ in range(15):
        texts.append(apply_random_edits(rng, texts[-1], 9))
    passage = random_text(rng, 100)
    long_text = random_text(rng, 12_000)
    texts += [f"{random_text(rng, rng.randrange(25))} {passage}" for _ in range(30)]
    texts += [random_text(rng, rng.randrange(1, 12), vocabulary=2) for _ in range(40)]
    return make_document_rows(
        rng,
        [
            *texts,
            long_text,
            apply_random_edits(rng, long_text, 50),
            passage.upper().replace(" ", "\n\t"),
            "É b",
            "é B",
        ],
    )


def test_connected_components_match_brute_force(spark, either_scale):
    rows = make_near_duplicate_rows()
    sets = [shingles(text) for _, text in rows]
    components = {shingle_set: {shingle_set} for shingle_set in sets}
    for a, b in find_similar_pairs(sets):
        components |= dict.fromkeys(merged := components[a] | components[b], merged)
    assert max(map(len, components.values())) > 30
    expected = Counter()
    for (doc_id, _), shingle_set in zip(rows, sets, strict=True):
        member_ids = [
            row[0]
            for row, other in zip(rows, sets, strict=True)
            if other in components[shingle_set] and row[0] is not None
        ]
        expected[
            doc_id,
            len(shingle_set),
            min(member_ids, default=None) if shingle_set else doc_id,
        ] += 1
    assert (
        collect_row_counts(
            jaccard_classes(corpus(spark, rows)), "doc_id", "n_shingles", "component_id"
        )
        == expected
    )


@pytest.mark.parametrize(("width", "percent", "block"), [(5, 80, 4000), (2, 55, 2**18)])
def test_pairs_match_brute_force(spark, monkeypatch, width, percent, block):
    monkeypatch.setattr(jaccard_join, "BLOCK_SHINGLES", block)
    rows = list(enumerate(text for _, text in make_near_duplicate_rows()))
    sets = [shingles(text, width) for _, text in rows]
    pairs_df, members_df = jaccard_pairs(corpus(spark, rows), width, percent)
    assert collect_row_counts(pairs_df) == Counter(
        (*sorted(map(sets.index, (a, b))), len(a & b), len(a & b) / len(a | b))
        for a, b in find_similar_pairs(sets, percent)
    )
    assert collect_row_counts(members_df) == Counter(
        (doc_id, len(shingle_set), sets.index(shingle_set) if shingle_set else doc_id)
        for doc_id, shingle_set in enumerate(sets)
    )


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{i}" for i in range(300)]
    word_lists = [words[:104], words[:84], words[150:254], words[150:233]]
    result_df = jaccard_classes(
        corpus(spark, list(enumerate(map(" ".join, word_lists))))
    )
    assert set(
        collect_row_counts(result_df, "doc_id", "n_shingles", "component_id")
    ) == {(0, 100, 0), (1, 80, 0), (2, 100, 2), (3, 79, 3)}


def test_edge_count_is_linear_in_cluster_size(spark):
    rng = random.Random(2)
    base_text = random_text(rng, 300)
    rows = [
        (doc_id, apply_random_edits(rng, base_text, doc_id % 3))
        for doc_id in range(3000)
    ]
    sets = shingle_sets(corpus(spark, rows), 5, 80)
    families = jaccard_join._summarise_families(sets)
    blocks_df = jaccard_join._build_blocks(sets, families, 80, with_cores=True)
    n_members, max_block_size = blocks_df.selectExpr(
        "sum(size(members))", "max(size(members))"
    ).first()
    assert n_members > 1000 and max_block_size < 700
    assert (
        jaccard_join._find_edges(families, blocks_df, 80, forest=True).count()
        < n_members
    )
