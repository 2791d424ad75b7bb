import random
import re
from collections import Counter, defaultdict
from itertools import cycle

import pytest

from ampatlas.llm.mixing import mix_sources, permute_index
from tests.llm.samples import (
    collect_row_counts,
    corpus,
    make_document_rows,
    spaced_words,
)

SCHEMA = "doc_id bigint, text string, source string"


def make_multi_source_rows():
    """Build rows from texts with unique words, spread over one large source, small ones, an empty one and a null one."""
    rng = random.Random(8)
    sizes = [rng.randrange(1, 120) for _ in range(150)] + [6000]
    rows = make_document_rows(
        rng,
        [
            "\n ".join(f"d{doc_index}w{word_index}" for word_index in range(size))
            for doc_index, size in enumerate(sizes)
        ],
    )
    sources = rng.choices(
        ["big", "Zed", "é", None, "\uffff", "\U0001f600"],
        [12, 1, 4, 3, 1, 2],
        k=len(rows),
    )
    return [
        *((*row, source) for row, source in zip(rows, sources, strict=True)),
        (7, "", "empty"),
        (8, "a b", ""),
    ]


def redistribute_targets(sizes, weights, total_words):
    targets = {}
    while unallocated := [source for source in sizes if source not in targets]:
        words_per_weight = (total_words - sum(targets.values())) / sum(
            weights[source] for source in unallocated
        )
        capped = {
            source: 3 * sizes[source]
            for source in unallocated
            if words_per_weight * weights[source] > 3 * sizes[source]
        }
        targets |= capped or {
            source: words_per_weight * weights[source] for source in unallocated
        }
    return targets


def test_mix_meets_source_targets_with_expected_words(spark):
    rows, sizes = make_multi_source_rows(), Counter()
    for _, text, source in rows:
        sizes[source] += len(spaced_words(text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = redistribute_targets(
        sizes, dict(zip(sorted_sources, cycle((5, 2, 1)))), sizes.total()
    )
    assert sum(targets[source] == 3 * sizes[source] > 0 for source in sizes) > 1

    mix = mix_sources(
        corpus(spark, rows, SCHEMA), (5, 2, 1), block_words=32, shard_blocks=50
    )
    usage = mix.usage().collect()
    sampled_words = Counter()
    assert Counter((row.doc_id, row.size) for row in usage) == Counter(
        (r[0], len(spaced_words(r[1]))) for r in rows
    )
    for row in usage:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        epochs = round(row.target) // max(row.source_size, 1)
        assert epochs * row.size <= row.taken <= min(epochs + 1, 3) * row.size
        sampled_words[row.source] += row.taken
    assert all(abs(sampled_words[source] - targets[source]) <= 0.5 for source in sizes)

    blocks = mix.texts(corpus(spark, rows, SCHEMA)).collect()
    shards = defaultdict(dict)
    for block in blocks:
        assert len(block.text.split(" ")) == block.n_words
        shards[block.shard][block.slot] = block.source
    assert sum(block.n_words != 32 for block in blocks) <= 3 * len(sizes)
    assert sum(map(len, shards.values())) == len(blocks)
    assert all(sorted(slots) == list(range(len(slots))) for slots in shards.values())
    assert (
        len({frozenset(Counter(slots.values()).items()) for slots in shards.values()})
        > len(shards) // 2
    )
    word_counts_by_doc = Counter(
        word.partition("w")[0] for block in blocks for word in block.text.split(" ")
    )
    assert word_counts_by_doc["d150"] == next(
        row.taken for row in usage if row.size == 6000
    )

    reordered_mix = mix_sources(
        corpus(spark, rows[::-1], SCHEMA, partitions=5),
        (5, 2, 1),
        block_words=32,
        shard_blocks=50,
    )
    assert collect_row_counts(reordered_mix.usage()) == Counter(map(tuple, usage))


def test_named_weights_exclude_unlisted_sources(spark):
    rows = [(1, "a " * 100, "it's"), (2, "b " * 100, None), (3, "c " * 200, "other")]
    mix = mix_sources(
        corpus(spark, rows, SCHEMA), {"it's": 3, None: 1}, share=0.5, block_words=8
    )
    assert set(collect_row_counts(mix.usage(), "doc_id", "taken")) == {
        (1, 150),
        (2, 50),
        (3, 0),
    }


def test_each_duplicate_row_contributes_words(spark):
    documents_df = corpus(
        spark,
        [(1, "a b c", "x")] * 200 + [(1, "a b c", "y")] * 100 + [(2, "d " * 300, "y")],
        SCHEMA,
    )
    blocks = (
        mix_sources(documents_df, (1,), block_words=8).texts(documents_df).collect()
    )
    assert Counter(
        word for block in blocks for word in block.text.split(" ")
    ) == dict.fromkeys("abcd", 300)


def test_large_sample_is_repartitioned_for_permutation(spark):
    mix = mix_sources(
        corpus(spark, [(1, "a " * 40_000, "x")], SCHEMA), (1,), block_words=1
    )
    plan = mix.blocks._jdf.queryExecution().executedPlan().toString()
    assert re.search(
        r"hashpartitioning\(shard#\w+, source_id#\w+, 8\), REPARTITION_BY_NUM", plan
    )


def test_corpus_without_words_has_zero_usage(spark):
    mix = mix_sources(corpus(spark, [(1, None, "a"), (2, " ", None)], SCHEMA), (1,))
    assert collect_row_counts(mix.usage(), "size", "target", "taken") == {
        (0, 0.0, 0): 2
    }


def test_index_permutations_are_bijective_and_differ_by_key(spark):
    cases_df = spark.range(2).selectExpr(
        "id AS key", "explode(array(1, 2, 97, 256)) AS n"
    )
    permutation_expr = (
        f"transform(sequence(0, n - 1), i -> {permute_index('i', 'n', 'key')}) AS order"
    )
    rows = cases_df.selectExpr("n", permutation_expr).collect()
    assert all(sorted(row.order) == list(range(row.n)) for row in rows)
    assert (
        len(
            {
                tuple(row.order)
                for row in rows
                if row.n > 2 and row.order != sorted(row.order)
            }
        )
        == 4
    )
