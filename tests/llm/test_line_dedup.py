import random
from collections import Counter, defaultdict

from ampatlas.llm.line_dedup import LineRunStore, dedup_lines, hash_lines
from tests.llm.samples import (
    collect_row_counts,
    corpus,
    lower,
    make_document_rows,
    random_text,
)


def key(line):
    return lower(line.strip(" \t\n\v\f\r"))


def brute_force_line_dedup(rows):
    doc_ids_by_line = defaultdict(set)
    expected = Counter()
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[key(line)] |= {doc_id} - {None}
    canonical_doc_ids = {
        line: max(ids)
        for line, ids in doc_ids_by_line.items()
        if len(line) >= 40 and len(ids) >= 5
    }
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line for line in lines if canonical_doc_ids.get(key(line), doc_id) == doc_id
        ]
        expected[
            doc_id,
            text and "\n".join(retained_lines),
            len(lines),
            len(lines) - len(retained_lines),
        ] += 1
    return expected


def test_line_dedup_matches_brute_force(spark, either_scale):
    rng = random.Random(4)
    line_pool = [random_text(rng, 9) for _ in range(70)] + [
        "é" * 39,
        "é" * 40,
        "É" * 40,
        "\U0001f600" * 39,
        "",
        "short",
    ] * 3
    line_pool += [
        "é" + "a" * 39,
        "\xa0" + line_pool[0],
        "\N{KELVIN SIGN}" + "a" * 39,
        "k" + "a" * 39,
    ] * 3
    formatters = [str, str, str.upper, " \t{}\v\f\r".format]
    texts = [
        "\n".join(
            rng.choice(formatters)(rng.choice(line_pool))
            for _ in range(rng.randrange(1, 12))
        )
        for _ in range(70)
    ]
    rows = make_document_rows(
        rng, [*texts, "\n".join([line_pool[1], random_text(rng, 10), ""] * 4000)]
    )
    expected = brute_force_line_dedup(rows)
    assert sum(row[3] > 0 for row in expected) > 30
    deduped_df = dedup_lines(
        corpus(spark, rows),
        **({"batches": 4, "fan_in": 3} if "tiny" in either_scale else {}),
    )
    assert (
        collect_row_counts(deduped_df, "doc_id", "text", "n_lines", "n_dropped")
        == expected
    )
    assert deduped_df.first().lost == "lost"


def test_line_hashes_match_only_for_equal_normalised_lines(spark):
    lines = [
        "café a",
        "CAFé A",
        " café a\r",
        "CAFÉ A",
        "café+a",
        "caf%C3%A9+a",
        "caf%c3%a9+a",
        "café%20a",
        "café\0a",
    ]
    lines += [
        "İ",
        "i",
        "I",
        "ı",
        "\N{KELVIN SIGN}",
        "k",
        "\U0001f600Z",
        "\U0001f600z",
        "\U0001f601z",
    ]
    hashed_rows = hash_lines(
        corpus(spark, list(enumerate(lines))), min_length=1
    ).collect()
    pairs = {(key(lines[row.doc_id]), bytes(row.line_hash)) for row in hashed_rows}
    assert (
        len(pairs)
        == len(set(map(key, lines)))
        == len({line_hash for _, line_hash in pairs})
    )


def test_run_store_compacts_and_resumes_after_restart(spark, tmp_path):
    def make_batch(doc_id):
        return spark.range(1).selectExpr(
            f"{doc_id}L AS doc_id", f"explode(array(X'FF', X'0{doc_id}')) AS line_hash"
        )

    with LineRunStore(spark, tmp_path, buckets=2, fan_in=2) as store:
        for doc_id in 1, 2, 3:
            store.add(make_batch(doc_id))
    (tmp_path / "lines_3_4_2_0").mkdir()
    with LineRunStore(spark, tmp_path, buckets=2, fan_in=2) as store:
        assert [(run.first, run.end) for run in store.runs] == [(0, 2), (2, 3)]
        plan = (
            store.unseen(make_batch(4).repartition(2, "line_hash"))
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )
        assert (plan.count("SortMergeJoin"), plan.count("Exchange")) == (2, 1)
        assert store.merged().count() == 4
        store.add(make_batch(4))
        assert [(run.first, run.end) for run in store.runs] == [(0, 4)]
        assert sorted(
            collect_row_counts(store.merged(), "n_docs", "keeper").elements()
        ) == [(1, 1), (1, 2), (1, 3), (1, 4), (4, 1)]
    assert not [
        table for table in spark.catalog.listTables() if table.name.startswith("lines_")
    ]
