import random

import pytest

import corpus_pipeline
from tests.llm.samples import (
    CONFLICTING_COLUMNS,
    collect_row_counts,
    corpus,
    apply_random_edits,
    random_text,
)

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
RNG = random.Random(12)
LEAK = random_text(RNG, 30)
BOILERPLATE = random_text(RNG, 12)
ORIGINAL = random_text(RNG, 300)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Write a test corpus and return its directory.

    IDs below 1000 are clean, IDs from 1000 are toxic, and IDs from 2000 cover one case for each later stage.
    """
    rng = random.Random(13)
    corpus_dir = tmp_path_factory.mktemp("corpus")
    texts = {doc_id: random_text(rng, 40, vocabulary=200) for doc_id in range(300)}
    # The toxic term is synthetic.
    texts |= {
        doc_id: f"{random_text(rng, 40, vocabulary=200)} grobnik"
        for doc_id in range(1000, 1060)
    }
    labels = [(doc_id, int(doc_id >= 1000)) for doc_id in texts]
    texts |= {
        doc_id: f"{random_text(rng, 30)}\n{BOILERPLATE}" for doc_id in range(2000, 2005)
    }
    texts |= {
        3000: ORIGINAL,
        3001: ORIGINAL,
        3002: apply_random_edits(rng, ORIGINAL, 3),
        4000: f"{random_text(rng, 50)} {LEAK}",
    }
    texts |= {
        900: None,
        901: "",
        902: " ".join(f"v{i}" for i in range(30_000)),
        None: "a text without an id",
    }
    rows = [
        (doc_id, text, None, rng.choice(["a", "b", None]), len(text or ""))
        for doc_id, text in texts.items()
    ]
    corpus(spark, [*rows, rows[0]], SCHEMA).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    corpus(spark, labels, "doc_id bigint, toxic int").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    corpus(spark, [(1, LEAK)], "item_id bigint, text string").write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    return str(corpus_dir)


def test_each_stage_removes_only_expected_documents(spark, folder):
    mixed_df = corpus_pipeline.run(spark, folder)
    output_dir = mixed_df.inputFiles()[0].rpartition("/mixing/")[0]
    tables = [spark.read.parquet(f"{folder}/documents.parquet")]
    tables += [
        spark.read.parquet(f"{output_dir}/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(table.dtypes == tables[0].dtypes for table in tables)
    id_counts = [collect_row_counts(table, "doc_id") for table in tables]
    removed_ids = [
        sorted(doc_id for (doc_id,) in before - after)
        for before, after in zip(id_counts, id_counts[1:])
    ]
    assert removed_ids == [list(range(1000, 1060)), [], [0, 3001, 3002], [4000]]

    retained_rows = tables[-1].collect()
    assert [row.doc_id for row in retained_rows if BOILERPLATE in (row.text or "")] == [
        2004
    ]
    assert all(
        row.n_chars == len(row.text or "") and list(row[5:]) == CONFLICTING_COLUMNS
        for row in retained_rows
    )
    blocks = mixed_df.collect()
    assert {doc_id for block in blocks for doc_id in block.doc_ids} <= {
        row.doc_id for row in retained_rows
    }
    word_count = sum(len((row.text or "").split()) for row in retained_rows)
    assert sum(len(block.text.split()) for block in blocks) == pytest.approx(
        word_count, abs=2
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_empty_input(spark, folder, name, stage):
    assert stage(spark, corpus(spark, [], SCHEMA), folder).collect() == []
