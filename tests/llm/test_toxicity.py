import math
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from ampatlas.llm.toxicity import (
    FeatureConfig,
    FtrlConfig,
    score_toxicity,
    train_toxicity,
)
from tests.llm.samples import corpus, make_document_rows, random_text

LABELS_SCHEMA = "doc_id bigint, toxic int"


def test_ftrl_matches_published_update_rule():
    rng = random.Random(5)
    ftrl = FtrlConfig(l1=0.3, epochs=2)
    feature_config = FeatureConfig(bits=4)
    examples = [np.array(rng.sample(range(16), 4)) for _ in range(60)]
    labels = [int(2 in example) for example in examples]
    z, n = defaultdict(float), defaultdict(float)

    def compute_weight(feature):
        thresholded_z = math.copysign(max(abs(z[feature]) - ftrl.l1, 0), z[feature])
        return -thresholded_z / (
            (ftrl.beta + math.sqrt(n[feature])) / ftrl.alpha + ftrl.l2
        )

    for epoch in range(ftrl.epochs):
        for i in np.random.default_rng(epoch).permutation(len(examples)):
            values = {
                feature: feature_config.sequence_value if feature % 2 else 1
                for feature in [*examples[i], 16]
            }
            error = (
                1
                / (
                    1
                    + math.exp(
                        -sum(
                            compute_weight(feature) * x for feature, x in values.items()
                        )
                    )
                )
                - labels[i]
            )
            for feature, x in values.items():
                sigma = (
                    math.sqrt(n[feature] + (error * x) ** 2) - math.sqrt(n[feature])
                ) / ftrl.alpha
                z[feature] += error * x - sigma * compute_weight(feature)
                n[feature] += (error * x) ** 2
    assert ftrl.fit(examples, labels, feature_config) == pytest.approx(
        list(map(compute_weight, range(17))), abs=1e-3
    )


def test_features_do_not_cross_document_boundaries():
    row_indices, _ = FeatureConfig().of(pa.array(["a b c d", None, "A, a!", ""]))
    assert np.bincount(row_indices, minlength=4).tolist() == [
        4 + 3 + 2 + 1,
        0,
        1 + 1,
        0,
    ]


def test_inflected_forms_share_stem_features():
    row_indices, feature_ids = FeatureConfig().of(
        pa.array(["turnip", "Turnips", "turning", "tur"])
    )
    base, plural, other, short = (
        set(feature_ids[row_indices == row]) for row in range(4)
    )
    assert [len(base & features) for features in (base, plural, other, short)] == [
        3,
        2,
        1,
        0,
    ]


def test_ratios_measure_feature_class_association():
    examples = [
        np.array(feature_ids, int) for feature_ids in ([0, 1], [0, 1], [0, 2], [0, 2])
    ]
    ratios = FeatureConfig(bits=2, smoothing=4).ratios(examples, [1, 1, 0, 0])
    assert ratios == pytest.approx([0, math.log(2), math.log(2), 0])
    assert np.isfinite(
        FeatureConfig(bits=2).ratios([np.array([], int), np.array([1])], [1, 0])
    ).all()


def test_learns_rare_toxic_terms_from_long_texts(spark):
    # The toxic terms are synthetic. Each appears in only four labelled texts, among 300 non-toxic words.
    rng = random.Random(7)
    toxic_terms = [f"grobnik{i}" for i in range(30)]

    def make_texts(phrases):
        return [
            f"{random_text(rng, 150, vocabulary=2000)} {phrase} {random_text(rng, 150, vocabulary=2000)}"
            for phrase in phrases
        ]

    phrases = toxic_terms * 4 + [""] * 900
    labels_df = corpus(
        spark,
        [(doc_id, int(bool(phrase))) for doc_id, phrase in enumerate(phrases)],
        LABELS_SCHEMA,
    )
    model = train_toxicity(
        corpus(spark, list(enumerate(make_texts(phrases)))), labels_df
    )
    scored_df = score_toxicity(
        corpus(spark, list(enumerate(make_texts(toxic_terms + [""] * 200)))), model
    )
    is_true_positive = [
        row.doc_id < len(toxic_terms)
        for row in scored_df.filter("predicted = 1").collect()
    ]
    assert is_true_positive.count(True) >= len(toxic_terms) / 2
    assert is_true_positive.count(False) <= 4


def test_learns_sparse_model_from_unigrams_and_skip_grams(spark, either_scale):
    # The toxic phrases are synthetic. The words of the second are non-toxic in any other order.
    rng = random.Random(6)

    def make_text(is_toxic):
        gap_word = random_text(rng, 1)
        phrase = rng.choice(
            ["Grobnik!", f"you {gap_word} turnip"]
            if is_toxic
            else ["", f"turnip {gap_word} you"]
        )
        return f"{random_text(rng, rng.randrange(40))} {phrase} {random_text(rng, rng.randrange(40))}"

    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(1500)]
    documents_df = corpus(
        spark,
        [(doc_id, make_text(is_toxic)) for doc_id, is_toxic in labels]
        + [(1, None), (None, "x")],
    )
    model = train_toxicity(
        documents_df,
        corpus(spark, [*labels, (None, 1), (1, None), (0, 0), (2, 7)], LABELS_SCHEMA),
    )
    assert 0 < len(model.weights) < 500

    toxic_texts = [make_text(True) for _ in range(50)] + [
        f"{'filler ' * 200_000} grobnik"
    ]
    rows = make_document_rows(rng, [make_text(False) for _ in range(150)] + toxic_texts)
    scored_rows = (
        score_toxicity(corpus(spark, rows), model)
        .select("text", "score", "predicted")
        .collect()
    )
    assert len(scored_rows) == len(rows)
    assert all(
        0 <= row.score <= 1
        and row.predicted == (row.score >= 0.3) == (row.text in toxic_texts)
        for row in scored_rows
    )
    assert len({row.score for row in scored_rows if not (row.text or "").strip()}) == 1


@pytest.mark.parametrize(
    ("labels", "predicted"), [([], 0), ([(1, 0)], 0), ([(1, 1)], 1)]
)
def test_empty_or_single_class_labels_give_constant_prediction(
    spark, labels, predicted
):
    documents_df = corpus(spark, [(1, "some words"), (2, None)])
    model = train_toxicity(documents_df, corpus(spark, labels, LABELS_SCHEMA))
    assert [row.predicted for row in score_toxicity(documents_df, model).collect()] == [
        predicted
    ] * 2
