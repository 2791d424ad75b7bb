"""A toxicity classifier: FTRL-proximal logistic regression over hashed word n-grams and skip-grams.

The optimiser follows McMahan et al., "Ad click prediction: a view from the trenches" (2013). Each feature has its own
learning rate, so rare insults are learned from few examples, and the L1 penalty leaves all but a few thousand weights
at exactly zero. During training, features are scaled by their log-count ratios, following Wang and Manning,
"Baselines and bigrams" (2012), so that neutral words in a toxic text do not absorb weight that belongs to the insult.
Word stems are also features, so that the model generalises to rare inflections of an insult.

Each task trains on one shard of the examples, and Spark averages the weights. Scoring broadcasts those weights and
requires no shuffle.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, broadcast, col, xxhash64

from ampatlas.functions.expressions import with_columns, aliased_columns
from ampatlas.llm.arrays import run_starts
from ampatlas.llm.corpus import releasing_shuffles
from ampatlas.llm.words import (
    LOWER_ALNUM_TOKEN_TABLE,
    TokenisedTexts,
    chunks,
    combine_hashes,
)
from ampatlas.operators.joins import measure

# Target bytes of training text per task.
SHARD_BYTES = 32 * 2**20

_CHUNK_BYTES = 2**20


@dataclass(frozen=True)
class FeatureConfig:
    """Feature hashing settings. Each feature counts once per text, regardless of its frequency.

    Attributes:
        shapes: Word offsets of each n-gram pattern. Defaults to unigrams, bigrams, and pairs that skip 1 or 2 words.
        stem_bytes: Lengths of word-prefix features, up to 8 bytes, so that inflected forms share features.
        sequence_value: The value of a multi-word feature. Single-word features have value 1.
        bits: There are 2 ** bits features, and at most as many weights. Unigrams and stems use the even indices.
        smoothing: The pseudocount added to each feature's count under both labels in `ratios`.
    """

    shapes: tuple[tuple[int, ...], ...] = ((0,), (0, 1), (0, 2), (0, 3))
    stem_bytes: tuple[int, ...] = (4, 6, 8)
    sequence_value: float = 0.25
    bits: int = 22
    smoothing: float = 4.0

    def values(self, feature_ids: np.ndarray) -> np.ndarray:
        return np.array([1, self.sequence_value], np.float32)[feature_ids & 1]

    def _even(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> (65 - self.bits)).view(np.int64) << 1

    def of(
        self, texts: pa.Array, feature_mask: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, distinct (text index, feature id) pairs, optionally filtered by `feature_mask`."""
        words = TokenisedTexts(texts, LOWER_ALNUM_TOKEN_TABLE)
        hashes = words.hashes()
        rows = np.repeat(np.arange(len(texts)), words.counts)
        pairs = []
        for seed, shape in enumerate(self.shapes):
            count = max(len(hashes) - shape[-1], 0)
            feature_hashes = combine_hashes(
                (hashes[shift : shift + count] for shift in shape), seed
            )
            feature_ids = self._even(feature_hashes) | (len(shape) > 1)
            selected = rows[:count] == rows[shape[-1] :]
            selected = np.flatnonzero(
                selected
                if feature_mask is None
                else selected & feature_mask[feature_ids]
            )
            pairs.append(rows[selected] << self.bits | feature_ids[selected])
        for word_indices, feature_hashes in map(words.stems, self.stem_bytes):
            feature_ids = self._even(feature_hashes)
            selected = (
                slice(None) if feature_mask is None else feature_mask[feature_ids]
            )
            pairs.append(
                rows[word_indices[selected]] << self.bits | feature_ids[selected]
            )
        pairs = np.sort(np.concatenate(pairs))
        pairs = pairs[run_starts(pairs)]
        return pairs >> self.bits, pairs & (2**self.bits - 1)

    def ratios(self, examples: list[np.ndarray], labels: list[int]) -> np.ndarray:
        """Return each feature's absolute log-count ratio between the two classes."""
        counts = np.zeros((2, 2**self.bits), np.float32)
        for feature_ids, label in zip(examples, labels, strict=True):
            counts[label, feature_ids] += 1
        totals = counts.sum(axis=1, keepdims=True) + 1
        counts *= totals.sum() / totals
        counts += self.smoothing
        ratios = counts[1] / counts[0]
        return np.abs(np.log(ratios, out=ratios), out=ratios)


@dataclass(frozen=True)
class FtrlConfig:
    """FTRL hyperparameters. The per-feature learning rate is `alpha` / (`beta` + sqrt(sum of squared gradients))."""

    alpha: float = 2.5
    beta: float = 1.0
    l1: float = 2.0
    l2: float = 0.01
    epochs: int = 4

    def weights(self, z: np.ndarray, sqrt_n: np.ndarray) -> np.ndarray:
        return (np.clip(z, -self.l1, self.l1) - z) / (
            (self.beta + sqrt_n) / self.alpha + self.l2
        )

    def fit(
        self,
        examples: list[np.ndarray],
        labels: list[int],
        feature_config: FeatureConfig,
        scales: np.ndarray | float = 1.0,
    ) -> np.ndarray:
        """Train on examples given as arrays of feature ids, and return all feature weights followed by the intercept.

        Features are multiplied by `scales` in training. These are folded into the weights, so scoring can omit them.
        """
        z, sqrt_n = np.zeros((2, 2**feature_config.bits + 1), np.float32)
        scale_factors = np.ones_like(z)
        scale_factors[:-1] = scales
        for epoch in range(self.epochs):
            for i in np.random.default_rng(epoch).permutation(len(examples)):
                active_ids = np.append(examples[i], len(z) - 1)
                values = feature_config.values(active_ids) * scale_factors[active_ids]
                active_z = z[active_ids]
                active_sqrt_n = sqrt_n[active_ids]
                weights = self.weights(active_z, active_sqrt_n)
                gradient = (
                    0.5 + 0.5 * math.tanh(weights @ values / 2) - labels[i]
                ) * values
                sqrt_n[active_ids] = new_sqrt_n = np.sqrt(
                    active_sqrt_n**2 + gradient**2
                )
                z[active_ids] = (
                    active_z
                    + gradient
                    - (new_sqrt_n - active_sqrt_n) / self.alpha * weights
                )
        return self.weights(z, sqrt_n) * scale_factors


@dataclass(frozen=True)
class ToxicityModel:
    """Sparse logistic regression model: the non-zero weights, their feature indices and the intercept."""

    features: FeatureConfig
    indices: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(self, spark: SparkSession, text: Column | str = "text") -> Column:
        """Return the toxicity probability of the full text. Null texts and texts with no words use only the intercept."""
        feature_config = self.features
        intercept = self.intercept
        broadcast_weights = spark.sparkContext.broadcast((self.indices, self.weights))

        def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            indices, weights = broadcast_weights.value
            feature_mask = np.zeros(2**feature_config.bits, bool)
            feature_mask[indices] = True
            for texts in batches:
                margins = [np.empty(0)]
                for chunk in chunks([pa.record_batch({"text": texts})], _CHUNK_BYTES):
                    rows, feature_ids = feature_config.of(chunk["text"], feature_mask)
                    contributions = weights[
                        np.searchsorted(indices, feature_ids)
                    ] * feature_config.values(feature_ids)
                    margins.append(
                        intercept + np.bincount(rows, contributions, len(chunk))
                    )
                yield pa.array(np.exp(-np.logaddexp(0, -np.concatenate(margins))))

        return arrow_udf(score_batches, "double")(text)


def _select_training_examples(
    documents: DataFrame, labels: DataFrame, max_labels: int
) -> DataFrame:
    valid_labels = labels.filter("doc_id IS NOT NULL AND int(toxic) IN (0, 1)").groupBy(
        "doc_id"
    )
    sampled_labels = (
        valid_labels.agg(*aliased_columns(label="max(int(toxic))"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_labels)
    )
    labelled = documents.select("doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    return labelled.selectExpr("ifnull(text, '') AS text", "label").distinct()


def _drop_rare_features(
    examples: list[np.ndarray], n_features: int, min_examples: int
) -> None:
    """Drop features seen in fewer than `min_examples` examples, in place to avoid a second copy of the shard."""
    counts = np.zeros(n_features, np.int32)
    for feature_ids in examples:
        counts[feature_ids] += 1
    for i, feature_ids in enumerate(examples):
        examples[i] = feature_ids[counts[feature_ids] >= min_examples]


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    feature_config: FeatureConfig = FeatureConfig(),
    optimiser: FtrlConfig = FtrlConfig(),
    max_labels: int = 50_000,
    min_examples: int = 3,
) -> ToxicityModel:
    """Train on the full text of the documents whose `doc_id` has a `toxic` value of 0 or 1 in `labels`.

    At most `max_labels` labelled ids are sampled by hash. Text is the only model input, and identical examples are
    deduplicated. Null ids and other label values are ignored, and an id with conflicting labels is treated as toxic.
    Unless both classes are present, the model predicts a constant: near 1 if all examples are toxic, and near 0 if
    none is toxic or the training set is empty.

    Each shard drops features that occur in fewer than `min_examples` of its examples, since they would only cause
    overfitting.
    """
    with releasing_shuffles(documents.sparkSession):
        examples = measure(
            _select_training_examples(documents, labels, max_labels), weight="label"
        )
    if examples.weight in (0, examples.rows):
        return ToxicityModel(
            feature_config,
            np.empty(0, np.int64),
            np.empty(0),
            10.0 if examples.weight else -10.0,
        )

    def fit_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("text_hash", "ascending"), ("label", "ascending")])
        example_features = []
        for chunk in chunks(shard.to_batches(), _CHUNK_BYTES):
            rows, feature_ids = feature_config.of(chunk["text"])
            example_features += np.split(
                feature_ids.astype(np.int32),
                np.searchsorted(rows, np.arange(1, len(chunk))),
            )
        shard_labels = shard["label"].to_pylist()
        ratios = feature_config.ratios(example_features, shard_labels)
        _drop_rare_features(example_features, len(ratios), min_examples)
        weights = optimiser.fit(example_features, shard_labels, feature_config, ratios)
        return pa.table(
            {"feature": np.flatnonzero(weights), "weight": weights[weights != 0]}
        )

    num_shards = examples.size_bytes // SHARD_BYTES + 1
    sharded = with_columns(
        examples.frame,
        text_hash="xxhash64(text)",
        shard=f"int(pmod(xxhash64(text), {num_shards}))",
    )
    by_shard = sharded.repartitionById(num_shards, "shard").groupBy("shard")
    shard_weights = by_shard.applyInArrow(fit_shard, "feature bigint, weight float")
    with releasing_shuffles(documents.sparkSession):
        averaged = (
            shard_weights.groupBy("feature")
            .agg(*aliased_columns(weight=f"sum(weight) / {num_shards}"))
            .toArrow()
            .sort_by("feature")
        )
    indices = averaged["feature"].to_numpy()
    weights = averaged["weight"].to_numpy()
    is_intercept = indices == 2**feature_config.bits
    return ToxicityModel(
        feature_config,
        indices[~is_intercept],
        weights[~is_intercept],
        float(weights[is_intercept].sum()),
    )


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.3
) -> DataFrame:
    """Add a `score` column, and a `predicted` column that is 1 if the score is at least `threshold`, else 0.

    Existing columns with those names are overwritten. Scores depend only on the text, so duplicate rows get the same
    score, and null and empty texts are scored as having no words. Empty input returns an empty DataFrame.
    """
    scored = documents.withColumn("score", model.score(documents.sparkSession))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.3
) -> DataFrame:
    """Return the rows that score below `threshold`, unchanged."""
    return documents.filter(model.score(documents.sparkSession) < threshold)
