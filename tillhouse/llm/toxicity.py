"""A toxicity classifier: logistic regression over hashed word n-grams and skip-grams, trained with FTRL-proximal.

The optimizer follows McMahan et al., "Ad click prediction: a view from the trenches", 2013. Shards of the labelled
documents are trained in parallel and their weights are averaged. Scoring is a single pass with no shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count_if,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tillhouse.llm.frames import (
    BatchIterator,
    bounded_sample,
    select_id_and_text,
    broadcast_value,
)
from tillhouse.llm.texts import (
    splitmix64,
    counts_to_group_ids,
    slice_batches,
    split_terms,
)
from tillhouse.session import materialize

# Unigrams hash into the lower half of the slots and word pairs into the upper half, so the two never collide.
SLOT_BITS = 22
NUM_SLOTS = 1 << SLOT_BITS
# Offset 1 produces bigrams; larger offsets produce skip-grams.
WORD_PAIR_OFFSETS = (1, 2)
# Pairs are numerous and sparse, so they are scaled down and need more evidence than unigrams to get a non-zero weight.
PAIR_FEATURE_VALUE = 0.25
# Length normalization: up to about this many words, one occurrence has a value near 1; longer texts use term density.
SHORT_TEXT_WORDS = 100


@dataclass(frozen=True)
class FtrlConfig:
    """FTRL hyperparameters. The per-coordinate learning rate is ``alpha / (beta + sqrt(sum of squared gradients))``."""

    alpha: float = 3.0
    beta: float = 1.0
    l1: float = 3.0
    l2: float = 0.01
    epochs: int = 3

    def weights(self, z: np.ndarray, sqrt_n: np.ndarray) -> np.ndarray:
        """Compute the closed-form proximal update from the FTRL accumulators. Weights are exactly zero where ``|z| <= l1``."""
        return (np.clip(z, -self.l1, self.l1) - z) / (
            (self.beta + sqrt_n) / self.alpha + self.l2
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse linear model: unique hash ``slots``, their non-zero ``weights``, and the ``bias`` (log odds of empty text)."""

    slots: np.ndarray
    weights: np.ndarray
    bias: float


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 40_000,
    shard_examples: int = 10_000,
    learner: FtrlConfig = FtrlConfig(),
) -> ToxicityModel:
    """Train on the full text of at most ``max_examples`` documents in ``labels`` (doc_id, toxic), sampled by hash.

    Labels with a null field or no matching document are ignored. Duplicate ids are resolved by taking the maximum
    label and the lexicographically greatest text. With no labels, every text scores 0.25.
    """
    valid_labels = labels.select(
        col("doc_id").cast("long"), (col("toxic").cast("double") > 0).alias("toxic")
    ).dropna()
    valid_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    valid_labels = valid_labels.join(
        select_id_and_text(docs).select("doc_id").distinct(), "doc_id"
    )
    sample = materialize(
        bounded_sample(materialize(valid_labels), max_examples, "doc_id")
    )
    count, toxic_count = sample.agg(F.count("*"), count_if("toxic")).first()
    prior = math.log((toxic_count + 0.5) / (count - toxic_count + 1.5))

    num_shards = max(1, math.ceil(count / shard_examples))
    examples = select_id_and_text(docs).join(broadcast(sample), "doc_id")
    examples = examples.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))
    training_rows = (
        examples.withColumn("shard", pmod(F.hash("doc_id"), lit(num_shards)))
        .repartitionById(num_shards, "shard")
        .withColumn("epoch", explode(sequence(lit(1), lit(learner.epochs))))
        .sortWithinPartitions("epoch", xxhash64("epoch", "doc_id"))
        .select("text", "toxic")
    )
    shard_weights = training_rows.mapInArrow(
        partial(_train_shard, learner=learner, prior=prior), "slot long, weight double"
    )
    mean_weights = (
        shard_weights.groupBy("slot")
        .agg((F.sum("weight") / num_shards).alias("weight"))
        .toArrow()
        .sort_by("slot")
    )
    slots = mean_weights["slot"].to_numpy()
    weights = mean_weights["weight"].to_numpy()
    return ToxicityModel(
        slots[slots < NUM_SLOTS],
        weights[slots < NUM_SLOTS],
        prior + weights[slots == NUM_SLOTS].sum(),
    )


def toxicity(spark: SparkSession, model: ToxicityModel, text: Column) -> Column:
    """Return the probability that ``text`` is toxic, using all its words. Null or empty text gets the model's base rate."""
    load_model = broadcast_value(spark, model)

    @arrow_udf("double")
    def predict_probability(text_arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        loaded_model = load_model()
        weights = np.zeros(NUM_SLOTS, np.float32)
        weights[loaded_model.slots] = loaded_model.weights
        has_weight = weights != 0
        for batch in slice_batches(
            pa.record_batch({"text": texts}) for texts in text_arrays
        ):
            row_ids, slots, values = _extract_features(batch["text"], has_weight)
            yield pa.array(
                _sigmoid(
                    loaded_model.bias
                    + np.bincount(row_ids, weights[slots] * values, len(batch))
                )
            )

    return predict_probability(text.cast("string"))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and ``score`` for every input row, including duplicates and null ids."""
    return docs.select(
        "doc_id", toxicity(docs.sparkSession, model, col("text")).alias("score")
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep the rows that score below ``threshold``, preserving all columns."""
    return docs.filter(toxicity(docs.sparkSession, model, col("text")) < threshold)


def _extract_features(
    texts: pa.Array, slot_mask: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sparse features as (row, slot, value) arrays, sorted by row. Stem features generalize across word forms."""
    words, stems, counts = split_terms(texts)
    row_ids, hash_shift = counts_to_group_ids(counts) << SLOT_BITS, 65 - SLOT_BITS
    keys = [
        row_ids | (hashes >> hash_shift).view(np.int64) for hashes in (words, stems)
    ]
    for offset in WORD_PAIR_OFFSETS:
        pairs = (
            splitmix64(words[:-offset] * (2 * offset + 1) + words[offset:])
            >> hash_shift
        ).view(np.int64)
        keys.append(
            (row_ids[offset:] | NUM_SLOTS // 2 | pairs)[
                row_ids[offset:] == row_ids[:-offset]
            ]
        )
    keys = np.concatenate(keys)
    keys, frequencies = np.unique(
        keys if slot_mask is None else keys[slot_mask[keys & NUM_SLOTS - 1]],
        return_counts=True,
    )
    row_ids, slots = keys >> SLOT_BITS, keys & NUM_SLOTS - 1
    values = np.sqrt(frequencies / (1 + counts[row_ids] / SHORT_TEXT_WORDS)) * np.where(
        slots < NUM_SLOTS // 2, 1.0, PAIR_FEATURE_VALUE
    )
    return row_ids, slots, values.astype(np.float32)


def _train_shard(
    batches: BatchIterator, learner: FtrlConfig, prior: float
) -> BatchIterator:
    """Run online FTRL over one shard. Yield its non-zero weights, with the bias delta in slot ``NUM_SLOTS``."""
    z = np.zeros(NUM_SLOTS, np.float32)
    sqrt_n = np.zeros(NUM_SLOTS, np.float32)
    bias, bias_sqrt_n = prior, 0.0
    for batch in slice_batches(batches, 1 << 19):
        row_ids, slots, values = _extract_features(batch["text"])
        row_splits = np.searchsorted(row_ids, np.arange(1, len(batch)))
        for label, row_slots, row_values in zip(
            batch["toxic"].to_pylist(),
            np.split(slots, row_splits),
            np.split(values, row_splits),
        ):
            row_z = z[row_slots]
            row_sqrt_n = sqrt_n[row_slots]
            row_weights = learner.weights(row_z, row_sqrt_n)
            error = float(_sigmoid(bias + row_weights @ row_values)) - label
            gradient = error * row_values
            sqrt_n[row_slots] = new_sqrt_n = np.sqrt(
                row_sqrt_n * row_sqrt_n + gradient * gradient
            )
            z[row_slots] = (
                row_z
                + gradient
                - (new_sqrt_n - row_sqrt_n) / learner.alpha * row_weights
            )
            bias_sqrt_n = math.hypot(bias_sqrt_n, error)
            bias -= learner.alpha * error / (learner.beta + bias_sqrt_n)
    nonzero_slots = np.flatnonzero(np.abs(z) > learner.l1)
    weights = np.append(
        learner.weights(z[nonzero_slots], sqrt_n[nonzero_slots]).astype(np.float64),
        bias - prior,
    )
    yield pa.record_batch(
        {"slot": np.append(nonzero_slots, NUM_SLOTS), "weight": weights}
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
