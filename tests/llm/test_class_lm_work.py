"""Test that fitting the class model avoids unnecessary shuffles, tasks and memory use."""

from __future__ import annotations

import tracemalloc
from collections import Counter
from unittest import mock

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import EDGE_CASE_TEXTS, documents
from tillhouse.llm import class_lm
from tillhouse.llm.frames import top_k_by_count
from tillhouse.session import override_conf


def test_top_k_by_count_uses_broadcast_join(spark):
    counts_df = spark.range(1000).select(
        col("id").alias("word"), (1000 / (col("id") + 1)).cast("long").alias("count")
    )
    with override_conf(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        top_k_df = top_k_by_count(counts_df, 5)
        assert sorted(row.word for row in top_k_df.collect()) == [0, 1, 2, 3, 4]
        plan = top_k_df._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_clustering_coalesces_small_buckets_without_changing_edge_case_scores(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, None),
        *[(3, " ".join(f"w{n * n % 199}" for n in range(600)))] * 2,
    ]
    docs = documents(spark, rows)
    num_cores = spark.sparkContext.defaultParallelism

    def fit_and_score() -> Counter:
        model = class_lm.fit_class_model(docs, classes=4, min_count=2, passes=1)
        return Counter(class_lm.score_texts(docs, model).collect())

    with (
        override_conf(spark, "spark.sql.shuffle.partitions", str(3 * num_cores)),
        override_conf(spark, "spark.sql.files.maxPartitionBytes", "1m"),
        mock.patch.object(class_lm, "_cluster", wraps=class_lm._cluster) as cluster_spy,
    ):
        many_bucket_scores = fit_and_score()
        assert cluster_spy.call_args.args[0].rdd.getNumPartitions() <= num_cores
    assert many_bucket_scores == fit_and_score() and many_bucket_scores.total() == len(
        set(rows)
    )


@pytest.mark.parametrize("size", [0, 1, 500])
def test_sum_counts_by_key_handles_duplicate_keys_and_negative_counts(size):
    rng = np.random.default_rng(0)
    partial_counts = [
        np.stack(
            [
                rng.integers(0, 90, size) << 40,
                rng.choice([1, 1, 0, -1, 7, 1 << 40], size),
            ]
        )
        for _ in "abc"
    ]
    expected = Counter()
    for key, count in np.concatenate(partial_counts, axis=1).T.tolist():
        expected[key] += count
    assert list(zip(*class_lm._sum_counts_by_key(partial_counts).tolist())) == sorted(
        expected.items()
    )


def test_batched_move_gains_avoid_allocating_a_class_matrix_per_unit():
    rng = np.random.default_rng(0)
    num_units = 256
    num_classes = 64
    bigrams = rng.integers(1000, 9000, (num_classes, num_classes)).astype(float)
    current_classes = rng.integers(0, num_classes, num_units)
    self_counts = rng.integers(0, 3, num_units)
    next_counts, prev_counts = rng.integers(0, 9, (2, num_units, num_classes)).astype(
        float
    )
    next_counts[::5], prev_counts[::7] = 0, 0

    tracemalloc.start()
    gains = class_lm.compute_move_gains(
        bigrams, current_classes, next_counts, prev_counts, self_counts
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < num_classes * gains.nbytes / 2
    assert np.array_equal(
        gains,
        [
            class_lm.compute_move_gains(bigrams, *unit_args)
            for unit_args in zip(current_classes, next_counts, prev_counts, self_counts)
        ],
    )
