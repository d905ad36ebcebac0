"""DataFrame utilities shared by several operators."""

from __future__ import annotations

import pickle
from collections import defaultdict
from collections.abc import Callable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    floor,
    lit,
    log2,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    xxhash64,
)

from tillhouse.operators.joins import skew_aware_join

Value = TypeVar("Value")
BatchIterator = Iterator[pa.RecordBatch]

SUM_BLOCK_SIZE = 8192
HISTOGRAM_BINS_PER_DOUBLING = 8


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return docs.select(col("doc_id").cast("long"), _text_or_empty(docs).alias("text"))


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``text`` and ``text_hash``.

    The id and hash form a composite key that distinguishes documents even when ids are duplicated or null.
    """
    return select_id_and_text(docs).withColumn("text_hash", xxhash64("text"))


def document_join_condition(docs: DataFrame, keys: DataFrame) -> Column:
    """Return the null-safe condition for joining documents to rows keyed by ``doc_id`` and ``text_hash``."""
    return docs["doc_id"].cast("long").eqNullSafe(keys["doc_id"]) & (
        xxhash64(_text_or_empty(docs)) == keys["text_hash"]
    )


def broadcast_value(spark: SparkSession, value: Value) -> Callable[[], Value]:
    """Broadcast a value of bounded size and return a loader that each task calls once to deserialise its own copy."""
    broadcast = spark.sparkContext.broadcast(cloudpickle.dumps(value))
    return lambda: pickle.loads(broadcast.value)


def sum_over_tasks(
    df: DataFrame,
    partition_fn: Callable[[BatchIterator], np.ndarray],
    shape: tuple[int, ...],
    tasks_per_group: int | None = None,
) -> np.ndarray:
    """Sum the fixed-shape arrays that ``partition_fn`` computes for each partition.

    The arrays are summed block by block on the executors, so only the total is collected. For arbitrarily large
    inputs, set ``tasks_per_group`` to pre-aggregate groups of that many tasks, so that no single reducer receives a
    block from every task.
    """

    def blocks_to_batches(blocks: dict[int, np.ndarray]) -> BatchIterator:
        for start, values in blocks.items():
            if values.any():
                yield pa.record_batch({"start": [start], "values": [values.tobytes()]})

    def compute_partial_blocks(batches: BatchIterator) -> BatchIterator:
        flat = partition_fn(batches).astype(np.float64, copy=False).ravel()
        return blocks_to_batches(
            {
                start: flat[start : start + SUM_BLOCK_SIZE]
                for start in range(0, len(flat), SUM_BLOCK_SIZE)
            }
        )

    def sum_blocks(batches: BatchIterator) -> dict[int, np.ndarray]:
        sums = defaultdict(float)
        for batch in batches:
            for start, values in zip(batch["start"].to_pylist(), batch["values"]):
                sums[start] += np.frombuffer(values.as_buffer())
        return sums

    schema = "start long, values binary"
    blocks, stage_keys = df.mapInArrow(compute_partial_blocks, schema), [["start"]]
    if tasks_per_group:
        blocks = blocks.withColumn(
            "group", floor(spark_partition_id() / tasks_per_group)
        )
        stage_keys.insert(0, ["start", "group"])
    for partition_cols in stage_keys:
        blocks = blocks.repartition(*partition_cols).mapInArrow(
            lambda batches: blocks_to_batches(sum_blocks(batches)), schema
        )
    total = np.zeros(shape)
    for start, values in sum_blocks(blocks.toArrow().to_batches()).items():
        total.ravel()[start : start + SUM_BLOCK_SIZE] = values
    return total


def bounded_sample(df: DataFrame, limit: int, *key_cols: str) -> DataFrame:
    """Sample up to ``limit`` rows with the lowest key hashes. A prefilter keeps the sort to about twice that many rows."""
    fraction = 2 * (limit + 10) / max(1, df.count())
    return (
        df.filter(lot(*key_cols) < fraction)
        .orderBy(lot(*key_cols), *key_cols)
        .limit(limit)
    )


def lot(*key_cols: str) -> Column:
    """Hash the given columns to a deterministic pseudo-random number in [0, 1)."""
    return shiftrightunsigned(xxhash64(*key_cols), 11) / float(1 << 53)


def top_k_by_count(
    counts: DataFrame, limit: int, group_col: str | None = None
) -> DataFrame:
    """Return up to ``limit`` rows with the highest ``count``, either overall or per value of ``group_col``.

    The cutoff comes from a histogram of the counts, so the rows are not sorted and ties are kept or dropped together.
    A histogram has at most a few hundred bins, so it is broadcast to avoid shuffling the rows.
    """
    bin_index = floor(log2("count") * HISTOGRAM_BINS_PER_DOUBLING)
    binned = counts.withColumn(
        "level",
        struct(
            (col(group_col) if group_col else lit(0)).alias("per"),
            bin_index.alias("at"),
        ),
    )
    cumulative_count = F.sum("count").over(
        Window.partitionBy("level.per").orderBy(desc("level.at"))
    )
    top_bins = (
        binned.groupBy("level")
        .count()
        .withColumn("reached", cumulative_count)
        .filter(col("reached") <= limit)
    )
    return skew_aware_join(
        binned, F.broadcast(top_bins.select("level")), "level", "left_semi"
    ).drop("level")


def _text_or_empty(docs: DataFrame) -> Column:
    return coalesce(docs["text"].cast("string"), lit(""))
