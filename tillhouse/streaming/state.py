"""Stateful building blocks for streams with heavily skewed keys or large numbers of duplicates."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, current_timestamp, unix_micros


def aggregate_first_seen_keys(
    df: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Emit each key once, in the micro-batch where it first appears, with ``aggregates`` over that batch's rows.

    Unlike ``dropDuplicates``, this partially aggregates rows before the shuffle and lets the caller control which
    values are kept. It is an aggregation and must be written in update mode; a key counts as new while all its
    rows have the same batch timestamp.
    """
    timestamped_df = df.withColumn("_batch", unix_micros(current_timestamp()))
    aggregated_df = timestamped_df.groupBy(*keys).agg(
        F.min("_batch").alias("_first_batch"),
        F.max("_batch").alias("_last_batch"),
        *(expr.alias(name) for name, expr in aggregates.items()),
    )
    return aggregated_df.filter(col("_first_batch") == col("_last_batch")).drop(
        "_first_batch", "_last_batch"
    )


def deduplicate_within_arrow_batches(df: DataFrame, key: str) -> DataFrame:
    """Keep one row per key within each Arrow batch, so that large numbers of duplicates are not shuffled.

    Only the key column is sent to Python. Unlike ``aggregate_first_seen_keys``, this stores none of the other
    columns in state.
    """

    @arrow_udf("boolean")
    def is_first(keys: pa.Array) -> pa.Array:
        return pc.equal(pc.index_in(keys, value_set=keys), np.arange(len(keys)))

    return (
        df.withColumn("_is_first", is_first.asNondeterministic()(key))
        .filter("_is_first")
        .drop("_is_first")
    )
