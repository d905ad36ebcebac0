"""Join and ranking helpers that tolerate skewed keys.

None of these force a broadcast. Spark broadcasts a side whose measured size is below its threshold, and
otherwise shuffles both sides and splits skewed partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, length, max_by, struct, xxhash64

from tillhouse.functions.numbers import as_column


def skew_aware_join(
    rows: DataFrame, other: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join so that Spark can still handle skew when one side was just aggregated by the join key.

    Spark splits a skewed partition only if both sides come directly from a shuffle, but would normally reuse the
    aggregate's partitioning. Adding the key's hash to the join keys forces a separate shuffle for that side.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    key_hash = xxhash64(*join_keys)
    joined = rows.withColumn("_spread", key_hash).join(
        other.withColumn("_spread", key_hash), [*join_keys, "_spread"], how
    )
    return joined.drop("_spread")


def lookup_dimension(
    rows: DataFrame, dimension: DataFrame, key: Column | str, **outputs: Column | str
) -> DataFrame:
    """Add ``outputs`` from the dimension row whose ``id`` equals ``key`` cast to string, or nulls if none matches."""
    lookup = dimension.select(
        col("id").alias("_found_id"),
        *(as_column(value).alias(name) for name, value in outputs.items()),
    )
    return rows.join(
        lookup, as_column(key).cast("string") == col("_found_id"), "left"
    ).drop("_found_id")


def lookup_by_highest_id(
    rows: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    count_col: str,
    **outputs: Column | str,
) -> DataFrame:
    """Add ``outputs`` from the matching dimension row with the highest ``id``, and the match count as ``count_col``.

    Ids are decimal strings, so they are compared by length and then lexicographically.
    """
    output_cols = [as_column(value).alias(name) for name, value in outputs.items()]
    best_match = max_by(struct(*output_cols), struct(length("id"), "id"))
    deduplicated = dimension.groupBy(*on).agg(
        best_match.alias("best"), count("*").alias(count_col)
    )
    return skew_aware_join(
        rows, deduplicated.select(*on, "best.*", count_col), on, "left"
    )


def is_within_interval(
    timestamp: Column | str, anchor: Column | str, before_s: int, after_s: int
) -> Column:
    """Return whether ``timestamp`` is from ``before_s`` seconds before to ``after_s`` after ``anchor``, inclusive.

    In a stream-stream join, this form of condition also lets Spark determine when to evict rows from state.
    """
    anchor = as_column(anchor)
    lower_bound = anchor - expr(f"INTERVAL {int(before_s)} SECONDS")
    return as_column(timestamp).between(
        lower_bound, anchor + expr(f"INTERVAL {int(after_s)} SECONDS")
    )


def top_n_per_group(
    rows: DataFrame, partition_by: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group, with a 1-based row number in ``place``.

    Spark applies the limit in each task before the shuffle, so a large group is never sent whole to one partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*partition_by).orderBy(*order))
    return rows.withColumn("place", row_number).filter(col("place") <= n)
