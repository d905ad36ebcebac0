"""Incremental load helpers: append by ``seq`` high-water mark, and overwrite aggregates by day partition."""

from __future__ import annotations

import datetime as dt
import warnings

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillhouse.session import materialize
from tillhouse.sources.tables import MicroBatch, Table

_FEED_NAME = "feed"


def filter_unprocessed(
    table: Table, df: DataFrame, feed_name: str = _FEED_NAME
) -> DataFrame:
    """Return the rows past the table's committed offset in the feed. The filter is pushed down to the scan."""
    offset = table.version().applied.get(feed_name)
    return df if offset is None else df.filter(col("seq") > offset)


def get_catch_up_batch(table: Table, messages_df: DataFrame) -> MicroBatch | None:
    """Return the batch that advances the table to the end of the feed, or None if neither has an offset yet."""
    max_seq = filter_unprocessed(table, messages_df).agg(F.max("seq")).first()[0]
    offset = table.version().applied.get(_FEED_NAME) if max_seq is None else max_seq
    return None if offset is None else MicroBatch(_FEED_NAME, offset)


def append_unprocessed(table: Table, df: DataFrame, batch: MicroBatch | None) -> Table:
    """Append only the rows past the table's committed offset, so an interrupted run can resume safely."""
    return table.append(filter_unprocessed(table, df), batch)


def overwrite_day_partitions(
    table: Table,
    df: DataFrame,
    size_col: Column,
    first_day: dt.date | None,
    last_day: dt.date | None,
) -> Table:
    """Overwrite a date range in a table partitioned by day, leaving the other partitions unchanged.

    Without a range, every day in ``df`` is overwritten unless its sum of ``size_col`` would decrease. The input has
    only a few late-arriving rows for such a day, so it is skipped with a warning.
    """
    day = col(table.partition_by[0])
    if first_day or last_day:
        first_day, last_day = first_day or dt.date.min, last_day or dt.date.max
        target_partitions = [
            partition
            for partition in table.partitions()
            if str(first_day) <= partition <= str(last_day)
        ]
        return table.replace_partitions(
            df.filter(day.between(str(first_day), str(last_day))),
            clear=target_partitions,
        )
    if table.exists():
        df = materialize(df)
        existing_df = table.read(
            row[0] for row in df.select(day.cast("string")).distinct().collect()
        )
        size_diff_df = df.select(day, size_col.alias("growth")).union(
            existing_df.select(day, -size_col)
        )
        skipped_df = materialize(
            size_diff_df.groupBy(day.alias("kept_day"))
            .agg(F.sum("growth").alias("net"))
            .filter("net < 0")
        )
        if skipped_days := sorted(
            str(row[0])
            for row in skipped_df.select(col("kept_day").cast("string")).collect()
        ):
            warnings.warn(
                f"kept {skipped_days}, of which the input has only a part; name them to replace them",
                stacklevel=2,
            )
        df = df.join(skipped_df, day.eqNullSafe(col("kept_day")), "left_anti")
    return table.replace_partitions(df)
