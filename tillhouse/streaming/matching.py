"""Skew-tolerant interval join of two streams on order ID and event time.

Spark's stream-stream join pins each key to a partition for the life of a checkpoint, so it cannot adapt to hot keys.
This module buffers rows in a table instead and runs a batch join against it in each micro-batch, which lets Spark
broadcast or split skewed partitions based on runtime statistics. Each micro-batch writes only its own rows and reads
only the earlier batches within the join interval.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, reduce
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    lit,
    struct,
    to_json,
    unix_seconds,
    when,
)

from tillhouse.operators.orders import interval_join
from tillhouse.schemas import MESSAGE_SCHEMA
from tillhouse.session import run_in_parallel
from tillhouse.sources.tables import MicroBatch, Table
from tillhouse.streaming.runtime import BatchWriter, StreamJob

LATE_REASON = "late"

# Per join side: the max event time so far and the min/max event time of each buffered batch, in epoch seconds.
JoinProgress = dict[str, dict[str, Any]]


class JoinSide(NamedTuple):
    """A join input: ``rows`` has an ``order_id``, the timestamp column named by ``time``, and a ``reason`` if invalid."""

    name: str
    rows: DataFrame
    time: str


def get_join_buffer_table(job: StreamJob) -> Table:
    """Return the table of buffered rows that may still match, partitioned by the ``batch`` they arrived in."""
    return Table(job.spark, f"{job.progress}/waiting", ["batch"], regroup=False)


def add_interval_join(
    job: StreamJob,
    left: JoinSide,
    right: JoinSide,
    condition: Column,
    max_gap_s: int,
    watermark_delay_s: int,
    writer: BatchWriter,
) -> StreamJob:
    """Pass each pair that satisfies ``condition`` to ``writer`` once, in the micro-batch where its second row arrives.

    Matching rows are at most ``max_gap_s`` apart. In live mode, a row more than ``watermark_delay_s`` behind both
    streams is late and is quarantined like an invalid row. A buffered batch is evicted once only late rows could match it.
    """
    buffer_table = get_join_buffer_table(job)

    def get_watermark(progress: JoinProgress) -> int | None:
        max_event_times = [progress[side.name]["newest"] for side in (left, right)]
        return (
            min(max_event_times) - watermark_delay_s
            if job.options.live and None not in max_event_times
            else None
        )

    def read_buffered_rows(side: JoinSide, batch_ids: list[str]) -> DataFrame:
        return (
            buffer_table.read(batch_ids)
            .filter(f"side = '{side.name}' AND reason IS NULL")
            .select(f"{side.name}.*")
        )

    def process_batch(rows: DataFrame, batch: MicroBatch) -> None:
        batch_id = str(batch.number)
        initial_progress = {
            side.name: {"newest": None, "spans": {}} for side in (left, right)
        }
        before = job.remember(f"batches/{batch.number - 1}", lambda: initial_progress)
        if (watermark := get_watermark(before)) is not None:
            rows = rows.withColumn(
                "reason", coalesce("reason", when(col("at") < watermark, LATE_REASON))
            )
            for state in before.values():
                state["spans"] = {
                    buffered_id: span
                    for buffered_id, span in state["spans"].items()
                    if span[1] + max_gap_s >= watermark
                }
        if buffer_table.version().includes(batch):
            # Force evaluation: upstream stateful operators must still process the rows of a retried batch.
            rows.count()
        expired_partitions = set(buffer_table.partitions()).difference(
            *(state["spans"] for state in before.values())
        )
        buffer_table.replace_partitions(
            rows.withColumn("batch", lit(batch_id)), expired_partitions, batch
        )
        after = job.remember(
            f"batches/{batch_id}",
            partial(
                _advance_progress, job, before, buffer_table.read([batch_id]), batch
            ),
        )

        def find_batches_in_range(
            side: JoinSide, other_side: JoinSide, progress: JoinProgress
        ) -> list[str]:
            current = after[side.name]["spans"].get(batch_id)
            spans = progress[other_side.name]["spans"].items()
            return [
                buffered_id
                for buffered_id, span in spans
                if current
                and max(span[0] - current[1], current[0] - span[1]) <= max_gap_s
            ]

        batch_pairs = [
            ([batch_id], find_batches_in_range(left, right, after)),
            (find_batches_in_range(right, left, before), [batch_id]),
        ]
        joined_dfs = [
            interval_join(
                read_buffered_rows(left, x), read_buffered_rows(right, y), condition
            )
            for x, y in batch_pairs
            if x and y
        ]
        actions: list[Callable[[], None]] = (
            [partial(writer, reduce(DataFrame.union, joined_dfs), batch)]
            if joined_dfs
            else []
        )
        if job.options.quarantine and any(
            state["set_aside"] for state in after.values()
        ):
            actions.append(
                partial(
                    job.publish,
                    _select_quarantined_rows(
                        job, buffer_table.read([batch_id]), left, right
                    ),
                    batch,
                )
            )
        run_in_parallel(job.spark, *actions)

    return job.for_each_batch(
        "matches",
        _pack_join_side(left).unionByName(
            _pack_join_side(right), allowMissingColumns=True
        ),
        process_batch,
    )


def _pack_join_side(side: JoinSide) -> DataFrame:
    """Pack a side's data columns into a struct named after the side. Only invalid rows keep their payload."""
    row_struct = struct(
        *(
            name
            for name in side.rows.columns
            if name not in (*MESSAGE_SCHEMA.names, "reason")
        )
    )
    rows = side.rows.withColumn(
        "payload", when(col("reason").isNotNull(), col("payload"))
    )
    message_columns = (name for name in MESSAGE_SCHEMA.names if name in rows.columns)
    event_time = unix_seconds(side.time).alias("at")
    return rows.select(
        lit(side.name).alias("side"),
        event_time,
        "reason",
        *message_columns,
        row_struct.alias(side.name),
    )


def _advance_progress(
    job: StreamJob, before: JoinProgress, rows: DataFrame, batch: MicroBatch
) -> JoinProgress:
    event_time = when(col("reason").isNull(), col("at"))
    stats_df = rows.groupBy("side").agg(
        F.min(event_time),
        F.max(event_time),
        count("reason"),
        count_if(col("reason") == LATE_REASON),
    )
    after = {name: state | {"set_aside": 0} for name, state in before.items()}
    for name, min_time, max_time, rejected_count, late_count in stats_df.collect():
        job.note_late(f"{name}-{batch.number}", late_count)
        state = after[name]
        state["set_aside"] = rejected_count
        if max_time is not None:
            state["newest"] = (
                max_time if state["newest"] is None else max(max_time, state["newest"])
            )
            state["spans"] = state["spans"] | {str(batch.number): [min_time, max_time]}
    return after


def _select_quarantined_rows(
    job: StreamJob, rows: DataFrame, *sides: JoinSide
) -> DataFrame:
    row_json = coalesce(*(to_json(side.name) for side in sides))
    payload = when(col("reason") == LATE_REASON, row_json).otherwise(col("payload"))
    messages_df = rows.withColumns(
        {"payload": payload, "topic": concat(lit(job.quarantine_topic("")), "side")}
    )
    return messages_df.dropna(subset="reason").drop(
        "side", "at", "batch", *(side.name for side in sides)
    )
