"""Skew-tolerant window functions: ``lead`` and running aggregates that spread a hot key across tasks.

With a plain window partitioned by device, a device that produces a third of all views is sorted in a single
task. This module samples the input to detect hot keys and choose boundaries that split them into chunks. Windows
are evaluated per chunk and then merged to give exact results:

* each boundary row is also copied into the previous chunk, so that ``lead`` works for that chunk's last row;
* running aggregates are combined with the totals of the key's earlier chunks, which take one row per chunk.

Sampling only affects partitioning, never the result.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    explode,
    from_json,
    get,
    greatest,
    lead,
    least,
    lit,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from tillhouse.session import get_shuffle_partitions, estimate_num_partitions

CHUNK_COLUMN = "chunk"
NEXT_COLUMN = "next"

# Spark session config: keys with fewer rows than this are never split.
MIN_CHUNK_ROWS_SETTING = "spark.tillhouse.minChunkRows"
MIN_CHUNK_ROWS = 2_000

CHUNKS_PER_PARTITION = 4
# Together these bound the collected sample and the broadcast chunk totals, regardless of input size.
MAX_CHUNKS = 32_768
SAMPLES_PER_CHUNK = 10

_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class WindowAggregate:
    """An aggregate over a window frame, with a function to combine partial results across chunks."""

    value: Column | str
    fold: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]
    frame: tuple[int, int]

    @property
    def aggregate(self) -> Column:
        return self.fold(self.value)


def running_sum(value: Column | str, include_current: bool = True) -> WindowAggregate:
    """Define a cumulative sum, which is null until the first non-null value."""
    return WindowAggregate(
        value,
        F.sum,
        lambda a, b: coalesce(a + b, a, b),
        _CUMULATIVE_FRAME if include_current else _PRECEDING_FRAME,
    )


def running_max(value: Column | str, include_current: bool = True) -> WindowAggregate:
    """Define a cumulative maximum."""
    return WindowAggregate(
        value,
        F.max,
        greatest,
        _CUMULATIVE_FRAME if include_current else _PRECEDING_FRAME,
    )


def running_min(value: Column | str) -> WindowAggregate:
    """Define a cumulative minimum. For a struct that starts with the order columns, this is the first value."""
    return WindowAggregate(value, F.min, least, _CUMULATIVE_FRAME)


def latest(
    order: Sequence[str], value: Column, condition: Column, include_current: bool = True
) -> WindowAggregate:
    """Track the latest row that satisfies ``condition``, as a struct of its ``order`` columns and ``value``."""
    return running_max(
        when(condition, struct(*order, value.alias("value"))), include_current
    )


def sum_over_key(value: Column | str) -> WindowAggregate:
    """Define a sum over all rows with the same key."""
    return WindowAggregate(
        value,
        F.sum,
        lambda chunk_total, key_total: coalesce(key_total, chunk_total),
        _UNBOUNDED_FRAME,
    )


def apply_chunked_window(
    rows: DataFrame,
    key: str | None,
    order: Sequence[str],
    following: Sequence[str] = (),
    ties: Sequence[str] = (),
    row_count: int | None = None,
    **aggregates: WindowAggregate,
) -> DataFrame:
    """Apply window functions partitioned by ``key`` and sorted by ``order``; without a key, the window is global.

    Adds one column per item in ``aggregates`` and, if ``following`` lists columns, a ``next`` struct with their
    values from the key's next row (null for the last row). The added ``chunk`` column is non-decreasing within
    each key, and the result is partitioned by key and chunk. The key must not be null, and the ``order`` columns
    must be numeric; nulls sort first. The ``ties`` columns break ties between rows with equal ``order`` values.
    Pass ``row_count``, if known, to skip a count scan; like the sample, it only affects partitioning.
    """
    keys = [key] if key else []
    boundaries = _ChunkBoundaries(rows, key, order, row_count)
    chunked = boundaries.with_chunk(rows)
    window = Window.partitionBy(*keys, CHUNK_COLUMN).orderBy(*order, *ties)

    result = chunked
    needs_overlap = bool(following and boundaries.places)
    if needs_overlap:
        chunk_offsets = when(
            boundaries.starts_chunk(), array(lit(0), lit(1))
        ).otherwise(array(lit(0)))
        result = result.withColumn("_lent", explode(chunk_offsets)).withColumn(
            CHUNK_COLUMN, col(CHUNK_COLUMN) - col("_lent")
        )
    # With no boundaries the chunk is a constant, which Spark drops from the window's partitioning.
    partition_cols = [*keys, CHUNK_COLUMN] if boundaries.places else keys
    if partition_cols and (
        num_partitions := estimate_num_partitions(
            rows.sparkSession, boundaries.row_count
        )
    ):
        result = result.repartition(num_partitions, *partition_cols)
    window_cols = {
        name: spec.aggregate.over(window.rowsBetween(*spec.frame))
        for name, spec in aggregates.items()
    }
    if following:
        window_cols[NEXT_COLUMN] = lead(struct(*following)).over(window)
    result = result.withColumns(window_cols)
    if needs_overlap:
        result = result.filter(col("_lent") == 0).drop("_lent")

    if aggregates and boundaries.places:
        result = _merge_chunk_aggregates(
            result, chunked.filter(boundaries.is_cut_key()), keys, aggregates
        )
    return result


def _merge_chunk_aggregates(
    windowed: DataFrame,
    hot_key_rows: DataFrame,
    keys: list[str],
    aggregates: dict[str, WindowAggregate],
) -> DataFrame:
    chunk_totals = hot_key_rows.groupBy(*keys, CHUNK_COLUMN).agg(
        *(spec.aggregate.alias(name) for name, spec in aggregates.items())
    )
    chunk_window = Window.partitionBy(*keys).orderBy(CHUNK_COLUMN)
    carryover_cols, merged_cols = [], {}
    for name, spec in aggregates.items():
        frame = _UNBOUNDED_FRAME if spec.frame == _UNBOUNDED_FRAME else _PRECEDING_FRAME
        carryover_cols.append(
            spec.fold(name)
            .over(chunk_window.rowsBetween(*frame))
            .alias(f"_carried_{name}")
        )
        merged_cols[name] = spec.combine(col(name), col(f"_carried_{name}"))
    joined = windowed.join(
        broadcast(chunk_totals.select(*keys, CHUNK_COLUMN, *carryover_cols)),
        [*keys, CHUNK_COLUMN],
        "left",
    )
    return joined.withColumns(merged_cols).select(*windowed.columns)


class _ChunkBoundaries:
    """Split points for hot keys, stored in ``places`` as a sorted list of (key hash, *order) rows."""

    def __init__(
        self,
        rows: DataFrame,
        key: str | None,
        order: Sequence[str],
        row_count: int | None,
    ):
        self._key = xxhash64(key) if key else lit(0).cast("long")
        self._place = struct(self._key.alias("_key"), *order)
        sort_keys = rows.select(self._key.alias("_key"), *order)
        self._kind = ArrayType(sort_keys.schema.toNullable())
        self.row_count = sort_keys.count() if row_count is None else row_count
        self.places = _choose_cuts(sort_keys, self.row_count)

    def is_cut_key(self) -> Column:
        return self._key.isin(sorted({boundary[0] for boundary in self.places}))

    def with_chunk(self, rows: DataFrame) -> DataFrame:
        """Add the chunk id: the number of boundaries at or before each row, or 0 for keys that are not split.

        The binary search uses one projection per level so that it stays within Spark's code generation.
        """
        sort_key = when(self.is_cut_key(), self._place.cast(self._kind.elementType))
        rows = rows.withColumns({CHUNK_COLUMN: lit(0), "_place": sort_key})
        for level in reversed(range(len(self.places).bit_length())):
            midpoints = self._array(self.places[2**level - 1 :: 2 ** (level + 1)])
            in_upper_half = get(midpoints, CHUNK_COLUMN) <= col("_place")
            rows = rows.withColumn(
                CHUNK_COLUMN,
                2 * col(CHUNK_COLUMN) + when(in_upper_half, 1).otherwise(0),
            )
        return rows.drop("_place")

    def starts_chunk(self) -> Column:
        """Return whether a row is on the lower boundary of its chunk."""
        return (col(CHUNK_COLUMN) > 0) & (
            get(self._array(self.places), col(CHUNK_COLUMN) - 1) == self._place
        )

    def _array(self, places: Sequence[Row]) -> Column:
        return from_json(
            lit(json.dumps([boundary.asDict() for boundary in places], default=str)),
            self._kind,
        )


def _choose_cuts(located: DataFrame, row_count: int) -> list[Row]:
    spark = located.sparkSession
    num_chunks = min(CHUNKS_PER_PARTITION * get_shuffle_partitions(spark), MAX_CHUNKS)
    rows_per_chunk = max(
        row_count // num_chunks,
        int(spark.conf.get(MIN_CHUNK_ROWS_SETTING, str(MIN_CHUNK_ROWS))),
    )
    if row_count <= rows_per_chunk:
        return []
    step = min(SAMPLES_PER_CHUNK, rows_per_chunk)
    sample = located.sample(step / rows_per_chunk, seed=0).collect()
    sample.sort(key=lambda row: [(value is not None, value) for value in row])
    return [
        boundary
        for _, key_samples in groupby(sample, key=lambda row: row[0])
        for boundary in list(key_samples)[step::step]
    ]
