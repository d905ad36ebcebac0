"""Test that chunked windows match unchunked per-key windows and split hot keys across chunks."""

from __future__ import annotations

from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tests.support import frame, collect_sorted_tuples
from tillhouse.operators.sequences import (
    CHUNK_COLUMN,
    apply_chunked_window,
    sum_over_key,
    latest,
    running_max,
    running_sum,
)
from tillhouse.schemas import LONG, STRING, build_schema

ROW_STRATEGY = st.tuples(
    st.sampled_from(["hot", "hot", "hot", "a", ""]),
    st.integers(-3, 3),
    st.none() | st.integers(-9, 9),
)


@given(st.lists(ROW_STRATEGY, min_size=30, max_size=120))
@example([])
@example([("copies", 0, None)] * 50 + [("copies", 0, 1)] + [("copies", 0, None)] * 50)
def test_chunked_window_matches_unchunked_reference(harsh_spark, events):
    rows = [
        {"key": key, "ts": ts, "seq": seq, "value": value}
        for seq, (key, ts, value) in enumerate(events)
    ]
    windowed_df = apply_chunked_window(
        frame(
            harsh_spark, rows, build_schema(key=STRING, ts=LONG, seq=LONG, value=LONG)
        ),
        "key",
        ["ts", "seq"],
        following=["seq"],
        so_far=running_sum("value"),
        best_before=running_max("value", include_current=False),
        last=latest(["ts", "seq"], col("value"), col("value").isNotNull()),
        whole=sum_over_key(lit(1)),
    )

    expected = []
    for key in {row["key"] for row in rows}:
        key_rows = sorted(
            (row for row in rows if row["key"] == key),
            key=lambda row: (row["ts"], row["seq"]),
        )
        values = []
        for row, next_row in zip(key_rows, [*key_rows[1:], {}]):
            previous_max = max(values, default=None)
            values += [] if row["value"] is None else [row["value"]]
            running_total, last_value = (
                (sum(values), values[-1]) if values else (None, None)
            )
            expected.append(
                (
                    row["seq"],
                    next_row.get("seq"),
                    running_total,
                    previous_max,
                    last_value,
                    len(key_rows),
                )
            )
    assert collect_sorted_tuples(
        windowed_df, "seq", "next.seq", "so_far", "best_before", "last.value", "whole"
    ) == sorted(expected)


def test_hot_key_with_identical_timestamps_is_split_into_chunks(harsh_spark):
    skewed_key = when(col("id") % 3 == 0, -1).otherwise(col("id") % 5000)
    skewed_df = harsh_spark.range(60_000).select(
        skewed_key.alias("key"), lit(0).alias("ts"), "id"
    )
    chunk_sizes_df = (
        apply_chunked_window(skewed_df, "key", ["ts", "id"], following=["id"])
        .groupBy("key", CHUNK_COLUMN)
        .count()
    )
    max_chunk_rows, total_rows = chunk_sizes_df.agg(
        F.max("count"), F.sum("count")
    ).first()
    assert total_rows == 60_000
    assert max_chunk_rows < 60_000 / 8
