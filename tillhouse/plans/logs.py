"""Batch jobs on the raw behaviour log."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from tillhouse.functions.localtime import SHOP_TIMEZONE, to_local_date
from tillhouse.operators import logs, visits
from tillhouse.plans.increments import (
    append_unprocessed,
    get_catch_up_batch,
    overwrite_day_partitions,
    filter_unprocessed,
)
from tillhouse.session import run_in_parallel, materialize
from tillhouse.sources.dataset import Dataset
from tillhouse.sources.tables import KeyedTable, Table

_PAGE_FIELDS = ("page_id", "last_page_id", "during_time", "item")


def decode_and_materialize(raw_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse the log once and materialize it for multiple consumers. Only rejected lines keep their raw payload."""
    rejected_payload = when(col("reason").isNotNull(), col("payload")).alias("payload")
    decoded_df = logs.decode_log(raw_df, with_displays="display_ct" in columns)
    return materialize(
        decoded_df.select("seq", "received_at", "reason", rejected_payload, *columns)
    )


def quarantine_rejects(
    decoded_df: DataFrame, output: str, zone: str = SHOP_TIMEZONE
) -> Table:
    """Append new rejected lines to the quarantine table, partitioned by arrival date and reason."""
    table = Table(
        decoded_df.sparkSession, f"{output}/{logs.QUARANTINE_TABLE}", ["dt", "reason"]
    )
    rejected_df = logs.get_rejected_records(decoded_df, zone)
    return table.append(
        rejected_df.join(table.read(), ["seq", "dt"], "left_anti")
        if table.exists()
        else rejected_df
    )


def quarantine_log(
    spark: SparkSession, source: str, output: str, zone: str = SHOP_TIMEZONE
) -> Table:
    """Quarantine invalid raw log lines with their rejection reason, for inspection and replay."""
    decoded_df = logs.decode_log(Dataset(spark, source)["ods_base_log"])
    return quarantine_rejects(decoded_df, output, zone)


def store_typed_log(
    spark: SparkSession, source: str, output: str, zone: str = SHOP_TIMEZONE
) -> Table:
    """Append new raw log lines to a typed table partitioned by event date, and quarantine the invalid ones."""
    # The log is in arrival order, so each task writes only a few date partitions and no shuffle is needed.
    table = Table(spark, f"{output}/log_records", ["visit_day"], regroup=False)
    raw_df = filter_unprocessed(table, Dataset(spark, source)["ods_base_log"])
    fields = [
        "mid",
        "vc",
        "ch",
        "ar",
        "uid",
        "is_new",
        *_PAGE_FIELDS,
        "start_entry",
        "is_start",
        "display_ct",
    ]
    decoded_df, batch = run_in_parallel(
        spark,
        lambda: decode_and_materialize(raw_df, ["ts", *fields]),
        lambda: get_catch_up_batch(table, raw_df),
    )

    append_unprocessed(
        Table(spark, f"{output}/quarantine_log_records"),
        logs.get_rejected_records(decoded_df, zone),
        batch,
    )
    records_df = logs.filter_valid_records(decoded_df).select(
        "seq", "ts", to_local_date("ts", zone).alias("visit_day"), *fields
    )
    return table.append(records_df, batch)


def backfill_visitor_stats(
    spark: SparkSession,
    source: str,
    output: str,
    zone: str = SHOP_TIMEZONE,
    window_ms: int = visits.STATS_WINDOW_MS,
    timeout_ms: int = visits.BOUNCE_TIMEOUT_MS,
    first_day: dt.date | None = None,
    last_day: dt.date | None = None,
) -> Table:
    """Compute visitor statistics from the raw log in one batch and overwrite the partitions in a date range.

    Without a range, every day in the input is overwritten, except existing days whose page view count would decrease.
    """
    required_columns = [
        "mid",
        "ts",
        *visits.AUDIENCE_COLUMNS,
        "is_entry",
        "during_time",
    ]
    decoded_df = decode_and_materialize(
        Dataset(spark, source)["ods_base_log"],
        [*required_columns, "has_page", "is_start"],
    )
    stats_df = with_stat_day(
        compute_stats_from_records(
            logs.filter_valid_records(decoded_df), zone, window_ms, timeout_ms
        )
    )
    table = visitor_stats_table(spark, output)
    run_in_parallel(
        spark,
        lambda: overwrite_day_partitions(
            table, stats_df, col("pv_ct"), first_day, last_day
        ),
        lambda: quarantine_rejects(decoded_df, output, zone),
    )
    return table


def compute_stats_from_records(
    records_df: DataFrame, zone: str, window_ms: int, timeout_ms: int
) -> DataFrame:
    """Compute visitor statistics from log records, correcting false new-visitor flags."""
    # The flag does not affect visit or bounce detection, so it is corrected last, on the measure rows.
    measures_df = visits.build_traffic_measures(
        logs.filter_page_views(records_df),
        ["mid", *visits.AUDIENCE_COLUMNS],
        zone,
        timeout_ms,
    )
    return visits.sum_by_window(
        logs.with_corrected_flags(
            measures_df, logs.get_first_seen_days(records_df, zone), zone
        ),
        zone,
        window_ms,
    )


def visitor_stats_table(spark: SparkSession, output: str) -> Table:
    """Return the batch visitor statistics table, partitioned by ``stat_day``."""
    return Table(spark, f"{output}/{visits.VISITOR_STATS_TABLE}", ["stat_day"])


def with_stat_day(stats_df: DataFrame) -> DataFrame:
    """Add ``stat_day``, the start date of each window."""
    return stats_df.withColumn("stat_day", col("stt").try_cast("date"))


def rebuild_first_days(
    spark: SparkSession, source: str, output: str, zone: str = SHOP_TIMEZONE
) -> KeyedTable:
    """Rebuild each device's first-seen date from the stored page topic, falling back to the raw log.

    The streaming log split resumes from this table when it is given the same output.
    """
    dataset = Dataset(spark, source)
    history_df = logs.get_first_seen_days(
        logs.flatten_pages(dataset["dwd_page_log"]), zone
    ).withColumn("from_history", lit(True))
    new_df = logs.get_first_seen_days(
        logs.log_records(dataset["ods_base_log"]), zone
    ).withColumn("from_history", lit(False))
    first_seen_df = history_df.unionByName(new_df.join(history_df, "mid", "left_anti"))
    return KeyedTable(spark, f"{output}/{logs.FIRST_DAYS_TABLE}").replace(
        first_seen_df, "mid"
    )
