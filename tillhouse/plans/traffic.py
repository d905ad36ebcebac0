"""Maintain the daily traffic table incrementally, accounting for late-arriving page views."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, date_add, explode, lit, try_subtract, when

from tillhouse.functions.localtime import SHOP_TIMEZONE, get_arrival_date, to_local_date
from tillhouse.operators import logs, visits
from tillhouse.plans.increments import get_catch_up_batch, filter_unprocessed
from tillhouse.session import run_in_parallel, materialize
from tillhouse.sources.dataset import Dataset
from tillhouse.sources.tables import MicroBatch, Table

_HISTORY_BATCH = MicroBatch("history", 0)


class DailyTraffic:
    """Traffic aggregates per day and channel, stored with the page view columns needed to recompute them."""

    def __init__(self, spark: SparkSession, output: str, zone: str = SHOP_TIMEZONE):
        self.spark = spark
        self.zone = zone
        self.summary = Table(spark, f"{output}/daily_traffic", ["visit_day"])
        self.views = Table(
            spark, f"{output}/daily_traffic_views", ["visit_day"], regroup=False
        )

    def start(self, views_df: DataFrame) -> None:
        """Bootstrap both tables from historical page views, unless those are already loaded."""
        history_df = self._kept(views_df, is_fresh=False)
        if not self.summary.version().includes(
            _HISTORY_BATCH
        ) or not self.views.version().includes(_HISTORY_BATCH):
            run_in_parallel(
                self.spark,
                lambda: self.views.replace(history_df, _HISTORY_BATCH),
                lambda: self.summary.replace(
                    self._summarise(history_df), _HISTORY_BATCH
                ),
            )

    def load(self, arrival_day: dt.date, last_seq: int, views_df: DataFrame) -> None:
        """Merge the unprocessed page views of one arrival date, rewriting only the affected partitions."""
        batch = MicroBatch(f"arrivals of {arrival_day}", last_seq)
        if self.summary.version().includes(batch):
            return
        to_append_df, to_aggregate_df = (
            self._kept(filter_unprocessed(table, views_df, batch.writer), True)
            for table in (self.views, self.summary)
        )
        _, day_pairs = run_in_parallel(
            self.spark,
            lambda: self.views.append(to_append_df, batch),
            lambda: self._affected_days(to_aggregate_df),
        )
        affected_days = [row.day for row in day_pairs]
        # Also read the start of the next day, which determines whether a day's last visits are bounces.
        input_df = self.views.read({day for row in day_pairs for day in row})
        input_df = input_df.filter(
            _is_in_days(col("visit_day"), affected_days)
            | _is_in_days(self._earliest_day_reached(), affected_days)
        )
        recomputed_df = self._summarise(input_df).filter(
            _is_in_days(col("visit_day"), affected_days)
        )
        self.summary.replace_partitions(recomputed_df, batch=batch)

    def _affected_days(self, views_df: DataFrame) -> list[Row]:
        """Return each date whose metrics these page views can change, paired with the next date, as strings."""
        days_df = views_df.select(
            explode(array("visit_day", self._earliest_day_reached())).alias("day")
        ).distinct()
        return days_df.select(
            col("day").cast("string"), date_add("day", 1).cast("string")
        ).collect()

    def _earliest_day_reached(self) -> Column:
        """Return the earliest date a page view can affect.

        A view just after midnight can invalidate a bounce on the previous day.
        """
        return to_local_date(
            try_subtract(col("ts"), lit(visits.BOUNCE_TIMEOUT_MS - 1)), self.zone
        )

    def _kept(self, views_df: DataFrame, is_fresh: bool) -> DataFrame:
        visit_day = to_local_date("ts", self.zone).alias("visit_day")
        feed_order = lit(int(is_fresh)).alias("feed")
        return views_df.select(
            visit_day, "mid", "ts", feed_order, "seq", "ch", "is_entry", "during_time"
        )

    def _summarise(self, views_df: DataFrame) -> DataFrame:
        measures_df = visits.build_traffic_measures(
            views_df, ["ch"], self.zone, arrival=["feed", "seq"]
        )
        totals_df = measures_df.groupBy(
            to_local_date("ts", self.zone).alias("visit_day"), "ch"
        ).agg(*visits.sum_measures())
        return totals_df.select(
            "visit_day", "ch", "pv_ct", "sv_ct", "uv_ct", "uj_ct", "dur_sum"
        )


def merge_daily_traffic(
    spark: SparkSession, source: str, output: str, zone: str = SHOP_TIMEZONE
) -> Table:
    """Aggregate the stored page topic, then merge in new raw log lines one arrival date at a time.

    A partially loaded day is resumed, and lines processed by earlier runs are not read again.
    """
    dataset = Dataset(spark, source)
    traffic = DailyTraffic(spark, output, zone)
    raw_df = filter_unprocessed(traffic.summary, dataset["ods_base_log"])
    views_df = logs.filter_page_views(logs.log_records(raw_df)).withColumn(
        "dt", get_arrival_date(zone)
    )
    _, new_views_df, catch_up_batch = run_in_parallel(
        spark,
        lambda: traffic.start(logs.get_page_views(dataset["dwd_page_log"])),
        lambda: materialize(
            views_df.select("dt", "mid", "ts", "seq", "ch", "is_entry", "during_time")
        ),
        lambda: get_catch_up_batch(traffic.summary, raw_df),
    )
    for arrival_day, last_seq in sorted(
        new_views_df.groupBy("dt").agg(F.max("seq")).collect()
    ):
        traffic.load(
            arrival_day, last_seq, new_views_df.filter(col("dt") == arrival_day)
        )
    traffic.summary.mark(catch_up_batch)
    return traffic.summary


def _is_in_days(day_col: Column, days: Sequence[str | None]) -> Column:
    matches_date = day_col.isin(
        [lit(day).cast("date") for day in days if day is not None]
    )
    return when(day_col.isNull(), None in days).otherwise(matches_date)
