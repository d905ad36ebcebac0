"""Batch jobs that read a folder of input tables and persist reports as tables in an output folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from tillhouse.functions.localtime import SHOP_TIMEZONE, to_local_date
from tillhouse.operators import visits
from tillhouse.operators.logs import PAGE_TOPIC, get_page_views
from tillhouse.operators.orders import LINE_TOPIC, ORDER_TOPIC, PAYMENT_TOPIC
from tillhouse.plans.increments import overwrite_day_partitions
from tillhouse.reports import estimates, sales, traffic
from tillhouse.sources.dataset import Dataset
from tillhouse.sources.tables import Table


def store_sessions(
    spark: SparkSession, source: str, output: str, zone: str = SHOP_TIMEZONE
) -> Table:
    """Write the session table, partitioned by session start date."""
    sessions = visits.sessions(get_page_views(Dataset(spark, source)[PAGE_TOPIC]))
    with_start_day = sessions.withColumn("start_day", to_local_date("start_ts", zone))
    return Table(spark, f"{output}/sessions", ["start_day"]).replace(with_start_day)


def store_product_days(
    spark: SparkSession,
    source: str,
    output: str,
    first_day: dt.date | None = None,
    last_day: dt.date | None = None,
) -> Table:
    """Write daily displays, views, orders and payments per SKU for a date range.

    Without a range, overwrite the day partitions present in the input, except existing ones that would lose activity.
    """
    dataset = Dataset(spark, source)
    daily_stats = sales.product_days(
        get_page_views(dataset[PAGE_TOPIC]),
        dataset[ORDER_TOPIC],
        dataset[LINE_TOPIC],
        dataset[PAYMENT_TOPIC],
    )
    activity = col("display_ct") + col("view_ct") + col("order_ct")
    return overwrite_day_partitions(
        Table(spark, f"{output}/product_days", ["stat_day"]),
        daily_stats,
        activity,
        first_day,
        last_day,
    )


def store_device_sketches(
    spark: SparkSession, source: str, output: str, zone: str = SHOP_TIMEZONE
) -> Table:
    """Write one HLL device sketch per day and channel. The sketches can be merged to estimate any period."""
    sketches = estimates.device_sketches(
        get_page_views(Dataset(spark, source)[PAGE_TOPIC]), zone
    )
    return Table(spark, f"{output}/device_sketches").replace(sketches)


def store_device_sample(
    spark: SparkSession, source: str, output: str, share: float = 0.1, seed: int = 0
) -> Table:
    """Write all views for a deterministic sample of devices, so that their sessions and bounces stay intact."""
    views = get_page_views(Dataset(spark, source)[PAGE_TOPIC]).drop(
        "payload", "has_page"
    )
    return Table(spark, f"{output}/sampled_views").replace(
        traffic.sample_devices(views, share, seed)
    )
