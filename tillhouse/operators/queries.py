"""Individual pipeline steps as batch queries over a directory of input tables, for inspecting them in isolation.

Equivalent SQL queries are in ``sql/``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode, size

from tillhouse.functions import documents as doc
from tillhouse.functions.localtime import to_local_date, format_local_time
from tillhouse.operators import changes as feed
from tillhouse.operators import logs, visits
from tillhouse.operators import orders as facts
from tillhouse.schemas import INT, PAYMENT_SCHEMA, STRING, build_schema
from tillhouse.session import materialize
from tillhouse.sources.dataset import REPORT_DATE, Dataset
from tillhouse.sources.rules import collect_rules


def new_visitor_repair(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each valid log record with its original and corrected new-visitor flags."""
    records = logs.log_records(Dataset(spark, input_dir)["ods_base_log"])
    parsed = materialize(
        records.select("seq", "mid", "ts", col("is_new").alias("claimed"), "is_new")
    )
    repaired = logs.repair_new_visitor_flags(parsed, logs.get_first_seen_days(parsed))
    return repaired.select(
        "seq", "mid", to_local_date("ts").alias("visit_day"), "claimed", "is_new"
    )


def start_log(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the app start events from the raw log, with their local time."""
    starts = logs.log_records(Dataset(spark, input_dir)["ods_base_log"]).filter(
        "is_start"
    )
    return starts.select(
        "seq",
        "mid",
        format_local_time("ts").alias("start_time"),
        "vc",
        "ch",
        "start_entry",
        "loading_time",
    )


def display_log(spark: SparkSession, input_dir: str) -> DataFrame:
    """Explode the raw log's page records into one row per display, including the page id."""
    records = logs.filter_valid_records(
        logs.decode_log(Dataset(spark, input_dir)["ods_base_log"], with_displays=True)
    )
    messages = records.select("seq", posexplode("shown").alias("index", "payload"))
    display_schema = build_schema(page_id=STRING, item=STRING, pos=INT)
    return doc.decode(messages, display_schema).select(
        "seq", (col("index") + 1).alias("display_no"), *display_schema.names
    )


def cdc_clean(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the valid CDC messages with the operation type used to match routing rules."""
    changes = feed.get_valid_changes(Dataset(spark, input_dir)["ods_base_db_m"])
    return changes.select(
        "seq",
        "source_table",
        "change_type",
        "operate_type",
        size("cells").alias("key_ct"),
    )


def cdc_route(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each valid change with its routing outcome, sink table and number of pruned columns."""
    dataset = Dataset(spark, input_dir)
    routed = feed.apply_routing_rules(
        feed.decode_changes(dataset["ods_base_db_m"]),
        collect_rules(dataset["table_process"]),
    )
    pruned_ct = (size("cells") - size(feed.pruned("cells"))).alias("pruned_ct")
    return logs.filter_valid_records(routed).select(
        "seq", "source_table", "operate_type", "outcome", "sink_table", pruned_ct
    )


def fact_decode(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the payment inserts from the CDC feed as typed rows."""
    changes = feed.get_valid_changes(Dataset(spark, input_dir)["ods_base_db_m"])
    return changes.filter(feed.is_change_of("payment_info", feed.INSERT)).select(
        "seq", *feed.cast_cells(PAYMENT_SCHEMA)
    )


def daily_unique_visit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the first entry per device and day in a single batch, without streaming state."""
    views = logs.get_page_views(Dataset(spark, input_dir)[logs.PAGE_TOPIC])
    return visits.get_unique_visits(
        views, ["seq", "ts", *visits.AUDIENCE_COLUMNS, "page_id"]
    )


def bounce_detect(spark: SparkSession, input_dir: str) -> DataFrame:
    """Detect bounces in a single batch, without streaming state."""
    views = logs.get_page_views(Dataset(spark, input_dir)[logs.PAGE_TOPIC])
    return visits.bounces(views).select(
        "seq", "mid", "ts", "page_id", *visits.AUDIENCE_COLUMNS
    )


def visitor_window_agg(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute visitor statistics from the stored page topic in a single batch, without streaming state."""
    return visits.compute_visitor_stats(
        logs.get_page_views(Dataset(spark, input_dir)[logs.PAGE_TOPIC])
    )


def order_detail_join(spark: SparkSession, input_dir: str) -> DataFrame:
    """Join orders to their lines within five seconds, without enrichment."""
    dataset = Dataset(spark, input_dir)
    joined = facts.join_orders_to_lines(
        dataset[facts.ORDER_TOPIC], dataset[facts.LINE_TOPIC]
    )
    gap_s = facts.seconds_between("ordered_at", "added_at").alias("gap_s")
    return joined.select(
        "order_id",
        "detail_id",
        "create_time",
        gap_s,
        "user_id",
        "sku_id",
        "split_total_amount",
    )


def payment_order_join(spark: SparkSession, input_dir: str) -> DataFrame:
    """Join stored payments to enriched order lines in a single batch, without streaming state."""
    dataset = Dataset(spark, input_dir)
    order_wide = facts.build_order_wide(
        dataset[facts.ORDER_TOPIC],
        dataset[facts.LINE_TOPIC],
        dataset.dimensions(),
        REPORT_DATE,
    )
    return facts.build_payment_wide(dataset[facts.PAYMENT_TOPIC], order_wide)


def enriched_orders(spark: SparkSession, input_dir: str) -> DataFrame:
    """Enrich each order row with user and province attributes."""
    dataset = Dataset(spark, input_dir)
    orders = dataset[facts.ORDER_TOPIC].select("id", "user_id", "province_id")
    return facts.with_province(
        facts.with_user(orders, dataset["dim_user_info"], REPORT_DATE),
        dataset["dim_base_province"],
    )


def enriched_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Enrich each order line with SKU, brand and category attributes."""
    dataset = Dataset(spark, input_dir)
    lines = facts.with_sku(
        dataset[facts.LINE_TOPIC].select("id", "sku_id", "sku_name"),
        dataset["dim_sku_info"],
    )
    return facts.with_brand_and_category(lines, dataset.dimensions())
