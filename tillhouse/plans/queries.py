"""Query wrappers that run each batch job on a directory of input tables and read back its output.

Each run writes to a new path in the session's shared scratch directory. ``sql/`` contains the equivalent SQL queries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, count_if

from tillhouse.functions import documents as doc
from tillhouse.functions.numbers import sum_money
from tillhouse.operators import orders as facts
from tillhouse.operators.logs import validate_new_visitor_flags, log_records
from tillhouse.plans import changes, erasure, inference, logs, orders, traffic
from tillhouse.plans.warehouse import (
    Warehouse,
    backfill_payment_wide,
    rebuild_warehouse,
)
from tillhouse.session import run_in_parallel, new_scratch_path
from tillhouse.sources.dataset import REPORT_DATE, Dataset
from tillhouse.sources.tables import MicroBatch
from tillhouse.sources.topics import ParquetTopic


def log_decode(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the raw log records as typed rows."""
    return logs.store_typed_log(spark, input_dir, _create_output_dir(spark)).read()


def log_rejects(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the invalid raw log lines with their rejection reason."""
    return logs.quarantine_log(spark, input_dir, _create_output_dir(spark)).read()


def raw_log_to_visitor_stats(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return visitor statistics backfilled from the raw log."""
    return (
        logs.backfill_visitor_stats(spark, input_dir, _create_output_dir(spark))
        .read()
        .drop("stat_day")
    )


def new_visitor_repair_with_history(spark: SparkSession, input_dir: str) -> DataFrame:
    """Validate the raw log's new-visitor flags against first-seen dates rebuilt from the stored page topic."""
    first_seen_df = logs.rebuild_first_days(
        spark, input_dir, _create_output_dir(spark)
    ).read()
    validated_df = validate_new_visitor_flags(
        log_records(Dataset(spark, input_dir)["ods_base_log"]), first_seen_df
    )
    return validated_df.select(
        "seq", "mid", "ts", "first_day", "from_history", "is_new"
    )


def daily_traffic_late_merge(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return traffic per day and channel after merging the raw log into the stored history by arrival date."""
    return traffic.merge_daily_traffic(
        spark, input_dir, _create_output_dir(spark)
    ).read()


def order_state_merge(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the current state of each order after applying the change feed."""
    current_df = changes.merge_order_state(
        spark, input_dir, _create_output_dir(spark)
    ).read()
    return current_df.select(
        "id", "order_status", "user_id", "total_amount", "create_time", "operate_time"
    )


def order_detail_append(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return existing and newly inserted order lines, deduplicated."""
    return changes.append_order_lines(
        spark, input_dir, _create_output_dir(spark)
    ).read()


def user_dimension_deletes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the user dimension after applying the change feed, including deletes."""
    return changes.merge_users(spark, input_dir, _create_output_dir(spark)).read()


def sku_history(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return every version of each SKU with its validity period (SCD Type 2)."""
    return changes.merge_sku_history(spark, input_dir, _create_output_dir(spark)).read()


def change_log_compaction(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the compacted change log: only the changes needed to rebuild every source row."""
    return (
        changes.compact_change_log(spark, input_dir, _create_output_dir(spark))
        .read()
        .drop("received_at")
    )


def typed_source_tables(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the type, counts and sum of every column in the typed tables inferred from the change feed."""
    return inference.profile_tables(
        spark,
        inference.store_typed_sources(spark, input_dir, _create_output_dir(spark)),
    )


def closed_account_erasure(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return row counts and amounts per user for page views, orders and payments after erasing closed accounts."""
    return erasure.compute_user_totals(
        erasure.erase_closed_accounts(spark, input_dir, _create_output_dir(spark))
    )


def order_topic_round_trip(spark: SparkSession, input_dir: str) -> DataFrame:
    """Publish orders with derived time fields as JSON and read them back as typed rows."""
    orders_df = facts.with_time_fields(Dataset(spark, input_dir)[facts.ORDER_TOPIC])
    topic = ParquetTopic(
        spark, f"{_create_output_dir(spark)}/topics/{facts.ORDER_TOPIC}"
    )
    topic.append(
        orders_df.select(doc.encode(*orders_df.columns).alias("payload")),
        MicroBatch("export", 0),
    )
    return doc.decode(topic.read(), orders_df.schema).select(*orders_df.columns)


def order_wide_backfill(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return totals and null counts of dimension attributes for each backfilled day."""
    wide_df = orders.backfill_order_wide(
        spark, input_dir, _create_output_dir(spark), REPORT_DATE
    ).read()
    dimension_columns = {
        "age": "user_age",
        "province": "province_name",
        "brand": "tm_name",
        "category": "category3_name",
    }
    return wide_df.groupBy("create_date").agg(
        count("*").alias("line_ct"),
        count_distinct("order_id").alias("order_ct"),
        sum_money("split_total_amount").alias("amount"),
        *(
            count_if(col(column).isNull()).alias(f"no_{label}_ct")
            for label, column in dimension_columns.items()
        ),
    )


def order_wide_dimension_repair(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the wide order lines repaired with late-arriving users or SKUs from the change feed."""
    output = _create_output_dir(spark)
    warehouse = Warehouse(spark, input_dir, _create_output_dir(spark))
    run_in_parallel(
        spark,
        lambda: orders.backfill_order_wide(spark, input_dir, output, REPORT_DATE),
        warehouse.update_dimensions,
    )
    repaired_df = orders.repair_order_wide(
        spark, warehouse.dimensions.path, output, REPORT_DATE
    )
    return repaired_df.select(
        "detail_id",
        "order_id",
        "user_repaired",
        "sku_repaired",
        *orders.USER_COLUMNS,
        *orders.SKU_COLUMNS,
    )


def changes_to_payment_wide(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return paid, enriched order lines backfilled from the raw change feed."""
    payment_wide_df = backfill_payment_wide(
        spark, input_dir, _create_output_dir(spark), REPORT_DATE
    ).read()
    fact_columns = [
        "payment_id",
        "order_id",
        "detail_id",
        "user_id",
        "total_amount",
        "sku_id",
        "split_total_amount",
    ]
    return payment_wide_df.select(
        *fact_columns,
        "sku_name",
        "user_gender",
        "user_age",
        "province_name",
        "tm_name",
        "category3_name",
    )


def warehouse_rebuild(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the row count of every table after a full rebuild from the raw feeds."""
    return rebuild_warehouse(
        spark, input_dir, _create_output_dir(spark), as_of=REPORT_DATE
    ).row_counts()


def _create_output_dir(spark: SparkSession) -> str:
    return new_scratch_path(spark, "batch")
