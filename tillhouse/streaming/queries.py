"""Query wrappers that run each streaming job over a directory of input tables and return its output as a DataFrame.

Output and progress files go to a new path in the session's shared directory. ``sql/`` holds the equivalent SQL queries.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, array_sort, col, lit, map_keys
from pyspark.sql.types import StructType

from tillhouse.functions import documents as doc
from tillhouse.functions.localtime import to_local_date
from tillhouse.operators import changes as feed
from tillhouse.operators import orders as facts
from tillhouse.operators import visits
from tillhouse.operators.logs import DISPLAY_TOPIC, PAGE_TOPIC, START_TOPIC, decode_log
from tillhouse.schemas import (
    DATE,
    DISPLAY_SCHEMA,
    INT,
    LONG,
    MESSAGE_SCHEMA,
    ORDER_WIDE_SCHEMA,
    PAYMENT_WIDE_SCHEMA,
    STRING,
    build_schema,
)
from tillhouse.session import new_scratch_path
from tillhouse.sources.dataset import REPORT_DATE, Dataset
from tillhouse.sources.dimensions import DIMENSION_STORE_DIR, DimensionStore
from tillhouse.sources.topics import ParquetTopic, build_message_schema
from tillhouse.streaming import changes, logs, orders, traffic
from tillhouse.streaming.runtime import StreamJob
from tillhouse.streaming.warehouse import build_visitor_pipeline


def raw_log_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every raw log line, unchanged, with its archive partition date."""
    job = logs.build_archive_job(
        spark, *_build_job_paths(spark, data_dir, "ods_base_log")
    ).run()
    archive_df = spark.read.schema(
        StructType([*MESSAGE_SCHEMA, *build_schema(dt=DATE)])
    ).parquet(f"{job.output}/{logs.ARCHIVE_TABLE}")
    return archive_df.select("seq", "dt", "payload")


def log_redelivery_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated log records."""
    job = logs.build_log_dedup_job(
        spark, *_build_job_paths(spark, data_dir, "ods_base_log")
    ).run()
    return _read_topic(
        job,
        logs.CLEAN_TOPIC,
        build_schema(payload=STRING, mid=STRING, ts=LONG, seq=LONG),
    )


def log_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages of the start, page and display topics, with corrected new-visitor flags."""
    job = logs.build_log_split_job(
        spark, *_build_job_paths(spark, data_dir, "ods_base_log")
    ).run()

    def read_messages(*topics: str) -> DataFrame:
        schema = build_schema(seq=LONG, display_no=INT, payload=STRING)
        return reduce(
            DataFrame.union,
            (
                _read_topic(job, topic, schema).withColumn("topic", lit(topic))
                for topic in topics
            ),
        )

    key_columns = ["topic", "seq", "display_no"]
    records_df = decode_log(read_messages(START_TOPIC, PAGE_TOPIC)).select(
        *key_columns, "mid", "ts", "is_new", "page_id"
    )
    display_schema = StructType([*build_schema(page_id=STRING), *DISPLAY_SCHEMA])
    displays_df = doc.decode(read_messages(DISPLAY_TOPIC), display_schema).select(
        *key_columns, *display_schema.names
    )
    return records_df.unionByName(displays_df, allowMissingColumns=True)


def unique_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first entry page view per device and day."""
    job = traffic.build_unique_visit_job(
        spark, *_build_job_paths(spark, data_dir, PAGE_TOPIC)
    ).run()
    entries_df = decode_log(_read_topic(job, visits.UNIQUE_VISIT_TOPIC))
    return entries_df.select(
        "mid",
        to_local_date("ts").alias("visit_day"),
        "seq",
        "ts",
        *visits.AUDIENCE_COLUMNS,
        "page_id",
    )


def bounce_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entry page views with no follow-up view within ten seconds."""
    job = traffic.build_bounce_job(
        spark, *_build_job_paths(spark, data_dir, PAGE_TOPIC)
    ).run()
    return decode_log(_read_topic(job, visits.BOUNCE_TOPIC)).select(
        "seq", "mid", "ts", "page_id", *visits.AUDIENCE_COLUMNS
    )


def visitor_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return page views, unique visits, sessions, bounces and dwell time per ten-second window and audience segment."""
    pipeline = build_visitor_pipeline(
        spark, *_build_job_paths(spark, data_dir, PAGE_TOPIC)
    ).run()
    return _read_serving_table(
        pipeline.jobs[-1], visits.VISITOR_STATS_TABLE, traffic.VISITOR_STATS_SCHEMA
    )


def page_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return view counts per page and ten-second window."""
    job = traffic.build_page_count_job(
        spark, *_build_job_paths(spark, data_dir, PAGE_TOPIC)
    ).run()
    return _read_serving_table(
        job, traffic.PAGE_COUNTS_TABLE, traffic.PAGE_COUNTS_SCHEMA
    )


def trending_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most viewed products per one-hour window, sliding every ten minutes."""
    job = traffic.build_trending_job(
        spark, *_build_job_paths(spark, data_dir, PAGE_TOPIC)
    ).run()
    return _read_serving_table(job, traffic.TRENDING_TABLE, traffic.TRENDING_SCHEMA)


def idle_gap_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sessions that close after a thirty-minute inactivity gap."""
    job = traffic.build_idle_session_job(
        spark, *_build_job_paths(spark, data_dir, PAGE_TOPIC)
    ).run()
    return _read_serving_table(
        job, traffic.IDLE_SESSIONS_TABLE, traffic.IDLE_SESSIONS_SCHEMA
    )


def change_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every CDC record routed to a fact topic or dimension table, with its data after column pruning."""
    return read_routed_changes(_run_routing_job(spark, data_dir))


def dimension_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every cell of every dimension table after upserting the change feed."""
    return DimensionStore(
        spark, f"{_run_routing_job(spark, data_dir).output}/{DIMENSION_STORE_DIR}"
    ).cells()


def order_lines_sku_at_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return new order lines, each joined to its SKU as of the line's arrival."""
    source, output, progress = _build_job_paths(spark, data_dir, "ods_base_db_m")
    job = changes.build_sku_at_arrival_job(
        spark, source, data_dir, output, progress
    ).run()
    lines_df = doc.decode(
        _read_topic(job, changes.LINES_WITH_SKU_TOPIC), changes.LINE_WITH_SKU_SCHEMA
    )
    return lines_df.select("seq", *changes.LINE_WITH_SKU_SCHEMA.names)


def order_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order lines enriched with their order, user, province, SKU, brand and category."""
    messages_df = _read_topic(
        _run_order_wide_job(spark, data_dir), facts.ORDER_WIDE_TOPIC
    )
    return doc.decode(messages_df, ORDER_WIDE_SCHEMA).select(*ORDER_WIDE_SCHEMA.names)


def payment_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return wide order lines joined to each payment made within the deadline."""
    order_wide_job = _run_order_wide_job(spark, data_dir)
    payments_path, _, progress = _build_job_paths(spark, data_dir, facts.PAYMENT_TOPIC)
    lines_path = order_wide_job.topic(facts.ORDER_WIDE_TOPIC)
    job = orders.build_payment_wide_job(
        spark, payments_path, lines_path, order_wide_job.output, progress
    ).run()
    return doc.decode(
        _read_topic(job, facts.PAYMENT_WIDE_TOPIC), PAYMENT_WIDE_SCHEMA
    ).select(*PAYMENT_WIDE_SCHEMA.names)


def unpaid_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders with no payment within thirty minutes."""
    job = orders.build_unpaid_order_job(
        spark,
        *_build_job_paths(spark, data_dir, facts.ORDER_TOPIC, facts.PAYMENT_TOPIC),
    ).run()
    return _read_serving_table(job, orders.UNPAID_TABLE, orders.UNPAID_ORDERS_SCHEMA)


def province_order_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order count, line count and amount per province and ten-second window."""
    *sources, output, progress = _build_job_paths(
        spark, data_dir, facts.ORDER_TOPIC, facts.LINE_TOPIC
    )
    job = orders.build_province_window_job(
        spark, *sources, data_dir, output, progress
    ).run()
    return _read_serving_table(
        job, orders.PROVINCE_WINDOWS_TABLE, orders.PROVINCE_WINDOWS_SCHEMA
    )


def running_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payment count, payer count and revenue per day and payment type."""
    job = orders.build_daily_revenue_job(
        spark, *_build_job_paths(spark, data_dir, facts.PAYMENT_TOPIC)
    ).run()
    return orders.get_daily_revenue_table(spark, job.output).read()


def read_routed_changes(job: StreamJob) -> DataFrame:
    """Read the fact and dimension changes published by a routing job, with the data keys left after column pruning."""
    output_topics = ParquetTopic(job.spark, job.options.topic_root(job.output))
    messages_df = output_topics.read(
        build_message_schema("sink_type", "sink_table", "change_type")
    ).filter(feed.is_routed())
    return select_with_data_keys(
        messages_df, "seq", "sink_type", "sink_table", "change_type"
    )


def select_with_data_keys(messages_df: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` from routed messages, followed by each payload's row ID, sorted keys and raw JSON."""
    return doc.with_document(messages_df, doc.STRING_MAP_TYPE, is_regular=False).select(
        *columns,
        doc.get_document_field("id").alias("row_id"),
        array_join(array_sort(map_keys(doc.get_document_field())), ",").alias(
            "kept_keys"
        ),
        col("payload").alias("data_json"),
    )


def _build_job_paths(spark: SparkSession, data_dir: str, *tables: str) -> list[str]:
    """Return the input table paths, followed by new output and progress directory paths."""
    dataset = Dataset(spark, data_dir)
    run_dir = new_scratch_path(spark, "stream")
    return [*map(dataset.path, tables), f"{run_dir}/output", f"{run_dir}/progress"]


def _run_routing_job(spark: SparkSession, data_dir: str) -> StreamJob:
    paths = _build_job_paths(spark, data_dir, "ods_base_db_m", "table_process")
    return changes.build_routing_job(spark, *paths, initial_dimensions=data_dir).run()


def _run_order_wide_job(spark: SparkSession, data_dir: str) -> StreamJob:
    *sources, output, progress = _build_job_paths(
        spark, data_dir, facts.ORDER_TOPIC, facts.LINE_TOPIC
    )
    return orders.build_order_wide_job(
        spark, *sources, data_dir, output, progress, REPORT_DATE
    ).run()


def _read_topic(
    job: StreamJob, name: str, schema: StructType = MESSAGE_SCHEMA
) -> DataFrame:
    return ParquetTopic(job.spark, job.topic(name)).read(schema)


def _read_serving_table(job: StreamJob, name: str, schema: StructType) -> DataFrame:
    return job.serving_table(name).read(schema)
