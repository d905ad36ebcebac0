"""Streaming jobs for the order, order line and payment topics, which may hold typed rows or JSON messages."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    create_map,
    explode,
    lit,
    unix_millis,
    when,
)
from pyspark.sql.types import StructType

from tillhouse.functions import documents as doc
from tillhouse.functions.localtime import (
    DAY_MS,
    SECOND_MS,
    to_day_timestamp,
    parse_epoch_ms,
    format_local_time,
    window_bounds,
    window_start,
)
from tillhouse.functions.numbers import sum_money
from tillhouse.operators import orders as facts
from tillhouse.operators.joins import lookup_dimension
from tillhouse.schemas import (
    DATE,
    LONG,
    MONEY,
    MONEY_TOTAL,
    ORDER_SCHEMA,
    ORDER_LINE_SCHEMA,
    ORDER_WIDE_SCHEMA,
    PAYMENT_SCHEMA,
    STRING,
    build_schema,
)
from tillhouse.session import cached, override_conf
from tillhouse.sources.dimensions import load_current_dimensions
from tillhouse.sources.tables import MicroBatch, Table
from tillhouse.sources.topics import KAFKA_PREFIX
from tillhouse.streaming import state
from tillhouse.streaming.matching import JoinSide, add_interval_join
from tillhouse.streaming.runtime import (
    BACKLOG_OPTIONS,
    EVENT_TIME_COLUMN,
    SERVING_DIR,
    StreamJob,
    StreamOptions,
)

UNPAID_TABLE = "unpaid_orders"
PROVINCE_WINDOWS_TABLE = "province_order_windows"
DAILY_REVENUE_TABLE = "daily_revenue"

UNPAID_ORDERS_SCHEMA = build_schema(
    order_id=LONG, user_id=LONG, total_amount=MONEY, create_time=STRING, deadline=STRING
)
PROVINCE_WINDOWS_SCHEMA = build_schema(
    stt=STRING,
    edt=STRING,
    province_id=LONG,
    province_name=STRING,
    order_ct=LONG,
    line_ct=LONG,
    amount=MONEY_TOTAL,
)
DAILY_REVENUE_SCHEMA = build_schema(
    pay_day=DATE,
    payment_type=STRING,
    payment_ct=LONG,
    payer_ct=LONG,
    amount=MONEY_TOTAL,
    last_time=STRING,
)

ORDER_WATERMARK_DELAY_MS = facts.ORDER_WATERMARK_DELAY_S * SECOND_MS
PAYMENT_WATERMARK_DELAY_MS = facts.PAYMENT_WATERMARK_DELAY_S * SECOND_MS

# Join key for each dimension table that grows with the business.
LARGE_DIMENSION_JOIN_KEYS = {"dim_user_info": "user_id", "dim_sku_info": "sku_id"}


def build_order_wide_job(
    spark: SparkSession,
    orders: str,
    lines: str,
    dimensions: str,
    output: str,
    progress: str,
    as_of: dt.date | None = None,
    by_day: bool = False,
    options: StreamOptions = BACKLOG_OPTIONS,
) -> StreamJob:
    """Build a job that joins orders and lines at most five seconds apart and enriches them with current dimensions.

    Ages are calculated on ``as_of``, which defaults to the processing date. With ``by_day``, a line matches its order
    at any time on the same calendar day instead.
    """
    job = StreamJob(spark, "order_wide", output, progress, options, by_day=by_day)
    lines_df = facts.prepare_lines(
        _read_deduplicated_facts(job, lines, ORDER_LINE_SCHEMA), options.zone
    )
    orders_df = facts.prepare_orders(
        _read_deduplicated_facts(job, orders, ORDER_SCHEMA), options.zone
    )
    if by_day:
        lines_df = lines_df.withColumn(
            "added_at", to_day_timestamp(unix_millis("added_at"), options.zone)
        )
        orders_df = orders_df.withColumn(
            "ordered_at", to_day_timestamp(unix_millis("ordered_at"), options.zone)
        )

    def write_batch(
        batch_df: DataFrame, batch: MicroBatch, **lookup_keys: DataFrame
    ) -> None:
        wide_df = facts.enrich_order_lines(
            batch_df,
            load_current_dimensions(spark, dimensions, **lookup_keys),
            as_of or dt.date.today(),
        )
        job.publish(
            _encode_messages(wide_df.select(*ORDER_WIDE_SCHEMA.names)),
            batch,
            facts.ORDER_WIDE_TOPIC,
        )

    def write_live_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        lookup_keys = {
            name: batch_df.select(col(key).cast(STRING))
            for name, key in LARGE_DIMENSION_JOIN_KEYS.items()
        }
        # Materialize the joined rows so Spark can decide whether to broadcast their keys and avoid shuffling the dimensions.
        with cached(batch_df):
            if batch_df.count():
                write_batch(batch_df, batch, **lookup_keys)

    sides = JoinSide("lines", lines_df, "added_at"), JoinSide(
        "orders", orders_df, "ordered_at"
    )
    interval_args = (
        facts.line_is_on_time(),
        facts.LINE_TOLERANCE_S,
        facts.ORDER_WATERMARK_DELAY_S,
    )
    return add_interval_join(
        job, *sides, *interval_args, write_live_batch if options.live else write_batch
    )


def build_payment_wide_job(
    spark: SparkSession,
    payments: str,
    order_wide: str,
    output: str,
    progress: str,
    options: StreamOptions = BACKLOG_OPTIONS,
) -> StreamJob:
    """Build a job that joins payments to wide order lines up to thirty minutes older and writes the payment-wide topic."""
    job = StreamJob(spark, "payment_wide", output, progress, options)
    lines_df = facts.prepare_payable_lines(
        _read_deduplicated_facts(job, order_wide, ORDER_WIDE_SCHEMA), options.zone
    )
    payments_df = facts.prepare_payments(
        _read_deduplicated_facts(job, payments, PAYMENT_SCHEMA), options.zone
    )

    def write_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        job.publish(
            _encode_messages(facts.to_payment_wide(batch_df)),
            batch,
            facts.PAYMENT_WIDE_TOPIC,
        )

    sides = JoinSide("lines", lines_df, "ordered_at"), JoinSide(
        "payments", payments_df, "paid_at"
    )
    interval_args = (
        facts.payment_is_on_time(),
        facts.PAYMENT_DEADLINE_S,
        facts.PAYMENT_WATERMARK_DELAY_S,
    )
    return add_interval_join(job, *sides, *interval_args, write_batch)


def build_unpaid_order_job(
    spark: SparkSession,
    orders: str,
    payments: str,
    output: str,
    progress: str,
    options: StreamOptions = BACKLOG_OPTIONS,
) -> StreamJob:
    """Build a job that writes each order once its deadline has passed without a payment.

    Both inputs are aggregated first, which deduplicates them before the shuffle so that the join sees one row per
    order and one per order and payment second. In backlog mode any later batch may contain a payment, so rows are
    staged in files rather than in the state store, then deduplicated and joined once at the end of the backlog.
    """
    job = StreamJob(spark, "unpaid_orders", output, progress, options)

    def select_with_event_time(df: DataFrame, *columns: str) -> DataFrame:
        df = job.with_event_time(
            df, parse_epoch_ms("create_time", options.zone), PAYMENT_WATERMARK_DELAY_MS
        )
        return df.select(EVENT_TIME_COLUMN, *columns)

    def deduplicate(
        df: DataFrame, columns: Sequence[str], time_column: str
    ) -> DataFrame:
        return (
            df.groupBy(EVENT_TIME_COLUMN, *columns)
            .count()
            .select(col(EVENT_TIME_COLUMN).alias(time_column), *columns)
        )

    def find_unpaid_orders(orders_df: DataFrame, payments_df: DataFrame) -> DataFrame:
        sides = deduplicate(orders_df, order_columns, "ordered_at"), deduplicate(
            payments_df, ["order_id"], "paid_at"
        )
        joined_df = facts.interval_join(*sides, facts.payment_is_on_time(), how="left")
        deadline = format_local_time(
            job.millis("ordered_at") + facts.PAYMENT_DEADLINE_S * SECOND_MS,
            options.zone,
        )
        return joined_df.filter(col("paid_at").isNull()).select(
            *order_columns, deadline.alias("deadline")
        )

    def write_backlog(staged_df: DataFrame, batch: MicroBatch, _: int) -> None:
        # Distinct orders are evenly distributed, so with AQE coalescing off, partitions stay sized by row count
        # and each task can hold its orders in a hash table while streaming the payments.
        with override_conf(
            staged_df.sparkSession,
            "spark.sql.adaptive.coalescePartitions.enabled",
            "false",
        ):
            table.append(
                find_unpaid_orders(
                    staged_df.filter("NOT is_payment").hint("shuffle_hash"),
                    staged_df.filter("is_payment"),
                ),
                batch,
            )

    orders_df = _read_valid_facts(
        job, orders, ORDER_SCHEMA, "orders"
    ).withColumnRenamed("id", "order_id")
    order_columns = ["order_id", "user_id", "total_amount", "create_time"]
    payments_df = select_with_event_time(
        _read_valid_facts(job, payments, PAYMENT_SCHEMA, "payments"), "order_id"
    )
    orders_df, table = select_with_event_time(
        orders_df, *order_columns
    ), job.serving_table(UNPAID_TABLE)
    if options.live:
        return job.for_each_batch(
            "deadlines", find_unpaid_orders(orders_df, payments_df), table.append
        )
    orders_df, payments_df = orders_df.withColumn(
        "is_payment", lit(False)
    ), payments_df.withColumn("is_payment", lit(True))
    return job.at_end_of_backlog(
        "deadlines",
        orders_df.unionByName(payments_df, allowMissingColumns=True),
        write_backlog,
    )


def build_province_window_job(
    spark: SparkSession,
    orders: str,
    lines: str,
    dimensions: str,
    output: str,
    progress: str,
    window_ms: int = 10 * SECOND_MS,
    options: StreamOptions = BACKLOG_OPTIONS,
) -> StreamJob:
    """Build a job that aggregates order count, line count and amount per province and order-time window.

    A single stateful aggregation holds each window's distinct orders and the distinct lines within the join
    tolerance. A closed window is emitted in one micro-batch, where its rows are joined and counted exactly.
    """
    job = StreamJob(
        spark, "province_windows", output, progress, options, window_ms=window_ms
    )
    margin_ms = facts.LINE_TOLERANCE_S * SECOND_MS
    padded_window = job.window(window_ms + 2 * margin_ms, window_ms, -margin_ms)
    start_ms = job.millis("window.start") + margin_ms

    def assign_windows(df: DataFrame, time_column: str, *columns: str) -> DataFrame:
        events_df = job.with_event_time(
            df.select(time_column, *columns),
            unix_millis(time_column),
            ORDER_WATERMARK_DELAY_MS,
        )
        return events_df.select(padded_window, time_column, *columns)

    orders_df = facts.prepare_orders(
        _read_valid_facts(job, orders, ORDER_SCHEMA, "orders"), options.zone
    )
    orders_df = assign_windows(orders_df, "ordered_at", "order_id", "province_id")
    orders_df = orders_df.filter(
        window_start(unix_millis("ordered_at"), window_ms) == start_ms
    )
    lines_df = facts.prepare_lines(
        _read_valid_facts(job, lines, ORDER_LINE_SCHEMA, "lines"), options.zone
    )
    lines_df = assign_windows(
        lines_df, "added_at", "order_id", "detail_id", "split_total_amount"
    )
    combined_df = orders_df.unionByName(lines_df, allowMissingColumns=True)

    def write_batch(closed_windows_df: DataFrame, batch: MicroBatch) -> None:
        sides = (closed_windows_df.select(*df.columns) for df in (lines_df, orders_df))
        joined_df = facts.interval_join(
            *sides, facts.line_is_on_time(), ["window", "order_id"]
        )
        totals_df = joined_df.groupBy(start_ms.alias("start"), "province_id").agg(
            count_distinct("order_id").alias("order_ct"),
            count("*").alias("line_ct"),
            sum_money("split_total_amount").alias("amount"),
        )
        provinces_df = load_current_dimensions(spark, dimensions)["dim_base_province"]
        enriched_df = lookup_dimension(
            totals_df, provinces_df, "province_id", province_name="name"
        )
        bounds = window_bounds("start", window_ms, options.zone)
        result_df = enriched_df.select(
            *bounds, "province_id", "province_name", "order_ct", "line_ct", "amount"
        )
        job.serving_table(PROVINCE_WINDOWS_TABLE).append(result_df, batch)

    return job.for_each_batch(
        "windows",
        combined_df.groupBy(*combined_df.columns).count(),
        write_batch,
        reuse=True,
    )


def build_daily_revenue_job(
    spark: SparkSession,
    payments: str,
    output: str,
    progress: str,
    options: StreamOptions = BACKLOG_OPTIONS,
) -> StreamJob:
    """Build a job that maintains revenue per day and payment type, counting each payment and each payer once.

    The deduplication state for payments and payers never expires, because a duplicate may arrive at any time.
    Each micro-batch adds only previously unseen payments and payers to the affected day partitions.
    """
    job = StreamJob(spark, "daily_revenue", output, progress, options)
    table = get_daily_revenue_table(spark, output)
    group_keys = ["pay_day", "payment_type"]
    exploded_df = _read_valid_facts(job, payments, PAYMENT_SCHEMA, "payments").select(
        facts.parse_create_date().alias("pay_day"),
        "payment_type",
        explode(create_map(lit(True), "id", lit(False), "user_id")).alias(
            "is_payment", "id"
        ),
        "total_amount",
        parse_epoch_ms("create_time", options.zone).alias("paid_ms"),
    )
    first_seen_df = state.aggregate_first_seen_keys(
        exploded_df.dropna(subset="id"),
        [*group_keys, "is_payment", "id"],
        amount=F.max("total_amount"),
        paid_ms=F.max("paid_ms"),
    )
    is_payment = col("is_payment")
    increments_df = first_seen_df.select(
        *group_keys,
        is_payment.cast("long").alias("payment_ct"),
        (~is_payment).cast("long").alias("payer_ct"),
        when(is_payment, col("amount")).alias("amount"),
        format_local_time("paid_ms", options.zone).alias("last_time"),
    )

    def write_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        affected_days = [
            row.pay_day for row in batch_df.select("pay_day").distinct().collect()
        ]
        totals_df = (
            batch_df.union(table.read(affected_days))
            .groupBy(*group_keys)
            .agg(
                F.sum("payment_ct").alias("payment_ct"),
                F.sum("payer_ct").alias("payer_ct"),
                sum_money("amount").alias("amount"),
                F.max("last_time").alias("last_time"),
            )
        )
        table.replace_partitions(totals_df, batch=batch)

    return job.for_each_batch(
        "totals", increments_df, write_batch, mode="update", reuse=True
    )


def get_daily_revenue_table(spark: SparkSession, output: str) -> Table:
    """Return the serving table of :func:`build_daily_revenue_job`, which is empty until the first payment."""
    return Table(
        spark, f"{output}/{SERVING_DIR}/{DAILY_REVENUE_TABLE}", ["pay_day"]
    ).declare(DAILY_REVENUE_SCHEMA)


def _validate_facts(job: StreamJob, df: DataFrame, schema: StructType) -> DataFrame:
    """Return facts with both typed columns and a JSON payload, setting ``reason`` where ``create_time`` is invalid."""
    has_payload = "payload" in df.columns
    df = (
        doc.decode(df, schema)
        if has_payload
        else df.withColumn("payload", doc.encode(*schema.names))
    )
    return df.withColumn(
        "reason",
        when(
            ~job.is_plausible(parse_epoch_ms("create_time", job.options.zone)),
            "bad_time",
        ),
    )


def _read_valid_facts(
    job: StreamJob, location: str, schema: StructType, quarantine_name: str
) -> DataFrame:
    """Read the facts with a valid timestamp from a topic, routing the rest to the named quarantine."""
    return job.accept(
        _validate_facts(job, job.details(location, schema), schema), quarantine_name
    ).select(*schema.names)


def _read_deduplicated_facts(
    job: StreamJob, location: str, schema: StructType
) -> DataFrame:
    """Read and validate the facts of a topic, dropping duplicates caused by Kafka producer retries."""
    df = job.details(location, schema)
    return _validate_facts(
        job,
        job.once(df, ["seq"], DAY_MS) if location.startswith(KAFKA_PREFIX) else df,
        schema,
    )


def _encode_messages(df: DataFrame) -> DataFrame:
    return df.select(doc.encode(*df.columns).alias("payload"))
