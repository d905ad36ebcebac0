"""Interval joins and dimension enrichment for orders, order lines and payments.

The join functions support both batch and streaming DataFrames.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    struct,
    substring,
    timestamp_millis,
    unix_millis,
    unix_seconds,
    when,
)

from tillhouse.functions.localtime import (
    SHOP_TIMEZONE,
    compute_age,
    parse_epoch_ms,
    to_local_date,
)
from tillhouse.functions.numbers import integer
from tillhouse.operators.joins import (
    lookup_dimension,
    skew_aware_join,
    is_within_interval,
)
from tillhouse.schemas import ORDER_WIDE_SCHEMA, PAYMENT_WIDE_SCHEMA

ORDER_TOPIC = "dwd_order_info"
LINE_TOPIC = "dwd_order_detail"
PAYMENT_TOPIC = "dwd_payment_info"
ORDER_WIDE_TOPIC = "dwm_order_wide"
PAYMENT_WIDE_TOPIC = "dwm_payment_wide"

# Maximum time difference for a line to match its order.
LINE_TOLERANCE_S = 5
# A payment matches from this long before its order (to allow for clock skew) until the order expires.
PAYMENT_EARLY_S = 5
PAYMENT_DEADLINE_S = 1800
# Watermark delays for streaming joins. Orders and lines are written in event-time order; payments may not be.
ORDER_WATERMARK_DELAY_S = 0
PAYMENT_WATERMARK_DELAY_S = 3

# Wide order columns that are overridden by the payment's values.
_PAYMENT_OVERRIDES = ("user_id", "total_amount")


def parse_create_time(zone: str = SHOP_TIMEZONE) -> Column:
    """Parse ``create_time`` as a timestamp, returning null if it is invalid."""
    return timestamp_millis(parse_epoch_ms("create_time", zone))


def parse_create_date() -> Column:
    """Extract the date from ``create_time``, which must already be validated."""
    return substring("create_time", 1, 10).try_cast("date")


def seconds_between(start_col: str, end_col: str) -> Column:
    """Return the number of seconds from ``start_col`` to ``end_col``."""
    return unix_seconds(col(end_col)) - unix_seconds(col(start_col))


def with_time_fields(orders: DataFrame, zone: str = SHOP_TIMEZONE) -> DataFrame:
    """Add ``create_date``, ``create_hour`` and ``create_ts``, all null if ``create_time`` is invalid."""
    epoch_ms = parse_epoch_ms("create_time", zone)
    time_cols = {
        name: when(epoch_ms.isNotNull(), value)
        for name, value in _date_and_hour_columns().items()
    }
    return orders.withColumns(time_cols | {"create_ts": epoch_ms})


def prepare_orders(orders: DataFrame, zone: str = SHOP_TIMEZONE) -> DataFrame:
    """Rename ``id`` to ``order_id`` and add the event time ``ordered_at``."""
    return orders.withColumnRenamed("id", "order_id").withColumn(
        "ordered_at", parse_create_time(zone)
    )


def prepare_lines(lines: DataFrame, zone: str = SHOP_TIMEZONE) -> DataFrame:
    """Rename ``id`` to ``detail_id`` and replace ``create_time`` with the event time ``added_at``."""
    return (
        lines.withColumnRenamed("id", "detail_id")
        .withColumn("added_at", parse_create_time(zone))
        .drop("create_time")
    )


def prepare_payments(payments: DataFrame, zone: str = SHOP_TIMEZONE) -> DataFrame:
    """Add the event time ``paid_at`` and prefix ``id`` and ``create_time`` with ``payment_``."""
    timestamped = payments.withColumn("paid_at", parse_create_time(zone))
    return timestamped.withColumnsRenamed(
        {"id": "payment_id", "create_time": "payment_create_time"}
    )


def deduplicate_orders(orders: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate redelivered orders, selecting ``order_id``, ``ordered_at`` and ``columns``."""
    return prepare_orders(orders).select("order_id", "ordered_at", *columns).distinct()


def deduplicate_lines(lines: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate order lines, selecting ``detail_id``, ``order_id``, ``added_at`` and ``columns``."""
    return (
        prepare_lines(lines)
        .select("detail_id", "order_id", "added_at", *columns)
        .distinct()
    )


def placed_orders(orders: DataFrame, *columns: str) -> DataFrame:
    """Return deduplicated orders that have a valid timestamp, adding ``order_day``."""
    valid_orders = deduplicate_orders(orders, *columns).filter(
        col("ordered_at").isNotNull()
    )
    return valid_orders.withColumn(
        "order_day", to_local_date(unix_millis("ordered_at"))
    )


def line_is_on_time(tolerance_s: int = LINE_TOLERANCE_S) -> Column:
    return is_within_interval("added_at", "ordered_at", tolerance_s, tolerance_s)


def line_is_on_order_day(zone: str = SHOP_TIMEZONE) -> Column:
    """Return the legacy join condition, which matches a line to its order by local date only."""
    return to_local_date(unix_millis("added_at"), zone) == to_local_date(
        unix_millis("ordered_at"), zone
    )


def payment_is_on_time(
    early_s: int = PAYMENT_EARLY_S, deadline_s: int = PAYMENT_DEADLINE_S
) -> Column:
    return is_within_interval("paid_at", "ordered_at", early_s, deadline_s)


def interval_join(
    left: DataFrame,
    right: DataFrame,
    time_condition: Column,
    keys: Sequence[str] = ("order_id",),
    how: str = "inner",
) -> DataFrame:
    """Join on ``keys`` and ``time_condition``. Every matching pair is returned, so duplicate rows fan out."""
    right_keys = {key: f"_right_{key}" for key in keys}
    key_conditions = [
        col(key) == col(right_key) for key, right_key in right_keys.items()
    ]
    return left.join(
        right.withColumnsRenamed(right_keys), [*key_conditions, time_condition], how
    ).drop(*right_keys.values())


def get_sold_lines(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Join lines to their orders within the time tolerance. Both inputs must be deduplicated and timestamped."""
    return skew_aware_join(lines, orders, "order_id").filter(line_is_on_time())


def with_paid_flag(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Add ``paid`` to deduplicated, timestamped orders: whether any payment falls within the payment window.

    Payments are first deduplicated to one row per order and second, which bounds the join output even for an
    order with a very large number of payments.
    """
    payment_times = (
        payments.select("order_id", parse_create_time().alias("paid_at"))
        .dropna()
        .distinct()
    )
    joined = interval_join(orders, payment_times, payment_is_on_time(), how="left")
    return joined.groupBy(*orders.columns).agg((F.count("paid_at") > 0).alias("paid"))


def with_user(df: DataFrame, users: DataFrame, as_of: dt.date) -> DataFrame:
    """Add the user's gender and age, and a ``user_found`` flag."""
    enriched = lookup_dimension(
        df,
        users,
        "user_id",
        user_found=lit(True),
        user_age=compute_age("birthday", as_of),
        user_gender="gender",
    )
    return enriched.withColumn("user_found", col("user_found").isNotNull())


def with_province(df: DataFrame, provinces: DataFrame) -> DataFrame:
    """Add the province's name and codes."""
    return lookup_dimension(
        df,
        provinces,
        "province_id",
        province_name="name",
        province_area_code="area_code",
        province_iso_code="iso_code",
        province_3166_2_code="iso_3166_2",
    )


def with_sku(df: DataFrame, skus: DataFrame) -> DataFrame:
    """Add the SKU's foreign keys and ``sku_found``. A matched SKU overwrites ``sku_name``, even with null."""
    id_cols = {name: integer(name) for name in ("spu_id", "tm_id", "category3_id")}
    enriched = lookup_dimension(
        df, skus, "sku_id", sku_found=lit(True), _sku_name="sku_name", **id_cols
    )
    sku_name = when(col("sku_found"), col("_sku_name")).otherwise(col("sku_name"))
    return enriched.withColumns(
        {"sku_name": sku_name, "sku_found": col("sku_found").isNotNull()}
    ).drop("_sku_name")


def with_brand_and_category(
    df: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Look up the brand and category names by ``tm_id`` and ``category3_id``."""
    with_brand = lookup_dimension(
        df, dimensions["dim_base_trademark"], "tm_id", tm_name="tm_name"
    )
    return lookup_dimension(
        with_brand,
        dimensions["dim_base_category3"],
        "category3_id",
        category3_name="name",
    )


def enrich_order_lines(
    order_lines: DataFrame, dimensions: Mapping[str, DataFrame], as_of: dt.date
) -> DataFrame:
    """Enrich joined orders and lines to the wide order schema, followed by ``user_found`` and ``sku_found``.

    Rows with no dimension match are kept, with nulls in the dimension columns.
    """
    df = with_user(order_lines, dimensions["dim_user_info"], as_of)
    df = with_sku(df, dimensions["dim_sku_info"])
    df = with_brand_and_category(
        with_province(df, dimensions["dim_base_province"]), dimensions
    )
    return df.withColumns(_date_and_hour_columns()).select(
        *ORDER_WIDE_SCHEMA.names, "user_found", "sku_found"
    )


def join_orders_to_lines(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Join each order to its lines whose event times are within five seconds of the order's."""
    return interval_join(
        prepare_lines(lines), prepare_orders(orders), line_is_on_time()
    )


def build_order_wide(
    orders: DataFrame,
    lines: DataFrame,
    dimensions: Mapping[str, DataFrame],
    as_of: dt.date,
) -> DataFrame:
    """Join orders to their lines within five seconds and enrich the result with dimension attributes."""
    return enrich_order_lines(join_orders_to_lines(orders, lines), dimensions, as_of)


def prepare_payable_lines(
    order_wide: DataFrame, zone: str = SHOP_TIMEZONE
) -> DataFrame:
    """Prepare wide order rows for the payment join: add ``ordered_at`` and drop the columns payments override."""
    return order_wide.withColumn("ordered_at", parse_create_time(zone)).drop(
        *_PAYMENT_OVERRIDES
    )


def to_payment_wide(joined: DataFrame) -> DataFrame:
    """Project joined payments and order lines to the wide payment schema."""
    return joined.withColumnRenamed("create_time", "order_create_time").select(
        *PAYMENT_WIDE_SCHEMA.names
    )


def build_payment_wide(payments: DataFrame, order_wide: DataFrame) -> DataFrame:
    """Join payments to wide order rows within the payment window. Sum ``split_total_amount`` for revenue."""
    return to_payment_wide(
        interval_join(
            prepare_payable_lines(order_wide),
            prepare_payments(payments),
            payment_is_on_time(),
        )
    )


def fill_nulls_from_versions(
    df: DataFrame, versions: DataFrame, key: str, columns: Sequence[str], count: str
) -> DataFrame:
    """Fill nulls in ``columns`` from ``versions`` by ``key``, storing the number filled in the ``count`` column."""
    fallback = versions.select(key, struct(*columns).alias("_other"))
    fill_count = sum(
        (col(name).isNull() & col("_other")[name].isNotNull()).cast("int")
        for name in columns
    )
    filled_cols = {name: coalesce(name, col("_other")[name]) for name in columns}
    return (
        df.join(fallback, key, "left")
        .withColumns(filled_cols | {count: fill_count})
        .drop("_other")
    )


def _date_and_hour_columns() -> dict[str, Column]:
    return {
        "create_date": substring("create_time", 1, 10),
        "create_hour": substring("create_time", 12, 2),
    }
