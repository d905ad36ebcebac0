"""Data quality audits for late-arriving rows, unmatched facts, missing dimension keys and stale routing rules."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_remove,
    broadcast,
    coalesce,
    col,
    concat,
    count_if,
    create_map,
    explode,
    inline,
    lit,
    map_entries,
    struct,
    try_subtract,
    when,
)

from tillhouse.functions.localtime import (
    SECOND_MS,
    SHOP_TIMEZONE,
    get_arrival_date,
    parse_epoch_ms,
    to_local_date,
    window_start,
)
from tillhouse.functions.numbers import truncating_divide, total
from tillhouse.operators import changes as feed
from tillhouse.operators import orders as facts
from tillhouse.operators.joins import lookup_dimension, skew_aware_join
from tillhouse.operators.sequences import apply_chunked_window, running_max
from tillhouse.operators.visits import STATS_WINDOW_MS
from tillhouse.schemas import MONEY
from tillhouse.session import materialize
from tillhouse.sources.rules import RoutingRule, rules_to_dataframe

WATERMARK_DELAYS_S = (0, 3, 10, 60, 3600)

# Watermark delay, in seconds, that the streaming joins allow for each source table.
ACCEPTED_LAG_S = {
    "order_info": facts.ORDER_WATERMARK_DELAY_S,
    "order_detail": facts.ORDER_WATERMARK_DELAY_S,
    "payment_info": facts.PAYMENT_WATERMARK_DELAY_S,
}


def count_late_views(
    views: DataFrame,
    watermark_delays_s: Sequence[int] = WATERMARK_DELAYS_S,
    window_ms: int = STATS_WINDOW_MS,
    zone: str = SHOP_TIMEZONE,
) -> DataFrame:
    """Count the views that arrive after their window would have closed, per watermark delay and day."""
    with_max_ts = apply_chunked_window(
        views.select("seq", "ts"),
        None,
        ["seq"],
        newest=running_max("ts", include_current=False),
    )
    lateness_ms = try_subtract(col("newest"), col("start") + window_ms)
    dropped_counts = {
        delay_s: count_if(lateness_ms >= delay_s * SECOND_MS).alias("dropped_ct")
        for delay_s in watermark_delays_s
    }
    windows = (
        with_max_ts.withColumn("start", window_start("ts", window_ms))
        .groupBy("start")
        .agg(
            F.count("*").alias("view_ct"),
            array(
                *(
                    struct(lit(s).alias("allowance_s"), count)
                    for s, count in dropped_counts.items()
                )
            ).alias("losses"),
        )
    )
    window_drops = windows.select(
        to_local_date("start", zone).alias("visit_day"), "view_ct", inline("losses")
    )
    return window_drops.groupBy("allowance_s", "visit_day").agg(
        F.sum("view_ct").alias("view_ct"),
        F.sum("dropped_ct").alias("dropped_ct"),
        count_if(col("dropped_ct") > 0).alias("window_ct"),
    )


def find_late_facts(
    changes: DataFrame, accepted_lag_s: Mapping[str, int] = ACCEPTED_LAG_S
) -> DataFrame:
    """Return the order, line and payment inserts whose event-time lag exceeds their table's watermark delay."""
    inserts = changes.filter(
        col("source_table").isin(*accepted_lag_s) & (col("operate_type") == feed.INSERT)
    )
    events = inserts.select(
        "seq",
        "source_table",
        feed.cell("id").alias("row_id"),
        feed.cell("create_time").alias("create_time"),
    )
    timestamped = materialize(
        events.withColumn("at", parse_epoch_ms("create_time"))
    ).dropna(subset="at")
    with_max_ts = apply_chunked_window(
        timestamped, "source_table", ["seq"], newest=running_max("at")
    )
    with_lag = with_max_ts.select(
        *events.columns,
        truncating_divide(col("newest") - col("at"), SECOND_MS).alias("lag_s"),
    )
    max_lag_by_table = create_map(
        *(lit(value) for entry in accepted_lag_s.items() for value in entry)
    )
    return with_lag.filter(col("lag_s") > max_lag_by_table[col("source_table")])


def compare_match_rules(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the lines that match their order by calendar day or within five seconds, with a flag for each rule."""
    joined = facts.interval_join(
        facts.deduplicate_lines(lines, "split_total_amount"),
        facts.placed_orders(orders),
        facts.line_is_on_order_day() | facts.line_is_on_time(),
    )
    return joined.select(
        "detail_id",
        "order_id",
        "order_day",
        facts.seconds_between("ordered_at", "added_at").alias("gap_s"),
        facts.line_is_on_order_day().alias("same_day"),
        facts.line_is_on_time().alias("within_5s"),
        "split_total_amount",
    )


def find_unmatched_lines(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the lines dropped by the five-second interval join, with the reason and the line amount."""
    joined = facts.deduplicate_lines(lines, "split_total_amount").join(
        _build_order_lookup(orders), "order_id", "left"
    )
    gap_s = facts.seconds_between("ordered_at", "added_at")
    reason = (
        when(col("has_order").isNull(), "no_order")
        .when(gap_s.isNull(), "bad_time")
        .when(gap_s < -facts.LINE_TOLERANCE_S, "too_early")
        .when(gap_s > facts.LINE_TOLERANCE_S, "too_late")
    )
    flagged = joined.select(
        "detail_id",
        "order_id",
        reason.alias("reason"),
        gap_s.alias("gap_s"),
        "split_total_amount",
    )
    return flagged.dropna(subset="reason")


def find_payment_exceptions(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Return one row per payment and failed check. A payment without an order is reported only as ``no_order``."""
    unique_payments = facts.prepare_payments(
        payments.drop("subject", "payment_type").distinct()
    )
    first_payments = payments.groupBy("order_id").agg(
        F.min("id").alias("first_payment_id")
    )
    order_lookup = _build_order_lookup(orders, "user_id", "total_amount").join(
        first_payments, "order_id"
    )
    order_lookup = order_lookup.withColumnsRenamed(
        {"user_id": "buyer_id", "total_amount": "amount_due"}
    )

    delay_s = facts.seconds_between("ordered_at", "paid_at")
    checks = {
        "bad_time": delay_s.isNull(),
        "too_early": delay_s < -facts.PAYMENT_EARLY_S,
        "too_late": delay_s > facts.PAYMENT_DEADLINE_S,
        "amount_differs": col("total_amount") != col("amount_due"),
        "other_user": col("user_id") != col("buyer_id"),
        "paid_again": col("payment_id") > col("first_payment_id"),
        "no_callback": parse_epoch_ms("callback_time").isNull(),
    }
    failed_checks = array(*(when(check, name) for name, check in checks.items()))
    problems = when(col("has_order"), failed_checks).otherwise(array(lit("no_order")))
    joined = skew_aware_join(unique_payments, order_lookup, "order_id", "left")
    flagged = joined.select(
        "payment_id", explode(problems).alias("problem"), "order_id", "total_amount"
    )
    return flagged.dropna(subset="problem")


def reconcile_order_amounts(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the order totals and discounts that differ from the sums of their lines."""
    line_totals = (
        lines.drop("sku_id", "sku_name", "create_time")
        .distinct()
        .groupBy("order_id")
        .agg(
            F.count("*").alias("line_ct"),
            F.sum(col("order_price") * col("sku_num")).alias("list_value"),
            *(
                F.sum(f"split_{part}_amount").alias(f"line_{part}")
                for part in ("activity", "coupon", "total")
            ),
        )
    )
    checks = {
        "original": ("original_total_amount", ["list_value"]),
        "activity": ("activity_reduce_amount", ["line_activity"]),
        "coupon": ("coupon_reduce_amount", ["line_coupon"]),
        "total": ("total_amount", ["feight_fee", "line_total"]),
    }

    def null_safe_sum(*columns: str) -> Column:
        return reduce(add, (coalesce(name, lit(0)) for name in columns))

    results = (
        struct(
            lit(name).alias("check_name"),
            null_safe_sum("line_ct").alias("line_ct"),
            null_safe_sum(stated_col).cast(MONEY).alias("stated"),
            null_safe_sum(*component_cols).cast("decimal(38, 2)").alias("computed"),
        )
        for name, (stated_col, component_cols) in checks.items()
    )
    order_amounts = orders.select(
        col("id").alias("order_id"),
        "feight_fee",
        *(stated_col for stated_col, _ in checks.values()),
    )
    compared = (
        order_amounts.distinct()
        .join(line_totals, "order_id", "left")
        .select("order_id", inline(array(*results)))
    )
    return compared.filter(col("stated") != col("computed"))


def find_dimension_misses(
    orders: DataFrame, lines: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the foreign keys missing from the dimension tables. Facts are aggregated per key before any lookup."""

    def count_facts_by_key(df: DataFrame, key: str) -> DataFrame:
        return df.groupBy(col(key).cast("string").alias("key")).agg(
            F.sum("fact_ct").alias("fact_ct")
        )

    unique_orders = (
        orders.select("id", "user_id", "province_id")
        .distinct()
        .withColumn("fact_ct", lit(1))
    )
    sku_counts = count_facts_by_key(
        lines.select("id", "sku_id").distinct().withColumn("fact_ct", lit(1)), "sku_id"
    )
    matched_skus = sku_counts.join(
        dimensions["dim_sku_info"], col("key") == col("id")
    ).drop("key")
    key_counts_by_dim = {
        "dim_user_info": count_facts_by_key(unique_orders, "user_id"),
        "dim_base_province": count_facts_by_key(unique_orders, "province_id"),
        "dim_sku_info": sku_counts,
        "dim_base_trademark": count_facts_by_key(matched_skus, "tm_id"),
        "dim_base_category3": count_facts_by_key(matched_skus, "category3_id"),
    }
    lookups = (
        lookup_dimension(
            key_counts, dimensions[name], "key", is_found=lit(True)
        ).withColumn("dim_table", lit(name))
        for name, key_counts in key_counts_by_dim.items()
    )
    is_miss = col("is_found").isNull()
    missing_key = when(is_miss, col("key")).alias("missing_key")
    outcomes = reduce(DataFrame.union, lookups).groupBy(
        "dim_table", "is_found", missing_key
    )
    outcomes = materialize(outcomes.agg(F.sum("fact_ct").alias("fact_ct")))
    lookup_totals = broadcast(
        outcomes.groupBy("dim_table").agg(F.sum("fact_ct").alias("lookup_ct"))
    )
    share = (col("fact_ct") / col("lookup_ct")).alias("miss_share")
    return (
        outcomes.filter(is_miss)
        .join(lookup_totals, "dim_table")
        .select("dim_table", "missing_key", "fact_ct", share)
    )


def count_routing_outcomes(
    messages: DataFrame, rules: Sequence[RoutingRule], zone: str = SHOP_TIMEZONE
) -> DataFrame:
    """Count all change feed messages by arrival date, source table, change type and routing outcome."""
    routed = feed.apply_routing_rules(feed.decode_changes(messages), rules)
    return routed.groupBy(
        get_arrival_date(zone).alias("dt"), "source_table", "change_type", "outcome"
    ).agg(
        F.count("*").alias("message_ct"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
    )


def detect_column_drift(messages: DataFrame, rules: Sequence[RoutingRule]) -> DataFrame:
    """Classify each routing rule's configured and observed columns as kept, pruned or never sent."""
    rule_keys = ["source_table", "operate_type"]
    rules_df = broadcast(
        rules_to_dataframe(messages.sparkSession, rules).select(*rule_keys, "listed")
    )
    matched = feed.get_valid_changes(messages).join(rules_df, rule_keys, "left_semi")
    # Append a null sentinel entry to each change, so the null-key group counts the rule's changes.
    entries = matched.select(
        *rule_keys, inline(concat(map_entries("cells"), array(lit(None))))
    )
    observed = materialize(
        entries.groupBy(*rule_keys, col("key").alias("column_name")).agg(
            F.count("*").alias("present_ct"),
            count_if(col("value").isNull()).alias("null_ct"),
        )
    )
    change_counts = observed.filter(col("column_name").isNull()).select(
        *rule_keys, col("present_ct").alias("change_ct")
    )
    configured = rules_df.select(
        *rule_keys, explode(array_remove("listed", "")).alias("column_name")
    )
    column_stats = observed.dropna(subset="column_name").unionByName(
        configured, allowMissingColumns=True
    )
    count_exprs = (total(name).alias(name) for name in ("present_ct", "null_ct"))
    column_stats = column_stats.groupBy(*rule_keys, "column_name").agg(*count_exprs)

    is_kept = col("listed").isNull() | array_contains("listed", col("column_name"))
    status = (
        when(col("present_ct") == 0, "never_sent")
        .when(is_kept, "kept")
        .otherwise("pruned")
    )
    enriched = (
        column_stats.join(rules_df, rule_keys)
        .join(broadcast(change_counts), rule_keys, "left")
        .fillna({"change_ct": 0})
    )
    return enriched.select(
        *rule_keys,
        "column_name",
        status.alias("status"),
        "change_ct",
        "present_ct",
        "null_ct",
    )


def _build_order_lookup(orders: DataFrame, *columns: str) -> DataFrame:
    return facts.deduplicate_orders(orders, *columns).withColumn("has_order", lit(True))
