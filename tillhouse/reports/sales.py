"""Product, customer and basket sales reports. Duplicate fact records are counted once in every report."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    avg,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    greatest,
    grouping_id,
    lead,
    lit,
    max_by,
    nullif,
    posexplode,
    size,
    struct,
    when,
)
from pyspark.sql.types import StructType

from tillhouse.functions.localtime import (
    SECOND_MS,
    compute_age,
    parse_epoch_ms,
    to_local_date,
    parse_date,
)
from tillhouse.functions.numbers import truncating_divide, integer, sum_money, total
from tillhouse.operators import changes as feed
from tillhouse.operators import orders as facts
from tillhouse.operators.baskets import (
    get_basket_items,
    find_top_cooccurrences,
    find_frequent_itemsets,
)
from tillhouse.operators.joins import (
    lookup_dimension,
    lookup_by_highest_id,
    top_n_per_group,
)
from tillhouse.operators.sequences import (
    apply_chunked_window,
    sum_over_key,
    running_sum,
)
from tillhouse.operators.visits import is_item_view
from tillhouse.schemas import LONG, MONEY, ORDER_SCHEMA, ORDER_LINE_SCHEMA
from tillhouse.session import materialize

# Fields of a wide order line that can be backfilled from later versions of the order and the line.
_ORDER_FIELDS = (
    "order_status",
    "user_id",
    "total_amount",
    "activity_reduce_amount",
    "coupon_reduce_amount",
    "original_total_amount",
    "feight_fee",
)
_LINE_FIELDS = ("sku_id", "sku_name", "order_price", "sku_num")


def product_days(
    views: DataFrame, orders: DataFrame, lines: DataFrame, payments: DataFrame
) -> DataFrame:
    """Aggregate displays, page views, orders and paid amount per SKU and day."""
    # Index 0 holds the viewed product and the rest hold its displays, so a single scan of the views counts both.
    sku_ids = concat(
        array(when(is_item_view(), col("item"))), coalesce("displays.item", array())
    )
    sku_events = views.select(
        to_local_date("ts").alias("stat_day"),
        posexplode(sku_ids).alias("index", "sku_id"),
    )
    traffic = sku_events.groupBy("stat_day", "sku_id").agg(
        count_if(col("index") > 0).alias("display_ct"),
        count_if(col("index") == 0).alias("view_ct"),
    )

    placed_orders = facts.with_paid_flag(facts.placed_orders(orders), payments)
    sold_lines = facts.get_sold_lines(
        placed_orders,
        facts.deduplicate_lines(lines, "sku_id", "sku_num", "split_total_amount"),
    )
    sales = sold_lines.groupBy(
        col("order_day").alias("stat_day"), col("sku_id").cast("string").alias("sku_id")
    ).agg(
        count_distinct("order_id").alias("order_ct"),
        F.sum("sku_num").alias("units"),
        F.sum("split_total_amount").alias("order_amount"),
        F.sum(when(col("paid"), col("split_total_amount"))).alias("paid_amount"),
    )
    combined = traffic.unionByName(sales, allowMissingColumns=True).filter(
        col("sku_id").isNotNull()
    )
    return combined.groupBy("stat_day", "sku_id").agg(
        *(
            total(name).alias(name)
            for name in ("display_ct", "view_ct", "order_ct", "units")
        ),
        *(sum_money(name).alias(name) for name in ("order_amount", "paid_amount")),
    )


def compute_revenue_cube(
    orders: DataFrame,
    lines: DataFrame,
    payments: DataFrame,
    dimensions: dict[str, DataFrame],
) -> DataFrame:
    """Cube paid revenue by category and brand. A line counts once even if its order has multiple payments."""
    paid_orders = facts.with_paid_flag(facts.placed_orders(orders), payments).filter(
        "paid"
    )
    sold_lines = facts.get_sold_lines(
        paid_orders, facts.deduplicate_lines(lines, "sku_id", "split_total_amount")
    )
    cube_cols = {name: integer(name) for name in ("category3_id", "tm_id")}
    grain = lit(["both", "category", "brand", "all"])[grouping_id().cast("int")]
    totals = (
        lookup_dimension(sold_lines, dimensions["dim_sku_info"], "sku_id", **cube_cols)
        .cube(*cube_cols)
        .agg(
            grain.alias("grain"),
            count("*").alias("line_ct"),
            count_distinct("order_id").alias("order_ct"),
            sum_money("split_total_amount").alias("revenue"),
        )
    )
    enriched = facts.with_brand_and_category(totals, dimensions)
    return enriched.select(
        "grain",
        *cube_cols,
        "category3_name",
        "tm_name",
        "line_ct",
        "order_ct",
        "revenue",
    )


def find_best_sellers(
    orders: DataFrame, lines: DataFrame, skus: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return the top ``top_n`` SKUs by sales amount per category and day."""
    deduped_lines = facts.deduplicate_lines(
        lines, "sku_id", "sku_num", "split_total_amount"
    )
    sold_lines = facts.get_sold_lines(facts.placed_orders(orders), deduped_lines)
    totals = sold_lines.groupBy("order_day", "sku_id").agg(
        total("sku_num").alias("units"), sum_money("split_total_amount").alias("amount")
    )
    enriched = lookup_dimension(
        totals,
        skus,
        "sku_id",
        sku_name="sku_name",
        category3_id=integer("category3_id"),
    )
    group_cols = ["order_day", "category3_id"]
    ranked = top_n_per_group(
        enriched.dropna(subset="category3_id"),
        group_cols,
        [desc("amount"), "sku_id"],
        top_n,
    )
    return ranked.select(*group_cols, "place", "sku_id", "sku_name", "units", "amount")


def summarize_demographics(
    orders: DataFrame,
    payments: DataFrame,
    dimensions: dict[str, DataFrame],
    as_of: dt.date,
) -> DataFrame:
    """Aggregate orders, buyers, paid orders and spend by province, gender and ten-year age band."""
    placed_orders = facts.with_paid_flag(
        facts.placed_orders(orders, "user_id", "province_id", "total_amount"), payments
    )
    age = when(parse_date("birthday") <= as_of, compute_age("birthday", as_of))
    user_orders = lookup_dimension(
        placed_orders,
        dimensions["dim_user_info"],
        "user_id",
        gender="gender",
        age_band=age - age % 10,
    )
    group_cols = ["province_id", "gender", "age_band"]
    totals = user_orders.groupBy(*group_cols).agg(
        count("*").alias("order_ct"),
        count_distinct("user_id").alias("buyer_ct"),
        count_if("paid").alias("paid_ct"),
        sum_money("total_amount").alias("amount"),
    )
    enriched = lookup_dimension(
        totals, dimensions["dim_base_province"], "province_id", province_name="name"
    )
    return enriched.select(
        *group_cols, "province_name", "order_ct", "buyer_ct", "paid_ct", "amount"
    )


def compute_buyer_totals(placed_orders: DataFrame, as_of: dt.date) -> DataFrame:
    """Compute days since the last order, order count and total amount for each non-null ``user_id``."""
    return (
        placed_orders.dropna(subset="user_id")
        .groupBy("user_id")
        .agg(
            datediff(lit(as_of), F.max("order_day")).alias("recency_days"),
            count("*").alias("order_ct"),
            sum_money("total_amount").alias("amount"),
        )
    )


def compute_rfm_scores(
    orders: DataFrame, payments: DataFrame, as_of: dt.date, num_buckets: int = 5
) -> DataFrame:
    """Score paying buyers on recency, frequency and monetary value by the fraction of buyers ranked strictly lower.

    Only the distinct values of each metric are ranked, which yields a small set of score thresholds.
    Buyers are compared against those thresholds, so they do not need to be sorted or joined.
    """
    paid_orders = facts.with_paid_flag(
        facts.placed_orders(orders, "user_id", "total_amount"), payments
    ).filter("paid")
    buyers = materialize(compute_buyer_totals(paid_orders, as_of))
    metrics = {
        "r_score": -col("recency_days"),
        "f_score": col("order_ct"),
        "m_score": col("amount"),
    }
    unpivoted = buyers.withColumns(metrics).unpivot(
        [], list(metrics), "measure", "value"
    )
    histogram = materialize(unpivoted.groupBy("measure", "value").count())
    cumulative = apply_chunked_window(
        histogram,
        "measure",
        ["value"],
        so_far=running_sum("count"),
        buyers=sum_over_key("count"),
    )
    bucket = 1 + truncating_divide(
        num_buckets * (col("so_far") - col("count")), col("buyers")
    )
    thresholds = (
        cumulative.groupBy("measure", bucket.alias("level"))
        .agg(F.min("value").alias("value"))
        .collect()
    )

    def compute_score(name: str) -> Column:
        candidate_scores = (
            when(metrics[name] >= row.value, row.level)
            for row in thresholds
            if row.measure == name
        )
        return array_max(array(lit(1), *candidate_scores))

    return buyers.withColumns({name: compute_score(name) for name in metrics})


def find_bought_together(
    lines: DataFrame, top_n: int = 5, min_count: int = 2
) -> DataFrame:
    """Return the SKUs that most often share a basket with each SKU, with confidence and lift."""
    items = materialize(get_basket_items(lines))
    basket_count = items.select("order_id").distinct().count()
    top_pairs = find_top_cooccurrences(items, min_count, top_n)
    sku_counts = materialize(items.groupBy("sku_id").count())
    pair_stats = top_pairs.join(sku_counts.toDF("sku_id", "own_ct"), "sku_id")
    pair_stats = pair_stats.join(
        sku_counts.toDF("other_sku_id", "other_ct"), "other_sku_id"
    )
    confidence = col("pair_ct") / col("own_ct")
    lift = (confidence * basket_count / col("other_ct")).alias("lift")
    return pair_stats.select(
        "sku_id",
        "place",
        "other_sku_id",
        "pair_ct",
        confidence.alias("confidence"),
        lift,
    )


def find_frequent_bundles(
    lines: DataFrame, min_count: int = 5, max_size: int = 4
) -> DataFrame:
    """Return the SKU itemsets that appear in at least ``min_count`` baskets."""
    return find_frequent_itemsets(
        materialize(get_basket_items(lines)), min_count, max_size
    ).select(
        array_join(col("bundle").cast("array<string>"), ",").alias("sku_ids"),
        size("bundle").alias("set_size"),
        "basket_ct",
    )


def allocate_freight(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Allocate each order's freight fee to its sold lines in proportion to their amount, to the cent.

    Rounding is applied to the cumulative share rather than per line, so the allocations sum exactly to the fee.
    """
    deduped_lines = facts.deduplicate_lines(lines, "split_total_amount")
    sold_lines = facts.get_sold_lines(
        facts.placed_orders(orders, "feight_fee"), deduped_lines
    )
    weight = _to_cents(greatest("split_total_amount", lit(0)))
    weighted_lines = materialize(
        sold_lines.select("detail_id", "order_id", "feight_fee", weight.alias("weight"))
    )
    cumulative = apply_chunked_window(
        weighted_lines,
        "order_id",
        ["detail_id"],
        weight_so_far=running_sum("weight"),
        order_weight=sum_over_key("weight"),
        line_no=running_sum(lit(1)),
        line_ct=sum_over_key(lit(1)),
    )

    def prorate(
        line_weight: Column, cum_weight: Column, total_weight: Column
    ) -> Column:
        fee = _to_cents(col("feight_fee"))
        return truncating_divide(fee * cum_weight, total_weight) - truncating_divide(
            fee * (cum_weight - line_weight), total_weight
        )

    weighted_share = prorate(
        col("weight"), col("weight_so_far"), nullif("order_weight", lit(0))
    )
    cents = coalesce(weighted_share, prorate(lit(1), col("line_no"), col("line_ct")))
    allocated_fee = (cents.cast("decimal(18, 0)") / 100).cast(MONEY)
    return cumulative.select(
        "detail_id", "order_id", "feight_fee", allocated_fee.alias("split_feight_fee")
    )


def fill_sold_line_nulls(
    orders: DataFrame, lines: DataFrame, changes: DataFrame
) -> DataFrame:
    """Backfill null fields of sold lines from the latest update to the order and to the line."""
    updates = changes.filter(
        feed.is_change_of("order_info", feed.UPDATE)
        | feed.is_change_of("order_detail", feed.UPDATE)
    )
    fields = [
        *(ORDER_SCHEMA[name] for name in _ORDER_FIELDS),
        *(ORDER_LINE_SCHEMA[name] for name in _LINE_FIELDS),
    ]
    latest_update = max_by(struct(*feed.cast_cells(StructType(fields))), "seq").alias(
        "last"
    )
    versions = updates.groupBy("source_table", feed.cell("id", LONG).alias("id")).agg(
        latest_update
    )
    versions = materialize(versions.select("source_table", "id", "last.*"))

    def fill_nulls(
        df: DataFrame, table: str, key: str, columns: Sequence[str]
    ) -> DataFrame:
        table_versions = versions.filter(
            col("source_table") == table
        ).withColumnRenamed("id", key)
        return facts.fill_nulls_from_versions(
            df, table_versions, key, columns, count=f"{table}_fills"
        )

    sold_lines = facts.get_sold_lines(
        fill_nulls(
            facts.placed_orders(orders, *_ORDER_FIELDS),
            "order_info",
            "order_id",
            _ORDER_FIELDS,
        ),
        fill_nulls(
            facts.deduplicate_lines(lines, *_LINE_FIELDS),
            "order_detail",
            "detail_id",
            _LINE_FIELDS,
        ),
    )
    filled_ct = (col("order_info_fills") + col("order_detail_fills")).alias("filled_ct")
    return sold_lines.select(
        "detail_id", "order_id", *_ORDER_FIELDS, *_LINE_FIELDS, filled_ct
    )


def find_latest_matching_skus(lines: DataFrame, skus: DataFrame) -> DataFrame:
    """Return the latest SKU with the same brand and category as each order line, and the number of matches."""
    join_keys = ["tm_id", "category3_id"]
    matches = lookup_by_highest_id(
        skus, skus, join_keys, "match_ct", match_id="id", match_name="sku_name"
    )
    deduped_lines = lines.select(col("id").alias("detail_id"), "sku_id").distinct()
    lookup_cols = {
        name: name for name in (*join_keys, "match_id", "match_name", "match_ct")
    }
    return lookup_dimension(deduped_lines, matches, "sku_id", **lookup_cols).fillna(
        {"match_ct": 0}
    )


def summarize_status_transitions(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Compute the order count and the mean, exact median and maximum duration of each status transition."""
    order_changes = feed.get_keyed_changes(
        changes, "order_info", [feed.INSERT, feed.UPDATE], LONG
    )
    change_time = feed.cell(
        when(col("operate_type") == feed.UPDATE, "operate_time").otherwise(
            "create_time"
        )
    )
    events = orders.select(
        "id", "order_status", parse_epoch_ms("create_time").alias("at")
    ).union(
        order_changes.select(
            "row_key", feed.cell("order_status"), parse_epoch_ms(change_time)
        )
    )
    status_starts = (
        events.dropna()
        .groupBy("id", col("order_status").alias("from_status"))
        .agg(F.min("at").alias("at"))
    )
    order_window = Window.partitionBy("id").orderBy("at", "from_status")
    transitions = status_starts.select(
        struct(
            "from_status", lead("from_status").over(order_window).alias("to_status")
        ).alias("step"),
        truncating_divide(lead("at").over(order_window) - col("at"), SECOND_MS).alias(
            "seconds"
        ),
    )

    histogram = materialize(
        transitions.dropna(subset="seconds").groupBy("step", "seconds").count()
    )
    cumulative = apply_chunked_window(
        histogram,
        "step",
        ["seconds"],
        so_far=running_sum("count"),
        order_ct=sum_over_key("count"),
    )
    midpoint = col("order_ct") / 2
    is_median_bin = (col("so_far") >= midpoint) & (
        col("so_far") - col("count") <= midpoint
    )
    return cumulative.groupBy("step.from_status", "step.to_status", "order_ct").agg(
        (F.sum(col("seconds").cast("double") * col("count")) / col("order_ct")).alias(
            "mean_s"
        ),
        avg(when(is_median_bin, col("seconds"))).alias("median_s"),
        F.max("seconds").alias("max_s"),
    )


def _to_cents(amount: Column) -> Column:
    return (amount * 100).cast("decimal(16, 0)")
