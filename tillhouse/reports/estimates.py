"""Approximate reports built on mergeable sketches, whose size does not grow with the data."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    trunc,
    try_subtract,
    unix_millis,
    xxhash64,
)

from tillhouse.functions.localtime import (
    SECOND_MS,
    SHOP_TIMEZONE,
    get_arrival_date,
    to_local_date,
)
from tillhouse.functions.numbers import integer
from tillhouse.operators.joins import lookup_dimension
from tillhouse.operators.visits import is_item_view
from tillhouse.session import materialize, get_shuffle_partitions

# Sketch sizes. Standard errors: 0.8% for distinct counts, and under 0.02% for quantile ranks.
HLL_PRECISION_BITS = 14
QUANTILE_SKETCH_SIZE = 8192
# Keeps the error in a frequent item's count below 0.03% of the total item count.
MAX_TRACKED_ITEMS = 10_000

# The audience self-join is split into tiles of roughly this many categories per side.
CATEGORIES_PER_TILE = 32

MergeableAggregate = tuple[Column, Callable[[str], Column]]


def aggregate_with_salting(
    rows: DataFrame, keys: Sequence[str], **aggregates: MergeableAggregate
) -> DataFrame:
    """Run a two-stage salted aggregation, given a (partial aggregate, merge function) pair per output column.

    Every input task produces one sketch per group. Merging by salt first prevents a group that occurs
    in every partition from shuffling all of its sketches to a single task.
    """
    salt = spark_partition_id() % math.isqrt(get_shuffle_partitions(rows.sparkSession))
    salted_groups = rows.withColumn("lane", salt).groupBy(*keys, "lane")
    partials = salted_groups.agg(
        *(partial_agg.alias(name) for name, (partial_agg, _) in aggregates.items())
    )
    return partials.groupBy(*keys).agg(
        *(merge(name).alias(name) for name, (_, merge) in aggregates.items())
    )


def device_sketches(views: DataFrame, zone: str = SHOP_TIMEZONE) -> DataFrame:
    """Return the view count and an HLL sketch of devices per day and channel."""
    daily_views = views.select(
        to_local_date("ts", zone).alias("visit_day"),
        "ch",
        _hash_device_id().alias("device"),
    )
    sketch_agg = (hll_sketch_agg("device", HLL_PRECISION_BITS), hll_union_agg)
    return aggregate_with_salting(
        daily_views, ["visit_day", "ch"], pv_ct=(count("*"), F.sum), devices=sketch_agg
    )


def estimate_active_devices(sketches: DataFrame) -> DataFrame:
    """Return view counts and estimated distinct devices at four grains: day-channel, day, week-channel and overall."""
    day = col("visit_day")
    channel = col("ch")
    null_col = lit(None)
    grains = {
        "day_channel": (day, channel),
        "day": (day, null_col),
        "week_channel": (trunc(day, "week"), channel),
        "all": (null_col, null_col),
    }
    grouping_sets = (
        struct(
            lit(name).alias("grain"),
            start.cast("date").alias("period_start"),
            ch.cast("string").alias("ch"),
        )
        for name, (start, ch) in grains.items()
    )
    exploded = sketches.select(inline(array(*grouping_sets)), "pv_ct", "devices")
    return exploded.groupBy("grain", "period_start", "ch").agg(
        F.sum("pv_ct").alias("pv_ct"),
        hll_sketch_estimate(hll_union_agg("devices")).alias("device_est"),
    )


def estimate_dwell_quantiles(views: DataFrame) -> DataFrame:
    """Estimate dwell time quantiles per page and app version. Negative values are dropped as measurement errors."""
    return _estimate_quantiles(
        views.filter(col("during_time") >= 0).select(
            "page_id", "vc", col("during_time").alias("value")
        ),
        ["page_id", "vc"],
        {"p50_ms": 0.5, "p90_ms": 0.9, "p99_ms": 0.99},
        view_ct=(count("*"), F.sum),
        max_ms=(F.max("value"), F.max),
    )


def estimate_delay_quantiles(
    records: DataFrame, zone: str = SHOP_TIMEZONE
) -> DataFrame:
    """Estimate quantiles of log ingestion delay per arrival date and channel."""
    # Only a ts extremely far in the past can overflow; treat that as the maximum possible delay.
    delay = coalesce(
        try_subtract(unix_millis("received_at"), col("ts")), lit(2**63 - 1)
    )
    return _estimate_quantiles(
        records.select(get_arrival_date(zone).alias("dt"), "ch", delay.alias("value")),
        ["dt", "ch"],
        {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99},
        record_ct=(count("*"), F.sum),
        over_10s_ct=(count_if(col("value") > 10 * SECOND_MS), F.sum),
    )


def find_heavy_hitters(views: DataFrame, min_share: float = 0.0015) -> DataFrame:
    """Return the products whose estimated share of all displays is at least ``min_share``."""
    displayed_items = views.select(explode("displays.item").alias("item")).dropna()
    max_tracked = lit(MAX_TRACKED_ITEMS)
    sketch_agg = (
        call_function("approx_top_k_accumulate", col("item"), max_tracked),
        lambda name: call_function("approx_top_k_combine", col(name), max_tracked),
    )
    merged = aggregate_with_salting(
        displayed_items.withColumn("all", lit(True)),
        ["all"],
        items=sketch_agg,
        total_ct=(count("*"), F.sum),
    )
    k = lit(min(math.ceil(2 / min_share), MAX_TRACKED_ITEMS))
    top_items = merged.select(
        inline(call_function("approx_top_k_estimate", col("items"), k)), "total_ct"
    )
    return top_items.toDF("item", "display_est", "total_ct").filter(
        col("display_est") >= min_share * col("total_ct")
    )


def estimate_audience_overlap(views: DataFrame, skus: DataFrame) -> DataFrame:
    """For each pair of product categories, estimate the devices that viewed each one and that viewed both.

    To avoid a device-level self-join, each category is reduced to one theta sketch and only the sketches
    are joined. The join is tiled to distribute the comparisons across the cluster.
    """
    item_views = views.filter(is_item_view()).select(
        "item", _hash_device_id().alias("device")
    )
    viewers = lookup_dimension(
        item_views, skus, "item", category=integer("category3_id")
    ).dropna(subset="category")
    salted_groups = viewers.groupBy(
        "category",
        pmod("device", lit(math.isqrt(get_shuffle_partitions(views.sparkSession)))),
    )
    partials = salted_groups.agg(
        theta_sketch_agg("device", HLL_PRECISION_BITS).alias("sketch")
    )
    sketches = materialize(
        partials.groupBy("category").agg(
            theta_union_agg("sketch", HLL_PRECISION_BITS).alias("sketch")
        )
    )

    num_buckets = max(1, math.ceil(sketches.count() / CATEGORIES_PER_TILE))
    hash_bucket = pmod(F.hash("category"), lit(num_buckets))
    all_buckets = explode(sequence(lit(0), lit(num_buckets - 1)))

    def build_join_side(suffix: str, other_suffix: str) -> DataFrame:
        return sketches.select(
            col("category").alias(f"category_{suffix}"),
            col("sketch").alias(f"sketch_{suffix}"),
            theta_sketch_estimate("sketch").alias(f"audience_{suffix}_est"),
            hash_bucket.alias(f"band_{suffix}"),
            all_buckets.alias(f"band_{other_suffix}"),
        )

    join_keys = ["band_a", "band_b"]
    num_partitions = min(
        num_buckets * num_buckets, get_shuffle_partitions(views.sparkSession)
    )
    pairs = (
        build_join_side("a", "b")
        .repartition(num_partitions, *join_keys)
        .join(build_join_side("b", "a").hint("shuffle_hash"), join_keys)
    )
    overlap = theta_sketch_estimate(theta_intersection("sketch_a", "sketch_b")).alias(
        "shared_est"
    )
    unique_pairs = pairs.filter(col("category_a") < col("category_b"))
    return unique_pairs.select(
        "category_a", "category_b", "audience_a_est", "audience_b_est", overlap
    )


def _hash_device_id() -> Column:
    """Hash the device ID to a long, because the sketches ignore empty strings."""
    return xxhash64("mid")


def _estimate_quantiles(
    rows: DataFrame,
    keys: list[str],
    ranks: Mapping[str, float],
    **exact_aggs: MergeableAggregate,
) -> DataFrame:
    """Compute ``exact_aggs`` and approximate quantiles of ``value`` per group. Quantiles are not interpolated."""
    sketch_agg = (
        kll_sketch_agg_bigint("value", QUANTILE_SKETCH_SIZE),
        lambda name: kll_merge_agg_bigint(name, QUANTILE_SKETCH_SIZE),
    )
    merged = aggregate_with_salting(rows, keys, sketch=sketch_agg, **exact_aggs)
    quantiles = (
        kll_sketch_get_quantile_bigint("sketch", lit(rank)).alias(name)
        for name, rank in ranks.items()
    )
    return merged.select(*keys, *exact_aggs, *quantiles)
