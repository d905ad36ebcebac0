"""Traffic reports: audience, engagement, retention and anomaly detection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_min,
    array_remove,
    array_repeat,
    asc_nulls_last,
    avg,
    bit_get,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    desc,
    explode,
    greatest,
    inline,
    lead,
    least,
    lit,
    lower,
    min_by,
    nullif,
    pmod,
    row_number,
    sequence,
    shiftright,
    shiftrightunsigned,
    sort_array,
    split,
    sqrt,
    struct,
    substring,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tillhouse.functions.localtime import (
    MINUTE_MS,
    SHOP_TIMEZONE,
    to_local_date,
    format_local_time,
    window_start,
)
from tillhouse.functions.numbers import floor_divide
from tillhouse.operators import visits
from tillhouse.operators.graphs import connected_components
from tillhouse.operators.joins import skew_aware_join, top_n_per_group
from tillhouse.operators.logs import is_flagged_new
from tillhouse.operators.sequences import NEXT_COLUMN
from tillhouse.session import materialize, estimate_num_partitions


def build_daily_cube(views: DataFrame, timezone: str = SHOP_TIMEZONE) -> DataFrame:
    """Compute daily measures and exact device counts for all 16 grouping sets of the audience columns.

    ``rolled`` is a bitmask of the rolled-up columns. Rows are partitioned by day and device before being exploded,
    so the 16x expansion is aggregated again before the next shuffle. The partition count scales with the exploded
    row count, which keeps memory per task bounded as traffic grows.
    """
    measures = visits.build_traffic_measures(
        views, ["mid", *visits.AUDIENCE_COLUMNS], timezone
    )
    device_days = measures.groupBy(
        to_local_date("ts", timezone).alias("visit_day"),
        "mid",
        *visits.AUDIENCE_COLUMNS,
    )
    device_days = materialize(device_days.agg(*visits.sum_measures()))
    spark = views.sparkSession
    num_grouping_sets = 2 ** len(visits.AUDIENCE_COLUMNS)
    num_partitions = (
        estimate_num_partitions(spark, num_grouping_sets * device_days.count())
        or spark.sparkContext.defaultParallelism
    )
    # Range partitioning gives each task only a few days, so it emits few groups to the shuffle.
    partitioned = device_days.repartitionByRange(num_partitions, "visit_day", "mid")

    exploded = partitioned.withColumn(
        "rolled", explode(sequence(lit(0), lit(num_grouping_sets - 1)))
    )
    is_grouped = {
        name: bit_get("rolled", lit(bit)) == 0
        for bit, name in enumerate(reversed(visits.AUDIENCE_COLUMNS))
    }
    exploded = exploded.withColumns(
        {name: when(is_grouped[name], col(name)) for name in visits.AUDIENCE_COLUMNS}
    )
    group_cols = ["visit_day", "rolled", *visits.AUDIENCE_COLUMNS]
    per_device = exploded.groupBy(*group_cols, "mid").agg(*visits.sum_measures())
    cube = per_device.groupBy(*group_cols).agg(
        count("*").alias("device_ct"), *visits.sum_measures()
    )
    bounce_rate = try_divide("uj_ct", "sv_ct").alias("bounce_rate")
    return cube.select(
        *group_cols,
        "pv_ct",
        "device_ct",
        "sv_ct",
        "uv_ct",
        "uj_ct",
        "dur_sum",
        bounce_rate,
    )


def compute_bounce_rates(
    views: DataFrame, long_timeout_ms: int = 30 * MINUTE_MS
) -> DataFrame:
    """Compute bounces per landing page and channel, using both the default timeout and ``long_timeout_ms``."""
    entries = visits.with_next_view(views).filter("is_entry")
    counts = entries.groupBy("page_id", "ch").agg(
        count("*").alias("entry_ct"),
        count_if(visits.is_bounce()).alias("bounce_ct"),
        count_if(visits.is_bounce(long_timeout_ms)).alias("bounce_30m_ct"),
    )
    return counts.withColumn("bounce_rate", col("bounce_ct") / col("entry_ct"))


def retention(views: DataFrame, timezone: str = SHOP_TIMEZONE) -> DataFrame:
    """Compute N-day retention for cohorts of new devices, by cohort day and channel."""
    dated_views = views.withColumn("day", to_local_date("ts", timezone))
    cohort_candidate = when(
        is_flagged_new(), struct("seq", col("day").alias("cohort_day"), "ch")
    )
    device_days = dated_views.groupBy("mid", "day").agg(
        F.min(cohort_candidate).alias("claim")
    )
    # Both windows have small partitions: one row per day for a device, and one row per offset for a cohort.
    with_cohort = device_days.withColumn(
        "cohort", F.min("claim").over(Window.partitionBy("mid"))
    )
    day_offset = datediff("day", "cohort.cohort_day").alias("day_offset")
    offsets = with_cohort.select("cohort.cohort_day", "cohort.ch", day_offset)
    counts = (
        offsets.filter(col("day_offset") >= 0)
        .groupBy(*offsets.columns)
        .agg(count("*").alias("active_ct"))
    )
    cohort_size = F.max("active_ct").over(Window.partitionBy("cohort_day", "ch"))
    cohort_counts = counts.select(
        *offsets.columns, cohort_size.alias("cohort_size"), "active_ct"
    )
    return cohort_counts.withColumn("retention", col("active_ct") / col("cohort_size"))


def count_active_devices(
    views: DataFrame, window_days: int = 7, timezone: str = SHOP_TIMEZONE
) -> DataFrame:
    """Compute exact daily and trailing-window active device counts per area.

    Each active day is carried forward for up to ``window_days`` days, stopping before the device's next active day.
    The trailing count is then a plain sum instead of a distinct count over ``window_days`` copies of each row.
    """
    device_days = (
        views.filter("is_entry")
        .select("ar", "mid", to_local_date("ts", timezone).alias("day"))
        .distinct()
    )
    device_window = Window.partitionBy("ar", "mid").orderBy("day")
    days_covered = least(
        datediff(lead("day").over(device_window), "day"), lit(window_days)
    )
    intervals = device_days.withColumns(
        {"reach": days_covered, "is_first": row_number().over(device_window) == 1}
    )
    exploded = intervals.withColumn(
        "offset", explode(sequence(lit(0), col("reach") - 1))
    )
    is_active_day = col("offset") == 0
    counts = exploded.groupBy(date_add("day", "offset").alias("visit_day"), "ar").agg(
        count_if(is_active_day).alias("day_ct"),
        count("*").alias("week_ct"),
        count_if(is_active_day & col("is_first")).alias("first_seen_ct"),
    )
    return counts.filter(col("day_ct") > 0).withColumn(
        "stickiness", col("day_ct") / col("week_ct")
    )


def compute_app_start_stats(
    records: DataFrame, timeout_ms: int = visits.BOUNCE_TIMEOUT_MS
) -> DataFrame:
    """Compute load time and the number of starts directly followed by a page view, per app version and entry point."""
    events = materialize(
        records.select(
            "mid", "ts", "seq", "is_start", "vc", "start_entry", "loading_time"
        )
    )
    starts = visits.with_next_view(events, "is_start").filter("is_start")
    is_followed_by_view = visits.has_next_view_within(timeout_ms) & ~col(
        f"{NEXT_COLUMN}.is_start"
    )
    wait_ms = when(is_followed_by_view, col(f"{NEXT_COLUMN}.ts") - col("ts"))
    return starts.groupBy("vc", "start_entry").agg(
        count("*").alias("start_ct"),
        count(wait_ms).alias("followed_ct"),
        avg(wait_ms).alias("mean_wait_ms"),
        avg("loading_time").alias("mean_loading_ms"),
    )


def rank_search_terms(
    views: DataFrame, top_n: int = 20, timezone: str = SHOP_TIMEZONE
) -> DataFrame:
    """Return the top ``top_n`` search terms per day. Terms are case-insensitive and count once per search."""
    terms = array_remove(array_distinct(split(lower("item"), r"[ \t\r\n]+")), "")
    search_terms = views.filter(col("page_id") == "search").select(
        to_local_date("ts", timezone).alias("visit_day"),
        "mid",
        explode(terms).alias("term"),
    )
    counts = search_terms.groupBy("visit_day", "term").agg(
        count("*").alias("search_ct"), count_distinct("mid").alias("device_ct")
    )
    ranked = top_n_per_group(counts, ["visit_day"], [desc("search_ct"), "term"], top_n)
    return ranked.select("visit_day", "place", "term", "search_ct", "device_ct")


def detect_device_bursts(
    views: DataFrame, window_ms: int = MINUTE_MS, min_peak: int = 60
) -> DataFrame:
    """Find devices with at least ``min_peak`` views in any sliding window, such as crawlers and shared IDs.

    Views are pre-aggregated per device and millisecond, then bucketed by time, which bounds the partition size
    regardless of a device's volume. Each bucket also includes the last ``window_ms`` of the previous bucket.
    """
    bucket_ms = 30 * window_ms
    counts_per_ms = views.groupBy("mid", "ts").count()
    bucket_id = floor_divide(col("ts"), bucket_ms)
    overlaps_next = (pmod("ts", lit(bucket_ms)) >= bucket_ms - window_ms).cast("long")
    bucketed = counts_per_ms.withColumn(
        "slice", explode(sequence(bucket_id, bucket_id + overlaps_next))
    )
    bucketed = bucketed.withColumn(
        "offset", pmod("ts", lit(bucket_ms)) - (col("slice") - bucket_id) * bucket_ms
    )

    def cumulative_views(lag_ms: int) -> Column:
        window = Window.partitionBy("mid", "slice").orderBy("offset")
        return F.sum("count").over(
            window.rangeBetween(Window.unboundedPreceding, -lag_ms)
        )

    rolling_counts = bucketed.withColumn(
        "load", cumulative_views(0) - coalesce(cumulative_views(window_ms), lit(0))
    )
    bursts = rolling_counts.filter((col("offset") >= 0) & (col("load") >= min_peak))
    peaks = bursts.groupBy("mid").agg(
        F.max("load").alias("peak_ct"),
        min_by("ts", struct(-col("load"), "ts")).alias("peak_ts"),
    )
    device_totals = views.groupBy("mid").agg(
        count("*").alias("view_ct"), count_distinct("uid").alias("user_ct")
    )
    return peaks.join(device_totals, "mid")


def detect_traffic_spikes(
    views: DataFrame,
    window_ms: int = 10 * MINUTE_MS,
    min_views: int = 20,
    min_score: float = 6,
    timezone: str = SHOP_TIMEZONE,
) -> DataFrame:
    """Find the windows in which a channel's view count is far above its median for that time of day."""
    counts = views.groupBy("ch", window_start("ts", window_ms).alias("start")).agg(
        count("*").alias("pv_ct")
    )
    counts = materialize(counts.withColumn("stt", format_local_time("start", timezone)))
    day_count = counts.select(to_local_date("start", timezone)).distinct().count()

    # Each series has one count per day, so it is small enough to collect into a single row.
    grouped = counts.groupBy("ch", substring("stt", -8, 8))
    series = grouped.agg(collect_list(struct("stt", "pv_ct")).alias("windows"))
    series = series.filter(array_max("windows.pv_ct") >= min_views)
    padded_counts = concat(
        "windows.pv_ct",
        array_repeat(lit(0).cast("long"), day_count - F.size("windows")),
    )
    series = series.withColumn("usual", _median(padded_counts))
    series = series.withColumn(
        "spread",
        _median(transform(padded_counts, lambda value: F.abs(value - col("usual")))),
    )

    windows = series.select("ch", inline("windows"), "usual", "spread")
    score = (col("pv_ct") - col("usual")) / greatest("spread", sqrt("usual"), lit(1.0))
    return windows.withColumn("score", score).filter(
        (col("pv_ct") >= min_views) & (col("score") > min_score)
    )


def resolve_visitor_identities(views: DataFrame, max_users: int = 10) -> DataFrame:
    """Group devices linked by sign-ins. Devices with more than ``max_users`` users count as shared and add no links."""
    sign_ins = views.select("mid", nullif("uid", lit("")).alias("uid")).distinct()
    # max_users + 1 users are enough to identify a shared device, so the rest can be dropped.
    capped_sign_ins = top_n_per_group(
        sign_ins, ["mid"], [asc_nulls_last("uid")], max_users + 1
    )
    devices = capped_sign_ins.groupBy("mid").agg(collect_list("uid").alias("users"))
    is_shared = F.size("users") > max_users
    devices = devices.select(
        "mid",
        is_shared.alias("is_shared"),
        when(~is_shared, col("users")).alias("users"),
    )
    devices = materialize(devices.withColumn("node", array_min("users")))

    # Model devices as edges between users: most have a single user and add nothing to the graph.
    components = materialize(
        connected_components(devices.select("node", explode("users")))
    )
    linked_devices = devices.dropna(subset="node").join(components, "node", "left")
    linked_devices = linked_devices.select(
        "mid", "is_shared", coalesce("component", "node").alias("component")
    )
    visitors = linked_devices.groupBy("component").agg(
        F.min("mid").alias("visitor_id"), count("*").alias("device_ct")
    )
    visitors = visitors.join(
        components.groupBy("component").count(), "component", "left"
    )
    resolved = skew_aware_join(linked_devices, visitors, "component").select(
        "mid",
        "is_shared",
        "visitor_id",
        "device_ct",
        coalesce("count", lit(1)).alias("user_ct"),
    )
    return resolved.union(
        devices.filter(col("node").isNull()).select(
            "mid", "is_shared", "mid", lit(1), lit(0)
        )
    )


def sample_devices(views: DataFrame, fraction: float = 0.1, seed: int = 0) -> DataFrame:
    """Return all views for a fraction of the devices. Sampling is deterministic given ``mid`` and ``seed``."""
    normalized_hash = shiftrightunsigned(xxhash64(lit(seed), "mid"), 11) / 2.0**53
    return views.filter(normalized_hash < fraction)


def summarize_device_activity(views: DataFrame) -> DataFrame:
    """Compute the view count, entry count and first and last timestamps per device."""
    return views.groupBy("mid").agg(
        count("*").alias("view_ct"),
        count_if("is_entry").alias("entry_ct"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def _median(values: Column) -> Column:
    sorted_values = sort_array(values)
    size = F.size(values)
    return (
        sorted_values[shiftright(size - 1, 1)] + sorted_values[shiftright(size, 1)]
    ) / 2
