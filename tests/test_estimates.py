"""Tests that compare approximate aggregations and samples with exact results."""

from __future__ import annotations

import math
from itertools import combinations

import pytest
from pyspark.sql.functions import array, col, lit, struct, when

from tests.support import run_sql, collect_sorted_tuples
from tillhouse.reports import estimates, queries, traffic


@pytest.fixture(params=["sample", "awkward"])
def folder(request, sample_data, awkward_data):
    return str(sample_data / "sf0.01") if request.param == "sample" else awkward_data


def query_exact_values(data_dir, sql):
    """Run a SQL query and return its last column, keyed by a tuple of the other columns."""
    rows = [tuple(row.values()) for row in run_sql(data_dir, sql).to_pylist()]
    return {row[:-1]: row[-1] for row in rows}


def assert_quantiles(values, estimated_quantiles):
    for quantile, estimate in estimated_quantiles.items():
        assert estimate in values
        assert (
            sum(value < estimate for value in values)
            <= (quantile + 0.002) * len(values) + 1
        )
        assert (
            sum(value <= estimate for value in values)
            >= (quantile - 0.002) * len(values) - 1
        )


def test_approx_device_counts_are_within_tolerance_at_every_grain(spark, folder):
    expected = query_exact_values(
        folder,
        """-- uses: views
        SELECT grain, period_start, ch, [count(*), count(DISTINCT mid)] AS figures
        FROM (
            SELECT mid, unnest(['day_channel', 'day', 'week_channel', 'all']) AS grain,
                   unnest([visit_day, visit_day, CAST(date_trunc('week', visit_day) AS DATE), NULL]) AS period_start,
                   unnest([ch, NULL, ch, NULL]) AS ch
            FROM views
        ) GROUP BY ALL""",
    )
    rows = queries.approx_active_devices(spark, folder).collect()
    assert len(rows) == len(expected)
    for *group_key, pv_ct, device_est in rows:
        view_count, device_count = expected[tuple(group_key)]
        assert pv_ct == view_count
        assert device_est == pytest.approx(device_count, rel=0.05, abs=2)


def test_dwell_time_quantiles_are_within_rank_error(spark, folder):
    dwell_times = query_exact_values(
        folder,
        "-- uses: views\nSELECT page_id, vc, list(during_time) FROM views WHERE during_time >= 0 GROUP BY ALL",
    )
    rows = queries.dwell_time_quantiles(spark, folder).collect()
    assert len(rows) == len(dwell_times)
    for row in rows:
        values = dwell_times[row.page_id, row.vc]
        assert (row.view_ct, row.max_ms) == (len(values), max(values))
        assert_quantiles(values, {0.5: row.p50_ms, 0.9: row.p90_ms, 0.99: row.p99_ms})


def test_log_delay_quantiles_are_within_rank_error(spark, folder):
    delays = query_exact_values(
        folder,
        "-- uses: records\nSELECT dt, ch, list(epoch_us(received_at) // 1000 - ts) FROM records GROUP BY ALL",
    )
    rows = queries.log_delay_quantiles(spark, folder).collect()
    assert len(rows) == len(delays)
    for row in rows:
        values = delays[row.dt, row.ch]
        assert (row.record_ct, row.over_10s_ct) == (
            len(values),
            sum(value > 10_000 for value in values),
        )
        assert_quantiles(values, {0.5: row.p50_ms, 0.95: row.p95_ms, 0.99: row.p99_ms})


def test_finds_all_heavy_hitters(spark, folder):
    exact_counts = query_exact_values(
        folder,
        """-- uses: views
        SELECT item, count(*) FROM (SELECT unnest(displays).item AS item FROM views)
        WHERE item IS NOT NULL GROUP BY ALL""",
    )
    total_count = sum(exact_counts.values())
    heavy_hitters = {
        (row.item,): row
        for row in queries.heavy_displayed_items(spark, folder).collect()
    }
    assert {
        item for item, count in exact_counts.items() if count >= 0.002 * total_count
    } <= heavy_hitters.keys()
    for item, row in heavy_hitters.items():
        assert row.total_ct == total_count and exact_counts[item] >= 0.001 * total_count
        assert row.display_est == pytest.approx(
            exact_counts[item], abs=0.001 * total_count
        )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_size(spark):
    item_col = (
        when(col("id") % 500 < 2, -1 - col("id") % 500)
        .otherwise(col("id"))
        .cast("string")
    )
    views_df = spark.range(0, 400_000, 1, 8).select(
        array(struct(item_col.alias("item"))).alias("displays")
    )
    assert collect_sorted_tuples(
        estimates.find_heavy_hitters(views_df), "item", "total_ct"
    ) == [("-1", 400_000), ("-2", 400_000)]


def test_audience_overlap_covers_every_category_pair(spark, folder):
    audiences = query_exact_values(
        folder,
        """-- uses: views typed_dimensions
        SELECT category3_id, list(DISTINCT mid) FROM views JOIN skus ON id = item
        WHERE page_id = 'item' AND category3_id IS NOT NULL GROUP BY ALL""",
    )
    rows = collect_sorted_tuples(queries.category_audience_overlap(spark, folder))
    assert [row[:2] for row in rows] == [
        a + b for a, b in combinations(sorted(audiences), 2)
    ]
    for a, b, size_a, size_b, overlap_size in rows:
        audience_a = set(audiences[a,])
        audience_b = set(audiences[b,])
        assert [size_a, size_b] == pytest.approx(
            [len(audience_a), len(audience_b)], rel=0.05, abs=2
        )
        assert abs(overlap_size - len(audience_a & audience_b)) <= 2 + 0.1 * len(
            audience_a & audience_b
        ) + 0.005 * max(len(audience_a), len(audience_b))


def test_audience_overlap_is_accurate_when_cardinality_exceeds_sketch_size(spark):
    def create_item_views(item, start, end):
        return spark.range(start, end).select(
            col("id").cast("string").alias("mid"), lit(item).alias("item")
        )

    views_df = (
        create_item_views("1", 0, 200_000)
        .union(create_item_views("2", 190_000, 250_000))
        .withColumn("page_id", lit("item"))
    )
    skus_df = spark.range(1, 3).selectExpr(
        "CAST(id AS STRING) AS id", "CAST(id AS STRING) AS category3_id"
    )
    (row,) = estimates.estimate_audience_overlap(views_df, skus_df).collect()
    assert [row.audience_a_est, row.audience_b_est] == pytest.approx(
        [200_000, 60_000], rel=0.05
    )
    assert row.shared_est == pytest.approx(10_000, abs=2_000)


def test_device_sample_keeps_all_views_for_ten_percent_of_devices(spark, folder):
    expected = query_exact_values(
        folder,
        "-- uses: views\nSELECT mid, [count(*), count(*) FILTER (is_entry), min(ts), max(ts)] FROM views GROUP BY ALL",
    )
    rows = queries.device_sample(spark, folder).collect()
    assert abs(len(rows) - 0.1 * len(expected)) <= 1.5 * math.sqrt(len(expected))
    assert all(metrics == expected[mid,] for mid, *metrics in rows)


def test_device_sample_is_stable_as_input_grows(spark):
    small_df, large_df = (
        spark.range(size).withColumn("mid", col("id").cast("string"))
        for size in (500, 5000)
    )
    assert collect_sorted_tuples(
        traffic.sample_devices(small_df)
    ) == collect_sorted_tuples(
        traffic.sample_devices(large_df.repartition(3)).filter("id < 500")
    )
