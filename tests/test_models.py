"""Tests that models beat simple baselines on holdout days and handle edge-case and very small inputs."""

from __future__ import annotations

import datetime as dt
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.support import (
    SECONDS_PER_DAY,
    run_sql,
    child,
    to_row_multiset,
    frame,
    add_sequence_numbers,
    order,
    collect_sorted_tuples,
    view,
    write_input_tables,
)
from tillhouse.models import forecast, jobs, neighbours, queries, recommendations
from tillhouse.schemas import DATE, INT, LONG, STRING, build_schema
from tillhouse.session import materialize, override_conf
from tillhouse.sources.tables import Table


@pytest.fixture(scope="module")
def shop(sample_data):
    return str(sample_data / "sf0.01")


def mean_squared_error(y_true, y_pred):
    return np.mean((np.asarray(y_true, float) - np.asarray(y_pred, float)) ** 2)


def test_bounce_model_beats_channel_bounce_rate_baseline(spark, shop):
    entries = run_sql(
        shop, "-- uses: views flagged_views\nSELECT * FROM flagged_views WHERE is_entry"
    )
    entries = entries.to_pandas().fillna({"ch": "none"}).sort_values("seq")
    is_train = entries.visit_day < queries.HOLD_OUT_DAY
    train_pdf = entries[is_train]
    holdout_pdf = entries[~is_train]
    baseline = holdout_pdf.ch.map(train_pdf.groupby("ch").is_bounce.mean()).fillna(
        train_pdf.is_bounce.mean()
    )

    scored_pdf = queries.bounce_prediction(spark, shop).toPandas().sort_values("seq")
    assert list(zip(scored_pdf.seq, scored_pdf.bounced)) == list(
        zip(holdout_pdf.seq, holdout_pdf.is_bounce)
    )
    assert mean_squared_error(
        scored_pdf.bounced, scored_pdf.score
    ) < mean_squared_error(holdout_pdf.is_bounce, baseline)


def test_payment_model_beats_base_rate(spark, shop):
    orders_pdf = (
        run_sql(shop, "-- uses: placed_orders\nSELECT * FROM placed_orders")
        .to_pandas()
        .sort_values("id")
    )
    is_train = orders_pdf.order_day < queries.HOLD_OUT_DAY
    scored_pdf = (
        queries.payment_prediction(spark, shop).toPandas().sort_values("order_id")
    )
    assert list(zip(scored_pdf.order_id, scored_pdf.paid)) == list(
        zip(orders_pdf.id[~is_train], orders_pdf.paid[~is_train])
    )
    assert mean_squared_error(
        scored_pdf.paid, scored_pdf.score
    ) <= 0.97 * mean_squared_error(scored_pdf.paid, orders_pdf.paid[is_train].mean())


def test_payment_score_defaults_to_one_half_without_training_data(spark, tmp_path):
    data_dir = write_input_tables(
        tmp_path, dwd_order_info=[order(1, 7 * SECONDS_PER_DAY)] * 2
    )
    assert collect_sorted_tuples(queries.payment_prediction(spark, data_dir)) == [
        (1, False, pytest.approx(0.5))
    ]


def test_saved_model_is_reused_without_retraining(spark, tmp_path):
    train_orders = [order(order_id, 0) for order_id in range(20)]
    holdout_orders = [order(99, 7 * SECONDS_PER_DAY)]
    unpaid_source = write_input_tables(
        tmp_path / "unpaid", dwd_order_info=train_orders + holdout_orders
    )
    payments = [child(order_id, order_id, 1) for order_id in range(20)]
    paid_source = write_input_tables(
        tmp_path / "paid",
        dwd_order_info=train_orders + holdout_orders,
        dwd_payment_info=payments,
    )
    first_score, second_score = (
        jobs.score_payments(spark, source, str(tmp_path), queries.HOLD_OUT_DAY)
        .read()
        .first()
        .score
        for source in (unpaid_source, paid_source)
    )
    assert first_score == second_score < 0.2


def test_buyer_segments_have_lower_inertia_than_amount_quintiles(spark, shop):
    buyers_pdf = (
        queries.buyer_segments(spark, shop)
        .toPandas()
        .sort_values(["amount", "user_id"])
    )
    features = np.c_[
        np.log(buyers_pdf.order_ct),
        np.log1p(buyers_pdf.amount.astype(float).clip(0)),
        buyers_pdf.recency_days,
    ]
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    segments = [features[buyers_pdf.segment == segment_id] for segment_id in range(5)]
    nearest_centroid = np.argmin(
        [((features - cluster.mean(axis=0)) ** 2).sum(axis=1) for cluster in segments],
        axis=0,
    )

    def compute_inertia(clusters):
        return sum(
            ((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters
        )

    assert all(map(len, segments))
    assert np.mean(nearest_centroid == buyers_pdf.segment) >= 0.95
    assert compute_inertia(segments) <= compute_inertia(np.array_split(features, 5))


def test_five_distinct_buyer_profiles_yield_five_segments_despite_skew(spark, tmp_path):
    day_offsets = [0] * 200 + [1, 2, 3, -400]
    data_dir = write_input_tables(
        tmp_path,
        dwd_order_info=[
            order(n, day_offset * SECONDS_PER_DAY, user_id=n)
            for n, day_offset in enumerate(day_offsets)
        ],
    )
    segment_sizes = Counter(
        row.segment for row in queries.buyer_segments(spark, data_dir).collect()
    )
    assert sorted(segment_sizes) == [0, 1, 2, 3, 4] and sorted(
        segment_sizes.values()
    ) == [1, 1, 1, 1, 200]


@pytest.mark.parametrize("is_sample", [True, False])
def test_recommendations_fill_top_k_exclude_purchases_and_beat_best_sellers(
    spark, shop, awkward_data, is_sample
):
    data_dir = shop if is_sample else awkward_data
    purchases = run_sql(
        data_dir,
        """-- uses: placed_orders
        SELECT user_id, sku_id, order_day FROM placed_orders o JOIN each_line ON order_id = o.id
        WHERE user_id IS NOT NULL AND sku_id IS NOT NULL""",
    )
    train_skus_by_user = defaultdict(set)
    holdout_purchases = set()
    recs_by_user = defaultdict(list)
    for user, sku, day in zip(*purchases.to_pydict().values()):
        if day < queries.HOLD_OUT_DAY:
            train_skus_by_user[user].add(sku)
        else:
            holdout_purchases.add((user, sku))
    buyer_counts = Counter(sku for skus in train_skus_by_user.values() for sku in skus)
    best_sellers = sorted(buyer_counts, key=lambda sku: (-buyer_counts[sku], sku))
    for user, *rec in collect_sorted_tuples(
        queries.sku_recommendations(spark, data_dir)
    ):
        recs_by_user[user].append(rec)

    hits_over_baseline = 0
    assert recs_by_user.keys() <= train_skus_by_user.keys()
    for user, skus in train_skus_by_user.items():
        eligible_skus = [sku for sku in best_sellers if sku not in skus]
        ranks, recommended_skus, scores = (
            [rec[i] for rec in recs_by_user[user]] for i in range(3)
        )
        assert ranks == list(range(1, min(10, len(eligible_skus)) + 1))
        assert len(set(recommended_skus) & set(eligible_skus)) == len(
            recommended_skus
        ) and scores == sorted(scores, reverse=True)
        hits_over_baseline += sum(
            (user, sku) in holdout_purchases for sku in recommended_skus
        ) - sum((user, sku) in holdout_purchases for sku in eligible_skus[:10])
    assert hits_over_baseline > 0 or not is_sample


def test_similar_items_come_from_same_co_viewed_category(spark, tmp_path):
    rng = random.Random(5)
    views = [
        view("lonely", 0, True, "item", "seen alone"),
        view("blank", 0, True, "item"),
    ]
    for device in range(300):
        for step in range(8):
            category = device % 4 if rng.random() < 0.9 else rng.randrange(4)
            views.append(
                view(
                    str(device),
                    step,
                    step == 0,
                    "item",
                    f"{category}-{rng.randrange(15)}",
                )
            )
    rows = queries.similar_items(
        spark, write_input_tables(tmp_path, dwd_page_log=add_sequence_numbers(views))
    ).collect()
    assert (
        len(
            {
                (row.item, row.similar_item)
                for row in rows
                if row.item != row.similar_item
            }
        )
        == 61 * 10
        == len(rows)
    )
    assert (
        np.mean(
            [
                row.item[0] == row.similar_item[0]
                for row in rows
                if row.item != "seen alone"
            ]
        )
        > 0.95
    )
    assert all(-1 <= row.similarity <= 1 for row in rows)


def test_similar_items_have_high_recall_against_exact_neighbours(
    spark, sample_data, tmp_path, monkeypatch
):
    monkeypatch.setattr(neighbours, "PART_ROWS", 100)
    similar_pdf = (
        jobs.find_similar_items(spark, str(sample_data / "sf0.1"), str(tmp_path))
        .read()
        .toPandas()
    )
    vectors_pdf = Table(spark, f"{tmp_path}/item_vectors").read().toPandas()
    matrix = np.stack(vectors_pdf.vector).astype(float)
    tenth_best_similarity = dict(
        zip(vectors_pdf.item, np.sort(matrix @ matrix.T)[:, -11])
    )
    assert (similar_pdf.groupby("item").similar_item.nunique() == 10).all()
    assert (
        similar_pdf.similarity >= similar_pdf.item.map(tenth_best_similarity) - 1e-6
    ).sum() >= 0.95 * 10 * len(vectors_pdf)


def test_forecast_is_no_worse_than_hourly_mean_baseline(spark, shop):
    view_counts = to_row_multiset(
        run_sql(
            shop, "-- uses: views\nSELECT ch, visit_day, hour(local_time) FROM views"
        )
    )
    train_days = [
        queries.FORECAST_DAY - dt.timedelta(days_ago) for days_ago in range(1, 13)
    ]

    rows = [
        (row, dt.datetime.fromisoformat(row.stt))
        for row in queries.traffic_forecast(spark, shop).collect()
    ]
    y_true = [view_counts[row.ch, start.date(), start.hour] for row, start in rows]
    baseline = [
        np.mean([view_counts[row.ch, day, start.hour] for day in train_days])
        for row, start in rows
    ]
    assert len(rows) == 48 * len(
        {ch for ch, day, _ in view_counts if day < queries.FORECAST_DAY}
    )
    assert [row.pv_ct for row, _ in rows] == y_true
    assert mean_squared_error(
        y_true, [row.forecast for row, _ in rows]
    ) <= mean_squared_error(y_true, baseline)


def test_forecast_ignores_future_data_and_historical_outlier(spark):
    forecast_start = dt.date(2024, 3, 1)
    train_days = [
        forecast_start + dt.timedelta(day_offset) for day_offset in range(-14, 0)
    ]
    hourly_rows = [
        {"day": day, "hour": hour, "pv_ct": 100}
        for day in train_days
        for hour in range(24)
    ]
    hourly_rows[7 * 24 + 20]["pv_ct"] = 50_000
    hourly_rows.append({"day": forecast_start, "hour": 0, "pv_ct": 10**9})
    hourly_df = frame(
        spark, hourly_rows, build_schema(ch=STRING, day=DATE, hour=INT, pv_ct=LONG)
    )
    assert [
        row.forecast for row in forecast.forecast(hourly_df, forecast_start).collect()
    ] == pytest.approx([100] * 48, rel=0.15)


def test_forecast_uses_three_month_old_history(spark):
    forecast_start = dt.date(2024, 6, 1)

    def forecast_channel_totals(old_count):
        hourly_rows = [
            {
                "ch": "web",
                "day": forecast_start - dt.timedelta(days_ago),
                "hour": 12,
                "pv_ct": 1000 if days_ago < 60 else old_count,
            }
            for days_ago in range(1, 91)
        ]
        hourly_rows.append(
            {
                "ch": "retired",
                "day": forecast_start - dt.timedelta(90),
                "hour": 12,
                "pv_ct": 50,
            }
        )
        hourly_df = frame(
            spark, hourly_rows, build_schema(ch=STRING, day=DATE, hour=INT, pv_ct=LONG)
        )
        return dict(
            forecast.forecast(hourly_df, forecast_start, days=1)
            .groupBy("ch")
            .sum("forecast")
            .collect()
        )

    steady = forecast_channel_totals(1000)
    growing = forecast_channel_totals(600)
    assert steady["web"] == pytest.approx(1000, rel=0.01) and 0 < steady["retired"] < 1
    assert growing["web"] > 1.02 * steady["web"]


def test_forecast_includes_low_traffic_days_only_after_sustained_traffic_starts(spark):
    forecast_start = dt.date(2024, 6, 1)

    def forecast_daily_totals(counts):
        hourly_rows = [
            {"day": forecast_start - dt.timedelta(days_ago), "hour": 12, "pv_ct": count}
            for days_ago, count in counts.items()
        ]
        hourly_df = frame(
            spark, hourly_rows, build_schema(ch=STRING, day=DATE, hour=INT, pv_ct=LONG)
        )
        daily_df = (
            forecast.forecast(hourly_df, forecast_start).groupBy("day").sum("forecast")
        )
        return [views for _, views in sorted(daily_df.collect())]

    weekly_pattern = {
        days_ago: 1000 if days_ago % 7 else 100 for days_ago in range(1, 58)
    }
    assert forecast_daily_totals(weekly_pattern) == pytest.approx([100, 1000], rel=0.2)
    assert forecast_daily_totals(weekly_pattern | {19_000: 30, 70: 2}) == pytest.approx(
        forecast_daily_totals(weekly_pattern)
    )
    assert (
        max(
            forecast_daily_totals(
                {days_ago: 100 if days_ago <= 14 else 1000 for days_ago in range(1, 58)}
            )
        )
        < 250
    )


def test_recommender_shuffles_purchases_with_cluster_weights_once_per_iteration(
    spark, tmp_path, monkeypatch, capsys
):
    plans = []

    def capture_plan_and_materialize(df):
        df.explain("formatted")
        plans.append(capsys.readouterr().out)
        return materialize(df)

    monkeypatch.setattr(recommendations, "materialize", capture_plan_and_materialize)
    purchases_df = materialize(
        spark.range(200).selectExpr("id % 23 AS user_id", "id % 19 AS sku_id")
    )
    with override_conf(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        recommendations.fit(purchases_df, str(tmp_path))
    shuffle_column_counts = re.findall(r"\) Exchange\nInput \[(\d+)\]", plans[-2])
    # Expect one shuffle each for the SKU table, the user table and the purchases.
    assert (
        sum(
            int(column_count) > recommendations.NUM_CLUSTERS
            for column_count in shuffle_column_counts
        )
        == 3
    )
