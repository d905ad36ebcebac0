"""Hourly page view forecasting per channel.

The forecast is the product of three estimates: the shop-wide daily level, the shop-wide hourly profile, and the
channel's share of traffic. Each pools many counts, which keeps the forecast stable for low-traffic channels. The full
history is used, with each day's weight decaying by age.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    datediff,
    exp,
    expr,
    floor,
    format_string,
    least,
    lit,
    log,
    percentile_approx,
    posexplode,
    struct,
    when,
)

from tillhouse.functions.localtime import (
    SHOP_TIMEZONE,
    to_local_date,
    to_local_timestamp,
)
from tillhouse.functions.numbers import total
from tillhouse.session import materialize

DAYS_PER_WEEK = 7
HOUR_COLUMNS = [f"hour_{hour}" for hour in range(24)]
# A day this much older than yesterday gets a quarter of yesterday's weight.
WEIGHT_DECAY_DAYS = 28
# Ridge penalties that shrink the weekday effects and the daily trend towards zero.
WEEKDAY_PENALTY = 0.15
GROWTH_PENALTY = 20
# Hourly counts are capped at this many standard deviations above their median, so sales spikes are not forecast.
SPIKE_DEVIATIONS = 4
# Overdispersion factor: views cluster in sessions, so their variance is about this multiple of the Poisson variance.
DISPERSION = 6


def count_hourly_views(views: DataFrame, zone: str = SHOP_TIMEZONE) -> DataFrame:
    """Count page views per channel, local ``day`` and ``hour``."""
    hour = F.hour(to_local_timestamp("ts", zone)).alias("hour")
    return views.groupBy("ch", to_local_date("ts", zone).alias("day"), hour).agg(
        count("*").alias("pv_ct")
    )


def forecast(hourly: DataFrame, first_day: dt.date, days: int = 2) -> DataFrame:
    """Return the ``forecast`` per channel, ``day`` and ``hour`` starting at ``first_day``, using only earlier counts."""
    history = hourly.withColumn("age", datediff(lit(first_day), "day")).filter(
        col("age") > 0
    )
    channel_totals = materialize(
        history.groupBy("ch").agg(
            F.sum(_recency_weight() * col("pv_ct")).alias("past_ct")
        )
    )
    hourly_factors = _forecast_total_views(history, days).ravel() / (
        channel_totals.agg(F.sum("past_ct")).first()[0] or 1
    )
    channel_hours = channel_totals.select(
        "*", posexplode(lit(hourly_factors.tolist())).alias("step", "factor")
    )
    return channel_hours.select(
        "ch",
        date_add(lit(first_day), floor(col("step") / 24).cast("int")).alias("day"),
        (col("step") % 24).alias("hour"),
        (col("past_ct") * col("factor")).alias("forecast"),
    )


def with_actuals(forecasts: DataFrame, hourly: DataFrame) -> DataFrame:
    """Join forecasts with actual page views, keyed by channel and the local start time of each hour."""
    join_key = struct("ch", "day", "hour").alias("slot")
    joined = forecasts.select(join_key, "forecast").join(
        hourly.select(join_key, "pv_ct"), "slot", "left"
    )
    hour_start = format_string(
        "%s %02d:00:00", col("slot.day").cast("string"), "slot.hour"
    )
    return joined.select(
        "slot.ch",
        hour_start.alias("stt"),
        coalesce("pv_ct", lit(0)).alias("pv_ct"),
        "forecast",
    )


def _forecast_total_views(history: DataFrame, days: int) -> np.ndarray:
    """Forecast shop-wide page views for each future day and hour.

    Log daily views are regressed on age and weekday. Spark aggregates the sums for the normal equations.
    """
    hour_counts = (
        total(when(col("hour") == hour, col("pv_ct"))).alias(name)
        for hour, name in enumerate(HOUR_COLUMNS)
    )
    daily = materialize(
        history.groupBy("age").agg(F.sum("pv_ct").alias("pv_ct"), *hour_counts)
    )
    # Start at the first day with real traffic, skipping earlier views with bad timestamps. Later low-traffic days are kept.
    weighted_views = _recency_weight() * col("pv_ct")
    typical_views = daily.agg(
        exp(F.sum(weighted_views * log("pv_ct")) / F.sum(weighted_views))
    ).first()[0]
    if typical_views is None:
        return np.zeros((days, len(HOUR_COLUMNS)))
    plausible_days = daily.filter(col("pv_ct") >= typical_views / 100)
    active_days = daily.filter(
        col("pv_ct")
        >= plausible_days.agg(percentile_approx("pv_ct", 0.5)).first()[0] / 4
    )
    daily = daily.filter(col("age") <= active_days.agg(F.max("age")).first()[0])

    hourly_medians = np.array(
        daily.agg(*(percentile_approx(name, 0.5) for name in HOUR_COLUMNS)).first()
    )
    hourly_caps = hourly_medians + SPIKE_DEVIATIONS * np.sqrt(
        DISPERSION * (hourly_medians + 1) + (hourly_medians / 10) ** 2
    )
    daily = daily.withColumns(
        {
            name: least(name, lit(cap))
            for name, cap in zip(HOUR_COLUMNS, hourly_caps.tolist())
        }
    )
    age = col("age").cast("double")
    log_views = log(expr(" + ".join(HOUR_COLUMNS)))
    terms = [
        lit(1),
        age,
        age * age,
        log_views,
        age * log_views,
        *map(col, HOUR_COLUMNS),
    ]
    sums = np.zeros((DAYS_PER_WEEK, len(terms)))
    for weekday, *values in (
        daily.groupBy(col("age") % DAYS_PER_WEEK)
        .agg(*(F.sum(_recency_weight() * x) for x in terms))
        .collect()
    ):
        sums[weekday] = values

    weights, age_sums, age_sq_sums, log_sums, age_log_sums = sums.T[:5]
    # The coefficients are the intercept, the slope per day of age, and one effect per weekday.
    normal_matrix = np.diag([0, GROWTH_PENALTY, *(weights + WEEKDAY_PENALTY)])
    normal_matrix[:2] += [
        [weights.sum(), age_sums.sum(), *weights],
        [age_sums.sum(), age_sq_sums.sum(), *age_sums],
    ]
    normal_matrix[2:, :2] = normal_matrix[:2, 2:].T
    intercept, slope, *weekday_effects = np.linalg.solve(
        normal_matrix, [log_sums.sum(), age_log_sums.sum(), *log_sums]
    )
    future_ages = -np.arange(days)
    profile = sums[:, 5:].sum(axis=0)
    return np.outer(
        np.exp(
            intercept
            + slope * future_ages
            + np.take(weekday_effects, future_ages % DAYS_PER_WEEK)
        ),
        profile / profile.sum(),
    )


def _recency_weight() -> Column:
    return F.pow(1 + (col("age") - 1) / WEIGHT_DECAY_DAYS, -2)
