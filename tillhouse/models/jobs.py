"""Batch jobs that run each model on a directory of input tables and write a table to an output directory.

Fitted models are saved under ``models/`` in the output directory. A job reuses an existing model without
refitting; use a new output directory to retrain.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from tillhouse.functions.localtime import to_local_date
from tillhouse.models import forecast, outcomes, recommendations, segments, similarity
from tillhouse.operators.logs import PAGE_TOPIC, get_page_views
from tillhouse.operators.orders import (
    LINE_TOPIC,
    ORDER_TOPIC,
    PAYMENT_TOPIC,
    placed_orders,
)
from tillhouse.reports.sales import compute_buyer_totals
from tillhouse.session import materialize, generate_unique_name
from tillhouse.sources.dataset import Dataset
from tillhouse.sources.files import HadoopFileSystem
from tillhouse.sources.tables import Table


def score_bounces(
    spark: SparkSession, source: str, output: str, first_day: dt.date
) -> Table:
    """Predict the bounce probability of each session entry from ``first_day`` on, training on earlier days."""
    examples = outcomes.build_bounce_examples(
        get_page_views(Dataset(spark, source)[PAGE_TOPIC])
    )
    scored = _score_holdout(
        examples, to_local_date("ts") < first_day, f"{output}/models/bounces"
    )
    result = scored.select("seq", col("outcome").alias("bounced"), "score")
    return Table(spark, f"{output}/bounce_scores").replace(result)


def score_payments(
    spark: SparkSession, source: str, output: str, first_day: dt.date
) -> Table:
    """Predict the on-time payment probability of each order from ``first_day`` on, training on earlier days."""
    dataset = Dataset(spark, source)
    examples = outcomes.build_payment_examples(
        dataset[ORDER_TOPIC], dataset[PAYMENT_TOPIC]
    )
    scored = _score_holdout(
        examples, col("order_day") < first_day, f"{output}/models/payments"
    )
    result = scored.select("order_id", col("outcome").alias("paid"), "score")
    return Table(spark, f"{output}/payment_scores").replace(result)


def segment_buyers(
    spark: SparkSession, source: str, output: str, as_of: dt.date | None = None
) -> Table:
    """Assign each buyer to one of five segments by order recency, frequency and spend (RFM)."""
    orders = placed_orders(
        Dataset(spark, source)[ORDER_TOPIC], "user_id", "total_amount"
    )
    totals = compute_buyer_totals(orders, as_of or dt.date.today())
    buyers = materialize(totals.select("user_id", "order_ct", "amount", "recency_days"))
    table = Table(spark, f"{output}/buyer_segments")
    if buyers.isEmpty():
        return table.replace(buyers.withColumn("segment", lit(0)))
    model_path = _fit_if_missing(
        spark, f"{output}/models/segments", lambda path: segments.fit(buyers, path)
    )
    return table.replace(segments.assign(buyers, model_path))


def recommend_skus(
    spark: SparkSession, source: str, output: str, before: dt.date | None = None
) -> Table:
    """Recommend ten SKUs per buyer, training on all purchases or only those earlier than ``before``."""
    dataset = Dataset(spark, source)
    purchases = recommendations.get_first_purchases(
        dataset[ORDER_TOPIC], dataset[LINE_TOPIC]
    )
    history = materialize(
        (purchases.filter(col("order_day") < before) if before else purchases).drop(
            "order_day"
        )
    )
    model_path = _fit_if_missing(
        spark,
        f"{output}/models/recommendations",
        lambda path: recommendations.fit(history, path),
    )
    return Table(spark, f"{output}/recommendations").replace(
        recommendations.recommend(history, model_path)
    )


def find_similar_items(spark: SparkSession, source: str, output: str) -> Table:
    """Train and save item embeddings from product view sequences, then find each product's nearest neighbours."""
    views = get_page_views(Dataset(spark, source)[PAGE_TOPIC])
    vector_table = Table(spark, f"{output}/item_vectors").replace(
        similarity.item_vectors(similarity.build_item_edges(views))
    )
    return Table(spark, f"{output}/similar_items").replace(
        similarity.nearest_items(views, vector_table.read())
    )


def forecast_traffic(
    spark: SparkSession, source: str, output: str, first_day: dt.date, days: int = 2
) -> Table:
    """Forecast hourly page views per channel from ``first_day`` on, alongside the actuals to date."""
    hourly = materialize(
        forecast.count_hourly_views(get_page_views(Dataset(spark, source)[PAGE_TOPIC]))
    )
    result = forecast.with_actuals(forecast.forecast(hourly, first_day, days), hourly)
    return Table(spark, f"{output}/traffic_forecast").replace(result)


def _score_holdout(
    examples: DataFrame, is_training: Column, location: str
) -> DataFrame:
    split = materialize(
        examples.withColumn("is_training", coalesce(is_training, lit(False)))
    )
    model_path = _fit_if_missing(
        examples.sparkSession,
        location,
        lambda path: outcomes.fit(split.filter("is_training"), path),
    )
    return outcomes.score(split.filter(~col("is_training")), model_path)


def _fit_if_missing(
    spark: SparkSession, model_path: str, fit: Callable[[str], None]
) -> str:
    """Fit a model unless one exists. It is staged and then moved into place, so a failed fit leaves no partial model there."""
    fs = HadoopFileSystem(spark)
    if not fs.exists(model_path):
        staging_path = generate_unique_name(f"{model_path}-draft")
        fit(staging_path)
        fs.move(staging_path, model_path)
    return model_path
