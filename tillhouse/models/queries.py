"""Query wrappers that run each model on a directory of input tables, training on earlier days and scoring later ones.

Models and results are written to a new path under the session's shared scratch directory.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tillhouse.models import jobs
from tillhouse.session import new_scratch_path
from tillhouse.sources.dataset import REPORT_DATE

# Start dates of the holdout period and the forecast horizon for the built-in queries.
HOLD_OUT_DAY = dt.date(2024, 1, 26)
FORECAST_DAY = dt.date(2024, 1, 27)


def bounce_prediction(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each holdout session entry with its bounce label and predicted probability."""
    return jobs.score_bounces(
        spark, input_dir, _create_output_dir(spark), HOLD_OUT_DAY
    ).read()


def payment_prediction(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each holdout order with its on-time payment label and predicted probability."""
    return jobs.score_payments(
        spark, input_dir, _create_output_dir(spark), HOLD_OUT_DAY
    ).read()


def buyer_segments(spark: SparkSession, input_dir: str) -> DataFrame:
    """Assign each buyer to one of five segments learned from recency, frequency and spend (RFM)."""
    return jobs.segment_buyers(
        spark, input_dir, _create_output_dir(spark), REPORT_DATE
    ).read()


def sku_recommendations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return ten recommended SKUs per buyer, based on purchases before the holdout period."""
    return jobs.recommend_skus(
        spark, input_dir, _create_output_dir(spark), HOLD_OUT_DAY
    ).read()


def similar_items(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each product's ten nearest neighbours, using embeddings trained on product view sequences."""
    return jobs.find_similar_items(spark, input_dir, _create_output_dir(spark)).read()


def traffic_forecast(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return forecast and actual hourly page views per channel over a two-day horizon."""
    return jobs.forecast_traffic(
        spark, input_dir, _create_output_dir(spark), FORECAST_DAY
    ).read()


def _create_output_dir(spark: SparkSession) -> str:
    return new_scratch_path(spark, "model")
