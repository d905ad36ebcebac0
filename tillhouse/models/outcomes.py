"""Logistic regression models for the probability that a session entry bounces and that an order is paid.

Features are deliberately coarse. Identical examples are aggregated into weighted rows before fitting, so the solver
iterates over distinct feature combinations rather than over every entry or order.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    floor,
    greatest,
    hour,
    lit,
    log1p,
    struct,
    unix_millis,
)

from tillhouse.functions.localtime import SHOP_TIMEZONE, to_local_timestamp
from tillhouse.operators import visits
from tillhouse.operators.orders import placed_orders, with_paid_flag
from tillhouse.session import materialize

NUM_HASHED_FEATURES = 1 << 15
# Precision of the Gaussian prior (L2 penalty) on each coefficient; it only matters for rare feature values.
PRIOR_PRECISION = 4.0


def build_bounce_examples(views: DataFrame, zone: str = SHOP_TIMEZONE) -> DataFrame:
    """Return each session entry with its bounce label (``outcome``) and the features known at entry time (``traits``)."""
    features = struct(
        *(
            _encode_category(name).alias(name)
            for name in ("ch", "page_id", "is_new", "vc")
        ),
        _part_of_day("ts", zone),
    )
    entries = visits.with_next_view(views).filter("is_entry")
    return entries.select(
        "seq", "ts", features.alias("traits"), visits.is_bounce().alias("outcome")
    )


def build_payment_examples(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Return each order with its on-time payment label (``outcome``) and order-level features (``traits``)."""
    adjustment_cols = ("coupon_reduce_amount", "activity_reduce_amount", "feight_fee")
    labelled_orders = with_paid_flag(
        placed_orders(orders, "total_amount", *adjustment_cols), payments
    )
    features = struct(
        F.round(log1p(greatest("total_amount", lit(0))), 1).alias("log_amount"),
        col("total_amount").isNull().alias("no_amount"),
        *(
            coalesce(col(name) > 0, lit(False)).alias(f"has_{name}")
            for name in adjustment_cols
        ),
        _part_of_day(unix_millis("ordered_at")),
    )
    return labelled_orders.select(
        "order_id", "order_day", features.alias("traits"), col("paid").alias("outcome")
    )


def fit(examples: DataFrame, model_path: str) -> None:
    """Fit a model that predicts ``outcome`` from ``traits`` and save it to ``model_path``, which must not exist yet."""
    counts = materialize(examples.groupBy("traits", "outcome").count())
    counts = counts.select(
        "traits.*", col("outcome").cast("double").alias("label"), "count"
    )
    feature_cols = counts.columns[:-2]
    # Add one pseudo-example per class so the model is defined when the training data is empty or has a single class.
    pseudo_examples = examples.sparkSession.range(0, 2, 1, 1).select(
        col("id").alias("label"), lit(1).alias("count")
    )
    training = counts.unionByName(pseudo_examples, allowMissingColumns=True)
    reg_param = PRIOR_PRECISION / training.agg(F.sum("count")).first()[0]
    stages = [
        FeatureHasher(
            inputCols=feature_cols,
            outputCol="features",
            numFeatures=NUM_HASHED_FEATURES,
        ),
        LogisticRegression(
            weightCol="count", regParam=reg_param, standardization=False, tol=1e-5
        ),
    ]
    Pipeline(stages=stages).fit(training).save(model_path)


def score(examples: DataFrame, model_path: str) -> DataFrame:
    """Add ``score``, the saved model's predicted probability of the outcome. Unseen feature values are neutral."""
    scored = PipelineModel.load(model_path).transform(examples.select("*", "traits.*"))
    return scored.select(
        *examples.columns, vector_to_array("probability")[1].alias("score")
    )


def _encode_category(col_name: str) -> Column:
    """Encode a string column as a categorical feature, treating null as its own category."""
    return concat_ws("", col(col_name).isNull().cast("string"), col(col_name))


def _part_of_day(millis: Column | str, zone: str = SHOP_TIMEZONE) -> Column:
    return (
        floor(hour(to_local_timestamp(millis, zone)) / 6)
        .cast("string")
        .alias("part_of_day")
    )
