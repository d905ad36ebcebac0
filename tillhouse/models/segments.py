"""Buyer segmentation with k-means on recency, frequency and monetary (RFM) features."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, lit, log, log1p

# K-means can produce an empty cluster, in which case it is retried with a different seed.
MAX_INITIALIZATIONS = 10

_RFM_FEATURES = ("frequency", "spend", "recency")


def fit(buyers: DataFrame, model_path: str, num_segments: int = 5) -> None:
    """Fit the scaler and the k-means model, and save both to ``model_path``, which must not exist yet."""
    features = _with_rfm_features(buyers)
    scaling_model = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(_RFM_FEATURES), outputCol="point"),
            StandardScaler(inputCol="point", outputCol="features", withMean=True),
        ]
    ).fit(features)
    for seed in range(MAX_INITIALIZATIONS):
        kmeans = KMeans(
            k=num_segments, seed=seed, maxIter=100, tol=3e-3, predictionCol="segment"
        )
        kmeans_model = kmeans.fit(scaling_model.transform(features))
        num_non_empty = sum(size > 0 for size in kmeans_model.summary.clusterSizes)
        if (
            num_non_empty == num_segments
            or num_non_empty == features.select(*_RFM_FEATURES).distinct().count()
        ):
            break
    PipelineModel([*scaling_model.stages, kmeans_model]).save(model_path)


def assign(buyers: DataFrame, model_path: str) -> DataFrame:
    """Add ``segment``, the saved model's nearest cluster, to existing or new buyers."""
    return (
        PipelineModel.load(model_path)
        .transform(_with_rfm_features(buyers))
        .select(*buyers.columns, "segment")
    )


def _with_rfm_features(buyers: DataFrame) -> DataFrame:
    feature_cols = (
        log("order_ct"),
        log1p(greatest("amount", lit(0))),
        col("recency_days"),
    )
    return buyers.withColumns(dict(zip(_RFM_FEATURES, feature_cols, strict=True)))
