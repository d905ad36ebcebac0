"""SKU recommendations based on the purchases of users in the same cluster.

Users are modelled as a mixture of a few clusters, each a distribution over all SKUs, fitted on every purchase by
expectation maximisation (EM). The model is a single table of purchase counts per SKU and cluster. The catalogue is
ranked once per cluster, so cost scales with the number of purchases and SKUs, never with users times SKUs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    desc,
    explode,
    expr,
    greatest,
    lit,
    sequence,
)

from tillhouse.operators.joins import top_n_per_group
from tillhouse.operators.orders import placed_orders
from tillhouse.operators.sequences import apply_chunked_window, running_sum
from tillhouse.session import materialize
from tillhouse.sources.tables import Table

NUM_CLUSTERS = 16
NUM_ITERATIONS = 5
# Weight of the global popularity prior added to each cluster, as a fraction of the average cluster's weight.
SMOOTHING = 0.3


def get_first_purchases(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Return each purchased (user, SKU) pair with the date of its first order."""
    user_orders = placed_orders(orders, "user_id").dropna(subset="user_id")
    purchases = (
        lines.select("order_id", "sku_id")
        .dropna()
        .distinct()
        .join(user_orders, "order_id")
    )
    return purchases.groupBy("user_id", "sku_id").agg(
        F.min("order_day").alias("order_day")
    )


def fit(purchases: DataFrame, model_path: str) -> None:
    """Fit the model on (user_id, sku_id) purchases and save it. Each cluster is seeded with a best-selling SKU."""
    buyer_counts = materialize(
        purchases.groupBy("sku_id").agg(F.count("*").alias("buyer_ct"))
    )
    seed_skus = [
        row.sku_id
        for row in buyer_counts.orderBy(desc("buyer_ct"), "sku_id").take(NUM_CLUSTERS)
    ]
    counts = buyer_counts.withColumn(
        "seed", array_position(lit(seed_skus).cast("array<long>"), col("sku_id")) - 1
    )
    counts = counts.selectExpr(
        "sku_id",
        "buyer_ct",
        *_format_per_cluster("IF(seed = {0}, buyer_ct, 0D) AS count_{0}"),
    )
    posteriors = None

    for _ in range(NUM_ITERATIONS):
        log_likelihoods = _compute_log_likelihoods(
            purchases, counts, posteriors
        ).withColumn("best", greatest(*_format_per_cluster("fit_{0}")))
        log_likelihoods = log_likelihoods.withColumn(
            "whole", expr(" + ".join(_format_per_cluster("exp(fit_{0} - best)")))
        )
        posteriors = materialize(
            log_likelihoods.selectExpr(
                "user_id",
                *_format_per_cluster("exp(fit_{0} - best) / whole AS share_{0}"),
            )
        )
        weighted_purchases = purchases.join(posteriors, "user_id")
        count_aggs = map(
            expr, _format_per_cluster("round(sum(share_{0}), 6) AS count_{0}")
        )
        counts = materialize(
            weighted_purchases.groupBy("sku_id").agg(
                F.count("*").alias("buyer_ct"), *count_aggs
            )
        )
    Table(purchases.sparkSession, model_path).replace(counts)


def recommend(purchases: DataFrame, model_path: str, places: int = 10) -> DataFrame:
    """Return the most probable SKUs in each user's cluster, excluding those the user already bought.

    For a user with n purchases, only the cluster's top ``n + places`` SKUs need to be considered.
    """
    counts = Table(purchases.sparkSession, model_path).read()
    sku_scores = counts.selectExpr(
        "sku_id",
        f"posexplode(array({', '.join(_sku_probability_exprs(counts))})) AS (taste, score)",
    )
    ranked = sku_scores.withColumn("rarity", -col("score"))
    ranked = apply_chunked_window(
        ranked, "taste", ["rarity", "sku_id"], rank=running_sum(lit(1))
    )

    log_likelihoods = array(*_format_per_cluster("fit_{0}"))
    user_ranks = _compute_log_likelihoods(purchases, counts).select(
        "user_id",
        (array_position(log_likelihoods, array_max(log_likelihoods)) - 1)
        .cast("int")
        .alias("taste"),
        explode(sequence(lit(1), col("purchase_ct") + places)).alias("rank"),
    )
    candidates = user_ranks.join(ranked, ["taste", "rank"]).join(
        purchases, ["user_id", "sku_id"], "left_anti"
    )
    recommendations = top_n_per_group(candidates, ["user_id"], ["rank"], places)
    return recommendations.select("user_id", "place", "sku_id", "score")


def _compute_log_likelihoods(
    purchases: DataFrame, counts: DataFrame, posteriors: DataFrame | None = None
) -> DataFrame:
    """Compute each user's log likelihood per cluster, subtracting the user's own ``posteriors`` from the counts.

    The posterior join and the aggregation are both keyed by user, so the wide rows with one count per cluster are
    shuffled only once. Counts are encoded as integer millionths, which is lossless and compresses well.
    """
    encoded_counts = counts.selectExpr(
        "sku_id",
        "buyer_ct",
        *_format_per_cluster("bigint(rint(count_{0} * 1e6)) AS millionths_{0}"),
    )
    joined = purchases.join(encoded_counts, "sku_id", "left")
    if posteriors is None:
        joined = joined.hint("rebalance", "user_id").selectExpr(
            "*", *_format_per_cluster("0D AS share_{0}")
        )
    else:
        joined = joined.join(posteriors.hint("shuffle_hash"), "user_id")
    prob_exprs = _sku_probability_exprs(
        counts, "greatest(millionths_{0} / 1e6 - share_{0}, 0)"
    )
    aggs = (
        expr(f"coalesce(sum(ln({prob_expr})), 0) AS fit_{cluster}")
        for cluster, prob_expr in enumerate(prob_exprs)
    )
    return joined.groupBy("user_id").agg(F.count("*").alias("purchase_ct"), *aggs)


def _sku_probability_exprs(counts: DataFrame, count: str = "count_{0}") -> list[str]:
    """Return one SQL expression per cluster for the smoothed probability of a row's SKU."""
    prior_expr = f"{SMOOTHING / NUM_CLUSTERS}D * buyer_ct"
    totals = counts.selectExpr(
        *_format_per_cluster(f"coalesce(sum(count_{{0}} + {prior_expr}), 1)")
    ).first()
    return [
        f"({count_expr} + {prior_expr}) / {total:.9e}"
        for count_expr, total in zip(_format_per_cluster(count), totals)
    ]


def _format_per_cluster(template: str) -> Sequence[str]:
    return [template.format(cluster) for cluster in range(NUM_CLUSTERS)]
