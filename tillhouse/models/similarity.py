"""Item embeddings learned from view sequences, and nearest-neighbour search over them.

An item's embedding is a random projection of its two-hop and three-hop neighbourhoods (Chen et al.,
"Fast and Accurate Network Embeddings via Very Sparse Random Projection", 2019). This takes only a few joins and
never collects the whole catalogue on one machine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    col,
    create_map,
    explode,
    expr,
    greatest,
    lit,
    sqrt,
    xxhash64,
    zip_with,
)

from tillhouse.models.neighbours import find_nearest_neighbours
from tillhouse.operators.visits import is_item_view, get_item_transitions
from tillhouse.session import materialize

# One dimension per bit of the item's hash.
EMBEDDING_DIM = 64
_COMPONENT_EXPRS = [f"vector[{index}]" for index in range(EMBEDDING_DIM)]


def build_item_edges(views: DataFrame) -> DataFrame:
    """Build symmetric edges between consecutively viewed items, degree-normalised so popular items do not dominate."""
    transitions = get_item_transitions(views).filter(col("item") != col("next_item"))
    symmetric = transitions.select(
        explode(create_map("item", "next_item", "next_item", "item")).alias(
            "item", "other"
        )
    )
    counts = materialize(symmetric.groupBy("item", "other").count())
    degrees = materialize(counts.groupBy("item").agg(F.sum("count").cast("double")))
    edges = counts.join(degrees.toDF("item", "degree"), "item").join(
        degrees.toDF("other", "other_degree"), "other"
    )
    weight = col("count") / sqrt(col("degree") * col("other_degree"))
    return materialize(edges.select("item", "other", weight.alias("weight")))


def item_vectors(edges: DataFrame) -> DataFrame:
    """Compute a unit-length embedding ``vector`` for each item that has an edge."""

    def propagate(vectors: DataFrame) -> DataFrame:
        neighbour_vectors = edges.join(
            vectors.withColumnRenamed("item", "other"), "other"
        )
        return _aggregate_weighted_vectors(
            _repartition_edges(neighbour_vectors), _COMPONENT_EXPRS
        )

    sign_exprs = [f"(bit_get(code, {bit}) * 2 - 1)" for bit in range(EMBEDDING_DIM)]
    one_hop = materialize(
        _aggregate_weighted_vectors(
            _repartition_edges(edges).withColumn("code", xxhash64("other")), sign_exprs
        )
    )
    two_hop = materialize(propagate(one_hop))
    joined = two_hop.join(propagate(two_hop).withColumnRenamed("vector", "far"), "item")
    return _normalize_vectors(
        joined.select(
            "item", zip_with("vector", "far", lambda a, b: a + b).alias("vector")
        )
    )


def nearest_items(views: DataFrame, vectors: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the nearest neighbours of each viewed item by cosine similarity.

    An item with no edges has no embedding and falls back to the mean embedding.
    """
    mean_row = _aggregate_weighted_vectors(
        vectors.selectExpr("'' AS item", "1 AS weight", "vector"), _COMPONENT_EXPRS
    ).first()
    isolated_items = (
        views.filter(is_item_view())
        .select("item")
        .distinct()
        .join(vectors, "item", "left_anti")
    )
    isolated_items = isolated_items.withColumn(
        "vector", lit(mean_row and mean_row.vector).cast("array<float>")
    )
    return find_nearest_neighbours(
        vectors.union(materialize(isolated_items)), vectors, top_n
    )


def _repartition_edges(edges: DataFrame) -> DataFrame:
    """Rebalance edges by item. Otherwise, each scattered edge would shuffle a full row of partial sums."""
    return edges.hint("rebalance", "item")


def _aggregate_weighted_vectors(
    edges: DataFrame, component_exprs: list[str]
) -> DataFrame:
    sums = ", ".join(f"sum(weight * {component})" for component in component_exprs)
    return _normalize_vectors(
        edges.groupBy("item").agg(expr(f"array({sums}) AS vector"))
    )


def _normalize_vectors(vectors: DataFrame) -> DataFrame:
    norms = array_repeat(
        greatest(sqrt(_dot_product("vector", "vector")), lit(1e-12)), EMBEDDING_DIM
    )
    normalized = zip_with(
        "vector", norms, lambda value, norm: (value / norm).cast("float")
    )
    return vectors.select("item", normalized.alias("vector"))


def _dot_product(left: str, right: str) -> Column:
    return aggregate(
        zip_with(left, right, lambda a, b: a * b), lit(0.0), lambda acc, x: acc + x
    )
