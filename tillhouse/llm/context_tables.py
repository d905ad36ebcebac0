"""PPM context trees stored as a DataFrame, for models that are too large to broadcast.

An n-gram is encoded as a big-endian integer whose last byte is the symbol to predict. Its context key is the preceding
bytes prefixed with a sentinel 1, so contexts of different lengths never collide. A context has at most 256 distinct
symbols and 256 children, which bounds the size of every group and row.
"""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    explode,
    inline,
    lit,
    log2,
    map_from_entries,
    map_keys,
    shiftright,
    size,
    sort_array,
    struct,
    try_element_at,
)

from tillhouse.session import materialize


def build_context_table(gram_counts: DataFrame, order: int) -> DataFrame:
    """Aggregate (lang, gram, count) rows into ``counts``, ``mass`` and ``escape_bits`` per language and ``context``.

    ``mass`` is the sum of the byte counts plus the number of distinct bytes. The escape cost accounts for the bits
    saved by excluding those bytes from the parent (next shorter) context.
    """
    parent_child_pairs = pairwise([lit(None).cast("long"), *_context_keys(order)])
    context_edges = array(
        *(
            struct(parent.alias("parent"), child.alias("context"))
            for parent, child in parent_child_pairs
        )
    )
    byte_counts = gram_counts.select(
        "lang", inline(context_edges), _last_byte().alias("byte"), "count"
    )
    byte_counts = byte_counts.groupBy("lang", "parent", "context", "byte").agg(
        F.sum("count").alias("count")
    )
    nodes = materialize(
        byte_counts.groupBy("lang", "parent", "context").agg(
            map_from_entries(collect_list(struct("byte", "count"))).alias("counts"),
            F.sum(col("count") + 1).alias("mass"),
        )
    )

    parents = nodes.select(
        "lang",
        col("context").alias("parent"),
        struct("counts", "mass").alias("shorter"),
    )
    excluded_count = aggregate(
        map_keys("counts"),
        lit(0.0),
        lambda acc, byte: acc + col("shorter.counts")[byte],
    )
    excluded_prob = coalesce(excluded_count / col("shorter.mass"), size("counts") / 256)
    escape_bits = log2(col("mass") / size("counts") * (1 - excluded_prob)).alias(
        "escape_bits"
    )
    nodes = nodes.join(parents, ["lang", "parent"], "left")
    return materialize(nodes.select("lang", "context", "counts", "mass", escape_bits))


def compute_gram_costs(grams: DataFrame, contexts: DataFrame, order: int) -> DataFrame:
    """Return each distinct ``gram`` with ``prices``: its last byte's cost in bits per language, ordered by ``lang``.

    Contexts are applied from shortest to longest. One that contains the byte resets the cost to its symbol cost, and
    any other adds its escape cost.
    """
    gram_contexts = (
        grams.select("gram")
        .distinct()
        .withColumn("context", explode(array(*_context_keys(order))))
    )
    symbol_bits = log2(col("mass") / try_element_at("counts", _last_byte())).alias(
        "symbol_bits"
    )
    context_path = sort_array(
        collect_list(struct("context", symbol_bits, "escape_bits"))
    )
    cost = aggregate(
        context_path,
        lit(8.0),
        lambda acc, node: coalesce(node["symbol_bits"], node["escape_bits"] + acc),
    )
    costs = (
        gram_contexts.join(contexts, "context")
        .groupBy("gram", "lang")
        .agg(cost.alias("price"))
    )
    return costs.groupBy("gram").agg(
        sort_array(collect_list(struct("lang", "price")))["price"].alias("prices")
    )


def _context_keys(order: int) -> list[Column]:
    return [
        shiftright("gram", 8) % 256**length + 256**length for length in range(order + 1)
    ]


def _last_byte() -> Column:
    return (col("gram") % 256).cast("int")
