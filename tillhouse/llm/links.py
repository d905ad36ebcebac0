"""Split hash buckets into bounded tiles for pairwise comparison, and group the matches into connected components."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    signum,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tillhouse.operators.graphs import connected_components
from tillhouse.operators.joins import skew_aware_join
from tillhouse.session import materialize


def assign_tiles(
    entries: DataFrame,
    bucket_cols: Sequence[str],
    rows_per_block: int,
    clique_col: str | None = None,
) -> DataFrame:
    """Replace ``bucket_cols`` with ``tile`` and ``side``, so that each pair of nodes in a bucket is compared in one tile.

    Each bucket is hash-partitioned by ``node`` into blocks of about ``rows_per_block`` rows. There is one tile per
    block, with all rows on side 0, and one tile per pair of blocks, on sides -1 and 1. Tiles therefore stay small and
    are spread across all tasks, even for heavily skewed buckets.

    Nodes with the same value in ``clique_col`` need not be compared. A bucket's largest clique gets its own blocks,
    which are paired only with the regular blocks, so its tile count grows linearly with its size, not quadratically.
    """
    clique_id = col(clique_col) if clique_col else lit(None).cast("int")
    counts = entries.groupBy(*bucket_cols, clique_id.alias("clique")).count()
    largest_clique = F.max(
        when(col("clique").isNotNull(), struct("count", "clique"))
    ).alias("largest")
    large_buckets = (
        counts.groupBy(*bucket_cols)
        .agg(F.sum("count").alias("size"), largest_clique)
        .filter(col("size") > rows_per_block)
    )
    rows = entries.join(materialize(large_buckets), list(bucket_cols), "left")

    clique_size = coalesce("largest.count", lit(0))
    num_clique_blocks = ceil(clique_size / rows_per_block)
    num_regular_blocks = greatest(
        ceil((col("size") - clique_size) / rows_per_block), lit(1)
    )
    in_largest_clique = clique_id == col("largest.clique")
    node_hash = xxhash64("node")
    block_id = when(
        in_largest_clique, num_regular_blocks + pmod(node_hash, num_clique_blocks)
    ).otherwise(pmod(node_hash, num_regular_blocks))
    last_paired_block = (
        num_regular_blocks - 1 + when(in_largest_clique, 0).otherwise(num_clique_blocks)
    )
    rows = rows.withColumn("own", block_id).withColumn(
        "other", explode(sequence(lit(0), last_paired_block))
    )

    tile = struct(
        *bucket_cols,
        least("own", "other").alias("low"),
        greatest("own", "other").alias("high"),
    )
    side = signum(col("own") - col("other")).cast("byte")
    return rows.withColumns({"tile": tile, "side": side}).drop(
        *bucket_cols, "size", "largest", "own", "other"
    )


def collect_tile_members(entries: DataFrame) -> DataFrame:
    """Return one row per tile with at least two entries, collected into a ``members`` array sorted by side."""
    member = struct(
        "side", *(name for name in entries.columns if name not in ("tile", "side"))
    )
    tiles = entries.groupBy("tile").agg(
        sort_array(collect_list(member)).alias("members")
    )
    return tiles.filter(size("members") > 1)


def union_components(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> None:
    """Apply union-find to the edges (src, dst) in place. ``roots`` maps each node to the lowest node in its component."""
    while len(src):
        src, dst = roots[src], roots[dst]
        src, dst = np.maximum(src, dst)[src != dst], np.minimum(src, dst)[src != dst]
        np.minimum.at(roots, src, dst)
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def with_connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each node with its connected component in the graph defined by ``edges`` (node, root).

    Adds ``component``, a representative node, and ``component_id``, the minimum ``lowest_id`` in the component.
    """
    node_components = materialize(
        connected_components(edges).join(nodes.select("node", "lowest_id"), "node")
    )
    component_ids = node_components.groupBy("component").agg(
        F.min("lowest_id").alias("component_id")
    )
    labelled_nodes = nodes.join(
        skew_aware_join(node_components.drop("lowest_id"), component_ids, "component"),
        "node",
        "left",
    )
    return labelled_nodes.withColumns(
        {
            "component": coalesce("component", "node"),
            "component_id": coalesce("component_id", "lowest_id"),
        }
    )
