"""Exact frequent itemset mining over baskets of any size.

Itemsets are extended one SKU at a time, and only frequent itemsets and their SKUs are carried into the next level.
Two further optimisations limit the combinatorial explosion caused by very large baskets:

* An itemset found in ``min_count`` baskets must occur in at least one besides the ``min_count - 1`` largest that
  contain its prefix. Those baskets are therefore skipped during candidate generation, and are only probed for
  the candidates generated from other baskets.
* Each expanded basket is split into blocks, which are distributed across tasks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_max,
    array_size,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    reverse,
    sequence,
    struct,
    xxhash64,
)

from tillhouse.operators.joins import skew_aware_join, top_n_per_group
from tillhouse.session import materialize

BLOCK_SKUS = 32
# In baskets with more SKUs than this, co-occurrences are counted between SKU groups rather than individual SKUs.
BULK_SKUS = 256

_PAIR_COLUMNS = ("sku_id", "other_sku_id", "pair_ct")


def get_basket_items(lines: DataFrame) -> DataFrame:
    """Return the distinct (``order_id``, ``sku_id``) pairs in the order lines."""
    return lines.select("order_id", "sku_id").dropna().distinct()


def find_frequent_itemsets(
    items: DataFrame, min_count: int, max_size: int
) -> DataFrame:
    """Return each sorted itemset (``bundle``) of 2 to ``max_size`` SKUs with ``basket_ct`` at least ``min_count``."""
    frequent_skus = items.groupBy("sku_id").count().filter(col("count") >= min_count)
    basket_items = _with_block_count(
        skew_aware_join(items, frequent_skus, "sku_id", "left_semi")
    )
    prefix_baskets = basket_items.select(
        array("sku_id").alias("prefix"), "order_id", "block_ct"
    )
    itemsets_by_size = []
    for size in range(2, max_size + 1):
        extensions = _PrefixExtensions(prefix_baskets, basket_items, min_count)
        itemsets_by_size.append(
            extensions.frequent.select(_extended_itemset().alias("bundle"), "basket_ct")
        )
        if size < max_size:
            prefix_baskets = materialize(extensions.holders())
            basket_items = _with_block_count(
                prefix_baskets.select(
                    "order_id", explode("prefix").alias("sku_id")
                ).distinct()
            )
            prefix_baskets = prefix_baskets.join(
                basket_items.select("order_id", "block_ct").distinct(), "order_id"
            )
    return reduce(DataFrame.union, itemsets_by_size)


def find_top_cooccurrences(items: DataFrame, min_count: int, places: int) -> DataFrame:
    """Return each SKU's top co-purchases as ``place``, ``other_sku_id`` and ``pair_ct``, by descending count, then id.

    Bulk orders that share thousands of SKUs would make all their pairs frequent. SKUs that occur in the same set of
    bulk baskets have identical counts there, so they are grouped and counted once per pair of groups. Among pairs
    that co-occur only in bulk baskets, only the first few SKUs of each group can reach the top ``places``.
    """
    bulk_orders = materialize(
        items.groupBy("order_id").count().filter(col("count") > BULK_SKUS)
    )
    if bulk_orders.isEmpty():
        return _rank_pairs(
            _symmetrize_pairs(find_frequent_itemsets(items, min_count, 2)), places
        )

    bulk_items = items.join(bulk_orders, "order_id", "left_semi")
    digest = struct(
        *(
            bit_xor(xxhash64(lit(half), "order_id")).alias(half)
            for half in ("high", "low")
        )
    )
    sku_digests = materialize(
        bulk_items.groupBy("sku_id").agg(
            digest.alias("digest"), count("*").alias("bulk_ct")
        )
    )
    group_ids = sku_digests.groupBy("digest").agg(F.min("sku_id").alias("group"))
    sku_groups = materialize(
        skew_aware_join(sku_digests, group_ids, "digest").select(
            "sku_id", "group", "bulk_ct"
        )
    )
    representatives = sku_groups.filter(col("sku_id") == col("group"))
    group_items = materialize(bulk_items.join(representatives, "sku_id", "left_semi"))

    group_pairs = (
        _symmetrize_pairs(find_frequent_itemsets(group_items, min_count, 2))
        .union(representatives)
        .toDF("own", "group", "pair_ct")
    )
    candidates = group_pairs.join(
        top_n_per_group(sku_groups, ["group"], ["sku_id"], places + 1), "group"
    )
    top_candidates = _rank_pairs(
        candidates.select("own", "sku_id", "pair_ct").toDF(*_PAIR_COLUMNS), places + 1
    )
    bulk_pairs = sku_groups.join(
        top_candidates.withColumnRenamed("sku_id", "group"), "group"
    ).select(*_PAIR_COLUMNS)

    regular_pairs = find_frequent_itemsets(
        items.join(bulk_orders, "order_id", "left_anti"), 1, 2
    )
    all_pairs = _symmetrize_pairs(
        _with_bulk_counts(regular_pairs, sku_groups, group_items)
    ).union(bulk_pairs)
    pairs = all_pairs.groupBy("sku_id", "other_sku_id").agg(
        F.max("pair_ct").alias("pair_ct")
    )
    return _rank_pairs(
        pairs.filter(
            (col("sku_id") != col("other_sku_id")) & (col("pair_ct") >= min_count)
        ),
        places,
    )


def _with_bulk_counts(
    pairs: DataFrame, sku_groups: DataFrame, group_items: DataFrame
) -> DataFrame:
    """Add the bulk baskets containing both SKUs to each pair's count, probing only the baskets of the rarer SKU."""
    group_lookup = sku_groups.select("sku_id", struct("bulk_ct", "group"))
    joined = pairs.join(group_lookup.toDF("low", "one"), col("bundle")[0] == col("low"))
    joined = joined.join(
        group_lookup.toDF("high", "other"), col("bundle")[1] == col("high")
    )
    probes = joined.join(group_items, least("one", "other")["group"] == col("sku_id"))
    probes = probes.select(
        "bundle", "order_id", greatest("one", "other")["group"].alias("sku_id")
    )
    matches = probes.join(group_items, ["order_id", "sku_id"], "left_semi").select(
        "bundle", lit(1)
    )
    return (
        pairs.union(matches)
        .groupBy("bundle")
        .agg(F.sum("basket_ct").alias("basket_ct"))
    )


def _symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    symmetric = pairs.withColumn("pair", explode(array("bundle", reverse("bundle"))))
    return symmetric.select(col("pair")[0], col("pair")[1], "basket_ct").toDF(
        *_PAIR_COLUMNS
    )


def _rank_pairs(pairs: DataFrame, places: int) -> DataFrame:
    return top_n_per_group(pairs, ["sku_id"], [desc("pair_ct"), "other_sku_id"], places)


class _PrefixExtensions:
    """Frequent extensions of each prefix by one SKU with a higher id, given the baskets that contain the prefix."""

    def __init__(
        self, prefix_baskets: DataFrame, basket_items: DataFrame, min_count: int
    ):
        self._members = basket_items
        multi_block = prefix_baskets.filter(col("block_ct") > 1)
        skipped = top_n_per_group(
            multi_block, ["prefix"], [desc("block_ct"), "order_id"], min_count - 1
        )
        self._closed = skipped.select("prefix", "order_id")
        to_expand = prefix_baskets.filter(col("block_ct") == 1).unionByName(
            multi_block.join(self._closed, ["prefix", "order_id"], "left_anti")
        )
        prefix_blocks = to_expand.withColumn(
            "block", explode(sequence(lit(0), col("block_ct") - 1))
        )
        item_blocks = basket_items.select(
            "order_id", "sku_id", pmod(xxhash64("sku_id"), "block_ct").alias("block")
        )
        self._seen = prefix_blocks.join(item_blocks, ["order_id", "block"]).filter(
            col("sku_id") > array_max("prefix")
        )

        counts = self._seen.groupBy("prefix", "sku_id").agg(
            count("*").alias("basket_ct")
        )
        skipped_by_prefix = self._closed.groupBy("prefix").agg(
            collect_list("order_id").alias("closed")
        )
        max_support = col("basket_ct") + coalesce(array_size("closed"), lit(0))
        candidates = materialize(
            skew_aware_join(counts, skipped_by_prefix, "prefix", "left").filter(
                max_support >= min_count
            )
        )
        matches = self._ask(candidates).select(
            "prefix", "sku_id", lit(1).alias("basket_ct"), "closed"
        )
        grouped = candidates.unionByName(matches).groupBy("prefix", "sku_id", "closed")
        self.frequent = grouped.agg(F.sum("basket_ct").alias("basket_ct")).filter(
            col("basket_ct") >= min_count
        )

    def holders(self) -> DataFrame:
        """Return one row per frequent itemset and basket containing it, with the itemset as the next ``prefix``."""
        parts = (
            self._seen.join(self.frequent, ["prefix", "sku_id"], "left_semi"),
            self._ask(self.frequent),
        )
        return reduce(
            DataFrame.union,
            (
                part.select(_extended_itemset().alias("prefix"), "order_id")
                for part in parts
            ),
        )

    def _ask(self, candidates: DataFrame) -> DataFrame:
        """Probe the baskets skipped for each candidate's prefix, returning one row per basket that contains it."""
        probes = candidates.withColumn("order_id", explode("closed"))
        return probes.join(self._members, ["order_id", "sku_id"], "left_semi")


def _extended_itemset() -> Column:
    return array_append("prefix", col("sku_id"))


def _with_block_count(items: DataFrame) -> DataFrame:
    """Drop single-item baskets and add ``block_ct``, the number of blocks in each item's basket."""
    basket_sizes = items.groupBy("order_id").count().filter(col("count") > 1)
    block_counts = basket_sizes.select(
        "order_id", ceil(col("count") / BLOCK_SKUS).alias("block_ct")
    )
    return materialize(skew_aware_join(items, block_counts, "order_id"))
