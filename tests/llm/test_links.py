"""Test tiling of large buckets and merging of edges into connected components."""

from __future__ import annotations

from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import reference_connected_components
from tillhouse.llm.links import collect_tile_members, union_components, assign_tiles


@pytest.mark.parametrize("clique_size", [0, 270])
def test_tiles_are_bounded_and_cover_each_non_clique_pair_once(spark, clique_size):
    entries_df = spark.range(300).selectExpr(
        "id AS node", "id < 290 AS key", f"IF(id < {clique_size}, 1, NULL) AS known"
    )
    pair_counts = Counter()
    for tile in collect_tile_members(
        assign_tiles(entries_df, ["key"], 20, "known")
    ).collect():
        assert len(tile.members) < 80
        pair_counts.update(
            frozenset((a.node, b.node))
            for a, b in combinations(tile.members, 2)
            if a.side + b.side == 0
        )
    pairs = (
        pair
        for bucket in (range(290), range(290, 300))
        for pair in combinations(bucket, 2)
    )
    assert pair_counts == Counter(
        frozenset(pair) for pair in pairs if max(pair) >= clique_size
    )


@settings(max_examples=100)
@given(st.lists(st.tuples(st.integers(0, 29), st.integers(0, 29)), max_size=40))
def test_components_merge_incrementally(edges):
    roots = np.arange(30)
    for batch in np.array_split(np.array(edges, int).reshape(-1, 2), 3):
        union_components(roots, *batch.T)
    assert dict(enumerate(roots)) == reference_connected_components(range(30), edges)
