"""Tests that compare graph and market basket algorithms with brute force on typical and worst-case inputs."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import collect_list, lit, shiftright, sort_array

from tests.support import (
    run_sql,
    to_row_multiset,
    frame,
    add_sequence_numbers,
    collect_sorted_tuples,
    view,
)
from tillhouse.definitions import load_sql_definition
from tillhouse.operators.baskets import find_frequent_itemsets
from tillhouse.operators.graphs import connected_components
from tillhouse.operators.logs import get_page_views
from tillhouse.reports import journeys, queries
from tillhouse.schemas import LONG, PAGE_LOG_SCHEMA, build_schema
from tillhouse.sources.dataset import Dataset


def build_transition_matrix(data_dir, state_expr, condition="true"):
    """Return per-state view counts and the matrix of within-session transition counts for views matching a condition."""
    transitions = run_sql(
        data_dir,
        f"""-- uses: session_views
        SELECT {state_expr} AS here, lead(here) OVER (PARTITION BY mid, session_no ORDER BY view_no) AS there
        FROM session_views WHERE {condition}""",
    ).to_pylist()
    state_counts = Counter(tuple(transition["here"]) for transition in transitions)
    state_index = {state: i for i, state in enumerate(state_counts)}
    matrix = np.zeros((len(state_index), len(state_index)))
    for transition in transitions:
        if transition["there"]:
            matrix[
                state_index[tuple(transition["here"])],
                state_index[tuple(transition["there"])],
            ] += 1
    return state_counts, matrix


def test_item_ranks_solve_pagerank_equations(harsh_spark, awkward_data):
    items, weights = build_transition_matrix(
        awkward_data, "[item]", "page_id = 'item' AND item IS NOT NULL"
    )
    np.fill_diagonal(weights, 0)
    transition_probs = np.where(weights.any(axis=1, keepdims=True), weights, 1)
    transition_probs /= transition_probs.sum(axis=1, keepdims=True)
    expected_scores = np.linalg.solve(
        np.eye(len(items)) - 0.85 * transition_probs.T,
        np.full(len(items), 0.15 / len(items)),
    )

    actual = {
        (row.item,): row
        for row in queries.item_navigation_rank(harsh_spark, awkward_data).collect()
    }
    assert actual.keys() == items.keys()
    assert [actual[item].in_weight for item in items] == list(weights.sum(axis=0))
    assert [actual[item].score for item in items] == pytest.approx(
        expected_scores, rel=1e-6
    )


def test_pagerank_redistributes_rank_of_dangling_nodes(spark):
    views = [
        view("a", 0, True, "item", "x"),
        view("a", 1, False, "item", "y"),
        view("b", 0, True, "item", "z"),
    ]
    ranks_df = journeys.compute_item_pagerank(
        get_page_views(frame(spark, add_sequence_numbers(views), PAGE_LOG_SCHEMA))
    )
    assert [row[2] for row in collect_sorted_tuples(ranks_df)] == pytest.approx(
        [1 / 3.85, 1.85 / 3.85, 1 / 3.85]
    )


def test_conversion_probabilities_solve_absorption_equations(spark, sample_data):
    data_dir = str(sample_data / "sf0.001")
    state_counts, transition_counts = build_transition_matrix(
        data_dir, "[page_id, CASE WHEN page_id = 'item' THEN item END]"
    )
    is_absorbing = np.array([page == "pay" for page, _ in state_counts])
    transition_probs = (
        transition_counts
        / np.array(list(state_counts.values()))[:, None]
        * ~is_absorbing[:, None]
    )
    expected_probs = np.linalg.solve(
        np.eye(len(state_counts)) - transition_probs, is_absorbing
    )

    actual = {
        (row.page_id, row.item): row
        for row in queries.page_payment_chance(spark, data_dir).collect()
    }
    assert {state: row.view_ct for state, row in actual.items()} == state_counts
    assert [actual[state].pay_chance for state in state_counts] == pytest.approx(
        expected_probs, abs=1e-7
    )


def test_conversion_probability_propagates_along_long_chain_but_not_to_isolated_state(
    spark,
):
    chain_views = [view("a", step, False, "item", str(step)) for step in range(120)] + [
        view("a", 500, False, "pay")
    ]
    views_df = get_page_views(
        frame(
            spark,
            add_sequence_numbers([*chain_views, view("b", 0, page_id=None)]),
            PAGE_LOG_SCHEMA,
        )
    )
    probabilities = [
        row[-1]
        for row in collect_sorted_tuples(
            journeys.compute_conversion_probabilities(views_df)
        )
    ]
    assert probabilities[0] == 0
    assert probabilities[1:] == pytest.approx([1] * 121, abs=1e-6)


def test_connected_components_of_chain_star_and_pair(spark):
    components = [range(200), range(1000, 1300), range(5000, 5002)]
    edges = (
        [(n, n + 1) for n in components[0][:-1]]
        + [(n, 1000) for n in components[1]]
        + [(5000, 5001), (5001, 5000)]
    )
    labels_df = connected_components(
        frame(spark, [{"a": a, "b": b} for a, b in edges], build_schema(a=LONG, b=LONG))
    )
    components_df = labels_df.groupBy("component").agg(
        sort_array(collect_list("node")).alias("nodes")
    )
    assert collect_sorted_tuples(components_df, "nodes") == [
        (list(component),) for component in components
    ]


@pytest.mark.parametrize(("min_count", "max_size"), [(2, 2), (3, 4)])
def test_frequent_itemsets_match_brute_force(spark, monkeypatch, min_count, max_size):
    monkeypatch.setattr("tillhouse.operators.baskets.BLOCK_SKUS", 3)
    rng = random.Random(3)
    baskets = [
        sorted(rng.sample(range(-2, 14), size))
        for size in [16, 12, 12, 9, 7, 5, 5, *[1, 2, 3] * 8]
    ]
    sizes = range(2, max_size + 1)
    itemset_counts = Counter(
        itemset
        for basket in baskets
        for size in sizes
        for itemset in combinations(basket, size)
    )
    items = [
        {"order_id": order_id, "sku_id": sku}
        for order_id, basket in enumerate(baskets)
        for sku in basket
    ]

    itemsets_df = find_frequent_itemsets(
        frame(spark, items, build_schema(order_id=LONG, sku_id=LONG)),
        min_count,
        max_size,
    )
    assert collect_sorted_tuples(itemsets_df) == sorted(
        (list(itemset), count)
        for itemset, count in itemset_counts.items()
        if count >= min_count
    )


def test_frequent_itemsets_avoid_pair_explosion_for_basket_with_every_sku(spark):
    skus_df = spark.range(200_000).withColumnRenamed("id", "sku_id")
    small_baskets_df = skus_df.withColumn("order_id", shiftright("sku_id", 1))
    itemsets_df = find_frequent_itemsets(
        small_baskets_df.unionByName(skus_df.withColumn("order_id", lit(-1))), 2, 2
    )
    assert collect_sorted_tuples(itemsets_df.groupBy("basket_ct").count()) == [
        (2, 100_000)
    ]


@pytest.mark.parametrize("places", [1, 20])
def test_top_paths_match_sql_definition_with_small_chunk_size(
    harsh_spark, awkward_data, places
):
    views_df = get_page_views(Dataset(harsh_spark, awkward_data)["dwd_page_log"])
    actual = journeys.find_top_paths(
        views_df, places, piece_views=2, long_path=6
    ).toArrow()
    expected = run_sql(
        awkward_data,
        f"FROM ({load_sql_definition('reports', 'top_session_paths')}) WHERE place <= {places}",
    )
    assert to_row_multiset(actual) == to_row_multiset(expected)
