"""Iterative graph algorithms on edge tables. Each iteration is materialised to shared storage, which truncates the
lineage and limits recomputation after an executor failure to one iteration."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from tillhouse.operators.joins import skew_aware_join
from tillhouse.session import materialize

STEPS_PER_ITERATION = 8
MAX_ITERATIONS = 500

_RESIDUAL_COLUMNS = [f"error_{step}" for step in range(STEPS_PER_ITERATION + 1)]


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node of a two-column edge table with its connected ``component``.

    Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020):
    each iteration assigns every node to the lowest hash priority among itself and its neighbours, then contracts
    each group into one node. The graph shrinks by a constant fraction per iteration, so even a long chain needs
    only a logarithmic number of iterations.
    The first iteration uses each edge's target id as the priority and the second uses its source id, so that star
    graphs of any size, such as duplicates pointing to their original, are contracted immediately.
    Nodes that have only self-loops are omitted.
    """
    edges = edges.toDF("a", "b").filter(col("a") != col("b"))
    levels: list[DataFrame] = []
    while not levels or not edges.isEmpty():
        endpoints = edges.select(
            explode(array("a", "b")).alias("node"),
            _min_endpoint_priority(len(levels)).alias("lowest"),
        )
        assignments = materialize(
            endpoints.groupBy("node").agg(F.min("lowest")["node"].alias("component"))
        )
        for endpoint in "ab":
            edges = (
                edges.withColumnRenamed(endpoint, "node")
                .join(assignments.toDF("node", endpoint), "node")
                .drop("node")
            )
        edges = materialize(_simplify_edges(edges))
        levels.append(assignments)

    labels = levels.pop()
    for assignments in reversed(levels):
        merged = assignments.join(
            labels.toDF("component", "merged_into"), "component", "left"
        )
        labels = merged.select(
            "node", coalesce("merged_into", "component").alias("component")
        )
    return labels


def solve_fixed_point(
    nodes: DataFrame, edges: DataFrame, tolerance: float
) -> DataFrame:
    """Add ``value`` to ``nodes``, solving ``value[target] = base[target] + sum(weight * value[source])``.

    ``nodes`` has ``node`` and ``base``; ``edges`` has ``source``, ``target`` and ``weight``. Fixed-point iteration
    must converge for the system. On return, no equation's absolute residual exceeds ``tolerance``.

    Each iteration propagates the residual along the edges for several steps, then takes the linear combination of
    those steps that minimises the residual (restarted GMRES). Finding the coefficients needs only a few dozen sums,
    and removes the slowly converging modes that make plain iteration take hundreds of steps. If an iteration fails
    to halve the maximum residual, chains in the graph are shortened by half.
    """
    indexed_nodes = materialize(nodes.withColumn("id", monotonically_increasing_id()))
    for endpoint in ("source", "target"):
        edges = edges.withColumnRenamed(endpoint, "node").join(
            indexed_nodes.select("node", col("id").alias(endpoint)), "node"
        )
        edges = edges.select("source", "target", "weight")
    # Null-weight self-loops carry each node's existing columns through a step, so the state is read once per step.
    self_loops = indexed_nodes.selectExpr(
        "id AS source", "id AS target", "CAST(NULL AS DOUBLE) AS weight"
    )
    edges = materialize(edges.union(self_loops))
    state = indexed_nodes.selectExpr(
        "id", "0D AS value", "CAST(base AS DOUBLE) AS error_0"
    )
    max_residual = math.inf

    for _ in range(MAX_ITERATIONS):
        for residual_col in _RESIDUAL_COLUMNS[1:]:
            state = _propagate(state, edges, residual_col)
        steps = materialize(state)
        step_weights = _compute_step_weights(steps)
        update_expr = _weighted_sum_expr(_RESIDUAL_COLUMNS[:-1], step_weights)
        residual_expr = _weighted_sum_expr(
            _RESIDUAL_COLUMNS, -np.diff([1.0, *step_weights, 0.0])
        )
        state = steps.selectExpr(
            "id", f"value + {update_expr} AS value", f"{residual_expr} AS error_0"
        )
        prev_max_residual = max_residual
        max_residual = state.agg(F.max(F.abs("error_0"))).first()[0] or 0.0
        if max_residual <= tolerance:
            return indexed_nodes.join(state, "id").select(*nodes.columns, "value")
        if max_residual > prev_max_residual / 2:
            state, edges = _eliminate_single_source_nodes(state, edges)
    raise ArithmeticError(
        f"no fixed point within {tolerance} after {MAX_ITERATIONS} passes"
    )


def _min_endpoint_priority(iteration: int) -> Column:
    if iteration < 2:
        return struct(col("ba"[iteration]).alias("node"))
    priorities = [
        struct(
            xxhash64(endpoint, lit(iteration)).alias("lot"), col(endpoint).alias("node")
        )
        for endpoint in "ab"
    ]
    return least(*priorities)


def _simplify_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
    return ordered.filter(col("a") != col("b")).distinct()


def _propagate(state: DataFrame, edges: DataFrame, output_col: str) -> DataFrame:
    """Propagate the last column of ``state`` one step along the edges and add the result as ``output_col``."""
    state_cols = state.columns[1:]
    joined = skew_aware_join(state.withColumnRenamed("id", "source"), edges, "source")
    return joined.groupBy(col("target").alias("id")).agg(
        *(
            expr(f"sum({column}) FILTER (WHERE weight IS NULL) AS {column}")
            for column in state_cols
        ),
        expr(f"coalesce(sum(weight * {state_cols[-1]}), 0D) AS {output_col}"),
    )


def _compute_step_weights(steps: DataFrame) -> np.ndarray:
    """Compute each step's least-squares weight in the update, falling back to plain iteration (all weights 1)."""
    # Increasing a step's weight by 1 reduces the final residual by the difference between that step and the next.
    terms = [
        *(
            f"({current_col} - {next_col})"
            for current_col, next_col in pairwise(_RESIDUAL_COLUMNS)
        ),
        _RESIDUAL_COLUMNS[-1],
    ]
    rows, columns = np.triu_indices(len(terms))
    inner_products = steps.selectExpr(
        *(f"coalesce(sum({terms[i]} * {terms[j]}), 0D)" for i, j in zip(rows, columns))
    ).first()
    gram = np.zeros((len(terms), len(terms)))
    gram[rows, columns] = gram[columns, rows] = list(inner_products)

    norms = np.sqrt(np.diag(gram)[:-1])
    norms[norms == 0] = 1.0
    rhs = gram[:-1, -1] / norms
    correction = np.linalg.lstsq(
        gram[:-1, :-1] / np.outer(norms, norms), rhs, rcond=1e-13
    )[0]
    has_sufficient_decrease = correction @ rhs > gram[-1, -1] / 2
    return 1.0 + correction / norms * has_sufficient_decrease


def _weighted_sum_expr(columns: Sequence[str], weights: np.ndarray) -> str:
    return " + ".join(
        f"{name} * {weight:.17e}" for name, weight in zip(columns, weights, strict=True)
    )


def _eliminate_single_source_nodes(
    state: DataFrame, edges: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Substitute each single-source equation into the equations that depend on it, without adding edges."""
    incoming = (
        edges.dropna()
        .groupBy(col("target").alias("source"))
        .agg(
            count("*").alias("link_ct"),
            F.max("source").alias("origin"),
            F.max("weight").alias("factor"),
        )
    )
    joined = skew_aware_join(
        edges.dropna(), incoming.filter(col("link_ct") == 1), "source", "left"
    )
    rewired_edges = joined.selectExpr(
        "coalesce(origin, source) AS source",
        "target",
        "weight * coalesce(factor, 1D) AS weight",
    )

    bypassed = joined.dropna(subset="origin").join(
        state.withColumnRenamed("id", "source"), "source"
    )
    contributions = state.union(bypassed.selectExpr("target", "0D", "weight * error_0"))
    state = contributions.groupBy("id").agg(
        F.sum("value").alias("value"), F.sum("error_0").alias("error_0")
    )
    return materialize(state), materialize(
        rewired_edges.union(edges.filter(col("weight").isNull()))
    )
