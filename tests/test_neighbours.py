"""Tests for nearest-neighbour search: agreement with brute force and the amount of data it materializes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from tillhouse.models import neighbours
from tillhouse.session import materialize


def create_unit_vectors(spark, matrix):
    matrix = (matrix / np.linalg.norm(matrix, axis=1, keepdims=True)).astype(np.float32)
    arrow_table = pa.table(
        {"item": [f"{i:04}" for i in range(len(matrix))], "vector": list(matrix)}
    )
    return matrix.astype(float), materialize(spark.createDataFrame(arrow_table))


def test_vectors_are_not_materialized_per_probed_cell(spark, monkeypatch):
    _, vectors_df = create_unit_vectors(
        spark, np.random.default_rng(0).standard_normal((900, 64))
    )
    materialized_dfs = []

    def materialize_and_record(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(neighbours, "materialize", materialize_and_record)
    assert (
        neighbours.find_nearest_neighbours(vectors_df, vectors_df, 10).count()
        == 900 * 10
    )
    assert sum(df.count() for df in materialized_dfs) <= 2 * 900


def test_tiled_search_matches_brute_force_and_breaks_ties_by_item(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "TILE_ROWS", 110)
    monkeypatch.setattr(neighbours, "PART_ROWS", 16)
    matrix = np.random.default_rng(1).standard_normal((300, 8))
    matrix[::3] = matrix[0]
    matrix, vectors_df = create_unit_vectors(spark, matrix)
    similarities = (matrix @ matrix.T).round(6)
    np.fill_diagonal(similarities, -2)
    expected = [
        (
            f"{query_idx:04}",
            rank,
            f"{neighbour_idx:04}",
            similarities[query_idx, neighbour_idx],
        )
        for query_idx, neighbour_indices in enumerate(
            np.argsort(-similarities, kind="stable")[:, :10]
        )
        for rank, neighbour_idx in enumerate(neighbour_indices, 1)
    ]
    assert (
        sorted(
            map(
                tuple,
                neighbours.find_nearest_neighbours(
                    vectors_df, vectors_df, 10, recall=1.0
                ).collect(),
            )
        )
        == expected
    )
