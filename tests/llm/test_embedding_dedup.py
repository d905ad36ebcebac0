"""Test embedding deduplication against brute-force pairwise cosine similarity."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import reference_connected_components, table
from tillhouse.llm import embedding_dedup
from tillhouse.llm.embedding_dedup import group_similar_embeddings, fit_quantiser

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>, label int"


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def run_with_reference(spark, vectors: np.ndarray, labels: np.ndarray, **kwargs):
    """Return the grouped rows sorted by ``vec_id`` and the ground-truth adjacency matrix."""
    vectors = vectors.astype(np.float32).astype(float)
    adjacency = (
        (unit(vectors) @ unit(vectors).T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(len(labels), dtype=bool)
    )
    embeddings_df = table(
        spark,
        list(zip(range(len(labels)), vectors.tolist(), labels.tolist())),
        EMBEDDINGS_SCHEMA,
    )
    return (
        group_similar_embeddings(embeddings_df, **kwargs).orderBy("vec_id").collect(),
        adjacency,
    )


@pytest.mark.parametrize(("width", "common_offset"), [(64, 0), (200, 1.5), (6, 0)])
def test_high_recall_near_threshold_without_false_positives(
    spark, width, common_offset
):
    rng = np.random.default_rng(width)
    originals = unit(
        unit(rng.standard_normal((600, width))) + common_offset * np.eye(width)[0]
    )
    orthogonal = rng.standard_normal((600, width))
    orthogonal = unit(
        orthogonal - (orthogonal * originals).sum(axis=1, keepdims=True) * originals
    )
    cosines = rng.uniform(0.92, 0.95, (600, 1))
    vectors = np.vstack(
        [originals, 3 * (cosines * originals + np.sqrt(1 - cosines**2) * orthogonal)]
    )
    actual, adjacency = run_with_reference(spark, vectors, np.arange(1200) % 2)
    link_counts = np.array([row.n_links for row in actual])
    assert (
        link_counts <= adjacency.sum(axis=1)
    ).all() and link_counts.sum() >= 0.98 * adjacency.sum() > 0


@pytest.mark.parametrize(
    "clique_samples", [8, 1000], ids=["as a clique", "pair by pair"]
)
def test_large_cluster_link_counts_are_exact_across_tiles(
    spark, monkeypatch, clique_samples
):
    monkeypatch.setattr(embedding_dedup, "MIN_CLIQUE_SAMPLES", clique_samples)
    rng = np.random.default_rng(0)
    distances = np.repeat([0.05, 0.21], [297, 3])[:, None]
    cluster = unit(rng.standard_normal((1, 64))) + distances * unit(
        rng.standard_normal((300, 64))
    )
    angles = np.arange(8)[:, None] * 0.25
    chain = np.cos(angles) * np.eye(64)[0] + np.sin(angles) * np.eye(64)[1]
    vectors = np.vstack(
        [rng.standard_normal((300, 64)), cluster, cluster[:1].repeat(40, axis=0), chain]
    )
    labels = (np.arange(len(vectors)) // 10 == 35).astype(int)
    actual, adjacency = run_with_reference(spark, vectors, labels, part_rows=32)
    component_ids = reference_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    assert actual == [
        (i, adjacency[i].sum(), component_ids[i], component_ids[i] == i)
        for i in range(len(vectors))
    ]


def test_rotation_balances_bits_and_lowers_quantisation_loss():
    rng = np.random.default_rng(0)
    vectors = unit(rng.standard_normal((2000, 32)) * 0.8 ** np.arange(32) + 0.3)
    quantiser = fit_quantiser(vectors, rng)
    centred = vectors - quantiser.centre
    assert np.abs((centred @ quantiser.directions > 0).mean(axis=0) - 0.5).max() < 0.1
    random_rotation = np.linalg.qr(rng.standard_normal((32, 32)))[0]
    assert (
        np.abs(centred @ quantiser.directions).mean()
        > 1.02 * np.abs(centred @ random_rotation).mean()
    )


def test_handles_edge_case_rows(spark):
    valid_vector = [1.0, 2.0, 3.0]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0, 0.0],
        [1.0, None, 3.0],
        [1.0, math.nan, 3.0],
        [1.0, -math.inf, 3.0],
    ]
    rows = [
        (vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2, 100)
    ] + [(120, valid_vector, None), (121, valid_vector, None)]
    expected = [(vec_id, 0, vec_id, True) for vec_id, _, _ in rows]
    rows += [
        (1, valid_vector, 1),
        (1, valid_vector, 1),
        (None, valid_vector, 1),
        (2, [1e30, 2e30, 3e30], 1),
        (3, valid_vector, 2),
    ]
    expected += [
        (1, 3, 1, True),
        (1, 3, 1, True),
        (None, 3, 1, False),
        (2, 3, 1, False),
        (3, 0, 3, True),
    ]
    rows += [(4, [*valid_vector, 0.0], 1), (5, [*valid_vector, 0.01], 1)]
    expected += [(4, 1, 4, True), (5, 1, 4, False)]
    assert Counter(
        map(
            tuple,
            group_similar_embeddings(table(spark, rows, EMBEDDINGS_SCHEMA)).collect(),
        )
    ) == Counter(expected)


@pytest.mark.parametrize("rows", [[], [(7, [1.0], 1)]])
def test_handles_empty_and_single_row_tables(spark, rows):
    assert group_similar_embeddings(
        table(spark, rows, EMBEDDINGS_SCHEMA)
    ).collect() == [(7, 0, 7, True)] * len(rows)
