"""Approximate nearest neighbour search over unit vectors, using an inverted file (IVF) index.

Each vector is assigned to the cell of its nearest centroid, and each query is compared exactly with the vectors in its
nearest few cells. The number of cells to probe is calibrated first, by brute-force search on a sample of queries.

Each task receives one block of queries and one shard of the index, and iterates over the cells locally. A query is
therefore shuffled once per shard and returns one candidate list from each, regardless of how many cells it probes.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    lit,
    percentile,
    pmod,
    posexplode,
    sequence,
    xxhash64,
)

from tillhouse.operators.joins import top_n_per_group
from tillhouse.session import materialize

MAX_CELLS = 4096
SAMPLE_PER_CELL = 32
KMEANS_ITERATIONS = 6
CALIBRATION_QUERIES = 512
# Approximate maximum number of vectors in a query block or an index shard.
TILE_ROWS = 1 << 18
# Maximum number of queries, and of candidates, that a task compares in one matrix multiplication.
PART_ROWS = 2048
# Similarities are quantized to integer multiples of 1 / SIMILARITY_SCALE.
SIMILARITY_SCALE = 1_000_000
# Upper bound on the rounding error of a single-precision cosine similarity.
SIMILARITY_TOLERANCE = 1e-4


def find_nearest_neighbours(
    queries: DataFrame, candidates: DataFrame, places: int, recall: float = 0.98
) -> DataFrame:
    """Return the top ``places`` candidates for each query (item, vector), as ``similar_item`` and ``similarity``.

    Enough cells are probed to reach the target ``recall`` and to fill every neighbour list.
    """
    num_cells = min(MAX_CELLS, math.isqrt(candidates.count()))
    if not num_cells:
        return _rank_neighbours(
            candidates.selectExpr("item", "item AS similar_item", "1D AS similarity"),
            places,
        )
    sample = (
        candidates.orderBy(xxhash64("item"))
        .limit(num_cells * SAMPLE_PER_CELL)
        .toArrow()["vector"]
    )
    centroids = _fit_centroids(np.stack(sample.to_numpy()), num_cells)
    indexed = materialize(_assign_cells(candidates, centroids, 1))
    cell_sizes = dict(indexed.groupBy("cell").count().collect())

    calibration_queries = materialize(
        queries.orderBy(F.hash("item"), "item").limit(CALIBRATION_QUERIES)
    )
    candidate_cells = indexed.select(col("item").alias("similar_item"), "cell")
    ground_truth = _search_cells(
        calibration_queries, indexed, centroids, num_cells, places
    ).join(candidate_cells, "similar_item")
    cell_ranks = _assign_cells(calibration_queries, centroids, num_cells)
    rank_at_recall = (
        ground_truth.join(cell_ranks, ["item", "cell"])
        .agg(percentile("rank", recall))
        .first()[0]
        or 0
    )
    min_candidate_counts = np.cumsum(
        sorted(cell_sizes.get(cell, 0) for cell in range(num_cells))
    )
    num_probes = min(
        num_cells,
        1
        + max(
            math.ceil(rank_at_recall),
            int(np.searchsorted(min_candidate_counts, places + 1)),
        ),
    )
    return _search_cells(queries, indexed, centroids, num_probes, places)


def _fit_centroids(sample: np.ndarray, count: int) -> np.ndarray:
    """Fit ``count`` centroids to the sample with spherical k-means."""
    centroids = sample[:count]
    for _ in range(KMEANS_ITERATIONS):
        sums = centroids.copy()
        for chunk in np.array_split(sample, SAMPLE_PER_CELL):
            np.add.at(sums, (chunk @ centroids.T).argmax(axis=1), chunk)
        centroids = sums / np.linalg.norm(sums, axis=1, keepdims=True).clip(1e-12)
    return centroids


def _assign_cells(vectors: DataFrame, centroids: np.ndarray, count: int) -> DataFrame:
    """Return one row for each vector and each of its ``count`` nearest cells, with the cell's zero-based ``rank``."""

    def add_nearest_cells(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in pa.table(batch).to_batches(PART_ROWS):
                cells = np.argsort(
                    -np.stack(chunk["vector"].to_numpy(False)) @ centroids.T,
                    kind="stable",
                )[:, :count]
                yield chunk.append_column("cells", pa.array(list(cells)))

    assigned = vectors.mapInArrow(
        add_nearest_cells, "item string, vector array<float>, cells array<long>"
    )
    return assigned.select("item", "vector", posexplode("cells").alias("rank", "cell"))


def _search_cells(
    queries: DataFrame,
    candidates: DataFrame,
    centroids: np.ndarray,
    num_probes: int,
    places: int,
) -> DataFrame:
    """Search each query's ``num_probes`` nearest cells, with one partition (tile) per query block and index shard."""
    query_count = queries.count()
    parallelism = queries.sparkSession.sparkContext.defaultParallelism
    num_shards = math.ceil(candidates.count() / TILE_ROWS)
    num_blocks = math.ceil(
        max(
            1,
            query_count / TILE_ROWS,
            min(parallelism / num_shards, query_count / PART_ROWS),
        )
    )
    grid = {"block": num_blocks, "shard": num_shards}

    def assign_tiles(df: DataFrame, hash_axis: str, replicate_axis: str) -> DataFrame:
        df = df.withColumn(
            replicate_axis, explode(sequence(lit(0), lit(grid[replicate_axis] - 1)))
        )
        df = df.withColumn(
            hash_axis, pmod(xxhash64("item"), lit(grid[hash_axis])).cast("int")
        )
        return df.select(
            "item",
            "vector",
            "cell",
            (col("block") * num_shards + col("shard")).alias("tile"),
        )

    tiled_queries = assign_tiles(
        queries.withColumn("cell", lit(None).cast("long")), "block", "shard"
    )
    tiles = tiled_queries.union(
        assign_tiles(candidates, "shard", "block")
    ).repartitionById(num_blocks * num_shards, "tile")
    search_tile = _make_tile_search(centroids, num_probes, places + 1)
    return _rank_neighbours(
        tiles.mapInArrow(
            search_tile, "item string, similar_item string, similarity double"
        ),
        places,
    )


def _make_tile_search(centroids: np.ndarray, num_probes: int, k: int) -> Callable:
    """Build a ``mapInArrow`` function that finds the top ``k`` candidates per query in a tile. Query rows have a null cell.

    Each match is packed into one integer: the high bits hold the similarity, offset to be positive, and the low 32 bits
    hold the candidate's index in descending item order.
    """

    def to_matrix(table: pa.Table) -> np.ndarray:
        return (
            table["vector"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(table), -1)
        )

    def find_top_matches(
        query_vectors: np.ndarray, cell_chunks: list[tuple[int, np.ndarray, np.ndarray]]
    ) -> np.ndarray:
        centroid_scores = query_vectors @ centroids.T
        is_probed = (
            centroid_scores
            >= np.partition(centroid_scores, -num_probes)[:, [-num_probes]]
        )
        is_nearest = centroid_scores == centroid_scores.max(axis=1, keepdims=True)
        top_matches = np.zeros((len(query_vectors), k), np.int64)
        thresholds = np.full(len(query_vectors), -2, np.float32)
        # Probe the nearest cell first to set a pruning threshold, so few later dot products are recomputed in double precision.
        for probe_mask in (is_nearest.T.copy(), (is_probed & ~is_nearest).T.copy()):
            for cell, candidate_ids, candidate_vectors in cell_chunks:
                rows = np.flatnonzero(probe_mask[cell])
                meets_threshold = (
                    candidate_vectors @ query_vectors[rows].T >= thresholds[rows]
                )
                rows = rows[meets_threshold.any(axis=0)]
                columns = meets_threshold.any(axis=1)
                if len(rows):
                    quantized = np.rint(
                        query_vectors[rows].astype(float)
                        @ candidate_vectors[columns].astype(float).T
                        * SIMILARITY_SCALE
                    )
                    matches = (
                        quantized.astype(np.int64) + 2 * SIMILARITY_SCALE << 32
                        | candidate_ids[columns]
                    )
                    top_matches[rows] = np.partition(
                        np.hstack([top_matches[rows], matches]), -k
                    )[:, -k:]
                    thresholds[rows] = (
                        (top_matches[rows, 0] >> 32) / SIMILARITY_SCALE
                        - 2
                        - SIMILARITY_TOLERANCE
                    )
        return top_matches

    def search_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split_batches = [
            (
                batch.filter(batch["cell"].is_null()),
                batch.filter(batch["cell"].is_valid()),
            )
            for batch in batches
        ]
        if not split_batches:
            return
        queries, candidates = map(pa.Table.from_batches, zip(*split_batches))
        split_batches.clear()
        if not len(candidates):
            return
        candidates = candidates.sort_by([("item", "descending")])
        items = candidates["item"]
        cells = candidates["cell"].to_numpy()
        ids_by_cell = (
            (cell, np.flatnonzero(cells == cell)) for cell in np.unique(cells)
        )
        id_chunks = (
            (cell, ids[offset : offset + PART_ROWS])
            for cell, ids in ids_by_cell
            for offset in range(0, len(ids), PART_ROWS)
        )
        cell_chunks = [
            (cell, candidate_ids, to_matrix(candidates.take(candidate_ids)))
            for cell, candidate_ids in id_chunks
        ]
        for start in range(0, len(queries), PART_ROWS):
            query_chunk = queries.slice(start, PART_ROWS)
            top_matches = find_top_matches(to_matrix(query_chunk), cell_chunks)
            rows = np.nonzero(top_matches)[0]
            matches = top_matches[top_matches > 0]
            pairs = {
                "item": query_chunk["item"].take(rows),
                "similar_item": items.take(matches & 0xFFFFFFFF),
            }
            yield from pa.table(
                pairs
                | {
                    "similarity": ((matches >> 32) - 2 * SIMILARITY_SCALE)
                    / SIMILARITY_SCALE
                }
            ).to_batches()

    return search_tile


def _rank_neighbours(scored: DataFrame, places: int) -> DataFrame:
    non_self_pairs = scored.filter(col("item") != col("similar_item"))
    top_neighbours = top_n_per_group(
        non_self_pairs, ["item"], [desc("similarity"), "similar_item"], places
    )
    return top_neighbours.select("item", "place", "similar_item", "similarity")
