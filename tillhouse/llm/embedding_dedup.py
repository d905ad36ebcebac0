"""Find near-duplicate embeddings: generate candidates from binary codes, then verify by exact cosine similarity.

The codes come from iterative quantisation (Gong and Lazebnik, "Iterative quantization: a procrustean approach to
learning binary codes", 2011). Each of several hash tables is keyed by a subset of the code bits. Only codes are
shuffled into the tables; a vector is joined back only to the few tiles in which it has a candidate match. Pairs never
leave a task: each tile emits only a neighbour count per vector and a spanning forest.

Very large clusters of near-duplicates are detected from a sample. By the triangle inequality, all vectors within half
the threshold angle of a cluster's centre match each other, so they form a *clique*, whose pairs are counted but never
compared.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    exists,
    forall,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    struct,
    when,
    xxhash64,
)

from tillhouse.llm.frames import BatchIterator, bounded_sample, broadcast_value
from tillhouse.llm.links import (
    collect_tile_members,
    union_components,
    assign_tiles,
    with_connected_components,
)
from tillhouse.llm.texts import to_list_array, counts_to_group_ids, places
from tillhouse.operators.joins import skew_aware_join
from tillhouse.session import materialize

CODE_WORDS = 2
CODE_BITS = 64 * CODE_WORDS
ROTATION_ITERATIONS = 30
MIN_KEY_BITS = 8
BUCKET_ROWS = 32
MAX_TABLES = 96
NUM_TRIAL_PAIRS = 8192
RADIUS_MARGIN = 4
# Minimum number of sampled vectors for a cluster to be treated as a clique.
MIN_CLIQUE_SAMPLES = 8
ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Quantiser:
    """Binary encoder: subtracts ``centre`` from a unit vector, projects it onto ``directions`` and keeps the signs."""

    centre: np.ndarray
    directions: np.ndarray

    def codes(self, unit_vectors: np.ndarray) -> np.ndarray:
        return _pack_bits((unit_vectors - self.centre) @ self.directions > 0)


@dataclass(frozen=True)
class HammingTables:
    """LSH tables: two codes are candidates if they match under any of ``masks`` within Hamming distance ``radius``."""

    masks: np.ndarray
    radius: int

    def candidates(
        self, table: int, left_codes: np.ndarray, right_codes: np.ndarray
    ) -> np.ndarray:
        """Return a boolean matrix of the candidate pairs in a bucket, excluding pairs found by an earlier table."""
        distances = sum(
            np.bitwise_count(left_codes[:, None, word] ^ right_codes[:, word])
            for word in range(CODE_WORDS)
        )
        is_new = distances <= self.radius
        for mask in self.masks[:table]:
            if not is_new.any():
                break
            left_keys, right_keys = left_codes & mask, right_codes & mask
            is_new &= np.logical_or.reduce(
                [
                    left_keys[:, None, word] != right_keys[:, word]
                    for word in range(CODE_WORDS)
                ]
            )
        return is_new


def group_similar_embeddings(
    vectors: DataFrame,
    threshold: float = 0.93,
    recall: float = 0.998,
    sample_size: int = 8192,
    part_rows: int = 1024,
) -> DataFrame:
    """Cluster rows (vec_id, embedding, label) that share a label and have cosine similarity of at least ``threshold``.

    Returns one row per input row with ``vec_id``, ``n_links`` (the number of other rows it matches directly),
    ``component_id`` (the smallest id in its connected component) and ``kept`` (whether that id is its own). Matches
    are verified in double precision, so there are no false positives. The quantiser is fitted on at most
    ``sample_size`` vectors, and the tables are sized to reach ``recall`` for pairs exactly at the threshold. Recall is
    higher for more similar pairs, and exact duplicates are always found.

    A row matches nothing if its label is null, or its vector is null, empty, zero or has a null or non-finite element.
    Vectors of different dimensions never match. Duplicate rows match each other. A null id is never chosen as a
    component id, and empty input produces empty output.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    is_float32 = vectors.schema["embedding"].dataType.simpleString() == "array<float>"
    embedding = col("embedding").cast("array<float>" if is_float32 else "array<double>")
    rows = vectors.select(
        col("vec_id").cast("long"), embedding.alias("embedding"), "label"
    )
    is_valid = forall("embedding", lambda x: F.abs(x) < math.inf) & exists(
        "embedding", lambda x: x != 0
    )
    content_hash = struct(
        *(
            xxhash64(lit(salt), "label", "embedding").alias(salt)
            for salt in ("high", "low")
        )
    )
    rows = rows.withColumn(
        "content", when(is_valid & col("label").isNotNull(), content_hash)
    )
    valid_rows = rows.filter(col("content").isNotNull())

    nodes = valid_rows.groupBy("content", "label", "embedding").agg(
        F.min("vec_id").alias("lowest_id"), count("*").alias("copies")
    )
    nodes = materialize(nodes.withColumn("node", monotonically_increasing_id()))
    edges = materialize(_build_edges(nodes, threshold, recall, sample_size, part_rows))
    neighbour_counts = edges.groupBy("node").agg(F.sum("partners").alias("partners"))
    components = with_connected_components(
        nodes.drop("label", "embedding"), edges.drop("partners")
    ).join(neighbour_counts, "node", "left")

    n_links = col("copies") - 1 + coalesce("partners", lit(0))
    clustered_rows = valid_rows.join(components, "content").select(
        "vec_id", n_links.alias("n_links"), "component_id"
    )
    invalid_rows = rows.filter(col("content").isNull()).select(
        "vec_id", lit(0), "vec_id"
    )
    return clustered_rows.union(invalid_rows).withColumn(
        "kept", col("vec_id").eqNullSafe(col("component_id"))
    )


def fit_quantiser(unit_vectors: np.ndarray, rng: np.random.Generator) -> Quantiser:
    """Fit a rotation of the principal components that minimises the error of quantising unit vectors to signs.

    The rotation equalises the variance, which balances the bits. If the vectors have fewer dimensions than a code has
    bits, several rotations are fitted from different random initialisations.
    """
    centre = unit_vectors.mean(axis=0)
    components = np.linalg.eigh((unit_vectors - centre).T @ (unit_vectors - centre))[1][
        :, -CODE_BITS:
    ]
    projected = (unit_vectors - centre) @ components
    num_components = components.shape[1]
    rotations = []
    for _ in range(math.ceil(CODE_BITS / num_components)):
        rotation = np.linalg.qr(rng.standard_normal((num_components, num_components)))[
            0
        ]
        for _ in range(ROTATION_ITERATIONS):
            # Regularise towards the previous rotation to stabilise directions that the sample leaves unconstrained.
            u, _, vt = np.linalg.svd(
                projected.T @ np.sign(projected @ rotation) + 1e-6 * rotation
            )
            rotation = u @ vt
        rotations.append(rotation)
    return Quantiser(centre, components @ np.hstack(rotations)[:, :CODE_BITS])


def plan_hamming_tables(
    code_diffs: np.ndarray, key_bits: int, recall: float, rng: np.random.Generator
) -> HammingTables:
    """Choose the fewest hash tables, with keys of up to ``key_bits`` bits, that reach ``recall`` on the trial pairs.

    ``code_diffs`` holds the XOR of each pair's codes. Keys are disjoint subsets of the code bits; once all bits are
    used, further keys are drawn from a new permutation.
    """
    radius = int(np.bitwise_count(code_diffs).sum(axis=1).max()) + RADIUS_MARGIN
    for num_bits in range(key_bits, 0, -1):
        permutations = [
            rng.permutation(CODE_BITS)[: CODE_BITS // num_bits * num_bits]
            for _ in range(MAX_TABLES)
        ]
        key_positions = np.concatenate(permutations).reshape(-1, num_bits)[:MAX_TABLES]
        masks = _pack_bits(
            (key_positions[:, :, None] == np.arange(CODE_BITS)).any(axis=1)
        )
        cumulative_recall = np.logical_or.accumulate(
            [~(code_diffs & mask).any(axis=1) for mask in masks]
        ).mean(axis=1)
        if cumulative_recall[-1] >= recall:
            return HammingTables(
                masks[: np.argmax(cumulative_recall >= recall) + 1], radius
            )
    return HammingTables(np.zeros((1, CODE_WORDS), np.uint64), radius)


def find_clique_centres(unit_vectors: np.ndarray, threshold: float) -> np.ndarray:
    """Return the normalised centroids of the dense clusters in a sample of unit vectors, largest cluster first."""
    neighbour_counts = np.concatenate(
        [
            (chunk @ unit_vectors.T >= threshold).sum(axis=1)
            for chunk in np.array_split(unit_vectors, 16)
        ]
    )
    is_available = neighbour_counts >= MIN_CLIQUE_SAMPLES
    centres = []
    for leader in np.argsort(-neighbour_counts, kind="stable"):
        if is_available[leader]:
            is_member = is_available & (
                unit_vectors @ unit_vectors[leader] >= threshold
            )
            if is_member.sum() >= MIN_CLIQUE_SAMPLES:
                centres.append(unit_vectors[is_member].mean(axis=0))
                is_available &= ~is_member
    return _l2_normalize(np.reshape(centres, (-1, unit_vectors.shape[1])))


def _build_edges(
    nodes: DataFrame, threshold: float, recall: float, sample_size: int, part_rows: int
) -> DataFrame:
    """Return edges (node, root, partners) connecting matching nodes.

    Summing ``partners`` per node gives the number of rows it matches in other nodes.
    """
    nodes = nodes.withColumn("width", size("embedding"))
    largest_group = (
        nodes.groupBy("label", "width")
        .count()
        .agg(F.max(struct("count", "width")))
        .first()[0]
    )
    if largest_group is None:
        return nodes.select(
            "node", col("node").alias("root"), col("copies").alias("partners")
        )
    sample = (
        bounded_sample(nodes, sample_size, "content")
        .select("embedding")
        .toArrow()["embedding"]
    )
    sample = _fold_to_unit_vectors(sample.combine_chunks(), largest_group["width"])
    key_bits = max(
        MIN_KEY_BITS, math.ceil(math.log2(largest_group["count"] / BUCKET_ROWS))
    )
    quantiser, tables = _fit_index(sample, threshold, recall, key_bits)

    load = broadcast_value(
        nodes.sparkSession, (quantiser, find_clique_centres(sample, threshold))
    )
    inputs = nodes.select("node", "copies", "label", "width", "embedding")
    code_columns = {
        "code": lit(None).cast("array<long>"),
        "clique": lit(None).cast("long"),
    }
    encode = partial(_encode_embeddings, load=load, threshold=threshold)
    encoded = materialize(
        inputs.mapInArrow(
            encode, inputs.drop("embedding").withColumns(code_columns).schema
        )
    )

    masks = array(
        *(
            lit(mask).cast("array<long>")
            for mask in tables.masks.view(np.int64).tolist()
        )
    )
    bucket_key = array(
        *(col("code")[word].bitwiseAND(col("mask")[word]) for word in range(CODE_WORDS))
    )
    entries = encoded.select("*", posexplode(masks).alias("table", "mask")).withColumn(
        "key", bucket_key
    )
    entries = assign_tiles(
        entries, ["label", "width", "table", "key"], part_rows, "clique"
    )
    entries = entries.select("tile", "side", "node", *code_columns)

    candidates = collect_tile_members(entries).mapInArrow(
        partial(_filter_candidate_members, tables=tables), entries.schema.toNullable()
    )
    tiles = collect_tile_members(
        materialize(candidates).join(
            nodes.select("node", "copies", "embedding"), "node"
        )
    )
    rerank = partial(_rerank_candidates, tables=tables, threshold=threshold)
    return tiles.mapInArrow(rerank, "node long, root long, partners long").union(
        _build_clique_edges(encoded)
    )


def _fit_index(
    sample: np.ndarray, threshold: float, recall: float, key_bits: int
) -> tuple[Quantiser, HammingTables]:
    """Fit the quantiser on half of the sample and tune the hash tables on the held-out half.

    The rotation pushes its training vectors away from bit boundaries, so tuning on them would overestimate recall.
    """
    rng = np.random.default_rng(0)
    train_size = len(sample) // 2
    quantiser = fit_quantiser(sample[: max(1, train_size)], rng)
    anchors = rng.choice(sample[train_size:], NUM_TRIAL_PAIRS)
    rotated = _rotate_towards(anchors, rng.choice(sample, NUM_TRIAL_PAIRS), threshold)
    return quantiser, plan_hamming_tables(
        quantiser.codes(anchors) ^ quantiser.codes(rotated), key_bits, recall, rng
    )


def _build_clique_edges(encoded: DataFrame) -> DataFrame:
    members = encoded.dropna(subset="clique")
    clique_keys = ["label", "width", "clique"]
    totals = members.groupBy(*clique_keys).agg(
        F.min("node").alias("root"), F.sum("copies").alias("total")
    )
    return skew_aware_join(members, totals, clique_keys).select(
        "node", "root", col("total") - col("copies")
    )


def _encode_embeddings(
    batches: BatchIterator,
    load: Callable[[], tuple[Quantiser, np.ndarray]],
    threshold: float,
) -> BatchIterator:
    quantiser, centres = load()
    dim = centres.shape[1]
    half_angle_cosine = math.sqrt((1 + threshold) / 2)
    for batch in batches:
        unit_vectors = _fold_to_unit_vectors(batch["embedding"], dim)
        codes = to_list_array(
            quantiser.codes(unit_vectors).view(np.int64).ravel(),
            np.full(len(unit_vectors), CODE_WORDS),
        )
        is_near_centre = (
            unit_vectors @ centres.T >= half_angle_cosine + ROUNDING_TOLERANCE
        )
        is_member = is_near_centre.any(axis=1) & (
            batch["embedding"].value_lengths().to_numpy() == dim
        )
        clique_ids = pa.array(
            np.column_stack([is_near_centre, ~is_member]).argmax(axis=1),
            mask=~is_member,
        )
        yield batch.drop_columns("embedding").append_column(
            "code", codes
        ).append_column("clique", clique_ids)


def _iter_tile_candidates(
    batch: pa.RecordBatch, tables: HammingTables
) -> Iterator[tuple[slice, slice, np.ndarray]]:
    """Yield (left slice, right slice, pair mask) for each tile with candidates. Slices index the flattened members."""
    members = batch["members"].flatten()
    sides = members.field("side").to_numpy()
    clique_ids = members.field("clique").fill_null(-1).to_numpy()
    codes = (
        members.field("code")
        .flatten()
        .to_numpy()
        .view(np.uint64)
        .reshape(-1, CODE_WORDS)
    )
    stops = np.cumsum(batch["members"].value_lengths()).tolist()
    for table, start, stop in zip(
        batch["tile"].field("table").to_pylist(), [0, *stops], stops
    ):
        split = start + int((sides[start:stop] < 0).sum())
        left, right = (
            (slice(start, split), slice(split, stop))
            if sides[start]
            else (slice(start, stop),) * 2
        )
        pair_mask = tables.candidates(table, codes[left], codes[right])
        pair_mask &= (clique_ids[left, None] != clique_ids[right]) | (
            clique_ids[right] < 0
        )
        if left == right:
            pair_mask = np.triu(pair_mask, 1)
        if pair_mask.any():
            yield left, right, pair_mask


def _filter_candidate_members(
    batches: BatchIterator, tables: HammingTables
) -> BatchIterator:
    """Keep only the tile members that belong to at least one candidate pair."""
    for batch in batches:
        members = batch["members"].flatten()
        is_candidate = np.zeros(len(members), bool)
        for left, right, pair_mask in _iter_tile_candidates(batch, tables):
            is_candidate[left] |= pair_mask.any(axis=1)
            is_candidate[right] |= pair_mask.any(axis=0)
        tiles = batch["tile"].take(
            counts_to_group_ids(batch["members"].value_lengths().to_numpy())[
                is_candidate
            ]
        )
        yield pa.RecordBatch.from_struct_array(members.filter(is_candidate)).add_column(
            0, "tile", tiles
        )


def _rerank_candidates(
    batches: BatchIterator, tables: HammingTables, threshold: float
) -> BatchIterator:
    for batch in batches:
        members = batch["members"].flatten()
        embeddings, copies = (
            members.field("embedding"),
            members.field("copies").to_numpy(),
        )
        nodes, node_indices = np.unique(
            members.field("node").to_numpy(), return_inverse=True
        )
        roots = np.arange(len(nodes))
        neighbour_counts = np.zeros(len(nodes), np.int64)
        for left, right, pair_mask in _iter_tile_candidates(batch, tables):
            left_vectors, right_vectors = (
                _fold_to_unit_vectors(embeddings[side], len(embeddings[side.start]))
                for side in (left, right)
            )
            pair_mask &= left_vectors @ right_vectors.T >= threshold
            neighbour_counts[node_indices[left]] += pair_mask @ copies[right]
            neighbour_counts[node_indices[right]] += copies[left] @ pair_mask
            rows, columns = np.nonzero(pair_mask)
            union_components(
                roots, node_indices[left][rows], node_indices[right][columns]
            )
        yield pa.record_batch(
            {"node": nodes, "root": nodes[roots], "partners": neighbour_counts}
        ).filter(neighbour_counts > 0)


def _fold_to_unit_vectors(embeddings: pa.ListArray, dim: int) -> np.ndarray:
    """Return float64 unit vectors of dimension ``dim``, folding longer vectors by summing and zero-padding shorter ones."""
    sizes = embeddings.value_lengths().to_numpy()
    values = embeddings.flatten().to_numpy().astype(np.float64)
    if (sizes != dim).any():
        values = np.bincount(
            counts_to_group_ids(sizes) * dim + places(sizes) % dim,
            values,
            len(sizes) * dim,
        )
    return _l2_normalize(values.reshape(-1, dim))


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale vectors to unit length. Prescaling by a power of two is exact and avoids overflow or underflow in the norm."""
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True).clip(0.5)


def _rotate_towards(
    anchors: np.ndarray, targets: np.ndarray, cosine: float
) -> np.ndarray:
    """Rotate each anchor towards its target until its similarity to the original is ``cosine`` or it reaches the target."""
    similarity = (anchors * targets).sum(axis=1, keepdims=True)
    rotated = cosine * anchors + math.sqrt(1 - cosine**2) * _l2_normalize(
        targets - similarity * anchors
    )
    return np.where(similarity >= cosine, targets, rotated)


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(np.packbits(bits, axis=1)).view(np.uint64)
