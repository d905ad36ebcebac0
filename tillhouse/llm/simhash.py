"""Near-duplicate detection with SimHash, computing Hamming distances on bit planes.

Grouping reads each text once and never shuffles it. Documents with identical fingerprints are collapsed into one node
before any comparison, and each task emits a spanning forest of its edges rather than all matching pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, posexplode, struct

from tillhouse.llm.frames import (
    BatchIterator,
    document_join_condition,
    select_keyed_texts,
)
from tillhouse.llm.links import (
    collect_tile_members,
    union_components,
    assign_tiles,
    with_connected_components,
)
from tillhouse.llm.texts import (
    sum_by_group,
    counts_to_group_ids,
    places,
    slice_batches,
    chunk_ranges_by_size,
    split_words,
    get_utf8_buffers,
)
from tillhouse.operators.joins import skew_aware_join
from tillhouse.session import materialize

FINGERPRINT_BITS = 64
LANES = 64
HASH_SEED = 42
MAX_TABLES = 64
BLOCKS_PER_BATCH = 1 << 15
PLANES_BETWEEN_CHECKS = 8

_LANE_PREFIX_MASKS = np.array(
    [(1 << count) - 1 for count in range(LANES + 1)], np.uint64
)


def group_by_simhash(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    bucket_rows: int = 4096,
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``fingerprint`` (a long), ``component`` and ``component_id`` per input row.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``, and every such pair is found.
    ``component`` labels the connected component. ``component_id`` is its smallest ID, null only if all IDs are null.

    A fingerprint bit is set if it is set in more than half of the XXH64 hashes of the text's shingles, so a tie gives
    0. A text shorter than a shingle counts as one shingle. Null, empty and blank texts have fingerprint 0 and are
    compared as usual. Text is never truncated, duplicate rows are preserved, and empty input returns an empty result.
    """
    if shingle_words < 1 or not 0 <= max_distance < FINGERPRINT_BITS:
        raise ValueError(
            f"a shingle needs a word, and the distance must be from 0 to {FINGERPRINT_BITS - 1}"
        )
    fingerprint_fn = partial(_fingerprint_batches, shingle_words=shingle_words)
    fingerprints = materialize(
        select_keyed_texts(docs).mapInArrow(
            fingerprint_fn, "doc_id long, text_hash long, node long"
        )
    )
    nodes = materialize(
        fingerprints.groupBy("node").agg(F.min("doc_id").alias("lowest_id"))
    )

    masks = build_table_masks(nodes.count(), max_distance, bucket_rows)
    bucket_keys = array(*(col("node").bitwiseAND(lit(mask)) for mask in masks))
    entries = nodes.select("node", posexplode(bucket_keys).alias("table", "key"))
    tiles = collect_tile_members(
        assign_tiles(entries, ["table", "key"], bucket_rows)
    ).select("members")
    edges = materialize(
        tiles.mapInArrow(
            partial(_build_tile_edges, max_distance=max_distance),
            "node long, root long",
        )
    )

    groups = skew_aware_join(
        fingerprints, with_connected_components(nodes, edges), "node"
    )
    return groups.select(
        "doc_id",
        "text_hash",
        col("node").alias("fingerprint"),
        "component",
        "component_id",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Deduplicate to exactly one row per SimHash group, keeping the row with the smallest ID and all its columns.

    If several rows share that ID, or all IDs are null, a single row with the lowest text hash is kept.
    """
    groups = materialize(group_by_simhash(docs, shingle_words, max_distance))
    first = F.min(struct(col("doc_id").isNull(), "doc_id", "text_hash")).alias("first")
    duplicate_groups = materialize(
        groups.groupBy("component")
        .agg(first, F.count("*").alias("size"))
        .filter("size > 1")
    )
    is_first = col("doc_id").eqNullSafe(col("first.doc_id")) & (
        col("text_hash") == col("first.text_hash")
    )
    members = (
        groups.join(duplicate_groups, "component")
        .groupBy("doc_id", "text_hash", is_first.alias("is_first"))
        .count()
    )
    keys_to_drop = materialize(members.filter(~col("is_first") | (col("count") > 1)))
    deduplicated = docs.join(
        keys_to_drop, document_join_condition(docs, keys_to_drop), "left_anti"
    )

    # Exact duplicates of a group's first row share its join key, so the anti join drops them all. Restore one copy.
    keys_to_restore = keys_to_drop.filter("is_first").select("doc_id", "text_hash")
    if keys_to_restore.isEmpty():
        return deduplicated
    exact_duplicates = docs.join(
        keys_to_restore, document_join_condition(docs, keys_to_restore)
    ).groupBy(keys_to_restore["doc_id"], keys_to_restore["text_hash"])
    return deduplicated.union(
        exact_duplicates.agg(F.first(struct(docs["*"])).alias("row")).select("row.*")
    )


def compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """Compute the SimHash of each text as a signed 64-bit integer."""
    words, word_counts = split_words(texts)
    data, offsets = get_utf8_buffers(words)
    joined_words = np.insert(data, offsets[1:], ord(" ")).tobytes()
    word_starts = offsets + np.arange(len(offsets))

    shingle_widths = np.minimum(word_counts, shingle_words)
    shingle_counts = np.where(word_counts > 0, word_counts - shingle_widths + 1, 0)
    first_word = np.repeat(
        np.cumsum(word_counts) - word_counts, shingle_counts
    ) + places(shingle_counts)
    shingle_slices = map(
        slice,
        memoryview(word_starts[first_word]),
        memoryview(
            word_starts[first_word + np.repeat(shingle_widths, shingle_counts)] - 1
        ),
    )
    hashes = np.fromiter(
        map(
            xxhash.xxh64_intdigest,
            map(joined_words.__getitem__, shingle_slices),
            repeat(HASH_SEED),
        ),
        np.uint64,
    )

    fingerprints = np.zeros(len(shingle_counts), np.int64)
    for bit in range(FINGERPRINT_BITS):
        fingerprints |= (
            2 * sum_by_group(hashes.view(np.int64) >> bit & 1, shingle_counts)
            > shingle_counts
        ).astype(np.int64) << bit
    return fingerprints


def build_table_masks(
    node_count: int, max_distance: int, bucket_rows: int
) -> list[int]:
    """Build bit masks such that any two fingerprints within ``max_distance`` are equal under at least one mask.

    Bits are assigned round-robin to blocks. At most ``max_distance`` blocks can differ, so each way of excluding that
    many gives one mask. More blocks mean more hash tables with longer keys, which keeps bucket sizes near
    ``bucket_rows`` on larger corpora (Manku, Jain and Das Sarma, "Detecting near-duplicates for web crawling", 2007).
    """
    block_count = max_distance + 1
    while node_count > bucket_rows * 2 ** (
        FINGERPRINT_BITS * (1 - max_distance / block_count)
    ):
        if math.comb(block_count + 1, max_distance) > MAX_TABLES:
            break
        block_count += 1
    exclusions = combinations(range(block_count), max_distance)
    masks = [
        sum(
            1 << bit
            for bit in range(FINGERPRINT_BITS)
            if bit % block_count not in excluded
        )
        for excluded in exclusions
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def find_close_pairs(
    fingerprints: np.ndarray, starts: np.ndarray, stops: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs (i, j) within ``max_distance``, for every i and ``starts[i] <= j < stops[i]``.

    Fingerprints are bit-sliced: each word of plane b holds bit b of a block of 64 fingerprints, so one bitwise
    operation updates 64 Hamming distances.
    """
    padded = np.pad(fingerprints, (0, -len(fingerprints) % LANES))
    planes = [
        np.packbits(padded >> bit & 1, bitorder="little").view("<u8")
        for bit in range(FINGERPRINT_BITS)
    ]
    block_counts = np.where(
        stops > starts, (stops - 1) // LANES - starts // LANES + 1, 0
    )
    for begin, end in chunk_ranges_by_size(block_counts, BLOCKS_PER_BATCH):
        query_idx = begin + counts_to_group_ids(block_counts[begin:end])
        block_idx = starts[query_idx] // LANES + places(block_counts[begin:end])
        start_mask, stop_mask = (
            _LANE_PREFIX_MASKS[np.clip(bound[query_idx] - block_idx * LANES, 0, LANES)]
            for bound in (starts, stops)
        )
        active_idx, lane_masks = _filter_lanes_by_distance(
            planes,
            fingerprints[query_idx],
            block_idx,
            stop_mask & ~start_mask,
            max_distance,
        )
        match_idx, lane_idx = np.nonzero(
            np.unpackbits(lane_masks.view(np.uint8), bitorder="little").reshape(
                -1, LANES
            )
        )
        yield query_idx[active_idx[match_idx]], block_idx[
            active_idx[match_idx]
        ] * LANES + lane_idx


def _filter_lanes_by_distance(
    planes: list[np.ndarray],
    queries: np.ndarray,
    block_idx: np.ndarray,
    lane_masks: np.ndarray,
    max_distance: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each query with its block's active lanes. Return the indices and lane masks of comparisons that match.

    Each lane has a bit-sliced counter, one digit per word, initialized to overflow once ``max_distance`` is exceeded.
    A carry-save adder consumes two planes per step. A block is pruned once all its lanes have overflowed.
    """
    digit_count = max(1, max_distance.bit_length())
    initial_count = (1 << digit_count) - 1 - max_distance
    digits = [
        np.full(len(block_idx), _LANE_PREFIX_MASKS[LANES * (initial_count >> i & 1)])
        for i in range(digit_count)
    ]
    active_idx = np.arange(len(block_idx))
    for bit in range(0, FINGERPRINT_BITS, 2):
        diff_a, diff_b = (
            planes[b][block_idx] ^ (-(queries >> b & 1)).view(np.uint64)
            for b in (bit, bit + 1)
        )
        parity = diff_a ^ diff_b
        digits[0], carry = digits[0] ^ parity, diff_a & diff_b | digits[0] & parity
        for i in range(1, digit_count):
            digits[i], carry = digits[i] ^ carry, digits[i] & carry
        lane_masks = lane_masks & ~carry
        if (bit + 2) % PLANES_BETWEEN_CHECKS == 0:
            keep_idx = np.flatnonzero(lane_masks)
            active_idx, queries, block_idx, lane_masks, *digits = (
                x[keep_idx]
                for x in (active_idx, queries, block_idx, lane_masks, *digits)
            )
    return active_idx, lane_masks


def _fingerprint_batches(batches: BatchIterator, shingle_words: int) -> BatchIterator:
    for batch in slice_batches(batches):
        yield batch.drop_columns("text").append_column(
            "node", pa.array(compute_fingerprints(batch["text"], shingle_words))
        )


def _build_tile_edges(batches: BatchIterator, max_distance: int) -> BatchIterator:
    for batch in batches:
        tile_sizes = batch["members"].value_lengths().to_numpy()
        for begin, end in chunk_ranges_by_size(tile_sizes, BLOCKS_PER_BATCH):
            yield _build_spanning_edges(
                batch["members"][begin:end].flatten(),
                tile_sizes[begin:end],
                max_distance,
            )


def _build_spanning_edges(
    members: pa.StructArray, tile_sizes: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    """Given concatenated tiles, return an edge from each fingerprint to the smallest one in its connected component."""
    fingerprints = members.field("node").to_numpy()
    side = members.field("side").to_numpy()
    stops = np.repeat(np.cumsum(tile_sizes), tile_sizes)
    right_side_starts = stops - np.repeat(
        sum_by_group((side > 0).astype(np.int64), tile_sizes), tile_sizes
    )
    starts = np.select(
        [side == 0, side < 0], [np.arange(len(side)) + 1, right_side_starts], stops
    )

    nodes, node_idx = np.unique(fingerprints, return_inverse=True)
    roots = np.arange(len(nodes))
    for left_idx, right_idx in find_close_pairs(
        fingerprints, starts, stops, max_distance
    ):
        union_components(roots, node_idx[left_idx], node_idx[right_idx])
    return pa.record_batch({"node": nodes, "root": nodes[roots]}).filter(
        nodes != nodes[roots]
    )
