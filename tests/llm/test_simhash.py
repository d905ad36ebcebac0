"""Test SimHash grouping against a brute-force reference."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    reference_connected_components,
    documents,
    generate_zipf_words,
    tokenize_words,
)
from tillhouse.llm.simhash import (
    find_close_pairs,
    drop_near_duplicates,
    group_by_simhash,
    build_table_masks,
)


def reference_fingerprint(text: str | None, width: int) -> int:
    words = tokenize_words(text)
    shingles = [
        " ".join(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        (2 * sum(shingle_hash >> bit & 1 for shingle_hash in hashes) > len(hashes))
        << bit
        for bit in range(64)
    )


@pytest.mark.parametrize(("width", "distance", "part_rows"), [(3, 3, 4096), (2, 6, 4)])
def test_groups_match_brute_force_reference(spark, width, distance, part_rows):
    rng = random.Random(1)
    texts = [*EDGE_CASE_TEXTS, " ".join(generate_zipf_words(random.Random(0), 70_000))]
    for _ in range(6):
        words = generate_zipf_words(rng, 400)
        for _ in range(30):
            words[rng.randrange(len(words))] = "edited"
            texts.append(" ".join(words))
    rows = list(zip(rng.sample(range(-50, 1000), len(texts)), texts))
    fingerprints = {doc_id: reference_fingerprint(text, width) for doc_id, text in rows}
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= distance
    ]
    component_ids = reference_connected_components(list(fingerprints), edges)
    assert any(fingerprints[a] != fingerprints[b] for a, b in edges)

    actual = group_by_simhash(
        documents(spark, rows + rows[:4]), width, distance, part_rows
    ).collect()
    assert Counter(
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in actual
    ) == Counter(
        (doc_id, fingerprints[doc_id], component_ids[doc_id])
        for doc_id, _ in rows + rows[:4]
    )


@pytest.mark.parametrize("distance", [0, 1, 3, 4, 9])
def test_bit_sliced_hamming_distances_are_exact(distance):
    rng = np.random.default_rng(distance)
    bit_flips = np.bitwise_or.reduce(
        1 << rng.integers(0, 64, (300, 6)) * (rng.random((300, 6)) < 0.4), axis=1
    )
    fingerprints = rng.integers(-(2**63), 2**63, 3)[rng.integers(0, 3, 300)] ^ bit_flips
    starts, stops = rng.integers(0, 301, (2, 300))
    actual = [
        pair
        for pairs in find_close_pairs(fingerprints, starts, stops, distance)
        for pair in zip(*pairs)
    ]
    is_close = (
        np.bitwise_count((fingerprints[:, None] ^ fingerprints).view(np.uint64))
        <= distance
    )
    assert sorted(actual) == [
        (i, j) for i in range(300) for j in range(starts[i], stops[i]) if is_close[i, j]
    ]


@pytest.mark.parametrize("node_count", [10, 10**10, 10**13])
def test_table_masks_tolerate_any_three_bit_flips(node_count):
    masks = build_table_masks(node_count, 3, 4096)
    for bits in combinations(range(64), 3):
        assert any(not mask & sum(1 << bit for bit in bits) for mask in masks)
    assert node_count / 2 ** min((mask % 2**64).bit_count() for mask in masks) < 16_384


def test_deduplication_keeps_one_row_per_group_and_preserves_schema(spark):
    text_a, text_b, text_c, text_d = (
        " ".join(generate_zipf_words(random.Random(seed), 50)) for seed in range(4)
    )
    rows = [
        (5, text_a),
        (3, text_a.upper()),
        (None, text_a),
        (7, text_b),
        (7, text_b),
        (None, text_c),
        (None, text_c),
    ]
    rows += [(8, None), (9, ""), (10, text_d), (10, "the same id with another text")]
    docs_df = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.schema.simpleString() == docs_df.schema.simpleString()
    assert Counter(
        (row.doc_id, row.text) for row in deduplicated_df.collect()
    ) == Counter(rows[i] for i in (1, 3, 5, 7, 9, 10))


def test_skips_aggregation_when_only_dropped_rows_have_exact_duplicates(spark):
    deduplicated_df = drop_near_duplicates(
        documents(
            spark, [(1, "a b c d"), (2, "A B C D"), (2, "A B C D"), (3, "e f g h")]
        )
    )
    assert (
        "Aggregate"
        not in deduplicated_df._jdf.queryExecution().optimizedPlan().toString()
    )
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [1, 3]


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()
