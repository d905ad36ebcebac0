"""Test latent-space leak detection against a brute-force longest common subsequence (LCS) search."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_zipf_words, table
from tillhouse.llm import decontamination
from tillhouse.llm.decontamination import (
    PADDING_SLOT,
    PASSAGE_TERMS,
    LeakSearchConfig,
    lcs_length,
    build_contamination_report,
    split_passages,
    drop_contaminated,
    find_leaks,
    randomized_svd,
)
from tillhouse.llm.texts import split_terms

BENCHMARK_SCHEMA = "item_id long, text string"
# A synthetic benchmark question.
QUESTION = "Which narrow river flows through the old capital of Velmora before reaching the northern sea near Kast bay"


def compute_lcs_length(text: list, item: list) -> int:
    return lcs_length(
        [sum(1 << pos for pos, x in enumerate(item) if x == term) for term in text],
        len(item),
    )


def contains_item(text: list[str], item: list[str], min_overlap: float) -> bool:
    if sum(map(set(text).__contains__, item)) < min_overlap * len(item):
        return False
    window_size = math.ceil(1.5 * len(item))
    return any(
        compute_lcs_length(text[start : start + window_size], item)
        >= min_overlap * len(item)
        for start in range(len(text))
    )


@settings(max_examples=200)
@given(
    st.lists(st.integers(0, 4), max_size=20), st.lists(st.integers(0, 4), max_size=70)
)
def test_bit_parallel_lcs_matches_dynamic_programming(text, item):
    dp = np.zeros((len(text) + 1, len(item) + 1), int)
    for i, j in np.ndindex(len(text), len(item)):
        dp[i + 1, j + 1] = max(
            dp[i, j] + (text[i] == item[j]), dp[i, j + 1], dp[i + 1, j]
        )
    assert compute_lcs_length(text, item) == dp[-1, -1]


def test_distributed_svd_matches_dense_svd(spark):
    rng = np.random.default_rng(0)
    slots = rng.integers(0, 4, (300, PASSAGE_TERMS)) + 4 * rng.integers(0, 8, (300, 1))
    weights = rng.random(300)
    idf = rng.uniform(1, 2, PADDING_SLOT + 1).astype(np.float32)
    dense = np.array([np.bincount(row, minlength=32) for row in slots]) * idf[:32]
    dense *= (np.sqrt(weights) / np.linalg.norm(dense, axis=1))[:, None]
    _, expected_values, expected_vectors = np.linalg.svd(dense[:, :28])

    passages_df = table(
        spark, list(zip(slots.tolist(), weights)), "slots array<int>, weight double"
    )
    actual_values, actual_vectors = randomized_svd(
        passages_df, np.arange(28), idf, 7, 1
    )
    assert actual_values == pytest.approx(expected_values[:7], rel=1e-3)
    assert np.abs(expected_vectors[:7] @ actual_vectors).diagonal() == pytest.approx(
        1, abs=1e-2
    )


@pytest.mark.parametrize(
    "search",
    [LeakSearchConfig(), LeakSearchConfig(rank=48, block_bytes=20_000)],
    ids=["default", "two small blocks"],
)
def test_detects_copies_and_paraphrases_without_false_positives(spark, search):
    rng = random.Random(3)
    items = [
        generate_zipf_words(rng, rng.randrange(12, 70), 50_000) for _ in range(150)
    ]
    texts = [
        generate_zipf_words(rng, rng.randrange(0, 150), 50_000) for _ in range(400)
    ]
    for i, item in enumerate(items[:100]):
        leak = [word if i < 40 or rng.random() < 0.8 else "reworded" for word in item]
        pos = rng.randrange(len(texts[i]) + 1)
        texts[i][pos:pos] = leak

    docs = documents(spark, enumerate(map(" ".join, texts)))
    leaks = find_leaks(
        docs,
        table(spark, list(enumerate(map(" ".join, items))), BENCHMARK_SCHEMA),
        search,
    ).collect()
    actual = {(row.doc_id, row.item_id) for row in leaks}
    expected = {
        (d, i)
        for d, i in np.ndindex(len(texts), len(items))
        if contains_item(texts[d], items[i], search.min_overlap)
    }
    assert {(i, i) for i in range(40)} <= actual
    assert len(actual & expected) >= 0.95 * len(expected) > 80
    assert all(doc_id == item_id for doc_id, item_id in actual)


def test_loose_paraphrase_is_flagged_only_when_answer_is_present(spark):
    paraphrase = (
        "Tell me which small stream runs through the ancient capital of Velmora"
    )
    paraphrase += " ahead of reaching the northern ocean near Kast port."
    benchmark = table(
        spark, [(1, QUESTION, "the Issel")], f"{BENCHMARK_SCHEMA}, answer string"
    )
    docs = documents(
        spark,
        [
            (1, f"{paraphrase} It is the Issel."),
            (2, f"{paraphrase} Nobody knows."),
            (3, "The Issel."),
        ],
    )
    leaks = find_leaks(docs, benchmark, LeakSearchConfig(min_overlap=0.8)).collect()
    assert [(row.doc_id, row.overlap, row.has_answer) for row in leaks] == [
        (1, 11 / 18, True)
    ]


def test_detects_excerpt_from_any_position_in_long_item(spark):
    rng = random.Random(4)
    items = [generate_zipf_words(rng, 600, 50_000) for _ in range(10)]
    texts = [generate_zipf_words(rng, 300, 50_000) for _ in range(120)]
    for i in range(60):
        start, pos = i * 545 // 59, rng.randrange(300)
        texts[i][pos:pos] = items[i % 10][start : start + 55]
        texts[60 + i][pos:pos] = items[i % 10][start : start + 5]

    docs = documents(spark, enumerate(map(" ".join, texts)))
    leaks = find_leaks(
        docs, table(spark, list(enumerate(map(" ".join, items))), BENCHMARK_SCHEMA)
    ).collect()
    assert sorted((row.doc_id, row.item_id) for row in leaks) == [
        (i, i % 10) for i in range(60)
    ]


def test_detects_long_verbatim_match_regardless_of_overlap_ratio(spark):
    rng = random.Random(6)
    items = [generate_zipf_words(rng, length, 50_000) for length in (59, 600) * 5]
    texts, expected = [], []
    for length in (12, 13, *range(15, 47)):
        for item_id, item in enumerate(items):
            start = rng.choice(
                [0, rng.randrange(len(item) - length), len(item) - length]
            )
            expected += [(len(texts), item_id)] * (length >= LeakSearchConfig.run_terms)
            prefix, suffix = (
                generate_zipf_words(rng, rng.randrange(100), 50_000) for _ in range(2)
            )
            texts.append(
                [*prefix, "quote", *item[start : start + length], "unquote", *suffix]
            )
    # A verbatim match must not span document boundaries.
    texts += [items[1][100:110], items[1][110:120]]

    docs = documents(spark, enumerate(map(" ".join, texts)))
    leaks = find_leaks(
        docs, table(spark, list(enumerate(map(" ".join, items))), BENCHMARK_SCHEMA)
    ).collect()
    assert sorted((row.doc_id, row.item_id) for row in leaks) == expected
    assert all(
        row.overlap >= LeakSearchConfig.run_terms / LeakSearchConfig.section_terms
        and -1 <= row.cosine <= 1
        for row in leaks
    )


def test_handles_edge_case_rows(spark):
    long_text = " ".join(generate_zipf_words(random.Random(0), 300_000))
    clean_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "clean"),
        (20, "the same id as a leak"),
        (21, long_text),
    ]
    contaminated_rows = [(20, QUESTION.upper())] * 2 + [
        (None, QUESTION.replace(" ", ",\n")),
        (22, f"{long_text} {QUESTION}"),
    ]
    docs = documents(spark, clean_rows + contaminated_rows)
    benchmark = table(
        spark,
        [
            (1, QUESTION),
            (1, QUESTION),
            (None, QUESTION),
            (2, None),
            (3, ""),
            (4, "one"),
        ],
        BENCHMARK_SCHEMA,
    )

    report = build_contamination_report(docs, benchmark).collect()
    assert Counter(
        (row.doc_id, row.contaminated, row.item_id) for row in report
    ) == Counter(
        [(doc_id, False, None) for doc_id, _ in clean_rows]
        + [(doc_id, True, 1) for doc_id, _ in contaminated_rows]
    )
    assert Counter(drop_contaminated(docs, benchmark).collect()) == Counter(
        documents(spark, clean_rows).collect()
    )


@pytest.mark.parametrize(
    "scan_bytes", [LeakSearchConfig.scan_bytes, 1], ids=["one scan", "a scan per block"]
)
def test_blocks_share_one_scan_without_join_unless_scan_bytes_is_exceeded(
    spark, scan_bytes
):
    rng = random.Random(5)
    texts = [" ".join(generate_zipf_words(rng, 40, 50_000)) for _ in range(24)]
    config = LeakSearchConfig(
        block_bytes=len("".join(texts[:8])), scan_bytes=scan_bytes, power_iterations=0
    )
    docs = documents(
        spark,
        [
            *enumerate(texts),
            (0, texts[0]),
            *((None, text) for text in texts),
            (30, None),
        ],
    )
    clean_df = drop_contaminated(
        docs, table(spark, list(enumerate(texts[:12])), BENCHMARK_SCHEMA), config
    )

    plan = clean_df._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1 and ("Join" in plan) == (scan_bytes == 1)
    assert clean_df.dtypes == docs.dtypes
    assert Counter(row.text for row in clean_df.collect()) == Counter(
        [*texts[12:] * 2, None]
    )


def test_handles_empty_tables(spark):
    assert build_contamination_report(
        documents(spark, []), table(spark, [(1, QUESTION)], BENCHMARK_SCHEMA)
    ).isEmpty()
    assert (
        drop_contaminated(
            documents(spark, [(1, QUESTION)]), table(spark, [], BENCHMARK_SCHEMA)
        ).count()
        == 1
    )


def test_svd_uses_every_passage_of_large_corpus(spark, monkeypatch):
    rng = random.Random(7)
    words = [*QUESTION.split(), "other", "words"]
    texts = [
        " ".join(rng.choices(words, k=length)) for length in (400_000, *range(100))
    ]
    svd_calls = []

    def svd_spy(passages, vocabulary, idf, *args):
        svd_calls.append(
            (vocabulary, idf, randomized_svd(passages, vocabulary, idf, *args))
        )
        return svd_calls[-1][-1]

    monkeypatch.setattr(decontamination, "randomized_svd", svd_spy)
    build_contamination_report(
        documents(spark, enumerate(texts)),
        table(spark, [(1, QUESTION)], BENCHMARK_SCHEMA),
    )
    [(vocabulary, idf, (singular_values, _))] = svd_calls

    slots = split_passages(split_terms(pa.array([QUESTION, *texts]))).slots()
    used_slots = np.unique(slots)
    dense = np.stack(
        [(slots == slot).sum(axis=1) * float(idf[slot]) for slot in used_slots], axis=1
    )
    dense /= np.linalg.norm(dense, axis=1, keepdims=True)
    dense[1:] /= math.sqrt(len(dense) - 1)
    assert len(dense) > 25_000
    assert singular_values == pytest.approx(
        np.linalg.svd(dense[:, np.isin(used_slots, vocabulary)], compute_uv=False),
        rel=1e-4,
    )
