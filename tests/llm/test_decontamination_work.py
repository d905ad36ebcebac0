"""Test that the leak search skips work that cannot affect its result. All texts are synthetic."""

from __future__ import annotations

import math
import random
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import generate_zipf_words
from tests.llm.test_decontamination import compute_lcs_length
from tillhouse.llm import decontamination
from tillhouse.llm.decontamination import (
    HALF_PASSAGE_TERMS,
    HALVES_PER_BATCH,
    PADDING_SLOT,
    BenchmarkItem,
    LeakSearchConfig,
    split_passages,
)
from tillhouse.llm.texts import splitmix64, split_terms


def hash_integers(values) -> np.ndarray:
    return splitmix64(np.array(values, np.uint64))


def test_gram_product_sums_vectors_only_for_benchmark_terms(monkeypatch):
    rng = random.Random(0)
    fetch_sizes = []
    sum_sizes = []

    class ArraySpy(np.ndarray):
        def take(self, rows, **kwargs):
            fetch_sizes.append(rows.size)
            return np.asarray(self).take(rows, **kwargs)

    def sum_rows_spy(table, rows, original=decontamination._sum_rows):
        sum_sizes.append(rows.size)
        return original(table, rows)

    texts = [
        " ".join(generate_zipf_words(rng, length, 300))
        for length in (HALF_PASSAGE_TERMS * HALVES_PER_BATCH + 500, *range(40))
    ]
    passages = split_passages(
        split_terms(pa.array([*texts, "w1 " * 40, "unknown " * 40]))
    )
    slots = passages.slots()
    np_rng = np.random.default_rng(0)
    used_slots = np.unique(slots)[:-1]
    idf = np.append(np_rng.uniform(1, 2, PADDING_SLOT), 0).astype(np.float32)
    vocabulary = used_slots[::3]
    basis = np_rng.standard_normal((len(used_slots[::3]), 5))
    batch = decontamination._serialize_passages(passages, idf)
    batch = batch.append_column("weight", pa.array([0.5] * len(batch)))
    broadcast_value = decontamination._append_zero_row(basis).view(
        ArraySpy
    ), decontamination._map_slots_to_columns(vocabulary)

    monkeypatch.setattr(decontamination, "_sum_rows", sum_rows_spy)
    product = decontamination._compute_gram_product(
        iter([batch, batch[-1:]]), lambda: broadcast_value
    )

    counts = np.stack([(slots == slot).sum(axis=1) for slot in used_slots], axis=1)
    dense = (counts / np.linalg.norm(counts * idf[used_slots], axis=1, keepdims=True))[
        :, ::3
    ]
    assert product == pytest.approx(0.5 * dense.T @ dense @ basis, rel=1e-5, abs=1e-5)
    occurrences = np.isin(passages.halves, vocabulary).sum()
    assert occurrences <= sum(fetch_sizes) <= occurrences + HALF_PASSAGE_TERMS
    assert sum(sum_sizes) < 1.2 * occurrences


def test_verifies_only_candidates_with_enough_term_overlap(monkeypatch):
    item = BenchmarkItem(7, hash_integers(range(1, 21)), hash_integers([99]))
    verify_calls = []
    texts = [
        hash_integers([1, 2, *range(100 * row, 100 * row + 50)])
        for row in range(1, 300)
    ]
    texts += [item.terms, hash_integers([*range(1, 21, 2), 99])]
    candidates = [(row, 0, 0, 0, 0.5) for row in range(len(texts))]
    index = SimpleNamespace(
        items=[item], candidates=lambda *_: candidates, quotes=lambda _: []
    )

    def verify_spy(*args, original=decontamination._verify):
        verify_calls.append(args)
        return original(*args)

    monkeypatch.setattr(decontamination, "_verify", verify_spy)
    actual = list(
        decontamination._search_index(index, texts, None, None, LeakSearchConfig())
    )
    assert actual == [
        (len(texts) - 2, (7, 1.0, False, 0.5, 0)),
        (len(texts) - 1, (7, 0.5, True, 0.5, 0)),
    ]
    assert len(verify_calls) == 2


@pytest.mark.parametrize("is_quoted", [False, True])
def test_window_pruning_preserves_best_match(is_quoted):
    rng, config = random.Random(1), LeakSearchConfig()
    for _ in range(300):
        section, text = (
            rng.choices(range(1, 5), k=rng.randrange(1, limit)) for limit in (24, 34)
        )
        window_size, starts = math.ceil(len(section) * config.stretch), range(
            0, len(text), max(1, len(section) // 8)
        )
        best_lcs, best_start = max(
            (compute_lcs_length(text[start : start + window_size], section), start)
            for start in starts
        )
        is_leak = is_quoted or best_lcs >= max(
            config.min_terms, len(section) * config.min_overlap
        )
        actual = decontamination._verify(
            hash_integers(text),
            0,
            hash_integers(section),
            hash_integers([99]),
            config,
            is_quoted,
        )
        assert actual == (
            (best_lcs / len(section), False, best_start) if is_leak else None
        )
