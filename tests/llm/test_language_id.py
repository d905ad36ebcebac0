"""Test code lengths against a byte-by-byte reference coder, and predictions on edge-case rows."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, table
from tillhouse.llm.language_id import (
    CHUNK_BYTES,
    DistributedLanguageModel,
    fit_language_model,
    compute_gram_bits,
    identify_languages,
)

ORDER = 3
# Synthetic training sentences.
SAMPLES = {
    "de": [
        "Der schnelle Fuchs springt über den müden Hund.",
        "Wir gehen nach Hause, weil es schon spät ist.",
    ],
    "en": [
        "The quick fox jumps over the tired dog.",
        "We are going home, because the hour is late.",
        "the the",
    ],
}
TRAINING_ROWS = [
    (text, language) for language, texts in SAMPLES.items() for text in texts
]


def reference_code_length(training_texts: list[str], text: str) -> float:
    def extract_ngrams(sample: str) -> list[tuple[bytes, int]]:
        data = b"\xff" * ORDER + sample.encode()
        return [(data[i - ORDER : i], data[i]) for i in range(ORDER, len(data))]

    context_counts = defaultdict(Counter)
    for context, byte in (
        ngram for sample in training_texts for ngram in extract_ngrams(sample)
    ):
        for start in range(ORDER + 1):
            context_counts[context[start:]][byte] += 1
    bits = 0.0
    for context, byte in extract_ngrams(text):
        excluded = set()
        for counts in filter(
            None, (context_counts[context[start:]] for start in range(ORDER + 1))
        ):
            total = sum(
                count for symbol, count in counts.items() if symbol not in excluded
            ) + len(counts)
            bits -= math.log2((counts[byte] or len(counts)) / total)
            if byte in counts:
                break
            excluded |= set(counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


def fit_model(spark, rows, **kwargs):
    return fit_language_model(
        table(spark, rows, "text string, lang string"), ORDER, **kwargs
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit_model(
        spark, [*TRAINING_ROWS, (None, "xx"), ("", "yy"), ("no language", None)]
    )


def test_code_lengths_match_reference(model):
    texts = [*EDGE_CASE_TEXTS, "the fox is late", "über den Fuchs", *SAMPLES["en"]]
    expected = [
        [
            reference_code_length(training_texts, text or "")
            for training_texts in SAMPLES.values()
        ]
        for text in texts
    ]
    assert model.code_lengths(pa.array(texts)) == pytest.approx(np.array(expected))


@pytest.mark.parametrize("context", [b"the", b"qhe", b"qqe", b"qq#", b"\xff\xff\xff"])
def test_byte_probabilities_sum_to_one(model, context):
    ngrams = int.from_bytes(context) << 8 | np.arange(256)
    assert np.exp2(
        -compute_gram_bits(model.trees["en"], ngrams)
    ).sum() == pytest.approx(1)


def test_multi_chunk_text_is_fully_encoded(model):
    repeats = CHUNK_BYTES // 3
    once_bits, twice_bits, long_bits, next_bits = model.code_lengths(
        pa.array(["the dog " * count for count in (1, 2, repeats, 1)])
    )
    assert long_bits == pytest.approx(
        once_bits + (repeats - 1) * (twice_bits - once_bits)
    ) and next_bits == pytest.approx(once_bits)


def test_every_row_gets_a_language_or_und(spark, model):
    rows = [(1, "the hour")] * 2 + [
        (None, "weil der Hund"),
        (2, None),
        (3, ""),
        (4, "12 + 3 😀"),
        (5, "漢"),
    ]
    predictions = identify_languages(documents(spark, rows), model).collect()
    assert [row.lang_pred for row in predictions[:6]] == [
        "en",
        "en",
        "de",
        "und",
        "und",
        "und",
    ]
    assert predictions[6].lang_pred in SAMPLES
    assert all(
        row.score == 0 if row.lang_pred == "und" else 0.5 <= row.score <= 1
        for row in predictions
    )


def test_ties_are_broken_alphabetically(spark):
    tied_model = fit_model(spark, [("same words", "b"), ("same words", "a")])
    assert identify_languages(documents(spark, [(1, "same")]), tied_model).first()[
        1:3
    ] == ("a", 0.5)


@pytest.mark.parametrize("bound", [0, 30])
def test_model_above_broadcast_threshold_matches_reference(spark, bound):
    distributed_model = fit_model(spark, TRAINING_ROWS, broadcast_grams=bound)
    assert (
        isinstance(distributed_model, DistributedLanguageModel)
        and bound // 10 <= distributed_model.prices.size <= bound
    )

    texts = {
        None: "weil der Hund",
        **dict(
            enumerate(
                [*EDGE_CASE_TEXTS, "the fox is late", "über den Fuchs", "the the"]
            )
        ),
    }
    rows = [*texts.items(), (None, texts[None]), (4, texts[4])]
    encoded_rows = distributed_model.coded(documents(spark, rows)).collect()
    assert Counter(row.doc_id for row in encoded_rows) == Counter(
        doc_id for doc_id, _ in rows
    )
    for row in encoded_rows:
        expected = [
            reference_code_length(training_texts, texts[row.doc_id] or "")
            for training_texts in SAMPLES.values()
        ]
        assert row.lengths == pytest.approx(expected)
    assert identify_languages(documents(spark, []), distributed_model).isEmpty()


def test_handles_empty_tables(spark):
    empty_model = fit_model(spark, [])
    assert identify_languages(documents(spark, [(1, "text")]), empty_model).first()[
        1:
    ] == ("und", 0, None)
    assert identify_languages(documents(spark, []), empty_model).isEmpty()
