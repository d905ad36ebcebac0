"""Test the class-based bigram model against reference counts computed in plain Python."""

from __future__ import annotations

import math
import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, tokenize_words
from tillhouse.llm.class_lm import (
    NUM_SUFFIX_BUCKETS,
    fit_class_model,
    log_likelihood,
    compute_move_gains,
    score_texts,
)

# A toy grammar: each sentence takes one word from each class, in order.
WORD_CLASSES = [
    ["the", "a", "this"],
    ["cat", "dog", "fox", "owl"],
    ["sees", "bites", "likes"],
    ["fish", "mice", "seeds"],
]


def generate_sentences(rng: random.Random, count: int) -> str:
    return " ".join(
        rng.choice(word_class) for _ in range(count) for word_class in WORD_CLASSES
    )


@pytest.fixture(scope="module")
def training():
    rng = random.Random(0)
    return [
        *EDGE_CASE_TEXTS,
        *(f"{generate_sentences(rng, 6)} rare{rng.randrange(40)}" for _ in range(60)),
    ]


@pytest.fixture(scope="module")
def model(spark, training):
    return fit_class_model(
        documents(spark, enumerate(training)), classes=8, passes=8, broadcast_words=20
    )


def test_scores_match_reference_from_full_vocabulary_counts(spark, training, model):
    texts = [
        *training,
        "never seen rare3 rare7 rare7 The CAT",
        generate_sentences(random.Random(1), 30_000),
    ]
    vocabulary = sorted({word for text in texts for word in tokenize_words(text)})
    encoded = model.lexicon.read(pa.array(vocabulary))
    word_to_class = dict(
        zip(vocabulary, model.unit_classes[encoded.units[encoded.which]])
    ) | {"": 0}
    word_counts = Counter(
        word for text in training for word in [*tokenize_words(text), ""]
    )
    bigram_counts = Counter(
        (word_to_class[a], word_to_class[b])
        for text in training
        for a, b in pairwise(["", *tokenize_words(text), ""])
    )
    class_masses = Counter(model.unit_classes[1 : 1 + NUM_SUFFIX_BUCKETS])
    for word, count in word_counts.items():
        class_masses[word_to_class[word]] += count + 1

    def bigram_probability(prev_word: str, word: str) -> float:
        src = word_to_class[prev_word]
        dst = word_to_class[word]
        transition_prob = (
            bigram_counts[src, dst] + 8 * class_masses[dst] / class_masses.total()
        ) / (sum(bigram_counts[src, c] for c in range(8)) + 8)
        return transition_prob * (word_counts[word] + 1) / class_masses[dst]

    rows = [
        *enumerate(texts),
        (None, "the cat"),
        (None, "a rare3"),
        (70, "one"),
        (68, texts[68]),
    ]
    actual = score_texts(documents(spark, rows), model).collect()
    expected = []
    for doc_id, text in set(rows):
        tokens = [*tokenize_words(text), ""]
        base_score = sum(
            math.log10(
                (word_counts[token] + 1) / (word_counts.total() + len(word_counts) + 1)
            )
            for token in tokens
        )
        score = sum(
            freq * math.log10(bigram_probability(*pair))
            for pair, freq in Counter(pairwise(["", *tokens])).items()
        )
        expected.append(
            (
                doc_id,
                len(tokens),
                sum(token in word_counts for token in tokens),
                base_score,
                score,
            )
        )
    sorted_results = (
        sorted(result, key=lambda row: (str(row[0]), row[3]))
        for result in (actual, expected)
    )
    for actual_row, expected_row in zip(*sorted_results, strict=True):
        assert actual_row[:5] == pytest.approx(expected_row)


def test_clustering_learns_grammar_and_lowers_held_out_perplexity(spark, model):
    assert model.transitions.sum(axis=1) == pytest.approx(1)
    rng = random.Random(2)
    words = generate_sentences(rng, 50).split()
    texts = [" ".join(words), " ".join(rng.sample(words, len(words)))]
    fluent, shuffled = (
        score_texts(documents(spark, enumerate(texts)), model)
        .orderBy("doc_id")
        .collect()
    )
    assert fluent.base_score == pytest.approx(shuffled.base_score)
    assert fluent.score > fluent.base_score > shuffled.score


def test_words_meeting_min_count_are_clustered_individually_by_context(spark):
    # These synthetic words share a suffix, so only their context distinguishes them.
    words = [f"w{i:04}ed" for i in range(9000)]
    texts = [
        f"{('we', 'they')[i % 2]} {word} {('up', 'down')[i % 2]}"
        for i, word in enumerate(words)
    ]
    model = fit_class_model(documents(spark, enumerate(texts * 10)))
    encoded = model.lexicon.read(pa.array(words))
    units = encoded.units[encoded.which]
    assert len(set(units)) == len(words)
    even_classes, odd_classes = (
        Counter(model.unit_classes[units[start::2]]) for start in (8500, 8501)
    )
    assert (even_classes & odd_classes).total() <= 5


@pytest.mark.parametrize("broadcast_words", [0, 7])
def test_joined_and_broadcast_vocabularies_give_same_classes_and_scores(
    spark, training, broadcast_words
):
    docs = documents(spark, enumerate([*training, "owl owl rare1 rare1 rare1"]))
    params = {"classes": 8, "min_count": 2, "passes": 3}
    broadcast_model, join_model = (
        fit_class_model(docs, **params, broadcast_words=size)
        for size in (1000, broadcast_words)
    )
    assert (
        broadcast_model.tail is None
        and join_model.tail.count()
        == broadcast_model.lexicon.clustered - join_model.lexicon.clustered
        > 10
    )
    assert join_model.transitions == pytest.approx(broadcast_model.transitions)
    assert join_model.class_masses == pytest.approx(broadcast_model.class_masses)
    eval_docs = docs.union(
        documents(spark, [(-1, "rare1 unseen owl owl the rare3")] * 2)
    )
    actual, expected = (
        np.array(score_texts(eval_docs, lm).orderBy("doc_id").collect())
        for lm in (join_model, broadcast_model)
    )
    assert actual == pytest.approx(expected)


def test_move_gains_equal_change_in_log_likelihood():
    rng = np.random.default_rng(0)
    units = rng.integers(0, 12, 400)
    classes = rng.integers(0, 4, 12)
    unit_bigrams = np.zeros((12, 12))
    np.add.at(unit_bigrams, (np.roll(units, 1), units), 1)

    def count_class_bigrams(unit: int, target_class: int) -> np.ndarray:
        membership = np.eye(4)[np.where(np.arange(12) == unit, target_class, classes)]
        return membership.T @ unit_bigrams @ membership

    for unit, current_class in enumerate(classes):
        other_membership = np.eye(4)[classes] * (np.arange(12) != unit)[:, None]
        gains = compute_move_gains(
            count_class_bigrams(unit, current_class),
            current_class,
            unit_bigrams[unit] @ other_membership,
            unit_bigrams[:, unit] @ other_membership,
            unit_bigrams[unit, unit],
        )
        likelihoods = np.array(
            [
                log_likelihood(count_class_bigrams(unit, target_class))
                for target_class in range(4)
            ]
        )
        assert gains - gains[current_class] == pytest.approx(
            likelihoods - likelihoods[current_class], abs=1e-8
        )


def test_empty_corpus_gives_finite_scores(spark):
    empty_df = documents(spark, [])
    model = fit_class_model(empty_df, passes=1)
    assert score_texts(empty_df, model).isEmpty()
    row = score_texts(documents(spark, [(1, "two words")]), model).first()
    assert (row.n_tokens, row.n_known, row.base_score) == (
        3,
        0,
        0,
    ) and -20 < row.score < 0
