"""Test the toxicity classifier on held-out documents. The insults are made-up words."""

from __future__ import annotations

import random

import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_zipf_words, table
from tillhouse.llm.toxicity import (
    FtrlConfig,
    drop_toxic,
    fit_toxicity_model,
    score_toxicity,
)

LABELS_SCHEMA = "doc_id long, toxic int"


def example(doc_id: int) -> tuple[str, int]:
    """Return a text and its label. Toxic texts contain an insult or an ordered skip-gram of two harmless words."""
    rng = random.Random(doc_id)
    words = generate_zipf_words(rng, rng.randrange(5, 80))
    gap_word = f"x{doc_id}"
    suffixes = [
        ["Grobnik!"],
        ["you", gap_word, "toad"],
        ["toad", gap_word, "you"],
        [],
        [],
    ]
    return " ".join(words + suffixes[doc_id % 5]), int(doc_id % 5 < 2)


@pytest.fixture(scope="module")
def model(spark):
    rows = [(doc_id, example(doc_id)[0]) for doc_id in range(3000)]
    labels = [(doc_id, example(doc_id)[1]) for doc_id in range(3000)]
    rows += [rows[0], (None, "text"), (-1, None), (-2, "x")]
    labels += [(0, 0), (None, 1), (-1, 0), (-2, None), (-3, 1)]
    return fit_toxicity_model(
        documents(spark, rows), table(spark, labels, LABELS_SCHEMA), shard_examples=1600
    )


def test_learns_unigrams_and_skip_grams_with_sparse_weights(spark, model):
    held_out = [(doc_id, example(doc_id)[0]) for doc_id in range(3000, 3500)]
    scores = score_toxicity(documents(spark, held_out), model).collect()
    assert sum(
        (row.score >= 0.5) == example(row.doc_id)[1] for row in scores
    ) >= 0.98 * len(held_out)
    assert len(model.weights) < 1000


def test_scores_edge_case_rows_and_does_not_truncate_long_texts(spark, model):
    long_text = "quiet " * 400_000
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "grobnik"),
        (None, "grobnik"),
        (20, long_text),
        (21, long_text + "grobnik " * 5000),
    ]
    scores = [
        row.score for row in score_toxicity(documents(spark, rows), model).collect()
    ]
    assert len(scores) == len(rows) and all(0 <= score <= 1 for score in scores)
    assert scores[0] == scores[1] == scores[2] < 0.5
    assert scores[-4] == scores[-3] > 0.5 and scores[-2] < 0.5 < scores[-1]


def test_drop_toxic_leaves_clean_rows_unchanged(spark, model):
    docs_df = documents(spark, [(1, "w1 w2 w3"), (2, "w1 GROBNIK w3"), (3, None)])
    assert (
        drop_toxic(docs_df, model).collect() == docs_df.filter("doc_id != 2").collect()
    )


def test_strong_l1_penalty_prunes_all_weights(spark):
    docs_df = documents(spark, [(1, "grobnik"), (2, "fine")])
    labels_df = table(spark, [(1, 1), (2, 0)], LABELS_SCHEMA)
    assert (
        len(fit_toxicity_model(docs_df, labels_df, learner=FtrlConfig(l1=10)).weights)
        == 0
    )
    assert (
        len(fit_toxicity_model(docs_df, labels_df, learner=FtrlConfig(l1=0)).weights)
        == 4
    )


def test_model_fit_without_labels_flags_nothing(spark):
    empty_model = fit_toxicity_model(
        documents(spark, []), table(spark, [], LABELS_SCHEMA)
    )
    assert score_toxicity(
        documents(spark, [(1, "grobnik")]), empty_model
    ).first().score == pytest.approx(0.25)
    assert score_toxicity(documents(spark, []), empty_model).isEmpty()
