"""Test the pipeline on a synthetic corpus with injected bad records, and the queries on the sample tables."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from tests.llm.corpus import generate_zipf_words, table
from tillhouse.llm import queries
from tillhouse.session import materialize

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write(spark, data_dir, docs, labels, items) -> str:
    tables = {
        "documents": table(spark, docs, DOCUMENTS_SCHEMA),
        "labels": table(spark, labels, "doc_id long, toxic int"),
        "benchmark": table(spark, items, "item_id long, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_each_stage_removes_exactly_its_injected_records(spark, tmp_path):
    rng = random.Random(0)
    texts = {
        doc_id: " ".join(generate_zipf_words(rng, 120))
        for doc_id in [*range(400), None]
    }
    benchmark_text = " ".join(generate_zipf_words(rng, 30))
    toxic_ids = set(range(0, 400, 10))
    # The insult and the password are fake.
    texts |= {doc_id: f"grobnik {texts[doc_id]} grobnik" for doc_id in toxic_ids}
    texts |= {
        401: texts[1],
        402: texts[1].upper(),
        403: f"{texts[3]} {benchmark_text}"[300:],
        404: "my password=hunter22 here",
    }
    texts |= {405: None, 406: "", 407: " ".join(generate_zipf_words(rng, 100_000))}
    docs = [
        (
            doc_id,
            text,
            None,
            f"s{doc_id % 9}" if doc_id else None,
            len(text) if text else None,
        )
        for doc_id, text in texts.items()
    ]
    data_dir = write(
        spark,
        tmp_path,
        docs + docs[:5],
        [(doc_id, int(doc_id in toxic_ids)) for doc_id in range(300)],
        [(1, benchmark_text)],
    )

    df, remaining_ids = queries.read_table(spark, data_dir, "documents"), set(texts)
    for (_, stage), removed_ids in zip(
        corpus_pipeline.STAGES, [toxic_ids, {401, 402, 406}, {403}, set()]
    ):
        output_df = materialize(stage(spark, df, data_dir))
        assert output_df.dtypes == df.dtypes
        df, remaining_ids = output_df, remaining_ids - removed_ids
        assert {row.doc_id for row in df.collect()} == remaining_ids
    assert df.count() == len(remaining_ids)
    assert df.filter("doc_id = 404").select("text", "n_chars").first() == (
        "my password=[REDACTED] here",
        27,
    )
    assert {
        chunk.doc_id
        for chunk in corpus_pipeline.STAGES[-1][1](spark, df, data_dir).collect()
    } == remaining_ids


def test_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write(spark, tmp_path, [], [], [])).isEmpty()


@pytest.mark.parametrize(
    ("query", "truth", "is_right", "accuracy"),
    [
        (queries.document_languages, "documents", "lang_pred = lang", 0.97),
        (queries.toxicity_scores, "labels", "predicted = toxic", 0.97),
    ],
)
def test_held_out_accuracy_on_sample_data(
    spark, sample_data, query, truth, is_right, accuracy
):
    data_dir = str(sample_data / "sf0.1")
    held_out_df = (
        query(spark, data_dir)
        .filter("held_out")
        .join(queries.read_table(spark, data_dir, truth), "doc_id")
    )
    assert held_out_df.selectExpr(f"avg(int({is_right}))").first()[0] >= accuracy
