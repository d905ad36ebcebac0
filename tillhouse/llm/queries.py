"""Queries that run the operators on full tables with production settings. Each reads from a folder of tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    col,
    concat_ws,
    crc32,
    format_string,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from tillhouse.llm.class_lm import fit_class_model, score_texts
from tillhouse.llm.decontamination import build_contamination_report
from tillhouse.llm.embedding_dedup import group_similar_embeddings
from tillhouse.llm.language_id import fit_language_model, identify_languages
from tillhouse.llm.packing import pack_separating_duplicates
from tillhouse.llm.secrets import DEFAULT_PATTERNS, find_secrets
from tillhouse.llm.simhash import group_by_simhash
from tillhouse.llm.toxicity import fit_toxicity_model, score_toxicity
from tillhouse.session import apply_default_conf


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table stored at ``<folder>/<name>.parquet``."""
    return apply_default_conf(spark).read.parquet(
        f"{folder.rstrip('/')}/{name}.parquet"
    )


def class_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's log probability under class bigram and unigram models, both fitted on 6 of 7 folds."""
    docs = read_table(spark, folder, "documents")
    is_held_out = _is_in_fold(2, of=7)
    model = fit_class_model(docs.filter(~is_held_out))
    train_tokens = lit(model.token_count).cast("long").alias("train_tokens")
    return score_texts(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language using context trees fitted on 4 of 5 folds."""
    docs = read_table(spark, folder, "documents")
    is_held_out = _is_in_fold(0, of=5)
    languages = identify_languages(docs, fit_language_model(docs.filter(~is_held_out)))
    return languages.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "bits"
    )


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """List each document's findings as ``kind:start:end``, with counts and match/value span digests of strong ones."""

    def format_findings(findings: Column, start_field: str = "start") -> Column:
        kind_order = lit([spec.kind for spec in DEFAULT_PATTERNS])
        spans = transform(
            findings,
            lambda x: struct(
                x[start_field], array_position(kind_order, x["kind"]), x.alias("x")
            ),
        )
        formatted = transform(
            sort_array(spans)["x"],
            lambda x: concat_ws(":", x["kind"], x[start_field], x["end"]),
        )
        return array_join(formatted, ",")

    def count_findings(kind: str) -> Column:
        return (
            size(F.filter("findings", lambda finding: finding["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    strong_findings = F.filter("findings", lambda finding: finding["is_strong"])
    return find_secrets(read_table(spark, folder, "documents")).select(
        "doc_id",
        *(count_findings(spec.kind) for spec in DEFAULT_PATTERNS if spec.is_strong),
        sha2(format_findings(strong_findings), 256).alias("base_sha256"),
        format_findings(col("findings")).alias("spans"),
        sha2(format_findings(strong_findings, "value_start"), 256).alias(
            "value_sha256"
        ),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's toxicity probability using a model trained on the labels in 4 of 5 folds."""
    docs = read_table(spark, folder, "documents")
    is_held_out = _is_in_fold(0, of=5)
    model = fit_toxicity_model(
        docs, read_table(spark, folder, "labels").filter(~is_held_out)
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return score_toxicity(docs, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted
    )


def packing_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document piece a bin and offset in 2,048-token sequences, keeping near-duplicates separate."""
    docs = read_table(spark, folder, "documents")
    return pack_separating_duplicates(
        docs, group_by_simhash(docs, shingle_words=3, max_distance=3)
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each document contains a benchmark item, with supporting evidence."""
    return build_contamination_report(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's count of near-duplicates with the same label, and its duplicate group."""
    return group_similar_embeddings(
        read_table(spark, folder, "embeddings"), threshold=0.93
    )


def simhash_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and its duplicate group."""
    groups = group_by_simhash(
        read_table(spark, folder, "documents"), shingle_words=3, max_distance=3
    )
    return groups.select(
        "doc_id",
        format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )


def _is_in_fold(fold: int, of: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``of``, equals ``fold``. Null IDs are in no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
