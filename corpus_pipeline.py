"""Pipeline that turns raw documents into a packing plan for training sequences.

Each stage takes the Spark session, the previous stage's output documents, and the input table directory. Its output
is written to Parquet and read back by the next stage, so a failure loses at most one stage of work.

Every stage processes full texts of any length, treats null text as empty and a null id like any other id, and returns
empty output for empty input. All stages but the last pass extra columns through, regardless of their names. The second
stage deduplicates repeated rows and treats all blank texts as duplicates, breaking ties by smallest id. During packing,
a null source does not conflict with any other source.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit

from tillhouse.llm.decontamination import drop_contaminated
from tillhouse.llm.packing import pack_documents
from tillhouse.llm.queries import read_table
from tillhouse.llm.secrets import redact_secrets
from tillhouse.llm.simhash import drop_near_duplicates
from tillhouse.llm.toxicity import drop_toxic, fit_toxicity_model
from tillhouse.session import build_session, materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the ``labels`` table."""
    return drop_toxic(
        docs, fit_toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents by SimHash fingerprint, keeping the smallest id in each near-duplicate cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder and adjust ``n_chars`` by the change in text length."""
    text_length = coalesce(length("text"), lit(0))
    redacted_df = redact_secrets(
        docs.withColumn("n_chars", col("n_chars") - text_length)
    )
    return redacted_df.withColumn("n_chars", col("n_chars") + text_length)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk to a position in a training sequence."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("secret_scan", mask_secrets),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table and return the final stage's output."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "--source",
        required=True,
        help="the folder of the tables documents, labels and benchmark",
    )
    parser.add_argument(
        "--output", required=True, help="a new folder for the packing plan"
    )
    arguments = parser.parse_args()
    run(build_session("tillhouse corpus pipeline"), arguments.source).write.parquet(
        arguments.output
    )
