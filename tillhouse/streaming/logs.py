"""Streaming jobs that archive the raw behaviour log, deduplicate it and split it into detail topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, sha2, unhex, when

from tillhouse.functions.localtime import HOUR_MS, get_arrival_date
from tillhouse.operators import logs
from tillhouse.schemas import BOOLEAN, DATE, MESSAGE_SCHEMA, STRING, build_schema
from tillhouse.sources.tables import MicroBatch, KeyedTable
from tillhouse.streaming.runtime import BACKLOG_OPTIONS, StreamJob, StreamOptions
from tillhouse.streaming.state import deduplicate_within_arrow_batches

RAW_TOPIC = "ods_base_log"
CLEAN_TOPIC = "ods_base_log_clean"
ARCHIVE_TABLE = "log_archive"

FIRST_SEEN_SCHEMA = build_schema(mid=STRING, first_day=DATE, from_history=BOOLEAN)


def build_archive_job(
    spark: SparkSession,
    log: str,
    output: str,
    progress: str,
    options: StreamOptions = BACKLOG_OPTIONS,
) -> StreamJob:
    """Forward raw log lines unchanged to the raw topic and archive them, partitioned by arrival date."""
    job = StreamJob(spark, "archive", output, progress, options)
    lines_df = (
        job.source(log)
        .stream(MESSAGE_SCHEMA, options.batch_limit)
        .select(*MESSAGE_SCHEMA.names)
    )
    writer = lines_df.withColumn(
        "dt", get_arrival_date(options.zone)
    ).writeStream.partitionBy("dt")
    return job.to_topic(RAW_TOPIC, lines_df).add(
        ARCHIVE_TABLE,
        writer.format("parquet").option("path", f"{output}/{ARCHIVE_TABLE}"),
    )


def build_log_dedup_job(
    spark: SparkSession,
    log: str,
    output: str,
    progress: str,
    retention_hours: int = 72,
    options: StreamOptions = BACKLOG_OPTIONS,
) -> StreamJob:
    """Deduplicate redelivered log records. In live mode, state expires after the retention period.

    The state store holds a SHA-256 digest of each line rather than the full payload.
    """
    job = StreamJob(spark, "redelivery", output, progress, options)
    is_valid = col("reason").isNull()
    # Invalid lines are keyed by seq rather than by payload, so that every copy reaches the quarantine.
    dedup_key = when(is_valid, unhex(sha2("payload", 256))).otherwise(
        col("seq").cast("string").cast("binary")
    )
    lines_df = logs.decode_log(job.messages(log)).select(
        *MESSAGE_SCHEMA.names, "mid", "ts", "reason", dedup_key.alias("identity")
    )

    deduped_df = job.once(
        deduplicate_within_arrow_batches(lines_df, "identity"),
        ["identity"],
        retention_hours * HOUR_MS,
    )
    topic = when(is_valid, CLEAN_TOPIC).otherwise(logs.QUARANTINE_TABLE)
    messages_df = deduped_df.drop("identity").withColumns(
        {"topic": topic, "key": col("mid")}
    )
    return job.for_each_batch("lines", messages_df, job.publish)


def build_log_split_job(
    spark: SparkSession,
    log: str,
    output: str,
    progress: str,
    options: StreamOptions = BACKLOG_OPTIONS,
) -> StreamJob:
    """Validate the raw log, correct false new-visitor flags and write the start, page and display topics.

    Device first-seen dates never expire, so they are stored in the ``device_first_days`` output table, where
    they persist independently of the checkpoint and can be rebuilt from history.
    """
    job = StreamJob(spark, "split", output, progress, options)
    first_seen_table = KeyedTable(spark, f"{output}/{logs.FIRST_DAYS_TABLE}").declare(
        FIRST_SEEN_SCHEMA, "mid"
    )

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        valid_df = logs.filter_valid_records(batch_df)
        first_seen_df = logs.get_first_seen_days(valid_df, options.zone).withColumn(
            "from_history", lit(False)
        )
        device_ids_df = valid_df.filter(logs.is_flagged_new()).select("mid")
        first_seen_table.update(
            device_ids_df,
            lambda df: df.union(first_seen_df.join(df, "mid", "left_anti")),
            batch,
        )

        messages_df = logs.split_log(
            logs.repair_new_visitor_flags(
                valid_df, first_seen_table.read(device_ids_df), options.zone
            )
        )
        invalid_df = batch_df.filter(col("reason").isNotNull())
        quarantine_df = invalid_df.select(
            lit(logs.QUARANTINE_TABLE).alias("topic"), *MESSAGE_SCHEMA.names, "reason"
        )
        job.publish(
            messages_df.unionByName(quarantine_df, allowMissingColumns=True), batch
        )

    decoded_df = logs.decode_log(job.messages(log), with_displays=True)
    decoded_df = decoded_df.select(
        *MESSAGE_SCHEMA.names, "reason", "mid", "ts", "is_new", "is_start", "shown"
    )
    return job.for_each_batch("records", decoded_df, process_batch, reuse=True)
