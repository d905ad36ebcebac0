"""Publish routed facts to their topics and deliver them to named consumer groups exactly once."""

from __future__ import annotations

import dataclasses
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillhouse.functions.localtime import HOUR_MS
from tillhouse.operators import changes as feed
from tillhouse.sources.files import HadoopFileSystem
from tillhouse.sources.rules import FACT_SINK, RoutingRule
from tillhouse.sources.tables import MicroBatch
from tillhouse.sources.topics import (
    KafkaTopic,
    is_valid_topic_name,
    open_topic,
    publish,
    build_message_schema,
)
from tillhouse.streaming.runtime import BACKLOG_OPTIONS, StreamJob, StreamOptions

EARLIEST, LATEST = "earliest", "latest"

FACT_MESSAGE_SCHEMA = build_message_schema("sink_table", "change_type")


def get_fact_topics(rules: Sequence[RoutingRule]) -> list[str]:
    """Return the sorted names of the topics that the rules can route facts to."""
    return sorted(
        {
            rule.target or feed.MISSING_SINK_TOPIC
            for rule in rules
            if rule.sink_type == FACT_SINK
        }
    )


def publish_facts(
    messages_df: DataFrame, rules: Sequence[RoutingRule], root: str, batch: MicroBatch
) -> None:
    """Extract facts from raw CDC messages, prune their columns and append them to their topics under ``root``."""
    facts_df = feed.apply_routing_rules(
        feed.decode_changes(messages_df, keep_types=True), rules
    ).filter(col("outcome") == "fact")
    publish(
        feed.assign_topics(facts_df, lit("")).select(
            "topic", *FACT_MESSAGE_SCHEMA.names
        ),
        root,
        batch,
    )


def build_consumer_job(
    spark: SparkSession,
    root: str,
    names: Sequence[str],
    group: str,
    output: str,
    progress: str,
    start: str = EARLIEST,
    connection: Sequence[str] = (),
    retention_hours: int = 24,
    options: StreamOptions = BACKLOG_OPTIONS,
) -> StreamJob:
    """Deliver each fact from the given topics once to a consumer group's own topic, ``received_<group>``.

    Redelivered facts are deduplicated by sink table and seq; in live mode, only within the retention period.

    root: location of the topics, either a directory or kafka://host:9092.
    start: "earliest" or "latest". Applies only to the group's first run; later runs resume from its checkpoint.
    connection: Kafka connector options, each as name=value.
    """
    if start not in (EARLIEST, LATEST) or not all(
        map(is_valid_topic_name, [group, *names])
    ):
        raise ValueError(
            f"a group needs plain names for itself and its topics, and starts at {EARLIEST} or {LATEST}"
        )
    job = StreamJob(
        spark, f"received_{group}", output, progress, options, names=sorted(names)
    )

    def subscribe(name: str) -> DataFrame:
        topic = open_topic(spark, f"{root.rstrip('/')}/{name}")
        if isinstance(topic, KafkaTopic):
            settings = {"groupIdPrefix": group, "startingOffsets": start} | dict(
                option.split("=", 1) for option in connection
            )
            return dataclasses.replace(topic, settings=settings).stream(
                FACT_MESSAGE_SCHEMA, options.batch_limit
            )
        HadoopFileSystem(spark).make_folder(topic.path)
        start_position = job.remember(
            f"starts/{name}", topic.position if start == LATEST else dict
        )
        return topic.stream_after(
            start_position, FACT_MESSAGE_SCHEMA, options.batch_limit
        )

    if not names:
        return job
    messages_df = reduce(DataFrame.union, map(subscribe, sorted(names)))
    return job.to_topic(
        job.name,
        job.once(messages_df, ["sink_table", "seq"], retention_hours * HOUR_MS),
    )
