"""Streaming CDC jobs: rule-based routing and point-in-time SKU enrichment of order lines."""

from __future__ import annotations

import dataclasses

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tillhouse.functions import documents as doc
from tillhouse.functions.numbers import integer
from tillhouse.operators import changes as feed
from tillhouse.operators.history import join_state_as_of
from tillhouse.schemas import BOOLEAN, LONG, STRING, build_schema
from tillhouse.session import cached
from tillhouse.sources.dimensions import (
    DIMENSION_STORE_DIR,
    DimensionStore,
    load_current_dimensions,
)
from tillhouse.sources.rules import DEFAULT_PRIMARY_KEY, RoutingRule, load_rules
from tillhouse.sources.tables import MicroBatch, KeyedTable
from tillhouse.streaming.runtime import BACKLOG_OPTIONS, StreamJob, StreamOptions

LINES_WITH_SKU_TOPIC = "dwm_order_line_sku"

LINE_WITH_SKU_SCHEMA = build_schema(
    detail_id=LONG,
    sku_id=LONG,
    sku_found=BOOLEAN,
    sku_name=STRING,
    category3_id=LONG,
    spu_id=LONG,
    tm_id=LONG,
)


def build_routing_job(
    spark: SparkSession,
    changes: str,
    rules: str,
    output: str,
    progress: str,
    initial_dimensions: str | None = None,
    apply_deletes: bool = False,
    options: StreamOptions = BACKLOG_OPTIONS,
) -> StreamJob:
    """Route CDC events by rule: facts to their topics and dimension changes to the output's dimension store.

    Rules are reloaded for every micro-batch, so an edit takes effect from the next batch. A retried batch
    reuses the rules from its first attempt. Dimensions are merged before facts are published, so downstream
    jobs never see a fact before the dimension rows from the same batch.
    """
    job = StreamJob(spark, "routing", output, progress, options)
    initial_rules = load_rules(spark, rules)
    store = DimensionStore(spark, f"{output}/{DIMENSION_STORE_DIR}")
    if initial_dimensions:
        store.load(load_current_dimensions(spark, initial_dimensions))
    store.create_missing(initial_rules)

    def snapshot_rules() -> list[dict]:
        return [dataclasses.asdict(rule) for rule in load_rules(spark, rules)]

    def process_batch(messages_df: DataFrame, batch: MicroBatch) -> None:
        batch_rules = [
            RoutingRule(**rule)
            for rule in job.remember(
                f"rules/{batch.writer}-{batch.number}", snapshot_rules
            )
        ]
        store.create_missing(batch_rules)
        routed_df = feed.apply_routing_rules(
            feed.decode_changes(messages_df, keep_types=True), batch_rules
        )
        with cached(
            feed.assign_topics(routed_df, store.key_column())
        ) as with_topics_df:
            store.merge(feed.get_dimension_writes(with_topics_df), batch, apply_deletes)
            job.publish(feed.to_output_messages(with_topics_df), batch)

    return job.for_each_batch("changes", job.messages(changes), process_batch)


def build_sku_at_arrival_job(
    spark: SparkSession,
    changes: str,
    initial_dimensions: str,
    output: str,
    progress: str,
    options: StreamOptions = BACKLOG_OPTIONS,
) -> StreamJob:
    """Enrich each new order line with its SKU attributes as of the line's arrival.

    The job maintains its own SKU table, which is never ahead of the order lines. Each batch publishes its lines
    before merging its SKU changes, so a retry cannot join a line to a later SKU version.
    """
    job = StreamJob(spark, "sku_at_arrival", output, progress, options)
    sku_table = KeyedTable(spark, f"{output}/sku_at_arrival")
    sku_table.create(
        load_current_dimensions(spark, initial_dimensions)["dim_sku_info"],
        DEFAULT_PRIMARY_KEY,
    )
    is_line_insert = feed.is_change_of("order_detail", feed.INSERT)

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        sku_changes_df = feed.get_keyed_changes(
            batch_df, "sku_info", feed.ROW_OPERATIONS
        ).dropna(subset="row_key")
        order_lines_df = batch_df.filter(is_line_insert).select(
            "seq",
            feed.cell("id", LONG).alias("detail_id"),
            feed.cell("sku_id", LONG).alias("sku_id"),
            feed.cell("sku_name").alias("sku_name"),
        )
        sku_found = col("state").isNotNull()
        enriched_df = join_state_as_of(
            order_lines_df, "sku_id", sku_table.read(), sku_changes_df
        ).withColumns(
            {
                "sku_found": sku_found,
                "sku_name": when(sku_found, col("state.sku_name")).otherwise(
                    col("sku_name")
                ),
                **{
                    name: integer(f"state.{name}")
                    for name in ("category3_id", "spu_id", "tm_id")
                },
            }
        )
        messages_df = enriched_df.select(
            "seq", doc.encode(*LINE_WITH_SKU_SCHEMA.names).alias("payload")
        )
        job.publish(messages_df, batch, LINES_WITH_SKU_TOPIC)
        sku_table.update(
            sku_changes_df.select("row_key"),
            lambda df: feed.merge_changes(df, sku_changes_df, DEFAULT_PRIMARY_KEY),
            batch,
        )

    changes_df = feed.get_valid_changes(job.messages(changes)).filter(
        is_line_insert | (col("source_table") == "sku_info")
    )
    decoded_df = changes_df.select("seq", "source_table", "operate_type", "cells")
    return job.for_each_batch("lines", decoded_df, process_batch, reuse=True)
