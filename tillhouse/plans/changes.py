"""Batch jobs that apply the CDC feed to stored tables.

Each table tracks the highest processed ``seq`` as its high-water mark. A run reads only later messages, so new
changes are merged incrementally and a run with no new messages is a no-op.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    concat,
    explode,
    lit,
    map_keys,
    min_by,
    struct,
    when,
)

from tillhouse.operators import changes as feed
from tillhouse.operators.history import extend_history, build_initial_history
from tillhouse.plans.increments import (
    append_unprocessed,
    get_catch_up_batch,
    filter_unprocessed,
)
from tillhouse.schemas import LONG, MESSAGE_SCHEMA, ORDER_LINE_SCHEMA
from tillhouse.session import run_in_parallel, materialize
from tillhouse.sources.dataset import Dataset
from tillhouse.sources.dimensions import DIMENSION_STORE_DIR, DimensionStore
from tillhouse.sources.rules import (
    DEFAULT_PRIMARY_KEY,
    RoutingRule,
    collect_rules,
    rules_to_dataframe,
)
from tillhouse.sources.tables import MicroBatch, KeyedTable, Table


def merge_order_state(spark: SparkSession, source: str, output: str) -> KeyedTable:
    """Merge CDC inserts, updates and deletes into the stored orders to maintain each order's current state."""
    dataset = Dataset(spark, source)
    table = KeyedTable(spark, f"{output}/order_state")
    changes, batch = _get_pending_changes(
        dataset,
        table.table,
        create=lambda: table.create(dataset["dwd_order_info"].distinct(), "id"),
        select=lambda df: feed.get_keyed_changes(
            df, "order_info", feed.ROW_OPERATIONS, LONG
        ),
    )
    valid_changes = _quarantine_null_keys(
        changes, f"{output}/quarantine_order_state", batch
    )
    table.update(
        valid_changes.select("row_key"),
        lambda df: feed.merge_changes(df, valid_changes, "id", apply_deletes=True),
        batch,
    )
    return table


def append_order_lines(spark: SparkSession, source: str, output: str) -> Table:
    """Append new order lines from the CDC feed, keeping the first row seen for each id."""
    dataset = Dataset(spark, source)
    table = Table(spark, f"{output}/order_lines")
    stored_lines = (
        dataset["dwd_order_detail"].distinct().withColumn("origin", lit("stored"))
    )
    changes, batch = _get_pending_changes(
        dataset,
        table,
        create=lambda: table.replace(stored_lines, MicroBatch("stored lines", 0)),
        select=lambda df: feed.get_keyed_changes(
            df, "order_detail", [feed.INSERT], LONG
        ),
    )
    valid_changes = _quarantine_null_keys(
        changes, f"{output}/quarantine_order_lines", batch
    )
    first_inserts = valid_changes.groupBy("row_key").agg(
        min_by(struct(*feed.cast_cells(ORDER_LINE_SCHEMA)), "seq").alias("line")
    )
    new_lines = first_inserts.join(
        table.read(), col("row_key") == col("id"), "left_anti"
    )
    return table.append(new_lines.select("line.*", lit("feed").alias("origin")), batch)


def merge_users(spark: SparkSession, source: str, output: str) -> KeyedTable:
    """Merge routed changes into the user dimension, applying deletes so that closed accounts are removed."""
    dataset = Dataset(spark, source)
    table_name = "dim_user_info"
    table = DimensionStore(spark, f"{output}/{DIMENSION_STORE_DIR}").table(table_name)
    rules = collect_rules(dataset["table_process"])

    def select_user_changes(df: DataFrame) -> DataFrame:
        routed = feed.apply_routing_rules(df, rules).filter(
            (col("outcome") == "dimension") & (col("target") == table_name)
        )
        return routed.withColumns(
            {"row_key": feed.cell(DEFAULT_PRIMARY_KEY), "cells": feed.pruned("cells")}
        )

    changes, batch = _get_pending_changes(
        dataset,
        table.table,
        lambda: table.create(dataset[table_name], DEFAULT_PRIMARY_KEY),
        select_user_changes,
    )
    valid_changes = changes.dropna(subset="row_key")
    table.update(
        valid_changes.select("row_key"),
        lambda df: feed.merge_changes(
            df, valid_changes, DEFAULT_PRIMARY_KEY, apply_deletes=True
        ),
        batch,
    )
    return table


def merge_sku_history(spark: SparkSession, source: str, output: str) -> KeyedTable:
    """Maintain an SCD Type 2 table with every version of each SKU and its validity period."""
    dataset = Dataset(spark, source)
    table = KeyedTable(spark, f"{output}/sku_history")
    changes, batch = _get_pending_changes(
        dataset,
        table.table,
        create=lambda: table.create(
            build_initial_history(dataset["dim_sku_info"]), DEFAULT_PRIMARY_KEY
        ),
        select=lambda df: feed.get_keyed_changes(
            df, "sku_info", [feed.INSERT, feed.UPDATE]
        ),
    )
    valid_changes = changes.dropna(subset="row_key")
    table.update(
        valid_changes.select("row_key"),
        lambda df: extend_history(df, valid_changes),
        batch,
    )
    return table


def compact_change_log(spark: SparkSession, source: str, output: str) -> Table:
    """Compact the CDC feed to the messages needed to rebuild the latest state of every source row."""
    dataset = Dataset(spark, source)
    keyed_messages = materialize(
        _with_row_keys(
            dataset["ods_base_db_m"], collect_rules(dataset["table_process"])
        )
    )
    changes = keyed_messages.filter(col("reason").isNull())

    # Track deletes under a null column name, which cannot collide with a real column.
    delete_marker = when(col("change_type") == feed.DELETE, array(lit(None))).otherwise(
        array()
    )
    column_changes = changes.select(
        "source_table",
        "row_key",
        "seq",
        explode(concat("names", delete_marker)).alias("name"),
    )
    latest_seqs = (
        column_changes.groupBy("source_table", "row_key", "name")
        .agg(F.max("seq").alias("seq"))
        .select("seq")
        .distinct()
    )
    compacted = changes.join(latest_seqs, "seq", "left_semi").drop("names", "reason")

    table = Table(spark, f"{output}/compacted_changes", ["source_table"])
    rejected = keyed_messages.filter(col("reason").isNotNull()).select(
        *MESSAGE_SCHEMA.names, "reason"
    )
    run_in_parallel(
        spark,
        lambda: table.replace(compacted),
        lambda: Table(spark, f"{output}/quarantine_compaction").replace(rejected),
    )
    return table


def _with_row_keys(messages: DataFrame, rules: list[RoutingRule]) -> DataFrame:
    """Add each message's source primary key and data column names, with a rejection ``reason`` if it is invalid."""
    insert_rules = rules_to_dataframe(
        messages.sparkSession,
        [rule for rule in rules if rule.operate_type == feed.INSERT],
    )
    primary_keys = broadcast(insert_rules.select("source_table", "sink_pk"))
    changes = feed.decode_changes(messages).join(primary_keys, "source_table", "left")
    changes = changes.withColumn(
        "row_key", feed.cell(coalesce("sink_pk", lit(DEFAULT_PRIMARY_KEY)))
    )
    rejection_reason = when(col("row_key").isNull(), "no_key")
    rejection_reason = when(
        col("operate_type").isin(*feed.ROW_OPERATIONS), rejection_reason
    ).otherwise("no_row_operation")
    return changes.select(
        "seq",
        "received_at",
        "source_table",
        "row_key",
        "change_type",
        "payload",
        map_keys("cells").alias("names"),
        coalesce("reason", rejection_reason).alias("reason"),
    )


def _get_pending_changes(
    dataset: Dataset,
    table: Table,
    create: Callable[[], object],
    select: Callable[[DataFrame], DataFrame],
) -> tuple[DataFrame, MicroBatch | None]:
    """Ensure the table exists, and return the selected unprocessed changes along with their micro-batch."""
    messages = filter_unprocessed(table, dataset["ods_base_db_m"])
    null_key_payload = when(col("row_key").isNull(), col("payload")).alias("payload")
    selected = select(feed.decode_changes(messages))
    _, changes, batch = run_in_parallel(
        dataset.spark,
        create,
        lambda: materialize(
            selected.select(
                "seq",
                "received_at",
                null_key_payload,
                "row_key",
                "operate_type",
                "cells",
            )
        ),
        lambda: get_catch_up_batch(table, messages),
    )
    return changes, batch


def _quarantine_null_keys(
    changes: DataFrame, path: str, batch: MicroBatch | None
) -> DataFrame:
    rejected = changes.filter(col("row_key").isNull()).select(
        *MESSAGE_SCHEMA.names, lit("no_key").alias("reason")
    )
    append_unprocessed(Table(changes.sparkSession, path), rejected, batch)
    return changes.dropna(subset="row_key")
