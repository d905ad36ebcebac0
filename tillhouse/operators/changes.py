"""Change data capture (CDC): decoding messages, routing them by rule and merging them into tables.

A *change* is a message with a table name and a ``data`` object. Decoding adds ``cells``, the data as a map of
strings, which distinguishes a missing key from a null value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    broadcast,
    coalesce,
    col,
    lit,
    map_contains_key,
    map_filter,
    struct,
    try_element_at,
    when,
)
from pyspark.sql.types import DataType, StructType

from tillhouse.functions import documents as doc
from tillhouse.functions.numbers import try_cast_string
from tillhouse.operators.logs import filter_valid_records
from tillhouse.schemas import STRING, build_schema
from tillhouse.sources.rules import (
    DIMENSION_SINK,
    FACT_SINK,
    RoutingRule,
    rules_to_dataframe,
)
from tillhouse.sources.tables import quoted_col

INSERT = "insert"
UPDATE = "update"
DELETE = "delete"
# A row from a table's initial snapshot, treated as an insert.
BOOTSTRAP_INSERT = "bootstrap-insert"
ROW_OPERATIONS = (INSERT, UPDATE, DELETE)

# Side output topics, written in addition to the fact topics named in the routing rules.
DIMENSION_CHANGES_TOPIC = "dimension_changes"
MISSING_SINK_TOPIC = "facts_without_topic"
UNROUTED_TOPIC = "unrouted_changes"
QUARANTINE_TOPIC = "quarantine_changes"
SIDE_TOPICS = (
    DIMENSION_CHANGES_TOPIC,
    MISSING_SINK_TOPIC,
    UNROUTED_TOPIC,
    QUARANTINE_TOPIC,
)


def decode_changes(messages: DataFrame, keep_types: bool = False) -> DataFrame:
    """Add each message's table, type, operation and ``cells``, plus a rejection ``reason`` if it is invalid.

    ``keep_types`` also adds ``data``, which preserves the values' JSON types for re-serialisation.
    """
    schema = build_schema(
        table=STRING,
        type=STRING,
        data=doc.VARIANT_MAP_TYPE if keep_types else doc.STRING_MAP_TYPE,
    )
    reason = (
        when(doc.get_document_field().isNull(), "not_object")
        .when(doc.get_document_field("table").isNull(), "no_table")
        .when(doc.get_document_field("data").isNull(), "no_data")
    )
    is_change = (
        doc.get_document_field("table").isNotNull()
        & doc.get_document_field("data").isNotNull()
    )
    change_type = when(is_change, doc.get_document_field("type"))
    columns = {
        "source_table": when(is_change, doc.get_document_field("table")),
        "change_type": change_type,
        "operate_type": when(change_type == BOOTSTRAP_INSERT, INSERT).otherwise(
            change_type
        ),
        "cells": (
            doc.variant_map_to_strings(doc.get_document_field("data"))
            if keep_types
            else doc.get_document_field("data")
        ),
        "reason": reason,
    }
    if keep_types:
        columns["data"] = doc.get_document_field("data")
    parsed = doc.with_document(messages, schema, is_regular=False)
    return parsed.withColumns(columns).drop(doc.DOCUMENT_COLUMN)


def get_valid_changes(messages: DataFrame) -> DataFrame:
    """Decode raw messages and keep only the valid changes."""
    return filter_valid_records(decode_changes(messages))


def is_change_of(table: str, *operations: str) -> Column:
    """Return whether a change matches the source table and one of the given operations."""
    return (col("source_table") == table) & col("operate_type").isin(*operations)


def cell(name: Column | str, data_type: DataType = STRING) -> Column:
    """Extract a field from a change's data, returning null if it is missing, null or cannot be cast."""
    return try_cast_string(try_element_at("cells", lit(name)), data_type)


def has_cell(name: str) -> Column:
    """Return whether a change's data contains the key, even if its value is null."""
    return map_contains_key("cells", name)


def cast_cells(schema: StructType) -> list[Column]:
    """Cast a change's data to the columns of ``schema``."""
    return [cell(field.name, field.dataType).alias(field.name) for field in schema]


def apply_routing_rules(decoded: DataFrame, rules: Sequence[RoutingRule]) -> DataFrame:
    """Add the matching rule's columns and an ``outcome`` to each message, using a broadcast join to avoid a shuffle.

    The outcome is ``fact``, ``dimension``, ``unsupported`` (any other sink type), ``no_rule`` or ``unusable``.
    """
    rules_df = rules_to_dataframe(decoded.sparkSession, rules).withColumn(
        "has_rule", lit(True)
    )
    outcome = (
        when(col("reason").isNotNull(), "unusable")
        .when(col("has_rule").isNull(), "no_rule")
        .when(col("sink_type") == FACT_SINK, "fact")
        .when(col("sink_type") == DIMENSION_SINK, "dimension")
        .otherwise("unsupported")
    )
    joined = decoded.join(broadcast(rules_df), ["source_table", "operate_type"], "left")
    return joined.withColumn("outcome", outcome).drop("has_rule")


def pruned(map_column: str) -> Column:
    """Filter a routed change's ``cells`` or ``data`` map to the keys listed in its rule, if it has such a list."""
    allowed_keys = col("listed")
    return map_filter(
        map_column,
        lambda key, _: allowed_keys.isNull() | array_contains(allowed_keys, key),
    )


def assign_topics(
    routed: DataFrame, key_column: Column, with_fact_cells: bool = False
) -> DataFrame:
    """Assign a ``topic`` and ``payload`` to each routed message, and a ``row_key`` to dimension changes.

    Facts and dimension changes get their pruned data as the payload. Other messages keep their payload and get a
    ``reason``. A dimension change that cannot be applied also gets a reason, with its raw payload in ``original``.
    Pruned ``cells`` are kept for dimension changes, and for facts if ``with_fact_cells`` is set.
    Messages must have been decoded with ``keep_types=True``.
    ``key_column`` evaluates to the name of the target table's key column, or null if there is no such table.
    """
    outcome = col("outcome")
    is_dimension = outcome == "dimension"
    keyed = routed.withColumn("row_key", when(is_dimension, cell(key_column)))
    is_missing_key = is_dimension & col("row_key").isNull()
    topic = (
        when(outcome == "fact", coalesce("target", lit(MISSING_SINK_TOPIC)))
        .when(is_dimension, DIMENSION_CHANGES_TOPIC)
        .when(outcome == "unusable", QUARANTINE_TOPIC)
        .otherwise(UNROUTED_TOPIC)
    )
    reason = (
        when(is_missing_key, when(key_column.isNull(), "no_target").otherwise("no_key"))
        .when(outcome.isin("no_rule", "unsupported"), outcome)
        .otherwise(col("reason"))
    )
    is_routable = outcome.isin("fact", "dimension")
    payload = when(is_routable, doc.variant_map_to_json(pruned("data"))).otherwise(
        col("payload")
    )
    return keyed.select(
        topic.alias("topic"),
        "seq",
        "received_at",
        payload.alias("payload"),
        "sink_type",
        "sink_table",
        "change_type",
        reason.alias("reason"),
        when(is_missing_key, col("payload")).alias("original"),
        "target",
        "operate_type",
        "row_key",
        when(is_routable if with_fact_cells else is_dimension, pruned("cells")).alias(
            "cells"
        ),
    )


def to_output_messages(messages: DataFrame) -> DataFrame:
    """Build the messages to publish. Dimension changes that cannot be applied are also sent to the quarantine topic."""
    columns = [
        "topic",
        "seq",
        "received_at",
        "payload",
        "sink_type",
        "sink_table",
        "change_type",
        "reason",
    ]
    missing_key = messages.filter(col("original").isNotNull())
    quarantined = missing_key.select(
        lit(QUARANTINE_TOPIC).alias("topic"),
        "seq",
        "received_at",
        col("original").alias("payload"),
        "reason",
    )
    return messages.select(*columns).unionByName(quarantined, allowMissingColumns=True)


def is_routed() -> Column:
    """Return whether a published message is a fact or dimension change, as opposed to unrouted or quarantined."""
    return col("sink_type").isin(FACT_SINK, DIMENSION_SINK)


def get_dimension_writes(messages: DataFrame) -> DataFrame:
    """Return the dimension changes that have a target table and key, in the dimension store's input schema."""
    return messages.filter(col("row_key").isNotNull()).select(
        "target", "row_key", "seq", "operate_type", "cells"
    )


def get_typed_facts(messages: DataFrame, topic: str, schema: StructType) -> DataFrame:
    """Return one topic's facts cast to ``schema``. Topics must have been assigned with ``with_fact_cells=True``."""
    return messages.filter(
        (col("topic") == topic) & (col("sink_type") == FACT_SINK)
    ).select(*cast_cells(schema))


def get_keyed_changes(
    changes: DataFrame,
    table: str,
    operations: Sequence[str],
    key_type: DataType = STRING,
) -> DataFrame:
    """Return one source table's changes, regardless of routing rules, with ``data.id`` as a nullable ``row_key``."""
    return changes.filter(is_change_of(table, *operations)).withColumn(
        "row_key", cell("id", key_type)
    )


def merge_changes(
    current: DataFrame, changes: DataFrame, key: str, apply_deletes: bool = False
) -> DataFrame:
    """Upsert changes into ``current``, with the same result as applying them one by one in ``seq`` order.

    ``changes`` has ``seq``, ``operate_type``, ``cells`` and a non-null ``row_key`` of the key's type. A change
    updates only the columns it contains, so last-write-wins applies per column rather than per row. With
    ``apply_deletes``, a delete removes the row and discards its earlier values; otherwise it is treated as an upsert.

    Changes are partially aggregated to one row per key before the shuffle, so frequently updated keys do not
    cause skew.
    """
    value_fields = [field for field in current.schema if field.name != key]
    is_delete = (col("operate_type") == DELETE) if apply_deletes else lit(False)

    def last_write(name: str) -> Column:
        return F.max(
            when(~is_delete & has_cell(name), struct("seq", cell(name).alias("value")))
        )

    net_changes = changes.groupBy(col("row_key").alias("_key")).agg(
        F.max(when(is_delete, col("seq"))).alias("_deleted_at"),
        F.max("seq").alias("_changed_at"),
        *(
            last_write(field.name).alias(f"_write_{index}")
            for index, field in enumerate(value_fields)
        ),
    )
    never_deleted = col("_deleted_at").isNull()
    merged_cols = {key: coalesce(quoted_col(key), col("_key"))}
    for index, field in enumerate(value_fields):
        write = col(f"_write_{index}")
        is_written = write.isNotNull() & (
            never_deleted | (write["seq"] > col("_deleted_at"))
        )
        value = try_cast_string(write["value"], field.dataType)
        merged_cols[field.name] = when(is_written, value).when(
            never_deleted, quoted_col(field.name)
        )
    joined = current.join(net_changes, quoted_col(key) == col("_key"), "full")
    active_rows = joined.filter(
        never_deleted | (col("_changed_at") > col("_deleted_at"))
    )
    return active_rows.select(
        *(merged_cols[name].alias(name) for name in current.columns)
    )
