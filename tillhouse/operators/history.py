"""Slowly changing dimensions: Type 2 version history and point-in-time (as-of) joins.

Input changes must have ``seq``, a non-null string ``row_key`` and ``cells``. A change updates only the columns
it contains: a null clears the value and a missing key leaves it unchanged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, lit, min_by, struct, when

from tillhouse.operators.changes import cell, has_cell
from tillhouse.operators.joins import lookup_dimension, skew_aware_join
from tillhouse.operators.sequences import (
    NEXT_COLUMN,
    WindowAggregate,
    apply_chunked_window,
    latest,
    running_max,
    running_sum,
)
from tillhouse.session import materialize

_VALIDITY_COLUMNS = ("from_seq", "valid_from", "valid_to")


def join_state_as_of(
    facts: DataFrame, key: str, dimension: DataFrame, changes: DataFrame
) -> DataFrame:
    """Add ``state``: the dimension row for ``key`` after all changes with a lower ``seq``, or null if there is none.

    Facts and changes are unioned and windowed by key, which avoids joining each fact to every change for its key.
    """
    columns = [name for name in dimension.columns if name != "id"]
    # The prefix distinguishes facts with a null key from rows whose key is the empty string.
    timeline_key = coalesce(concat(lit("#"), "row_key"), lit(""))
    timeline = (
        facts.withColumn("row_key", col(key).cast("string"))
        .unionByName(
            changes.select("seq", "row_key", "cells"), allowMissingColumns=True
        )
        .withColumn("timeline", timeline_key)
    )
    is_change = col("cells").isNotNull()
    windowed = apply_chunked_window(
        timeline,
        "timeline",
        ["seq"],
        was_changed=running_max(is_change),
        **_last_write_aggregates(columns),
    )
    enriched = lookup_dimension(
        windowed.filter(~is_change), dimension, "row_key", stored=struct(*columns)
    )
    row_exists = col("was_changed") | col("stored").isNotNull()
    return enriched.select(
        *facts.columns, when(row_exists, _previous_state(columns)).alias("state")
    )


def build_initial_history(dimension: DataFrame) -> DataFrame:
    """Build a history table with each dimension row as version 1 and null validity columns."""
    validity_types = {
        "from_seq": "long",
        "valid_from": "timestamp",
        "valid_to": "timestamp",
    }
    return dimension.select(
        "id",
        lit(1).alias("version_no"),
        *(name for name in dimension.columns if name != "id"),
        *(
            lit(None).cast(data_type).alias(name)
            for name, data_type in validity_types.items()
        ),
    )


def extend_history(history: DataFrame, changes: DataFrame) -> DataFrame:
    """Append a version for each change that creates a row or modifies a value, and close the previous version."""
    columns = [
        name
        for name in history.columns
        if name not in ("id", "version_no", *_VALIDITY_COLUMNS)
    ]
    windowed = apply_chunked_window(
        changes,
        "row_key",
        ["seq"],
        earlier=running_max("seq", include_current=False),
        **_last_write_aggregates(columns),
    )
    current_versions = history.filter(col("valid_to").isNull())
    enriched = lookup_dimension(
        windowed,
        current_versions,
        "row_key",
        stored=struct(*columns),
        version_ct="version_no",
    )
    enriched = enriched.withColumn("before", _previous_state(columns))

    new_values = [
        when(has_cell(name), cell(name)).otherwise(col("before")[name]).alias(name)
        for name in columns
    ]
    is_new_row = col("stored").isNull() & col("earlier").isNull()
    version_starts = materialize(
        enriched.filter(
            is_new_row | ~struct(*new_values).eqNullSafe(col("before"))
        ).select(
            col("row_key").alias("id"),
            coalesce("version_ct", lit(0)).alias("version_ct"),
            *new_values,
            col("seq").alias("from_seq"),
            col("received_at").alias("valid_from"),
        )
    )

    new_versions = apply_chunked_window(
        version_starts,
        "id",
        ["from_seq"],
        following=["valid_from"],
        nth=running_sum(lit(1)),
    ).withColumns(
        {
            "version_no": (col("version_ct") + col("nth")).cast("int"),
            "valid_to": col(f"{NEXT_COLUMN}.valid_from"),
        }
    )
    end_times = version_starts.groupBy("id").agg(
        min_by("valid_from", "from_seq").alias("closed_at")
    )
    existing_versions = skew_aware_join(history, end_times, "id", "left")
    existing_versions = existing_versions.withColumn(
        "valid_to", coalesce("valid_to", "closed_at")
    )
    return existing_versions.select(*history.columns).union(
        new_versions.select(*history.columns)
    )


def _last_write_aggregates(columns: Sequence[str]) -> dict[str, WindowAggregate]:
    return {
        f"_last_{name}": latest(
            ["seq"], cell(name), has_cell(name), include_current=False
        )
        for name in columns
    }


def _previous_state(columns: Sequence[str]) -> Column:
    """Return a struct of each column's last written value, or its ``stored`` value if no earlier change set it."""

    def previous_value(name: str) -> Column:
        last_write = col(f"_last_{name}")
        return (
            when(last_write.isNotNull(), last_write["value"])
            .otherwise(col("stored")[name])
            .alias(name)
        )

    return struct(*map(previous_value, columns))
