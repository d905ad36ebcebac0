"""Routing rules that define the sink and the retained columns for each type of CDC event."""

from __future__ import annotations

import dataclasses
import json
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit
from pyspark.sql.types import ArrayType, StructField, StructType

from tillhouse.schemas import RULE_SCHEMA, STRING
from tillhouse.sources.databases import JDBC_PREFIX, DatabaseTable
from tillhouse.sources.tables import Table
from tillhouse.sources.topics import is_valid_topic_name

# The values of ``sink_type`` that produce output.
FACT_SINK = "kafka"
DIMENSION_SINK = "hbase"

DEFAULT_PRIMARY_KEY = "id"

# Rules are configuration, roughly three per source table. This limit keeps them safe to broadcast.
MAX_RULES = 20_000


@dataclass(frozen=True)
class RoutingRule:
    """Sink configuration for one source table and operation type."""

    source_table: str
    operate_type: str
    sink_type: str | None = None
    sink_table: str | None = None
    sink_columns: str | None = None
    sink_pk: str | None = None
    sink_extend: str | None = None

    @property
    def columns(self) -> list[str] | None:
        """The column names to keep, exactly as listed, or None to keep all columns."""
        return self.sink_columns.split(",") if self.sink_columns else None

    @property
    def target(self) -> str | None:
        """The target topic or dimension table, or None if the sink is invalid. Dimension names are lowercased."""
        if self.sink_type not in (FACT_SINK, DIMENSION_SINK) or not is_valid_topic_name(
            self.sink_table
        ):
            return None
        return (
            self.sink_table.lower()
            if self.sink_type == DIMENSION_SINK
            else self.sink_table
        )


def load_rules(spark: SparkSession, location: str) -> list[RoutingRule]:
    """Load the current rules from a JDBC table, a versioned table or plain Parquet files."""
    if location.startswith(JDBC_PREFIX):
        return collect_rules(DatabaseTable.at(spark, location).read())
    table = Table(spark, location)
    return collect_rules(
        table.read()
        if table.exists()
        else spark.read.schema(RULE_SCHEMA).parquet(location)
    )


def collect_rules(rules_df: DataFrame) -> list[RoutingRule]:
    """Collect, deduplicate and sort the rules. Raises ValueError if there are none, too many, or any conflict."""
    rows = rules_df.select(*RULE_SCHEMA.names).limit(MAX_RULES + 1).collect()
    if not rows:
        raise ValueError("there are no routing rules")
    if len(rows) > MAX_RULES:
        raise ValueError(f"there are more than {MAX_RULES} routing rules")
    rules = {RoutingRule(*row) for row in rows}
    duplicate_keys = [
        key
        for key, count in Counter(
            (r.source_table, r.operate_type) for r in rules
        ).items()
        if count > 1
    ]
    if duplicate_keys:
        raise ValueError(f"several routing rules for {sorted(duplicate_keys)}")
    return sorted(rules, key=lambda rule: (rule.source_table, rule.operate_type))


def rules_to_dataframe(spark: SparkSession, rules: Sequence[RoutingRule]) -> DataFrame:
    """Convert rules to a DataFrame, adding each rule's ``target`` and its parsed column list as ``listed``."""
    schema = StructType(
        [
            *RULE_SCHEMA,
            StructField("target", STRING),
            StructField("listed", ArrayType(STRING)),
        ]
    )
    rows = [
        dataclasses.asdict(rule) | {"target": rule.target, "listed": rule.columns}
        for rule in rules
    ]
    return spark.range(0, 1, 1, 1).select(
        inline(from_json(lit(json.dumps(rows)), ArrayType(schema)))
    )
