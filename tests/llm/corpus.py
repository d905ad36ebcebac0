"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "text_hash node key count score word level shard epoch cluster n_tokens gaps rest matches findings content width "
    "copies tile side part pair host path rule verdict links component_id fingerprint n row"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two WORDS",
    "ÉÀ İ ß\u00a0x \u2003 😀 漢字 \x00 \x1c x",
]
EDGE_CASE_TEXTS += ["a " * 9, "z" * 5000]

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def table(spark: SparkSession, rows: Sequence[tuple], schema_ddl: str) -> DataFrame:
    """Create a DataFrame with a few partitions and extra columns that collide with the operators' internal ones."""
    schema = StructType.fromDDL(schema_ddl)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )
    extra_columns = {
        name: lit("extra")
        for name in CONFLICTING_COLUMN_NAMES
        if name not in schema.names
    }
    return (
        spark.createDataFrame(arrow_table, schema)
        .coalesce(3)
        .withColumns(extra_columns)
    )


def documents(
    spark: SparkSession, rows: Sequence[tuple[int | None, str | None]]
) -> DataFrame:
    return table(spark, list(rows), "doc_id long, text string")


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWERCASE_TABLE)
    )


def generate_zipf_words(
    rng: random.Random, length: int, vocab_size: int = 5000
) -> list[str]:
    """Generate words with a Zipf-like frequency distribution, as in natural text."""
    return [f"w{int(vocab_size ** rng.random())}" for _ in range(length)]


def reference_connected_components(
    node_ids: Sequence[int], edges: Sequence[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest id in its connected component, using iterative label propagation."""
    component_ids = {node_id: node_id for node_id in node_ids}
    changed = True
    while changed:
        changed = False
        for src, dst in edges:
            if component_ids[src] != component_ids[dst]:
                component_ids[src] = component_ids[dst] = min(
                    component_ids[src], component_ids[dst]
                )
                changed = True
    return component_ids
