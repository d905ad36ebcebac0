"""Build typed tables for analysts by inferring schemas from the schemaless change feed."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from functools import partial, reduce
from itertools import groupby

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode_outer,
    greatest,
    inline,
    lit,
    struct,
    timestamp_millis,
    when,
)
from pyspark.sql.types import DecimalType

from tillhouse.functions.localtime import parse_epoch_ms
from tillhouse.operators import changes as feed
from tillhouse.schemas import LONG, MESSAGE_SCHEMA, STRING, build_schema
from tillhouse.session import run_in_parallel, new_scratch_path
from tillhouse.sources.dataset import Dataset
from tillhouse.sources.files import HadoopFileSystem
from tillhouse.sources.tables import Table, encode_partition_value, empty_dataframe

# A feed with more columns than this across all tables is using data values as keys, so it has no schema to infer.
MAX_COLUMNS = 100_000

# Each parser returns null unless the conversion is lossless. A column gets the first type that parses all its values.
TYPE_PARSERS: dict[str, Callable[[Column], Column]] = {
    "integer": lambda text: when(
        text.rlike(r"\A(?:0|-?[1-9][0-9]*)\z"), text.try_cast(LONG)
    ),
    "decimal": lambda text: when(
        text.rlike(r"\A-?(?:0|[1-9][0-9]{0,18})(?:\.[0-9]{1,6})?\z"),
        text.try_cast(DecimalType(25, 6)),
    ),
    "time": lambda text: timestamp_millis(parse_epoch_ms(text)),
    "text": lambda text: text,
}
NUMERIC_TYPES = ("integer", "decimal")

_SUM_TYPE = DecimalType(38, 6)
PROFILE_SCHEMA = build_schema(
    source_table=STRING,
    column_name=STRING,
    column_type=STRING,
    row_ct=LONG,
    value_ct=LONG,
    value_sum=_SUM_TYPE,
)


def store_typed_sources(spark: SparkSession, source: str, output: str) -> list[Table]:
    """Write each source table's changes to a typed table, with a column for every key seen in those changes.

    Each row keeps its change's offset and type as ``_seq`` and ``_type``. Table metadata (``notes``) records the
    source table and column mapping. A rerun overwrites the tables and truncates those that are no longer in the feed.
    """
    decoded_df = feed.decode_changes(Dataset(spark, source)["ods_base_db_m"])
    decoded_df = decoded_df.withColumn(
        "payload", when(col("reason").isNotNull(), col("payload"))
    )
    staging_table = Table(
        spark, new_scratch_path(spark, "changes"), ["source_table"], regroup=False
    ).replace(decoded_df)
    root = f"{output}/typed_sources"

    def write_typed_table(name: str, columns: Sequence[Row]) -> Table:
        columns = [column for column in columns if column.name is not None]
        column_mapping = dict(
            zip(
                _sanitize_column_names([column.name for column in columns]),
                ((x.name, x.kind) for x in columns),
            )
        )
        typed_cols = (
            TYPE_PARSERS[type_name](feed.cell(key)).alias(col_name)
            for col_name, (key, type_name) in column_mapping.items()
        )
        df = staging_table.read([name]).select(
            col("seq").alias("_seq"), col("change_type").alias("_type"), *typed_cols
        )
        return Table(spark, f"{root}/table-{encode_partition_value(name)}").replace(
            df, source_table=name, columns=column_mapping
        )

    columns_by_table = groupby(
        infer_columns(staging_table.read()), lambda column: column.source_table
    )
    tables = run_in_parallel(
        spark,
        *(
            partial(write_typed_table, name, list(columns))
            for name, columns in columns_by_table
        ),
    )
    for path in {f"{root}/{name}" for name in HadoopFileSystem(spark).folders(root)} - {
        table.path for table in tables
    }:
        Table(spark, path).replace(
            empty_dataframe(spark, build_schema(_seq=LONG, _type=STRING)), columns={}
        )
    rejected_df = staging_table.read([None]).select(*MESSAGE_SCHEMA.names, "reason")
    Table(spark, f"{output}/quarantine_typed_sources").replace(rejected_df)
    return tables


def infer_columns(changes_df: DataFrame) -> list[Row]:
    """Return each column's ``source_table``, ``name`` and ``kind``, sorted. A change with no columns yields a null name."""
    cells_df = changes_df.dropna(subset="source_table").select(
        "source_table", explode_outer("cells").alias("name", "text")
    )
    text = col("text")
    candidate_types = (
        when(count(parse(text)) == greatest(count(text), lit(1)), type_name)
        for type_name, parse in TYPE_PARSERS.items()
    )
    columns_df = cells_df.groupBy("source_table", "name").agg(
        coalesce(*candidate_types, lit("text")).alias("kind")
    )
    columns = columns_df.orderBy("source_table", "name").take(MAX_COLUMNS + 1)
    if len(columns) > MAX_COLUMNS:
        raise ValueError(f"the change feed has more than {MAX_COLUMNS} columns")
    return columns


def profile_tables(spark: SparkSession, tables: Sequence[Table]) -> DataFrame:
    """Return the type, row count, non-null count and numeric sum of each column in the typed tables."""
    profile_dfs = [empty_dataframe(spark, PROFILE_SCHEMA)]
    for table in tables:
        metadata = table.version().notes
        column_stats = [
            struct(
                *map(lit, (metadata["source_table"], source_name, type_name)),
                count("*"),
                count(col_name),
                F.sum(
                    (col(col_name) if type_name in NUMERIC_TYPES else lit(None)).cast(
                        _SUM_TYPE
                    )
                ),
            ).cast(PROFILE_SCHEMA)
            for col_name, (source_name, type_name) in metadata["columns"].items()
        ]
        if column_stats:
            profile_dfs.append(
                table.read()
                .agg(array(*column_stats).alias("columns"))
                .select(inline("columns"))
            )
    return reduce(DataFrame.union, profile_dfs)


def _sanitize_column_names(names: Sequence[str]) -> list[str]:
    """Replace names that are not simple identifiers, or are case-insensitive duplicates, with ``_<position>``."""
    sanitized_names: dict[str, str] = {}
    for position, name in enumerate(names):
        is_valid = (
            re.fullmatch(r"[A-Za-z][A-Za-z0-9_]*", name)
            and name.lower() not in sanitized_names
        )
        col_name = name if is_valid else f"_{position}"
        sanitized_names[col_name.lower()] = col_name
    return list(sanitized_names.values())
