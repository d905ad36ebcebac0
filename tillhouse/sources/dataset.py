"""A directory of input tables, each stored as ``<name>.parquet``."""

from __future__ import annotations

import datetime as dt
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.schemas import DIMENSION_SCHEMAS, MESSAGE_SCHEMA, TABLE_SCHEMAS
from tillhouse.session import run_in_parallel, apply_default_conf
from tillhouse.sources.files import HadoopFileSystem
from tillhouse.sources.topics import ParquetTopic

# As-of date for age and recency in the built-in queries. Jobs take the date as an argument instead.
REPORT_DATE = dt.date(2024, 2, 1)


class Dataset:
    """The raw feeds, routing rules, detail topics and dimensions stored in one directory."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = apply_default_conf(spark)
        self.folder = base_dir.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        """Read a table with its declared schema."""
        df = self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(self.path(name))
        return (
            ParquetTopic(self.spark, self.path(name)).for_parsing(df)
            if TABLE_SCHEMAS[name] is MESSAGE_SCHEMA
            else df
        )

    def dimensions(self) -> dict[str, DataFrame]:
        return {name: self[name] for name in DIMENSION_SCHEMAS}

    def check(self, *names: str) -> None:
        """Validate the named tables, raising one error for all missing tables, missing columns and type mismatches."""
        errors_per_table = run_in_parallel(
            self.spark, *(partial(self._problems, name) for name in names)
        )
        errors = [error for table_errors in errors_per_table for error in table_errors]
        if errors:
            raise ValueError("unexpected input: " + "; ".join(errors))

    def _problems(self, name: str) -> list[str]:
        if not HadoopFileSystem(self.spark).exists(self.path(name)):
            return [f"{name} is missing"]
        actual_types = dict(self.spark.read.parquet(self.path(name)).dtypes)
        expected_types = {
            field.name: field.dataType.simpleString() for field in TABLE_SCHEMAS[name]
        }
        return [
            f"{name}.{column} is {actual_types.get(column, 'missing')} but should be {expected_type}"
            for column, expected_type in expected_types.items()
            if actual_types.get(column) != expected_type
        ]
