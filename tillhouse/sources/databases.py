"""JDBC access to relational databases, used as a source for routing rules and a sink for summaries."""

from __future__ import annotations

import os
import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.session import get_connector_options, materialize
from tillhouse.sources.files import HadoopFileSystem
from tillhouse.sources.tables import MicroBatch, quoted_col

JDBC_PREFIX = "jdbc:"
INSERT_BATCH_SIZE = 10_000

# Credentials are read from the environment to keep them out of command lines and progress files.
CREDENTIAL_ENV_VARS = {
    "user": "TILLHOUSE_JDBC_USER",
    "password": "TILLHOUSE_JDBC_PASSWORD",
}


@dataclass(frozen=True)
class DatabaseTable:
    """A database table, or a parenthesised subquery with an alias."""

    spark: SparkSession
    url: str
    table: str

    @classmethod
    def at(cls, spark: SparkSession, location: str) -> DatabaseTable:
        """Parse a location of the form ``<JDBC URL>#<table>``."""
        url, separator, table = location.rpartition("#")
        if not separator or not table:
            raise ValueError("a database location is written <JDBC URL>#<table>")
        return cls(spark, url, table)

    def options(self) -> dict[str, str]:
        """Return the Spark JDBC options. Extra options, such as ``driver``, come from ``spark.tillhouse.jdbc.*``."""
        credentials = {
            option: os.environ[env_var]
            for option, env_var in CREDENTIAL_ENV_VARS.items()
            if env_var in os.environ
        }
        return get_connector_options(self.spark, "jdbc") | {
            "url": self.url,
            "dbtable": self.table,
            **credentials,
        }

    def read(self, camel_case: bool = False, **options: str) -> DataFrame:
        """Read the table. Pass Spark's ``partitionColumn`` options to read a large table in parallel."""
        df = self.spark.read.format("jdbc").options(**self.options() | options).load()
        return with_camel_case_names(df) if camel_case else df

    def insert(self, df: DataFrame) -> None:
        """Append rows to the table, using one transaction per task."""
        df.write.format("jdbc").option("batchsize", INSERT_BATCH_SIZE).options(
            **self.options()
        ).mode("append").save()


@dataclass(frozen=True)
class DatabaseSink:
    """Appends streaming micro-batches to a table without requiring a primary key or an extra column.

    A marker is created under ``attempts`` before each batch is written. If the marker already exists, the batch is
    a retry and only rows missing from the table are inserted. Different batches must not contain identical rows,
    which holds for finalized windows. A task that fails after committing but before reporting to Spark is still
    rerun, which can duplicate its rows.
    """

    table: DatabaseTable
    attempts: str

    def append(self, df: DataFrame, batch: MicroBatch) -> None:
        """Append a micro-batch idempotently, so retrying the batch does not insert duplicates."""
        fs = HadoopFileSystem(self.table.spark)
        marker_path = f"{self.attempts}/{batch.writer}-{batch.number}"
        is_retry = fs.exists(marker_path)
        fs.make_folder(marker_path)
        self.table.insert(self._missing(materialize(df)) if is_retry else df)

    def _missing(self, df: DataFrame) -> DataFrame:
        """Return rows not yet in the table, querying only the batch's range of its first column (e.g. window start)."""
        range_col = quoted_col(df.columns[0])
        lower_bound, upper_bound = df.agg(F.min(range_col), F.max(range_col)).first()
        # The previous attempt may have failed before creating the table.
        self.table.insert(df.limit(0))
        existing = self.table.read().filter(
            range_col.between(lower_bound, upper_bound) | range_col.isNull()
        )
        existing = existing.select(
            *(quoted_col(field.name).cast(field.dataType) for field in df.schema)
        )
        return materialize(df.exceptAll(existing))


def with_camel_case_names(df: DataFrame) -> DataFrame:
    """Rename columns such as ``SINK_TABLE`` or ``sink_table`` to ``sinkTable``."""
    return df.toDF(
        *(
            re.sub(r"_+(.)", lambda match: match[1].upper(), name.lower())
            for name in df.columns
        )
    )
