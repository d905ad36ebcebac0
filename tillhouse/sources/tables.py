"""Versioned Parquet tables with atomic commits and idempotent batch writes.

Every write goes to a new directory under ``data/`` and is committed by creating the next numbered manifest
under ``versions/``, which lists the table's current data directories and the batches already applied.
Nothing is overwritten or deleted, so a failed write cannot corrupt the table and readers get snapshot isolation.
"""

from __future__ import annotations

import dataclasses
import hashlib
import re
import uuid
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, lit, pmod, sha2, when, xxhash64
from pyspark.sql.types import StructType

from tillhouse.session import create_parquet_writer
from tillhouse.sources.files import HadoopFileSystem

MAX_FOLDERS_PER_PARTITION = 32
TARGET_BUCKET_BYTES = 32 << 20
# A keyed table is compacted once its delta partition exceeds this fraction of the base data size.
COMPACTION_RATIO = 0.25

_UNPARTITIONED_LABEL = "all"
_SAFE_LABEL_PATTERN = "[A-Za-z0-9_-]{1,100}"
_NULL_LABEL = "no.value"


@dataclass(frozen=True)
class MicroBatch:
    """Identifies a micro-batch. Batch numbers increase per writer, and a retry reuses the same number."""

    writer: str
    number: int


@dataclass(frozen=True)
class TableVersion:
    """The manifest of a table after one commit."""

    number: int = 0
    schema: dict[str, Any] | None = None
    folders: dict[str, list[str]] = field(default_factory=dict)
    applied: dict[str, int] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)

    def includes(self, batch: MicroBatch | None) -> bool:
        return (
            batch is not None
            and batch.writer in self.applied
            and batch.number <= self.applied[batch.writer]
        )


def quoted_col(name: str) -> Column:
    """Return a backtick-quoted column reference, so the name may contain dots or spaces."""
    return col("`" + name.replace("`", "``") + "`")


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognizes as empty."""
    return (
        spark.range(0)
        .select(*(lit(None).cast(f.dataType).alias(f.name) for f in schema))
        .limit(0)
    )


class Table:
    """A versioned Parquet table, optionally partitioned by the ``partition_by`` columns.

    Rows are rebalanced by partition before writing, with large partitions split across tasks. Pass
    ``regroup=False`` to skip that shuffle when the input is already roughly clustered by partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = (),
        regroup: bool = True,
    ):
        self.spark = spark
        self.path = path
        self.partition_by = list(partition_by)
        self.regroup = regroup
        self._files = HadoopFileSystem(spark)

    def version(self) -> TableVersion:
        """Return the latest version, using exponential search to avoid listing a long version history."""
        latest, step = 0, 1
        while self._files.exists(self._version_file(latest + step)):
            latest, step = latest + step, step * 2
        while step := step // 2:
            if self._files.exists(self._version_file(latest + step)):
                latest += step
        return self._load(latest) if latest else TableVersion()

    def exists(self) -> bool:
        return self._files.exists(self._version_file(1))

    def partitions(self) -> list[str]:
        """Return the sorted labels of the first partition column. Dates are formatted as ``yyyy-MM-dd``."""
        return sorted(self.version().folders)

    def read(
        self,
        partitions: Iterable[Any] | None = None,
        version: TableVersion | None = None,
    ) -> DataFrame:
        """Read the latest or a given version, optionally pruned to the given values of the first partition column."""
        version = version or self.version()
        if version.schema is None:
            raise FileNotFoundError(f"no table at {self.path}")
        labels = (
            version.folders
            if partitions is None
            else {encode_partition_value(value) for value in partitions}
        )
        return self._scan(
            version,
            [folder for label in labels for folder in version.folders.get(label, [])],
        )

    def declare(self, schema: StructType, **notes: Any) -> Table:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self._publish(TableVersion(), schema, {}, notes=notes)
        return self

    def replace(
        self, df: DataFrame, batch: MicroBatch | None = None, **notes: Any
    ) -> Table:
        """Overwrite the table with ``df``."""
        base = self.version()
        if not base.includes(batch):
            self._publish(base, df.schema, self._write(df), batch, notes)
        return self

    def replace_partitions(
        self, df: DataFrame, clear: Iterable[Any] = (), batch: MicroBatch | None = None
    ) -> Table:
        """Overwrite the partitions present in ``df``, drop any others listed in ``clear`` and keep the rest."""
        base = self.version()
        if not base.includes(batch):
            cleared_labels = {encode_partition_value(value) for value in clear}
            retained = {
                label: folders
                for label, folders in base.folders.items()
                if label not in cleared_labels
            }
            self._publish(base, df.schema, retained | self._write(df), batch)
        return self

    def append(self, df: DataFrame, batch: MicroBatch | None = None) -> Table:
        """Append ``df``, compacting the small directories of any partition that has accumulated too many."""
        base = self.version()
        if base.includes(batch):
            return self
        folders = {
            label: self._worth_keeping(paths) for label, paths in base.folders.items()
        }
        to_compact = [
            folder
            for label, paths in base.folders.items()
            for folder in paths[len(folders[label]) :]
        ]
        if to_compact:
            df = df.unionByName(self._scan(base, to_compact))
        for label, new_folders in self._write(df).items():
            folders[label] = folders.get(label, []) + new_folders
        self._publish(base, df.schema, folders, batch)
        return self

    def mark(self, batch: MicroBatch | None) -> None:
        """Record a batch as applied without changing any data."""
        base = self.version()
        if batch and not base.includes(batch):
            self._publish(base, StructType.fromJson(base.schema), base.folders, batch)

    def adopt(self, folder: str | None, schema: StructType) -> None:
        """Overwrite the table by moving a staged Parquet directory into it, or truncate it if ``folder`` is None."""
        folders = {}
        if folder is not None:
            target = self._new_folder()
            self._files.move(folder, f"{self.path}/{target}")
            folders[_UNPARTITIONED_LABEL] = [target]
        self._publish(self.version(), schema, folders)

    def size(self, partition: Any) -> int:
        """Return the size of one partition in bytes."""
        folders = self.version().folders.get(encode_partition_value(partition), [])
        return sum(self._files.size(f"{self.path}/{folder}") for folder in folders)

    def unused_folders(self, keep_versions: int = 2) -> list[str]:
        """List data directories not referenced by the latest versions. Only vacuum them while no job is writing."""
        latest = self.version().number
        retained = [
            self._load(number)
            for number in range(max(latest - keep_versions, 0) + 1, latest + 1)
        ]
        referenced = {
            folder.split("/")[1]
            for version in retained
            for paths in version.folders.values()
            for folder in paths
        }
        return [
            f"{self.path}/data/{name}"
            for name in self._files.folders(f"{self.path}/data")
            if name not in referenced
        ]

    def _worth_keeping(self, folders: list[str]) -> list[str]:
        """Return the directories to exclude from compaction.

        Below the directory limit this is all of them; otherwise, the oldest that are each larger than all newer ones combined.
        """
        if len(folders) < MAX_FOLDERS_PER_PARTITION:
            return folders
        sizes = [self._files.size(f"{self.path}/{folder}") for folder in folders]
        compact_from = next(
            (
                index
                for index, size in enumerate(sizes)
                if size <= sum(sizes[index + 1 :])
            ),
            None,
        )
        return folders[:compact_from]

    def _scan(self, version: TableVersion, folders: Sequence[str]) -> DataFrame:
        schema = StructType.fromJson(version.schema)
        if not folders:
            return empty_dataframe(self.spark, schema)
        reader = self.spark.read.schema(schema).option("recursiveFileLookup", "true")
        return reader.parquet(*(f"{self.path}/{folder}" for folder in folders))

    def _write(self, df: DataFrame) -> dict[str, list[str]]:
        folder = self._new_folder()
        target = f"{self.path}/{folder}"
        if not self.partition_by:
            create_parquet_writer(df).save(target)
            return {_UNPARTITIONED_LABEL: [folder]}
        partition_cols = {
            f"by_{name}": _encode_partition_column(name) for name in self.partition_by
        }
        output_df = df.withColumns(partition_cols)
        if self.regroup:
            output_df = output_df.hint("rebalance", *partition_cols)
        create_parquet_writer(output_df).partitionBy(*partition_cols).save(target)
        return {
            name.split("=", 1)[1]: [f"{folder}/{name}"]
            for name in self._files.folders(target)
        }

    def _publish(
        self,
        base: TableVersion,
        schema: StructType,
        folders: dict[str, list[str]],
        batch: MicroBatch | None = None,
        notes: dict[str, Any] | None = None,
    ) -> None:
        """Commit the version after ``base``. Fails if a concurrent writer has already committed it."""
        applied = base.applied | ({batch.writer: batch.number} if batch else {})
        version = TableVersion(
            base.number + 1,
            schema.jsonValue(),
            folders,
            applied,
            base.notes | (notes or {}),
        )
        self._files.write_json(
            self._version_file(version.number), dataclasses.asdict(version)
        )

    def _load(self, number: int) -> TableVersion:
        return TableVersion(**self._files.read_json(self._version_file(number)))

    def _version_file(self, number: int) -> str:
        return f"{self.path}/versions/{number:010d}.json"

    @staticmethod
    def _new_folder() -> str:
        return f"data/{uuid.uuid4().hex}"


def replace_tables(
    df: DataFrame, root: str, table_name_col: str, table_names: Iterable[str]
) -> None:
    """Overwrite several tables under ``root`` in one pass, routing each row by ``table_name_col``."""
    spark = df.sparkSession
    with HadoopFileSystem(spark).staged(df, root, table_name_col) as folders:
        for name in sorted({*table_names, *folders}):
            Table(spark, f"{root}/{name}").adopt(
                folders.get(name), df.drop(table_name_col).schema
            )


class KeyedTable:
    """A merge-on-read table that supports upserts and deletes by key.

    Rows are hash-bucketed by key, so a lookup reads only the buckets it needs. An update appends the new rows for
    its keys to a delta partition, where they supersede older rows. The table is fully rewritten only while it is
    small, or when the delta partition exceeds ``COMPACTION_RATIO`` of the base data size.
    """

    _BUCKET = "key_bucket"
    _RECENT = -1
    # An update writes tombstones for its keys at an even revision, and their new rows at the next odd revision.
    _REVISION = "key_revision"

    def __init__(
        self, spark: SparkSession, path: str, bucket_bytes: int = TARGET_BUCKET_BYTES
    ):
        self.table = Table(spark, path, [self._BUCKET], regroup=False)
        self.bucket_bytes = bucket_bytes

    @property
    def key(self) -> str:
        return self.table.version().notes["key"]

    def create(self, df: DataFrame, key: str) -> KeyedTable:
        """Create the table from ``df`` if it does not exist."""
        return self if self.table.exists() else self.replace(df, key)

    def declare(self, schema: StructType, key: str, **notes: Any) -> KeyedTable:
        """Create an empty table if it does not exist."""
        self.table.declare(schema, key=key, buckets=1, **notes)
        return self

    def replace(
        self, df: DataFrame, key: str, batch: MicroBatch | None = None
    ) -> KeyedTable:
        """Overwrite the table with ``df``, rebucketing if the data needs at least twice as many buckets."""
        num_buckets = self.table.version().notes.get("buckets", 1)
        self._store(df, key, num_buckets, batch)
        if (
            required_buckets := self._merged_bytes(num_buckets, num_buckets)
            // self.bucket_bytes
        ) >= 2 * num_buckets:
            self._store(self.read(), key, required_buckets)
        return self

    def read(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally filtered to the keys in the single-column ``keys_df``."""
        version = self.table.version()
        key_col, buckets = quoted_col(version.notes["key"]), range(
            version.notes["buckets"]
        )
        if keys_df is not None and len(buckets) > 1:
            buckets = [
                row[0]
                for row in keys_df.select(
                    _hash_bucket(keys_df.columns[0], len(buckets))
                )
                .distinct()
                .collect()
            ]
        df, delta_df = (
            self.table.read(partitions, version)
            for partitions in (buckets, [self._RECENT])
        )
        if keys_df is not None:
            lookup_df = keys_df.toDF("_key").distinct()
            df, delta_df = (
                part_df.join(lookup_df, key_col == col("_key"), "left_semi")
                for part_df in (df, delta_df)
            )
        if encode_partition_value(self._RECENT) in version.folders:
            latest_df = delta_df.groupBy(key_col.alias("_key")).agg(
                F.max(self._REVISION).alias("_latest")
            )
            key_matches = key_col == col("_key")
            revision = col(self._REVISION)
            upserts_df = delta_df.filter(revision % 2 == 1).join(
                latest_df, key_matches & (revision == col("_latest")), "left_semi"
            )
            df = df.join(latest_df, key_matches, "left_anti").union(upserts_df)
        return df.drop(self._BUCKET, self._REVISION)

    def update(
        self,
        keys_df: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        batch: MicroBatch | None = None,
    ) -> None:
        """Replace the rows for the keys in the single-column ``keys_df`` with the result of ``transform``.

        ``transform`` may receive the whole table, so it must pass rows with other keys through unchanged.
        """
        version = self.table.version()
        if version.includes(batch):
            return
        key = version.notes["key"]
        base_bytes = self._merged_bytes(version.notes["buckets"], sampled=3)
        if (
            base_bytes < COMPACTION_RATIO * self.bucket_bytes
            or self.table.size(self._RECENT) > COMPACTION_RATIO * base_bytes
        ):
            self.replace(transform(self.read()), key, batch)
            return
        tombstones_df = (
            keys_df.toDF(key)
            .distinct()
            .withColumn(self._REVISION, lit(2 * version.number).cast("long"))
        )
        delta_df = transform(self.read(keys_df)).withColumn(
            self._REVISION, lit(2 * version.number + 1)
        )
        delta_df = delta_df.unionByName(
            tombstones_df, allowMissingColumns=True
        ).withColumn(self._BUCKET, lit(self._RECENT))
        self.table.append(delta_df.hint("rebalance"), batch)

    def _merged_bytes(self, num_buckets: int, sampled: int) -> int:
        """Estimate the total size of all buckets in bytes from the first ``sampled`` buckets."""
        sizes = [self.table.size(bucket) for bucket in range(min(num_buckets, sampled))]
        return sum(sizes) * num_buckets // len(sizes)

    def _store(
        self, df: DataFrame, key: str, num_buckets: int, batch: MicroBatch | None = None
    ) -> None:
        """Overwrite the table with ``df`` bucketed by key, skipping the shuffle if there is only one bucket."""
        df = df.withColumns(
            {
                self._REVISION: lit(1).cast("long"),
                self._BUCKET: _hash_bucket(key, num_buckets).cast("int"),
            }
        )
        target_table = Table(
            self.table.spark, self.table.path, [self._BUCKET], regroup=num_buckets > 1
        )
        target_table.replace(df, batch, key=key, buckets=num_buckets)


def _hash_bucket(key: str, num_buckets: int) -> Column:
    return pmod(xxhash64(quoted_col(key)), lit(num_buckets))


def encode_partition_value(value: Any) -> str:
    """Encode a partition value as a directory name, hashing it if not path-safe. The rows keep the original value."""
    if value is None:
        return _NULL_LABEL
    text = str(value)
    return (
        text
        if re.fullmatch(_SAFE_LABEL_PATTERN, text)
        else f"sha.{hashlib.sha256(text.encode()).hexdigest()}"
    )


def _encode_partition_column(name: str) -> Column:
    text = col(name).cast("string")
    safe_label = when(text.rlike(rf"\A{_SAFE_LABEL_PATTERN}\z"), text)
    return coalesce(safe_label, concat(lit("sha."), sha2(text, 256)), lit(_NULL_LABEL))
