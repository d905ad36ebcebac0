"""Spark session defaults, the shared scratch directory, and concurrent execution of independent actions."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

SHARED_DIR_CONF_KEY = "spark.checkpoint.dir"
MAX_PARALLEL_ACTIONS = 8

# Config key for the approximate maximum number of rows a task should sort or aggregate in memory.
ROWS_PER_TASK_CONF_KEY = "spark.tillhouse.taskRows"
DEFAULT_ROWS_PER_TASK = 300_000

DEFAULT_SPARK_CONF = {
    # Split skewed join partitions even if that adds a shuffle for the next operator.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Accept JSON objects with duplicate keys; the last value is used.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Arrow batches are off-heap in both the JVM and the Python worker, and each retains its peak allocation.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20),
    # Keep streaming state off-heap and upload only the changelog after each micro-batch.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count adds a read before every write. Enable it to monitor state size.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Otherwise every state partition preallocates megabytes of disk, even when empty.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    # Merge session windows before the shuffle, so a high-volume device shuffles a few rows instead of all its views.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}

LOCAL_SPARK_CONF = {
    # The default manager spawns a shell process for every rename on the local file system.
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


def build_session(name: str = "tillhouse") -> SparkSession:
    """Build the session for a command-line run. The master and resources come from ``spark-submit``."""
    return apply_default_conf(
        SparkSession.builder.appName(name)
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def apply_default_conf(spark: SparkSession) -> SparkSession:
    """Apply the library's defaults to every config key that is not already set."""
    defaults = dict(DEFAULT_SPARK_CONF)
    if _is_local(spark):
        defaults.update(LOCAL_SPARK_CONF)
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    for name, value in defaults.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_max_rows_per_task(spark: SparkSession) -> int:
    """Return the approximate maximum number of rows a task should sort or aggregate in memory."""
    return int(spark.conf.get(ROWS_PER_TASK_CONF_KEY, str(DEFAULT_ROWS_PER_TASK)))


def estimate_num_partitions(spark: SparkSession, row_count: int) -> int | None:
    """Return a partition count that bounds the rows per task, or None if the default parallelism is enough.

    Spark sizes partitions by compressed bytes, a poor estimate of the memory narrow rows need in a sort or hash map.
    """
    num_partitions = -(-row_count // get_max_rows_per_task(spark))
    return (
        max(num_partitions, get_shuffle_partitions(spark))
        if num_partitions > spark.sparkContext.defaultParallelism
        else None
    )


def get_connector_options(spark: SparkSession, connector: str) -> dict[str, str]:
    """Return the connector options set in the session config as ``spark.tillhouse.<connector>.<option>``."""
    prefix = f"spark.tillhouse.{connector}."
    return {
        name.removeprefix(prefix): value
        for name, value in spark.conf.getAll.items()
        if name.startswith(prefix)
    }


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Only local sessions fall back to a temporary directory."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_CONF_KEY, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir.rstrip("/")
    if not _is_local(spark):
        raise ValueError(
            f"set {SHARED_DIR_CONF_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillhouse-"))
    return sc.getCheckpointDir()


def generate_unique_name(prefix: str) -> str:
    return f"{prefix}-{uuid.uuid4().hex}"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return generate_unique_name(f"{get_shared_dir(spark)}/{prefix}")


def create_parquet_writer(rows: DataFrame) -> DataFrameWriter:
    """Create a Parquet writer that omits the ``_SUCCESS`` marker, for output read only after the write returns."""
    return rows.write.format("parquet").option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to the shared directory and read it back, so the result is durable and never recomputed.

    The output is deleted when the application exits.
    """
    spark = rows.sparkSession
    output_dir = new_scratch_path(spark, "step")
    create_parquet_writer(rows).save(output_dir)
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(output_dir)
    hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(
        hadoop_path
    )
    return spark.read.schema(rows.schema).parquet(output_dir)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def override_conf(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Override a session config value for the duration of a ``with`` block."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


def run_in_parallel(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently so that small jobs do not leave the cluster idle."""
    with ThreadPoolExecutor(MAX_PARALLEL_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def _is_local(spark: SparkSession) -> bool:
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")
