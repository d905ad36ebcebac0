"""Append-only message topics backed by Parquet directories or Kafka.

A message has a sequence number ``seq``, an arrival time ``received_at`` and a ``payload``, usually JSON. Any other
column is a header. A location such as ``kafka://host:9092/name`` is a Kafka topic; any other is a file system path.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    assert_true,
    coalesce,
    col,
    create_map,
    get,
    lit,
    regexp_extract,
    struct,
    try_element_at,
)
from pyspark.sql.types import StructType

from tillhouse.schemas import MESSAGE_SCHEMA, build_string_schema
from tillhouse.session import get_connector_options
from tillhouse.sources.files import HadoopFileSystem
from tillhouse.sources.tables import MicroBatch, empty_dataframe

KAFKA_PREFIX = "kafka://"

# A batch directory name encodes the writer and the batch number.
_BATCH_DIR_PATTERN = r"batch=([^/]+)-([0-9]{10})"

# Spark's minimum file split is much larger than the amount of data that justifies a separate parsing task.
_MIN_SPLIT_BYTES = 4 << 20
_PARSE_TASK_BYTES = 256 << 10

# The offset and partition number are packed into one ``seq``, which increases within each Kafka partition.
_MAX_KAFKA_PARTITIONS = 1 << 16


def is_valid_topic_name(name: str | None) -> bool:
    """Check whether a name from the routing rules is safe to use as a topic or directory name."""
    return (
        name is not None
        and re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9._-]{0,248}", name) is not None
    )


def build_message_schema(*headers: str) -> StructType:
    """Return the message schema extended with the given string header columns."""
    return StructType([*MESSAGE_SCHEMA, *build_string_schema(*headers)])


@dataclass(frozen=True)
class ParquetTopic:
    """A topic stored as Parquet files that contain either raw messages or typed rows."""

    spark: SparkSession
    path: str

    def is_typed(self) -> bool:
        """Check whether the files contain typed rows. An empty topic is assumed to receive raw messages."""
        if not HadoopFileSystem(self.spark).exists(self.path):
            return False
        files = (
            self.spark.read.schema(MESSAGE_SCHEMA)
            .option("recursiveFileLookup", "true")
            .parquet(self.path)
            .inputFiles()
        )
        return (
            bool(files) and "payload" not in self.spark.read.parquet(files[0]).columns
        )

    def read(self, schema: StructType = MESSAGE_SCHEMA) -> DataFrame:
        """Read the topic's current contents as a batch DataFrame."""
        if not HadoopFileSystem(self.spark).exists(self.path):
            return empty_dataframe(self.spark, schema)
        return (
            self.spark.read.schema(schema)
            .option("recursiveFileLookup", "true")
            .parquet(self.path)
        )

    def stream(
        self, schema: StructType = MESSAGE_SCHEMA, batch_limit: int | None = None
    ) -> DataFrame:
        """Stream the topic from the beginning, oldest files first, with at most ``batch_limit`` files per trigger."""
        reader = self.spark.readStream.schema(schema).option(
            "recursiveFileLookup", "true"
        )
        if batch_limit:
            reader = reader.option("maxFilesPerTrigger", batch_limit)
        # The file source accepts only directories and globs, so a single file is passed as a glob.
        parent_dir, _, name = self.path.rpartition("/")
        return reader.parquet(
            f"{parent_dir or '.'}/{{{name}}}"
            if HadoopFileSystem(self.spark).is_file(self.path)
            else self.path
        )

    def stream_in_form(
        self, schema: StructType, is_typed: bool, batch_limit: int | None = None
    ) -> DataFrame:
        """Stream the topic as typed rows of ``schema`` if ``is_typed``, otherwise as raw messages.

        Typed rows use the file modification time as ``received_at``. A row in the other format fails the query
        rather than being silently dropped.
        """
        expected_schema = schema
        sentinel_field = MESSAGE_SCHEMA["payload"]
        if not is_typed:
            expected_schema = MESSAGE_SCHEMA
            sentinel_field = next(
                column for column in schema if column.name not in MESSAGE_SCHEMA.names
            )
        df = self.stream(StructType([*expected_schema, sentinel_field]), batch_limit)
        if is_typed:
            df = df.withColumn("received_at", col("_metadata.file_modification_time"))
        other_format = "messages" if is_typed else "typed"
        format_check = assert_true(
            col(sentinel_field.name).isNull(),
            f"{self.path} has rows of another form: {other_format}",
        )
        return df.filter(format_check.isNull()).drop(sentinel_field.name)

    def position(self) -> dict[str, int]:
        """Return the topic's end position as the latest batch number per writer."""
        matches = filter(
            None,
            (
                re.fullmatch(_BATCH_DIR_PATTERN, name)
                for name in HadoopFileSystem(self.spark).folders(self.path)
            ),
        )
        return {match[1]: int(match[2]) for match in matches}

    def stream_after(
        self, position: Mapping[str, int], schema: StructType, batch_limit: int | None
    ) -> DataFrame:
        """Stream the messages from batches written after ``position``."""
        writer, batch_number = (
            regexp_extract(
                "_metadata.file_path", f"/{_BATCH_DIR_PATTERN}/[^/]*$", group
            )
            for group in (1, 2)
        )
        position_map = create_map(
            *(lit(x) for pair in position.items() for x in pair)
        ).cast("map<string, long>")
        is_skipped = batch_number.try_cast("long") <= try_element_at(
            position_map, writer
        )
        return self.stream(schema, batch_limit).filter(~is_skipped.eqNullSafe(True))

    def for_parsing(self, messages_df: DataFrame) -> DataFrame:
        """Repartition messages for parallel parsing if the topic's files are too small to split across cores."""
        parallelism = self.spark.sparkContext.defaultParallelism
        size_bytes = HadoopFileSystem(self.spark).size(self.path)
        num_tasks = min(size_bytes // _PARSE_TASK_BYTES, parallelism)
        return (
            messages_df.repartition(num_tasks, "seq")
            if num_tasks > 2 * (size_bytes // _MIN_SPLIT_BYTES + 1)
            else messages_df
        )

    def append(self, df: DataFrame, batch: MicroBatch) -> None:
        """Append a batch of rows exactly once."""
        root, _, name = self.path.rstrip("/").rpartition("/")
        _publish_to_parquet_topics(
            df.withColumn("topic", lit("rows")), root or ".", batch, {"rows": name}
        )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector on the classpath.

    Connector options, such as ``startingOffsets``, ``groupIdPrefix`` or ``kafka.security.protocol``, come from
    ``settings`` and from the ``spark.tillhouse.kafka.*`` session configuration.
    """

    spark: SparkSession
    servers: str
    name: str
    settings: Mapping[str, str] = field(default_factory=dict)

    def is_typed(self) -> bool:
        return False

    def for_parsing(self, messages_df: DataFrame) -> DataFrame:
        return messages_df

    def options(self, batch_limit: int | None = None) -> dict[str, str]:
        options = {
            "startingOffsets": "earliest",
            **get_connector_options(self.spark, "kafka"),
            **self.settings,
        }
        options |= {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "includeHeaders": "true",
        }
        return options | (
            {"maxOffsetsPerTrigger": str(batch_limit)} if batch_limit else {}
        )

    def read(self, schema: StructType = MESSAGE_SCHEMA) -> DataFrame:
        """Read the topic's current contents as a batch DataFrame."""
        records_df = self.spark.read.format("kafka").options(**self.options()).load()
        return from_kafka(records_df, schema)

    def stream(
        self, schema: StructType = MESSAGE_SCHEMA, batch_limit: int | None = None
    ) -> DataFrame:
        """Stream the topic, by default from the earliest offset, with at most ``batch_limit`` messages per trigger."""
        records_df = (
            self.spark.readStream.format("kafka")
            .options(**self.options(batch_limit))
            .load()
        )
        return from_kafka(records_df, schema)

    def stream_in_form(
        self, schema: StructType, is_typed: bool, batch_limit: int | None = None
    ) -> DataFrame:
        """Stream the topic as raw messages, since Kafka topics never contain typed rows."""
        return self.stream(MESSAGE_SCHEMA, batch_limit)


def open_topic(spark: SparkSession, location: str) -> ParquetTopic | KafkaTopic:
    """Return the Kafka or Parquet topic at ``location``."""
    if location.startswith(KAFKA_PREFIX):
        servers, _, name = location.removeprefix(KAFKA_PREFIX).partition("/")
        return KafkaTopic(spark, servers, name)
    return ParquetTopic(spark, location)


def publish(messages_df: DataFrame, root: str, batch: MicroBatch) -> None:
    """Write each message to the topic under ``root`` named by its ``topic`` column, in one pass.

    Delivery to Parquet topics is exactly-once, even across retries. Delivery to Kafka is at-least-once, with ``seq``
    in a header so that consumers can deduplicate. Messages with the same ``key`` go to the same Kafka partition.
    """
    if root.startswith(KAFKA_PREFIX):
        servers = root.removeprefix(KAFKA_PREFIX).rstrip("/")
        options = get_connector_options(messages_df.sparkSession, "kafka") | {
            "kafka.bootstrap.servers": servers
        }
        to_kafka(messages_df).write.format("kafka").options(**options).save()
    else:
        _publish_to_parquet_topics(messages_df.drop("key"), root, batch, {})


def from_kafka(records_df: DataFrame, schema: StructType = MESSAGE_SCHEMA) -> DataFrame:
    """Convert Kafka records to messages with the header columns in ``schema``.

    ``seq`` comes from the producer's header, falling back to a value derived from the offset and partition.
    """

    def get_header(name: str) -> Column:
        return get(F.filter("headers", lambda header: header["key"] == name), 0)[
            "value"
        ].cast("string")

    fallback_seq = col("offset") * _MAX_KAFKA_PARTITIONS + col("partition")
    return records_df.select(
        coalesce(get_header("seq").try_cast("long"), fallback_seq).alias("seq"),
        col("timestamp").alias("received_at"),
        col("value").cast("string").alias("payload"),
        *(
            get_header(f.name).try_cast(f.dataType).alias(f.name)
            for f in schema
            if f.name not in MESSAGE_SCHEMA.names
        ),
    ).select(*schema.names)


def to_kafka(messages_df: DataFrame) -> DataFrame:
    """Convert messages to Kafka records."""
    columns = [col("topic"), col("payload").alias("value")]
    if "key" in messages_df.columns:
        columns.append(col("key").cast("string").alias("key"))
    headers = [
        struct(
            lit(name).alias("key"),
            col(name).cast("string").cast("binary").alias("value"),
        )
        for name in messages_df.columns
        if name not in ("topic", "key", "received_at", "payload")
    ]
    return messages_df.select(
        *columns, *([array(*headers).alias("headers")] if headers else [])
    )


def _publish_to_parquet_topics(
    df: DataFrame, root: str, batch: MicroBatch, topic_renames: dict[str, str]
) -> None:
    """Write one batch directory per topic, skipping any that already exist so that retries are idempotent."""
    fs = HadoopFileSystem(df.sparkSession)
    with fs.staged(df, root, "topic") as folders:
        for topic, folder in folders.items():
            target = f"{root}/{topic_renames.get(topic, topic)}/batch={batch.writer}-{batch.number:010d}"
            if not fs.exists(target):
                fs.move(folder, target)
