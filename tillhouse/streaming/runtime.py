"""Shared runtime for streaming jobs: options, event time handling, sinks and lifecycle.

A job applies the same logic in either of two modes:

* **Live.** Watermarks advance with the data, state is evicted as they pass, and late rows are dropped.
* **Backlog.** No row is late, regardless of how the input is split into batches. Once the input is exhausted, an
  end-of-input marker advances the watermark past all event times, which finalizes every window and timeout.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    current_timestamp,
    lit,
    struct,
    timestamp_millis,
    unix_millis,
    when,
)
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tillhouse.functions.localtime import DAY_MS, SECOND_MS, SHOP_TIMEZONE
from tillhouse.functions.numbers import as_column
from tillhouse.schemas import MESSAGE_SCHEMA
from tillhouse.session import (
    cached,
    override_conf,
    get_shuffle_partitions,
    get_max_rows_per_task,
    estimate_num_partitions,
    apply_default_conf,
    generate_unique_name,
)
from tillhouse.sources.databases import JDBC_PREFIX, DatabaseSink, DatabaseTable
from tillhouse.sources.files import HadoopFileSystem
from tillhouse.sources.tables import MicroBatch
from tillhouse.sources.topics import ParquetTopic, KafkaTopic, open_topic, publish
from tillhouse.streaming.eras import FIRST_ERA_START_MS, ERA_LENGTH_MS, YEAR_MS

EVENT_TIME_COLUMN = "event_time"

# Subdirectory of the output directory that contains the serving tables.
SERVING_DIR = "serving"

TOPIC_FORMATS = ("messages", "typed")

# Spark treats timestamps up to 1970 as late from the first batch on, so backlog event times are shifted forward.
_BACKLOG_SHIFT_MS = 100 * YEAR_MS - FIRST_ERA_START_MS
_BACKLOG_WATERMARK_DELAY_MS = _BACKLOG_SHIFT_MS + ERA_LENGTH_MS
_MAX_EVENT_TIME_MS = 250_000 * YEAR_MS

BatchWriter = Callable[[DataFrame, MicroBatch], None]
# Called with all rows of a backlog, its final micro-batch, and the row count.
BacklogWriter = Callable[[DataFrame, MicroBatch, int], None]


@dataclass(frozen=True)
class StreamOptions:
    """Execution options for a streaming job.

    live: drop late rows and evict state as the watermark advances, instead of processing a backlog.
    trigger_seconds: run continuously at this trigger interval, instead of stopping once the input is exhausted.
    batch_limit: maximum Kafka messages or files per batch; files are read oldest first and must be in seq order.
    close: finalize all windows at the end of a backlog; disable this to add more input later.
    quarantine: quarantine invalid rows read from a detail topic; only one job per topic needs this enabled.
    zone: time zone for day boundaries and formatted timestamps.
    topics: root location of output topics, such as kafka://host:9092; defaults to the output directory.
    form: format of file-based input topics, "messages" or "typed"; inferred from the first file by default.
    clock_lead_seconds: in live mode, how far a row's event time may be ahead of its arrival time. Rows beyond this
        are invalid, since they would advance the watermark and make other rows late.
    """

    live: bool = False
    trigger_seconds: float | None = None
    batch_limit: int | None = None
    close: bool = True
    quarantine: bool = True
    zone: str = SHOP_TIMEZONE
    topics: str | None = None
    form: str | None = None
    clock_lead_seconds: int = DAY_MS // SECOND_MS

    def __post_init__(self) -> None:
        if self.form not in (None, *TOPIC_FORMATS):
            raise ValueError(f"the form of a topic is one of {TOPIC_FORMATS}")
        if self.trigger_seconds is not None and not self.live:
            raise ValueError(
                "a job that keeps running must be live, or its state would grow without end"
            )

    def is_typed(self, topic: ParquetTopic | KafkaTopic) -> bool:
        return self.form == "typed" if self.form else topic.is_typed()

    def topic_root(self, output: str) -> str:
        return (self.topics or f"{output}/topics").rstrip("/")


BACKLOG_OPTIONS = StreamOptions()


class StreamJob:
    """Manages the streaming queries of one job. ``settings`` affect its state and must not change between runs."""

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        output: str,
        progress: str,
        options: StreamOptions,
        **settings: Any,
    ):
        self.spark = apply_default_conf(spark)
        self.name = name
        self.output = output
        self.progress = f"{progress}/{name}"
        self.options = options
        self.queries: list[StreamingQuery] = []
        self._files = HadoopFileSystem(spark)
        self._writers: list[DataStreamWriter] = []
        self._end_marker: DataFrame | None = None
        self._shift_ms = 0 if options.live else _BACKLOG_SHIFT_MS

        requested_settings = {"live": options.live, "zone": options.zone, **settings}
        saved_settings = self.remember("settings", lambda: requested_settings)
        if saved_settings != requested_settings:
            raise ValueError(
                f"{self.progress} was started with {saved_settings} and cannot resume with {requested_settings}"
            )

    def remember(self, name: str, compute_value: Callable[[], Any]) -> Any:
        """Return a value that is computed on first use and persisted across restarts."""
        return self._files.remember(f"{self.progress}/{name}.json", compute_value)

    def topic(self, name: str) -> str:
        """Return the location of one of the job's output topics."""
        return f"{self.options.topic_root(self.output)}/{name}"

    def source(self, location: str) -> ParquetTopic | KafkaTopic:
        """Open an input topic. It must exist, unless another job with the same output may still write it."""
        topic = open_topic(self.spark, location)
        if isinstance(topic, ParquetTopic) and not self._files.exists(location):
            if not location.startswith(self.topic("")):
                raise FileNotFoundError(f"no topic at {location}")
            self._files.make_folder(location)
        return topic

    def messages(self, location: str) -> DataFrame:
        """Read a raw feed as a stream of messages, ready for parsing."""
        topic = self.source(location)
        messages_df = topic.stream(MESSAGE_SCHEMA, self.options.batch_limit).select(
            *MESSAGE_SCHEMA.names
        )
        return messages_df if self.options.live else topic.for_parsing(messages_df)

    def details(self, location: str, schema: StructType) -> DataFrame:
        """Read a detail topic as a stream of messages, or of typed rows of ``schema``, which have no ``payload``."""
        topic = self.source(location)
        is_typed = not location.startswith(self.topic("")) and self.options.is_typed(
            topic
        )
        return topic.stream_in_form(schema, is_typed, self.options.batch_limit)

    def is_plausible(self, timestamp_ms: Column | str) -> Column:
        """Return whether a timestamp is allowed to advance the watermark. In backlog mode, any non-null one is."""
        timestamp_ms = as_column(timestamp_ms)
        if not self.options.live:
            return timestamp_ms.isNotNull()
        arrival_ms = unix_millis(coalesce("received_at", current_timestamp()))
        return timestamp_ms.between(
            FIRST_ERA_START_MS, arrival_ms + self.options.clock_lead_seconds * SECOND_MS
        ).eqNullSafe(True)

    def once(self, df: DataFrame, keys: Sequence[str], retention_ms: int) -> DataFrame:
        """Deduplicate by ``keys``. In live mode, a key stays in state for ``retention_ms`` after it was received."""
        if not self.options.live:
            return df.dropDuplicates(list(keys))
        return self.release_after(
            df, "received_at", retention_ms
        ).dropDuplicatesWithinWatermark(list(keys))

    def release_after(
        self, df: DataFrame, time_column: str, delay_ms: int
    ) -> DataFrame:
        """Add a watermark to bound the state of an operator that emits immediately. No-op in backlog mode."""
        # Spark drops a row that is exactly on the watermark, hence the extra millisecond.
        return (
            df.withWatermark(time_column, f"{delay_ms + 1} milliseconds")
            if self.options.live
            else df
        )

    def with_event_time(
        self, df: DataFrame, timestamp_ms: Column | str, delay_ms: int
    ) -> DataFrame:
        """Add a watermarked ``event_time`` column for an operator that emits only after the watermark passes."""
        event_time_df = df.withColumn(
            EVENT_TIME_COLUMN,
            timestamp_millis(as_column(timestamp_ms) + self._shift_ms),
        )
        if self.options.live:
            return self.release_after(event_time_df, EVENT_TIME_COLUMN, delay_ms)
        max_event_time = timestamp_millis(lit(_MAX_EVENT_TIME_MS))
        marker_df = self._marker_stream().select(
            max_event_time.alias(EVENT_TIME_COLUMN)
        )
        combined_df = event_time_df.unionByName(marker_df, allowMissingColumns=True)
        combined_df = combined_df.withWatermark(
            EVENT_TIME_COLUMN, f"{_BACKLOG_WATERMARK_DELAY_MS // DAY_MS} days"
        )
        # Make every column depend on the event time, so that filter pushdown cannot remove the marker too early.
        is_data = col(EVENT_TIME_COLUMN) < max_event_time
        columns = (when(is_data, col(name)).alias(name) for name in df.columns)
        return combined_df.filter(is_data).select(*columns, EVENT_TIME_COLUMN)

    def window(
        self, length_ms: int, slide_ms: int | None = None, offset_ms: int = 0
    ) -> Column:
        """Return a tumbling or sliding window over ``event_time``, aligned to the epoch plus ``offset_ms``."""
        slide_ms = slide_ms or length_ms
        durations_ms = (length_ms, slide_ms, (self._shift_ms + offset_ms) % slide_ms)
        return F.window(
            EVENT_TIME_COLUMN,
            *(f"{duration} milliseconds" for duration in durations_ms),
        )

    def millis(self, timestamp: Column | str) -> Column:
        """Convert an event time or window bound to epoch milliseconds, undoing the backlog shift."""
        return unix_millis(timestamp) - self._shift_ms

    def add(self, query_name: str, writer: DataStreamWriter) -> StreamJob:
        """Add a streaming query with its own checkpoint."""
        self._writers.append(
            writer.option("checkpointLocation", f"{self.progress}/{query_name}")
        )
        return self

    def for_each_batch(
        self,
        query_name: str,
        df: DataFrame,
        write_batch: BatchWriter,
        mode: str = "append",
        reuse: bool = False,
    ) -> StreamJob:
        """Add a query that passes each micro-batch to ``write_batch``, which must be idempotent.

        With ``reuse``, the batch is cached and materialized first, for a writer that reads it twice or not at all.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            batch = MicroBatch(
                self.spark.sparkContext.getLocalProperty("sql.streaming.queryId"),
                batch_id,
            )
            self._note_dropped(
                [query for query in self.queries if str(query.id) == batch.writer]
            )
            # Stateful queries disable adaptive execution, but joins within a batch need it to handle skewed keys.
            with override_conf(
                batch_df.sparkSession, "spark.sql.adaptive.enabled", "true"
            ):
                if not reuse:
                    write_batch(batch_df, batch)
                    return
                with cached(batch_df):
                    if batch_df.count():
                        write_batch(batch_df, batch)

        return self.add(
            query_name, df.writeStream.outputMode(mode).foreachBatch(process_batch)
        )

    def at_end_of_backlog(
        self, query_name: str, df: DataFrame, write_backlog: BacklogWriter
    ) -> StreamJob:
        """Add a query that stages a backlog as Parquet and passes all rows to ``write_backlog`` at the end of input.

        No window would be finalized earlier anyway. With almost as many windows as rows, a single batch aggregation
        is far cheaper than looking up, storing and evicting each window in the state store. The staging pass also
        counts the rows, and quarantines those flagged in one of the ``quarantine_columns``.
        """
        staging_root = f"{self.progress}/held/{query_name}"
        marker_topic = ParquetTopic(self.spark, f"{staging_root}/end")
        quarantine_columns = self.quarantine_columns(df)
        is_valid_row = col("topic") == "rows"
        batch_row_counts: dict[int, int] = {}

        def stage_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
            session = batch_df.sparkSession
            final_batch_id = marker_topic.position().get(batch.writer, batch.number) + 1
            quarantine_dirs = {
                name: f"{name}-{batch.number}" for name in quarantine_columns
            }
            quarantine_routes = (
                when(col(name).isNotNull(), directory)
                for name, directory in quarantine_dirs.items()
            )
            batch_df = batch_df.withColumn(
                "topic", coalesce(*quarantine_routes, "topic")
            )
            if batch.number > final_batch_id:
                self.note_late(
                    f"{batch.writer}-{batch.number}",
                    batch_df.filter(is_valid_row).count(),
                )
                batch_df = batch_df.filter(~is_valid_row)
            observation = Observation()
            # Narrow rows compress so well that tasks are sized by row count: each file is read by its own task.
            # Allowing one concurrent file writer per topic avoids a sort in each task.
            with (
                override_conf(
                    session,
                    "spark.sql.files.maxRecordsPerFile",
                    str(get_max_rows_per_task(session)),
                ),
                override_conf(
                    session,
                    "spark.sql.maxConcurrentOutputFileWriters",
                    str(len(quarantine_columns) + 3),
                ),
            ):
                publish(
                    batch_df.observe(observation, count_if(is_valid_row).alias("rows")),
                    staging_root,
                    batch,
                )
            batch_row_counts[batch.number] = observation.get["rows"]
            for name, directory in quarantine_dirs.items():
                rejected_topic = ParquetTopic(session, f"{staging_root}/{directory}")
                if rejected_topic.position():
                    self.publish(
                        rejected_topic.read(df.schema).select(f"{name}.*"), batch, name
                    )
            if batch.number == final_batch_id:
                flush_staged_rows(session, batch)

        def flush_staged_rows(session: SparkSession, batch: MicroBatch) -> None:
            staged_df = (
                ParquetTopic(session, f"{staging_root}/rows")
                .read(df.schema)
                .drop(*quarantine_columns)
            )
            # After a restart, the row counts of earlier batches are unknown.
            row_count = (
                sum(batch_row_counts.values())
                if len(batch_row_counts) > batch.number
                else staged_df.count()
            )
            num_partitions = estimate_num_partitions(
                session, row_count
            ) or get_shuffle_partitions(session)
            max_partition_bytes = session.conf.get("spark.sql.files.maxPartitionBytes")
            with (
                override_conf(
                    session, "spark.sql.files.openCostInBytes", max_partition_bytes
                ),
                override_conf(
                    session, "spark.sql.shuffle.partitions", str(num_partitions)
                ),
            ):
                write_backlog(staged_df, batch, row_count)

        # Only the first marker counts. Its watermark triggers one more batch, so a failed write rereads no input.
        marker_df = self._marker_stream().select(
            timestamp_millis(lit(_MAX_EVENT_TIME_MS)).alias(EVENT_TIME_COLUMN)
        )
        end_df = (
            marker_df.withWatermark(EVENT_TIME_COLUMN, "1 day")
            .dropDuplicates()
            .select(lit("end").alias("topic"))
        )
        return self.for_each_batch(
            query_name,
            df.withColumn("topic", lit("rows")).unionByName(end_df, True),
            stage_batch,
        )

    def publish(
        self, messages_df: DataFrame, batch: MicroBatch, topic: str | None = None
    ) -> None:
        """Publish a batch to the given output topic, or route each row by its ``topic`` column."""
        routed_df = (
            messages_df.withColumn("topic", lit(topic)) if topic else messages_df
        )
        publish(routed_df, self.options.topic_root(self.output), batch)

    def to_topic(
        self, topic: str, messages_df: DataFrame, mode: str = "append"
    ) -> StreamJob:
        """Add a query that appends messages to an output topic."""
        return self.for_each_batch(
            topic,
            messages_df,
            lambda batch_df, batch: self.publish(batch_df, batch, topic),
            mode,
        )

    def serving_table(
        self, name: str, location: str | None = None
    ) -> ParquetTopic | DatabaseSink:
        """Return an append-only reporting sink: a directory (by default in the output) or ``<JDBC URL>#<table>``."""
        if location and location.startswith(JDBC_PREFIX):
            return DatabaseSink(
                DatabaseTable.at(self.spark, location),
                f"{self.progress}/attempts/{name}",
            )
        return ParquetTopic(
            self.spark, location or f"{self.output}/{SERVING_DIR}/{name}"
        )

    def quarantine_topic(self, source: str) -> str:
        return f"quarantine_{self.name}_{source}"

    def quarantine_columns(self, df: DataFrame) -> list[str]:
        """Return the columns in which :class:`DeferredQuarantineJob` flags invalid rows, each named after its topic."""
        return [
            name for name in df.columns if name.startswith(self.quarantine_topic(""))
        ]

    def accept(self, df: DataFrame, source: str) -> DataFrame:
        """Return rows with no rejection ``reason``. If enabled, quarantine the rest in ``quarantine_<job>_<source>``."""
        if self.options.quarantine:
            message_columns = [
                name for name in (*MESSAGE_SCHEMA.names, "reason") if name in df.columns
            ]
            self.to_topic(
                self.quarantine_topic(source),
                df.dropna(subset="reason").select(*message_columns),
            )
        return df.filter(col("reason").isNull()).drop("reason")

    @property
    def closes(self) -> bool:
        """Whether a run ends by finalizing the windows that wait for the end-of-input marker."""
        return self._end_marker is not None and self.options.close

    def start(self) -> StreamJob:
        interval_seconds = self.options.trigger_seconds
        trigger = (
            {"availableNow": True}
            if interval_seconds is None
            else {"processingTime": f"{interval_seconds:.3f} seconds"}
        )
        self.queries = []
        for writer in self._writers:
            self.queries.append(writer.trigger(**trigger).start())
        return self

    def stop(self) -> None:
        for query in self.queries:
            query.stop()
        self._note_dropped(self.queries)

    def run(self) -> StreamJob:
        """Run until all available input is processed or, with a trigger interval, until stopped."""
        run_concurrently([self])
        return self

    def late_rows(self) -> int:
        """Return the number of late rows dropped across all runs. Rows merged by partial aggregation count as one."""
        self._note_dropped(self.queries)
        return sum(
            int(name.rpartition("=")[2])
            for name in self._files.folders(f"{self.progress}/late")
        )

    def note_late(self, batch_name: str, count: int) -> None:
        """Persist a batch's late row count. This is idempotent."""
        if count:
            self._files.make_folder(f"{self.progress}/late/{batch_name}={count}")

    def _note_dropped(self, queries: Sequence[StreamingQuery]) -> None:
        for report in (report for query in queries for report in query.recentProgress):
            dropped_count = sum(
                operator.numRowsDroppedByWatermark for operator in report.stateOperators
            )
            self.note_late(f"{report.id}-{report.batchId}", dropped_count)

    def _marker_stream(self) -> DataFrame:
        if self._end_marker is None:
            self._files.make_folder(f"{self.progress}/end_of_input")
            self._end_marker = self.spark.readStream.text(
                f"{self.progress}/end_of_input"
            )
        return self._end_marker


class DeferredQuarantineJob(StreamJob):
    """A job that, in backlog mode, quarantines rows in ``at_end_of_backlog`` to avoid reading the input twice."""

    def accept(self, df: DataFrame, source: str) -> DataFrame:
        """In backlog mode, only flag rows with a ``reason``; downstream steps must keep the ``quarantine_columns``."""
        if self.options.live or not self.options.quarantine:
            return super().accept(df, source)
        message = struct(
            *(name for name in (*MESSAGE_SCHEMA.names, "reason") if name in df.columns)
        )
        rejected_message = when(col("reason").isNotNull(), message)
        return df.withColumn(self.quarantine_topic(source), rejected_message).drop(
            "reason"
        )


def run_concurrently(jobs: Sequence[StreamJob]) -> None:
    """Run jobs concurrently until all have terminated. If one fails, the others are stopped."""
    closing_jobs = [job for job in jobs if job.closes]
    # Drain rate-limited input first, so that the marker is not processed ahead of it.
    _run_until_terminated([job for job in closing_jobs if job.options.batch_limit])
    # Windows are emitted in the batch after the marker's. A job that was stopped between the two starts no batch
    # without new input, so every run writes a new marker.
    for job in closing_jobs:
        job.remember(generate_unique_name("end_of_input/marker"), lambda: "end")
    _run_until_terminated(jobs)
    for job in jobs:
        if not job.options.live and job.late_rows():
            raise RuntimeError(
                f"{job.progress} was closed before this input came; start over in new folders"
            )


def _run_until_terminated(jobs: Sequence[StreamJob]) -> None:
    try:
        active_queries = [query for job in jobs for query in job.start().queries]
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for job in jobs:
            job.stop()
