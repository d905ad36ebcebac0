"""Streaming jobs on the page topic: unique visits, bounces, sessions, and windowed counts.

Each job uses a built-in streaming aggregation, so rows are partially aggregated before the shuffle and a high-volume
device never sends all its views to one task. Bounces and visitor statistics have almost one window per view, so in
backlog mode their rows are staged in files and aggregated once at the end, again spreading skewed devices over tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, lit, min_by, struct, when

from tillhouse.functions.localtime import (
    DAY_MS,
    HOUR_MS,
    MINUTE_MS,
    SECOND_MS,
    to_day_timestamp,
    window_bounds,
    window_start,
)
from tillhouse.functions.numbers import total
from tillhouse.operators import logs, visits
from tillhouse.operators.joins import top_n_per_group
from tillhouse.schemas import (
    BOOLEAN,
    INT,
    LONG,
    MESSAGE_SCHEMA,
    PAGE_LOG_SCHEMA,
    STRING,
    build_schema,
)
from tillhouse.sources.files import HadoopFileSystem
from tillhouse.sources.tables import MicroBatch
from tillhouse.sources.topics import ParquetTopic
from tillhouse.streaming.eras import ERA_COLUMN, ERA_TIME_COLUMN, EraPartitioner
from tillhouse.streaming.runtime import (
    BACKLOG_OPTIONS,
    EVENT_TIME_COLUMN,
    DeferredQuarantineJob,
    StreamJob,
    StreamOptions,
)
from tillhouse.streaming.state import aggregate_first_seen_keys

PAGE_COUNTS_TABLE = "page_window_counts"
TRENDING_TABLE = "trending_items"
IDLE_SESSIONS_TABLE = "idle_gap_visits"

VISITOR_STATS_SCHEMA = build_schema(
    **dict.fromkeys(["stt", "edt", *visits.AUDIENCE_COLUMNS], STRING),
    **dict.fromkeys([*visits.MEASURE_COLUMNS, "ts"], LONG),
)
PAGE_COUNTS_SCHEMA = build_schema(stt=STRING, edt=STRING, page_id=STRING, pv_ct=LONG)
TRENDING_SCHEMA = build_schema(
    stt=STRING, edt=STRING, place=INT, item=STRING, view_ct=LONG
)
IDLE_SESSIONS_SCHEMA = build_schema(
    mid=STRING, start_ts=LONG, end_ts=LONG, view_ct=LONG, entry_ct=LONG, dur_sum=LONG
)

# Intermediate topic in the progress directory, written by the decoding job and shared by downstream jobs.
DECODED_VIEWS_TOPIC = "decoded_views"
_DECODED_VIEW_SCHEMA = build_schema(
    **dict.fromkeys(["seq", "ts", "during_time"], LONG),
    **dict.fromkeys(
        ["mid", *visits.AUDIENCE_COLUMNS, "page_id", "item", "payload"], STRING
    ),
    is_entry=BOOLEAN,
)

WATERMARK_DELAY_MS = 10 * SECOND_MS

# Sentinel for timestamps outside the calendar range. As in the batch jobs, they share windows with null bounds.
_OUT_OF_RANGE_TIMESTAMP_MS = 1 << 62


def build_decoding_job(
    spark: SparkSession,
    pages: str,
    output: str,
    progress: str,
    options: StreamOptions = BACKLOG_OPTIONS,
) -> StreamJob:
    """Build a job that parses and validates the page topic once, for jobs that read ``DECODED_VIEWS_TOPIC``."""
    job = StreamJob(spark, "decoding", output, progress, options)
    decoded_topic = ParquetTopic(spark, f"{progress}/{DECODED_VIEWS_TOPIC}")
    HadoopFileSystem(spark).make_folder(decoded_topic.path)

    def write_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        decoded_topic.append(
            logs.filter_valid_records(batch_df).select(*_DECODED_VIEW_SCHEMA.names),
            batch,
        )
        if options.quarantine:
            invalid_df = batch_df.dropna(subset="reason").select(
                *MESSAGE_SCHEMA.names, "reason"
            )
            job.publish(invalid_df, batch, job.quarantine_topic("pages"))

    payload = when(col("is_entry") | col("reason").isNotNull(), col("payload"))
    views_df = (
        _read_and_validate_views(job, pages)
        .select(*_DECODED_VIEW_SCHEMA.names, "received_at", "reason")
        .withColumn("payload", payload)
    )
    return job.for_each_batch("views", views_df, write_batch, reuse=True)


def build_unique_visit_job(
    spark: SparkSession,
    pages: str,
    output: str,
    progress: str,
    options: StreamOptions = BACKLOG_OPTIONS,
) -> StreamJob:
    """Build a job that publishes each device's first entry per day to the unique-visit topic on arrival.

    Entries are published with their full payload. In live mode, a visit stays in state until a full day after its
    own day has ended; older entries are dropped as late.
    """
    job = StreamJob(spark, "unique_visits", output, progress, options)
    day = to_day_timestamp("ts", options.zone).alias("day")
    entries_df = (
        _views(job, pages).filter("is_entry").select("mid", day, "seq", "payload")
    )
    first_entries_df = aggregate_first_seen_keys(
        job.release_after(entries_df, "day", DAY_MS),
        ["mid", "day"],
        seq=F.min("seq"),
        payload=min_by("payload", "seq"),
    )
    messages_df = first_entries_df.select(col("mid").alias("key"), "seq", "payload")
    return job.to_topic(visits.UNIQUE_VISIT_TOPIC, messages_df, mode="update")


def build_bounce_job(
    spark: SparkSession,
    pages: str,
    output: str,
    progress: str,
    timeout_ms: int = visits.BOUNCE_TIMEOUT_MS,
    options: StreamOptions = BACKLOG_OPTIONS,
) -> StreamJob:
    """Build a job that publishes entries with no follow-up view within the timeout to the bounce topic.

    Entries are published with their full payload. Views less than the timeout apart form one session window. Only
    a window's last view has no follow-up, so it is the only one kept in state, and it is a bounce if it is an entry.
    In backlog mode any later batch may contain the follow-up, so each entry is compared with its device's next view
    at the end of input.
    """
    job = StreamJob(spark, "bounces", output, progress, options, timeout_ms=timeout_ms)
    views_df = _views(job, pages).select(
        "mid", "ts", "seq", when(col("is_entry"), col("payload")).alias("payload")
    )

    def write_backlog(staged_df: DataFrame, batch: MicroBatch, row_count: int) -> None:
        staged_df = staged_df.withColumn("is_entry", col("payload").isNotNull())
        bounced_entries_df = visits.bounces(
            staged_df, timeout_ms, ["payload"], row_count
        )
        job.publish(
            bounced_entries_df.select(col("mid").alias("key"), "seq", "payload"),
            batch,
            visits.BOUNCE_TOPIC,
        )

    if not options.live:
        return job.at_end_of_backlog(visits.BOUNCE_TOPIC, views_df, write_backlog)
    session_window = F.session_window(
        EVENT_TIME_COLUMN, f"{timeout_ms * 1000 - 1} microseconds"
    )
    eras = EraPartitioner(reach_ms=timeout_ms)
    sessions = _with_event_time(job, views_df, eras, col("ts")).groupBy(
        "mid", ERA_COLUMN, session_window
    )
    sessions = sessions.agg(
        F.max(struct(ERA_TIME_COLUMN, "seq", "payload")).alias("last")
    )
    bounces_df = sessions.filter(
        col("last.payload").isNotNull() & eras.is_own(col("last")[ERA_TIME_COLUMN])
    )
    return job.to_topic(
        visits.BOUNCE_TOPIC,
        bounces_df.select(col("mid").alias("key"), "last.seq", "last.payload"),
    )


def build_visitor_stats_job(
    spark: SparkSession,
    pages: str,
    output: str,
    progress: str,
    window_ms: int = visits.STATS_WINDOW_MS,
    serving_table: str | None = None,
    transient: Sequence[str] = (),
    options: StreamOptions = BACKLOG_OPTIONS,
) -> StreamJob:
    """Build a job that aggregates page views and the output's unique visits and bounces by window and audience.

    A bounce is detected well after its entry. Each topic therefore has its own watermark and a window waits for
    the slowest one, so no bounce is dropped. ``transient`` lists columns to exclude from the serving table.
    """
    job = DeferredQuarantineJob(
        spark, "visitor_stats", output, progress, options, window_ms=window_ms
    )
    derived_dfs = (
        logs.log_records(job.source(job.topic(name)).stream())
        for name in (visits.UNIQUE_VISIT_TOPIC, visits.BOUNCE_TOPIC)
    )
    views_df = _views(job, pages)
    input_dfs = visits.combine_measures(
        views_df, *derived_dfs, kept=job.quarantine_columns(views_df)
    )
    sink = job.serving_table(visits.VISITOR_STATS_TABLE, serving_table)

    def write_backlog(staged_df: DataFrame, batch: MicroBatch, _: int) -> None:
        sink.append(
            visits.sum_by_window(staged_df, options.zone, window_ms).drop(*transient),
            batch,
        )

    if not options.live:
        measures_df = reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), input_dfs
        )
        return job.at_end_of_backlog("windows", measures_df, write_backlog)
    eras = EraPartitioner(window_ms)
    measures_df = reduce(
        DataFrame.unionByName, (_with_event_time(job, df, eras) for df in input_dfs)
    )
    aggregated_df = measures_df.groupBy(
        ERA_COLUMN, job.window(window_ms), *visits.AUDIENCE_COLUMNS
    ).agg(*visits.sum_measures(), F.min("ts").alias("ts"))
    stats_df = aggregated_df.select(
        *_get_window_bounds(job, eras, window_ms),
        *visits.AUDIENCE_COLUMNS,
        *visits.MEASURE_COLUMNS,
        "ts",
    ).drop(*transient)
    return job.for_each_batch("windows", stats_df, sink.append)


def build_page_count_job(
    spark: SparkSession,
    pages: str,
    output: str,
    progress: str,
    window_ms: int = visits.STATS_WINDOW_MS,
    options: StreamOptions = BACKLOG_OPTIONS,
) -> StreamJob:
    """Build a job that counts views per page and window, including views without a device ID."""
    job = StreamJob(
        spark, "page_counts", output, progress, options, window_ms=window_ms
    )
    eras = EraPartitioner(window_ms)
    views_df = _with_event_time(
        job, _views(job, pages, need_device=False).select("page_id", "ts"), eras
    )
    counts_df = views_df.groupBy(ERA_COLUMN, job.window(window_ms), "page_id").agg(
        count("*").alias("pv_ct")
    )
    result_df = counts_df.select(
        *_get_window_bounds(job, eras, window_ms), "page_id", "pv_ct"
    )
    return job.for_each_batch(
        "windows", result_df, job.serving_table(PAGE_COUNTS_TABLE).append
    )


def build_trending_job(
    spark: SparkSession,
    pages: str,
    output: str,
    progress: str,
    window_ms: int = HOUR_MS,
    slide_ms: int = 10 * MINUTE_MS,
    places: int = 5,
    options: StreamOptions = BACKLOG_OPTIONS,
) -> StreamJob:
    """Build a job that ranks the most viewed products per sliding window.

    Each window is finalized in a single micro-batch, so it can be ranked within that batch.
    """
    job = StreamJob(
        spark,
        "trending",
        output,
        progress,
        options,
        window_ms=window_ms,
        slide_ms=slide_ms,
    )
    eras = EraPartitioner(slide_ms, window_ms)
    views_df = _with_event_time(
        job, _views(job, pages).filter(visits.is_item_view()).select("item", "ts"), eras
    )
    counts_df = views_df.groupBy(
        ERA_COLUMN, job.window(window_ms, slide_ms), "item"
    ).agg(count("*").alias("view_ct"))

    def write_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        in_era_df = batch_df.filter(eras.is_own(job.millis("window.start")))
        ranked_df = top_n_per_group(
            in_era_df, [ERA_COLUMN, "window"], [desc("view_ct"), "item"], places
        )
        result_df = ranked_df.select(
            *_get_window_bounds(job, eras, window_ms), "place", "item", "view_ct"
        )
        job.serving_table(TRENDING_TABLE).append(result_df, batch)

    return job.for_each_batch("windows", counts_df, write_batch)


def build_idle_session_job(
    spark: SparkSession,
    pages: str,
    output: str,
    progress: str,
    idle_ms: int = 30 * MINUTE_MS,
    options: StreamOptions = BACKLOG_OPTIONS,
) -> StreamJob:
    """Build a job that writes each session once its device has been idle for longer than ``idle_ms``."""
    job = StreamJob(spark, "idle_visits", output, progress, options, idle_ms=idle_ms)
    eras = EraPartitioner(reach_ms=idle_ms)
    views_df = _with_event_time(
        job,
        _views(job, pages).select("mid", "ts", "is_entry", "during_time"),
        eras,
        col("ts"),
    )
    is_in_era = eras.is_own(col(ERA_TIME_COLUMN))
    measures = {
        "view_ct": lit(1),
        "entry_ct": col("is_entry").cast("long"),
        "dur_sum": col("during_time"),
    }
    sessions_df = views_df.groupBy(
        "mid",
        ERA_COLUMN,
        F.session_window(EVENT_TIME_COLUMN, f"{idle_ms} milliseconds"),
    ).agg(
        F.min("ts").alias("start_ts"),
        F.max("ts").alias("end_ts"),
        F.min(when(~is_in_era, col("ts"))).alias("goes_on_at"),
        *(total(when(is_in_era, expr)).alias(name) for name, expr in measures.items()),
    )

    def write_batch(segments_df: DataFrame, batch: MicroBatch) -> None:
        # Merge sessions that cross an era boundary: the second segment starts at the first one's goes_on_at.
        merged_df = segments_df.groupBy("mid", coalesce("goes_on_at", "start_ts")).agg(
            F.min("start_ts").alias("start_ts"),
            F.max("end_ts").alias("end_ts"),
            *(F.sum(x).alias(x) for x in measures),
        )
        job.serving_table(IDLE_SESSIONS_TABLE).append(
            merged_df.select(*IDLE_SESSIONS_SCHEMA.names), batch
        )

    return job.for_each_batch("visits", sessions_df, write_batch)


def _views(job: StreamJob, location: str, need_device: bool = True) -> DataFrame:
    """Read the valid views of a page topic and quarantine all other rows."""
    if location.endswith(f"/{DECODED_VIEWS_TOPIC}"):
        return job.source(location).stream(_DECODED_VIEW_SCHEMA)
    return job.accept(_read_and_validate_views(job, location, need_device), "pages")


def _read_and_validate_views(
    job: StreamJob, location: str, need_device: bool = True
) -> DataFrame:
    """Read a page topic's typed rows or JSON messages and add a rejection ``reason``, null for valid views."""
    df = job.details(location, PAGE_LOG_SCHEMA)
    df = (
        logs.decode_log(df)
        if "payload" in df.columns
        else logs.flatten_pages(df, "received_at")
    )
    is_malformed = (
        col("reason") == "not_object" if "reason" in df.columns else lit(False)
    )
    reason = (
        when(is_malformed, "not_object")
        .when(lit(need_device) & col("mid").isNull(), "no_mid")
        .when(~col("has_page"), "no_page")
        .when(~job.is_plausible("ts"), "bad_ts")
    )
    return df.withColumn("reason", reason)


def _with_event_time(
    job: StreamJob,
    views_df: DataFrame,
    eras: EraPartitioner,
    timestamp_ms: Column | None = None,
) -> DataFrame:
    """Add era and event time columns. The default timestamp is ``ts``, with out-of-range values set to a sentinel."""
    timestamp_ms = (
        coalesce(window_start("ts", 1), lit(_OUT_OF_RANGE_TIMESTAMP_MS))
        if timestamp_ms is None
        else timestamp_ms
    )
    return job.with_event_time(
        eras.fold(views_df, timestamp_ms), ERA_TIME_COLUMN, WATERMARK_DELAY_MS
    )


def _get_window_bounds(
    job: StreamJob, eras: EraPartitioner, window_ms: int
) -> list[Column]:
    return window_bounds(
        eras.unfold(job.millis("window.start")), window_ms, job.options.zone
    )
