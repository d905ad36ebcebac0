"""Pipelines of dependent streaming jobs, including the end-to-end warehouse pipeline."""

from __future__ import annotations

import dataclasses
import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tillhouse.operators import visits
from tillhouse.operators.logs import PAGE_TOPIC
from tillhouse.operators.orders import (
    LINE_TOPIC,
    ORDER_TOPIC,
    ORDER_WIDE_TOPIC,
    PAYMENT_TOPIC,
)
from tillhouse.session import run_in_parallel
from tillhouse.sources.dimensions import DIMENSION_STORE_DIR, DimensionStore
from tillhouse.sources.files import HadoopFileSystem
from tillhouse.sources.topics import ParquetTopic, open_topic
from tillhouse.streaming import traffic
from tillhouse.streaming.changes import build_routing_job
from tillhouse.streaming.logs import build_log_split_job
from tillhouse.streaming.orders import build_order_wide_job, build_payment_wide_job
from tillhouse.streaming.runtime import (
    BACKLOG_OPTIONS,
    SERVING_DIR,
    StreamJob,
    StreamOptions,
    run_concurrently,
)


@dataclass(frozen=True)
class JobPipeline:
    """Streaming jobs grouped into layers, where each layer reads topics written by upstream layers."""

    layers: Sequence[Sequence[StreamJob]]

    @property
    def jobs(self) -> list[StreamJob]:
        return [job for layer in self.layers for job in layer]

    def run(self) -> JobPipeline:
        """Process available input layer by layer or, with a trigger interval, run all jobs at once until stopped."""
        for jobs in (
            self.layers if self.jobs[0].options.trigger_seconds is None else [self.jobs]
        ):
            run_concurrently(jobs)
        return self

    def catch_up(self) -> None:
        """Block until all running jobs have processed all available input."""
        for layer in self.layers:
            run_in_parallel(
                layer[0].spark,
                *(query.processAllAvailable for job in layer for query in job.queries),
            )

    def __enter__(self) -> JobPipeline:
        try:
            for job in self.jobs:
                job.start()
        except BaseException:
            self.__exit__()
            raise
        return self

    def __exit__(self, *_: object) -> None:
        for job in self.jobs:
            job.stop()


def build_visitor_pipeline(
    spark: SparkSession,
    pages: str,
    output: str,
    progress: str,
    window_ms: int = visits.STATS_WINDOW_MS,
    timeout_ms: int = visits.BOUNCE_TIMEOUT_MS,
    serving_table: str | None = None,
    transient: Sequence[str] = (),
    options: StreamOptions = BACKLOG_OPTIONS,
) -> JobPipeline:
    """Build a pipeline that derives unique visits and bounces from page views, and visitor stats from all three.

    JSON messages are parsed once for all three jobs. With typed input, each job reads only the columns it needs.
    """
    decoding_layers = []
    if not options.is_typed(open_topic(spark, pages)):
        decoding_layers = [
            [traffic.build_decoding_job(spark, pages, output, progress, options)]
        ]
        pages = f"{progress}/{traffic.DECODED_VIEWS_TOPIC}"
        options = dataclasses.replace(options, batch_limit=None)
    common_args = (spark, pages, output, progress)
    no_quarantine_options = dataclasses.replace(options, quarantine=False)
    detail_jobs = [
        traffic.build_unique_visit_job(*common_args, no_quarantine_options),
        traffic.build_bounce_job(*common_args, timeout_ms, no_quarantine_options),
    ]
    stats_job = traffic.build_visitor_stats_job(
        *common_args, window_ms, serving_table, transient, options
    )
    return JobPipeline([*decoding_layers, detail_jobs, [stats_job]])


def build_warehouse_pipeline(
    spark: SparkSession,
    log: str,
    changes: str,
    rules: str,
    output: str,
    progress: str,
    initial_dimensions: str | None = None,
    as_of: dt.date | None = None,
    options: StreamOptions = BACKLOG_OPTIONS,
) -> JobPipeline:
    """Build the pipeline of all seven jobs from the two raw feeds, linked by topics and the dimension store.

    The batch limit applies only to the raw feeds: downstream jobs read each upstream batch in full, which
    preserves ordering.
    """
    split_job = build_log_split_job(spark, log, output, progress, options)
    routing_job = build_routing_job(
        spark, changes, rules, output, progress, initial_dimensions, options=options
    )

    options = dataclasses.replace(options, batch_limit=None, form="messages")
    topic_path = routing_job.topic
    dimensions_path = f"{output}/{DIMENSION_STORE_DIR}"
    decoding_jobs, detail_jobs, stats_jobs = build_visitor_pipeline(
        spark, topic_path(PAGE_TOPIC), output, progress, options=options
    ).layers
    order_wide_job = build_order_wide_job(
        spark,
        topic_path(ORDER_TOPIC),
        topic_path(LINE_TOPIC),
        dimensions_path,
        output,
        progress,
        as_of,
        options=options,
    )
    payment_wide_job = build_payment_wide_job(
        spark,
        topic_path(PAYMENT_TOPIC),
        topic_path(ORDER_WIDE_TOPIC),
        output,
        progress,
        options=options,
    )
    return JobPipeline(
        [
            [split_job, routing_job],
            [*decoding_jobs, order_wide_job],
            [*detail_jobs, payment_wide_job],
            stats_jobs,
        ]
    )


def count_pipeline_outputs(pipeline: JobPipeline) -> DataFrame:
    """Return current row counts for a pipeline's topics, dimensions and serving tables, and late rows per job."""
    spark = pipeline.jobs[0].spark
    output = pipeline.jobs[0].output
    store = DimensionStore(spark, f"{output}/{DIMENSION_STORE_DIR}")
    tables = [("dimension", name, store.table(name)) for name in store.names()]
    for kind, root in (
        ("topic", BACKLOG_OPTIONS.topic_root(output)),
        ("serving", f"{output}/{SERVING_DIR}"),
    ):
        tables += [
            (kind, name, ParquetTopic(spark, f"{root}/{name}"))
            for name in HadoopFileSystem(spark).folders(root)
        ]

    count_dfs = [
        table.read().select(lit(kind), lit(name), lit(1))
        for kind, name, table in tables
    ]
    count_dfs += [
        spark.range(1).select(lit("late"), lit(job.name), lit(job.late_rows()))
        for job in pipeline.jobs
    ]
    combined_df = reduce(DataFrame.union, count_dfs).toDF("kind", "name", "row_ct")
    return combined_df.groupBy("kind", "name").agg(F.sum("row_ct").alias("row_ct"))
