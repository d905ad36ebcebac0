"""Rebuild every warehouse layer from the two raw feeds in one restartable batch run."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import cached_property, partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, explode, lit, when

from tillhouse.operators import changes as feed
from tillhouse.operators import logs, visits
from tillhouse.operators import orders as facts
from tillhouse.plans.logs import quarantine_rejects, visitor_stats_table, with_stat_day
from tillhouse.plans.orders import order_wide_table, get_invalid_time_facts
from tillhouse.schemas import DIMENSION_SCHEMAS, MESSAGE_SCHEMA, TABLE_SCHEMAS
from tillhouse.session import run_in_parallel, materialize
from tillhouse.sources.dataset import Dataset
from tillhouse.sources.dimensions import DIMENSION_STORE_DIR, DimensionStore
from tillhouse.sources.files import HadoopFileSystem
from tillhouse.sources.rules import FACT_SINK, RoutingRule, collect_rules
from tillhouse.sources.tables import Table, replace_tables

# Two independent pipelines. Within each, a job depends only on the jobs listed before it.
TRAFFIC_JOBS = ("split_log", "unique_visits", "bounces", "visitor_stats")
TRADE_JOBS = ("route_changes", "order_wide", "payment_wide")
ALL_JOBS = TRAFFIC_JOBS + TRADE_JOBS

_JOB_INPUTS = {
    "split_log": ("ods_base_log",),
    "route_changes": ("ods_base_db_m", "table_process", *DIMENSION_SCHEMAS),
}
_RECORD_FIELDS = (
    "mid",
    "ts",
    *visits.AUDIENCE_COLUMNS,
    "has_page",
    "page_id",
    "is_entry",
    "during_time",
)
_FACT_TOPICS = (facts.ORDER_TOPIC, facts.LINE_TOPIC, facts.PAYMENT_TOPIC)


class Warehouse:
    """The warehouse layers under one output directory. Each job fully overwrites its tables, so it is idempotent."""

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        output: str,
        as_of: dt.date | None = None,
    ):
        self.spark = spark
        self.data = Dataset(spark, source)
        self.output = output
        self.as_of = as_of or dt.date.today()
        self.dimensions = DimensionStore(spark, f"{output}/{DIMENSION_STORE_DIR}")

    @cached_property
    def rules(self) -> list[RoutingRule]:
        return collect_rules(self.data["table_process"])

    def table(self, name: str) -> Table:
        return Table(self.spark, f"{self.output}/{name}")

    def split_log(self) -> None:
        """Write the start, page and display tables, with the JSON payload and typed fields for downstream jobs."""
        log_df = logs.decode_log(self.data["ods_base_log"], with_displays=True)
        decoded_df = materialize(
            log_df.select(
                *MESSAGE_SCHEMA.names, *_RECORD_FIELDS, "is_start", "reason", "shown"
            )
        )
        records_df = logs.filter_valid_records(decoded_df)
        repaired_df = logs.repair_new_visitor_flags(
            records_df.drop("shown"), logs.get_first_seen_days(records_df)
        )
        tables = {
            logs.START_TOPIC: repaired_df.filter("is_start").select(
                *MESSAGE_SCHEMA.names, "mid", "ts", *visits.AUDIENCE_COLUMNS
            ),
            logs.PAGE_TOPIC: repaired_df.filter(~col("is_start")).drop("is_start"),
            logs.DISPLAY_TOPIC: records_df.select(
                "seq", "received_at", explode("shown").alias("payload")
            ),
        }
        run_in_parallel(
            self.spark,
            lambda: self._replace(tables),
            lambda: quarantine_rejects(decoded_df, self.output),
        )

    def unique_visits(self) -> None:
        views_df = self._views()
        self._replace(
            {
                visits.UNIQUE_VISIT_TOPIC: visits.get_unique_visits(
                    views_df, views_df.columns
                )
            }
        )

    def bounces(self) -> None:
        views_df = self._views().withColumn(
            "payload", when(col("is_entry"), col("payload"))
        )
        self._replace({visits.BOUNCE_TOPIC: visits.bounces(views_df)})

    def visitor_stats(self) -> None:
        derived_dfs = (
            self.table(name).read()
            for name in (visits.UNIQUE_VISIT_TOPIC, visits.BOUNCE_TOPIC)
        )
        measures_df = reduce(
            DataFrame.unionByName, visits.combine_measures(self._views(), *derived_dfs)
        )
        visitor_stats_table(self.spark, self.output).replace(
            with_stat_day(visits.sum_by_window(measures_df))
        )

    def route_changes(self) -> None:
        """Parse the change feed once and write the fact tables, dimensions and typed facts for downstream joins.

        The dimension merge is idempotent: replaying the whole feed leaves the dimensions unchanged.
        """
        routed_df = materialize(self._addressed_changes())
        topics = [*self._fact_topics(), *feed.SIDE_TOPICS]
        typed_facts = {
            f"typed/{name}": feed.get_typed_facts(routed_df, name, TABLE_SCHEMAS[name])
            for name in _FACT_TOPICS
        }
        run_in_parallel(
            self.spark,
            lambda: self._replace(typed_facts),
            lambda: self.dimensions.merge(feed.get_dimension_writes(routed_df)),
            lambda: replace_tables(
                feed.to_output_messages(routed_df), self.output, "topic", topics
            ),
        )

    def update_dimensions(self) -> None:
        """Run only the dimension merge of :meth:`route_changes`."""
        self.dimensions.merge(
            materialize(feed.get_dimension_writes(self._addressed_changes()))
        )

    def order_wide(self) -> None:
        orders_df, lines_df = self._facts(facts.ORDER_TOPIC, facts.LINE_TOPIC)
        wide_df = facts.build_order_wide(
            orders_df, lines_df, self.dimensions.lookups(), self.as_of
        )
        invalid_df = get_invalid_time_facts(orders_df, facts.ORDER_TOPIC).union(
            get_invalid_time_facts(lines_df, facts.LINE_TOPIC)
        )
        run_in_parallel(
            self.spark,
            lambda: order_wide_table(self.spark, self.output).replace(wide_df),
            lambda: self.table("quarantine_order_wide").replace(invalid_df),
        )

    def payment_wide(self) -> None:
        (payments_df,) = self._facts(facts.PAYMENT_TOPIC)
        self._replace(
            {
                facts.PAYMENT_WIDE_TOPIC: facts.build_payment_wide(
                    payments_df, self.table(facts.ORDER_WIDE_TOPIC).read()
                ),
                "quarantine_payment_wide": get_invalid_time_facts(
                    payments_df, facts.PAYMENT_TOPIC
                ),
            }
        )

    def row_counts(self) -> DataFrame:
        """Return the row count of every non-empty table, excluding quarantine tables and other side outputs."""
        names = {
            logs.START_TOPIC,
            logs.PAGE_TOPIC,
            logs.DISPLAY_TOPIC,
            *self._fact_topics(),
        }
        names |= {
            visits.UNIQUE_VISIT_TOPIC,
            visits.BOUNCE_TOPIC,
            visits.VISITOR_STATS_TABLE,
        }
        names |= {facts.ORDER_WIDE_TOPIC, facts.PAYMENT_WIDE_TOPIC}
        tables = {
            name: self.table(name)
            for name in sorted(names)
            if self.table(name).exists()
        }
        tables |= {
            name: self.dimensions.table(name) for name in self.dimensions.names()
        }
        labelled_dfs = (
            table.read().select(lit(name.lower()).alias("table_name"))
            for name, table in tables.items()
        )
        return (
            reduce(DataFrame.union, labelled_dfs)
            .groupBy("table_name")
            .agg(count("*").alias("row_ct"))
        )

    def _views(self) -> DataFrame:
        return self.table(logs.PAGE_TOPIC).read().filter("has_page")

    def _addressed_changes(self) -> DataFrame:
        self.dimensions.load(self.data.dimensions()).create_missing(self.rules)
        routed_df = feed.apply_routing_rules(
            feed.decode_changes(self.data["ods_base_db_m"], keep_types=True), self.rules
        )
        return feed.assign_topics(
            routed_df, self.dimensions.key_column(), with_fact_cells=True
        )

    def _fact_topics(self) -> set[str]:
        return {
            *_FACT_TOPICS,
            *(
                rule.target
                for rule in self.rules
                if rule.sink_type == FACT_SINK and rule.target
            ),
        }

    def _facts(self, *names: str) -> list[DataFrame]:
        return [self.table(f"typed/{name}").read() for name in names]

    def _replace(self, tables: dict[str, DataFrame]) -> None:
        run_in_parallel(
            self.spark,
            *(partial(self.table(name).replace, df) for name, df in tables.items()),
        )


def rebuild_warehouse(
    spark: SparkSession,
    source: str,
    output: str,
    jobs: Sequence[str] = ALL_JOBS,
    run_name: str | None = None,
    as_of: dt.date | None = None,
) -> Warehouse:
    """Validate the input schemas, then run the given jobs (all by default) in dependency order.

    If the previous run failed, it resumes from its first unfinished job; if it finished, a new run starts.
    With ``run_name``, jobs that already finished under that name are always skipped.
    """
    if unknown := set(jobs) - set(ALL_JOBS):
        raise ValueError(f"unknown jobs {sorted(unknown)}; choose from {ALL_JOBS}")
    warehouse = Warehouse(spark, source, output, as_of)
    fs = HadoopFileSystem(spark)
    warehouse.data.check(*(name for job in jobs for name in _JOB_INPUTS.get(job, ())))
    run_dir = f"{output}/runs/{run_name or _resolve_run_id(fs, f'{output}/runs')}"

    def run_pipeline(pipeline: Sequence[str]) -> None:
        for job in pipeline:
            if job in jobs and not fs.exists(f"{run_dir}/{job}.json"):
                getattr(warehouse, job)()
                fs.write_json(
                    f"{run_dir}/{job}.json",
                    {"finished_at": dt.datetime.now(dt.UTC).isoformat()},
                )

    run_in_parallel(
        spark, partial(run_pipeline, TRAFFIC_JOBS), partial(run_pipeline, TRADE_JOBS)
    )
    fs.remember(f"{run_dir}/finished.json", lambda: list(jobs))
    return warehouse


def backfill_payment_wide(
    spark: SparkSession, source: str, output: str, as_of: dt.date | None = None
) -> Table:
    """Backfill paid, enriched order lines from the raw change feed: routing, dimensions, and order and payment joins."""
    return rebuild_warehouse(spark, source, output, TRADE_JOBS, as_of=as_of).table(
        facts.PAYMENT_WIDE_TOPIC
    )


def _resolve_run_id(fs: HadoopFileSystem, runs_dir: str) -> str:
    latest_run_id = max(
        (int(name) for name in fs.folders(runs_dir) if name.isdigit()), default=1
    )
    return str(latest_run_id + fs.exists(f"{runs_dir}/{latest_run_id}/finished.json"))
