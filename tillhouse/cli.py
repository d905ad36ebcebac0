"""Command-line interface. Each command maps to a library function, with flags generated from its parameters."""

from __future__ import annotations

import argparse
import dataclasses
import datetime as dt
import inspect
import re
import typing
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from tillhouse.catalog import get_all_queries
from tillhouse.models import jobs as model_jobs
from tillhouse.plans import changes as change_plans
from tillhouse.plans import logs as log_plans
from tillhouse.plans import orders as order_plans
from tillhouse.plans.erasure import erase_closed_accounts
from tillhouse.plans.inference import store_typed_sources
from tillhouse.plans.traffic import merge_daily_traffic
from tillhouse.plans.warehouse import backfill_payment_wide, rebuild_warehouse
from tillhouse.reports import jobs as report_jobs
from tillhouse.session import build_session
from tillhouse.sources.tables import Table
from tillhouse.streaming import changes, delivery, logs, orders, traffic
from tillhouse.streaming.runtime import StreamJob, StreamOptions
from tillhouse.streaming.warehouse import (
    JobPipeline,
    build_visitor_pipeline,
    build_warehouse_pipeline,
)


def run_query(
    spark: SparkSession, name: str, source: str, output: str | None = None
) -> None:
    """Run a built-in query on a directory of input tables; write the result to a new Parquet directory, or show it."""
    queries = get_all_queries()
    if name not in queries:
        raise SystemExit(
            f"no query named {name}; choose from {', '.join(sorted(queries))}"
        )
    result_df = queries[name](spark, source)
    if output:
        result_df.write.parquet(output)
    else:
        result_df.show(truncate=40)


def list_unreferenced_dirs(
    spark: SparkSession, table: str, keep_versions: int = 2
) -> None:
    """List the data directories of a table that its latest versions no longer reference."""
    for data_dir in Table(spark, table).unused_folders(keep_versions):
        print(data_dir)


COMMANDS: dict[str, Callable[..., object]] = {
    "stream-warehouse": build_warehouse_pipeline,
    "archive-log": logs.build_archive_job,
    "drop-redeliveries": logs.build_log_dedup_job,
    "split-log": logs.build_log_split_job,
    "route-changes": changes.build_routing_job,
    "consume-facts": delivery.build_consumer_job,
    "lines-with-sku": changes.build_sku_at_arrival_job,
    "unique-visits": traffic.build_unique_visit_job,
    "bounces": traffic.build_bounce_job,
    "visitor-stats": build_visitor_pipeline,
    "page-counts": traffic.build_page_count_job,
    "trending-items": traffic.build_trending_job,
    "idle-visits": traffic.build_idle_session_job,
    "order-wide": orders.build_order_wide_job,
    "payment-wide": orders.build_payment_wide_job,
    "unpaid-orders": orders.build_unpaid_order_job,
    "province-windows": orders.build_province_window_job,
    "daily-revenue": orders.build_daily_revenue_job,
    "rebuild-warehouse": rebuild_warehouse,
    "decode-log": log_plans.store_typed_log,
    "quarantine-log": log_plans.quarantine_log,
    "backfill-visitor-stats": log_plans.backfill_visitor_stats,
    "rebuild-first-days": log_plans.rebuild_first_days,
    "merge-daily-traffic": merge_daily_traffic,
    "backfill-order-wide": order_plans.backfill_order_wide,
    "backfill-payment-wide": backfill_payment_wide,
    "repair-order-wide": order_plans.repair_order_wide,
    "merge-order-state": change_plans.merge_order_state,
    "append-order-lines": change_plans.append_order_lines,
    "merge-users": change_plans.merge_users,
    "merge-sku-history": change_plans.merge_sku_history,
    "compact-changes": change_plans.compact_change_log,
    "type-sources": store_typed_sources,
    "erase-accounts": erase_closed_accounts,
    "store-sessions": report_jobs.store_sessions,
    "store-product-days": report_jobs.store_product_days,
    "store-device-sketches": report_jobs.store_device_sketches,
    "store-device-sample": report_jobs.store_device_sample,
    "score-bounces": model_jobs.score_bounces,
    "score-payments": model_jobs.score_payments,
    "segment-buyers": model_jobs.segment_buyers,
    "recommend-skus": model_jobs.recommend_skus,
    "find-similar-items": model_jobs.find_similar_items,
    "forecast-traffic": model_jobs.forecast_traffic,
    "query": run_query,
    "unused-folders": list_unreferenced_dirs,
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "tillhouse", description="Streaming and batch jobs of a shop's warehouse."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, function in COMMANDS.items():
        description = inspect.getdoc(function).replace("``", "")
        _add_flags(
            subparsers.add_parser(
                name, help=description.splitlines()[0], description=description
            ),
            function,
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    arguments = vars(build_parser().parse_args(argv))
    command = arguments.pop("command")
    function = COMMANDS[command]
    if "options" in inspect.signature(function).parameters:
        stream_kwargs = {
            field.name: arguments.pop(field.name)
            for field in dataclasses.fields(StreamOptions)
        }
        arguments["options"] = StreamOptions(**stream_kwargs)
    result = function(build_session(f"tillhouse {command}"), **arguments)
    if isinstance(result, StreamJob | JobPipeline):
        result.run()


def _add_flags(
    parser: argparse.ArgumentParser, function: Callable[..., object]
) -> None:
    type_hints = typing.get_type_hints(function)
    help_by_param = dict(
        re.findall(r"^(\w+): (.+)$", inspect.getdoc(function), re.MULTILINE)
    )
    for name, parameter in inspect.signature(function).parameters.items():
        if type_hints[name] is StreamOptions:
            _add_flags(parser, StreamOptions)
        elif type_hints[name] is not SparkSession:
            required_or_default = (
                {"required": True}
                if parameter.default is parameter.empty
                else {"default": parameter.default}
            )
            flag = "--" + name.replace("_", "-")
            parser.add_argument(
                flag,
                help=help_by_param.get(name),
                **required_or_default,
                **_get_argparse_kwargs(type_hints[name]),
            )


def _get_argparse_kwargs(type_hint: object) -> dict[str, object]:
    """Return the ``add_argument`` kwargs for a type hint such as ``int``, ``date | None`` or ``Sequence[str]``."""
    if type_hint is bool:
        return {"action": argparse.BooleanOptionalAction}
    value_type = next(iter(typing.get_args(type_hint)), type_hint)
    kwargs = {"type": dt.date.fromisoformat if value_type is dt.date else value_type}
    return kwargs | ({"nargs": "+"} if typing.get_origin(type_hint) is Sequence else {})
