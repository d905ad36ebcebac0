"""Batch operators for unique visits, bounces, sessions and traffic measures over stored page views."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    max_by,
    min_by,
    struct,
    try_subtract,
    when,
)

from tillhouse.functions.localtime import (
    SECOND_MS,
    SHOP_TIMEZONE,
    to_local_date,
    window_bounds,
    window_start,
)
from tillhouse.functions.numbers import total
from tillhouse.operators.sequences import (
    NEXT_COLUMN,
    apply_chunked_window,
    running_min,
    running_sum,
)

UNIQUE_VISIT_TOPIC = "dwm_unique_visit"
BOUNCE_TOPIC = "dwm_user_jump_detail"
VISITOR_STATS_TABLE = "visitor_stats"

BOUNCE_TIMEOUT_MS = 10 * SECOND_MS
STATS_WINDOW_MS = 10 * SECOND_MS

# App version, channel, area and new-visitor flag.
AUDIENCE_COLUMNS = ("vc", "ch", "ar", "is_new")
# Unique visits, page views, session entries, bounces and dwell time.
MEASURE_COLUMNS = ("uv_ct", "pv_ct", "sv_ct", "uj_ct", "dur_sum")

ARRIVAL_ORDER = ("seq",)


def get_unique_visits(
    views: DataFrame,
    columns: Sequence[str],
    zone: str = SHOP_TIMEZONE,
    arrival: Sequence[str] = ARRIVAL_ORDER,
) -> DataFrame:
    """Deduplicate entries by ``mid`` and ``visit_day``, keeping ``columns`` from the first to arrive."""
    entries = views.filter("is_entry").withColumn(
        "visit_day", to_local_date("ts", zone)
    )
    first_entry = min_by(
        struct(*(name for name in columns if name != "mid")), struct(*arrival)
    )
    return (
        entries.groupBy("mid", "visit_day")
        .agg(first_entry.alias("first"))
        .select("mid", "visit_day", "first.*")
    )


def with_next_view(
    views: DataFrame,
    *columns: str,
    arrival: Sequence[str] = ARRIVAL_ORDER,
    ties: Sequence[str] = (),
    row_count: int | None = None,
) -> DataFrame:
    """Add ``next``: the ``ts`` and ``columns`` of the device's next view, ordered by time, arrival and ``ties``."""
    return apply_chunked_window(
        views,
        "mid",
        ["ts", *arrival],
        following=["ts", *columns],
        ties=ties,
        row_count=row_count,
    )


def has_next_view_within(timeout_ms: int) -> Column:
    """Return whether there is a ``next`` view less than ``timeout_ms`` after the current one."""
    return coalesce(
        try_subtract(col(f"{NEXT_COLUMN}.ts"), col("ts")) < timeout_ms, lit(False)
    )


def is_bounce(timeout_ms: int = BOUNCE_TIMEOUT_MS) -> Column:
    """Return whether a view is an entry with no further view before the timeout. Requires the ``next`` column."""
    return col("is_entry") & ~has_next_view_within(timeout_ms)


def bounces(
    views: DataFrame,
    timeout_ms: int = BOUNCE_TIMEOUT_MS,
    ties: Sequence[str] = (),
    row_count: int | None = None,
) -> DataFrame:
    """Return the entries that bounced. ``ties`` lists tiebreaker columns for views with equal ``ts`` and ``seq``."""
    return (
        with_next_view(views, ties=ties, row_count=row_count)
        .filter(is_bounce(timeout_ms))
        .select(*views.columns)
    )


def to_measure_rows(
    rows: DataFrame, group_cols: Sequence[str], **measures: Column
) -> DataFrame:
    """Select ``ts``, ``group_cols`` and all five measures for aggregation, defaulting missing measures to 0."""
    measure_cols = (
        coalesce(measures.get(name, lit(0)).cast("long"), lit(0)).alias(name)
        for name in MEASURE_COLUMNS
    )
    return rows.select("ts", *group_cols, *measure_cols)


def view_measures() -> dict[str, Column]:
    """Return the measures that can be computed from a single page view."""
    return {"pv_ct": lit(1), "sv_ct": col("is_entry"), "dur_sum": col("during_time")}


def build_traffic_measures(
    views: DataFrame,
    group_cols: Sequence[str],
    zone: str = SHOP_TIMEZONE,
    timeout_ms: int = BOUNCE_TIMEOUT_MS,
    arrival: Sequence[str] = ARRIVAL_ORDER,
) -> DataFrame:
    """Build unaggregated rows for the five measures, attributing each unique visit and bounce to its entry."""
    views_with_next = with_next_view(views, arrival=arrival)
    per_view = to_measure_rows(
        views_with_next, group_cols, **view_measures(), uj_ct=is_bounce(timeout_ms)
    )
    per_visit = to_measure_rows(
        get_unique_visits(views, ["ts", *group_cols], zone, arrival),
        group_cols,
        uv_ct=lit(1),
    )
    return per_view.unionByName(per_visit)


def sum_measures() -> list[Column]:
    """Return a sum expression for each measure, aliased to the measure's name."""
    return [total(name).alias(name) for name in MEASURE_COLUMNS]


def compute_visitor_stats(
    views: DataFrame,
    zone: str = SHOP_TIMEZONE,
    window_ms: int = STATS_WINDOW_MS,
    timeout_ms: int = BOUNCE_TIMEOUT_MS,
) -> DataFrame:
    """Aggregate the five measures by time window and audience, including each group's earliest ``ts``."""
    return sum_by_window(
        build_traffic_measures(views, AUDIENCE_COLUMNS, zone, timeout_ms),
        zone,
        window_ms,
    )


def combine_measures(
    views: DataFrame,
    unique_visits: DataFrame,
    bounce_events: DataFrame,
    kept: Sequence[str] = (),
) -> list[DataFrame]:
    """Return measure rows for the page, unique-visit and bounce topics. Page rows also retain the ``kept`` columns."""
    return [
        to_measure_rows(views, [*AUDIENCE_COLUMNS, *kept], **view_measures()),
        to_measure_rows(unique_visits, AUDIENCE_COLUMNS, uv_ct=lit(1)),
        to_measure_rows(bounce_events, AUDIENCE_COLUMNS, uj_ct=lit(1)),
    ]


def sum_by_window(
    measures: DataFrame, zone: str = SHOP_TIMEZONE, window_ms: int = STATS_WINDOW_MS
) -> DataFrame:
    """Sum measure rows by time window and audience, returning the serving table's schema."""
    grouped = measures.groupBy(
        window_start("ts", window_ms).alias("start"), *AUDIENCE_COLUMNS
    )
    aggregated = grouped.agg(*sum_measures(), F.min("ts").alias("ts"))
    return aggregated.select(
        *window_bounds("start", window_ms, zone),
        *AUDIENCE_COLUMNS,
        *MEASURE_COLUMNS,
        "ts",
    )


def with_sessions(views: DataFrame, following: Sequence[str] = ()) -> DataFrame:
    """Sessionize views by adding ``session``, a running count of each device's entries.

    A session starts at the device's first view and at each entry. Inactivity and midnight do not end a session.
    """
    return apply_chunked_window(
        views,
        "mid",
        ["ts", "seq"],
        following,
        session=running_sum(col("is_entry").cast("long")),
    )


def first_in_session(*columns: str) -> Column:
    """Return an aggregate expression for ``columns`` of the earliest view, as a struct."""
    return min_by(struct(*columns), struct("ts", "seq"))


def sessions(views: DataFrame) -> DataFrame:
    """Aggregate views to one row per session, numbered from 1 for each device."""
    entry_flag = col("is_entry").cast("long")
    windowed = apply_chunked_window(
        views,
        "mid",
        ["ts", "seq"],
        entries=running_sum(entry_flag),
        opening=running_min(struct("ts", "seq", entry_flag.alias("entry"))),
    )
    session_no = col("entries") + 1 - col("opening.entry")
    aggregated = windowed.groupBy("mid", session_no.alias("session_no")).agg(
        first_in_session("ts", "ch", "page_id", "is_entry").alias("first"),
        max_by(struct("ts", "page_id"), struct("ts", "seq")).alias("last"),
        count("*").alias("view_ct"),
        total("during_time").alias("dur_sum"),
    )
    return aggregated.select(
        "mid",
        "session_no",
        col("first.ts").alias("start_ts"),
        col("last.ts").alias("end_ts"),
        "first.ch",
        col("first.page_id").alias("landing_page"),
        col("last.page_id").alias("exit_page"),
        col("first.is_entry").alias("has_entry"),
        "view_ct",
        "dur_sum",
    )


def with_next_in_session(views: DataFrame, *columns: str) -> DataFrame:
    """Add ``next`` as in :func:`with_next_view`, but null for the last view of each session."""
    views_with_next = with_next_view(views, "is_entry", *columns)
    return views_with_next.withColumn(
        NEXT_COLUMN, when(~col(f"{NEXT_COLUMN}.is_entry"), col(NEXT_COLUMN))
    )


def is_item_view() -> Column:
    """Return whether a view is of a product page with a non-null ``item``."""
    return (col("page_id") == "item") & col("item").isNotNull()


def get_item_transitions(views: DataFrame) -> DataFrame:
    """Pair each product view's ``item`` with ``next_item``, the next product viewed in the session, or null.

    Only product views and entries are needed, since entries mark the session boundaries between product views.
    """
    relevant_views = views.filter(is_item_view() | col("is_entry")).withColumn(
        "item", when(is_item_view(), col("item"))
    )
    transitions = with_next_in_session(relevant_views, "item").filter(
        col("item").isNotNull()
    )
    return transitions.select("item", col(f"{NEXT_COLUMN}.item").alias("next_item"))
