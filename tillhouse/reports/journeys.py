"""User journey reports: page transitions, funnels, session paths, conversion and attribution."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_position,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    floor,
    greatest,
    inline,
    least,
    lit,
    min_by,
    nullif,
    row_number,
    sort_array,
    struct,
    unix_millis,
    when,
)

from tillhouse.functions.localtime import DAY_MS, SHOP_TIMEZONE, to_local_date
from tillhouse.operators import visits
from tillhouse.operators.graphs import solve_fixed_point
from tillhouse.operators.joins import skew_aware_join, top_n_per_group
from tillhouse.operators.orders import placed_orders
from tillhouse.operators.sequences import (
    CHUNK_COLUMN,
    NEXT_COLUMN,
    apply_chunked_window,
    latest,
)
from tillhouse.session import materialize

FUNNEL_STAGES = ("item", "cart", "checkout", "pay")

# Session paths are concatenated from segments of at most this many views.
VIEWS_PER_SEGMENT = 10_000
# Paths longer than this many characters are only built if they could rank in the top N.
LONG_PATH_THRESHOLD = 100_000

# A PageRank score's relative error is at most twice its tolerance. A probability's absolute error is at most its tolerance per remaining transition.
PAGERANK_TOLERANCE = 1e-7
PROBABILITY_TOLERANCE = 1e-9


def transitions(views: DataFrame, zone: str = SHOP_TIMEZONE) -> DataFrame:
    """Count daily page transitions and exits, with each one's share of all transitions from its source page."""
    grouped = visits.with_next_in_session(views, "page_id").groupBy(
        to_local_date("ts", zone).alias("visit_day"),
        col("page_id").alias("from_page"),
        col(f"{NEXT_COLUMN}.page_id").alias("to_page"),
        col(NEXT_COLUMN).isNull().alias("is_exit"),
    )
    counts = grouped.agg(
        count("*").alias("move_ct"), count_distinct("mid").alias("device_ct")
    )
    from_page_total = F.sum("move_ct").over(
        Window.partitionBy("visit_day", "from_page")
    )
    return counts.withColumn("move_share", col("move_ct") / from_page_total)


def compute_click_through_rates(views: DataFrame) -> DataFrame:
    """Compute click-through rates per page and display position. A click means the product is the next page viewed."""
    with_opened_item = views.withColumn(
        "opened", when(visits.is_item_view() & ~col("is_entry"), col("item"))
    )
    displays = visits.with_next_view(with_opened_item, "opened").select(
        "page_id", f"{NEXT_COLUMN}.opened", inline("displays")
    )
    counts = displays.groupBy("page_id", "pos").agg(
        count("*").alias("display_ct"),
        count_if(col("item") == col("opened")).alias("click_ct"),
    )
    return counts.withColumn("click_rate", col("click_ct") / col("display_ct"))


def compute_funnel(
    views: DataFrame, stages: Sequence[str] = FUNNEL_STAGES, zone: str = SHOP_TIMEZONE
) -> DataFrame:
    """Count the sessions that reach each stage in order, by their first view's day, channel and new-visitor flag.

    A long session spans several chunks. Each chunk yields a transition table from the number of stages reached
    before it to the number reached after it; the tables are then applied in chunk order.
    """
    stage = array_position(lit(list(stages)), col("page_id")) - 1
    steps = _with_step_number(visits.with_sessions(views.withColumn("stage", stage)))
    steps = steps.filter((col("stage") >= 0) | col("is_entry") | (col("step") == 1))

    # reached_<a>_<b>: the earliest step at which stages a through b have been completed in order.
    chunk_window = Window.partitionBy("mid", CHUNK_COLUMN, "session")
    num_stages = len(stages)
    for span in range(num_stages):
        reached_cols = {}
        for first in range(num_stages - span):
            last = first + span
            is_after_previous = (
                col("step") > col(f"reached_{first}_{last - 1}") if span else lit(True)
            )
            matching_step = when(
                (col("stage") == last) & is_after_previous, col("step")
            )
            reached_cols[f"reached_{first}_{last}"] = F.min(matching_step).over(
                chunk_window
            )
        steps = steps.withColumns(reached_cols)

    def count_stages_reached(first: int) -> Column:
        reached_flags = (
            F.max(f"reached_{first}_{last}").isNotNull().cast("int")
            for last in range(first, num_stages)
        )
        return sum(reached_flags, lit(first))

    session_chunks = steps.groupBy("mid", CHUNK_COLUMN, "session").agg(
        visits.first_in_session("ts", "ch", "is_new").alias("first"),
        array(*map(count_stages_reached, range(num_stages + 1))).alias("advance"),
    )
    sorted_chunks = sort_array(collect_list(struct(CHUNK_COLUMN, "advance")))
    sessions = session_chunks.groupBy("mid", "session").agg(
        min_by("first", CHUNK_COLUMN).alias("first"),
        aggregate(
            sorted_chunks, lit(0), lambda acc, chunk: chunk["advance"][acc]
        ).alias("reached"),
    )
    return sessions.groupBy(
        to_local_date("first.ts", zone).alias("visit_day"), "first.ch", "first.is_new"
    ).agg(
        count("*").alias("session_ct"),
        *(
            count_if(col("reached") > index).alias(f"{name}_ct")
            for index, name in enumerate(stages)
        ),
    )


def find_top_paths(
    views: DataFrame,
    top_n: int = 20,
    piece_views: int = VIEWS_PER_SEGMENT,
    long_path: int = LONG_PATH_THRESHOLD,
) -> DataFrame:
    """Return the most common full session paths per channel, collapsing consecutive views of the same page.

    Identical paths have equal length, so the number of sessions of a given length is an upper bound on a path's
    count. A very long path is only built if that bound could put it in the top N. The ranking remains exact.
    """
    segments = materialize(_build_path_segments(views, piece_views))
    is_short_complete = col("is_whole") & (col("length") <= long_path)
    pending_segments = segments.filter(~is_short_complete)
    sessions = materialize(
        pending_segments.groupBy("mid", "session").agg(
            min_by("ch", "piece").alias("ch"), F.sum("length").alias("length")
        )
    )

    def rank_paths(selected_sessions: DataFrame) -> DataFrame:
        selected_segments = pending_segments.drop("ch").join(
            selected_sessions.select("mid", "session", "ch"), ["mid", "session"]
        )
        segment_paths = sort_array(collect_list(struct("piece", "page_path")))[
            "page_path"
        ]
        concatenated = selected_segments.groupBy("mid", "session", "ch").agg(
            array_join(segment_paths, ">").alias("page_path")
        )
        paths = (
            segments.filter(is_short_complete)
            .select("ch", "page_path")
            .union(concatenated.select("ch", "page_path"))
        )
        counts = paths.groupBy("ch", "page_path").agg(count("*").alias("session_ct"))
        return top_n_per_group(counts, ["ch"], [desc("session_ct"), "page_path"], top_n)

    candidates = sessions.filter(col("length") <= long_path)
    long_sessions = sessions.filter(col("length") > long_path)
    if not long_sessions.isEmpty():
        cutoffs = (
            rank_paths(candidates)
            .filter(col("place") == top_n)
            .select("ch", "session_ct")
        )
        with_upper_bound = long_sessions.withColumn(
            "alike", count("*").over(Window.partitionBy("ch", "length"))
        )
        long_candidates = _join_on_channel(with_upper_bound, cutoffs).filter(
            col("alike") >= coalesce("session_ct", lit(0))
        )
        candidates = candidates.union(long_candidates.select(*candidates.columns))

    totals = (
        segments.filter(is_short_complete)
        .select("ch")
        .union(sessions.select("ch"))
        .groupBy("ch")
        .count()
    )
    share = (col("session_ct") / col("count")).alias("session_share")
    return _join_on_channel(rank_paths(candidates), totals).select(
        "ch", "place", "page_path", "session_ct", share
    )


def compute_item_pagerank(views: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute the weighted PageRank of products over transitions between product pages within sessions.

    Rank from dangling nodes is redistributed uniformly, like teleportation. This only scales the solution,
    so it is omitted from the equations and the scores are normalized to sum to 1 afterwards.
    """
    item_transitions = visits.get_item_transitions(views).withColumn(
        "next_item", nullif("next_item", "item")
    )
    counts = materialize(
        item_transitions.groupBy(
            col("item").alias("source"), col("next_item").alias("target")
        ).count()
    )
    edges = counts.dropna(subset="target")
    endpoints = counts.select(col("source").alias("node"), lit(0).alias("count")).union(
        edges.select("target", "count")
    )
    nodes = endpoints.groupBy("node").agg(
        F.sum("count").alias("in_weight"), lit(1.0).alias("base")
    )
    out_weights = edges.groupBy("source").agg(F.sum("count").alias("leaving"))
    weighted_edges = skew_aware_join(edges, out_weights, "source").withColumn(
        "weight", damping * col("count") / col("leaving")
    )

    ranks = solve_fixed_point(nodes, weighted_edges, PAGERANK_TOLERANCE)
    total_rank = ranks.agg(F.sum("value")).first()[0] or 1.0
    return ranks.select(
        col("node").alias("item"),
        "in_weight",
        (col("value") / total_rank).alias("score"),
    )


def compute_conversion_probabilities(views: DataFrame, goal: str = "pay") -> DataFrame:
    """Compute the probability of reaching ``goal`` from each page and product page, using a Markov chain model."""
    state = struct("page_id", when(col("page_id") == "item", col("item")).alias("item"))
    steps = visits.with_next_in_session(views.withColumn("node", state), "node")
    transition_counts = materialize(
        steps.groupBy("node", col(f"{NEXT_COLUMN}.node").alias("source")).count()
    )
    is_goal = col("node.page_id").eqNullSafe(goal)
    nodes = (
        transition_counts.groupBy("node")
        .agg(F.sum("count").alias("view_ct"))
        .withColumn("base", is_goal.cast("int"))
    )

    # A state's probability is the weighted mean of its successors' probabilities, so the edges are reversed.
    outgoing = skew_aware_join(
        transition_counts.filter(col("source").isNotNull() & ~is_goal), nodes, "node"
    )
    edges = outgoing.select(
        "source",
        col("node").alias("target"),
        (col("count") / col("view_ct")).alias("weight"),
    )
    probability = when(is_goal, 1.0).otherwise(
        least(greatest("value", lit(0.0)), lit(1.0))
    )
    return solve_fixed_point(nodes, edges, PROBABILITY_TOLERANCE).select(
        "node.*", "view_ct", probability.alias("pay_chance")
    )


def attribute_last_touch(
    orders: DataFrame, views: DataFrame, lookback_ms: int = DAY_MS
) -> DataFrame:
    """Attribute each order to its user's latest session entry within the lookback window.

    The as-of join scans entries and orders as one timeline per user, to avoid joining every order to every entry.
    """
    entries = views.filter(col("is_entry") & (col("uid") != "")).select(
        "uid", "ts", lit(0).alias("is_order"), col("seq").alias("id"), "ch", "page_id"
    )
    order_events = placed_orders(orders, "user_id", "total_amount").select(
        coalesce(col("user_id").cast("string"), lit("")).alias("uid"),
        unix_millis("ordered_at").alias("ts"),
        lit(1).alias("is_order"),
        col("order_id").alias("id"),
        "user_id",
        "total_amount",
    )
    timeline = materialize(entries.unionByName(order_events, allowMissingColumns=True))
    last_entry = latest(["ts", "id"], struct("ch", "page_id"), col("is_order") == 0)
    attributed = apply_chunked_window(
        timeline, "uid", ["ts", "is_order", "id"], entry=last_entry
    ).filter(col("is_order") == 1)
    entry = when(col("entry.ts") >= col("ts") - lookback_ms, col("entry"))
    return attributed.select(
        col("id").alias("order_id"),
        "user_id",
        "total_amount",
        entry["id"].alias("entry_seq"),
        entry["value"]["ch"].alias("ch"),
        entry["value"]["page_id"].alias("landing_page"),
        (col("ts") - entry["ts"]).alias("lead_ms"),
    )


def _with_step_number(df: DataFrame) -> DataFrame:
    """Add a ``step`` row number per device and chunk, ordered by event time."""
    return df.withColumn(
        "step",
        row_number().over(Window.partitionBy("mid", CHUNK_COLUMN).orderBy("ts", "seq")),
    )


def _build_path_segments(views: DataFrame, piece_views: int) -> DataFrame:
    """Build the path string for each bounded session segment. ``length`` includes a separator after every step."""
    with_page_name = views.withColumn(
        "name", coalesce(nullif("page_id", lit("")), lit("?"))
    )
    steps = _with_step_number(
        visits.with_sessions(with_page_name, following=["name", "is_entry"])
    )
    is_session_end = coalesce(col(f"{NEXT_COLUMN}.is_entry"), lit(True))
    is_run_end = is_session_end | (col("name") != col(f"{NEXT_COLUMN}.name"))
    page_names = sort_array(collect_list(when(is_run_end, struct("step", "name"))))[
        "name"
    ]
    segments = steps.groupBy(
        "mid",
        CHUNK_COLUMN,
        "session",
        floor(col("step") / piece_views).alias("stretch"),
    ).agg(
        min_by("ch", "step").alias("ch"),
        nullif(array_join(page_names, ">"), lit("")).alias("page_path"),
        (bool_or("is_entry") & bool_or(is_session_end)).alias("is_whole"),
    )
    length = coalesce(F.length("page_path") + 1, lit(0))
    return segments.withColumns(
        {"piece": struct(CHUNK_COLUMN, "stretch"), "length": length}
    ).drop(CHUNK_COLUMN, "stretch")


def _join_on_channel(df: DataFrame, channel_stats: DataFrame) -> DataFrame:
    """Left join on ``ch`` using null-safe equality."""
    right = channel_stats.withColumnRenamed("ch", "other_ch")
    return df.join(right, col("ch").eqNullSafe(col("other_ch")), "left").drop(
        "other_ch"
    )
