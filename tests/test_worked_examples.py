"""Report tests on small inputs with hand-computed expected results."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from decimal import Decimal
from itertools import permutations

from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr

from tests.support import (
    SECONDS_PER_DAY,
    child,
    clock,
    frame,
    add_sequence_numbers,
    order,
    collect_sorted_tuples,
    view,
    write_input_tables,
)
from tillhouse.operators import baskets
from tillhouse.reports import queries
from tillhouse.schemas import LONG, build_schema

DAY = dt.date(2024, 1, 20)


def test_funnel_counts_stages_only_in_order(spark, tmp_path):
    sessions = [
        ("whole", "item help cart checkout pay"),
        ("backwards", "pay checkout cart item"),
        ("second try", "cart item checkout cart pay"),
        ("broken", "item cart"),
        ("broken", "checkout pay"),
    ]
    views = [
        view(mid, 60 * session_index + step, step == 0, page)
        for session_index, (mid, pages) in enumerate(sessions)
        for step, page in enumerate(pages.split())
    ]
    source_dir = write_input_tables(tmp_path, dwd_page_log=add_sequence_numbers(views))
    assert collect_sorted_tuples(queries.checkout_funnel(spark, source_dir)) == [
        (DAY, "web", "0", 5, 4, 3, 1, 1)
    ]


def test_order_is_attributed_to_users_last_entry_view_within_one_day(spark, tmp_path):
    views = [
        view("phone", 0, uid="7", ch="ad"),
        view("desk", 0, page_id="promo", uid="7", ch="mail"),
        view("desk", 5, entry=False, uid="7"),
        view("desk", 6, uid="07"),
    ]
    orders = [
        order(order_id, seconds, user_id=7)
        for order_id, seconds in enumerate(
            [-1, 0, SECONDS_PER_DAY, SECONDS_PER_DAY + 1]
        )
    ]
    attribution_df = queries.channel_attribution(
        spark,
        write_input_tables(
            tmp_path, dwd_page_log=add_sequence_numbers(views), dwd_order_info=orders
        ),
    )
    assert collect_sorted_tuples(
        attribution_df, "order_id", "entry_seq", "ch", "landing_page", "lead_ms"
    ) == [
        (0, None, None, None, None),
        (1, 2, "mail", "promo", 0),
        (2, 2, "mail", "promo", 86_400_000),
        (3, None, None, None, None),
    ]


def test_freight_is_prorated_by_line_amount_and_sums_exactly(spark, tmp_path):
    orders = [
        order(1, 0, feight_fee=Decimal(8)),
        order(2, 0, feight_fee=Decimal(1)),
        order(3, 0),
    ]
    line_specs = [
        (1, 0, 30),
        (1, 5, 10),
        (1, 0, -4),
        (1, 6, 99),
        (2, 0, 0),
        (2, 0, 0),
        (2, 0, 0),
        (3, 0, 5),
    ]
    lines = [
        child(detail_id, *line_args, split_total_amount=Decimal(amount))
        for detail_id, (*line_args, amount) in enumerate(line_specs)
    ]
    allocation_df = queries.freight_allocation(
        spark,
        write_input_tables(tmp_path, dwd_order_info=orders, dwd_order_detail=lines * 2),
    )
    shares = dict(
        collect_sorted_tuples(
            allocation_df, "detail_id", col("split_feight_fee").cast("string")
        )
    )
    assert sorted(shares.pop(detail_id) for detail_id in (4, 5, 6)) == [
        "0.33",
        "0.33",
        "0.34",
    ]
    assert shares == {0: "6.00", 1: "2.00", 2: "0.00", 7: None}


def test_cohort_is_assigned_by_first_is_new_view_in_arrival_order(spark, tmp_path):
    views = [view("a", 0, is_new="1"), view("b", 0, is_new="1"), view("never new", 0)]
    views += [
        view("a", -SECONDS_PER_DAY, is_new="1"),
        view("a", 2 * SECONDS_PER_DAY, ch="app"),
        view("a", 2 * SECONDS_PER_DAY + 9),
    ]
    retention_df = queries.new_visitor_retention(
        spark, write_input_tables(tmp_path, dwd_page_log=add_sequence_numbers(views))
    )
    assert collect_sorted_tuples(retention_df) == [
        (DAY, "web", 0, 2, 2, 1.0),
        (DAY, "web", 2, 2, 1, 0.5),
    ]


def test_spike_baseline_is_median_of_all_days(spark, tmp_path):
    # Including the app-only day, the web series is 0, 2, 6, 40: median 4, median absolute deviation 3.
    views = [
        view("a", day * SECONDS_PER_DAY)
        for day, count in enumerate([40, 2, 6])
        for _ in range(count)
    ]
    source_dir = write_input_tables(
        tmp_path,
        dwd_page_log=add_sequence_numbers(
            [*views, view("a", 3 * SECONDS_PER_DAY, ch="app")]
        ),
    )
    assert collect_sorted_tuples(queries.traffic_spikes(spark, source_dir)) == [
        ("web", clock(0), 40, 4.0, 3.0, 12.0)
    ]


def test_top_cooccurrences_are_exact_when_bulk_and_regular_baskets_overlap(
    spark, monkeypatch
):
    monkeypatch.setattr(baskets, "BULK_SKUS", 6)
    rng = random.Random(0)
    basket_skus = [range(30), range(30), range(10, 40), range(0, 50, 3), range(45, 60)]
    basket_skus += [rng.sample(range(64), rng.randrange(1, 6)) for _ in range(80)]
    pair_counts = Counter(
        pair for basket in basket_skus for pair in permutations(basket, 2)
    )
    expected = []
    for sku in range(64):
        ranked_skus = sorted(
            (-count, other_sku)
            for (base_sku, other_sku), count in pair_counts.items()
            if base_sku == sku and count >= 2
        )
        expected += [
            (sku, other_sku, -neg_count, rank)
            for rank, (neg_count, other_sku) in enumerate(ranked_skus[:5], 1)
        ]

    rows = [
        {"order_id": order_id, "sku_id": sku}
        for order_id, basket in enumerate(basket_skus)
        for sku in basket
    ]
    result_df = baskets.find_top_cooccurrences(
        frame(spark, rows, build_schema(order_id=LONG, sku_id=LONG)),
        min_count=2,
        places=5,
    )
    assert collect_sorted_tuples(result_df) == sorted(expected)


def test_top_cooccurrences_handle_two_identical_20k_sku_baskets(spark):
    items_df = spark.range(40_000).selectExpr(
        "id % 2 AS order_id", "id div 2 AS sku_id"
    )
    result_df = baskets.find_top_cooccurrences(items_df, min_count=2, places=5)
    is_correct = expr("pair_ct = 2 AND other_sku_id = place - int(place <= sku_id)")
    assert result_df.agg(F.count("*"), count_if(is_correct)).first() == (
        100_000,
        100_000,
    )
