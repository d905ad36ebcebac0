"""Tests that batch jobs are idempotent, resumable and incremental, and rewrite only the affected data."""

from __future__ import annotations

import datetime as dt
import shutil
from decimal import Decimal
from functools import partial

import pyarrow.parquet as pq
import pytest

from tests.support import (
    SECONDS_PER_DAY,
    FakeInputTopic,
    run_sql,
    change,
    child,
    to_row_multiset,
    documents,
    messages,
    add_sequence_numbers,
    order,
    collect_sorted_tuples,
    view,
    write_input_tables,
)
from tillhouse.definitions import load_sql_definition
from tillhouse.plans import changes, erasure, inference, logs, orders
from tillhouse.plans.traffic import merge_daily_traffic
from tillhouse.plans.warehouse import ALL_JOBS, Warehouse, rebuild_warehouse
from tillhouse.reports.jobs import store_product_days
from tillhouse.sources.dataset import REPORT_DATE
from tillhouse.sources.tables import Table
from tillhouse.streaming.logs import build_log_split_job

SECONDS_TO_MIDNIGHT = 14 * 3600
FIRST_DAY = dt.date(2024, 1, 20)
SECOND_DAY = dt.date(2024, 1, 21)


@pytest.mark.parametrize(
    ("name", "job"),
    [
        ("order_state_merge", changes.merge_order_state),
        ("order_detail_append", changes.append_order_lines),
        ("user_dimension_deletes", changes.merge_users),
        ("sku_history", changes.merge_sku_history),
        ("change_log_compaction", changes.compact_change_log),
    ],
)
def test_incremental_load_matches_full_load(spark, awkward_data, tmp_path, name, job):
    partial_source = shutil.copytree(awkward_data, tmp_path / "early")
    cdc_events = pq.read_table(partial_source / "ods_base_db_m.parquet")
    pq.write_table(
        cdc_events.slice(0, cdc_events.num_rows // 2),
        partial_source / "ods_base_db_m.parquet",
    )
    for source in (str(partial_source), awkward_data, awkward_data):
        table = job(spark, source, str(tmp_path / "output"))
    expected = run_sql(awkward_data, load_sql_definition("plans", name))
    assert to_row_multiset(
        table.read().select(*expected.column_names).toArrow()
    ) == to_row_multiset(expected)


def test_order_changes_without_key_are_quarantined_once(spark, tmp_path):
    cdc_events = messages(
        [change("order_info", "update", id="x"), change("order_info", "delete", id="1")]
    )
    source = write_input_tables(
        tmp_path / "shop",
        ods_base_db_m=cdc_events,
        dwd_order_info=[order(1, 0), order(2, 0), order(2, 0)],
    )
    for _ in range(2):
        table = changes.merge_order_state(spark, source, str(tmp_path))
    assert collect_sorted_tuples(table.read(), "id") == [(2,)]
    assert collect_sorted_tuples(
        Table(spark, f"{tmp_path}/quarantine_order_state").read(), "seq", "reason"
    ) == [(1, "no_key")]


def test_backfill_overwrites_only_target_partitions_and_joins_across_midnight(
    spark, tmp_path
):
    order_rows = [
        order(1, SECONDS_TO_MIDNIGHT - 2),
        order(2, SECONDS_TO_MIDNIGHT),
        order(3, SECONDS_TO_MIDNIGHT + SECONDS_PER_DAY),
        {"id": 4},
    ]
    order_lines = [
        child(10, 1, SECONDS_TO_MIDNIGHT + 3),
        child(20, 2, SECONDS_TO_MIDNIGHT - 5),
        child(30, 3, SECONDS_TO_MIDNIGHT + SECONDS_PER_DAY),
    ]
    backfill = partial(orders.backfill_order_wide, spark, output=str(tmp_path))
    table = backfill(
        write_input_tables(
            tmp_path / "shop", dwd_order_info=order_rows, dwd_order_detail=order_lines
        )
    )
    original_files = table.read([FIRST_DAY]).inputFiles()

    corrected_source = write_input_tables(
        tmp_path / "corrected",
        dwd_order_info=order_rows,
        dwd_order_detail=order_lines[:2],
    )
    backfill(corrected_source, first_day=SECOND_DAY)
    assert table.read([FIRST_DAY]).inputFiles() == original_files
    backfill(corrected_source, first_day=FIRST_DAY, last_day=FIRST_DAY)
    assert collect_sorted_tuples(table.read(), "create_date", "detail_id") == [
        ("2024-01-20", 10),
        ("2024-01-21", 20),
    ]
    assert collect_sorted_tuples(
        Table(spark, f"{tmp_path}/quarantine_order_wide").read(), "payload"
    ) == [('{"id":4}',)]


def test_repair_fills_only_missing_dimensions_and_is_idempotent(spark, tmp_path):
    source = write_input_tables(
        tmp_path / "shop",
        dwd_order_info=[order(1, 0, user_id=1), order(2, 0, user_id=2)],
        dwd_order_detail=[
            child(10, 1, 0, sku_id=5, sku_name="sold"),
            child(20, 2, 0),
            child(11, 1, 0, sku_name="own"),
        ],
        dim_user_info=[{"id": "1", "gender": "F"}],
    )
    users = [{"id": "1", "gender": "changed"}, {"id": "2", "gender": "M"}]
    updated_source = write_input_tables(
        tmp_path / "later", dim_user_info=users, dim_sku_info=[{"id": "5"}]
    )
    table = orders.backfill_order_wide(spark, source, str(tmp_path))

    assert collect_sorted_tuples(
        orders.repair_order_wide(spark, updated_source, str(tmp_path)), "detail_id"
    ) == [(10,), (20,)]
    repaired_version = table.version()
    assert (
        orders.repair_order_wide(spark, updated_source, str(tmp_path)).isEmpty()
        and table.version() == repaired_version
    )
    rows = collect_sorted_tuples(table.read(), "detail_id", "user_gender", "sku_name")
    assert rows == [(10, "F", None), (11, "F", "own"), (20, "M", None)]


def test_late_view_retracts_previous_day_bounce_without_rewriting_other_partitions(
    spark, tmp_path
):
    history = add_sequence_numbers(
        [view("a", SECONDS_TO_MIDNIGHT - 1), view("b", -5 * SECONDS_PER_DAY)]
    )
    table = merge_daily_traffic(
        spark,
        write_input_tables(tmp_path / "before", dwd_page_log=history),
        str(tmp_path),
    )
    assert collect_sorted_tuples(table.read([FIRST_DAY]), "pv_ct", "uj_ct") == [(1, 1)]
    original_files = table.read(["2024-01-15"]).inputFiles()

    late_events = messages(
        [view("a", SECONDS_TO_MIDNIGHT + 8.999, entry=False)],
        received_s=3 * SECONDS_PER_DAY,
    )
    source = write_input_tables(
        tmp_path / "after", dwd_page_log=history, ods_base_log=late_events
    )
    merged_version = merge_daily_traffic(spark, source, str(tmp_path)).version()
    assert merge_daily_traffic(spark, source, str(tmp_path)).version() == merged_version
    assert collect_sorted_tuples(
        table.read([FIRST_DAY, SECOND_DAY]), "pv_ct", "uj_ct"
    ) == [(1, 0), (1, 0)]
    assert table.read(["2024-01-15"]).inputFiles() == original_files


def test_partially_loaded_day_is_updated_incrementally(spark, tmp_path):
    log_messages = messages([view("a", 0), view("b", 60)])
    for count in (1, 2):
        table = merge_daily_traffic(
            spark,
            write_input_tables(
                tmp_path / str(count), ods_base_log=log_messages[:count]
            ),
            str(tmp_path),
        )
        assert collect_sorted_tuples(table.read(), "visit_day", "pv_ct") == [
            (FIRST_DAY, count)
        ]


@pytest.mark.parametrize(
    ("job", "count"),
    [(logs.backfill_visitor_stats, "pv_ct"), (store_product_days, "view_ct")],
)
def test_late_row_in_next_batch_does_not_overwrite_existing_partition(
    spark, tmp_path, job, count
):
    def write_batch(name, *day_offsets):
        views = [
            view("a", day_offset * SECONDS_PER_DAY, True, "item", "7")
            for day_offset in day_offsets
        ]
        return write_input_tables(
            tmp_path / name,
            ods_base_log=messages(views),
            dwd_page_log=add_sequence_numbers(views),
        )

    def run_job(source, **date_range):
        return collect_sorted_tuples(
            job(spark, source, str(tmp_path), **date_range).read(), "stat_day", count
        )

    first_batch = write_batch("first", *[0] * 50)
    second_batch = write_batch("second", 0, 1, 1)
    assert run_job(first_batch) == [(FIRST_DAY, 50)]
    assert run_job(second_batch, first_day=SECOND_DAY) == [
        (FIRST_DAY, 50),
        (SECOND_DAY, 2),
    ]
    with pytest.warns(UserWarning, match="2024-01-20"):
        assert run_job(second_batch) == [(FIRST_DAY, 50), (SECOND_DAY, 2)]
    assert run_job(second_batch, last_day=FIRST_DAY) == [
        (FIRST_DAY, 1),
        (SECOND_DAY, 2),
    ]


def test_schema_is_inferred_from_raw_values(spark, tmp_path):
    cdc_events = [
        change(
            "t",
            "insert",
            id=1,
            ID="007",
            seq="2024-01-20 10:00:00",
            big=2**63,
            nested={"a": [True]},
            none=None,
        ),
        '{"table":"t","type":"update","data":{"id":"2","whole":7.0}}',
        change("../T", "bootstrap-start"),
        "cut off {",
    ]
    inference.store_typed_sources(
        spark,
        write_input_tables(tmp_path, ods_base_db_m=messages(cdc_events[:1] * 3)),
        str(tmp_path),
    )
    tables = inference.store_typed_sources(
        spark,
        write_input_tables(tmp_path, ods_base_db_m=messages(cdc_events)),
        str(tmp_path),
    )
    assert [collect_sorted_tuples(table.read(), "_seq") for table in tables] == [
        [(3,)],
        [(1,), (2,)],
    ]
    assert collect_sorted_tuples(
        inference.profile_tables(spark, tables).drop("source_table")
    ) == [
        ("ID", "text", 2, 1, None),
        ("big", "decimal", 2, 1, Decimal(2**63)),
        ("id", "integer", 2, 2, Decimal(3)),
        ("nested", "text", 2, 1, None),
        ("none", "text", 2, 0, None),
        ("seq", "time", 2, 1, None),
        ("whole", "decimal", 2, 1, Decimal(7)),
    ]
    assert collect_sorted_tuples(
        Table(spark, f"{tmp_path}/quarantine_typed_sources").read(), "seq"
    ) == [(4,)]


def test_erasure_preserves_rows_and_handles_accounts_closed_later(spark, tmp_path):
    cdc_events = messages(
        change("user_info", change_type, id=user_id)
        for change_type, user_id in [("delete", 1), ("insert", 2), ("delete", 2)]
    )

    def run_erasure(change_count):
        order_rows = [order(user_id, 0, user_id=user_id) for user_id in (1, 2, 3)]
        source = write_input_tables(
            tmp_path / str(change_count),
            ods_base_db_m=cdc_events[:change_count],
            dwd_order_info=order_rows,
        )
        return erasure.erase_closed_accounts(spark, source, str(tmp_path))[
            "dwd_order_info"
        ]

    initial_version = run_erasure(2).version()
    assert run_erasure(2).version() == initial_version
    assert collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/dwd_order_info/data/*"), "user_id"
    ) == [(None,), (2,), (3,)]
    with pytest.warns(UserWarning, match="remove these folders"):
        assert collect_sorted_tuples(
            run_erasure(3).read(), "user_id", "user_erased"
        ) == [(None, True), (None, True), (3, False)]


def test_visitor_stats_backfill_respects_timezone_window_and_timeout(spark, tmp_path):
    source = write_input_tables(
        tmp_path / "shop",
        ods_base_log=messages([view("a", 1), view("a", 40, entry=False), "ping"]),
    )
    for _ in range(2):
        table = logs.backfill_visitor_stats(
            spark, source, str(tmp_path), "Europe/Paris", 60_000, 45_000
        )
    rows = collect_sorted_tuples(table.read(), "stt", "edt", "pv_ct", "uj_ct")
    assert rows == [("2024-01-20 03:00:00", "2024-01-20 03:01:00", 2, 0)]
    assert collect_sorted_tuples(Table(spark, f"{tmp_path}/quarantine_log").read()) == [
        (3, FIRST_DAY, "not_object", "ping")
    ]


def test_typed_log_adds_late_records_to_their_event_date_partition(spark, tmp_path):
    first_batch = write_input_tables(
        tmp_path / "first", ods_base_log=messages([view("a", 0), None])
    )
    second_batch = write_input_tables(
        tmp_path / "second",
        ods_base_log=messages([view("b", 5), view("b", SECONDS_PER_DAY)], first=3),
    )
    for source in (first_batch, second_batch, second_batch):
        table = logs.store_typed_log(spark, source, str(tmp_path))
    assert collect_sorted_tuples(table.read(), "seq", "visit_day") == [
        (1, FIRST_DAY),
        (3, FIRST_DAY),
        (4, SECOND_DAY),
    ]
    assert collect_sorted_tuples(
        Table(spark, f"{tmp_path}/quarantine_log_records").read(), "seq"
    ) == [(2,)]


def test_log_split_resumes_from_rebuilt_first_seen_dates(spark, tmp_path):
    output = str(tmp_path / "output")
    source = write_input_tables(
        tmp_path / "shop", dwd_page_log=add_sequence_numbers([view("a", 0, is_new="1")])
    )
    logs.rebuild_first_days(spark, source, output)
    log_topic = FakeInputTopic(tmp_path / "log").deliver(
        view("a", SECONDS_PER_DAY, is_new="1"), view("b", SECONDS_PER_DAY, is_new="1")
    )
    job = build_log_split_job(
        spark, log_topic.path, output, str(tmp_path / "progress")
    ).run()
    assert [page["common"]["is_new"] for page in documents(job, "dwd_page_log")] == [
        "0",
        "1",
    ]


def test_rebuild_resumes_after_failure_and_restarts_after_success(
    spark, awkward_data, tmp_path, monkeypatch
):
    started_jobs = []

    def run_fake_job(name):
        started_jobs.append(name)
        if started_jobs.count("bounces") == 1 and name == "bounces":
            raise OSError("lost")

    for name in ALL_JOBS:
        monkeypatch.setattr(Warehouse, name, staticmethod(partial(run_fake_job, name)))
    rebuild = partial(rebuild_warehouse, spark, awkward_data, str(tmp_path))
    with pytest.raises(OSError, match="lost"):
        rebuild()
    rebuild()
    assert sorted(started_jobs) == sorted([*ALL_JOBS, "bounces"])
    rebuild(["payment_wide", "order_wide"])
    assert started_jobs[len(ALL_JOBS) + 1 :] == ["order_wide", "payment_wide"]


def test_rebuild_is_idempotent(spark, awkward_data, tmp_path):
    for _ in range(2):
        warehouse = rebuild_warehouse(
            spark, awkward_data, str(tmp_path), as_of=REPORT_DATE
        )
    expected = run_sql(awkward_data, load_sql_definition("plans", "warehouse_rebuild"))
    assert to_row_multiset(warehouse.row_counts().toArrow()) == to_row_multiset(
        expected
    )


def test_rebuild_validates_inputs_before_writing(spark, tmp_path):
    with pytest.raises(ValueError, match="ods_base_log is missing"):
        rebuild_warehouse(spark, str(tmp_path / "nothing"), str(tmp_path / "output"))
    assert not (tmp_path / "output").exists()
