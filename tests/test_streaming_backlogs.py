"""Test that bounces, visitor stats and unpaid orders are computed at the end of a backlog without per-key state."""

from __future__ import annotations

from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    FakeInputTopic,
    to_arrow_table,
    child,
    clock,
    documents,
    order,
    read_output_messages,
    collect_sorted_tuples,
    view,
)
from tillhouse.operators import sequences
from tillhouse.operators.sequences import MIN_CHUNK_ROWS_SETTING
from tillhouse.operators.visits import (
    BOUNCE_TOPIC,
    MEASURE_COLUMNS,
    VISITOR_STATS_TABLE,
)
from tillhouse.schemas import ORDER_SCHEMA, PAGE_LOG_SCHEMA, PAYMENT_SCHEMA
from tillhouse.session import ROWS_PER_TASK_CONF_KEY
from tillhouse.sources.topics import ParquetTopic
from tillhouse.streaming.orders import (
    UNPAID_ORDERS_SCHEMA,
    UNPAID_TABLE,
    build_unpaid_order_job,
)
from tillhouse.streaming.runtime import StreamOptions
from tillhouse.streaming.traffic import VISITOR_STATS_SCHEMA, build_bounce_job
from tillhouse.streaming.warehouse import build_visitor_pipeline


@pytest.fixture(scope="module")
def spark(spark):
    """Return a session configured to split a few hundred rows across several tasks."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    session.conf.set(ROWS_PER_TASK_CONF_KEY, "50")
    session.conf.set(MIN_CHUNK_ROWS_SETTING, "4")
    return session


@pytest.fixture
def places(tmp_path):
    return str(tmp_path / "output"), str(tmp_path / "progress")


def read_served_visitor_stats(pipeline):
    return collect_sorted_tuples(
        pipeline.jobs[-1].serving_table(VISITOR_STATS_TABLE).read(VISITOR_STATS_SCHEMA),
        "stt",
        *MEASURE_COLUMNS,
    )


def test_state_and_task_sizes_do_not_grow_with_backlog_window_count(
    spark, tmp_path, places
):
    page_topic = FakeInputTopic(tmp_path / "pages", PAGE_LOG_SCHEMA).deliver(
        *(view("a", 20 * i) for i in range(200))
    )
    pipeline = build_visitor_pipeline(spark, page_topic.path, *places).run()
    assert read_served_visitor_stats(pipeline) == [
        (clock(20 * i), int(i == 0), 1, 1, 1, 100) for i in range(200)
    ]
    for job in pipeline.jobs[1:]:
        state_operators = [
            operator
            for progress in job.queries[-1].recentProgress
            for operator in progress.stateOperators
        ]
        assert sum(operator.numRowsUpdated for operator in state_operators) == 1
    assert (
        max(
            pq.read_metadata(file).num_rows
            for file in (tmp_path / "progress").rglob("*.parquet")
        )
        == 50
    )


def test_backlog_results_are_written_exactly_once_after_final_batch(
    spark, tmp_path, places, monkeypatch
):
    page_topic = FakeInputTopic(tmp_path / "pages", PAGE_LOG_SCHEMA).deliver(
        view("a", 0), view("b", 3600)
    )
    page_topic.deliver(view("a", 9.999, entry=False), view("c", 1))
    original_append = ParquetTopic.append

    def run_pipeline():
        return build_visitor_pipeline(
            spark,
            page_topic.path,
            *places,
            transient=["ts"],
            options=StreamOptions(batch_limit=1),
        ).run()

    def append_then_fail(*args):
        original_append(*args)
        raise OSError("lost after writing")

    with (
        monkeypatch.context() as patch,
        pytest.raises(StreamingQueryException, match="lost after writing"),
    ):
        patch.setattr(ParquetTopic, "append", append_then_fail)
        run_pipeline()
    pipeline = run_pipeline()
    expected = [(clock(0), 2, 3, 2, 1, 300), (clock(3600), 1, 1, 1, 1, 100)]
    assert read_served_visitor_stats(pipeline) == expected
    assert (
        spark.read.parquet(f"{places[0]}/serving/visitor_stats").drop("batch").columns
        == VISITOR_STATS_SCHEMA.names[:-1]
    )

    page_topic.deliver(view("d", 7200))
    for job in pipeline.jobs[1:]:
        with pytest.raises(RuntimeError, match="closed"):
            job.run()
    assert read_served_visitor_stats(pipeline) == expected


def test_each_job_reads_page_topic_once_without_count_action(spark, tmp_path, places):
    page_topic = FakeInputTopic(tmp_path / "pages", PAGE_LOG_SCHEMA).deliver(
        view(None, 0), *(view("a", second) for second in range(99))
    )
    with (
        mock.patch.object(
            type(spark.range(0)),
            "count",
            side_effect=AssertionError("a scan only to count"),
        ),
        mock.patch.object(
            sequences, "_choose_cuts", wraps=sequences._choose_cuts
        ) as choose_cuts_spy,
    ):
        pipeline = build_visitor_pipeline(spark, page_topic.path, *places).run()
    assert choose_cuts_spy.call_args.args[1] == 99
    progress_updates = [
        progress
        for job in pipeline.jobs
        for query in job.queries
        for progress in query.recentProgress
    ]
    input_row_counts = [
        source.numInputRows
        for progress in progress_updates
        for source in progress.sources
        if page_topic.path in source.description
    ]
    assert sum(input_row_counts) == 100 * len(pipeline.jobs)


def test_invalid_views_are_quarantined_once_before_and_after_close(
    spark, tmp_path, places
):
    invalid_views = [
        view(None, 0),
        view("a", 1) | {"page": None},
        view("a", 2) | {"ts": None},
    ]
    page_topic = FakeInputTopic(tmp_path / "pages", PAGE_LOG_SCHEMA).deliver(
        *invalid_views
    )

    def run_pipeline(close):
        return build_visitor_pipeline(
            spark, page_topic.path, *places, options=StreamOptions(close=close)
        ).run()

    def read_quarantine_reasons(pipeline):
        return [
            (row.seq, row.reason)
            for row in read_output_messages(
                pipeline.jobs[-1], "quarantine_visitor_stats_pages", "reason"
            )
        ]

    expected_reasons = [(1, "no_mid"), (2, "no_page"), (3, "bad_ts")]
    assert read_quarantine_reasons(run_pipeline(close=False)) == expected_reasons
    page_topic.deliver(view("a", 3, ch=None), view("a", 3, ch=None))
    run_pipeline(close=True)
    page_topic.deliver({})
    pipeline = run_pipeline(close=True)
    assert read_quarantine_reasons(pipeline) == [*expected_reasons, (6, "no_mid")]
    assert read_served_visitor_stats(pipeline) == [(clock(0), 1, 2, 2, 1, 200)]
    quarantine_df = spark.read.parquet(
        pipeline.jobs[-1].topic("quarantine_visitor_stats_pages")
    ).drop("batch")
    assert (
        quarantine_df.columns == ["seq", "received_at", "payload", "reason"]
        and quarantine_df.dropna().count() == 4
    )


@pytest.mark.parametrize("seq", [7, None])
def test_views_with_same_timestamp_and_seq_produce_one_bounce(
    spark, tmp_path, places, seq
):
    event_times = range(0, 400, 20)
    rows = [
        row | {"seq": seq}
        for event_time in event_times
        for row in (
            view("a", event_time),
            view("a", event_time),
            view("a", event_time, ch="app"),
            view("a", event_time, entry=False),
        )
    ]
    page_topic = FakeInputTopic(tmp_path / "pages", PAGE_LOG_SCHEMA).deliver_table(
        to_arrow_table(rows, PAGE_LOG_SCHEMA)
    )
    job = build_bounce_job(spark, page_topic.path, *places).run()
    assert [
        (row["ts"], row["common"]["ch"]) for row in documents(job, BOUNCE_TOPIC)
    ] == [(view("a", event_time)["ts"], "web") for event_time in event_times]
    assert {message.seq for message in read_output_messages(job, BOUNCE_TOPIC)} == {seq}


def unpaid(job):
    return collect_sorted_tuples(
        job.serving_table(UNPAID_TABLE).read(UNPAID_ORDERS_SCHEMA),
        "order_id",
        "deadline",
    )


def test_order_backlog_keeps_no_per_order_state(spark, tmp_path, places):
    delays = [-6, -5, 1800, 1801]
    order_topic = FakeInputTopic(tmp_path / "orders", ORDER_SCHEMA).deliver(
        *(order(delay, 0) for delay in delays)
    )
    payment_topic = FakeInputTopic(tmp_path / "payments").deliver(
        *(child(delay, delay, delay) for delay in delays)
    )
    job = build_unpaid_order_job(
        spark, order_topic.path, payment_topic.path, *places
    ).run()
    assert unpaid(job) == [(-6, clock(1800)), (1801, clock(1800))]
    state_operators = [
        operator
        for progress in job.queries[-1].recentProgress
        for operator in progress.stateOperators
    ]
    assert sum(operator.numRowsUpdated for operator in state_operators) == 1


def test_unpaid_orders_are_written_once_despite_duplicates_null_ids_and_edge_case_timestamps(
    spark, tmp_path, places
):
    edge_case_orders = [
        {"id": 3, "create_time": "soon"},
        {"id": 4},
        {"id": 5, "create_time": "0001-01-01 00:00:00"},
    ]
    order_topic = FakeInputTopic(tmp_path / "orders", ORDER_SCHEMA).deliver(
        *[order(1, 0), order(2, 0), order(None, 0)] * 2, *edge_case_orders
    )
    payment_topic = FakeInputTopic(tmp_path / "payments", PAYMENT_SCHEMA).deliver()

    def run_job(close):
        return build_unpaid_order_job(
            spark,
            order_topic.path,
            payment_topic.path,
            *places,
            StreamOptions(close=close),
        ).run()

    assert unpaid(run_job(close=False)) == []
    order_topic.deliver(order(1, 0))
    payment_topic.deliver(
        *[child(1, 2, 60)] * 2,
        child(2, None, 0),
        child(3, 1, 0) | {"create_time": None},
    )
    job = run_job(close=True)
    expected = [(None, clock(1800)), (1, clock(1800)), (5, "0001-01-01 00:30:00")]
    assert unpaid(job) == expected
    assert [
        len(read_output_messages(job, job.quarantine_topic(name)))
        for name in ("orders", "payments")
    ] == [2, 1]

    order_topic.deliver(order(6, 0))
    with pytest.raises(RuntimeError, match="closed"):
        run_job(close=True)
    assert unpaid(job) == expected
