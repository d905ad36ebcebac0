"""Streaming job behaviour over time: watermarks, late data, state eviction and routing rule updates."""

from __future__ import annotations

import json
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if

from tests.support import (
    SECONDS_PER_DAY,
    FakeInputTopic,
    change,
    child,
    clock,
    documents,
    frame,
    order,
    read_output_messages,
    rule,
    collect_sorted_tuples,
    view,
)
from tillhouse.functions import documents as doc
from tillhouse.operators import visits
from tillhouse.operators.logs import get_page_views
from tillhouse.plans.warehouse import rebuild_warehouse
from tillhouse.schemas import (
    ORDER_SCHEMA,
    ORDER_LINE_SCHEMA,
    ORDER_WIDE_SCHEMA,
    PAGE_LOG_SCHEMA,
    PAYMENT_SCHEMA,
    RULE_SCHEMA,
)
from tillhouse.sources.dimensions import DimensionStore
from tillhouse.sources.rules import RoutingRule
from tillhouse.sources.tables import MicroBatch, Table
from tillhouse.sources.topics import ParquetTopic
from tillhouse.streaming import changes, delivery, eras, logs, orders, traffic
from tillhouse.streaming.matching import get_join_buffer_table
from tillhouse.streaming.runtime import StreamOptions
from tillhouse.streaming.warehouse import (
    JobPipeline,
    count_pipeline_outputs,
    build_visitor_pipeline,
    build_warehouse_pipeline,
)

LIVE_OPTIONS = StreamOptions(live=True)
SHORT_TRIGGER_OPTIONS = StreamOptions(live=True, trigger_seconds=0.1, quarantine=False)


@pytest.fixture(scope="module")
def spark(spark):
    """Return a session that tracks state row counts and uses two state partitions, enough for these small inputs."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    session.conf.set(
        "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows", "true"
    )
    return session


@pytest.fixture
def places(tmp_path):
    return str(tmp_path / "output"), str(tmp_path / "progress")


def count_state_rows(job):
    return sum(
        operator.numRowsTotal
        for operator in job.queries[-1].lastProgress.stateOperators
    )


def read_sequence_numbers(job, topic):
    return [message.seq for message in read_output_messages(job, topic)]


def test_log_split_preserves_unknown_fields_and_quarantines_invalid_payloads(
    spark, tmp_path, places
):
    first_view = view("a", 0, is_new=1)
    return_view = view("a", SECONDS_PER_DAY, is_new=1, os="x") | {
        "err": {"code": 10**20}
    }
    log_topic = FakeInputTopic(tmp_path / "log").deliver(
        first_view | {"start": {"entry": "icon"}},
        return_view | {"displays": [{"slot": 2}]},
        "{",
    )
    job = logs.build_log_split_job(spark, log_topic.path, *places).run()
    assert documents(job, "dwd_start_log") == [
        first_view | {"start": {"entry": "icon"}}
    ]
    corrected_view = return_view | {
        "common": return_view["common"] | {"is_new": "0"},
        "displays": [{"slot": 2}],
    }
    assert documents(job, "dwd_page_log") == [corrected_view]
    assert documents(job, "dwd_show_log") == [{"slot": 2, "page_id": "home"}]
    assert [
        (m.payload, m.reason)
        for m in read_output_messages(job, "quarantine_log", "reason")
    ] == [("{", "not_object")]


def test_archive_forwards_payloads_unchanged(spark, tmp_path, places):
    payloads = [None, "", "two\nlines", "two\nlines"]
    job = logs.build_archive_job(
        spark, FakeInputTopic(tmp_path / "log").deliver(*payloads).path, *places
    ).run()
    assert [
        message.payload for message in read_output_messages(job, "ods_base_log")
    ] == payloads


def test_dedup_state_expires_after_retention_period(spark, tmp_path, places):
    log_topic = FakeInputTopic(tmp_path / "log")
    event = view("a", 0)
    job = logs.build_log_dedup_job(
        spark, log_topic.path, *places, retention_hours=1, options=LIVE_OPTIONS
    )
    for hours, payload in [(0, event), (0.9, event), (3, view("b", 0)), (3.1, event)]:
        log_topic.deliver(payload, received_s=hours * 3600)
        job.run()
    assert read_sequence_numbers(job, "ods_base_log_clean") == [1, 3, 4]


def test_unique_visits_emit_immediately_and_state_expires(spark, tmp_path, places):
    page_topic = FakeInputTopic(tmp_path / "pages", PAGE_LOG_SCHEMA).deliver(
        view("a", 50), view("a", 10), view(None, 0), view("z", 10**10)
    )
    job = traffic.build_unique_visit_job(
        spark, page_topic.path, *places, LIVE_OPTIONS
    ).run()
    assert read_sequence_numbers(job, "dwm_unique_visit") == [1]
    assert [
        m.reason
        for m in read_output_messages(job, "quarantine_unique_visits_pages", "reason")
    ] == ["no_mid", "bad_ts"]

    page_topic.deliver(view("a", SECONDS_PER_DAY), view("a", 0), view("b", 0))
    assert (
        read_sequence_numbers(job.run(), "dwm_unique_visit") == [1, 5, 7]
        and count_state_rows(job) == 3
    )
    page_topic.deliver(view("c", 3 * SECONDS_PER_DAY))
    assert count_state_rows(job.run()) == 1
    page_topic.deliver(view("a", 0))
    assert read_sequence_numbers(job.run(), "dwm_unique_visit") == [1, 5, 7, 8]


def test_bounce_detection_waits_for_out_of_order_views(spark, tmp_path, places):
    page_topic = FakeInputTopic(tmp_path / "pages").deliver(
        view("saved", 0), view("lost", 0), view("clock", 19.9, entry=False)
    )
    job = traffic.build_bounce_job(
        spark, page_topic.path, *places, options=LIVE_OPTIONS
    ).run()
    assert documents(job, "dwm_user_jump_detail") == []
    page_topic.deliver(
        view("saved", 9.999, entry=False),
        view("lost", 10, entry=False),
        view("clock", 21, entry=False),
    )
    assert documents(job.run(), "dwm_user_jump_detail") == [view("lost", 0)]


def test_live_visitor_stats_wait_for_bounces_and_drop_late_views(
    spark, tmp_path, places
):
    page_topic = FakeInputTopic(tmp_path / "pages")
    pipeline = build_visitor_pipeline(
        spark, page_topic.path, *places, transient=["ts", "edt"], options=LIVE_OPTIONS
    )
    for event_times in ([9], [21], [45], [70], [1]):
        page_topic.deliver(*(view(f"at {seconds}", seconds) for seconds in event_times))
        pipeline.run()
    stats_df = spark.read.parquet(f"{places[0]}/serving/visitor_stats").drop("batch")
    assert collect_sorted_tuples(stats_df) == [
        (clock(start), None, "web", None, "0", 1, 1, 1, 1, 100) for start in (0, 20)
    ]
    assert pipeline.jobs[-1].late_rows() > 0


def test_backlog_in_small_batches_has_no_late_rows(spark, tmp_path, places):
    page_topic = (
        FakeInputTopic(tmp_path / "pages")
        .deliver(view("a", 3600))
        .deliver(view("a", 9 * SECONDS_PER_DAY))
        .deliver(view("a", 0))
    )
    page_topic.deliver(view("a", 1800))
    job = traffic.build_idle_session_job(
        spark, page_topic.path, *places, options=StreamOptions(batch_limit=1)
    ).run()
    assert collect_sorted_tuples(
        job.serving_table(traffic.IDLE_SESSIONS_TABLE).read(
            traffic.IDLE_SESSIONS_SCHEMA
        ),
        "view_ct",
    ) == [(1,), (3,)]


def test_completed_backlog_rejects_new_input_and_changed_settings(
    spark, tmp_path, places
):
    page_topic = FakeInputTopic(tmp_path / "pages").deliver(view("a", 0))
    job = traffic.build_page_count_job(spark, page_topic.path, *places).run().run()
    assert collect_sorted_tuples(
        job.serving_table(traffic.PAGE_COUNTS_TABLE).read(traffic.PAGE_COUNTS_SCHEMA),
        "pv_ct",
    ) == [(1,)]
    page_topic.deliver(view("a", 60))
    with pytest.raises(RuntimeError, match="closed"):
        job.run()
    with pytest.raises(ValueError, match="cannot resume"):
        traffic.build_page_count_job(spark, page_topic.path, *places, window_ms=5000)


def test_missing_input_topic_raises_error(spark, tmp_path, places):
    with pytest.raises(FileNotFoundError, match="no topic"):
        traffic.build_bounce_job(spark, str(tmp_path / "pagse"), *places)


def test_live_join_uses_current_dimensions_and_evicts_old_rows(spark, tmp_path, places):
    order_topic = FakeInputTopic(tmp_path / "orders", ORDER_SCHEMA).deliver(
        order(1, 0, user_id=7), {"id": 9, "create_time": "soon"}
    )
    line_topic = FakeInputTopic(tmp_path / "lines", ORDER_LINE_SCHEMA).deliver(
        child(10, 1, 5)
    )
    store = DimensionStore(spark, str(tmp_path))
    job = orders.build_order_wide_job(
        spark,
        order_topic.path,
        line_topic.path,
        store.path,
        *places,
        options=LIVE_OPTIONS,
    ).run()

    store.load({"dim_user_info": spark.sql("SELECT '7' AS id, 'F' AS gender")})
    order_topic.deliver(order(2, 100, user_id=7))
    line_topic.deliver(child(11, 2, 100))
    wide_rows = documents(job.run(), "dwm_order_wide")
    assert [
        (row["detail_id"], row.get("user_gender", "left out")) for row in wide_rows
    ] == [(10, "left out"), (11, "F")]
    assert documents(job, "quarantine_order_wide_orders") == [
        {"id": 9, "create_time": "soon"}
    ]

    order_topic.deliver(order(3, 101))
    assert collect_sorted_tuples(
        get_join_buffer_table(job.run()).read(), "orders.order_id"
    ) == [(None,), (2,), (3,)]


def test_live_payment_join_tolerates_three_seconds_of_lateness(spark, tmp_path, places):
    def make_order_line(order_id, seconds):
        return {
            "detail_id": order_id,
            "order_id": order_id,
            "create_time": clock(seconds),
        }

    line_topic = FakeInputTopic(tmp_path / "lines").deliver(
        make_order_line(1, 0), make_order_line(2, 1800)
    )
    payment_topic = FakeInputTopic(tmp_path / "payments").deliver(
        child(10, 1, 1800), {"id": 11, "order_id": 1}
    )
    job = orders.build_payment_wide_job(
        spark, payment_topic.path, line_topic.path, *places, LIVE_OPTIONS
    ).run()
    payment_topic.deliver(
        child(12, 1, 1797), child(13, 1, 1796), child(14, 1, 1801), child(15, 3, 3995)
    )
    job.run()
    line_topic.deliver(make_order_line(3, 4000))
    assert sorted(
        row["payment_id"] for row in documents(job.run(), "dwm_payment_wide")
    ) == [10, 12, 15]
    quarantined = read_output_messages(
        job, "quarantine_payment_wide_payments", "reason"
    )
    assert [(message.seq, message.reason) for message in quarantined] == [
        (2, "bad_time"),
        (4, "late"),
    ]
    assert (
        json.loads(quarantined[1].payload)["payment_id"] == 13 and job.late_rows() == 1
    )

    line_topic.deliver(make_order_line(4, 4001))
    assert get_join_buffer_table(job.run()).partitions() == ["1", "2", "3"]


@pytest.mark.parametrize(("by_day", "matched"), [(False, [2, 3]), (True, [1, 2])])
def test_order_lines_join_within_five_seconds_or_by_calendar_day(
    spark, tmp_path, places, by_day, matched
):
    before_midnight = 14 * 3600 - 2
    order_topic = FakeInputTopic(tmp_path / "orders").deliver(order(1, before_midnight))
    lines = (
        child(detail_id, 1, before_midnight + offset)
        for detail_id, offset in enumerate([-6, -5, 5, 6], 1)
    )
    line_topic = FakeInputTopic(tmp_path / "lines").deliver(*lines)
    job = orders.build_order_wide_job(
        spark, order_topic.path, line_topic.path, str(tmp_path), *places, by_day=by_day
    ).run()
    assert [row["detail_id"] for row in documents(job, "dwm_order_wide")] == matched


def test_unpaid_order_is_emitted_only_after_deadline(spark, tmp_path, places):
    order_topic = FakeInputTopic(tmp_path / "orders", ORDER_SCHEMA).deliver(
        order(1, 0), order(2, 0), order(3, 1802)
    )
    payment_topic = FakeInputTopic(tmp_path / "payments", PAYMENT_SCHEMA).deliver(
        child(1, 3, 1802)
    )
    job = orders.build_unpaid_order_job(
        spark, order_topic.path, payment_topic.path, *places, LIVE_OPTIONS
    ).run()
    table = job.serving_table(orders.UNPAID_TABLE)
    assert collect_sorted_tuples(table.read(orders.UNPAID_ORDERS_SCHEMA)) == []

    order_topic.deliver(order(4, 1900))
    payment_topic.deliver(child(2, 2, 1800), child(3, 4, 1900))
    job.run()
    assert collect_sorted_tuples(
        table.read(orders.UNPAID_ORDERS_SCHEMA), "order_id", "deadline"
    ) == [(1, clock(1800))]


def test_join_key_that_becomes_skewed_is_split_without_duplicates(
    spark, tmp_path, places, awkward_data
):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "16")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "8k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "8k"
    )
    log_topic = FakeInputTopic(tmp_path / "log")
    cdc_topic = FakeInputTopic(tmp_path / "changes")

    def run_order_jobs():
        pipeline = build_warehouse_pipeline(
            session,
            log_topic.path,
            cdc_topic.path,
            f"{awkward_data}/table_process.parquet",
            *places,
        )
        return JobPipeline([layer[-1:] for layer in pipeline.layers[:3]]).run().jobs[0]

    cdc_topic.deliver(
        *(
            change("order_info", "insert", **order(order_id, 0))
            for order_id in range(500)
        )
    )
    run_order_jobs()
    for part in range(8):
        lines = (
            child(detail_id, detail_id % 3 and detail_id % 500, 1)
            for detail_id in range(part, 30_000, 8)
        )
        cdc_topic.deliver(*(change("order_detail", "insert", **line) for line in lines))
    run_order_jobs()
    cdc_topic.deliver(change("payment_info", "insert", **child(1, 0, 60)))
    job = run_order_jobs()

    for topic, expected_count in (
        ("dwm_order_wide", 30_000),
        ("dwm_payment_wide", 10_040),
    ):
        messages_df = (
            ParquetTopic(spark, job.topic(topic))
            .read()
            .withColumn("file", col("_metadata.file_path"))
        )
        wide_df = doc.decode(messages_df, ORDER_WIDE_SCHEMA)
        assert wide_df.agg(count("*"), count_distinct("detail_id")).first() == (
            expected_count,
            expected_count,
        )
        assert max(
            collect_sorted_tuples(
                wide_df.filter("order_id = 0").groupBy("file").count(), "count"
            )
        ) < (4000,)


def test_topic_format_mismatch_fails_job_without_data_loss(spark, tmp_path, places):
    page_topic = FakeInputTopic(tmp_path / "pages", PAGE_LOG_SCHEMA)
    inferred_format_job = traffic.build_unique_visit_job(
        spark, page_topic.path, *places
    )
    explicit_format_job = traffic.build_unique_visit_job(
        spark, page_topic.path, *places, StreamOptions(form="typed")
    )
    page_topic.deliver(view("a", 0), view("b", 0))
    with pytest.raises(StreamingQueryException, match="another form"):
        inferred_format_job.run()
    assert read_sequence_numbers(explicit_format_job.run(), "dwm_unique_visit") == [
        1,
        2,
    ]


def test_backlog_matches_batch_for_extreme_timestamps(spark, tmp_path, places):
    era_boundary_ms = eras.FIRST_ERA_START_MS + eras.ERA_LENGTH_MS
    timestamps = {
        "ns": [1_705_716_000_000_000_000],
        "ends": [-(2**63), 2**63 - 1],
        "far": [4 * 10**15, -(10**14)],
    }
    timestamps |= {
        "across": [era_boundary_ms - 1, era_boundary_ms + 9998],
        "apart": [era_boundary_ms - 1, era_boundary_ms + 9999],
        "now": [view("", 0)["ts"]],
    }
    page_topic = FakeInputTopic(tmp_path / "pages", PAGE_LOG_SCHEMA)
    page_topic.deliver(
        *(
            view(mid, 0, True, "item", "x") | {"ts": ts}
            for mid in timestamps
            for ts in timestamps[mid]
        )
    )
    builders = (traffic.build_idle_session_job, traffic.build_trending_job)
    session_job, trending_job = (
        build(spark, page_topic.path, *places, options=StreamOptions(quarantine=False))
        for build in builders
    )
    detail_jobs, summary_jobs = build_visitor_pipeline(
        spark, page_topic.path, *places
    ).layers
    JobPipeline([[*detail_jobs, session_job, trending_job], summary_jobs]).run()

    stats_df = session_job.serving_table(visits.VISITOR_STATS_TABLE).read(
        traffic.VISITOR_STATS_SCHEMA
    )
    assert collect_sorted_tuples(stats_df) == collect_sorted_tuples(
        visits.compute_visitor_stats(
            get_page_views(spark.read.parquet(page_topic.path))
        )
    )
    closed_sessions = collect_sorted_tuples(
        session_job.serving_table(traffic.IDLE_SESSIONS_TABLE).read(
            traffic.IDLE_SESSIONS_SCHEMA
        )
    )
    assert len(closed_sessions) == 8 and closed_sessions[0] == (
        "across",
        era_boundary_ms - 1,
        era_boundary_ms + 9998,
        2,
        2,
        200,
    )
    trending_df = trending_job.serving_table(traffic.TRENDING_TABLE).read(
        traffic.TRENDING_SCHEMA
    )
    assert trending_df.agg(F.sum("view_ct"), count_if(col("view_ct") == 4)).first() == (
        6 * 10,
        5,
    )


def test_late_row_count_survives_progress_history_limit_and_restart(
    spark, tmp_path, places
):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "1")
    session.conf.set("spark.sql.streaming.numRecentProgressUpdates", "3")
    page_topic = FakeInputTopic(tmp_path / "pages", PAGE_LOG_SCHEMA)
    options = StreamOptions(live=True, batch_limit=1, quarantine=False)
    for seconds in [3600, 3600, 0, 10, 20, 30, 40]:
        page_topic.deliver(view("a", seconds))
    traffic.build_page_count_job(
        session, page_topic.path, *places, options=options
    ).run()
    page_topic.deliver(view("a", 50))
    assert (
        traffic.build_page_count_job(session, page_topic.path, *places, options=options)
        .run()
        .late_rows()
        == 6
    )


def test_future_timestamp_is_quarantined_without_making_other_views_late(
    spark, tmp_path, places
):
    page_topic = (
        FakeInputTopic(tmp_path / "pages")
        .deliver(view("fast", 3600))
        .deliver(view("a", 0))
        .deliver(view("b", 1))
    )
    options = StreamOptions(live=True, batch_limit=1, clock_lead_seconds=10)
    job = traffic.build_page_count_job(
        spark, page_topic.path, *places, options=options
    ).run()
    assert job.late_rows() == 0 and read_sequence_numbers(
        job, "quarantine_page_counts_pages"
    ) == [1]


def test_consumer_groups_track_independent_offsets_and_ignore_redeliveries(
    spark, tmp_path, places
):
    cdc_topic = FakeInputTopic(tmp_path / "changes")
    facts_dir = str(tmp_path / "facts")
    rules = [
        RoutingRule("cart", "insert", "kafka", "carts", "id"),
        RoutingRule("note", "insert", "kafka", "notes"),
    ]

    def consume(group, starting_offset):
        job = delivery.build_consumer_job(
            spark,
            facts_dir,
            delivery.get_fact_topics(rules),
            group,
            *places,
            starting_offset,
        ).run()
        return read_sequence_numbers(job, job.name)

    changes_df = ParquetTopic(
        spark, cdc_topic.deliver(*[change("cart", "insert", id=1)] * 3).path
    ).read()
    delivery.publish_facts(
        changes_df.filter("seq = 1"), rules, facts_dir, MicroBatch("sender", 0)
    )
    assert (consume("history", "earliest"), consume("tail", "latest")) == ([1], [])
    for batch_id in (1, 2):
        delivery.publish_facts(
            changes_df.filter("seq > 1"),
            rules,
            facts_dir,
            MicroBatch("sender", batch_id),
        )
        assert (consume("history", "latest"), consume("tail", "earliest")) == (
            [1, 2, 3],
            [2, 3],
        )


def test_running_job_applies_rule_updates_to_subsequent_batches(
    spark, tmp_path, places
):
    cdc_topic = FakeInputTopic(tmp_path / "changes")
    rules_table = Table(spark, str(tmp_path / "rules")).declare(RULE_SCHEMA)
    with pytest.raises(ValueError, match="no routing rules"):
        changes.build_routing_job(
            spark,
            cdc_topic.path,
            rules_table.path,
            *places,
            options=SHORT_TRIGGER_OPTIONS,
        )

    events = [
        change("cart", "insert", id=1, note=None),
        change("code", "insert", code="a", label="x"),
    ]
    events.append(change("code", "insert"))
    rules_table.replace(
        frame(spark, [rule("cart", "insert", "kafka", "carts", "id")], RULE_SCHEMA)
    )
    job = changes.build_routing_job(
        spark, cdc_topic.path, rules_table.path, *places, options=SHORT_TRIGGER_OPTIONS
    )
    with JobPipeline([[job]]) as pipeline:
        cdc_topic.deliver(*events)
        pipeline.catch_up()
        dim_code_rule = rule(
            "code", "insert", "hbase", "DIM_CODE", "code,label", "code", "buckets=2"
        )
        rules_table.replace(
            frame(
                spark,
                [rule("cart", "insert", "kafka", "whole_carts"), dim_code_rule],
                RULE_SCHEMA,
            )
        )
        cdc_topic.deliver(
            *events,
            '{"table":"cart","type":"insert","data":{"amount":99999999999999.99}}',
        )
        pipeline.catch_up()

    assert documents(job, "carts") == [{"id": 1}]
    full_records = [
        json.loads(message.payload, parse_float=Decimal)
        for message in read_output_messages(job, "whole_carts")
    ]
    assert full_records == [
        {"id": 1, "note": None},
        {"amount": Decimal("99999999999999.99")},
    ]
    assert read_sequence_numbers(job, "unrouted_changes") == [2, 3]
    assert [
        (m.seq, m.reason)
        for m in read_output_messages(job, "quarantine_changes", "reason")
    ] == [(6, "no_key")]
    dimension = DimensionStore(spark, f"{places[0]}/dimensions").table("dim_code")
    assert collect_sorted_tuples(dimension.read()) == [("a", "x")]
    assert (dimension.key, dimension.table.version().notes["sink_extend"]) == (
        "code",
        "buckets=2",
    )


def test_warehouse_pipeline_runs_end_to_end(spark, tmp_path, places, awkward_data):
    log_topic = FakeInputTopic(tmp_path / "log")
    cdc_topic = FakeInputTopic(tmp_path / "changes")
    rules_path = f"{awkward_data}/table_process.parquet"
    with build_warehouse_pipeline(
        spark,
        log_topic.path,
        cdc_topic.path,
        rules_path,
        *places,
        options=SHORT_TRIGGER_OPTIONS,
    ) as pipeline:
        log_topic.deliver(view("a", 0), view("b", 100), view("c", 200))
        cdc_topic.deliver(
            change("order_info", "insert", **order(1, 0, user_id=7)),
            change("order_detail", "insert", **child(10, 1, 0)),
            change("payment_info", "insert", **child(20, 1, 60)),
            change("user_info", "insert", id=7, gender="F"),
        )
        pipeline.catch_up()
    job = pipeline.jobs[0]
    assert [
        (row["payment_id"], row["user_gender"])
        for row in documents(job, "dwm_payment_wide")
    ] == [(20, "F")]
    stats_df = job.serving_table("visitor_stats").read(traffic.VISITOR_STATS_SCHEMA)
    assert collect_sorted_tuples(stats_df, "stt", "uv_ct", "pv_ct", "uj_ct") == [
        (clock(0), 1, 1, 1)
    ]


def test_restarted_live_pipeline_matches_rebuild_except_for_late_and_pending_rows(
    spark, sample_data, tmp_path, places
):
    source_dir = sample_data / "sf0.01"
    topics = {
        name: FakeInputTopic(tmp_path / name)
        for name in ("ods_base_log", "ods_base_db_m")
    }
    input_paths = [
        *(topic.path for topic in topics.values()),
        f"{source_dir}/table_process.parquet",
    ]
    for half in (0, 1):
        for name, topic in topics.items():
            rows = pq.read_table(source_dir / f"{name}.parquet").sort_by("seq")
            topic.deliver_table(
                rows[len(rows) // 2 :] if half else rows[: len(rows) // 2]
            )
        pipeline = build_warehouse_pipeline(
            spark, *input_paths, *places, str(source_dir), options=LIVE_OPTIONS
        ).run()

    live_counts = {
        row.name: row.row_ct
        for row in count_pipeline_outputs(pipeline).filter("kind != 'late'").collect()
    }
    for name, rebuilt_count in (
        rebuild_warehouse(spark, str(source_dir), str(tmp_path / "rebuilt"))
        .row_counts()
        .collect()
    ):
        assert (
            (1 if name.startswith(("dwd_", "dim_")) else 0.95) * rebuilt_count
            <= live_counts[name]
            <= rebuilt_count
        )
