"""Tests for the physical plan properties that jobs need in order to scale to very large tables."""

from __future__ import annotations

import re
from unittest import mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, format_string, lit, when

from tillhouse.functions import documents as doc
from tillhouse.operators import logs, visits
from tillhouse.operators import orders as facts
from tillhouse.operators.joins import lookup_dimension, skew_aware_join, top_n_per_group
from tillhouse.plans.increments import get_catch_up_batch, filter_unprocessed
from tillhouse.plans.logs import decode_and_materialize, compute_stats_from_records
from tillhouse.plans.warehouse import backfill_payment_wide
from tillhouse.reports import queries
from tillhouse.session import apply_default_conf
from tillhouse.sources.dataset import Dataset
from tillhouse.sources.tables import Table
from tillhouse.streaming.state import deduplicate_within_arrow_batches


@pytest.fixture(scope="module")
def shrunken_spark(spark):
    """Return a session with size thresholds low enough that a few thousand rows behave like a large table."""
    session = apply_default_conf(spark.newSession())
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "8k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "8k"
    )
    return session


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def create_skewed_df(session, key_column):
    return session.range(0, 60_000, 1, 8).withColumn(
        key_column, when(col("id") % 3 == 0, 1).otherwise(col("id") % 997)
    )


def test_join_with_aggregate_uses_skew_join(shrunken_spark, plan_of):
    skewed_df = create_skewed_df(shrunken_spark, "key")
    joined_df = skew_aware_join(skewed_df, skewed_df.groupBy("key").count(), "key")
    assert len(joined_df.collect()) == 60_000
    assert "skew=true" in plan_of(joined_df)


def test_dimension_too_large_to_broadcast_uses_skew_join(shrunken_spark, plan_of):
    dimension_df = shrunken_spark.range(500).select(
        col("id").cast("string"), lit("x").alias("name")
    )
    enriched_df = lookup_dimension(
        create_skewed_df(shrunken_spark, "key"), dimension_df, "key", label="name"
    )
    assert len(enriched_df.collect()) == 60_000
    plan = plan_of(enriched_df)
    assert "skew=true" in plan and "Broadcast" not in plan


def test_skewed_order_lines_use_skew_join(shrunken_spark, plan_of):
    time_columns = {"create_time": format_string("2024-01-20 10:00:0%d", col("id") % 3)}
    orders_df = shrunken_spark.range(997).withColumns(time_columns)
    flagged_orders_df = facts.with_paid_flag(
        facts.placed_orders(orders_df), orders_df.withColumn("order_id", col("id"))
    )
    lines_df = facts.deduplicate_lines(
        create_skewed_df(shrunken_spark, "order_id").withColumns(time_columns)
    )
    sold_lines_df = facts.get_sold_lines(flagged_orders_df, lines_df)
    assert len(sold_lines_df.collect()) == 60_000
    assert "skew=true" in plan_of(sold_lines_df)


def test_skewed_partition_is_written_by_multiple_tasks(shrunken_spark, tmp_path):
    skewed_df = create_skewed_df(shrunken_spark, "order_id").withColumn(
        "day", col("order_id") % 7
    )
    stored_df = (
        Table(shrunken_spark, str(tmp_path), ["day"])
        .replace_partitions(skewed_df)
        .read()
    )
    rows_per_file_df = stored_df.groupBy(col("_metadata.file_path")).count()
    total_rows, max_file_rows = rows_per_file_df.agg(
        F.sum("count"), F.max("count")
    ).first()
    assert total_rows == 60_000 and max_file_rows < 0.15 * total_rows


def test_arrow_batch_deduplication_avoids_shuffle_and_passes_only_keys_to_udf(
    spark, plan_of
):
    df = spark.range(0, 100, 1, 2).selectExpr(
        "id", "id % 5 AS key", "repeat('x', 100) AS payload"
    )
    deduplicated_df = deduplicate_within_arrow_batches(df, "key")
    assert deduplicated_df.columns == df.columns and [
        row.id for row in deduplicated_df.collect()
    ] == [*range(5), *range(50, 55)]
    plan = plan_of(deduplicated_df)
    assert (
        re.search(r"ArrowEvalPython \[is_first\(key#\w+\)", plan)
        and "Exchange" not in plan
    )


def test_top_n_applies_group_limit_before_shuffle(shrunken_spark, plan_of):
    ranked_df = top_n_per_group(
        create_skewed_df(shrunken_spark, "key"), ["key"], ["id"], 5
    )
    assert re.search(r"WindowGroupLimit.*Partial", plan_of(ranked_df))


def test_filters_on_decoded_fields_parse_json_once(spark, sample_data, plan_of):
    records_df = logs.log_records(
        Dataset(spark, str(sample_data / "sf0.001"))["ods_base_log"]
    )
    assert (
        plan_of(
            logs.filter_page_views(records_df).filter("is_entry AND ch = 'web'")
        ).count("from_json(")
        == 1
    )


def test_reports_prune_columns_and_push_down_filters(spark, sample_data, plan_of):
    plan = plan_of(
        queries.rolling_active_devices(spark, str(sample_data / "sf0.001")), "formatted"
    )
    assert re.findall(r"ReadSchema: (.*)", plan) == [
        "struct<common:struct<mid:string,ar:string>,page:struct<last_page_id:string>,ts:bigint>"
    ]
    assert re.search(r"PushedFilters: .*IsNotNull\(common\.mid\)", plan)


def test_stats_backfill_sorts_log_by_device_once(spark, sample_data, plan_of):
    fields = [
        "mid",
        "ts",
        *visits.AUDIENCE_COLUMNS,
        "is_entry",
        "during_time",
        "has_page",
        "is_start",
    ]
    records_df = logs.filter_valid_records(
        decode_and_materialize(
            Dataset(spark, str(sample_data / "sf0.001"))["ods_base_log"], fields
        )
    )
    assert (
        plan_of(compute_stats_from_records(records_df, "+08:00", 10_000, 10_000)).count(
            "Window ["
        )
        == 1
    )


def test_payment_backfill_parses_cdc_feed_once(spark, sample_data, tmp_path):
    with mock.patch.object(doc, "with_document", wraps=doc.with_document) as parse_spy:
        assert (
            not backfill_payment_wide(
                spark, str(sample_data / "sf0.001"), str(tmp_path)
            )
            .read()
            .isEmpty()
        )
    assert parse_spy.call_count == 1


def test_incremental_merge_pushes_seq_filter_down_to_scan(
    spark, sample_data, tmp_path, plan_of
):
    raw_log_df = Dataset(spark, str(sample_data / "sf0.001"))["ods_base_log"]
    table = Table(spark, str(tmp_path)).declare(raw_log_df.schema)
    table.mark(get_catch_up_batch(table, raw_log_df))
    assert re.search(
        r"PushedFilters: .*GreaterThan\(seq",
        plan_of(logs.log_records(filter_unprocessed(table, raw_log_df)), "formatted"),
    )
