"""Tests for table storage, topics, routing rules and input validation."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import (
    assert_true,
    col,
    current_timestamp,
    explode,
    lit,
    when,
    xxhash64,
)

from tests.support import (
    frame,
    messages,
    rule,
    collect_sorted_tuples,
    write_input_tables,
)
from tillhouse.schemas import MESSAGE_SCHEMA, RULE_SCHEMA, build_string_schema
from tillhouse.session import get_shared_dir
from tillhouse.sources.databases import (
    DatabaseSink,
    DatabaseTable,
    with_camel_case_names,
)
from tillhouse.sources.dataset import Dataset
from tillhouse.sources.files import HadoopFileSystem
from tillhouse.sources.rules import RoutingRule, collect_rules
from tillhouse.sources.tables import MicroBatch, KeyedTable, Table
from tillhouse.sources.topics import (
    ParquetTopic,
    KafkaTopic,
    from_kafka,
    open_topic,
    publish,
    to_kafka,
    build_message_schema,
)


def create_partitioned_df(spark, **values_by_partition):
    rows = [
        {"part": partition, "value": value}
        for partition, value in values_by_partition.items()
    ]
    return frame(spark, rows, build_string_schema("part", "value"))


def test_replace_partitions_preserves_other_partitions_and_open_snapshots(
    spark, tmp_path
):
    table = Table(spark, str(tmp_path), ["part"]).replace(
        create_partitioned_df(spark, a="old", b="old", c="old")
    )
    snapshot_df = table.read()
    table.replace_partitions(create_partitioned_df(spark, b="new"), clear=["c"])
    assert collect_sorted_tuples(table.read()) == [("a", "old"), ("b", "new")]
    assert collect_sorted_tuples(table.read(["b", "c"])) == [("b", "new")]
    assert collect_sorted_tuples(snapshot_df, "value") == [("old",)] * 3


def test_supports_arbitrary_partition_values(spark, tmp_path):
    values = [None, "", "../up", "订单", "x" * 500]
    df = frame(
        spark, [{"part": value} for value in values], build_string_schema("part")
    )
    table = Table(spark, str(tmp_path), ["part"]).replace(df)
    assert collect_sorted_tuples(table.read()) == collect_sorted_tuples(df)
    assert all(
        collect_sorted_tuples(table.read([value])) == [(value,)] for value in values
    )


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = Table(spark, str(tmp_path)).replace(spark.range(3))
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(0, 8, 1, 2).filter(assert_true(col("id") < 7).isNull())
        )
    assert collect_sorted_tuples(table.read()) == [(0,), (1,), (2,)]


def test_append_skips_replayed_batches_and_compacts_small_directories(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("tillhouse.sources.tables.MAX_FOLDERS_PER_PARTITION", 3)
    table = Table(spark, str(tmp_path))
    for batch_id in (0, 1, 1, 2, 0, 3, 4):
        table.append(
            spark.range(batch_id, batch_id + 1, 1, 1), MicroBatch("writer", batch_id)
        )
    assert collect_sorted_tuples(table.read()) == [(batch_id,) for batch_id in range(5)]
    assert len(table.read().inputFiles()) < 6
    unused_dirs = table.unused_folders(keep_versions=1)
    assert len(unused_dirs) == 3
    assert not [
        file
        for file in table.read().inputFiles()
        for directory in unused_dirs
        if directory in file
    ]


def test_keyed_table_writes_deltas_and_compacts_periodically(spark, tmp_path):
    def get_stored_bytes():
        return sum(path.stat().st_size for path in tmp_path.rglob("*.parquet"))

    def upsert_or_delete(keys, value):
        changed_keys_df = spark.range(keys.start, keys.stop, keys.step, 1)
        upserts_df = changed_keys_df.withColumn("value", lit(value)).dropna()
        table.update(
            changed_keys_df,
            lambda current_df: current_df.join(
                changed_keys_df, "id", "left_anti"
            ).union(upserts_df),
        )
        expected.update(dict.fromkeys(keys, value))

    initial_df = spark.range(0, 100_000, 1, 1).withColumn("value", xxhash64("id"))
    table = KeyedTable(spark, str(tmp_path), bucket_bytes=150_000).create(
        initial_df, "id"
    )
    expected = dict(collect_sorted_tuples(initial_df))
    base_files = set(table.read().inputFiles())
    initial_bytes = get_stored_bytes()
    assert (
        len(base_files) > 3
        and len(base_files & set(table.read(spark.range(7, 8)).inputFiles())) == 1
    )

    upsert_or_delete(range(0, 100_000, 500), 1)
    assert get_stored_bytes() - initial_bytes < initial_bytes / 100
    upsert_or_delete(range(0, 101_000, 1000), None)
    upsert_or_delete(range(0, 104_000, 2000), 2)
    assert base_files < set(table.read().inputFiles())
    assert collect_sorted_tuples(table.read(spark.range(0, 2000, 500))) == [
        (0, 2),
        (500, 1),
        (1500, 1),
    ]

    upsert_or_delete(range(1, 400_000, 2), 3)
    upsert_or_delete(range(5), 4)
    assert not base_files & set(table.read().inputFiles())
    assert dict(collect_sorted_tuples(table.create(initial_df, "id").read())) == {
        k: v for k, v in expected.items() if v is not None
    }


def test_control_files_are_never_overwritten(spark, tmp_path):
    fs = HadoopFileSystem(spark)
    path = str(tmp_path / "choice.json")
    assert [fs.remember(path, lambda: value) for value in ("first", "second")] == [
        "first",
        "first",
    ]
    with pytest.raises(FileExistsError):
        fs.write_json(path, "third")


def test_retried_batch_publishes_to_missed_topics_without_duplicates(spark, tmp_path):
    messages_df = frame(spark, messages(["a", "b"]), MESSAGE_SCHEMA).withColumn(
        "topic", col("payload")
    )
    publish(messages_df.filter("topic = 'a'"), str(tmp_path), MicroBatch("writer", 0))
    publish(messages_df, str(tmp_path), MicroBatch("writer", 0))
    assert [
        collect_sorted_tuples(ParquetTopic(spark, str(tmp_path / name)).read(), "seq")
        for name in "abc"
    ] == [[(1,)], [(2,)], []]
    assert sorted(path.name for path in tmp_path.iterdir()) == ["a", "b"]


def test_messages_round_trip_through_kafka_records(spark):
    assert open_topic(spark, "kafka://one:9092,two:9092/log") == KafkaTopic(
        spark, "one:9092,two:9092", "log"
    )
    messages_df = frame(spark, messages(["é"]), MESSAGE_SCHEMA).withColumns(
        {"topic": lit("log"), "reason": lit("bad_ts")}
    )
    kafka_df = to_kafka(messages_df)
    assert collect_sorted_tuples(kafka_df, "topic", "value", "headers.key") == [
        ("log", "é", ["seq", "reason"])
    ]
    broker_columns = {
        "value": col("value").cast("binary"),
        "timestamp": current_timestamp(),
        "partition": lit(3),
    }
    kafka_df = kafka_df.withColumns(broker_columns).withColumn(
        "offset", explode(lit([0, 2**40]))
    )
    assert (
        collect_sorted_tuples(
            from_kafka(kafka_df, build_message_schema("reason")),
            "seq",
            "payload",
            "reason",
        )
        == [(1, "é", "bad_ts")] * 2
    )
    no_headers_df = kafka_df.withColumn("headers", when(lit(False), col("headers")))
    assert collect_sorted_tuples(from_kafka(no_headers_df), "seq", "payload") == [
        (3, "é"),
        (2**56 + 3, "é"),
    ]


def test_connector_options_merge_session_conf_and_caller_options(spark):
    session = spark.newSession()
    session.conf.set("spark.tillhouse.kafka.kafka.security.protocol", "SSL")
    session.conf.set("spark.tillhouse.jdbc.driver", "org.example.Driver")
    options = KafkaTopic(
        session, "one:9092", "log", {"startingOffsets": "latest"}
    ).options()
    assert (options["kafka.security.protocol"], options["startingOffsets"]) == (
        "SSL",
        "latest",
    )
    assert (
        DatabaseTable.at(session, "jdbc:example:shop#stats").options()["driver"]
        == "org.example.Driver"
    )


def test_database_table_reads_credentials_from_environment(spark, monkeypatch):
    # The JDBC URL and credentials are dummy values.
    monkeypatch.setenv("TILLHOUSE_JDBC_USER", "someone")
    monkeypatch.delenv("TILLHOUSE_JDBC_PASSWORD", raising=False)
    table = DatabaseTable.at(spark, "jdbc:mysql://db.example/shop#table_process")
    assert table.options() == {
        "url": "jdbc:mysql://db.example/shop",
        "dbtable": "table_process",
        "user": "someone",
    }
    with pytest.raises(ValueError, match="JDBC URL"):
        DatabaseTable.at(spark, "jdbc:mysql://db.example/shop")
    assert with_camel_case_names(
        frame(spark, [], build_string_schema("SINK_TABLE", "id"))
    ).columns == ["sinkTable", "id"]


def test_retried_batch_inserts_only_rows_missing_from_database(spark, tmp_path):
    # Fake the database with a list. If ``fail_after_rows`` holds a count, the next insert writes that many rows and fails.
    schema = build_string_schema("stt", "value")
    stored_rows = []
    fail_after_rows = []
    read_row_counts = []

    def create_df(rows):
        return frame(spark, [dict(zip(schema.names, row)) for row in rows], schema)

    def read():
        read_row_counts.append(len(stored_rows))
        return create_df(stored_rows)

    def insert(df):
        limit = fail_after_rows.pop() if fail_after_rows else None
        stored_rows.extend(map(tuple, df.collect()[:limit]))
        if limit:
            raise ConnectionError

    sink = DatabaseSink(
        SimpleNamespace(spark=spark, read=read, insert=insert), str(tmp_path)
    )
    first_batch = [("1", "a")]
    second_batch = [("2", "a"), (None, "b"), ("2", None), ("2", "a"), ("3", "c")]
    sink.append(create_df(first_batch), MicroBatch("stats", 0))
    fail_after_rows.append(3)
    with pytest.raises(ConnectionError):
        sink.append(create_df(second_batch), MicroBatch("stats", 1))
    for _ in range(2):
        sink.append(create_df(second_batch), MicroBatch("stats", 1))
        assert sorted(stored_rows, key=str) == sorted(
            first_batch + second_batch, key=str
        )
    assert read_row_counts == [4, 6]


def test_rejects_missing_and_conflicting_routing_rules(spark):
    with pytest.raises(ValueError, match="no routing rules"):
        collect_rules(frame(spark, [], RULE_SCHEMA))
    with pytest.raises(ValueError, match="several"):
        collect_rules(
            frame(
                spark,
                [rule("t", "insert", "kafka", sink_name) for sink_name in "ab"],
                RULE_SCHEMA,
            )
        )


@pytest.mark.parametrize("name", [None, "", "../elsewhere", "a/b", "_hidden"])
def test_routing_rule_with_unsafe_sink_name_has_no_target(name):
    assert RoutingRule("t", "insert", "kafka", name).target is None


def test_input_validation_reports_all_errors(spark, tmp_path):
    input_dir = write_input_tables(tmp_path)
    pq.write_table(pa.table({"seq": ["1"]}), Path(input_dir) / "ods_base_log.parquet")
    with pytest.raises(
        ValueError, match="seq is string but should be bigint.*payload is missing"
    ):
        Dataset(spark, input_dir).check("ods_base_log", "dwd_page_log")
    with pytest.raises(ValueError, match="dwd_page_log is missing"):
        Dataset(spark, f"{input_dir}/nowhere").check("dwd_page_log")


def test_shared_dir_must_be_configured_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        sparkContext=spark_context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert get_shared_dir(configured_session) == "hdfs:///shared"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
