"""Sorts and row expansions scale their partition count with input size without changing the results."""

from __future__ import annotations

import re
from collections import Counter

from pyspark.sql.functions import col, spark_partition_id

from tillhouse.operators.logs import PAGE_TOPIC, get_page_views
from tillhouse.operators.sequences import apply_chunked_window
from tillhouse.reports import queries
from tillhouse.session import ROWS_PER_TASK_CONF_KEY, override_conf
from tillhouse.sources.dataset import Dataset


def test_cube_limits_rows_per_task(spark, sample_data, capsys):
    source_dir = str(sample_data / "sf0.001")
    views_df = get_page_views(Dataset(spark, source_dir)[PAGE_TOPIC])
    view_count = views_df.count()
    device_count = views_df.select("mid").distinct().count()
    max_rows_per_task = view_count // (2 * spark.sparkContext.defaultParallelism)
    with override_conf(spark, ROWS_PER_TASK_CONF_KEY, str(max_rows_per_task)):
        cube_df = queries.traffic_daily_cube(spark, source_dir)
    cube_df.explain()
    plan = capsys.readouterr().out
    [num_partitions] = re.findall(
        r"Exchange \w+\(visit_day[^,]*, mid[^,]*, (\d+)\), REPARTITION_BY_NUM", plan
    )
    assert (
        int(num_partitions) * max_rows_per_task >= 16 * device_count
        and int(num_partitions) > spark.sparkContext.defaultParallelism
    )
    assert Counter(cube_df.collect()) == Counter(
        queries.traffic_daily_cube(spark, source_dir).collect()
    )


def test_chunked_window_limits_rows_per_task_with_many_small_groups(spark):
    with override_conf(spark, ROWS_PER_TASK_CONF_KEY, "200"):
        windowed_df = apply_chunked_window(
            spark.range(20_000).withColumn("key", col("id") % 10_000),
            "key",
            ["id"],
            ["id"],
        )
    rows = windowed_df.select(
        "id", col("next.id").alias("next_id"), spark_partition_id().alias("task")
    ).collect()
    assert max(Counter(row.task for row in rows).values()) < 400
    assert {row.id: row.next_id for row in rows} == {
        n: n + 10_000 if n < 10_000 else None for n in range(20_000)
    }
