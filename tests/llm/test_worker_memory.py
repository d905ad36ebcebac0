"""Test the factors that drive Python worker memory usage on an executor: worker count and batch size."""

from __future__ import annotations

import pyarrow as pa

from tests.llm.corpus import documents, table
from tillhouse.llm import decontamination
from tillhouse.llm.frames import sum_over_tasks


def test_arrow_batch_size_is_bounded_for_long_texts(spark):
    def measure_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    texts_df = spark.range(300, numPartitions=1).selectExpr(
        "repeat(string(id % 10), 100000) AS text"
    )
    batch_sizes = [
        row.size
        for row in texts_df.mapInArrow(measure_batch_sizes, "size long").collect()
    ]
    assert sum(batch_sizes) >= 30_000_000 and max(batch_sizes) < 5_000_000


def test_decomposition_uses_one_python_worker_per_task(spark, monkeypatch, capsys):
    def explain_and_sum(df, *args):
        df.explain()
        return sum_over_tasks(df, *args)

    monkeypatch.setattr(decontamination, "sum_over_tasks", explain_and_sum)
    rows = [(1, "one two three four five six seven")]
    decontamination.drop_contaminated(
        documents(spark, rows), table(spark, rows, "item_id long, text string")
    )
    plans = capsys.readouterr().out
    assert plans.count("Physical Plan") == 4 and "MapInArrow" not in plans
