"""Test distributed array aggregation against a local sum over all rows."""

from __future__ import annotations

import numpy as np
import pytest

from tillhouse.llm.frames import SUM_BLOCK_SIZE, sum_over_tasks


@pytest.mark.parametrize("group_tasks", [None, 2])
def test_sum_is_independent_of_task_grouping(spark, group_tasks):
    size = 2 * SUM_BLOCK_SIZE + 5

    def compute_histogram(batches):
        return sum(
            (
                np.bincount(batch["id"].to_numpy() % size, minlength=size)
                for batch in batches
            ),
            np.zeros(size),
        )

    total = sum_over_tasks(
        spark.range(50_000, numPartitions=5), compute_histogram, (size,), group_tasks
    )
    assert np.array_equal(total, np.bincount(np.arange(50_000) % size))
