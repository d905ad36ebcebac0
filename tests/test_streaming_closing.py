"""All windows are flushed at the end of a backlog, even if the job is interrupted during the flush."""

from __future__ import annotations

from tests.support import add_sequence_numbers, view, write_input_tables
from tillhouse.operators.visits import BOUNCE_TOPIC
from tillhouse.session import override_conf
from tillhouse.sources.topics import ParquetTopic
from tillhouse.streaming.traffic import build_bounce_job


def test_job_stopped_after_last_input_emits_windows_on_restart(spark, tmp_path):
    source_dir = write_input_tables(
        tmp_path / "shop",
        dwd_page_log=add_sequence_numbers([view("a", 0), view("b", 100)]),
    )
    job_paths = (
        f"{source_dir}/dwd_page_log.parquet",
        str(tmp_path / "output"),
        str(tmp_path / "progress"),
    )

    def run_and_count_bounces() -> int:
        return (
            ParquetTopic(
                spark, build_bounce_job(spark, *job_paths).run().topic(BOUNCE_TOPIC)
            )
            .read()
            .count()
        )

    # With no-data micro-batches disabled, the job stops just before the batch that would emit its windows.
    with override_conf(
        spark, "spark.sql.streaming.noDataMicroBatches.enabled", "false"
    ):
        assert run_and_count_bounces() == 0
    assert run_and_count_bounces() == 2
    assert run_and_count_bounces() == 2
