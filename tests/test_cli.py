"""Tests for the command-line interface."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.support import FakeInputTopic, collect_sorted_tuples, view
from tillhouse.cli import COMMANDS, build_parser, main
from tillhouse.sources.topics import ParquetTopic


@pytest.mark.parametrize("command", COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([command, "--help"])
    assert f"usage: tillhouse {command}" in capsys.readouterr().out


def test_flags_are_parsed_to_expected_types():
    command_line = "order-wide --orders o --lines l --dimensions d --output w --progress p --as-of 2024-02-01"
    stream_args = build_parser().parse_args(
        [*command_line.split(), "--live", "--no-quarantine", "--trigger-seconds", "2.5"]
    )
    rebuild_args = build_parser().parse_args(
        "rebuild-warehouse --source s --output w --jobs bounces order_wide".split()
    )
    assert (stream_args.as_of, rebuild_args.jobs) == (
        dt.date(2024, 2, 1),
        ["bounces", "order_wide"],
    )
    assert (
        stream_args.live,
        stream_args.quarantine,
        stream_args.trigger_seconds,
        stream_args.zone,
    ) == (True, False, 2.5, "+08:00")


def test_streaming_command_runs_to_completion(spark, tmp_path):
    page_topic = FakeInputTopic(tmp_path / "pages").deliver(view("a", 0), view("a", 3))
    main(
        [
            "bounces",
            "--pages",
            page_topic.path,
            "--output",
            str(tmp_path),
            "--progress",
            f"{tmp_path}/progress",
        ]
    )
    assert collect_sorted_tuples(
        ParquetTopic(spark, f"{tmp_path}/topics/dwm_user_jump_detail").read(), "seq"
    ) == [(2,)]


def test_query_command_writes_parquet(spark, awkward_data, tmp_path):
    main(
        [
            "query",
            "--name",
            "unmatched_order_lines",
            "--source",
            awkward_data,
            "--output",
            f"{tmp_path}/lost",
        ]
    )
    assert ("no_order",) in collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/lost"), "reason"
    )
    with pytest.raises(SystemExit, match="no query named"):
        main(["query", "--name", "nothing", "--source", awkward_data])
