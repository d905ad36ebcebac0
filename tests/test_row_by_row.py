"""Compare operators with row-by-row reference implementations of the business rules on generated inputs."""

from __future__ import annotations

import json
import random
import re
from collections import Counter

from hypothesis import given
from hypothesis import strategies as st

from tests.support import (
    SECONDS_PER_DAY,
    change,
    frame,
    messages,
    millis,
    collect_sorted_tuples,
    view,
)
from tillhouse.operators import changes as feed
from tillhouse.operators import logs, visits
from tillhouse.schemas import MESSAGE_SCHEMA, build_string_schema

SECONDS_TO_MIDNIGHT = 14 * 3600

CDC_EVENT_STRATEGY = st.tuples(
    st.sampled_from(["insert", "bootstrap-insert", "update", "delete"]),
    st.integers(1, 8),
    st.dictionaries(
        st.sampled_from(["a", "b", "unknown"]), st.sampled_from([None, "", "x", "y"])
    ),
)

PAGE_VIEW_STRATEGY = st.tuples(
    st.sampled_from(["a", "b", ""]),
    st.sampled_from([0, SECONDS_TO_MIDNIGHT, SECONDS_PER_DAY]),
    st.sampled_from([-10, -0.001, 0, 5, 9.999, 10, 20]),
    st.booleans(),
    st.sampled_from(["0", "1"]),
)


@given(st.lists(CDC_EVENT_STRATEGY, min_size=20, max_size=60), st.booleans())
def test_merge_changes_matches_applying_events_sequentially(
    spark, cdc_events, apply_deletes
):
    existing_rows = [{"id": str(key), "a": "old", "b": "old"} for key in (1, 2, 3, 9)]
    expected = {row["id"]: row for row in existing_rows}
    for operation, key, data in cdc_events:
        if operation == "delete" and apply_deletes:
            expected.pop(str(key), None)
        else:
            expected[str(key)] = expected.get(str(key), {}) | data

    messages_df = frame(
        spark,
        messages(
            change("t", operation, id=key, **data)
            for operation, key, data in cdc_events
        ),
        MESSAGE_SCHEMA,
    )
    changes_df = feed.get_keyed_changes(
        feed.get_valid_changes(messages_df), "t", feed.ROW_OPERATIONS
    )
    merged_df = feed.merge_changes(
        frame(spark, existing_rows, build_string_schema("id", "a", "b")),
        changes_df,
        "id",
        apply_deletes,
    )
    assert collect_sorted_tuples(merged_df) == [
        (key, row.get("a"), row.get("b")) for key, row in sorted(expected.items())
    ]


@given(st.lists(PAGE_VIEW_STRATEGY, min_size=20, max_size=60))
def test_traffic_measures_with_repaired_flags_match_row_by_row_counts(
    spark, page_views
):
    first_seen_days = {}
    seen_device_days = set()
    expected = Counter()
    sort_keys = [
        (mid, millis(base + offset), seq)
        for seq, (mid, base, offset, _, _) in enumerate(page_views)
    ]
    for (mid, ts, seq), (_, _, _, is_entry, is_new) in zip(sort_keys, page_views):
        day = (ts + 8 * 3_600_000) // (SECONDS_PER_DAY * 1000)
        if is_new == "1" and first_seen_days.setdefault(mid, day) != day:
            is_new = "0"
        expected[ts, is_new, "pv_ct"] += 1
        if is_entry:
            expected[ts, is_new, "uv_ct"] += (mid, day) not in seen_device_days
            expected[ts, is_new, "uj_ct"] += not any(
                (mid, ts, seq) < other < (mid, ts + 10_000) for other in sort_keys
            )
            seen_device_days.add((mid, day))

    log_messages = messages(
        view(mid, base + offset, is_entry, is_new=is_new)
        for mid, base, offset, is_entry, is_new in page_views
    )
    records_df = logs.log_records(frame(spark, log_messages, MESSAGE_SCHEMA))
    actual = Counter()
    for row in visits.build_traffic_measures(
        logs.repair_new_visitor_flags(records_df, logs.get_first_seen_days(records_df)),
        ["is_new"],
    ).collect():
        actual.update(
            {
                (row.ts, row.is_new, measure): row[measure]
                for measure in ("pv_ct", "uv_ct", "uj_ct")
            }
        )
    assert actual == expected


def test_malformed_line_classification_matches_strict_json_parser(spark):
    # The corruption is synthetic: truncation, deleted characters and inserted JSON fragments.
    rng = random.Random(1)
    valid_line = json.dumps(
        view("a", 0) | {"start": {}, "displays": [{"item": "1"}, 2]}
    )
    fragments = [
        "",
        "",
        "",
        '"',
        ",",
        ":",
        "{",
        "}",
        "[",
        "]",
        " ",
        "\\",
        "null",
        '"x":1',
        "[]",
        "{}",
        "7",
    ]
    lines = []
    for _ in range(20_000):
        start = rng.randrange(len(valid_line) + 1)
        lines.append(
            valid_line[:start]
            + rng.choice(fragments)
            + valid_line[start + int(rng.expovariate(0.05)) :]
        )

    def get_expected_classification(line):
        try:
            parsed = json.loads(line)
        except ValueError:
            parsed = None
        if not isinstance(parsed, dict):
            return "not_object", False, False
        event_type_flags = isinstance(parsed.get("page"), dict), isinstance(
            parsed.get("start"), dict
        ) and bool(parsed["start"])
        if (
            not isinstance(parsed.get("common"), dict)
            or parsed["common"].get("mid") is None
        ):
            return "no_mid", *event_type_flags
        return (
            None if re.fullmatch("[0-9]+", str(parsed.get("ts"))) else "bad_ts"
        ), *event_type_flags

    for with_displays in (False, True):
        decoded_df = logs.decode_log(
            frame(spark, messages(lines), MESSAGE_SCHEMA), with_displays
        )
        rows = decoded_df.select("payload", "reason", "has_page", "is_start").collect()
        assert len(rows) == len(lines)
        assert [
            row for row in rows if row[1:] != get_expected_classification(row.payload)
        ] == []
