"""Tests for local time conversion, strict numeric parsing and JSON serialization."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, concat, lit, struct

from tests.support import frame, messages, collect_sorted_tuples
from tillhouse.functions import documents as doc
from tillhouse.functions import localtime
from tillhouse.functions.numbers import floor_divide, integer
from tillhouse.operators.changes import decode_changes
from tillhouse.schemas import LONG, MESSAGE_SCHEMA, MONEY, STRING, build_schema


def evaluate_column_function(spark, column_func, data_type, values):
    df = frame(
        spark, [{"value": value} for value in values], build_schema(value=data_type)
    )
    return [row[0] for row in df.select(column_func(col("value"))).collect()]


def test_parse_epoch_ms_accepts_only_valid_timestamps_in_exact_format(harsh_spark):
    valid = {
        "1970-01-01 08:00:01": 1000,
        "1970-01-01 00:00:00": -28_800_000,
        "2024-03-10 02:30:00": 1710009000000,
    }
    invalid = [
        None,
        "",
        "2023-02-29 00:00:00",
        "2024-01-01 24:00:00",
        "0000-01-01 00:00:00",
        "2024-01-01 00:00:00.0",
    ]
    actual = evaluate_column_function(
        harsh_spark, localtime.parse_epoch_ms, STRING, [*valid, *invalid]
    )
    assert actual == [*valid.values(), *[None] * len(invalid)]


@pytest.mark.parametrize(
    ("zone", "text"),
    [
        ("+08:00", "2024-07-01 07:59:59"),
        ("-03:30", "2024-06-30 20:29:59"),
        ("UTC", "2024-06-30 23:59:59"),
        ("Europe/Paris", "2024-07-01 01:59:59"),
    ],
)
def test_local_time_conversions_use_given_timezone(harsh_spark, zone, text):
    def round_trip(epoch_ms):
        formatted = localtime.format_local_time(epoch_ms, zone)
        return struct(
            formatted,
            localtime.to_local_date(epoch_ms, zone),
            localtime.parse_epoch_ms(formatted, zone),
        )

    (actual,) = evaluate_column_function(harsh_spark, round_trip, LONG, [1719791999999])
    assert tuple(actual) == (text, dt.date.fromisoformat(text[:10]), 1719791999000)


def test_to_local_date_returns_null_for_out_of_range_timestamps(spark):
    assert (
        evaluate_column_function(
            spark, localtime.to_local_date, LONG, [2**63 - 1, -(2**63), None]
        )
        == [None] * 3
    )


def test_age_uses_365_day_years_and_truncates_toward_zero(spark):
    birthdays = ["1990-12-15", "2000-06-04", "2021-06-02", "2023-01-01", "1990-02-30"]
    ages = evaluate_column_function(
        spark,
        lambda value: localtime.compute_age(value, dt.date(2021, 6, 1)),
        STRING,
        birthdays,
    )
    assert ages == [30, 21, 0, -1, None]


def test_integer_parsing_rejects_malformed_and_overflowing_values(spark):
    raw_values = ["7", "-07", " 7", "7.0", "7\n", "", "9223372036854775808"]
    assert evaluate_column_function(spark, integer, STRING, raw_values) == [
        7,
        -7,
        None,
        None,
        None,
        None,
        None,
    ]


def test_floor_division_is_exact(spark):
    values = [-(2**63), -11, -10, -1, 0, 9, 2**63 - 1]
    assert evaluate_column_function(
        spark, lambda value: floor_divide(value, 10), LONG, values
    ) == [value // 10 for value in values]


def test_json_round_trip_is_lossless(spark):
    schema = build_schema(id=LONG, amount=MONEY, note=STRING)
    rows = [
        {
            "id": 2**63 - 1,
            "amount": Decimal("99999999999999.99"),
            "note": 'line\nbreak "\\" \x00 🧺',
        },
        {"id": -(2**63), "amount": Decimal("-0.01"), "note": ""},
        {"id": 0, "amount": Decimal("9999999.99"), "note": "null"},
        {},
    ]
    original_df = frame(spark, rows, schema)
    encoded_df = original_df.select(doc.encode(*schema.names).alias("payload"))
    assert collect_sorted_tuples(
        doc.decode(encoded_df, schema), *schema.names
    ) == collect_sorted_tuples(original_df)
    assert ("{}",) in collect_sorted_tuples(encoded_df)


def test_quoted_amounts_are_cast_only_if_valid_decimals(spark):
    amounts = {
        "-1.005": Decimal("-1.01"),
        "1e2": Decimal(100),
        "1,234.50": None,
        "": None,
        "NaN": None,
        "1" * 15: None,
    }
    decoded_df = doc.decode(
        frame(spark, messages({"amount": text} for text in amounts), MESSAGE_SCHEMA),
        build_schema(amount=MONEY),
    )
    assert [
        amount for _, amount in collect_sorted_tuples(decoded_df, "seq", "amount")
    ] == list(amounts.values())


def test_invalid_field_nulls_only_itself_but_malformed_json_nulls_all_fields(spark):
    # The malformed payloads are synthetic test data.
    payloads = [
        '{"id":"5","amount":"1.50"}',
        '{"id":[1],"amount":2}',
        '{"id":6,"amount":"1,5"}',
    ]
    payloads += ['{"id":7', '{"id":8}}']
    decoded_df = doc.decode(
        frame(spark, messages(payloads), MESSAGE_SCHEMA),
        build_schema(id=LONG, amount=MONEY),
    )
    assert collect_sorted_tuples(decoded_df, "seq", "id", "amount") == [
        (1, 5, Decimal("1.50")),
        (2, None, Decimal("2.00")),
        (3, 6, None),
        (4, None, None),
        (5, None, None),
    ]


JSON_NUMBER_STRATEGY = st.from_regex(
    r"-?(0|[1-9][0-9]{0,44})(\.[0-9]{1,20})?([eE][-+]?[0-9]{1,2})?", fullmatch=True
)


@given(
    st.lists(
        JSON_NUMBER_STRATEGY.filter(lambda number: number != "-0"),
        min_size=20,
        max_size=20,
    )
)
def test_decode_preserves_literals_regardless_of_sibling_fields(spark, numbers):
    expected_by_json = {
        number: number for number in [*numbers, "2.0", "12345678.5", "7.0"]
    }
    expected_by_json |= {
        json.dumps(text): text for text in ["1.50", 'a":1.0,"', "\\"]
    } | {'{"b":1,"a":2.50}': '{"a":2.50,"b":1}'}
    sibling_fields = [
        "",
        ',"id":5',
        ',"id":"5"',
        ',"remark":"v1.000"',
        ',"amount":1.10',
        ' , "x" : [0.10, {"y": 1e3}]',
    ]
    cases = [
        (f'{{"note":{value}{sibling}}}', text)
        for value, text in expected_by_json.items()
        for sibling in sibling_fields
    ]
    expected = list(enumerate((text for _, text in cases), 1))

    messages_df = frame(
        spark, messages(payload for payload, _ in cases), MESSAGE_SCHEMA
    )
    assert (
        collect_sorted_tuples(
            doc.decode(messages_df, build_schema(note=STRING, id=LONG, amount=MONEY)),
            "seq",
            "note",
        )
        == expected
    )
    changes_df = messages_df.withColumn(
        "payload", concat(lit('{"table":"t","data":'), "payload", lit("}"))
    )
    for keep_types in (False, True):
        assert (
            collect_sorted_tuples(
                decode_changes(changes_df, keep_types), "seq", "cells.note"
            )
            == expected
        )


def test_payload_cannot_escape_json_wrapper(spark):
    # The injection payloads are synthetic test data.
    injection_payloads = [
        f'{{"id":{value}}}],"end":"7046029254386353131"}} junk'
        for value in ("1", '"1"')
    ] + ['{"id":1,1.5:2}']
    assert (
        collect_sorted_tuples(
            doc.decode(
                frame(spark, messages(injection_payloads), MESSAGE_SCHEMA),
                build_schema(id=LONG),
            ),
            "id",
        )
        == [(None,)] * 3
    )
