"""Builders for small synthetic test inputs, and helpers for comparing results."""

from __future__ import annotations

import datetime as dt
import json
import os
from collections import Counter
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tillhouse.definitions import wrap_with_ctes
from tillhouse.schemas import MESSAGE_SCHEMA, TABLE_SCHEMAS
from tillhouse.sources.topics import ParquetTopic, build_message_schema

SHOP_TZ = dt.timezone(dt.timedelta(hours=8))
START_TIME = dt.datetime(2024, 1, 20, 10, tzinfo=SHOP_TZ)
SECONDS_PER_DAY = 86_400


def millis(seconds):
    """Return ``START_TIME`` plus ``seconds`` as epoch milliseconds."""
    return int(START_TIME.timestamp()) * 1000 + round(seconds * 1000)


def clock(seconds):
    """Return ``START_TIME`` plus ``seconds`` as a local timestamp string."""
    return (START_TIME + dt.timedelta(seconds=seconds)).strftime("%Y-%m-%d %H:%M:%S")


def view(mid, seconds, entry=True, page_id="home", item=None, **common):
    page = {
        "page_id": page_id,
        "last_page_id": None if entry else "home",
        "during_time": 100,
        "item": item,
    }
    return {
        "common": {"mid": mid, "ch": "web", "is_new": "0", **common},
        "page": page,
        "ts": millis(seconds),
    }


def order(row_id, seconds, **fields):
    return {"id": row_id, "create_time": clock(seconds), **fields}


def child(row_id, order_id, seconds, **fields):
    """Build an order line or payment record that references ``order_id``."""
    return order(row_id, seconds, order_id=order_id, **fields)


def change(table, kind, **data):
    return {"table": table, "type": kind, "data": data}


def rule(table, operation, sink_type, sink_table, columns=None, key=None, extend=None):
    return dict(
        zip(
            TABLE_SCHEMAS["table_process"].names,
            (table, operation, sink_type, sink_table, columns, key, extend),
        )
    )


def add_sequence_numbers(rows, first=1):
    return [{"seq": seq, **row} for seq, row in enumerate(rows, first)]


def messages(payloads, first=1, received_s=0):
    """Wrap payloads as input messages, serializing anything other than strings and None as JSON."""
    serialized = (
        payload if payload is None or isinstance(payload, str) else json.dumps(payload)
        for payload in payloads
    )
    received_at = START_TIME + dt.timedelta(seconds=received_s)
    return add_sequence_numbers(
        ({"received_at": received_at, "payload": payload} for payload in serialized),
        first,
    )


def to_arrow_table(rows, schema):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def frame(spark, rows, schema):
    return spark.createDataFrame(to_arrow_table(rows, schema), schema)


def write_input_tables(data_dir, **tables):
    """Write every input table to ``data_dir`` as Parquet. Tables that are not provided are written empty."""
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            to_arrow_table(tables.get(name, []), schema), f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


class FakeInputTopic:
    """A file-backed input topic that tests publish to, one Parquet file at a time."""

    def __init__(self, topic_dir, schema=MESSAGE_SCHEMA):
        self.path = str(topic_dir)
        self.schema = schema
        self._files = 0
        self._rows = 0
        Path(topic_dir).mkdir(parents=True)

    def deliver(self, *records, received_s=0):
        """Publish payloads to a raw message topic, or rows to a typed topic."""
        first_seq = self._rows + 1
        rows = (
            messages(records, first_seq, received_s)
            if self.schema is MESSAGE_SCHEMA
            else add_sequence_numbers(records, first_seq)
        )
        return self.deliver_table(to_arrow_table(rows, self.schema))

    def deliver_table(self, table):
        self._files, self._rows = self._files + 1, self._rows + table.num_rows
        temp_path = f"{self.path}/.draft"
        pq.write_table(table, temp_path)
        # Streams read files in mtime order, so each mtime must be unique. It must also be later than the file's row timestamps.
        os.utime(
            temp_path,
            (START_TIME.timestamp() + 30 * SECONDS_PER_DAY + self._files,) * 2,
        )
        os.rename(temp_path, f"{self.path}/{self._files}.parquet")
        return self


def read_output_messages(job, topic, *headers):
    """Return the messages from one of a job's output topics, ordered by ``seq``."""
    return (
        ParquetTopic(job.spark, job.topic(topic))
        .read(build_message_schema(*headers))
        .orderBy("seq", "payload")
        .collect()
    )


def documents(job, topic):
    return [json.loads(message.payload) for message in read_output_messages(job, topic)]


def collect_sorted_tuples(df, *columns):
    """Collect a DataFrame as sorted tuples, optionally selecting only ``columns``."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        (tuple(row) for row in selected_df.collect()),
        key=lambda row: [(v is not None, v) for v in row],
    )


def run_sql(data_dir, statement):
    """Run SQL in DuckDB against the input tables in ``data_dir``. Statements starting with ``--`` can use the shared CTEs."""
    with duckdb.connect(config={"threads": 2}) as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(
            wrap_with_ctes(statement) if statement.startswith("--") else statement
        ).to_arrow_table()


def to_row_multiset(table, ignore=()):
    """Convert an Arrow table to a multiset of rows, with floats rounded and JSON normalized."""
    columns = [column for column in table.column_names if column not in ignore]
    return Counter(
        zip(
            *(
                [_normalize_value(value, column) for value in table[column].to_pylist()]
                for column in columns
            )
        )
    )


def _normalize_value(value, column):
    if column.endswith("_json"):
        return json.dumps(
            json.loads(
                value,
                parse_float=_normalize_json_number,
                parse_int=_normalize_json_number,
            ),
            sort_keys=True,
        )
    if isinstance(value, float):
        return float(f"{value:.9g}")
    return value.timestamp() if isinstance(value, dt.datetime) else value


def _normalize_json_number(text):
    return ["number", str(Decimal(text).normalize())]
