"""Behaviour log operators: parse raw lines, correct new-visitor flags and split records by type.

A *record* is a log line with a device id (``mid``) and a timestamp (``ts``). A *view* is a page view record, and
an *entry* is a view with no previous page. Raw lines and the stored page topic decode to the same flat columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    concat,
    create_map,
    lit,
    min_by,
    posexplode,
    size,
    to_variant_object,
    transform,
    transform_values,
    when,
)
from pyspark.sql.types import ArrayType

from tillhouse.functions import documents as doc
from tillhouse.functions.localtime import SHOP_TIMEZONE, get_arrival_date, to_local_date
from tillhouse.functions.numbers import integer
from tillhouse.operators.joins import skew_aware_join
from tillhouse.schemas import LONG, PAGE_LOG_SCHEMA, build_schema

START_TOPIC = "dwd_start_log"
PAGE_TOPIC = "dwd_page_log"
DISPLAY_TOPIC = "dwd_show_log"
QUARANTINE_TABLE = "quarantine_log"
FIRST_DAYS_TABLE = "device_first_days"

# Values of the is_new flag.
NEW_VISITOR_FLAG = "1"
RETURNING_VISITOR_FLAG = "0"

_NESTED_FIELDS = ("common", "page")


def decode_log(raw_logs: DataFrame, with_displays: bool = False) -> DataFrame:
    """Parse each log line into typed columns and add a rejection ``reason``, which is null for valid records.

    ``with_displays`` also adds ``display_ct`` and ``shown``, an array with one JSON object per display of a page
    record, each including the page id.
    """
    field_types = {
        parent: PAGE_LOG_SCHEMA[parent].dataType for parent in _NESTED_FIELDS
    }
    if with_displays:
        field_types["displays"] = ArrayType(doc.VARIANT_MAP_TYPE)
    parsed = doc.with_document(
        raw_logs, build_schema(**field_types, start=doc.STRING_MAP_TYPE, ts=LONG)
    )

    fields = {
        name: doc.get_document_field(parent, name)
        for parent in _NESTED_FIELDS
        for name in field_types[parent].names
    }
    fields["ts"] = doc.get_document_field("ts")
    fields["has_page"] = doc.get_document_field("page").isNotNull()
    fields["is_start"] = coalesce(size(doc.get_document_field("start")) > 0, lit(False))
    fields["start_entry"] = doc.get_document_field("start", "entry")
    fields["loading_time"] = integer(doc.get_document_field("start", "loading_time"))
    reason = (
        when(doc.get_document_field().isNull(), "not_object")
        .when(col("mid").isNull(), "no_mid")
        .when(col("ts").isNull(), "bad_ts")
    )
    derived_cols = {"is_entry": _is_entry(), "reason": reason} | (
        _display_columns() if with_displays else {}
    )
    return (
        parsed.withColumns(fields).withColumns(derived_cols).drop(doc.DOCUMENT_COLUMN)
    )


def filter_valid_records(decoded: DataFrame) -> DataFrame:
    """Return the rows that have no rejection ``reason``."""
    return decoded.filter(col("reason").isNull()).drop("reason")


def get_rejected_records(decoded: DataFrame, zone: str = SHOP_TIMEZONE) -> DataFrame:
    """Return invalid messages with their original payload, arrival date and rejection reason."""
    return decoded.filter(col("reason").isNotNull()).select(
        "seq", get_arrival_date(zone).alias("dt"), "reason", "payload"
    )


def log_records(raw_logs: DataFrame) -> DataFrame:
    """Decode raw log lines and return the valid records."""
    return filter_valid_records(decode_log(raw_logs))


def filter_page_views(records: DataFrame) -> DataFrame:
    """Filter decoded records to page views."""
    return records.filter(col("has_page") & ~col("is_start"))


def flatten_pages(page_log: DataFrame, *extra_cols: str) -> DataFrame:
    """Flatten typed page rows to the decoded record columns, serializing each row as JSON in ``payload``."""
    # Referencing a nested field lets Spark prune the struct to that field for the null check, not read all of it.
    has_page = col("page").isNotNull() | col("page.last_page_id").isNotNull()
    flattened = page_log.select(
        "seq",
        *extra_cols,
        "common.*",
        "page.*",
        "displays",
        "ts",
        has_page.alias("has_page"),
        doc.encode("common", "page", "displays", "ts").alias("payload"),
    )
    return flattened.withColumn("is_entry", _is_entry())


def get_page_views(page_log: DataFrame) -> DataFrame:
    """Return the valid page views from the stored page topic."""
    return flatten_pages(page_log).filter(
        col("mid").isNotNull() & col("has_page") & col("ts").isNotNull()
    )


def is_flagged_new() -> Column:
    """Return whether a record is flagged as a new visitor."""
    return col("is_new").eqNullSafe(NEW_VISITOR_FLAG)


def get_first_seen_days(records: DataFrame, zone: str = SHOP_TIMEZONE) -> DataFrame:
    """Return ``first_day`` for each device flagged as new: the local date of its first flagged record to arrive."""
    flagged = records.filter(
        is_flagged_new() & col("mid").isNotNull() & col("ts").isNotNull()
    )
    return flagged.groupBy("mid").agg(
        to_local_date(min_by("ts", "seq"), zone).alias("first_day")
    )


def with_corrected_flags(
    records: DataFrame, first_seen_days: DataFrame, zone: str = SHOP_TIMEZONE
) -> DataFrame:
    """Left join records to ``first_seen_days`` by device and correct ``is_new``. Records are read only once."""
    is_wrongly_flagged = is_flagged_new() & ~to_local_date("ts", zone).eqNullSafe(
        col("first_day")
    )
    joined = skew_aware_join(records, first_seen_days, "mid", "left")
    return joined.withColumn(
        "is_new",
        when(is_wrongly_flagged, RETURNING_VISITOR_FLAG).otherwise(col("is_new")),
    )


def validate_new_visitor_flags(
    records: DataFrame, first_seen_days: DataFrame, zone: str = SHOP_TIMEZONE
) -> DataFrame:
    """Return only the records flagged as new, joined to ``first_seen_days`` and with ``is_new`` corrected."""
    return with_corrected_flags(records.filter(is_flagged_new()), first_seen_days, zone)


def repair_new_visitor_flags(
    records: DataFrame, first_seen_days: DataFrame, zone: str = SHOP_TIMEZONE
) -> DataFrame:
    """Reset ``is_new`` where a device is flagged as new after its first day, for example after a reinstall.

    ``first_seen_days`` must contain every device flagged as new. Only flagged records are joined; the rest pass
    through unchanged. If there is a ``payload`` column, its flag is updated too and its other fields are preserved.
    """
    validated = validate_new_visitor_flags(records, first_seen_days, zone).select(
        *records.columns
    )
    if "payload" in records.columns:
        repaired_payload = when(
            col("is_new") == RETURNING_VISITOR_FLAG, _mark_as_returning("payload")
        ).otherwise(col("payload"))
        validated = validated.withColumn("payload", repaired_payload)
    return records.filter(~is_flagged_new()).unionByName(validated)


def split_log(records: DataFrame) -> DataFrame:
    """Emit one message per record to the start or page topic, and one per display to the display topic.

    The records must be decoded with ``with_displays=True``. ``display_no`` is 0 for the record itself.
    """
    payloads = concat(array("payload"), coalesce("shown", array()))
    messages = records.select(
        "seq",
        "received_at",
        "mid",
        "is_start",
        posexplode(payloads).alias("display_no", "payload"),
    )
    topic = (
        when(col("display_no") > 0, DISPLAY_TOPIC)
        .when(col("is_start"), START_TOPIC)
        .otherwise(PAGE_TOPIC)
    )
    return messages.select(
        topic.alias("topic"),
        col("mid").alias("key"),
        "seq",
        "received_at",
        "payload",
        "display_no",
    )


def _is_entry() -> Column:
    return col("last_page_id").isNull() | (col("last_page_id") == "")


def _display_columns() -> dict[str, Column]:
    def serialize_display(display: Column) -> Column:
        fields = coalesce(display, create_map().cast(doc.VARIANT_MAP_TYPE))
        return doc.variant_map_to_json(
            doc.with_map_entry(fields, "page_id", col("page_id").cast("variant"))
        )

    return {
        "display_ct": coalesce(array_size(doc.get_document_field("displays")), lit(0)),
        "shown": when(
            ~col("is_start"),
            transform(doc.get_document_field("displays"), serialize_display),
        ),
    }


def _mark_as_returning(payload_col: str) -> Column:
    def reset_flag(key: Column, value: Column) -> Column:
        common = doc.with_map_entry(
            value.try_cast(doc.VARIANT_MAP_TYPE),
            "is_new",
            lit(RETURNING_VISITOR_FLAG).cast("variant"),
        )
        return when(key == "common", to_variant_object(common)).otherwise(value)

    return doc.variant_map_to_json(
        transform_values(doc.parse_variant_map(payload_col), reset_flag)
    )
