"""Parsing and serialization of JSON messages.

Numbers read as strings keep their original formatting, so ``2.50`` and ``"2.50"`` parse to the same value.

Most payloads use Spark's fast schema-based ``from_json``. Those it cannot parse losslessly, such as ones with quoted
numbers or decimals in string fields, fall back to variant parsing, where a type mismatch affects only that field.
"""

from __future__ import annotations

import re
import secrets
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    create_map,
    explode,
    from_json,
    lit,
    map_concat,
    map_filter,
    map_from_arrays,
    map_keys,
    map_values,
    regexp_replace,
    size,
    struct,
    to_json,
    transform,
    try_parse_json,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    MapType,
    NumericType,
    StructType,
    VariantType,
)

from tillhouse.functions.numbers import as_column, try_cast_string
from tillhouse.schemas import STRING, build_schema

DOCUMENT_COLUMN = "document"

# Types for JSON objects with arbitrary keys: string values, or variant values that preserve their JSON types. Only
# read a variant map's values through ``variant_map_to_strings`` and ``variant_map_to_json``, which strip the sentinel.
STRING_MAP_TYPE = MapType(STRING, STRING)
VARIANT_MAP_TYPE = MapType(STRING, VariantType())

# A random token that no payload can predict. Parsers stop after the first JSON value, so each payload is wrapped in
# an envelope, and reaching the trailing sentinel proves that it was one complete value. Parsers also reformat
# decimals, so these are passed through as strings prefixed with the sentinel.
_SENTINEL = secrets.token_hex(8)

_STRINGS_AND_INTEGERS_PATTERN = (
    r'(?:[^"\d-]++|"(?:[^"\\]++|\\.)*+"|-?\d{1,38}+(?![\d.eE]))*+'
)
_NEXT_DECIMAL_PATTERN = rf"\G({_STRINGS_AND_INTEGERS_PATTERN})(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][-+]?\d++)?)(?=\s*+[,}}\]])"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "misfit",
    # The default locale would parse the quoted amount "1,5" as 15. de-CH uses a decimal point and no comma separator.
    "locale": "de-CH",
}


def with_document(
    messages: DataFrame, shape: DataType, is_regular: bool = True
) -> DataFrame:
    """Add a ``document`` column with ``payload`` parsed as ``shape``, or null if it is not a JSON object.

    Pass ``is_regular=False`` to skip the ``from_json`` fast path when the feed's map fields may hold arbitrary JSON.
    """
    envelope_json = concat(
        lit('{"body":['), col("payload"), lit(f'],"end":"{_SENTINEL}"}}')
    )
    fallback_envelope = _parse_variant(envelope_json).try_cast(
        _build_envelope_schema(_numeric_types_to_string(shape))
    )
    document = transform(
        array(fallback_envelope),
        lambda envelope: _cast_to_schema(_unwrap_envelope(envelope), shape),
    )[0]
    if is_regular:
        messages = messages.withColumn(
            DOCUMENT_COLUMN,
            from_json(
                envelope_json, _build_envelope_schema(shape), _STRICT_JSON_OPTIONS
            ),
        )
        needs_fallback = get_document_field("misfit").isNotNull() | col(
            "payload"
        ).rlike(_build_parser_mismatch_pattern(shape))
        document = when(needs_fallback, document).otherwise(
            _unwrap_envelope(get_document_field())
        )
    # Exploding a single-element array stops the optimizer from inlining the parse into every downstream filter.
    return messages.withColumn(DOCUMENT_COLUMN, document).withColumn(
        DOCUMENT_COLUMN, explode(array(DOCUMENT_COLUMN))
    )


def get_document_field(*path: str) -> Column:
    """Return the field at ``path`` in the ``document`` column, or null if it is missing."""
    return col(".".join([DOCUMENT_COLUMN, *path]))


def decode(messages: DataFrame, schema: StructType) -> DataFrame:
    """Parse each JSON payload and add the fields of ``schema`` as typed columns, null where the cast fails."""
    fields = {name: get_document_field(name) for name in schema.names}
    return with_document(messages, schema).withColumns(fields).drop(DOCUMENT_COLUMN)


def encode(*columns: Column | str) -> Column:
    """Serialize columns as a JSON object, omitting null fields."""
    return to_json(struct(*columns), {"ignoreNullFields": "true"})


def parse_variant_map(text: Column | str) -> Column:
    """Parse a JSON object into a variant map."""
    return _parse_variant(as_column(text)).try_cast(VARIANT_MAP_TYPE)


def variant_map_to_strings(variant_map: Column) -> Column:
    """Convert a variant map to a string map."""
    return _cast_to_schema(variant_map.cast(STRING_MAP_TYPE), STRING_MAP_TYPE)


def variant_map_to_json(variant_map: Column) -> Column:
    """Serialize a variant map as JSON."""
    return _strip_sentinels(to_json(variant_map))


def with_map_entry(variant_map: Column, name: str, value: Column) -> Column:
    """Add or replace one entry in a variant map, preserving all other entries."""
    other_entries = map_filter(variant_map, lambda key, _: key != name)
    return map_concat(other_entries, create_map(lit(name), value))


def _build_envelope_schema(shape: DataType) -> StructType:
    return build_schema(body=ArrayType(shape), end=STRING, misfit=STRING)


def _unwrap_envelope(envelope: Column) -> Column:
    return when(
        (envelope["end"] == _SENTINEL) & (size(envelope["body"]) == 1),
        envelope["body"][0],
    )


def _parse_variant(text: Column) -> Column:
    return try_parse_json(
        regexp_replace(text, _NEXT_DECIMAL_PATTERN, f'$1"{_SENTINEL}$2"')
    )


def _strip_sentinels(text: Column) -> Column:
    return regexp_replace(text, rf'"?{_SENTINEL}([-+.\deE]+)"?', "$1")


def _build_parser_mismatch_pattern(shape: DataType) -> str:
    """Build a regex for values the two parsers format differently: decimals outside decimal fields, and nested JSON in string fields."""

    def build_key_pattern(kind: type) -> str:
        return f'"(?:{"|".join(map(re.escape, _iter_field_names(shape, kind)))})"'

    decimal_pattern = (
        rf"(?=\s*+-?(?:\d++[.eE]|\d{{39}}))(?<!{build_key_pattern(DecimalType)}:)"
    )
    return rf":(?:{decimal_pattern}|(?=\s*+[\[{{])(?<=(?:\s|{build_key_pattern(type(STRING))}):))"


def _iter_field_names(shape: DataType, kind: type) -> Iterator[str]:
    for field in shape if isinstance(shape, StructType) else ():
        yield from (
            [field.name]
            if isinstance(field.dataType, kind)
            else _iter_field_names(field.dataType, kind)
        )


def _numeric_types_to_string(shape: DataType) -> DataType:
    if isinstance(shape, StructType):
        return build_schema(
            **{field.name: _numeric_types_to_string(field.dataType) for field in shape}
        )
    return STRING if isinstance(shape, NumericType) else shape


def _cast_to_schema(value: Column, shape: DataType) -> Column:
    """Recursively cast a value whose numbers were parsed as strings to the target type ``shape``."""
    if isinstance(shape, StructType):
        fields = (
            _cast_to_schema(value[field.name], field.dataType).alias(field.name)
            for field in shape
        )
        return when(value.isNotNull(), struct(*fields))
    if shape == STRING_MAP_TYPE:
        return map_from_arrays(
            map_keys(value),
            transform(map_values(value), lambda x: _cast_to_schema(x, STRING)),
        )
    if _numeric_types_to_string(shape) == STRING:
        return try_cast_string(
            when(value.contains(_SENTINEL), _strip_sentinels(value)).otherwise(value),
            shape,
        )
    return value
