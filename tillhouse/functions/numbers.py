"""Strict numeric casts and null-safe sums."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, col, lit, when
from pyspark.sql.types import DataType, IntegralType, StringType

from tillhouse.schemas import LONG, MONEY_TOTAL


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def integer(text: Column | str, kind: DataType = LONG) -> Column:
    """Parse decimal digits with an optional minus sign, returning null for any other string or on overflow."""
    text = as_column(text)
    return when(text.rlike(r"\A-?[0-9]+\z"), text.try_cast(kind))


def try_cast_string(text: Column, kind: DataType) -> Column:
    """Cast a string column to the data type ``kind``, returning null for invalid values."""
    if isinstance(kind, StringType):
        return text
    return (
        integer(text, kind) if isinstance(kind, IntegralType) else text.try_cast(kind)
    )


def truncating_divide(value: Column, divisor: Column | int) -> Column:
    """Perform exact integer division, truncating toward zero."""
    return call_function("div", value, lit(divisor))


def floor_divide(value: Column, divisor: Column | int) -> Column:
    """Perform exact integer division by a positive divisor, rounding toward negative infinity."""
    return truncating_divide(value, divisor) - (value % divisor < 0).cast("long")


def total(value: Column | str) -> Column:
    """Sum a column, treating nulls as 0."""
    return coalesce(F.sum(value), lit(0))


def sum_money(value: Column | str) -> Column:
    """Sum monetary amounts to two decimal places, treating nulls as 0."""
    return total(value).cast(MONEY_TOTAL)
