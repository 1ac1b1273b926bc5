"""Arithmetic and boolean helpers with well-defined results for nulls and empty groups."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count_distinct,
    lit,
    when,
    xxhash64,
)


def as_column(column: Column | str) -> Column:
    """Convert a column name to a Column. A Column is returned unchanged."""
    return col(column) if isinstance(column, str) else column


def int_div(dividend: Column | str, divisor: Column | int) -> Column:
    """Divide integers, truncating towards zero, without converting to floating point."""
    return call_function("div", as_column(dividend), lit(divisor))


def null_as_false(condition: Column) -> Column:
    """Return the condition with null replaced by false."""
    return coalesce(condition, lit(False))


def or_zero(value: Column | str) -> Column:
    """Return the value with null replaced by 0."""
    return coalesce(value, lit(0))


def total(value: Column | str, where: Column | None = None) -> Column:
    """Sum the value over the rows that match ``where``, returning 0 if there are no non-null values."""
    value = as_column(value)
    return or_zero(F.sum(value if where is None else when(where, value)))


def count_distinct_with_null(value: Column | str) -> Column:
    """Return the exact distinct count, treating null as a value."""
    return count_distinct(value) + or_zero(F.max(as_column(value).isNull().cast("int")))


def hash_key(text: Column | str) -> Column:
    """Return a 64-bit hash that is deterministic across runs. Nulls are preserved."""
    return when(as_column(text).isNotNull(), xxhash64(text))
