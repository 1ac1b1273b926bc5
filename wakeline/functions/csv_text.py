"""Field-level parsing of CSV lines, for validation that Spark's lenient CSV parser does not perform."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    rlike,
    transform,
    when,
)

INTEGER_PATTERN = r"-?\d++"
DECIMAL_PATTERN = r"-?\d++(?:\.\d++)?"

# Matches a quoted field with doubled inner quotes, or else everything up to the next comma. The pattern
# never backtracks, so matching stays linear on fields of any length.
_FIELD_PATTERN = r'(?>"[^"]*+(?:""[^"]*+)*+"(?=,|\z)|[^,]*+)'


def is_full_match(text: Column | str, pattern: str) -> Column:
    """Return whether the entire string matches the pattern."""
    return rlike(text, lit(rf"\A{pattern}\z"))


def has_fields(line: Column | str, field_patterns: Iterable[str | None]) -> Column:
    """Return whether the line has one field per pattern, each empty or matching it. ``None`` matches any field."""
    return is_full_match(
        line,
        ",".join(
            f'(?:{pattern}|"(?:{pattern})?")?' if pattern else _FIELD_PATTERN
            for pattern in field_patterns
        ),
    )


def split_fields(line: Column | str) -> Column:
    """Split a line into an array of unquoted, untrimmed strings. Empty fields become null."""
    return transform(
        regexp_extract_all(concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),"), 1),
        _unquote,
    )


def _unquote(field: Column) -> Column:
    is_quoted = field.startswith('"') & field.endswith('"') & (field != '"')
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.isin("", '""'), None).when(is_quoted, unquoted).otherwise(field)
