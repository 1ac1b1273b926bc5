"""Time ranges, and helpers for reporting on multiple ranges in a single scan."""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, inline, lit, struct, when

from wakeline.functions.numbers import as_column
from wakeline.functions.times import timestamp_ntz_lit

# Which bounds are inclusive: both, only the start, or neither.
BOUNDARY_RULES = ("both", "left", "neither")


def parse_hour(text: str) -> datetime:
    """Parse ``YYYY-MM-DD HH``; raise ``ValueError`` for any other input."""
    try:
        if re.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}", text or "", re.ASCII):
            return datetime.strptime(text, "%Y-%m-%d %H")
    except ValueError as error:
        raise ValueError(f"{text!r} is not a real date and hour") from error
    raise ValueError(f"{text!r} is not of the form 'YYYY-MM-DD HH'")


@dataclass(frozen=True)
class TimeRange:
    """A UTC time interval. ``closed`` specifies which bounds are inclusive."""

    start: datetime
    end: datetime
    closed: str = "neither"

    def __post_init__(self):
        if self.end <= self.start:
            raise ValueError(f"the end {self.end} is not after the start {self.start}")
        if self.closed not in BOUNDARY_RULES:
            raise ValueError(
                f"closed is {self.closed!r}, not one of {', '.join(BOUNDARY_RULES)}"
            )

    @classmethod
    def parse(cls, start: str, end: str, closed: str = "neither") -> "TimeRange":
        """Create a range from two ``YYYY-MM-DD HH`` strings."""
        return cls(parse_hour(start), parse_hour(end), closed)

    def contains(self, timestamp: Column | str) -> Column:
        """Return whether the timestamp is within the range, or null for a null timestamp."""
        timestamp = as_column(timestamp)
        start = timestamp_ntz_lit(self.start)
        end = timestamp_ntz_lit(self.end)
        after_start = (
            timestamp > start if self.closed == "neither" else timestamp >= start
        )
        before_end = timestamp <= end if self.closed == "both" else timestamp < end
        return after_start & before_end


def day_partition_column(time_col: str) -> str:
    """Return the name of the day partition column for a timestamp column."""
    return f"{time_col}_day"


def prune_day_partitions(
    df: DataFrame, time_col: str, ranges: Sequence[TimeRange]
) -> DataFrame:
    """Prune day partitions outside all ranges, if the table has a :func:`day_partition_column`.

    Filtering on the timestamp alone skips no data, as Spark does not push TIMESTAMP_NTZ predicates down to Parquet.
    """
    if day_partition_column(time_col) not in df.columns:
        return df
    date_bounds = (
        (
            timestamp_ntz_lit(interval.start).cast("date"),
            timestamp_ntz_lit(interval.end).cast("date"),
        )
        for interval in ranges
    )
    return df.filter(
        reduce(
            or_,
            (
                col(day_partition_column(time_col)).between(start, end)
                for start, end in date_bounds
            ),
        )
    )


def tag_ranges(df: DataFrame, time_col: str, ranges: Sequence[TimeRange]) -> DataFrame:
    """Emit each row once per matching range, with that range's list index as ``range_id``."""
    if not ranges:
        raise ValueError("give at least one time range")
    conditions = [interval.contains(time_col) for interval in ranges]
    range_ids = array(
        *(when(condition, range_id) for range_id, condition in enumerate(conditions))
    )
    filtered = prune_day_partitions(df, time_col, ranges).filter(
        reduce(or_, conditions)
    )
    return filtered.withColumn("range_id", explode(range_ids)).dropna(subset="range_id")


def with_range_bounds(
    report: DataFrame, ranges: Sequence[TimeRange], *, keep_empty: bool = True
) -> DataFrame:
    """Replace ``range_id`` with ``range_start``, ``range_end`` and ``closed``.

    With ``keep_empty``, each range missing from the report gets one row with null report columns.
    """
    range_structs = [
        struct(
            lit(range_id).alias("range_id"),
            timestamp_ntz_lit(interval.start).alias("range_start"),
            timestamp_ntz_lit(interval.end).alias("range_end"),
            lit(interval.closed).alias("closed"),
        )
        for range_id, interval in enumerate(ranges)
    ]
    range_bounds = report.sparkSession.range(1, numPartitions=1).select(
        inline(array(*range_structs))
    )
    return range_bounds.join(
        report, "range_id", "left" if keep_empty else "inner"
    ).drop("range_id")
