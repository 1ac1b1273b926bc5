"""Helpers for local clock times encoded as ``hhmm`` integers: 5 is 00:05, 530 is 05:30, 2400 is end of day."""

from pyspark.sql import Column
from pyspark.sql.functions import unix_date, when

from wakeline.functions.numbers import as_column, int_div

MINUTES_PER_DAY = 1440


def clock_minutes(clock: Column | str) -> Column:
    """Convert ``hhmm`` to minutes after midnight, from 0 to 1440. Invalid values such as 1260 or -1 yield null."""
    clock = as_column(clock)
    is_valid = clock.between(0, 2400) & (clock % 100 < 60)
    return when(is_valid, (int_div(clock, 100) * 60 + clock % 100).cast("int"))


def minutes_clock(minutes: Column | str) -> Column:
    """Convert minutes after midnight to ``hhmm``. The inverse of :func:`clock_minutes`."""
    minutes = as_column(minutes)
    return (int_div(minutes, 60) * 100 + minutes % 60).cast("int")


def clock_hour(clock: Column | str) -> Column:
    """Return the hour of the day, 0 to 23, with 2400 mapped to 23. Invalid values yield null."""
    return (
        when(as_column(clock) == 2400, 23)
        .otherwise(int_div(clock_minutes(clock), 60))
        .cast("int")
    )


def to_local_minutes(date: Column | str, clock: Column | str) -> Column:
    """Convert a date and clock time to local minutes since the epoch, so that differences work across midnight."""
    return unix_date(date).cast("long") * MINUTES_PER_DAY + clock_minutes(clock)
