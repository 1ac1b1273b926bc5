"""Transform raw flight records into the cleaned table of completed legs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    format_string,
    lit,
    make_date,
    raise_error,
    try_make_timestamp_ntz,
    when,
)

from wakeline.functions.clocks import clock_minutes
from wakeline.functions.numbers import null_as_false

LATE_MINUTES = 15
DATE_PARTS = ("fl_year", "fl_month", "day_of_month")
ROUTE = ("origin_airport_id", "dest_airport_id")
DELAY_CAUSES = ("carrier", "weather", "nas", "security", "late_aircraft")


def parse_flight_date() -> Column:
    """Build a date from the year, month and day columns, returning null if it is invalid."""
    midnight = try_make_timestamp_ntz(*DATE_PARTS, lit(0), lit(0), lit(0))
    return when(col("fl_year").between(1, 9999), midnight.cast("date"))


def require_valid_dates(raw: DataFrame) -> DataFrame:
    """Add a check that fails the cleaning job if any record, even a cancelled one, has an invalid date.

    The check is embedded in ``cancelled`` so that Spark cannot filter out a record before validating it.
    """
    date_error = raise_error(
        format_string("impossible flight date: %s-%s-%s", *DATE_PARTS)
    )
    return raw.withColumn(
        "cancelled",
        when(parse_flight_date().isNull(), date_error).otherwise(col("cancelled")),
    )


def with_date(raw: DataFrame) -> DataFrame:
    """Replace year, month and day with ``fl_date``."""
    return raw.select(make_date(*DATE_PARTS).alias("fl_date"), "*").drop(*DATE_PARTS)


def with_clock_minutes(raw: DataFrame) -> DataFrame:
    """Convert ``dep_time`` and ``arr_time`` from ``hhmm`` to minutes after midnight. Other time columns are unchanged."""
    return raw.withColumns(
        {name: clock_minutes(name) for name in ("dep_time", "arr_time")}
    )


def is_flag_set(indicator: str) -> Column:
    """Return true if a 0/1 indicator is 1, and false for any other value, including null."""
    return col(indicator).eqNullSafe(1)


def is_completed() -> Column:
    """Return true if a raw record is neither cancelled nor diverted."""
    return ~is_flag_set("cancelled") & ~is_flag_set("diverted")


def with_outcome_flags(raw: DataFrame) -> DataFrame:
    """Convert ``cancelled`` and ``diverted`` to booleans."""
    return raw.withColumns(
        {name: is_flag_set(name) for name in ("cancelled", "diverted")}
    )


def with_late_flags(raw: DataFrame, late_minutes: float = LATE_MINUTES) -> DataFrame:
    """Add ``dep_del_15`` and ``arr_del_15``, true when the delay strictly exceeds ``late_minutes`` and false for nulls."""
    return raw.withColumns(
        {
            f"{side}_del_15": null_as_false(col(f"{side}_delay") > late_minutes)
            for side in ("dep", "arr")
        }
    )


def completed_legs(raw: DataFrame, late_minutes: float = LATE_MINUTES) -> DataFrame:
    """Filter to completed legs and apply the date, time and flag transformations. Requires no shuffle."""
    completed = with_outcome_flags(raw.filter(is_completed()))
    return with_late_flags(with_clock_minutes(with_date(completed)), late_minutes)
