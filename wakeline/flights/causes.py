"""Carrier-reported delay causes, and the cancellations and diversions excluded from delay rates."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    count_if,
    explode,
    try_divide,
    when,
)

from wakeline.flights.legs import (
    DELAY_CAUSES,
    ROUTE,
    is_completed,
    is_flag_set,
    with_late_flags,
)
from wakeline.functions.numbers import null_as_false, or_zero, total
from wakeline.operators.skew import HotKeys, join_salted
from wakeline.sources.scratch import materialize

WEATHER_CANCELLATION = "B"


def has_weather_delay() -> Column:
    """Return whether any of the leg's delay was attributed to weather."""
    return null_as_false(col("weather_delay") > 0)


def with_weather_rates(df: DataFrame, legs: DataFrame) -> DataFrame:
    """Add ``origin_rate`` and ``dest_rate`` to ``df``, whose rows must come from ``legs``.

    Each is the weather delay rate among the *other* legs to or from that airport on the same date.
    """
    daily_counts = materialize(
        legs.withColumn("airport_id", explode(array_distinct(array(*ROUTE))))
        .groupBy("fl_date", "airport_id")
        .agg(
            count("*").alias("day_legs"),
            count_if(has_weather_delay()).alias("day_weather_legs"),
        ),
        "airport_days",
    )
    hot_keys = HotKeys.find(daily_counts, ["fl_date", "airport_id"], "day_legs")
    leave_one_out_rate = or_zero(
        try_divide(
            col("day_weather_legs") - has_weather_delay().cast("int"),
            col("day_legs") - 1,
        )
    )
    for side in ("origin", "dest"):
        join_keys = ["fl_date", f"{side}_airport_id"]
        side_counts = daily_counts.withColumnRenamed("airport_id", join_keys[1])
        joined = join_salted(
            df, side_counts, join_keys, replace(hot_keys, columns=join_keys)
        )
        df = joined.select(*df.columns, leave_one_out_rate.alias(f"{side}_rate"))
    return df


def weather_delay_side(legs: DataFrame) -> DataFrame:
    """Attribute each weather delay to the side whose other legs had the higher weather delay rate that day."""
    origin_rate = col("origin_rate")
    dest_rate = col("dest_rate")
    side = (
        when(origin_rate > dest_rate, "origin")
        .when(dest_rate > origin_rate, "destination")
        .otherwise("unclear")
    )
    weather_legs = legs.filter(col("weather_delay") > 0).select(
        "fl_date", "tail_num", *ROUTE, "weather_delay"
    )
    return with_weather_rates(weather_legs, legs).withColumn("side", side)


def cause_rollup(legs: DataFrame) -> DataFrame:
    """Sum delay minutes by cause for each origin and carrier. Null keys mark subtotals and the grand total.

    The cube runs on pre-aggregated sums, so the legs themselves are aggregated only once.
    """
    keys = ["origin_airport_id", "op_unique_carrier"]
    group_totals = legs.groupBy(*keys).agg(
        count("*").alias("flights"),
        count_if("arr_del_15").alias("late_arrivals"),
        *(total(f"{cause}_delay").alias(f"{cause}_minutes") for cause in DELAY_CAUSES),
    )
    return group_totals.cube(*keys).agg(
        *(F.sum(name).alias(name) for name in group_totals.columns if name not in keys)
    )


def excluded_leg_rates(raw: DataFrame) -> DataFrame:
    """Compute each origin's cancelled and diverted leg counts, exclusion rate and overall disruption rate."""
    is_cancelled = is_flag_set("cancelled")
    is_excluded = ~is_completed()
    return (
        with_late_flags(raw)
        .groupBy(col("origin_airport_id").alias("airport_id"))
        .agg(
            count("*").alias("scheduled"),
            count_if(is_cancelled).alias("cancelled_legs"),
            count_if(
                is_cancelled & (col("cancellation_code") == WEATHER_CANCELLATION)
            ).alias("weather_cancelled"),
            count_if(is_excluded & ~is_cancelled).alias("diverted_legs"),
            (count_if(is_excluded) / count("*")).alias("excluded_rate"),
            (count_if(is_excluded | col("dep_del_15")) / count("*")).alias(
                "disrupted_rate"
            ),
        )
    )
