"""Departure and arrival delay rates by airport."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    covar_pop,
    inline,
    lit,
    median,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
    unix_date,
    when,
)

from wakeline.functions.numbers import or_zero
from wakeline.operators.joins import lookup_labels
from wakeline.operators.ranking import filter_above_median, rank_by_metric


def delay_counts(legs: DataFrame, airport_col: str, is_late: Column | str) -> DataFrame:
    """Count total and delayed flights, returning one ``(airport_id, flights, delayed)`` row per airport."""
    return legs.groupBy(col(airport_col).alias("airport_id")).agg(
        count("*").alias("flights"), count_if(is_late).alias("delayed")
    )


def with_delay_rate(counts: DataFrame) -> DataFrame:
    """Add ``rate``, the fraction of flights that were delayed, from 0 to 1."""
    return counts.withColumn("rate", try_divide("delayed", "flights"))


def rank_busier_half(counts: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Rank airports by delay rate, keeping only those above their group's median flight count to limit noise."""
    return rank_by_metric(
        with_delay_rate(filter_above_median(counts, "flights", group_cols)),
        "rate",
        ["airport_id"],
        group_cols,
    )


def departure_delay_rates(legs: DataFrame) -> DataFrame:
    """Rank origins with above-median traffic by departure delay rate."""
    return rank_busier_half(delay_counts(legs, "origin_airport_id", "dep_del_15"))


def arrival_delay_rates(legs: DataFrame) -> DataFrame:
    """Rank destinations with above-median traffic by arrival delay rate."""
    return rank_busier_half(delay_counts(legs, "dest_airport_id", "arr_del_15"))


def to_airport_movements(legs: DataFrame) -> DataFrame:
    """Explode each leg into a departure row and an arrival row.

    Adds ``airport_id``, ``late`` (the delay flag at that airport) and ``leaves`` (true for departures).
    """

    def make_movement(airport_col: str, late_col: str, is_departure: bool) -> Column:
        return struct(
            col(airport_col).alias("airport_id"),
            col(late_col).alias("late"),
            lit(is_departure).alias("leaves"),
        )

    movements = array(
        make_movement("origin_airport_id", "dep_del_15", True),
        make_movement("dest_airport_id", "arr_del_15", False),
    )
    return legs.select("*", inline(movements))


def airport_traffic(legs: DataFrame, *group_cols: Column) -> DataFrame:
    """Compute ``departures``, ``dep_rate``, ``arrivals`` and ``arr_rate`` by airport and ``group_cols`` in one scan.

    A direction with no legs has a count of 0 and a null rate. Also supports streaming DataFrames.
    """
    is_departure = col("leaves")
    is_late = col("late")
    return (
        to_airport_movements(legs)
        .groupBy("airport_id", *group_cols)
        .agg(
            count_if(is_departure).alias("departures"),
            try_divide(count_if(is_departure & is_late), count_if(is_departure)).alias(
                "dep_rate"
            ),
            count_if(~is_departure).alias("arrivals"),
            try_divide(
                count_if(~is_departure & is_late), count_if(~is_departure)
            ).alias("arr_rate"),
        )
    )


def dep_vs_arr_rates(legs: DataFrame) -> DataFrame:
    """Return departure and arrival delay rates for airports with above-median traffic in both directions."""

    def is_above_median(count_col: str) -> Column:
        return col(count_col) > median(when(col(count_col) > 0, col(count_col))).over(
            Window.partitionBy()
        )

    return (
        airport_traffic(legs)
        .withColumn("busy", is_above_median("departures") & is_above_median("arrivals"))
        .filter("busy")
        .drop("busy")
    )


def delay_rate_correlation(legs: DataFrame) -> DataFrame:
    """Compute the Pearson correlation of departure and arrival delay rates for airports with above-median traffic.

    The correlation is null if either rate has zero variance.
    """
    has_variance = (F.min("dep_rate") < F.max("dep_rate")) & (
        F.min("arr_rate") < F.max("arr_rate")
    )
    correlation = try_divide(
        covar_pop("dep_rate", "arr_rate"),
        stddev_pop("dep_rate") * stddev_pop("arr_rate"),
    )
    return dep_vs_arr_rates(legs).agg(
        count("*").alias("airports"),
        when(has_variance, correlation).alias("correlation"),
    )


def long_delay_rates(
    legs: DataFrame, airports: DataFrame, min_delay_minutes: float = 30
) -> DataFrame:
    """Compare each origin's share of departures at least ``min_delay_minutes`` late with that of all other origins.

    An absolute ``z_score`` below about 2 means the difference is not statistically significant.
    """

    def sum_other_airports(count_col: str) -> Column:
        return F.sum(count_col).over(Window.partitionBy()) - col(count_col)

    other_rate = col("other_rate")
    rates = (
        with_delay_rate(
            delay_counts(
                legs, "origin_airport_id", col("dep_delay") >= min_delay_minutes
            )
        )
        .withColumn(
            "other_rate",
            try_divide(sum_other_airports("delayed"), sum_other_airports("flights")),
        )
        .withColumn(
            "z_score",
            try_divide(
                col("rate") - other_rate,
                sqrt(other_rate * (1 - other_rate) / col("flights")),
            ),
        )
    )
    rates_with_codes = lookup_labels(
        rates, "airport_id", airports, "airport_id", airport_code="airport_code"
    )
    return rates_with_codes.select(
        "airport_id",
        "airport_code",
        "flights",
        "delayed",
        "rate",
        "other_rate",
        "z_score",
    )


def rolling_delay_rate(legs: DataFrame, lookback_days: int = 28) -> DataFrame:
    """Return each origin's daily departure delay rate and its rate over the prior ``lookback_days`` calendar days."""
    lookback_window = (
        Window.partitionBy("airport_id")
        .orderBy(unix_date("fl_date"))
        .rangeBetween(-lookback_days, -1)
    )
    daily_counts = legs.groupBy(
        col("origin_airport_id").alias("airport_id"), "fl_date"
    ).agg(count("*").alias("flights"), count_if("dep_del_15").alias("delayed"))
    prior_flights = F.sum("flights").over(lookback_window)
    prior_metrics = {
        "prior_flights": or_zero(prior_flights),
        "prior_rate": F.sum("delayed").over(lookback_window) / prior_flights,
    }
    return with_delay_rate(daily_counts).withColumns(prior_metrics).drop("delayed")
