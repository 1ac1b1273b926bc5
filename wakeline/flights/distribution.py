"""Distribution statistics for arrival delays and air times, computed from raw records."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, percentile_approx

from wakeline.flights.legs import ROUTE, is_flag_set, with_date
from wakeline.operators.quantiles import interpolated_quantiles
from wakeline.operators.skew import HotKeys, join_salted

DELAY_QUANTILES = {"p50": 0.5, "p75": 0.75, "p90": 0.9, "p95": 0.95}


def delay_distribution(raw: DataFrame, bin_minutes: int = 15) -> DataFrame:
    """Compute a histogram of arrival delays per year. Bins include their lower bound, and outliers are not clipped."""
    return (
        _filter_known_arrival_delay(raw)
        .groupBy(
            "fl_year",
            (floor(col("arr_delay") / bin_minutes) * bin_minutes).alias("bin_start"),
        )
        .agg(count("*").alias("flights"))
        .withColumn(
            "share",
            col("flights") / F.sum("flights").over(Window.partitionBy("fl_year")),
        )
    )


def delay_percentiles(
    raw: DataFrame, quantiles: Mapping[str, float] = DELAY_QUANTILES
) -> DataFrame:
    """Compute exact interpolated percentiles of arrival delay per year."""
    return interpolated_quantiles(
        _filter_known_arrival_delay(raw), "arr_delay", quantiles, ["fl_year"], "flights"
    )


def approx_delay_percentiles(
    raw: DataFrame,
    quantiles: Mapping[str, float] = DELAY_QUANTILES,
    accuracy: int = 2000,
) -> DataFrame:
    """Estimate arrival delay percentiles per destination, plus a network-wide rollup row with a null ``airport_id``.

    Each estimate is an observed delay with a relative rank error of at most ``1 / accuracy``. The quantile sketches
    are mergeable, and their size is nearly independent of the number of legs or distinct delays.
    """
    estimates = percentile_approx("arr_delay", list(quantiles.values()), accuracy)
    by_airport = (
        _filter_known_arrival_delay(raw)
        .withColumnRenamed("dest_airport_id", "airport_id")
        .rollup("airport_id")
    )
    return by_airport.agg(
        count("*").alias("flights"),
        *(estimates[i].alias(name) for i, name in enumerate(quantiles)),
    )


def long_flights(raw: DataFrame, min_minutes: float = 800) -> DataFrame:
    """Return legs with implausibly long air times, joined to their route median. Overnight diversions are the usual cause."""
    medians = interpolated_quantiles(raw, "air_time", {"route_median": 0.5}, ROUTE)
    outliers = with_date(raw.filter(col("air_time") >= min_minutes))
    return join_salted(outliers, medians, ROUTE, HotKeys.find(outliers, ROUTE)).select(
        "fl_date",
        "op_unique_carrier",
        "op_carrier_fl_num",
        "tail_num",
        *ROUTE,
        "air_time",
        is_flag_set("diverted").alias("was_diverted"),
        "route_median",
    )


def _filter_known_arrival_delay(raw: DataFrame) -> DataFrame:
    return raw.filter(col("arr_delay").isNotNull())
