"""Departure timing analyses: UTC conversion, delays by time of day, and airport congestion."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    convert_timezone,
    count,
    count_if,
    explode,
    find_in_set,
    floor,
    length,
    lit,
    sequence,
    try_divide,
)

from wakeline.flights.legs import ROUTE, is_completed, with_date, with_late_flags
from wakeline.functions.clocks import (
    MINUTES_PER_DAY,
    clock_hour,
    clock_minutes,
    to_local_minutes,
)
from wakeline.functions.numbers import total
from wakeline.functions.times import MINUTE, add_seconds
from wakeline.operators.joins import lookup_labels

# IANA names that Java resolves but omits from its available zone IDs.
_UNLISTED_ZONES = ("EST", "HST", "MST", "GMT+0", "GMT-0")


def compute_utc_times(legs: DataFrame, airports: DataFrame) -> DataFrame:
    """Return each leg's scheduled departure, actual departure and arrival in UTC."""
    time_columns = ("crs_dep_time", "sched_dep_utc", "dep_utc", "arr_utc")
    return with_utc_times(legs, airports).select(
        "fl_date", "tail_num", *ROUTE, *time_columns
    )


def with_utc_times(legs: DataFrame, airports: DataFrame) -> DataFrame:
    """Add ``sched_dep_utc``, ``dep_utc`` and ``arr_utc``.

    Only the scheduled departure is guaranteed to fall on the leg's date, so the other two are derived by adding
    the delay and the elapsed time. A local time in a DST gap or overlap uses the offset from before the
    transition. An unknown time zone or an invalid clock time yields nulls.
    """
    valid_airports_df = airports.filter(_is_iana_zone(legs.sparkSession, "time_zone"))
    sched_dep_local = add_seconds(
        col("fl_date").cast("timestamp_ntz"), clock_minutes("crs_dep_time") * MINUTE
    )
    return (
        lookup_labels(
            legs, "origin_airport_id", valid_airports_df, "airport_id", zone="time_zone"
        )
        .withColumn(
            "sched_dep_utc", convert_timezone(col("zone"), lit("UTC"), sched_dep_local)
        )
        .withColumn("dep_utc", add_seconds("sched_dep_utc", col("dep_delay") * MINUTE))
        .withColumn(
            "arr_utc", add_seconds("dep_utc", col("actual_elapsed_time") * MINUTE)
        )
        .drop("zone")
    )


def aggregate_delays_by_time_of_day(legs: DataFrame) -> DataFrame:
    """Aggregate departure delays and late-aircraft delay minutes by weekday and scheduled hour."""
    return legs.groupBy(
        "day_of_week", clock_hour("crs_dep_time").alias("dep_hour")
    ).agg(
        count("*").alias("flights"),
        (count_if("dep_del_15") / count("*")).alias("late_rate"),
        avg("dep_delay").alias("mean_dep_delay"),
        total("late_aircraft_delay").alias("late_aircraft_minutes"),
    )


def congestion_delay(raw: DataFrame, within_minutes: int = 30) -> DataFrame:
    """Aggregate delays and taxi times by origin and load: the departures scheduled within +/- ``within_minutes``.

    Cancelled and diverted legs count towards the load but not the metrics. Loads are bucketed by powers of two.
    Legs are pre-aggregated per airport and minute, and the sliding window is partitioned by airport and week,
    with rows near a week boundary replicated into the adjacent week.
    """
    completed = is_completed()
    minute_counts_df = (
        with_late_flags(with_date(raw))
        .withColumn("minute", to_local_minutes("fl_date", "crs_dep_time"))
        .groupBy(col("origin_airport_id").alias("airport_id"), "minute")
        .agg(
            count("*").alias("scheduled"),
            count_if(completed).alias("flights"),
            count_if(completed & col("dep_del_15")).alias("late"),
            count_if(completed & col("taxi_out").isNotNull()).alias("taxis"),
            total("taxi_out", where=completed).alias("taxi_minutes"),
        )
        .filter(col("minute").isNotNull())
    )

    def get_week_index(offset: int) -> Column:
        return floor((col("minute") + offset) / (7 * MINUTES_PER_DAY))

    load_window = (
        Window.partitionBy("airport_id", "week")
        .orderBy("minute")
        .rangeBetween(-within_minutes, within_minutes)
    )
    load_band = F.pow(2, length(F.bin("load")) - 1).cast("long")
    return (
        minute_counts_df.withColumn(
            "week",
            explode(
                sequence(
                    get_week_index(-within_minutes), get_week_index(within_minutes)
                )
            ),
        )
        .withColumn("load", F.sum("scheduled").over(load_window))
        .filter((col("week") == get_week_index(0)) & (col("flights") > 0))
        .groupBy("airport_id", load_band.alias("load_band"))
        .agg(
            F.sum("flights").alias("flights"),
            (F.sum("late") / F.sum("flights")).alias("late_rate"),
            try_divide(F.sum("taxi_minutes"), F.sum("taxis")).alias("mean_taxi_out"),
        )
    )


def _is_iana_zone(spark: SparkSession, column_name: str) -> Column:
    """Return whether the value is exactly a supported IANA zone name. Spark itself also accepts offsets and "PST"."""
    java = spark._jvm.java
    known_zones = ",".join(
        [
            java.lang.String.join(",", java.time.ZoneId.getAvailableZoneIds()),
            *_UNLISTED_ZONES,
        ]
    )
    return (find_in_set(column_name, lit(known_zones)) > 0) & ~col(
        column_name
    ).startswith("SystemV/")
