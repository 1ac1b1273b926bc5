"""Individual steps of the flight analyses as standalone reports, for exploring the data or verifying a result.

Each takes a Spark session and the input table directory, and processes the full table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, try_divide, year

from wakeline.flights import legs, rates, rotations
from wakeline.flights.legs import DATE_PARTS, ROUTE
from wakeline.functions.numbers import total
from wakeline.operators.quantiles import interpolated_quantiles
from wakeline.operators.ranking import filter_above_median, rank_by_metric
from wakeline.operators.sequences import Sequencer
from wakeline.sources.csv_files import read_csv
from wakeline.sources.scratch import new_scratch_path
from wakeline.sources.sinks import write_csv, write_parquet
from wakeline.sources.tables import read_table

_FLIGHT = ("op_unique_carrier", "op_carrier_fl_num", *ROUTE)


def _read_raw_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "flights_raw")


def _read_completed_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    return legs.completed_legs(_read_raw_flights(spark, data_dir))


def select_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the schedule columns, excluding flight outcomes. Only these columns are read."""
    return _read_raw_flights(spark, data_dir).select(
        *DATE_PARTS, *_FLIGHT, "crs_dep_time", "crs_arr_time"
    )


def select_schedule_with_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the schedule with a single date column in place of year, month and day."""
    return legs.with_date(select_schedule(spark, data_dir))


def convert_times_to_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each record's actual departure and arrival times to minutes after local midnight."""
    return legs.with_clock_minutes(
        _read_raw_flights(spark, data_dir).select(
            *DATE_PARTS, *_FLIGHT, "dep_time", "arr_time"
        )
    )


def flag_cancelled_and_diverted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag cancelled and diverted records."""
    return legs.with_outcome_flags(
        _read_raw_flights(spark, data_dir).select(
            *DATE_PARTS, *_FLIGHT, "cancelled", "diverted"
        )
    )


def flag_late_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add late-departure and late-arrival flags to each record."""
    return legs.with_late_flags(
        _read_raw_flights(spark, data_dir).select(
            *DATE_PARTS, *_FLIGHT, "dep_delay", "arr_delay"
        )
    )


def filter_completed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw records that were neither cancelled nor diverted."""
    return _read_raw_flights(spark, data_dir).filter(legs.is_completed())


def round_trip_legs_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned legs to scratch space as Parquet partitioned by year, and read them back."""
    legs_df = _read_completed_legs(spark, data_dir).withColumn(
        "fl_year", year("fl_date")
    )
    return write_parquet(legs_df, new_scratch_path(spark, "legs_by_year"), ["fl_year"])


def round_trip_legs_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned legs to scratch space as CSV and read them back. Empty strings become null."""
    legs_df = _read_completed_legs(spark, data_dir)
    path = new_scratch_path(spark, "legs_csv")
    write_csv(legs_df, path)
    return read_csv(spark, path, legs_df.schema, multiline=True, strict=True)


def count_delays_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count completed legs and late departures by origin."""
    return rates.delay_counts(
        _read_completed_legs(spark, data_dir), "origin_airport_id", "dep_del_15"
    )


def compute_origin_delay_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each origin's late-departure rate, with no minimum leg count."""
    return rates.with_delay_rate(count_delays_by_origin(spark, data_dir))


def filter_origins_above_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the origins whose completed leg count is above the median."""
    return filter_above_median(count_delays_by_origin(spark, data_dir), "flights")


def rank_origins_by_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all origins by completed leg count."""
    return rank_by_metric(
        count_delays_by_origin(spark, data_dir), "flights", ["airport_id"]
    )


def compare_departures_and_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each airport's completed departure and arrival counts. A large difference suggests missing records."""
    legs_df = _read_completed_legs(spark, data_dir)
    departures_df = legs_df.groupBy("origin_airport_id").agg(
        count("*").alias("departures")
    )
    arrivals_df = legs_df.groupBy("dest_airport_id").agg(count("*").alias("arrivals"))
    joined_df = departures_df.join(
        arrivals_df, col("origin_airport_id") == col("dest_airport_id")
    )
    return joined_df.select(
        col("origin_airport_id").alias("airport_id"), "departures", "arrivals"
    )


def sum_weather_delay_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum weather delay minutes by route; 0 where none were reported."""
    return (
        _read_completed_legs(spark, data_dir)
        .groupBy(*ROUTE)
        .agg(total("weather_delay").alias("weather_minutes"))
    )


def compute_route_median_air_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each route's exact median air time and its sample size."""
    return interpolated_quantiles(
        _read_raw_flights(spark, data_dir),
        "air_time",
        {"median_air_time": 0.5},
        ROUTE,
        "flights",
    )


def compute_late_departure_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of late departures that also arrive late."""
    late_dep_count = count_if("dep_del_15")
    both_late_count = count_if(col("dep_del_15") & col("arr_del_15"))
    return _read_completed_legs(spark, data_dir).agg(
        late_dep_count.alias("left_late"),
        both_late_count.alias("also_arrived_late"),
        try_divide(both_late_count, late_dep_count).alias("rate"),
    )


def flag_late_previous_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag completed legs whose previous leg arrived late; null for an aircraft's first leg."""
    legs_df = _read_completed_legs(spark, data_dir)
    numbered_df = rotations.make_leg_sequencer().tuned_to(legs_df).numbered(legs_df)
    return numbered_df.select(
        "tail_num",
        *rotations.LEG_ORDER_COLUMNS,
        rotations.is_inbound_late().alias("prev_arr_late")
    )


def filter_traceable_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the legs with a known aircraft, departure time and previous leg."""
    return flag_late_previous_arrivals(spark, data_dir).dropna()


def departure_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each completed leg a global row number, ordered by date and local departure time."""
    order_columns = ["fl_date", "dep_time", *_FLIGHT]
    return (
        Sequencer([], order_columns, col("fl_date"))
        .numbered(_read_completed_legs(spark, data_dir))
        .select("position", *order_columns)
    )
