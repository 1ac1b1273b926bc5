"""Ingest flight records from CSV into Parquet, and export them to CSV for desktop tools."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wakeline.flights.legs import (
    LATE_MINUTES,
    completed_legs,
    require_valid_dates,
    with_date,
)
from wakeline.operators.joins import lookup_labels
from wakeline.sources.csv_files import read_csv, read_csv_by_name
from wakeline.sources.filesystem import Storage
from wakeline.sources.schemas import FLIGHT_HEADERS, FLIGHTS_RAW
from wakeline.sources.sinks import write_csv, write_parquet

EXPORT_COLUMNS = (
    "fl_date",
    "op_unique_carrier",
    "tail_num",
    "origin_name",
    "dest_name",
    "dep_delay",
    "arr_delay",
    "air_time",
    "weather_delay",
    "cancelled",
    "diverted",
)


def read_records(
    spark: SparkSession, source: str, *, multiline: bool = False
) -> DataFrame:
    """Read the 41 raw flight columns from CSV files by header name, ignoring extra columns."""
    return read_csv_by_name(
        spark, source, FLIGHTS_RAW, FLIGHT_HEADERS, multiline=multiline
    )


def ingest_flights(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    late_minutes: float = LATE_MINUTES,
    multiline: bool = False
) -> DataFrame:
    """Overwrite the table at ``output`` with the completed legs from the CSV files at ``source``, and return it.

    A missing column, type mismatch or invalid date fails the job and leaves the existing table unchanged.
    Use :mod:`wakeline.flights.loading` to quarantine malformed lines instead.
    """
    Storage(spark).refuse_overlap(source, output)
    records = require_valid_dates(read_records(spark, source, multiline=multiline))
    return write_parquet(completed_legs(records, late_minutes), output)


def export_year(
    raw: DataFrame, airports: DataFrame, year: int, output: str
) -> DataFrame:
    """Overwrite the CSV directory at ``output`` with all of a year's legs and their airport names, then read it back."""
    legs = with_date(raw.filter(col("fl_year") == year))
    legs = lookup_labels(
        legs, "origin_airport_id", airports, "airport_id", origin_name="airport_name"
    )
    legs = lookup_labels(
        legs, "dest_airport_id", airports, "airport_id", dest_name="airport_name"
    )
    export_df = legs.select(*EXPORT_COLUMNS)
    write_csv(export_df, output)
    return read_csv(
        raw.sparkSession, output, export_df.schema, multiline=True, strict=True
    )
