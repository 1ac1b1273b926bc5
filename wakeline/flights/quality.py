"""Data quality checks for issues in raw flight records that would distort delay rates and leg ordering."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, sha2, struct, to_json, unhex

from wakeline.flights.legs import DELAY_CAUSES, is_completed
from wakeline.functions.clocks import clock_minutes
from wakeline.functions.numbers import or_zero, total


def quality_report(raw_flights: DataFrame) -> DataFrame:
    """Return monthly counts of rows, exact duplicates, and completed legs that fail each quality check."""
    cause_cols = [f"{cause}_delay" for cause in DELAY_CAUSES]
    failure_conditions = {
        "no_tail": col("tail_num").isNull(),
        "bad_clock": clock_minutes("dep_time").isNull()
        | clock_minutes("arr_time").isNull(),
        "no_delay": col("dep_delay").isNull() | col("arr_delay").isNull(),
        "bad_elapsed": col("taxi_out") + col("air_time") + col("taxi_in")
        != col("actual_elapsed_time"),
        "bad_causes": coalesce(*cause_cols).isNotNull()
        & (sum(map(or_zero, cause_cols)) != col("arr_delay")),
    }
    # Detect duplicates by row hash to shuffle 32 bytes instead of 41 columns.
    row_hash = unhex(sha2(to_json(struct(*raw_flights.columns)), 256))
    failure_flags = [
        (is_completed() & condition).alias(name)
        for name, condition in failure_conditions.items()
    ]
    return (
        raw_flights.groupBy(
            "fl_year", "fl_month", row_hash.alias("digest"), *failure_flags
        )
        .agg(count("*").alias("copies"))
        .groupBy("fl_year", "fl_month")
        .agg(
            total("copies").alias("legs"),
            total(col("copies") - 1).alias("repeated"),
            *(
                total("copies", where=col(name)).alias(name)
                for name in failure_conditions
            ),
        )
    )
