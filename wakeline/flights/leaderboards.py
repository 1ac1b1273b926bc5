"""Airport delay leaderboards and ranking comparisons for reporting."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit, when

from wakeline.flights.propagation import source_delay_airports, source_delay_counts
from wakeline.flights.rates import (
    departure_delay_rates,
    to_airport_movements,
    rank_busier_half,
)
from wakeline.functions.numbers import int_div


def named_leaderboard(
    legs: DataFrame, airports: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return the worst airports by departure, arrival and source delay rate, with names and percentages."""
    board = when(col("leaves"), "departure").otherwise("arrival").alias("board")
    grouped_movements = to_airport_movements(legs).groupBy(board, "airport_id")
    movement_counts = grouped_movements.agg(
        count("*").alias("flights"), count_if("late").alias("delayed")
    )
    source_counts = source_delay_counts(legs).withColumn("board", lit("source"))
    rankings = rank_busier_half(movement_counts.unionByName(source_counts), ["board"])
    # Round half up in integer arithmetic; floating-point error could round an exact half down.
    basis_points = int_div(col("delayed") * 20_000 + col("flights"), col("flights") * 2)
    return (
        rankings.filter(col("position") <= top_n)
        .withColumn("percentage", basis_points / 100)
        .join(airports, "airport_id", "left")
        .select(
            "board", "position", "airport_id", "city_name", "airport_name", "percentage"
        )
    )


def rank_shift(legs: DataFrame) -> DataFrame:
    """Compute each airport's rank change when inherited delays are excluded. A positive shift is an improvement."""
    dep_ranks = departure_delay_rates(legs).select(
        "airport_id", col("position").alias("dep_position")
    )
    source_ranks = source_delay_airports(legs).select(
        "airport_id", col("position").alias("source_position")
    )
    return dep_ranks.join(source_ranks, "airport_id").withColumn(
        "shift", col("source_position") - col("dep_position")
    )
