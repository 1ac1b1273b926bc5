"""Graph analysis of delay propagation: PageRank attribution and same-day reachability."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit

from wakeline.flights.rotations import (
    is_inherited_delay,
    legs_where,
    get_consecutive_legs,
)
from wakeline.functions.clocks import minutes_clock
from wakeline.functions.numbers import or_zero
from wakeline.operators.pagerank import pagerank
from wakeline.sources.scratch import materialize


def delay_pagerank(legs: DataFrame, damping: float = 0.85) -> DataFrame:
    """Run PageRank over inherited delays, with an edge from each delayed leg's origin to the previous leg's origin.

    ``passed_on`` is the airport's weighted in-degree (delays it propagated); ``blame`` is its PageRank, which sums to 1.
    """
    airports = materialize(
        legs.select(col("origin_airport_id").alias("node")).distinct(), "airports"
    )
    inherited_delays = get_consecutive_legs(legs).filter(is_inherited_delay())
    endpoints = col("origin_airport_id").alias("source"), col(
        "previous.origin_airport_id"
    ).alias("target")
    edges = materialize(
        inherited_delays.groupBy(*endpoints).agg(legs_where().alias("weight")),
        "blame_edges",
    )
    in_degrees = edges.groupBy(col("target").alias("node")).agg(
        F.sum("weight").alias("passed_on")
    )
    ranks = pagerank(airports, edges, damping).join(in_degrees, "node", "left")
    return ranks.select("node", or_zero("passed_on"), "rank").toDF(
        "airport_id", "passed_on", "blame"
    )


def delay_reachability(legs: DataFrame) -> DataFrame:
    """Find the airports reachable from the busiest origin through successive delayed legs on each date.

    Runs a breadth-first search over all dates at once, one leg per step, expanding only airports whose earliest
    arrival time improved. Each frontier has one row per date and airport, so paths are never enumerated.
    The search always terminates because time increases along a path.
    """
    busiest_origin = (
        legs.groupBy("origin_airport_id")
        .count()
        .orderBy(desc("count"), "origin_airport_id")
        .first()
    )
    source = lit(busiest_origin.origin_airport_id if busiest_origin else None)
    propagates_delay = (
        col("dep_del_15") & col("arr_del_15") & (col("arr_time") > col("dep_time"))
    )
    edges = materialize(
        legs.filter(propagates_delay & (col("dest_airport_id") != source))
        .groupBy(
            "fl_date",
            "origin_airport_id",
            "dep_time",
            col("dest_airport_id").alias("airport_id"),
        )
        .agg(F.min("arr_time").alias("arr_time")),
        "carrying_legs",
    )

    def get_earliest_arrivals(step_edges: DataFrame, step: int) -> DataFrame:
        return step_edges.groupBy("fl_date", "airport_id").agg(
            F.min("arr_time").alias("arrived"), lit(step).alias("step")
        )

    frontiers = [
        materialize(
            get_earliest_arrivals(edges.filter(col("origin_airport_id") == source), 1),
            "reached",
        )
    ]
    while not frontiers[-1].isEmpty():
        frontier = frontiers[-1].select(
            "fl_date", col("airport_id").alias("origin_airport_id"), "arrived"
        )
        next_edges = edges.join(frontier, ["fl_date", "origin_airport_id"]).filter(
            col("dep_time") >= col("arrived")
        )
        new = get_earliest_arrivals(next_edges, len(frontiers) + 1)
        seen = reduce(DataFrame.union, frontiers)
        is_dominated = (
            (seen.fl_date == new.fl_date)
            & (seen.airport_id == new.airport_id)
            & (seen.arrived <= new.arrived)
        )
        frontiers.append(
            materialize(new.join(seen, is_dominated, "left_anti"), "reached")
        )
    return (
        reduce(DataFrame.union, frontiers)
        .groupBy("fl_date", "airport_id")
        .agg(
            F.min("step").alias("min_legs"),
            minutes_clock(F.min("arrived")).alias("earliest_arr_time"),
        )
    )
