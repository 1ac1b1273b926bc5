"""Delay propagation between an aircraft's consecutive legs, and the airports where delays originate."""

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    least,
    lit,
    struct,
    try_divide,
    when,
)

from wakeline.flights.legs import ROUTE
from wakeline.flights.rates import rank_busier_half
from wakeline.flights.rotations import (
    AIRCRAFT_KEY,
    is_inbound_late,
    make_leg_sequencer,
    is_inherited_delay,
    is_source_delay,
    legs_where,
    get_consecutive_legs,
)
from wakeline.functions.clocks import clock_minutes
from wakeline.functions.numbers import null_as_false, total
from wakeline.operators.ranking import exceeds_median, rank_by_metric
from wakeline.operators.sequences import Sequencer

# An airport is a hub if it handles at least 1 / HUB_SHARE_DENOMINATOR of any one carrier's departures.
HUB_SHARE_DENOMINATOR = 10


def delay_propagation(legs: DataFrame) -> DataFrame:
    """Return one row with the share of late arrivals followed by a late departure on the aircraft's next leg."""
    counts = get_consecutive_legs(legs).agg(
        legs_where().alias("legs"),
        legs_where(is_inbound_late()).alias("prev_late"),
        legs_where(is_inherited_delay()).alias("prev_and_dep_late"),
    )
    return counts.withColumn("rate", try_divide("prev_and_dep_late", "prev_late"))


def source_delay_counts(legs: DataFrame) -> DataFrame:
    """Count legs that have a previous leg (``flights``) and their source delays (``delayed``) per origin."""
    by_origin = get_consecutive_legs(legs).groupBy(
        col("origin_airport_id").alias("airport_id")
    )
    return by_origin.agg(
        legs_where().alias("flights"), legs_where(is_source_delay()).alias("delayed")
    )


def source_delay_airports(legs: DataFrame) -> DataFrame:
    """Rank origins with above-median traffic by source delay rate (on-time inbound leg, late departure)."""
    return rank_busier_half(source_delay_counts(legs))


def source_concentration(legs: DataFrame) -> DataFrame:
    """Rank airports by source delay count, add the cumulative share, and flag those that account for the majority."""
    counts = source_delay_counts(legs).select(
        "airport_id", col("delayed").alias("source_delays")
    )
    ranked = rank_by_metric(
        counts.filter(col("source_delays") > 0), "source_delays", ["airport_id"]
    )
    running_total = F.sum("source_delays").over(Window.orderBy("position"))
    grand_total = F.sum("source_delays").over(Window.partitionBy())
    return ranked.withColumns(
        {
            "cumulative_share": running_total / grand_total,
            "in_majority": (running_total - col("source_delays")) * 2 <= grand_total,
        }
    )


def carrier_bottlenecks(legs: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each carrier's ``top_n`` airports by source delay count, with their share of the carrier's total."""
    carrier_col = "op_unique_carrier"
    counts = (
        get_consecutive_legs(legs, carrier_col)
        .groupBy(carrier_col, col("origin_airport_id").alias("airport_id"))
        .agg(
            legs_where().alias("flights"),
            legs_where(is_source_delay()).alias("source_delays"),
        )
        .filter(col("source_delays") > 0)
        .withColumn(
            "share",
            col("source_delays")
            / F.sum("source_delays").over(Window.partitionBy(carrier_col)),
        )
    )
    ranked = rank_by_metric(
        counts, "source_delays", ["airport_id"], [carrier_col]
    ).filter(col("position") <= top_n)
    return ranked.select(
        carrier_col, "position", "airport_id", "flights", "source_delays", "share"
    )


def propagation_by_airport_class(legs: DataFrame) -> DataFrame:
    """Compute the delay propagation rate for hubs, large non-hub airports and small airports.

    Hubs have spare aircraft available, so large non-hub airports might be expected to have the highest rate.
    """
    carrier_total = F.sum("count").over(Window.partitionBy("op_unique_carrier"))
    airport_class = (
        when(col("hub"), "hub").when(exceeds_median("legs"), "large").otherwise("small")
    )
    airport_classes = (
        legs.groupBy("origin_airport_id", "op_unique_carrier")
        .count()
        .withColumn("hub", col("count") * HUB_SHARE_DENOMINATOR >= carrier_total)
        .groupBy("origin_airport_id")
        .agg(F.sum("count").alias("legs"), bool_or("hub").alias("hub"))
        .withColumn("airport_class", airport_class)
    )
    delay_counts = (
        get_consecutive_legs(legs)
        .groupBy("origin_airport_id")
        .agg(
            legs_where(is_inbound_late()).alias("prev_late"),
            legs_where(is_inherited_delay()).alias("passed_on"),
        )
    )
    return (
        airport_classes.join(delay_counts, "origin_airport_id", "left")
        .groupBy("airport_class")
        .agg(
            count("*").alias("airports"),
            total("prev_late").alias("prev_late"),
            total("passed_on").alias("passed_on"),
        )
        .withColumn("rate", try_divide("passed_on", "prev_late"))
    )


def propagation_by_turnaround(
    legs: DataFrame, bin_minutes: int = 15, max_minutes: int = 180
) -> DataFrame:
    """Compute the delay propagation rate by scheduled turnaround time, for same-day, same-airport connections."""
    scheduled = legs.withColumns(
        {
            "due_out": clock_minutes("crs_dep_time"),
            "due_in": clock_minutes("crs_arr_time"),
        }
    )
    scheduled = scheduled.dropna(subset=["tail_num", "due_out", "due_in"])
    sequencer = Sequencer(
        AIRCRAFT_KEY,
        ["fl_date", "due_out", "due_in", *ROUTE, "dep_del_15", "arr_del_15"],
        col("fl_date"),
    )
    turnaround = col("due_out") - col("previous.due_in")
    return (
        sequencer.tuned_to(scheduled)
        .pairs(scheduled)
        .filter(col("fl_date") == col("previous.fl_date"))
        .filter(
            (col("origin_airport_id") == col("previous.dest_airport_id"))
            & (turnaround >= 0)
        )
        .groupBy(
            least(turnaround - turnaround % bin_minutes, lit(max_minutes)).alias(
                "ground_minutes"
            )
        )
        .agg(
            legs_where().alias("turns"),
            legs_where(is_inbound_late()).alias("late_in"),
            legs_where(is_inherited_delay()).alias("passed_on"),
        )
        .withColumn("rate", try_divide("passed_on", "late_in"))
    )


def delay_chains(legs: DataFrame) -> DataFrame:
    """Aggregate delay chains by originating airport, including their downstream legs and delay minutes.

    A late departure continues a chain if the previous leg both departed and arrived late; otherwise it starts a
    new one. The first leg is forward-filled as the chain ID, so chains can be aggregated with ``groupBy``.
    """
    is_continuation = col("continues")
    leg_sequencer = make_leg_sequencer("dep_delay").tuned_to(legs)
    chain_sequencer = replace(leg_sequencer, order=[*leg_sequencer.order, "repeat"])
    late_departures = (
        leg_sequencer.pairs(legs)
        .filter("dep_del_15")
        .withColumn(
            "continues", null_as_false(col("previous.dep_del_15") & is_inbound_late())
        )
        .withColumn("first_leg", when(~is_continuation, struct(*chain_sequencer.order)))
    )
    return (
        chain_sequencer.fill_forward(late_departures, "first_leg")
        .groupBy("tail_num", "first_leg")
        .agg(
            legs_where(~is_continuation).alias("chains"),
            legs_where(is_continuation).alias("knock_on_legs"),
            total(col("weight") * col("dep_delay"), where=is_continuation).alias(
                "knock_on_minutes"
            ),
        )
        .groupBy(col("first_leg.origin_airport_id").alias("airport_id"))
        .agg(
            F.sum("chains").alias("chains"),
            (F.max("knock_on_legs") + 1).alias("longest"),
            F.sum("knock_on_legs").alias("knock_on_legs"),
            F.sum("knock_on_minutes").alias("knock_on_minutes"),
        )
    )
