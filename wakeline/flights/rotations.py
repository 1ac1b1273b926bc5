"""Aircraft rotations: the ordered sequence of legs flown by each aircraft.

Legs are ordered by date and actual local departure time. The previous leg is the preceding row in that order,
regardless of overnight gaps, dropped legs or where it landed. Legs with a null tail number are treated as one
aircraft, which may be the most skewed key, so long sequences are partitioned by day.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, struct, when

from wakeline.flights.legs import ROUTE
from wakeline.functions.clocks import MINUTES_PER_DAY, clock_minutes, to_local_minutes
from wakeline.functions.numbers import or_zero, total
from wakeline.operators.sequences import Sequencer

AIRCRAFT_KEY = ("tail_num",)
# The last three columns are only tiebreakers. Legs that are still tied are interchangeable.
LEG_ORDER_COLUMNS = (
    "fl_date",
    "dep_time",
    "origin_airport_id",
    "dep_del_15",
    "arr_del_15",
)
MIN_TURN_MINUTES = 30


def make_leg_sequencer(*tiebreak_columns: str) -> Sequencer:
    """Build a sequencer that orders each aircraft's legs. Extra columns are retained and break remaining ties."""
    return Sequencer(
        AIRCRAFT_KEY, [*LEG_ORDER_COLUMNS, *tiebreak_columns], col("fl_date")
    )


def get_consecutive_legs(legs: DataFrame, *tiebreak_columns: str) -> DataFrame:
    """Return the legs that have a previous leg, stored in ``previous``. Sum ``weight`` to count them."""
    return (
        make_leg_sequencer(*tiebreak_columns)
        .tuned_to(legs)
        .pairs(legs)
        .filter(col("previous").isNotNull())
    )


def is_inbound_late() -> Column:
    """Return whether the aircraft's previous leg arrived late."""
    return col("previous.arr_del_15")


def is_inherited_delay() -> Column:
    """Return whether the previous leg arrived late and this leg departed late."""
    return is_inbound_late() & col("dep_del_15")


def is_source_delay() -> Column:
    """Return whether the previous leg arrived on time but this leg departed late."""
    return ~is_inbound_late() & col("dep_del_15")


def legs_where(condition: Column | None = None) -> Column:
    """Count the legs that match the condition, as an aggregate over :func:`get_consecutive_legs`."""
    return total("weight", where=condition)


def leg_sequence(legs: DataFrame) -> DataFrame:
    """Number each aircraft's legs, drop the first, and flag whether the previous leg arrived late and connects."""
    numbered_df = make_leg_sequencer("dest_airport_id").tuned_to(legs).numbered(legs)
    return numbered_df.filter(col("position") > 1).select(
        "tail_num",
        col("position").alias("leg_no"),
        "fl_date",
        "origin_airport_id",
        "dest_airport_id",
        col("dep_del_15").alias("dep_late"),
        col("arr_del_15").alias("arr_late"),
        is_inbound_late().alias("prev_arr_late"),
        (col("previous.dest_airport_id") == col("origin_airport_id")).alias(
            "connected"
        ),
    )


def with_inbound(legs: DataFrame) -> DataFrame:
    """Add features of the inbound leg: the aircraft's latest leg that was *scheduled* strictly earlier.

    ``inbound_origin`` and ``inbound_delay`` describe that leg. If its destination is this leg's origin,
    ``ground_minutes`` is the scheduled time between the two, and ``overrun`` is how far a minimum turnaround
    would run past the scheduled departure; it is negative when there is slack. All are null when unknown.
    No feature depends on the current leg's outcome, so they can be used for prediction without target leakage.
    """
    sched_dep = to_local_minutes("fl_date", "crs_dep_time")
    # The arrival time has no date. Use the day that puts it closest to departure plus scheduled elapsed time.
    same_day_arr = to_local_minutes("fl_date", "crs_arr_time")
    sched_arr = (
        same_day_arr
        + F.round(
            (sched_dep + or_zero("crs_elapsed_time") - same_day_arr) / MINUTES_PER_DAY
        )
        * MINUTES_PER_DAY
    )
    outcome = struct(
        coalesce("arr_delay", "dep_delay").alias("delay"),
        sched_arr.alias("due_in"),
        *ROUTE,
    )
    is_traceable = (
        col("tail_num").isNotNull() & clock_minutes("crs_dep_time").isNotNull()
    )
    scheduled_df = legs.filter(is_traceable).withColumns(
        {"due_out": sched_dep, "outcome": outcome}
    )

    sequencer = Sequencer(
        AIRCRAFT_KEY, ["due_out", "outcome"], floor(col("due_out") / MINUTES_PER_DAY)
    )
    inbound = col("earlier.outcome")
    gap_minutes = col("due_out") - inbound["due_in"]
    ground_minutes = when(
        (inbound["dest_airport_id"] == col("origin_airport_id")) & (gap_minutes >= 0),
        gap_minutes,
    )
    return (
        sequencer.tuned_to(scheduled_df)
        .with_earlier(scheduled_df)
        .select(
            *legs.columns,
            inbound["origin_airport_id"].alias("inbound_origin"),
            inbound["delay"].alias("inbound_delay"),
            ground_minutes.alias("ground_minutes"),
            (inbound["delay"] + MIN_TURN_MINUTES - ground_minutes).alias("overrun"),
        )
        .unionByName(legs.filter(~is_traceable), allowMissingColumns=True)
    )
