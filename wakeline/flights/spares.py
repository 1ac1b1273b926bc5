"""Measure whether arrival delays propagate less often when the carrier has spare aircraft available.

Counting the aircraft on the ground at a given time is a range join. This module uses a sweep line instead: each ground
interval emits +1 at its start and -1 at its end, and prefix sums give every count at once, however busy the airport is.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, least, lit, struct, when

from wakeline.flights.legs import LATE_MINUTES, ROUTE, completed_legs
from wakeline.flights.rotations import AIRCRAFT_KEY
from wakeline.flights.timing import with_utc_times
from wakeline.functions.times import DAY, MINUTE, period_index, add_seconds
from wakeline.operators.sequences import Sequencer
from wakeline.operators.totals import with_exclusive_prefix_sums
from wakeline.sources.scratch import materialize

SPARE_MINUTES = 120

_STATION_KEY = ["airport_id", "op_unique_carrier"]
_ORDER_COLUMNS = [
    "dep_utc",
    "sched_dep_utc",
    "arr_utc",
    *ROUTE,
    "op_unique_carrier",
    "arr_delay",
    "dep_del_15",
]
_COUNT_COLUMNS = ["late_in", "passed_on"]


def spare_aircraft_effect(
    raw: DataFrame, airports: DataFrame, spare_minutes: int = SPARE_MINUTES
) -> DataFrame:
    """Count late inbound aircraft and how many of them also departed late, by airport and number of ``spares``.

    A spare is another aircraft of the same carrier that is on the ground at the airport at the late aircraft's scheduled
    departure, and is not scheduled to depart for at least ``spare_minutes``. Duplicate records are counted once.
    """
    events_df = materialize(
        _build_availability_events(_get_turnarounds(raw, airports), spare_minutes),
        "ground_moments",
    )
    # Bad records can make an aircraft's ground intervals overlap, so sweep per aircraft first.
    aircraft_counts_df = with_exclusive_prefix_sums(
        events_df, [*_STATION_KEY, *AIRCRAFT_KEY], ["at"], stays=col("change")
    )
    was_spare, is_spare = (
        (open_count > 0).cast("int")
        for open_count in (col("stays"), col("stays") + col("change"))
    )
    delta_event = struct(
        (is_spare - was_spare).alias("change"), lit(None).cast("int").alias("itself")
    )
    query_event = struct(lit(0).alias("change"), is_spare.alias("itself"))
    fleet_events_df = (
        aircraft_counts_df.select(
            *_STATION_KEY,
            "at",
            *_COUNT_COLUMNS,
            inline(array(delta_event, query_event))
        )
        .filter(
            (col("change") != 0) | (col("itself").isNotNull() & (col("late_in") > 0))
        )
        .groupBy(*_STATION_KEY, "at", "itself")
        .agg(*_sum_columns("change", *_COUNT_COLUMNS))
    )
    # Nulls sort first, so delta events precede query events with the same timestamp.
    fleet_counts_df = with_exclusive_prefix_sums(
        materialize(fleet_events_df, "fleet_moments"),
        _STATION_KEY,
        ["at", "itself"],
        standing=col("change"),
    )
    return (
        fleet_counts_df.dropna(subset="itself")
        .groupBy("airport_id", (col("standing") - col("itself")).alias("spares"))
        .agg(*_sum_columns(*_COUNT_COLUMNS))
        .withColumn("rate", col("passed_on") / col("late_in"))
    )


def _get_turnarounds(raw: DataFrame, airports: DataFrame) -> DataFrame:
    """Return the legs that depart from the ``previous`` leg's destination, with ``weight`` counting identical rows."""
    legs = with_utc_times(completed_legs(raw.distinct()), airports).dropna(
        subset=[*AIRCRAFT_KEY, "arr_utc"]
    )
    legs = materialize(legs.select(*AIRCRAFT_KEY, *_ORDER_COLUMNS), "timed_legs")
    pairs_df = (
        Sequencer(AIRCRAFT_KEY, _ORDER_COLUMNS, period_index("dep_utc", DAY))
        .tuned_to(legs)
        .pairs(legs)
    )
    turnarounds_df = pairs_df.filter(
        col("previous.dest_airport_id") == col("origin_airport_id")
    )
    return turnarounds_df.withColumnRenamed("origin_airport_id", "airport_id")


def _build_availability_events(
    turnarounds_df: DataFrame, spare_minutes: int
) -> DataFrame:
    """Sum spare availability deltas (``change``) and late-inbound counts by station, aircraft and event time."""

    def make_event(
        event_time: Column,
        delta: int = 0,
        late_in: Column | int = 0,
        propagated: Column | int = 0,
    ) -> Column:
        metrics = {"change": delta, "late_in": late_in, "passed_on": propagated}
        return struct(
            event_time.alias("at"),
            *(lit(value).cast("long").alias(name) for name, value in metrics.items())
        )

    # All timestamps are whole seconds, so adding one second converts an inclusive end to an exclusive one.
    end = least("dep_utc", add_seconds("sched_dep_utc", 1 - spare_minutes * MINUTE))
    start = col("previous.arr_utc")
    weight = col("weight")
    sched_dep_event = make_event(
        col("sched_dep_utc"),
        late_in=weight,
        propagated=weight * col("dep_del_15").cast("int"),
    )
    events = array(
        when(start < end, make_event(start, 1)),
        when(start < end, make_event(end, -1)),
        when(col("previous.arr_delay") > LATE_MINUTES, sched_dep_event),
    )
    events_df = turnarounds_df.select(
        *_STATION_KEY, *AIRCRAFT_KEY, inline(events)
    ).dropna(subset="at")
    return events_df.groupBy(*_STATION_KEY, *AIRCRAFT_KEY, "at").agg(
        *_sum_columns("change", *_COUNT_COLUMNS)
    )


def _sum_columns(*names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]
