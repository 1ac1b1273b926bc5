"""Estimate the propagated delay an airline would save by scheduling more ground time at one airport.

A leg's saving is the previous leg's saving plus its own buffer, if any, capped at its inherited delay. This recurrence
unrolls to a cumulative sum of buffers plus a running minimum, so it can be computed with window functions. A leg with
no inherited delay resets the saving to zero, so each plan is simulated only on the delay chains that it affects. Long
chains are split into chunks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    max_by,
    sequence,
    sha2,
    struct,
    to_json,
    unhex,
    when,
)

from wakeline.flights.legs import LATE_MINUTES, is_completed, with_date
from wakeline.flights.rotations import AIRCRAFT_KEY
from wakeline.functions.numbers import int_div, or_zero, total
from wakeline.operators.sequences import Sequencer
from wakeline.operators.skew import HotKeys, spread
from wakeline.sources.scratch import materialize

BUFFER_MINUTES = (15, 30, 60)
LEGS_PER_CHUNK = 1000

_PLACE = ["op_unique_carrier", "airport_id"]
_PLAN = [*_PLACE, "buffer_minutes"]
_CHAIN = [*AIRCRAFT_KEY, "chain"]
_CHUNK = [*_CHAIN, "chunk"]
_SO_FAR = (Window.unboundedPreceding, Window.currentRow)


def buffer_savings(
    raw: DataFrame, buffer_minutes: Sequence[int] = BUFFER_MINUTES
) -> DataFrame:
    """Return the number of buffered legs and the total delay saved for each carrier, origin and buffer size.

    Each plan is evaluated independently. ``downstream_minutes`` is the delay saved on unbuffered legs, and
    ``rescued_legs`` counts legs that no longer depart late. Records are deduplicated, and legs without a tail number
    inherit no delay.
    """
    delay_cols = [
        greatest(f"{prefix}_delay", lit(0.0)).alias(f"{prefix}_delay")
        for prefix in ("dep", "arr")
    ]
    legs = with_date(_with_record_hash(raw.filter(is_completed()))).withColumnRenamed(
        "origin_airport_id", "airport_id"
    )
    legs = legs.select(
        *AIRCRAFT_KEY,
        "fl_date",
        "crs_dep_time",
        *reversed(_PLACE),
        *delay_cols,
        "digest",
    )
    legs = materialize(legs.distinct().drop("digest"), "distinct_legs")
    choices = explode(lit(sorted(set(buffer_minutes))))
    is_rescued = (col("dep_delay") > LATE_MINUTES) & (
        col("dep_delay") - col("saving") <= LATE_MINUTES
    )
    savings = (
        _compute_leg_savings(_build_delay_chains(legs), choices)
        .groupBy(*_PLAN)
        .agg(
            F.sum("saving").alias("saved_minutes"),
            total("saving", where=~col("buffered")).alias("downstream_minutes"),
            count_if(is_rescued).alias("rescued_legs"),
        )
    )
    plans = (
        legs.groupBy(*_PLACE)
        .agg(count("*").alias("buffered_legs"))
        .withColumn("buffer_minutes", choices)
    )
    return plans.join(savings, _PLAN, "left").fillna(0)


def _with_record_hash(raw: DataFrame) -> DataFrame:
    """Add a SHA-256 hash of the full record, so that rows can be deduplicated without shuffling every column.

    To match direct row comparison, strings are hashed as raw bytes and -0.0 is normalised to 0.0.
    """
    string_cols = {
        name: col(name).cast("binary")
        for name, dtype in raw.dtypes
        if dtype == "string"
    }
    double_cols = {
        name: col(name) + 0.0 for name, dtype in raw.dtypes if dtype == "double"
    }
    fields = {name: col(name) for name in raw.columns} | string_cols | double_cols
    record = struct(*(value.alias(name) for name, value in fields.items()))
    return raw.withColumn("digest", unhex(sha2(to_json(record), 256)))


def _build_delay_chains(legs: DataFrame) -> DataFrame:
    """Assign each leg with an ``inherited`` delay to a chain and a chunk.

    The ``chain`` ID is the ``position`` of the leg immediately before the chain.
    """
    aircraft_legs = legs.dropna(subset=AIRCRAFT_KEY)
    hot_keys = HotKeys.find(aircraft_legs, AIRCRAFT_KEY)
    inherited_delay = least(
        "dep_delay", or_zero("previous.dep_delay"), or_zero("previous.arr_delay")
    )
    numbered_legs = (
        Sequencer(
            AIRCRAFT_KEY,
            aircraft_legs.drop(*AIRCRAFT_KEY).columns,
            col("fl_date"),
            hot_keys,
        )
        .numbered(aircraft_legs)
        .select(
            *AIRCRAFT_KEY,
            "position",
            *_PLACE,
            "dep_delay",
            inherited_delay.alias("inherited"),
        )
        .withColumn("chain", when(col("inherited") == 0, col("position")))
    )
    position_sequencer = Sequencer(
        AIRCRAFT_KEY, ["position"], int_div("position", LEGS_PER_CHUNK), hot_keys
    )
    # A leg that departs on time neither inherits nor propagates a delay.
    delayed_legs = materialize(numbered_legs, "numbered_legs").filter(
        col("dep_delay") > 0
    )
    chained_legs = position_sequencer.fill_forward(delayed_legs, "chain").filter(
        col("inherited") > 0
    )
    chunk_index = int_div(col("position") - col("chain"), LEGS_PER_CHUNK)
    return materialize(chained_legs.withColumn("chunk", chunk_index), "chains")


def _compute_leg_savings(chains: DataFrame, choices: Column) -> DataFrame:
    """Compute each leg's ``saving`` and ``buffered`` flag for every plan that buffers a leg in its chain."""
    first_chunks = chains.filter(col("chunk") == 0)
    simulated_legs = _simulate_buffer_plans(
        first_chunks, first_chunks.select(*_CHUNK, *_PLACE).distinct(), choices
    ).withColumn("brought", lit(0.0))
    if not chains.filter(col("chunk") > 0).isEmpty():
        simulated_legs = simulated_legs.unionByName(
            _simulate_later_chunks(chains, choices)
        )
    return simulated_legs.withColumn(
        "saving", least(or_zero("brought") + col("added"), "ceiling")
    )


def _simulate_later_chunks(chains: DataFrame, choices: Column) -> DataFrame:
    """Simulate plans beyond each chain's first chunk. ``brought`` is the saving carried over from earlier chunks."""
    is_later_chunk = col("chunk") > 0
    last_chunks = (
        chains.filter(is_later_chunk).groupBy(*_CHAIN).agg(F.max("chunk").alias("last"))
    )
    chunk_ranges = (
        chains.groupBy(*_CHAIN, *_PLACE)
        .agg(F.min("chunk").alias("first"))
        .join(last_chunks, _CHAIN)
    )
    plans = chunk_ranges.select(
        *_CHAIN, *_PLACE, explode(sequence("first", "last")).alias("chunk")
    )
    simulated_legs = _simulate_buffer_plans(chains, plans, choices)
    chunk_plan_key = [*_CHUNK, *_PLAN]
    chunk_summaries = simulated_legs.groupBy(*chunk_plan_key).agg(
        F.max("added").alias("step"), max_by("ceiling", "position").alias("limit")
    )
    cumulative = _compose_capped_additions(
        chunk_summaries,
        col("step"),
        col("limit"),
        Window.partitionBy(*_CHAIN, *_PLAN).orderBy("chunk"),
    )
    carryover = cumulative.withColumns(
        {"chunk": col("chunk") + 1, "brought": least("added", "ceiling")}
    )
    return simulated_legs.filter(is_later_chunk).join(
        carryover.select(*chunk_plan_key, "brought"), chunk_plan_key, "left"
    )


def _simulate_buffer_plans(
    chains: DataFrame, plans: DataFrame, choices: Column
) -> DataFrame:
    """Join each leg to its chunk's ``plans`` and compute the cumulative buffer and savings cap within that chunk."""
    leg_plans = (
        spread(chains.withColumn("place", struct(*_PLACE)).drop(*_PLACE), *_CHUNK)
        .join(plans, _CHUNK)
        .withColumn("buffered", col("place") == struct(*_PLACE))
        .withColumn("buffer_minutes", choices)
    )
    applied_buffer = when(col("buffered"), col("buffer_minutes")).otherwise(0)
    return _compose_capped_additions(
        leg_plans,
        applied_buffer,
        col("inherited"),
        Window.partitionBy(*_CHUNK, *_PLAN).orderBy("position"),
    )


def _compose_capped_additions(
    steps: DataFrame, increment: Column, limit: Column, window: WindowSpec
) -> DataFrame:
    """Compose capped additions cumulatively over an ordered window.

    Each step maps ``s`` to ``min(s + increment, limit)``. Together, the steps up to and including the current row map
    ``s`` to ``min(s + added, ceiling)``.
    """
    running_window = window.rowsBetween(*_SO_FAR)
    running_totals = steps.withColumn("added", F.sum(increment).over(running_window))
    return running_totals.withColumn(
        "ceiling", col("added") + F.min(limit - col("added")).over(running_window)
    )
