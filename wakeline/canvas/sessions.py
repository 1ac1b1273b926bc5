"""Sessionize user placements with a 15-minute inactivity timeout."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    inline,
    lead,
    lit,
    sequence,
    struct,
    when,
)

from wakeline.canvas.layout import filter_timestamped
from wakeline.functions.times import MINUTE, period_index, period_start, seconds_between
from wakeline.operators.sequences import Sequencer
from wakeline.operators.timeline import sessionize

SESSION_GAP_SECONDS = 900


def event_gaps(placements: DataFrame) -> DataFrame:
    """Return the sequence number and preceding gap in whole seconds for users with multiple timestamped placements."""
    sequencer = Sequencer(
        ["user_id"], ["placed_at"], period_index("placed_at", MINUTE)
    ).tuned_to(placements)
    numbered = sequencer.numbered(filter_timestamped(placements))
    return numbered.filter(col("key_rows") >= 2).select(
        "user_id",
        col("position").alias("seq"),
        "placed_at",
        seconds_between("previous.placed_at", "placed_at").alias("gap_seconds"),
    )


def user_sessions(
    placements: DataFrame, max_gap: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Return one row per session, numbered from 1 for each user.

    ``active_seconds`` sums the gaps within the session, and ``opening_gap`` is the inactivity gap before it.
    """
    return sessionize(placements, ["user_id"], "placed_at", max_gap).withColumnRenamed(
        "run", "session_id"
    )


def concurrent_sessions(
    placements: DataFrame, max_gap: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Count open and newly started sessions for each clock minute with at least one open session.

    Each session emits a +1 delta at its first minute and a -1 delta after its last. Deltas are pre-aggregated
    per minute, so the running sum processes at most 1,440 rows per day.
    """

    def make_delta(minute: Column, amount: int) -> Column:
        return struct(minute.alias("minute"), lit(amount).alias("change"))

    deltas = array(
        make_delta(period_index("started_at", MINUTE), 1),
        make_delta(period_index("ended_at", MINUTE) + 1, -1),
    )
    window = Window.orderBy("minute")
    running_counts = (
        sessionize(placements, ["user_id"], "placed_at", max_gap, {})
        .select(inline(deltas))
        .groupBy("minute")
        .agg(F.sum("change").alias("net"), count_if(col("change") > 0).alias("started"))
        .withColumns(
            {
                "open_sessions": F.sum("net").over(window),
                "until": lead("minute").over(window),
            }
        )
        .filter(col("open_sessions") > 0)
    )
    return running_counts.withColumn(
        "covered", explode(sequence("minute", col("until") - 1))
    ).select(
        period_start("covered", MINUTE).alias("minute_start"),
        "open_sessions",
        when(col("covered") == col("minute"), col("started"))
        .otherwise(0)
        .alias("started_sessions"),
    )
