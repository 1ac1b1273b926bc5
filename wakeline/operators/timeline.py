"""Sessions, streaks and gap totals for timestamped events, without sending all of a hot key's events to one task.

A gap is the time between two consecutive events of a key, truncated to whole seconds. The operators work on
*spans*: rows with ``started_at``, ``ended_at`` and any number of additive metrics, such as ``events``.

Events of non-hot keys are shuffled once and compared with the previous event. Hot keys are processed in three steps:

1. Events in the same clock second have a gap of 0, so they are aggregated map-side into one span.
2. Spans are merged within one-hour slices. A slice has at most 3,600 spans, regardless of skew.
3. The few remaining spans of each slice are merged across slices.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    lag,
    lit,
    sequence,
    when,
)

from wakeline.functions.numbers import null_as_false, total
from wakeline.functions.times import HOUR, SECOND, period_index, seconds_between
from wakeline.operators.skew import HotKeys, join_salted

GapTotals = Mapping[str, Callable[[Column], Column]]
"""Metrics summed over the gaps in a span. Maps each column name to a function that gives one gap's contribution."""

ACTIVE_SECONDS: GapTotals = {"active_seconds": lambda gap: gap}


def build_second_spans(
    events: DataFrame, keys: Sequence[str], time_col: str, gap_totals: GapTotals
) -> DataFrame:
    """Aggregate events into one span per key and clock second, dropping events with a null timestamp."""
    gap_count = count("*") - 1
    return (
        events.filter(col(time_col).isNotNull())
        .groupBy(*keys, period_index(time_col, SECOND).alias("_second"))
        .agg(
            F.min(time_col).alias("started_at"),
            F.max(time_col).alias("ended_at"),
            count("*").alias("events"),
            *(
                (gap_count * gap_fn(lit(0))).alias(name)
                for name, gap_fn in gap_totals.items()
            ),
        )
        .drop("_second")
    )


def merge_spans(
    spans: DataFrame,
    keys: Sequence[str],
    max_gap: int | None,
    gap_totals: GapTotals,
    may_overlap: bool = False,
) -> DataFrame:
    """Merge each key's spans that are at most ``max_gap`` seconds apart, or all of them if it is ``None``.

    All other columns are summed, and those in ``gap_totals`` also include the gaps between the merged spans. The
    result adds ``run``, the 1-based span number within the key, and ``opening_gap``, the gap before each span.
    """
    metric_cols = [
        name for name in spans.columns if name not in (*keys, "started_at", "ended_at")
    ]
    key_window = Window.partitionBy(*keys).orderBy("started_at", "ended_at")
    preceding_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
    previous_end = (
        F.max("ended_at").over(preceding_window)
        if may_overlap
        else lag("ended_at").over(key_window)
    )
    gap = col("_gap")
    continues_run = (
        gap.isNotNull() if max_gap is None else null_as_false(gap <= max_gap)
    )
    run_number = (
        lit(1).cast("long")
        if max_gap is None
        else count_if(~continues_run).over(key_window)
    )

    def sum_metric(name: str) -> Column:
        return (
            F.sum(name) + total(gap_totals[name](gap), where=continues_run)
            if name in gap_totals
            else F.sum(name)
        )

    return (
        spans.withColumn("_gap", seconds_between(previous_end, "started_at"))
        .withColumn("run", run_number)
        .groupBy(*keys, "run")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            *(sum_metric(name).alias(name) for name in metric_cols),
            F.max(when(~continues_run, gap)).alias("opening_gap"),
        )
    )


def merge_spans_within_slices(
    second_spans: DataFrame,
    keys: Sequence[str],
    max_gap: int | None,
    gap_totals: GapTotals,
    slice_seconds: int = HOUR,
) -> DataFrame:
    """Merge one-second spans without crossing time slice boundaries."""
    sliced_spans = second_spans.withColumn(
        "_slice", period_index("started_at", slice_seconds)
    )
    return merge_spans(sliced_spans, [*keys, "_slice"], max_gap, gap_totals).drop(
        "_slice", "run", "opening_gap"
    )


def sessionize(
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    max_gap: int | None,
    gap_totals: GapTotals = ACTIVE_SECONDS,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Return one row per session: a maximal run of a key's events in which no gap exceeds ``max_gap``.

    Output columns are the keys, ``run``, ``started_at``, ``ended_at``, ``events``, the gap totals and ``opening_gap``.
    With ``max_gap=None``, all of a key's events form one session. If omitted, ``hot_keys`` is computed eagerly.
    """
    hot_keys = hot_keys or HotKeys.find(events, keys)
    timestamped_df = events.select(*keys, time_col).filter(col(time_col).isNotNull())
    bounds = col(time_col).alias("started_at"), col(time_col).alias("ended_at")
    zero_totals = [
        (lit(0).cast("long") * gap_fn(lit(0))).alias(name)
        for name, gap_fn in gap_totals.items()
    ]
    # Add the span columns after the shuffle to keep the shuffled rows narrow.
    event_spans = (
        timestamped_df.filter(~hot_keys.matches())
        .repartition(*keys)
        .select(*keys, *bounds, lit(1).alias("events"), *zero_totals)
    )
    non_hot_sessions = merge_spans(event_spans, keys, max_gap, gap_totals)
    if not hot_keys.rows:
        return non_hot_sessions
    hot_spans = build_second_spans(
        timestamped_df.filter(hot_keys.matches()), keys, time_col, gap_totals
    )
    return non_hot_sessions.union(
        merge_spans(
            merge_spans_within_slices(hot_spans, keys, max_gap, gap_totals),
            keys,
            max_gap,
            gap_totals,
        )
    )


def label_runs(
    events: DataFrame, keys: Sequence[str], time_col: str, max_gap: int
) -> DataFrame:
    """Add the session number, ``run``, to each event, dropping events with a null timestamp.

    A key's events in the same period of ``max_gap + 1`` seconds always belong to the same session, so events
    can be matched to sessions with an equi-join on that period.
    """
    periods = sequence(
        period_index("started_at", max_gap + 1), period_index("ended_at", max_gap + 1)
    )
    hot_keys = HotKeys.find(events, keys)
    run_periods = sessionize(events, keys, time_col, max_gap, {}, hot_keys).select(
        *keys, "run", explode(periods).alias("_period")
    )
    events_with_period = events.dropna(subset=time_col).withColumn(
        "_period", period_index(time_col, max_gap + 1)
    )
    return join_salted(
        events_with_period, run_periods, [*keys, "_period"], hot_keys
    ).drop("_period")
