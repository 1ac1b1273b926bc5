"""User engagement metrics: active users, placements per user, session length and retention."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    format_string,
    lead,
    lit,
    sequence,
    try_divide,
    when,
)

from wakeline.canvas.layout import filter_timestamped
from wakeline.canvas.palette import default_palette
from wakeline.canvas.popularity import color_ranking
from wakeline.canvas.sessions import SESSION_GAP_SECONDS
from wakeline.functions.numbers import or_zero
from wakeline.functions.times import HOUR, timestamp_ntz_lit, period_index, period_start
from wakeline.operators.quantiles import (
    build_histogram,
    nearest_quantile_agg,
    nearest_quantiles,
)
from wakeline.operators.ranges import (
    TimeRange,
    with_range_bounds,
    prune_day_partitions,
    tag_ranges,
)
from wakeline.operators.timeline import sessionize

ACTIVITY_QUANTILES = {"p50": 0.5, "p75": 0.75, "p90": 0.9, "p99": 0.99}
TOP_COLORS = 3


def first_seen(placements: DataFrame) -> DataFrame:
    """Return ``(user_id, first_at)`` for every user with a timestamped placement."""
    return (
        filter_timestamped(placements)
        .groupBy("user_id")
        .agg(F.min("placed_at").alias("first_at"))
    )


def first_time_users(placements: DataFrame, ranges: Sequence[TimeRange]) -> DataFrame:
    """Count the users whose first-ever placement falls in each range.

    Earlier placements must be scanned to exclude returning users. Placements after the last range can be skipped.
    """
    scan_range = TimeRange(datetime.min, max(time_range.end for time_range in ranges))
    history = prune_day_partitions(placements, "placed_at", [scan_range]).filter(
        col("placed_at") <= timestamp_ntz_lit(scan_range.end)
    )
    counts = (
        tag_ranges(first_seen(history), "first_at", ranges).groupBy("range_id").count()
    )
    return with_range_bounds(counts, ranges).select(
        "range_start", or_zero("count").alias("users")
    )


def activity_percentiles(
    placements: DataFrame,
    ranges: Sequence[TimeRange],
    quantiles: Mapping[str, float] = ACTIVITY_QUANTILES,
) -> DataFrame:
    """Compute exact percentiles of placements per active user for each range, without interpolation."""
    user_counts = (
        tag_ranges(placements, "placed_at", ranges)
        .groupBy("range_id", "user_id")
        .count()
    )
    report = with_range_bounds(
        nearest_quantiles(user_counts, "count", quantiles, ["range_id"], "users"),
        ranges,
    )
    return report.select("range_start", or_zero("users").alias("users"), *quantiles)


def avg_session_length(
    placements: DataFrame,
    ranges: Sequence[TimeRange],
    max_gap: int = SESSION_GAP_SECONDS,
) -> DataFrame:
    """Compute the session count and mean length per range, for users with at least two placements in that range.

    ``avg_seconds`` includes the inactivity gap preceding each session; ``avg_active_seconds`` excludes it.
    """
    session_count = F.sum("sessions")
    session_stats = (
        _aggregate_user_activity(placements, ranges, max_gap)
        .groupBy("range_id")
        .agg(
            session_count.alias("sessions"),
            try_divide(F.sum("seconds"), session_count).alias("avg_seconds"),
            try_divide(F.sum("active_seconds"), session_count).alias(
                "avg_active_seconds"
            ),
        )
    )
    return with_range_bounds(session_stats, ranges).select(
        "range_start",
        or_zero("sessions").alias("sessions"),
        "avg_seconds",
        "avg_active_seconds",
    )


def engagement_report(
    placements: DataFrame,
    palette: DataFrame,
    time_range: TimeRange,
    max_gap: int = SESSION_GAP_SECONDS,
) -> DataFrame:
    """Return top colours, mean session length, activity percentiles and new users as ``(metric, label, value)``."""
    top_colors = (
        color_ranking(placements, palette, [time_range])
        .filter(col("position") <= TOP_COLORS)
        .select(
            format_string("color_%d", "position").alias("metric"),
            col("color_name").alias("label"),
            col("users").cast("double").alias("value"),
        )
    )
    # Aggregate session totals with the placements-per-user histogram to compute both in one pass.
    session_totals = [F.sum(name).alias(name) for name in ("sessions", "seconds")]
    activity = build_histogram(
        _aggregate_user_activity(placements, [time_range], max_gap),
        "events",
        extra=session_totals,
    ).agg(
        try_divide(F.sum("seconds"), F.sum("sessions")).alias("avg_session_seconds"),
        *(
            nearest_quantile_agg(q).alias(name)
            for name, q in ACTIVITY_QUANTILES.items()
        ),
    )
    new_users = first_time_users(placements, [time_range]).select(
        lit("first_time_users"), "users"
    )
    metrics = activity.unpivot([], None, "metric", "value").union(new_users)
    return top_colors.unionByName(metrics, allowMissingColumns=True)


def engagement_report_of_table(
    spark: SparkSession,
    table_path: str,
    start: str,
    end: str,
    palette_path: str | None = None,
) -> DataFrame:
    """Build the engagement report for an ingested Parquet table between two exclusive ``YYYY-MM-DD HH`` bounds.

    ``palette_path`` points to a Parquet table of colour names. If omitted, the built-in palette is used.
    """
    time_range = TimeRange.parse(start, end)
    palette = (
        spark.read.parquet(str(palette_path))
        if palette_path
        else default_palette(spark)
    )
    return engagement_report(spark.read.parquet(str(table_path)), palette, time_range)


def hourly_engagement(placements: DataFrame) -> DataFrame:
    """Count placements and active, new and cumulative users per hour, including hours with no activity."""
    hour_window = Window.orderBy("hour")
    hourly_stats = (
        _get_active_user_hours(placements)
        .groupBy("hour")
        .agg(
            F.sum("placements").alias("placements"),
            count("*").alias("active_users"),
            count_if(col("hour") == col("first_hour")).alias("new_users"),
        )
        .withColumns(
            {
                "users_so_far": F.sum("new_users").over(hour_window),
                "next": lead("hour").over(hour_window),
            }
        )
        .withColumn(
            "shown", explode(sequence("hour", coalesce(col("next") - 1, "hour")))
        )
    )
    hourly_counts = [
        when(col("shown") == col("hour"), col(name)).otherwise(0).alias(name)
        for name in ("placements", "active_users", "new_users")
    ]
    return hourly_stats.select(
        period_start("shown", HOUR).alias("hour_start"), *hourly_counts, "users_so_far"
    )


def cohort_retention(placements: DataFrame) -> DataFrame:
    """Compute hourly retention for user cohorts defined by the hour of their first placement."""
    cohort_size = F.max("users").over(Window.partitionBy("first_hour"))
    return (
        _get_active_user_hours(placements)
        .groupBy("first_hour", "hour")
        .agg(count("*").alias("users"))
        .select(
            period_start("first_hour", HOUR).alias("cohort_hour"),
            (col("hour") - col("first_hour")).cast("int").alias("hours_later"),
            "users",
            (col("users") / cohort_size).alias("retention"),
        )
    )


def _aggregate_user_activity(
    placements: DataFrame, ranges: Sequence[TimeRange], max_gap: int
) -> DataFrame:
    """Aggregate placements, sessions and duration per range and user. A user with one placement has no sessions.

    Each gap over ``max_gap`` starts a new session, so summing over gaps avoids building individual sessions.
    """
    gap_totals = {
        "seconds": lambda gap: gap,
        "active_seconds": lambda gap: when(gap <= max_gap, gap).otherwise(0),
        "pauses": lambda gap: (gap > max_gap).cast("int"),
    }
    placements_in_range = tag_ranges(placements, "placed_at", ranges)
    user_activity = sessionize(
        placements_in_range, ["user_id", "range_id"], "placed_at", None, gap_totals
    )
    return user_activity.withColumn(
        "sessions", when(col("events") >= 2, col("pauses") + 1).otherwise(0)
    )


def _get_active_user_hours(placements: DataFrame) -> DataFrame:
    """Return one row per user and active hour, with the user's first active hour.

    Each user has at most 24 rows per day, which limits skew from hot keys.
    """
    return (
        filter_timestamped(placements)
        .groupBy("user_id", period_index("placed_at", HOUR).alias("hour"))
        .agg(count("*").alias("placements"))
        .withColumn("first_hour", F.min("hour").over(Window.partitionBy("user_id")))
    )
