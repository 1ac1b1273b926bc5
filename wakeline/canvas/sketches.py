"""Approximate aggregations that use mergeable sketches to avoid shuffling every user or cell."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    pmod,
    sequence,
    spark_partition_id,
)

from wakeline.canvas.layout import filter_timestamped
from wakeline.functions.times import HOUR, truncate_time, add_seconds
from wakeline.sources.sinks import write_parquet

# HyperLogLog with 2^14 registers: at most 16 KB per sketch and a standard error below 1%.
SKETCH_BITS = 14
SPAN_HOURS = (1, 3, 6, 24)
_MERGE_GROUPS = 512


def color_reach(placements: DataFrame) -> DataFrame:
    """Estimate distinct users per colour and UTC date. Rows with a null date roll up all dates."""
    colored = filter_timestamped(placements).filter(col("pixel_color").isNotNull())
    daily = colored.groupBy(
        "pixel_color", col("placed_at").cast("date").alias("placed_on")
    ).agg(*_summary_aggregates())
    grouping_sets = [["pixel_color", "placed_on"], ["pixel_color"]]
    return daily.groupingSets(grouping_sets, "pixel_color", "placed_on").agg(
        *_merged_estimate_aggregates()
    )


def store_hourly_summaries(placements: DataFrame, path: str) -> DataFrame:
    """Write one bounded-size summary row per clock hour, which :func:`rolling_users` can merge over any window."""
    hourly = (
        filter_timestamped(placements)
        .groupBy(truncate_time("placed_at", HOUR).alias("hour_start"))
        .agg(*_summary_aggregates())
    )
    return write_parquet(hourly, path)


def rolling_users(
    summaries: DataFrame, span_hours: Sequence[int] = SPAN_HOURS
) -> DataFrame:
    """Return placement counts and estimated distinct users for rolling windows ending with each summarised hour."""
    return (
        summaries.withColumn("span_hours", explode(lit(sorted(set(span_hours)))))
        .withColumn("age", explode(sequence(lit(0), col("span_hours") - 1, lit(1))))
        .groupBy(
            add_seconds("hour_start", col("age") * HOUR).alias("hour_start"),
            "span_hours",
        )
        .agg(*_merged_estimate_aggregates(), (F.min("age") == 0).alias("summarised"))
        .filter("summarised")
        .drop("summarised")
    )


def hot_cells(placements: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return every coordinate with at least ``min_share`` of placements, and none below half that threshold.

    A single scan builds frequent-items sketches with an error below one fifth of ``min_share``. The sketches
    are merged in two stages so that no single task receives them all.
    """
    max_items_tracked = math.ceil(20 / min_share)
    max_items_reported = math.ceil(2 / min_share)
    sketch = call_function(
        "approx_top_k_accumulate", col("coordinate"), lit(max_items_tracked)
    )
    merged_sketch = call_function(
        "approx_top_k_combine", col("sketch"), lit(max_items_tracked)
    )
    return (
        placements.filter(col("coordinate").isNotNull())
        .select(
            "coordinate", pmod(spark_partition_id(), _MERGE_GROUPS).alias("merge_group")
        )
        .groupBy("merge_group")
        .agg(sketch.alias("sketch"), count("*").alias("rows"))
        # Group by a constant so empty input yields no rows; a global aggregate fails when merging zero sketches.
        .groupBy(lit(True))
        .agg(merged_sketch.alias("sketch"), F.sum("rows").alias("total"))
        .select(
            inline(
                call_function(
                    "approx_top_k_estimate", col("sketch"), lit(max_items_reported)
                )
            ),
            "total",
        )
        .toDF("coordinate", "placements", "total")
        .filter(col("placements") >= 0.75 * min_share * col("total"))
    )


def _summary_aggregates() -> list[Column]:
    """Return the summary aggregates. HLL sketches ignore nulls, so a separate flag tracks null user IDs."""
    return [
        count("*").alias("placements"),
        hll_sketch_agg("user_id", SKETCH_BITS).alias("user_sketch"),
        bool_or(col("user_id").isNull()).alias("has_null_user"),
    ]


def _merged_estimate_aggregates() -> list[Column]:
    estimated_users = hll_sketch_estimate(hll_union_agg("user_sketch")) + bool_or(
        "has_null_user"
    ).cast("int")
    return [F.sum("placements").alias("placements"), estimated_users.alias("users")]
