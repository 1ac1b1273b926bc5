"""Spatial canvas analyses: stage openings, heatmaps, contested cells and moderator rectangles."""

from collections.abc import Sequence
from math import gcd

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    lit,
    sequence,
    split,
    struct,
    try_divide,
    when,
)

from wakeline.canvas.layout import (
    CELL_COLUMNS,
    cell_index,
    is_on_canvas,
    filter_valid_pixels,
    cell_stage,
    filter_timestamped,
)
from wakeline.functions.numbers import (
    count_distinct_with_null,
    null_as_false,
    int_div,
    total,
)
from wakeline.functions.pixels import is_rectangle
from wakeline.functions.times import (
    HOUR,
    MINUTE,
    period_index,
    add_seconds,
    seconds_between,
)
from wakeline.operators.modes import most_frequent
from wakeline.operators.quantiles import build_histogram, interpolated_quantile_agg
from wakeline.operators.ranking import top_k
from wakeline.operators.sequences import Sequencer
from wakeline.operators.skew import HotKeys, join_salted
from wakeline.sources.scratch import materialize

TILE_SIZES = (10, 100, 1000)
_RECTANGLE_TILE = 64


def get_opening_placements(placements: DataFrame, minutes: int) -> DataFrame:
    """Return placements within ``minutes`` of their stage's first placement, adding ``stage`` and ``opened_at``."""
    with_stage = (
        filter_timestamped(placements)
        .filter(is_on_canvas())
        .withColumn("stage", cell_stage())
    )
    opening_times = with_stage.groupBy("stage").agg(
        F.min("placed_at").alias("opened_at")
    )
    joined = with_stage.join(broadcast(opening_times), "stage")
    return joined.filter(col("placed_at") <= add_seconds("opened_at", minutes * MINUTE))


def stage_openings(placements: DataFrame, minutes: int = 10) -> DataFrame:
    """Return each stage's observed opening time, with placement, user and cell counts for its first ``minutes``."""
    return (
        get_opening_placements(placements, minutes)
        .groupBy("stage", "opened_at")
        .agg(
            count("*").alias("rush_placements"),
            count_distinct_with_null("user_id").alias("rush_users"),
            count_distinct(cell_index()).alias("rush_cells"),
        )
    )


def activity_heatmap(
    placements: DataFrame, tile_sizes: Sequence[int] = TILE_SIZES
) -> DataFrame:
    """Return the placement count, distinct user count and most frequent colour per square tile at each zoom level.

    Placements are pre-aggregated on the finest grid, then rolled up to coarser tiles.
    """
    base_tile_size = gcd(*tile_sizes)
    tile_keys = ["tile_size", "tile_x", "tile_y"]
    tile_origin = [
        (int_div(axis, base_tile_size) * base_tile_size).alias(axis)
        for axis in CELL_COLUMNS
    ]

    def count_tile_values(column: str) -> DataFrame:
        return (
            placements.filter(is_on_canvas())
            .groupBy(*tile_origin, column)
            .count()
            .withColumn("tile_size", explode(lit(sorted(set(tile_sizes)))))
            .withColumns(
                {
                    f"tile_{axis}": int_div(axis, col("tile_size")).cast("int")
                    for axis in CELL_COLUMNS
                }
            )
            .groupBy(*tile_keys, column)
            .agg(F.sum("count").alias("count"))
        )

    user_counts = (
        count_tile_values("user_id").groupBy(*tile_keys).agg(count("*").alias("users"))
    )
    color_stats = (
        count_tile_values("pixel_color")
        .groupBy(*tile_keys)
        .agg(
            F.sum("count").alias("placements"),
            most_frequent("pixel_color", "count").alias("top_color"),
        )
    )
    return color_stats.join(user_counts, tile_keys).select(
        *tile_keys, "placements", "users", "top_color"
    )


def pixel_lifetimes(placements: DataFrame) -> DataFrame:
    """Return overwritten and surviving pixel counts per colour, with the mean and median time until overwrite.

    Placements with the same cell and timestamp are deduplicated, keeping the greatest colour value.
    """
    lifetime = seconds_between("previous.placed_at", "placed_at")
    is_same_timestamp = col("previous.placed_at") == col("placed_at")

    def make_event(color_col: str, seconds: Column, count_delta: Column) -> Column:
        return struct(
            col(color_col).alias("pixel_color"),
            seconds.alias("lifetime"),
            count_delta.alias("births"),
        )

    # Each placement emits two events. The first increments its own colour's count. The second records the previous
    # pixel's lifetime or, if the two share a timestamp, retracts the previous pixel's count.
    events = array(
        make_event("pixel_color", lit(None).cast("long"), col("weight")),
        make_event(
            "previous.pixel_color",
            when(~is_same_timestamp, lifetime),
            when(is_same_timestamp, -col("weight")),
        ),
    )
    lifetime_events = (
        _with_previous_pixel(placements)
        .select(inline(events))
        .dropna(subset="pixel_color")
    )
    overwritten_count = total("frequency")
    return (
        build_histogram(
            lifetime_events,
            "lifetime",
            ["pixel_color"],
            extra=[F.sum("births").alias("births")],
        )
        .groupBy("pixel_color")
        .agg(
            overwritten_count.alias("overwritten"),
            (total("births") - overwritten_count).alias("surviving"),
            try_divide(F.sum(col("value") * col("frequency")), overwritten_count).alias(
                "mean_seconds"
            ),
            interpolated_quantile_agg(0.5).alias("median_seconds"),
        )
        .filter(col("overwritten") + col("surviving") > 0)
    )


def contested_cells(placements: DataFrame, top: int = 100) -> DataFrame:
    """Return the cells with the most colour changes. Distinct users are counted for these cells only."""
    color_changes = count_if(col("pixel_color") != col("previous.pixel_color"))
    cell_stats = (
        _with_previous_pixel(placements)
        .groupBy(*CELL_COLUMNS)
        .agg(color_changes.alias("flips"), F.sum("weight").alias("placements"))
    )
    top_cells = top_k(cell_stats.filter(col("flips") > 0), "flips", CELL_COLUMNS, top)
    return (
        filter_timestamped(filter_valid_pixels(placements))
        .join(broadcast(top_cells), list(CELL_COLUMNS))
        .groupBy("position", *CELL_COLUMNS, "flips", "placements")
        .agg(count_distinct_with_null("user_id").alias("users"))
    )


def rectangle_overwrites(
    placements: DataFrame, seconds_before: int = HOUR
) -> DataFrame:
    """Count placements, users and cells inside each moderator rectangle over a ``seconds_before`` lookback window.

    Rectangles are exploded to one row per overlapping tile and period, which turns the range join into an equi-join.
    """
    rectangle_keys = ["painted_at", "rectangle"]
    corners = {
        name: split("coordinate", ",")[i].cast("int")
        for i, name in enumerate(("x1", "y1", "x2", "y2"))
    }
    distinct_rectangles = (
        filter_timestamped(placements)
        .filter(is_rectangle("coordinate"))
        .select("placed_at", "coordinate")
        .distinct()
    )
    rectangles = materialize(
        distinct_rectangles.withColumns(corners).toDF(*rectangle_keys, *corners),
        "rectangles",
    )

    rectangle_tiles = rectangles.filter(
        (col("x1") <= col("x2")) & (col("y1") <= col("y2"))
    )
    for axis in CELL_COLUMNS:
        tiles = sequence(
            int_div(f"{axis}1", _RECTANGLE_TILE), int_div(f"{axis}2", _RECTANGLE_TILE)
        )
        rectangle_tiles = rectangle_tiles.withColumn(f"tile_{axis}", explode(tiles))
    period = period_index("painted_at", seconds_before)
    rectangle_tiles = materialize(
        rectangle_tiles.withColumn("period", explode(array(period - 1, period))),
        "rectangle_reach",
    )

    pixels = placements.dropna(subset=["placed_at", *CELL_COLUMNS]).withColumns(
        {"period": period_index("placed_at", seconds_before)}
        | {f"tile_{axis}": int_div(axis, _RECTANGLE_TILE) for axis in CELL_COLUMNS}
    )
    join_keys = ["period", "tile_x", "tile_y"]
    overwrite_counts = (
        join_salted(pixels, rectangle_tiles, join_keys, HotKeys.find(pixels, join_keys))
        .filter(~null_as_false(is_rectangle("coordinate")))
        .filter(
            col("x").between(col("x1"), col("x2"))
            & col("y").between(col("y1"), col("y2"))
        )
        .filter(col("placed_at") < col("painted_at"))
        .filter(col("placed_at") >= add_seconds("painted_at", -seconds_before))
        .groupBy(*rectangle_keys)
        .agg(
            count("*").alias("placements"),
            count_distinct_with_null("user_id").alias("users"),
            count_distinct(*CELL_COLUMNS).alias("cells"),
        )
    )
    report = (
        rectangles.select(*rectangle_keys)
        .join(overwrite_counts, rectangle_keys, "left")
        .fillna(0)
    )
    return report.withColumnsRenamed(
        {"painted_at": "placed_at", "rectangle": "coordinate"}
    )


def _with_previous_pixel(placements: DataFrame) -> DataFrame:
    """Pair each timestamped pixel with the previous one in its cell, ordered by timestamp and then colour."""
    sequencer = Sequencer(
        CELL_COLUMNS, ["placed_at", "pixel_color"], period_index("placed_at", MINUTE)
    )
    return sequencer.tuned_to(placements.filter(is_on_canvas())).pairs(
        filter_timestamped(filter_valid_pixels(placements))
    )
