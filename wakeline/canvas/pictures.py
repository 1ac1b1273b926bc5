"""Canvas rendering: first pixels, early activity, timelapse frames and the final state."""

from collections.abc import Callable, Sequence
from datetime import timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, lit, struct

from wakeline.canvas.layout import (
    CELL_COLUMNS,
    ESTIMATED_OPENINGS,
    RED,
    SIZE,
    WHITE,
    RegionOpening,
    is_on_canvas,
    filter_valid_pixels,
    filter_timestamped,
)
from wakeline.functions.pixels import parse_color_channels
from wakeline.functions.times import HOUR, timestamp_ntz_lit, period_index, period_start
from wakeline.operators.ranking import first_row_per_key
from wakeline.operators.raster import rasterize, build_scanlines
from wakeline.sources.scratch import materialize
from wakeline.sources.sinks import write_parquet

EARLY_MINUTES = 10


def first_pixels(placements: DataFrame) -> DataFrame:
    """Return the earliest valid placement per cell. Null timestamps sort last; ties go to the lowest colour code."""
    return first_row_per_key(
        _deduplicate_by_cell_color(placements, F.min),
        CELL_COLUMNS,
        ["placed_at", "pixel_color"],
    )


def draw_first_pixels(placements: DataFrame, raster_path: str) -> DataFrame:
    """Write each cell's first colour as a dense raster with a white background, and return the painted cells."""
    cells = materialize(first_pixels(placements), "first_pixels")
    write_parquet(rasterize(cells, SIZE, SIZE, WHITE), raster_path)
    return cells.withColumns(parse_color_channels("pixel_color"))


def early_placements(
    placements: DataFrame,
    openings: Sequence[RegionOpening] = ESTIMATED_OPENINGS,
    minutes: float = EARLY_MINUTES,
) -> DataFrame:
    """Return placements made no later than ``minutes`` after a region containing their cell opened.

    There is no lower bound on the timestamp, because a region may have opened earlier than estimated.
    """
    opening_predicates = (
        (col("placed_at") <= timestamp_ntz_lit(opening.at + timedelta(minutes=minutes)))
        & (col("x") >= opening.min_x)
        & (col("y") >= opening.min_y)
        for opening in openings
    )
    return placements.filter(
        is_on_canvas() & reduce(or_, opening_predicates, lit(False))
    )


def early_cells(
    placements: DataFrame, openings: Sequence[RegionOpening], minutes: float
) -> DataFrame:
    """Count :func:`early_placements` per cell, returning ``(x, y, placements)``."""
    return (
        early_placements(placements, openings, minutes)
        .groupBy(*CELL_COLUMNS)
        .agg(count("*").alias("placements"))
    )


def draw_early_activity(
    placements: DataFrame,
    raster_path: str,
    openings: Sequence[RegionOpening] = ESTIMATED_OPENINGS,
    minutes: float = EARLY_MINUTES,
) -> DataFrame:
    """Write the :func:`early_cells` as a red-on-white raster, and return them."""
    cells = materialize(early_cells(placements, openings, minutes), "early_cells")
    write_parquet(
        rasterize(cells.withColumn("pixel_color", lit(RED)), SIZE, SIZE, WHITE),
        raster_path,
    )
    return cells


def final_canvas(placements: DataFrame) -> DataFrame:
    """Return the final canvas as one hex-encoded row per scanline, with unpainted cells in white."""
    cells = (
        _deduplicate_by_cell_color(filter_timestamped(placements), F.max)
        .groupBy(*CELL_COLUMNS)
        .agg(_latest_color())
    )
    return build_scanlines(cells, SIZE, SIZE, WHITE)


def timelapse(placements: DataFrame, frame_seconds: int = HOUR) -> DataFrame:
    """Return the cells that change between frames. Applying them in order to a white canvas rebuilds each frame.

    A frame reflects the placements strictly before ``frame_at``. Pre-aggregating to one row per cell and
    frame keeps window partitions small, even for frequently overwritten cells.
    """
    previous_color = lag("pixel_color", 1, WHITE).over(
        Window.partitionBy(*CELL_COLUMNS).orderBy("frame")
    )
    return (
        filter_timestamped(filter_valid_pixels(placements))
        .groupBy(
            *CELL_COLUMNS, (period_index("placed_at", frame_seconds) + 1).alias("frame")
        )
        .agg(_latest_color())
        .withColumn("previous_color", previous_color)
        .filter(col("pixel_color") != col("previous_color"))
        .select(
            period_start("frame", frame_seconds).alias("frame_at"),
            *CELL_COLUMNS,
            "pixel_color",
            "previous_color"
        )
    )


def _deduplicate_by_cell_color(
    placements: DataFrame, agg_func: Callable[[str], Column]
) -> DataFrame:
    """Return one valid placement per cell and raw colour string, with the timestamp selected by ``agg_func``.

    Spark uses hash aggregation for a timestamp but sort aggregation for a (timestamp, colour) struct.
    Deduplicating first leaves fewer rows to sort.
    """
    return filter_valid_pixels(
        placements.groupBy(*CELL_COLUMNS, "pixel_color").agg(
            agg_func("placed_at").alias("placed_at")
        )
    )


def _latest_color() -> Column:
    """Return an aggregate expression for the latest placement's colour. Ties go to the highest colour code."""
    return F.max(struct("placed_at", "pixel_color"))["pixel_color"].alias("pixel_color")
