"""Canvas dimensions, expansion stages and placement validity filters."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, upper, when

from wakeline.functions.numbers import as_column
from wakeline.functions.pixels import is_color

SIZE = 2000
FIRST_STAGE_SIZE = 1000
WHITE = "#FFFFFF"
RED = "#FF0000"
COOLDOWN_SECONDS = 300
CELL_COLUMNS = ("x", "y")


@dataclass(frozen=True)
class RegionOpening:
    """The time at which cells with ``x >= min_x`` and ``y >= min_y`` opened for placements."""

    at: datetime
    min_x: int = 0
    min_y: int = 0


# The start of the event, and the estimated times of the horizontal and vertical canvas expansions.
ESTIMATED_OPENINGS = (
    RegionOpening(datetime(2022, 4, 1, 13, 0)),
    RegionOpening(datetime(2022, 4, 2, 16, 25), min_x=1001),
    RegionOpening(datetime(2022, 4, 3, 19, 0), min_y=1001),
)


def is_on_canvas(x: Column | str = "x", y: Column | str = "y") -> Column:
    """Return whether the coordinates are within the canvas bounds."""
    return as_column(x).between(0, SIZE - 1) & as_column(y).between(0, SIZE - 1)


def cell_stage() -> Column:
    """Return the cell's expansion stage: 1 for the original square, 2 for the upper right, 3 for the lower half."""
    return (
        when(col("y") >= FIRST_STAGE_SIZE, 3)
        .when(col("x") >= FIRST_STAGE_SIZE, 2)
        .otherwise(1)
    )


def cell_index() -> Column:
    """Return the cell's row-major index."""
    return col("y") * SIZE + col("x")


def filter_timestamped(placements: DataFrame) -> DataFrame:
    """Keep placements with a non-null timestamp."""
    return placements.filter(col("placed_at").isNotNull())


def filter_valid_pixels(placements: DataFrame) -> DataFrame:
    """Keep in-bounds placements with a valid colour, and normalize the colour to upper case.

    A moderator's rectangle counts only at its first corner.
    """
    return placements.filter(is_on_canvas() & is_color("pixel_color")).withColumn(
        "pixel_color", upper("pixel_color")
    )
