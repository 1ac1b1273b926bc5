"""Connected single-colour regions in the first-pixel canvas."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, inline, struct

from wakeline.canvas.layout import SIZE, cell_index, filter_timestamped
from wakeline.canvas.pictures import first_pixels
from wakeline.functions.numbers import int_div
from wakeline.operators.components import connected_components
from wakeline.sources.scratch import materialize


def color_regions(placements: DataFrame, min_cells: int = 10) -> DataFrame:
    """Find the 4-connected single-colour components with at least ``min_cells`` cells.

    The anchor is a region's first cell in row-major order. ``fill`` is the fraction of its bounding box that it
    covers, so a rectangular region such as a flag stripe has a fill near 1.
    """
    first_pixel_nodes = first_pixels(filter_timestamped(placements)).select(
        "x", "y", "pixel_color", cell_index().alias("node")
    )
    cells = materialize(first_pixel_nodes, "first_pixels")
    right = struct((col("x") + 1).alias("x"), "y")
    below = struct("x", (col("y") + 1).alias("y"))
    neighbours = cells.select(
        col("node").alias("neighbour"), "pixel_color", inline(array(right, below))
    )
    regions = connected_components(
        cells.join(neighbours, ["x", "y", "pixel_color"]).select("node", "neighbour")
    )
    return (
        cells.join(regions, "node", "left")
        .groupBy(coalesce("component", "node").alias("anchor"), "pixel_color")
        .agg(
            count("*").alias("cells"),
            (F.max("x") - F.min("x") + 1).alias("width"),
            (F.max("y") - F.min("y") + 1).alias("height"),
        )
        .filter(col("cells") >= min_cells)
        .select(
            (col("anchor") % SIZE).cast("int").alias("anchor_x"),
            int_div("anchor", SIZE).cast("int").alias("anchor_y"),
            "pixel_color",
            "cells",
            "width",
            "height",
            (col("cells") / (col("width") * col("height"))).alias("fill"),
        )
    )
