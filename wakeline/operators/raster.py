"""Build dense images from sparse cells ``(x, y, pixel_color)``, with at most one input row per cell.

Blank cells are run-length encoded on the painted cell to their left, so only painted cells are shuffled and
the full grid is never joined. Each task processes whole scanlines of at most ``width`` cells.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    lead,
    lit,
    repeat,
    sequence,
    sort_array,
    struct,
    substring,
    when,
)

from wakeline.functions.pixels import parse_color_channels


def rasterize(cells: DataFrame, width: int, height: int, background: str) -> DataFrame:
    """Return ``(x, y, r, g, b)`` for every cell of the grid. Out-of-bounds cells are ignored."""
    pixel_rgb = parse_color_channels("pixel_color")
    background_rgb = parse_color_channels(lit(background))
    x_positions = sequence("x", col("x") + col("blanks"))
    return (
        _run_length_encode(cells, width, height)
        .withColumns(pixel_rgb)
        .withColumn("column", explode(x_positions))
        .filter(col("column") >= 0)
        .select(
            col("column").alias("x"),
            "y",
            *(
                when(col("column") == col("x"), col(name))
                .otherwise(background_rgb[name])
                .alias(name)
                for name in background_rgb
            ),
        )
    )


def build_scanlines(
    cells: DataFrame, width: int, height: int, background: str
) -> DataFrame:
    """Return ``(y, painted, pixels)`` for every scanline, with six hex digits per cell in ``pixels``."""
    run_hex = concat_ws(
        "", substring("pixel_color", 2, 6), repeat(lit(background[1:]), col("blanks"))
    )
    sorted_runs = sort_array(collect_list(struct("x", run_hex.alias("digits"))))
    return (
        _run_length_encode(cells, width, height)
        .groupBy("y")
        .agg(
            count("pixel_color").cast("int").alias("painted"),
            array_join(sorted_runs["digits"], "").alias("pixels"),
        )
    )


def _run_length_encode(cells: DataFrame, width: int, height: int) -> DataFrame:
    """Return the painted cells and a sentinel at x = -1 per scanline, each with its count of trailing ``blanks``."""
    spark = cells.sparkSession
    in_bounds_cells = cells.filter(
        col("x").between(0, width - 1) & col("y").between(0, height - 1)
    )
    sentinels = spark.range(height).select(
        lit(-1).alias("x"), col("id").cast("int").alias("y")
    )
    next_x = lead("x", 1, width).over(Window.partitionBy("y").orderBy("x"))
    # The data expands after this shuffle, so fix the partition count to stop AQE from coalescing small partitions.
    num_partitions = min(height, spark.sparkContext.defaultParallelism)
    return (
        in_bounds_cells.select("x", "y", "pixel_color")
        .unionByName(sentinels, allowMissingColumns=True)
        .repartition(num_partitions, "y")
        .withColumn("blanks", next_x - col("x") - 1)
    )
