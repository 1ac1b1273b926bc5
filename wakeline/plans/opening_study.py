"""Pipeline that analyses the canvas's opening minutes, from the raw CSV export to three rasters."""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from wakeline.canvas.ingest import read_export, split_invalid_coordinates
from wakeline.canvas.layout import (
    CELL_COLUMNS,
    ESTIMATED_OPENINGS,
    RED,
    SIZE,
    WHITE,
    RegionOpening,
)
from wakeline.canvas.pictures import EARLY_MINUTES, early_cells, first_pixels
from wakeline.functions.numbers import or_zero
from wakeline.operators.raster import rasterize
from wakeline.plans.stages import Stages
from wakeline.sources.filesystem import Storage
from wakeline.sources.scratch import workspace


def run_opening_study(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    openings: Sequence[RegionOpening] = ESTIMATED_OPENINGS,
    minutes: float = EARLY_MINUTES,
) -> DataFrame:
    """Ingest the export and return the overlay: the first colour of each cell that has an early placement.

    The result has one row per cell with a first pixel or an early placement. ``overlay_color`` is the first pixel's
    colour if the cell has both, and white otherwise.

    Writes ``quarantine``, ``placements``, ``first_pixels``, ``overlay``, and the dense rasters ``first_pixel_raster``,
    ``early_activity_raster`` and ``overlay_raster`` under ``output_dir``. A restart reuses completed stages while the
    input files are unchanged. Changing ``openings`` or ``minutes`` recomputes only the stages that depend on them.
    """
    storage = Storage(spark)
    storage.refuse_overlap(input_path, output_dir)
    files = storage.data_files(input_path)
    base_stages = Stages(spark, output_dir, files)
    opening_stages = Stages(spark, output_dir, (files, list(openings), float(minutes)))

    def write_raster(stages: Stages, name: str, cells: DataFrame) -> None:
        stages.table(f"{name}_raster", lambda: rasterize(cells, SIZE, SIZE, WHITE))

    with workspace(spark) as materializer:
        get_split = cache(
            lambda: split_invalid_coordinates(
                read_export(spark, input_path), materializer
            )
        )
        base_stages.table("quarantine", lambda: get_split().quarantine)
        placements = base_stages.table("placements", lambda: get_split().placements)
    first_pixels_df = base_stages.table(
        "first_pixels", lambda: first_pixels(placements)
    )
    overlay = opening_stages.table(
        "overlay",
        lambda: _build_overlay(
            first_pixels_df, early_cells(placements, openings, minutes)
        ),
    )
    early_cells_df = overlay.filter(col("early_placements") > 0)
    write_raster(base_stages, "first_pixel", first_pixels_df)
    write_raster(
        opening_stages,
        "early_activity",
        early_cells_df.withColumn("pixel_color", lit(RED)),
    )
    write_raster(
        opening_stages,
        "overlay",
        early_cells_df.withColumn("pixel_color", col("overlay_color")),
    )
    return overlay


def _build_overlay(first_pixels_df: DataFrame, early_cells_df: DataFrame) -> DataFrame:
    color = coalesce(when(col("placements") > 0, col("pixel_color")), lit(WHITE))
    return first_pixels_df.join(early_cells_df, list(CELL_COLUMNS), "full").select(
        *CELL_COLUMNS,
        "pixel_color",
        "placed_at",
        or_zero("placements").alias("early_placements"),
        color.alias("overlay_color"),
    )
