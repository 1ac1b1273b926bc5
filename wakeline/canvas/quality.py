"""Data quality checks for a raw placement export, run before ingestion."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, substring_index, when

from wakeline.canvas.layout import is_on_canvas
from wakeline.functions.numbers import null_as_false, total
from wakeline.functions.pixels import is_color, parse_cell
from wakeline.functions.times import parse_utc_text
from wakeline.sources.schemas import PLACEMENTS_RAW


def quality_report(raw: DataFrame, palette: DataFrame) -> DataFrame:
    """Return ``(check_name, failed, total)`` for eight checks in a single scan. A row can fail multiple checks.

    Empty strings are treated as null. ``repeated`` counts duplicate rows, excluding the first occurrence.
    """
    normalized_cols = [
        when(col(name) != "", col(name)).alias(name) for name in PLACEMENTS_RAW.names
    ]
    distinct_rows = (
        raw.groupBy(*normalized_cols)
        .agg(count("*").alias("copies"))
        .join(
            palette.select("pixel_color", lit(True).alias("in_palette")),
            "pixel_color",
            "left",
        )
        .withColumns(
            {
                "cell": parse_cell("coordinate"),
                "is_color": null_as_false(is_color("pixel_color")),
            }
        )
    )
    failure_conditions = {
        "bad_time": parse_utc_text("placed_at").isNull(),
        "no_user": col("user_id").isNull(),
        "bad_color": ~col("is_color"),
        "unknown_color": col("is_color") & col("in_palette").isNull(),
        "bad_coordinate": col("cell").isNull(),
        "off_canvas": ~is_on_canvas("cell.x", "cell.y"),
        "extra_tokens": col("cell").isNotNull()
        & (substring_index("coordinate", ",", 2) != col("coordinate")),
    }
    counts = distinct_rows.agg(
        total("copies").alias("total"),
        *(
            total("copies", where=condition).alias(name)
            for name, condition in failure_conditions.items()
        ),
        total(col("copies") - 1).alias("repeated"),
    )
    return counts.unpivot("total", None, "check_name", "failed").select(
        "check_name", "failed", "total"
    )
