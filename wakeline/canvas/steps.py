"""Intermediate canvas transformations exposed as standalone reports for data exploration and spot checks.

Each takes a SparkSession and the input table directory, and runs over the full table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count

from wakeline.canvas import bots, engagement, ingest, pictures, sessions
from wakeline.canvas.layout import CELL_COLUMNS, SIZE, WHITE, filter_valid_pixels
from wakeline.canvas.popularity import CONTESTANTS
from wakeline.canvas.queries import SIX_HOURS
from wakeline.functions.numbers import count_distinct_with_null, hash_key, int_div
from wakeline.functions.pixels import parse_color_channels
from wakeline.functions.times import parse_utc_text
from wakeline.operators.joins import lookup_labels
from wakeline.operators.modes import column_modes, most_frequent
from wakeline.operators.quantiles import nearest_quantiles
from wakeline.operators.ranking import first_row_per_key, top_k
from wakeline.operators.raster import rasterize
from wakeline.operators.skew import filter_groups
from wakeline.operators.timeline import label_runs
from wakeline.sources.tables import read_table

THUMBNAIL_SCALE = 10


def placements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed placements table."""
    return read_table(spark, data_dir, "placements")


def placement_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all placements."""
    return placements(spark, data_dir).agg(count("*").alias("placements"))


def parsed_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw timestamp string with the value parsed at ingestion."""
    raw = read_table(spark, data_dir, "placements_raw")
    return raw.select(
        col("placed_at").alias("time_text"),
        parse_utc_text("placed_at").alias("placed_at"),
    )


def parsed_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw coordinate string with the cell parsed at ingestion."""
    return ingest.with_cell_coordinates(
        read_table(spark, data_dir, "placements_raw").select("coordinate")
    )


def account_hashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map raw account IDs to their hashes, so a flagged user can be traced back to the account."""
    accounts = (
        read_table(spark, data_dir, "placements_raw")
        .select(col("user_id").alias("account"))
        .distinct()
    )
    return accounts.withColumn("user_id", hash_key("account"))


def placements_in_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return placements in the engagement report's time range."""
    return placements(spark, data_dir).filter(SIX_HOURS.contains("placed_at"))


def early_placements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return placements made within ten minutes of their region's estimated opening time."""
    return pictures.early_placements(placements(spark, data_dir))


def returning_users_placements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all placements by users with more than one placement."""
    return filter_groups(placements(spark, data_dir), ["user_id"], count("*") >= 2)


def placements_with_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each timestamped placement with its per-user session ID."""
    labelled = label_runs(
        placements(spark, data_dir),
        ["user_id"],
        "placed_at",
        sessions.SESSION_GAP_SECONDS,
    )
    return labelled.withColumnRenamed("run", "session_id")


def pixel_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid pixel with its RGB channels."""
    pixels = filter_valid_pixels(placements(spark, data_dir)).select(
        "placed_at", *CELL_COLUMNS, "pixel_color"
    )
    return pixels.withColumns(parse_color_channels("pixel_color"))


def placements_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count placements per user."""
    return (
        placements(spark, data_dir).groupBy("user_id").agg(count("*").alias("events"))
    )


def heavy_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users with enough placements to be evaluated by the bot detection rules."""
    return placements_per_user(spark, data_dir).filter(bots.DEFAULT_RULES.is_heavy())


def overall_activity_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return percentiles of placements per user over the full dataset."""
    per_user = placements_per_user(spark, data_dir)
    return nearest_quantiles(
        per_user, "events", engagement.ACTIVITY_QUANTILES, count_as="users"
    )


def user_first_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's first placement timestamp."""
    return engagement.first_seen(placements(spark, data_dir))


def user_first_pixels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the timestamp, colour and coordinate of each user's first placement."""
    return first_row_per_key(
        placements(spark, data_dir),
        ["user_id"],
        ["placed_at", "pixel_color", "coordinate"],
    )


def user_mean_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's mean time between placements."""
    return bots.mean_gaps(placements(spark, data_dir))


def daily_active_session_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the session count and mean length per start date, excluding the preceding inactivity gaps."""
    by_day = sessions.user_sessions(placements(spark, data_dir)).groupBy(
        col("started_at").cast("date").alias("day")
    )
    return by_day.agg(
        count("*").alias("sessions"), avg("active_seconds").alias("avg_active_seconds")
    )


def overall_most_placed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent colour and coordinate over the full dataset."""
    return column_modes(placements(spark, data_dir), CONTESTANTS, count_as="placements")


def top_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most frequent coordinates over the full dataset."""
    with_coordinate = placements(spark, data_dir).dropna(subset="coordinate")
    return top_k(
        with_coordinate.groupBy("coordinate").agg(count("*").alias("placements")),
        "placements",
        ["coordinate"],
        3,
    )


def users_per_color(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact distinct user count per ``pixel_color`` value over the full dataset."""
    return (
        placements(spark, data_dir)
        .groupBy("pixel_color")
        .agg(count_distinct_with_null("user_id").alias("users"))
    )


def named_color_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count placements per ``pixel_color`` value and add the colour name from the palette where available."""
    color_counts = (
        placements(spark, data_dir)
        .groupBy("pixel_color")
        .agg(count("*").alias("placements"))
    )
    palette = read_table(spark, data_dir, "palette")
    return lookup_labels(
        color_counts, "pixel_color", palette, "pixel_color", color_name="color_name"
    )


def thumbnail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample the canvas to a dense 200x200 raster using the most frequently placed colour in each tile."""
    scaled_coords = [
        int_div(axis, THUMBNAIL_SCALE).cast("int").alias(axis) for axis in CELL_COLUMNS
    ]
    counts = (
        filter_valid_pixels(placements(spark, data_dir))
        .groupBy(*scaled_coords, "pixel_color")
        .count()
    )
    pixels = counts.groupBy(*CELL_COLUMNS).agg(
        most_frequent("pixel_color", "count").alias("pixel_color")
    )
    return rasterize(pixels, SIZE // THUMBNAIL_SCALE, SIZE // THUMBNAIL_SCALE, WHITE)
