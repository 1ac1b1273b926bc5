"""Predefined canvas reports. Each takes a SparkSession and the input table directory."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from wakeline.canvas import (
    engagement,
    pictures,
    popularity,
    quality,
    regions,
    sessions,
    sketches,
    teams,
    territory,
    user_models,
)
from wakeline.operators.ranges import BOUNDARY_RULES, TimeRange
from wakeline.sources.scratch import new_scratch_path
from wakeline.sources.tables import read_table

# The one-, three- and six-hour ranges used by the standard reports.
ONE_HOUR = TimeRange.parse("2022-04-02 12", "2022-04-02 13")
THREE_HOURS = TimeRange.parse("2022-04-03 13", "2022-04-03 16")
SIX_HOURS = TimeRange.parse("2022-04-03 15", "2022-04-03 21")
STANDARD_RANGES = (ONE_HOUR, THREE_HOURS, SIX_HOURS)
RANGES_BY_RULE = tuple(
    replace(time_range, closed=rule)
    for time_range in STANDARD_RANGES
    for rule in BOUNDARY_RULES
)


def _read_placements(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "placements")


def most_placed_per_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent colour and coordinate for each requested range, with its validation status."""
    requests = read_table(spark, data_dir, "range_requests")
    return popularity.most_placed_per_request(
        _read_placements(spark, data_dir), requests
    )


def color_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank colours by distinct user count in each standard range."""
    palette = read_table(spark, data_dir, "palette")
    return popularity.color_ranking(
        _read_placements(spark, data_dir), palette, STANDARD_RANGES
    )


def engagement_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report top colours, session length, activity percentiles and new users for the six-hour range."""
    return engagement.engagement_report(
        _read_placements(spark, data_dir),
        read_table(spark, data_dir, "palette"),
        SIX_HOURS,
    )


def avg_session_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean session length in each standard range, with and without the preceding inactivity gap."""
    return engagement.avg_session_length(
        _read_placements(spark, data_dir), STANDARD_RANGES
    )


def activity_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return percentiles of placements per active user in each standard range."""
    return engagement.activity_percentiles(
        _read_placements(spark, data_dir), STANDARD_RANGES
    )


def first_time_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report users whose first-ever placement falls in each standard range."""
    return engagement.first_time_users(
        _read_placements(spark, data_dir), STANDARD_RANGES
    )


def hourly_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count placements, active users and new users per hour."""
    return engagement.hourly_engagement(_read_placements(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention for each hourly cohort of new users."""
    return engagement.cohort_retention(_read_placements(spark, data_dir))


def event_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seconds between each user's consecutive placements."""
    return sessions.event_gaps(_read_placements(spark, data_dir))


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each user's placements into numbered sessions."""
    return sessions.user_sessions(_read_placements(spark, data_dir))


def concurrent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active sessions per minute."""
    return sessions.concurrent_sessions(_read_placements(spark, data_dir))


def coordinated_user_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of heavy users who paint the same area in the same second."""
    return teams.coordinated_user_groups(_read_placements(spark, data_dir))


def similar_painters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of users with similar sets of painted cells."""
    return teams.similar_painters(_read_placements(spark, data_dir))


def bot_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each account's bot probability with a model trained on moderator labels."""
    reviews = read_table(spark, data_dir, "account_reviews")
    return user_models.train_bot_model(
        _read_placements(spark, data_dir), reviews, new_scratch_path(spark, "bot_model")
    ).scored


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group users into five segments by placement volume, rate and spatial spread."""
    return user_models.segment_users(_read_placements(spark, data_dir)).users


def first_pixel_canvas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first colour of each painted cell and write the dense raster to a scratch path."""
    return pictures.draw_first_pixels(
        _read_placements(spark, data_dir), new_scratch_path(spark, "first_pixel_raster")
    )


def early_activity_mask(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cells painted within ten minutes of opening and write the dense raster to a scratch path."""
    return pictures.draw_early_activity(
        _read_placements(spark, data_dir),
        new_scratch_path(spark, "early_activity_raster"),
    )


def final_canvas_raster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final canvas, one scan line per row."""
    return pictures.final_canvas(_read_placements(spark, data_dir))


def canvas_timelapse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly deltas needed to replay the canvas."""
    return pictures.timelapse(_read_placements(spark, data_dir))


def canvas_color_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected single-colour regions in the first-pixel canvas."""
    return regions.color_regions(_read_placements(spark, data_dir))


def stage_openings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stage's opening time and initial activity counts."""
    return territory.stage_openings(_read_placements(spark, data_dir))


def activity_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate activity per tile at three zoom levels."""
    return territory.activity_heatmap(_read_placements(spark, data_dir))


def pixel_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pixel lifetime statistics per colour."""
    return territory.pixel_lifetimes(_read_placements(spark, data_dir))


def contested_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 cells by number of colour changes."""
    return territory.contested_cells(_read_placements(spark, data_dir))


def rectangle_overwrites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the recent placements covered by each moderator rectangle."""
    return territory.rectangle_overwrites(_read_placements(spark, data_dir))


def approx_color_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users per colour, by day and overall."""
    return sketches.color_reach(_read_placements(spark, data_dir))


def approx_rolling_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users over rolling 1-, 3-, 6- and 24-hour windows from stored hourly sketches."""
    summaries = sketches.store_hourly_summaries(
        _read_placements(spark, data_dir), new_scratch_path(spark, "hourly_summaries")
    )
    return sketches.rolling_users(summaries)


def approx_hot_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent coordinates with a fixed-size sketch."""
    return sketches.hot_cells(_read_placements(spark, data_dir))


def placement_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run data quality checks on the raw placement export."""
    return quality.quality_report(
        read_table(spark, data_dir, "placements_raw"),
        read_table(spark, data_dir, "palette"),
    )
