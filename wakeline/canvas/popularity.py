"""Most frequently placed colours and coordinates per time range."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    lit,
    sequence,
    when,
)

from wakeline.canvas.ingest import read_export_prefiltered
from wakeline.canvas.layout import filter_timestamped
from wakeline.functions.numbers import int_div, or_zero
from wakeline.functions.times import (
    HOUR,
    truncate_time,
    parse_hour_text,
    parse_utc_text,
    period_index,
)
from wakeline.operators.joins import lookup_labels
from wakeline.operators.modes import column_modes, modes_of_counts, value_counts
from wakeline.operators.ranges import (
    BOUNDARY_RULES,
    TimeRange,
    with_range_bounds,
    tag_ranges,
)
from wakeline.operators.ranking import rank_by_metric
from wakeline.operators.skew import get_shuffle_partitions
from wakeline.sources.scratch import materialize

CONTESTANTS = ("pixel_color", "coordinate")
# Approximate maximum number of hourly count rows per task when aggregating by request.
COUNTS_PER_TASK = 500_000

# Requests and counts are bucketed into 30-day blocks, which turns their range join into an equi-join.
_SLOTS_PER_BLOCK = 2 * 24 * 30


def most_placed(placements: DataFrame, ranges: Sequence[TimeRange]) -> DataFrame:
    """Return the placement count and the most frequent colour and coordinate for each range.

    The two modes are computed independently, not as a pair. Nulls are ignored; ties resolve to the smallest string.
    """
    in_range = tag_ranges(placements, "placed_at", ranges)
    modes = with_range_bounds(
        column_modes(in_range, CONTESTANTS, ["range_id"], "placements"), ranges
    )
    return modes.withColumn("placements", or_zero("placements"))


def most_placed_in_export(
    spark: SparkSession, source: str, ranges: Sequence[TimeRange]
) -> DataFrame:
    """Run :func:`most_placed` directly on a raw CSV export, skipping rows with unparseable timestamps."""
    # Wrap the parsing in a generator so Spark does not inline it into every range-bound comparison.
    parsed_once = explode(array(parse_utc_text("placed_at")))
    return most_placed(
        read_export_prefiltered(spark, source, ranges).withColumn(
            "placed_at", parsed_once
        ),
        ranges,
    )


def most_placed_in_files(
    spark: SparkSession, source: str, start: str, end: str, closed: str = "neither"
) -> DataFrame:
    """Run :func:`most_placed_in_export` on a ``YYYY-MM-DD HH`` range. Raise ``ValueError`` if the range is invalid."""
    return most_placed_in_export(spark, source, [TimeRange.parse(start, end, closed)])


def most_placed_per_request(placements: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the placement count and modes per requested range, flagging invalid requests in ``status``.

    Placements are pre-aggregated by hourly slot and value, then summed per request, so the cost of an additional
    request does not depend on the number of placements. Overlapping requests fan out the count rows, so the
    partition count scales with the total number of rows that the requests match.
    """
    validated = _validate_requests(requests)
    blocks = sequence(
        int_div("first_slot", _SLOTS_PER_BLOCK), int_div("last_slot", _SLOTS_PER_BLOCK)
    )
    request_blocks = validated.filter(col("status") == "ok").withColumn(
        "block", explode(blocks)
    )
    hourly = value_counts(
        filter_timestamped(placements).withColumn("slot", _hour_slot(col("placed_at"))),
        ["slot"],
        CONTESTANTS,
    )
    hourly = materialize(hourly, "hourly_counts")

    def join_requests(slots: DataFrame) -> DataFrame:
        joined = slots.withColumn("block", int_div("slot", _SLOTS_PER_BLOCK)).join(
            request_blocks, "block"
        )
        return joined.filter(col("slot").between(col("first_slot"), col("last_slot")))

    (joined_row_count,) = (
        join_requests(hourly.groupBy("slot").count())
        .agg(or_zero(F.sum("count")))
        .first()
    )
    group_keys = ["request_id", "attribute", "value"]
    counts = (
        join_requests(hourly)
        .repartition(
            max(
                get_shuffle_partitions(hourly), joined_row_count // COUNTS_PER_TASK + 1
            ),
            *group_keys,
        )
        .groupBy(*group_keys)
        .agg(F.sum("count").alias("count"))
    )
    modes = modes_of_counts(counts, CONTESTANTS, ["request_id"], "placements")
    placement_count = when(col("status") == "ok", or_zero("placements")).alias(
        "placements"
    )
    return validated.join(modes, "request_id", "left").select(
        "request_id", "status", placement_count, *CONTESTANTS
    )


def color_ranking(
    placements: DataFrame, palette: DataFrame, ranges: Sequence[TimeRange]
) -> DataFrame:
    """Rank all colours by distinct user count within each range.

    Colour names are joined after aggregation because several codes share a name.
    """
    user_counts = (
        tag_ranges(
            placements.filter(col("pixel_color").isNotNull()), "placed_at", ranges
        )
        .select("range_id", "pixel_color", "user_id")
        .distinct()
        .groupBy("range_id", "pixel_color")
        .agg(count("*").alias("users"))
    )
    ranked = with_range_bounds(
        rank_by_metric(user_counts, "users", ["pixel_color"], ["range_id"]),
        ranges,
        keep_empty=False,
    )
    labelled = lookup_labels(
        ranked, "pixel_color", palette, "pixel_color", color_name="color_name"
    )
    return labelled.select(
        "range_start", "pixel_color", "color_name", "users", "position"
    )


def _hour_slot(timestamp: Column) -> Column:
    """Map a timestamp to one of two slots per hour: the exact start, which a range bound may exclude, or the rest."""
    return period_index(timestamp, HOUR) * 2 + (
        timestamp != truncate_time(timestamp, HOUR)
    ).cast("int")


def _validate_requests(requests: DataFrame) -> DataFrame:
    start = col("start")
    end = col("end")
    closed = coalesce("closed", lit("neither"))
    status = (
        when(start.isNull() | end.isNull(), "bad_time")
        .when(end <= start, "bad_order")
        .when(~closed.isin(*BOUNDARY_RULES), "bad_rule")
        .otherwise("ok")
    )
    return requests.withColumns(
        {"start": parse_hour_text("start_hour"), "end": parse_hour_text("end_hour")}
    ).select(
        "request_id",
        status.alias("status"),
        (_hour_slot(start) + (closed == "neither").cast("int")).alias("first_slot"),
        (_hour_slot(end) - (closed != "both").cast("int")).alias("last_slot"),
    )
