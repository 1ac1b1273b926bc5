"""Ingest the raw CSV export of placements into a compact, typed Parquet table.

Tables are partitioned by day so that time-range reports can use partition pruning.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, lit, raise_error, struct, when

from wakeline.functions.numbers import hash_key
from wakeline.functions.pixels import parse_cell
from wakeline.functions.times import TIME_FORMATS, parse_mixed_times, parse_utc_text
from wakeline.operators.ranges import TimeRange, day_partition_column
from wakeline.sources.csv_files import parse_line, read_csv
from wakeline.sources.filesystem import Storage
from wakeline.sources.schemas import PLACEMENTS, PLACEMENTS_RAW
from wakeline.sources.scratch import Materializer, workspace
from wakeline.sources.sinks import publishing, write_parquet

log = logging.getLogger(__name__)

_DAY_COLUMN = day_partition_column("placed_at")
# Table readers ignore directories whose names start with an underscore.
_QUARANTINE_SUBDIR = "_quarantine/rows"


@dataclass(frozen=True)
class ParsedExport:
    """Typed ``placements`` with cell coordinates, and quarantined raw rows with a malformed, non-null coordinate."""

    placements: DataFrame
    quarantine: DataFrame


def read_export(spark: SparkSession, source: str) -> DataFrame:
    """Read export files as four string columns (timestamp, user, colour, coordinate), ignoring header names."""
    return read_csv(spark, source, PLACEMENTS_RAW)


def read_export_prefiltered(
    spark: SparkSession, source: str, ranges: Sequence[TimeRange]
) -> DataFrame:
    """Like :func:`read_export`, but filter out nearly all rows outside ``ranges`` before parsing.

    Each line starts with an optionally quoted timestamp, and valid timestamps sort lexicographically in time order.
    A short prefix comparison therefore drops most lines, including headers, before they reach the CSV parser.
    """
    line = col("value")
    range_predicates = (
        line.between(
            f"{quote}{start.replace(microsecond=0)}",
            f"{quote}{end + timedelta(seconds=1)}",
        )
        for start, end in sorted(
            {(time_range.start, time_range.end) for time_range in ranges}
        )
        for quote in ("", '"')
    )
    lines = spark.read.text(str(source)).filter(
        reduce(or_, range_predicates, lit(False))
    )
    return lines.select(parse_line(line, PLACEMENTS_RAW).alias("fields")).select(
        "fields.*"
    )


def parse_raw_placements(raw_df: DataFrame, *, strict: bool = False) -> DataFrame:
    """Parse the timestamp and hash the user ID to 64 bits, without shuffling or dropping rows.

    A malformed timestamp becomes null, or fails the job if ``strict``. A missing timestamp is null in either mode.
    """
    placed_at = parse_utc_text("placed_at")
    return raw_df.withColumns(
        {
            "placed_at": (
                _require_parsed(placed_at, "placed_at") if strict else placed_at
            ),
            "user_id": hash_key("user_id"),
        }
    )


def with_cell_coordinates(placements: DataFrame, *, strict: bool = False) -> DataFrame:
    """Add ``x`` and ``y`` columns. A malformed coordinate yields nulls, or fails the job if ``strict``."""
    cell = parse_cell("coordinate")
    with_cell_df = placements.withColumn(
        "cell", _require_parsed(cell, "coordinate") if strict else cell
    )
    return with_cell_df.select(*placements.columns, "cell.x", "cell.y")


def split_invalid_coordinates(
    raw_df: DataFrame, materialize: Materializer, *, strict: bool = False
) -> ParsedExport:
    """Split raw rows into typed placements and quarantined rows with malformed coordinates.

    The parsed rows are materialized so parsing runs only once. With ``strict``, a malformed coordinate fails the job.
    """
    typed_df = with_cell_coordinates(
        parse_raw_placements(raw_df.withColumn("raw", struct("*"))), strict=strict
    )
    is_malformed = col("coordinate").isNotNull() & col("x").isNull()
    staged_df = materialize(typed_df.withColumn("raw", when(is_malformed, col("raw"))))
    return ParsedExport(
        staged_df.filter(~is_malformed).drop("raw"),
        staged_df.filter(is_malformed).select("raw.*"),
    )


def ingest_placements(
    spark: SparkSession, source: str, output: str, *, strict: bool = False
) -> DataFrame:
    """Overwrite the table at ``output`` with typed rows from the CSV files at ``source``, and return it.

    With ``strict``, a malformed timestamp fails the job and leaves the existing table unchanged.
    """
    Storage(spark).refuse_overlap(source, output)
    typed_df = parse_raw_placements(read_export(spark, source), strict=strict)
    return write_parquet(_with_day(typed_df), output, [_DAY_COLUMN]).drop(_DAY_COLUMN)


def ingest_placements_xy(
    spark: SparkSession, source: str, output: str, *, strict: bool = False
) -> DataFrame:
    """Like :func:`ingest_placements`, but add integer ``x`` and ``y`` columns.

    Rows with a malformed, non-null coordinate are quarantined unchanged; see :func:`read_quarantine`. They are written
    to a hidden subdirectory of the table, so a single rename publishes both outputs. With ``strict``, such a row fails
    the job before anything is overwritten.
    """
    Storage(spark).refuse_overlap(source, output)
    with workspace(spark) as materialize, publishing(spark, output) as staging_path:
        parsed_export = split_invalid_coordinates(
            read_export(spark, source), materialize, strict=strict
        )
        _with_day(parsed_export.placements).write.parquet(
            staging_path, partitionBy=_DAY_COLUMN
        )
        parsed_export.quarantine.write.parquet(f"{staging_path}/{_QUARANTINE_SUBDIR}")
    if log.isEnabledFor(logging.INFO):
        log.info(
            "quarantined %d rows with unreadable coordinates",
            read_quarantine(spark, output).count(),
        )
    return spark.read.schema(PLACEMENTS).parquet(str(output)).select(*PLACEMENTS.names)


def read_quarantine(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the raw rows quarantined by :func:`ingest_placements_xy`."""
    return spark.read.schema(PLACEMENTS_RAW).parquet(
        f"{table_path}/{_QUARANTINE_SUBDIR}"
    )


def ingest_mixed_time_formats(
    spark: SparkSession,
    source: str,
    output: str,
    formats: Mapping[str, str] = TIME_FORMATS,
) -> DataFrame:
    """Like :func:`ingest_placements`, but parse each timestamp with the first matching entry in ``formats``.

    The matching format's name is stored in ``time_format``, and the row count per format is logged.
    """
    Storage(spark).refuse_overlap(source, output)
    typed_df = (
        read_export(spark, source)
        .withColumn("read", parse_mixed_times("placed_at", formats))
        .select("read.*", hash_key("user_id"), "pixel_color", "coordinate")
        .toDF("placed_at", "time_format", "user_id", "pixel_color", "coordinate")
    )
    output_df = write_parquet(_with_day(typed_df), output, [_DAY_COLUMN]).drop(
        _DAY_COLUMN
    )
    log.info(
        "rows per time format: %s",
        dict(sorted(output_df.groupBy("time_format").count().collect())),
    )
    return output_df


def _with_day(placements: DataFrame) -> DataFrame:
    return placements.withColumn(_DAY_COLUMN, col("placed_at").cast("date"))


def _require_parsed(parsed: Column, source_column: str) -> Column:
    """Wrap ``parsed`` in an expression that raises if a non-null value in ``source_column`` fails to parse."""
    parse_error = raise_error(
        concat(lit(f"unreadable {source_column}: "), source_column)
    )
    return when(col(source_column).isNotNull(), coalesce(parsed, parse_error))
