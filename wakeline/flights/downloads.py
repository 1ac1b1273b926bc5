"""Parse monthly CSV downloads line by line so that malformed records are never silently dropped or coerced."""

import math
import re
from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import date, datetime, timedelta
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    count,
    desc,
    get,
    greatest,
    lit,
    make_date,
    monotonically_increasing_id,
    row_number,
    size,
    split,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from wakeline.flights.legs import parse_flight_date
from wakeline.functions.csv_text import (
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    has_fields,
    is_full_match,
    split_fields,
)
from wakeline.functions.numbers import total
from wakeline.sources.csv_files import schema_from_header, parse_line, read_headers
from wakeline.sources.filesystem import Storage
from wakeline.sources.schemas import (
    DOUBLE,
    FLIGHT_HEADERS,
    FLIGHTS_RAW,
    INT,
    LONG,
    TEXT,
)
from wakeline.sources.scratch import materialize

_NUMERIC_PATTERNS = {
    INT: INTEGER_PATTERN,
    LONG: INTEGER_PATTERN,
    DOUBLE: DECIMAL_PATTERN,
}
_CORRUPT_RECORD_COLUMN = "_corrupt_record"
_YEAR = r"[1-9]\d{3}"
_MONTH = r"(?:0?[1-9]|1[0-2])"
_FILENAME_MONTH_PATTERN = re.compile(r"(?<!\d)([12]\d{3})[_-](1[0-2]|0?[1-9])(?!\d)")
_FILE_LISTING_SCHEMA = "uri string, file_name string, data_month date, downloaded_at timestamp_ntz, header_line string"
_FILE_PART_SCHEMA = pa.schema(
    {"uri": pa.string(), "file_id": pa.int64(), "part": pa.int64()}
)


@dataclass(frozen=True)
class Downloads:
    """A listing of monthly files and a reader for their lines.

    ``files`` has the columns ``(file_id, file_name, data_month, downloaded_at, header_line)``.
    """

    files: DataFrame
    read_lines: Callable[[DataFrame], DataFrame]
    pattern: str | None = None

    @classmethod
    def from_folder(cls, spark: SparkSession, pattern: str) -> "Downloads":
        """Create a source from the CSV files in a directory or glob pattern. Large files are split across tasks as usual.

        A directory among the matches is treated as one multipart file, with a header in each part. ``data_month`` is
        the ``YYYY_MM`` in the file name, if present, and ``downloaded_at`` is the modification time. ``file_id`` is a
        hash of the path and that time, so a re-downloaded file counts as new. ``files`` also has a ``uri`` column,
        which callers of :meth:`with_files` must preserve.
        """
        datasets = Storage(spark).data_sets(pattern)
        modified_ms = (
            max(part.modified_ms for part in parts) for parts in datasets.values()
        )
        listing = {
            "uri": [file.uri for file in datasets],
            "file_name": [file.name for file in datasets],
            "data_month": [_parse_filename_month(file.name) for file in datasets],
            "downloaded_at": [
                datetime(1970, 1, 1) + timedelta(milliseconds=epoch_ms)
                for epoch_ms in modified_ms
            ],
            "header_line": read_headers(
                spark, [parts[0] for parts in datasets.values()]
            ),
        }
        files = spark.createDataFrame(pa.table(listing), _FILE_LISTING_SCHEMA)
        parts_by_uri = {file.uri: parts for file, parts in datasets.items()}

        def read_lines(selected_files: DataFrame) -> DataFrame:
            file_rows = selected_files.select("uri", "file_id").collect()
            parts = [
                (part, file_id, index)
                for uri, file_id in file_rows
                for index, part in enumerate(parts_by_uri[uri])
            ]
            part_rows = [
                {"uri": part.uri, "file_id": file_id, "part": index}
                for part, file_id, index in parts
            ]
            raw_lines = spark.read.text(
                [part.literal_pattern for part, _, _ in parts]
            ).select(
                col("_metadata.file_path").alias("uri"),
                col("_metadata.file_block_start").alias("block"),
                monotonically_increasing_id().alias("row"),
                col("value").alias("line_text"),
            )
            lines = raw_lines.join(
                spark.createDataFrame(
                    pa.Table.from_pylist(part_rows, _FILE_PART_SCHEMA)
                ),
                "uri",
            )
            line_order = array("file_id", "part", "block", "row").alias("line_order")
            return lines.select("file_id", "part", line_order, "line_text")

        return cls(
            files.withColumn("file_id", xxhash64("uri", "downloaded_at")),
            read_lines,
            pattern,
        )

    @classmethod
    def from_tables(cls, files: DataFrame, lines: DataFrame) -> "Downloads":
        """Create a source from staged tables: a file listing and its ``(line_id, file_id, line_text)`` rows."""

        def read_lines(selected_files: DataFrame) -> DataFrame:
            data_lines = lines.join(selected_files, "file_id", "left_semi")
            headers = selected_files.select(
                "file_id", array().cast("array<long>"), "header_line"
            )
            all_lines = data_lines.select(
                "file_id", array("line_id").alias("line_order"), "line_text"
            ).union(headers)
            return all_lines.select(
                "file_id", lit(0).alias("part"), "line_order", "line_text"
            )

        return cls(files, read_lines)

    def with_files(self, files: DataFrame) -> "Downloads":
        """Return a copy with a filtered or corrected file listing. Excluded files are not read."""
        return replace(self, files=files)

    def refuse_output(self, path: str) -> None:
        """Raise if output written to ``path`` would overwrite the source files or be read as input on the next run."""
        if self.pattern:
            Storage(self.files.sparkSession).refuse_overlap(self.pattern, path)

    def lines(self) -> DataFrame:
        """Return ``(file_id, part, line_order, line_text)``, with each part's header. ``line_order`` follows source order."""
        return self.read_lines(self.files)


@dataclass(frozen=True)
class ParsedDownloads:
    """The result of a single parsing pass over the downloads.

    ``records`` holds valid lines as raw flight records, with ``file_id`` and ``line_order``.
    ``quarantine`` holds invalid lines as ``(file_id, file_name, fault, line_text)``. ``files`` adds
    ``total_lines`` and ``bad_lines`` to the listing; both counts exclude headers.
    """

    files: DataFrame
    records: DataFrame
    quarantine: DataFrame


def parse_downloads(downloads: Downloads) -> ParsedDownloads:
    """Parse each line using its file's header, and quarantine invalid lines.

    A line is valid if the header has all 41 columns and the line has a matching field count, valid numeric fields,
    a valid date, a carrier and both airports. A missing ``data_month`` is inferred from the file's contents by
    :func:`catalog_downloads`.
    """
    parsed = materialize(_parse_lines(downloads), "parsed_lines")
    fault = col("fault")
    header_order = F.min(when(fault == "header", col("line_order")))
    header_count = header_order.isNotNull().cast("int")
    part_stats = parsed.groupBy("file_id", "part").agg(
        (count("*") - header_count).alias("total_lines"),
        (count(fault) - header_count).alias("bad_lines"),
        header_order.alias("header_order"),
    )
    part_stats = materialize(part_stats, "parsed_parts")
    count_columns = ["total_lines", "bad_lines"]
    counts = part_stats.groupBy("file_id").agg(
        *(F.sum(name).alias(name) for name in count_columns)
    )
    files = materialize(
        _infer_missing_file_months(downloads)
        .join(counts, "file_id", "left")
        .fillna(0, count_columns),
        "parsed_files",
    )
    flagged_lines = parsed.filter(fault.isNotNull()).join(
        part_stats, ["file_id", "part"]
    )
    quarantine = flagged_lines.filter(
        ~col("line_order").eqNullSafe(col("header_order"))
    ).join(files, "file_id")
    return ParsedDownloads(
        files=files,
        records=parsed.filter(fault.isNull()).drop("part", "fault", "line_text"),
        quarantine=quarantine.select("file_id", "file_name", "fault", "line_text"),
    )


def catalog_downloads(downloads: Downloads) -> DataFrame:
    """Infer each file's month from its contents, ignoring its name, and report whether it is ``current``.

    A line is dated if its field count matches the header and it has a four-digit ``YEAR`` and a valid ``MONTH``.
    A file is assigned its most frequent month, with ties going to the latest, or is ``undated`` if no line is dated.
    The latest file for each month is ``current`` and the others are ``superseded``.
    """
    header_names = split("header_line", ",")
    month = col("file_month")

    def parse_int(name: str, pattern: str) -> Column:
        value = get("fields", col(name))
        return when(
            (size("fields") == col("width")) & is_full_match(value, pattern),
            value.cast("int"),
        )

    field_indexes = [
        (array_position(header_names, name) - 1).cast("int").alias(name)
        for name in ("YEAR", "MONTH")
    ]
    month_counts = (
        downloads.lines()
        .join(
            downloads.files.select(
                "file_id", size(header_names).alias("width"), *field_indexes
            ),
            "file_id",
        )
        .withColumn("fields", split_fields("line_text"))
        .groupBy(
            "file_id",
            make_date(
                parse_int("YEAR", _YEAR), parse_int("MONTH", _MONTH), lit(1)
            ).alias("file_month"),
        )
        .agg(count("*").alias("lines"), F.max("part").alias("last_part"))
    )
    file_stats = month_counts.groupBy("file_id").agg(
        (F.sum("lines") - F.max("last_part") - 1).alias("total_lines"),
        total("lines", where=month.isNotNull()).alias("dated_lines"),
        F.max(when(month.isNotNull(), struct("lines", month))).alias("most"),
    )
    status = (
        when(month.isNull(), "undated")
        .when(_recency_rank(month) == 1, "current")
        .otherwise("superseded")
    )
    return (
        downloads.files.join(file_stats.select("*", "most.*"), "file_id", "left")
        .fillna(0, ["total_lines", "dated_lines", "lines"])
        .withColumns(
            {"other_month_lines": col("dated_lines") - col("lines"), "status": status}
        )
        .select(
            "file_id",
            "file_name",
            month,
            "total_lines",
            "dated_lines",
            "other_month_lines",
            "status",
        )
    )


def get_earliest_downloads(files: DataFrame) -> DataFrame:
    """Return the earliest download for each month, as the initial load would have seen it."""
    min_downloaded_at = F.min("downloaded_at").over(Window.partitionBy("data_month"))
    return (
        files.withColumn("first", col("downloaded_at") == min_downloaded_at)
        .filter("first")
        .drop("first")
    )


def get_latest_valid_files(parsed_files: DataFrame) -> DataFrame:
    """Return each month's latest file with at least one valid line."""
    valid_files = parsed_files.filter(
        col("data_month").isNotNull() & (col("total_lines") > col("bad_lines"))
    )
    return (
        valid_files.withColumn("age", _recency_rank("data_month"))
        .filter(col("age") == 1)
        .drop("age")
    )


def _recency_rank(month: Column | str) -> Column:
    """Rank files within each month by download time, starting at 1 for the latest."""
    return row_number().over(
        Window.partitionBy(month).orderBy(desc("downloaded_at"), desc("file_id"))
    )


def _infer_missing_file_months(downloads: Downloads) -> DataFrame:
    """Return the file listing with null months inferred from file contents. Only files missing a month are scanned."""
    files = downloads.files
    undated_files = downloads.files.filter(col("data_month").isNull())
    if not undated_files.isEmpty():
        inferred_months = catalog_downloads(downloads.with_files(undated_files)).select(
            "file_id", "file_month"
        )
        files = files.join(inferred_months, "file_id", "left").withColumn(
            "data_month", coalesce("data_month", "file_month")
        )
    return files.select("file_id", "file_name", "data_month", "downloaded_at")


def _parse_lines(downloads: Downloads) -> DataFrame:
    """Parse each line into a typed record. Lines that fail validation also carry their first ``fault`` and raw text.

    Files that share a header are read together using one explicit schema.
    """
    files = downloads.files
    headers = sorted(
        row.header_line for row in files.select("header_line").distinct().collect()
    ) or [""]
    parsed_dfs = (
        _parse_with_header(
            header,
            downloads.with_files(files.filter(col("header_line") == header)).lines(),
        )
        for header in headers
    )
    return reduce(DataFrame.union, parsed_dfs)


def _parse_with_header(header: str, lines: DataFrame) -> DataFrame:
    schema = schema_from_header(
        header, {FLIGHT_HEADERS[field.name]: field for field in FLIGHTS_RAW}
    )
    fault = when(col("line_text") == header, "header")
    if set(FLIGHTS_RAW.names) - set(schema.names):
        record = lit(None).cast(FLIGHTS_RAW)
        fault = fault.otherwise("missing_column")
    else:
        # from_csv also accepts " 5", "1e3" and "NaN" as numbers, so validate the format before parsing.
        has_valid_format = has_fields(
            "line_text", [_NUMERIC_PATTERNS.get(field.dataType) for field in schema]
        )
        record = when(
            has_valid_format,
            parse_line(
                "line_text", StructType(list(schema)).add(_CORRUPT_RECORD_COLUMN, TEXT)
            ),
        )
        reason = when(
            has_fields("line_text", [None] * len(schema)), "bad_number"
        ).otherwise("field_count")
        has_infinity = (
            greatest(
                *(
                    F.abs(field.name)
                    for field in FLIGHTS_RAW
                    if field.dataType == DOUBLE
                )
            )
            == math.inf
        )
        fault = (
            fault.when(
                col("record").isNull()
                | col(_CORRUPT_RECORD_COLUMN).isNotNull()
                | has_infinity,
                reason,
            )
            .when(parse_flight_date().isNull(), "bad_date")
            .when(col("op_unique_carrier").isNull(), "no_carrier")
            .when(
                col("origin_airport_id").isNull() | col("dest_airport_id").isNull(),
                "no_airport",
            )
        )
    validated = (
        lines.withColumn("record", record)
        .select("*", "record.*")
        .withColumn("fault", fault)
    )
    invalid_text = when(col("fault").isNotNull(), col("line_text")).alias("line_text")
    return validated.select(
        "file_id", "part", "line_order", "fault", invalid_text, *FLIGHTS_RAW.names
    )


def _parse_filename_month(file_name: str) -> date | None:
    match = _FILENAME_MONTH_PATTERN.search(file_name)
    return date(int(match[1]), int(match[2]), 1) if match else None
