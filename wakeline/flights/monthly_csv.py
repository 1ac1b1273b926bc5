"""Concatenate monthly CSV downloads as raw text and infer their column types."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    posexplode,
    size,
    split,
    trim,
    when,
)

from wakeline.flights.downloads import Downloads
from wakeline.functions.csv_text import DECIMAL_PATTERN, is_full_match, split_fields
from wakeline.functions.numbers import total
from wakeline.sources.sinks import write_lines

log = logging.getLogger(__name__)

_BIGINT_PATTERN = r"-?\d{1,18}"


@dataclass(frozen=True)
class ConcatResult:
    """The shared header, the merged data lines read back from the output, and the rejected files."""

    header: str
    lines: DataFrame
    rejected: DataFrame


def concat_files(spark: SparkSession, pattern: str, output: str) -> ConcatResult:
    """Run :func:`concat_downloads` on the CSV files matching ``pattern``. ``output`` must be outside their directory."""
    return concat_downloads(Downloads.from_folder(spark, pattern), output)


def concat_downloads(downloads: Downloads, output: str) -> ConcatResult:
    """Overwrite the CSV directory at ``output`` with the lines of all files that share the first file's header.

    The first file is chosen by name order. A file whose header differs in any way is rejected entirely,
    since its columns would be misaligned. Blank lines and repeated headers are dropped; all other
    lines, including duplicate or malformed ones, are preserved byte for byte.
    """
    downloads.refuse_output(output)
    first_file = downloads.files.orderBy("file_name", "file_id").first()
    header = first_file.header_line if first_file else ""
    header_matches = col("header_line") == header
    rejected = downloads.files.filter(~header_matches).select(
        "file_name", "header_line"
    )
    for file in rejected.toLocalIterator():
        log.warning(
            "rejected %s: its header differs from that of %s",
            file.file_name,
            first_file.file_name,
        )

    is_data = (trim("line_text") != "") & (col("line_text") != header)
    accepted_lines = downloads.with_files(
        downloads.files.filter(header_matches)
    ).lines()
    write_lines(accepted_lines.filter(is_data).select("line_text"), header, output)
    merged_lines = downloads.files.sparkSession.read.text(str(output)).toDF("line_text")
    return ConcatResult(header, merged_lines.filter(is_data), rejected)


def infer_types(downloads: Downloads) -> DataFrame:
    """Infer the narrowest type that fits all values of each column, and count its non-numeric values.

    Uses every line whose field count matches its file's header, without sampling.
    """
    header_names = split("header_line", ",")
    value = col("value")
    valid_fields = when(size("fields") == col("width"), col("fields"))
    counts = (
        downloads.lines()
        .join(downloads.files.withColumn("width", size(header_names)), "file_id")
        .filter(col("line_text") != col("header_line"))
        .withColumn("fields", split_fields("line_text"))
        .select("file_id", posexplode(valid_fields).alias("place", "value"))
        .filter(value.isNotNull())
        .groupBy("file_id", "place")
        .agg(
            count("*").alias("filled"),
            count_if(~is_full_match(value, DECIMAL_PATTERN)).alias("non_numeric"),
            count_if(is_full_match(value, _BIGINT_PATTERN)).alias("whole"),
        )
    )
    non_null = total("filled")
    non_numeric = total("non_numeric")
    inferred_type = when((non_null == 0) | (non_numeric > 0), "string").when(
        total("whole") == non_null, "bigint"
    )
    return (
        downloads.files.select(
            "file_id", posexplode(header_names).alias("place", "column_name")
        )
        .join(counts, ["file_id", "place"], "left")
        .groupBy("column_name")
        .agg(
            count("*").alias("files"),
            non_null.alias("filled"),
            non_numeric.alias("non_numeric"),
            inferred_type.otherwise("double").alias("inferred_type"),
        )
    )
