"""Readers for CSV files with a header row and quoted fields."""

import csv
from collections import defaultdict
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import from_csv
from pyspark.sql.types import StringType, StructField, StructType

from wakeline.sources.filesystem import FileInfo, Storage

# RFC 4180: embedded quotes are escaped by doubling and whitespace is preserved. Empty fields are read as null.
CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    # Pruning a field that contains only quotes can make the parser misread subsequent fields.
    "columnPruning": False,
}

_HEADER_THREADS = 16


def read_csv(
    spark: SparkSession,
    path: str | list[str],
    schema: StructType | None = None,
    *,
    infer_types: bool = False,
    multiline: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Read CSV files, matching columns to ``schema`` by position.

    Without a schema, columns are named from the header and read as strings, unless ``infer_types`` enables schema
    inference, which costs an extra pass. ``multiline`` allows line breaks in quoted fields but makes files
    non-splittable. ``strict`` fails on malformed rows instead of filling in nulls.
    """
    return spark.read.options(**CSV_OPTIONS).csv(
        path if isinstance(path, list) else str(path),
        schema=schema,
        inferSchema=infer_types,
        multiLine=multiline,
        mode="FAILFAST" if strict else "PERMISSIVE",
    )


def parse_line(line: Column | str, schema: StructType) -> Column:
    """Parse a CSV line into a struct with the same quoting as :func:`read_csv`, matching ``schema`` by position."""
    return from_csv(
        line,
        schema.toDDL(),
        {option: CSV_OPTIONS[option] for option in ("quote", "escape")},
    )


def read_headers(spark: SparkSession, files: Sequence[FileInfo]) -> list[str]:
    """Return each file's header line without reading the rest of the file."""
    with ThreadPoolExecutor(_HEADER_THREADS) as pool:
        return list(
            pool.map(Storage(spark).read_first_line, (file.path for file in files))
        )


def schema_from_header(
    header_line: str, fields_by_name: Mapping[str, StructField]
) -> StructType:
    """Build a schema in header order, using placeholder string fields for columns not in ``fields_by_name``."""
    names = next(csv.reader([header_line]))
    return StructType(
        [
            fields_by_name.get(name, StructField(f"_unused{i}", StringType()))
            for i, name in enumerate(names)
        ]
    )


def read_csv_by_name(
    spark: SparkSession,
    pattern: str,
    schema: StructType,
    aliases: Mapping[str, str],
    *,
    multiline: bool = False,
) -> DataFrame:
    """Read the columns in ``schema`` from files that may have different column orders or extra columns.

    Each column is matched by its own name or by its header name in ``aliases``. A missing column raises
    immediately, while a value that cannot be parsed as its type fails the job that reads it.
    """
    files = [file for file in Storage(spark).data_files(pattern) if file.size]
    files_by_header = defaultdict(list)
    for file, header in zip(files, read_headers(spark, files), strict=True):
        files_by_header[header].append(file)

    fields_by_name = {
        name: field
        for field in schema
        for name in (field.name, aliases.get(field.name, field.name))
    }
    dfs = []
    for header, file_group in files_by_header.items():
        file_schema = schema_from_header(header, fields_by_name)
        missing_cols = [
            aliases.get(name, name)
            for name in schema.names
            if name not in file_schema.names
        ]
        if missing_cols:
            raise ValueError(
                f"{file_group[0].path} lacks the columns {', '.join(missing_cols)}"
            )
        paths = [file.literal_pattern for file in file_group]
        dfs.append(
            read_csv(
                spark, paths, file_schema, multiline=multiline, strict=True
            ).select(*schema.names)
        )
    if not dfs:
        raise ValueError(f"no file that matches {pattern} has a header")
    return reduce(DataFrame.union, dfs)
