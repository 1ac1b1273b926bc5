"""Helpers for building small test DataFrames and input files."""

import csv
import io
import os
from datetime import datetime

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wakeline.sources.schemas import FLIGHT_HEADERS, FLIGHTS_RAW, PLACEMENTS

HEADER = list(FLIGHT_HEADERS.values())


def make_arrow_table(schema, rows):
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, to_arrow_schema(schema))


def make_df(spark, schema, rows):
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def collect_sorted(df):
    """Collect a DataFrame as sorted tuples, with nulls first."""
    return sorted(map(tuple, df.collect()), key=nulls_first)


def nulls_first(row):
    return [(value is not None, value) for value in row]


def make_placement(timestamp, user=1, color="#000000", x=0, y=0):
    return (
        datetime.fromisoformat(timestamp) if isinstance(timestamp, str) else timestamp,
        user,
        color,
        f"{x},{y}",
        x,
        y,
    )


def placements(spark, rows):
    return make_df(spark, PLACEMENTS, rows)


def make_flight_record(flight_date="2024-01-01", origin=1, dest=2, **columns):
    """Build a raw flight record with only the required fields and the given columns."""
    year, month, day_of_month = map(int, str(flight_date).split("-"))
    required = {
        "fl_year": year,
        "fl_month": month,
        "day_of_month": day_of_month,
        "op_unique_carrier": "AA",
    }
    return required | {"origin_airport_id": origin, "dest_airport_id": dest} | columns


def records(spark, rows):
    return make_df(spark, FLIGHTS_RAW, rows)


def csv_line(fields, quoting=csv.QUOTE_MINIMAL):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="", quoting=quoting).writerow(fields)
    return buffer.getvalue()


def format_flight_line(record, header=HEADER, quoting=csv.QUOTE_MINIMAL):
    """Format a flight record as a CSV line for a monthly file with the given header."""
    values_by_header = {
        FLIGHT_HEADERS.get(name, name): value for name, value in record.items()
    }
    return csv_line([values_by_header.get(name) for name in header], quoting)


def write_file(path, lines, mtime=None):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    if mtime:
        os.utime(path, (mtime, mtime))
    return str(path)


def write_export(path, rows):
    """Write a placement CSV export with the source dataset's header."""
    return write_file(
        path, ["timestamp,user_id,pixel_color,coordinate", *map(csv_line, rows)]
    )
