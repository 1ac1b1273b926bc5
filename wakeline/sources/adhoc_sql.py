"""Ad hoc SQL queries over CSV and Parquet files."""

from collections.abc import Mapping
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession

from wakeline.operators.ranges import TimeRange
from wakeline.sources.csv_files import read_csv


def sql_over_files(
    spark: SparkSession,
    statement: str,
    *,
    csv: Mapping[str, str] | None = None,
    parquet: Mapping[str, str] | None = None,
    start: str | None = None,
    end: str | None = None,
) -> DataFrame:
    """Run a Spark SQL statement over files. ``csv`` and ``parquet`` map temporary view names to paths.

    CSV columns are read as strings and named from the header. ``start`` and ``end`` use the format ``YYYY-MM-DD HH``.
    They are validated and bound as the parameters ``:start`` and ``:end``, never interpolated into the SQL text.
    The views exist only while the statement is analysed and never replace an existing temporary view.
    """
    params = {}
    if start is not None or end is not None:
        time_range = TimeRange.parse(start, end)
        params = {
            "start": time_range.start.isoformat(sep=" "),
            "end": time_range.end.isoformat(sep=" "),
        }
    tables = [(name, read_csv(spark, path)) for name, path in (csv or {}).items()]
    tables += [
        (name, spark.read.parquet(str(path))) for name, path in (parquet or {}).items()
    ]
    with ExitStack() as stack:
        for name, df in tables:
            df.createTempView(name)
            stack.callback(spark.catalog.dropTempView, name)
        return spark.sql(statement, args=params)
