"""Reconcile a raw export with a typed table by running ad hoc SQL directly on the files."""

from pyspark.sql import DataFrame, SparkSession

from wakeline.functions.times import UTC_TEXT_PATTERN
from wakeline.sources.adhoc_sql import sql_over_files

COLOR_USE_BY_FORMAT = f"""
WITH both_formats AS (
    SELECT 'csv' AS origin_format, pixel_color, coordinate,
           CASE WHEN time_text RLIKE r'{UTC_TEXT_PATTERN}'
                THEN try_cast(substring_index(time_text, ' ', 2) AS TIMESTAMP_NTZ) END AS placed_at
    FROM raw_export AS export(time_text, user_id, pixel_color, coordinate)
    UNION ALL
    SELECT 'parquet', pixel_color, coordinate, placed_at FROM typed_history)
SELECT origin_format, pixel_color, count(*) AS placements, count(DISTINCT coordinate) AS locations
FROM both_formats
WHERE placed_at >= CAST(:start AS TIMESTAMP_NTZ) AND placed_at < CAST(:end AS TIMESTAMP_NTZ)
GROUP BY origin_format, pixel_color
"""


def compare_color_use(
    spark: SparkSession, export_path: str, table_path: str, start: str, end: str
) -> DataFrame:
    """Count placements and distinct coordinates per colour in each source over ``[start, end)``."""
    return sql_over_files(
        spark,
        COLOR_USE_BY_FORMAT,
        csv={"raw_export": export_path},
        parquet={"typed_history": table_path},
        start=start,
        end=end,
    )
