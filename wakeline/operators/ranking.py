"""Helpers for ranking aggregates and selecting the first row per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, median, row_number, struct


def rank_by_metric(
    df: DataFrame, metric: str, tiebreakers: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based ``position`` within each group, ordered by ``metric`` descending, then ``tiebreakers`` ascending.

    Each group is ranked in a single task, so this is meant for small aggregates, such as one row per airport or colour.
    Use :func:`top_k` for the top rows of a large table, or ``Sequencer.numbered`` to number all of its rows.
    """
    window = Window.partitionBy(*keys).orderBy(desc(metric), *tiebreakers)
    return df.withColumn("position", row_number().over(window))


def top_k(df: DataFrame, metric: str, tiebreakers: Sequence[str], k: int) -> DataFrame:
    """Return the top ``k`` rows with their ``position``. Scales to any size, as each task emits at most ``k`` rows."""
    return rank_by_metric(
        df.orderBy(desc(metric), *tiebreakers).limit(k), metric, tiebreakers
    )


def exceeds_median(column: str, keys: Sequence[str] = ()) -> Column:
    """Return whether a value is strictly above its group's interpolated median. Meant for small aggregates."""
    return col(column) > median(column).over(Window.partitionBy(*keys))


def filter_above_median(
    df: DataFrame, column: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Filter a small aggregate to the rows above their group's median, such as the busier half of the airports."""
    return (
        df.withColumn("_above", exceeds_median(column, keys))
        .filter("_above")
        .drop("_above")
    )


def first_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the key and ``order_by`` columns of the first row per key, sorted ascending with nulls last.

    Map-side aggregation keeps one candidate per key in each task, so hot keys do not cause skew.
    """
    sort_key = struct(
        *(field for name in order_by for field in (col(name).isNull(), col(name)))
    )
    first_rows = df.groupBy(*keys).agg(F.min(sort_key).alias("_first"))
    return first_rows.select(
        *keys, *(col("_first")[name].alias(name) for name in order_by)
    )
