"""Exact quantiles of integer measures, computed from a histogram.

Counts, minutes and seconds have low cardinality regardless of the row count. Rows are counted
per value with map-side aggregation, so only the histogram needs to be sorted.
"""

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, lit, when

from wakeline.functions.numbers import total


def build_histogram(
    df: DataFrame, column: str, keys: Sequence[str] = (), extra: Sequence[Column] = ()
) -> DataFrame:
    """Build a histogram with one row per group and ``value``, as input for the quantile aggregates below.

    ``frequency`` is the value's row count, ``reached`` the inclusive cumulative count, and ``population`` the
    group total. Nulls get a row but are not counted. ``extra`` lists additional aggregates to compute per value.
    """
    window = Window.partitionBy(*keys).orderBy("value")
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    value_counts = df.groupBy(*keys, col(column).alias("value")).agg(
        count(column).alias("frequency"), *extra
    )
    return value_counts.withColumns(
        {
            "reached": F.sum("frequency").over(cumulative_window),
            "population": F.sum("frequency").over(full_window),
        }
    )


def nearest_quantile_agg(q: float) -> Column:
    """Return a histogram aggregate for the observed value nearest to position ``(n - 1) * q``, rounding half up."""
    return _value_at(floor(_quantile_position(q) + lit(Decimal("0.5"))))


def interpolated_quantile_agg(q: float) -> Column:
    """Return a histogram aggregate for the linearly interpolated value at position ``(n - 1) * q``."""
    position = _quantile_position(q)
    lower = _value_at(floor(position))
    upper = _value_at(ceil(position))
    return lower + (upper - lower) * F.max(position - floor(position)).cast("double")


def nearest_quantiles(
    df: DataFrame,
    column: str,
    quantiles: Mapping[str, float],
    keys: Sequence[str] = (),
    count_as: str = "rows",
) -> DataFrame:
    """Compute the non-null count and the named quantiles per group, using :func:`nearest_quantile_agg`."""
    quantile_aggs = [
        nearest_quantile_agg(q).alias(name) for name, q in quantiles.items()
    ]
    return (
        build_histogram(df, column, keys)
        .groupBy(*keys)
        .agg(total("frequency").alias(count_as), *quantile_aggs)
    )


def interpolated_quantiles(
    df: DataFrame,
    column: str,
    quantiles: Mapping[str, float],
    keys: Sequence[str] = (),
    count_as: str = "rows",
) -> DataFrame:
    """Compute the non-null count and the named quantiles per group, using :func:`interpolated_quantile_agg`."""
    quantile_aggs = [
        interpolated_quantile_agg(q).alias(name) for name, q in quantiles.items()
    ]
    return (
        build_histogram(df, column, keys)
        .groupBy(*keys)
        .agg(total("frequency").alias(count_as), *quantile_aggs)
    )


def _quantile_position(q: float) -> Column:
    """Return the zero-based position of a quantile, using decimal arithmetic so that midpoints stay exact."""
    if not 0 <= q <= 1:
        raise ValueError(f"a quantile lies between 0 and 1, not at {q}")
    return (col("population") - 1) * lit(Decimal(str(q)))


def _value_at(position: Column) -> Column:
    return F.min(when(col("reached") > position, col("value")))
