"""Null-safe joins and related join helpers.

None of these force a broadcast. Spark broadcasts a side whose measured size is below the broadcast threshold;
otherwise it shuffles and splits skewed partitions.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on identically named keys using null-safe equality. Supports inner, left, semi and anti joins.

    A downstream aggregation cannot reuse this join's partitioning, so it never blocks Spark's skew join optimisation.
    """
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def hint_shuffle_join(df: DataFrame) -> DataFrame:
    """Add a sort-merge join hint so that neither side is broadcast. Use it on a side that grows with the input.

    Spark estimates a stored table's size from its compressed files. Rows of near-consecutive numbers compress to a
    few bytes each, so millions of them can fall below the broadcast threshold and exhaust memory when broadcast.
    """
    return df.hint("merge")


def lookup_labels(
    df: DataFrame, key: str, dimension: DataFrame, dimension_key: str, **labels: str
) -> DataFrame:
    """Left join columns from a dimension table with unique keys, given as ``new_name="dimension_column"``."""
    label_columns = [col(column).alias(name) for name, column in labels.items()]
    joined = df.join(
        dimension.select(col(dimension_key).alias(key), *label_columns), key, "left"
    )
    return joined.select(*df.columns, *labels)
