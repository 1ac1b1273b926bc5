"""Running totals and row numbers, computed globally or per key, for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from wakeline.functions.numbers import or_zero
from wakeline.operators.joins import join_null_safe
from wakeline.operators.skew import get_shuffle_partitions
from wakeline.sources.scratch import materialize

_PRECEDING_ROWS = (Window.unboundedPreceding, -1)


def with_exclusive_prefix_sums(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    **exprs: Column,
) -> DataFrame:
    """Add a column per named expression with its sum over the key's preceding rows, or 0 on the key's first row.

    Summing a literal 1 gives 0-based row numbers. Null keys form their own group, and ties are ordered arbitrarily.

    Rows are range-partitioned into roughly equal partitions regardless of key skew, then materialized so that task
    retries see the same partitions. Each partition is summed independently, and only its total is used to compute
    the offsets of later partitions.
    """
    repartitioned_df = df.repartitionByRange(
        get_shuffle_partitions(df), *keys, *order_by
    )
    ranges_df = materialize(
        repartitioned_df.withColumn("_range", spark_partition_id()), "ranges"
    )
    offset_window = (
        Window.partitionBy(*keys).orderBy("_range").rowsBetween(*_PRECEDING_ROWS)
    )
    local_window = (
        Window.partitionBy(*keys, "_range")
        .orderBy(*order_by)
        .rowsBetween(*_PRECEDING_ROWS)
    )
    offsets_df = (
        ranges_df.groupBy(*keys, "_range")
        .agg(*(F.sum(expr).alias(name) for name, expr in exprs.items()))
        .select(
            *keys,
            "_range",
            *(
                F.sum(name).over(offset_window).alias(f"_carried_{name}")
                for name in exprs
            ),
        )
    )
    local_sums_df = ranges_df.withColumns(
        {name: F.sum(expr).over(local_window) for name, expr in exprs.items()}
    )
    prefix_sums = [
        (or_zero(name) + or_zero(f"_carried_{name}")).alias(name) for name in exprs
    ]
    return join_null_safe(local_sums_df, offsets_df, [*keys, "_range"]).select(
        *df.columns, *prefix_sums
    )
