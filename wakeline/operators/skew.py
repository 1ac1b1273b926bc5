"""Hot key detection and salted joins for skewed data.

Adaptive query execution (AQE) splits skewed join partitions based on compressed size. Duplicate rows compress to
almost nothing, so AQE can miss a key that holds a third of all rows. Joins that shuffle raw rows salt such keys.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    greatest,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from wakeline.operators.joins import join_null_safe
from wakeline.sources.scratch import materialize

# A key is hot if its row count exceeds this fraction of an average shuffle partition.
HOT_PARTITION_SHARE = 1 / 4
# Keys with at most this many rows are not worth splitting, regardless of partition size.
HARMLESS_ROWS = 10_000

# High enough that a bucket of ordinary keys stays well below the hot key threshold.
_BUCKETS_PER_PARTITION = 64


@dataclass(frozen=True)
class HotKeys:
    """The hot keys of ``columns``, with ``rows`` mapping each key's hash to its row count.

    The mapping is bounded: there are at most ``1 / HOT_PARTITION_SHARE`` hot keys per shuffle partition.
    """

    columns: Sequence[str]
    rows: Mapping[int, int]

    @classmethod
    def find(
        cls, df: DataFrame, columns: Sequence[str], weight: str | None = None
    ) -> "HotKeys":
        """Eagerly detect hot keys using exact counts, reading only the given columns.

        ``weight`` names the row count column of pre-aggregated input.

        A hot key always makes its hash bucket hot, so this counts buckets first and then only the keys in hot buckets,
        which avoids shuffling all keys.
        """
        key_hash = xxhash64(*columns)
        partitions = get_shuffle_partitions(df)
        bucket = pmod(key_hash, lit(partitions * _BUCKETS_PER_PARTITION))
        row_count = (F.sum(weight) if weight else count("*")).alias("rows")
        bucket_counts = df.groupBy(bucket.alias("bucket")).agg(row_count)
        avg_partition_rows = bucket_counts.agg(F.sum("rows")).scalar() / partitions
        threshold = greatest(
            lit(HARMLESS_ROWS), avg_partition_rows * HOT_PARTITION_SHARE
        )
        hot_buckets = (
            bucket_counts.withColumn("limit", threshold)
            .filter(col("rows") > col("limit"))
            .collect()
        )
        if not hot_buckets:
            return cls(columns, {})
        key_counts = (
            df.filter(bucket.isin([row.bucket for row in hot_buckets]))
            .groupBy(key_hash)
            .agg(row_count)
        )
        return cls(
            columns,
            dict(key_counts.filter(col("rows") > hot_buckets[0].limit).collect()),
        )

    def matches(self) -> Column:
        """Return whether a row has a hot key. A rare hash collision affects performance but not correctness."""
        return xxhash64(*self.columns).isin(*self.rows)

    def salts(self, partitions: int) -> Column:
        """Return the number of salt values for a row's key. Hot keys get partitions in proportion to their size."""
        rows_per_salt = sum(self.rows.values()) / partitions
        salt_counts = [
            math.ceil(row_count / rows_per_salt) for row_count in self.rows.values()
        ]
        salt_counts_by_hash = map_from_arrays(
            lit(list(self.rows)).cast("array<long>"), lit(salt_counts)
        )
        return when(
            self.matches(), salt_counts_by_hash[xxhash64(*self.columns)]
        ).otherwise(1)


def join_salted(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    hot_keys: HotKeys,
    how: str = "inner",
) -> DataFrame:
    """Run ``join_null_safe``, salting hot keys on the left and replicating their right rows for each salt value.

    ``hot_keys`` may cover some or all of the join keys. The salt is derived from the input partition ID, so it is
    deterministic across task retries.
    """
    if not hot_keys.rows:
        return join_null_safe(left, right, keys, how)
    num_salts = hot_keys.salts(get_shuffle_partitions(left))
    salted = left.withColumn("_salt", pmod(spark_partition_id(), num_salts))
    replicated = right.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    return join_null_safe(salted, replicated, [*keys, "_salt"], how).drop("_salt")


def filter_groups(df: DataFrame, keys: Sequence[str], having: Column) -> DataFrame:
    """Return all rows of the groups that satisfy an aggregate condition, such as ``F.count("*") >= 2``.

    Uses map-side aggregation and a semi join, because a window would move all rows of a hot key into one task.
    """
    groups = df.groupBy(*keys).agg(count("*").alias("_rows"), having.alias("_kept"))
    return semi_join_groups(
        df, materialize(groups.filter("_kept"), "kept_groups"), keys, "_rows"
    )


def semi_join_groups(
    df: DataFrame, groups: DataFrame, keys: Sequence[str], size: str
) -> DataFrame:
    """Return the rows whose key is in ``groups``, a materialized table with each group's row count in ``size``."""
    return join_salted(
        df, groups.select(*keys), keys, HotKeys.find(groups, keys, size), "left_semi"
    )


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition before a step that multiplies rows. The explicit count stops AQE from coalescing small partitions."""
    return df.repartition(get_shuffle_partitions(df), *keys)


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
