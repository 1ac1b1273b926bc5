"""Fixed-capacity sharding using best-fit-decreasing bin packing.

Document groups are never split. In descending size order, each group is assigned to the shard with the least free space
that can hold it, and a new shard is opened only when none can.

The algorithm is sequential, but equal-sized groups are interchangeable and the best-fit shard keeps receiving them
until it is full. Packing therefore needs only a histogram of group sizes and assigns whole rank ranges. A corpus of
``n`` bytes has fewer than ``sqrt(2 n)`` distinct sizes. Spark ranks the groups and joins them to those ranges.
"""

from bisect import bisect_left
from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    crc32,
    desc,
    explode,
    lit,
    md5,
    octet_length,
    sequence,
    struct,
    to_json,
    unhex,
)

from wakeline.functions.numbers import int_div
from wakeline.llm.capacity_tree import CapacityTree
from wakeline.llm.corpus import document_key, text_or_empty
from wakeline.operators.skew import HotKeys, join_salted
from wakeline.operators.totals import with_exclusive_prefix_sums
from wakeline.sources.scratch import materialize
from wakeline.sources.sinks import write_parquet

_RANKS_PER_JOIN_KEY = 256

# (group size, group count) pairs in descending size order.
Histogram = Sequence[tuple[int, int]]


class ShardAssignment(NamedTuple):
    """Maps group ranks ``first`` to ``last`` (inclusive, zero-based, by descending size) to ``shard``."""

    first: int
    last: int
    shard: int


def best_fit_decreasing(histogram: Histogram, capacity: int) -> list[ShardAssignment]:
    """Pack groups into shards numbered from 0. A group larger than the capacity gets its own shard."""
    assignments = []
    open_shards = CapacityTree()
    num_shards = 0
    rank = 0
    for size, num_groups in histogram:
        while num_groups:
            free_space, shard = open_shards.take_tightest(size) or (
                max(capacity, size),
                num_shards,
            )
            num_shards = max(num_shards, shard + 1)
            num_packed = min(num_groups, free_space // size)
            open_shards.add(free_space - num_packed * size, shard)
            first_rank = (
                assignments.pop().first
                if assignments and assignments[-1].shard == shard
                else rank
            )
            rank = rank + num_packed
            num_groups = num_groups - num_packed
            assignments.append(ShardAssignment(first_rank, rank - 1, shard))
    return assignments


def find_min_capacity(histogram: Histogram, shards: int) -> int:
    """Find a capacity at which the groups fit into ``shards`` shards but would not with one byte less.

    Best fit wastes little space, so the search starts at the even-split lower bound and usually ends there.
    """

    def fits(capacity: int) -> bool:
        return all(
            assignment.shard < shards
            for assignment in best_fit_decreasing(histogram, capacity)
        )

    if sum(num_groups for _, num_groups in histogram) <= shards:
        return 1
    remaining_bytes = sum(size * num_groups for size, num_groups in histogram)
    remaining_shards = shards
    for size, num_groups in histogram:
        if size * remaining_shards <= remaining_bytes:
            break
        # A group larger than the average remaining shard size gets its own shard.
        remaining_bytes = remaining_bytes - size * num_groups
        remaining_shards = remaining_shards - num_groups
    lower_bound = -(-remaining_bytes // remaining_shards)
    slack = 0
    while not fits(lower_bound + slack):
        slack = 2 * slack + 1
    return lower_bound + bisect_left(
        range(slack),
        True,
        (slack + 1) // 2,
        key=lambda extra: fits(lower_bound + extra),
    )


def assign_shards(
    docs: DataFrame,
    *,
    capacity: int | None = None,
    shards: int | None = None,
    group: Column | None = None
) -> DataFrame:
    """Return a shard manifest with ``(doc_id, size, text_crc32, shard, slot)`` for every row.

    Pass either ``capacity`` in bytes, to pack into few shards of that size, or ``shards``, to use the minimum capacity
    that needs at most that many, which makes them nearly equal in size. Documents with the same ``group`` value
    (identical text by default) share a shard and occupy adjacent slots. Slots are contiguous and start at 0.

    A document's size is its UTF-8 byte length plus one for a separator. Null text is treated as empty, with size 1 and
    checksum 0. Null is a valid group key, and each duplicate row gets its own slot. An oversized group, such as one
    very long text, gets its own shard. Groups of equal size are ordered by digest.
    """
    return _build_manifest(docs, capacity, shards, group).select(
        "key.doc_id", "size", "text_crc32", "shard", "slot"
    )


def write_shards(
    docs: DataFrame,
    path: str,
    *,
    capacity: int | None = None,
    shards: int | None = None,
    group: Column | None = None
) -> DataFrame:
    """Write ``(doc_id, text, slot)`` as Parquet, partitioned by shard and sorted by slot. See :func:`assign_shards`."""
    texts = docs.select(document_key().alias("key"), "text").dropDuplicates(["key"])
    sharded = _build_manifest(docs, capacity, shards, group).join(texts, "key")
    return write_parquet(
        sharded.select("key.doc_id", "text", "slot", "shard").orderBy("shard", "slot"),
        path,
        ["shard"],
    )


def _build_manifest(
    docs: DataFrame, capacity: int | None, shards: int | None, group: Column | None
) -> DataFrame:
    if (capacity is None) == (shards is None) or (
        shards if capacity is None else capacity
    ) < 1:
        raise ValueError(
            "give either a positive capacity or a positive number of shards"
        )
    text = text_or_empty()
    group_key = text if group is None else to_json(struct(group.alias("group")))
    members = docs.select(
        document_key().alias("key"),
        (octet_length(text).cast("long") + 1).alias("size"),
        crc32(text).alias("text_crc32"),
        unhex(md5(group_key)).alias("group"),
    )
    members = materialize(members, "shard_members")
    groups = members.groupBy("group").agg(
        F.sum("size").alias("group_size"), count("*").alias("rows")
    )
    groups = materialize(groups, "shard_groups")

    histogram = sorted(
        map(tuple, groups.groupBy("group_size").count().collect()), reverse=True
    )
    assignments = best_fit_decreasing(
        histogram, capacity or find_min_capacity(histogram, shards)
    )
    ranked_groups = with_exclusive_prefix_sums(
        groups, [], [desc("group_size"), "group"], rank=lit(1)
    )
    sharded = join_salted(
        members,
        _join_shard_assignments(ranked_groups, assignments),
        ["group"],
        HotKeys.find(groups, ["group"], "rows"),
    )
    return with_exclusive_prefix_sums(
        sharded.drop("group"), ["shard"], ["rank", "key"], slot=lit(1)
    )


def _join_shard_assignments(
    ranked_groups: DataFrame, assignments: Sequence[ShardAssignment]
) -> DataFrame:
    """Return ``(group, rank, shard)``. The range join is implemented as an equi-join on blocks of ranks."""
    schema = pa.schema({"first": pa.int64(), "last": pa.int64(), "shard": pa.int32()})
    table = pa.Table.from_pylist(
        [assignment._asdict() for assignment in assignments], schema
    )
    blocks = sequence(
        int_div("first", _RANKS_PER_JOIN_KEY), int_div("last", _RANKS_PER_JOIN_KEY)
    )
    return (
        ranked_groups.withColumn("block", int_div("rank", _RANKS_PER_JOIN_KEY))
        .join(
            ranked_groups.sparkSession.createDataFrame(table).withColumn(
                "block", explode(blocks)
            ),
            "block",
        )
        .filter(col("rank").between(col("first"), col("last")))
        .select("group", "rank", "shard")
    )
