"""Set similarity joins that find owners with overlapping sets without an all-pairs comparison.

Sets are represented as distinct ``(owner, item)`` rows throughout, so a large set is never collected into an array.
Identical sets are deduplicated first. A filtering step then assigns signatures to each owner, and only owners that
share a signature are compared.

Near-duplicate sets share most of their signatures and would produce the same candidate pair for each one. To avoid
this, owners with the same minimum signature hash form a group (the ``party`` column), and groups are matched and
shuffled instead of owners. For each candidate pair of groups, the common items are encoded as bitsets, and each owner
pair's intersection is counted once, 64 items at a time.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_size,
    bit_count,
    bit_or,
    bit_xor,
    call_function,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from wakeline.functions.numbers import null_as_false, int_div, or_zero
from wakeline.operators.skew import spread
from wakeline.operators.totals import with_exclusive_prefix_sums
from wakeline.sources.scratch import materialize

# Items with more owners than this are treated as frequent.
MAX_UNCROWDED = 20
# Maximum owners per group. Groups that share a signature are joined in blocks of about the same size.
OWNERS_PER_BLOCK = 256
# Sets with more items than this are hashed in their input partitions rather than in a single task.
MAX_ITEMS_PER_TASK = 10_000
# Target per-band collision probability for a pair exactly at the minimum similarity. Determines the band length.
_BAND_MATCH_CHANCE = 1 / 8


@dataclass(frozen=True)
class DistinctSets:
    """The result of deduplicating identical sets.

    ``owners`` is ``(owner, leader, size)``, where ``leader`` is the set's representative: its smallest owner.
    ``members`` is ``(owner, item, size)`` for the representatives only.
    """

    owners: DataFrame
    members: DataFrame


def fold_identical(members: DataFrame, min_size: int) -> DistinctSets:
    """Drop sets with fewer than ``min_size`` items and deduplicate the rest by size and a 128-bit fingerprint."""
    members = materialize(members.select("owner", "item"), "members")
    fingerprint = struct(*(bit_xor(xxhash64(lit(seed), "item")) for seed in range(2)))
    sets = members.groupBy("owner").agg(
        count("*").alias("size"), fingerprint.alias("fingerprint")
    )
    sets = sets.filter(col("size") >= min_size)
    representatives = sets.groupBy("size", "fingerprint").agg(
        F.min("owner").alias("leader")
    )
    owners = materialize(
        sets.join(representatives, ["size", "fingerprint"]).select(
            "owner", "leader", "size"
        ),
        "owners",
    )
    representative_members = members.join(
        owners.filter(col("owner") == col("leader")), "owner"
    )
    return DistinctSets(
        owners,
        materialize(
            representative_members.select("owner", "item", "size"), "leading_members"
        ),
    )


def find_overlapping_pairs(members: DataFrame, min_shared: int) -> DataFrame:
    """Return all owner pairs ``(a, b, shared)``, with ``a < b``, that share at least ``min_shared`` items.

    Uses an exact prefix filter. Each owner excludes up to ``min_shared - 1`` frequent items from its signatures, most
    frequent first, so near-universal items generate no candidates. The item order is global, so a pair's overlap on
    excluded items is at most the larger of its two exclusion counts. The remaining overlap must come from signature
    matches, which prunes incidental candidates before any items are looked up.
    """
    item_counts = members.groupBy("item").agg(count("*").alias("popularity"))
    frequent_items = materialize(
        item_counts.filter(col("popularity") > MAX_UNCROWDED), "crowded_items"
    )
    # Spark applies the per-owner row limit before shuffling for this window.
    frequency_rank = row_number().over(
        Window.partitionBy("owner").orderBy(desc("popularity"), "item")
    )
    excluded_items = (
        members.join(frequent_items, "item")
        .withColumn("place", frequency_rank)
        .filter(col("place") < min_shared)
        .groupBy("owner")
        .agg(collect_list("item").alias("aside"))
    )
    signatures = (
        members.join(materialize(excluded_items, "set_aside"), "owner", "left")
        .filter(~null_as_false(array_contains("aside", col("item"))))
        .select(
            "owner",
            or_zero(array_size("aside")).alias("aside"),
            col("item").alias("signature"),
        )
    )
    overlap_filter = col("matches") + greatest("aside_a", "aside_b") >= min_shared
    overlaps = _compare_candidates(
        members, signatures, {"aside": F.max("aside")}, overlap_filter
    )
    return overlaps.filter(col("shared") >= min_shared).select("a", "b", "shared")


def find_similar_pairs(
    members: DataFrame, min_similarity: float, recall: float = 0.995
) -> DataFrame:
    """Return pairs ``(a, b, shared, similarity)``, with ``a < b``, whose Jaccard similarity is at least the minimum.

    Candidates come from MinHash LSH banding. The band count is chosen so that a pair exactly at ``min_similarity`` is
    found with probability ``recall``, and more similar pairs with higher probability. The reported values are exact.
    """
    if not (0 < min_similarity < 1 and 0 < recall < 1):
        raise ValueError("min_similarity and recall lie strictly between 0 and 1")
    hashes_per_band = max(1, round(math.log(_BAND_MATCH_CHANCE, min_similarity)))
    num_bands = math.ceil(math.log(1 - recall, 1 - min_similarity**hashes_per_band))
    signatures = _band_signatures(members, num_bands, hashes_per_band)
    size_filter = (
        least("largest_a", "largest_b") / greatest("smallest_a", "smallest_b")
        >= min_similarity
    )
    overlaps = _compare_candidates(
        members,
        signatures,
        {"smallest": F.min("size"), "largest": F.max("size")},
        size_filter,
    )
    similarity = col("shared") / (col("sizes") - col("shared"))
    return overlaps.filter(similarity >= min_similarity).select(
        "a", "b", "shared", similarity.alias("similarity")
    )


def _band_signatures(
    members: DataFrame, num_bands: int, hashes_per_band: int
) -> DataFrame:
    """Return ``(owner, size, signature)`` for each MinHash band of each set.

    Rows are repartitioned by owner before hashing. Otherwise every task holding one of a set's items would shuffle
    partial minima for all bands, which only pays off for very large sets.
    """
    min_hashes = [
        F.min(xxhash64("band", lit(seed), "item")) for seed in range(hashes_per_band)
    ]

    def compute_signatures(df: DataFrame) -> DataFrame:
        banded = df.withColumn("band", explode(sequence(lit(1), lit(num_bands))))
        return (
            banded.groupBy("owner", "size", "band")
            .agg(xxhash64(*min_hashes).alias("signature"))
            .drop("band")
        )

    is_large = col("size") > MAX_ITEMS_PER_TASK
    return compute_signatures(spread(members.filter(~is_large), "owner")).union(
        compute_signatures(members.filter(is_large))
    )


def _compare_candidates(
    members: DataFrame,
    signatures: DataFrame,
    group_aggs: dict[str, Column],
    candidate_filter: Column,
) -> DataFrame:
    """Return owner pairs ``a < b`` from candidate groups, with their summed ``sizes`` and ``shared`` item count.

    Two groups are candidates if they share a signature and pass ``candidate_filter``. The filter can reference their
    common signature count, ``matches``, and each group's ``group_aggs``, suffixed with ``_a`` or ``_b``.
    """
    signatures = materialize(signatures, "signatures")
    min_signatures = materialize(
        signatures.groupBy("owner").agg(F.min(xxhash64("signature")).alias("tag")),
        "tags",
    )
    group_id = xxhash64("tag", int_div("place", OWNERS_PER_BLOCK)).alias("party")
    owner_groups = materialize(
        with_exclusive_prefix_sums(
            min_signatures, ["tag"], ["owner"], place=lit(1)
        ).select("owner", group_id),
        "parties",
    )

    group_signatures = signatures.join(owner_groups, "owner")
    group_aggs = {
        "several": F.min("owner") < F.max("owner"),
        "signatures": count("*"),
        **group_aggs,
    }
    group_stats = group_signatures.groupBy("party").agg(
        *(expr.alias(name) for name, expr in group_aggs.items())
    )
    group_pairs = _find_candidate_pairs(
        group_signatures.select("party", "signature")
        .distinct()
        .join(group_stats, "party")
    )
    candidates = materialize(
        group_pairs.filter(candidate_filter).select(
            "a", "b", "signatures_a", "signatures_b"
        ),
        "candidates",
    )
    candidate_owners = owner_groups.join(
        candidates.select(explode(array("a", "b")).alias("party")).distinct(), "party"
    )
    owner_struct = struct("owner", "size")
    inverted_index = (
        members.join(candidate_owners, "owner")
        .groupBy("party", "item")
        .agg(collect_list(owner_struct).alias("holders"))
    )
    return _count_shared_items(candidates, materialize(inverted_index, "holdings"))


def _find_candidate_pairs(signatures: DataFrame) -> DataFrame:
    """Return group pairs ``a <= b`` with their signature ``matches``. Frequent signatures are split across tasks."""
    stat_columns = signatures.drop("party", "signature").columns
    signature_counts = signatures.groupBy("signature").agg(
        count("*").alias("count"), F.max("several").alias("several")
    )
    num_blocks = (int_div(col("count") - 1, OWNERS_PER_BLOCK) + 1).alias("blocks")
    shared_signatures = signature_counts.filter(
        (col("count") > 1) | col("several")
    ).select("signature", num_blocks)
    blocked_signatures = materialize(
        signatures.join(shared_signatures, "signature"), "shared_signatures"
    )
    join_keys = ["signature", "block_a", "block_b"]

    def build_join_side(side: str, other_side: str) -> DataFrame:
        replicated = blocked_signatures.select(
            "signature",
            col("party").alias(side),
            *(col(name).alias(f"{name}_{side}") for name in stat_columns),
            pmod("party", "blocks").alias(f"block_{side}"),
            explode(sequence(lit(0), col("blocks") - 1)).alias(f"block_{other_side}"),
        )
        return spread(replicated, *join_keys)

    is_canonical_pair = (col("a") < col("b")) | (
        (col("a") == col("b")) & col("several_a")
    )
    group_pairs = (
        build_join_side("a", "b")
        .join(build_join_side("b", "a"), join_keys)
        .filter(is_canonical_pair)
    )
    return group_pairs.groupBy(*group_pairs.drop(*join_keys).columns).agg(
        count("*").alias("matches")
    )


def _count_shared_items(candidates: DataFrame, inverted_index: DataFrame) -> DataFrame:
    """Look up the smaller group's items in the larger group, then count each owner pair's overlap in one partition."""
    a_is_smaller = col("signatures_a") <= col("signatures_b")
    pair_keys = ["smaller", "larger"]
    common_items = (
        candidates.select(
            when(a_is_smaller, col("a")).otherwise(col("b")).alias("smaller"),
            when(a_is_smaller, col("b")).otherwise(col("a")).alias("larger"),
        )
        .join(inverted_index.toDF("smaller", "item", "left"), "smaller")
        .join(inverted_index.toDF("larger", "item", "right"), ["larger", "item"])
    )
    item_position = col("place")
    bitset = struct("holder", "bits")
    bit_mask = call_function("shiftleft", lit(1).cast("long"), item_position % 64)
    left = col("one.holder")
    right = col("other.holder")
    return (
        spread(common_items, *pair_keys)
        .withColumn(
            "place",
            row_number().over(Window.partitionBy(*pair_keys).orderBy("item")) - 1,
        )
        .select(
            *pair_keys,
            "place",
            posexplode(array("left", "right")).alias("side", "holders"),
        )
        .select(*pair_keys, "place", "side", explode("holders").alias("holder"))
        .groupBy(*pair_keys, int_div(item_position, 64).alias("word"), "side", "holder")
        .agg(bit_or(bit_mask).alias("bits"))
        .groupBy(*pair_keys, "word")
        .agg(
            *(
                collect_list(when(col("side") == side, bitset)).alias(f"side_{side}")
                for side in (0, 1)
            )
        )
        .select(*pair_keys, "side_1", explode("side_0").alias("one"))
        .select(*pair_keys, "one", explode("side_1").alias("other"))
        .withColumn("shared", bit_count(col("one.bits").bitwiseAND(col("other.bits"))))
        .filter(
            (col("shared") > 0)
            & ((col("smaller") != col("larger")) | (left.owner < right.owner))
        )
        .groupBy(
            *pair_keys,
            least(left.owner, right.owner).alias("a"),
            greatest(left.owner, right.owner).alias("b"),
            (left["size"] + right["size"]).alias("sizes"),
        )
        .agg(F.sum("shared").alias("shared"))
    )
