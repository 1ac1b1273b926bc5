"""Detect coordinated accounts whose activity suggests a shared script or template."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, lit

from wakeline.canvas.bots import DEFAULT_RULES, BotRules, heavy_users
from wakeline.canvas.layout import SIZE, cell_index, is_on_canvas, filter_timestamped
from wakeline.functions.numbers import int_div, or_zero
from wakeline.functions.times import SECOND, period_index
from wakeline.operators.components import connected_components
from wakeline.operators.similar_sets import (
    fold_identical,
    find_overlapping_pairs,
    find_similar_pairs,
)
from wakeline.operators.skew import semi_join_groups, spread
from wakeline.sources.scratch import materialize

AREA_SIZE = 50


def coordinated_user_groups(
    placements: DataFrame, min_shared: int = 5, rules: BotRules = DEFAULT_RULES
) -> DataFrame:
    """Find groups of heavy users who repeatedly painted the same 50x50 area in the same second.

    Two users share an edge if they co-occur at least ``min_shared`` times. Groups are the connected components,
    identified by their minimum user ID. Accounts with identical co-occurrence sets are collapsed into one
    representative, so a script driving many accounts in lockstep generates no pairs among them.
    """
    areas_per_axis = SIZE // AREA_SIZE
    slot = (
        period_index("placed_at", SECOND) * areas_per_axis + int_div("y", AREA_SIZE)
    ) * areas_per_axis + int_div("x", AREA_SIZE)
    with_user_id = placements.filter(col("user_id").isNotNull())
    user_slots = semi_join_groups(
        filter_timestamped(with_user_id).filter(is_on_canvas()),
        heavy_users(with_user_id, rules),
        ["user_id"],
        "events",
    )
    user_slots = user_slots.select(
        col("user_id").alias("owner"), slot.alias("item")
    ).distinct()
    shared_slots = user_slots.groupBy("item").count().filter(col("count") > 1)
    sets = fold_identical(
        user_slots.join(shared_slots, "item", "left_semi"), min_shared
    )

    edges = materialize(
        find_overlapping_pairs(sets.members, min_shared).select("a", "b"), "links"
    )
    account_counts = sets.owners.groupBy("leader").agg(count("*").alias("accounts"))
    neighbour_counts = (
        edges.union(edges.select("b", "a"))
        .join(account_counts.withColumnRenamed("leader", "b"), "b")
        .groupBy(col("a").alias("leader"))
        .agg(F.sum("accounts").alias("partners"))
    )
    connected_nodes = (
        account_counts.join(neighbour_counts, "leader", "left")
        .join(
            connected_components(edges).withColumnRenamed("node", "leader"),
            "leader",
            "left",
        )
        .withColumn("group_id", coalesce("component", "leader"))
        .withColumn("links", col("accounts") - 1 + or_zero("partners"))
        .filter(col("links") > 0)
    )
    group_sizes = connected_nodes.groupBy("group_id").agg(
        F.sum("accounts").alias("group_size")
    )
    members = sets.owners.join(connected_nodes.join(group_sizes, "group_id"), "leader")
    return members.select(
        col("owner").alias("user_id"), "group_id", "group_size", "links"
    )


def similar_painters(
    placements: DataFrame, min_cells: int = 20, min_similarity: float = 0.5
) -> DataFrame:
    """Find user pairs whose sets of painted cells have a Jaccard similarity of at least ``min_similarity``.

    Reported values are exact. The false negative rate is about 0.5% at the threshold and
    much lower above it.
    """
    valid_placements = placements.filter(col("user_id").isNotNull() & is_on_canvas())
    user_cells = valid_placements.select(
        col("user_id").alias("owner"), cell_index().alias("item")
    ).distinct()
    sets = fold_identical(user_cells, min_cells)
    duplicate_sets = (
        sets.owners.filter(col("owner") != col("leader"))
        .select("leader", "size")
        .distinct()
    )
    matches = find_similar_pairs(sets.members, min_similarity).union(
        duplicate_sets.select("leader", "leader", "size", lit(1.0))
    )
    left_user = col("one")
    right_user = col("other")
    left_expanded = matches.join(
        sets.owners.select(col("leader").alias("a"), col("owner").alias("one")), "a"
    )
    return (
        spread(left_expanded, "one")
        .join(
            sets.owners.select(col("leader").alias("b"), col("owner").alias("other")),
            "b",
        )
        .filter((col("a") != col("b")) | (left_user < right_user))
        .select(
            least(left_user, right_user).alias("user_a"),
            greatest(left_user, right_user).alias("user_b"),
            col("shared").alias("shared_cells"),
            "similarity",
        )
    )
