"""Weighted PageRank with uniform teleportation and uniform redistribution from dangling nodes.

Teleportation and dangling nodes only scale the result. The ranks are therefore the normalised solution of
``r = 1 + damping * M r``, where ``M`` contains only the actual edges: the sum of ``(damping * M)^k 1`` over all ``k``.

Each iteration self-joins the path table (repeated squaring), doubling the number of terms summed, so eight iterations
equal 256 power iteration steps. The table can grow to one row per pair of nodes. This suits airport networks, whose
node count does not grow with traffic, but does not scale to graphs with millions of nodes.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit

from wakeline.operators.skew import spread
from wakeline.sources.scratch import make_loop_materializer


def pagerank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-12
) -> DataFrame:
    """Return ``(node, rank)`` for distinct bigint ``nodes(node)`` and the ``edges(source, target, weight)`` among them.

    The ranks sum to 1, with a total error of at most about ``tolerance``.
    """
    if not 0 < damping < 1:
        raise ValueError(f"damping lies strictly between 0 and 1, not at {damping}")
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("outgoing"))
    transition_weight = (damping * col("weight") / col("outgoing")).alias("share")
    # Rows with a null source accumulate the partial rank sums.
    is_rank = isnull("source")
    initial_ranks = nodes.select(lit(None), "node", lit(1.0))
    materialize_paths = make_loop_materializer(nodes.sparkSession, "paths")
    paths = materialize_paths(
        edges.join(out_weights, "source")
        .select("source", "target", transition_weight)
        .union(initial_ranks)
    )
    for _ in range(math.ceil(math.log2(math.log(tolerance * (1 - damping), damping)))):
        join_sides = spread(
            paths.toDF("source", "middle", "first"), "source"
        ), paths.toDF("middle", "target", "second")
        extended_paths = DataFrame.join(*join_sides, "middle").select(
            "source", "target", col("first") * col("second")
        )
        paths = materialize_paths(
            paths.filter(is_rank)
            .union(extended_paths)
            .groupBy("source", "target")
            .agg(F.sum("share").alias("share"))
        )
    ranks = paths.filter(is_rank)
    return ranks.select(
        "target", col("share") / ranks.agg(F.sum("share")).scalar()
    ).toDF("node", "rank")
