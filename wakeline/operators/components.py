"""Connected components of an undirected graph with bigint nodes.

The algorithm alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014), so the number of iterations is logarithmic in the component size.
Before each iteration, every task also contracts the edges in its own partition, which avoids most iterations.
Minima are aggregated on the map side and joined back, so no task needs all neighbours of a node.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, greatest, least, when

from wakeline.operators.joins import hint_shuffle_join
from wakeline.operators.skew import HotKeys, join_salted
from wakeline.sources.scratch import make_loop_materializer

EDGES_PER_CONTRACTION = 2_000_000


def connected_components(
    edges: DataFrame, edges_per_contraction: int = EDGES_PER_CONTRACTION
) -> DataFrame:
    """Return ``(node, component)`` for every node with an edge to another node.

    ``edges`` has two columns, the endpoints in either order. Each component is labelled with its minimum node ID.
    """
    endpoints = [col(name).cast("long") for name in edges.columns]
    directed_edges = edges.select(
        greatest(*endpoints).alias("node"), least(*endpoints).alias("to")
    )
    directed_edges = directed_edges.filter(col("node") != col("to"))
    materialize_iteration = make_loop_materializer(edges.sparkSession, "components")
    while True:
        directed_edges = materialize_iteration(
            _contract_within_tasks(directed_edges, edges_per_contraction)
        )
        if _is_star_forest(directed_edges):
            break
        directed_edges = _small_star(_large_star(directed_edges))
    members = explode(array("node", "to")).alias("node")
    return directed_edges.select(members, col("to").alias("component")).distinct()


def _contract_within_tasks(edges: DataFrame, max_edges: int) -> DataFrame:
    """Link each node to the minimum node of its local component, processing partitions in chunks of ``max_edges``."""

    def contract_to_stars(endpoints: np.ndarray) -> pa.RecordBatch:
        nodes, node_idx = np.unique(endpoints, return_inverse=True)
        left, right = node_idx.reshape(2, -1)
        root = np.arange(len(nodes))
        while len(left):
            np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(root, root[root]):
                root = root[root]
            roots_differ = root[left] != root[right]
            left = root[left][roots_differ]
            right = root[right][roots_differ]
        is_leaf = nodes[root] != nodes
        return pa.record_batch({"node": nodes[is_leaf], "to": nodes[root][is_leaf]})

    def contract_batches(batches):
        buffer, num_buffered = [], 0
        for batch in batches:
            for start in range(0, batch.num_rows, max_edges):
                endpoints = np.stack(
                    [
                        column.to_numpy()
                        for column in batch.slice(start, max_edges).columns
                    ]
                )
                if num_buffered + endpoints.shape[1] > max_edges:
                    yield contract_to_stars(np.hstack(buffer))
                    buffer, num_buffered = [], 0
                buffer.append(endpoints)
                num_buffered += endpoints.shape[1]
        if buffer:
            yield contract_to_stars(np.hstack(buffer))

    return edges.mapInArrow(contract_batches, "node long, to long")


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node has exactly one parent, counting a node with incoming edges as its own parent."""
    parents = edges.select(explode(array("node", "to")).alias("member"), "to").groupBy(
        "member"
    )
    return (
        parents.agg((F.min("to") != F.max("to")).alias("torn")).filter("torn").isEmpty()
    )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("to").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, salting high-degree nodes."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "to")
    joined = join_salted(
        edges,
        hint_shuffle_join(min_neighbours),
        ["to"],
        HotKeys.find(edges, ["to"]),
        "left",
    )
    return joined.select("node", coalesce("least", "to").alias("to"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and all its smaller neighbours to its minimum neighbour."""
    joined = edges.join(hint_shuffle_join(_min_neighbours(edges)), "node")
    member = when(col("to") == col("least"), col("node")).otherwise(col("to"))
    return joined.select(member.alias("node"), col("least").alias("to")).distinct()
