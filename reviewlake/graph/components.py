"""Connected components by iterative graph contraction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    least,
    lit,
    stack,
    struct,
    xxhash64,
)

from reviewlake.operators.skew import HotKeys, join_aggregate, salted_join
from reviewlake.scratch import materialize


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component`` (the smallest node ID in it) and that component's ``size``.

    ``nodes`` contains distinct IDs in ``node``; ``edges`` contains undirected edges between ``node`` and ``neighbour``.

    Each iteration ranks nodes with a newly seeded hash and merges every node into the lowest-ranked of itself and its
    neighbours (Bögeholz, Brand and Todor, 2020). The graph shrinks by a constant factor each time, so even a long path
    takes a logarithmic number of iterations, whereas label propagation would take one per edge.
    """
    mappings = []
    edges = materialize(_symmetrize_edges(edges))
    while not edges.isEmpty():
        seed = lit(len(mappings))
        lowest_ranked = least(
            *[
                struct(xxhash64(seed, endpoint), col(endpoint).alias("id"))
                for endpoint in ("node", "neighbour")
            ]
        )
        targets = edges.groupBy("node").agg(F.min(lowest_ranked)["id"].alias("target"))
        mappings.append(targets)
        edges = materialize(_contract_edges(edges, targets))

    roots = nodes.select("node", col("node").alias("target"))
    if mappings:
        composed_mapping = mappings.pop()
        while mappings:
            composed_mapping = _compose_mappings(mappings.pop(), composed_mapping)
        roots = _compose_mappings(roots, composed_mapping)
    component_stats = roots.groupBy("target").agg(
        F.min("node").alias("component"), count("*").alias("size")
    )
    return join_aggregate(roots, component_stats, ["target"]).drop("target")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    both_directions = stack(lit(2), "node", "neighbour", "neighbour", "node").alias(
        "node", "neighbour"
    )
    return (
        edges.filter(col("node") != col("neighbour")).select(both_directions).distinct()
    )


def _contract_edges(edges: DataFrame, targets: DataFrame) -> DataFrame:
    """Map both endpoints of every edge to their targets. The edges are symmetric, so swapping endpoints is safe."""
    hot_keys = HotKeys.find(edges, "node")
    for _ in range(2):
        joined = salted_join(edges, targets, ["node"], hot=hot_keys)
        edges = joined.select(
            col("neighbour").alias("node"), col("target").alias("neighbour")
        )
    return edges.filter(col("node") != col("neighbour")).distinct()


def _compose_mappings(first: DataFrame, second: DataFrame) -> DataFrame:
    """Compose two node-to-target mappings, applying ``first`` then ``second``. Targets not in ``second`` are unchanged."""
    next_targets = second.select(
        col("node").alias("target"), col("target").alias("onward")
    )
    return join_aggregate(first, next_targets, ["target"], "left").select(
        "node", coalesce("onward", "target").alias("target")
    )
