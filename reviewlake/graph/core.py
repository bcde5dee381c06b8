"""The k-core of the reader-book graph: active readers and frequently reviewed books whose ratings can be compared."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from reviewlake.graph.bipartite import (
    BOOK_COLUMN,
    OPPOSITE_SIDE,
    READER_COLUMN,
    ReaderGraph,
    get_reader_book_pairs,
    reader_graph,
)
from reviewlake.operators.rows import union_with_label
from reviewlake.scratch import checkpoint

_NODE_TYPES = {READER_COLUMN: "reader", BOOK_COLUMN: "book"}


def dense_core(reviews_clean: DataFrame, min_degree: int = 5) -> DataFrame:
    """Return the nodes and degrees of the largest subgraph in which every node has at least ``min_degree`` neighbours.

    Nodes below the threshold are pruned iteratively until none remain. Only pruned nodes send messages along their
    edges, so each edge is shuffled at most twice across all iterations.
    """
    with reader_graph(get_reader_book_pairs(reviews_clean)) as graph:
        degrees = {
            node_type: graph.edges.groupBy(col(side).alias("member_id")).agg(
                count("*").alias("core_degree")
            )
            for side, node_type in _NODE_TYPES.items()
        }
        nodes = union_with_label(degrees, "member_kind").withColumn(
            "full_degree", col("core_degree")
        )
        while True:
            for side in _NODE_TYPES:
                nodes = _prune_low_degree_nodes(nodes, graph, side, min_degree)
            nodes = checkpoint(nodes)
            if nodes.filter(col("core_degree") < min_degree).isEmpty():
                return nodes


def _prune_low_degree_nodes(
    nodes: DataFrame, graph: ReaderGraph, side: str, min_degree: int
) -> DataFrame:
    """Remove the nodes on ``side`` with a degree below ``min_degree`` and decrement their neighbours' degrees."""
    is_low_degree = (col("member_kind") == _NODE_TYPES[side]) & (
        col("core_degree") < min_degree
    )
    opposite_side = OPPOSITE_SIDE[side]
    degree_decrements = graph.edges_with(
        side, nodes.filter(is_low_degree).select(col("member_id").alias(side))
    ).select(
        lit(_NODE_TYPES[opposite_side]).alias("member_kind"),
        col(opposite_side).alias("member_id"),
        lit(-1).alias("core_degree"),
    )
    return (
        nodes.filter(~is_low_degree)
        .unionByName(degree_decrements, allowMissingColumns=True)
        .groupBy("member_kind", "member_id")
        .agg(
            F.sum("core_degree").alias("core_degree"),
            F.max("full_degree").alias("full_degree"),
        )
        .filter(col("full_degree").isNotNull())
    )
