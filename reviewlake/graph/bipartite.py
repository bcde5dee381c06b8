"""The bipartite reader-book graph, partitioned for iterative message passing."""

from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame

from reviewlake.operators.cleaning import drop_blank_user_ids
from reviewlake.operators.skew import HotKeys
from reviewlake.scratch import cached, materialize
from reviewlake.session import shuffle_partitions
from reviewlake.sizing import estimate_partitions

READER_COLUMN = "user_id"
BOOK_COLUMN = "book_id"
OPPOSITE_SIDE = {READER_COLUMN: BOOK_COLUMN, BOOK_COLUMN: READER_COLUMN}


def get_reader_book_pairs(reviews_clean: DataFrame) -> DataFrame:
    """Return the distinct reader-book pairs, excluding blank user IDs."""
    return (
        drop_blank_user_ids(reviews_clean).select(READER_COLUMN, BOOK_COLUMN).distinct()
    )


@dataclass(frozen=True)
class ReaderGraph:
    """A bipartite graph with one row in ``edges`` per reader-book pair. Create instances with ``reader_graph``."""

    edges: DataFrame
    hubs: Mapping[str, HotKeys]
    edges_by: Mapping[str, DataFrame]
    partitions: int

    def edges_with(self, side: str, node_values: DataFrame) -> DataFrame:
        """Inner join the edges with ``node_values`` on the node ID column named by ``side``."""
        hot_keys = self.hubs[side]
        if hot_keys.splits:
            node_values = node_values.withColumn("salt", hot_keys.every_salt())
        if self.partitions != shuffle_partitions(node_values.sparkSession):
            node_values = node_values.repartition(
                self.partitions, *_get_partition_keys(hot_keys)
            )
        return self.edges_by[side].join(
            node_values.hint("merge"), _get_partition_keys(hot_keys)
        )


@contextmanager
def reader_graph(edges: DataFrame) -> Iterator[ReaderGraph]:
    """Cache ``edges`` partitioned and sorted by each side, with hot keys salted, so iterations shuffle only node values.

    The edges are first materialized to shared storage, from which lost cache partitions can be recomputed.
    """
    edges = materialize(edges)
    hot_keys = {side: HotKeys.find(edges, side) for side in OPPOSITE_SIDE}
    num_partitions = estimate_partitions(edges)

    def partition_edges(side: str) -> DataFrame:
        keys = _get_partition_keys(hot_keys[side])
        salted = edges.withColumn("salt", hot_keys[side].salt(OPPOSITE_SIDE[side]))
        return salted.repartition(num_partitions, *keys).sortWithinPartitions(keys)

    with ExitStack() as stack:
        edges_by_side = {
            side: stack.enter_context(cached(partition_edges(side)))
            for side in OPPOSITE_SIDE
        }
        yield ReaderGraph(edges, hot_keys, edges_by_side, num_partitions)


def _get_partition_keys(hot_keys: HotKeys) -> list[str]:
    return [*hot_keys.keys, "salt"] if hot_keys.splits else list(hot_keys.keys)
