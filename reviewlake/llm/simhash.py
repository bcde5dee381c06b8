"""Near-duplicate detection with SimHash (Charikar, 2002), using a range join on per-segment bit counts.

Each fingerprint is split into segments, whose bit counts are its coordinates on a grid. Flipping a bit changes one
coordinate by 1, so the Manhattan distance between two points is a lower bound on the Hamming distance between their
fingerprints. Candidate pairs come from joining on neighbouring grid cells, and those within the bound are verified
against the exact Hamming distance. There are no false negatives.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import batched, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    call_function,
    coalesce,
    col,
    greatest,
    inline,
    least,
    lit,
    row_number,
    shiftleft,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from reviewlake.functions import ColumnOrName, get_hashable_columns
from reviewlake.graph.components import connected_components
from reviewlake.llm.batches import (
    apply_text_udf,
    configure_workers,
    temp_column_name,
    to_utf8_bytes,
)
from reviewlake.operators.skew import join_aggregate, salted_join
from reviewlake.scratch import materialize

SEED = 42
SHINGLE_WORDS = 3
MAX_DISTANCE = 2

# With 32 segments, two unrelated fingerprints are within a Manhattan distance of 2 about once in 5e10 pairs.
NUM_SEGMENTS = 32

_BATCHES_PER_CONTRACTION = 100


def simhash(text: ColumnOrName, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash of the full text, setting each bit that is set in over half its XXH64 shingle hashes.

    ASCII letters are lowercased and words are split on ASCII whitespace. A text shorter than a shingle is treated as a
    single shingle, and a null or blank text has fingerprint 0.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        bits = [
            _compute_majority_bits(content.lower().split(), shingle_words)
            for content in to_utf8_bytes(texts)
        ]
        return pa.array(np.packbits(bits).view(np.int64))

    return apply_text_udf(compute_fingerprints, text, "bigint")


def near_duplicate_groups(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    segments: int = NUM_SEGMENTS,
) -> DataFrame:
    """Add each row's ``fingerprint`` and ``component_id``, the minimum ``key`` in its group, and drop the text column.

    A group is a connected component of fingerprints linked by a Hamming distance of at most ``max_distance``.
    Fingerprints are deduplicated first, so exact duplicates never generate pairs. Null and blank texts form one group.
    Duplicate rows are preserved. Rows with a null key are grouped too, but ``component_id`` is null only if every key
    in the group is null. Existing columns with the output names are overwritten. Texts may be of any length, and empty
    input returns an empty DataFrame.
    """
    fingerprinted_df = materialize(
        docs.withColumn("fingerprint", simhash(text, shingle_words)).drop(
            text, "component_id"
        )
    )
    distinct_df = materialize(
        fingerprinted_df.groupBy("fingerprint").agg(F.min(key).alias("least"))
    )
    roots = _find_component_roots(
        find_near_duplicate_pairs(distinct_df, max_distance, segments)
    )
    with_roots = distinct_df.join(roots, "fingerprint", "left").withColumn(
        "root", coalesce("root", "fingerprint")
    )
    component_ids = with_roots.groupBy("root").agg(F.min("least").alias("component_id"))
    groups = materialize(
        join_aggregate(with_roots, component_ids, ["root"]).select(
            "fingerprint", "component_id"
        )
    )
    return salted_join(fingerprinted_df, groups, ["fingerprint"])


def drop_near_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text", **options: int
) -> DataFrame:
    """Keep the row with the minimum key (nulls last) from each group found by ``near_duplicate_groups``.

    Ties on the key are broken by a hash of the row's values, and identical rows are deduplicated. All columns are
    returned unchanged.
    """
    row_id_col = temp_column_name()
    row_number_col = temp_column_name()
    hashable_cols = get_hashable_columns(docs)
    # Cast the row id to the nullable schema it has once materialized, so the window and the join share one shuffle.
    row_id_type = (
        f"struct<unnamed: boolean, key: {docs.select(key).dtypes[0][1]}, hash: bigint>"
    )
    keyed_df = docs.withColumn(
        row_id_col,
        struct(col(key).isNull(), key, xxhash64(*hashable_cols)).cast(row_id_type),
    )
    groups = near_duplicate_groups(
        keyed_df.select(row_id_col, text), row_id_col, text, **options
    )
    canonical_ids = groups.select(col("component_id").alias(row_id_col)).distinct()
    deduplicated_df = keyed_df.withColumn(
        row_number_col, row_number().over(Window.partitionBy(row_id_col).orderBy(key))
    ).filter(col(row_number_col) == 1)
    return deduplicated_df.join(canonical_ids, row_id_col, "left_semi").drop(
        row_id_col, row_number_col
    )


def find_near_duplicate_pairs(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    segments: int = NUM_SEGMENTS,
) -> DataFrame:
    """Return the ``low``, ``high`` pairs of fingerprints within a Hamming distance of ``max_distance``.

    The input ``fingerprint`` values must be distinct. The search is meet-in-the-middle: of two points in range, one
    has at least as many bits set as the other, so at least half of its steps towards the other are decrements. One
    side of the join is expanded by half the distance using decrements only, and the other by the remainder in both
    directions, so every such pair shares a cell. More ``segments`` give fewer false-positive candidates but more cells
    per point, so prefer 8 or 16 for distances above 2.
    """
    if segments not in (1, 2, 4, 8, 16, 32):
        raise ValueError("The segments must be 1, 2, 4, 8, 16 or 32")
    width = 64 // segments
    bit_fields = [
        shiftleft(count, width * index)
        for index, count in enumerate(_segment_bit_counts("fingerprint", width))
    ]
    points = fingerprints.select(
        "fingerprint",
        reduce(lambda acc, field: acc.bitwiseOR(field), bit_fields).alias("cell"),
    )
    left_cells = _expand_to_neighbour_cells(
        points, (max_distance + 1) // 2, [-1], width
    ).withColumnRenamed("fingerprint", "one")
    right_cells = _expand_to_neighbour_cells(
        points, max_distance // 2, [-1, 1], width
    ).withColumnRenamed("fingerprint", "other")

    left, right = col("one"), col("other")
    manhattan_distance = sum(
        F.abs(a - b)
        for a, b in zip(
            _segment_bit_counts("one", width),
            _segment_bit_counts("other", width),
            strict=True,
        )
    )
    # Force a sort-merge join: Spark's size estimate ignores the expansion from points to cells, so it would broadcast
    # a table dozens of times larger than the broadcast threshold.
    candidates = left_cells.join(right_cells.hint("merge"), "cell").filter(
        (left != right) & (manhattan_distance <= max_distance)
    )
    verified = candidates.filter(bit_count(left.bitwiseXOR(right)) <= max_distance)
    return verified.select(
        least(left, right).alias("low"), greatest(left, right).alias("high")
    ).distinct()


def _segment_bit_counts(col_name: str, width: int) -> list[Column]:
    segments = (
        shiftrightunsigned(shiftleft(col_name, start), 64 - width)
        for start in range(0, 64, width)
    )
    return [bit_count(segment).cast("bigint") for segment in segments]


def _expand_to_neighbour_cells(
    points: DataFrame, max_steps: int, directions: list[int], width: int
) -> DataFrame:
    """Explode each point into a row per ``cell`` within ``max_steps``. A cell packs each count into ``width`` bits."""
    moves = [
        (0, 0),
        *(
            (shift, direction)
            for shift in range(0, 64, width)
            for direction in directions
        ),
    ]
    moves_array = array(
        *[struct(*map(lit, (index, *move))) for index, move in enumerate(moves)]
    )
    cell, shift = col("cell"), col("shift")
    count = call_function("shiftrightunsigned", cell, shift).bitwiseAND(2 * width - 1)
    new_count = count + col("direction")
    points = points.withColumn("last", lit(0))
    for _ in range(max_steps):
        expanded_df = points.select(
            "*", inline(moves_array).alias("move", "shift", "direction")
        )
        # Apply moves in a fixed order to avoid generating the same cell once per permutation.
        expanded_df = expanded_df.filter(
            (col("move") >= col("last")) & new_count.between(0, width)
        )
        new_cell = cell.bitwiseXOR(
            call_function("shiftleft", count.bitwiseXOR(new_count), shift)
        )
        points = expanded_df.select(
            "fingerprint", new_cell.alias("cell"), col("move").alias("last")
        )
    return points.drop("last")


def _find_component_roots(pairs: DataFrame) -> DataFrame:
    """Map each ``fingerprint`` in ``pairs`` to the ``root`` of its connected component.

    Each task first contracts the edges in its partition, a bounded number at a time. A fingerprint with several local
    roots creates edges between those roots, and ``connected_components`` only has to iterate over these edges.
    """
    configure_workers(pairs.sparkSession)
    local_roots = materialize(
        pairs.mapInArrow(_contract_local_edges, "fingerprint bigint, neighbour bigint")
    )
    min_roots = local_roots.groupBy("fingerprint").agg(F.min("neighbour").alias("node"))
    nodes = local_roots.select(col("neighbour").alias("node")).distinct()
    components = connected_components(nodes, local_roots.join(min_roots, "fingerprint"))
    return materialize(
        join_aggregate(min_roots, components, ["node"]).select(
            "fingerprint", col("component").alias("root")
        )
    )


def _contract_local_edges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch_group in batched(batches, _BATCHES_PER_CONTRACTION):
        edges = pa.Table.from_batches(batch_group)
        nodes, endpoints = np.unique(
            [edges["low"].to_numpy(), edges["high"].to_numpy()], return_inverse=True
        )
        parents = np.arange(len(nodes))
        while (endpoints[0] != endpoints[1]).any():
            np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
            while (parents != parents[parents]).any():
                parents = parents[parents]
            endpoints = parents[endpoints]
        yield pa.record_batch({"fingerprint": nodes, "neighbour": nodes[parents]})


def _compute_majority_bits(words: list[bytes], shingle_words: int) -> np.ndarray:
    shingles = zip(
        *[words[start:] for start in range(min(shingle_words, len(words)))],
        strict=False,
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), np.uint64
    )
    return 2 * np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(
        axis=0, dtype=np.uint32
    ) > len(hashes)
