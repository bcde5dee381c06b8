"""Byte-level byte-pair encoding (BPE) and decoding, compatible with tiktoken.

Each pre-tokenized piece has a segment tree over its byte positions. A leaf stores the rank of the pair starting there,
with the position packed into the low bits, and an internal node stores the minimum of its children. The root is thus
the leftmost lowest-rank pair. A merge updates three leaves (its own and its two active neighbours) in O(log n) each.
The trees for a block's distinct pieces share one array and merge in lockstep; very long pieces are merged individually.
"""

import base64
from collections.abc import Sequence
from itertools import chain
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from reviewlake.functions import ColumnOrName, as_column
from reviewlake.llm.batches import (
    iter_block_slices,
    concat_lists,
    to_list_array,
    apply_text_udf,
    configure_workers,
)

# Pre-tokenization pattern for the public 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_MAX_LEAVES_PER_BATCH = 2**16
_SPLIT_BATCH_BYTES = 2**17

# With fewer trees than this, a vectorized merge step is slower than plain Python.
_MIN_TREES_TO_VECTORIZE = 16


class Vocabulary:
    """A BPE vocabulary: token bytes indexed by rank, and a merge table that maps token pairs to their merged rank."""

    def __init__(self, tokens: Sequence[bytes | None]):
        """A token's index in ``tokens`` is both its rank and its ID. None marks an unused ID."""
        ranks = {token: rank for rank, token in enumerate(tokens) if token}
        if any(bytes([value]) not in ranks for value in range(256)):
            raise ValueError("A byte-level vocabulary needs a token for every byte")
        self.tokens = pa.array(tokens, pa.binary())
        self.byte_ids = np.array([ranks[bytes([value])] for value in range(256)])
        self.absent = len(tokens)
        merges = {
            self._pair(ranks[token[:split]], ranks[token[split:]]): rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self._pairs, self._ranks = pd.Index(list(merges), np.int64), np.array(
            [*merges.values(), self.absent]
        )
        self._merges = merges

    @classmethod
    def read(cls, path: str) -> "Vocabulary":
        """Load a local file with one base64 token and its rank per line. Executors do not need access to the file."""
        lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
        tokens = {int(rank): base64.b64decode(token) for token, rank in lines}
        return cls([tokens.get(rank) for rank in range(max(tokens) + 1)])

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merged token ID for each pair, or the ``absent`` sentinel, which ranks after every token."""
        return self._ranks[self._pairs.get_indexer(self._pair(left, right))]

    def merged_one(self, left: int, right: int) -> int:
        """Scalar version of ``merged``."""
        return self._merges.get(self._pair(left, right), self.absent)

    def _pair(self, left, right):
        return left * (self.absent + 1) + right


def encode(
    text: ColumnOrName, vocabulary: Vocabulary, pattern: str = SPLIT_PATTERN
) -> Column:
    """Encode the full text as token IDs, encoding each match of ``pattern`` independently.

    Null or empty text yields an empty array. Special tokens are treated as ordinary text. Pieces can be any length, and
    rank ties are broken by merging the leftmost pair. Identical texts get identical IDs, regardless of other rows.

    Letter and number classes follow the Unicode version of the ``regex`` package. Splits may differ from tiktoken's
    around characters newer than its Unicode tables, but the IDs still decode to the original text.
    """
    splitter = regex.compile(pattern)
    if splitter.groups:
        raise ValueError("The pattern must not have capturing groups")

    def encode_block(texts: pa.Array) -> pa.Array:
        piece_arrays, piece_counts = [], []
        for block in iter_block_slices(
            pc.binary_length(texts).to_numpy(), _SPLIT_BATCH_BYTES
        ):
            matches = [
                splitter.findall(text, concurrent=False)
                for text in texts[block].to_pylist()
            ]
            piece_arrays.append(
                pa.array(list(chain.from_iterable(matches)), pa.string())
            )
            piece_counts += map(len, matches)
        pieces = pa.concat_arrays(piece_arrays).dictionary_encode()
        return concat_lists(
            _encode_pieces(pieces.dictionary, vocabulary).take(pieces.indices),
            np.array(piece_counts),
        )

    return apply_text_udf(encode_block, text, "array<int>")


def decode(ids: ColumnOrName, vocabulary: Vocabulary) -> Column:
    """Decode token IDs to bytes. The result is null if the array is null or contains a null or unknown ID."""
    configure_workers(SparkSession.active())
    tokens = vocabulary.tokens

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        flat_ids = id_lists.flatten().fill_null(-1).to_numpy()
        token_bytes = tokens.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(tokens)))
        )
        joined = pc.binary_join(
            to_list_array(
                token_bytes, id_lists.value_lengths().fill_null(0).to_numpy()
            ),
            b"",
        )
        return pc.if_else(id_lists.is_valid(), joined, None)

    return arrow_udf(decode_batch, "binary")(as_column(ids))


def pack_token_ids(ids: ColumnOrName) -> Column:
    """Serialize token IDs as little-endian uint32, the format that training jobs read. Null becomes empty bytes."""
    configure_workers(SparkSession.active())

    def pack_batch(id_lists: pa.Array) -> pa.Array:
        ends = np.cumsum(id_lists.value_lengths().fill_null(0).to_numpy())
        rows = np.split(id_lists.flatten().to_numpy().astype("<u4"), ends)[:-1]
        return pa.array([row.tobytes() for row in rows], pa.binary())

    return arrow_udf(pack_batch, "binary")(as_column(ids))


def _encode_pieces(pieces: pa.Array, vocabulary: Vocabulary) -> pa.ListArray:
    """Return the token IDs of each piece. A piece in the vocabulary maps to that token, even if no merges produce it."""
    exact_ids = pc.index_in(pieces.cast(pa.binary()), vocabulary.tokens)
    return pc.if_else(
        exact_ids.is_valid(),
        to_list_array(exact_ids, np.ones(len(exact_ids), int)),
        _merge_pieces(pieces, vocabulary),
    )


def _merge_pieces(pieces: pa.Array, vocabulary: Vocabulary) -> pa.ListArray:
    """Apply BPE merges to each piece and return its token IDs. Pieces are batched by segment tree height."""
    lengths = pc.binary_length(pieces).to_numpy()
    piece_bytes = np.frombuffer(pieces.buffers()[2] or b"", np.uint8)
    starts = np.cumsum(lengths) - lengths
    heights = np.frexp(np.maximum(lengths, 1))[1]
    results = [pa.array([], pa.list_(pa.int32()))]
    for height in np.unique(heights).tolist():
        piece_indices = np.flatnonzero(heights == height)
        positions = np.arange(2**height)
        batch_size = max(_MAX_LEAVES_PER_BATCH >> height, 1)
        for batch in np.split(
            piece_indices, range(batch_size, len(piece_indices), batch_size)
        ):
            tokens = np.full((len(batch), 2**height), vocabulary.absent)
            in_bounds = positions < lengths[batch, None]
            tokens[in_bounds] = vocabulary.byte_ids[
                piece_bytes[(starts[batch, None] + positions)[in_bounds]]
            ]
            if len(batch) >= _MIN_TREES_TO_VECTORIZE:
                _merge_vectorized(tokens.ravel(), height, vocabulary)
            else:
                tokens = np.array(
                    [
                        _merge_single_piece(piece, vocabulary)
                        for piece in tokens.tolist()
                    ]
                )
            is_token = tokens != vocabulary.absent
            results.append(
                to_list_array(tokens[is_token].astype(np.int32), is_token.sum(axis=1))
            )
    return pa.concat_arrays(results).take(
        np.argsort(np.argsort(heights, kind="stable"))
    )


def _merge_single_piece(tokens: list[int], vocabulary: Vocabulary) -> list[int]:
    """Scalar version of ``_merge_vectorized`` for one piece. The children of tree node i are at 2i and 2i + 1."""
    size, absent = len(tokens), vocabulary.absent
    prev_pos = [size - 1, *range(size - 1)]
    next_pos = [*range(1, size), 0]
    tree = [absent << 32] * (2 * size)

    def update(position: int) -> None:
        node = size + position
        value = (
            vocabulary.merged_one(tokens[position], tokens[next_pos[position]]) << 32
            | position
        )
        while node and tree[node] != value:
            tree[node] = value
            node, value = node >> 1, min(value, tree[node ^ 1])

    for position in range(tokens.index(absent)):
        update(position)
    while tree[1] >> 32 < absent:
        rank, left = divmod(tree[1], 2**32)
        right = next_pos[left]
        tokens[left], tokens[right] = rank, absent
        next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
        for position in (prev_pos[left], right, left):
            update(position)
    return tokens


def _merge_vectorized(tokens: np.ndarray, height: int, vocabulary: Vocabulary) -> None:
    """Apply BPE merges in place. Each piece occupies ``2**height`` positions, the last of which is always ``absent``."""
    positions = np.arange(len(tokens))
    prev_pos = np.roll(positions, 1)
    next_pos = np.roll(positions, -1)
    trees = _SegmentTrees(vocabulary.merged(tokens, tokens[next_pos]), height)
    while True:
        ranks, left = trees.least(below=vocabulary.absent)
        if not len(left):
            return
        previous, right = prev_pos[left], next_pos[left]
        following = next_pos[right]
        tokens[left], tokens[right] = ranks, vocabulary.absent
        next_pos[left], prev_pos[following] = following, left
        pair_starts = np.concatenate([previous, left])
        new_ranks = vocabulary.merged(
            tokens[pair_starts], tokens[next_pos[pair_starts]]
        )
        trees.update(
            np.concatenate([pair_starts, right]),
            np.concatenate([new_ranks, tokens[right]]),
        )


class _SegmentTrees:
    """Min segment trees of equal height over consecutive position ranges, stored level by level from the leaves up."""

    def __init__(self, ranks: np.ndarray, height: int):
        self._levels = [ranks << 32 | np.arange(len(ranks))]
        for _ in range(height):
            self._levels.append(
                np.minimum(self._levels[-1][::2], self._levels[-1][1::2])
            )

    def least(self, below: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the minimum rank and its leftmost position for each tree whose minimum is less than ``below``."""
        roots = self._levels[-1]
        roots = roots[roots < below << 32]
        return roots >> 32, roots & 0xFFFFFFFF

    def update(self, positions: np.ndarray, ranks: np.ndarray) -> None:
        """Set the leaves at ``positions`` and propagate the changes up to the roots."""
        nodes, values = positions, ranks << 32 | positions
        for level in self._levels[:-1]:
            level[nodes] = values
            nodes, values = nodes >> 1, np.minimum(values, level[nodes ^ 1])
        self._levels[-1][nodes] = values
