"""Bin packing of tokenized documents into fixed-capacity training sequences, splitting only oversized documents.

At most two pieces longer than a third of the capacity fit in a sequence, so these large pieces are paired first. The
smaller pieces are then placed by best-fit decreasing. Pieces are hash-partitioned into shards of bounded size that
are packed independently. Each shard has the same length distribution, and sharding wastes at most about one sequence
per shard.
"""

import math
from bisect import bisect_left, bisect_right, insort
from collections.abc import Sequence
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from reviewlake.functions import ColumnOrName, get_hashable_columns
from reviewlake.llm.batches import apply_text_udf, configure_workers
from reviewlake.llm.tokenizing import block_encoder
from reviewlake.operators.skew import HotKeys
from reviewlake.scratch import materialize

SEQUENCE_CAPACITY = 4096

# Token ids are stored as little-endian unsigned integers of this size.
BYTES_PER_TOKEN_ID = 4


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = SEQUENCE_CAPACITY,
    key: str = "doc_id",
    text: str = "text",
    by_word: bool = False,
) -> DataFrame:
    """Tokenize documents, append ``end_id``, and return rows of ``key``, ``piece``, ``start``, ``length`` and ``ids``.

    Only documents longer than ``capacity`` are split, and every piece but the last is full. A null or empty text
    yields only ``end_id``. Duplicate rows and null keys are preserved, and other columns are dropped.

    ``tokenizer_path`` is a local file in the ``tokenizers`` library format; executors do not need it. Set ``by_word``
    if the tokenizer discards whitespace and never uses context across it. Frequent words are then tokenized only once.
    """
    pieces = _tokenize_and_split(
        text,
        Path(tokenizer_path).read_text(encoding="utf-8"),
        end_id,
        capacity,
        by_word,
    )
    return docs.select(key, posexplode(pieces).alias("piece", "ids")).select(
        key,
        "piece",
        (col("piece").cast("bigint") * capacity).alias("start"),
        (F.length("ids") / BYTES_PER_TOKEN_ID).cast("bigint").alias("length"),
        "ids",
    )


def pack_pieces(
    pieces: DataFrame, capacity: int = SEQUENCE_CAPACITY, pieces_per_shard: int = 20_000
) -> DataFrame:
    """Assign each row a ``sequence_id`` and an ``offset`` for its ``length`` tokens, packed contiguously from 0.

    A hash of the row's values selects its shard and breaks ties, so the result is independent of input partitioning.
    Duplicate rows are packed separately. A null length is treated as 0, and a length above the capacity raises an
    error. Existing columns with the output names are overwritten, and empty input yields empty output.
    """
    configure_workers(pieces.sparkSession)
    pieces = pieces.drop("sequence_id", "offset")
    hashed_df = materialize(
        pieces.select(
            struct("*").alias("row"),
            coalesce("length", lit(0)).alias("length"),
            xxhash64(*get_hashable_columns(pieces)).alias("hash"),
            monotonically_increasing_id().alias("number"),
        )
    )
    salt = when(HotKeys.find(hashed_df, "hash").pieces() > 1, col("number"))
    shard = pmod(
        xxhash64("hash", salt), max(math.ceil(hashed_df.count() / pieces_per_shard), 1)
    )

    def pack_shard(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("hash")
        bin_ids, offsets = zip(
            *pack_lengths(rows["length"].to_pylist(), capacity), strict=True
        )
        base_id = rows["shard"][0].as_py() << 32
        return pa.table(
            {
                "row": rows["row"],
                "sequence_id": [base_id + bin_id for bin_id in bin_ids],
                "offset": offsets,
            }
        )

    output_schema = (
        StructType([hashed_df.schema["row"]])
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    shards = hashed_df.select("row", "length", "hash", shard.alias("shard")).groupBy(
        "shard"
    )
    return shards.applyInArrow(pack_shard, output_schema).select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id``, with the concatenated ``ids`` and start ``offsets`` of its pieces."""
    sorted_pieces = array_sort(collect_list(struct("offset", "ids")))
    concatenated_ids = aggregate(
        sorted_pieces["ids"], lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return packed_df.groupBy("sequence_id").agg(
        concatenated_ids.alias("ids"), sorted_pieces["offset"].alias("offsets")
    )


def pack_lengths(lengths: Sequence[int], capacity: int) -> list[tuple[int, int]]:
    """Pack the lengths into bins and return the bin index and offset of each, in input order."""
    if not all(0 <= length <= capacity for length in lengths):
        raise ValueError(f"Every length must lie between 0 and {capacity}")
    sorted_items = sorted((length, item) for item, length in enumerate(lengths))
    first_large = bisect_right(sorted_items, (capacity // 3, math.inf))
    small = sorted_items[:first_large]
    large = sorted_items[first_large:]

    placements, bins = {}, []
    while large:
        used, item = large.pop()
        placements[item] = len(bins), 0
        if num_candidates := bisect_right(large, (capacity - used, math.inf)):
            length, paired_item = large.pop(num_candidates - 1)
            placements[paired_item] = len(bins), used
            used += length
        bins.append((capacity - used, len(bins)))

    bins.sort()
    for length, item in reversed(small):
        best_fit = bisect_left(bins, (length, 0))
        free_space, bin_id = (
            bins.pop(best_fit) if best_fit < len(bins) else (capacity, len(bins))
        )
        placements[item] = bin_id, capacity - free_space
        insort(bins, (free_space - length, bin_id))
    return [placements[item] for item in range(len(lengths))]


def _tokenize_and_split(
    text: ColumnOrName, tokenizer_json: str, end_id: int, capacity: int, by_word: bool
) -> Column:
    end_token = end_id.to_bytes(BYTES_PER_TOKEN_ID, "little")
    piece_bytes = capacity * BYTES_PER_TOKEN_ID

    def encode_and_split(texts: pa.Array) -> pa.Array:
        token_ids = block_encoder(tokenizer_json, by_word)(texts)
        encoded_docs = (
            ids.tobytes() + end_token
            for ids in token_ids.to_numpy(zero_copy_only=False)
        )
        return pa.array(
            [
                [
                    ids[start : start + piece_bytes]
                    for start in range(0, len(ids), piece_bytes)
                ]
                for ids in encoded_docs
            ]
        )

    return apply_text_udf(encode_and_split, text, "array<binary>")
