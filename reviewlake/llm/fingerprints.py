"""Quartile bucket digests: short locality-sensitive hashes that are similar for similar texts.

The method follows Oliver, Cheng and Chen (2013). A five-byte window slides over the text, and the six triplets that
end in its last byte are hashed into buckets. The digest encodes the quartile of each bucket's count.

A digest is 134 hex digits: two for a checksum, two for the logarithm of the length, one each for the ratios of the
first and second quartiles to the third, and two bits for each of the 256 buckets.
"""

import zlib
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_count,
    conv,
    floor,
    least,
    lit,
    regexp_extract_all,
    shiftright,
    signum,
    substring,
    transform,
    try_divide,
    when,
    zeroifnull,
    zip_with,
)

from reviewlake.functions import ColumnOrName, as_column
from reviewlake.llm.batches import apply_text_udf, to_utf8_bytes

NUM_BUCKETS = 256
MAX_DIGEST_DISTANCE = 512

WINDOW_SIZE = 5
TRIPLETS = [
    (*prefix, WINDOW_SIZE - 1) for prefix in combinations(range(WINDOW_SIZE - 1), 2)
]
HASH_MULTIPLIERS = [xxhash.xxh64_intdigest(bytes(triplet)) | 1 for triplet in TRIPLETS]

_TRIPLET_MASKS = np.array(
    [[sum(0xFF << 8 * offset for offset in triplet)] for triplet in TRIPLETS], np.uint64
)
_HASH_MULTIPLIER_ARRAY = np.array(HASH_MULTIPLIERS, np.uint64)[:, None]
_WINDOWS_PER_BATCH = 4096

_LENGTH_STEPS_PER_DOUBLING = 8
_HEADER_STEP_COST = 4
_OPPOSITE_QUARTILE_PENALTY = 3
_HEX_DIGITS_PER_CHUNK = 8
_LOW_BITS_MASK = 0x55555555


def digest(text: ColumnOrName) -> Column:
    """Compute the fingerprint of the full text's UTF-8 bytes.

    Texts of any length are supported, and null is treated as an empty string. The result depends only on the text,
    so duplicate rows and identical texts get the same fingerprint.
    """
    return apply_text_udf(_compute_digests, text, "string", block_rows=1024)


def digest_distance(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the distance between two digests, from 0 (equal) to ``MAX_DIGEST_DISTANCE``, or null if either is null.

    Each bucket contributes the difference between its two quartiles, doubled for opposite extremes. The sum is scaled
    up to discount buckets in the lowest quartile of both digests, so that two short texts do not appear similar just
    because most of their buckets are empty.
    """
    left, right = as_column(left), as_column(right)

    def field_distance(start: int, num_digits: int) -> Column:
        return F.abs(
            _parse_hex(left, start, num_digits) - _parse_hex(right, start, num_digits)
        )

    def accumulate_chunk(acc: Column, pair: Column) -> Column:
        left_masks = _quartile_bitmasks(pair[0])
        right_masks = _quartile_bitmasks(pair[1])
        diffs = [
            left_mask.bitwiseXOR(right_mask)
            for left_mask, right_mask in zip(left_masks, right_masks, strict=True)
        ]
        cost = sum(map(bit_count, diffs)) + _OPPOSITE_QUARTILE_PENALTY * bit_count(
            diffs[0].bitwiseAND(diffs[2])
        )
        return array(
            acc[0] + cost, acc[1] + bit_count(left_masks[0].bitwiseOR(right_masks[0]))
        )

    chunk_pairs = zip_with(
        _parse_digest_body(left), _parse_digest_body(right), lambda x, y: array(x, y)
    )
    body_distance = aggregate(
        chunk_pairs,
        lit([0, 0]),
        accumulate_chunk,
        lambda acc: try_divide(acc[0] * NUM_BUCKETS, acc[1]),
    )
    header_distance = signum(field_distance(0, 2)) + _HEADER_STEP_COST * (
        field_distance(2, 2) + field_distance(4, 1) + field_distance(5, 1)
    )
    capped_distance = least(
        floor(header_distance + zeroifnull(body_distance)), lit(MAX_DIGEST_DISTANCE)
    ).cast("int")
    return when(left.isNotNull() & right.isNotNull(), capped_distance)


def digest_similarity(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Convert ``digest_distance`` to a similarity from 0 to 1, where equal digests score 1."""
    return 1 - digest_distance(left, right) / MAX_DIGEST_DISTANCE


def _parse_hex(hex_digits: Column, start: int, num_digits: int) -> Column:
    return conv(substring(hex_digits, start + 1, num_digits), 16, 10).cast("bigint")


def _parse_digest_body(hex_digits: Column) -> Column:
    """Parse a digest's body into an array of integers, each packing sixteen buckets."""
    chunks = regexp_extract_all(
        F.right(hex_digits, lit(NUM_BUCKETS // 2)), lit("." * _HEX_DIGITS_PER_CHUNK), 0
    )
    return transform(chunks, lambda chunk: _parse_hex(chunk, 0, _HEX_DIGITS_PER_CHUNK))


def _quartile_bitmasks(levels: Column) -> list[Column]:
    """Return a bitmask for each of the three quartiles, marking the buckets whose count exceeds it."""
    high = shiftright(levels, 1).bitwiseAND(_LOW_BITS_MASK)
    low = levels.bitwiseAND(_LOW_BITS_MASK)
    return [high.bitwiseOR(low), high, high.bitwiseAND(low)]


def _compute_digests(texts: pa.Array) -> pa.Array:
    contents = to_utf8_bytes(texts)
    counts = np.array([_compute_bucket_counts(content) for content in contents])
    quartiles = np.sort(counts)[:, NUM_BUCKETS // 4 - 1 : -1 : NUM_BUCKETS // 4]
    levels = sum(counts > quartile[:, None] for quartile in quartiles.T)
    ratios = 15 * quartiles[:, :2] // np.maximum(quartiles[:, 2:], 1)
    fields = [
        [zlib.crc32(content) & 0xFF for content in contents],
        [
            ((len(content) + 1) ** _LENGTH_STEPS_PER_DOUBLING).bit_length() - 1
            for content in contents
        ],
        ratios @ [16, 1],
        levels.reshape(len(contents), -1, 4) @ [64, 16, 4, 1],
    ]
    return pa.array(
        [row.tobytes().hex() for row in np.column_stack(fields).astype(np.uint8)]
    )


def _compute_bucket_counts(content: bytes) -> np.ndarray:
    """Count the triplets hashed to each bucket. The text is left-padded with zeros so every byte ends a window."""
    padded = bytes(WINDOW_SIZE - 1) + content + bytes(8 - WINDOW_SIZE)
    windows = np.ndarray(len(content), "<u8", padded, strides=1)
    counts = np.zeros(NUM_BUCKETS, np.int64)
    for start in range(0, len(content), _WINDOWS_PER_BATCH):
        buckets = windows[start : start + _WINDOWS_PER_BATCH].copy() & _TRIPLET_MASKS
        buckets *= _HASH_MULTIPLIER_ARRAY
        buckets >>= 56
        counts += np.bincount(buckets.view(np.int64).ravel(), minlength=NUM_BUCKETS)
    return counts
