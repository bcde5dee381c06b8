"""Test quartile bucket digests against a byte-by-byte reference implementation."""

import math
import zlib
from itertools import product

from reviewlake.llm.fingerprints import (
    MAX_DIGEST_DISTANCE,
    HASH_MULTIPLIERS,
    TRIPLETS,
    digest_distance,
    digest,
    digest_similarity,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_doc_id, prose, make_texts_df
from tests.support import assert_rows, collect_rows, table


def reference_digest(text):
    content, counts = (text or "").encode(), [0] * 256
    padded = bytes(4) + content
    for start, (triplet, multiplier) in product(
        range(len(content)), zip(TRIPLETS, HASH_MULTIPLIERS, strict=True)
    ):
        counts[
            sum(padded[start + offset] << 8 * offset for offset in triplet)
            * multiplier
            % 2**64
            >> 56
        ] += 1
    q1, q2, q3 = (sorted(counts)[index] for index in (63, 127, 191))
    levels = "".join(
        str((count > q1) + (count > q2) + (count > q3)) for count in counts
    )
    header = (
        f"{zlib.crc32(content) % 256:02x}{int(8 * math.log2(len(content) + 1)):02x}"
    )
    return f"{header}{15 * q1 // max(q3, 1):x}{15 * q2 // max(q3, 1):x}{int(levels, 4):0128x}"


def reference_difference(left, right):
    header_distance = sum(
        abs(int(left[a:b], 16) - int(right[a:b], 16))
        for a, b in ((2, 4), (4, 5), (5, 6))
    )
    levels = [
        [int(side[6:], 16) >> shift & 3 for side in (left, right)]
        for shift in range(0, 512, 2)
    ]
    body_distance = (
        sum((0, 1, 2, 6)[abs(a - b)] for a, b in levels)
        * 256
        // max(sum(map(any, levels)), 1)
    )
    return min(
        (left[:2] != right[:2]) + 4 * header_distance + body_distance,
        MAX_DIGEST_DISTANCE,
    )


def test_digest_matches_reference_on_edge_cases(spark):
    actual = collect_by_doc_id(
        make_texts_df(spark, EDGE_CASE_TEXTS).withColumn("digest", digest("text")),
        "digest",
    )
    assert actual == [reference_digest(text) for text in EDGE_CASE_TEXTS]
    assert make_texts_df(spark, []).select(digest("text")).isEmpty()


def test_invalid_utf8_is_treated_as_replacement_characters(spark):
    assert spark.sql("SELECT string(x'61ff') AS text").select(digest("text")).first()[
        0
    ] == reference_digest("a\ufffd")


def test_distance_is_bounded_symmetric_and_zero_only_for_equal_digests(spark):
    digests = [
        reference_digest(text)
        for text in [*EDGE_CASE_TEXTS[:-1], prose(1), prose(1) + "!", prose(2)]
    ]
    pairs = [*product(digests, repeat=2)]
    result = table(
        spark, [*pairs, (None, digests[0])], "a string, b string"
    ).withColumn("d", digest_distance("a", "b"))
    assert_rows(
        result,
        [
            *((a, b, reference_difference(b, a)) for a, b in pairs),
            (None, digests[0], None),
        ],
    )
    assert result.filter("(a = b) <> (d = 0)").isEmpty()


def test_similarity_decreases_with_edit_size_regardless_of_position(spark):
    text = prose(1, 400)
    other = prose(2, 400, "south")
    edits = [text, text[:-100] + other[:100], other[:900] + text[900:], other]
    pairs = table(
        spark, [(text, edit) for edit in edits] + [("ab", "xy")], "a string, b string"
    )
    scores = collect_rows(pairs.select(digest_similarity(digest("a"), digest("b"))))
    identical, small_edit, large_edit, unrelated, short = (row[0] for row in scores)
    assert 1 == identical > small_edit > large_edit > unrelated >= 0
    assert short < 0.2
