"""Test sequence packing: hand-computed bins and the round trip from texts through sequences to token IDs."""

import math
import random
from array import array
from collections import defaultdict

import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, shiftright, zeroifnull
from tokenizers import Tokenizer

from reviewlake.llm import jobs
from reviewlake.llm.packing import (
    assemble_sequences,
    pack_lengths,
    pack_pieces,
    tokenize_into_pieces,
)
from reviewlake.session import settings
from tests.llm.corpus import EDGE_CASE_TEXTS, make_texts_df, tokenizer_path
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_rows,
    data_dir,
    collect_rows,
    table,
)


def validated_sequence_lengths(placements, capacity):
    """Return each sequence's token count, asserting that its pieces are contiguous and fit within the capacity."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id] and offset + length <= capacity
        sequence_lengths[sequence_id] += length
    return sequence_lengths


def test_large_items_are_matched_and_small_items_use_best_fit():
    placements = pack_lengths([5, 9, 7, 5, 6, 1, 3, 4], 12)
    assert placements == [
        (2, 6),
        (0, 0),
        (1, 0),
        (1, 7),
        (2, 0),
        (2, 11),
        (0, 9),
        (3, 0),
    ]
    assert pack_lengths([], 12) == []
    with pytest.raises(ValueError, match="between 0 and 12"):
        pack_lengths([13], 12)


@examples(deadline=None, database=None)
@given(st.lists(st.integers(0, 30)))
def test_no_two_bins_can_be_merged(lengths):
    placements = [
        (*position, length)
        for position, length in zip(pack_lengths(lengths, 30), lengths, strict=True)
    ]
    bin_loads = sorted(validated_sequence_lengths(placements, 30).values())
    assert len(bin_loads) < 2 or bin_loads[0] + bin_loads[1] > 30


@pytest.mark.parametrize(
    ("name", "by_word"),
    [(jobs.WORD_TOKENIZER_FILE, True), ("byte_bpe_50k.json", False)],
)
def test_documents_round_trip_through_packed_sequences(spark, name, by_word):
    docs = make_texts_df(spark, EDGE_CASE_TEXTS).withColumns(
        {"ids": lit("old"), "length": lit(-1)}
    )
    packed = pack_pieces(
        tokenize_into_pieces(
            docs, tokenizer_path(name), 1, capacity=81, by_word=by_word
        ),
        81,
    )
    sequences = {
        sequence_id: array("I", ids)
        for sequence_id, ids, _ in collect_rows(assemble_sequences(packed))
    }
    tokens_by_doc = defaultdict(list)
    for doc_id, piece, start, length, _, sequence_id, offset in sorted(
        collect_rows(packed)
    ):
        assert start == 81 * piece == len(tokens_by_doc[doc_id]) and length > 0
        tokens_by_doc[doc_id] += sequences[sequence_id][offset : offset + length]
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    assert [*tokens_by_doc.values()] == [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for text in EDGE_CASE_TEXTS
    ]


def test_shards_stay_bounded_and_densely_packed_with_duplicate_rows(spark):
    rng = random.Random(2)
    rows = (
        [(key, rng.randint(1, 60), "old") for key in range(2000)]
        + [(None, 7, "old")] * 1999
        + [(1, None, "old")]
    )
    pieces = table(spark, rows, "hash int, length int, offset string")
    with settings(spark, LARGE_DATA_SETTINGS):
        packed = pack_pieces(pieces, 100, pieces_per_shard=500)
    assert_rows(packed.select("hash", "length"), [row[:2] for row in rows])
    sequence_lengths = validated_sequence_lengths(
        collect_rows(packed.select("sequence_id", "offset", zeroifnull("length"))), 100
    )
    assert len(sequence_lengths) <= sum(sequence_lengths.values()) / 100 + 8
    assert (
        packed.groupBy(shiftright("sequence_id", 32))
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 600
    )


def test_packing_is_independent_of_partitioning(spark):
    pieces = spark.range(300).withColumn("length", col("id") % 9)
    assert_rows(
        *(
            pack_pieces(pieces.repartition(num_partitions), 10, pieces_per_shard=100)
            for num_partitions in (1, 5)
        )
    )


def test_sample_documents_pack_into_near_optimal_sequence_count(spark):
    packed = jobs.packed_documents(spark, data_dir("sf0.01"))
    sequence_lengths = validated_sequence_lengths(
        collect_rows(packed.select("sequence_id", "offset", "length")), 4096
    )
    assert len(sequence_lengths) <= math.ceil(sum(sequence_lengths.values()) / 4096) + 1
