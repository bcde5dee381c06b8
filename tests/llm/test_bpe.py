"""Tests that byte-pair encoding matches tiktoken and round-trips through decoding."""

import struct
from hashlib import sha256
from itertools import product

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from reviewlake.llm import bpe, jobs
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    load_sample_table,
    make_texts_df,
    tokenizer_path,
)
from tests.support import assert_rows, data_dir, collect_rows, table

BYTE_TOKENS = [bytes([value]) for value in range(256)]


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary.read(tokenizer_path(jobs.BYTE_VOCABULARY_FILE))


def make_tiktoken_encoder(vocabulary):
    ranks = {
        token: rank for rank, token in enumerate(vocabulary.tokens.to_pylist()) if token
    }
    return tiktoken.Encoding(
        "own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def assert_round_trip(spark, vocabulary, texts):
    encoded_df = (
        make_texts_df(spark, texts)
        .coalesce(2)
        .select("doc_id", bpe.encode("text", vocabulary).alias("ids"))
    )
    encode = make_tiktoken_encoder(vocabulary)
    expected = [
        (doc_id, encode(text or ""), (text or "").encode())
        for doc_id, text in enumerate(texts)
    ]
    assert_rows(
        encoded_df.withColumn("decoded", bpe.decode("ids", vocabulary)), expected
    )


@pytest.mark.parametrize(
    "name", [jobs.BYTE_VOCABULARY_FILE, "byte_bpe_multi_50k.tiktoken"]
)
def test_round_trips_edge_case_texts(spark, name):
    repeated_chars = [
        character * length
        for character in "a- 0é"
        for length in (2, 3, 7, 8, 9, 63, 64, 65)
    ]
    assert_round_trip(
        spark,
        bpe.Vocabulary.read(tokenizer_path(name)),
        [*EDGE_CASE_TEXTS, *repeated_chars],
    )


def test_round_trips_very_long_pretokens(spark, vocabulary):
    assert_round_trip(
        spark,
        vocabulary,
        ["a" * 200_001, "".join(filter(str.isalpha, EDGE_CASE_TEXTS[-1]))],
    )


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_handles_empty_and_null_input(spark, vocabulary, texts):
    assert_round_trip(spark, vocabulary, texts)


@settings(max_examples=4, deadline=None, database=None)
@given(
    st.lists(
        st.text("ab's 1\n\t.é")
        | st.text(st.characters(exclude_categories=["Cs", "Cn"])),
        min_size=50,
    )
)
def test_round_trips_random_texts(spark, vocabulary, texts):
    assert_round_trip(spark, vocabulary, texts)


def test_merges_leftmost_on_ties_and_handles_new_lower_rank_pairs(spark):
    vocabulary = bpe.Vocabulary(
        [b"aab", b"aaaa", b"bab", b"aa", None, b"ab", b"ba", b"aaa", *BYTE_TOKENS]
    )
    assert_round_trip(
        spark,
        vocabulary,
        [
            "".join(chars)
            for length in range(9)
            for chars in product("ab", repeat=length)
        ],
    )


def test_encodes_pretoken_in_vocabulary_without_intermediate_merges(spark):
    assert_round_trip(spark, bpe.Vocabulary([*BYTE_TOKENS, b"xyz"]), ["xyz", "xyzz"])


def test_unknown_ids_decode_to_null(spark):
    ids_df = table(
        spark,
        [([104, 255],), ([],), (None,), ([104, None],), ([-1],), ([256],)],
        "ids array<int>",
    )
    assert collect_rows(
        ids_df.select(bpe.decode("ids", bpe.Vocabulary(BYTE_TOKENS)))
    ) == [(b"h\xff",), (b"",), *[(None,)] * 4]


def test_token_digests_match_tiktoken_on_sample_documents(spark, vocabulary):
    docs = load_sample_table("documents")
    encode = make_tiktoken_encoder(vocabulary)
    expected = [
        (
            doc_id,
            len(ids),
            sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )
        for doc_id, text, ids in zip(
            docs.doc_id, docs.text, map(encode, docs.text), strict=True
        )
    ]
    assert_rows(jobs.token_digests(spark, data_dir("sf0.01")), expected)
