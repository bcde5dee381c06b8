"""Test SimHash fingerprints, the grid range join and near-duplicate groups against brute-force all-pairs comparison."""

import random
from itertools import combinations

import pytest
import xxhash
from pyspark.sql.functions import xxhash64

from reviewlake.llm import jobs
from reviewlake.llm.simhash import (
    find_near_duplicate_pairs,
    drop_near_duplicates,
    near_duplicate_groups,
    simhash,
)
from reviewlake.session import settings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    prose,
    load_sample_table,
    make_texts_df,
    split_words,
)
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_rows,
    data_dir,
    get_physical_plan,
    collect_rows,
    table,
)


def plain_simhash(text, size=3):
    words = split_words(text, lower=True)
    shingles = [
        words[start : start + size]
        for start in range(max(len(words) - size + 1, bool(words)))
    ]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_groups(fingerprints):
    groups = {doc_id: {doc_id} for doc_id in fingerprints}
    for a, b in combinations(fingerprints, 2):
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2 and groups[
            a
        ] is not groups[b]:
            groups |= dict.fromkeys(merged := groups[a] | groups[b], merged)
    return {doc_id: min(group) for doc_id, group in groups.items()}


@pytest.mark.parametrize("size", [1, 3])
def test_simhash_matches_reference_on_edge_cases(spark, size):
    actual = collect_by_doc_id(
        make_texts_df(spark, EDGE_CASE_TEXTS).withColumn(
            "print", simhash("text", size)
        ),
        "print",
    )
    assert [value % 2**64 for value in actual] == [
        plain_simhash(text, size) for text in EDGE_CASE_TEXTS
    ]


@pytest.mark.parametrize(
    ("distance", "segments"), [(0, 32), (1, 32), (2, 32), (2, 1), (3, 16), (4, 8)]
)
def test_range_join_finds_all_pairs_within_hamming_distance(spark, distance, segments):
    rng = random.Random(distance)
    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(4))]
    bits = [0, 1, 2, 3, 30, 31, 32, 61, 62, 63]
    values = {
        centre ^ sum(1 << bit for bit in rng.sample(bits, rng.randint(0, 4)))
        for centre in centres * 60
    }
    signed = sorted((value + 2**63) % 2**64 - 2**63 for value in values)
    expected = [
        (a, b)
        for a, b in combinations(signed, 2)
        if ((a ^ b) % 2**64).bit_count() <= distance
    ]
    assert_rows(
        find_near_duplicate_pairs(
            table(spark, zip(signed), "fingerprint bigint"), distance, segments
        ),
        expected,
    )


def test_near_duplicates_are_grouped_transitively_across_partitions(spark):
    words = prose(3, 1500).split()
    texts = (
        [" ".join(words[start : start + 1200]) for start in range(150)]
        + [prose(4)] * 80
        + [None, "", " "]
    )
    fingerprints = {doc_id: plain_simhash(text) for doc_id, text in enumerate(texts)}
    expected = reference_groups(fingerprints)
    assert expected[149] == 0 and (fingerprints[149] ^ fingerprints[0]).bit_count() > 4
    with settings(
        spark,
        LARGE_DATA_SETTINGS | {"spark.sql.adaptive.coalescePartitions.enabled": False},
    ):
        assert_rows(
            near_duplicate_groups(make_texts_df(spark, texts)).select(
                "doc_id", "component_id"
            ),
            expected.items(),
        )


def test_deduplication_keeps_one_intact_row_per_group(spark):
    text_a, text_b, text_c = map(prose, range(3))
    rows = [
        (5, text_a, "a"),
        (5, text_a, "a"),
        (None, text_a, "b"),
        (9, text_a.replace("k", "K"), "c"),
        (5, text_b, "d"),
    ]
    rows += [
        (None, text_c, None),
        (None, text_c, None),
        (8, None, "e"),
        (7, "", "f"),
        (7, "", "g"),
    ]
    docs = table(spark, rows, "doc_id bigint, text string, fingerprint string")
    with settings(spark, LARGE_DATA_SETTINGS):
        result = drop_near_duplicates(docs)
        assert (
            get_physical_plan(result).partition("LocalTableScan")[0].count("Exchange")
            == 1
        )
    deduplicated = collect_rows(result)
    assert_rows(
        [row[:2] for row in deduplicated],
        [(5, text_a), (5, text_b), (None, text_c), (7, "")],
    )
    assert set(deduplicated) <= set(rows)


def test_duplicate_groups_match_reference_on_sample_documents(spark):
    docs = load_sample_table("documents")
    fingerprints = dict(zip(docs.doc_id, map(plain_simhash, docs.text), strict=True))
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", group)
        for doc_id, group in reference_groups(fingerprints).items()
    ]
    assert_rows(jobs.duplicate_groups(spark, data_dir("sf0.01")), expected)


def test_grid_cells_are_never_broadcast(spark):
    fingerprints = spark.range(100_000).select(xxhash64("id").alias("fingerprint"))
    assert "Broadcast" not in get_physical_plan(find_near_duplicate_pairs(fingerprints))
