"""Test that long review text is not shuffled, even when the catalog and change feed are too large to broadcast."""

import random

import pytest

from reviewlake.operators.in_place import (
    dedup_in_place,
    bloom_filter_join,
    partial_broadcast_join,
)
from reviewlake.operators.ranking import dedup_by_key
from reviewlake.registry import JOBS
from reviewlake.scratch import materialize
from reviewlake.session import settings
from tests.samples import Book, Review, make_change, write_tables
from tests.support import (
    assert_matches_sql,
    assert_rows,
    get_physical_plan,
    sum_shuffle_metric,
    shuffles_of_writes,
    table,
)

LOW_BROADCAST_THRESHOLD_CONF = {"spark.sql.autoBroadcastJoinThreshold": "4k"}
TEXT_BYTES = 6_000_000


@pytest.fixture(scope="module")
def wordy_dir(tmp_path_factory):
    # Use random hex for the synthetic IDs, titles and text so that shuffle compression cannot shrink them.
    random_bytes = random.Random(1).randbytes
    books = [
        Book(f"b{n}", random_bytes(30).hex(), "eng", "a1", ["a1"]) for n in range(300)
    ]
    texts = [random_bytes(TEXT_BYTES // 1000).hex() for _ in range(500)]
    reviews = [
        Review(f"long{n}", f"b{n % 3}", review_text=text)
        for n, text in enumerate(texts)
    ]
    reviews += [Review(f"short{n % 290}", f"b{n}") for n in range(305)]
    changes = [
        make_change(n, "delete", 0, Review(random_bytes(16).hex())) for n in range(2000)
    ]
    changes += [
        make_change(2000, "delete", 0, Review("long1")),
        make_change(2001, "edit", 0, Review("long2", "b7", rating="1")),
    ]
    tables = {
        "reviews": reviews,
        "review_changes": changes,
        "books": books + books[9:20],
        "authors": [("a1", "Ada")],
    }
    return write_tables(tmp_path_factory.mktemp("wordy"), **tables)


def measure_text_shuffle_ratio(spark, job_name, folder):
    """Verify a job's output and return its shuffle bytes as a multiple of ``TEXT_BYTES``."""
    with settings(
        spark, LOW_BROADCAST_THRESHOLD_CONF
    ), shuffles_of_writes() as shuffle_bytes:
        result = JOBS[job_name](spark, folder)
        assert_matches_sql(result, job_name, folder)
        return (sum(shuffle_bytes) + sum_shuffle_metric(result)) / TEXT_BYTES


def make_keyed_df(spark, keys, value_column):
    random_bytes = random.Random(2).randbytes
    return materialize(
        table(
            spark,
            [(key, random_bytes(30).hex()) for key in keys],
            f"key int, {value_column} string",
        ).coalesce(1)
    )


@pytest.mark.parametrize("how", ["left", "left_semi", "left_anti"])
def test_saturated_bloom_filter_join_matches_regular_join(spark, monkeypatch, how):
    monkeypatch.setattr("reviewlake.operators.in_place._FILTER_WORDS", 4)
    df = make_keyed_df(spark, [None, None, 3, *range(400)], "a")
    small_df = make_keyed_df(spark, [None, 3, *range(0, 500, 3)], "b")
    with settings(spark, LOW_BROADCAST_THRESHOLD_CONF):
        assert_rows(
            bloom_filter_join(df, small_df, "key", how), df.join(small_df, "key", how)
        )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_partial_broadcast_join_matches_regular_join(spark, how):
    df = make_keyed_df(spark, [*[None, 3, 4] * 9, *range(400)], "a")
    lookup_df = make_keyed_df(spark, [None, 3, *range(0, 900, 3)], "b")
    with settings(spark, LOW_BROADCAST_THRESHOLD_CONF):
        joined_df = partial_broadcast_join(df, [lookup_df], ["key"], df, how)
        assert "Union" in get_physical_plan(joined_df)
        assert_rows(joined_df, df.join(lookup_df, "key", how))


def test_dedup_in_place_matches_dedup_by_key(spark):
    df = make_keyed_df(spark, [*[None, 3, 4] * 9, *range(400)], "a")
    with settings(spark, LOW_BROADCAST_THRESHOLD_CONF):
        assert_rows(dedup_in_place(df, ["key"]), dedup_by_key(df, ["key"]))


def test_lakehouse_update_does_not_shuffle_text(spark, wordy_dir):
    assert measure_text_shuffle_ratio(spark, "update_lakehouse", wordy_dir) < 1


def test_feature_refresh_shuffles_text_only_to_partition_by_book(spark, wordy_dir):
    assert measure_text_shuffle_ratio(spark, "refresh_features", wordy_dir) < 1.5


def test_upsert_does_not_shuffle_stored_text(spark, wordy_dir):
    assert measure_text_shuffle_ratio(spark, "upsert_reviews", wordy_dir) < 0.5


def test_snapshot_diff_does_not_shuffle_text(spark, wordy_dir):
    assert measure_text_shuffle_ratio(spark, "diff_feature_snapshots", wordy_dir) < 0.5


def test_aggregate_merge_does_not_shuffle_text(spark, wordy_dir):
    assert measure_text_shuffle_ratio(spark, "merge_aggregates", wordy_dir) < 0.5
