"""Tests for merging the CDC feed into stored tables."""

import random
from datetime import timedelta
from pathlib import Path

import pytest

from reviewlake.changes import jobs
from reviewlake.changes.delivery import CdcLakehouse
from reviewlake.changes.feed import get_latest_changes
from reviewlake.changes.history import build_version_history
from reviewlake.changes.months import MonthPartitionedReviews
from reviewlake.changes.store import ReviewStore
from reviewlake.inputs import Inputs
from reviewlake.operators.cleaning import clean_reviews
from reviewlake.plans.lakehouse import Lakehouse
from reviewlake.schemas import RAW_REVIEWS, REVIEW_CHANGES
from reviewlake.sources.folders import write_parquet
from tests.samples import (
    FEED_START,
    Book,
    Review,
    make_change,
    generate_messy_tables,
    write_tables,
)
from tests.support import (
    assert_matches_sql,
    assert_rows,
    list_data_files,
    make_failing_df,
    read_file_contents,
    table,
)


def clean(spark, *reviews):
    return clean_reviews(table(spark, reviews, RAW_REVIEWS))


def make_changes_df(spark, *changes):
    return table(spark, changes, REVIEW_CHANGES)


def test_late_and_replayed_changes_do_not_overwrite_or_restore_rows(spark, tmp_path):
    store = ReviewStore(spark, str(tmp_path / "store")).start_from(
        clean(spark, Review("a"), Review("b"), Review("c"))
    )
    newer = make_changes_df(
        spark,
        make_change(5, "delete", 10, Review("a")),
        make_change(6, "edit", 10, Review("b", rating="1")),
    )
    older = make_changes_df(
        spark,
        make_change(9, "edit", 5, Review("a")),
        make_change(4, "edit", 10, Review("b", rating="2")),
        make_change(8, "edit", 20, Review("c", rating="0")),
    )
    for batch in (newer, older, newer):
        store.merge(batch)
        assert_rows(
            store.reviews().select("review_id", "rating", "last_change_id"),
            [("b", 1, 6), ("c", 4, None)],
        )
    assert store.table.version() == 1

    with pytest.raises(Exception, match="made to fail"):
        store.merge(
            make_failing_df(
                make_changes_df(spark, make_change(10, "delete", 30, Review("b")))
            )
        )
    assert store.reviews().count() == 2


def test_merge_is_independent_of_batch_boundaries(spark, messy_dir, tmp_path):
    changes = generate_messy_tables(seed=1)["review_changes"]
    random.Random(5).shuffle(changes)
    store = ReviewStore(spark, str(tmp_path / "store")).start_from(
        Inputs(spark, messy_dir).clean
    )
    for start in range(4):
        store.merge(make_changes_df(spark, *changes[start::4]))
        if start == 1:
            store.table.compact()
    assert_matches_sql(store.reviews(), "upsert_reviews", messy_dir)


CATALOG = {
    "books": [Book(f"b{n}", "Title", "eng", "a1") for n in range(8)],
    "authors": [("a1", "Ada Reed")],
}


@pytest.mark.parametrize(
    ("job", "folder", "fmt"),
    [
        (jobs.upsert_reviews, "silver/reviews", "parquet"),
        (jobs.refresh_features, "gold/features_v1", "orc"),
        (jobs.rewrite_changed_months, "silver/reviews_by_month", "parquet"),
    ],
)
def test_stale_batch_leaves_output_files_unchanged(spark, tmp_path, job, folder, fmt):
    newer = [
        make_change(5, "delete", 10, Review("a")),
        make_change(6, "edit", 10, Review("b", rating="5")),
    ]
    older = [
        make_change(1, "edit", 5, Review("a")),
        make_change(2, "edit", 5, Review("b", rating="1")),
    ]
    root, snapshots = tmp_path / "root", []
    Lakehouse(spark, str(root), "orc").store_gold("other", spark.range(1))
    for batch_id, batch in enumerate([newer, older, []]):
        input_dir = write_tables(
            tmp_path / str(batch_id),
            reviews=[*map(Review, "abc")],
            review_changes=batch,
            **CATALOG,
        )
        job(spark, input_dir, str(root))
        assert_rows(
            spark.read.load(str(root / folder), fmt).select("review_id", "rating"),
            [("b", 5), ("c", 4)],
        )
        snapshots.append(read_file_contents(root))
    assert snapshots[0] == snapshots[1] == snapshots[2]


def test_small_batch_rewrites_only_affected_files_and_recovers_from_partial_failure(
    spark, tmp_path, monkeypatch
):
    reviews = [Review(f"r{number}", f"b{number % 8}") for number in range(64)]
    changes = [make_change(1, "edit", 0, Review("r0", "b1", rating="1"))]
    input_dir = write_tables(
        tmp_path / "data", reviews=reviews, review_changes=changes, **CATALOG
    )
    inputs = Inputs(spark, input_dir)
    lake = Lakehouse(spark, str(tmp_path / "root"))
    target = CdcLakehouse(lake, inputs)
    write_parquet(
        inputs.clean.selectExpr("*", "bigint(NULL) AS last_change_id").repartition(4),
        target.reviews.path,
    )
    lake.store_gold("features_v1", inputs.features.repartitionByRange(4, "book_id"))
    files_before = {
        dataset.path: list_data_files(dataset.path)
        for dataset in (target.reviews, target.features)
    }

    with monkeypatch.context() as patch, pytest.raises(Exception, match="made to fail"):
        patch.setattr(
            "reviewlake.changes.delivery.refreshed_features",
            lambda df, *_: make_failing_df(df),
        )
        target.deliver(inputs.changes)
    assert_matches_sql(
        spark.read.parquet(target.reviews.path), "upsert_reviews", input_dir
    )
    assert_matches_sql(
        spark.read.parquet(target.features.path), "build_features", input_dir
    )

    target.deliver(make_changes_df(spark))
    assert_matches_sql(
        spark.read.parquet(target.features.path), "refresh_features", input_dir
    )
    assert [
        len(names & list_data_files(path)) for path, names in files_before.items()
    ] == [3, 3]


def test_history_skips_noop_changes_within_and_across_time_buckets(spark):
    history = build_version_history(
        clean(spark, Review("a")),
        make_changes_df(
            spark,
            make_change(1, "edit", 1, Review("a", rating="4.0")),
            make_change(2, "edit", 70, Review("a", rating="5")),
            make_change(3, "edit", 70, Review("a", rating="3")),
            make_change(3, "edit", 70, Review("a", rating="3")),
            make_change(4, "edit", 130, Review("a", rating="3")),
            make_change(5, "delete", 200, Review("a")),
            make_change(6, "delete", 300, Review("a")),
            make_change(7, "create", 301, Review("a", rating="3")),
            make_change(8, "delete", 0, Review("never existed")),
        ),
    )

    def event_time(minute):
        return FEED_START.replace(tzinfo=None) + timedelta(minutes=minute)

    assert_rows(
        history.select("version_no", "rating", "valid_from", "valid_to"),
        [
            (1, 4, None, event_time(70)),
            (2, 5, event_time(70), event_time(70)),
            (3, 3, event_time(70), event_time(200)),
            (4, 3, event_time(301), None),
        ],
    )


def test_rewrites_only_changed_month_partitions(spark, tmp_path):
    store = MonthPartitionedReviews(spark, str(tmp_path / "months"))
    reviews = [
        Review("same"),
        Review("moves", date_added="2020-02-01"),
        Review("goes", date_added=None),
    ]
    store.replace(clean(spark, *reviews))
    january_files = read_file_contents(Path(store.path, "review_month=2020-01"))
    latest_changes = get_latest_changes(
        make_changes_df(
            spark,
            make_change(1, "edit", 0, Review("same", review_text=" long enough text ")),
            make_change(2, "edit", 0, Review("moves", date_added="2020-03-01")),
            make_change(3, "delete", 0, Review("goes")),
        )
    )
    expected = [
        ("2020-01", 1, 1, False),
        ("2020-02", 1, 0, True),
        ("2020-03", 0, 1, True),
        ("undated", 1, 0, True),
    ]
    assert_rows(store.apply(latest_changes), expected)
    assert read_file_contents(Path(store.path, "review_month=2020-01")) == january_files
    assert sorted(
        path.name[-7:] for path in Path(store.path).glob("review_month=*")
    ) == ["2020-01", "2020-03"]
    assert_rows(
        store.apply(latest_changes),
        [("2020-01", 1, 1, False), ("2020-03", 1, 1, False)],
    )
