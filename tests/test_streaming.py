"""Test that streaming results match batch results despite out-of-order arrival and mid-batch crashes."""

import json
import os
import random
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from reviewlake.inputs import Inputs
from reviewlake.registry import STREAMS
from reviewlake.schemas import REVIEW_CHANGES
from reviewlake.scratch import get_scratch_dir
from reviewlake.sources.keyed_table import KeyedTable
from reviewlake.streaming.layers import CleanReviewStream
from reviewlake.streaming.revisions import RatingRevisionStream
from reviewlake.streaming.sessions import ReaderSessionStream
from tests.samples import Review, make_change, generate_messy_tables
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    assert_rows,
    list_data_files,
    collect_rows,
    run_sql,
)

FEED_STREAMS = [name for name in STREAMS if name != "stream_bronze_to_clean"]


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


def write_change_file(inbox, changes):
    path = inbox / f"{len(list(inbox.iterdir()))}.parquet"
    pq.write_table(make_arrow_table(changes, REVIEW_CHANGES), path)
    return path


def crash_before_batch_commit(stream, inbox):
    """Write the stream's next micro-batch, then fail before Spark commits it to the checkpoint."""
    original_store_batch = stream.store_batch

    def store_and_crash(batch_df, batch_id):
        original_store_batch(batch_df, batch_id)
        raise ConnectionError("made to fail")

    stream.store_batch = store_and_crash
    with pytest.raises(StreamingQueryException, match="made to fail"):
        stream.catch_up(str(inbox))


@pytest.mark.parametrize("name", FEED_STREAMS)
def test_stream_matches_batch_after_out_of_order_arrival_and_replay(
    spark, messy_dir, tmp_path, inbox, name
):
    changes = generate_messy_tables(seed=1)["review_changes"]
    random.Random(3).shuffle(changes)

    def create_stream():
        return STREAMS[name](Inputs(spark, messy_dir), str(tmp_path / "stream"))

    write_change_file(inbox, changes[::2])
    create_stream().catch_up(str(inbox))
    os.utime(write_change_file(inbox, changes[1::2]), (86400, 86400))
    crash_before_batch_commit(create_stream(), inbox)
    stream = create_stream()
    stream.catch_up(str(inbox))
    assert_matches_sql(stream.result(), name, messy_dir)
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_book_metrics_recover_from_crash_between_table_upserts(
    spark, messy_dir, tmp_path, inbox, monkeypatch
):
    stream = STREAMS["stream_book_metrics"](
        Inputs(spark, messy_dir), str(tmp_path / "stream")
    )
    original_upsert = KeyedTable.upsert

    def fail_on_totals_upsert(keyed_table, rows, version):
        assert keyed_table is not stream.totals, "made to fail"
        original_upsert(keyed_table, rows, version)

    write_change_file(inbox, generate_messy_tables(seed=1)["review_changes"])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made to fail"
    ):
        patch.setattr(KeyedTable, "upsert", fail_on_totals_upsert)
        stream.catch_up(str(inbox))
    stream.catch_up(str(inbox))
    assert_matches_sql(stream.result(), "stream_book_metrics", messy_dir)


def test_late_change_merges_two_sessions(spark, tmp_path, inbox):
    stream = ReaderSessionStream(spark, str(tmp_path / "stream"))
    write_change_file(
        inbox,
        [
            make_change(1, "create", 0, Review("a")),
            make_change(2, "create", 60, Review("b")),
        ],
    )
    query = stream.start(str(inbox), processingTime="100 milliseconds")
    try:
        query.processAllAvailable()
        assert_rows(
            stream.result().select("change_count", "book_count"), [(1, 1), (1, 1)]
        )
    finally:
        query.stop()
    write_change_file(
        inbox,
        [make_change(3, "edit", 30, Review("c", book_id=None), delay_minutes=9000)],
    )
    stream.catch_up(str(inbox))
    assert_rows(stream.result().select("change_count", "book_count"), [(3, 1)])


def test_json_stream_matches_batch_and_quarantines_malformed_lines_exactly_once(
    spark, messy_dir, tmp_path, inbox
):
    lines = [line for _, _, line in generate_messy_tables(seed=1)["bronze_reviews"]]
    root = str(tmp_path / "stream")
    (inbox / "first.json").write_text("\n".join(lines[0::3]), encoding="utf-8")
    crash_before_batch_commit(CleanReviewStream(spark, root), inbox)
    for index in (1, 2):
        (inbox / f"later-{index}.json").write_text(
            "\n".join(lines[index::3]), encoding="utf-8"
        )
    stream = CleanReviewStream(spark, root)
    stream.catch_up(str(inbox), files_per_batch=1)

    assert_matches_sql(
        spark.read.parquet(stream.reviews.path), "stream_bronze_to_clean", messy_dir
    )
    malformed = run_sql(
        "SELECT malformed_line FROM ${read_reviews_json} WHERE malformed_line IS NOT NULL",
        messy_dir,
    )
    assert Counter(
        collect_rows(stream.quarantine.read().select("malformed_line"))
    ) == Counter(malformed.fetchall())


def test_new_reviews_append_files_and_preferred_duplicate_rewrites_only_affected_file(
    spark, tmp_path, inbox
):
    stream = CleanReviewStream(spark, str(tmp_path / "stream"))
    file_sets = []
    steps = [
        ("a", 4, {"a": 4}),
        ("b", 4, {"a": 4, "b": 4}),
        ("b", 5, {"a": 4, "b": 4}),
        ("b", 2, {"a": 4, "b": 2}),
    ]
    for index, (review_id, rating, expected) in enumerate(steps):
        (inbox / f"{index}.json").write_text(
            json.dumps(Review(review_id, rating=rating)._asdict())
        )
        stream.catch_up(str(inbox))
        assert_rows(
            spark.read.parquet(stream.reviews.path).select("review_id", "rating"),
            expected.items(),
        )
        file_sets.append(list_data_files(stream.reviews.path))
    assert (
        file_sets[0] < file_sets[1] == file_sets[2]
        and file_sets[2] & file_sets[3] == file_sets[0]
    )


def test_session_batch_processes_only_affected_partitions_and_cleans_up_scratch(
    spark, tmp_path, inbox
):
    minutes_per_day = 1440
    stream = ReaderSessionStream(spark, str(tmp_path / "stream"))
    minutes = [
        600,
        2 * minutes_per_day + 600,
        *range(4 * minutes_per_day - 30, 5 * minutes_per_day + 31, 30),
    ]
    write_change_file(
        inbox, [make_change(minute, "edit", minute, Review("a")) for minute in minutes]
    )
    stream.catch_up(str(inbox))
    scratch_dir = get_scratch_dir(spark).removeprefix("file:")
    files_before = list_data_files(stream.path("sessions"))
    scratch_before = os.listdir(scratch_dir)
    _, unaffected_file, *_ = sorted((tmp_path / "stream" / "activity").rglob("part-*"))
    unaffected_file.write_text("made up to fail any scan of this day")

    write_change_file(
        inbox,
        [
            make_change(minute, "edit", minute, Review("b", "b2"))
            for minute in (630, 5 * minutes_per_day + 60)
        ],
    )
    stream.catch_up(str(inbox))
    assert_rows(
        stream.result().select("change_count", "book_count"), [(2, 2), (1, 1), (52, 2)]
    )
    assert files_before & list_data_files(stream.path("sessions")) == {
        sorted(files_before)[1]
    }
    assert os.listdir(scratch_dir) == scratch_before


def test_late_edit_matches_create_event_without_scanning_intervening_partitions(
    spark, tmp_path, inbox
):
    minutes_per_day = 1440
    stream = RatingRevisionStream(spark, str(tmp_path / "stream"))
    created_at = {
        "early": minutes_per_day - 10,
        "quiet": 4 * minutes_per_day,
        "recent": 8 * minutes_per_day,
    }
    write_change_file(
        inbox,
        [
            make_change(minute, "create", minute, Review(review_id, rating="4"))
            for review_id, minute in created_at.items()
        ],
    )
    stream.catch_up(str(inbox))
    rating_files = sorted((tmp_path / "stream" / "ratings").rglob("part-*"))
    unaffected_file = next(
        path
        for path in rating_files
        if "quiet" in pq.ParquetFile(path).read()["review_id"].to_pylist()
    )
    unaffected_file.write_text("made up to fail any scan of this day")

    edited_at = {
        review_id: created_at[review_id] + 20 for review_id in ("early", "recent")
    }
    write_change_file(
        inbox,
        [
            make_change(minute, "edit", minute, Review(review_id, rating="1"))
            for review_id, minute in edited_at.items()
        ],
    )
    stream.catch_up(str(inbox))
    assert_rows(
        stream.result().select("review_id", "seconds_between"),
        [("early", 1200), ("recent", 1200)],
    )
