"""Tests for the bronze-to-gold pipeline: idempotent reruns, restart recovery and built-in verification."""

import json
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from reviewlake import cli
from reviewlake.plans import jobs
from reviewlake.plans.lakehouse import Lakehouse, VerificationError
from reviewlake.plans.run import STAGES, reopen_lakehouse, run_lakehouse
from reviewlake.registry import JOBS
from reviewlake.schemas import RAW_REVIEWS, SchemaError
from reviewlake.session import settings
from reviewlake.sources.folders import write_parquet
from tests.samples import (
    BOOKS,
    EDGE_AUTHORS,
    EDGE_BOOKS,
    EDGE_REVIEWS,
    Review,
    make_change,
    write_tables,
)
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    assert_rows,
    read_file_contents,
    get_physical_plan,
    collect_rows,
    run_sql,
    table,
)

# Raw review count and empty-text count, followed by the row count of each layer from silver reviews to features.
EXPECTED_SUMMARY = [(20, 2, 8, 5, 4, 6, 12, 12, 5)]


@pytest.fixture
def root(tmp_path):
    exports = {
        "reviews": [review._asdict() for review in EDGE_REVIEWS],
        "books": [
            b._asdict()
            | {"authors": [{"author_id": author_id} for author_id in b.authors or []]}
            for b in EDGE_BOOKS
        ],
        "authors": [
            {"author_id": author_id, "name": name} for author_id, name in EDGE_AUTHORS
        ],
    }
    for dataset, records in exports.items():
        (tmp_path / "bronze" / dataset).mkdir(parents=True)
        # The last line is deliberately malformed.
        lines = [*map(json.dumps, records), '{"cut": "of']
        (tmp_path / "bronze" / dataset / "export.json").write_text("\n".join(lines))
    return str(tmp_path)


def test_rerun_ingests_new_files_without_duplicating_rows(spark, root):
    lake = run_lakehouse(spark, root, "orc")
    assert_rows(lake.summary(), EXPECTED_SUMMARY)
    initial_features = collect_rows(lake.read_gold("features_v1"))

    Path(root, "bronze/reviews/later.json").write_text(
        json.dumps(Review("r20", book_id="b9")._asdict())
    )
    lake = run_lakehouse(spark, root, "orc")
    assert_rows(lake.summary(), [(21, 2, 9, *EXPECTED_SUMMARY[0][3:])])
    assert_rows(lake.read_gold("features_v1"), initial_features)


@pytest.mark.parametrize(
    ("link", "linked_rows"), [("key", (4, 6, 6, 5)), ("name", (3, 4, 4, 3))]
)
def test_supports_linking_authors_by_key_or_name(spark, root, link, linked_rows):
    assert_rows(
        run_lakehouse(spark, root, link=link).summary(),
        [(*EXPECTED_SUMMARY[0][:5], *linked_rows)],
    )


def test_run_resumes_after_each_stage_without_repeating_completed_stages(spark, root):
    for stage in STAGES:
        lake = run_lakehouse(spark, root, stop_after=stage)
    assert_rows(lake.summary(), EXPECTED_SUMMARY)
    assert [path.parent.name for path in Path(root).glob("*/_retired/*/*")] == [
        "reviews"
    ]


def test_start_over_discards_incomplete_run(spark, root):
    run_lakehouse(spark, root, stop_after="clean")
    assert (
        run_lakehouse(spark, root, stop_after="ingest").read_silver("reviews").count()
        == 8
    )
    assert (
        run_lakehouse(spark, root, stop_after="ingest", start_over=True)
        .read_silver("reviews")
        .count()
        == 20
    )


def test_partial_write_is_not_treated_as_committed(spark, root):
    lake = run_lakehouse(spark, root, stop_after="clean")
    Path(lake.gold("curated_reviews")).mkdir(parents=True)
    Path(lake.gold("curated_reviews"), "part-0.parquet").write_text(
        "made up to be a file that was cut off"
    )
    assert_rows(run_lakehouse(spark, root).summary(), EXPECTED_SUMMARY)


def test_restart_job_simulates_failure_with_uncommitted_gold_files(
    spark, messy_dir, tmp_path
):
    assert_matches_sql(
        jobs.restart_lakehouse(spark, messy_dir, str(tmp_path)),
        "restart_lakehouse",
        messy_dir,
    )
    assert list(tmp_path.glob("gold/_staging/curated_reviews/*/part-*"))
    assert len(list(tmp_path.glob("_runs/*"))) == 1


def test_crash_after_cleaning_preserves_raw_profile(spark, root, monkeypatch):
    def clean_and_crash(lake):
        lake.clean()
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setitem(STAGES, "clean", clean_and_crash)
        run_lakehouse(spark, root)
    assert_rows(run_lakehouse(spark, root).summary(), EXPECTED_SUMMARY)


def test_restart_republishes_table_missing_from_catalog(spark, root):
    lake = run_lakehouse(spark, root, stop_after="publish")
    spark.sql(f"DROP TABLE {lake.table('curated_reviews')}")
    assert_rows(run_lakehouse(spark, root).summary(), EXPECTED_SUMMARY)


def test_verification_detects_missing_rows(spark, root):
    lake = run_lakehouse(spark, root)
    lake.store_gold(
        "features_v1", lake.read_gold("features_v1").filter("review_id <> 'r01'")
    )
    lake.store_gold(
        "curated_reviews",
        lake.read_gold("curated_reviews").filter("review_id <> 'r01'"),
    )
    with pytest.raises(
        VerificationError, match="b1 in features_v1 holds 1 rows instead of 2"
    ):
        lake.checked_features()
    with pytest.raises(VerificationError, match="published table"):
        lake.verify()


def test_cleaning_fails_before_writing_if_a_column_is_missing(spark, tmp_path):
    lake = Lakehouse(spark, str(tmp_path))
    write_parquet(
        table(spark, EDGE_REVIEWS, RAW_REVIEWS).drop("n_votes"), lake.silver("reviews")
    )
    files_before = read_file_contents(tmp_path)
    with pytest.raises(SchemaError, match="n_votes"):
        lake.clean()
    assert read_file_contents(tmp_path) == files_before


def test_jobs_read_persisted_layers_of_completed_lakehouse(spark, root, tmp_path):
    raw_dir = write_tables(tmp_path / "raw", reviews=EDGE_REVIEWS, authors=EDGE_AUTHORS)
    pq.write_table(
        make_arrow_table(EDGE_BOOKS, BOOKS).drop(["author_id", "author_name"]),
        f"{raw_dir}/books.parquet",
    )
    run_lakehouse(spark, root, "orc", stop_after="curate")
    with pytest.raises(RuntimeError, match="unfinished"):
        JOBS["book_metrics"](spark, root)

    run_lakehouse(spark, root, "orc")
    for name in (
        "book_metrics",
        "prepare_reporting",
        "review_cube",
        "review_loss_funnel",
        "dangling_references",
    ):
        assert_rows(JOBS[name](spark, root), JOBS[name](spark, raw_dir))
    assert "review_text" not in get_physical_plan(JOBS["rating_bursts"](spark, root))


def test_preview_returns_ten_curated_rows(spark, messy_dir):
    preview_rows = Counter(collect_rows(jobs.preview_curated(spark, messy_dir)))
    assert preview_rows.total() == 10
    assert preview_rows <= Counter(
        run_sql("SELECT * FROM ${curate_reviews}", messy_dir).fetchall()
    )


@pytest.mark.parametrize(
    "name",
    [
        "merge_aggregates",
        "quarantine_reviews",
        "refresh_features",
        "review_version_history",
        "upsert_reviews",
    ],
)
def test_job_is_idempotent_on_same_root(spark, messy_dir, tmp_path, name):
    JOBS[name](spark, messy_dir, str(tmp_path))
    assert_matches_sql(JOBS[name](spark, messy_dir, str(tmp_path)), name, messy_dir)


def test_cli_commands(spark, root, messy_dir, capsys):
    time_zone_key = "spark.sql.session.timeZone"
    with settings(spark, {time_zone_key: spark.conf.get(time_zone_key)}):
        cli.main(["jobs"])
        assert [
            line.split()[0] for line in capsys.readouterr().out.splitlines()
        ] == list(JOBS)
        cli.main(["lakehouse", root])
        assert "feature_rows   | 5" in capsys.readouterr().out
        cli.main(["run", "book_metrics", messy_dir, "--output", f"{root}/metrics"])
        assert_matches_sql(
            spark.read.parquet(f"{root}/metrics"), "book_metrics", messy_dir
        )
        cli.main(
            [
                "follow",
                "stream_bronze_to_clean",
                messy_dir,
                f"{root}/bronze/reviews",
                f"{root}/live",
            ]
        )
        assert "the valid twin row" in capsys.readouterr().out
        with pytest.raises(SystemExit):
            cli.main(["run", "book_metrics", messy_dir, "--root", root])


def test_applied_changes_are_visible_to_reports_and_later_sessions(
    spark, root, tmp_path, capsys
):
    with pytest.raises(FileNotFoundError, match="no finished gold"):
        reopen_lakehouse(spark, root)
    lake = run_lakehouse(spark, root, "orc")
    spark.sql(f"DROP TABLE {lake.table('curated_reviews')}")
    changes = [
        make_change(1, "create", 0, Review("new", rating="1")),
        make_change(2, "delete", 0, Review("r03")),
    ]
    feed_path = f"{write_tables(tmp_path / 'feed', review_changes=changes)}/review_changes.parquet"
    counts_query = "SELECT concat_ws('/', count(*), (SELECT count(*) FROM curated_reviews), min(rating)) FROM features_v1"

    time_zone_key = "spark.sql.session.timeZone"
    with settings(spark, {time_zone_key: spark.conf.get(time_zone_key)}):
        cli.main(["sql", root, f"{counts_query} WHERE book_id = 'b1'"])
        assert "2/12/4" in capsys.readouterr().out
        cli.main(["update", root, feed_path])
        gold_files = read_file_contents(f"{root}/gold")
        cli.main(["sql", root, f"{counts_query} WHERE book_id = 'b1'"])
        assert (
            "3/12/1" in capsys.readouterr().out
            and read_file_contents(f"{root}/gold") == gold_files
        )
    assert_rows(
        JOBS["reviews_per_book"](spark, root).filter("book_id < 'b3'"),
        [("b1", 3), ("b2", 2)],
    )
