"""Compare sketch estimates with exact counts on sample data, messy data and data too large for exact sketches."""

import random
from datetime import date, timedelta

import pytest

from reviewlake.analytics import jobs as analytics
from reviewlake.quality import jobs as quality
from tests.samples import Book, Review, write_tables
from tests.support import data_dir, collect_rows, run_sql


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    rng = random.Random(8)

    def random_user_id():
        return str(
            rng.randrange(10**6) if rng.random() < 0.7 else int(rng.paretovariate(0.5))
        )

    days = [str(date(2020, 1, 1) + timedelta(days=3 * step)) for step in range(25)]
    reviews = [
        Review(str(n), str(n % 6), random_user_id(), date_added=rng.choice(days))
        for n in range(60_000)
    ]
    books = [
        Book(str(number), authors=["everywhere", f"a{number}"]) for number in range(6)
    ]
    authors = [
        (author_id, "Name")
        for author_id in {entry for book in books for entry in book.authors}
    ]
    return write_tables(
        tmp_path_factory.mktemp("crowded"),
        reviews=reviews,
        books=books,
        authors=authors,
    )


@pytest.fixture(params=["sample", "messy_dir", "crowded_dir"])
def folder(request):
    return (
        data_dir("sf0.01")
        if request.param == "sample"
        else request.getfixturevalue(request.param)
    )


def test_dominant_ids(spark, folder):
    unpivot_sql = "UNPIVOT reviews ON review_id, book_id, user_id INTO NAME column_name VALUE id_value"
    exact = run_sql(
        f"SELECT column_name, id_value, count(*) FROM ({unpivot_sql}) GROUP BY ALL",
        folder,
    ).fetchall()
    counts, ((total,),) = {row[:2]: row[2] for row in exact}, run_sql(
        "SELECT count(*) FROM reviews", folder
    ).fetchall()
    estimates = {
        row[:2]: row[2]
        for row in collect_rows(quality.approx_dominant_ids(spark, folder))
    }
    assert {key for key, count in counts.items() if count >= 0.002 * total} <= set(
        estimates
    )
    for key, estimate in estimates.items():
        assert counts[key] >= 0.001 * total
        assert estimate == pytest.approx(counts[key], abs=0.001 * total)


def test_author_reach(spark, folder):
    statement = "SELECT author_id, count(DISTINCT user_id), max(date_added_ts) FROM ${prepare_reporting} GROUP BY ALL"
    exact = sorted(run_sql(statement, folder).fetchall())
    expected = [
        (author, pytest.approx(user_count, rel=0.05), latest_ts)
        for author, user_count, latest_ts in exact
    ]
    assert (
        sorted(collect_rows(analytics.approx_author_reach(spark, folder))) == expected
    )


def test_active_reviewers(spark, folder):
    statement = """
        SELECT DISTINCT CAST(added AS DATE) AS day, count(*) OVER (PARTITION BY day),
               count(DISTINCT user_id) OVER (ORDER BY day RANGE INTERVAL 29 DAY PRECEDING),
               count(DISTINCT user_id) OVER (ORDER BY day)
        FROM ${timed_reviews}
        WHERE added IS NOT NULL AND NOT ${blank(user_id)}
    """
    exact = sorted(run_sql(statement, folder).fetchall())
    expected = [
        (day, review_count, *(pytest.approx(n, rel=0.05) for n in user_counts))
        for day, review_count, *user_counts in exact
    ]
    assert (
        sorted(collect_rows(analytics.approx_active_reviewers(spark, folder)))
        == expected
    )
