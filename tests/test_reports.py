"""Test quality and analytics reports against hand-computed results and check cross-report invariants on messy data."""

import math
import statistics
from datetime import date, datetime
from functools import cache

import pytest

from reviewlake.registry import JOBS
from tests.samples import (
    EDGE_AUTHORS,
    EDGE_BOOKS,
    EDGE_REVIEWS,
    Book,
    Review,
    make_change,
    write_tables,
)
from tests.support import assert_rows, collect_rows

EDGE_CASE_TABLES = {
    "reviews": EDGE_REVIEWS,
    "books": EDGE_BOOKS,
    "authors": EDGE_AUTHORS,
}
CATALOG = {
    "books": [
        Book("b1", "One", "eng", "a1", ["a1", "a2", "a2"]),
        Book("b2", "Two", None, "a1", ["a1"]),
    ],
    "authors": EDGE_AUTHORS,
}


@pytest.fixture
def run(spark, tmp_path):
    return lambda job_name, **tables: JOBS[job_name](
        spark, write_tables(tmp_path, **CATALOG | tables)
    )


@pytest.fixture(scope="module")
def messy(spark, messy_dir):
    return cache(
        lambda job_name: JOBS[job_name](spark, messy_dir).toArrow().to_pandas()
    )


def reviews(**columns):
    """Build reviews with sequential IDs (00, 01, ...), overriding valid defaults with the given column values."""
    rows = (
        dict(zip(columns, values, strict=True))
        for values in zip(*columns.values(), strict=True)
    )
    return [Review(f"{index:02d}", **row) for index, row in enumerate(rows)]


def test_column_profile(run, messy):
    rows = reviews(user_id=[None, "", "  ", "é", "é", "É", "É", "\U0001f4da" * 3])
    profile = {
        row[:2]: row[2:]
        for row in collect_rows(run("profile_silver_columns", reviews=rows, authors=[]))
    }
    assert len(profile) == 14
    assert profile["reviews", "user_id"] == (8, 1, 3, 6, 0, 3)
    assert profile["books", "author_name"] == (2, 2, 2, 0, None, None)
    assert profile["authors", "name"] == (0, 0, 0, 0, None, None)
    assert messy("profile_silver_columns").eval("null_count <= blank_count").all()


def test_unparseable_values(run):
    rows = reviews(
        rating=["x", "x", "9", None],
        n_votes=["", "3.0", "2147483648", "-1"],
        date_added=["2019-02-29", *[None] * 3],
    )
    expected = [
        ("n_votes", "", 1, 0.25),
        ("n_votes", "2147483648", 1, 0.25),
        ("date_added", "2019-02-29", 1, 0.25),
    ]
    assert_rows(
        run("unreadable_values", reviews=rows), [("rating", "x", 2, 0.5), *expected]
    )


def test_quarantine(run, messy):
    ids_by_reason = {
        "duplicate": ["r01", "r03"],
        "null_id": [None, "r08", "r09"],
        "null_rating": ["r10"],
        "rating_out_of_range": ["r07", "r11"],
        "unreadable_rating": ["r12"],
        "short_text": ["r13", "r14"],
        "null_text": ["r15"],
    }
    result_df = run("quarantine_reviews", **EDGE_CASE_TABLES)
    assert_rows(
        result_df.select("reason", "review_id"),
        [
            (reason, review_id)
            for reason, ids in ids_by_reason.items()
            for review_id in ids
        ],
    )
    assert_rows(result_df.where("review_id = 'r03'").select("rating"), [("2",)])
    assert len(messy("quarantine_reviews")) + len(messy("clean_reviews")) == len(
        messy("read_parquet")
    )


def test_loss_funnel(run, messy):
    result_df = run("review_loss_funnel", **EDGE_CASE_TABLES).drop("stage")
    assert_rows(
        result_df,
        zip(
            range(1, 9),
            [20, 17, 13, 10, 8, 7, 6, 5],
            [0, 3, 4, 3, 2, 1, 1, 1],
            strict=True,
        ),
    )
    assert messy("review_loss_funnel").rows_left.min() == len(messy("build_features"))


def test_duplicate_conflicts(run, messy):
    rows = [Review(None), Review(None), Review("once"), Review(""), Review("")]
    rows += [
        Review("a", n_votes=None),
        Review("a", n_votes=None),
        Review("a", rating="4 "),
        Review("a", rating="0"),
    ]
    expected = [("", 2, 1, 2, ""), ("a", 4, 3, 3, "rating,n_votes")]
    assert_rows(run("duplicate_review_conflicts", reviews=rows), expected)
    assert (
        messy("duplicate_review_conflicts")
        .eval("(differing_columns == '') == (versions == 1)")
        .all()
    )


def test_repeat_reviews_sort_null_dates_first_and_ignore_duplicates(run):
    rows = reviews(
        rating="1253", date_added=["2020-01-02", None, "2020-01-02", "2019-01-01"]
    )
    rows += [
        Review("copy", "b2"),
        Review("copy", "b2"),
        Review("x", user_id=" "),
        Review("y", user_id=" "),
    ]
    assert_rows(run("repeat_reviews", reviews=rows), [("u1", "b1", 4, "01", "02", 3)])


def test_dangling_references(run):
    books = [
        Book("b1", author_id="", authors=["a9", "a9", None, "a1"]),
        Book("b2", author_id="a2"),
        Book("b2"),
    ]
    result_df = run(
        "dangling_references",
        books=books,
        reviews=reviews(book_id=["b1", " b1", " b1", None], rating="0044"),
    )
    unknown_keys = [
        ("unknown_book", " b1", 2),
        ("unknown_author", "", 1),
        ("unknown_listed_author", "a9", 2),
    ]
    unreferenced_keys = [
        ("unreviewed_book", "b2", 2),
        ("uncredited_author", "a3", 1),
        ("uncredited_author", "a4", 1),
    ]
    assert_rows(result_df, unknown_keys + unreferenced_keys)


def test_join_fanout(run, messy):
    books = [
        Book("b1", authors=["a1", "a1", None]),
        Book("b1", authors=["a9"]),
        Book("b2"),
        Book("unread"),
    ]
    rows = reviews(book_id=["b1", "b1", "b2", "b9"])
    result_df = run(
        "join_fanout_audit",
        books=books,
        authors=[("a1", "A"), ("a1", "B")],
        reviews=rows,
    )
    assert_rows(result_df, [("b1", 2, 2, 4, 1, 12, 24), ("b2", 1, 1, 0, 0, 0, 0)])
    audit_counts = (
        messy("join_fanout_audit")
        .query("curated_rows > 0")
        .set_index("book_id")
        .curated_rows
    )
    assert (
        audit_counts.to_dict()
        == messy("curate_reviews_from_lists").book_id.value_counts().to_dict()
    )


def test_link_agreement_ignores_duplicate_rows(run):
    result_df = run(
        "author_link_agreement", books=EDGE_BOOKS * 2, authors=EDGE_AUTHORS * 2
    )
    linked_rows = [
        ("b1", 1, 2, 1, 2, "overlap"),
        ("b2", 1, 1, 0, 1, "agree"),
        ("b3", 1, 1, 2, 3, "conflict"),
    ]
    assert_rows(
        result_df,
        [*linked_rows, ("b4", 0, 0, 0, 0, "unlinked"), ("b5", 1, 0, 0, 1, "agree")],
    )


def test_link_suggestions(run):
    names = ["Ada Reed", " ADA  reed", "Ada Réed", "Sam Po", "Sma Poe", " ", None]
    result_df = run(
        "suggest_author_links",
        books=[Book(str(n), author_name=name) for n, name in enumerate(names)],
    )
    assert_rows(
        result_df,
        [("1", "a1", 0, 1), ("2", "a1", 1, 1), ("3", "a3", 1, 2), ("3", "a4", 1, 2)],
    )


def test_rating_distribution(run):
    result_df = run(
        "book_rating_distribution", reviews=reviews(book_id="aaaabcc", rating="1255344")
    )
    high_variance_row = ("a", 1, 1, 0, 0, 2, 4, 3.5, math.sqrt(4.25))
    assert_rows(
        result_df,
        [
            high_variance_row,
            ("b", 0, 0, 1, 0, 0, 1, 3.0, None),
            ("c", 0, 0, 0, 2, 0, 2, 4.0, 0.0),
        ],
    )


@pytest.mark.parametrize("count", [4, 5], ids=["without the latest review", "with it"])
def test_point_in_time_metrics_exclude_tied_and_later_reviews(run, count):
    dates = [None, "2020-01-01", "2020-01-01", "2020-01-31", "2020-01-31T00:00:01Z"]
    result_df = run(
        "book_metrics_as_of_review",
        reviews=reviews(date_added=dates, rating="51235")[:count],
    )
    expected = [
        ("00", None, None, None),
        ("01", 0, None, 0),
        ("02", 0, None, 0),
        ("03", 2, 1.5, 2),
        ("04", 3, 2.0, 1),
    ]
    assert_rows(result_df.drop("book_id", "date_added_ts"), expected[:count])


def test_top_books(run):
    ratings_by_book = {
        "few": "5555",
        "best": "55554",
        "more": "444444",
        **dict.fromkeys("123456789", "44444"),
        "other": "11111",
    }
    books = [
        Book(book_id, "Title", "" if book_id == "other" else None, "a1")
        for book_id in ratings_by_book
    ]
    rows = [
        Review(f"{book_id}-{n}", book_id, rating=rating)
        for book_id, ratings in ratings_by_book.items()
        for n, rating in enumerate(ratings)
    ]
    expected = [
        ("Unknown", rank, book_id)
        for rank, book_id in enumerate(["best", "more", *"12345678"], 1)
    ]
    result_df = run("top_books_per_language", books=books, reviews=rows).select(
        "language", "place", "book_id"
    )
    assert_rows(result_df, [*expected, ("", 1, "other")])


def test_most_voted_reviews(run):
    votes = ["2", "10", "2.9", "2", "-6", "x", "0"]
    result_df = run(
        "most_voted_reviews", reviews=reviews(book_id="aaaaaab", n_votes=votes)
    )
    expected = [(1, "01", 10, 0.625), (2, "00", 2, 0.125), (3, "02", 2, 0.125)]
    assert_rows(
        result_df.select("place", "review_id", "n_votes", "vote_share"), expected
    )


def test_rating_bursts_at_threshold_boundaries(run):
    daily_counts = [
        ("few", "29", 9),
        ("on", "29", 10),
        ("on", "01", 56),
        ("over", "29", 10),
        ("over", "01", 57),
    ]
    daily_counts += [("old", "30", 10), ("old", "01", 57)]
    rows = [
        Review(
            f"{book_id}{day}-{n}",
            book_id,
            rating="5" if day == "01" else "1",
            date_added=f"2020-01-{day}",
        )
        for book_id, day, count in daily_counts
        for n in range(count)
    ]
    expected = [
        ("on", date(2020, 1, 29), 10, 56, 1.0, 5.0),
        ("old", date(2020, 1, 30), 10, 0, 1.0, None),
    ]
    assert_rows(
        run("rating_bursts", reviews=rows).where("day(review_day) > 1"), expected
    )


def test_reviewer_features(run):
    rows = reviews(
        user_id="uuv ",
        book_id="abaa",
        rating="5431",
        n_votes=["-2", "x", None, "9"],
        review_text=[
            "two  spaces here",
            "line\nbreak",
            "long enough text",
            "long enough text",
        ],
        date_added=["2020-01-02", "2019-01-01", None, None],
    )
    multi_review_row = (
        "u",
        2,
        2,
        4.5,
        3.5,
        2.5,
        -2,
        datetime(2019, 1, 1),
        datetime(2020, 1, 2),
    )
    assert_rows(
        run("reviewer_features", reviews=rows),
        [multi_review_row, ("v", 1, 1, 3.0, 3.0, 3.0, 0, None, None)],
    )


def test_retention(run, messy):
    dates = [
        "2019-12-31",
        "Tue Dec 31 23:30:00 -0800 2019",
        "2020-01-05",
        "2019-12-01",
        None,
        "2019-12-01",
    ]
    result_df = run(
        "reviewer_retention", reviews=reviews(user_id="uuuvw ", date_added=dates)
    )
    assert_rows(
        result_df,
        [(date(2019, 12, 1), 0, 2, 2, 1.0), (date(2019, 12, 1), 1, 1, 2, 0.5)],
    )
    cohorts = messy("reviewer_retention")
    assert set(
        cohorts.query("months_since == 0 and retention == 1").cohort_month
    ) == set(cohorts.cohort_month)


def test_author_trend_is_weighted_by_review_count_over_twelve_calendar_months(run):
    rows = reviews(
        date_added=["2020-01-01", "2020-01-31", "2020-12-31", "2021-01-01", None],
        rating="11455",
    )
    months = [
        (date(2020, 1, 1), 2, 1.0, 1.0, 2, 1.0),
        (date(2020, 12, 1), 1, 4.0, 2.0, 3, 2.0),
    ]
    months += [(date(2021, 1, 1), 1, 5.0, 4.5, 4, 2.75)]
    assert_rows(
        run("author_monthly_trend", reviews=rows),
        [(author_id, *month) for author_id in ("a1", "a2") for month in months],
    )


def test_review_cube(run, messy):
    rows = reviews(
        book_id=["b1", "b2"],
        user_id=["", "u"],
        n_votes=["-3", None],
        date_added=["2020-01-01", None],
    )
    dimension_keys = (
        [("eng", 2020), ("eng", None), (None, 2020)],
        [("Unknown", 0), ("Unknown", None), (None, 0)],
        [(None, None)],
    )
    measures = (1, 1, 1, 3.0, -3), (1, 1, 1, 3.0, 0), (2, 2, 2, 3.0, -3)
    groups = zip(dimension_keys, measures, strict=True)
    expected = [
        (*key, rating, *aggregates)
        for keys, aggregates in groups
        for key in keys
        for rating in (4, None)
    ]
    assert_rows(run("review_cube", reviews=rows), expected)
    cube = messy("review_cube")
    grouping_sets = cube.review_count.groupby(
        [cube[name].isna() for name in ("language", "review_year", "rating")]
    )
    assert grouping_sets.sum().tolist() == [len(messy("build_features"))] * 8


def test_correlations(run):
    result_df = run(
        "feature_correlations",
        reviews=reviews(rating="1245", n_votes=["-1", "7", "3", None]),
    )
    expected = ("rating", "n_votes", 3, statistics.correlation([1, 2, 4], [-1, 7, 3]))
    assert_rows(result_df.where("correlation IS NOT NULL"), [expected])
    assert_rows(result_df.select("pair_count"), [(3,)] * 4 + [(4,)] * 6)


def test_length_quantiles(run):
    texts = ["long-enough" + " x" * extra_words for extra_words in [*range(200), 6]]
    result_df = run(
        "approx_length_quantiles",
        reviews=reviews(book_id=["b1"] * 200 + ["b2"], review_text=texts),
    )
    assert_rows(result_df, [("eng", 200, 100, 180, 198), ("Unknown", 1, 7, 7, 7)])


def test_word_usage(run, messy):
    result_df = run(
        "word_usage",
        reviews=reviews(review_text=["So so  SO, a\tb", "so é é a\xa0b"], rating="14"),
    )
    single_use_words = [
        ("so,", 1.0),
        ("a\tb", 1.0),
        ("é", 4.0),
        ("é", 4.0),
        ("a\xa0b", 4.0),
    ]
    assert_rows(
        result_df,
        [
            ("so", 3, 2, 2.5),
            *((word, 1, 1, rating) for word, rating in single_use_words),
        ],
    )
    features = messy("build_features")
    empty_token_count = sum(text.split(" ").count("") for text in features.review_text)
    assert (
        messy("word_usage").occurrences.sum()
        == features.review_length.sum() - empty_token_count
    )


def test_feature_snapshot_diff(run):
    edits = [
        Review("01", n_votes=None),
        Review("02", "b2", review_text="LONG enough text"),
        Review("new", rating="1"),
    ]
    changes = [
        make_change(n, "edit", 0, review)
        for n, review in enumerate([*edits, Review("03", "no such book")])
    ]
    result_df = run(
        "diff_feature_snapshots",
        reviews=reviews(book_id=["b1", "b1", "b2", "b1"]),
        review_changes=changes,
    )
    updated_rows = [("00", "b1", "book_metrics", "avg_rating_per_book")]
    updated_rows += [("01", "b1", "edited", "n_votes,avg_rating_per_book")]
    assert_rows(
        result_df,
        [*updated_rows, ("03", "b1", "removed", None), ("new", "b1", "added", None)],
    )
