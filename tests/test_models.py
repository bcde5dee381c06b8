"""Tests for model accuracy on held-out sample data and behaviour on small synthetic inputs."""

import math
import random
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from reviewlake.models import jobs
from reviewlake.models.ratings import predict_ratings_from_text
from reviewlake.models.recommend import (
    count_adjacent_books,
    build_reading_history,
    recommend_books,
)
from reviewlake.models.topics import count_words_per_book
from reviewlake.operators.skew import ROWS_PER_SPLIT_SETTING
from reviewlake.session import settings
from tests.samples import (
    FEED_START,
    Book,
    Review,
    generate_messy_tables,
    make_reviews_from_shelves,
    write_tables,
)
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_rows,
    data_dir,
    collect_rows,
    run_sql,
    sum_shuffle_metric,
    shuffles_of_writes,
    table,
)

CATALOG = {
    "books": [Book("b1", "Title", "eng", "a1", ["a1"])],
    "authors": [("a1", "Ada Reed")],
}
MANY_WORDS = ["".join(letters) for letters in product("abcdefg", repeat=4)][:2400]


@pytest.fixture(scope="module")
def sample():
    return data_dir("sf0.01")


def load_known_reader_reviews(input_dir):
    """Return reviews with a non-blank user ID, split by date into training and holdout sets."""
    reviews = run_sql(
        "SELECT * FROM ${timed_reviews} WHERE NOT ${blank(user_id)}", input_dir
    ).df()
    return (
        reviews[reviews.added < "2024-01-01"],
        reviews[~(reviews.added < "2024-01-01")],
    )


def relative_error(scored, training_mean):
    return np.linalg.norm(scored.rating - scored.predicted_rating) / np.linalg.norm(
        scored.rating - training_mean
    )


def test_text_rating_model_beats_mean_baseline(spark, sample):
    features = run_sql(
        "SELECT *, ${instant_of(date_added)} AS added FROM ${build_features}", sample
    ).df()
    is_training = features.added < "2024-01-01"
    scored = jobs.predict_rating_from_text(spark, sample).toPandas()
    assert sorted(scored.review_id) == sorted(features.review_id[~is_training])
    assert scored.predicted_rating.between(1, 5).all()
    assert relative_error(scored, features.rating[is_training].mean()) < 0.85


def test_text_rating_model_handles_large_predictive_vocabulary(spark):
    rows = [(word, 1 + index % 2 * 4) for index, word in enumerate(MANY_WORDS)]
    reviews = table(spark, rows * 12, "review_text string, rating int")
    scored = predict_ratings_from_text(reviews, reviews.distinct()).toPandas()
    assert (abs(scored.rating - scored.predicted_rating) < 0.5).mean() > 0.98


def test_reader_rating_model_beats_mean_baseline(spark, sample):
    training, holdout = load_known_reader_reviews(sample)
    scored = jobs.predict_reader_ratings(spark, sample).toPandas()
    assert sorted(scored.review_id) == sorted(holdout.review_id)
    assert (
        scored.cold_start
        != (
            scored.user_id.isin(training.user_id)
            & scored.book_id.isin(training.book_id)
        )
    ).all()
    assert scored.predicted_rating.between(1, 5).all()
    assert relative_error(scored[~scored.cold_start], training.rating.mean()) < 0.92


def test_vote_model_meets_auc_threshold_after_using_observation(spark, sample):
    spark.range(1).observe(Observation(), count("*")).collect()
    scored = jobs.predict_voted_reviews(spark, sample).toPandas()
    assert scored.vote_probability.between(0, 1).all()
    voted, unvoted = (
        scored.vote_probability[scored.voted == label].to_numpy()
        for label in (True, False)
    )
    assert (np.sign(voted[:, None] - unvoted).mean() + 1) / 2 > 0.68


@pytest.mark.parametrize(
    ("job", "outcome"),
    [
        (jobs.predict_rating_from_text, "rating"),
        (jobs.predict_reader_ratings, "rating"),
        (jobs.predict_voted_reviews, "n_votes"),
    ],
)
def test_holdout_labels_do_not_leak_into_predictions(spark, tmp_path, job, outcome):
    templates = [("5", "a wonderful and long read", "3"), ("1", "dreadful read", "0")]
    training = [
        Review(f"t{n}", "b1", f"u{n % 4}", *templates[n % 2]) for n in range(80)
    ]
    texts = [
        "a wonderful and long read",
        "dreadful read",
        "words never seen",
        "1234567890",
    ]
    dates = ["2024-01-01", None] * 2
    holdout = [
        Review(f"l{n}", "b1", f"u{n + 2}", "3", texts[n], "1", dates[n])
        for n in range(4)
    ]
    predictions = []
    for label in ("1", "5") if outcome == "rating" else ("0", "5"):
        reviews = training + [review._replace(**{outcome: label}) for review in holdout]
        result = job(spark, write_tables(tmp_path / label, reviews=reviews, **CATALOG))
        predictions.append(sorted((row[0], row[-1]) for row in collect_rows(result)))
    assert_rows(*predictions)
    assert len(predictions[0]) == 4 and predictions[0][0][1] > predictions[0][1][1]


@pytest.mark.parametrize(
    ("job", "untrained", "uniform"),
    [
        (jobs.predict_rating_from_text, 3.0, 4.0),
        (jobs.predict_reader_ratings, 3.0, 4.0),
        (jobs.predict_voted_reviews, 0.5, 0.0),
    ],
)
def test_predictions_with_empty_or_constant_training_data(
    spark, tmp_path, job, untrained, uniform
):
    for training, expected in (([], untrained), ([Review("old")], uniform)):
        input_dir = write_tables(
            tmp_path / str(expected),
            reviews=[*training, Review("new", date_added=None)],
            **CATALOG,
        )
        assert [row[-1] for row in collect_rows(job(spark, input_dir))] == [expected]


def get_validated_recommendations(spark, input_dir):
    """Return recommended and candidate books per reader, asserting list size, rank order and that all are unread."""
    training, _ = load_known_reader_reviews(input_dir)
    ranked_books = defaultdict(list)
    for reader, rank, book, score in sorted(
        collect_rows(jobs.recommend_books(spark, input_dir))
    ):
        assert rank == len(ranked_books[reader]) + 1 and math.isfinite(score)
        assert all(
            score <= previous_score for _, previous_score in ranked_books[reader]
        )
        ranked_books[reader].append((book, score))
    candidates = {
        reader: set(training.book_id) - set(read_books)
        for reader, read_books in training.groupby("user_id").book_id
    }
    recommended = {
        reader: {book for book, _ in ranked_books[reader]}
        for reader in {*ranked_books, *candidates}
    }
    for reader, books in recommended.items():
        assert books <= candidates[reader]
        assert (
            len(books) == len(ranked_books[reader]) == min(10, len(candidates[reader]))
        )
    return recommended, candidates


def test_recommendation_hit_rate_beats_random_baseline(spark, sample):
    recommended, candidates = get_validated_recommendations(spark, sample)
    _, holdout = load_known_reader_reviews(sample)
    hits = baseline_hits = 0
    for reader, books in holdout.dropna(subset="added").groupby("user_id").book_id:
        if relevant := set(books) & candidates.get(reader, set()):
            hits += bool(relevant & recommended[reader])
            baseline_hits += 1 - math.comb(
                len(candidates[reader] - relevant), 10
            ) / math.comb(len(candidates[reader]), 10)
    assert hits > 4 * baseline_hits


def test_recommends_remaining_books_when_few_are_unread(spark, tmp_path):
    rng = random.Random(9)
    shelves = [rng.sample(range(80), size) for size in (80, 77, 70, 69, 60, 30, 5, 1)]
    reviews = make_reviews_from_shelves(enumerate(shelves))
    with settings(spark, LARGE_DATA_SETTINGS):
        get_validated_recommendations(
            spark,
            write_tables(
                tmp_path,
                reviews=reviews + generate_messy_tables(seed=3)["reviews"][:40],
            ),
        )


def test_top_recommendation_matches_reader_genre(spark, tmp_path):
    rng = random.Random(10)
    genres = {genre: [f"{genre}{index}" for index in range(15)] for genre in "xy"}
    reviews = make_reviews_from_shelves(
        (f"{genre}{n}", rng.sample(genres[genre], 4))
        for genre in genres
        for n in range(150)
    )
    top_ranked = (
        jobs.recommend_books(spark, write_tables(tmp_path, reviews=reviews))
        .where("place = 1")
        .toPandas()
    )
    assert (top_ranked.user_id.str[0] == top_ranked.book_id.str[0]).all()


def make_timestamped_shelves(spark, shelves):
    rows = [
        (str(reader), str(book), 1 + book % 5, FEED_START + timedelta(minutes=minute))
        for reader, shelf in enumerate(shelves)
        for minute, book in enumerate(shelf)
    ]
    return table(
        spark,
        rows,
        "user_id string, book_id string, rating int, date_added_ts timestamp",
    )


def test_counts_adjacent_books_across_partition_boundaries(spark):
    shelf = random.Random(1).sample(range(1001), 1001)
    with settings(
        spark,
        LARGE_DATA_SETTINGS | {"spark.sql.adaptive.coalescePartitions.enabled": False},
    ):
        pair_counts_df = count_adjacent_books(
            build_reading_history(make_timestamped_shelves(spark, [shelf]))
        )
    assert_rows(
        pair_counts_df,
        [
            (str(a), str(b), 1)
            for order in (shelf, shelf[::-1])
            for a, b in pairwise(order)
        ],
    )


def test_recommendation_scores_match_brute_force_top_k(spark):
    rng = random.Random(12)
    shelves = [
        [0, *rng.sample(range(1, 150), size)] for size in [140, 60, *[1, 2, 3] * 100]
    ]
    reader_counts = Counter(book for shelf in shelves for book in shelf)
    pair_counts = Counter(
        pair
        for shelf in shelves
        for order in (shelf, shelf[::-1])
        for pair in pairwise(order)
    )

    def score(source, candidate):
        return (
            (1 + source % 5)
            / 5
            * (
                pair_counts[source, candidate] / 2
                + 50 * reader_counts[candidate] / reader_counts.total()
            )
            / (reader_counts[source] + 50)
        )

    expected = []
    for reader, shelf in enumerate(shelves):
        scores = sorted(
            (
                max(score(source, candidate) for source in shelf)
                for candidate in reader_counts.keys() - shelf
            ),
            reverse=True,
        )
        expected += [
            (str(reader), rank, value) for rank, value in enumerate(scores[:10], 1)
        ]
    assert_rows(
        recommend_books(make_timestamped_shelves(spark, shelves)).drop("book_id"),
        expected,
    )


def test_prunes_recommendation_candidates_before_shuffle(spark):
    rng = random.Random(13)
    num_readers = 200
    books_per_reader = 30
    shelves = [rng.sample(range(200), books_per_reader) for _ in range(num_readers)]
    shuffle_records = sum_shuffle_metric(
        recommend_books(make_timestamped_shelves(spark, shelves)),
        "shuffleRecordsWritten",
    )
    assert shuffle_records < num_readers * books_per_reader * 10


def test_segments_have_low_within_cluster_variance(spark, sample):
    readers = jobs.segment_reviewers(spark, sample)
    expected = run_sql(
        "SELECT user_id, review_count, avg_rating, avg_words FROM ${reviewer_features}",
        sample,
    )
    assert_rows(readers.drop("segment"), expected.fetchall())

    readers = readers.toPandas()
    points = np.column_stack(
        [readers.avg_rating, np.log(readers.review_count), np.log(readers.avg_words)]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(readers.segment) == {0, 1, 2, 3}
    centroids = np.array(
        [points[readers.segment == segment].mean(axis=0) for segment in range(4)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == readers.segment).mean() > 0.98
    assert (
        distances[np.arange(len(points)), readers.segment].sum()
        < 0.5 * (points**2).sum()
    )


@pytest.mark.parametrize("ratings", ["4", "444", "15", "1355"])
def test_fewer_distinct_readers_than_segments(spark, tmp_path, ratings):
    reviews = [
        Review(str(index), user_id=str(index), rating=rating)
        for index, rating in enumerate(ratings)
    ]
    readers = jobs.segment_reviewers(
        spark, write_tables(tmp_path, reviews=[*reviews, Review("x", user_id=" ")])
    )
    assignments = collect_rows(readers.select("avg_rating", "segment"))
    assert len(assignments) == len(ratings)
    assert len(set(assignments)) == len(set(ratings))
    assert {segment for _, segment in assignments} <= {0, 1, 2, 3}


def test_topics_recover_synthetic_themes_without_stop_words_or_names(spark, tmp_path):
    rng = random.Random(11)
    themes = [
        [theme + suffix for suffix in "abcdefghij"]
        for theme in ("sea", "war", "love", "space")
    ]
    books = [Book(str(index), "Title", "eng", "a1") for index in range(61)]
    reviews = [Review("no words", "60", review_text="1234567890")]
    for index in range(60 * 12):
        book = index % 60
        words = [
            "the",
            "and",
            "hero" + "x" * book,
            rng.choice(["good", "bad"]),
            *rng.sample(themes[book % 4], 4),
        ]
        reviews.append(Review(str(index), str(book), review_text=" ".join(words)))
    input_dir = write_tables(
        tmp_path, reviews=reviews, books=books, authors=CATALOG["authors"]
    )
    topic_shares = jobs.review_topics(spark, input_dir).toPandas()

    assert topic_shares[topic_shares.topic.isna()].book_id.tolist() == ["60"]
    assert np.allclose(topic_shares.dropna().groupby("book_id").share.sum(), 1)
    main_topics = topic_shares[topic_shares.is_main_topic.eq(True)]
    assert len(main_topics) == 60
    for book, words in zip(main_topics.book_id, main_topics.topic_words, strict=True):
        assert set(words.split(", ")) <= set(themes[int(book) % 4])


def test_word_count_shuffles_only_skewed_books(spark):
    rows = [(f"r{n}", "best", "Best", "eng", 40, "good good read") for n in range(40)]
    rows += [("long", "rare", "Rare", "eng", 1, " ".join(MANY_WORDS))]
    book_schema = (
        "book_id string, title string, language string, num_reviews_per_book bigint"
    )
    with settings(spark, {ROWS_PER_SPLIT_SETTING: 100}), shuffles_of_writes(
        "shuffleRecordsWritten"
    ) as shuffle_records:
        word_counts_df = count_words_per_book(
            table(spark, rows, f"review_id string, {book_schema}, review_text string")
        )
    expected = [("best", word, 40) for word in (None, "good", "read")]
    expected += [("rare", word, 1) for word in (None, *MANY_WORDS)]
    assert_rows(word_counts_df.select("book_id", "word", "reviews"), expected)
    assert sum(shuffle_records) < 100


def test_books_with_words_get_full_topic_distribution_with_large_vocabulary(
    spark, tmp_path
):
    texts = [" ".join(MANY_WORDS[book % 12 :: 12]) for book in range(60)] + [
        "unrepeated"
    ]
    reviews = [
        Review(f"{book}-{n}", str(book), review_text=text)
        for book, text in enumerate(texts)
        for n in range(3)
    ]
    books = [Book(str(book), "Title", "eng", "a1") for book in range(61)]
    topic_shares = jobs.review_topics(
        spark,
        write_tables(
            tmp_path, reviews=reviews, books=books, authors=CATALOG["authors"]
        ),
    )
    totals = topic_shares.groupBy("book_id").agg(
        count("topic"), F.sum("share"), F.max("share") > 0.4
    )
    assert_rows(totals, [(str(book), 16, 1.0, book < 60) for book in range(61)])


def test_author_matching_weights_evidence_by_rarity_and_typos_by_name_length(
    spark, tmp_path
):
    authors = [
        ("p0", "Eve Verse"),
        ("p1", "Eve Verse"),
        ("1", "Bo Lin"),
        ("2", "Bo Lim"),
    ]
    authors += [("3", "Al Roe"), ("4", "Al Poe")]
    catalog = [("Poems", f"p{n}") for n in range(11)] + [
        (f"Title {n}", f"other{n}") for n in range(3000)
    ]
    catalog += [*product(["Tides", "Reeds"], "12"), *product(["Dunes"], "34")]
    books = [
        Book(str(index), title, "eng", author)
        for index, (title, author) in enumerate(catalog)
    ]
    identities = jobs.resolve_author_identities(
        spark, write_tables(tmp_path, books=books, authors=authors)
    )
    assert_rows(
        identities.select("author_id", "person_id"),
        [("p0", "p0"), ("p1", "p0"), "11", "21", "33", "44"],
    )


def test_author_merge_requires_similar_name_and_supporting_evidence(spark, tmp_path):
    authors = [
        *[
            ("1", "Ada Reedmore"),
            ("1", "A. Reedmore"),
            ("2", "REEDMORE,  Ada"),
            ("3", "Adda Reedmore"),
        ],
        *[
            ("4", "Ada Reedmore"),
            ("5", "Bo Linwood"),
            ("6", "B. Linwood"),
            ("7", "Cy Helper"),
        ],
        *[("8", "Sam Poe Senior"), ("9", "Sam Poe Senior")],
        *[("10", "Unlike Anyone"), ("11", None), (None, "Bo Linwood")],
        *[
            ("12", "Di Marsh"),
            ("13", "Dot Marsh"),
            ("14", "D. Marsh"),
            ("p0", "Eve Verse"),
            ("p1", "Eve Verse"),
        ],
    ]
    catalog = [
        *[
            ("Tides", ["1"]),
            ("tides ", ["2"]),
            ("Ebb (Shore, #1)", ["2"]),
            ("Flood (Shore, #2)", ["3"]),
        ],
        *[
            ("Gardening", ["4"]),
            ("One", ["5", "7"]),
            ("Two", ["7", "6"]),
            ("Family", ["8", "9"]),
            ("Tides", ["10"]),
        ],
        *[("Reeds", [author]) for author in ("12", "13", "14")],
        *[("Poems", [f"p{index}"]) for index in range(11)],
    ]
    books = [
        Book(f"b{index}", title, "eng", author_ids[0], author_ids)
        for index, (title, author_ids) in enumerate(catalog)
    ]
    reviews = [
        Review("r1", "b0", rating="5"),
        Review("r2", "b3", rating="2"),
        Review("r3", "b4", rating="1"),
    ]
    input_dir = write_tables(tmp_path, reviews=reviews, books=books, authors=authors)
    with settings(spark, LARGE_DATA_SETTINGS):
        identities = collect_rows(jobs.resolve_author_identities(spark, input_dir))
    assert_rows(
        identities,
        [
            ("1", "1", "Ada Reedmore", 2, "merged", "title", 2, 3.5),
            ("2", "1", "Ada Reedmore", 1, "merged", "series,title", 2, 3.5),
            ("3", "1", "Ada Reedmore", 1, "merged", "series", 2, 3.5),
            ("4", "4", "Ada Reedmore", 1, "namesake", None, 1, 1.0),
            ("5", "5", "Bo Linwood", 1, "merged", "coauthors", 0, None),
            ("6", "5", "Bo Linwood", 1, "merged", "coauthors", 0, None),
            ("7", "7", "Cy Helper", 1, "unique", None, 0, None),
            ("8", "8", "Sam Poe Senior", 1, "namesake", None, 0, None),
            ("9", "9", "Sam Poe Senior", 1, "namesake", None, 0, None),
            ("10", "10", "Unlike Anyone", 1, "unique", None, 0, None),
            ("11", "11", None, 0, "unique", None, 0, None),
            ("12", "12", "Di Marsh", 1, "unique", None, 0, None),
            ("13", "13", "Dot Marsh", 1, "unique", None, 0, None),
            ("14", "14", "D. Marsh", 1, "unique", None, 0, None),
            ("p0", "p0", "Eve Verse", 1, "namesake", None, 0, None),
            ("p1", "p1", "Eve Verse", 1, "namesake", None, 0, None),
        ],
    )


def test_imported_authors_merge_transitively_except_for_surname_only_or_placeholder_matches(
    spark, tmp_path
):
    input_dir = write_tables(
        tmp_path,
        books=[Book("b1", "Tides", "eng", "1")],
        authors=[("1", "Ada Reedmore")],
    )
    imported = [
        ("2", "Reedmore, Ada", ["b1", "x", None]),
        ("3", "Ada Reedmor", ["x", "x"]),
        ("4", "Ada Reedmore", []),
    ]
    imported += [
        ("5", "Tom Reedmore", ["y"]),
        ("3", None, ["y"]),
        ("6", "Various", ["z"]),
        ("7", "Various", ["z"]),
    ]
    imported_df = table(
        spark, imported, "author_id string, name string, book_ids array<string>"
    )
    imported_df.write.parquet(f"{input_dir}/imported_authors.parquet")
    identities = jobs.resolve_author_identities(spark, input_dir).select(
        "author_id", "person_id"
    )
    assert_rows(identities, zip("1234567", "1114567", strict=True))


def test_imported_authors_merge_via_shared_coauthor_but_not_via_two_anthologies(
    spark, tmp_path
):
    author_lists = [
        ["1", "busy", "a"],
        ["3", "rare", "b"],
        ["5", "guest", "c"],
        ["guest", "d"],
        *[["busy"]] * 5,
        *[["3"]] * 5,
    ]
    books = [
        Book(f"b{index}", f"Title {index}", "eng", author_ids[0], author_ids)
        for index, author_ids in enumerate(author_lists)
    ]
    authors = [("1", "Ada Reedmore"), ("3", "Bo Linwood"), ("5", "Di Marsh")]
    input_dir = write_tables(tmp_path, books=books, authors=authors)
    imported = [
        ("2", "Reedmore, Ada", ["b4"]),
        ("4", "Bo Linwood", ["x"]),
        ("6", "Di Marsh", ["b3"]),
    ]
    imported_df = table(
        spark,
        [*imported, ("rare", "Cy", ["x"])],
        "author_id string, name string, book_ids array<string>",
    )
    imported_df.write.parquet(f"{input_dir}/imported_authors.parquet")
    identities = jobs.resolve_author_identities(spark, input_dir).where(
        "resolution = 'merged'"
    )
    expected = [
        (author_id, person_id, "coauthors")
        for author_id, person_id in ("11", "21", "33", "43")
    ]
    assert_rows(identities.select("author_id", "person_id", "evidence"), expected)
