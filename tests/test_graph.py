"""Test graph algorithms against brute-force results on graphs with hubs, chains and edge-case IDs."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.classic.dataframe import DataFrame

from reviewlake.graph import jobs
from reviewlake.graph.coauthors import find_coauthor_groups
from reviewlake.graph.components import connected_components
from reviewlake.graph.core import dense_core
from reviewlake.graph.overlap import find_similar_books, plan_pairing
from reviewlake.graph.scores import book_influence, debiased_ratings
from reviewlake.inputs import Inputs
from reviewlake.session import settings
from tests.samples import BOOKS, Book, make_reviews_from_shelves, write_tables
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_matches_sql,
    assert_rows,
    data_dir,
    run_sql,
    table,
)

RATINGS = "user_id string, book_id string, rating int"


def edge_case_ratings():
    """Return ratings with user and book hubs, duplicate edges, a chain, an isolated edge and colliding user/book IDs."""
    rng = random.Random(4)
    pairs = [(str(rng.randrange(40)), str(rng.randrange(30))) for _ in range(260)]
    pairs += (
        [("0", str(book)) for book in range(60)]
        + [(str(user), "") for user in range(70)]
        + [("7", "7")] * 30
    )
    pairs += [(f"c{i // 2}", f"c{(i + 1) // 2}") for i in range(16)] + [
        ("alone", "island")
    ]
    return [(user, book, rng.randint(1, 5)) for user, book in pairs]


def ratings_with_blank_user_ids(spark, ratings):
    return table(
        spark, [*ratings, ("", "1", 1), ("  ", "only blank readers", 5)], RATINGS
    )


def sample_ratings():
    statement = "SELECT user_id, book_id, rating FROM ${clean_reviews} WHERE NOT ${blank(user_id)}"
    return run_sql(statement, data_dir("sf0.01")).fetchall()


def build_incidence_matrix(pairs):
    """Return the sorted book IDs and an incidence matrix with one row per pair and book columns before user columns."""
    books = sorted({book for _, book in pairs})
    users = sorted({user for user, _ in pairs})
    matrix = np.zeros((len(pairs), len(books) + len(users)))
    for row, (user, book) in enumerate(pairs):
        matrix[row, [books.index(book), len(books) + users.index(user)]] = 1
    return books, matrix


def exact_influence(ratings):
    books, incidence = build_incidence_matrix(
        list({(user, book) for user, book, _ in ratings})
    )
    degrees = incidence.sum(axis=0)
    adjacency = incidence.T @ incidence - np.diag(degrees)
    scores = np.linalg.solve(
        np.eye(len(degrees)) - 0.85 * adjacency / degrees, np.full(len(degrees), 0.15)
    )
    return [
        (book, int(degrees[index]), float(scores[index]))
        for index, book in enumerate(books)
    ]


def exact_debiased(ratings):
    books, incidence = build_incidence_matrix(
        [(user, book) for user, book, _ in ratings]
    )
    stars = np.array([rating for _, _, rating in ratings])
    biases = np.linalg.solve(
        incidence.T @ incidence + 5 * np.eye(incidence.shape[1]),
        incidence.T @ (stars - stars.mean()),
    )
    counts = incidence.sum(axis=0)
    sums = stars @ incidence
    metrics = zip(counts.astype(int), sums / counts, stars.mean() + biases, strict=True)
    return [
        (book, *(value.item() for value in values))
        for book, values in zip(books, metrics, strict=False)
    ]


def exact_core(ratings):
    edges = {(("reader", user), ("book", book)) for user, book, _ in ratings}
    initial_degrees = degrees = Counter(node for edge in edges for node in edge)
    while min(degrees.values(), default=5) < 5:
        edges = {edge for edge in edges if all(degrees[node] >= 5 for node in edge)}
        degrees = Counter(node for edge in edges for node in edge)
    return [(*node, degree, initial_degrees[node]) for node, degree in degrees.items()]


@pytest.mark.parametrize(
    ("analysis", "exact"),
    [
        (book_influence, exact_influence),
        (debiased_ratings, exact_debiased),
        (dense_core, exact_core),
    ],
)
def test_edge_case_graph_with_salted_hubs(spark, analysis, exact):
    expected = exact(edge_case_ratings())
    assert expected
    with settings(spark, LARGE_DATA_SETTINGS):
        assert_rows(
            analysis(ratings_with_blank_user_ids(spark, edge_case_ratings())),
            expected,
            tolerance=1e-6,
        )


@pytest.mark.parametrize(
    ("job", "exact"),
    [
        (jobs.book_influence, exact_influence),
        (jobs.debiased_book_ratings, exact_debiased),
        (jobs.dense_review_core, exact_core),
    ],
)
def test_sample_graph(spark, job, exact):
    assert_rows(job(spark, data_dir("sf0.01")), exact(sample_ratings()), tolerance=1e-6)


def test_iterations_recover_from_executor_loss(spark, monkeypatch):
    checkpoint = DataFrame.checkpoint
    context = spark.sparkContext._jsc
    evicted_rdd_ids = []

    def checkpoint_then_lose_executors(df):
        checkpointed_df = checkpoint(df)
        spark_env = context.sc().env()
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        for rdd_id in context.getPersistentRDDs():
            spark_env.blockManager().master().removeRdd(rdd_id, True)
            evicted_rdd_ids.append(rdd_id)
        return checkpointed_df

    monkeypatch.setattr(DataFrame, "checkpoint", checkpoint_then_lose_executors)
    ratings = ratings_with_blank_user_ids(spark, edge_case_ratings())
    assert_rows(
        debiased_ratings(ratings), exact_debiased(edge_case_ratings()), tolerance=1e-6
    )
    assert_rows(dense_core(ratings), exact_core(edge_case_ratings()))
    assert evicted_rdd_ids


def test_debiasing_leaves_uniform_ratings_unchanged(spark):
    result = debiased_ratings(
        table(spark, [("u", "a", 4), ("u", "b", 4), ("v", "a", 4)], RATINGS)
    )
    assert_rows(result, [("a", 2, 4.0, 4.0), ("b", 1, 4.0, 4.0)])


def test_minimal_k_core_is_empty_after_removing_one_edge(spark):
    complete_bipartite = [
        (f"u{user}", f"b{book}", 3) for user in range(5) for book in range(5)
    ]
    assert dense_core(table(spark, complete_bipartite, RATINGS)).count() == 10
    assert dense_core(table(spark, complete_bipartite[1:], RATINGS)).isEmpty()


def test_connected_components_of_long_chain_star_and_isolated_node(spark):
    chain = [str(number) for number in range(9, 609)]
    star = [f"s{number}" for number in range(200)]
    edges = [*zip(chain, chain[1:], strict=False), *((node, "s7") for node in star)]
    nodes = table(spark, [(node,) for node in [*chain, *star, ""]], "node string")
    with settings(spark, LARGE_DATA_SETTINGS):
        assert_rows(
            connected_components(
                nodes, table(spark, edges, "node string, neighbour string")
            ),
            [
                *((node, "10", 600) for node in chain),
                *((node, "s0", 200) for node in star),
                ("", "", 1),
            ],
        )


def test_coauthor_counts_with_overlapping_author_lists(spark):
    author_lists = [
        list(map(str, ids))
        for ids in (range(300), range(250, 400), range(398, 403), [1, 402, 402], [900])
    ]
    coauthors_by_author = defaultdict(set)
    for authors in author_lists:
        for author in authors:
            coauthors_by_author[author].update(authors)
    result = find_coauthor_groups(
        table(
            spark,
            [Book(None, authors=[None, *authors]) for authors in author_lists * 2],
            BOOKS,
        )
    )
    expected = [
        (author, len(coauthors) - 1)
        for author, coauthors in coauthors_by_author.items()
    ]
    assert_rows(result.select("author_id", "coauthor_count"), expected)


@pytest.mark.parametrize(
    "tile_size",
    [2, 12, 30],
    ids=["more busy readers than bits", "several bulk readers", "two"],
)
def test_overlap_is_exact_for_any_number_of_bulk_users(spark, tmp_path, tile_size):
    rng = random.Random(6)
    book_counts = [90, 80, 25, 20, 15, 14] + [rng.randint(1, 8) for _ in range(100)]
    books_per_user = [
        rng.sample(range(100 if count > 8 else 45), count) for count in book_counts
    ]
    folder = write_tables(
        tmp_path, reviews=make_reviews_from_shelves(enumerate(books_per_user))
    )
    with settings(spark, LARGE_DATA_SETTINGS):
        result = find_similar_books(Inputs(spark, folder).ratings, tile_size=tile_size)
        assert_matches_sql(result, "also_reviewed_books", folder)


def compute_exact_overlap(ratings):
    users_by_book = defaultdict(set)
    for user, book, _ in ratings:
        users_by_book[book].add(user)
    for book, users in users_by_book.items():
        candidates = [
            (len(users & other_users), len(users | other_users), other)
            for other, other_users in users_by_book.items()
            if other != book
        ]
        ranked = sorted(
            (-shared / union, -shared, other)
            for shared, union, other in candidates
            if shared >= 2
        )
        yield from (
            (book, rank, other, -shared, -score)
            for rank, (score, shared, other) in enumerate(ranked[:10], 1)
        )


@pytest.mark.parametrize(("heavy", "shelf", "most_work"), [(62, 90, 1), (4, 250, 0.05)])
def test_heavy_user_overlap_is_exact_and_within_pairwise_cost(
    spark, heavy, shelf, most_work
):
    rng = random.Random(7)
    book_counts = [shelf] * heavy + [rng.randint(1, 12) for _ in range(200)]
    books_per_user = [rng.sample(range(300), count) for count in book_counts]
    ratings = [
        (str(user), str(book), 3)
        for user, books in enumerate(books_per_user)
        for book in books
    ]
    plan = plan_pairing(table(spark, ratings, RATINGS), count=10, tile_size=20)
    assert plan.bulk and plan.comparisons <= most_work * heavy * math.comb(shelf, 2)
    assert_rows(
        find_similar_books(ratings_with_blank_user_ids(spark, ratings), tile_size=20),
        compute_exact_overlap(ratings),
    )
