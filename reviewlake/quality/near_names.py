"""Fuzzy matching to find book-author links that exact name matching misses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    length,
    levenshtein,
    lit,
    sequence,
    substr,
    xxhash64,
)

from reviewlake.functions.names import fold_name
from reviewlake.operators.linking import select_author_details
from reviewlake.operators.rows import require_not_null
from reviewlake.operators.skew import HotKeys, join_aggregate, salted_join
from reviewlake.schemas import require_columns
from reviewlake.session import shuffle_partitions


def fuzzy_match_within_one_edit(
    query_df: DataFrame, reference_df: DataFrame
) -> DataFrame:
    """Return the distinct (``wanted``, ``known``) pairs with an ``edit_distance`` of 0 or 1, using an equi-join."""
    left = _one_edit_join_keys(query_df, "wanted")
    right = _one_edit_join_keys(reference_df, "known")
    pairs = left.join(right.hint("merge"), "key").select("wanted", "known").distinct()
    return pairs.withColumn("edit_distance", levenshtein("wanted", "known", 1)).filter(
        col("edit_distance") >= 0
    )


def suggest_author_links(books: DataFrame, authors: DataFrame) -> DataFrame:
    """Suggest authors for books whose ``author_name`` has no exact match, tolerating case, whitespace and one typo.

    Matching runs on distinct names rather than rows, so a name shared by many books or authors is compared once.
    """
    require_columns(books, ["book_id", "author_name"], "books")
    authors = select_author_details(authors)
    book_names = books.select(
        col("book_id").cast("string"), col("author_name").alias("name")
    ).dropna()
    book_names = book_names.withColumn("wanted", fold_name("name")).filter(
        col("wanted") != ""
    )
    unmatched = salted_join(
        book_names, authors.select("name").distinct(), ["name"], "left_anti"
    )
    author_names = require_not_null(authors, ["author_id"]).select(
        "author_id", fold_name("name").alias("known")
    )
    author_names = author_names.filter(col("known") != "")

    fuzzy_matches = fuzzy_match_within_one_edit(unmatched, author_names)
    candidates = _min_edit_distance(
        salted_join(author_names, fuzzy_matches, ["known"]), "wanted"
    )
    queries = unmatched.select("book_id", "wanted").distinct()
    suggestions = _min_edit_distance(
        salted_join(
            queries, candidates, ["wanted"], hot=HotKeys.find(book_names, "wanted")
        ),
        "book_id",
    )
    counts = suggestions.groupBy("book_id").agg(
        count("edit_distance").alias("candidates")
    )
    return join_aggregate(suggestions, counts, ["book_id"])


def _one_edit_join_keys(df: DataFrame, column: str) -> DataFrame:
    """Generate join keys for each distinct string, such that strings at most one edit apart share a ``key``.

    Each key hashes the prefix and suffix around a wildcard that either replaces a character or is inserted. Barring
    hash collisions, more distant strings share no key, so the join produces very few false positives.
    """
    # Repartition explicitly: each string explodes into dozens of rows, which Spark ignores when sizing tasks.
    distinct_values = (
        df.select(column).distinct().repartition(shuffle_partitions(df.sparkSession))
    )
    prefix_len = col("cut")
    wildcard_len = col("covered")
    return (
        distinct_values.withColumn("cut", explode(sequence(lit(0), length(column))))
        .withColumn("covered", explode(lit([0, 1])))
        .select(
            column,
            xxhash64(
                F.left(column, prefix_len),
                substr(column, prefix_len + wildcard_len + 1),
            ).alias("key"),
        )
    )


def _min_edit_distance(matches: DataFrame, key: str) -> DataFrame:
    return matches.groupBy(key, "author_id").agg(
        F.min("edit_distance").alias("edit_distance")
    )
