"""Counts, mean ratings and word statistics. Each is a single aggregation with a map-side combine before the shuffle."""

from collections.abc import Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if

from reviewlake.functions.text import is_blank, word_count


def count_nulls(column: str) -> Column:
    """Count nulls as ``null_<column>``. Malformed and empty values do not count as null."""
    return count_if(col(column).isNull()).alias(f"null_{column}")


def count_blanks(column: str) -> Column:
    """Count null, empty and space-only values as ``blank_<column>``."""
    return count_if(is_blank(column)).alias(f"blank_{column}")


def book_metric_aggs() -> list[Column]:
    """Return aggregate expressions for a book's unrounded mean rating and row count."""
    return [
        avg("rating").alias("avg_rating_per_book"),
        count("*").alias("num_reviews_per_book"),
    ]


def rating_total_aggs() -> list[Column]:
    """Return ``review_count`` and ``rating_sum`` aggregates, which unlike a mean can be rolled up exactly."""
    return [count("*").alias("review_count"), F.sum("rating").alias("rating_sum")]


def word_count_aggs(num_words: Column) -> list[Column]:
    """Return min, max, mean and sum aggregates for a word count column."""
    return [
        F.min(num_words).alias("min_words"),
        F.max(num_words).alias("max_words"),
        avg(num_words).alias("avg_words"),
        F.sum(num_words).alias("total_words"),
    ]


def row_count(df: DataFrame) -> DataFrame:
    """Return a single row with ``row_count``."""
    return df.agg(count("*").alias("row_count"))


def null_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return a single row with ``null_<column>`` and ``non_null_<column>`` counts for each of ``columns``."""
    counts = [
        (count_nulls(name), count(name).alias(f"non_null_{name}")) for name in columns
    ]
    return df.agg(*chain.from_iterable(counts))


def blank_count(df: DataFrame, column: str) -> DataFrame:
    """Return a single row with the ``blank_<column>`` count."""
    return df.agg(count_blanks(column))


def book_metrics(reviews: DataFrame) -> DataFrame:
    """Return the mean rating and review count per ``book_id``. Expects one row per review."""
    return reviews.groupBy("book_id").agg(*book_metric_aggs())


def avg_rating_per_book(reviews: DataFrame) -> DataFrame:
    """Return the unrounded mean rating per ``book_id``."""
    return book_metrics(reviews).select("book_id", "avg_rating_per_book")


def reviews_per_book(reviews: DataFrame) -> DataFrame:
    """Return the row count per ``book_id``."""
    return book_metrics(reviews).select("book_id", "num_reviews_per_book")


def word_count_stats(reviews: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Return ``review_count`` and the ``word_count_aggs`` of ``review_text``, overall or per group."""
    return reviews.groupBy(*group_by).agg(
        count("*").alias("review_count"), *word_count_aggs(word_count("review_text"))
    )
