"""Reporting tables for the gold layer. Their default values and casing are never applied to the feature table.

The curated table repeats a review for each co-author and each duplicate catalog row. To avoid double counting, metrics
are computed from two deduplicated tables: the unique reviews and the distinct ``(book_id, author_id)`` credits.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, lit

from reviewlake.functions.numbers import sum_or_zero
from reviewlake.functions.text import is_blank, standardize_case, word_count
from reviewlake.operators.aggregates import (
    book_metric_aggs,
    rating_total_aggs,
    word_count_aggs,
)
from reviewlake.operators.cleaning import REVIEW_ID_COLUMNS, with_date_added_ts
from reviewlake.operators.features import GOLD_TYPES
from reviewlake.operators.in_place import partial_broadcast_join
from reviewlake.operators.linking import select_author_details, build_bridge
from reviewlake.operators.ranking import distinct_rows
from reviewlake.operators.rows import conform_types, drop_invalid_records, fill_defaults
from reviewlake.operators.skew import HotKeys, join_aggregate, salted_join
from reviewlake.schemas import CURATED_REVIEWS, require_columns
from reviewlake.scratch import materialize

REPORTING_KEYS = (*REVIEW_ID_COLUMNS, "author_id")

# Default values for a null language or vote count in reports.
REPORTING_DEFAULTS = {"language": "Unknown", "n_votes": 0}


def with_default_language(df: DataFrame) -> DataFrame:
    """Fill null ``language`` values with the reporting default. Other values, including empty strings, are unchanged."""
    return fill_defaults(df, {"language": REPORTING_DEFAULTS["language"]})


def prepare_reporting(curated: DataFrame) -> DataFrame:
    """Cast types, drop rows with invalid keys or ratings, fill defaults, title-case names and parse the date."""
    require_columns(curated, CURATED_REVIEWS.names, "curated reviews")
    typed = conform_types(curated.select(CURATED_REVIEWS.names), GOLD_TYPES)
    filled = fill_defaults(
        drop_invalid_records(typed, REPORTING_KEYS), REPORTING_DEFAULTS
    )
    return with_date_added_ts(
        filled.withColumns(
            {"title": standardize_case("title"), "name": standardize_case("name")}
        )
    )


def avg_rating_per_author(reporting: DataFrame) -> DataFrame:
    """Compute mean rating, review count and book count per author. A review counts once per co-author, at full weight."""
    return _totals_by_author(_totals_by_credit(reporting))


def merge_aggregates(
    reporting: DataFrame, hot_books: HotKeys | None = None
) -> DataFrame:
    """Add per-book rating and word count statistics and the author's mean rating to each reporting row.

    Metrics are combined per credit from one materialized projection without the text, so the reporting rows need only
    one join. At most, the rows of less frequently reviewed books are shuffled.
    """
    num_words = word_count("review_text").alias("words")
    projected = materialize(
        reporting.select("review_id", "book_id", "author_id", "rating", num_words)
    )
    reviews = distinct_rows(projected.drop("author_id"))
    book_stats = reviews.groupBy("book_id").agg(
        *book_metric_aggs(), *word_count_aggs(col("words"))
    )

    credit_totals = _totals_by_credit(projected)
    metrics = join_aggregate(
        credit_totals, _totals_by_author(credit_totals), ["author_id"]
    ).join(book_stats, "book_id")

    hot_books = hot_books or HotKeys.find(projected, "book_id")
    return partial_broadcast_join(
        reporting,
        [materialize(metrics)],
        ["book_id", "author_id"],
        projected,
        "left",
        hot_books,
    ).select(
        *reporting.columns,
        "avg_rating_per_book",
        "num_reviews_per_book",
        "avg_rating_per_author",
        "min_words",
        "max_words",
        "avg_words",
        "total_words",
    )


def build_reporting_credits(books: DataFrame, authors: DataFrame) -> DataFrame:
    """Return the distinct ``(book_id, author_id)`` pairs with non-blank IDs and a match in ``authors``."""
    bridge = build_bridge(books, authors).filter(
        ~is_blank("book_id") & ~is_blank("author_id")
    )
    author_ids = distinct_rows(select_author_details(authors).select("author_id"))
    return salted_join(
        distinct_rows(bridge),
        author_ids,
        ["author_id"],
        hot=HotKeys.find(bridge, "author_id"),
    )


def filter_reportable_reviews(reviews_clean: DataFrame) -> DataFrame:
    """Drop clean reviews with a blank ID. Of the rest, those whose book has a credit make up the reporting table."""
    return drop_invalid_records(reviews_clean, REVIEW_ID_COLUMNS)


def compute_author_ratings(
    reviews: DataFrame, credits: DataFrame, authors: DataFrame
) -> DataFrame:
    """Compute ``avg_rating_per_author`` with author names, without building the reporting table.

    Reviews are pre-aggregated per book before the join to credits, which avoids fan-out on co-authors.
    """
    book_totals = reviews.groupBy("book_id").agg(*rating_total_aggs())
    author_names = (
        select_author_details(authors)
        .groupBy("author_id")
        .agg(F.min(standardize_case("name")).alias("name"))
    )
    return author_names.join(
        _totals_by_author(credits.join(book_totals, "book_id")), "author_id"
    )


def word_counts_by_rating(reviews: DataFrame, credits: DataFrame) -> DataFrame:
    """Compute word count statistics per rating for books in ``credits``, plus a grand total row with a null rating."""
    book_stats = (
        reviews.groupBy("book_id", "rating")
        .agg(
            count("*").alias("review_count"),
            *word_count_aggs(word_count("review_text")),
        )
        .join(distinct_rows(credits.select("book_id")), "book_id")
        .drop("book_id")
    )
    # Add an all-null row so the grand total row is produced even when there are no reviews.
    placeholder_row = reviews.sparkSession.range(1).select(
        lit(None).cast("int").alias("rating")
    )
    return (
        book_stats.withColumn("rating", explode(array("rating", lit(None))))
        .unionByName(placeholder_row, allowMissingColumns=True)
        .groupBy("rating")
        .agg(
            sum_or_zero("review_count").alias("review_count"),
            F.min("min_words").alias("min_words"),
            F.max("max_words").alias("max_words"),
            (F.sum("total_words") / F.sum("review_count")).alias("avg_words"),
            F.sum("total_words").alias("total_words"),
        )
    )


def _totals_by_credit(reporting: DataFrame) -> DataFrame:
    deduped = distinct_rows(
        reporting.select("review_id", "book_id", "author_id", "rating")
    )
    return deduped.groupBy("book_id", "author_id").agg(*rating_total_aggs())


def _totals_by_author(credit_totals: DataFrame) -> DataFrame:
    return credit_totals.groupBy("author_id").agg(
        (F.sum("rating_sum") / F.sum("review_count")).alias("avg_rating_per_author"),
        F.sum("review_count").alias("num_reviews"),
        count("*").alias("num_books"),
    )
