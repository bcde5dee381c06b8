"""Book-level analytics: rating distributions, rankings, most-voted reviews, bursts and point-in-time metrics."""

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count_if,
    desc,
    floor,
    lit,
    sqrt,
    stack,
    timestamp_seconds,
    try_divide,
    unix_date,
    unix_seconds,
)

from reviewlake.functions.dates import SECONDS_PER_DAY, parse_date_added, utc_day
from reviewlake.functions.numbers import to_int
from reviewlake.operators.aggregates import rating_total_aggs
from reviewlake.operators.cleaning import filter_dated_reviews
from reviewlake.operators.ranking import top_per_group
from reviewlake.operators.reporting import with_default_language
from reviewlake.operators.rows import MAX_RATING, MIN_RATING
from reviewlake.operators.skew import salted_join
from reviewlake.scratch import materialize

_RECENT_WINDOW_SECONDS = 30 * SECONDS_PER_DAY


def compute_rating_distribution(reviews_clean: DataFrame) -> DataFrame:
    """Compute each book's rating histogram and derive the exact median and sample standard deviation from it."""
    stars = range(MIN_RATING, MAX_RATING + 1)
    histogram = reviews_clean.groupBy("book_id").agg(
        *[count_if(col("rating") == star).alias(f"stars_{star}") for star in stars],
        F.count("*").alias("review_count"),
    )
    counts = [col(f"stars_{star}") for star in stars]
    total = col("review_count")

    def rating_at(position: Column) -> Column:
        return MIN_RATING + sum(
            (cumulative_count < position).cast("int")
            for cumulative_count in accumulate(counts)
        )

    mean = sum(star * count for star, count in zip(stars, counts, strict=True)) / total
    sum_of_squares = sum(
        count * (star - mean) ** 2 for star, count in zip(stars, counts, strict=True)
    )
    return histogram.withColumns(
        {
            "median_rating": (
                rating_at(ceil(total / 2)) + rating_at(floor(total / 2) + 1)
            )
            / 2,
            "rating_stddev": sqrt(try_divide(sum_of_squares, total - 1)),
        }
    )


def top_books_per_language(
    featured_books: DataFrame, top_n: int = 10, min_reviews: int = 5
) -> DataFrame:
    """Return the top-rated books per language with at least ``min_reviews`` reviews, breaking ties by review count."""
    eligible_books = with_default_language(featured_books).filter(
        col("num_reviews_per_book") >= min_reviews
    )
    sort_order = [desc("avg_rating_per_book"), desc("num_reviews_per_book"), "book_id"]
    return top_per_group(eligible_books, ["language"], sort_order, top_n).select(
        "language",
        "place",
        "book_id",
        "title",
        "avg_rating_per_book",
        "num_reviews_per_book",
    )


def most_voted_reviews(reviews_clean: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each book's most-voted reviews with their share of the book's total positive votes."""
    voted_reviews = reviews_clean.withColumn("n_votes", to_int("n_votes")).filter(
        col("n_votes") >= 1
    )
    vote_totals = voted_reviews.groupBy("book_id").agg(
        F.sum("n_votes").alias("book_votes")
    )
    return (
        top_per_group(voted_reviews, ["book_id"], [desc("n_votes"), "review_id"], top_n)
        .join(vote_totals, "book_id")
        .withColumn("vote_share", col("n_votes") / col("book_votes"))
        .select(
            "book_id",
            "place",
            "review_id",
            "rating",
            "review_text",
            "n_votes",
            "vote_share",
        )
    )


def rating_bursts(
    reviews_clean: DataFrame,
    min_reviews: int = 10,
    factor: int = 5,
    lookback_days: int = 28,
) -> DataFrame:
    """Find UTC days when a book's review count reached both ``min_reviews`` and ``factor`` times its trailing daily mean."""
    daily_totals = (
        filter_dated_reviews(reviews_clean)
        .groupBy("book_id", utc_day("date_added_ts").alias("review_day"))
        .agg(*rating_total_aggs())
    )
    lookback_window = (
        Window.partitionBy("book_id")
        .orderBy(unix_date("review_day"))
        .rangeBetween(-lookback_days, -1)
    )
    prior_reviews = F.sum("review_count").over(lookback_window)
    daily_stats = daily_totals.select(
        "book_id",
        "review_day",
        col("review_count").alias("day_reviews"),
        coalesce(prior_reviews, lit(0)).alias("prior_reviews"),
        (col("rating_sum") / col("review_count")).alias("day_avg_rating"),
        (F.sum("rating_sum").over(lookback_window) / prior_reviews).alias(
            "prior_avg_rating"
        ),
    )
    day_reviews = col("day_reviews")
    return daily_stats.filter(
        (day_reviews >= min_reviews)
        & (day_reviews * lookback_days >= col("prior_reviews") * factor)
    )


def compute_point_in_time_metrics(reviews_clean: DataFrame) -> DataFrame:
    """For each review, compute its book's review count, mean rating and 30-day count as of just before it was written.

    Unlike the book metrics in the feature table, these do not leak future data. Reviews with the same timestamp are
    excluded from each other's metrics, and undated reviews get nulls.
    """
    epoch_seconds = unix_seconds(parse_date_added("date_added")).alias("second")
    reviews = materialize(
        reviews_clean.select("review_id", "book_id", "rating", epoch_seconds)
    )
    running_totals = _compute_running_totals(reviews.filter(col("second").isNotNull()))
    return salted_join(reviews, running_totals, ["book_id", "second"], "left").select(
        "review_id",
        "book_id",
        timestamp_seconds("second").alias("date_added_ts"),
        col("written").alias("prior_reviews"),
        try_divide("stars", "written").alias("prior_avg_rating"),
        (col("written") - col("aged")).alias("prior_30d_reviews"),
    )


def _compute_running_totals(reviews: DataFrame) -> DataFrame:
    """Compute the prior review count (``written``), rating sum (``stars``) and expired review count (``aged``).

    Returns one row per book and second with a review. Each review emits a ``written`` event at its own timestamp and
    an ``aged`` event 30 days later, so the sliding count is the difference of two running sums. The sums are computed
    within 30-day buckets (``stretch``) and offset by the totals of earlier buckets. This limits skew, as no window
    partition holds more than one bucket of a popular book's events.
    """
    measure_cols = ("written", "stars", "aged")
    zero, one = lit(0), lit(1)
    events = stack(
        lit(2),
        "second",
        one,
        "rating",
        zero,
        col("second") + _RECENT_WINDOW_SECONDS,
        zero,
        zero,
        one,
    )
    per_second_totals = (
        reviews.select("book_id", events.alias("second", *measure_cols))
        .groupBy("book_id", "second")
        .agg(*[F.sum(name).alias(name) for name in measure_cols])
        .withColumn("stretch", floor(col("second") / _RECENT_WINDOW_SECONDS))
    )

    def sum_preceding(
        partition_cols: list[str], order_col: str, suffix: str
    ) -> list[Column]:
        preceding_window = (
            Window.partitionBy(*partition_cols)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return [
            coalesce(F.sum(name).over(preceding_window), zero).alias(name + suffix)
            for name in measure_cols
        ]

    bucket_totals = per_second_totals.groupBy("book_id", "stretch").agg(
        *[F.sum(name).alias(name) for name in measure_cols]
    )
    bucket_offsets = bucket_totals.select(
        "book_id", "stretch", *sum_preceding(["book_id"], "stretch", "_opening")
    )
    running_sums = per_second_totals.select(
        "*", *sum_preceding(["book_id", "stretch"], "second", "_since")
    ).filter(col("written") > 0)
    return running_sums.join(bucket_offsets, ["book_id", "stretch"]).select(
        "book_id",
        "second",
        *[
            (col(f"{name}_opening") + col(f"{name}_since")).alias(name)
            for name in measure_cols
        ],
    )
