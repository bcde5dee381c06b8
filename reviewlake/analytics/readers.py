"""Reader-level features, activity and retention. Reviews with a blank user id are excluded."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_set,
    count,
    explode,
    hll_sketch_estimate,
    hll_union_agg,
    unix_date,
)

from reviewlake.functions.dates import month_number, utc_day, utc_month
from reviewlake.functions.numbers import distinct_sketch, sum_or_zero, to_int
from reviewlake.functions.text import word_count
from reviewlake.operators.aggregates import avg_rating_per_book
from reviewlake.operators.cleaning import (
    drop_blank_user_ids,
    filter_dated_reviews,
    with_date_added_ts,
)
from reviewlake.operators.skew import HotKeys, salted_join


def build_reader_features(
    reviews_clean: DataFrame, hot_books: HotKeys | None = None
) -> DataFrame:
    """Build per-reader features: activity, mean rating vs. that of the books reviewed, word count, votes and date range."""
    user_book_stats = (
        with_date_added_ts(drop_blank_user_ids(reviews_clean))
        .groupBy("user_id", "book_id")
        .agg(
            count("*").alias("reviews"),
            F.sum("rating").alias("stars"),
            F.sum(word_count("review_text")).alias("words"),
            F.sum(to_int("n_votes")).alias("votes"),
            F.min("date_added_ts").alias("first_added"),
            F.max("date_added_ts").alias("last_added"),
        )
    )
    hot_books = hot_books or HotKeys.find(reviews_clean, "book_id")
    review_count = F.sum("reviews")
    return (
        salted_join(
            user_book_stats,
            avg_rating_per_book(reviews_clean),
            ["book_id"],
            hot=hot_books,
        )
        .groupBy("user_id")
        .agg(
            review_count.alias("review_count"),
            count("*").alias("book_count"),
            (F.sum("stars") / review_count).alias("avg_rating"),
            (F.sum(col("avg_rating_per_book") * col("reviews")) / review_count).alias(
                "avg_book_rating"
            ),
            (F.sum("words") / review_count).alias("avg_words"),
            sum_or_zero("votes").alias("total_votes"),
            F.min("first_added").alias("first_added"),
            F.max("last_added").alias("last_added"),
        )
    )


def compute_cohort_retention(reviews_clean: DataFrame) -> DataFrame:
    """Compute active readers and retention rate by monthly cohort and months since the first review."""
    # collect_set is safe here: its size is bounded by the number of calendar months, regardless of review count.
    reader_months = (
        filter_dated_reviews(drop_blank_user_ids(reviews_clean))
        .select("user_id", utc_month("date_added_ts").alias("month"))
        .groupBy("user_id")
        .agg(collect_set("month").alias("months"))
    )
    months_since = (month_number("month") - month_number("cohort_month")).alias(
        "months_since"
    )
    return (
        reader_months.select(
            array_min("months").alias("cohort_month"), explode("months").alias("month")
        )
        .groupBy("cohort_month", months_since)
        .agg(count("*").alias("active_reviewers"))
        .withColumn(
            "cohort_size",
            F.max("active_reviewers").over(Window.partitionBy("cohort_month")),
        )
        .withColumn("retention", col("active_reviewers") / col("cohort_size"))
    )


def estimate_active_readers(reviews_clean: DataFrame) -> DataFrame:
    """Return the review count and approximate 30-day and cumulative distinct readers for each UTC day with a review.

    Reviews are pre-aggregated into one fixed-size HLL sketch per day, so the windows process only one row per day.
    """
    daily_sketches = (
        filter_dated_reviews(drop_blank_user_ids(reviews_clean))
        .groupBy(utc_day("date_added_ts").alias("review_day"))
        .agg(
            count("*").alias("day_reviews"), distinct_sketch("user_id").alias("readers")
        )
    )
    day_window = Window.orderBy(unix_date("review_day"))
    windows = {
        "30d": day_window.rangeBetween(-29, 0),
        "to_date": day_window.rangeBetween(Window.unboundedPreceding, 0),
    }
    estimates = [
        hll_sketch_estimate(hll_union_agg("readers").over(window)).alias(
            f"approx_readers_{name}"
        )
        for name, window in windows.items()
    ]
    return daily_sketches.select("review_day", "day_reviews", *estimates)
