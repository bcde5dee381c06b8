"""Author-level review metrics. Reviews are pre-aggregated by book so the join to co-authors never fans out review rows.

Both functions take one row per review and the distinct ``(book_id, author_id)`` pairs.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, hll_sketch_estimate, hll_union_agg

from reviewlake.functions.dates import month_number, utc_month
from reviewlake.functions.numbers import distinct_sketch
from reviewlake.operators.aggregates import rating_total_aggs
from reviewlake.operators.cleaning import filter_dated_reviews, with_date_added_ts


def compute_monthly_author_trend(
    reviews: DataFrame, book_authors: DataFrame
) -> DataFrame:
    """Compute review counts and monthly, trailing 12-month and cumulative mean ratings per author and active UTC month."""
    monthly_totals = (
        filter_dated_reviews(reviews)
        .groupBy("book_id", utc_month("date_added_ts").alias("review_month"))
        .agg(*rating_total_aggs())
        .join(book_authors, "book_id")
        .groupBy("author_id", "review_month")
        .agg(
            F.sum("review_count").alias("review_count"),
            F.sum("rating_sum").alias("rating_sum"),
        )
    )
    author_window = Window.partitionBy("author_id").orderBy(
        month_number("review_month")
    )
    trailing_12m = author_window.rangeBetween(-11, 0)
    cumulative = author_window.rangeBetween(Window.unboundedPreceding, 0)

    def avg_rating_over(window: WindowSpec) -> Column:
        return F.sum("rating_sum").over(window) / F.sum("review_count").over(window)

    return monthly_totals.select(
        "author_id",
        "review_month",
        "review_count",
        (col("rating_sum") / col("review_count")).alias("avg_rating"),
        avg_rating_over(trailing_12m).alias("avg_rating_12m"),
        F.sum("review_count").over(cumulative).alias("reviews_to_date"),
        avg_rating_over(cumulative).alias("avg_rating_to_date"),
    )


def estimate_author_reach(reviews: DataFrame, book_authors: DataFrame) -> DataFrame:
    """Return each author's approximate distinct reader count, merged from per-book HLL sketches, and latest review date."""
    book_sketches = (
        with_date_added_ts(reviews)
        .groupBy("book_id")
        .agg(
            distinct_sketch("user_id").alias("readers"),
            F.max("date_added_ts").alias("last_added"),
        )
    )
    return (
        book_authors.join(book_sketches, "book_id")
        .groupBy("author_id")
        .agg(
            hll_sketch_estimate(hll_union_agg("readers")).alias("approx_readers"),
            F.max("last_added").alias("last_added"),
        )
    )
