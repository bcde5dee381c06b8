"""Job entry points that run the analytics reports on the tables in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from reviewlake.analytics import authors, books, readers, summaries
from reviewlake.inputs import open_inputs
from reviewlake.operators.reporting import filter_reportable_reviews


def book_rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each book's rating histogram, median and standard deviation."""
    return books.compute_rating_distribution(open_inputs(spark, data_dir).ratings)


def book_metrics_as_of_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each review, compute its book's review count and mean rating as of just before it was written."""
    return books.compute_point_in_time_metrics(open_inputs(spark, data_dir).clean)


def top_books_per_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten top-rated books per language among those with at least five reviews."""
    return books.top_books_per_language(open_inputs(spark, data_dir).featured_books)


def most_voted_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most-voted reviews for each book."""
    return books.most_voted_reviews(open_inputs(spark, data_dir).clean)


def rating_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days when a spike in a book's review volume may distort its mean rating."""
    return books.rating_bursts(open_inputs(spark, data_dir).clean)


def reviewer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build per-reader features to complement the per-book ones: activity, rating bias, review length and votes."""
    inputs = open_inputs(spark, data_dir)
    return readers.build_reader_features(inputs.clean, inputs.hot_books)


def reviewer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly reader retention, with cohorts defined by the month of the first review."""
    return readers.compute_cohort_retention(open_inputs(spark, data_dir).clean)


def approx_active_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the trailing 30-day and cumulative distinct reader counts for each day."""
    return readers.estimate_active_readers(open_inputs(spark, data_dir).clean)


def author_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each author's review volume and rating by month, over the trailing year and to date."""
    inputs = open_inputs(spark, data_dir)
    return authors.compute_monthly_author_trend(
        filter_reportable_reviews(inputs.clean), inputs.credits
    )


def approx_author_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct readers who have reviewed each author."""
    inputs = open_inputs(spark, data_dir)
    return authors.estimate_author_reach(
        filter_reportable_reviews(inputs.clean), inputs.credits
    )


def review_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the feature table by language, year and rating, including all subtotals."""
    return summaries.review_cube(open_inputs(spark, data_dir).featured_reviews)


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between the numeric columns of the feature table."""
    return summaries.compute_correlations(open_inputs(spark, data_dir).features)


def approx_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median, 90th and 99th percentiles of review length for each language."""
    return summaries.compute_length_quantiles(
        open_inputs(spark, data_dir).featured_reviews
    )


def word_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each word's frequency and the mean rating of the reviews that contain it."""
    return summaries.word_usage(open_inputs(spark, data_dir).featured_reviews)
