"""Jobs that replay the archived feed in ``data_dir`` through a stream and return its final table.

The feed is split into ``NUM_DELIVERIES`` deliveries, and the stream is restarted between them. Its tables are stored
under ``root`` (by default a new shared scratch directory), from which it can later be resumed on live files.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.changes.feed import batch_by_arrival_order, assign_delivery_numbers
from reviewlake.inputs import open_inputs
from reviewlake.scratch import new_scratch_path
from reviewlake.streaming.base import Stream
from reviewlake.streaming.books import BookMetricsStream, TrendingBooksStream
from reviewlake.streaming.layers import CleanReviewStream, CuratedReviewStream
from reviewlake.streaming.quality import QualityProfileStream
from reviewlake.streaming.replay import replay
from reviewlake.streaming.revisions import RatingRevisionStream
from reviewlake.streaming.sessions import ReaderSessionStream

NUM_DELIVERIES = 3


def stream_bronze_to_clean(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Update the clean silver reviews as raw JSON files arrive, quarantining malformed lines."""
    lines_df = open_inputs(spark, data_dir).export("reviews")
    deliveries_df = assign_delivery_numbers(
        lines_df,
        F.hash("file_name"),
        NUM_DELIVERIES,
        lines_df.select("file_name").distinct(),
    )
    return replay(
        CleanReviewStream(spark, root or new_scratch_path(spark)),
        deliveries_df,
        "text",
        "file_name",
    )


def stream_curate_reviews(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Enrich new reviews with book and author data as they arrive, and append them to gold exactly once."""
    inputs = open_inputs(spark, data_dir)
    stream = CuratedReviewStream(
        spark, root or new_scratch_path(spark), inputs.books, inputs.authors
    )
    return _replay_feed(stream, data_dir)


def stream_book_metrics(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Maintain each book's review count and average rating as reviews are created, re-rated and deleted."""
    ratings_df = open_inputs(spark, data_dir).ratings
    return _replay_feed(
        BookMetricsStream(spark, root or new_scratch_path(spark), ratings_df), data_dir
    )


def stream_quality_profile(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Compute hourly data quality and late-arrival metrics for incoming reviews."""
    return _replay_feed(
        QualityProfileStream(spark, root or new_scratch_path(spark)), data_dir
    )


def stream_trending_books(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Rank the top ten books by new reviews in 24-hour windows that slide every six hours."""
    return _replay_feed(
        TrendingBooksStream(spark, root or new_scratch_path(spark)), data_dir
    )


def stream_reviewer_sessions(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Sessionize each user's incoming reviews and edits to detect bulk posting."""
    return _replay_feed(
        ReaderSessionStream(spark, root or new_scratch_path(spark)), data_dir
    )


def stream_rating_revisions(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Detect new reviews whose rating is changed within 24 hours of posting."""
    return _replay_feed(
        RatingRevisionStream(spark, root or new_scratch_path(spark)), data_dir
    )


def _replay_feed(stream: Stream, data_dir: str) -> DataFrame:
    return replay(
        stream,
        batch_by_arrival_order(
            open_inputs(stream.spark, data_dir).changes, NUM_DELIVERIES
        ),
    )
