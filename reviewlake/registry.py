"""Registry of jobs and streams by name, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from reviewlake.analytics import jobs as analytics
from reviewlake.changes import jobs as changes
from reviewlake.graph import jobs as graph
from reviewlake.inputs import Inputs
from reviewlake.models import jobs as models
from reviewlake.plans import jobs as flow
from reviewlake.plans import steps
from reviewlake.quality import jobs as quality
from reviewlake.streaming import jobs as streaming
from reviewlake.streaming.base import Stream
from reviewlake.streaming.books import BookMetricsStream, TrendingBooksStream
from reviewlake.streaming.layers import CleanReviewStream, CuratedReviewStream
from reviewlake.streaming.quality import QualityProfileStream
from reviewlake.streaming.revisions import RatingRevisionStream
from reviewlake.streaming.sessions import ReaderSessionStream

JOB_MODULES = (flow, quality, analytics, changes, streaming, graph, models, steps)

# Every public function defined in these modules is a job. Jobs take a SparkSession and a data directory.
JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in JOB_MODULES
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}

# Stream factory for each streaming job. Each takes the static inputs and the root directory for the stream's tables.
STREAMS: dict[str, Callable[[Inputs, str], Stream]] = {
    "stream_bronze_to_clean": lambda inputs, root: CleanReviewStream(
        inputs.spark, root
    ),
    "stream_curate_reviews": lambda inputs, root: CuratedReviewStream(
        inputs.spark, root, inputs.books, inputs.authors
    ),
    "stream_book_metrics": lambda inputs, root: BookMetricsStream(
        inputs.spark, root, inputs.ratings
    ),
    "stream_quality_profile": lambda inputs, root: QualityProfileStream(
        inputs.spark, root
    ),
    "stream_trending_books": lambda inputs, root: TrendingBooksStream(
        inputs.spark, root
    ),
    "stream_reviewer_sessions": lambda inputs, root: ReaderSessionStream(
        inputs.spark, root
    ),
    "stream_rating_revisions": lambda inputs, root: RatingRevisionStream(
        inputs.spark, root
    ),
}
