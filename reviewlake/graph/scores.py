"""Book scores computed over the full reader-book graph."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from reviewlake.graph.balance import GraphLinearSystem
from reviewlake.graph.bipartite import (
    BOOK_COLUMN,
    READER_COLUMN,
    get_reader_book_pairs,
    reader_graph,
)
from reviewlake.operators.cleaning import drop_blank_user_ids


def book_influence(
    reviews_clean: DataFrame, damping: float = 0.85, tolerance: float = 1e-7
) -> DataFrame:
    """Return each book's reader count and PageRank in the reader-book graph, scaled so that the mean node score is 1."""
    with reader_graph(
        get_reader_book_pairs(reviews_clean).withColumn("weight", lit(1))
    ) as graph:
        # Solve for rank divided by degree, which makes the linear system symmetric.
        rank_per_edge = GraphLinearSystem(
            graph, load=lit(1 - damping), coupling=-damping
        ).book_values(tolerance)
        reader_counts = graph.edges.groupBy(BOOK_COLUMN).agg(
            count("*").alias("reader_count")
        )
    influence = (col("value") * col("reader_count")).alias("influence")
    return reader_counts.join(rank_per_edge, BOOK_COLUMN).select(
        BOOK_COLUMN, "reader_count", influence
    )


@dataclass(frozen=True)
class RatingBiases:
    """A rating model: the global ``mean`` plus a book and a reader bias (``value``). ``mean`` is None with no reviews."""

    mean: float | None
    books: DataFrame
    readers: DataFrame


def fit_rating_biases(
    reviews_clean: DataFrame, shrinkage: float = 5.0, tolerance: float = 1e-7
) -> RatingBiases:
    """Fit book and reader biases by least squares, with an L2 penalty weighted by ``shrinkage``.

    Reviews with a blank user ID are excluded. ``books`` also includes ``review_count`` and the unadjusted ``avg_rating``.
    """
    grouped_reviews = drop_blank_user_ids(reviews_clean).groupBy(
        READER_COLUMN, BOOK_COLUMN
    )
    with reader_graph(
        grouped_reviews.agg(count("*").alias("weight"), F.sum("rating").alias("stars"))
    ) as graph:
        review_count = F.sum("weight")
        rating_sum = F.sum("stars")
        (mean,) = graph.edges.agg(rating_sum / review_count).first()
        system = GraphLinearSystem(
            graph,
            load=rating_sum - review_count * lit(mean).cast("double"),
            coupling=1.0,
            shrinkage=shrinkage,
        )
        book_biases = system.book_values(tolerance)
        book_stats = graph.edges.groupBy(BOOK_COLUMN).agg(
            review_count.alias("review_count"),
            (rating_sum / review_count).alias("avg_rating"),
        )
        return RatingBiases(
            mean,
            book_stats.join(book_biases, BOOK_COLUMN),
            system.reader_values(book_biases),
        )


def debiased_ratings(reviews_clean: DataFrame) -> DataFrame:
    """Return each book's mean rating, along with a rating adjusted for reader bias and low review counts."""
    biases = fit_rating_biases(reviews_clean)
    return biases.books.withColumn("adjusted_rating", col("value") + biases.mean).drop(
        "value"
    )
