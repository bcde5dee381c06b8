"""Streams that maintain live book metrics."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bool_or, col, count, desc, lit, window

from reviewlake.changes.feed import is_change_type
from reviewlake.changes.store import ReviewStore, filter_newer_changes
from reviewlake.operators.aggregates import rating_total_aggs
from reviewlake.operators.cleaning import filter_valid_reviews
from reviewlake.operators.ranking import top_per_group
from reviewlake.schemas import BIGINT, DOUBLE, INT, STRING, TIMESTAMP, make_schema
from reviewlake.scratch import cached
from reviewlake.sources.keyed_table import KeyedTable
from reviewlake.streaming.base import Stream, deduplicate_changes

BOOK_TOTALS = make_schema(book_id=STRING, review_count=BIGINT, rating_sum=BIGINT)
LEADERBOARD = make_schema(
    window_start=TIMESTAMP,
    place=INT,
    book_id=STRING,
    new_reviews=BIGINT,
    avg_rating=DOUBLE,
)


class BookMetricsStream(Stream):
    """Maintains each book's review count and average rating as reviews are created, edited and deleted.

    The book and rating of every review are stored so that a later change can retract them. Each batch reads and writes
    only the affected reviews and books. ``ratings_df`` holds the initial clean reviews and is read only on first run.
    """

    def __init__(self, spark: SparkSession, root: str, ratings_df: DataFrame):
        super().__init__(spark, root)
        self.store = ReviewStore(
            spark, self.path("ratings"), ["book_id", "rating"]
        ).start_from(ratings_df)
        self.totals = KeyedTable(
            spark, self.path("book_totals"), BOOK_TOTALS, ["book_id"]
        )
        if self.totals.version() is None:
            self.totals.create(
                self.store.reviews().groupBy("book_id").agg(*rating_total_aggs())
            )

    def store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update both tables from their pre-batch versions, so a replay after a partial failure never double-counts."""
        reviews_table = self.store.table
        version = batch_id + 1
        with cached(reviews_table.rows_for(batch_df, batch_id)) as existing_df:
            reviews_table.upsert(filter_newer_changes(batch_df, existing_df), version)
            upserted_df = reviews_table.written_in(version)
            replaced_df = existing_df.join(upserted_df, "review_id", "left_semi")
            signed_df = upserted_df.withColumn("sign", lit(1)).unionByName(
                replaced_df.withColumn("sign", lit(-1))
            )
            deltas_df = signed_df.filter(~col("deleted")).select(
                "book_id", "sign", col("sign") * col("rating")
            )
            combined_df = self.totals.rows_for(deltas_df, batch_id).union(deltas_df)
            sum_aggs = [
                F.sum(name).alias(name) for name in ("review_count", "rating_sum")
            ]
            self.totals.upsert(combined_df.groupBy("book_id").agg(*sum_aggs), version)

    def result(self) -> DataFrame:
        reviewed_books_df = self.totals.read().filter(col("review_count") > 0)
        return reviewed_books_df.select(
            "book_id",
            col("review_count").alias("num_reviews_per_book"),
            (col("rating_sum") / col("review_count")).alias("avg_rating_per_book"),
        )


class TrendingBooksStream(Stream):
    """Ranks the books with the most new reviews in 24-hour UTC windows that slide every six hours.

    Counts never decrease, so a window's top N can be computed from its previous top N and the books updated in the batch.
    """

    def __init__(self, spark: SparkSession, root: str, top_n: int = 10):
        super().__init__(spark, root)
        self.places = top_n
        self.leaders = KeyedTable(
            spark, self.path("leaders"), LEADERBOARD, ["window_start"]
        )

    def transform(self, df: DataFrame) -> DataFrame:
        creates_df = filter_valid_reviews(df.filter(is_change_type("create"))).select(
            "change_id", "changed_at", "book_id", "rating"
        )
        return (
            deduplicate_changes(creates_df)
            .groupBy(window("changed_at", "24 hours", "6 hours"), "book_id")
            .agg(count("*").alias("new_reviews"), avg("rating").alias("avg_rating"))
            .select(
                col("window.start").alias("window_start"),
                "book_id",
                "new_reviews",
                "avg_rating",
            )
        )

    def store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        candidates_df = (
            self._leading(batch_df)
            .withColumn("updated", lit(True))
            .unionByName(self.leaders.read(batch_id).withColumn("updated", lit(False)))
            .withColumn(
                "touched", bool_or("updated").over(Window.partitionBy("window_start"))
            )
            .filter("touched")
        )
        latest_df = top_per_group(
            candidates_df, ["window_start", "book_id"], [desc("new_reviews")], 1
        )
        self.leaders.upsert(self._leading(latest_df), batch_id + 1)

    def result(self) -> DataFrame:
        return self.leaders.read()

    def _leading(self, counts_df: DataFrame) -> DataFrame:
        return top_per_group(
            counts_df, ["window_start"], [desc("new_reviews"), "book_id"], self.places
        )
