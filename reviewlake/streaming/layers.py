"""Streams that incrementally update the silver and gold layers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamReader

from reviewlake.changes.feed import is_change_type
from reviewlake.operators.cleaning import filter_valid_reviews
from reviewlake.operators.linking import build_bridge, join_authors, join_catalog
from reviewlake.operators.ranking import dedup_by_key
from reviewlake.schemas import (
    BIGINT,
    CLEAN_REVIEWS,
    CURATED_REVIEWS,
    RAW_REVIEWS,
    STRING,
    field_types,
    make_schema,
)
from reviewlake.scratch import cached
from reviewlake.sources.batch_log import BatchLog
from reviewlake.sources.dataset import Dataset, filter_by_keys
from reviewlake.sources.folders import dataset_exists, replace_in_place, write_parquet
from reviewlake.sources.json_lines import parse_lines, strip_bom
from reviewlake.streaming.base import Stream, deduplicate_changes

CURATED_CHANGES = make_schema(change_id=BIGINT, **field_types(CURATED_REVIEWS))
MALFORMED_LINES = make_schema(file_path=STRING, malformed_line=STRING)


class CleanReviewStream(Stream):
    """Maintains one clean row per review as JSON Lines files arrive, and quarantines malformed lines.

    A later duplicate replaces the stored row if and only if the batch deduplication rules would select it. This is
    rare, so ``reviews`` is plain Parquet: each batch appends files and rewrites only those containing a replaced row.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.reviews = Dataset(spark, self.path("reviews"), CLEAN_REVIEWS)
        self.quarantine = BatchLog(spark, self.path("quarantine"), MALFORMED_LINES)

    def source(self, reader: DataStreamReader, input_dir: str) -> DataFrame:
        lines_df = reader.schema(make_schema(raw_line=STRING)).text(input_dir)
        return parse_lines(
            strip_bom(lines_df.select("raw_line", "_metadata.file_path")), RAW_REVIEWS
        )

    def store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as parsed_df:
            self.quarantine.append(
                parsed_df.filter(col("malformed_line").isNotNull()), batch_id
            )
            incoming_df = filter_valid_reviews(parsed_df).select(CLEAN_REVIEWS.names)
            if dataset_exists(self.spark, self.reviews.path):
                self._merge(incoming_df)
            else:
                initial_df = dedup_by_key(incoming_df, ["review_id"])
                write_parquet(
                    initial_df.sortWithinPartitions("review_id"), self.reviews.path
                )

    def result(self) -> DataFrame:
        if not dataset_exists(self.spark, self.reviews.path):
            return self.spark.createDataFrame([], CLEAN_REVIEWS)
        return self.reviews.read()

    def _merge(self, incoming_df: DataFrame) -> None:
        """Upsert the incoming rows that survive deduplication. A replayed batch is already stored, so it is a no-op."""
        existing_df = filter_by_keys(
            self.reviews.in_files_with(incoming_df, "review_id"),
            incoming_df,
            "review_id",
        )
        candidates_df = existing_df.withColumn("is_new", lit(False)).unionByName(
            incoming_df.withColumn("is_new", lit(True))
        )
        with cached(existing_df), cached(
            dedup_by_key(candidates_df, ["review_id"]).filter("is_new")
        ) as upserts_df:
            if not upserts_df.isEmpty():
                self.reviews.replace_rows(
                    existing_df.join(upserts_df, "review_id", "left_semi"),
                    "review_id",
                    upserts_df,
                )


class CuratedReviewStream(Stream):
    """Enriches each valid new review with book and author data and appends it to the gold layer exactly once.

    Books are joined to their authors once, at initialization, rather than in every batch.
    """

    def __init__(
        self, spark: SparkSession, root: str, books: DataFrame, authors: DataFrame
    ):
        super().__init__(spark, root)
        self.books = books
        self.links = replace_in_place(
            join_authors(build_bridge(books, authors), authors),
            self.path("book_authors"),
        )
        self.gold = BatchLog(spark, self.path("curated_reviews"), CURATED_CHANGES)

    def transform(self, df: DataFrame) -> DataFrame:
        creates_df = filter_valid_reviews(df.filter(is_change_type("create"))).select(
            "change_id", *CLEAN_REVIEWS.names
        )
        return deduplicate_changes(creates_df)

    def store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as creates_df:
            self.gold.append(join_catalog(creates_df, self.books, self.links), batch_id)

    def result(self) -> DataFrame:
        return self.gold.read()
