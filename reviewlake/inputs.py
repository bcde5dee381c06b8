"""Input tables for jobs, either derived from a folder of raw tables or read from a completed lakehouse."""

from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from reviewlake.operators.aggregates import book_metrics
from reviewlake.operators.cleaning import RATING_COLUMNS, clean_ratings, clean_reviews
from reviewlake.operators.features import build_features_from_clean, lead_credits
from reviewlake.operators.linking import curate_reviews, prefer_author_list
from reviewlake.operators.reporting import build_reporting_credits
from reviewlake.operators.skew import HotKeys
from reviewlake.plans.lakehouse import Lakehouse
from reviewlake.plans.run import load_finished_lakehouse
from reviewlake.schemas import CLEAN_REVIEWS, RAW_REVIEWS, REVIEW_CHANGES
from reviewlake.sources.filesystem import FileSystem, join
from reviewlake.sources.folders import read_parquet
from reviewlake.sources.json_lines import (
    LINES_BY_FILE,
    read_json,
    read_lines,
    filter_well_formed,
)


def open_inputs(spark: SparkSession, folder: str, in_place: bool = False) -> "Inputs":
    """Open the input tables in ``folder``, which is either a folder of raw tables or the root of a lakehouse."""
    lakehouse = load_finished_lakehouse(spark, folder)
    return (
        LakehouseInputs(spark, folder, lakehouse)
        if lakehouse
        else Inputs(spark, folder, in_place=in_place)
    )


@dataclass(frozen=True)
class Inputs:
    """Read-only access to a folder with one Parquet file or directory per table, named ``<table>.parquet``.

    Set ``in_place`` for jobs that build a table with the full review text once and write it out. It adds scans of
    the raw reviews to avoid shuffling most of them, and does not change the resulting rows.
    """

    spark: SparkSession
    folder: str
    in_place: bool = field(default=False, kw_only=True)

    def path(self, table: str) -> str:
        return join(self.folder, f"{table}.parquet")

    def export(self, dataset: str) -> DataFrame:
        """Read the archived JSON lines (``raw_line``, ``file_name``) for ``reviews``, ``books`` or ``authors``."""
        return read_parquet(self.spark, self.path(f"bronze_{dataset}"), LINES_BY_FILE)

    @cached_property
    def reviews(self) -> DataFrame:
        """The raw reviews, including duplicates and invalid rows."""
        return read_parquet(self.spark, self.path("reviews"))

    @cached_property
    def books(self) -> DataFrame:
        """The book catalog, with at least one of the columns that link a book to its authors."""
        return read_parquet(self.spark, self.path("books"))

    @cached_property
    def authors(self) -> DataFrame:
        """The authors table."""
        return read_parquet(self.spark, self.path("authors"))

    @cached_property
    def imported_authors(self) -> DataFrame | None:
        """Author records imported from other catalogs, or None if the table does not exist."""
        path = self.path("imported_authors")
        return (
            read_parquet(self.spark, path)
            if FileSystem(self.spark, path).exists(path)
            else None
        )

    @cached_property
    def changes(self) -> DataFrame:
        """Change events (inserts, updates and deletes) since the reviews were exported, with at-least-once delivery."""
        return read_parquet(self.spark, self.path("review_changes"), REVIEW_CHANGES)

    @cached_property
    def hot_books(self) -> HotKeys:
        """The most reviewed books (hot join keys), computed once from a stored ID column and reused by all joins in a job."""
        return HotKeys.find(self.reviews, "book_id")

    @cached_property
    def clean(self) -> DataFrame:
        """The validated, deduplicated reviews, one row per review."""
        return clean_reviews(self.reviews, self.in_place)

    @cached_property
    def ratings(self) -> DataFrame:
        """The ID and rating columns of the clean reviews."""
        return clean_ratings(self.reviews)

    @cached_property
    def curated(self) -> DataFrame:
        """The curated table, joined on the catalog's most reliable book-author link."""
        return curate_reviews(
            self.clean, self.books, self.authors, hot_books=self.hot_books
        )

    @cached_property
    def curated_with_coauthors(self) -> DataFrame:
        """The curated table used for reporting, joined on the author lists if the catalog has them."""
        books = prefer_author_list(self.books)
        source = self.reviews if self.in_place else None
        return curate_reviews(
            self.clean, books, self.authors, hot_books=self.hot_books, source=source
        )

    @cached_property
    def credits(self) -> DataFrame:
        """The distinct (book, author) pairs for known authors, including co-authors."""
        return build_reporting_credits(prefer_author_list(self.books), self.authors)

    @cached_property
    def lead_credits(self) -> DataFrame:
        """The title, author and language used for each book in the feature table."""
        return lead_credits(self.books, self.authors)

    @cached_property
    def featured_books(self) -> DataFrame:
        """The book-level columns of the feature table, one row per book."""
        return self.lead_credits.join(book_metrics(self.ratings), "book_id")

    @cached_property
    def features(self) -> DataFrame:
        """The feature table, derived without building the curated table."""
        source = self.reviews if self.in_place else None
        return build_features_from_clean(
            self.clean, self.featured_books, self.hot_books, source
        )

    @cached_property
    def featured_reviews(self) -> DataFrame:
        """A variant of ``features`` for jobs that do not need the book metrics, which saves a scan of the reviews."""
        return build_features_from_clean(self.clean, self.lead_credits, self.hot_books)


@dataclass(frozen=True)
class LakehouseInputs(Inputs):
    """Inputs backed by materialized lakehouse layers, so jobs skip cleaning and read only the columns they need."""

    lake: Lakehouse

    def path(self, table: str) -> str:
        return self.lake.silver(table)

    def export(self, dataset: str) -> DataFrame:
        return read_lines(self.spark, self.lake.bronze(dataset))

    @cached_property
    def reviews(self) -> DataFrame:
        """The raw reviews, re-parsed from bronze because silver only holds the cleaned reviews."""
        return filter_well_formed(
            read_json(self.spark, self.lake.bronze("reviews"), RAW_REVIEWS)
        )

    @cached_property
    def hot_books(self) -> HotKeys:
        return HotKeys.find(self.clean, "book_id")

    @cached_property
    def clean(self) -> DataFrame:
        return self.lake.read_silver("reviews").select(CLEAN_REVIEWS.names)

    @cached_property
    def ratings(self) -> DataFrame:
        return self.clean.select(*RATING_COLUMNS)

    @cached_property
    def curated(self) -> DataFrame:
        return self.lake.read_gold("curated_reviews")

    @cached_property
    def curated_with_coauthors(self) -> DataFrame:
        return self.curated

    @cached_property
    def features(self) -> DataFrame:
        return self.lake.read_gold("features_v1")

    @cached_property
    def featured_reviews(self) -> DataFrame:
        return self.features
