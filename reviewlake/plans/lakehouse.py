"""Storage layout and tables of a lakehouse, and the pipeline stages that populate them."""

import hashlib
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from reviewlake.operators.cleaning import clean_reviews
from reviewlake.operators.features import build_features
from reviewlake.operators.linking import build_bridge, curate_reviews
from reviewlake.operators.profiling import profile_reviews
from reviewlake.operators.rows import union_with_label
from reviewlake.operators.skew import HotKeys
from reviewlake.schemas import (
    CLEAN_REVIEWS,
    CURATED_REVIEWS,
    EXPORT_SCHEMAS,
    FEATURES,
    RAW_BOOKS,
    require_schema,
)
from reviewlake.scratch import new_scratch_path
from reviewlake.session import run_concurrently
from reviewlake.sources.catalog import (
    create_database,
    publish_table,
    register_external_table,
)
from reviewlake.sources.filesystem import join
from reviewlake.sources.folders import (
    read_gold,
    read_parquet,
    recover_pending_writes,
    replace_in_place,
    detect_format,
    write_gold,
    write_parquet,
)
from reviewlake.sources.json_lines import bronze_to_silver

GOLD_TABLES = ("curated_reviews", "features_v1")

Audit = Callable[[str, DataFrame], None]


class VerificationError(RuntimeError):
    """Raised when stored data fails a post-write check."""


@dataclass(frozen=True)
class Lakehouse:
    """The bronze, silver and gold layers under ``root``. Each stage fully overwrites its output, so it can be rerun.

    ``fmt`` is the file format of the gold layer. Tables are published to ``database``, which defaults to a name
    derived from ``root``. ``link`` is how the bronze books reference their authors: by ``key``, ``list`` or ``name``.
    ``audit`` is called with the name and staged rows of each gold dataset, and can raise to abort the commit.
    """

    spark: SparkSession
    root: str
    fmt: str = "parquet"
    database: str | None = None
    link: str = "list"
    audit: Audit | None = None

    @classmethod
    def at(
        cls, spark: SparkSession, root: str | None, fmt: str = "parquet"
    ) -> "Lakehouse":
        """Return the lakehouse at ``root``, or a new one in the cluster's shared directory if no root is given.

        The format is detected from existing gold tables; ``fmt`` applies only if there are none.
        """
        detected_fmt = root and detect_format(spark, join(root, "gold", "*"))
        return cls(spark, root or new_scratch_path(spark), detected_fmt or fmt)

    def bronze(self, dataset: str) -> str:
        return join(self.root, "bronze", dataset)

    def silver(self, dataset: str) -> str:
        return join(self.root, "silver", dataset)

    def gold(self, dataset: str) -> str:
        return join(self.root, "gold", dataset)

    def report(self, name: str) -> str:
        return join(self.root, "reports", name)

    def read_silver(self, dataset: str) -> DataFrame:
        return read_parquet(self.spark, self.silver(dataset))

    def read_gold(self, dataset: str) -> DataFrame:
        return read_gold(self.spark, self.gold(dataset), self.fmt)

    def store_gold(self, dataset: str, df: DataFrame) -> DataFrame:
        """Overwrite a gold dataset and read it back."""
        write_gold(
            df,
            self.gold(dataset),
            self.fmt,
            audit=self.audit and partial(self.audit, dataset),
        )
        return read_gold(self.spark, self.gold(dataset), self.fmt, df.schema)

    def table(self, name: str) -> str:
        """The full name of a published table. Creates the database if need be."""
        create_database(self.spark, self._database(), join(self.root, "warehouse"))
        return f"{self._database()}.{name}"

    def has_table(self, name: str) -> bool:
        """Return whether this lakehouse table exists in the session catalog."""
        return self.spark.catalog.tableExists(f"{self._database()}.{name}")

    def ingest(self) -> DataFrame:
        """Convert the three bronze exports to silver Parquet, then write and return the line-count report."""
        schemas = EXPORT_SCHEMAS | {"books": RAW_BOOKS[self.link]}

        def ingest_dataset(dataset: str) -> DataFrame:
            return bronze_to_silver(
                self.spark, self.bronze(dataset), self.silver(dataset), schemas[dataset]
            )

        line_counts = dict(
            zip(
                schemas,
                run_concurrently(self.spark, ingest_dataset, schemas),
                strict=True,
            )
        )
        return replace_in_place(
            union_with_label(line_counts, "dataset"), self.report("ingested_lines")
        )

    def profile(self) -> None:
        """Write the profile of the silver reviews. Must run before ``clean`` overwrites them."""
        write_parquet(
            profile_reviews(self.read_silver("reviews")),
            self.report("raw_review_profile"),
        )

    def clean(self) -> DataFrame:
        """Overwrite the silver reviews with their cleaned version and read it back."""
        recover_pending_writes(self.spark, self.silver("reviews"))
        return replace_in_place(
            clean_reviews(self.read_silver("reviews")), self.silver("reviews")
        )

    def curate(self) -> DataFrame:
        """Build the bridge table and the gold curated table from the silver layer."""
        reviews, books, authors = map(self.read_silver, ("reviews", "books", "authors"))
        return self.curate_from(reviews, books, authors, source=reviews)

    def curate_from(
        self,
        reviews_clean: DataFrame,
        books: DataFrame,
        authors: DataFrame,
        hot_books: HotKeys | None = None,
        source: DataFrame | None = None,
    ) -> DataFrame:
        """Write the bridge and gold curated tables from the given DataFrames, and read the curated table back."""
        bridge = replace_in_place(
            build_bridge(books, authors), self.silver("book_authors")
        )
        curated = curate_reviews(
            reviews_clean, books, authors, bridge, hot_books, source
        )
        return self.store_gold("curated_reviews", curated)

    def publish(self) -> str:
        """Publish the gold curated table to the catalog and return its qualified name."""
        table_name = self.table("curated_reviews")
        publish_table(self.spark, self.gold("curated_reviews"), table_name, self.fmt)
        return table_name

    def register_gold(self) -> dict[str, str]:
        """Register the gold datasets as external tables, without copying data, and return their qualified names."""
        table_names = {dataset: self.table(dataset) for dataset in GOLD_TABLES}
        for dataset, table_name in table_names.items():
            register_external_table(
                self.spark, self.gold(dataset), table_name, self.fmt
            )
        return table_names

    def derive_features(self) -> DataFrame:
        """Build and write the feature table from the gold curated table, then validate and return the stored data."""
        self.store_gold(
            "features_v1",
            build_features(self.read_gold("curated_reviews"), in_place=True),
        )
        return self.checked_features()

    def checked_features(self) -> DataFrame:
        """Return the stored feature table after validating its schema and per-book row counts."""
        features = self.read_gold("features_v1")
        require_schema(features, FEATURES, "features_v1")
        book_counts = features.groupBy("book_id", "num_reviews_per_book").count()
        for book_id, expected, actual in book_counts.filter(
            col("count") != col("num_reviews_per_book")
        ).take(1):
            _require_row_count(f"Book {book_id} in features_v1", actual, expected)
        return features

    def verify(self) -> None:
        """Check the stored schemas, and that the published table is as large as its source."""
        curated = self.read_gold("curated_reviews")
        published = self.spark.table(self.table("curated_reviews"))
        require_schema(self.read_silver("reviews"), CLEAN_REVIEWS, "silver reviews")
        require_schema(curated, CURATED_REVIEWS, "curated_reviews")
        require_schema(published, CURATED_REVIEWS, "the published table")
        _require_row_count("the published table", published.count(), curated.count())

    def summary(self) -> DataFrame:
        """Return a single row with the row counts of every stored layer, from the raw reviews to the features."""
        tables = {
            "silver_reviews": self.read_silver("reviews"),
            "silver_books": self.read_silver("books"),
            "silver_authors": self.read_silver("authors"),
            "bridge_rows": self.read_silver("book_authors"),
            "curated_rows": self.read_gold("curated_reviews"),
            "published_rows": self.spark.table(self.table("curated_reviews")),
            "feature_rows": self.read_gold("features_v1"),
        }
        return read_parquet(self.spark, self.report("raw_review_profile")).select(
            col("total_rows").alias("raw_reviews"),
            col("empty_text").alias("raw_empty_text"),
            *(df.agg(count("*")).scalar().alias(name) for name, df in tables.items()),
        )

    def _database(self) -> str:
        return (
            self.database
            or f"reviewlake_{hashlib.sha256(self.root.rstrip('/').encode()).hexdigest()[:12]}"
        )


def _require_row_count(label: str, actual: int, expected: int) -> None:
    if actual != expected:
        raise VerificationError(f"{label} holds {actual} rows instead of {expected}")
