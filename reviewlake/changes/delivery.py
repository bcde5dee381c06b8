"""Propagate change feed batches to all tables in a lakehouse.

Each batch is first merged into the root's single ``ReviewStore``, which accepts only changes newer than those it
already holds. Each table is then synced with the store. A checkpoint marker in the table's directory records the last
store version applied, so a table that is new, rebuilt or stale after a failure receives only the changes it is missing.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from reviewlake.changes.features import refreshed_features
from reviewlake.changes.months import MonthPartitionedReviews
from reviewlake.changes.store import ReviewStore
from reviewlake.inputs import Inputs, LakehouseInputs
from reviewlake.operators.in_place import bloom_filter_join
from reviewlake.operators.linking import curate_reviews
from reviewlake.plans.lakehouse import Lakehouse
from reviewlake.schemas import (
    BIGINT,
    CLEAN_REVIEWS,
    CURATED_REVIEWS,
    FEATURES,
    field_types,
    make_schema,
    require_schema,
)
from reviewlake.sources.dataset import Dataset, filter_by_keys
from reviewlake.sources.filesystem import FileSystem, join
from reviewlake.sources.folders import dataset_exists, write_parquet

CURRENT_REVIEWS = make_schema(**field_types(CLEAN_REVIEWS), last_change_id=BIGINT)


class CdcLakehouse:
    """Applies CDC batches to the tables in ``lake``. Books and authors come from ``inputs`` if the lake has none."""

    def __init__(self, lake: Lakehouse, inputs: Inputs):
        self.lake, self.inputs = lake, inputs
        has_catalog = dataset_exists(lake.spark, lake.silver("books"))
        self.catalog = (
            LakehouseInputs(lake.spark, lake.root, lake) if has_catalog else inputs
        )
        self.store = ReviewStore(
            lake.spark, join(lake.root, "state", "changed_reviews")
        )
        self.reviews = Dataset(lake.spark, lake.silver("reviews"), CURRENT_REVIEWS)
        self.curated = Dataset(
            lake.spark, lake.gold("curated_reviews"), CURATED_REVIEWS, lake.fmt
        )
        self.features = Dataset(
            lake.spark, lake.gold("features_v1"), FEATURES, lake.fmt
        )
        self.months = MonthPartitionedReviews(
            lake.spark, lake.silver("reviews_by_month")
        )
        self._files = FileSystem(lake.spark, lake.root)

    def deliver(self, changes: DataFrame) -> None:
        """Apply a delivery to whichever of the silver reviews, the gold tables and the published table exist."""
        self.store.merge(changes)
        self._catch_up(self.reviews.path, self._update_reviews)
        self._catch_up(self.curated.path, self._update_curated)
        self._catch_up(self.features.path, self._update_features)

    def update_months(self) -> DataFrame:
        """Apply pending changes to the month-partitioned reviews and return the ``MonthPartitionedReviews.apply`` report."""
        report = self._catch_up(self.months.path, self.months.apply)
        return (
            self.months.apply(self.store.table.read().limit(0))
            if report is None
            else report
        )

    def _catch_up(
        self, path: str, apply_changes: Callable[[DataFrame], DataFrame | None]
    ) -> DataFrame | None:
        """Apply changes since the table's checkpoint. This is idempotent, so the marker can be written after the data."""
        if not dataset_exists(self.lake.spark, path):
            return None
        checkpoint_dir = join(path, "_changes")
        latest_version = self.store.table.version() or 0
        applied_version = max(map(int, self._files.names_in(checkpoint_dir)), default=0)
        if applied_version >= latest_version:
            return None
        result = apply_changes(self.store.table.changed_since(applied_version))
        self._files.touch(join(checkpoint_dir, str(latest_version)))
        return result

    def _update_reviews(self, latest_changes: DataFrame) -> None:
        upserts = (
            _drop_deleted(latest_changes)
            .withColumnRenamed("change_id", "last_change_id")
            .select(CURRENT_REVIEWS.names)
        )
        existing = self.lake.read_silver("reviews")
        require_schema(
            existing,
            CLEAN_REVIEWS,
            "The silver reviews, which must be cleaned before they take changes",
        )
        if "last_change_id" in existing.columns:
            self.reviews.replace_rows(latest_changes, "review_id", upserts)
        else:
            # The first batch adds a column. Rewrite every file, since readers without schema merging need one schema.
            unchanged = bloom_filter_join(
                existing.select(CLEAN_REVIEWS.names),
                latest_changes.select("review_id"),
                "review_id",
                "left_anti",
            )
            write_parquet(
                upserts.unionByName(unchanged, allowMissingColumns=True),
                self.reviews.path,
            )

    def _update_curated(self, latest_changes: DataFrame) -> None:
        lake = self.lake
        book_authors = (
            lake.read_silver("book_authors")
            if dataset_exists(lake.spark, lake.silver("book_authors"))
            else None
        )
        upserts = curate_reviews(
            _drop_deleted(latest_changes),
            self.catalog.books,
            self.catalog.authors,
            book_authors,
        )
        self.curated.replace_rows(latest_changes, "review_id", upserts)
        if lake.has_table("curated_reviews"):
            lake.publish()

    def _update_features(self, latest_changes: DataFrame) -> None:
        previous_rows = filter_by_keys(
            self.features.read().select("review_id", "book_id"),
            latest_changes,
            "review_id",
        )
        affected_books = previous_rows.select("book_id").union(
            latest_changes.select("book_id")
        )
        lead_credits = self.catalog.lead_credits
        self.features.rewrite(
            affected_books,
            "book_id",
            lambda df: refreshed_features(df, latest_changes, lead_credits),
        )
        if self.lake.has_table("features_v1"):
            self.lake.spark.catalog.refreshTable(self.lake.table("features_v1"))


def _drop_deleted(changes: DataFrame) -> DataFrame:
    return changes.filter(~col("deleted"))
