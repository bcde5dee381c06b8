"""State store of the latest change per review, used to filter out late and duplicate changes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct

from reviewlake.changes.feed import (
    CHANGE_ORDER_COLUMNS,
    REVIEW_VALUE_COLUMNS,
    get_latest_changes,
)
from reviewlake.schemas import BIGINT, BOOLEAN, CLEAN_REVIEWS, TIMESTAMP, make_schema
from reviewlake.scratch import cached
from reviewlake.sources.keyed_table import KeyedTable


class ReviewStore:
    """Stores the current version of each review along with the change that produced it.

    Deleted reviews are kept as tombstones so that an older, late-arriving change cannot restore them. Consumers
    that need only some review columns can limit the store to those with ``value_columns``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        value_columns: Sequence[str] = REVIEW_VALUE_COLUMNS,
    ):
        self.columns = ["review_id", *value_columns]
        column_types = {name: CLEAN_REVIEWS[name].dataType for name in self.columns}
        schema = make_schema(
            **column_types, changed_at=TIMESTAMP, change_id=BIGINT, deleted=BOOLEAN
        )
        self.table = KeyedTable(spark, path, schema, ["review_id"])

    def start_from(self, reviews_clean: DataFrame) -> "ReviewStore":
        """Initialize the store from a snapshot that predates all changes. Does nothing if the store already exists."""
        if self.table.version() is None:
            null_order_columns = {
                name: lit(None).cast(self.table.schema[name].dataType)
                for name in CHANGE_ORDER_COLUMNS
            }
            self.table.create(
                reviews_clean.withColumns({**null_order_columns, "deleted": lit(False)})
            )
        return self

    def merge(self, changes: DataFrame) -> None:
        """Upsert a batch of changes as one new version, skipping the write if none is newer than the stored state."""
        with cached(
            filter_newer_changes(changes, self.table.rows_for(changes))
        ) as newer_changes:
            if not newer_changes.isEmpty():
                self.table.upsert(newer_changes.hint("rebalance"))

    def reviews(self) -> DataFrame:
        """Return the non-deleted reviews with ``last_change_id``, which is null for reviews that have never changed."""
        active_reviews = self.table.read().filter(~col("deleted"))
        return active_reviews.select(
            *self.columns, col("change_id").alias("last_change_id")
        )


def filter_newer_changes(changes: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the latest change for each review, unless ``stored`` already has the same or a later change."""
    change_order = struct(*CHANGE_ORDER_COLUMNS)
    stored_orders = stored.filter(col("change_id").isNotNull()).select(
        "review_id", change_order.alias("stored_order")
    )
    joined = get_latest_changes(changes).join(stored_orders, "review_id", "left")
    return joined.filter(
        col("stored_order").isNull() | (change_order > col("stored_order"))
    ).drop("stored_order")
