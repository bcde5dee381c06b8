"""Validate, deduplicate and batch the change feed, which has at-least-once delivery and no ordering guarantee."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, lit, unix_micros, when

from reviewlake.operators.cleaning import rejection_reason, standardize_reviews
from reviewlake.operators.ranking import top_per_group
from reviewlake.schemas import CLEAN_REVIEWS

# Changes are applied in this order, regardless of arrival order.
CHANGE_ORDER_COLUMNS = ("changed_at", "change_id")

# The non-key review columns that a change can update.
REVIEW_VALUE_COLUMNS = tuple(
    name for name in CLEAN_REVIEWS.names if name != "review_id"
)


def is_change_type(change_type: str) -> Column:
    """Return a predicate that matches rows with exactly this change type."""
    return col("change_type") == change_type


def filter_valid_changes(changes: DataFrame) -> DataFrame:
    """Keep and standardize deletes with a review id and other changes with a valid review. Duplicates are retained.

    The output has the clean review columns, the ordering columns and ``deleted``. For deletes, all review columns
    except the id are null.
    """
    is_delete = is_change_type("delete")
    valid_changes = changes.filter(
        when(is_delete, col("review_id").isNotNull()).otherwise(
            rejection_reason().isNull()
        )
    )
    value_cols = [
        when(~is_delete, col(name)).alias(name) for name in REVIEW_VALUE_COLUMNS
    ]
    return standardize_reviews(valid_changes).select(
        "review_id", *value_cols, *CHANGE_ORDER_COLUMNS, is_delete.alias("deleted")
    )


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest valid change for each review."""
    latest_first = [desc(name) for name in CHANGE_ORDER_COLUMNS]
    return top_per_group(
        filter_valid_changes(changes), ["review_id"], latest_first, 1
    ).drop("place")


def assign_delivery_numbers(
    df: DataFrame, order_col: Column, num_batches: int, reference_df: DataFrame
) -> DataFrame:
    """Add a 0-based ``delivery`` batch number, bucketing ``order_col`` by its approximate quantiles in ``reference_df``."""
    probabilities = [i / num_batches for i in range(1, num_batches)]
    boundaries = reference_df.select(order_col.alias("position")).approxQuantile(
        "position", probabilities, 0.01
    )
    return df.withColumn(
        "delivery",
        sum(((order_col > boundary).cast("int") for boundary in boundaries), lit(0)),
    )


def batch_by_arrival_order(changes: DataFrame, num_batches: int) -> DataFrame:
    """Assign each change a ``delivery`` batch number based on its arrival time."""
    return assign_delivery_numbers(
        changes, unix_micros("received_at"), num_batches, changes
    )
