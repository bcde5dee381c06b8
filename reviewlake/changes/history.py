"""Build the SCD Type 2 history of reviews: every version with its validity period.

Changes are range-partitioned into evenly sized slices and compared within each slice. Only the slice summaries are
windowed per review. This avoids skewing a single task when a faulty client updates one review endlessly.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    count_if,
    desc,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    spark_partition_id,
    struct,
    to_json,
    when,
    zeroifnull,
)

from reviewlake.changes.feed import (
    CHANGE_ORDER_COLUMNS,
    REVIEW_VALUE_COLUMNS,
    filter_valid_changes,
)
from reviewlake.functions.text import fingerprint
from reviewlake.schemas import CLEAN_REVIEWS
from reviewlake.scratch import materialize
from reviewlake.sizing import estimate_partitions

HISTORY_COLUMNS = (*CLEAN_REVIEWS.names, "version_no", "valid_from", "valid_to")

_SLICE_KEYS = ["review_id", "slice"]


def build_version_history(reviews_clean: DataFrame, changes: DataFrame) -> DataFrame:
    """Return one row per review version with the clean columns, ``version_no``, ``valid_from`` and ``valid_to``.

    A review's initial version is its row in ``reviews_clean``, with null ``valid_from``. No-op changes are skipped,
    and a delete closes a version without opening a new one. The current version has null ``valid_to``.
    """
    events = materialize(_flag_changes_within_slices(changes))
    slices = materialize(_flag_changes_across_slices(events))
    return _build_initial_versions(reviews_clean, slices).unionByName(
        _build_subsequent_versions(reviews_clean, slices, events)
    )


def _content_fingerprint() -> Column:
    """Return a fingerprint of the review's value columns, used to detect whether its content changed."""
    return fingerprint(to_json(struct(*REVIEW_VALUE_COLUMNS)))


def _flag_changes_within_slices(changes: DataFrame) -> DataFrame:
    """Deduplicate valid changes and flag whether each ``alters`` the previous ``content`` (null if first in its slice)."""
    slice_window = Window.partitionBy(_SLICE_KEYS).orderBy(*CHANGE_ORDER_COLUMNS)
    content_changed = ~col("content").eqNullSafe(lag("content").over(slice_window))
    return (
        filter_valid_changes(changes)
        .distinct()
        .repartitionByRange(
            estimate_partitions(changes), "review_id", *CHANGE_ORDER_COLUMNS
        )
        .withColumns(
            {
                "slice": spark_partition_id(),
                "content": when(~col("deleted"), _content_fingerprint()),
            }
        )
        .withColumn(
            "alters", when(row_number().over(slice_window) > 1, content_changed)
        )
    )


def _flag_changes_across_slices(events: DataFrame) -> DataFrame:
    """Summarize each review's slices and flag whether each one's first change alters content (null for the first slice)."""
    review_window = Window.partitionBy("review_id").orderBy("slice")
    content_changed = ~col("opening").eqNullSafe(lag("closing").over(review_window))
    return (
        events.groupBy(_SLICE_KEYS)
        .agg(
            min_by("content", struct(*CHANGE_ORDER_COLUMNS)).alias("opening"),
            max_by("content", struct(*CHANGE_ORDER_COLUMNS)).alias("closing"),
            F.min("changed_at").alias("opened_at"),
            F.min(when(col("alters"), col("changed_at"))).alias("altered_at"),
            count_if(col("alters") & ~col("deleted")).alias("further_versions"),
        )
        .withColumn(
            "opening_alters",
            when(row_number().over(review_window) > 1, content_changed),
        )
        .withColumn(
            "altered_at",
            when(col("opening_alters"), col("opened_at")).otherwise(col("altered_at")),
        )
    )


def _build_initial_versions(reviews_clean: DataFrame, slices: DataFrame) -> DataFrame:
    """Build version 1 of each existing review, valid until the first change that is not a no-op."""
    first_changes = slices.groupBy("review_id").agg(
        min_by("opening", "slice").alias("opening"),
        F.min("opened_at").alias("opened_at"),
        F.min("altered_at").alias("altered_at"),
    )
    valid_to = when(
        col("opening") == _content_fingerprint(), col("altered_at")
    ).otherwise(col("opened_at"))
    version_cols = {
        "version_no": lit(1),
        "valid_from": lit(None).cast("timestamp_ltz"),
        "valid_to": valid_to,
    }
    return (
        reviews_clean.join(first_changes, "review_id", "left")
        .withColumns(version_cols)
        .select(*HISTORY_COLUMNS)
    )


def _build_subsequent_versions(
    reviews_clean: DataFrame, slices: DataFrame, events: DataFrame
) -> DataFrame:
    """Build the versions created by changes, using each slice's version offset and the next effective change after it."""
    has_initial_version = col("rating").isNotNull()
    differs_from_initial = ~col("opening").eqNullSafe(
        when(has_initial_version, _content_fingerprint())
    )
    version_count = col("further_versions") + (
        col("opening_alters") & col("opening").isNotNull()
    ).cast("int")
    preceding_window, following_window = (
        Window.partitionBy("review_id")
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -1)
        for order in (asc("slice"), desc("slice"))
    )
    slice_context = (
        slices.join(reviews_clean, "review_id", "left")
        .withColumns(
            {
                "opening_alters": coalesce("opening_alters", differs_from_initial),
                "starts": has_initial_version.cast("int"),
            }
        )
        .select(
            *_SLICE_KEYS,
            "opening_alters",
            (
                col("starts") + zeroifnull(F.sum(version_count).over(preceding_window))
            ).alias("versions_before"),
            F.min("altered_at").over(following_window).alias("next_altered_at"),
        )
    )
    slice_window = Window.partitionBy(_SLICE_KEYS).orderBy(*CHANGE_ORDER_COLUMNS)
    version_cols = {
        "version_no": (
            col("versions_before") + count("content").over(slice_window)
        ).cast("int"),
        "valid_from": col("changed_at"),
        "valid_to": coalesce(lead("changed_at").over(slice_window), "next_altered_at"),
    }
    effective_changes = events.join(slice_context, _SLICE_KEYS).filter(
        coalesce("alters", "opening_alters")
    )
    return (
        effective_changes.withColumns(version_cols)
        .filter(~col("deleted"))
        .select(*HISTORY_COLUMNS)
    )
