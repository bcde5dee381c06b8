"""Refresh the feature table incrementally from review changes, and diff its snapshots for downstream consumers."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    concat_ws,
    count,
    lit,
    struct,
    when,
)

from reviewlake.functions.text import fingerprint
from reviewlake.operators.features import attach_book_metrics, build_features_from_clean
from reviewlake.operators.in_place import bloom_filter_join
from reviewlake.operators.skew import HotKeys
from reviewlake.schemas import FEATURES

BOOK_METRIC_COLUMNS = ("avg_rating_per_book", "num_reviews_per_book")


def refreshed_features(
    features: DataFrame, latest_changes: DataFrame, lead_credits: DataFrame
) -> DataFrame:
    """Return the stored feature table with the latest change for each review applied. The operation is idempotent.

    ``lead_credits`` comes from the catalog. Joins and features are recomputed only for changed reviews, and metrics
    only for their old and new books. Most stored review text is not shuffled, even if the changes are too large to
    broadcast.
    """
    hot_books = HotKeys.find(features, "book_id")
    upserts = build_features_from_clean(
        latest_changes.filter(~col("deleted")), lead_credits, hot_books
    ).withColumn("changed", lit(True))
    existing = bloom_filter_join(
        features,
        latest_changes.select("review_id", lit(True).alias("changed")),
        "review_id",
        "left",
    )
    is_unchanged = col("changed").isNull()

    ratings = existing.select(
        "book_id", "changed", when(is_unchanged, col("rating")).alias("rating")
    )
    book_metrics = (
        ratings.unionByName(upserts.select(ratings.columns))
        .groupBy("book_id")
        .agg(
            avg("rating").alias("new_avg_rating_per_book"),
            count("rating").alias("new_num_reviews_per_book"),
            bool_or("changed").alias("touched"),
        )
        .filter("touched")
    )
    merged = existing.filter(is_unchanged).unionByName(
        upserts, allowMissingColumns=True
    )
    updated = attach_book_metrics(merged, book_metrics, hot_books, features)
    return updated.withColumns(
        {name: coalesce(f"new_{name}", name) for name in BOOK_METRIC_COLUMNS}
    ).select(FEATURES.names)


def diff_features(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return one row per review that was added, removed, edited or differs only in book metrics, listing changed columns."""
    compare_cols = [name for name in FEATURES.names if name != "review_id"]
    before, after = (
        df.withColumn("review_text", fingerprint("review_text")).select(
            "review_id", struct(*compare_cols).alias(side)
        )
        for df, side in ((old, "old"), (new, "new"))
    )
    old_row, new_row = col("old"), col("new")
    changed_columns = concat_ws(
        ",",
        *[
            when(~old_row[name].eqNullSafe(new_row[name]), name)
            for name in compare_cols
        ],
    )
    diff_type = (
        when(old_row.isNull(), "added")
        .when(new_row.isNull(), "removed")
        .when(
            old_row.dropFields(*BOOK_METRIC_COLUMNS)
            == new_row.dropFields(*BOOK_METRIC_COLUMNS),
            "book_metrics",
        )
        .otherwise("edited")
    )
    return (
        before.join(after, "review_id", "full")
        .filter(~old_row.eqNullSafe(new_row))
        .select(
            "review_id",
            coalesce(new_row["book_id"], old_row["book_id"]).alias("book_id"),
            diff_type.alias("difference"),
            when(old_row.isNotNull() & new_row.isNotNull(), changed_columns).alias(
                "changed_columns"
            ),
        )
    )
