"""Jobs that apply the change feed in ``data_dir`` to tables under ``root``, which defaults to a new shared directory.

Missing tables are first bootstrapped from the reviews in ``data_dir``. Jobs on the same root share CDC state, so they
can run in any order and on any subset of the feed.
"""

from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit

from reviewlake.changes.delivery import CdcLakehouse
from reviewlake.changes.features import diff_features, refreshed_features
from reviewlake.changes.feed import get_latest_changes, batch_by_arrival_order
from reviewlake.changes.history import build_version_history
from reviewlake.inputs import open_inputs
from reviewlake.plans.lakehouse import Lakehouse
from reviewlake.scratch import materialize
from reviewlake.sources.folders import dataset_exists, replace_in_place, write_parquet

SECOND_DELIVERY_START = datetime(2025, 1, 16, tzinfo=UTC)


def upsert_reviews(
    spark: SparkSession, data_dir: str, root: str | None = None, batches: int = 2
) -> DataFrame:
    """Merge inserts, updates and deletes into the stored clean reviews, batch by batch in arrival order."""
    target = _create_target_with_reviews(spark, data_dir, root)
    changes = batch_by_arrival_order(target.inputs.changes, batches)
    for batch in range(batches):
        target.deliver(changes.filter(col("delivery") == batch))
    return target.reviews.read()


def refresh_features(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Incrementally refresh the stored feature table, including the book metrics of unchanged reviews."""
    target = _create_target(spark, data_dir, root)
    if not dataset_exists(spark, target.features.path):
        clustered_features = target.inputs.features.hint(
            "rebalance", "book_id"
        ).sortWithinPartitions("book_id")
        target.lake.store_gold("features_v1", clustered_features)
    target.deliver(target.inputs.changes)
    return target.features.read()


def update_lakehouse(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Carry two deliveries, then the first again, through silver, gold and the published table, and compare them."""
    target = _create_target_with_reviews(spark, data_dir, root, "orc")
    lake, inputs = target.lake, target.inputs
    if not dataset_exists(spark, target.curated.path):
        silver = target.reviews.read()
        lake.curate_from(silver, inputs.books, inputs.authors, source=silver)
    if not dataset_exists(spark, target.features.path):
        lake.derive_features()
    lake.publish()

    is_first_batch = col("received_at") < lit(SECOND_DELIVERY_START)
    reports = []
    for batch_number, batch_filter in enumerate(
        [is_first_batch, ~is_first_batch, is_first_batch], 1
    ):
        _create_target(spark, data_dir, lake.root).deliver(
            inputs.changes.filter(batch_filter)
        )
        reports.append(
            materialize(
                _compare_layers_by_book(lake).select(
                    lit(batch_number).alias("delivery"), "*"
                )
            )
        )
    return reduce(DataFrame.unionByName, reports)


def diff_feature_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a row-level diff of the feature table before and after a refresh."""
    inputs = open_inputs(spark, data_dir, in_place=True)
    # Materialize both so Spark has size statistics and can avoid shuffling the large table when there are few changes.
    before = materialize(inputs.features)
    latest_changes = materialize(get_latest_changes(inputs.changes))
    return diff_features(
        before, refreshed_features(before, latest_changes, inputs.lead_credits)
    )


def review_version_history(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write every version of each review with its validity period (SCD Type 2)."""
    inputs = open_inputs(spark, data_dir)
    lake = Lakehouse.at(spark, root)
    return replace_in_place(
        build_version_history(inputs.clean, inputs.changes),
        lake.silver("review_versions"),
    )


def rewrite_changed_months(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Apply changes to the month-partitioned clean reviews, overwriting only the partitions that changed."""
    target = _create_target(spark, data_dir, root)
    if not dataset_exists(spark, target.months.path):
        target.months.replace(target.inputs.clean)
    target.deliver(target.inputs.changes)
    return target.update_months()


def _create_target(
    spark: SparkSession, data_dir: str, root: str | None, fmt: str = "parquet"
) -> CdcLakehouse:
    return CdcLakehouse(
        Lakehouse.at(spark, root, fmt), open_inputs(spark, data_dir, in_place=True)
    )


def _create_target_with_reviews(
    spark: SparkSession, data_dir: str, root: str | None, fmt: str = "parquet"
) -> CdcLakehouse:
    target = _create_target(spark, data_dir, root, fmt)
    if not dataset_exists(spark, target.reviews.path):
        write_parquet(
            target.inputs.clean.withColumn("last_change_id", lit(None).cast("long")),
            target.reviews.path,
        )
    return target


def _compare_layers_by_book(lake: Lakehouse) -> DataFrame:
    """Return row counts and mean ratings across the layers for each book in silver."""
    row_count = count("*")
    avg_rating = avg("rating")
    silver = (
        lake.read_silver("reviews"),
        row_count.alias("silver_reviews"),
        avg_rating.alias("silver_avg_rating"),
    )
    curated = lake.read_gold("curated_reviews"), row_count.alias("curated_rows")
    published_table = lake.spark.table(lake.table("curated_reviews"))
    published = (
        published_table,
        row_count.alias("published_rows"),
        avg_rating.alias("published_avg_rating"),
    )
    stored_avg_rating = F.max("avg_rating_per_book").alias("avg_rating_per_book")
    features = (
        lake.read_gold("features_v1"),
        row_count.alias("feature_rows"),
        stored_avg_rating,
    )
    layer_stats = [
        df.groupBy("book_id").agg(*aggs)
        for df, *aggs in (silver, curated, published, features)
    ]
    count_cols = ["silver_reviews", "curated_rows", "published_rows", "feature_rows"]
    joined = reduce(
        lambda acc, df: acc.join(df, "book_id", "left"), layer_stats
    ).fillna(0, count_cols)
    return joined.select(
        "book_id",
        *count_cols,
        "silver_avg_rating",
        "published_avg_rating",
        "avg_rating_per_book"
    )
