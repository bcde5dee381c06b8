"""Test skewed joins in which one hot key accounts for a third of the rows."""

import pytest
from pyspark.sql.functions import col, lit, sha1, spark_partition_id, when, xxhash64

from reviewlake.operators.skew import (
    ROWS_PER_SPLIT_SETTING,
    HotKeys,
    join_aggregate,
    salted_join,
)
from reviewlake.session import settings
from tests.support import LARGE_DATA_SETTINGS, assert_rows, get_physical_plan, table

ROW_COUNT = 60_000
CLUSTER_LIKE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.shuffle.partitions": 24,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    ROWS_PER_SPLIT_SETTING: 200,
}


@pytest.fixture
def skewed(spark):
    book_id = when(col("id") % 3 == 0, "bestseller").otherwise(
        (col("id") % 5000).cast("string")
    )
    return spark.range(ROW_COUNT, numPartitions=16).select(
        col("id").alias("review_id"), book_id.alias("book_id")
    )


def largest_partition_fraction(df):
    partition_ids = df.select(spark_partition_id().alias("partition"), "*").toArrow()[
        "partition"
    ]
    return max(
        item["counts"] for item in partition_ids.value_counts().to_pylist()
    ) / len(partition_ids)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, how):
    keys = ["hot"] * 40 + [None] * 20 + ["unmatched"] * 20 + ["cold"]
    fact_df = table(
        spark,
        [(key, index % 30) for index, key in enumerate(keys)],
        "key string, n int",
    )
    lookup_df = table(
        spark,
        [("hot", 1), ("hot", 1), ("cold", 2), (None, 3), ("unused", 4)],
        "key string, value int",
    )
    with settings(spark, LARGE_DATA_SETTINGS):
        salted_df = salted_join(fact_df, lookup_df, ["key"], how)
        assert "_salt" in get_physical_plan(salted_df)
        assert_rows(salted_df, fact_df.join(lookup_df, "key", how))


def test_salted_join_spreads_hot_key_across_partitions(spark, skewed):
    with settings(spark, CLUSTER_LIKE_CONF):
        counts_df = skewed.groupBy("book_id").count()
        assert list(HotKeys.find(skewed, "book_id").splits.values()) == [96]
        assert largest_partition_fraction(skewed.join(counts_df, "book_id")) > 1 / 3
        assert (
            largest_partition_fraction(salted_join(skewed, counts_df, ["book_id"]))
            < 1 / 12
        )


def test_aqe_splits_skewed_partition_for_join_aggregate_but_not_plain_join(
    spark, skewed
):
    size_options = (
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    )
    size_conf_keys = [f"spark.sql.adaptive.{option}" for option in size_options]
    with settings(spark, CLUSTER_LIKE_CONF | dict.fromkeys(size_conf_keys, "1k")):
        reviews_df = skewed.withColumn("text", sha1(col("review_id").cast("string")))
        counts_df = skewed.groupBy("book_id").count()
        assert largest_partition_fraction(reviews_df.join(counts_df, "book_id")) > 1 / 3
        assert (
            largest_partition_fraction(
                join_aggregate(reviews_df, counts_df, ["book_id"])
            )
            < 1 / 12
        )


def test_small_lookup_is_broadcast_instead_of_salted(spark, skewed):
    with settings(spark, {ROWS_PER_SPLIT_SETTING: 200}):
        plan = get_physical_plan(
            salted_join(
                skewed,
                table(spark, [("bestseller", 1)], "book_id string, value int"),
                ["book_id"],
            )
        )
    assert "BroadcastHashJoin" in plan
    assert "_salt" not in plan


def test_salted_join_rejects_full_join_and_mismatched_hot_keys(skewed):
    with pytest.raises(ValueError, match="full join"):
        salted_join(skewed, skewed, ["book_id"], "full")
    with pytest.raises(ValueError, match="cannot serve"):
        salted_join(skewed, skewed, ["book_id"], hot=HotKeys(["user_id"], {}))


def test_salted_join_preserves_columns_with_conflicting_or_special_names(spark):
    fact_df = spark.range(20).select(
        lit("hot").alias("key"), col("id").alias("_SALT"), lit(1).alias("a.`b")
    )
    lookup_df = spark.range(1).select(lit("hot").alias("key"), lit(2).alias("_salt_"))
    hot_keys = HotKeys(["key"], {fact_df.select(xxhash64("key")).first()[0]: 3})
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert_rows(
            salted_join(fact_df, lookup_df, ["key"], hot=hot_keys),
            [("hot", index, 1, 2) for index in range(20)],
        )
