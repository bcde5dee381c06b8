"""Data quality checks before and after a run: missing values in raw reviews, and types and counts of stored tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, count, inline, lit, struct
from pyspark.sql.types import StructType

from reviewlake.operators.aggregates import count_blanks, count_nulls
from reviewlake.operators.cleaning import RATING_COLUMNS
from reviewlake.sources.folders import read_gold


def missing_value_aggs() -> list[Column]:
    """Return aggregate expressions for ``total_rows``, null counts of each ID and the rating, and ``empty_text``."""
    null_counts = [count_nulls(name) for name in RATING_COLUMNS]
    return [
        count("*").alias("total_rows"),
        *null_counts,
        count_blanks("review_text").alias("empty_text"),
    ]


def profile_reviews(reviews: DataFrame) -> DataFrame:
    """Compute ``missing_value_aggs`` in a single scan and return them as one row."""
    return reviews.agg(*missing_value_aggs())


def describe_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Return the expected type, actual type, row count and non-null count for each column of ``schema``.

    A column missing from ``df`` has a null actual type and a non-null count of zero.
    """
    actual_types = dict(df.dtypes)
    column_stats = [
        struct(
            lit(field.name).alias("column_name"),
            lit(field.dataType.simpleString()).alias("expected_type"),
            lit(actual_types.get(field.name)).cast("string").alias("actual_type"),
            count("*").alias("row_count"),
            count(field.name if field.name in actual_types else lit(None)).alias(
                "non_null_count"
            ),
        )
        for field in schema
    ]
    return df.agg(array(*column_stats).alias("columns")).select(inline("columns"))


def verify_dataset(
    spark: SparkSession, path: str, fmt: str, schema: StructType
) -> DataFrame:
    """Run ``describe_columns`` on a dataset, reading types and counts from its stored files."""
    return describe_columns(read_gold(spark, path, fmt), schema)
