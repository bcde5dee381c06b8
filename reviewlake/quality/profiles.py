"""Data profiling for the raw tables and exports, to inform the choice of cleaning rules."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    explode,
    inline,
    lit,
    spark_partition_id,
    when,
)

from reviewlake.functions.dates import parse_date_added
from reviewlake.functions.json_text import infer_field_types
from reviewlake.functions.numbers import sum_or_zero, to_int
from reviewlake.functions.text import fingerprint, is_blank, text_length
from reviewlake.sizing import repartition_small_scan

# Minimum fraction of rows for a value to be reported as dominant.
DOMINANT_SHARE = 0.0015

# A frequent-items sketch of this size overestimates counts by less than 0.05% of the rows.
_MAX_TRACKED_VALUES = 6000

# Per-partition sketches are pre-merged into this many groups before the final merge.
_MERGE_GROUPS = 256


def profile_text_columns(df: DataFrame) -> DataFrame:
    """Return the row, null, blank and exact distinct counts and the min and max length of each string column."""
    string_cols = [name for name, data_type in df.dtypes if data_type == "string"]
    value_counts = (
        df.unpivot([], string_cols, "column_name", "value")
        .groupBy(
            "column_name",
            fingerprint("value").alias("value"),
            text_length("value").alias("length"),
            is_blank("value").alias("blank"),
        )
        .agg(count("*").alias("rows"))
    )
    column_names_df = df.sparkSession.range(1).select(
        explode(lit(string_cols)).alias("column_name")
    )
    return (
        value_counts.unionByName(column_names_df, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            sum_or_zero("rows").alias("row_count"),
            sum_or_zero(when(col("value").isNull(), col("rows"))).alias("null_count"),
            sum_or_zero(when(col("blank"), col("rows"))).alias("blank_count"),
            count("value").alias("distinct_count"),
            F.min("length").alias("min_length"),
            F.max("length").alias("max_length"),
        )
    )


def profile_json_fields(lines: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Return the line count, file count and first file for each top-level field name and JSON type in ``raw_line``."""
    per_file = (
        repartition_small_scan(lines)
        .select(*group_by, "file_name", inline(infer_field_types(col("raw_line"))))
        .groupBy(*group_by, "field_name", "json_type", "file_name")
        .agg(count("*").alias("lines"))
    )
    return per_file.groupBy(*group_by, "field_name", "json_type").agg(
        F.sum("lines").alias("line_count"),
        count("*").alias("file_count"),
        F.min("file_name").alias("first_file"),
    )


def unreadable_values(reviews: DataFrame) -> DataFrame:
    """Return the non-null ratings, vote counts and dates that parse to null, with their row count and row share."""
    parsers = {"rating": to_int, "n_votes": to_int, "date_added": parse_date_added}
    unparsed = [
        when(parse(name).isNull(), col(name).cast("string")).alias(name)
        for name, parse in parsers.items()
    ]
    return (
        reviews.select(unparsed)
        .unpivot([], list(parsers), "column_name", "raw_value")
        .filter(col("raw_value").isNotNull())
        .groupBy("column_name", "raw_value")
        .agg(count("*").alias("row_count"))
        .withColumn("row_share", col("row_count") / reviews.agg(count("*")).scalar())
    )


def find_dominant_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the non-null values of ``columns`` whose estimated share of rows is at least ``DOMINANT_SHARE``.

    Values in at least 0.2% of rows are always returned, and values in under 0.1% never are. Only fixed-size sketches
    are shuffled.
    """
    max_items = lit(_MAX_TRACKED_VALUES)
    string_df = df.select([col(name).cast("string") for name in columns])
    sketches = string_df.groupBy(spark_partition_id() % _MERGE_GROUPS).agg(
        count("*").alias("_rows"),
        *[
            call_function("approx_top_k_accumulate", name, max_items).alias(name)
            for name in columns
        ],
    )
    merged = (
        sketches.unpivot("_rows", list(columns), "column_name", "sketch")
        .groupBy("column_name")
        .agg(
            F.sum("_rows").alias("rows"),
            call_function("approx_top_k_combine", "sketch", max_items).alias("sketch"),
        )
    )
    top_k = inline(call_function("approx_top_k_estimate", "sketch", max_items)).alias(
        "id_value", "approx_rows"
    )
    return (
        merged.select("column_name", "rows", top_k)
        .filter(
            col("id_value").isNotNull()
            & (col("approx_rows") >= DOMINANT_SHARE * col("rows"))
        )
        .drop("rows")
    )
