"""Clean reviews partitioned by month, so that applying changes rewrites only the affected partitions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    lit,
    substring_index,
)

from reviewlake.functions.dates import parse_date_added, utc_day
from reviewlake.schemas import CLEAN_REVIEWS, STRING, field_types, make_schema
from reviewlake.sources.folders import (
    read_parquet,
    recover_pending_writes,
    replace_partitions,
    write_parquet,
)

MONTH_COLUMN = "review_month"

_SCHEMA = make_schema(**field_types(CLEAN_REVIEWS), **{MONTH_COLUMN: STRING})


class MonthPartitionedReviews:
    """A Parquet dataset partitioned by ``review_month``, such as ``2019-03`` or ``undated``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def read(self) -> DataFrame:
        return read_parquet(self.spark, self.path, _SCHEMA)

    def replace(self, reviews_clean: DataFrame) -> None:
        """Overwrite the entire dataset with ``reviews_clean``."""
        write_parquet(
            _repartition_by_month(_add_month_column(reviews_clean)),
            self.path,
            [MONTH_COLUMN],
        )

    def apply(self, latest_changes: DataFrame) -> DataFrame:
        """Apply the latest change for each review, overwriting only the partitions whose rows differ.

        Returns one row per month with ``rows_before``, ``rows_after`` (counted from the stored files) and ``rewritten``.
        """
        recover_pending_writes(self.spark, self.path)
        existing = self.read()
        changed_ids = latest_changes.select("review_id")
        upserts = _add_month_column(latest_changes.filter(~col("deleted")))
        superseded = existing.join(changed_ids, "review_id", "left_semi")
        symmetric_diff = (
            superseded.unionByName(upserts)
            .groupBy(_SCHEMA.names)
            .count()
            .filter(col("count") == 1)
        )

        # Safe to collect to the driver: the result has only one row per month.
        existing_row_months = existing.select(MONTH_COLUMN, lit(False).alias("differs"))
        rewrite_plan = (
            existing_row_months.unionByName(
                symmetric_diff.select(MONTH_COLUMN, lit(True).alias("differs"))
            )
            .groupBy(MONTH_COLUMN)
            .agg(
                count_if(~col("differs")).alias("rows_before"),
                bool_or("differs").alias("rewritten"),
            )
            .toArrow()
        )
        changed_months = rewrite_plan.filter(rewrite_plan["rewritten"])[
            MONTH_COLUMN
        ].to_pylist()
        if changed_months:
            merged = existing.join(changed_ids, "review_id", "left_anti").unionByName(
                upserts
            )
            replace_partitions(
                _repartition_by_month(
                    merged.filter(col(MONTH_COLUMN).isin(changed_months))
                ),
                self.path,
                MONTH_COLUMN,
                changed_months,
            )

        counts_after = (
            self.read().groupBy(MONTH_COLUMN).agg(count("*").alias("rows_after"))
        )
        report = (
            self.spark.createDataFrame(rewrite_plan)
            .join(counts_after, MONTH_COLUMN, "left")
            .fillna({"rows_after": 0})
        )
        return report.select(MONTH_COLUMN, "rows_before", "rows_after", "rewritten")


def _add_month_column(reviews: DataFrame) -> DataFrame:
    month = substring_index(
        utc_day(parse_date_added("date_added")).cast("string"), "-", 2
    )
    return reviews.select(
        *CLEAN_REVIEWS.names, coalesce(month, lit("undated")).alias(MONTH_COLUMN)
    )


def _repartition_by_month(df: DataFrame) -> DataFrame:
    """Rebalance by month to avoid small files, while splitting any month that is too large for one task."""
    return df.hint("rebalance", MONTH_COLUMN)
