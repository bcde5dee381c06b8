"""Streaming data quality profile of the change feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, window

from reviewlake.changes.feed import is_change_type
from reviewlake.functions.dates import (
    SECONDS_PER_HOUR,
    MICROS_PER_SECOND,
    micros_between,
)
from reviewlake.operators.profiling import missing_value_aggs
from reviewlake.schemas import BIGINT, TIMESTAMP, make_schema
from reviewlake.sources.keyed_table import KeyedTable
from reviewlake.streaming.base import Stream

HOURLY_PROFILE = make_schema(
    hour_start=TIMESTAMP,
    total_rows=BIGINT,
    null_review_id=BIGINT,
    null_book_id=BIGINT,
    null_user_id=BIGINT,
    null_rating=BIGINT,
    empty_text=BIGINT,
    late_rows=BIGINT,
)


class QualityProfileStream(Stream):
    """Counts missing values and late rows per UTC hour of ``received_at``, including redeliveries but not deletes."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.hours = KeyedTable(
            spark, self.path("hourly_profile"), HOURLY_PROFILE, ["hour_start"]
        )

    def transform(self, df: DataFrame) -> DataFrame:
        is_late = (
            micros_between("changed_at", "received_at")
            > SECONDS_PER_HOUR * MICROS_PER_SECOND
        )
        return (
            df.filter(~is_change_type("delete"))
            .groupBy(window("received_at", "1 hour"))
            .agg(*missing_value_aggs(), count_if(is_late).alias("late_rows"))
            .withColumn("hour_start", col("window.start"))
        )

    def store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.hours.upsert(batch_df, batch_id + 1)

    def result(self) -> DataFrame:
        return self.hours.read()
