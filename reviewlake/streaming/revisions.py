"""Detect new reviews whose rating is changed within 24 hours of posting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, floor, struct, when

from reviewlake.changes.feed import is_change_type
from reviewlake.functions.dates import (
    SECONDS_PER_DAY,
    MICROS_PER_SECOND,
    micros_between,
    period_number,
)
from reviewlake.functions.text import is_blank
from reviewlake.operators.cleaning import filter_valid_reviews
from reviewlake.operators.skew import HotKeys, salted_join
from reviewlake.schemas import BIGINT, INT, STRING, TIMESTAMP, make_schema
from reviewlake.sizing import estimate_partitions
from reviewlake.sources.batch_log import BatchLog
from reviewlake.streaming.base import Stream, deduplicate_changes

RATINGS = make_schema(
    review_id=STRING,
    day=BIGINT,
    change_type=STRING,
    change_id=BIGINT,
    changed_at=TIMESTAMP,
    book_id=STRING,
    rating=INT,
)
REVISIONS = make_schema(
    create_change_id=BIGINT,
    edit_change_id=BIGINT,
    review_id=STRING,
    book_id=STRING,
    first_rating=INT,
    new_rating=INT,
    seconds_between=BIGINT,
)


class RatingRevisionStream(Stream):
    """Joins each create to its edits with a different rating in the next 24 hours, regardless of arrival order.

    Spark's stream-stream join fetches matches from state one at a time and cannot split a hot key, so a heavily edited
    review stalls it. Instead, each batch is appended to a day-partitioned log and joined to only the same and adjacent days.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.ratings = BatchLog(spark, self.path("ratings"), RATINGS, ["day"])
        self.revisions = BatchLog(spark, self.path("revisions"), REVISIONS)

    def transform(self, df: DataFrame) -> DataFrame:
        valid_df = filter_valid_reviews(
            df.filter(is_change_type("create") | is_change_type("edit"))
        ).filter(~is_blank("review_id"))
        return deduplicate_changes(
            valid_df.withColumn(
                "day", period_number("changed_at", SECONDS_PER_DAY)
            ).select(RATINGS.names)
        )

    def store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = self.ratings.append(batch_df, batch_id)
        # Safe to collect: the result has at most one row per calendar day.
        days = {
            row.day + offset
            for row in incoming_df.select("day").distinct().collect()
            for offset in (-1, 0, 1)
        }
        # Match pairs within the same batch from the create side only, to avoid duplicates.
        candidates_df = self.ratings.read(before=batch_id).unionByName(
            incoming_df.filter(is_change_type("edit"))
        )
        self.revisions.append(
            _join_revisions(incoming_df, candidates_df.filter(col("day").isin(days))),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.revisions.read()


def _join_revisions(incoming_df: DataFrame, candidates_df: DataFrame) -> DataFrame:
    """Join incoming creates to edits on the same or next day, and edits to creates on the same or previous day."""
    join_keys = ["review_id", "day", "change_type"]
    payload = struct("change_id", "changed_at", "book_id", "rating")
    adjacent_day = col("day") + when(is_change_type("create"), 1).otherwise(-1)
    # A few rows can fan out to many matches, so repartition across all tasks even when the input is small.
    probe_df = incoming_df.repartition(
        estimate_partitions(incoming_df), "change_id"
    ).select(
        "review_id",
        "change_id",
        explode(array("day", adjacent_day)).alias("day"),
        when(is_change_type("create"), "edit").otherwise("create").alias("change_type"),
        payload.alias("seeker"),
    )
    lookup_df = candidates_df.select(*join_keys, payload.alias("partner"))
    create = when(is_change_type("create"), col("partner")).otherwise(col("seeker"))
    edit = when(is_change_type("edit"), col("partner")).otherwise(col("seeker"))
    delay_micros = micros_between(create["changed_at"], edit["changed_at"])
    return (
        salted_join(
            probe_df, lookup_df, join_keys, hot=HotKeys.find(incoming_df, "review_id")
        )
        .filter(
            delay_micros.between(0, SECONDS_PER_DAY * MICROS_PER_SECOND)
            & (create["rating"] != edit["rating"])
        )
        .select(
            create["change_id"].alias("create_change_id"),
            edit["change_id"].alias("edit_change_id"),
            "review_id",
            create["book_id"].alias("book_id"),
            create["rating"].alias("first_rating"),
            edit["rating"].alias("new_rating"),
            floor(delay_micros / MICROS_PER_SECOND).alias("seconds_between"),
        )
    )
