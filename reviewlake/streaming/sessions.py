"""Sessionization of user activity. A gap of more than 30 minutes between changes starts a new session.

Spark's ``session_window`` must either drop late rows or rewrite every session in every batch, and it sends all of
a user's rows to one task. This module instead buckets time into slots as long as the session gap. A user's changes
within a slot always belong to the same session, so only one row per user and slot needs to be sorted.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    floor,
    lag,
    sequence,
    when,
)

from reviewlake.changes.feed import is_change_type
from reviewlake.functions import ColumnOrName
from reviewlake.functions.dates import (
    SECONDS_PER_DAY,
    MICROS_PER_SECOND,
    SECONDS_PER_MINUTE,
    micros_between,
    period_number,
)
from reviewlake.operators.cleaning import drop_blank_user_ids
from reviewlake.operators.skew import join_aggregate
from reviewlake.schemas import BIGINT, STRING, TIMESTAMP, field_types, make_schema
from reviewlake.scratch import cached
from reviewlake.sources.batch_log import BatchLog
from reviewlake.sources.filesystem import FileSystem
from reviewlake.sources.folders import (
    read_parquet,
    recover_pending_writes,
    replace_partitions,
)
from reviewlake.streaming.base import Stream, deduplicate_changes

SESSION_GAP = 30 * SECONDS_PER_MINUTE

ACTIVITY = make_schema(
    user_id=STRING, book_id=STRING, changed_at=TIMESTAMP, slot=BIGINT, day=BIGINT
)
SESSIONS = make_schema(
    user_id=STRING,
    session_start=TIMESTAMP,
    session_end=TIMESTAMP,
    change_count=BIGINT,
    book_count=BIGINT,
)
SESSIONS_BY_DAY = make_schema(**field_types(SESSIONS), day=BIGINT)


def sessionize(activity_df: DataFrame) -> DataFrame:
    """Return one row per session with its start and end timestamps, change count and distinct book count."""
    book_slots_df = activity_df.groupBy(
        "user_id", _time_slot("changed_at").alias("slot"), "book_id"
    ).agg(
        F.min("changed_at").alias("first_at"),
        F.max("changed_at").alias("last_at"),
        count("*").alias("changes"),
    )
    user_window = Window.partitionBy("user_id").orderBy("slot")
    is_same_session = ~_exceeds_session_gap(
        lag("last_at").over(user_window), "first_at"
    )
    slots_df = (
        book_slots_df.groupBy("user_id", "slot")
        .agg(F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"))
        .withColumn("opened_at", when(is_same_session, None).otherwise(col("first_at")))
        .select(
            "user_id",
            "slot",
            F.max("opened_at").over(user_window).alias("session_start"),
        )
    )
    return (
        book_slots_df.join(slots_df, ["user_id", "slot"])
        .groupBy("user_id", "session_start")
        .agg(
            F.max("last_at").alias("session_end"),
            F.sum("changes").alias("change_count"),
            count_distinct("book_id").alias("book_count"),
        )
    )


class ReaderSessionStream(Stream):
    """Maintains each user's sessions incrementally. Late changes are always included and may merge two sessions.

    Each batch is appended to an activity log, and a session is stored in every day partition it spans. A batch rebuilds
    only the sessions in or adjacent to its time slots, and reads and writes only their day partitions.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.activity = BatchLog(spark, self.path("activity"), ACTIVITY, ["day"])
        FileSystem(spark, root).make_folder(self.path("sessions"))

    def transform(self, df: DataFrame) -> DataFrame:
        period_cols = {
            "slot": _time_slot("changed_at"),
            "day": period_number("changed_at", SECONDS_PER_DAY),
        }
        activity_df = drop_blank_user_ids(
            df.filter(~is_change_type("delete"))
        ).withColumns(period_cols)
        return deduplicate_changes(activity_df.select("change_id", *ACTIVITY.names))

    def store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Rebuild the sessions affected by the batch. Idempotent: a replayed batch produces the same sessions."""
        incoming_df = self.activity.append(batch_df, batch_id).select("user_id", "slot")
        nearby_slots_df = incoming_df.withColumn(
            "slot", explode(sequence(col("slot") - 1, col("slot") + 1))
        ).distinct()
        session_slots = explode(
            sequence(_time_slot("session_start"), _time_slot("session_end"))
        )
        existing_df = self._stored()
        candidates_df = existing_df.filter(
            col("day").isin(_days_for_slots(nearby_slots_df))
        ).withColumn("slot", session_slots)
        matched_df = candidates_df.join(
            nearby_slots_df, ["user_id", "slot"], "left_semi"
        )
        with cached(
            matched_df.select("user_id", "session_start", "session_end").distinct()
        ) as affected_df:
            slots_df = (
                affected_df.select("user_id", session_slots.alias("slot"))
                .union(incoming_df)
                .distinct()
            )
            if not (days := _days_for_slots(slots_df)):
                return
            day_filter = col("day").isin(days)
            activity_df = self.activity.read().filter(day_filter)
            rebuilt_df = sessionize(
                join_aggregate(activity_df, slots_df, ["user_id", "slot"], "left_semi")
            )
            session_days = sequence(
                period_number("session_start", SECONDS_PER_DAY),
                period_number("session_end", SECONDS_PER_DAY),
            )
            unchanged_df = existing_df.filter(day_filter).join(
                affected_df, ["user_id", "session_start"], "left_anti"
            )
            sessions_df = unchanged_df.unionByName(
                rebuilt_df.withColumn("day", explode(session_days))
            )
            replace_partitions(
                sessions_df.hint("rebalance", "day"),
                self.path("sessions"),
                "day",
                map(str, days),
            )

    def result(self) -> DataFrame:
        return (
            self._stored()
            .filter(col("day") == period_number("session_start", SECONDS_PER_DAY))
            .select(SESSIONS.names)
        )

    def _stored(self) -> DataFrame:
        recover_pending_writes(self.spark, self.path("sessions"))
        return read_parquet(self.spark, self.path("sessions"), SESSIONS_BY_DAY)


def _days_for_slots(slots_df: DataFrame) -> list[int]:
    """Return the distinct days the slots fall on. Safe to collect, as there is at most one row per calendar day."""
    return [
        row[0]
        for row in slots_df.select(
            floor(col("slot") / (SECONDS_PER_DAY // SESSION_GAP))
        )
        .distinct()
        .collect()
    ]


def _time_slot(timestamp: ColumnOrName) -> Column:
    return period_number(timestamp, SESSION_GAP)


def _exceeds_session_gap(earlier: ColumnOrName, later: ColumnOrName) -> Column:
    return micros_between(earlier, later) > SESSION_GAP * MICROS_PER_SECOND
