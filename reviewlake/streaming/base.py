"""Shared source, checkpoint and startup logic for all streams."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from reviewlake.schemas import REVIEW_CHANGES
from reviewlake.session import settings, shuffle_partitions
from reviewlake.sources.filesystem import join

# Changes can arrive arbitrarily late, so state is never evicted. Keep it on disk rather than on the heap.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# By default, Spark skips files whose modification time is more than a week older than the newest file's.
_MAX_FILE_AGE = "36500d"


class Stream(ABC):
    """Base class for streams that store their checkpoint and tables under ``root`` and resume from it on restart."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def path(self, name: str) -> str:
        return join(self.root, name)

    def source(self, reader: DataStreamReader, input_dir: str) -> DataFrame:
        """Read ``input_dir`` as a stream. Expects change feed Parquet files unless overridden."""
        return reader.schema(REVIEW_CHANGES).parquet(input_dir)

    def transform(self, df: DataFrame) -> DataFrame:
        """Build the streaming query over ``source``. Aggregations emit only the groups updated by each batch."""
        return df

    @abstractmethod
    def store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of ``transform``. Must be idempotent, as the last batch is replayed after a crash."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the last completed batch."""

    def start(
        self,
        input_dir: str,
        files_per_batch: int = 1000,
        partitions: int | None = None,
        **trigger: str | bool
    ) -> StreamingQuery:
        """Start the query, watching ``input_dir`` recursively. ``trigger`` is passed to ``DataStreamWriter.trigger``.

        The number of state ``partitions`` defaults to the session's shuffle partitions and is fixed on first start.
        """
        reader = self.spark.readStream.options(
            recursiveFileLookup=True,
            maxFilesPerTrigger=files_per_batch,
            maxFileAge=_MAX_FILE_AGE,
        )
        writer = self.transform(
            self.source(reader, input_dir)
        ).writeStream.foreachBatch(self.store_batch)
        if trigger:
            writer = writer.trigger(**trigger)
        query_conf = {
            key: self.spark.conf.get(key, default)
            for key, default in _STATE_STORE_DEFAULTS.items()
        }
        query_conf["spark.sql.shuffle.partitions"] = partitions or shuffle_partitions(
            self.spark
        )
        # A query copies the session config when it starts, so the caller's config can be restored afterwards.
        with settings(self.spark, query_conf):
            return writer.start(
                outputMode="update", checkpointLocation=self.path("checkpoint")
            )

    def catch_up(
        self, input_dir: str, files_per_batch: int = 1000, partitions: int | None = None
    ) -> None:
        """Process the files that have arrived since the last run, then stop."""
        self.start(
            input_dir, files_per_batch, partitions, availableNow=True
        ).awaitTermination()


def deduplicate_changes(changes_df: DataFrame) -> DataFrame:
    """Deduplicate by ``change_id``, however late a redelivery arrives. The state holds one ID per change."""
    return changes_df.dropDuplicates(["change_id"])
