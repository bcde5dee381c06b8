"""An append-only Parquet dataset with exactly-once writes per batch ID."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from reviewlake.schemas import BIGINT, field_types, make_schema
from reviewlake.sources.filesystem import FileSystem, join
from reviewlake.sources.folders import read_parquet, write_partition_once


class BatchLog:
    """A dataset partitioned by ``batch=N`` and then by ``partition_by``, readable by any Parquet reader."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.partition_by = partition_by
        FileSystem(spark, path).make_folder(path)

    def append(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch idempotently, skipping it if a previous attempt committed it, and return the stored rows."""
        partition = f"batch={batch_id}"
        if self.partition_by:
            df = df.hint("rebalance", *self.partition_by)
        write_partition_once(
            df.select(self.schema.names), self.path, partition, self.partition_by
        )
        return read_parquet(self.spark, join(self.path, partition), self.schema)

    def read(self, before: int | None = None) -> DataFrame:
        """Read all batches, or only those with a batch ID less than ``before``."""
        df = read_parquet(
            self.spark, self.path, make_schema(**field_types(self.schema), batch=BIGINT)
        )
        return (df if before is None else df.filter(col("batch") < before)).drop(
            "batch"
        )
