"""Checkpointing and caching of intermediate results, tolerant of executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

SCRATCH_DIR_SETTING = "spark.checkpoint.dir"


def get_scratch_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    scratch_dir = spark.conf.get(SCRATCH_DIR_SETTING, None) or sc.getCheckpointDir()
    if not scratch_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {SCRATCH_DIR_SETTING} to a folder that all executors share"
            )
        scratch_dir = tempfile.mkdtemp(prefix="reviewlake-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(scratch_dir)
    return scratch_dir


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the scratch directory."""
    return f"{get_scratch_dir(spark).rstrip('/')}/reviewlake-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` and truncate its lineage. The data is on shared storage and survives executor loss."""
    get_scratch_dir(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame) -> DataFrame:
    """Like ``checkpoint``, but write Parquet so downstream steps get column pruning and accurate size statistics."""
    spark = df.sparkSession
    path = new_scratch_path(spark)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` within a ``with`` block. Lineage is preserved, so lost partitions can be recomputed."""
    try:
        yield df.persist()
    finally:
        df.unpersist()
