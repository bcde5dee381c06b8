"""Size-based heuristics for broadcasting and partitioning."""

from pyspark.sql import DataFrame, SparkSession

from reviewlake.session import shuffle_partitions

_TINY_SCAN_BYTES = 256 * 2**10
_SCAN_BYTES_PER_TASK = 128 * 2**20
_STORED_BYTES_PER_PARTITION = 16 * 2**20


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df`` without running a job. It is far too high after a join."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def broadcast_limit(spark: SparkSession) -> int:
    """``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative if Spark is to broadcast nothing."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the size of ``df`` is within ``spark.sql.autoBroadcastJoinThreshold``."""
    return estimated_bytes(df) <= broadcast_limit(df.sparkSession)


def estimate_partitions(df: DataFrame) -> int:
    """Estimate a partition count for steps where adaptive query execution (AQE) cannot choose one.

    Uses one partition per core, or more for a large ``df``, capped at ``spark.sql.shuffle.partitions``.
    """
    spark = df.sparkSession
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        estimated_bytes(df) // _STORED_BYTES_PER_PARTITION,
    )
    return min(num_partitions, shuffle_partitions(spark))


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan that is worth parallelizing but too small to use all cores, before expensive per-row work."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(cores)
        if _TINY_SCAN_BYTES < estimated_bytes(df) < cores * _SCAN_BYTES_PER_TASK
        else df
    )
