"""Deterministic deduplication and top-k per group."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftright,
    spark_partition_id,
    when,
)

from reviewlake.functions import ColumnOrName
from reviewlake.operators.skew import HotKeys
from reviewlake.scratch import materialize

# Number of low bits in which monotonically_increasing_id stores the row offset within a partition.
_OFFSET_BITS = 33


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows per group, ranked from 1 in ``place``. Column names sort ascending, nulls last.

    Spark applies the limit in each input task before the shuffle, so skewed groups stay small.
    """
    return df.withColumn("place", _row_number_per_key(keys, order_by)).filter(
        col("place") <= limit
    )


def dedup_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName] = ()
) -> DataFrame:
    """Keep the first row per key by ``order_by``, breaking ties on the remaining columns from left to right."""
    ranked = df.withColumn(
        "_place", _row_number_per_key(keys, _deterministic_order(df, keys, order_by))
    )
    return ranked.filter(col("_place") == 1).drop("_place")


def find_duplicate_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName] = (),
    hot: HotKeys | None = None,
) -> DataFrame:
    """Return exactly the rows that ``dedup_by_key`` drops, including exact duplicates.

    Hot keys are ranked in two stages: within each input partition, then across the top row of each partition.
    They are salted by partition ID rather than by value, because all rows of a key may be identical.
    """
    hot = hot or HotKeys.find(df, *keys)
    order = _deterministic_order(df, keys, order_by)
    is_hot = hot.pieces() > 1
    local_ranked = df.withColumn("_heat", when(is_hot, spark_partition_id()))
    local_ranked = local_ranked.withColumn(
        "_place", _row_number_per_key([*keys, "_heat"], order)
    )
    global_ranked = local_ranked.filter(is_hot & (col("_place") == 1)).withColumn(
        "_place", _row_number_per_key(keys, order)
    )
    return (
        local_ranked.unionByName(global_ranked)
        .filter(col("_place") > 1)
        .select(df.columns)
    )


def with_global_row_number(
    df: DataFrame, order_by: Sequence[ColumnOrName], name: str
) -> DataFrame:
    """Add a 1-based row number in the given order, avoiding the single task of an unpartitioned window.

    Rows are globally sorted and materialized. Only per-partition row counts are collected to the driver.
    """
    ordered = materialize(
        df.orderBy(*order_by).withColumn(name, monotonically_increasing_id())
    )
    partition_id = shiftright(name, _OFFSET_BITS)
    offset = col(name).bitwiseAND(2**_OFFSET_BITS - 1)
    partition_sizes = dict(ordered.groupBy(partition_id).count().collect())
    partition_starts = accumulate(
        (
            partition_sizes.get(index, 0)
            for index in range(max(partition_sizes, default=0))
        ),
        initial=1,
    )
    return ordered.withColumn(
        name, lit(list(partition_starts))[partition_id.cast("int")] + offset
    )


def distinct_rows(df: DataFrame) -> DataFrame:
    """Remove exact duplicate rows, treating nulls as equal."""
    return df.distinct()


def _deterministic_order(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> list[ColumnOrName]:
    used_columns = {*keys, *(column for column in order_by if isinstance(column, str))}
    return [
        *order_by,
        *(name for name in df.columns if name not in used_columns),
    ] or list(keys)


def _row_number_per_key(
    keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> Column:
    order = [
        col(column).asc_nulls_last() if isinstance(column, str) else column
        for column in order_by
    ]
    return row_number().over(Window.partitionBy(*keys).orderBy(*order))
