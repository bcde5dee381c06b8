"""Joins that handle data skew, where one key, such as a bestseller's ID, accounts for a large share of the rows.

Adaptive query execution (AQE) splits a skewed join only if both inputs come directly from a shuffle. It does not when
one side is aggregated on the join key, as is the case when joining per-book and per-author metrics back to their rows.
``salted_join`` therefore detects hot keys and salts them. ``join_aggregate`` is for intermediate results that are too
expensive to count first, and produces a join plan that AQE can split.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    when,
    xxhash64,
)

from reviewlake.functions import ColumnOrName, get_hashable_columns
from reviewlake.session import shuffle_partitions
from reviewlake.sizing import estimated_bytes, fits_broadcast

ROWS_PER_SPLIT_SETTING = "spark.reviewlake.rowsPerSplit"
DEFAULT_ROWS_PER_SPLIT = 50_000

# Any key outside the 1,000 most frequent has under 0.1% of the rows and is joined without salting.
MAX_HOT_KEYS = 1000

# Allow more splits than partitions so that hashing distributes them evenly.
_SPLITS_PER_PARTITION = 4

# Converts rows per split to bytes, so hot key detection can be skipped for small tables.
_STORED_BYTES_PER_ROW = 200

_ROW_ID_COLUMNS = ("review_id", "change_id")


def rows_per_split(spark: SparkSession) -> int:
    """Return the maximum number of rows of one key per task, above which the key is considered hot."""
    return int(spark.conf.get(ROWS_PER_SPLIT_SETTING, str(DEFAULT_ROWS_PER_SPLIT)))


@dataclass(frozen=True)
class HotKeys:
    """Hashes of the most frequent values of the ``keys`` columns, each mapped to its number of salt buckets.

    Hot keys affect only performance, never results. They can therefore be computed from any table with a similar key
    distribution, preferably a stored one, and reused across joins.
    """

    keys: Sequence[str]
    splits: Mapping[int, int]

    @classmethod
    def find(cls, df: DataFrame, *keys: str) -> "HotKeys":
        """Detect hot keys by counting rows in one job over the key columns. Skipped if the table fits in one split."""
        spark = df.sparkSession
        threshold = rows_per_split(spark)
        max_splits = _SPLITS_PER_PARTITION * shuffle_partitions(spark)
        if estimated_bytes(df) <= threshold * _STORED_BYTES_PER_ROW:
            return cls(keys, {})
        counts = df.groupBy(_key_hash(keys).alias("key")).agg(count("*").alias("rows"))
        hot_key_counts = (
            counts.filter(col("rows") > threshold)
            .orderBy(desc("rows"))
            .take(MAX_HOT_KEYS)
        )
        return cls(
            keys,
            {
                key_hash: min(math.ceil(row_count / threshold), max_splits)
                for key_hash, row_count in hot_key_counts
            },
        )

    def pieces(self) -> Column:
        """Return the number of salt buckets for the row's key, or 1 if the key is not hot."""
        if not self.splits:
            return lit(1)
        key_hash = _key_hash(self.keys)
        splits_by_hash = map_from_arrays(
            lit(list(self.splits)).cast("array<bigint>"),
            lit(list(self.splits.values())),
        )
        return when(
            key_hash.isin(list(self.splits)), splits_by_hash[key_hash]
        ).otherwise(1)

    def salt(self, *columns: ColumnOrName) -> Column:
        """Return the row's salt bucket. It is derived from a hash of ``columns``, so it is stable across task retries."""
        return pmod(xxhash64(*columns), self.pieces()).cast("int")

    def every_salt(self) -> Column:
        """Return a generator expression that emits one row per salt bucket of the row's key."""
        return explode(sequence(lit(0), self.pieces() - 1))


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Equi-join on ``keys``, salting the hot keys of ``df`` and replicating only their ``lookup`` rows.

    If ``hot`` is omitted, hot keys are detected in ``df``. If ``df`` is expensive to compute, pass those of its source.
    Salting is skipped when ``lookup`` is small enough to broadcast, because ``df`` is not shuffled in that case.
    """
    return salted_join_many(df, [lookup], keys, how, hot)


def salted_join_many(
    df: DataFrame,
    lookups: Sequence[DataFrame],
    keys: Sequence[str],
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Apply ``salted_join`` to each of ``lookups`` in turn, sharing one salt so ``df`` is shuffled at most once."""
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A {how} join would keep the copies of unmatched lookup rows")
    if hot and not set(hot.keys) <= set(keys):
        raise ValueError(
            f"Hot values of {list(hot.keys)} cannot serve a join on {list(keys)}"
        )
    salt_column = _unique_salt_name(df, *lookups)
    if (
        not all(map(fits_broadcast, lookups))
        and (hot := hot or HotKeys.find(df, *keys)).splits
    ):
        df = df.withColumn(salt_column, hot.salt(*_salt_source_columns(df, keys)))
        lookups = [
            lookup.withColumn(salt_column, hot.every_salt()) for lookup in lookups
        ]
        keys = [*keys, salt_column]
    for lookup in lookups:
        df = df.join(lookup, list(keys), how)
    return df.drop(salt_column)


def join_aggregate(
    df: DataFrame, aggregated: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to an aggregate on ``keys``, rebalancing the aggregate so that AQE can split skewed partitions."""
    return df.join(aggregated.hint("rebalance"), list(keys), how)


def _key_hash(keys: Sequence[str]) -> Column:
    return xxhash64(*[col(key).cast("string") for key in keys])


def _unique_salt_name(*tables: DataFrame) -> str:
    name = "_salt"
    existing_columns = {column.lower() for table in tables for column in table.columns}
    while name in existing_columns:
        name += "_"
    return name


def _salt_source_columns(df: DataFrame, keys: Sequence[str]) -> list[ColumnOrName]:
    """Return the columns to salt by: row IDs if present, so Spark can prune unused text, or else all hashable columns."""
    id_columns = [
        name for name in df.columns if name in _ROW_ID_COLUMNS and name not in keys
    ]
    return id_columns or get_hashable_columns(df)
