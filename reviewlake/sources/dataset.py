"""A copy-on-write dataset that applies changes by rewriting only the affected files."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from reviewlake.functions import any_of
from reviewlake.operators.in_place import bloom_filter_join
from reviewlake.sizing import fits_broadcast, estimate_partitions
from reviewlake.sources.filesystem import join
from reviewlake.sources.folders import (
    TRANSACTIONAL_FORMATS,
    read_gold,
    recover_pending_writes,
    replace_files,
    write_gold,
)

# Limits for predicate pushdown. Parquet checks short IN lists value by value, but longer ones only by min/max range.
_MAX_PUSHDOWN_KEYS = 200
_KEYS_PER_IN_LIST = 10

_SMALL_FILE_BYTES = 4 * 2**20


def filter_by_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return the rows of ``df`` whose ``key``, a string or numeric column, appears in ``keys_df``.

    Small key sets are pushed down as a predicate, so the scan skips row groups and pages that cannot match.
    """
    distinct_keys = keys_df.select(key).dropna().distinct()
    values = [row[0] for row in distinct_keys.take(_MAX_PUSHDOWN_KEYS + 1)]
    if len(values) > _MAX_PUSHDOWN_KEYS:
        return bloom_filter_join(df, distinct_keys, key, "left_semi").select(df.columns)
    chunks = (
        values[start : start + _KEYS_PER_IN_LIST]
        for start in range(0, len(values), _KEYS_PER_IN_LIST)
    )
    return df.filter(any_of(col(key).isin(chunk) for chunk in chunks))


@dataclass(frozen=True)
class Dataset:
    """An unpartitioned dataset readable by any reader of its format. Concurrent writers are not supported."""

    spark: SparkSession
    path: str
    schema: StructType
    fmt: str = "parquet"
    max_small_files: int = 64

    def read(self) -> DataFrame:
        """Recover any interrupted write, then read the current rows."""
        recover_pending_writes(self.spark, self.path)
        return read_gold(self.spark, self.path, self.fmt, self.schema)

    def in_files_with(self, keys_df: DataFrame, key: str) -> DataFrame:
        """Return all rows of the files containing a ``key`` in ``keys_df``. Other files have only that column read."""
        return self._rows_in(self._files_with(keys_df, key))

    def rewrite(
        self, keys_df: DataFrame, key: str, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Rewrite the files containing a ``key`` in ``keys_df`` by applying ``transform`` to all their rows.

        ``transform`` may also add rows. Small rewrites cluster and sort by key to improve data skipping for later
        changes. Large rewrites keep the existing order to avoid a shuffle. Small files are compacted in the same pass
        once there are more than ``max_small_files``. Transactional formats are fully overwritten.
        """
        if self.fmt in TRANSACTIONAL_FORMATS:
            write_gold(
                transform(self.read()).select(self.schema.names), self.path, self.fmt
            )
            return
        file_names = sorted(
            {*self._files_with(keys_df, key), *self._surplus_small_files()}
        )
        existing = self._rows_in(file_names)
        updated = transform(existing).select(self.schema.names)
        if fits_broadcast(existing):
            updated = updated.hint("rebalance", key).sortWithinPartitions(key)
        replace_files(updated, self.path, file_names, self.fmt)

    def replace_rows(self, deletes: DataFrame, key: str, inserts: DataFrame) -> None:
        """Delete the rows whose ``key`` appears in ``deletes``, then append ``inserts``."""
        keys = deletes.select(key)
        new_rows = (
            inserts.select(self.schema.names)
            .coalesce(estimate_partitions(inserts))
            .sortWithinPartitions(key)
        )
        self.rewrite(
            keys,
            key,
            lambda df: bloom_filter_join(df, keys, key, "left_anti").unionByName(
                new_rows
            ),
        )

    def _files_with(self, keys_df: DataFrame, key: str) -> list[str]:
        matches = filter_by_keys(
            self.read().select(key, "_metadata.file_name"), keys_df, key
        )
        return [
            row.file_name for row in matches.select("file_name").distinct().collect()
        ]

    def _surplus_small_files(self) -> list[str]:
        df = self.read()
        if len(df.inputFiles()) <= self.max_small_files:
            return []
        small_files = (
            df.filter(col("_metadata.file_size") < _SMALL_FILE_BYTES)
            .select("_metadata.file_name")
            .distinct()
        )
        file_names = [row.file_name for row in small_files.collect()]
        return file_names if len(file_names) > self.max_small_files else []

    def _rows_in(self, file_names: list[str]) -> DataFrame:
        return self.spark.read.load(
            [join(self.path, name) for name in file_names], self.fmt, self.schema
        )
