"""A versioned Parquet table for job state, where the cost of an upsert is proportional to the changed rows."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, rank
from pyspark.sql.types import StructType

from reviewlake.sizing import estimated_bytes
from reviewlake.sources.dataset import filter_by_keys
from reviewlake.sources.filesystem import FileSystem, join
from reviewlake.sources.folders import read_parquet, write_partition_once

# Version directory kinds, ordered from most to least history covered.
_VERSION_KINDS = ("snapshot", "merged", "update")

# Rewrite the snapshot only once the accumulated deltas reach this fraction of its size.
_SNAPSHOT_SHARE = 0.2


@dataclass(frozen=True)
class KeyedTable:
    """A versioned merge-on-read table: a full snapshot (``snapshot=N``) plus later upserts (``update=N``).

    Changed keys are spread across all data files, so copy-on-write would rewrite the whole table in every batch.
    Instead, an upsert commits one delta directory with a single rename, and reads merge the deltas with the snapshot.
    ``compact`` runs once ``max_updates`` updates accumulate, to keep reads cheap. Keys must be non-null. Files are
    sorted by key, so selective lookups skip most of the data. The directory can only be read through this class.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str]
    max_updates: int = 16

    def version(self) -> int | None:
        """Return the latest version, or None if nothing has been written yet."""
        return max(self._folders(), default=None)

    def create(self, df: DataFrame) -> None:
        """Write ``df`` as version 0 of a new table."""
        if self.version() is not None:
            raise FileExistsError(f"{self.path} already holds a table")
        write_partition_once(
            df.select(self.schema.names).orderBy(*self.keys), self.path, "snapshot=0"
        )

    def upsert(self, df: DataFrame, version: int | None = None) -> None:
        """Write ``df`` as the next version, replacing all existing rows with matching keys.

        Streams pass an explicit ``version`` for each batch so that replays are idempotent.
        """
        latest_version = self.version() or 0
        version = latest_version + 1 if version is None else version
        if version < latest_version:
            raise ValueError(
                f"{self.path} is at version {latest_version} and cannot take {version}; was a checkpoint lost?"
            )
        write_partition_once(
            df.select(self.schema.names).sortWithinPartitions(*self.keys),
            self.path,
            f"update={version}",
        )
        if list(self._folders().values()).count("update") >= self.max_updates:
            self.compact()

    def compact(self) -> None:
        """Compact the deltas into one (``merged=N``), or into a new snapshot once they are large enough."""
        version_dirs = self._folders()
        if "update" not in version_dirs.values():
            return
        snapshot_dirs, delta_dirs = self._split(version_dirs)
        if estimated_bytes(self._scan(delta_dirs)) >= _SNAPSHOT_SHARE * estimated_bytes(
            self._scan(snapshot_dirs)
        ):
            write_partition_once(
                self.read().orderBy(*self.keys),
                self.path,
                f"snapshot={max(version_dirs)}",
            )
        else:
            merged_df = self._newest(self._scan(delta_dirs), delta_dirs)
            write_partition_once(
                merged_df.orderBy(*self.keys), self.path, f"merged={max(version_dirs)}"
            )

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of ``version``, which defaults to the latest."""
        snapshot_dirs, delta_dirs = self._split(self._folders(version))
        deltas_df = self._scan(delta_dirs)
        unchanged_df = (
            self._scan(snapshot_dirs)
            .join(deltas_df, list(self.keys), "left_anti")
            .select(self.schema.names)
        )
        return self._newest(deltas_df, delta_dirs).unionByName(unchanged_df)

    def rows_for(self, keys_df: DataFrame, version: int | None = None) -> DataFrame:
        """Like ``read``, but only for rows whose first key is in ``keys_df``. Filters before merging versions."""
        version_dirs = self._folders(version)
        scanned_df = self._scan(version_dirs)
        return self._newest(
            (
                filter_by_keys(scanned_df, keys_df, self.keys[0])
                if version_dirs
                else scanned_df
            ),
            version_dirs,
        )

    def changed_since(self, version: int) -> DataFrame:
        """Return the current rows for keys written after ``version``. May include other keys after compaction."""
        version_dirs = {
            dir_version: kind
            for dir_version, kind in self._folders().items()
            if dir_version > version
        }
        return self._newest(self._scan(version_dirs), version_dirs)

    def written_in(self, version: int) -> DataFrame:
        """Return the rows written by the upsert at ``version``."""
        return self._scan({version: "update"}).select(self.schema.names)

    def _folders(self, version: int | None = None) -> dict[int, str]:
        """Return a version-to-kind mapping of the directories needed to read ``version``."""
        name_parts = [
            name.partition("=")
            for name in FileSystem(self.spark, self.path).names_in(self.path)
        ]
        version_dirs: dict[int, str] = {}
        for kind in _VERSION_KINDS:
            versions = sorted(
                int(dir_version)
                for dir_kind, _, dir_version in name_parts
                if dir_kind == kind
            )
            eligible = [
                v
                for v in versions
                if v > max(version_dirs, default=-1)
                and (version is None or v <= version)
            ]
            version_dirs |= dict.fromkeys(
                eligible if kind == "update" else eligible[-1:], kind
            )
        return version_dirs

    @staticmethod
    def _split(version_dirs: dict[int, str]) -> tuple[dict[int, str], dict[int, str]]:
        snapshot_dirs = {
            version: kind
            for version, kind in version_dirs.items()
            if kind == "snapshot"
        }
        return snapshot_dirs, {
            version: kind
            for version, kind in version_dirs.items()
            if version not in snapshot_dirs
        }

    def _scan(self, version_dirs: dict[int, str]) -> DataFrame:
        """Read and union ``version_dirs``, tagging each row with its directory's ``_version``."""
        if not version_dirs:
            null_cols = [
                lit(None).cast(field.dataType).alias(field.name)
                for field in self.schema
            ]
            return (
                self.spark.range(0)
                .select(*null_cols, lit(0).alias("_version"))
                .filter(lit(False))
            )
        version_dfs = [
            read_parquet(
                self.spark, join(self.path, f"{kind}={v}"), self.schema
            ).withColumn("_version", lit(v))
            for v, kind in version_dirs.items()
        ]
        return reduce(DataFrame.unionByName, version_dfs)

    def _newest(self, df: DataFrame, version_dirs: dict[int, str]) -> DataFrame:
        if len(version_dirs) > 1:
            version_rank = rank().over(
                Window.partitionBy(*self.keys).orderBy(desc("_version"))
            )
            df = df.withColumn("_age", version_rank).filter(col("_age") == 1)
        return df.select(self.schema.names)
