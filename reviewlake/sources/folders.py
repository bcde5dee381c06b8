"""Reads and crash-safe overwrites for directory-based datasets.

Spark's overwrite mode clears the target directory before writing, which loses data if the write fails or reads from
that directory. This module instead commits through three sibling directories, and assumes one writer per dataset:

* ``_staging`` holds in-progress writes. Leftover files are never used.
* ``_pending`` holds completed writes. If the writer crashes here, ``recover_pending_writes`` finishes the commit.
* ``_retired`` holds the replaced data as a backup for rollback.
"""

import posixpath
import uuid
from collections.abc import Callable, Iterable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from reviewlake.sources.filesystem import FileSystem, join

# Formats whose native overwrite is already atomic and keeps history.
TRANSACTIONAL_FORMATS = ("delta",)

# Glob patterns that identify a dataset's format, in order of precedence.
_FORMAT_MARKERS = {
    "delta": "_delta_log",
    "parquet": "*.parquet",
    "orc": "*.orc",
    "avro": "*.avro",
    "json": "*.json",
}

# Subdirectory of a pending write that holds an empty marker file for each data file being replaced.
_REPLACED = "_replaced"


def read_gold(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    schema: StructType | None = None,
) -> DataFrame:
    """Read the current rows of a dataset. The schema is inferred if none is given or the format is transactional."""
    reader = spark.read.format(fmt)
    return (
        reader
        if schema is None or fmt in TRANSACTIONAL_FORMATS
        else reader.schema(schema)
    ).load(path)


def read_parquet(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read a Parquet dataset. The schema is inferred if none is given."""
    return read_gold(spark, path, "parquet", schema)


def detect_format(spark: SparkSession, path: str) -> str | None:
    """Return the format of the dataset at ``path``, which may be a glob, or None if no dataset is found."""
    fs = FileSystem(spark, path)
    return next(
        (
            fmt
            for fmt, marker in _FORMAT_MARKERS.items()
            if fs.has_match(join(path, marker))
        ),
        None,
    )


def write_options(spark: SparkSession, fmt: str) -> dict[str, str]:
    """Return the writer options for ``fmt``.

    Parquet defaults to Zstandard, like ORC, unless the session sets a codec. Text is a third smaller than with Snappy.
    """
    return (
        {"compression": spark.conf.get("spark.sql.parquet.compression.codec", "zstd")}
        if fmt == "parquet"
        else {}
    )


def write_gold(
    df: DataFrame,
    path: str,
    fmt: str = "parquet",
    partition_by: Sequence[str] = (),
    audit: Callable[[DataFrame], None] | None = None,
) -> None:
    """Overwrite a dataset. If the write fails, the existing data remains readable.

    ``audit`` runs on the new rows before they are visible to readers, and can raise to abort the commit.
    """
    if fmt in TRANSACTIONAL_FORMATS:
        if audit:
            audit(df)
        df.write.save(
            path,
            format=fmt,
            mode="overwrite",
            partitionBy=list(partition_by),
            overwriteSchema=True,
        )
        return
    staging_path = _write_staging(df, path, fmt, partition_by)
    if audit:
        audit(read_gold(df.sparkSession, staging_path, fmt, df.schema))
    _commit_overwrite(df.sparkSession, staging_path, path)


def write_split_by_value(
    df: DataFrame, path: str, column: str, value: str
) -> DataFrame:
    """Overwrite a Parquet dataset with the rows where ``column`` equals ``value``, dropping that column.

    ``value`` must not need escaping in a path. The remaining rows are written to staging in the same pass. Returns
    all rows, read back from storage.
    """
    spark = df.sparkSession
    fs = FileSystem(df.sparkSession, path)
    staging_path = _write_staging(df, path, "parquet", [column])
    partition_path = join(staging_path, f"{column}={value}")
    if not fs.exists(partition_path):
        df.drop(column).limit(0).write.parquet(partition_path)
    fs.touch(join(partition_path, "_SUCCESS"))
    _commit_overwrite(spark, partition_path, path)
    committed = read_parquet(spark, path, df.drop(column).schema).withColumn(
        column, lit(value)
    )
    return committed.unionByName(read_parquet(spark, staging_path, df.schema))


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Overwrite a Parquet dataset. If the write fails, the existing data remains readable."""
    write_gold(df, path, "parquet", partition_by)


def replace_in_place(df: DataFrame, path: str, fmt: str = "parquet") -> DataFrame:
    """Overwrite a dataset, even one that ``df`` reads from, and return a new DataFrame to use instead of ``df``."""
    write_gold(df, path, fmt)
    return read_gold(df.sparkSession, path, fmt, df.schema)


def replace_partitions(
    df: DataFrame, path: str, column: str, values: Iterable[str]
) -> None:
    """Overwrite the ``column=value`` partitions of a Parquet dataset with the rows of ``df``.

    Listed partitions with no rows in ``df`` are removed, and all other partitions are left untouched.
    Values must not need escaping in a path, and pending writes must already have been recovered.
    """
    fs = FileSystem(df.sparkSession, path)
    staging_path = _write_staging(df, path, "parquet", [column])
    for value in values:
        fs.make_folder(join(staging_path, f"{column}={value}"))
    fs.move(staging_path, _sibling_path(path, "_pending", "partitions"))
    recover_pending_writes(df.sparkSession, path)


def replace_files(
    df: DataFrame, path: str, file_names: Iterable[str], fmt: str = "parquet"
) -> None:
    """Replace the given files of an unpartitioned dataset with the rows of ``df``, leaving other files untouched.

    Pending writes must already have been recovered.
    """
    fs = FileSystem(df.sparkSession, path)
    staging_path = _write_staging(df, path, fmt, ())
    for name in file_names:
        fs.touch(join(staging_path, _REPLACED, name))
    fs.move(staging_path, _sibling_path(path, "_pending", "files"))
    recover_pending_writes(df.sparkSession, path)


def write_partition_once(
    df: DataFrame, path: str, partition: str, partition_by: Sequence[str] = ()
) -> None:
    """Atomically add the subdirectory ``partition`` to a Parquet dataset, unless a previous attempt committed it.

    ``df`` is evaluated either way, because a stateful stream commits its state only when its batch is consumed.
    """
    fs = FileSystem(df.sparkSession, path)
    if fs.exists(join(path, partition)):
        df.write.format("noop").mode("overwrite").save()
    else:
        fs.move(
            _write_staging(df, path, "parquet", partition_by), join(path, partition)
        )


def recover_pending_writes(spark: SparkSession, path: str) -> None:
    """Commit any completed writes that are still pending for a dataset."""
    fs = FileSystem(spark, path)
    for scope, swap in (
        ("whole", _swap_directory),
        ("partitions", _swap_partitions),
        ("files", _swap_files),
    ):
        if fs.exists(_sibling_path(path, "_pending", scope)):
            swap(
                fs,
                _sibling_path(path, "_pending", scope),
                path,
                _new_version_path(path, "_retired"),
            )
            spark.catalog.refreshByPath(path)


def dataset_exists(spark: SparkSession, path: str) -> bool:
    """Recover pending writes, then return whether a dataset exists at ``path``."""
    recover_pending_writes(spark, path)
    return FileSystem(spark, path).exists(path)


def retire(spark: SparkSession, path: str) -> None:
    """Move ``path``, if it exists, to ``_retired`` as a backup."""
    fs = FileSystem(spark, path)
    if fs.exists(path):
        fs.move(path, _new_version_path(path, "_retired"))


def _sibling_path(path: str, sibling_dir: str, entry: str) -> str:
    parent, name = posixpath.split(path.rstrip("/"))
    return join(parent, sibling_dir, name, entry)


def _new_version_path(path: str, sibling_dir: str) -> str:
    return _sibling_path(
        path, sibling_dir, f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
    )


def _write_staging(
    df: DataFrame, path: str, fmt: str, partition_by: Sequence[str]
) -> str:
    staging_path = _new_version_path(path, "_staging")
    df.write.save(
        staging_path,
        format=fmt,
        partitionBy=list(partition_by),
        **write_options(df.sparkSession, fmt),
    )
    return staging_path


def _commit_overwrite(spark: SparkSession, staging_path: str, path: str) -> None:
    # Commit earlier pending writes first, so they cannot be applied on top of this newer data.
    recover_pending_writes(spark, path)
    FileSystem(spark, path).move(staging_path, _sibling_path(path, "_pending", "whole"))
    recover_pending_writes(spark, path)


def _swap_directory(files: FileSystem, pending: str, target: str, retired: str) -> None:
    if not files.exists(target):
        files.move(pending, target)
        return
    files.move(target, retired)
    try:
        files.move(pending, target)
    except Exception:
        files.move(retired, target)
        raise


def _swap_partitions(
    files: FileSystem, pending: str, target: str, retired: str
) -> None:
    """Swap pending partitions into ``target``. An empty pending partition marks that partition for removal."""
    for name in files.names_in(pending):
        if "=" not in name:
            continue
        if files.names_in(join(pending, name)):
            _swap_directory(
                files, join(pending, name), join(target, name), join(retired, name)
            )
        elif files.exists(join(target, name)):
            files.move(join(target, name), join(retired, name))
    files.move(pending, _new_version_path(target, "_staging"))


def _swap_files(files: FileSystem, pending: str, target: str, retired: str) -> None:
    """Swap pending files into ``target``. Replaced files move to ``pending``, which then becomes the backup."""
    for name in files.names_in(join(pending, _REPLACED)):
        if files.exists(join(target, name)):
            files.move(join(target, name), join(pending, "rows", name))
    for name in files.names_in(pending):
        if name.startswith("part-"):
            files.move(join(pending, name), join(target, name))
    files.move(pending, retired)
