"""Managed catalog tables for SQL users."""

import uuid
from collections.abc import Mapping
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from reviewlake.sources.filesystem import FileSystem, join
from reviewlake.sources.folders import read_gold, retire, write_options


def create_database(spark: SparkSession, name: str, location: str) -> None:
    """Create a database, if it does not exist, that stores its managed tables under ``location``."""
    uri = FileSystem(spark, location).absolute(location)
    spark.sql(
        "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name) LOCATION :folder",
        {"name": name, "folder": uri},
    )


def publish_dataframe(df: DataFrame, name: str, fmt: str = "parquet") -> None:
    """Write ``df`` to the managed table ``name``, replacing any existing table.

    The data is written to a staging table first, and the existing table is dropped only after the staging table has
    been renamed into place, so a failure leaves the existing table available.
    """
    spark = df.sparkSession
    database, _, table = name.lower().rpartition(".")
    database = database or spark.catalog.currentDatabase()
    target_table = f"{database}.{table}"
    suffix = uuid.uuid4().hex[:8]
    staging_table = f"{target_table}_incoming_{suffix}"
    backup_table = f"{target_table}_outgoing_{suffix}"

    df.write.saveAsTable(staging_table, format=fmt, **write_options(spark, fmt))
    if target_exists := spark.catalog.tableExists(target_table):
        _rename_table(spark, target_table, backup_table)
    try:
        # A lost or reset catalog leaves orphaned table directories, which Spark refuses to reuse.
        retire(
            spark, join(unquote(spark.catalog.getDatabase(database).locationUri), table)
        )
        _rename_table(spark, staging_table, target_table)
    except Exception:
        if target_exists:
            _rename_table(spark, backup_table, target_table)
        raise
    spark.sql("DROP TABLE IF EXISTS IDENTIFIER(:name)", {"name": backup_table})
    _require_table_exists(spark, target_table)


def register_external_table(
    spark: SparkSession, path: str, name: str, fmt: str = "parquet"
) -> None:
    """Register a dataset as an external table, unless a managed table with that name already exists."""
    if (
        spark.catalog.tableExists(name)
        and spark.catalog.getTable(name).tableType == "MANAGED"
    ):
        return
    spark.sql("DROP TABLE IF EXISTS IDENTIFIER(:name)", {"name": name})
    spark.catalog.createTable(name, FileSystem(spark, path).absolute(path), fmt)
    _require_table_exists(spark, name)


def publish_table(
    spark: SparkSession, path: str, name: str, fmt: str = "parquet"
) -> None:
    """Publish a copy of a gold dataset as a managed table. Dropping the table leaves the dataset intact."""
    publish_dataframe(read_gold(spark, path, fmt), name, fmt)


def query_table(
    spark: SparkSession, sql: str, parameters: Mapping[str, object] | None = None
) -> DataFrame:
    """Run SQL over published tables. ``:name`` markers take their values from ``parameters``."""
    return spark.sql(sql, dict(parameters or {}))


def _rename_table(spark: SparkSession, old: str, new: str) -> None:
    spark.sql(
        "ALTER TABLE IDENTIFIER(:old) RENAME TO IDENTIFIER(:new)",
        {"old": old, "new": new},
    )


def _require_table_exists(spark: SparkSession, name: str) -> None:
    if not spark.catalog.tableExists(name):
        raise RuntimeError(f"The catalog does not list {name} after it was added")
