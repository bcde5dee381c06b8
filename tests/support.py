"""Helpers for building small tables and comparing results."""

import math
import os
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import assert_true, spark_partition_id
from pyspark.sql.types import StructType
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from reviewlake.operators.skew import ROWS_PER_SPLIT_SETTING
from reviewlake.session import settings
from reviewlake.sql_files import expand_sql

TABLES = (
    "reviews",
    "books",
    "authors",
    "review_changes",
    "bronze_reviews",
    "bronze_books",
    "bronze_authors",
)

_SPARK_TYPES = {"varchar": "string", "integer": "int"}

# Force large-data code paths on tiny tables: disable auto-broadcast and treat keys with a few rows as skewed.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    ROWS_PER_SPLIT_SETTING: 4,
}


def data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            f"Set TEST_DATA_DIR to the folder that holds the sample tables in {scale}"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def table(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame via Arrow, which avoids Python workers."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def make_arrow_table(rows: Iterable[tuple], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(schema),
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan. After ``df.collect()``, this is the final AQE plan."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def count_scanned_rows(df: DataFrame) -> int:
    """Count the rows output by the file scans of ``df``, after pruning and data skipping."""
    with settings(df.sparkSession, {"spark.sql.adaptive.enabled": False}):
        df.collect()
    scans = df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        scans.apply(index).metrics().apply("numOutputRows").value()
        for index in range(scans.size())
    )


def sum_shuffle_metric(df: DataFrame, metric: str = "shuffleBytesWritten") -> int:
    """Execute ``df`` and sum ``metric`` across all of its shuffles."""
    with settings(df.sparkSession, {"spark.sql.adaptive.enabled": False}):
        df = df.select("*")
        df.collect()
    nodes = [df._jdf.queryExecution().executedPlan()]
    total = 0
    while nodes:
        node = nodes.pop()
        nodes += [
            node.children().apply(index) for index in range(node.children().size())
        ]
        if node.metrics().contains(metric):
            total += node.metrics().apply(metric).value()
    return total


@contextmanager
def shuffles_of_writes(metric: str = "shuffleBytesWritten") -> Iterator[list[int]]:
    """Record ``sum_shuffle_metric`` for each DataFrame written inside the ``with`` block."""
    totals = []
    original_write = ClassicDataFrame.write.fget

    def instrumented_write(df: DataFrame):
        totals.append(sum_shuffle_metric(df, metric))
        return original_write(df)

    with patch.object(ClassicDataFrame, "write", property(instrumented_write)):
        yield totals


def list_data_files(folder: str | Path) -> set[str]:
    """Return the relative paths of the part files under ``folder``. Spark never reuses a part file name."""
    return {str(path.relative_to(folder)) for path in Path(folder).rglob("part-*")}


def read_file_contents(folder: str | Path) -> dict[str, bytes]:
    """Return the contents of every file under ``folder``, keyed by relative path."""
    return {
        str(path.relative_to(folder)): path.read_bytes()
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


def make_failing_df(df: DataFrame) -> DataFrame:
    """Return a copy of ``df`` that raises an error when any row is evaluated."""
    return df.repartition(2).where(
        assert_true(spark_partition_id() < 0, "made to fail").isNull()
    )


def run_sql(statement: str, folder: str) -> duckdb.DuckDBPyRelation:
    """Run a statement in DuckDB on the tables in ``folder``, expanding references to the library's SQL files."""
    connection = duckdb.connect()
    for name in TABLES:
        path = Path(folder, f"{name}.parquet")
        if path.exists():
            connection.read_parquet(
                f"{path}/*.parquet" if path.is_dir() else str(path)
            ).create_view(name)
    return connection.sql(expand_sql(statement))


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples, with timestamps in UTC regardless of the system or session time zone."""
    columns = [
        [_to_naive_utc(value) for value in column.to_pylist()]
        for column in df.toArrow().columns
    ]
    return list(zip(*columns, strict=True))


def assert_rows(
    actual: DataFrame | Iterable[tuple],
    expected: DataFrame | Iterable[tuple],
    tolerance=1e-9,
) -> None:
    """Assert that both inputs contain the same rows, ignoring order but counting duplicates."""
    actual_rows, expected_rows = (
        sorted(
            collect_rows(rows) if isinstance(rows, DataFrame) else map(tuple, rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for left, right in zip(actual_rows, expected_rows, strict=False):
        assert len(left) == len(right) and all(
            _is_close(a, b, tolerance) for a, b in zip(left, right, strict=True)
        ), f"found {left}, expected {right} ({len(actual_rows)} and {len(expected_rows)} rows)"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(df: DataFrame, name: str, folder: str) -> None:
    """Assert that ``df`` has the same columns, types and rows as the SQL definition ``name``."""
    expected = run_sql(f"SELECT * FROM ${{{name}}}", folder)
    types = [
        _SPARK_TYPES.get(str(dtype).lower(), str(dtype).lower())
        for dtype in expected.types
    ]
    assert df.dtypes == list(zip(expected.columns, types, strict=True)), (
        df.dtypes,
        expected.columns,
        types,
    )
    assert_rows(df, expected.fetchall())


def _to_naive_utc(value):
    return (
        value.astimezone(UTC).replace(tzinfo=None)
        if isinstance(value, datetime)
        else value
    )


def _sort_key(row: tuple) -> tuple:
    non_float_keys = [
        (value is None, repr(value)) for value in row if not isinstance(value, float)
    ]
    return non_float_keys, [value for value in row if isinstance(value, float)]


def _is_close(left, right, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
    return left == right
