"""The bronze layer: raw exports as JSON Lines files."""

from functools import lru_cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    ltrim,
    replace,
    url_decode,
    when,
)
from pyspark.sql.types import StructType

from reviewlake.functions import pushdown_barrier
from reviewlake.functions.json_text import parse_object
from reviewlake.schemas import STRING, make_schema
from reviewlake.sizing import repartition_small_scan
from reviewlake.sources.filesystem import FileSystem, join
from reviewlake.sources.folders import write_gold, write_split_by_value

LINES_BY_FILE = make_schema(raw_line=STRING, file_name=STRING)

_BYTE_ORDER_MARK = "\ufeff"


def write_lines(lines_df: DataFrame, path: str) -> None:
    """Write archived lines (``file_name``, ``raw_line``) to a bronze directory, partitioned by file name.

    Each export file becomes a ``file_name=<name>`` partition of JSON Lines part files, so that a large export
    can be written and read in parallel.
    """
    write_gold(lines_df.select(LINES_BY_FILE.names), path, "text", ["file_name"])


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read ``raw_line`` and ``file_name`` from a bronze directory of plain files or ``write_lines`` output."""
    if FileSystem(spark, path).has_match(join(path, "file_name=*")):
        return strip_bom(
            spark.read.schema(LINES_BY_FILE).text(path).fillna({"file_name": ""})
        )
    file_name = url_decode(replace("_metadata.file_name", lit("+"), lit("%2B")))
    return strip_bom(
        spark.read.text(path).select(
            col("value").alias("raw_line"), file_name.alias("file_name")
        )
    )


def strip_bom(lines_df: DataFrame) -> DataFrame:
    """Strip leading byte order marks (BOMs) from every ``raw_line``.

    Spark only strips a BOM at the start of a file. Concatenating or splitting files changes which lines come
    first, so every line is stripped for consistency.
    """
    line = col("raw_line")
    stripped_line = when(
        line.startswith(_BYTE_ORDER_MARK), ltrim(line, lit(_BYTE_ORDER_MARK))
    )
    return lines_df.withColumn("raw_line", stripped_line.otherwise(line))


def is_blank_line(col_name: str) -> Column:
    """Return true for lines that are empty or contain only spaces and tabs."""
    return col(col_name).rlike(r"^[ \t]*+\z")


def parse_lines(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse ``raw_line`` into the fields of ``schema`` plus ``malformed_line``. Supports batch and streaming input.

    Blank lines are dropped. If a line is not exactly one JSON object matching the schema, all fields are null,
    even if a prefix is valid, and the raw text is kept in ``malformed_line``.
    """
    passthrough_cols = [name for name in lines_df.columns if name != "raw_line"]
    return (
        lines_df.filter(~is_blank_line("raw_line"))
        .withColumn("parsed", _parse_line_expr(schema))
        .select(
            "parsed.*",
            when(col("parsed").isNull(), col("raw_line")).alias("malformed_line"),
            *passthrough_cols
        )
    )


def filter_well_formed(parsed_df: DataFrame) -> DataFrame:
    """Keep the rows that ``parse_lines`` parsed successfully and drop the ``malformed_line`` column."""
    return parsed_df.filter(col("malformed_line").isNull()).drop("malformed_line")


def read_json(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read JSON Lines files, keeping corrupt records in the ``malformed_line`` column.

    If ``schema`` is omitted, it is inferred in an extra pass and all primitives are read as strings.
    """
    if schema is None:
        inferred_df = spark.read.json(
            path,
            primitivesAsString=True,
            mode="DROPMALFORMED",
            recursiveFileLookup=True,
        )
        schema = inferred_df.schema
    return parse_lines(
        repartition_small_scan(read_lines(spark, path)).select("raw_line"), schema
    )


def bronze_to_silver(
    spark: SparkSession, source_path: str, target_path: str, schema: StructType
) -> DataFrame:
    """Overwrite ``target_path`` with the well-formed records of ``source_path`` as Parquet, without cleaning them.

    Each row records its export file in ``source_file``. Returns the total, blank, malformed and loaded line counts
    per ``file_name``. The source is scanned once, and the counts are computed from the written output.
    """
    lines_df = repartition_small_scan(read_lines(spark, source_path)).withColumn(
        "parsed", _parse_line_expr(schema)
    )
    outcome = when(col("parsed").isNotNull(), "loaded").when(
        is_blank_line("raw_line"), "blank"
    )
    lines_df = lines_df.withColumns(
        {"source_file": col("file_name"), "_outcome": outcome.otherwise("malformed")}
    )
    records_df = lines_df.select("parsed.*", "source_file", "_outcome")
    blank_count, malformed_count, loaded_count = (
        count_if(col("_outcome") == status)
        for status in ("blank", "malformed", "loaded")
    )
    return (
        write_split_by_value(records_df, target_path, "_outcome", "loaded")
        .groupBy(col("source_file").alias("file_name"))
        .agg(
            count("*").alias("total_lines"),
            blank_count.alias("blank_lines"),
            malformed_count.alias("malformed_lines"),
            loaded_count.alias("loaded_rows"),
        )
    )


@lru_cache
def _parse_line_expr(schema: StructType) -> Column:
    """Build the parse expression. Cached because it is large, slow to build and not tied to a session or table."""
    return pushdown_barrier(parse_object(col("raw_line"), schema))
