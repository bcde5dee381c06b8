"""Read and write WARC web archives (ISO 28500) as one row per record, with a text ``header`` and binary ``block``."""

import re
import string
import zlib
from collections.abc import Iterable, Iterator, Mapping
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    get,
    instr,
    length,
    lit,
    lpad,
    monotonically_increasing_id,
    regexp_extract_all,
    regexp_replace,
    sha1,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    translate,
)

from reviewlake.functions import ColumnOrName, as_column
from reviewlake.llm.batches import BLOCK_BYTES, configure_workers
from reviewlake.sources.filesystem import FileSystem, join

WARC_VERSION = "WARC/1.1"

# Terminates both the header and the block of a record.
_DOUBLE_CRLF = b"\r\n\r\n"
_HEADER_END_PATTERN = re.compile(_DOUBLE_CRLF)
_RECORD_START_PATTERN = re.compile(rb"WARC/\d+\.\d+\r\n")
_CONTENT_LENGTH_PATTERN = re.compile(rb"(?im)^Content-Length:[ \t]*(\d{1,18})\s*$")

# Files are split into chunks on this delimiter. It cannot overlap itself, so every task finds the same boundaries.
_CHUNK_DELIMITER = b"WARC/"

# A row cannot hold more than this, so the parser does not try to buffer a record with a larger Content-Length.
_MAX_BLOCK_BYTES = 2**31 - 1

# The base32 alphabets used by Spark's conv() and by RFC 4648.
_SPARK_BASE32_DIGITS = string.digits + string.ascii_uppercase[:22]
_BASE32_DIGITS = string.ascii_uppercase + "234567"

_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "header": pa.string(),
        "block": pa.binary(),
        "damage": pa.string(),
    }
)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the archives at ``path`` as one row per record, with ``file``, ``header``, ``block`` and ``damage``.

    Each file is streamed through a single task. ``*.gz`` files may be compressed as a whole or per record, and are
    read without a shuffle. Spark splits all other files, and since a block may contain nested records, their splits
    are shuffled back into order. Truncated records, records with an incorrect Content-Length and data between records
    are returned as rows with the error in ``damage``.
    """
    configure_workers(spark)
    gzip_chunks, splittable_chunks = (
        _read_chunks(spark, path, glob_pattern)
        for glob_pattern in ("*.gz", "{*[!z],*[!g]z,*[!.]gz}")
    )
    chunks = gzip_chunks.union(
        splittable_chunks.repartition("file").sortWithinPartitions(
            "file", "part", "number"
        )
    )
    return chunks.select("file", "chunk").mapInArrow(
        _parse_batches, "file string, header string, block binary, damage string"
    )


def write_warc(records: DataFrame, path: str, compress: bool = True) -> None:
    """Write each partition, in row order, as one ``*.warc.gz`` or ``*.warc`` file in the new directory ``path``.

    Each record is compressed as a separate gzip member, as the standard recommends, so an index can point to its
    offset. Null blocks are written as empty, and rows with a null header are skipped. The output is complete once the
    ``_SUCCESS`` marker exists.
    """
    fs = FileSystem(records.sparkSession, path)
    staging_dir = join(path, "_staging")
    if fs.exists(path):
        raise FileExistsError(path)
    record = concat(
        col("header").cast("binary"), lit(_DOUBLE_CRLF), coalesce("block", lit(b""))
    )
    line_sep = _DOUBLE_CRLF.decode()
    extension = ".warc"
    if compress:
        configure_workers(records.sparkSession)
        record = arrow_udf(_to_unterminated_gzip_members, "binary")(record)
        line_sep = "\0"
        extension = ".warc.gz"
    output_df = records.filter(col("header").isNotNull()).select(record.cast("string"))
    output_df.write.text(staging_dir, compression="none", lineSep=line_sep)
    for name in sorted(fs.names_in(staging_dir), key=lambda name: name == "_SUCCESS"):
        fs.move(join(staging_dir, name), join(path, name.replace(".txt", extension)))


def build_header(fields: Mapping[str, Column], block: ColumnOrName) -> Column:
    """Build a header from ``fields`` and the block's length, omitting nulls and replacing line breaks with spaces."""
    fields = {**fields, "Content-Length": length(block)}
    lines = [
        concat(lit(f"{name}: "), regexp_replace(value, "[\r\n]", " "))
        for name, value in fields.items()
    ]
    return concat_ws("\r\n", lit(WARC_VERSION), *lines)


def get_header_field(header: ColumnOrName, name: str) -> Column:
    """Return the first value of a header field, matching ``name`` case-insensitively, or null if missing or empty."""
    pattern = rf"(?i)\n\Q{name}\E:(?:[ \t]|\r?\n[ \t])*+([^\r\n]*\S)"
    return get(regexp_extract_all(header, lit(pattern)), 0)


def parse_header_fields(header: ColumnOrName) -> Column:
    """Parse the fields after a header's first line into ``name``/``value`` structs, keeping order and duplicates."""
    lines = regexp_extract_all(
        regexp_replace(header, r"\r?\n[ \t]+", " "), lit(r"\n([^\r\n:]+:[^\r\n]*)")
    )

    def parse_field(line: Column) -> Column:
        value = btrim(substr(line, instr(line, ":") + 1), lit(" \t"))
        return struct(substring_index(line, ":", 1).alias("name"), value.alias("value"))

    return transform(lines, parse_field)


def sha1_digest(content: ColumnOrName) -> Column:
    """Return the SHA-1 digest in the conventional WARC format: ``sha1:`` followed by 32 base32 characters."""

    def format_digest(hex_digest: Column) -> Column:
        groups = [
            lpad(conv(substring(hex_digest, start, 10), 16, 32), 8, "0")
            for start in range(1, 40, 10)
        ]
        return concat(
            lit("sha1:"),
            translate(concat(*groups), _SPARK_BASE32_DIGITS, _BASE32_DIGITS),
        )

    return transform(array(sha1(as_column(content))), format_digest)[0]


def record_id(*parts: Column) -> Column:
    """Build a deterministic, name-based UUID from ``parts``, so that retried tasks produce the same record ids."""
    hex_digest = sha1(concat_ws("\n", *parts))
    return regexp_replace(
        hex_digest,
        r"^(.{8})(.{4}).(.{3}).(.{3})(.{12}).*",
        "<urn:uuid:$1-$2-5$3-8$4-$5>",
    )


def _to_unterminated_gzip_members(records: pa.Array) -> pa.Array:
    """Gzip each record and strip the trailing zero byte, which the text writer adds back as the line separator.

    A gzip member ends with the most significant byte of its uncompressed size. If that byte is nonzero (from 16 MB
    on), an empty member is appended so that the output still ends in zero.
    """
    members = (
        _gzip_compress(record + _DOUBLE_CRLF)
        for record in records.fill_null(b"").to_pylist()
    )
    return pa.array(
        [
            (member + _gzip_compress(b"") if member[-1] else member)[:-1]
            for member in members
        ],
        pa.binary(),
    )


def _gzip_compress(content: bytes) -> bytes:
    return zlib.compress(content, zlib.Z_BEST_SPEED, zlib.MAX_WBITS | 16)


def _read_chunks(spark: SparkSession, path: str, glob_pattern: str) -> DataFrame:
    return spark.read.text(
        path, lineSep=_CHUNK_DELIMITER.decode(), pathGlobFilter=glob_pattern
    ).select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("part"),
        monotonically_increasing_id().alias("number"),
        col("value").cast("binary").alias("chunk"),
    )


def _parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    chunks = chain.from_iterable(
        zip(*(column.to_pylist() for column in batch.columns)) for batch in batches
    )
    rows, buffered_bytes = [], 0
    for file, file_chunks in groupby(chunks, itemgetter(0)):
        for header, block, error in _iter_records(map(itemgetter(1), file_chunks)):
            rows.append(
                (file, header and header.decode(errors="replace"), block, error)
            )
            buffered_bytes += len(header or b"") + len(block)
            if buffered_bytes >= BLOCK_BYTES:
                yield pa.record_batch(list(zip(*rows, strict=True)), _RECORD_SCHEMA)
                rows, buffered_bytes = [], 0
    if rows:
        yield pa.record_batch(list(zip(*rows, strict=True)), _RECORD_SCHEMA)


def _iter_records(
    chunks: Iterable[bytes],
) -> Iterator[tuple[bytes | None, bytes, str | None]]:
    """Yield the records of one file. Blocks are delimited by Content-Length because they can hold arbitrary bytes."""
    chunks = iter(chunks)
    buffer = bytearray(next(chunks))

    def fill_buffer(size: int) -> bool:
        while len(buffer) < size and (chunk := next(chunks, None)) is not None:
            buffer.extend(_CHUNK_DELIMITER + chunk)
        return len(buffer) >= size

    def consume(size: int) -> bytes:
        data = bytes(buffer[:size])
        del buffer[:size]
        return data

    def consume_until(pattern: re.Pattern) -> bytes:
        search_offset = 0
        while not (match := pattern.search(buffer, search_offset)):
            search_offset = len(buffer)
            if not fill_buffer(search_offset + 1):
                return consume(search_offset)
        return consume(match.start())

    while fill_buffer(1):
        if non_record_bytes := consume_until(_RECORD_START_PATTERN):
            if non_record_bytes.strip():
                yield None, non_record_bytes, "not a record"
            continue
        header = consume_until(_HEADER_END_PATTERN)
        consume(len(_DOUBLE_CRLF))
        length_match = _CONTENT_LENGTH_PATTERN.search(header)
        if length_match and (size := int(length_match[1])) <= _MAX_BLOCK_BYTES:
            fill_buffer(size + len(_DOUBLE_CRLF))
            if len(buffer) >= size and _DOUBLE_CRLF.startswith(
                buffer[size : size + len(_DOUBLE_CRLF)]
            ):
                yield header, consume(size), None
                consume(len(_DOUBLE_CRLF))
                continue
        yield header, consume_until(_RECORD_START_PATTERN).removesuffix(
            _DOUBLE_CRLF
        ), "wrong length"
