"""Helpers for running vectorized Arrow and NumPy code over DataFrame rows in blocks of bounded size."""

import os
import uuid
from collections.abc import Callable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

from reviewlake.functions import ColumnOrName, as_column, pushdown_barrier

BLOCK_BYTES = 8 * 2**20

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_workers(spark: SparkSession) -> None:
    """Add this package to the workers' PYTHONPATH and, unless already set, disable tokenizer threads and cap Arrow batch size."""
    environment = spark.sparkContext.environment
    paths = [
        *environment.get("PYTHONPATH", "").split(os.pathsep),
        str(Path(__file__).resolve().parents[2]),
    ]
    environment["PYTHONPATH"] = os.pathsep.join(dict.fromkeys(filter(None, paths)))
    environment.setdefault("TOKENIZERS_PARALLELISM", "false")
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, BLOCK_BYTES)


def sanitize_text(text: ColumnOrName) -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD. All operators read text this way."""
    return coalesce(make_valid_utf8(as_column(text).cast("string")), lit(""))


def iter_block_slices(
    sizes: np.ndarray, block_bytes: int = BLOCK_BYTES, block_rows: int = 2**16
) -> Iterator[slice]:
    """Yield slices of at most ``block_rows`` rows that total less than ``block_bytes``, excluding their last row."""
    block_ids = (np.cumsum(sizes) - sizes) // block_bytes + np.arange(
        len(sizes)
    ) // block_rows
    starts = np.flatnonzero(np.diff(block_ids, prepend=-1)).tolist()
    return (slice(start, stop) for start, stop in pairwise([*starts, len(sizes)]))


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array],
    text: ColumnOrName,
    result_type: str,
    block_rows: int = 2**16,
) -> Column:
    """Apply ``func`` to ``text`` as an Arrow UDF. It takes a block of complete texts and returns one value per text."""
    configure_workers(SparkSession.active())

    def apply_in_blocks(texts: pa.Array) -> pa.Array:
        blocks = iter_block_slices(
            pc.binary_length(texts).to_numpy(), block_rows=block_rows
        )
        return pa.concat_arrays([func(texts[block]) for block in blocks])

    return arrow_udf(apply_in_blocks, result_type)(sanitize_text(text))


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Evaluate an expensive ``struct`` once and add its fields as columns, replacing any columns with the same names."""
    temp_col = temp_column_name()
    df = df.withColumn(temp_col, pushdown_barrier(struct))
    return df.withColumns(
        {field: col(temp_col)[field] for field in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def temp_column_name() -> str:
    """Return a unique column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().int}"


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Return each text as UTF-8 bytes."""
    return texts.cast(pa.binary()).to_pylist()


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(np.r_[0, np.cumsum(lengths)], pa.int32()), values
    )


def concat_lists(lists: pa.ListArray, counts: np.ndarray) -> pa.ListArray:
    """Concatenate consecutive ``lists`` in groups whose sizes are given by ``counts``."""
    return pa.ListArray.from_arrays(
        lists.offsets.take(np.r_[0, np.cumsum(counts)]), lists.values
    )


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts on ASCII whitespace. Return all words in order, dictionary-encoded, and the word count per text."""
    parts = pc.ascii_split_whitespace(texts)
    is_word = pc.not_equal(pc.binary_length(parts.values), 0)
    counts = np.bincount(
        parts.value_parent_indices().filter(is_word).to_numpy(), minlength=len(texts)
    )
    return parts.values.filter(is_word).dictionary_encode(), counts
