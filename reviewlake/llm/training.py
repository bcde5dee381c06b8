"""Bounded stratified sampling and distributed aggregation helpers for fitting classifiers."""

from collections import Counter
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, crc32, create_map, lit, xxhash64

from reviewlake.functions import ColumnOrName, as_column
from reviewlake.llm.batches import configure_workers
from reviewlake.operators.ranking import top_per_group
from reviewlake.scratch import materialize

MAX_LABELS = 1000

# Each training task returns one matrix, so this bounds the data collected to the driver.
_FIT_TASKS = 8
_FIT_BLOCK_ROWS = 128

# Rows sampled per row requested, to allow for sampling variance and duplicates.
_OVERSAMPLING_FACTOR = 2


def assign_fold(key: ColumnOrName, num_folds: int) -> Column:
    """Return a deterministic fold index: the CRC-32 of the key as a string, modulo ``num_folds``. Null if the key is."""
    return crc32(as_column(key).cast("string").cast("binary")) % num_folds


def sample_per_label(
    df: DataFrame, key: str, rows_per_label: int, is_eligible: Column | bool = True
) -> DataFrame:
    """Return a materialized sample of up to ``rows_per_label`` distinct ``key`` values for each non-null ``label``.

    Among the rows matching ``is_eligible``, the keys with the smallest hashes are selected and ranked in ``place``, so
    the result is independent of row order, partitioning and duplicates. A hash threshold derived from the label counts
    filters out nearly all other rows before the shuffle. If too few remain because most rows of a label are duplicates
    or ineligible, the threshold is raised and sampling is retried.
    """
    df = df.select(key, "label").filter(col("label").isNotNull())
    target_rows = _OVERSAMPLING_FACTOR * rows_per_label
    uniform_hash = xxhash64(key) / 2.0**64 + 0.5
    fractions = {
        label: target_rows / count for label, count in count_labels(df).items()
    }
    while True:
        threshold = (
            create_map(*map(lit, chain(*fractions.items())))[col("label")]
            if fractions
            else lit(0.0)
        )
        candidates_df = df.filter((uniform_hash <= threshold) & is_eligible).distinct()
        sample_df = materialize_sample(
            top_per_group(candidates_df, ["label"], [uniform_hash, key], rows_per_label)
        )
        sample_counts = count_labels(sample_df)
        labels_to_retry = [
            label
            for label, fraction in fractions.items()
            if fraction < 1 and sample_counts[label] < rows_per_label
        ]
        if not labels_to_retry:
            return sample_df
        for label in labels_to_retry:
            fractions[label] *= target_rows / max(sample_counts[label], 1)


def count_labels(df: DataFrame) -> Counter:
    """Count rows per ``label``, reading only that column. Raise ``ValueError`` for more than ``MAX_LABELS`` labels."""
    counts = df.groupBy("label").count().take(MAX_LABELS + 1)
    if len(counts) > MAX_LABELS:
        raise ValueError(f"More than {MAX_LABELS} different labels")
    return Counter(dict(counts))


def materialize_sample(sample_df: DataFrame) -> DataFrame:
    """Repartition the sample evenly and materialize it for reuse across training passes."""
    return materialize(sample_df.repartition(_FIT_TASKS))


def sum_over_blocks(
    sample_df: DataFrame,
    block_fn: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Apply ``block_fn`` to small blocks of a materialized sample and sum the resulting arrays of the given shape."""
    configure_workers(sample_df.sparkSession)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            for start in range(0, len(batch), _FIT_BLOCK_ROWS):
                total += block_fn(batch.slice(start, _FIT_BLOCK_ROWS))
        yield pa.record_batch({"total": [total.tobytes()]})

    partial_sums = (
        sample_df.coalesce(_FIT_TASKS)
        .mapInArrow(sum_partition, "total binary")
        .collect()
    )
    return sum(
        (np.frombuffer(row.total).reshape(shape) for row in partial_sums),
        np.zeros(shape),
    )
