"""Document scoring with an unpruned n-gram language model trained on the corpus itself.

The full model is too large for one machine, so it is never assembled. Documents are stored in blocks of a few
megabytes. Each block sends its distinct n-grams with their counts in its training texts and receives the corpus-wide
totals (see ``key_totals``). It then builds and traverses only the part of the backoff automaton that its texts reach.

N-grams are shuffled as 63-bit hashes. With n distinct n-grams, a given one collides with probability n / 2**63.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    struct,
)
from pyspark.sql.types import StructType

from reviewlake.functions import ColumnOrName, as_column
from reviewlake.llm.automaton import START, NGramAutomaton, NGrams
from reviewlake.llm.batches import (
    BLOCK_BYTES,
    iter_block_slices,
    configure_workers,
    sanitize_text,
)
from reviewlake.llm.key_totals import (
    FAN_OUT,
    REQUEST_SCHEMA,
    ShuffleHop,
    plan_hops,
    decode_totals,
    compute_replies,
)
from reviewlake.scratch import materialize

_SCORE_SCHEMA = "n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"


def score_with_ngrams(
    docs: DataFrame,
    is_training: ColumnOrName,
    text: str = "text",
    keep: Sequence[ColumnOrName] = ("doc_id",),
    order: int = 2,
    smoothing: float = 60.0,
    block_bytes: int = BLOCK_BYTES,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Return the ``keep`` columns and full-text scores of every row, under a model fit on the ``is_training`` rows.

    Texts are split on ASCII whitespace, with A to Z lowercased and an end token appended. Of a text's ``n_tokens``,
    ``n_known`` occur among the ``train_tokens``. ``score`` is its log10 probability under the ``NGramAutomaton``, and
    ``base_score`` is its unigram log10 probability, from the automaton's root alone. A null or empty text has only
    the end token. A null ``is_training`` is treated as false, and all scores are 0 if there are no training rows.
    Duplicate rows are preserved and counted separately. ``keep`` columns with the output names are overwritten. Texts
    may be of any length, and empty input yields empty output. ``block_bytes`` and ``fan_out`` do not affect results.
    """
    if order < 1 or smoothing <= 0 or fan_out < 2:
        raise ValueError(
            "The order and the smoothing must be positive, and the fan-out at least 2"
        )
    configure_workers(docs.sparkSession)
    training_flag = coalesce(as_column(is_training), lit(False))
    input_df = docs.select(
        struct(*keep).alias("kept"),
        training_flag.alias("training"),
        sanitize_text(text).alias("text"),
    )
    blocks_df = input_df.mapInArrow(
        lambda batches: _serialize_blocks(batches, block_bytes), "rows binary"
    )
    blocks_df = materialize(
        blocks_df.withColumn("block", monotonically_increasing_id())
    )
    first_hop, *remaining_hops = plan_hops(blocks_df.count(), fan_out)

    requests_df = blocks_df.mapInArrow(
        lambda batches: _build_count_requests(batches, order, first_hop), REQUEST_SCHEMA
    )
    replies_df = materialize(compute_replies(requests_df, remaining_hops))
    train_tokens, vocab_size = (
        total or 0
        for total in replies_df.agg(F.sum("odd_total"), F.sum("odd_keys")).first()
    )

    def score_block(block: pa.Table, block_replies: pa.Table) -> pa.Table:
        passthrough, ngrams = _deserialize_block(block["rows"][0], order)
        counts = np.empty(len(ngrams.keys), np.int64)
        counts[np.argsort(ngrams.keys)] = decode_totals(block_replies)
        log_probs = NGramAutomaton(
            ngrams, counts, train_tokens + vocab_size + 1, smoothing
        ).traverse(ngrams.tokens)
        is_token = ngrams.tokens != START
        unigram_counts = counts[ngrams.tokens]

        def sum_per_text(values: np.ndarray) -> np.ndarray:
            return np.add.reduceat(values * is_token, ngrams.starts)

        return pa.table(
            {
                "kept": passthrough,
                "n_tokens": sum_per_text(np.int64(1)),
                "n_known": sum_per_text(np.sign(unigram_counts)),
                "train_tokens": np.full(len(passthrough), train_tokens),
                "base_score": sum_per_text(
                    np.log10((unigram_counts + 1) / (train_tokens + vocab_size + 1))
                ),
                "score": sum_per_text(log_probs),
            }
        )

    score_schema = StructType.fromDDL(_SCORE_SCHEMA)
    cogrouped = blocks_df.groupBy("block").cogroup(replies_df.groupBy("sender"))
    scored_df = cogrouped.applyInArrow(
        score_block, StructType([input_df.schema["kept"], *score_schema])
    )
    passthrough_cols = [
        name
        for name in input_df.schema["kept"].dataType.names
        if name.lower() not in score_schema.names
    ]
    return scored_df.select(
        *[col("kept")[name].alias(name) for name in passthrough_cols],
        *score_schema.names
    )


def _serialize_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    for batch in batches:
        for block_slice in iter_block_slices(
            pc.binary_length(batch["text"]).to_numpy(), block_bytes
        ):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
                writer.write_batch(batch[block_slice])
            yield pa.record_batch({"rows": [sink.getvalue().to_pybytes()]})


def _deserialize_block(payload: pa.BinaryScalar, order: int) -> tuple[pa.Array, NGrams]:
    batch = pa.ipc.open_stream(
        payload.as_py(), options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_next_batch()
    return batch["kept"], NGrams.of(
        batch["text"], batch["training"].to_numpy(zero_copy_only=False), order
    )


def _build_count_requests(
    batches: Iterator[pa.RecordBatch], order: int, hop: ShuffleHop
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block_id, payload in zip(
            batch["block"].to_pylist(), batch["rows"], strict=True
        ):
            _, ngrams = _deserialize_block(payload, order)
            sort_indices = np.argsort(ngrams.keys)
            yield hop.requests(
                block_id, ngrams.keys[sort_indices], ngrams.uses[sort_indices]
            )
