"""A k-nearest-neighbours (kNN) quality classifier over latent semantic analysis (LSA) embeddings.

The features of a text are its words, byte trigrams, character-class trigrams and the distances between repeated
words. These terms are TF-IDF weighted and projected onto the top singular vectors of a labelled sample. The sample's
embeddings are broadcast, and each document is compared with all of them in an exact, brute-force search.
"""

import string
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, broadcast, col, struct, xxhash64

from reviewlake.llm.batches import (
    apply_text_udf,
    to_utf8_bytes,
    sanitize_text,
    expand_struct,
)
from reviewlake.llm.training import (
    sample_per_label,
    materialize_sample,
    sum_over_blocks,
)
from reviewlake.operators.skew import join_aggregate
from reviewlake.scratch import materialize

# Buckets per feature family: words, byte trigrams, character-class trigrams and word repeat distances.
_FAMILY_SIZES = (2048, 2048, 512, 32)
_FAMILY_OFFSETS = np.cumsum([0, *_FAMILY_SIZES[:-1]])
_NUM_TERMS = sum(_FAMILY_SIZES)

# Character classes 1 to 7. Class 0 covers lowercase letters and all non-ASCII bytes.
_CHAR_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\r\n",
    ".,",
    "!?",
    string.punctuation,
)
_BYTE_TO_CHAR_CLASS = bytes(
    next((n for n, chars in enumerate(_CHAR_CLASSES, 1) if chr(b) in chars), 0)
    for b in range(256)
)

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_SVD_OVERSAMPLES = 16
_POWER_ITERATIONS = 2
_BLOCK_ROWS = 64
_TIE_TOLERANCE = 1e-9


@dataclass(frozen=True)
class LatentSpace:
    """A fitted LSA model: ``rarity`` holds the IDF of each term, and the columns of ``axes`` are singular vectors."""

    rarity: np.ndarray
    axes: np.ndarray

    def embed(self, texts: pa.Array) -> np.ndarray:
        """Return an L2-normalized embedding for each text, or a zero vector if the text has no terms."""
        vectors = _compute_tf_idf(texts, self.rarity) @ self.axes
        return vectors / np.maximum(
            np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12
        )


@dataclass(frozen=True)
class KnnClassifier:
    """A fitted kNN model: the L2-normalized ``vectors`` of the training texts and their ``labels`` from 0 to 1."""

    space: LatentSpace
    vectors: np.ndarray
    labels: np.ndarray

    def vote(self, texts: pa.Array, neighbours: int, sharpness: float) -> np.ndarray:
        """Return the mean label of each text's nearest neighbours, weighted by ``cosine_similarity ** sharpness``."""
        if not len(self.labels):
            return np.full(len(texts), 0.5)
        similarities = self.space.embed(texts) @ self.vectors.T
        kth = -min(neighbours, len(self.labels))
        kth_similarity = np.partition(similarities, kth, axis=1)[:, [kth]]
        text_idx, neighbour_idx = np.divmod(
            np.flatnonzero(
                similarities > np.maximum(kth_similarity - _TIE_TOLERANCE, 0)
            ),
            len(self.labels),
        )
        weights = similarities[text_idx, neighbour_idx] ** sharpness
        total_weight, positive_weight = (
            np.bincount(text_idx, w, len(texts))
            for w in (weights, weights * self.labels[neighbour_idx])
        )
        return np.divide(
            positive_weight,
            total_weight,
            out=np.zeros(len(texts)),
            where=total_weight > 0,
        ).round(6)


def fit_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    text: str = "text",
    key: str = "doc_id",
    label: str = "quality",
    rows_per_label: int = 4096,
    dimensions: int = 48,
) -> KnnClassifier:
    """Fit a classifier on at most ``rows_per_label`` texts per ``label`` (0 or 1), joining ``labels`` on ``key``.

    The limit bounds the size of the broadcasts. Labels that are null, are not 0 or 1, or match no document are
    ignored, and a label applies to every text with its key. Duplicate texts are collapsed into one example with their
    mean label before sampling, so they cannot dominate the sample. A mean of 0.5 or more counts towards the limit for
    label 1.
    """
    texts_df = docs.select(
        col(key).alias("key"), sanitize_text(text).alias("text")
    ).withColumn("hash", xxhash64("text"))
    valid_labels = labels.filter(col(label).isin(0, 1)).select(
        col(key).alias("key"), col(label).alias("label")
    )
    labelled_df = join_aggregate(
        texts_df.drop("text"), valid_labels.distinct(), ["key"]
    )
    mean_labels = materialize(
        labelled_df.groupBy("hash").agg(avg("label").alias("label"))
    )
    sampled_hashes = sample_per_label(
        mean_labels.withColumn("label", col("label") >= 0.5), "hash", rows_per_label
    )
    sampled_labels = mean_labels.join(broadcast(sampled_hashes), "hash", "left_semi")
    sample_df = materialize_sample(
        texts_df.join(broadcast(sampled_labels), "hash")
        .select("text", "label")
        .distinct()
    )
    space = _fit_latent_space(sample_df, dimensions)

    def embed_to_bytes(block: pa.Array) -> pa.Array:
        return pa.array([vector.tobytes() for vector in space.embed(block)])

    vector_col = apply_text_udf(embed_to_bytes, "text", "binary", _BLOCK_ROWS).alias(
        "vector"
    )
    rows = sorted(sample_df.select(xxhash64("text"), "label", vector_col).collect())
    vectors = np.frombuffer(b"".join(row.vector for row in rows)).reshape(
        len(rows), dimensions
    )
    return KnnClassifier(space, vectors, np.array([row.label for row in rows]))


def score_quality(
    docs: DataFrame,
    classifier: KnnClassifier,
    text: str = "text",
    neighbours: int = 7,
    sharpness: float = 8,
) -> DataFrame:
    """Add a quality ``score`` from 0 to 1 and a ``predicted`` label, which is 1 if the score is at least 0.5.

    The score depends only on the row's full text. Training texts tied with the k-th of the ``neighbours`` also vote.
    A text with no similar training text, such as a null or empty one, scores 0. If the classifier has no training
    data, every text scores 0.5. Duplicate rows are preserved, and existing ``score`` and ``predicted`` columns are
    overwritten. Texts may be of any length, and empty input returns an empty DataFrame.
    """
    broadcast_classifier = docs.sparkSession.sparkContext.broadcast(classifier)

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(broadcast_classifier.value.vote(texts, neighbours, sharpness))

    scored_df = expand_struct(
        docs,
        struct(apply_text_udf(score_batch, text, "double", _BLOCK_ROWS).alias("score")),
    )
    return scored_df.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def _fit_latent_space(sample_df: DataFrame, dimensions: int) -> LatentSpace:
    """Fit IDF weights and a truncated SVD by randomized subspace iteration (Halko, Martinsson and Tropp, 2011)."""

    def count_doc_frequencies(block: pa.RecordBatch) -> np.ndarray:
        return np.r_[len(block), np.count_nonzero(_count_terms(block["text"]), axis=0)]

    num_docs, *doc_frequencies = sum_over_blocks(
        sample_df, count_doc_frequencies, (1 + _NUM_TERMS,)
    )
    idf = 1 + np.log((1 + num_docs) / (1 + np.array(doc_frequencies)))

    def multiply_by_gram_matrix(basis: np.ndarray) -> np.ndarray:
        def multiply_block(block: pa.RecordBatch) -> np.ndarray:
            tf_idf = _compute_tf_idf(block["text"], idf)
            return tf_idf.T @ (tf_idf @ basis)

        return sum_over_blocks(sample_df, multiply_block, basis.shape)

    basis = np.random.default_rng(0).standard_normal(
        (_NUM_TERMS, dimensions + _SVD_OVERSAMPLES)
    )
    for _ in range(_POWER_ITERATIONS):
        basis, singular_values, _ = np.linalg.svd(
            multiply_by_gram_matrix(basis), full_matrices=False
        )
    # A small sample can have a rank below `dimensions`. The remaining singular vectors are arbitrary, so zero them.
    return LatentSpace(idf, (basis * (singular_values > 1e-9))[:, :dimensions].copy())


def _compute_tf_idf(texts: pa.Array, idf: np.ndarray) -> np.ndarray:
    """Compute TF-IDF with square-root term frequencies, L2-normalizing each feature family separately."""
    weights = np.sqrt(_count_terms(texts)) * idf
    for family in np.hsplit(weights, _FAMILY_OFFSETS[1:]):
        family *= 1 / np.sqrt(np.maximum(np.vecdot(family, family), 1e-12))[:, None]
    return weights


def _count_terms(texts: pa.Array) -> np.ndarray:
    counts = np.zeros((len(texts), _NUM_TERMS), np.float32)
    for row, content in zip(counts, to_utf8_bytes(texts), strict=True):
        for hashes, offset, size in zip(
            _hash_terms(content), _FAMILY_OFFSETS, _FAMILY_SIZES, strict=True
        ):
            row[offset : offset + size] = np.bincount(hashes & size - 1, minlength=size)
    return counts


def _hash_terms(content: bytes) -> tuple[np.ndarray, ...]:
    word_hashes = np.fromiter(map(zlib.crc32, content.split()), np.int64)
    sorted_occurrences = np.sort(word_hashes << 31 | np.arange(len(word_hashes)))
    # Log-scaled distance to the previous occurrence of the same word. First occurrences go in the last bucket.
    repeat_distances = np.minimum(
        np.frexp(np.diff(sorted_occurrences, prepend=-(2**31)))[1],
        _FAMILY_SIZES[-1] - 1,
    )
    padded = b"\n" + content + b"\n"
    trigram_hashes = _encode_trigrams(padded, 8) * _HASH_MULTIPLIER >> 21
    return (
        word_hashes,
        trigram_hashes,
        _encode_trigrams(padded.translate(_BYTE_TO_CHAR_CLASS), 3),
        repeat_distances,
    )


def _encode_trigrams(content: bytes, bits: int) -> np.ndarray:
    values = np.frombuffer(content, np.uint8).astype(np.uint32)
    return values[:-2] << 2 * bits | values[1:-1] << bits | values[2:]
