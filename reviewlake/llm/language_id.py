"""Language identification with string kernels.

The kernel of two texts is the number of character n-grams they share, over all lengths up to a limit, normalized so
that a text's kernel with itself is 1 (the blended-spectrum presence kernel of Popescu and Ionescu, 2013).
Kernel ridge regression fits a one-vs-rest output per language. The Nystrom approximation expresses the solution in
terms of a few landmark texts, so a block of texts is scored with two matrix products and no shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from reviewlake.llm.batches import apply_text_udf, sanitize_text, expand_struct
from reviewlake.llm.training import count_labels, sample_per_label, sum_over_blocks

UNDETERMINED = "und"

# N-grams are feature-hashed to this many bits, which bounds the model size regardless of landmark length.
SLOT_BITS = 18

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_CHARS_PER_CHUNK = 2**16
_BLOCK_ROWS = 128

# Inverse softmax temperature for the regression outputs, whose targets are 0 and 1: a 0.1 margin gives odds of e to 1.
_SCORE_SHARPNESS = 10


@dataclass(frozen=True)
class Landmarks:
    """The n-gram hash ``slots`` set by any landmark, and a binary ``presence`` matrix with one column per landmark."""

    longest_ngram: int
    slots: np.ndarray
    presence: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, spectra: list[np.ndarray], longest_ngram: int) -> "Landmarks":
        slots = np.unique(np.concatenate(spectra))
        presence = np.column_stack([np.isin(slots, spectrum) for spectrum in spectra])
        return cls(
            longest_ngram, slots, presence.astype(np.float32), presence.sum(axis=0)
        )

    def kernel(self, texts: list[str]) -> np.ndarray:
        """Compute the kernel matrix with one row per text and one column per landmark."""
        text_presence = np.empty((len(texts), len(self.slots)), np.float32)
        sizes = np.empty(len(texts))
        for row, text in enumerate(texts):
            features = hash_ngram_features(text, self.longest_ngram)
            text_presence[row], sizes[row] = features.take(
                self.slots
            ), np.count_nonzero(features)
        return self._scaled(text_presence @ self.presence, sizes)

    def own_kernel(self) -> np.ndarray:
        """Compute the pairwise kernel matrix of the landmarks."""
        return self._scaled(self.presence.T @ self.presence, self.sizes)

    def _scaled(self, shared_counts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        return shared_counts / np.sqrt(np.maximum(np.outer(sizes, self.sizes), 1))


@dataclass(frozen=True)
class LanguageIdentifier:
    """A fitted model with one weight per landmark and language. ``languages`` may be empty."""

    languages: tuple[str, ...] = ()
    landmarks: Landmarks | None = None
    weights: np.ndarray | None = None

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's most likely language and its probability, breaking ties alphabetically."""
        texts = texts.to_pylist()
        predictions = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        scorable_rows = [
            row for row, text in enumerate(texts) if any(map(str.isalpha, text))
        ]
        if scorable_rows and self.languages:
            outputs = (
                self.landmarks.kernel([texts[row] for row in scorable_rows])
                @ self.weights
            )
            odds = np.exp(_SCORE_SHARPNESS * outputs.round(9))
            predictions[scorable_rows] = np.array(self.languages, object)[
                odds.argmax(axis=1)
            ]
            # The added 1 is exp(0), an implicit class representing all languages not seen in training.
            scores[scorable_rows] = (odds.max(axis=1) / (1 + odds.sum(axis=1))).round(6)
        return pa.StructArray.from_arrays(
            [pa.array(predictions, pa.string()), pa.array(scores)],
            ["lang_pred", "score"],
        )


def fit_language_identifier(
    labelled_df: DataFrame,
    text: str = "text",
    language: str = "lang",
    rows_per_language: int = 2000,
    num_landmarks: int = 128,
    longest_ngram: int = 4,
    ridge: float = 0.01,
) -> LanguageIdentifier:
    """Fit a model on at most ``rows_per_language`` distinct, untruncated texts per language.

    ``num_landmarks`` is split evenly across languages, with at least one each. Rows with no language or no letters
    are ignored, and duplicates count once.
    """
    examples_df = labelled_df.select(
        sanitize_text(text).alias("text"), col(language).cast("string").alias("label")
    )
    sample_df = sample_per_label(
        examples_df, "text", rows_per_language, col("text").rlike(r"\p{L}")
    )
    languages = tuple(sorted(count_labels(sample_df)))
    if not languages:
        return LanguageIdentifier()

    def encode_active_slots(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                np.flatnonzero(hash_ngram_features(text, longest_ngram)).tobytes()
                for text in texts.to_pylist()
            ]
        )

    landmarks_df = sample_df.filter(
        col("place") <= max(num_landmarks // len(languages), 1)
    )
    spectra = sorted(
        landmarks_df.select(
            "label", "place", apply_text_udf(encode_active_slots, "text", "binary")
        ).collect()
    )
    basis = Landmarks.of(
        [np.frombuffer(slots, np.int64) for *_, slots in spectra], longest_ngram
    )

    def compute_normal_equations(block: pa.RecordBatch) -> np.ndarray:
        kernel = basis.kernel(block["text"].to_pylist())
        targets = [
            [label == name for name in languages]
            for label in block["label"].to_pylist()
        ]
        return kernel.T @ np.hstack([kernel, targets])

    basis_size = len(spectra)
    gram, moments = np.hsplit(
        sum_over_blocks(
            sample_df,
            compute_normal_equations,
            (basis_size, basis_size + len(languages)),
        ),
        [basis_size],
    )
    eigenvalues, eigenvectors = np.linalg.eigh(basis.own_kernel())
    projection = eigenvectors[:, eigenvalues > 1e-8] / np.sqrt(
        eigenvalues[eigenvalues > 1e-8]
    )
    regularized_gram = projection.T @ gram @ projection + ridge * np.eye(
        projection.shape[1]
    )
    return LanguageIdentifier(
        languages,
        basis,
        projection @ np.linalg.solve(regularized_gram, projection.T @ moments),
    )


def identify_languages(
    docs: DataFrame, identifier: LanguageIdentifier, text: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and its ``score`` from 0 to 1, computed independently from each row's full text.

    The result is ``und`` with score 0 if the text is null or has no letters, or if the model has no languages. Texts
    in a language not seen in training get a low score. Duplicate rows are preserved, and existing columns with the
    output names are overwritten. Ties are broken alphabetically. Texts may be of any length, and empty input yields
    empty output.
    """
    return expand_struct(
        docs,
        apply_text_udf(
            identifier.predict, text, "lang_pred string, score double", _BLOCK_ROWS
        ),
    )


def hash_ngram_features(text: str, longest_ngram: int) -> np.ndarray:
    """Hash the n-grams of the lowercased text, padded with a space at each end, into a boolean feature vector."""
    code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), "<u4")
    features = np.zeros(2**SLOT_BITS, bool)
    for start in range(0, len(code_points), _CHARS_PER_CHUNK):
        chunk = code_points[start : start + _CHARS_PER_CHUNK + longest_ngram].astype(
            np.uint64
        )
        hashes = np.ones(len(chunk) + 1, np.uint64)
        for offset in range(longest_ngram):
            hashes = (hashes[:-1] + chunk[offset:]) * _HASH_MULTIPLIER
            features[(hashes >> 64 - SLOT_BITS).view(np.int64)] = True
    return features
