"""Document quality rules, and host-level filtering based on how often a host's documents fail them.

Each host's failure rate is shrunk towards the mean across hosts using a beta prior estimated from the data (empirical
Bayes). A small host is therefore not rejected for a few bad documents, while a large one stays near its observed rate.
"""

import string
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    coalesce,
    col,
    count,
    count_if,
    lit,
    size,
    var_samp,
    when,
)

from reviewlake.functions import any_of
from reviewlake.llm.batches import (
    apply_text_udf,
    temp_column_name,
    to_utf8_bytes,
    expand_struct,
)
from reviewlake.operators.skew import salted_join
from reviewlake.scratch import materialize

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8
SIGNAL_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
)

_UPPERCASE_BYTES = string.ascii_uppercase.encode()

# ASCII whitespace and UTF-8 continuation bytes.
_NON_WORD_BYTES = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))

# Minimum and maximum prior strength, as a pseudo-count of documents. The upper bound stops the prior from masking one
# large low-quality host when many other hosts have near-identical rates.
_PRIOR_STRENGTH_BOUNDS = (2.0, 200.0)


@dataclass(frozen=True)
class QualityThresholds:
    """Per-document thresholds, with ratios given as percentages, and the maximum failure rate allowed for a host."""

    min_words: int = 20
    max_repeat_words: int = 30
    max_symbols_per_word: int = 25
    max_dup_lines: int = 50
    max_capitals: int = 50
    max_host_rate: float = 0.5

    def broken(self) -> dict[str, Column]:
        """Map each rule name to a condition on the signal columns that is true when the rule is violated."""
        n_words = col("n_words")
        return {
            "too_short": n_words < self.min_words,
            "repeated_words": 100 * col("n_repeat_words")
            > self.max_repeat_words * n_words,
            "symbols": 100 * col("n_symbols") > self.max_symbols_per_word * n_words,
            "repeated_lines": 100 * col("n_dup_lines")
            > self.max_dup_lines * col("n_lines"),
            "capitals": 100 * col("n_capitals") > self.max_capitals * col("word_chars"),
        }


def add_text_signals(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the ``SIGNAL_COLUMNS``, computed over each row's full text. All are 0 for a null or blank text.

    Words are split on ASCII whitespace, and ``word_chars`` counts their code points. ``n_symbols`` counts ``SYMBOLS``
    and ``n_capitals`` counts A to Z. ``n_lines`` counts non-blank lines, of which ``n_dup_lines`` duplicate an earlier
    one. ``n_repeat_words`` counts the words covered by an eight-word window that occurs more than once in the text.
    """

    def compute_batch_signals(texts: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(
            np.array([_compute_signals(content) for content in to_utf8_bytes(texts)]).T,
            SIGNAL_COLUMNS,
        )

    return expand_struct(
        docs,
        apply_text_udf(
            compute_batch_signals,
            text,
            ", ".join(f"{name} bigint" for name in SIGNAL_COLUMNS),
        ),
    )


def judge_by_host(
    docs: DataFrame,
    host: str = "source",
    text: str = "text",
    rules: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add the signal columns, ``failed_rules``, ``host_rate``, ``host_kept`` and ``kept``, and drop the text column.

    A document is kept if it passes every rule and its host is kept. A document with a null host has a null rate and
    is evaluated on the rules alone. Null and empty texts fail as too short. Duplicate rows are preserved and counted
    separately. Existing columns with the output names are overwritten. Texts are read once, in full, and never
    shuffled. Values exactly at a threshold pass, and empty input yields empty output.
    """
    violations = rules.broken()
    failed_rules = array_compact(
        array(*[when(condition, name) for name, condition in violations.items()])
    )
    join_key = temp_column_name()
    signals_df = add_text_signals(docs.withColumn(join_key, col(host)), text)
    signals_df = materialize(
        signals_df.drop(text, "host_rate", "host_kept").withColumn(
            "failed_rules", failed_rules
        )
    )
    outcomes_df = signals_df.select(
        col(join_key).alias("host"), any_of(violations.values()).alias("failed")
    )
    hosts_df = classify_hosts(outcomes_df, rules.max_host_rate).select(
        col("host").alias(join_key), "host_rate", "host_kept"
    )
    joined_df = salted_join(signals_df, hosts_df, [join_key], "left").drop(join_key)
    host_kept = coalesce("host_kept", lit(True))
    return joined_df.withColumns(
        {"host_kept": host_kept, "kept": host_kept & (size("failed_rules") == 0)}
    )


def classify_hosts(outcomes_df: DataFrame, max_rate: float) -> DataFrame:
    """Aggregate ``failed`` flags by non-null ``host`` into counts, a smoothed failure rate and a keep flag."""
    count_exprs = count("*").alias("documents"), count_if("failed").alias("failures")
    hosts_df = materialize(
        outcomes_df.filter(col("host").isNotNull()).groupBy("host").agg(*count_exprs)
    )
    alpha, beta = fit_beta_prior(hosts_df)
    rate = (col("failures") + alpha) / (col("documents") + alpha + beta)
    return hosts_df.withColumns({"host_rate": rate, "host_kept": rate <= max_rate})


def fit_beta_prior(hosts_df: DataFrame) -> tuple[float, float]:
    """Fit a beta distribution of true failure rates to ``failures`` and ``documents`` by the method of moments.

    Hosts are weighted equally so that the largest does not dominate the prior. The expected sampling variance is
    subtracted from the variance of the observed rates.
    """
    rate = col("failures") / col("documents")
    mean, variance, sampling_dispersion = hosts_df.agg(
        avg(rate), var_samp(rate), avg(1 / col("documents"))
    ).first()
    min_strength, max_strength = _PRIOR_STRENGTH_BOUNDS
    if mean is None:
        return min_strength / 2, min_strength / 2
    strength = max_strength
    if variance and sampling_dispersion < 1:
        overdispersion = (variance / (mean * (1 - mean)) - sampling_dispersion) / (
            1 - sampling_dispersion
        )
        strength = max(
            1 / max(overdispersion, 1 / (1 + max_strength)) - 1, min_strength
        )
    return round(mean * strength, 9), round((1 - mean) * strength, 9)


def _compute_signals(content: bytes) -> tuple[int, ...]:
    words = content.split()
    lines = [line for line in content.split(b"\n") if line.strip()]
    word_chars = len(content.translate(None, _NON_WORD_BYTES))
    n_symbols, n_capitals = (
        len(content) - len(content.translate(None, charset))
        for charset in (SYMBOLS, _UPPERCASE_BYTES)
    )
    return (
        len(words),
        word_chars,
        n_symbols,
        len(lines) - len(set(lines)),
        _count_repeated_words(words),
        len(lines),
        n_capitals,
    )


def _count_repeated_words(words: list[bytes]) -> int:
    """Count the words covered by repeated windows. Candidates are found by hash, then compared exactly."""
    if len(words) <= REPEAT_WINDOW:
        return 0
    hashes = np.fromiter(map(hash, words), np.int64, len(words))
    width = 1
    while width < REPEAT_WINDOW:
        hashes = hashes[:-width] * (1_000_003 + 2 * width) + hashes[width:]
        width = 2 * width
    sorted_hashes = np.sort(hashes)
    duplicate_hashes = sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
    if not len(duplicate_hashes):
        return 0
    candidates = np.flatnonzero(
        duplicate_hashes.take(duplicate_hashes.searchsorted(hashes), mode="clip")
        == hashes
    ).tolist()
    windows = [tuple(words[start : start + REPEAT_WINDOW]) for start in candidates]
    window_counts = Counter(windows)
    starts = [
        start
        for start, window in zip(candidates, windows, strict=True)
        if window_counts[window] > 1
    ]
    return int(np.minimum(np.diff([*starts, len(words)]), REPEAT_WINDOW).sum())
