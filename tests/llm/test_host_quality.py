"""Test quality signals against a reference implementation and host filtering against hand-computed results."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from reviewlake.llm.host_quality import (
    SIGNAL_COLUMNS,
    fit_beta_prior,
    judge_by_host,
    add_text_signals,
)
from reviewlake.session import settings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    prose,
    load_sample_table,
    make_texts_df,
    split_words,
)
from tests.support import LARGE_DATA_SETTINGS, assert_rows, table

HOST_TEXT_SCHEMA = "source string, text string"
COUNTS_SCHEMA = "failures bigint, documents bigint"


def reference_signals(text):
    words, ngram_starts = split_words(text), {}
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    for start in range(len(words) - 7):
        ngram_starts.setdefault(tuple(words[start : start + 8]), []).append(start)
    repeated = {
        start + n
        for starts in ngram_starts.values()
        if len(starts) > 1
        for start in starts
        for n in range(8)
    }
    chars = "".join(words)
    symbols, capitals = sum(c in "#*$%&|<>" for c in chars), sum(
        "A" <= c <= "Z" for c in chars
    )
    return (
        len(words),
        len(chars),
        symbols,
        len(lines) - len(set(lines)),
        len(repeated),
        len(lines),
        capitals,
    )


def test_signals_match_reference(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 8,
        "a " * 9,
        "x\n \n \nx\nx \nx\r\nx",
        *load_sample_table("documents").text,
    ]
    result = add_text_signals(
        make_texts_df(spark, texts).withColumn("n_words", lit("old"))
    )
    assert_rows(
        result.select("doc_id", *SIGNAL_COLUMNS),
        [(doc_id, *reference_signals(text)) for doc_id, text in enumerate(texts)],
    )


def test_rules_at_threshold_boundaries(spark):
    def make_words(count, start=0):
        return " ".join(f"w{number}" for number in range(start, start + count))

    cases = {
        make_words(19): ["too_short"],
        make_words(20): [],
        f"{make_words(15)} {make_words(70, 100)} {make_words(15)}": [],
        f"{make_words(15)} {make_words(69, 100)} {make_words(15)}": ["repeated_words"],
        make_words(20) + "#" * 5: [],
        make_words(20) + "#" * 6: ["symbols"],
        make_words(20) + "\nmenu" * 4: ["repeated_lines"],
        prose(1).upper(): ["capitals"],
    }
    result = judge_by_host(
        table(spark, [(None, text) for text in cases], HOST_TEXT_SCHEMA).withColumn(
            "shown", col("text")
        )
    )
    expected = [
        (text, failed_rules, None, not failed_rules)
        for text, failed_rules in cases.items()
    ]
    assert_rows(result.select("shown", "failed_rules", "host_rate", "kept"), expected)


def test_good_documents_are_rejected_for_large_bad_hosts_but_not_small_ones(spark):
    hosts = {"farm": (48, 12), "unlucky": (2, 1), "hot": (30, 300)} | {
        f"fine{n}": (n % 3, 20) for n in range(20)
    }
    rows = [
        (host, text)
        for host, (bad, good) in hosts.items()
        for text in [None] * bad + [prose(1)] * good
    ]
    docs = table(spark, rows, HOST_TEXT_SCHEMA).withColumns(
        dict.fromkeys(["host", "host_rate", "kept", "failed"], lit("old"))
    )
    with settings(spark, LARGE_DATA_SETTINGS):
        result = (
            judge_by_host(docs)
            .groupBy("source", "host", "failed")
            .agg(F.count("*"), count_if("kept"))
        )
        expected = [
            (host, "old", "old", bad + good, good * (host != "farm"))
            for host, (bad, good) in hosts.items()
        ]
        assert_rows(result, expected)


def test_beta_prior_recovers_true_parameters(spark):
    rng = np.random.default_rng(1)
    sizes = rng.integers(5, 200, 5000)
    hosts = zip(
        rng.binomial(sizes, rng.beta(2, 8, len(sizes))).tolist(),
        sizes.tolist(),
        strict=True,
    )
    assert fit_beta_prior(table(spark, hosts, COUNTS_SCHEMA)) == pytest.approx(
        (2, 8), rel=0.1
    )


@pytest.mark.parametrize(
    ("hosts", "prior"),
    [
        ([], (1, 1)),
        ([(1, 4)], (50, 150)),
        ([(0, 3), (0, 9)], (0, 200)),
        ([(0, 1), (1, 1)], (100, 100)),
    ],
)
def test_beta_prior_without_between_host_variance(spark, hosts, prior):
    assert fit_beta_prior(table(spark, hosts, COUNTS_SCHEMA)) == prior
