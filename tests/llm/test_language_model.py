"""Test the sharded backoff automaton against the recursive definition of its probabilities."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from reviewlake.llm import jobs
from reviewlake.llm.automaton import END, START, NGramAutomaton, NGrams
from reviewlake.llm.key_totals import plan_hops
from reviewlake.llm.language_model import score_with_ngrams
from tests.llm.corpus import EDGE_CASE_TEXTS, prose, make_texts_df, split_words
from tests.support import assert_rows, data_dir, table


def reference_scores(texts, train_mask, order, smoothing):
    def extract_ngrams(text):
        tokens = [" start", *split_words(text, lower=True), " end"]
        return [
            (tuple(tokens[max(i - order + 1, 0) : i]), tokens[i])
            for i in range(1, len(tokens))
        ]

    train_ngrams = [
        ngram
        for text, is_train in zip(texts, train_mask, strict=True)
        if is_train
        for ngram in extract_ngrams(text)
    ]
    ngram_counts = Counter(
        (context[start:], word)
        for context, word in train_ngrams
        for start in range(len(context) + 1)
    )
    context_counts = Counter(context for context, _ in ngram_counts.elements())
    total = len(train_ngrams) + len({word for _, word in train_ngrams}) + 1

    def probability(context, word):
        if not context:
            return (ngram_counts[(), word] + 1) / total
        backoff_weight = smoothing / (smoothing + math.sqrt(context_counts[context]))
        frequency = ngram_counts[context, word] / max(context_counts[context], 1)
        return (1 - backoff_weight) * frequency + backoff_weight * probability(
            context[1:], word
        )

    for doc_id, doc_ngrams in enumerate(map(extract_ngrams, texts)):
        base_score = sum(math.log10(probability((), word)) for _, word in doc_ngrams)
        score = sum(math.log10(probability(*ngram)) for ngram in doc_ngrams)
        yield doc_id, len(doc_ngrams), sum(
            ngram_counts[(), word] > 0 for _, word in doc_ngrams
        ), len(train_ngrams), base_score, score


@pytest.mark.parametrize(
    ("order", "block_bytes", "fan_out"),
    [(1, 900, 99), (2, 10**7, 99), (3, 2000, 6), (4, 500, 4)],
)
def test_scores_match_reference_regardless_of_sharding(
    spark, order, block_bytes, fan_out
):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS[:-1],
        *(prose(seed % 20) for seed in range(40)),
        prose(1, 50, "south"),
    ]
    train_mask = [(True, False, True, None)[doc_id % 4] for doc_id in range(len(texts))]
    docs = table(
        spark,
        zip(range(len(texts)), texts, train_mask, strict=True),
        "doc_id bigint, text string, used boolean",
    )
    result = score_with_ngrams(
        docs, "used", order=order, smoothing=2, block_bytes=block_bytes, fan_out=fan_out
    )
    assert_rows(result, reference_scores(texts, train_mask, order, 2))


def test_probabilities_sum_to_one_in_every_state():
    ngrams = NGrams.of(
        pa.array(["a b a c a b", "b b", "", "unknown"]),
        np.array([True, True, True, False]),
        3,
    )
    words = range(END, ngrams.levels[0].stop)
    automaton = NGramAutomaton(ngrams, ngrams.uses, root_total=11 + 4 + 1, smoothing=1)
    for context in [
        (),
        *((first, second) for first in words[1:] for second in words[1:]),
    ]:
        log_probs = [
            automaton.traverse(np.array([START, *context, word]))[-1] for word in words
        ]
        assert sum(10**log_prob for log_prob in log_probs) == pytest.approx(1)


def test_large_corpus_adds_a_hop_with_as_many_receivers_as_blocks():
    assert [plan_hops(num_blocks) for num_blocks in (0, 8192)] == [
        [(1, 1)],
        [(1, 8192)],
    ]
    assert plan_hops(20_000_000) == [(2442, 8191), (1, 2442 * 8191)]


def test_empty_training_set_duplicate_rows_and_column_name_collisions(spark):
    docs = make_texts_df(spark, ["a b"]).withColumns(
        {"score": lit("old"), "kept": lit(None).cast("int")}
    )
    result = score_with_ngrams(
        docs.union(docs), lit(False), keep=["kept", "score", "text"]
    )
    assert_rows(result, [(None, "a b", 3, 0, 0, 0.0, 0.0)] * 2)


def test_held_out_likelihood_exceeds_unigram_baseline(spark):
    held_out = (
        jobs.document_likelihoods(spark, data_dir("sf0.01"))
        .where("held_out")
        .toPandas()
    )
    assert (held_out.score > held_out.base_score).mean() > 0.9
