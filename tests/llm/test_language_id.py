"""Test string-kernel language identification: the kernel, the regression and held-out accuracy."""

import math
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col, concat, lit, when, xxhash64

from reviewlake.llm import jobs
from reviewlake.llm.language_id import (
    Landmarks,
    fit_language_identifier,
    identify_languages,
    hash_ngram_features,
)
from reviewlake.llm.training import sample_per_label
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_by_doc_id,
    prose,
    load_sample_table,
    make_texts_df,
)
from tests.support import assert_rows, data_dir, get_physical_plan, collect_rows, table

TRAINING_SAMPLES = [
    (prose(seed, 30, language), language)
    for language in SYLLABLES
    for seed in range(12)
]
LABELLED_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def identifier(spark):
    ignored_rows = [
        (None, "north"),
        ("12", "numbers"),
        (prose(99), None),
        *TRAINING_SAMPLES[:1] * 50,
    ]
    return fit_language_identifier(
        table(spark, TRAINING_SAMPLES + ignored_rows, LABELLED_SCHEMA)
    )


def test_kernel_counts_shared_ngrams_over_full_text():
    texts = ["Banana", "bandana", "", "é" * 70_000 + " ana"]
    padded = [f" {text.lower()} " for text in texts]
    ngrams = [
        {text[i : i + n] for n in (1, 2, 3) for i in range(len(text))}
        for text in padded
    ]
    landmarks = Landmarks.of(
        [np.flatnonzero(hash_ngram_features(text, 3)) for text in texts], 3
    )
    expected = [
        [len(a & b) / math.sqrt(len(a) * len(b)) for b in ngrams] for a in ngrams
    ]
    assert np.allclose(landmarks.kernel(texts), expected) and np.allclose(
        landmarks.own_kernel(), expected
    )


def test_fit_matches_exact_kernel_ridge_regression_when_all_texts_are_landmarks(
    identifier,
):
    assert identifier.languages == ("north", "south")
    targets = np.repeat(np.eye(2), 12, axis=0)
    exact_weights = np.linalg.solve(
        identifier.landmarks.own_kernel() + 0.01 * np.eye(24), targets
    )
    assert np.allclose(identifier.weights, exact_weights)


def test_edge_case_texts_and_column_name_collisions(spark, identifier):
    texts = [*EDGE_CASE_TEXTS, prose(50, 5, "south").upper(), "совсем другой язык"]
    docs = make_texts_df(spark, texts).withColumns(
        {"score": lit("old"), "odd.name": lit(1)}
    )
    result = identify_languages(docs, identifier)
    assert result.columns == ["doc_id", "text", "score", "odd.name", "lang_pred"]
    assert get_physical_plan(result.where("score > 0.5")).count("ArrowEvalPython") == 1
    languages = collect_by_doc_id(result, "lang_pred")
    scores = collect_by_doc_id(result, "score")
    for text, language, score in zip(texts, languages, scores, strict=True):
        assert (language == "und") == (score == 0) == (
            not any(map(str.isalpha, text or ""))
        ) and 0 <= score <= 1
    assert languages[-3:-1] == ["north", "south"] and scores[-1] < 0.5 < min(
        scores[-3:-1]
    )


def test_language_is_undetermined_without_training_data(spark):
    untrained = fit_language_identifier(table(spark, [], LABELLED_SCHEMA))
    assert_rows(
        identify_languages(make_texts_df(spark, ["word"]), untrained),
        [(0, "word", "und", 0.0)],
    )


def test_sample_is_bounded_keeps_rare_labels_and_ignores_partitioning(spark):
    rows = (
        [(str(n), "common") for n in range(900)]
        + [("copy", "common")] * 400
        + [("only", "rare")]
    )
    labelled = table(spark, rows, "text string, label string")
    first, second = (
        collect_rows(sample_per_label(labelled.repartition(n), "text", 50))
        for n in (1, 7)
    )
    assert_rows(first, second)
    assert len(set(first)) == 51 and ("only", "rare", 1) in first


def test_duplicate_and_unusable_rows_do_not_shrink_sample(spark):
    row_id = col("id")
    text = (
        when(row_id < 60, concat(lit("text "), row_id))
        .when(row_id % 3 == 0, "copy")
        .otherwise("")
    )
    labelled = spark.range(90_000).select(
        text.alias("text"), (row_id % 3).alias("label")
    )
    is_usable = col("text") != ""
    by_hash = sorted(
        collect_rows(
            labelled.where(is_usable)
            .distinct()
            .select(xxhash64("text"), "text", "label")
        )
    )
    expected = [
        row
        for label in range(3)
        for row in [row[1:] for row in by_hash if row[2] == label][:10]
    ]
    assert_rows(
        sample_per_label(labelled, "text", 10, is_usable).select("text", "label"),
        expected,
    )


def test_learns_language_dominated_by_duplicate_rows(spark):
    duplicates = spark.range(50_000).select(*map(lit, TRAINING_SAMPLES[0]))
    identifier = fit_language_identifier(
        table(spark, TRAINING_SAMPLES, LABELLED_SCHEMA).union(duplicates),
        rows_per_language=20,
    )
    assert identifier.languages == ("north", "south") and identifier.weights.shape == (
        24,
        2,
    )


def test_held_out_accuracy(spark):
    result = (
        jobs.document_languages(spark, data_dir("sf0.01"))
        .toPandas()
        .merge(load_sample_table("documents"))
    )
    assert result.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in result.doc_id
    ]
    assert (result.lang == result.lang_pred)[result.held_out].mean() > 0.98
