"""Test k-nearest-neighbour quality scores against a brute-force weighted vote, and check held-out accuracy."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from reviewlake.llm import jobs
from reviewlake.llm.quality_classifier import (
    KnnClassifier,
    fit_quality_classifier,
    score_quality,
)
from tests.llm.corpus import (
    LABELS,
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    prose,
    load_sample_table,
    make_texts_df,
)
from tests.support import assert_rows, data_dir, get_physical_plan, table


def spoiled(seed):
    """Generate deliberately corrupted synthetic text."""
    words = prose(seed).split()
    return [
        "### ".join(words),
        "!! ".join(words).upper(),
        " ".join(sorted(words[:4] * 20)),
    ][seed % 3]


@pytest.fixture(scope="module")
def classifier(spark):
    texts = [*map(prose, range(30)), *map(spoiled, range(30)), None, prose(0)]
    labels = [(doc_id, int(doc_id < 30)) for doc_id in range(62)] + [
        (3, 1),
        (None, 1),
        (4, None),
        (5, 7),
        (999, 0),
    ]
    return fit_quality_classifier(
        make_texts_df(spark, texts), table(spark, labels, LABELS)
    )


def test_fit_deduplicates_texts_and_ignores_invalid_labels(classifier):
    assert sorted(classifier.labels) == [0] * 31 + [0.5] + [1] * 29


def test_large_duplicate_group_counts_once_in_sample(spark):
    texts = [*map(prose, range(30)), *map(spoiled, range(30)), *[spoiled(0)] * 2000]
    labels = table(
        spark, [(doc_id, int(doc_id < 30)) for doc_id in range(len(texts))], LABELS
    )
    classifier = fit_quality_classifier(
        make_texts_df(spark, texts), labels, rows_per_label=20
    )
    assert sorted(classifier.labels) == [0] * 20 + [1] * 20


def test_scores_match_weighted_vote_of_exact_neighbours(spark, classifier):
    texts = [
        *map(prose, range(100, 170)),
        *map(spoiled, range(100, 170)),
        *EDGE_CASE_TEXTS,
    ]
    result = score_quality(
        make_texts_df(spark, texts).withColumn("predicted", lit("old")).coalesce(1),
        classifier,
    )
    assert "Exchange" not in get_physical_plan(result)
    for text, score in zip(texts, collect_by_doc_id(result, "score"), strict=True):
        (vector,) = classifier.space.embed(pa.array([text or ""]))
        nearest = sorted(
            zip(map(vector.dot, classifier.vectors), classifier.labels, strict=True)
        )[-7:]
        weights = [max(cosine, 0) ** 8 for cosine, _ in nearest]
        expected = (
            np.average([label for _, label in nearest], weights=weights)
            if any(weights)
            else 0
        )
        assert score == pytest.approx(expected, abs=1e-6)
    assert collect_by_doc_id(result, "predicted")[:142] == [1] * 70 + [0] * 72


def test_vote_includes_all_tied_neighbours(classifier):
    text = pa.array([prose(7)])
    tied_classifier = KnnClassifier(
        classifier.space,
        classifier.space.embed(text).repeat(4, axis=0),
        np.array([0, 1, 1, 1]),
    )
    assert tied_classifier.vote(text, neighbours=1, sharpness=1).tolist() == [0.75]


def test_score_is_neutral_without_labels(spark):
    docs = make_texts_df(spark, ["word"])
    assert_rows(
        score_quality(docs, fit_quality_classifier(docs, table(spark, [], LABELS))),
        [(0, "word", 0.5, 1)],
    )


def test_held_out_accuracy(spark):
    result = jobs.quality_scores(spark, data_dir("sf0.01")).toPandas()
    assert (
        len(result) == len(load_sample_table("documents"))
        and result.score.between(0, 1).all()
    )
    held_out = result[result.held_out].merge(load_sample_table("labels"))
    assert (held_out.predicted == held_out.quality).groupby(
        held_out.quality
    ).mean().min() > 0.9
