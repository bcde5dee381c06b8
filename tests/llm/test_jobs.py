"""Test every corpus job on empty and edge-case tables, and check for label leakage from held-out rows."""

import zlib

import pytest

from reviewlake.llm import jobs
from reviewlake.llm.__main__ import main
from reviewlake.session import settings
from tests.llm.corpus import EDGE_CASE_TEXTS, prose, write_corpus
from tests.support import assert_rows, collect_rows


@pytest.mark.parametrize("job", jobs.JOBS)
def test_one_result_per_row_for_null_duplicate_and_empty_input(spark, tmp_path, job):
    documents = [
        (doc_id, text, "north", None, 0)
        for doc_id, text in enumerate(EDGE_CASE_TEXTS[:-1])
    ] * 2 + [(None,) * 5] * 2
    pages = [(doc_id, text, None) for doc_id, text, *_ in documents]
    edge_case_df = job(
        spark,
        write_corpus(
            tmp_path / "odd", documents, [(None, None), (3, 1), (3, 0)], pages
        ),
    )
    assert_rows(
        [row[:1] for row in collect_rows(edge_case_df)], [row[:1] for row in documents]
    )
    empty_df = job(spark, write_corpus(tmp_path / "empty"))
    assert empty_df.collect() == [] and empty_df.dtypes == edge_case_df.dtypes


@pytest.mark.parametrize(
    ("job", "folds", "held_out"),
    [(jobs.document_languages, 5, 0), (jobs.quality_scores, 3, 1)],
)
def test_held_out_labels_do_not_leak_into_predictions(
    spark, tmp_path, job, folds, held_out
):
    texts = [prose(doc_id, 20, ("north", "south")[doc_id % 2]) for doc_id in range(40)]
    results = []
    for flip in (0, 1):
        labels = {
            doc_id: (
                doc_id + flip * (zlib.crc32(str(doc_id).encode()) % folds == held_out)
            )
            % 2
            for doc_id in range(40)
        }
        documents = [
            (doc_id, text, str(labels[doc_id]), str(flip), 0)
            for doc_id, text in enumerate(texts)
        ]
        results.append(
            job(spark, write_corpus(tmp_path / str(flip), documents, labels.items()))
        )
    assert_rows(*results)


def test_cli_writes_job_output(spark, tmp_path):
    time_zone_key = "spark.sql.session.timeZone"
    corpus_dir = write_corpus(tmp_path, [(7, "text", None, None, 4)])
    with settings(spark, {time_zone_key: spark.conf.get(time_zone_key)}):
        main(["document_fingerprints", corpus_dir, f"{corpus_dir}/out"])
    assert_rows(
        spark.read.parquet(f"{corpus_dir}/out"),
        jobs.document_fingerprints(spark, corpus_dir),
    )
