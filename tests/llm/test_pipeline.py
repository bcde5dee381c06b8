"""Test the corpus pipeline on seeded cases. The corrupted texts are synthetic."""

from pyspark.sql.functions import lit

import corpus_pipeline
from reviewlake.scratch import materialize
from tests.llm.corpus import SYLLABLES, prose, write_corpus
from tests.support import assert_rows, collect_rows


def test_each_stage_removes_its_target_rows_and_preserves_the_rest(spark, tmp_path):
    clean = {
        doc_id: (prose(doc_id, 300, language), language)
        for doc_id, language in enumerate([*SYLLABLES] * 15)
    }
    clean |= {
        30: (prose(30, 300), None),
        31: (prose(31, 9000), "north"),
        None: (prose(32, 300), "north"),
    }
    duplicates = {40: clean[0], 41: (clean[31][0] + " ka", "north")}
    low_quality = {
        doc_id: ("$$$ ".join(prose(doc_id).split()), "north")
        for doc_id in range(50, 62)
    }
    unknown_language = {
        70: (None, "north"),
        71: ("", None),
        72: ("12 34", "south"),
        73: ("совсем другой язык", None),
    }
    documents = [
        (doc_id, *row, None, None)
        for doc_id, row in (clean | duplicates | low_quality | unknown_language).items()
    ]
    labels = [(doc_id, int(doc_id < 50)) for doc_id in [*range(20), *range(50, 58)]]
    corpus_dir = write_corpus(tmp_path, documents + documents[:1], labels)

    extra_columns = dict.fromkeys(
        ["score", "predicted", "row", "fingerprint", "component_id", "ids"], lit("old")
    )
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet").withColumns(
        extra_columns
    )
    *filter_stages, (_, pack_stage) = corpus_pipeline.STAGES
    for (_, stage), removed in zip(
        filter_stages, (unknown_language, low_quality, duplicates), strict=True
    ):
        expected = [row for row in collect_rows(docs) if row[0] not in removed]
        filtered = materialize(stage(spark, docs, corpus_dir))
        assert filtered.dtypes == docs.dtypes
        assert_rows(filtered, set(expected) if removed is duplicates else expected)
        docs = filtered
    packed = pack_stage(spark, docs, corpus_dir)
    assert_rows(packed.filter("piece = 0").select("doc_id"), zip(clean))
    assert_rows(corpus_pipeline.run(spark, corpus_dir), packed)


def test_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).collect() == []
