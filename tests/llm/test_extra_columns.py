"""Extra columns pass through every operator unchanged, regardless of name or type, even in salted joins."""

import pytest
from pyspark.sql.functions import create_map, lit

from reviewlake.llm.host_quality import judge_by_host
from reviewlake.llm.language_id import fit_language_identifier, identify_languages
from reviewlake.llm.language_model import score_with_ngrams
from reviewlake.llm.packing import pack_pieces
from reviewlake.llm.quality_classifier import fit_quality_classifier, score_quality
from reviewlake.llm.simhash import drop_near_duplicates, near_duplicate_groups
from reviewlake.llm.url_filter import judge_urls
from reviewlake.session import settings
from tests.llm.corpus import prose
from tests.support import LARGE_DATA_SETTINGS, table

ROWS_SCHEMA = "doc_id bigint, text string, lang string, source string, url string, quality int, length int"
INTERNAL_COLUMN_NAMES = "_salt row hash shard number least root cell label key place block training failed bad leaf".split()
SPECIAL_COLUMN_NAMES = ["meta.url", "with space", "back`tick"]

OPERATORS = {
    "languages": lambda docs: identify_languages(docs, fit_language_identifier(docs)),
    "urls": judge_urls,
    "groups": near_duplicate_groups,
    "survivors": drop_near_duplicates,
    "likelihoods": lambda docs: score_with_ngrams(docs, lit(True), keep=["*"]),
    "hosts": judge_by_host,
    "quality": lambda docs: score_quality(docs, fit_quality_classifier(docs, docs)),
    "packing": pack_pieces,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_extra_columns_are_preserved(spark, name):
    rows = [
        (
            doc_id,
            prose(doc_id % 2, 30),
            "north",
            "a.test",
            "http://a.test/1",
            doc_id % 2,
            9,
        )
        for doc_id in range(60)
    ]
    docs = table(spark, rows, ROWS_SCHEMA)
    extra_columns = {
        column: f"own {column}"
        for column in INTERNAL_COLUMN_NAMES + SPECIAL_COLUMN_NAMES
    }
    tags = create_map(lit("a"), lit(1)).alias("tags")
    docs = docs.select(
        "*",
        *[lit(value).alias(column) for column, value in extra_columns.items()],
        tags,
    )
    with settings(spark, LARGE_DATA_SETTINGS):
        result = OPERATORS[name](docs).collect()
    assert sorted(row.doc_id for row in result) == list(
        range(2 if name == "survivors" else 60)
    )
    for row in result:
        assert {
            column: row[column] for column in extra_columns
        } == extra_columns and row.tags == {"a": 1}
