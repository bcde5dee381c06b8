"""Turn raw documents into training sequences: language filtering, quality filtering, near-deduplication and packing.

Each stage takes a Spark session, the previous stage's output and the data directory. Every stage except the last
returns a subset of its input rows with the schema unchanged.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from reviewlake.llm.jobs import build_packing_plan, read_table
from reviewlake.llm.language_id import fit_language_identifier, identify_languages
from reviewlake.llm.quality_classifier import fit_quality_classifier, score_quality
from reviewlake.llm.simhash import drop_near_duplicates
from reviewlake.scratch import materialize

# The predicted language must be more likely than all others combined, including those not seen in training.
MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents confidently identified as one of the languages labeled in the ``lang`` column.

    Null texts and texts with no letters are dropped. If no document has a language label, all are dropped.
    """
    identifier = fit_language_identifier(docs)
    return _filter_by_predicate(
        docs,
        lambda df: identify_languages(df, identifier),
        col("score") >= MIN_LANGUAGE_SCORE,
    )


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents classified as good by a vote of their labeled neighbors. If no document is labeled, keep all."""
    classifier = fit_quality_classifier(docs, read_table(spark, sf_dir, "labels"))
    return _filter_by_predicate(
        docs, lambda df: score_quality(df, classifier), col("predicted") == 1
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest-id document in each near-duplicate group (3-word shingles, SimHash Hamming distance <= 2)."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the position of each document chunk in the training sequences."""
    return build_packing_plan(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_classifier", keep_good_quality),
    ("simhash_near_dedup", keep_one_per_group),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result in the shared scratch directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _filter_by_predicate(
    docs: DataFrame, score_fn: Callable[[DataFrame], DataFrame], predicate: Column
) -> DataFrame:
    """Return the rows whose ``score_fn`` output satisfies ``predicate``, unchanged even if column names collide."""
    return (
        score_fn(docs.select("text", struct("*").alias("row")))
        .filter(predicate)
        .select("row.*")
    )
