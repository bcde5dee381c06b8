"""Graph analytics jobs that run on the tables in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from reviewlake.graph import coauthors, core, overlap, scores
from reviewlake.inputs import open_inputs


def also_reviewed_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten most similar books for each book, ranked by reader overlap."""
    return overlap.find_similar_books(open_inputs(spark, data_dir).ratings)


def book_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each book's centrality score in the reader-book graph."""
    return scores.book_influence(open_inputs(spark, data_dir).ratings)


def debiased_book_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust each book's mean rating for reader bias and low review counts."""
    return scores.debiased_ratings(open_inputs(spark, data_dir).ratings)


def dense_review_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 5-core of the reader-book graph, in which every node has at least five neighbours."""
    return core.dense_core(open_inputs(spark, data_dir).ratings)


def coauthor_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the groups of authors that are connected through co-authored books."""
    return coauthors.find_coauthor_groups(open_inputs(spark, data_dir).books)
