"""Job entry points that run the models on the tables in ``data_dir``.

Predictive models train on reviews dated before ``holdout.TRAINING_END`` and score the remaining reviews.
"""

from pyspark.sql import DataFrame, SparkSession

from reviewlake.inputs import open_inputs
from reviewlake.models import identities, ratings, recommend, segments, topics, votes
from reviewlake.models.holdout import split_by_date
from reviewlake.operators.cleaning import drop_blank_user_ids
from reviewlake.operators.reporting import filter_reportable_reviews


def predict_rating_from_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model to predict star ratings from review text, and score the holdout reviews."""
    reviews = open_inputs(spark, data_dir).featured_reviews.select(
        "review_id", "rating", "review_text", "date_added"
    )
    return ratings.predict_ratings_from_text(*split_by_date(reviews)).select(
        "review_id", "rating", "predicted_rating"
    )


def predict_reader_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a reader's rating of a book from past ratings, including for cold-start readers and books."""
    return ratings.predict_ratings_from_biases(
        *_load_rating_splits(spark, data_dir)
    ).drop("date_added_ts")


def recommend_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten books to each reader that they have not reviewed yet."""
    train_df, _ = _load_rating_splits(spark, data_dir)
    return recommend.recommend_books(train_df)


def predict_voted_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on the feature table to predict which reviews receive votes, and score the holdout reviews."""
    features = open_inputs(spark, data_dir).features.select(
        "review_id", "date_added", *votes.VOTE_INPUT_COLUMNS
    )
    return votes.predict_vote_probabilities(*split_by_date(features)).select(
        "review_id", "voted", "vote_probability"
    )


def segment_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster readers into four segments by review count, mean rating and mean review length."""
    return segments.cluster_readers(open_inputs(spark, data_dir).clean)


def review_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a topic model on review text and return each book's topic distribution."""
    return topics.compute_book_topics(open_inputs(spark, data_dir).features)


def resolve_author_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge duplicate author records across name variants, keep namesakes separate, and add per-person rating metrics."""
    inputs = open_inputs(spark, data_dir)
    people = identities.resolve_authors(
        inputs.books, inputs.authors, inputs.imported_authors
    )
    return identities.add_person_ratings(
        people, filter_reportable_reviews(inputs.ratings), inputs.credits
    )


def _load_rating_splits(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    reviews = drop_blank_user_ids(open_inputs(spark, data_dir).clean)
    return split_by_date(
        reviews.select("review_id", "user_id", "book_id", "rating", "date_added")
    )
