"""Predict which reviews will receive votes, so that promising new reviews can be shown first."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, exp, lit, log

# Feature table columns that the model reads.
VOTE_INPUT_COLUMNS = (
    "n_votes",
    "review_length",
    "rating",
    "avg_rating_per_book",
    "num_reviews_per_book",
)


def predict_vote_probabilities(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Add ``voted`` (null if ``n_votes`` is null) and a logistic regression ``vote_probability`` to ``test_df``."""
    voted = col("n_votes") >= 1
    features = _feature_columns()
    examples = train_df.filter(voted.isNotNull()).select(
        voted.cast("double").alias("label"),
        array_to_vector(array(*features)).alias("features"),
    )
    log_odds = lit(0.0)
    if not examples.isEmpty():
        # Score from the coefficients: the model cannot be serialized to tasks once the session has used an Observation.
        model = LogisticRegression(regParam=1e-3, tol=1e-4).fit(examples)
        feature_weights = zip(features, model.coefficients.tolist(), strict=True)
        log_odds = model.intercept + sum(
            feature * weight for feature, weight in feature_weights
        )
    return test_df.withColumns(
        {"voted": voted, "vote_probability": 1 / (1 + exp(-log_odds))}
    )


def _feature_columns() -> list[Column]:
    """Return the features: log review length, rating, absolute deviation from the book's mean, and log review count."""
    return [
        log("review_length"),
        col("rating"),
        F.abs(col("rating") - col("avg_rating_per_book")),
        log("num_reviews_per_book"),
    ]
