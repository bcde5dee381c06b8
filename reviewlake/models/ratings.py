"""Star rating prediction from review text or from reader and book biases."""

from pyspark.ml import PipelineModel
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, greatest, least, lit, stddev_pop, zeroifnull

from reviewlake.functions.text import bare_words
from reviewlake.graph.bipartite import BOOK_COLUMN, READER_COLUMN
from reviewlake.graph.scores import fit_rating_biases
from reviewlake.operators.rows import MAX_RATING, MIN_RATING
from reviewlake.operators.skew import HotKeys, salted_join
from reviewlake.scratch import cached

NEUTRAL_RATING = (MIN_RATING + MAX_RATING) / 2

# L2 regularization strength, expressed as the number of single-word pseudo-reviews with the mean rating per word.
_PRIOR_REVIEWS = 2

_TRAINING_ITERATIONS = 40


def predict_ratings_from_text(
    train_df: DataFrame, test_df: DataFrame, num_features: int = 2**18
) -> DataFrame:
    """Add ``predicted_rating`` to ``test_df`` using ridge regression on the words of ``review_text``.

    Words are hashed into a vector of size ``num_features``, so none are dropped and no vocabulary is collected.
    """
    count, mean, stddev = train_df.agg(
        F.count("*"), avg("rating"), stddev_pop("rating")
    ).first()
    if not stddev:
        return test_df.withColumn("predicted_rating", lit(mean or NEUTRAL_RATING))

    hashing_tf = HashingTF(
        inputCol="words", outputCol="counts", numFeatures=num_features, binary=True
    )
    encoder = PipelineModel(
        [hashing_tf, Normalizer(inputCol="counts", outputCol="features")]
    )
    words = bare_words("review_text")
    train_features, test_features = (
        encoder.transform(reviews.withColumn("words", words))
        for reviews in (train_df, test_df)
    )
    regression = LinearRegression(
        labelCol="rating",
        solver="l-bfgs",
        maxIter=_TRAINING_ITERATIONS,
        standardization=False,
    )
    with cached(train_features.select("rating", "features")) as examples:
        model = regression.setRegParam(_PRIOR_REVIEWS / count).fit(examples)
    return model.transform(test_features).select(
        *test_df.columns, _clip_rating(col("prediction"))
    )


def predict_ratings_from_biases(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Add ``cold_start`` and ``predicted_rating`` (global mean plus book and reader biases) to ``test_df``.

    A reader or book with no training reviews contributes no bias, and the row is flagged as a cold start.
    """
    biases = fit_rating_biases(train_df, shrinkage=3.0, tolerance=0.01)
    scored = test_df
    for join_key, bias_df in (
        (BOOK_COLUMN, biases.books),
        (READER_COLUMN, biases.readers),
    ):
        lookup = bias_df.select(join_key, col("value").alias(f"{join_key}_offset"))
        scored = salted_join(
            scored, lookup, [join_key], "left", HotKeys.find(test_df, join_key)
        )
    book_bias = col(f"{BOOK_COLUMN}_offset")
    reader_bias = col(f"{READER_COLUMN}_offset")
    prediction = (
        (biases.mean or NEUTRAL_RATING)
        + zeroifnull(book_bias)
        + zeroifnull(reader_bias)
    )
    return scored.select(
        *test_df.columns,
        (book_bias.isNull() | reader_bias.isNull()).alias("cold_start"),
        _clip_rating(prediction),
    )


def _clip_rating(prediction: Column) -> Column:
    return greatest(least(prediction, lit(MAX_RATING)), lit(MIN_RATING)).alias(
        "predicted_rating"
    )
