"""Reader segmentation by review count, mean rating and mean review length."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    lit,
    log,
    stddev_pop,
    struct,
    when,
)

from reviewlake.functions.text import word_count
from reviewlake.operators.cleaning import drop_blank_user_ids
from reviewlake.scratch import materialize
from reviewlake.session import run_concurrently


def cluster_readers(
    reviews_clean: DataFrame, num_segments: int = 4, num_runs: int = 4
) -> DataFrame:
    """Return each reader's ``review_count``, ``avg_rating``, ``avg_words`` and k-means ``segment``.

    The two counts are log-transformed, and all three features are standardized. K-means can converge to a poor local
    optimum, so the lowest-cost model of ``num_runs`` seeded runs is used. Segments are numbered from 0 in order of
    increasing activity.
    """
    readers = materialize(
        drop_blank_user_ids(reviews_clean)
        .groupBy("user_id")
        .agg(
            count("*").alias("review_count"),
            avg("rating").alias("avg_rating"),
            avg(word_count("review_text")).alias("avg_words"),
        )
    )
    if readers.isEmpty():
        return readers.withColumn("segment", lit(0))

    scaled_features = _standardize(
        readers, [log("review_count"), col("avg_rating"), log("avg_words")]
    )
    features_df = readers.withColumn("features", array_to_vector(scaled_features))
    # The default solver fails if there are fewer distinct points than segments.
    estimators = [
        KMeans(k=num_segments, seed=seed, maxIter=100, tol=0.01, solver="row")
        for seed in range(num_runs)
    ]
    models = run_concurrently(
        readers.sparkSession, lambda estimator: estimator.fit(features_df), estimators
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    centroids = [tuple(centroid) for centroid in best_model.clusterCenters()]
    segment_ids = lit([sorted(centroids).index(centroid) for centroid in centroids])
    return best_model.transform(features_df).select(
        *readers.columns, segment_ids[col("prediction")].alias("segment")
    )


def _standardize(df: DataFrame, features: list[Column]) -> Column:
    """Return an array of the features scaled to zero mean and unit variance over ``df``. Constant features become 0."""
    moments = df.agg(
        *[struct(avg(x), when(F.min(x) < F.max(x), stddev_pop(x))) for x in features]
    ).first()
    feature_stats = zip(features, moments, strict=True)
    return array(
        *[
            (x - mean) / stddev if stddev else lit(0.0)
            for x, (mean, stddev) in feature_stats
        ]
    )
