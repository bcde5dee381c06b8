"""Summaries of the feature table for dashboards."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    array_remove,
    arrays_zip,
    avg,
    coalesce,
    col,
    count,
    count_if,
    covar_pop,
    inline,
    lit,
    posexplode,
    sort_array,
    stack,
    stddev_pop,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from reviewlake.functions.dates import parse_date_added, utc_day
from reviewlake.functions.numbers import sum_or_zero
from reviewlake.functions.text import tokenize
from reviewlake.operators.reporting import with_default_language

NUMERIC_FEATURES = (
    "rating",
    "n_votes",
    "review_length",
    "avg_rating_per_book",
    "num_reviews_per_book",
)


def review_cube(features: DataFrame) -> DataFrame:
    """Build a cube of review metrics by language, year and rating, including all subtotals.

    The metrics are review count, exact distinct readers and books, mean word count and total votes. Undated reviews
    get year 0. Using ``cube`` with two distinct counts would expand each review into 24 rows before the first
    aggregation, so reviews are pre-aggregated to one row per cell and member (book or reader) instead.
    """
    dimensions = ["language", "review_year", "rating"]
    year = coalesce(F.year(utc_day(parse_date_added("date_added"))), lit(0))
    unpivoted_ids = stack(lit(2), lit(True), "book_id", lit(False), "user_id").alias(
        "is_book", "member_id"
    )
    member_keys = ["is_book", "member_id"]
    pre_aggregated = (
        with_default_language(features)
        .withColumn("review_year", year)
        .select(*dimensions, "review_length", "n_votes", unpivoted_ids)
        .groupBy(*dimensions, *member_keys)
        .agg(
            count("*").alias("reviews"),
            F.sum("review_length").alias("words"),
            F.sum("n_votes").alias("votes"),
        )
    )
    grouping_sets = [
        [*subset, *member_keys]
        for size in range(len(dimensions) + 1)
        for subset in combinations(dimensions, size)
    ]
    member_totals = pre_aggregated.groupingSets(
        grouping_sets, *dimensions, *member_keys
    ).agg(
        *[
            F.sum(when(col("is_book"), col(name))).alias(name)
            for name in ("reviews", "words", "votes")
        ]
    )
    return member_totals.groupBy(*dimensions).agg(
        F.sum("reviews").alias("review_count"),
        count_if(~col("is_book")).alias("reviewer_count"),
        count_if("is_book").alias("book_count"),
        (F.sum("words") / F.sum("reviews")).alias("avg_words"),
        sum_or_zero("votes").alias("total_votes"),
    )


def compute_correlations(
    df: DataFrame, columns: Sequence[str] = NUMERIC_FEATURES
) -> DataFrame:
    """Compute the Pearson correlation of each pair of ``columns`` in one pass, using rows where both are present.

    The correlation is null for fewer than two rows or a constant column, where Spark's ``corr`` fails in ANSI mode.
    """
    pairs = list(combinations(columns, 2))
    points = array(
        *[struct(*pair).cast("struct<x: double, y: double>") for pair in pairs]
    )
    both_vary = (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))
    pearson = try_divide(covar_pop("x", "y"), stddev_pop("x") * stddev_pop("y"))
    correlations = (
        df.select(posexplode(points).alias("pair", "point"))
        .select("pair", "point.*")
        .dropna()
        .groupBy("pair")
        .agg(
            count("*").alias("pair_count"),
            when(both_vary, pearson).alias("correlation"),
        )
    )
    pair_names = array(
        *[
            struct(lit(a).alias("feature_a"), lit(b).alias("feature_b"))
            for a, b in pairs
        ]
    )
    all_pairs = df.sparkSession.range(1).select(
        posexplode(pair_names).alias("pair", "names")
    )
    pair_count = zeroifnull("pair_count").alias("pair_count")
    return all_pairs.join(correlations, "pair", "left").select(
        "names.*", pair_count, "correlation"
    )


def compute_length_quantiles(
    features: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute nearest-rank (non-interpolated) percentiles of ``review_length`` per language.

    Review length has low cardinality, so its histogram is as compact as a quantile sketch and gives exact results.
    """
    histogram = (
        with_default_language(features)
        .groupBy("language", "review_length")
        .agg(count("*").alias("reviews"))
    )
    language_window = Window.partitionBy("language")
    cumulative_counts = histogram.withColumns(
        {
            "up_to": F.sum("reviews").over(language_window.orderBy("review_length")),
            "total": F.sum("reviews").over(language_window),
        }
    )

    def percentile_agg(percentile: int) -> Column:
        reaches_percentile = col("up_to") * 100 >= col("total") * percentile
        return F.min(when(reaches_percentile, col("review_length"))).alias(
            f"p{percentile}_words"
        )

    return cumulative_counts.groupBy("language").agg(
        F.sum("reviews").alias("review_count"), *map(percentile_agg, percentiles)
    )


def word_usage(features: DataFrame) -> DataFrame:
    """Compute each word's occurrence count, and the count and mean rating of the reviews that contain it.

    Sorting each review's words identifies first occurrences within the row, so only per-word totals are shuffled.
    """
    words = col("words")
    sorted_words = features.select(
        "rating", sort_array(array_remove(tokenize("review_text"), "")).alias("words")
    )
    words_with_previous = arrays_zip(words, array_prepend(words, ""))
    occurrences = sorted_words.select(
        "rating", inline(words_with_previous).alias("word", "before")
    )
    is_first_occurrence = col("word") != col("before")
    return (
        occurrences.filter(col("word").isNotNull())
        .groupBy("word")
        .agg(
            count("*").alias("occurrences"),
            count_if(is_first_occurrence).alias("review_count"),
            avg(when(is_first_occurrence, col("rating"))).alias("avg_rating"),
        )
    )
