"""Topic modelling of review text with latent Dirichlet allocation (LDA), giving a topic distribution per book.

A single review is too short to infer topics from, so all reviews of a book form one document. No words are dropped and
no stop-word list is needed for any language: words are weighted by burstiness, that is, how much more they concentrate
in particular books than expected by chance.
"""

from pyspark.ml.clustering import LDA
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_max,
    array_position,
    array_sort,
    ceil,
    col,
    collect_list,
    count,
    explode_outer,
    from_json,
    greatest,
    inline_outer,
    lit,
    log2,
    pmod,
    struct,
    to_json,
    transform,
    try_divide,
    when,
    zeroifnull,
)

from reviewlake.functions.text import bare_words
from reviewlake.operators.reporting import with_default_language
from reviewlake.operators.skew import join_aggregate, rows_per_split, salted_join
from reviewlake.schemas import make_schema
from reviewlake.scratch import materialize
from reviewlake.session import shuffle_partitions
from reviewlake.sizing import estimate_partitions

# Pseudo-count added to observed and expected co-occurrences, so that rare words get low burstiness.
_PRIOR_COOCCURRENCES = 0.3

# A word found in this many additional books gets half its weight. This downweights single-book words like character names.
_SHRINKAGE_BOOKS = 3

# Weight floor for words with no burstiness. It only matters for books that have no more informative words.
_MIN_WORD_WEIGHT = 0.01

# Counting words costs much more per review than a join, so skewed books are split into more partitions than for a join.
_PARTITIONS_PER_SPLIT = 10

_BOOK_COLUMNS = ["book_id", "title", "language", "num_reviews_per_book"]

_WORDS_PER_LABEL = 8
_TRAINING_ITERATIONS = 20


def compute_book_topics(
    features: DataFrame, num_topics: int = 16, num_features: int = 2**14, seed: int = 1
) -> DataFrame:
    """Return one row per book and ``topic``, with the topic's top words, its ``share`` of the book and a main-topic flag.

    Topics are numbered from 0 in order of decreasing size, and each book's shares sum to 1. Words are hashed into
    vectors of size ``num_features``, and every training iteration uses all books. A book whose reviews contain no words
    gets a single row with a null topic.
    """
    word_counts = count_words_per_book(with_default_language(features))
    catalog = word_counts.filter(col("word").isNull()).select(_BOOK_COLUMNS)
    word_weights = materialize(
        _compute_word_weights(word_counts, catalog).withColumn(
            "slot", pmod(F.hash("word"), num_features)
        )
    )
    # One row per hash slot, so at most num_features rows are collected to the driver.
    word_by_slot = dict(
        word_weights.groupBy("slot")
        .agg(F.max(struct("mass", "word"))["word"])
        .collect()
    )
    if word_by_slot:
        book_topics = catalog.join(
            _fit_topic_mixtures(
                _build_document_vectors(word_counts, word_weights, num_features),
                word_by_slot,
                num_topics,
                seed,
            ),
            "book_id",
            "left",
        )
    else:
        book_topics = catalog.withColumn(
            "mix", _build_topic_mixture(lit(None).cast("array<double>"), [""])
        )
    review_count = col("num_reviews_per_book").alias("review_count")
    return book_topics.select("book_id", "title", review_count, inline_outer("mix"))


def count_words_per_book(features: DataFrame) -> DataFrame:
    """Count each book's ``reviews`` containing each ``word``. The title is set only on a book-level row with a null word.

    Reviews are repartitioned by book before tokenization, so the exploded words need no shuffle. Only skewed books are
    salted across partitions, with their partial counts summed afterwards.
    """
    spark, word = features.sparkSession, col("word")
    num_salts = greatest(
        ceil(
            col("num_reviews_per_book") * _PARTITIONS_PER_SPLIT / rows_per_split(spark)
        ),
        lit(1),
    )
    words = array_append(array_distinct(bare_words("review_text")), lit(None))
    partial_counts = materialize(
        features.select(
            *_BOOK_COLUMNS,
            "review_text",
            pmod(F.hash("review_id"), num_salts).alias("piece")
        )
        .repartition(shuffle_partitions(spark), "book_id", "piece")
        .sortWithinPartitions("book_id")
        .select(*_BOOK_COLUMNS, "piece", explode_outer(words).alias("word"))
        .withColumn("title", when(word.isNull(), col("title")))
        .groupBy(*_BOOK_COLUMNS, "piece", word)
        .agg(count("*").alias("reviews"))
        .drop("piece")
    )
    merged_counts = (
        partial_counts.filter(num_salts > 1)
        .groupBy(*_BOOK_COLUMNS, word)
        .agg(F.sum("reviews").alias("reviews"))
    )
    return partial_counts.filter(num_salts == 1).unionByName(materialize(merged_counts))


def _compute_word_weights(word_counts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return each ``word`` with its ``weight`` and ``mass`` (the weight times the number of books it occurs in).

    Given a review that contains the word, burstiness is how many times more likely another review of the same book is
    to contain it than a random review in that language.
    """
    review_count = col("reviews")
    book_count = F.sum("books")
    language_totals = catalog.groupBy("language").agg(
        F.sum("num_reviews_per_book").alias("language_reviews")
    )
    per_language = (
        word_counts.dropna(subset="word")
        .groupBy("word", "language")
        .agg(
            count("*").alias("books"),
            F.sum(review_count).alias("reviews"),
            F.sum(
                try_divide(review_count - 1, col("num_reviews_per_book") - 1)
                * review_count
            ).alias("met_in_book"),
        )
    )
    expected_cooccurrences = F.sum(
        review_count / col("language_reviews") * review_count
    )
    burstiness = (zeroifnull(F.sum("met_in_book")) + _PRIOR_COOCCURRENCES) / (
        expected_cooccurrences + _PRIOR_COOCCURRENCES
    )
    weight = greatest(
        log2(burstiness) * (book_count - 1) / (book_count - 1 + _SHRINKAGE_BOOKS),
        lit(_MIN_WORD_WEIGHT),
    )
    joined = join_aggregate(per_language, language_totals, ["language"])
    return joined.groupBy("word").agg(
        weight.alias("weight"), (weight * book_count).alias("mass")
    )


def _build_document_vectors(
    word_counts: DataFrame, word_weights: DataFrame, num_features: int
) -> DataFrame:
    """Build one weighted term vector per book. Counts are log-scaled to keep the values small for bestsellers."""
    value = F.sum(col("weight") * (log2("reviews") + 1)).alias("value")
    weighted = (
        salted_join(word_counts, word_weights, ["word"])
        .groupBy("book_id", "slot")
        .agg(value)
    )
    entries = array_sort(collect_list(struct("slot", "value")))
    vector = _sparse_vector(num_features, entries["slot"], entries["value"]).alias(
        "features"
    )
    by_book = weighted.repartition(estimate_partitions(word_counts), "book_id").groupBy(
        "book_id"
    )
    return materialize(by_book.agg(vector).sortWithinPartitions("book_id"))


def _sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build a sparse vector column via a JSON round trip, because Spark has no built-in function to construct one."""
    fields = (
        lit(0).alias("type"),
        lit(size).alias("size"),
        indices.alias("indices"),
        values.alias("values"),
    )
    return from_json(
        to_json(struct(struct(*fields).alias("vector"))),
        make_schema(vector=VectorUDT()),
    )["vector"]


def _fit_topic_mixtures(
    documents: DataFrame, word_by_slot: dict[int, str], num_topics: int, seed: int
) -> DataFrame:
    model = LDA(
        k=num_topics,
        maxIter=_TRAINING_ITERATIONS,
        subsamplingRate=1.0,
        learningOffset=1.0,
        seed=seed,
    ).fit(documents)
    slots = sorted(word_by_slot)
    topic_word_matrix = model.topicsMatrix().toArray()[slots].T
    topic_order = (-topic_word_matrix.sum(axis=1)).argsort().tolist()
    labels = [
        ", ".join(
            word_by_slot[slots[i]]
            for i in (-topic_word_matrix[t]).argsort()[:_WORDS_PER_LABEL]
        )
        for t in topic_order
    ]
    distributions = model.transform(documents).select(
        "book_id", vector_to_array(col("topicDistribution")).alias("all")
    )
    shares = distributions.select(
        "book_id", array(*[col("all")[topic] for topic in topic_order]).alias("shares")
    )
    return shares.select(
        "book_id", _build_topic_mixture(col("shares"), labels).alias("mix")
    )


def _build_topic_mixture(shares: Column, labels: list[str]) -> Column:
    return transform(
        shares,
        lambda share, topic: struct(
            topic.alias("topic"),
            lit(labels)[topic].alias("topic_words"),
            share.alias("share"),
            (array_position(shares, array_max(shares)) == topic + 1).alias(
                "is_main_topic"
            ),
        ),
    )
