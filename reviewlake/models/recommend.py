"""Item-to-item book recommendations based on transitions in readers' review histories.

Two books are neighbours if a reader reviewed one directly after the other. The transition probability from a book to a
candidate is the observed frequency, smoothed towards the candidate's popularity; the fewer readers the book has, the
stronger the smoothing. A candidate's score is the maximum, over the reader's books, of the transition probability
weighted by the reader's rating of that book.

The top-k result is exact: every unread book has a score and every neighbour pair is counted. For a reader with n books,
the top k are among each book's first n + k neighbours or the most popular unread books, which avoids joining readers to
the full catalog or to every neighbour of a bestseller. At least k of a book's first n + k neighbours are unread, so the
score at rank n + k is a lower bound for the top k. Candidates below that bound are pruned before the shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    inline,
    lit,
    log2,
    pmod,
    sequence,
    stack,
    struct,
    zeroifnull,
)

from reviewlake.graph.bipartite import BOOK_COLUMN, READER_COLUMN
from reviewlake.operators.ranking import with_global_row_number, top_per_group
from reviewlake.operators.rows import MAX_RATING
from reviewlake.operators.skew import HotKeys, join_aggregate, salted_join
from reviewlake.scratch import materialize
from reviewlake.sizing import repartition_small_scan

# Reader count at which a book's observed transitions and the popularity prior have equal weight.
_SHRINKAGE_READERS = 50

# For readers with more books than this, candidates are salted and ranked per chunk before the final ranking.
_BOOKS_PER_CHUNK = 500


def recommend_books(train_df: DataFrame, top_k: int = 10) -> DataFrame:
    """Return up to ``top_k`` highest-scoring books per reader, among those that only other readers have reviewed."""
    history = build_reading_history(train_df)
    already_read = history.select(
        READER_COLUMN, BOOK_COLUMN, "books", lit(float("inf")).alias("score")
    )
    salt = pmod(F.hash(BOOK_COLUMN), ceil(col("books") / _BOOKS_PER_CHUNK)).alias(
        "piece"
    )
    # Use a single shuffle to take each candidate's maximum score, drop already-read books and rank the rest.
    unread = (
        score_candidates(history, top_k)
        .unionByName(already_read)
        .select(READER_COLUMN, salt, BOOK_COLUMN, "score")
        .repartition(READER_COLUMN, "piece")
        .groupBy(READER_COLUMN, "piece", BOOK_COLUMN)
        .agg(F.max("score").alias("score"))
        .filter(col("score") < float("inf"))
    )
    order_by = [desc("score"), BOOK_COLUMN]
    top_per_chunk = top_per_group(
        unread, [READER_COLUMN, "piece"], order_by, top_k
    ).drop("piece", "place")
    return top_per_group(top_per_chunk, [READER_COLUMN], order_by, top_k).select(
        READER_COLUMN, "place", BOOK_COLUMN, "score"
    )


def score_candidates(history: DataFrame, top_k: int) -> DataFrame:
    """Return scored candidates that include each reader's ``top_k`` unread books at their maximum score."""
    ranked_books = _rank_by_popularity(history)
    hot_books = HotKeys.find(history, BOOK_COLUMN)
    hot_readers = HotKeys.find(history, READER_COLUMN)
    ranked_history = salted_join(
        history, ranked_books.drop("popularity"), [BOOK_COLUMN], hot=hot_books
    )
    transitions = _compute_transition_probabilities(history, ranked_books)

    max_rank = col("books") + top_k
    score = col("weight") * col("chance")
    cutoff_rows = salted_join(
        ranked_history.withColumn("rank", max_rank),
        transitions,
        [BOOK_COLUMN, "rank"],
        "left",
        hot_books,
    )
    prior_weight = F.max(
        col("weight") * _SHRINKAGE_READERS / (col("readers") + _SHRINKAGE_READERS)
    ).alias("weight")
    reader_stats = materialize(
        cutoff_rows.groupBy(READER_COLUMN, "books").agg(
            prior_weight, zeroifnull(F.max(score)).alias("floor")
        )
    )

    seed_books = salted_join(
        repartition_small_scan(history),
        reader_stats.select(READER_COLUMN, "floor"),
        [READER_COLUMN],
        hot=hot_readers,
    )
    seed_books = seed_books.withColumn(
        "tier", explode(sequence(lit(0), _rank_bucket(max_rank, top_k)))
    )
    bucketed_transitions = transitions.withColumn(
        "tier", _rank_bucket(col("rank"), top_k)
    )
    neighbour_candidates = salted_join(
        seed_books, bucketed_transitions, [BOOK_COLUMN, "tier"], hot=hot_books
    ).filter(col("rank") <= max_rank)

    popular_candidates = _generate_popular_candidates(
        ranked_history, reader_stats, ranked_books, top_k, hot_books, hot_readers
    )
    columns = (
        READER_COLUMN,
        col("candidate").alias(BOOK_COLUMN),
        "books",
        score.alias("score"),
        "floor",
    )
    candidates = (
        popular_candidates.withColumnRenamed("popularity", "chance")
        .select(*columns)
        .union(neighbour_candidates.select(*columns))
    )
    return candidates.filter(col("score") >= col("floor")).drop("floor")


def build_reading_history(train_df: DataFrame) -> DataFrame:
    """Return one row per reader and book, with a rating ``weight``, the reader's count of ``books`` and a ``position``.

    Positions are consecutive within a reader, ordered by the first review of each book. They come from a global sort,
    which range-partitions a long history by time across tasks.
    """
    reader_books = train_df.groupBy(READER_COLUMN, BOOK_COLUMN).agg(
        F.max("rating").alias("rating"), F.min("date_added_ts").alias("added")
    )
    book_counts = reader_books.groupBy(READER_COLUMN).agg(count("*").alias("books"))
    joined = salted_join(
        reader_books,
        book_counts,
        [READER_COLUMN],
        hot=HotKeys.find(train_df, READER_COLUMN),
    )
    weighted = joined.select(
        READER_COLUMN,
        BOOK_COLUMN,
        "added",
        "books",
        (col("rating") / MAX_RATING).alias("weight"),
    )
    return with_global_row_number(
        weighted, [READER_COLUMN, "added", BOOK_COLUMN], "position"
    )


def count_adjacent_books(history: DataFrame) -> DataFrame:
    """For each book and ``candidate``, count the readers who reviewed the two consecutively, in either order."""
    next_books = history.select(
        READER_COLUMN,
        (col("position") - 1).alias("position"),
        col(BOOK_COLUMN).alias("next_book"),
    )
    symmetric_pairs = stack(
        lit(2), BOOK_COLUMN, "next_book", "next_book", BOOK_COLUMN
    ).alias(BOOK_COLUMN, "candidate")
    return (
        history.join(next_books, [READER_COLUMN, "position"])
        .select(symmetric_pairs)
        .groupBy(BOOK_COLUMN, "candidate")
        .count()
    )


def _rank_by_popularity(history: DataFrame) -> DataFrame:
    """Return each book's count of ``readers``, ``popularity`` (its share of history rows) and popularity ``rank``."""
    ranked_books = with_global_row_number(
        history.groupBy(BOOK_COLUMN).agg(count("*").alias("readers")),
        [desc("readers"), BOOK_COLUMN],
        "rank",
    )
    return ranked_books.withColumn("popularity", col("readers") / history.count())


def _compute_transition_probabilities(
    history: DataFrame, ranked_books: DataFrame
) -> DataFrame:
    """Return the smoothed transition probability (``chance``) and per-book ``rank`` of each ``count_adjacent_books`` pair."""
    pairs = join_aggregate(
        count_adjacent_books(history),
        ranked_books.select(BOOK_COLUMN, "readers"),
        [BOOK_COLUMN],
    )
    pairs = join_aggregate(
        pairs,
        ranked_books.select(col(BOOK_COLUMN).alias("candidate"), "popularity"),
        ["candidate"],
    )
    probability = (col("count") / 2 + _SHRINKAGE_READERS * col("popularity")) / (
        col("readers") + _SHRINKAGE_READERS
    )
    transitions = pairs.select(BOOK_COLUMN, "candidate", probability.alias("chance"))
    numbered = with_global_row_number(
        transitions, [BOOK_COLUMN, desc("chance"), "candidate"], "line"
    )
    offsets = numbered.groupBy(BOOK_COLUMN).agg((F.min("line") - 1).alias("start"))
    return (
        join_aggregate(numbered, offsets, [BOOK_COLUMN])
        .withColumn("rank", col("line") - col("start"))
        .drop("line", "start")
    )


def _rank_bucket(rank: Column, top_k: int) -> Column:
    """Assign ranks to buckets that double in size, so an equi-join fetches at most twice the requested ranks."""
    return floor(log2(1 + rank / (2 * top_k))).cast("int")


def _generate_popular_candidates(
    ranked_history: DataFrame,
    reader_stats: DataFrame,
    ranked_books: DataFrame,
    top_k: int,
    hot_books: HotKeys,
    hot_readers: HotKeys,
) -> DataFrame:
    """Return candidates that include each reader's ``top_k`` most popular unread books, with the ``reader_stats`` columns.

    Each such book is either in the global top ``top_k`` or at most ``top_k`` ranks behind a book the reader has read.
    That read book must itself rank within the reader's book count plus ``top_k``.
    """
    candidates = ranked_books.select(
        col(BOOK_COLUMN).alias("candidate"), "popularity", "rank"
    )
    top_books = (
        candidates.filter(col("rank") <= top_k)
        .agg(collect_list(struct("candidate", "popularity")))
        .scalar()
    )
    top_candidates = reader_stats.withColumn("head", top_books).select(
        *reader_stats.columns, inline("head")
    )

    next_ranks = explode(sequence(col("rank") + 1, col("rank") + top_k)).alias("rank")
    next_ranked_books = (
        ranked_books.select(BOOK_COLUMN, next_ranks)
        .join(candidates, "rank")
        .drop("rank")
    )
    popular_read_books = ranked_history.filter(
        col("rank") < col("books") + top_k
    ).select(READER_COLUMN, BOOK_COLUMN)
    popular_read_books = salted_join(
        popular_read_books, reader_stats, [READER_COLUMN], hot=hot_readers
    )
    return top_candidates.unionByName(
        salted_join(
            popular_read_books, next_ranked_books, [BOOK_COLUMN], hot=hot_books
        ).drop(BOOK_COLUMN)
    )
