"""Build the feature table: one row per review with a known author, including review length and book rating metrics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from reviewlake.functions.numbers import to_int
from reviewlake.functions.text import (
    has_min_length,
    normalize_text,
    trim_text,
    word_count,
)
from reviewlake.operators.aggregates import book_metrics
from reviewlake.operators.in_place import dedup_in_place, partial_broadcast_join
from reviewlake.operators.linking import (
    select_author_details,
    select_book_details,
    build_bridge,
)
from reviewlake.operators.ranking import dedup_by_key
from reviewlake.operators.rows import MIN_TEXT_LENGTH, conform_types, require_not_null
from reviewlake.operators.skew import HotKeys, salted_join
from reviewlake.schemas import CURATED_REVIEWS, FEATURES, require_columns
from reviewlake.scratch import materialize

# Column types that gold consumers rely on. review_id and date_added are passed through unchanged.
GOLD_TYPES = {
    "book_id": "string",
    "author_id": "string",
    "user_id": "string",
    "rating": "int",
    "n_votes": "int",
}

# When a review has several curated rows, keep the first in ascending order of these columns.
CREDIT_SORT_COLUMNS = ("title", "author_id", "name", "language")

# Break ties on the book metric inputs before the text, so the metrics can be computed without shuffling the text.
_DEDUP_SORT_COLUMNS = (*CREDIT_SORT_COLUMNS, "book_id", "user_id", "rating")


def clean_curated(curated: DataFrame, in_place: bool = False) -> DataFrame:
    """Deduplicate to one row per review, with a known author, lowercase text, trimmed names and integer votes."""
    deduped = _deduplicate_curated(curated, CURATED_REVIEWS.names, in_place)
    return conform_types(
        _trim_title_and_name(deduped).withColumn(
            "review_text", normalize_text("review_text")
        ),
        GOLD_TYPES,
    )


def attach_book_metrics(
    reviews: DataFrame,
    metrics: DataFrame,
    hot_books: HotKeys | None = None,
    source: DataFrame | None = None,
) -> DataFrame:
    """Left-join per-book metrics to reviews. A window would send all reviews of a popular book to a single task.

    If ``source``, the stored table behind ``reviews``, is given, rows of the most reviewed books are not shuffled.
    """
    lookup = metrics if source is None else materialize(metrics)
    return partial_broadcast_join(
        reviews, [lookup], ["book_id"], source, "left", hot_books
    )


def build_features(
    curated: DataFrame, hot_books: HotKeys | None = None, in_place: bool = False
) -> DataFrame:
    """Build the feature table from curated reviews.

    Book metrics count each retained review once and are computed without shuffling the text.
    Use ``in_place`` for a stored table: it adds extra scans to avoid shuffling most rows.
    """
    reviews = clean_curated(curated, in_place).withColumn(
        "review_length", word_count("review_text")
    )
    ratings = _deduplicate_curated(
        curated, ["review_id", *_DEDUP_SORT_COLUMNS], in_place
    )
    metrics = book_metrics(
        conform_types(
            ratings, {name: GOLD_TYPES[name] for name in ("book_id", "rating")}
        )
    )
    hot_books = hot_books or HotKeys.find(curated, "book_id")
    return attach_book_metrics(
        reviews, metrics, hot_books, curated if in_place else None
    ).select(FEATURES.names)


def lead_credits(books: DataFrame, authors: DataFrame) -> DataFrame:
    """Return the title, author and language used in the feature table, one row per book with a known author.

    A book's curated rows are the cross product of its catalog rows and authors, so the first in sort order combines
    the first catalog row with the first author. Deduplicating each side separately avoids building the cross product.
    """
    author_names = dedup_by_key(select_author_details(authors), ["author_id"])
    credits = salted_join(build_bridge(books, authors), author_names, ["author_id"])
    primary_credits = dedup_by_key(select_book_details(books), ["book_id"]).join(
        dedup_by_key(credits, ["book_id"]), "book_id"
    )
    return _trim_title_and_name(primary_credits)


def build_features_from_clean(
    reviews_clean: DataFrame,
    book_lookup: DataFrame,
    hot_books: HotKeys | None = None,
    source: DataFrame | None = None,
) -> DataFrame:
    """Build feature rows directly from clean reviews, for jobs that do not need the curated table.

    ``book_lookup`` is the output of ``lead_credits``, with or without book metrics; reviews with no matching book are
    dropped. See ``attach_book_metrics`` for ``source``.
    """
    normalized = reviews_clean.withColumns(
        {
            "review_text": normalize_text("review_text"),
            "n_votes": to_int("n_votes"),
            "review_length": word_count(col("review_text")),
        }
    )
    joined = partial_broadcast_join(
        normalized, [materialize(book_lookup)], ["book_id"], source, hot=hot_books
    )
    available_columns = joined.columns
    return joined.select([name for name in FEATURES.names if name in available_columns])


def _deduplicate_curated(
    curated: DataFrame, columns: Sequence[str], in_place: bool
) -> DataFrame:
    """Return ``columns`` from each review's first row in sort order, ignoring rows with null required fields.

    The review is dropped if that row's normalized text is too short.
    """
    require_columns(curated, CURATED_REVIEWS.names, "curated reviews")
    non_null = require_not_null(
        curated, ["rating", "review_text", "book_id", "author_id"]
    )
    # Lowercasing never shortens text, so it only affects the check when the trimmed text is too short.
    trimmed_ok, normalized_ok = (
        has_min_length(transform("review_text"), MIN_TEXT_LENGTH)
        for transform in (trim_text, normalize_text)
    )
    flagged = non_null.select(
        *columns, (~trimmed_ok & ~normalized_ok).alias("too_short")
    )
    dedup = dedup_in_place if in_place else dedup_by_key
    return (
        dedup(flagged, ["review_id"], [*_DEDUP_SORT_COLUMNS, "too_short"])
        .filter("NOT too_short")
        .drop("too_short")
    )


def _trim_title_and_name(df: DataFrame) -> DataFrame:
    return df.withColumns({"title": trim_text("title"), "name": trim_text("name")})
