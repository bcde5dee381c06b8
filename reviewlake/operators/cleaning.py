"""Silver-layer validation and deduplication rules for raw reviews."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from reviewlake.functions import all_of, pushdown_barrier
from reviewlake.functions.dates import parse_date_added
from reviewlake.functions.numbers import to_int
from reviewlake.functions.text import has_min_length, is_blank, trim_text
from reviewlake.operators.in_place import dedup_in_place
from reviewlake.operators.ranking import dedup_by_key
from reviewlake.operators.rows import (
    MAX_RATING,
    MIN_RATING,
    MIN_TEXT_LENGTH,
    conform_types,
    filter_min_length,
    filter_range,
    require_not_null,
)
from reviewlake.schemas import CLEAN_REVIEWS, RAW_REVIEWS, require_columns

REVIEW_ID_COLUMNS = ("review_id", "book_id", "user_id")
RATING_COLUMNS = (*REVIEW_ID_COLUMNS, "rating")

_CLEAN_TYPES = {field.name: field.dataType.simpleString() for field in CLEAN_REVIEWS}


def standardize_reviews(reviews: DataFrame) -> DataFrame:
    """Cast the seven review columns to the clean schema's types and trim the text. No rows are dropped."""
    require_columns(reviews, RAW_REVIEWS.names, "reviews")
    return conform_types(reviews, _CLEAN_TYPES).withColumn(
        "review_text", trim_text("review_text")
    )


def filter_valid_reviews(reviews: DataFrame) -> DataFrame:
    """Return standardized rows with all three ids, an in-range rating and the minimum text length. Supports streaming."""
    reviews_with_ids = require_not_null(standardize_reviews(reviews), REVIEW_ID_COLUMNS)
    return filter_min_length(filter_range(reviews_with_ids, "rating"), "review_text")


def rejection_reason() -> Column:
    """Return the first validation rule a raw review fails, or null if and only if ``filter_valid_reviews`` keeps it."""
    rating = to_int("rating")
    return (
        when(~all_of(col(name).isNotNull() for name in REVIEW_ID_COLUMNS), "null_id")
        .when(col("rating").isNull(), "null_rating")
        .when(rating.isNull(), "unreadable_rating")
        .when(~rating.between(MIN_RATING, MAX_RATING), "rating_out_of_range")
        .when(col("review_text").isNull(), "null_text")
        .when(~has_min_length(trim_text("review_text"), MIN_TEXT_LENGTH), "short_text")
    )


def clean_reviews(reviews: DataFrame, in_place: bool = False) -> DataFrame:
    """Validate and deduplicate by ``review_id``, keeping the first row ordered by the other six columns, nulls last.

    Validation runs first, so an invalid duplicate never replaces a valid row. With ``in_place``, only duplicated reviews
    are shuffled, at the cost of extra scans. This is worthwhile when the result is computed once and stored.
    """
    dedup = dedup_in_place if in_place else dedup_by_key
    return dedup(
        filter_valid_reviews(reviews).select(CLEAN_REVIEWS.names), ["review_id"]
    )


def clean_ratings(reviews: DataFrame) -> DataFrame:
    """Return the id and rating columns of ``clean_reviews`` without shuffling the review text.

    These columns come first in the deduplication sort order, so the remaining columns cannot affect the result.
    """
    return dedup_by_key(
        filter_valid_reviews(reviews).select(*RATING_COLUMNS), ["review_id"]
    )


def drop_blank_user_ids(reviews: DataFrame) -> DataFrame:
    """Drop rows with a blank user id, which identifies no one and would otherwise appear as the most active reader."""
    return reviews.filter(~is_blank("user_id"))


def with_date_added_ts(reviews: DataFrame) -> DataFrame:
    """Add ``date_added_ts``, the timestamp parsed from ``date_added``. It is null for undated reviews."""
    return reviews.withColumn("date_added_ts", parse_date_added("date_added"))


def filter_dated_reviews(reviews: DataFrame) -> DataFrame:
    """Add ``date_added_ts`` and keep only the reviews with a parseable date."""
    parsed = reviews.withColumn(
        "date_added_ts", pushdown_barrier(parse_date_added("date_added"))
    )
    return require_not_null(parsed, ["date_added_ts"])
