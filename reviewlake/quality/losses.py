"""Reports on rows that cleaning drops or does not detect, used to reconcile raw and gold row counts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    create_map,
    inline,
    lit,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from reviewlake.functions.numbers import sum_or_zero, to_int
from reviewlake.functions.text import fingerprint, trim_text
from reviewlake.operators.cleaning import (
    drop_blank_user_ids,
    rejection_reason,
    with_date_added_ts,
)
from reviewlake.operators.linking import (
    select_author_details,
    select_book_details,
    build_bridge,
)
from reviewlake.operators.ranking import find_duplicate_rows
from reviewlake.operators.skew import HotKeys, salted_join
from reviewlake.schemas import RAW_REVIEWS

# Maps each rejection reason to the number of validation stages (out of three) that the row passed.
_STAGES_PASSED = {
    "null_id": 0,
    "null_rating": 1,
    "unreadable_rating": 1,
    "rating_out_of_range": 1,
    "null_text": 2,
    "short_text": 2,
}
_RULE_STAGES = ("raw", "ids_present", "rating_valid", "text_long_enough")
_JOIN_STAGES = ("deduplicated", "book_found", "link_found", "author_found")


def find_rejected_reviews(reviews: DataFrame) -> DataFrame:
    """Return the raw rows that ``clean_reviews`` drops, unmodified, with an added ``reason`` column."""
    flagged = reviews.select(*RAW_REVIEWS.names, rejection_reason().alias("reason"))
    valid = flagged.filter(col("reason").isNull()).drop("reason")
    order_cols = [
        "book_id",
        "user_id",
        to_int("rating"),
        trim_text("review_text"),
        "n_votes",
        "date_added",
    ]
    duplicates = find_duplicate_rows(
        valid, ["review_id"], order_cols, HotKeys.find(reviews, "review_id")
    )
    return flagged.filter(col("reason").isNotNull()).unionByName(
        duplicates.withColumn("reason", lit("duplicate"))
    )


def build_loss_funnel(
    reviews: DataFrame, books: DataFrame, authors: DataFrame
) -> DataFrame:
    """Return an eight-row funnel counting the reviews remaining and dropped at each cleaning rule and join.

    Reviews are scanned once and only their IDs are shuffled. Each deduplicated review is attributed to the minimum
    ``book_id`` among its valid rows.
    """
    stages_by_reason = create_map(
        *[lit(item) for pair in _STAGES_PASSED.items() for item in pair]
    )
    stages_passed = coalesce(stages_by_reason[rejection_reason()], lit(3)).alias(
        "passed"
    )
    per_review = (
        reviews.select("review_id", col("book_id").cast("string"), stages_passed)
        .groupBy("review_id")
        .agg(
            F.min(when(col("passed") == 3, col("book_id"))).alias("book_id"),
            *[
                count_if(col("passed") >= i).alias(stage)
                for i, stage in enumerate(_RULE_STAGES)
            ],
        )
    )
    per_book = per_review.groupBy("book_id").agg(
        count("book_id").alias("survivors"),
        *[F.sum(stage).alias(stage) for stage in _RULE_STAGES],
    )
    joins_passed = zeroifnull("reach")
    dedup_count = col("survivors")
    totals = per_book.join(_count_joins_passed(books, authors), "book_id", "left").agg(
        *[sum_or_zero(stage).alias(stage) for stage in _RULE_STAGES],
        *[
            sum_or_zero(when(joins_passed >= i, dedup_count)).alias(stage)
            for i, stage in enumerate(_JOIN_STAGES)
        ],
    )
    stages = (*_RULE_STAGES, *_JOIN_STAGES)
    stage_structs = [
        struct(
            lit(stage_no).alias("stage_no"),
            lit(stage).alias("stage"),
            col(stage).alias("rows_left"),
            (col(prev_stage) - col(stage)).alias("rows_lost"),
        )
        for stage_no, (prev_stage, stage) in enumerate(
            zip((stages[0], *stages[:-1]), stages, strict=True), start=1
        )
    ]
    return totals.select(inline(array(*stage_structs)))


def _count_joins_passed(books: DataFrame, authors: DataFrame) -> DataFrame:
    """Count the joins that each book's reviews pass: 1 (book found), 2 (author link found) or 3 (author found)."""
    bridge = build_bridge(books, authors)
    matched_links = salted_join(
        bridge,
        select_author_details(authors).select("author_id").distinct(),
        ["author_id"],
    )
    with_book, with_link, with_author = (
        df.select("book_id", lit(joins_passed).alias("reach"))
        for joins_passed, df in enumerate(
            (select_book_details(books), bridge, matched_links), start=1
        )
    )
    return (
        with_book.unionByName(with_link)
        .unionByName(with_author)
        .groupBy("book_id")
        .agg(F.max("reach").alias("reach"))
    )


def find_duplicate_conflicts(reviews: DataFrame) -> DataFrame:
    """Return the row, distinct version and valid row counts and differing columns of each duplicated ``review_id``."""
    compare_cols = [name for name in RAW_REVIEWS.names if name != "review_id"]
    versions = (
        reviews.filter(col("review_id").isNotNull())
        .withColumn("valid", rejection_reason().isNull())
        .withColumn("review_text", fingerprint("review_text"))
        .groupBy("review_id", *compare_cols, "valid")
        .agg(count("*").alias("copies"))
    )

    def has_conflict(name: str) -> Column:
        # Hashing treats null as a distinct value, and unlike strings, hashes avoid a sort-based aggregation.
        return F.min(xxhash64(name)) != F.max(xxhash64(name))

    conflicts = versions.groupBy("review_id").agg(
        F.sum("copies").alias("copies"),
        count("*").alias("versions"),
        sum_or_zero(when(col("valid"), col("copies"))).alias("valid_copies"),
        concat_ws(
            ",", *[when(has_conflict(name), name) for name in compare_cols]
        ).alias("differing_columns"),
    )
    return conflicts.filter(col("copies") > 1)


def repeat_reviews(reviews_clean: DataFrame) -> DataFrame:
    """Return the first review, last review and rating change for each user and book with multiple reviews.

    Reviews are ordered by date, nulls first.
    """
    review = struct("date_added_ts", "review_id", "rating")
    return (
        with_date_added_ts(drop_blank_user_ids(reviews_clean))
        .groupBy("user_id", "book_id")
        .agg(
            count("*").alias("review_count"),
            F.min(review).alias("first"),
            F.max(review).alias("last"),
        )
        .filter(col("review_count") > 1)
        .select(
            "user_id",
            "book_id",
            "review_count",
            col("first.review_id").alias("first_review_id"),
            col("last.review_id").alias("last_review_id"),
            (col("last.rating") - col("first.rating")).alias("rating_change"),
        )
    )
