"""Audits of the join keys between reviews, books and authors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from reviewlake.functions import all_of
from reviewlake.functions.numbers import sum_or_zero
from reviewlake.operators.linking import (
    LINK_COLUMNS,
    select_author_details,
    select_book_details,
    bridge_from_array,
    build_bridges_by_kind,
)
from reviewlake.operators.rows import require_not_null, union_with_label
from reviewlake.operators.skew import HotKeys, salted_join

# Each check flags ids that are present in the first source and absent from every source in the list.
_DANGLING_REFERENCE_CHECKS = {
    "unknown_book": ("reviewed", ["catalogued"]),
    "unreviewed_book": ("catalogued", ["reviewed"]),
    "unknown_author": ("main_author", ["known_author"]),
    "unknown_listed_author": ("listed_author", ["known_author"]),
    "uncredited_author": ("known_author", ["main_author", "listed_author"]),
}


def dangling_references(
    reviews: DataFrame, books: DataFrame, authors: DataFrame
) -> DataFrame:
    """Return the ids that are unmatched in either direction, with their occurrence counts.

    A single aggregation counts each id in every source, which replaces five anti-joins and avoids skew from hot keys.
    """
    links = build_bridges_by_kind(books, authors)
    id_sources = {
        "reviewed": (reviews, "book_id"),
        "catalogued": (books, "book_id"),
        "main_author": (links.filter(col("link_kind") == "key"), "author_id"),
        "listed_author": (links.filter(col("link_kind") == "list"), "author_id"),
        "known_author": (authors, "author_id"),
    }
    ids_by_source = {
        source: df.select(
            lit(column).alias("id_kind"), col(column).cast("string").alias("id_value")
        )
        for source, (df, column) in id_sources.items()
    }
    id_counts = (
        require_not_null(union_with_label(ids_by_source, "place"), ["id_value"])
        .groupBy("id_kind", "id_value")
        .agg(*[count_if(col("place") == source).alias(source) for source in id_sources])
    )
    check_columns = [
        when(all_of(col(source) == 0 for source in absent_from), col(present_in)).alias(
            check_name
        )
        for check_name, (present_in, absent_from) in _DANGLING_REFERENCE_CHECKS.items()
    ]
    check_results = id_counts.select("id_value", *check_columns).unpivot(
        "id_value", list(_DANGLING_REFERENCE_CHECKS), "problem", "occurrences"
    )
    return check_results.filter(col("occurrences") > 0).select(
        "problem", "id_value", "occurrences"
    )


def audit_join_fanout(
    reviews_clean: DataFrame, books: DataFrame, authors: DataFrame
) -> DataFrame:
    """Compute how many rows joining on author lists would produce per reviewed book, without materializing them."""
    links = bridge_from_array(books)
    link_counts = links.groupBy("book_id", "author_id").agg(count("*").alias("entries"))
    author_row_counts = (
        select_author_details(authors)
        .groupBy("author_id")
        .agg(count("*").alias("author_rows"))
    )
    credit_counts = (
        salted_join(
            link_counts,
            author_row_counts,
            ["author_id"],
            "left",
            HotKeys.find(links, "author_id"),
        )
        .groupBy("book_id")
        .agg(
            F.sum("entries").alias("link_count"),
            count("author_rows").alias("known_authors"),
            sum_or_zero(col("entries") * coalesce("author_rows", lit(1))).alias(
                "credit_rows"
            ),
        )
    )
    return (
        reviews_clean.groupBy("book_id")
        .agg(count("*").alias("review_count"))
        .join(
            select_book_details(books)
            .groupBy("book_id")
            .agg(count("*").alias("book_rows")),
            "book_id",
        )
        .join(credit_counts, "book_id", "left")
        .fillna(0)
        .withColumn("rows_per_review", col("book_rows") * col("credit_rows"))
        .withColumn("curated_rows", col("review_count") * col("rows_per_review"))
        .drop("credit_rows")
    )


def compare_link_kinds(books: DataFrame, authors: DataFrame) -> DataFrame:
    """Count each book's authors per link kind, and report whether the kinds that yield any authors agree."""
    links = require_not_null(build_bridges_by_kind(books, authors), ["author_id"])
    links_and_books = links.unionByName(
        select_book_details(books).select("book_id"), allowMissingColumns=True
    )
    link_flags = (
        require_not_null(links_and_books, ["book_id"])
        .groupBy("book_id", "author_id")
        .agg(
            *[
                (count_if(col("link_kind") == kind) > 0).cast("int").alias(kind)
                for kind in LINK_COLUMNS
            ]
        )
        .withColumn(
            "backing", when(col("author_id").isNotNull(), sum(map(col, LINK_COLUMNS)))
        )
    )
    num_link_kinds = sum(map(F.max, LINK_COLUMNS))
    agreement_status = (
        when(num_link_kinds == 0, "unlinked")
        .when(F.min("backing") == num_link_kinds, "agree")
        .when(F.max("backing") == num_link_kinds, "overlap")
        .otherwise("conflict")
    )
    return link_flags.groupBy("book_id").agg(
        *[F.sum(kind).alias(f"{kind}_authors") for kind in LINK_COLUMNS],
        count("author_id").alias("all_authors"),
        agreement_status.alias("verdict"),
    )
