"""Model the reporting table as a star schema that prevents double counting reviews of co-authored books."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from reviewlake.operators.ranking import dedup_by_key
from reviewlake.operators.rows import union_with_label
from reviewlake.operators.skew import join_aggregate
from reviewlake.scratch import materialize

PRIMARY_KEYS = {
    "fact_reviews": ["review_id"],
    "dim_books": ["book_id"],
    "dim_authors": ["author_id"],
    "book_credits": ["book_id", "author_id"],
}
FOREIGN_KEYS = (
    ("fact_reviews", "dim_books"),
    ("book_credits", "dim_books"),
    ("book_credits", "dim_authors"),
)

_FACT_COLUMNS = (
    "review_id",
    "book_id",
    "user_id",
    "rating",
    "review_text",
    "n_votes",
    "date_added_ts",
)


def build_star_schema(reporting: DataFrame) -> dict[str, DataFrame]:
    """Build the four tables in ``PRIMARY_KEYS``.

    When rows share a key, the first in ascending sort order is kept. Each book's credit weights sum to 1.
    """
    dim_attributes = materialize(
        reporting.select("book_id", "title", "language", "author_id", "name").distinct()
    )
    credits = dim_attributes.select("book_id", "author_id").distinct()
    weights = credits.groupBy("book_id").agg((1 / count("*")).alias("weight"))
    return {
        "fact_reviews": dedup_by_key(reporting.select(*_FACT_COLUMNS), ["review_id"]),
        "dim_books": dedup_by_key(
            dim_attributes.select("book_id", "title", "language"), ["book_id"]
        ),
        "dim_authors": dedup_by_key(
            dim_attributes.select("author_id", "name"), ["author_id"]
        ),
        "book_credits": join_aggregate(credits, weights, ["book_id"]),
    }


def find_integrity_violations(tables: Mapping[str, DataFrame]) -> list[str]:
    """List the tables with duplicate primary keys or orphaned foreign keys, checked in one job over the key columns."""
    violating_rows = {}
    for table, keys in PRIMARY_KEYS.items():
        violating_rows[f"repeated keys in {table}"] = (
            tables[table].groupBy(keys).count().filter("count > 1")
        )
    for table, dimension in FOREIGN_KEYS:
        referenced_keys = tables[table].select(PRIMARY_KEYS[dimension]).distinct()
        violating_rows[f"keys of {table} not in {dimension}"] = referenced_keys.join(
            tables[dimension], PRIMARY_KEYS[dimension], "left_anti"
        )
    violations = union_with_label(
        {message: df.select() for message, df in violating_rows.items()}, "fault"
    ).distinct()
    return sorted(row.fault for row in violations.collect())
