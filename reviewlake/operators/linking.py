"""Join books to authors, and reviews to both. IDs are compared as exact strings, and nulls never match."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, posexplode_outer
from pyspark.sql.types import StructType

from reviewlake.operators.in_place import partial_broadcast_join
from reviewlake.operators.ranking import distinct_rows
from reviewlake.operators.rows import project, require_not_null, union_with_label
from reviewlake.operators.skew import HotKeys, salted_join
from reviewlake.schemas import (
    CLEAN_REVIEWS,
    CURATED_REVIEWS,
    SchemaError,
    require_columns,
)
from reviewlake.scratch import materialize

# Catalog column required by each kind of book-to-author link, ordered from most to least reliable.
LINK_COLUMNS = {"key": "author_id", "list": "authors", "name": "author_name"}


def available_link_kinds(books: DataFrame) -> list[str]:
    """Return the link kinds the catalog supports, most reliable first. Only the schema is checked, not the data."""
    kinds = [kind for kind, column in LINK_COLUMNS.items() if column in books.columns]
    if not kinds:
        raise SchemaError(
            f"books needs one of the columns {', '.join(LINK_COLUMNS.values())} to link to authors"
        )
    return kinds


def select_link_kind(books: DataFrame, kind: str) -> DataFrame:
    """Drop all link columns from the catalog except the one for ``kind``."""
    require_columns(books, [LINK_COLUMNS[kind]], "books")
    return books.drop(
        *(column for other_kind, column in LINK_COLUMNS.items() if other_kind != kind)
    )


def prefer_author_list(books: DataFrame) -> DataFrame:
    """Use the ``authors`` array as the link column if present, since it is the only one that includes co-authors."""
    return (
        select_link_kind(books, "list")
        if "list" in available_link_kinds(books)
        else books
    )


def select_book_details(books: DataFrame) -> DataFrame:
    """Select ``book_id``, ``title`` and ``language`` from the catalog."""
    require_columns(books, ["book_id", "title", "language_code"], "books")
    return project(
        books,
        {
            "book_id": _cast_to_string("book_id"),
            "title": "title",
            "language": "language_code",
        },
    )


def select_author_details(authors: DataFrame) -> DataFrame:
    """Select ``author_id`` and ``name`` from the authors table."""
    require_columns(authors, ["author_id", "name"], "authors")
    return authors.select(_cast_to_string("author_id"), "name")


def listed_author_ids(books: DataFrame) -> Column:
    """Return ``authors`` as an array of IDs, whether its elements are IDs or structs with an ``author_id`` field."""
    require_columns(books, ["authors"], "books")
    is_struct_array = isinstance(
        books.schema["authors"].dataType.elementType, StructType
    )
    return col("authors.author_id" if is_struct_array else "authors").cast(
        "array<string>"
    )


def bridge_from_key(books: DataFrame) -> DataFrame:
    """Return one bridge row per catalog row with a non-null ``author_id``, keeping duplicates."""
    require_columns(books, ["book_id", "author_id"], "books")
    return require_not_null(
        books.select(_cast_to_string("book_id"), _cast_to_string("author_id")),
        ["author_id"],
    )


def bridge_from_array(books: DataFrame) -> DataFrame:
    """Explode ``authors`` into one bridge row per element, keeping nulls and duplicates."""
    return books.select(
        _cast_to_string("book_id"), explode(listed_author_ids(books)).alias("author_id")
    )


def bridge_from_name(books: DataFrame, authors: DataFrame) -> DataFrame:
    """Return distinct bridge rows by exact match on ``author_name``. All authors with that name are matched."""
    require_columns(books, ["book_id", "author_name"], "books")
    credits = books.select(_cast_to_string("book_id"), col("author_name").alias("name"))
    author_names = distinct_rows(select_author_details(authors))
    matches = salted_join(
        distinct_rows(credits),
        author_names,
        ["name"],
        hot=HotKeys.find(credits, "name"),
    )
    return distinct_rows(matches.select("book_id", "author_id"))


def build_bridge(books: DataFrame, authors: DataFrame) -> DataFrame:
    """Build the ``(book_id, author_id)`` bridge table from the most reliable link column in the catalog."""
    match available_link_kinds(books)[0]:
        case "key":
            return bridge_from_key(books)
        case "list":
            return bridge_from_array(books)
        case _:
            return bridge_from_name(books, authors)


def build_bridges_by_kind(books: DataFrame, authors: DataFrame) -> DataFrame:
    """Union the bridge tables built from each available link column, labeled by ``link_kind``."""
    return union_with_label(
        {
            kind: build_bridge(select_link_kind(books, kind), authors)
            for kind in available_link_kinds(books)
        },
        "link_kind",
    )


def explode_author_credits(books: DataFrame) -> DataFrame:
    """Explode ``authors`` structs with 1-based positions. A null or empty array yields one row with null author fields."""
    exploded = books.select("*", posexplode_outer("authors").alias("index", "entry"))
    position = (col("index") + 1).alias("author_position")
    return exploded.select(
        "book_id", "title", "language_code", position, "entry.author_id", "entry.role"
    )


def join_books(
    reviews: DataFrame, books: DataFrame, hot_books: HotKeys | None = None
) -> DataFrame:
    """Add ``title`` and ``language``. Unmatched reviews are dropped; duplicate catalog rows cause fan-out."""
    return salted_join(reviews, select_book_details(books), ["book_id"], hot=hot_books)


def join_bridge(
    df: DataFrame, bridge: DataFrame, hot_books: HotKeys | None = None
) -> DataFrame:
    """Inner-join to the bridge table on ``book_id``, producing one row per match and dropping unmatched rows."""
    return salted_join(df, bridge, ["book_id"], hot=hot_books)


def join_authors(
    df: DataFrame, authors: DataFrame, hot_authors: HotKeys | None = None
) -> DataFrame:
    """Left-join the author's ``name``. Unmatched rows are kept with both ``author_id`` and ``name`` set to null."""
    author_lookup = select_author_details(authors).withColumn(
        "_known_id", col("author_id")
    )
    joined = salted_join(df, author_lookup, ["author_id"], "left", hot_authors)
    return joined.withColumn("author_id", col("_known_id")).select(*df.columns, "name")


def join_catalog(
    reviews: DataFrame,
    books: DataFrame,
    bridge_with_names: DataFrame,
    hot_books: HotKeys | None = None,
    source: DataFrame | None = None,
) -> DataFrame:
    """Combine ``join_books`` and ``join_bridge`` in one shuffle of the reviews, given a bridge from ``join_authors``.

    The two lookups are not pre-joined, because a heavily duplicated book ID would fan out quadratically even if
    no review references it.
    """
    return partial_broadcast_join(
        reviews,
        [select_book_details(books), bridge_with_names],
        ["book_id"],
        source,
        hot=hot_books,
    )


def curate_reviews(
    reviews_clean: DataFrame,
    books: DataFrame,
    authors: DataFrame,
    bridge: DataFrame | None = None,
    hot_books: HotKeys | None = None,
    source: DataFrame | None = None,
) -> DataFrame:
    """Build the curated table: one row per matching combination of clean review, catalog row, bridge row and author row.

    The bridge is joined to authors first and materialized so that its size is known. Review text is therefore shuffled
    once, or not at all for a small catalog. If ``source``, the stored table behind the reviews, is given, rows of
    the most reviewed books are not shuffled regardless of catalog size.
    """
    bridge_with_names = materialize(
        join_authors(
            build_bridge(books, authors) if bridge is None else bridge, authors
        )
    )
    curated = join_catalog(
        reviews_clean.select(CLEAN_REVIEWS.names),
        books,
        bridge_with_names,
        hot_books,
        source,
    )
    return curated.select(CURATED_REVIEWS.names)


def _cast_to_string(name: str) -> Column:
    return col(name).cast("string").alias(name)
