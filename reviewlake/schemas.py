"""Schema definitions for the raw exports and all stored tables."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
TIMESTAMP = TimestampType()


class SchemaError(ValueError):
    """Raised when a required column is missing or has the wrong type."""


def make_schema(**fields: DataType) -> StructType:
    """Build a schema of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def field_types(schema: StructType) -> dict[str, DataType]:
    """Return a mapping of field name to data type, in schema order."""
    return {field.name: field.dataType for field in schema}


RAW_REVIEWS = make_schema(
    review_id=STRING,
    book_id=STRING,
    user_id=STRING,
    rating=STRING,
    review_text=STRING,
    n_votes=STRING,
    date_added=STRING,
)
RAW_AUTHORS = make_schema(author_id=STRING, name=STRING)

# Book exports reference authors by foreign key, by nested list (the usual case) or by name.
_BOOK_FIELDS = {"book_id": STRING, "title": STRING, "language_code": STRING}
RAW_BOOKS = {
    "key": make_schema(**_BOOK_FIELDS, author_id=STRING),
    "list": make_schema(
        **_BOOK_FIELDS, authors=ArrayType(make_schema(author_id=STRING, role=STRING))
    ),
    "name": make_schema(**_BOOK_FIELDS, author_name=STRING),
}
EXPORT_SCHEMAS = {
    "reviews": RAW_REVIEWS,
    "books": RAW_BOOKS["list"],
    "authors": RAW_AUTHORS,
}

REVIEW_CHANGES = make_schema(
    change_id=BIGINT,
    change_type=STRING,
    changed_at=TIMESTAMP,
    received_at=TIMESTAMP,
    **field_types(RAW_REVIEWS),
)

CLEAN_REVIEWS = make_schema(**field_types(RAW_REVIEWS) | {"rating": INT})
BOOK_AUTHORS = make_schema(book_id=STRING, author_id=STRING)
CURATED_REVIEWS = make_schema(
    review_id=STRING,
    book_id=STRING,
    title=STRING,
    author_id=STRING,
    name=STRING,
    user_id=STRING,
    rating=INT,
    review_text=STRING,
    language=STRING,
    n_votes=STRING,
    date_added=STRING,
)
FEATURES = make_schema(
    book_id=STRING,
    review_id=STRING,
    title=STRING,
    author_id=STRING,
    name=STRING,
    user_id=STRING,
    rating=INT,
    review_text=STRING,
    language=STRING,
    n_votes=INT,
    date_added=STRING,
    review_length=INT,
    avg_rating_per_book=DOUBLE,
    num_reviews_per_book=BIGINT,
)
REPORTING = make_schema(
    **field_types(CURATED_REVIEWS) | {"n_votes": INT}, date_added_ts=TIMESTAMP
)
MERGED_AGGREGATES = make_schema(
    avg_rating_per_book=DOUBLE,
    num_reviews_per_book=BIGINT,
    avg_rating_per_author=DOUBLE,
    min_words=INT,
    max_words=INT,
    avg_words=DOUBLE,
    total_words=BIGINT,
)


def require_columns(df: DataFrame, columns: Iterable[str], table_name: str) -> None:
    """Raise a ``SchemaError`` listing all missing columns if ``df`` lacks any of ``columns``."""
    present = df.columns
    missing = [name for name in columns if name not in present]
    if missing:
        raise SchemaError(
            f"{table_name} lacks the column(s) {', '.join(missing)}; it has {', '.join(present)}"
        )


def require_schema(df: DataFrame, schema: StructType, table_name: str) -> None:
    """Raise a ``SchemaError`` unless ``df`` has all columns and types in ``schema``. Extra columns are allowed."""
    require_columns(df, schema.names, table_name)
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{field.name} is {actual_types[field.name]}, not {field.dataType.simpleString()}"
        for field in schema
        if actual_types[field.name] != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaError(f"{table_name}: {'; '.join(mismatches)}")
