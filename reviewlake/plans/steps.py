"""Individual pipeline steps exposed as standalone jobs, for inspecting their effect on the real tables.

They answer questions such as "which rows pass the length filter?" without running the surrounding stages.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import posexplode

from reviewlake.functions import numbers, text
from reviewlake.inputs import open_inputs
from reviewlake.operators import (
    aggregates,
    cleaning,
    features,
    linking,
    ranking,
    reporting,
    rows,
)
from reviewlake.plans.lakehouse import Lakehouse
from reviewlake.schemas import RAW_AUTHORS, RAW_REVIEWS
from reviewlake.sources import catalog, folders, json_lines

ROWS_BY_RATING_SQL = (
    "SELECT rating, count(*) AS row_count FROM IDENTIFIER(:table) GROUP BY rating"
)


def read_json(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Read the raw author export from JSON Lines files, keeping malformed lines in a corrupt-record column."""
    path = Lakehouse.at(spark, root).bronze("authors")
    json_lines.write_lines(open_inputs(spark, data_dir).export("authors"), path)
    return json_lines.read_json(spark, path, RAW_AUTHORS)


def read_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored reviews using the schema of their Parquet files."""
    return folders.read_parquet(spark, open_inputs(spark, data_dir).path("reviews"))


def write_parquet(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write the book-to-author bridge table to the silver layer and read it back."""
    inputs = open_inputs(spark, data_dir)
    path = Lakehouse.at(spark, root).silver("book_authors")
    folders.write_parquet(linking.build_bridge(inputs.books, inputs.authors), path)
    return folders.read_parquet(spark, path)


def replace_in_place(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Copy the raw reviews to the silver layer, overwrite the copy with its valid rows and read it back."""
    path = Lakehouse.at(spark, root).silver("reviews")
    folders.write_parquet(open_inputs(spark, data_dir).reviews, path)
    return folders.replace_in_place(
        cleaning.filter_valid_reviews(folders.read_parquet(spark, path)), path
    )


def write_gold(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write the feature table, derived directly from the clean reviews, to the gold layer and read it back."""
    path = Lakehouse.at(spark, root).gold("features_v1")
    folders.write_gold(open_inputs(spark, data_dir).features, path)
    return folders.read_gold(spark, path)


def read_gold(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Write the curated table to a gold layer in a non-default format (ORC) and read it back."""
    lake = Lakehouse.at(spark, root, fmt="orc")
    lake.store_gold("curated_reviews", open_inputs(spark, data_dir).curated)
    return folders.read_gold(spark, lake.gold("curated_reviews"), lake.fmt)


def query_table(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Publish the curated table and count its rows per rating in SQL."""
    table_name = Lakehouse.at(spark, root).table("curated_reviews")
    catalog.publish_dataframe(open_inputs(spark, data_dir).curated, table_name)
    return catalog.query_table(spark, ROWS_BY_RATING_SQL, {"table": table_name})


def require_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw reviews whose three id columns are all non-null."""
    return rows.require_not_null(
        open_inputs(spark, data_dir).reviews, cleaning.REVIEW_ID_COLUMNS
    )


def to_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw rating and vote count alongside its parsed integer value."""
    reviews = open_inputs(spark, data_dir).reviews.select(
        "review_id", "rating", "n_votes"
    )
    return reviews.withColumns(
        {
            "rating_int": numbers.to_int("rating"),
            "n_votes_int": numbers.to_int("n_votes"),
        }
    )


def filter_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the standardized reviews with a rating from 1 to 5."""
    return rows.filter_range(
        cleaning.standardize_reviews(open_inputs(spark, data_dir).reviews), "rating"
    )


def filter_min_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the standardized reviews with at least ten characters of text."""
    return rows.filter_min_length(
        cleaning.standardize_reviews(open_inputs(spark, data_dir).reviews),
        "review_text",
    )


def is_blank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag blank user ids and blank text in the raw reviews."""
    flags = [
        text.is_blank("user_id").alias("blank_user"),
        text.is_blank("review_text").alias("blank_text"),
    ]
    return open_inputs(spark, data_dir).reviews.select("review_id", *flags)


def project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the book columns used in the gold layer and rename them to match its schema."""
    column_mapping = {
        "book_id": "book_id",
        "title": "title",
        "language": "language_code",
    }
    return rows.project(open_inputs(spark, data_dir).books, column_mapping)


def conform_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the curated table to the gold types, which converts the vote count to an integer."""
    return rows.conform_types(open_inputs(spark, data_dir).curated, features.GOLD_TYPES)


def fill_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing languages and vote counts in the typed curated table with defaults."""
    return rows.fill_defaults(
        conform_types(spark, data_dir), reporting.REPORTING_DEFAULTS
    )


def drop_invalid_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the curated rows whose four ids are not blank and whose rating is in range."""
    return rows.drop_invalid_records(
        open_inputs(spark, data_dir).curated, reporting.REPORTING_KEYS
    )


def bridge_from_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build book-to-author links from the ``author_id`` column of the books table."""
    return linking.bridge_from_key(open_inputs(spark, data_dir).books)


def bridge_from_array(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build book-to-author links from the author lists in the books table."""
    return linking.bridge_from_array(open_inputs(spark, data_dir).books)


def bridge_from_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build book-to-author links by exact match on author name."""
    inputs = open_inputs(spark, data_dir)
    return linking.bridge_from_name(inputs.books, inputs.authors)


def join_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the clean reviews to books to add title and language, dropping unmatched reviews."""
    inputs = open_inputs(spark, data_dir)
    return linking.join_books(inputs.clean, inputs.books, inputs.hot_books)


def join_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each clean review's ids and rating to the bridge table, producing one row per author link."""
    inputs = open_inputs(spark, data_dir)
    return linking.join_bridge(
        inputs.ratings,
        linking.build_bridge(inputs.books, inputs.authors),
        inputs.hot_books,
    )


def join_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the bridge table to authors to add names, keeping unmatched links with a null author."""
    inputs = open_inputs(spark, data_dir)
    return linking.join_authors(
        linking.build_bridge(inputs.books, inputs.authors), inputs.authors
    )


def attach_book_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each clean review's ids and rating with its book's average rating and review count."""
    inputs = open_inputs(spark, data_dir)
    return features.attach_book_metrics(
        inputs.ratings, aggregates.book_metrics(inputs.ratings), inputs.hot_books
    )


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw reviews."""
    return aggregates.row_count(open_inputs(spark, data_dir).reviews)


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null and non-null values in each column of the raw reviews."""
    return aggregates.null_counts(
        open_inputs(spark, data_dir).reviews, RAW_REVIEWS.names
    )


def blank_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw reviews with blank text."""
    return aggregates.blank_count(open_inputs(spark, data_dir).reviews, "review_text")


def dedup_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the raw reviews by id, keeping the row that sorts first by the other columns, valid or not."""
    return ranking.dedup_by_key(open_inputs(spark, data_dir).reviews, ["review_id"])


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact duplicates from the raw reviews."""
    return ranking.distinct_rows(open_inputs(spark, data_dir).reviews)


def avg_rating_per_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average rating of the clean reviews per book, including books missing from the books table."""
    return aggregates.avg_rating_per_book(open_inputs(spark, data_dir).ratings)


def reviews_per_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the clean reviews per book, including books missing from the books table."""
    return aggregates.reviews_per_book(open_inputs(spark, data_dir).ratings)


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten clean reviews, ordered by id."""
    return rows.preview(open_inputs(spark, data_dir).clean, 10, ["review_id"])


def trim_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim leading and trailing spaces from each raw review's text."""
    reviews = open_inputs(spark, data_dir).reviews
    return reviews.select(
        "review_id", text.trim_text("review_text").alias("review_text")
    )


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase and trim each raw review's text."""
    reviews = open_inputs(spark, data_dir).reviews
    return reviews.select(
        "review_id", text.normalize_text("review_text").alias("review_text")
    )


def text_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the length of each raw review's text in code points."""
    reviews = open_inputs(spark, data_dir).reviews
    return reviews.select(
        "review_id", text.text_length("review_text").alias("text_length")
    )


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each raw review's text on single spaces and return one row per token, with its zero-based position."""
    tokens = posexplode(text.tokenize("review_text")).alias("position", "token")
    return open_inputs(spark, data_dir).reviews.select("review_id", tokens)


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each raw review's text."""
    reviews = open_inputs(spark, data_dir).reviews
    return reviews.select(
        "review_id", text.word_count("review_text").alias("review_length")
    )


def standardize_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the casing of each book title for reporting."""
    return open_inputs(spark, data_dir).books.select(
        "book_id", text.standardize_case("title").alias("title")
    )


def clean_curated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the second cleaning pass to the curated table, which runs just before features are added."""
    return features.clean_curated(open_inputs(spark, data_dir).curated)
