"""Jobs for the bronze-to-gold pipeline.

Each job reads the tables in ``data_dir``, writes its layers under ``root`` and returns the data it reads back. If
``root`` is omitted, the job uses a new directory under the cluster's shared directory.
"""

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from reviewlake.functions.text import is_blank
from reviewlake.inputs import Inputs, open_inputs
from reviewlake.operators import (
    aggregates,
    cleaning,
    linking,
    profiling,
    reporting,
    star,
)
from reviewlake.operators.rows import union_with_label
from reviewlake.plans import run
from reviewlake.plans.lakehouse import Lakehouse, VerificationError
from reviewlake.schemas import (
    CLEAN_REVIEWS,
    CURATED_REVIEWS,
    EXPORT_SCHEMAS,
    FEATURES,
    MERGED_AGGREGATES,
    REPORTING,
    require_schema,
)
from reviewlake.session import run_concurrently
from reviewlake.sources.catalog import publish_dataframe, query_table
from reviewlake.sources.folders import replace_in_place, write_parquet
from reviewlake.sources.json_lines import read_json, filter_well_formed, write_lines

ROWS_BY_LANGUAGE_SQL = """
    SELECT language,
           count(*) AS row_count,
           count(DISTINCT review_id) AS review_count,
           count(DISTINCT book_id) AS book_count,
           count_if(author_id IS NULL) AS rows_without_author
    FROM IDENTIFIER(:table)
    GROUP BY language
"""
PREVIEW_SQL = "SELECT * FROM IDENTIFIER(:table) LIMIT 10"
GOLD_BY_AUTHOR_SQL = """
    SELECT curated.author_id, curated_rows, review_count, coalesce(feature_rows, 0) AS feature_rows, avg_words
    FROM (SELECT author_id, count(*) AS curated_rows, count(DISTINCT review_id) AS review_count
          FROM IDENTIFIER(:curated_reviews) GROUP BY author_id) curated
    LEFT JOIN (SELECT author_id, count(*) AS feature_rows, avg(review_length) AS avg_words
               FROM IDENTIFIER(:features_v1) GROUP BY author_id) features
      ON curated.author_id = features.author_id
"""
CREDITED_REVIEWS_SQL = """
    SELECT review_id, author_id, book_id, user_id, rating, review_text, n_votes, date_added_ts,
           title, language, name, weight
    FROM IDENTIFIER(:fact_reviews)
    JOIN (SELECT * FROM IDENTIFIER(:book_credits)
          JOIN IDENTIFIER(:dim_books) USING (book_id)
          JOIN IDENTIFIER(:dim_authors) USING (author_id)) credits USING (book_id)
"""


class SimulatedFailure(Exception):
    """Raised to abort a run deliberately and simulate a failure."""


def read_reviews_json(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Read the raw review export with its declared schema, keeping malformed lines in a corrupt-record column."""
    lake = _prepare_bronze_lakehouse(spark, data_dir, root, "reviews")
    return read_json(spark, lake.bronze("reviews"), EXPORT_SCHEMAS["reviews"])


def read_books_json(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Read the raw book export and explode its nested author lists into one row per author credit."""
    lake = _prepare_bronze_lakehouse(spark, data_dir, root, "books")
    return linking.explode_author_credits(
        filter_well_formed(
            read_json(spark, lake.bronze("books"), EXPORT_SCHEMAS["books"])
        )
    )


def bronze_to_silver(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Convert the three JSON Lines exports to silver Parquet and return a report that reconciles every input line."""
    return _prepare_bronze_lakehouse(spark, data_dir, root, *EXPORT_SCHEMAS).ingest()


def profile_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing ids, ratings and texts in the raw reviews."""
    return profiling.profile_reviews(open_inputs(spark, data_dir).reviews)


def parse_date_added(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw review's date to a timestamp and label it as missing, parsed or unparsed."""
    reviews = cleaning.with_date_added_ts(
        open_inputs(spark, data_dir).reviews.select("review_id", "date_added")
    )
    status = when(is_blank("date_added"), "missing").when(
        col("date_added_ts").isNull(), "unparsed"
    )
    return reviews.withColumn("status", status.otherwise("parsed"))


def clean_reviews(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Copy the raw reviews to the silver layer, then overwrite them with one valid row per review."""
    lake = Lakehouse.at(spark, root)
    write_parquet(open_inputs(spark, data_dir).reviews, lake.silver("reviews"))
    return lake.clean()


def build_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the book-to-author links derived from each link column of the books table."""
    inputs = open_inputs(spark, data_dir)
    return linking.build_bridges_by_kind(inputs.books, inputs.authors)


def curate_reviews(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write the gold curated table: clean reviews joined to books and, via the highest-priority link, to authors."""
    inputs = open_inputs(spark, data_dir)
    return _curate(inputs, inputs.books, root)


def curate_reviews_from_lists(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write the gold curated table with one row per review and entry in its book's author list."""
    inputs = open_inputs(spark, data_dir)
    return _curate(inputs, linking.select_link_kind(inputs.books, "list"), root)


def curate_reviews_from_names(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write the gold curated table, linking books to authors by exact name match."""
    inputs = open_inputs(spark, data_dir)
    return _curate(inputs, linking.select_link_kind(inputs.books, "name"), root)


def publish_table(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Publish the curated table twice to simulate a rerun, then summarize it by language in SQL."""
    lake = _prepare_curated_lakehouse(spark, data_dir, root)
    lake.publish()
    return query_table(spark, ROWS_BY_LANGUAGE_SQL, {"table": lake.publish()})


def preview_curated(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Publish the curated table and select ten arbitrary rows in SQL."""
    return query_table(
        spark,
        PREVIEW_SQL,
        {"table": _prepare_curated_lakehouse(spark, data_dir, root).publish()},
    )


def build_features(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write the gold feature table: one row per review, with its word count and its book's rating metrics."""
    return _prepare_curated_lakehouse(spark, data_dir, root).derive_features()


def prepare_reporting(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Prepare the curated table, with all co-authors, for reporting: validate keys, fill defaults, normalize names."""
    curated = open_inputs(spark, data_dir, in_place=True).curated_with_coauthors
    return reporting.prepare_reporting(
        Lakehouse.at(spark, root).store_gold("curated_reviews", curated)
    )


def merge_aggregates(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Publish the reporting rows together with their book, author and word-count aggregates as one table."""
    lake = Lakehouse.at(spark, root)
    table_name = lake.table("review_report")
    publish_dataframe(
        reporting.merge_aggregates(prepare_reporting(spark, data_dir, lake.root)),
        table_name,
    )

    published = spark.table(table_name)
    require_schema(published, REPORTING, table_name)
    require_schema(published, MERGED_AGGREGATES, table_name)
    null_counts = published.agg(
        *map(
            aggregates.count_nulls,
            [*reporting.REPORTING_KEYS, *MERGED_AGGREGATES.names],
        )
    ).first()
    if any(null_counts):
        raise VerificationError(
            f"{table_name} has null keys or aggregates: {null_counts.asDict()}"
        )
    return published


def publish_star_schema(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Publish reviews, books, authors and weighted credits as a star schema for dashboards, and join them in SQL."""
    lake = Lakehouse.at(spark, root)
    tables = star.build_star_schema(prepare_reporting(spark, data_dir, lake.root))
    qualified_names = {table: lake.table(table) for table in tables}
    run_concurrently(
        spark,
        lambda table: publish_dataframe(tables[table], qualified_names[table]),
        tables,
    )
    if violations := star.find_integrity_violations(
        {table: spark.table(name) for table, name in qualified_names.items()}
    ):
        raise VerificationError(
            f"The published star schema has {', '.join(violations)}"
        )
    return query_table(spark, CREDITED_REVIEWS_SQL, qualified_names)


def book_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each book's average rating and review count over the reviews in the reporting table."""
    inputs = open_inputs(spark, data_dir)
    credited_book_ids = inputs.credits.select("book_id").distinct()
    return aggregates.book_metrics(
        reporting.filter_reportable_reviews(inputs.ratings)
    ).join(credited_book_ids, "book_id")


def avg_rating_per_author(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each author's average rating, attributing each review to every co-author of the book."""
    inputs = open_inputs(spark, data_dir)
    return reporting.compute_author_ratings(
        reporting.filter_reportable_reviews(inputs.ratings),
        inputs.credits,
        inputs.authors,
    )


def word_count_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute word-count statistics for the reviews in the reporting table, overall and per rating."""
    inputs = open_inputs(spark, data_dir)
    return reporting.word_counts_by_rating(
        reporting.filter_reportable_reviews(inputs.clean), inputs.credits
    )


def verify_dataset(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write the clean, curated and feature tables, then report each stored column's type and completeness."""
    inputs = open_inputs(spark, data_dir)
    lake = Lakehouse.at(spark, root)
    reviews_clean = replace_in_place(inputs.clean, lake.silver("reviews"))
    lake.curate_from(reviews_clean, inputs.books, inputs.authors)
    lake.derive_features()
    reports = {
        "reviews_clean": profiling.verify_dataset(
            spark, lake.silver("reviews"), "parquet", CLEAN_REVIEWS
        ),
        "curated_reviews": profiling.verify_dataset(
            spark, lake.gold("curated_reviews"), lake.fmt, CURATED_REVIEWS
        ),
        "features_v1": profiling.verify_dataset(
            spark, lake.gold("features_v1"), lake.fmt, FEATURES
        ),
    }
    return union_with_label(reports, "dataset")


def run_lakehouse(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Run every layer, from the raw JSON exports to the published table, and return the stored features."""
    lake = _prepare_bronze_lakehouse(spark, data_dir, root, *EXPORT_SCHEMAS)
    return run.run_lakehouse(spark, lake.root, lake.fmt).read_gold("features_v1")


def restart_lakehouse(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Simulate recovery: fail a run between the gold write and its commit, resume it, and count each layer's rows."""

    def fail_before_commit(dataset: str, _: DataFrame) -> None:
        raise SimulatedFailure(dataset)

    lake = _prepare_bronze_lakehouse(spark, data_dir, root, *EXPORT_SCHEMAS)
    with suppress(SimulatedFailure):
        run.run_lakehouse(spark, lake.root, lake.fmt, audit=fail_before_commit)
    return run.run_lakehouse(spark, lake.root, lake.fmt).summary()


def reopen_lakehouse(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Simulate a new session: complete an ORC run, drop its table, then re-register and query the gold tables."""
    lake = run.run_lakehouse(
        spark,
        _prepare_bronze_lakehouse(spark, data_dir, root, *EXPORT_SCHEMAS).root,
        "orc",
    )
    spark.sql("DROP TABLE IDENTIFIER(:name)", {"name": lake.table("curated_reviews")})
    return query_table(
        spark, GOLD_BY_AUTHOR_SQL, run.reopen_lakehouse(spark, lake.root)
    )


def _prepare_bronze_lakehouse(
    spark: SparkSession, data_dir: str, root: str | None, *datasets: str
) -> Lakehouse:
    inputs = open_inputs(spark, data_dir)
    lake = Lakehouse.at(spark, root)
    run_concurrently(
        spark,
        lambda dataset: write_lines(inputs.export(dataset), lake.bronze(dataset)),
        datasets,
    )
    return lake


def _prepare_curated_lakehouse(
    spark: SparkSession, data_dir: str, root: str | None
) -> Lakehouse:
    lake = Lakehouse.at(spark, root)
    lake.store_gold("curated_reviews", open_inputs(spark, data_dir).curated)
    return lake


def _curate(inputs: Inputs, books: DataFrame, root: str | None) -> DataFrame:
    return Lakehouse.at(inputs.spark, root).curate_from(
        inputs.clean, books, inputs.authors, inputs.hot_books
    )
