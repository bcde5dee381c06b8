"""Jobs that run the data-quality reports on the tables in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from reviewlake.inputs import open_inputs
from reviewlake.operators.cleaning import REVIEW_ID_COLUMNS
from reviewlake.operators.rows import union_with_label
from reviewlake.plans.lakehouse import Lakehouse
from reviewlake.quality import links, losses, near_names, profiles
from reviewlake.schemas import EXPORT_SCHEMAS
from reviewlake.session import run_concurrently
from reviewlake.sources.folders import replace_in_place


def profile_silver_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every text column of the raw reviews, books and authors for missing values, cardinality and length."""
    inputs = open_inputs(spark, data_dir)
    tables = {
        "reviews": inputs.reviews,
        "books": inputs.books,
        "authors": inputs.authors,
    }
    return union_with_label(
        {name: profiles.profile_text_columns(df) for name, df in tables.items()},
        "table_name",
    )


def profile_json_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and value types present in the raw exports to detect schema drift."""
    inputs = open_inputs(spark, data_dir)
    lines = union_with_label(
        {dataset: inputs.export(dataset) for dataset in EXPORT_SCHEMAS}, "dataset"
    )
    return profiles.profile_json_fields(lines, ["dataset"])


def unreadable_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw ratings, vote counts and dates that type conversion would silently turn into nulls."""
    return profiles.unreadable_values(open_inputs(spark, data_dir).reviews)


def approx_dominant_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter ids in the raw reviews, such as bestsellers and placeholder values."""
    return profiles.find_dominant_values(
        open_inputs(spark, data_dir).reviews, REVIEW_ID_COLUMNS
    )


def quarantine_reviews(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write the clean reviews to the silver layer and quarantine each rejected raw row with its rejection reason."""
    inputs = open_inputs(spark, data_dir)
    lake = Lakehouse.at(spark, root)
    outputs = {
        "reviews": inputs.clean,
        "quarantined_reviews": losses.find_rejected_reviews(inputs.reviews),
    }
    _, quarantined = run_concurrently(
        spark, lambda name: replace_in_place(outputs[name], lake.silver(name)), outputs
    )
    return quarantined


def review_loss_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw and gold row counts by counting the reviews dropped by each cleaning rule and join."""
    inputs = open_inputs(spark, data_dir)
    return losses.build_loss_funnel(inputs.reviews, inputs.books, inputs.authors)


def duplicate_review_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which duplicate review ids are exact duplicates and which have conflicts for deduplication to resolve."""
    return losses.find_duplicate_conflicts(open_inputs(spark, data_dir).reviews)


def repeat_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users who reviewed the same book under multiple review ids, which deduplication misses."""
    return losses.repeat_reviews(open_inputs(spark, data_dir).clean)


def dangling_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check referential integrity between reviews, books and authors in both directions before they are joined."""
    inputs = open_inputs(spark, data_dir)
    return links.dangling_references(inputs.reviews, inputs.books, inputs.authors)


def join_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the per-book join fan-out that co-authors and duplicate book rows cause in the curated table."""
    inputs = open_inputs(spark, data_dir)
    return links.audit_join_fanout(inputs.ratings, inputs.books, inputs.authors)


def author_link_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the three kinds of book-to-author link for each book to assess their reliability."""
    inputs = open_inputs(spark, data_dir)
    return links.compare_link_kinds(inputs.books, inputs.authors)


def suggest_author_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest authors for books that exact name matching misses because of case, spacing or one typo."""
    inputs = open_inputs(spark, data_dir)
    return near_names.suggest_author_links(inputs.books, inputs.authors)
