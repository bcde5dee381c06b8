"""Tests for the cleaning, linking, feature and reporting operators on handwritten rows with known results."""

import random

import pytest
from pyspark.sql.functions import col, desc, lit

from reviewlake.inputs import Inputs
from reviewlake.operators import (
    aggregates,
    cleaning,
    features,
    linking,
    ranking,
    reporting,
)
from reviewlake.operators.profiling import describe_columns, profile_reviews
from reviewlake.schemas import (
    BOOK_AUTHORS,
    FEATURES,
    RAW_AUTHORS,
    RAW_REVIEWS,
    SchemaError,
    require_schema,
)
from reviewlake.scratch import materialize
from reviewlake.session import settings
from tests.samples import (
    BOOKS,
    EDGE_AUTHORS,
    EDGE_BOOKS,
    EDGE_REVIEWS,
    generate_messy_tables,
)
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_matches_sql,
    assert_rows,
    get_physical_plan,
    collect_rows,
    table,
)


@pytest.fixture
def reviews(spark):
    return table(spark, EDGE_REVIEWS, RAW_REVIEWS)


@pytest.fixture
def books(spark):
    return table(spark, EDGE_BOOKS, BOOKS)


@pytest.fixture
def authors(spark):
    return table(spark, EDGE_AUTHORS, RAW_AUTHORS)


@pytest.fixture
def curated(reviews, books, authors):
    return linking.curate_reviews(cleaning.clean_reviews(reviews), books, authors)


def test_profile(reviews):
    assert_rows(profile_reviews(reviews), [(20, 1, 1, 1, 1, 2)])
    assert_rows(profile_reviews(reviews.union(reviews)), [(40, 2, 2, 2, 2, 4)])


def test_cleaning_keeps_first_valid_duplicate_in_sort_order(reviews):
    expected = {
        "r01": 5,
        "r02": 4,
        "r03": 1,
        "r04": 3,
        "r05": 3,
        "r06": 3,
        "r07": 2,
        "r16": 3,
    }
    assert_rows(
        cleaning.clean_reviews(reviews).select("review_id", "rating"), expected.items()
    )


def test_cleaning_is_order_independent_and_idempotent(spark):
    rows = generate_messy_tables(seed=2)["reviews"]
    clean_df = cleaning.clean_reviews(table(spark, rows, RAW_REVIEWS))
    shuffled_df = table(
        spark, random.Random(0).sample(rows, len(rows)), RAW_REVIEWS
    ).repartition(7)
    assert_rows(cleaning.clean_reviews(shuffled_df), clean_df)
    assert_rows(cleaning.clean_reviews(clean_df), clean_df)
    assert_rows(
        cleaning.clean_ratings(shuffled_df),
        clean_df.select("review_id", "book_id", "user_id", "rating"),
    )


def test_rejection_reason_is_null_iff_row_is_valid(spark, messy_dir):
    raw_df = Inputs(spark, messy_dir).reviews
    assert_rows(
        cleaning.standardize_reviews(
            raw_df.filter(cleaning.rejection_reason().isNull())
        ),
        cleaning.filter_valid_reviews(raw_df),
    )


def test_numeric_ids_and_ratings_and_extra_columns_are_accepted(spark):
    id_columns = "review_id int, book_id bigint, user_id int"
    schema = f"{id_columns}, rating double, review_text string, n_votes int, date_added string"
    reviews = table(
        spark, [(1, 7, 3, 4.5, "long enough text", 2, None)], schema
    ).withColumn("extra", lit(1))
    books = table(
        spark,
        [(7, "T", "eng", [9])],
        "book_id int, title string, language_code string, authors array<int>",
    )
    authors = table(spark, [(9, "N")], "author_id bigint, name string")
    result = features.build_features(
        linking.curate_reviews(cleaning.clean_reviews(reviews), books, authors)
    )
    require_schema(result, FEATURES, "features")
    assert_rows(
        result,
        [
            (
                "7",
                "1",
                "T",
                "9",
                "N",
                "3",
                4,
                "long enough text",
                "eng",
                2,
                None,
                3,
                4.0,
                1,
            )
        ],
    )


@pytest.mark.parametrize(
    ("kind", "counts"), [("key", (4, 6, 5)), ("list", (6, 12, 5)), ("name", (3, 4, 3))]
)
def test_row_counts_for_each_link_kind(reviews, books, authors, kind, counts):
    catalog_df = linking.select_link_kind(books, kind)
    clean_df = cleaning.clean_reviews(reviews)
    bridge_df = linking.build_bridge(catalog_df, authors)
    curated_df = linking.curate_reviews(clean_df, catalog_df, authors)
    require_schema(bridge_df, BOOK_AUTHORS, "bridge")
    assert (
        bridge_df.count(),
        curated_df.count(),
        features.build_features(curated_df).count(),
    ) == counts


def test_link_kind_is_inferred_from_schema_not_values(books, authors):
    assert linking.build_bridge(
        books.withColumn("author_id", lit(None).cast("string")), authors
    ).isEmpty()
    with pytest.raises(SchemaError, match="author_id, authors, author_name"):
        linking.build_bridge(books.select("book_id", "title"), authors)


def test_dangling_author_reference_yields_null_author(curated):
    assert_rows(
        curated.filter("review_id = 'r04'").select("title", "author_id", "name"),
        [("Orphan", None, None)],
    )


def test_features(curated):
    columns = [
        "review_id",
        "title",
        "name",
        "n_votes",
        "review_length",
        "avg_rating_per_book",
        "num_reviews_per_book",
    ]
    assert_rows(
        features.build_features(curated).select(columns),
        [
            ("r01", "the SEA", "Ada Reed", 3, 5, 4.5, 2),
            ("r02", "the SEA", "Ada Reed", None, 1, 4.5, 2),
            ("r03", "Dunes", "bo LIN", -1, 3, 2.0, 3),
            ("r07", "Dunes", "bo LIN", None, 4, 2.0, 3),
            ("r16", "Dunes", "bo LIN", 1, 3, 2.0, 3),
        ],
    )


@pytest.mark.parametrize("kind", linking.LINK_COLUMNS)
def test_features_from_clean_match_features_from_curated(spark, messy_dir, kind):
    inputs = Inputs(spark, messy_dir)
    books = linking.select_link_kind(inputs.books, kind)
    per_book_df = features.lead_credits(books, inputs.authors).join(
        aggregates.book_metrics(inputs.clean), "book_id"
    )
    curated_df = linking.curate_reviews(inputs.clean, books, inputs.authors)
    assert_rows(
        features.build_features_from_clean(inputs.clean, per_book_df),
        features.build_features(curated_df),
    )


def test_reporting(curated):
    prepared_df = reporting.prepare_reporting(curated)
    merged_df = reporting.merge_aggregates(prepared_df)
    assert_rows(
        merged_df.select(
            "review_id", "title", "name", "language", "n_votes", "avg_rating_per_author"
        ),
        [
            ("r01", "The Sea", "Ada Reed", "eng", 3, 4.5),
            ("r02", "The Sea", "Ada Reed", "eng", 0, 4.5),
            ("r03", "Dunes", "Bo Lin", "Unknown", -1, 1.5),
            ("r07", "Dunes", "Bo Lin", "Unknown", 0, 1.5),
        ],
    )
    assert_rows(
        reporting.avg_rating_per_author(prepared_df.union(prepared_df)),
        [("a1", 4.5, 2, 1), ("a2", 1.5, 2, 1)],
    )
    assert_rows(aggregates.word_count_stats(prepared_df), [(4, 1, 5, 3.25, 13)])
    assert_rows(
        aggregates.word_count_stats(prepared_df, ["book_id"]),
        [("b1", 2, 1, 5, 3.0, 6), ("b2", 2, 3, 4, 3.5, 7)],
    )


def test_reports_type_mismatches_and_missing_columns(spark):
    df = table(spark, [(1,), (None,)], "book_id int")
    expected = [("book_id", "string", "int", 2, 1), ("author_id", "string", None, 2, 0)]
    assert_rows(describe_columns(df, BOOK_AUTHORS), expected)
    with pytest.raises(SchemaError, match="lacks the column.* author_id"):
        require_schema(df, BOOK_AUTHORS, "bridge")
    with pytest.raises(SchemaError, match="book_id is int, not string"):
        require_schema(df.withColumn("author_id", lit("a")), BOOK_AUTHORS, "bridge")


def test_deduplicated_rows_plus_duplicates_equal_input(spark):
    rows = [("hot", "copy")] * 40 + [
        ("hot", None),
        ("hot", "a"),
        (None, "x"),
        (None, "x"),
        ("single", None),
    ]
    df = table(spark, rows, "key string, value string").repartition(5)
    with settings(spark, LARGE_DATA_SETTINGS):
        deduplicated_rows = collect_rows(ranking.dedup_by_key(df, ["key"]))
        assert_rows(deduplicated_rows, [("hot", "a"), (None, "x"), ("single", None)])
        assert_rows(
            deduplicated_rows + collect_rows(ranking.find_duplicate_rows(df, ["key"])),
            rows,
        )


def test_global_row_numbers_are_consecutive_across_partitions(spark):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        result = ranking.with_global_row_number(spark.range(1000), [desc("id")], "rank")
    assert_rows(result, [(row_id, 1000 - row_id) for row_id in range(1000)])


def test_profile_uses_single_scan_with_column_pruning(spark, messy_dir):
    plan = get_physical_plan(profile_reviews(Inputs(spark, messy_dir).reviews))
    assert plan.count("FileScan") == 1
    assert "date_added" not in plan


def test_cleaning_pushes_down_filters_and_partially_deduplicates_before_single_shuffle(
    spark, messy_dir
):
    plan = get_physical_plan(Inputs(spark, messy_dir).clean)
    _, before_shuffle = plan.split("Exchange")
    assert (
        "PushedFilters: [IsNotNull(review_id), IsNotNull(book_id), IsNotNull(user_id)"
        in before_shuffle
    )
    assert "WindowGroupLimit" in before_shuffle


def test_curation_shuffles_reviews_once_and_avoids_join_explosion_on_unreviewed_book(
    spark, messy_dir
):
    inputs = Inputs(spark, messy_dir)
    id_string = col("id").cast("string")
    hot_key_df = spark.range(200_000).select(
        lit("unreviewed").alias("book_id"), id_string.alias("author_id")
    )
    books = inputs.books.unionByName(hot_key_df, allowMissingColumns=True)
    with settings(spark, LARGE_DATA_SETTINGS):
        curated_df = linking.curate_reviews(
            materialize(inputs.clean), books, inputs.authors
        )
        assert get_physical_plan(curated_df).count("Exchange") == len(
            ["reviews", "books", "links"]
        )
        assert_matches_sql(curated_df, "curate_reviews", messy_dir)


def test_ratings_prune_review_text_before_deduplication(spark, messy_dir):
    above_filter, _ = get_physical_plan(Inputs(spark, messy_dir).ratings).rsplit(
        "+- Filter", 1
    )
    assert "review_text" not in above_filter


def test_features_use_review_text_in_one_window_and_reporting_scans_gold_twice(
    spark, messy_dir, monkeypatch
):
    curated_df = materialize(Inputs(spark, messy_dir).curated)
    materialized_dfs = []
    windows = [
        line
        for line in get_physical_plan(features.build_features(curated_df)).splitlines()
        if "- Window [" in line
    ]
    assert sorted("review_text" in window for window in windows) == [False, True]

    monkeypatch.setattr(
        reporting,
        "materialize",
        lambda df: materialized_dfs.append(df) or materialize(df),
    )
    merged_df = reporting.merge_aggregates(reporting.prepare_reporting(curated_df))
    scans = [
        line
        for df in (*materialized_dfs, merged_df)
        for line in get_physical_plan(df).splitlines()
        if "FileScan" in line
    ]
    assert sum("review_text" in scan for scan in scans) == 2
    assert (
        sum(
            set(curated_df.inputFiles()) <= set(df.inputFiles())
            for df in (*materialized_dfs, merged_df)
        )
        == 2
    )
