"""Entity resolution for author records, so that ratings are attributed to the right person.

Records with the same id always belong to one person, regardless of name. Records with different ids are merged only if

* their names match, ignoring case, accents, punctuation and word order and allowing one typo or an initial, and
* the catalog has supporting evidence: a shared book, title, series or set of co-authors. If one of them wrote a book
  with exactly one co-author, any book by the other with that co-author also counts.

All evidence contributes to the match score, weighted by rarity: the title "Poems" or a prolific translator adds little.
The shorter the name, the more evidence a match with a typo requires.

A name match alone never triggers a merge, because different people can share a name. Match candidates listed together
on one book are known to be distinct people. Their evidence is ambiguous, so neither is merged with any other record.
"""

import math
from itertools import permutations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    array_sort,
    array_union,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    greatest,
    length,
    lit,
    log,
    posexplode,
    regexp_extract,
    size,
    stack,
    struct,
    trim,
    when,
    xxhash64,
)

from reviewlake.functions.names import abbreviated, fold_name, plain_name
from reviewlake.functions.text import is_blank, standardize_case
from reviewlake.graph.components import connected_components
from reviewlake.operators.aggregates import rating_total_aggs
from reviewlake.operators.linking import select_author_details, listed_author_ids
from reviewlake.operators.ranking import dedup_by_key
from reviewlake.operators.rows import require_not_null
from reviewlake.operators.skew import join_aggregate, salted_join
from reviewlake.quality.near_names import fuzzy_match_within_one_edit
from reviewlake.scratch import materialize
from reviewlake.sizing import repartition_small_scan

# Threshold on the sum of name similarity (1 if identical) times evidence rarity (1 if only two authors share it).
_MIN_EVIDENCE_SCORE = 0.7

# Name similarity penalty for a typo, in characters. One edit often turns a short name into a different real name.
_TYPO_COST = 2

# Placeholder values that catalogs use instead of a real name.
_PLACEHOLDER_NAMES = ("", "anonymous", "unknown", "various")

_SERIES_PATTERN = r"\(([^()]+), #[0-9]+\)"


def resolve_authors(
    books: DataFrame, authors: DataFrame, imported_authors: DataFrame | None = None
) -> DataFrame:
    """Return one row per ``author_id`` with its ``person_id`` (the person's minimum id) and canonical name.

    ``resolution`` is ``merged`` if the person has multiple ids, ``namesake`` if match candidates exist but none was
    merged, and ``unique`` otherwise. ``evidence`` lists the evidence types behind a merge, and ``name_variants`` counts
    the id's own names. ``imported_authors`` holds additional records from other catalogs, with ``author_id``, ``name``
    and a ``book_ids`` array.
    """
    author_names = select_author_details(authors)
    evidence = _extract_evidence(books)
    if imported_authors is not None:
        credits = imported_authors.select(
            col("author_id").cast("string"), lit("book"), explode("book_ids")
        )
        author_names = author_names.union(select_author_details(imported_authors))
        evidence = evidence.union(credits)
    evidence = materialize(
        evidence.filter(col("author_id").isNotNull() & (trim("clue") != "")).distinct()
    )
    distinct_records = require_not_null(author_names, ["author_id"]).distinct()
    records = materialize(distinct_records.withColumn("spelling", plain_name("name")))
    candidates = materialize(_find_match_candidates(records))
    matches = materialize(
        _find_matches(
            candidates,
            materialize(
                evidence.union(
                    _extract_coauthor_evidence(evidence, candidates)
                ).distinct()
            ),
        )
    )

    author_ids = records.groupBy("author_id").agg(count("name").alias("name_variants"))
    edges = matches.select("author_id", "anchor").toDF("node", "neighbour")
    components = connected_components(
        author_ids.select("author_id").toDF("node"), edges
    ).toDF("author_id", "person_id", "ids")
    evidence_types = array_join(array_sort(collect_set("kind")), ",")
    people = materialize(
        author_ids.join(components, "author_id")
        .join(
            matches.groupBy("author_id").agg(evidence_types.alias("evidence")),
            "author_id",
            "left",
        )
        .join(
            candidates.groupBy("author_id").agg(count("*").alias("lookalikes")),
            "author_id",
            "left",
        )
    )
    resolution = (
        when(col("ids") > 1, "merged")
        .when(col("lookalikes") > 0, "namesake")
        .otherwise("unique")
    )
    return salted_join(
        people, _select_canonical_names(records, people), ["person_id"]
    ).select(
        "author_id",
        "person_id",
        "person_name",
        "name_variants",
        resolution.alias("resolution"),
        "evidence",
    )


def add_person_ratings(
    people: DataFrame, reviews: DataFrame, credits: DataFrame
) -> DataFrame:
    """Add each person's review count and mean rating. A book credited to several of a person's ids counts once."""
    person_books = (
        salted_join(credits, people, ["author_id"])
        .select("book_id", "person_id")
        .distinct()
    )
    person_metrics = (
        person_books.join(
            reviews.groupBy("book_id").agg(*rating_total_aggs()), "book_id"
        )
        .groupBy("person_id")
        .agg(
            F.sum("review_count").alias("num_reviews_per_person"),
            (F.sum("rating_sum") / F.sum("review_count")).alias(
                "avg_rating_per_person"
            ),
        )
    )
    enriched = join_aggregate(people, person_metrics, ["person_id"], "left").fillna(
        {"num_reviews_per_person": 0}
    )
    return enriched.select(
        *people.columns, "num_reviews_per_person", "avg_rating_per_person"
    )


def _select_canonical_names(records: DataFrame, people: DataFrame) -> DataFrame:
    """Select each person's most frequent spelling, preferring unabbreviated names and ``Given Family`` order."""
    display_name = struct(
        col("name").contains(",").alias("inverted"),
        standardize_case(fold_name("name")).alias("name"),
    )
    spellings = (
        salted_join(records, people, ["author_id"])
        .groupBy("person_id", "spelling")
        .agg(count("*").alias("uses"), F.min(display_name)["name"].alias("person_name"))
    )
    order_by = [
        desc(abbreviated("spelling") != col("spelling")),
        desc("uses"),
        desc(length("spelling")),
    ]
    return dedup_by_key(spellings, ["person_id"], order_by).select(
        "person_id", "person_name"
    )


def _find_match_candidates(records: DataFrame) -> DataFrame:
    """Group author ids into blocks by exact or fuzzy name match, keeping blocks with more than one id.

    Return one row per ``block`` (a spelling) and id, with the name similarity (``likeness``) and an ``exact`` flag.
    """
    spelling = col("spelling")
    valid_names = records.filter(
        ~spelling.isin(*_PLACEHOLDER_NAMES) & ~is_blank("author_id")
    ).select("author_id", "spelling")
    full_names = valid_names.filter(abbreviated(spelling) != spelling)
    typo_matches = fuzzy_match_within_one_edit(
        full_names.select(spelling.alias("wanted")),
        full_names.select(spelling.alias("known")),
    )
    similarity = 1 - _TYPO_COST / greatest(length("wanted"), length("known"))
    # Match an abbreviated name to a full name only if the expansion is unambiguous.
    abbreviation_matches = (
        full_names.groupBy(abbreviated(spelling).alias("wanted"))
        .agg(when(F.min(spelling) == F.max(spelling), F.min(spelling)).alias("known"))
        .withColumn("likeness", lit(1.0))
    )
    similar_names = (
        typo_matches.select("wanted", "known", similarity)
        .union(abbreviation_matches)
        .filter(col("wanted") != col("known"))
    )
    fuzzy_members = join_aggregate(
        valid_names, similar_names.toDF("spelling", "block", "likeness"), ["spelling"]
    )
    members = (
        valid_names.withColumns({"block": spelling, "likeness": lit(1.0)})
        .unionByName(fuzzy_members)
        .groupBy("block", "author_id")
        .agg(
            bool_or(spelling == col("block")).alias("exact"),
            F.max("likeness").alias("likeness"),
        )
    )
    return join_aggregate(
        members,
        members.groupBy("block").count().filter(col("count") > 1),
        ["block"],
        "left_semi",
    )


def _extract_evidence(books: DataFrame) -> DataFrame:
    """Extract catalog evidence for each author id, as rows of evidence type (``kind``) and value (``clue``).

    The ``listing`` type identifies a catalog row's author list and is evidence against a merge.
    """
    author_ids = array_sort(
        array_distinct(array_compact(coalesce(listed_author_ids(books), array())))
    )
    main_author = (
        col("author_id").cast("string") if "author_id" in books.columns else lit(None)
    )
    catalog = repartition_small_scan(books).select(
        col("book_id").cast("string").alias("book"),
        fold_name("title").alias("title"),
        regexp_extract(fold_name("title"), _SERIES_PATTERN, 1).alias("series"),
        author_ids.alias("listed"),
        main_author.alias("main_author"),
    )
    # XOR is its own inverse, so XORing one author out of the list's hash gives the hash of that author's co-authors.
    author_list_hash = aggregate(
        "listed",
        lit(0).cast("bigint"),
        lambda acc, author_id: acc.bitwiseXOR(xxhash64(author_id)),
    )
    credits = catalog.withColumns(
        {"team": author_list_hash, "team_size": size("listed")}
    ).select(
        "*",
        posexplode(array_union("listed", array("main_author"))).alias(
            "position", "author_id"
        ),
    )
    is_coauthor = (col("position") < col("team_size")) & (col("team_size") > 1)
    wide_evidence = credits.withColumns(
        {
            "coauthors": when(
                is_coauthor,
                col("team").bitwiseXOR(xxhash64("author_id")).cast("string"),
            ),
            "listing": when(is_coauthor, col("team").cast("string")),
        }
    )
    return wide_evidence.unpivot(
        "author_id", ["book", "title", "series", "coauthors", "listing"], "kind", "clue"
    )


def _extract_coauthor_evidence(evidence: DataFrame, candidates: DataFrame) -> DataFrame:
    """Derive ``coauthors`` evidence for authors of two-author books and their match candidates with the same co-author.

    Books with more authors are never expanded into all author pairs. For each block and co-author, the join starts
    from the side with fewer books and looks them up on the other side.
    """
    credits = evidence.filter((col("kind") == "book") & ~is_blank("author_id")).select(
        "author_id", "clue"
    )
    pair_aggs = F.min("author_id").alias("one"), F.max("author_id").alias("other")
    two_author_books = (
        credits.groupBy("clue")
        .agg(count("*").alias("authors"), *pair_aggs)
        .filter(col("authors") == 2)
    )
    pairs = two_author_books.select(
        stack(lit(2), "one", "other", "other", "one").alias("author_id", "partner")
    ).distinct()

    members = candidates.select("author_id", "block")
    books_by_side = {
        "block": salted_join(credits, members, ["author_id"]),
        "partner": credits.toDF("partner", "clue"),
    }
    lookup_keys = (
        join_aggregate(pairs, members, ["author_id"]).select(*books_by_side).distinct()
    )
    for side, side_books in books_by_side.items():
        lookup_keys = join_aggregate(
            lookup_keys,
            side_books.groupBy(side).agg(count("*").alias(f"{side}_books")),
            [side],
        )
    lookup_keys = materialize(lookup_keys)

    for smaller, larger in permutations(books_by_side):
        books = salted_join(
            lookup_keys.filter(col(f"{smaller}_books") <= col(f"{larger}_books")),
            books_by_side[smaller],
            [smaller],
        )
        pairs = pairs.union(
            books.join(books_by_side[larger], [larger, "clue"]).select(
                "author_id", "partner"
            )
        )
    coauthor_hash = xxhash64("partner").cast("string")
    return pairs.filter(col("author_id") != col("partner")).select(
        "author_id", lit("coauthors"), coauthor_hash
    )


def _find_matches(candidates: DataFrame, evidence: DataFrame) -> DataFrame:
    """Return the matches that meet the score threshold, as rows of ``author_id``, ``anchor`` and evidence ``kind``.

    The ``anchor`` is the minimum exact-match id among the candidates in a block that share a piece of evidence.
    """
    group_keys = ["block", "kind", "clue"]
    candidate_evidence = salted_join(evidence, candidates, ["author_id"])
    anchors = (
        candidate_evidence.groupBy(group_keys)
        .agg(
            F.min(when(col("exact"), col("author_id"))).alias("anchor"),
            count("*").alias("holders"),
        )
        .filter(col("anchor").isNotNull() & (col("holders") > 1))
    )
    shared_evidence = materialize(
        join_aggregate(candidate_evidence, anchors, group_keys)
    )

    co_listed_ids = (
        shared_evidence.filter(col("kind") == "listing").select("author_id").distinct()
    )
    ambiguous_groups = (
        salted_join(shared_evidence, co_listed_ids, ["author_id"], "left_semi")
        .select(group_keys)
        .distinct()
    )
    valid_evidence = shared_evidence.join(ambiguous_groups, group_keys, "left_anti")

    smoothed_author_count = max(evidence.select("author_id").distinct().count(), 2) + 1
    idf = log(smoothed_author_count / count("*")) / math.log(smoothed_author_count / 2)
    weighted_evidence = join_aggregate(
        valid_evidence,
        evidence.groupBy("kind", "clue").agg(idf.alias("rarity")),
        ["kind", "clue"],
    )
    by_pair = weighted_evidence.filter(col("author_id") != col("anchor")).groupBy(
        "block", "author_id", "anchor"
    )
    scored_pairs = by_pair.agg(
        F.sum(col("likeness") * col("rarity")).alias("weight"),
        collect_set("kind").alias("kinds"),
    )
    endpoint_id = explode(array("author_id", "anchor")).alias("author_id")
    return scored_pairs.filter(col("weight") >= _MIN_EVIDENCE_SCORE).select(
        endpoint_id, "anchor", explode("kinds").alias("kind")
    )
