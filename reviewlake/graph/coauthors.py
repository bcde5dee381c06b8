"""Connected components of the co-authorship graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_sort,
    col,
    count,
    explode,
    get,
    size,
    struct,
    to_json,
    zeroifnull,
)

from reviewlake.functions.text import fingerprint
from reviewlake.graph.components import connected_components
from reviewlake.operators.linking import listed_author_ids
from reviewlake.operators.skew import HotKeys, salted_join
from reviewlake.scratch import materialize


def get_team_members(books: DataFrame) -> DataFrame:
    """Return one row per member of each distinct author set (``team``), with the team's size and smallest author ID."""
    author_ids = array_sort(array_distinct(array_compact(listed_author_ids(books))))
    teams = books.select(author_ids.alias("members")).distinct()
    team_details = teams.select(
        "members",
        fingerprint(to_json("members")).alias("team"),
        size("members").alias("team_size"),
        get("members", 0).alias("first_member"),
    )
    return team_details.withColumn("author_id", explode("members")).drop("members")


def find_coauthor_groups(books: DataFrame) -> DataFrame:
    """Return each listed author's connected component, its size and the author's number of direct co-authors.

    Linking each team member to the first member connects the team without generating all pairwise edges.
    """
    members = materialize(get_team_members(books))
    edges = members.select(
        col("author_id").alias("node"), col("first_member").alias("neighbour")
    )
    components = connected_components(edges.select("node").distinct(), edges)
    author_groups = components.withColumnsRenamed(
        {"node": "author_id", "component": "group_id", "size": "group_size"}
    )
    return author_groups.join(_count_coauthors(members), "author_id")


def _count_coauthors(members: DataFrame) -> DataFrame:
    """Count each author's distinct co-authors across all of their teams.

    An author's largest team is counted from its size alone. Only the other teams are expanded, to add co-authors who
    are not in the largest. An anthology with a thousand contributors therefore needs a thousand rows, not a million.
    """
    largest_teams = members.groupBy("author_id").agg(
        F.max(struct("team_size", "team")).alias("largest")
    )
    other_memberships = salted_join(members, largest_teams, ["author_id"]).filter(
        col("team") != col("largest.team")
    )
    coauthors = members.select("team", col("author_id").alias("colleague"))
    additional_counts = (
        salted_join(
            other_memberships, coauthors, ["team"], hot=HotKeys.find(members, "team")
        )
        .select("author_id", "colleague", "largest.team")
        .distinct()
        .join(coauthors, ["team", "colleague"], "left_anti")
        .groupBy("author_id")
        .agg(count("*").alias("further"))
    )
    coauthor_count = col("largest.team_size") - 1 + zeroifnull("further")
    return largest_teams.join(additional_counts, "author_id", "left").select(
        "author_id", coauthor_count.alias("coauthor_count")
    )
