"""URL filtering with explicit rules, falling back to a learned tree of path templates for each host.

The paths of a host form a prefix tree with one level per segment. Variable segments become wildcards and sibling
branches with statistically similar labels are merged, so each template aggregates the labels of many URLs. A template
is rejected if its smoothed bad rate reaches a threshold. Only built-in Spark functions are used.

Paths never contain ``#`` or ``?``, so templates use them as wildcards: ``#`` is a number, ``#id`` a long hexadecimal
id, ``?`` any rare segment, and ``?good`` or ``?bad`` a group of merged branches with similar labels.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_sort,
    arrays_overlap,
    bit_xor,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    lit,
    md5,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    split,
    sqrt,
    struct,
    translate,
    try_divide,
    unhex,
    when,
    xxhash64,
)

from reviewlake.functions import ColumnOrName, as_column
from reviewlake.llm.batches import temp_column_name
from reviewlake.operators.skew import join_aggregate, salted_join
from reviewlake.scratch import materialize

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_HEX_ID_PATTERN = r"(?<![^/])[0-9A-Fa-f-]{16,}+(?![^/.])"
_UPPERCASE_LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_RARE, _GOOD, _BAD = "?", "?good", "?bad"
_COUNT_COLUMNS = ("urls", "labelled", "bad")


class UrlRule(NamedTuple):
    """An allow or block rule for a lowercase ``host`` and its subdomains, matching paths that start with ``path``."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class TreeSettings:
    """Thresholds for merging branches and rejecting templates.

    Segments with at most ``rare_urls`` URLs become a wildcard if their parent has at least ``min_variants`` of them.
    Branches with at least ``min_labels`` labelled URLs are merged if their bad rate is within ``max_deviations``
    standard errors of the pooled rate of the siblings with the same majority label. A template's purity is its bad
    rate with additive smoothing of ``smoothing`` pseudocounts per class. The template is rejected if its purity is at
    least ``reject_purity``.
    """

    rare_urls: int = 2
    min_variants: int = 8
    min_labels: int = 3
    max_deviations: float = 2.0
    smoothing: float = 1.0
    reject_purity: float = 0.85


def judge_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule] = (),
    url: str = "url",
    is_bad: ColumnOrName | None = None,
    tree: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Classify each URL, adding its ``host``, ``path``, ``rule``, ``template``, template ``purity`` and ``verdict``.

    The longest matching rule takes precedence, with ties going to the first. If no rule matches, the template
    determines the verdict. A URL's training label comes from its rule, falling back to the nullable boolean
    ``is_bad``; a template without labels is allowed. A URL that is null or lacks ``://`` has an empty host and path.
    Duplicate rows are preserved and counted individually. Existing columns with the output names are overwritten.
    Paths may be of any depth, and empty input returns an empty DataFrame.
    """
    url_string = coalesce(col(url).cast("string"), lit(""))
    host = translate(
        regexp_extract(url_string, _HOST_AND_PATH_PATTERN, 1),
        _UPPERCASE_LETTERS,
        _UPPERCASE_LETTERS.lower(),
    )
    input_label = lit(None) if is_bad is None else as_column(is_bad)
    label_col = temp_column_name()
    leaf_col = temp_column_name()
    path = regexp_extract(url_string, _HOST_AND_PATH_PATTERN, 2)
    pages = pages.withColumns(
        {label_col: input_label.cast("boolean"), "host": host, "path": path}
    )
    matched_rule = _match_longest_rule(rules)
    pages = pages.withColumns(
        {
            "rule": matched_rule[0],
            "verdict": matched_rule[1],
            leaf_col: _leaf_key(normalize_path("path")),
        }
    )

    labels = pages.select(
        "host", "path", coalesce(col("verdict") == BLOCK, col(label_col)).alias("bad")
    )
    templates = learn_templates(labels, tree).select(
        col("leaf").alias(leaf_col), "template", "purity", "rejected"
    )
    templates = templates.withColumnRenamed("rejected", label_col)
    joined_df = salted_join(
        pages.drop(label_col, "template", "purity"), templates, [leaf_col], "left"
    )
    verdict = coalesce("verdict", when(col(label_col), BLOCK).otherwise(ALLOW))
    return joined_df.withColumn("verdict", verdict).drop(label_col, leaf_col)


def contains_any_word(url: ColumnOrName, words: Sequence[str]) -> Column:
    """Return whether the URL's host or path contains any of the lowercase ``words`` as a whole word.

    This is a weak label for ``judge_urls`` and does not block a URL by itself. For example, an article about a casino
    is kept because few other URLs with its template contain that word. The query string and fragment are ignored, and
    a null URL never matches.
    """
    host_and_path = regexp_extract(
        coalesce(as_column(url).cast("string"), lit("")), _HOST_AND_PATH_PATTERN, 0
    )
    url_words = regexp_extract_all(
        translate(host_and_path, _UPPERCASE_LETTERS, _UPPERCASE_LETTERS.lower()),
        lit(r"\p{L}+"),
        0,
    )
    return arrays_overlap(url_words, lit(list(words)).cast("array<string>"))


def normalize_path(path: ColumnOrName) -> Column:
    """Replace hexadecimal ids and numbers in the path with wildcards."""
    return regexp_replace(regexp_replace(path, _HEX_ID_PATTERN, "#id"), "[0-9]+", "#")


def learn_templates(
    labels: DataFrame, tree: TreeSettings = TreeSettings()
) -> DataFrame:
    """Learn a template for each ``leaf`` (host and normalized path) from ``host``, ``path`` and a nullable ``bad``.

    The trees are stored as one row per leaf and depth. Each iteration merges siblings at all depths of all hosts at
    once. The children of merged branches become siblings in turn, so this repeats until nothing more is merged.
    """
    count_aggs = (
        count("*").alias("urls"),
        count("bad").alias("labelled"),
        count_if("bad").alias("bad"),
    )
    path_counts = labels.groupBy("host", normalize_path("path").alias("shape")).agg(
        *count_aggs
    )
    exploded_segments = posexplode(split("shape", "/")).alias("depth", "segment")
    segments_df = materialize(
        path_counts.select(
            _leaf_key(col("shape")).alias("leaf"),
            "host",
            *_COUNT_COLUMNS,
            exploded_segments,
        )
    )
    while True:
        segments_df = materialize(_merge_siblings(segments_df, tree))
        if segments_df.filter("moved").isEmpty():
            break

    template = array_join(
        array_sort(collect_list(struct("depth", "segment")))["segment"], "/"
    )
    leaves = segments_df.groupBy("leaf", "host", *_COUNT_COLUMNS).agg(
        template.alias("template")
    )
    purity = (F.sum("bad") + tree.smoothing) / (F.sum("labelled") + 2 * tree.smoothing)
    purities = leaves.groupBy("host", "template").agg(purity.alias("purity"))
    scored_leaves = join_aggregate(leaves, purities, ["host", "template"])
    return materialize(
        scored_leaves.withColumn("rejected", col("purity") >= tree.reject_purity)
    )


def _merge_siblings(segments_df: DataFrame, tree: TreeSettings) -> DataFrame:
    """Replace mergeable sibling segments with their wildcard, flagging rows changed in this iteration as ``moved``."""
    ancestors_window = (
        Window.partitionBy("leaf")
        .orderBy("depth")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    segments_df = segments_df.withColumn(
        "parent",
        xxhash64("host", bit_xor(xxhash64("depth", "segment")).over(ancestors_window)),
    )
    branches = segments_df.groupBy("parent", "segment").agg(
        *[F.sum(name).alias(name) for name in _COUNT_COLUMNS]
    )

    url_count, labelled_count, bad_count = map(col, _COUNT_COLUMNS)
    is_wildcard = col("segment").startswith(_RARE)
    wildcard = when(is_wildcard, col("segment")).when(
        url_count <= tree.rare_urls, _RARE
    )
    wildcard = wildcard.when(
        labelled_count >= tree.min_labels,
        when(2 * bad_count > labelled_count, _BAD).otherwise(_GOOD),
    )
    branches = branches.withColumn("wildcard", wildcard)
    sibling_stats = branches.groupBy("parent", "wildcard").agg(
        count("*").alias("members"),
        bool_or(is_wildcard).alias("exists"),
        try_divide(F.sum(bad_count), F.sum(labelled_count)).alias("share"),
    )

    sibling_count = col("members")
    bad_rate = col("share")
    is_variable = col("exists") | (sibling_count >= tree.min_variants)
    is_similar = F.abs(
        bad_count - labelled_count * bad_rate
    ) <= tree.max_deviations * sqrt(labelled_count * bad_rate * (1 - bad_rate))
    should_merge = when(col("wildcard") == _RARE, is_variable).otherwise(
        (sibling_count > 1) & is_similar
    )
    merges = join_aggregate(branches, sibling_stats, ["parent", "wildcard"]).filter(
        ~is_wildcard & should_merge
    )
    segments_df = join_aggregate(
        segments_df,
        merges.select("parent", "segment", "wildcard"),
        ["parent", "segment"],
        "left",
    )
    updated_cols = {
        "segment": coalesce("wildcard", "segment"),
        "moved": col("wildcard").isNotNull(),
    }
    return segments_df.withColumns(updated_cols).drop("parent", "wildcard")


def _leaf_key(normalized_path: Column) -> Column:
    return unhex(md5(concat("host", normalized_path)))


def _match_longest_rule(rules: Sequence[UrlRule]) -> Column:
    """Return ``[name, verdict]`` for the longest rule matching the row's ``host`` and ``path``, or null."""
    if unknown := {rule.verdict for rule in rules} - {ALLOW, BLOCK}:
        raise ValueError(f"Unknown verdicts: {sorted(unknown)}")

    def match_rule(rule: UrlRule) -> Column:
        is_match = concat(lit("."), "host").endswith(f".{rule.host}") & col(
            "path"
        ).startswith(rule.path)
        return when(is_match, lit([rule.host + rule.path, rule.verdict]))

    longest_first = sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    return coalesce(*map(match_rule, longest_first), lit(None).cast("array<string>"))
