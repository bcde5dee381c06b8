"""Find the top-k most similar books for each book, by exact Jaccard similarity of their reader sets.

Counting shared readers requires a self-join on reader, which is infeasible for a reader who has reviewed a large
part of the catalog. These bulk readers are excluded from the self-join but are still counted exactly:

* Each book has a bitmask of its bulk readers, so a bitwise AND gives the bulk readers that two books share.
* For books that share only bulk readers, similarity depends only on their masks and reader counts.
  Only the few books with the lowest reader counts per mask can therefore appear in any top-k list.

Masks only save work when many books have the same mask, and each extra bulk reader can double the number of distinct
masks. The planner therefore counts the comparisons for several numbers of bulk readers, including zero, and picks the
cheapest. Both the book join and the mask join are split into tiles of bounded size and distributed across the cluster.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bit_count,
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sqrt,
    stack,
    struct,
    transform,
    when,
    zeroifnull,
)

from reviewlake.graph.bipartite import BOOK_COLUMN, READER_COLUMN, get_reader_book_pairs
from reviewlake.operators.ranking import top_per_group
from reviewlake.operators.skew import HotKeys, join_aggregate, salted_join
from reviewlake.scratch import materialize

MIN_SHARED_READERS = 2

_MASK_BITS = 62
_BULK_READER_COUNT_OPTIONS = (2, 4, 8, 12, 16, 24, _MASK_BITS)
_BIT_PAIR_COLUMNS = ["low_bit", "high_bit"]


@dataclass(frozen=True)
class PairingPlan:
    """The ``bulk`` readers to encode in bitmasks, and the resulting ``comparisons`` for all high-degree readers."""

    bulk: list[str]
    comparisons: float


def find_similar_books(
    reviews_clean: DataFrame, count: int = 10, tile_size: int = 500
) -> DataFrame:
    """Return the top ``count`` most similar books for each book, among those sharing at least two readers.

    A reader with more than ``tile_size`` books has them split into tiles. This setting does not affect the result.
    """
    edges = materialize(get_reader_book_pairs(reviews_clean))
    plan = plan_pairing(edges, count, tile_size)
    books = _build_book_bitmasks(edges, plan.bulk)

    reader_books = salted_join(
        edges.filter(~col(READER_COLUMN).isin(plan.bulk)), books, [BOOK_COLUMN]
    ).withColumn("tiles", lit(1))
    if plan.comparisons:
        reader_books = salted_join(
            reader_books,
            _find_high_degree_readers(edges, tile_size),
            [READER_COLUMN],
            "left",
            HotKeys.find(edges, READER_COLUMN),
        )
        reader_books = reader_books.withColumn(
            "tiles", coalesce(ceil(col("count") / tile_size).cast("int"), "tiles")
        )
    top_matches = _select_most_similar(
        _find_pairs_via_regular_readers(reader_books), count
    )
    if plan.bulk:
        top_matches = materialize(top_matches)
        candidates = top_matches.drop("place", "similarity").unionByName(
            _find_pairs_via_bulk_readers(books, top_matches, count, tile_size)
        )
        pairs = candidates.groupBy(BOOK_COLUMN, "other_book_id", "all_readers").agg(
            F.max("shared_readers").alias("shared_readers")
        )
        top_matches = _select_most_similar(pairs, count)
    return top_matches.select(
        BOOK_COLUMN, "place", "other_book_id", "shared_readers", "similarity"
    )


def plan_pairing(edges: DataFrame, count: int, tile_size: int) -> PairingPlan:
    """Return the plan with the fewest comparisons. It never needs more than a self-join over all high-degree readers."""
    high_degree_readers = _find_high_degree_readers(edges, tile_size)
    degree = col("count")
    top_readers = high_degree_readers.orderBy(degree.desc(), READER_COLUMN).take(
        _MASK_BITS
    )
    if not top_readers:
        return PairingPlan([], 0)
    reader_ids = [reader_id for reader_id, _ in top_readers]
    (total_pairs,) = high_degree_readers.agg(F.sum(degree / 2 * (degree - 1))).first()

    mask_sizes = sorted(
        {min(size, len(reader_ids)) for size in _BULK_READER_COUNT_OPTIONS}
    )
    masked_books = _build_book_bitmasks(edges, reader_ids).withColumn(
        "size", explode(lit(mask_sizes))
    )
    masked_books = masked_books.withColumn(
        "mask", col("mask").bitwiseAND(_power_of_two(col("size")) - 1)
    )
    comparisons_per_key = col("masks").cast("double") * col("offers")
    mask_comparisons = dict(
        _compute_bit_pair_stats(masked_books, count, "size")
        .groupBy("size")
        .agg(F.sum(comparisons_per_key))
        .collect()
    )

    def build_plan(size: int) -> PairingPlan:
        saved_pairs = sum(
            book_count / 2 * (book_count - 1) for _, book_count in top_readers[:size]
        )
        return PairingPlan(
            reader_ids[:size], total_pairs - saved_pairs + mask_comparisons.get(size, 0)
        )

    return min(map(build_plan, [0, *mask_sizes]), key=lambda plan: plan.comparisons)


def _find_high_degree_readers(edges: DataFrame, tile_size: int) -> DataFrame:
    return edges.groupBy(READER_COLUMN).count().filter(col("count") > tile_size)


def _build_book_bitmasks(edges: DataFrame, bulk_readers: list[str]) -> DataFrame:
    """Return the books with enough ``readers`` to form a pair, each with a ``mask`` of its ``bulk_readers``."""
    bit_position = array_position(
        lit(bulk_readers).cast("array<string>"), col(READER_COLUMN)
    ).cast("int")
    mask = zeroifnull(bit_or(when(bit_position > 0, _power_of_two(bit_position - 1))))
    books = edges.groupBy(BOOK_COLUMN).agg(
        F.count("*").alias("readers"), mask.alias("mask")
    )
    return books.filter(col("readers") >= MIN_SHARED_READERS)


def _compute_bit_pair_stats(
    books: DataFrame, count: int, *group_cols: str
) -> DataFrame:
    """For each bit pair, count the ``masks`` with both bits set and the candidate books (``offers``) they contribute."""
    masks = books.groupBy(*group_cols, "mask").agg(
        least(F.count("*"), lit(count + 1)).alias("offers")
    )
    aggregations = F.count("*").alias("masks"), F.sum("offers").alias("offers")
    return (
        _explode_bit_pairs(masks, "mask")
        .groupBy(*group_cols, *_BIT_PAIR_COLUMNS)
        .agg(*aggregations)
    )


def _select_most_similar(pairs: DataFrame, count: int) -> DataFrame:
    scored = pairs.withColumn(
        "similarity",
        col("shared_readers") / (col("all_readers") - col("shared_readers")),
    )
    return top_per_group(
        scored,
        [BOOK_COLUMN],
        [desc("similarity"), desc("shared_readers"), "other_book_id"],
        count,
    )


def _find_pairs_via_regular_readers(reader_books: DataFrame) -> DataFrame:
    """Return pairs that share a regular reader and enough readers in total, in both directions and with exact counts."""
    tiled = reader_books.withColumn("tile", pmod(F.hash(BOOK_COLUMN), col("tiles")))
    book = struct(BOOK_COLUMN, "readers", "mask")
    later_tiles = sequence("tile", col("tiles") - 1)
    earlier_tiles = sequence(lit(0), "tile")
    left = tiled.select(
        READER_COLUMN,
        book.alias("a"),
        col("tile").alias("row"),
        explode(later_tiles).alias("column"),
    )
    right = tiled.select(
        READER_COLUMN,
        book.alias("b"),
        explode(earlier_tiles).alias("row"),
        col("tile").alias("column"),
    )
    both_directions = stack(lit(2), "first", "second", "second", "first").alias(
        BOOK_COLUMN, "other_book_id"
    )
    return (
        left.join(right.hint("merge"), [READER_COLUMN, "row", "column"])
        .filter((col("row") < col("column")) | (col("a.book_id") < col("b.book_id")))
        .groupBy(
            least("a.book_id", "b.book_id").alias("first"),
            greatest("a.book_id", "b.book_id").alias("second"),
            (col("a.readers") + col("b.readers")).alias("all_readers"),
            bit_count(col("a.mask").bitwiseAND(col("b.mask"))).alias("bulk_readers"),
        )
        .count()
        .withColumn("shared_readers", col("count") + col("bulk_readers"))
        .filter(col("shared_readers") >= MIN_SHARED_READERS)
        .select(both_directions, "all_readers", "shared_readers")
    )


def _find_pairs_via_bulk_readers(
    books: DataFrame, top_matches: DataFrame, count: int, tile_size: int
) -> DataFrame:
    """Return each book's best candidates by bulk readers only. Pairs that also share regular readers are undercounted.

    A candidate is pruned only if ``count`` others rank ahead of it with as many shared bulk readers and no more total
    readers. ``count + 1`` candidates are kept because one of them may be the book itself. A book is skipped if its bulk
    readers are too small a fraction of its readers to beat the lowest similarity in its current ``top_matches``.
    """
    books = materialize(books.filter(bit_count("mask") >= MIN_SHARED_READERS))
    books_with_threshold = books.join(
        top_matches.filter(col("place") == count).select(BOOK_COLUMN, "similarity"),
        BOOK_COLUMN,
        "left",
    )
    query_books = books_with_threshold.filter(
        bit_count("mask") / col("readers") >= zeroifnull("similarity")
    )
    candidates = top_per_group(
        books, ["mask"], ["readers", BOOK_COLUMN], count + 1
    ).select(
        col(BOOK_COLUMN).alias("other_book_id"),
        col("readers").alias("other_readers"),
        col("mask").alias("other_mask"),
    )
    num_tiles = (
        ceil(sqrt(col("masks").cast("double") * col("offers")) / tile_size)
        .cast("int")
        .alias("tiles")
    )
    # There are fewer than 2,000 bit pairs, so this is safe to broadcast.
    tile_counts = broadcast(
        _compute_bit_pair_stats(books, count).select(*_BIT_PAIR_COLUMNS, num_tiles)
    )

    def assign_tiles(
        df: DataFrame, mask_col: str, hashed_col: str, replicated_col: str
    ) -> DataFrame:
        keyed = _explode_bit_pairs(df, mask_col).join(tile_counts, _BIT_PAIR_COLUMNS)
        keyed = keyed.withColumn(hashed_col, pmod(F.hash(mask_col), col("tiles")))
        return keyed.withColumn(
            replicated_col, explode(sequence(lit(0), col("tiles") - 1))
        ).drop("tiles")

    # Masks join on every bit pair they share. Deduplicate by keeping only the match on the two lowest shared bits.
    shared_mask = col("mask").bitwiseAND(col("other_mask"))
    mask_matches = (
        assign_tiles(query_books.select("mask").distinct(), "mask", "row", "column")
        .join(
            assign_tiles(candidates, "other_mask", "column", "row").hint("merge"),
            [*_BIT_PAIR_COLUMNS, "row", "column"],
        )
        .filter(shared_mask.bitwiseAND(col("high_bit") - 1) == col("low_bit"))
        .withColumn("shared_readers", bit_count(shared_mask).cast("bigint"))
    )
    top_candidates = top_per_group(
        mask_matches,
        ["mask", "shared_readers"],
        ["other_readers", "other_book_id"],
        count + 1,
    )
    return (
        join_aggregate(query_books, top_candidates, ["mask"])
        .filter(col(BOOK_COLUMN) != col("other_book_id"))
        .withColumn("all_readers", col("readers") + col("other_readers"))
        .select(BOOK_COLUMN, "other_book_id", "all_readers", "shared_readers")
    )


def _explode_bit_pairs(df: DataFrame, mask_col: str) -> DataFrame:
    all_bits = transform(
        sequence(lit(0), lit(_MASK_BITS - 1)), lambda position: _power_of_two(position)
    )
    with_bits = df.withColumn(
        "bits", F.filter(all_bits, lambda bit: bit.bitwiseAND(col(mask_col)) != 0)
    )
    pairs = with_bits.withColumn("low_bit", explode("bits")).withColumn(
        "high_bit", explode("bits")
    )
    return pairs.filter(col("low_bit") < col("high_bit")).drop("bits")


def _power_of_two(exponent: Column) -> Column:
    return call_function("shiftleft", lit(1).cast("bigint"), exponent)
