"""Joins that avoid shuffling most of a large stored table when the lookup is too large to broadcast in full.

A regular join would shuffle every row, including its text. These operators scan the table twice instead: once for rows
that a size-bounded broadcast can resolve, and once for the rest, which use a regular join. Results are exact at any
size; only the fraction of shuffled rows varies. Use them for tables that are cheap to rescan.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    count,
    lit,
    percentile_approx,
    shiftright,
    xxhash64,
    zeroifnull,
)

from reviewlake.operators.ranking import dedup_by_key
from reviewlake.operators.skew import HotKeys, salted_join_many
from reviewlake.scratch import materialize
from reviewlake.sizing import broadcast_limit, estimated_bytes, fits_broadcast

# The Bloom filter is at most 4 MB, with a false positive rate of about 5% at five million keys.
_FILTER_WORDS = 2**19
_BITS_PER_KEY = 4

# Target fraction of the broadcast limit. Leaves headroom because lookup row sizes vary by key.
_BROADCAST_HEADROOM = 0.5

# Minimum fraction of keys to broadcast for a second scan to be worthwhile.
_MIN_SHARE = 0.001


def bloom_filter_join(
    df: DataFrame, lookup: DataFrame, key: str, how: str
) -> DataFrame:
    """Join to a lookup that matches few rows of ``df``, using a Bloom filter to avoid shuffling definite non-matches."""
    if how not in ("left", "left_semi", "left_anti"):
        raise ValueError(f"A {how} join is not decided by the rows on its left")
    if (
        fits_broadcast(lookup)
        or fits_broadcast(df)
        or df.schema[key].dataType != lookup.schema[key].dataType
    ):
        return df.join(lookup, key, how)
    candidates, unmatched = _split_by_bloom_filter(
        df, xxhash64(key), lookup.select(xxhash64(key).alias("hash"))
    )
    joined = candidates.join(lookup, key, how)
    return (
        joined
        if how == "left_semi"
        else joined.unionByName(unmatched, allowMissingColumns=True)
    )


def dedup_in_place(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate like ``dedup_by_key`` when most keys are unique, shuffling only a key hash for the unique rows."""
    if fits_broadcast(df):
        return dedup_by_key(df, keys, order_by)
    key_hash = xxhash64(*keys)
    candidates, unique_rows = _split_by_bloom_filter(
        df,
        key_hash,
        df.groupBy(key_hash.alias("hash")).count().filter(col("count") > 1),
    )
    return unique_rows.unionByName(dedup_by_key(candidates, keys, order_by))


def partial_broadcast_join(
    df: DataFrame,
    lookups: Sequence[DataFrame],
    keys: Sequence[str],
    source: DataFrame | None,
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join like ``salted_join_many``, shuffling only the rows with less frequent values of the first join key.

    The stored ``lookups`` are filtered to as many of the most frequent values as fit the session's broadcast limit.
    Frequencies are counted in ``source``, the stored table behind ``df``. Without it, this is a regular salted join.
    """
    max_bytes = max(map(estimated_bytes, lookups))
    limit = broadcast_limit(df.sparkSession)
    if source is None or max_bytes <= limit or fits_broadcast(source):
        return salted_join_many(df, lookups, keys, how, hot)
    key, key_fraction = keys[0], 1.0
    hot = hot or HotKeys.find(source, key)
    # Add a fractional hash to break ties between counts, so any fraction of the keys can be selected.
    counts = source.groupBy(key).agg((count("*") + F.hash(key) / 2**33).alias("rows"))
    while (
        key_fraction := key_fraction * _BROADCAST_HEADROOM * limit / max(max_bytes, 1)
    ) >= _MIN_SHARE:
        min_count = counts.agg(percentile_approx("rows", 1 - key_fraction)).scalar()
        frequent_keys = materialize(counts.filter(col("rows") >= min_count).select(key))
        filtered_lookups = [
            materialize(lookup.join(frequent_keys, key, "left_semi"))
            for lookup in lookups
        ]
        if (
            max_bytes := max(map(estimated_bytes, [frequent_keys, *filtered_lookups]))
        ) <= limit:
            broadcast_joined = salted_join_many(
                df.join(frequent_keys, key, "left_semi"),
                filtered_lookups,
                keys,
                how,
                hot,
            )
            return broadcast_joined.unionByName(
                salted_join_many(
                    df.join(frequent_keys, key, "left_anti"), lookups, keys, how, hot
                )
            )
    return salted_join_many(df, lookups, keys, how, hot)


def _split_by_bloom_filter(
    df: DataFrame, key_hash: Column, build_hashes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible matches and definite non-matches of ``key_hash`` against ``build_hashes.hash``."""
    bloom_filter = build_hashes.groupBy(
        _bloom_word_index(col("hash")).alias("_word")
    ).agg(bit_or(_bloom_bit_mask(col("hash"))).alias("_bits"))
    probed = df.withColumn("_word", _bloom_word_index(key_hash)).join(
        broadcast(bloom_filter), "_word", "left"
    )
    might_match = zeroifnull("_bits").bitwiseAND(
        _bloom_bit_mask(key_hash)
    ) == _bloom_bit_mask(key_hash)
    return probed.filter(might_match).drop("_word", "_bits"), probed.filter(
        ~might_match
    ).drop("_word", "_bits")


def _bloom_word_index(key_hash: Column) -> Column:
    return shiftright(key_hash, 6 * _BITS_PER_KEY).bitwiseAND(_FILTER_WORDS - 1)


def _bloom_bit_mask(key_hash: Column) -> Column:
    bit_positions = (
        shiftright(key_hash, 6 * index).bitwiseAND(63).cast("int")
        for index in range(_BITS_PER_KEY)
    )
    return reduce(
        Column.bitwiseOR,
        (
            call_function("shiftleft", lit(1).cast("bigint"), position)
            for position in bit_positions
        ),
    )
