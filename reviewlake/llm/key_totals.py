"""Distributed lookup of corpus-wide totals for the 64-bit keys in each block.

Shuffling one row per key would cost several times the size of the source text. Instead, keys are range-partitioned
into shards, and a block sends each shard one row with its delta-encoded sorted keys and local counts: about six bytes
per key. The shard sums the counts from all blocks and replies with the totals in request order. There are as many
shards as blocks, and keys are deduplicated within a block, so each shard receives about one block's worth of data.

With very many shards, each of those rows would hold only a few keys. Requests are then routed through relays, each of
which merges the requests of a group of blocks for a wider key range and forwards them to the next hop.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame

from reviewlake.scratch import materialize

# Maximum number of relays or shards per sender.
FAN_OUT = 8192

REQUEST_SCHEMA = "sender bigint, receiver bigint, keys binary, counts binary"
_REPLY_SCHEMA = (
    "sender bigint, receiver bigint, totals binary, odd_keys bigint, odd_total bigint"
)


class ShuffleHop(NamedTuple):
    """One shuffle stage, with a receiver for each combination of ``groups`` sender groups and ``ranges`` key ranges."""

    groups: int
    ranges: int

    def requests(
        self, sender: int, keys: np.ndarray, counts: np.ndarray
    ) -> pa.RecordBatch:
        """Build the request rows for ``sender``. The ``keys`` must be sorted, distinct and uniformly distributed."""
        group = xxhash.xxh64_intdigest(sender.to_bytes(8)) % self.groups
        receivers = group * self.ranges + ((keys >> 32) * self.ranges >> 32).view(
            np.int64
        )
        range_starts = np.flatnonzero(np.diff(receivers, prepend=-1))
        return pa.record_batch(
            {
                "sender": np.full(len(range_starts), sender),
                "receiver": receivers[range_starts],
                "keys": [
                    _compress_int64(np.diff(chunk, prepend=np.uint64(0)))
                    for chunk in np.split(keys, range_starts[1:])
                ],
                "counts": [
                    _compress_int64(chunk)
                    for chunk in np.split(counts, range_starts[1:])
                ],
            }
        )


def plan_hops(num_blocks: int, fan_out: int = FAN_OUT) -> list[ShuffleHop]:
    """Plan the fewest hops that reduce ``num_blocks`` senders to a single group, whose receivers are the shards."""
    hops = [ShuffleHop(max(num_blocks, 1), 1)]
    while len(hops) == 1 or hops[-1].groups > 1:
        num_groups = math.ceil(hops[-1].groups / fan_out)
        hops.append(
            ShuffleHop(
                num_groups, hops[-1].ranges * math.ceil(hops[-1].groups / num_groups)
            )
        )
    return hops[1:]


def compute_replies(
    requests: DataFrame, remaining_hops: Sequence[ShuffleHop]
) -> DataFrame:
    """Return one row per request, with its ``sender``, ``receiver`` and the ``totals`` that ``decode_totals`` reads.

    Across all rows, ``odd_keys`` sums to the number of odd keys with a nonzero count, and ``odd_total`` to their total.
    """
    if not remaining_hops:
        return requests.groupBy("receiver").applyInArrow(
            _aggregate_and_reply, _REPLY_SCHEMA
        )

    def forward_requests(received: pa.Table) -> pa.Table:
        keys, counts, _ = _merge_requests(received)
        return pa.Table.from_batches(
            [remaining_hops[0].requests(received["receiver"][0].as_py(), keys, counts)]
        )

    requests_by_relay = materialize(requests).groupBy("receiver")
    next_hop_replies = compute_replies(
        requests_by_relay.applyInArrow(forward_requests, REQUEST_SCHEMA),
        remaining_hops[1:],
    )
    return requests_by_relay.cogroup(
        materialize(next_hop_replies).groupBy("sender")
    ).applyInArrow(_relay_replies, _REPLY_SCHEMA)


def decode_totals(replies: pa.Table) -> np.ndarray:
    """Decode all replies to one sender into an array of totals in key order."""
    return np.concatenate(
        [*map(_decompress_int64, replies.sort_by("receiver")["totals"])]
    )


def _aggregate_and_reply(received: pa.Table) -> pa.Table:
    keys, totals, key_indices = _merge_requests(received)
    odd_key_totals = totals[keys & 1 == 1]
    return _build_reply_table(
        received,
        totals,
        key_indices,
        np.count_nonzero(odd_key_totals),
        odd_key_totals.sum(),
    )


def _relay_replies(received: pa.Table, replies: pa.Table) -> pa.Table:
    *_, key_indices = _merge_requests(received)
    odd_key_stats = (
        replies[name].to_numpy().sum() for name in ("odd_keys", "odd_total")
    )
    return _build_reply_table(
        received, decode_totals(replies), key_indices, *odd_key_stats
    )


def _merge_requests(
    received: pa.Table,
) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Return the distinct keys, their summed counts, and each request's indices into the distinct keys."""
    requested_keys = [
        np.cumsum(_decompress_int64(deltas).view(np.uint64))
        for deltas in received["keys"]
    ]
    keys, key_indices = np.unique(np.concatenate(requested_keys), return_inverse=True)
    counts = np.bincount(
        key_indices, np.concatenate([*map(_decompress_int64, received["counts"])])
    ).astype(np.int64)
    return (
        keys,
        counts,
        np.split(key_indices, np.cumsum([len(chunk) for chunk in requested_keys])[:-1]),
    )


def _build_reply_table(
    received: pa.Table,
    totals: np.ndarray,
    key_indices: list[np.ndarray],
    odd_keys: int,
    odd_total: int,
) -> pa.Table:
    is_first = np.arange(len(received)) == 0
    return pa.table(
        {
            "sender": received["sender"],
            "receiver": received["receiver"],
            "totals": [_compress_int64(totals[indices]) for indices in key_indices],
            "odd_keys": is_first * odd_keys,
            "odd_total": is_first * odd_total,
        }
    )


def _compress_int64(values: np.ndarray) -> bytes:
    """Compress 64-bit integers with zstd after grouping bytes of equal significance (byte shuffling)."""
    return zstandard.compress(values.view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def _decompress_int64(packed: pa.BinaryScalar) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(packed.as_py()), np.uint8).reshape(
        8, -1
    )
    return np.ascontiguousarray(byte_planes.T).view(np.int64).ravel()
