"""Use minimizers (Schleimer, Wilkerson and Aiken, 2003) to find which other shard to search for a string.

A string's anchor (its minimizer) is the minimum hash of its k-grams. Equal strings have the same anchor and
adjacent strings usually do, so a few anchors represent all strings in a shard, and a shard without an anchor
cannot contain the strings that have it. The shards that share an anchor form a chain, each linked to its
predecessor. A shard therefore receives data from only one other shard per anchor, however frequent the anchor is.

A shard is identified by ``SHARD_KEYS``: its minimum document id, plus a part number if that id spans several shards.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wardhouse.llm.arrays import (
    distinct,
    sliding_uint64,
    mix64,
    odd_multipliers,
    to_binary_array,
    is_run_start,
    unpack_binary,
)
from wardhouse.llm.tasks import Columns, map_groups

SHARD_KEYS = ("shard", "part")

# ``source`` and ``part`` identify the previous shard in the chain, unless ``is_first`` is set.
# ``is_crowded`` marks anchors that occur in more than two shards.
LINK_DTYPE = np.dtype(
    [
        ("anchor", "u8"),
        ("source", "i8"),
        ("part", "i4"),
        ("is_first", "?"),
        ("is_crowded", "?"),
    ]
)

_HASH_BATCH_SIZE = 1 << 15


def compute_anchors(
    data: np.ndarray, length: int, kgram_size: int, seed: int
) -> np.ndarray:
    """Return the minimum hash of the ``kgram_size``-byte substrings in each sliding window of ``length`` bytes."""
    anchors = np.empty(max(len(data) - length + 1, 0), np.uint64)
    multiplier = odd_multipliers(seed + 1)[-1]
    for start in range(0, len(anchors), _HASH_BATCH_SIZE):
        span = min(kgram_size, 8)
        hashes = mix64(
            sliding_uint64(data[start : start + _HASH_BATCH_SIZE + length - 1])[:-span]
            << 64 - 8 * span
        )
        while step := min(span, kgram_size - span):
            hashes = mix64(hashes[:-step] * multiplier + hashes[step:])
            span = span + step
        while step := min(span - kgram_size + 1, length - span):
            hashes = np.minimum(hashes[:-step], hashes[step:])
            span = span + step
        anchors[start : start + len(hashes)] = hashes
    return anchors


def links(
    shards_df: DataFrame, get_anchors: Callable[[pa.Table], np.ndarray], n_buckets: int
) -> DataFrame:
    """Return rows of ``SHARD_KEYS`` and packed ``links``, with one link per anchor shared with another document.

    ``get_anchors`` returns the anchors of a shard's rows. They are deduplicated within each shard and then
    hash-partitioned into ``n_buckets`` buckets.
    """

    def partition_anchors(shard: pa.Table) -> Columns:
        anchors = distinct(get_anchors(shard))
        bucket_ids = (anchors % n_buckets).astype(np.min_scalar_type(n_buckets))
        order = np.argsort(bucket_ids, kind="stable")
        starts = np.flatnonzero(is_run_start(bucket_ids[order]))
        key_columns = {
            key: np.full(len(starts), shard[key][0].as_py()) for key in SHARD_KEYS
        }
        return key_columns | {
            "bucket": bucket_ids[order[starts]],
            "anchors": to_binary_array(anchors[order], np.append(starts, len(order))),
        }

    bucketed_df = map_groups(
        [shards_df],
        SHARD_KEYS,
        partition_anchors,
        "bucket int, shard long, part int, anchors binary",
    )
    return map_groups(
        [bucketed_df.repartition(n_buckets, "bucket")],
        ["bucket"],
        _link_shards,
        "shard long, part int, links binary",
    )


def _link_shards(bucket: pa.Table) -> Columns:
    bucket = bucket.sort_by([(key, "ascending") for key in SHARD_KEYS])
    (anchors, offsets), shard_ids = (
        unpack_binary(bucket["anchors"].combine_chunks(), np.uint64),
        bucket["shard"].to_numpy(),
    )
    order = np.argsort(anchors)
    is_first = is_run_start(anchors[order])
    shared = np.sort(order[~(is_first & np.append(is_first[1:], True))])
    shared = shared[np.argsort(anchors[shared], kind="stable")]

    anchors = anchors[shared]
    rows = np.searchsorted(offsets, shared, "right") - 1
    is_chain_start = is_run_start(anchors)
    is_shard_start = is_run_start(anchors, shard_ids[rows])
    chain_ids = np.cumsum(is_chain_start) - 1
    shard_starts = np.maximum.accumulate(np.arange(len(shared)) * is_shard_start)
    source_rows = rows[shard_starts - 1]
    is_crowded = np.bincount(chain_ids)[chain_ids] > 2
    fields = (
        anchors,
        shard_ids[source_rows],
        bucket["part"].to_numpy()[source_rows],
        is_chain_start[shard_starts],
        is_crowded,
    )

    linked = np.flatnonzero(np.bincount(chain_ids, is_shard_start)[chain_ids] > 1)
    linked = linked[np.argsort(shared[linked])]
    row_starts = np.flatnonzero(is_run_start(rows[linked]))
    packed_links = to_binary_array(
        np.rec.fromarrays(fields, LINK_DTYPE)[linked],
        np.append(row_starts, len(linked)),
    )
    return {key: bucket[key].take(rows[linked[row_starts]]) for key in SHARD_KEYS} | {
        "links": packed_links
    }
