"""Select the exact k-th smallest key without sorting, using the weighted median of medians (Saukas and Song, 1999).

Each partition reports the median and count of its remaining keys. The median of these medians, weighted by
count, has at least a quarter of all remaining keys on either side, itself included. Every pass therefore
discards at least a quarter of the keys, regardless of skew. There is no shuffle, and each partition sends only
a few numbers to the driver.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardhouse.llm.tasks import Columns, map_partitions, stage_to_storage
from wardhouse.session import temporary_folder

Key = tuple[int, ...]

_BELOW, _EQUAL, _ABOVE = -1, 0, 1
# Materialize the remaining keys whenever they shrink by this factor, so total reads across all passes stay linear.
_SHRINK_FACTOR = 16
_KEYS_PER_TASK = 1 << 21


class WeightedKey(NamedTuple):
    key: Key
    weight: int


def kth_smallest(keys: DataFrame, k: int) -> Key:
    """Return the ``k``-th row (1-based, counting duplicates) ordered by all columns, which must be non-null longs."""
    *_, (key, _) = iter_pivots(keys, k)
    return key


def iter_pivots(keys: DataFrame, k: int) -> Iterator[WeightedKey]:
    """Yield each pass's pivot and the number of keys it was chosen from. The last pivot is the ``k``-th key."""
    keys = keys.toDF(*(f"key{i}" for i in range(len(keys.columns))))
    medians = _compute_partition_medians(keys, F.lit(_EQUAL))[_EQUAL]
    if not 0 < k <= (n_stored := _total_weight(medians)):
        raise ValueError(f"there is no key number {k} among {n_stored}")
    with temporary_folder(keys.sparkSession) as work_dir:
        while True:
            pivot = weighted_median(medians)
            yield WeightedKey(pivot, _total_weight(medians))
            # One pass counts both sides of the pivot and computes their medians, ready for whichever side is kept.
            side = _compare_to_pivot(keys, pivot)
            medians_by_side = _compute_partition_medians(keys, side)
            n_below, n_equal = _total_weight(medians_by_side[_BELOW]), _total_weight(
                medians_by_side[_EQUAL]
            )
            if n_below < k <= n_below + n_equal:
                return
            target_side, k = (
                (_BELOW, k) if k <= n_below else (_ABOVE, k - n_below - n_equal)
            )
            keys, medians = (
                keys.where(side == target_side),
                medians_by_side[target_side],
            )
            if _total_weight(medians) * _SHRINK_FACTOR <= n_stored:
                n_stored = _total_weight(medians)
                keys = stage_to_storage(
                    keys.coalesce(n_stored // _KEYS_PER_TASK + 1), work_dir
                )


def weighted_median(medians: list[WeightedKey]) -> Key:
    """Return the smallest key whose cumulative weight reaches half of the total."""
    sorted_medians = sorted(medians)
    cumulative_weights = list(accumulate(median.weight for median in sorted_medians))
    return sorted_medians[
        bisect_left(cumulative_weights, (cumulative_weights[-1] + 1) // 2)
    ].key


def _total_weight(medians: list[WeightedKey]) -> int:
    return sum(median.weight for median in medians)


def _compare_to_pivot(keys: DataFrame, pivot: Key) -> Column:
    key = F.struct(*keys.columns)
    pivot_key = F.struct(
        *(
            F.lit(value).cast("long").alias(name)
            for name, value in zip(keys.columns, pivot, strict=True)
        )
    )
    return (
        F.when(key < pivot_key, _BELOW).when(key > pivot_key, _ABOVE).otherwise(_EQUAL)
    )


def _compute_partition_medians(
    keys: DataFrame, side: Column
) -> dict[int, list[WeightedKey]]:
    """Return, for each side, the median key and key count of every partition with keys on that side."""

    def summarize_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        if arrays := [
            np.array([column.to_numpy() for column in batch.columns], np.int64)
            for batch in batches
        ]:
            data = np.hstack(arrays)
            for side_value in np.unique(data[0]).tolist():
                columns = data[1:, data[0] == side_value]
                yield {
                    "side": [side_value],
                    "key": [_select_nth_key(columns, columns.shape[1] // 2)],
                    "weight": [columns.shape[1]],
                }

    medians_by_side = defaultdict(list)
    ddl = "side int, key array<long>, weight long"
    for row in map_partitions(
        keys.select(side.alias("side"), "*"), summarize_partition, ddl
    ).collect():
        medians_by_side[row.side].append(WeightedKey(tuple(row.key), row.weight))
    return medians_by_side


def _select_nth_key(columns: np.ndarray, rank: int) -> list[int]:
    """Return the key at zero-based ``rank`` in sort order, selecting one column at a time."""
    key = []
    while len(columns):
        key.append(int(np.partition(columns[0], rank)[rank]))
        rank -= np.count_nonzero(columns[0] < key[-1])
        columns = columns[1:, columns[0] == key[-1]]
    return key
