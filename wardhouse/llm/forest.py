"""An LSH forest (Bawa, Condie and Ganesan, 2005) over MinHash signatures, using sorted labels instead of tries.

Each tree labels a document with a few MinHash values. Once the labels are sorted, a trie node is a run
of rows with a common prefix. A node at ``min_depth`` is called a region. Sparse regions are not split further;
dense ones are split until their leaves are small, so the depth varies from leaf to leaf.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardhouse.llm.arrays import (
    to_list_array,
    mix64,
    odd_multipliers,
    counts_to_offsets,
    unpack_binary,
)
from wardhouse.llm.tasks import Columns, map_batches


@dataclass(frozen=True)
class LshForest:
    trees: int
    min_depth: int = 5
    max_depth: int = 10
    leaf_size: int = 8

    @classmethod
    def for_similarity(
        cls, similarity: float, miss_rate: float = 1e-6, **tree_params: int
    ) -> LshForest:
        """Size the forest so that a pair at ``similarity`` shares no region with probability at most ``miss_rate``."""
        collision_prob = min(
            similarity ** cls(1, **tree_params).min_depth, 1 - miss_rate
        )
        return cls(
            math.ceil(math.log(miss_rate) / math.log1p(-collision_prob)), **tree_params
        )

    def labels(self, members: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a label for each set and tree: the tree index followed by 16 bits of each MinHash value."""
        non_empty = np.flatnonzero(np.diff(offsets))
        labels = np.zeros((len(offsets) - 1, self.trees, 1 + self.max_depth), np.uint16)
        labels[:, :, 0] = np.arange(self.trees)
        members, starts = members.astype(np.uint32), offsets[non_empty]
        multipliers = odd_multipliers(self.trees * self.max_depth).astype(np.uint32)
        min_hashes = np.column_stack(
            [
                np.minimum.reduceat(members * multiplier, starts)
                for multiplier in multipliers
            ]
        )
        labels[non_empty, :, 1:] = min_hashes.reshape(-1, self.trees, self.max_depth)
        return labels

    def neighbours(self, labelled_df: DataFrame) -> DataFrame:
        """Sort the ``doc_id`` and ``labels`` rows within each tree and return each entry's candidate neighbours.

        ``neighbours`` holds the later entries of the same leaf and the next entry of the same region, and
        ``depths`` holds their common prefix lengths. A region with a single leaf therefore yields all its pairs.
        Entries of any other region have ``region`` set, for the caller to resolve. Range partitioning splits
        large regions into normal-sized chunks, so ``region`` is also set for regions at a chunk boundary.
        """
        label_bytes = 2 * (1 + self.max_depth)
        tree_labels = F.array(
            *(
                F.substring("labels", tree * label_bytes + 1, label_bytes)
                for tree in range(self.trees)
            )
        )
        entries = labelled_df.select(F.explode(tree_labels).alias("label"), "doc_id")
        ordered = entries.repartitionByRange("label", "doc_id").sortWithinPartitions(
            "label", "doc_id"
        )
        schema = "doc_id long, region long, neighbours array<long>, depths array<long>"
        return map_batches(ordered, self._beside, schema)

    def _beside(self, batch: pa.RecordBatch) -> Columns:
        ids = batch["doc_id"].to_numpy()
        num_rows = batch.num_rows
        labels = unpack_binary(batch["label"], np.uint16)[0].reshape(num_rows, -1)
        adjacent_lcp = np.append(
            np.cumprod(labels[1:] == labels[:-1], axis=1).sum(axis=1) - 1, -1
        )
        depths = range(self.min_depth, self.max_depth + 1)
        nodes = [counts_to_offsets(adjacent_lcp[:-1] < depth) for depth in depths]
        leaf_depth = self.min_depth + sum(
            np.bincount(node)[node] > self.leaf_size for node in nodes
        )

        # The longest common prefix (LCP) of two sorted entries is the minimum LCP of the adjacent pairs between them.
        lookahead = np.arange(num_rows)[:, None] + np.arange(max(self.leaf_size - 1, 1))
        pair_lcp = np.minimum.accumulate(
            adjacent_lcp.take(lookahead, mode="clip"), axis=1
        )
        is_neighbour = pair_lcp >= leaf_depth[:, None]
        is_neighbour[:, 0] = adjacent_lcp >= self.min_depth

        is_unresolved = (
            (leaf_depth > self.min_depth) | (nodes[0] == 0) | (nodes[0] == nodes[0][-1])
        )
        rows = np.flatnonzero(is_unresolved | is_neighbour.any(axis=1))
        regions = mix64(
            labels[rows, : 1 + self.min_depth] @ odd_multipliers(1 + self.min_depth)
        ).view(np.int64)
        offsets = counts_to_offsets(is_neighbour[rows].sum(axis=1))
        return {
            "doc_id": ids[rows],
            "region": pa.array(regions, mask=~is_unresolved[rows]),
            "neighbours": to_list_array(ids[lookahead[is_neighbour] + 1], offsets),
            "depths": to_list_array(pair_lcp[is_neighbour], offsets),
        }
