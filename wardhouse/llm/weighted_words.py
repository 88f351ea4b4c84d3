"""Length-weighted words and the weight covered by subsets of their shingles."""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa

from wardhouse.llm.arrays import counts_to_offsets, is_run_start
from wardhouse.llm.jaccard import JaccardThreshold
from wardhouse.llm.words import TokenizedTexts

_MAX_WORD_WEIGHT = 12


class WeightedWords:
    """Tokenized texts with word ``weights``, their prefix sums in ``before``, and ``shingles`` cached by size."""

    def __init__(self, texts: pa.Array) -> None:
        self.words = TokenizedTexts.without_punctuation(texts)
        self.weights = np.minimum(self.words.ends - self.words.starts, _MAX_WORD_WEIGHT)
        self.before, self.shingles = counts_to_offsets(self.weights), cache(
            self.words.shingles
        )
        self.totals = np.diff(self.before[self.words.offsets])

    def needed(self, similarity: float) -> np.ndarray:
        """Return the minimum matched weight each text needs to reach ``similarity``."""
        threshold = JaccardThreshold.of(similarity)
        return -(-self.totals * threshold.part // threshold.whole)

    def coverage(
        self, positions: np.ndarray, size: int, text_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return ``(cumulative, baseline)`` weights for shingles at ascending ``positions``.

        Shingles i through j of the same text cover a weight of ``cumulative[j] - baseline[i]``.
        """
        cumulative = np.cumsum(
            compute_incremental_weights(
                self.before, positions, size, is_run_start(text_indices)
            )
        )
        return cumulative, cumulative - (
            self.before[positions + size] - self.before[positions]
        )


def compute_incremental_weights(
    prefix_sums: np.ndarray,
    positions: np.ndarray,
    size: int,
    is_group_start: np.ndarray,
) -> np.ndarray:
    """Return the weight each shingle adds beyond the previous one, resetting at each group. ``positions`` must ascend."""
    return (
        prefix_sums[positions + size]
        - prefix_sums[
            np.where(
                is_group_start,
                positions,
                np.maximum(positions, np.roll(positions, 1) + size),
            )
        ]
    )
