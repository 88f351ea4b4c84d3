"""Prefilter documents against an entire large benchmark, so that only candidates are compared with its items.

Items of similar length form a band, which has a Bloom filter of their shingles. A text can contain an item only if,
within one window, the shingles that pass the band's filter cover the lowest weight required by any item in the band.
The filters share a fixed byte budget. Too small a budget causes more false positives, but never false negatives.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardhouse.llm.arrays import mix64, counts_to_offsets, concat_ranges
from wardhouse.llm.tasks import (
    Columns,
    map_texts,
    low_footprint_settings,
    sanitize_utf8_text,
)
from wardhouse.llm.weighted_words import WeightedWords

_BITS_PER_KEY = 6
_BYTES_PER_SHINGLE = 4
# A single false positive is enough to match a very short item, so every item is allocated extra filter capacity.
_SPARE_SHINGLES = 16


class _LengthBand(NamedTuple):
    """Items of ``shortest`` to ``longest`` words, whose ``size``-word shingles map to ``n_cells`` from ``first`` on."""

    shortest: int
    longest: int
    needed: int
    size: int
    first: int
    n_cells: int

    def cell_of(self, shingles: np.ndarray) -> np.ndarray:
        return self.first + ((shingles >> 32) * self.n_cells >> 32).view(np.int64)


def _bits(shingles: np.ndarray) -> np.ndarray:
    """Return the bitmask that each shingle sets in its 64-bit cell. The mask is the same in every band."""
    hashes = mix64(shingles)
    return reduce(
        or_, (np.uint64(1) << (hashes >> 6 * i & 63) for i in range(_BITS_PER_KEY))
    )


@dataclass(frozen=True)
class LeakScreen:
    bands: list[_LengthBand]
    cells: np.ndarray

    @classmethod
    def of(
        cls, benchmark: DataFrame, shingle_words: int, similarity: float, max_bytes: int
    ) -> LeakScreen:
        """Build the prefilter from all items' ``text`` in ``max_bytes`` plus a cell per band, collecting no text."""

        def compute_cell_masks(batch: pa.RecordBatch) -> Columns:
            items = WeightedWords(batch["text"])
            cell_masks = [(np.empty(0, np.int64), np.empty(0, np.uint64))]
            for band in bands:
                members = np.flatnonzero(
                    (band.shortest <= items.words.counts)
                    & (items.words.counts <= band.longest)
                )
                positions = concat_ranges(
                    items.words.offsets[members],
                    items.words.counts[members] - band.size + 1,
                )
                shingles = items.shingles(band.size)[positions]
                cell_masks.append((band.cell_of(shingles), _bits(shingles)))
            cell_indices, masks = map(np.concatenate, zip(*cell_masks, strict=True))
            return {"cell": cell_indices, "bits": masks.view(np.int64)}

        texts = benchmark.select(sanitize_utf8_text())
        with low_footprint_settings(benchmark.sparkSession):
            bands = _build_length_bands(texts, shingle_words, similarity, max_bytes)
            merged_masks = (
                map_texts(texts, compute_cell_masks, "cell int, bits long")
                .groupBy("cell")
                .agg(F.bit_or("bits"))
                .toArrow()
            )
        cells = np.zeros(sum(band.n_cells for band in bands), np.int64)
        cells[merged_masks[0].to_numpy()] = merged_masks[1].to_numpy()
        return cls(bands, cells.view(np.uint64))

    def is_suspect(self, texts: pa.Array) -> np.ndarray:
        """Return a candidate mask that is False only for texts that cannot contain an item, such as null or empty."""
        weighted = WeightedWords(texts)
        is_candidate = np.zeros(len(texts), bool)
        words = weighted.words
        words_left = np.repeat(words.offsets[1:], words.counts) - np.arange(
            len(words.starts)
        )
        masks_by_size = {
            size: _bits(weighted.shingles(size))
            for size in {band.size for band in self.bands}
        }
        for band in self.bands:
            cell_indices = band.cell_of(weighted.shingles(band.size))
            masks = masks_by_size[band.size]
            hits = np.flatnonzero(
                (self.cells[cell_indices] & masks == masks) & (words_left >= band.size)
            )
            text_indices = words.text_of(hits)
            cum_weight, base_weight = weighted.coverage(hits, band.size, text_indices)
            last_hits = (
                np.searchsorted(
                    hits,
                    hits + np.minimum(words_left[hits], band.longest) - band.size,
                    "right",
                )
                - 1
            )
            is_candidate[
                text_indices[cum_weight[last_hits] - base_weight >= band.needed]
            ] = True
        return is_candidate


def _build_length_bands(
    texts: DataFrame, shingle_words: int, similarity: float, max_bytes: int
) -> list[_LengthBand]:
    """Build one band for each length below the shingle size, and one for each power-of-two length range after that."""

    def compute_item_stats(batch: pa.RecordBatch) -> Columns:
        items = WeightedWords(batch["text"])
        return {"length": items.words.counts, "needed": items.needed(similarity)}

    item_stats = map_texts(texts, compute_item_stats, "length long, needed long").where(
        "length > 0"
    )
    band_stats = (
        item_stats.groupBy(
            F.least("length", F.lit(shingle_words)).alias("size"),
            F.floor(F.log2("length")),
        )
        .agg(
            F.min("length").alias("shortest"),
            F.max("length").alias("longest"),
            F.min("needed").alias("needed"),
            (F.sum(F.col("length") + _SPARE_SHINGLES) * _BYTES_PER_SHINGLE).alias(
                "wanted"
            ),
        )
        .collect()
    )
    requested_bytes = sum(band.wanted for band in band_stats)
    n_cells = [
        band.wanted * min(requested_bytes, max_bytes) // requested_bytes // 8 + 1
        for band in band_stats
    ]
    return [
        _LengthBand(
            band.shortest, band.longest, band.needed, band.size, first_cell, count
        )
        for band, first_cell, count in zip(
            band_stats, counts_to_offsets(n_cells)[:-1].tolist(), n_cells, strict=True
        )
    ]
