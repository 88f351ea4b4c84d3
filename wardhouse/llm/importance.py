"""Select documents that match a target distribution using importance resampling (Xie et al., 2023).

Both the corpus and the target are modelled as bags of hashed word n-grams. A document's weight is its
target-to-corpus log-likelihood ratio, scaled by 1000. Adding Gumbel noise and taking the top scores then samples
without replacement, in proportion to the likelihood ratios. Texts are scanned twice and never shuffled; only the
sampled documents are sorted.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardhouse.llm.arrays import counts_to_offsets
from wardhouse.llm.checksums import iter_ngram_checksums
from wardhouse.llm.selection import kth_smallest
from wardhouse.llm.tasks import (
    Columns,
    semi_join_docs,
    map_partitions,
    map_texts,
    slice_batches,
    low_footprint_settings,
    stage_to_storage,
)
from wardhouse.llm.words import TokenizedTexts
from wardhouse.operators.frames import union_all
from wardhouse.operators.ordered import number_rows
from wardhouse.session import run_concurrently

_SCALE = 1000
_MAX_BUCKETS = 1 << 22


@dataclass(frozen=True)
class ImportanceResampler:
    """Samples a fraction (``share``) of the documents that have at least ``min_words`` words.

    Features are n-grams of 1 to ``longest_run`` words, joined by spaces and hashed into ``buckets`` with CRC-32.
    """

    share: float = 0.05
    min_words: int = 20
    longest_run: int = 3
    buckets: int = 10_000
    seed: int = 42

    def __post_init__(self) -> None:
        if not (
            0 <= self.share <= 1
            and self.longest_run > 0
            and 0 < self.buckets <= _MAX_BUCKETS
        ):
            raise ValueError(
                f"draw a share from 0 to 1, by runs of a word or more in 1 to {_MAX_BUCKETS} buckets"
            )

    def draw(self, docs: DataFrame, target: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``n_features``, ``weight``, ``score``, ``rank`` and ``n_words``.

        ``rank`` starts at 1 and is null for unsampled rows; ties go to the lower id. Null text is treated as empty
        and has zero weight. Duplicate rows are each counted and can each be sampled. A row with a null id counts
        toward the corpus model, but has no score and is never sampled. An empty target gives a uniform distribution
        over buckets, and empty ``docs`` gives an empty result. Only ``doc_id`` and ``text`` are read.
        """
        weighted = self.weigh(docs, self.gains(docs, target))
        scored = stage_to_storage(
            weighted.withColumn("score", F.col("weight") + self._noise())
        )
        is_candidate = F.col("doc_id").isNotNull() & (
            F.col("n_words") >= self.min_words
        )
        sample_size = math.floor(
            Fraction(str(self.share)) * scored.where(is_candidate).count()
        )
        ranked = scored.withColumn("rank", F.lit(None).cast("long"))
        if sample_size:
            neg_cutoff, cutoff_id = kth_smallest(
                scored.where(is_candidate).select(-F.col("score"), "doc_id"),
                sample_size,
            )
            score, rank = F.col("score"), F.col("rank")
            is_selected = is_candidate & (
                (score > -neg_cutoff)
                | ((score == -neg_cutoff) & (F.col("doc_id") <= cutoff_id))
            )
            selected = number_rows(
                scored.where(is_selected),
                [score.desc(), "doc_id", "n_features"],
                "rank",
            )
            # Duplicates of the row at the cutoff can push the selection past the sample size.
            ranked = union_all(
                [
                    selected.withColumn("rank", F.when(rank <= sample_size, rank)),
                    ranked.where(~is_selected),
                ]
            )
        return ranked.select(
            "doc_id", "n_features", "weight", "score", "rank", "n_words"
        )

    def apply(self, docs: DataFrame, target: DataFrame) -> DataFrame:
        """Return the rows of ``docs`` whose id was sampled, unchanged."""
        return semi_join_docs(docs, self.draw(docs, target).where("rank IS NOT NULL"))

    def gains(self, docs: DataFrame, target: DataFrame) -> np.ndarray:
        """Return each bucket's scaled log-likelihood ratio, using add-one smoothing to avoid zero counts."""
        counts = run_concurrently(
            docs.sparkSession,
            [partial(self._counts, texts) for texts in (docs, target)],
        )
        corpus_counts, target_counts = (raw_counts + 1 for raw_counts in counts)
        ratios = (target_counts * float(corpus_counts.sum())) / (
            corpus_counts * float(target_counts.sum())
        )
        return np.array([math.floor(_SCALE * math.log(ratio)) for ratio in ratios])

    def weigh(self, docs: DataFrame, log_ratios: np.ndarray) -> DataFrame:
        """Return each row's ``doc_id``, ``n_words``, ``n_features`` and ``weight`` (its summed ``log_ratios``)."""
        log_ratios_bc = docs.sparkSession.sparkContext.broadcast(log_ratios)

        def compute_weights(batch: pa.RecordBatch) -> Columns:
            words = TokenizedTexts.alphanumeric(batch["text"])
            position_weights = np.zeros(len(words.starts), np.int64)
            for checksums, is_complete in iter_ngram_checksums(words, self.longest_run):
                position_weights[: len(checksums)] += (
                    log_ratios_bc.value.take(checksums % self.buckets) * is_complete
                )
            return {
                "doc_id": batch["doc_id"],
                "n_words": words.counts,
                "n_features": sum(
                    np.maximum(words.counts - offset, 0)
                    for offset in range(self.longest_run)
                ),
                "weight": np.diff(counts_to_offsets(position_weights)[words.offsets]),
            }

        texts = docs.select(F.col("doc_id").cast("long"), "text")
        return map_texts(
            texts,
            compute_weights,
            "doc_id long, n_words long, n_features long, weight long",
        )

    def _counts(self, texts: DataFrame) -> np.ndarray:
        """Count the features of all texts per bucket. Each task pre-aggregates to at most one count per bucket."""

        def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            counts = np.zeros(self.buckets, np.int64)
            for batch in slice_batches(batches, "text"):
                for checksums, is_complete in iter_ngram_checksums(
                    TokenizedTexts.alphanumeric(batch["text"]), self.longest_run
                ):
                    counts += np.bincount(
                        checksums[is_complete] % self.buckets, minlength=self.buckets
                    )
            yield {"bucket": np.flatnonzero(counts), "features": counts[counts > 0]}

        partial_counts = map_partitions(
            texts.select("text"), count_features, "bucket int, features long"
        )
        with low_footprint_settings(texts.sparkSession):
            buckets, feature_counts = (
                partial_counts.groupBy("bucket").sum("features").toArrow().columns
            )
        counts = np.zeros(self.buckets, np.int64)
        counts[buckets.to_numpy()] = feature_counts.to_numpy()
        return counts

    def _noise(self) -> Column:
        """Return Gumbel noise derived only from the seed and id, so reruns and task retries are deterministic."""
        digest = F.sha2(
            F.concat(F.lit(f"{self.seed}:"), F.col("doc_id").cast("string")), 256
        )
        uniform = (
            F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5
        ) / 2**32
        return F.floor(-_SCALE * F.ln(-F.ln(uniform)))
