"""Text quality classifier using regularised quadratic discriminant analysis on document-level features.

High-quality text falls in a narrow range of every feature, while low-quality text deviates in many directions.
Two Gaussians with separate covariances can model this, whereas a linear boundary cannot. The covariances
are shrunk as in Friedman, "Regularized Discriminant Analysis" (1989).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardhouse.llm.arrays import to_list_array, is_run_start, unpack_binary
from wardhouse.llm.tasks import (
    Columns,
    semi_join_docs,
    map_batches,
    map_texts,
    stage_to_storage,
    filter_by_text,
)
from wardhouse.llm.words import TokenizedTexts, in_range, is_space
from wardhouse.operators.frames import is_small

FEATURE_NAMES = (
    "words",
    "word_length",
    "word_length_spread",
    "words_per_line",
    "capitals",
    "digits",
    "punctuation",
    "symbols",
    "single_characters",
    "short_words",
    "distinct_words",
    "commonest_word",
    "doubled_words",
    "repeated_triples",
)
SCORE_THRESHOLD = 0.3


def text_statistics(texts: pa.Array) -> np.ndarray:
    """Compute one row of features per text, in ``FEATURE_NAMES`` order.

    Sizes are log-transformed and proportions arcsine-square-root-transformed to make them approximately normal.
    """
    data, text_offsets = unpack_binary(texts)
    words = TokenizedTexts.between_spaces(texts)
    text_indices = np.repeat(np.arange(len(texts)), words.counts)
    lengths = words.ends - words.starts
    n_words = np.maximum(words.counts, 1)
    n_bytes = np.maximum(np.diff(text_offsets), 1)

    def count_per_text(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))

    def arcsine_ratio(count: np.ndarray, total: np.ndarray) -> np.ndarray:
        return np.arcsin(np.sqrt(count / total))

    is_upper = in_range(data, "A", "Z")
    is_digit = in_range(data, "0", "9")
    is_punctuation = (data == ord(".")) | (data == ord(","))
    is_symbol = ~(
        is_upper
        | is_digit
        | is_punctuation
        | in_range(data, "a", "z")
        | is_space(data)
        | (data >= 0x80)
    )
    mean_length, mean_square = (
        np.bincount(text_indices, lengths**power, len(texts)) / n_words
        for power in (1, 2)
    )
    distinct_words, max_word_counts = _distinct_and_max_counts(
        words.hashes, text_indices, len(texts)
    )
    trigram_starts = np.flatnonzero(text_indices[2:] == text_indices[:-2])
    distinct_trigrams, _ = _distinct_and_max_counts(
        words.shingles(3)[trigram_starts], text_indices[trigram_starts], len(texts)
    )
    return np.column_stack(
        [
            np.log1p(words.counts),
            np.log1p(mean_length),
            np.log1p(np.sqrt(np.maximum(mean_square - mean_length**2, 0))),
            np.log1p(
                words.counts / (1 + count_per_text(data == ord("\n"), text_offsets))
            ),
            *(
                arcsine_ratio(count_per_text(mask, text_offsets), n_bytes)
                for mask in (is_upper, is_digit, is_punctuation, is_symbol)
            ),
            arcsine_ratio(count_per_text(lengths == 1, words.offsets), n_words),
            arcsine_ratio(
                count_per_text((lengths == 2) | (lengths == 3), words.offsets), n_words
            ),
            arcsine_ratio(distinct_words, n_words),
            arcsine_ratio(np.maximum(max_word_counts - 1, 0), n_words),
            arcsine_ratio(
                count_per_text(
                    ~is_run_start(text_indices, words.hashes), words.offsets
                ),
                n_words,
            ),
            arcsine_ratio(np.maximum(words.counts - 2, 0) - distinct_trigrams, n_words),
        ]
    )


def _distinct_and_max_counts(
    hashes: np.ndarray, text_indices: np.ndarray, n_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's number of distinct hashes and the count of its most frequent hash."""
    index_bits = n_texts.bit_length()
    run_starts = np.flatnonzero(
        is_run_start(
            np.sort(
                text_indices.view(np.uint64) << (64 - index_bits) | hashes >> index_bits
            )
        )
    )
    max_counts = np.zeros(n_texts, np.int64)
    np.maximum.at(
        max_counts, text_indices[run_starts], np.diff(run_starts, append=len(hashes))
    )
    return np.bincount(text_indices[run_starts], minlength=n_texts), max_counts


@dataclass(frozen=True)
class ClassDensity:
    """A class-conditional Gaussian weighted by its prior. The covariance is Cholesky-factored once, at fit time."""

    mean: np.ndarray
    inverse_factor: np.ndarray
    log_weight: float

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray, prior: float) -> ClassDensity:
        factor = np.linalg.cholesky(covariance)
        return cls(
            mean, np.linalg.inv(factor), np.log(prior) - np.log(np.diag(factor)).sum()
        )

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return the log weight minus half the squared Mahalanobis distance, omitting the constant shared by all classes."""
        return self.log_weight - 0.5 * np.square(
            (features - self.mean) @ self.inverse_factor.T
        ).sum(axis=1)


@dataclass(frozen=True)
class GaussianDiscriminant:
    poor: ClassDensity
    good: ClassDensity

    @classmethod
    def from_moments(
        cls, moments: np.ndarray, pooling: float, shrinkage: float
    ) -> GaussianDiscriminant:
        """Fit the model from each class's sum of outer products of ``(1, features)``.

        Each covariance is shrunk towards the pooled covariance by ``pooling``, then towards the diagonal of
        overall variances by ``shrinkage``. If either class has no examples, the classes differ only in their priors.
        """
        counts = moments[:, 0, 0]
        priors = (counts + 1) / (counts.sum() + 2)
        if not counts.all():
            n_features = moments.shape[1] - 1
            return cls(
                *(
                    ClassDensity.of(np.zeros(n_features), np.eye(n_features), prior)
                    for prior in priors
                )
            )
        means, covariances = zip(*map(_mean_and_covariance, moments), strict=True)
        pooled = np.average(covariances, axis=0, weights=counts)
        diagonal = np.diag(np.diag(_mean_and_covariance(moments.sum(axis=0))[1]) + 1e-4)
        shrunk = (1 - shrinkage) * (
            (1 - pooling) * np.array(covariances) + pooling * pooled
        ) + shrinkage * diagonal
        return cls(*map(ClassDensity.of, means, shrunk, priors))

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the ``good`` class for each row."""
        return np.exp(
            -np.logaddexp(
                0, self.poor.log_density(features) - self.good.log_density(features)
            )
        )


def _mean_and_covariance(moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    mean = moments[0, 1:] / moments[0, 0]
    return mean, moments[1:, 1:] / moments[0, 0] - np.outer(mean, mean)


def _to_feature_matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch["statistics"].flatten().to_numpy().reshape(batch.num_rows, -1)


def extract_features(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and a ``statistics`` feature vector computed from its full ``text``."""

    def featurize_batch(batch: pa.RecordBatch) -> Columns:
        offsets = np.arange(batch.num_rows + 1) * len(FEATURE_NAMES)
        return {
            "doc_id": batch["doc_id"],
            "statistics": to_list_array(text_statistics(batch["text"]), offsets),
        }

    return map_texts(
        docs.select("doc_id", "text"),
        featurize_batch,
        "doc_id long, statistics array<double>",
    )


def fit(
    features_df: DataFrame,
    labels: DataFrame,
    pooling: float = 0.5,
    shrinkage: float = 0.02,
) -> GaussianDiscriminant:
    """Train on documents whose ``quality`` in ``labels`` is 0 or 1. Only aggregated moments are collected to the driver."""

    def compute_batch_moments(batch: pa.RecordBatch) -> Columns:
        design_matrix = np.column_stack(
            [np.ones(batch.num_rows), _to_feature_matrix(batch)]
        )
        is_good = batch["good"].to_numpy(zero_copy_only=False)
        totals = np.ravel(
            [
                class_rows.T @ class_rows
                for class_rows in (design_matrix[~is_good], design_matrix[is_good])
            ]
        )
        return {"cell": np.arange(len(totals)), "total": totals}

    valid_labels = labels.where(F.col("quality").isin(0, 1)).select(
        "doc_id", (F.col("quality") == 1).alias("good")
    )
    examples = features_df.join(valid_labels.distinct(), "doc_id").select(
        "good", "statistics"
    )
    moment_sums = (
        map_batches(examples, compute_batch_moments, "cell long, total double")
        .groupBy("cell")
        .sum("total")
    )
    moments = np.zeros((2, len(FEATURE_NAMES) + 1, len(FEATURE_NAMES) + 1))
    for flat_index, total in moment_sums.collect():
        moments.flat[flat_index] = total
    return GaussianDiscriminant.from_moments(moments, pooling, shrinkage)


def score(features_df: DataFrame, model: GaussianDiscriminant) -> DataFrame:
    """Return each row's ``doc_id`` and ``score``, from 0 (low quality) to 1 (high quality)."""

    def score_batch(batch: pa.RecordBatch) -> Columns:
        return {
            "doc_id": batch["doc_id"],
            "score": model.scores(_to_feature_matrix(batch)),
        }

    return map_batches(features_df, score_batch, "doc_id long, score double")


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Fit on the labelled documents and score all documents, reading each text once.

    A score depends only on the text, and null text is scored as an empty string. Every row is scored,
    including duplicates and rows with a null id. Null labels are ignored. If either class has no examples,
    every score is the smoothed fraction of positive labels, or 0.5 if there are no labels. Empty input
    returns an empty result, and other columns are not read.
    """
    features_df = stage_to_storage(extract_features(docs))
    return score(features_df, fit(features_df, labels))


def filter_by_quality(
    docs: DataFrame, labels: DataFrame, threshold: float = SCORE_THRESHOLD
) -> DataFrame:
    """Fit on the labelled documents and return the rows scoring at least ``threshold``, unchanged.

    Features are recomputed for filtering, which is cheaper than shuffling the texts to join them with their scores.
    """
    # Extracting features and fitting in one stage would double each executor's Python workers for the rest of the application.
    model = fit(
        stage_to_storage(
            extract_features(semi_join_docs(docs, labels) if is_small(labels) else docs)
        ),
        labels,
    )
    return filter_by_text(
        docs, lambda texts: model.scores(text_statistics(texts)) >= threshold
    )
