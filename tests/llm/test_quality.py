from __future__ import annotations

import math
import re
import shutil
import zlib
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import (
    counted,
    documents,
    edge_case_rows,
    random_words,
    sample,
    make_shingles,
    split_words,
)
from wardhouse.llm.quality import (
    GaussianDiscriminant,
    score_documents,
    text_statistics,
    filter_by_quality,
)
from wardhouse.llm.queries import quality_scores

LABELS_SCHEMA = "doc_id long, quality int"


def moment_matrix(features: np.ndarray) -> np.ndarray:
    design_matrix = np.column_stack([np.ones(len(features)), features])
    return design_matrix.T @ design_matrix


def reference_posterior(
    class_features: list[np.ndarray],
    test_features: np.ndarray,
    pooling: float,
    shrinkage: float,
) -> np.ndarray:
    train_features = np.vstack(class_features)
    class_covs = [np.cov(features.T, bias=True) for features in class_features]
    pooled_cov = (
        len(class_features[0]) * class_covs[0] + len(class_features[1]) * class_covs[1]
    ) / len(train_features)
    log_joint = []
    for features, class_cov in zip(class_features, class_covs, strict=True):
        shrunk_cov = (1 - shrinkage) * (
            (1 - pooling) * class_cov + pooling * pooled_cov
        )
        shrunk_cov += shrinkage * np.diag(train_features.var(0) + 1e-4)
        deviations = test_features - features.mean(0)
        mahalanobis_sq = np.einsum(
            "ij,jk,ik->i", deviations, np.linalg.inv(shrunk_cov), deviations
        )
        log_joint.append(
            np.log(len(features) + 1)
            - (mahalanobis_sq + np.linalg.slogdet(shrunk_cov)[1]) / 2
        )
    return np.exp(log_joint[1] - np.logaddexp(*log_joint))


def reference_statistics(text: str) -> list[float]:
    words, data = split_words(text), text.encode()
    lengths = [len(word.encode()) for word in words]
    trigrams = make_shingles(words, 3)
    size_stats = (
        len(words),
        np.mean(lengths or 0),
        np.std(lengths or 0),
        len(words) / (1 + text.count("\n")),
    )
    char_patterns = rb"[A-Z]", rb"[0-9]", rb"[.,]", rb"[^A-Za-z0-9.,\s\x80-\xff]"
    word_stats = (
        lengths.count(1),
        lengths.count(2) + lengths.count(3),
        len(set(words)),
        max(Counter(words).values(), default=1) - 1,
        sum(first == second for first, second in pairwise(words)),
        len(trigrams) - len(set(trigrams)),
    )
    ratios = [
        len(re.findall(pattern, data)) / max(len(data), 1) for pattern in char_patterns
    ]
    ratios += [count / max(len(words), 1) for count in word_stats]
    return [
        *map(math.log1p, size_stats),
        *(math.asin(math.sqrt(ratio)) for ratio in ratios),
    ]


def test_scores_match_reference_posterior_with_covariance_shrinkage():
    rng = np.random.default_rng(0)
    class_features = [
        rng.normal(size=(40, 3)) @ rng.normal(size=(3, 3)),
        rng.normal(1, 0.5, size=(60, 3)),
    ]
    model = GaussianDiscriminant.from_moments(
        np.array([moment_matrix(features) for features in class_features]),
        pooling=0.3,
        shrinkage=0.1,
    )
    assert model.scores(np.vstack(class_features)) == pytest.approx(
        reference_posterior(class_features, np.vstack(class_features), 0.3, 0.1)
    )


def test_sample_scores_match_single_node_fit(spark, larger_sample_dir):
    features = {
        doc_id: reference_statistics(text or "")
        for doc_id, text in sample(larger_sample_dir, "documents", "doc_id", "text")
    }
    labels = sample(larger_sample_dir, "labels", "doc_id", "quality")
    train_labels = [
        (doc_id, label)
        for doc_id, label in labels
        if zlib.crc32(str(doc_id).encode()) % 5
    ]
    class_features = [
        np.array(
            [features[doc_id] for doc_id, label in train_labels if label == class_id]
        )
        for class_id in (0, 1)
    ]
    expected = dict(
        zip(
            features,
            reference_posterior(
                class_features, np.array(list(features.values())), 0.5, 0.02
            ),
            strict=True,
        )
    )
    actual = dict(
        quality_scores(spark, larger_sample_dir).select("doc_id", "score").collect()
    )
    assert actual == pytest.approx(expected, abs=1e-6)


def test_statistics_use_full_text_and_are_independent_of_batch():
    clean_text = " ".join(random_words(1, 5000))
    texts = [clean_text, None, clean_text + " ###" * 50, "the the", "the"]
    batch_stats = text_statistics(pa.array(texts))
    assert np.array_equal(
        batch_stats,
        np.vstack([text_statistics(pa.array([text], pa.string())) for text in texts]),
    )
    assert np.isfinite(batch_stats).all() and not np.allclose(
        batch_stats[0], batch_stats[2]
    )


def test_held_out_labels_are_predicted_and_excluded_from_training(
    spark, larger_sample_dir, tmp_path
):
    labels = dict(sample(larger_sample_dir, "labels", "doc_id", "quality"))
    scored = sorted(quality_scores(spark, larger_sample_dir).collect())
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in scored
    )
    assert all(row.predicted == (row.score >= 0.3) for row in scored)
    for label in (0, 1):
        assert (
            np.mean(
                [
                    row.predicted == label
                    for row in scored
                    if row.held_out and labels.get(row.doc_id) == label
                ]
            )
            > 0.9
        )

    held_out_ids = {row.doc_id for row in scored if row.held_out}
    flipped_labels = {
        "doc_id": list(labels),
        "quality": [
            label ^ (doc_id in held_out_ids) for doc_id, label in labels.items()
        ],
    }
    pq.write_table(pa.table(flipped_labels), tmp_path / "labels.parquet")
    shutil.copy(f"{larger_sample_dir}/documents.parquet", tmp_path)
    rescored = sorted(quality_scores(spark, str(tmp_path)).collect())
    assert [row.score for row in rescored] == pytest.approx(
        [row.score for row in scored]
    )


def test_filters_low_quality_documents_and_scores_edge_case_rows(spark):
    rows = [
        (
            doc_id,
            (
                random_words(doc_id, 60 + doc_id)
                if doc_id % 3
                else [f"{word}$$$" for word in random_words(doc_id, 80)]
            ),
        )
        for doc_id in range(90)
    ]
    labels_df = spark.createDataFrame(
        [
            *((doc_id, int(doc_id % 3 > 0)) for doc_id in range(60)),
            (1, 1),
            (70, None),
            (None, 0),
        ],
        LABELS_SCHEMA,
    )
    docs = documents(spark, rows)
    assert counted(filter_by_quality(docs, labels_df)) == counted(
        docs.where("doc_id % 3 > 0")
    )

    scores = score_documents(
        documents(spark, rows + edge_case_rows()), labels_df
    ).collect()
    assert len(scores) == len(rows + edge_case_rows()) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert dict(scores)[9001] == pytest.approx(dict(scores)[9002])


@pytest.mark.parametrize(("labels", "prior"), [([], 0.5), ([(1, 1), (2, 1)], 0.75)])
def test_scores_fall_back_to_prior_when_a_class_is_missing(spark, labels, prior):
    scores_df = score_documents(
        documents(spark, [(1, "a b"), (2, None), (3, "###")]),
        spark.createDataFrame(labels, LABELS_SCHEMA),
    )
    assert [row.score for row in scores_df.collect()] == pytest.approx([prior] * 3)
