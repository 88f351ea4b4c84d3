from __future__ import annotations

import hashlib
import math
import random
import zlib
from collections import Counter
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpora import (
    counted,
    documents,
    edge_case_rows,
    random_words,
    sample,
    make_shingles,
    split_terms,
)
from wardhouse.llm.checksums import iter_ngram_checksums
from wardhouse.llm.importance import ImportanceResampler
from wardhouse.llm.queries import importance_sample
from wardhouse.llm.selection import (
    WeightedKey,
    kth_smallest,
    iter_pivots,
    weighted_median,
)
from wardhouse.llm.words import TokenizedTexts


def ngram_checksums(text, size: int) -> list[int]:
    return [
        zlib.crc32(" ".join(ngram).encode())
        for ngram in make_shingles(split_terms(text), size)
    ]


def reference_resample(rows: list[tuple], target: list, percent: int) -> list[tuple]:
    """Compute each row's id, feature count, weight, score and rank in plain Python, using a full sort."""

    def hash_features(text) -> list[int]:
        return [
            checksum % 10_000
            for size in (1, 2, 3)
            for checksum in ngram_checksums(text, size)
        ]

    features = [hash_features(text) for _, text in rows]
    corpus_counts = Counter(
        bucket for doc_features in features for bucket in doc_features
    )
    target_counts = Counter(bucket for text in target for bucket in hash_features(text))
    totals = corpus_counts.total() + 10_000, target_counts.total() + 10_000
    ratios = {
        bucket: (target_counts[bucket] + 1)
        * totals[0]
        / ((corpus_counts[bucket] + 1) * totals[1])
        for bucket in corpus_counts
    }
    log_ratios = {
        bucket: math.floor(1000 * math.log(ratio)) for bucket, ratio in ratios.items()
    }
    results, candidates = [], []
    for (doc_id, text), doc_features in zip(rows, features, strict=True):
        results.append(
            [
                doc_id,
                len(doc_features),
                sum(map(log_ratios.get, doc_features)),
                None,
                None,
            ]
        )
        if doc_id is not None:
            uniform = (
                int(hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()[:8], 16) + 0.5
            ) / 2**32
            results[-1][3] = results[-1][2] + math.floor(
                -1000 * math.log(-math.log(uniform))
            )
            candidates += results[-1:] * (len(split_terms(text)) >= 20)
    candidates.sort(key=lambda row: (-row[3], row[0]))
    for rank, row in enumerate(candidates[: percent * len(candidates) // 100], start=1):
        row[4] = rank
    return list(map(tuple, results))


@settings(deadline=None)
@given(
    st.lists(
        st.none()
        | st.lists(st.sampled_from([" ", ", ", "A", "é7", "q" * 39, "\U0001d4b1"])).map(
            "".join
        )
    )
)
def test_ngram_checksums_match_crc32_of_joined_words(texts):
    actual = iter_ngram_checksums(
        TokenizedTexts.alphanumeric(pa.array(texts, pa.string())), 4
    )
    for size, (checksums, is_complete) in enumerate(actual, start=1):
        assert checksums[is_complete].tolist() == [
            checksum for text in texts for checksum in ngram_checksums(text, size)
        ]


def test_weighted_median_returns_key_with_dominant_weight():
    assert weighted_median(
        [
            WeightedKey((1,), 1),
            WeightedKey((9,), 10),
            WeightedKey((2,), 1),
            WeightedKey((3,), 1),
        ]
    ) == (9,)


@pytest.mark.parametrize("k", [1, 150, 333, 600])
def test_each_pass_prunes_a_quarter_of_keys_and_final_pivot_is_exact(spark, k):
    # A third of the keys are equal, and the data is range-partitioned.
    rng = random.Random(k)
    keys = sorted(
        [(0, 5)] * 200
        + [(rng.randrange(-9, 9), rng.getrandbits(64) - 2**63) for _ in range(400)]
    )
    pivots = list(
        iter_pivots(
            spark.createDataFrame(pa.table(list(zip(*keys, strict=True)), ["a", "b"])),
            k,
        )
    )
    assert pivots[0].weight == 600 and pivots[-1].key == keys[k - 1]
    assert all(
        4 * after.weight <= 3 * before.weight for before, after in pairwise(pivots)
    )


def test_kth_smallest_rejects_out_of_range_k(spark):
    with pytest.raises(ValueError, match="no key number 4 among 3"):
        kth_smallest(spark.range(3), 4)


def test_sample_data_matches_reference_implementation(spark, larger_sample_dir):
    rows = sample(larger_sample_dir, "documents", "doc_id", "text")
    expected = reference_resample(
        rows, [text for (text,) in sample(larger_sample_dir, "benchmark", "text")], 5
    )
    actual = importance_sample(spark, larger_sample_dir)
    assert counted(actual) == counted(expected) and {
        dtype for _, dtype in actual.dtypes
    } == {"bigint"}


@pytest.mark.parametrize(
    ("percent", "target"),
    [(0, ["some words"]), (40, [None, "", random_words("twin", 20)]), (100, [])],
)
def test_handles_edge_cases_and_duplicates_at_cutoff(cramped, percent, target):
    rows = [
        *edge_case_rows(),
        (1, random_words("short", 19)),
        *[(2, random_words("twin", 20))] * 9,
    ]
    actual = ImportanceResampler(percent / 100).draw(
        documents(cramped, rows), documents(cramped, enumerate(target))
    )
    assert counted(actual.drop("n_words")) == counted(
        reference_resample(rows, target, percent)
    )


def test_breaks_score_ties_by_lowest_id(spark, monkeypatch):
    monkeypatch.setattr(ImportanceResampler, "_noise", lambda _: F.lit(0))
    docs = documents(
        spark, [(key, random_words("same", 25)) for key in (7, -3, 12, 5, 0, 9)]
    )
    sampled_df = ImportanceResampler(0.5).draw(docs, docs).dropna()
    assert dict(sampled_df.select("rank", "doc_id").collect()) == {1: -3, 2: 0, 3: 5}


def test_selects_documents_matching_target_topic(spark):
    rng = random.Random(0)
    topics = [random_words(("topic", key), 30) for key in range(5)]
    docs = documents(
        spark, [(key, rng.choices(topics[key % 5], k=60)) for key in range(100)]
    )
    sampled_df = ImportanceResampler(0.2, longest_run=1).apply(
        docs, documents(spark, [(0, rng.choices(topics[3], k=3000))])
    )
    assert counted(sampled_df) == counted(docs.where("doc_id % 5 = 3"))
