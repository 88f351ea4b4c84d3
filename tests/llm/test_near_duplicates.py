from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpora import (
    counted,
    documents,
    replace_words,
    edge_case_rows,
    random_words,
    sample,
    make_shingles,
    split_words,
)
from wardhouse.llm import jaccard
from wardhouse.llm import near_duplicates as operator
from wardhouse.llm.forest import LshForest
from wardhouse.llm.jaccard import JaccardThreshold
from wardhouse.llm.near_duplicates import near_duplicates, remove_near_duplicates
from wardhouse.llm.queries import near_duplicate_groups
from wardhouse.operators import frames


def brute_force_components(
    rows: list[tuple], shingle_size: int, threshold_pct: int
) -> list[tuple]:
    def to_shingle_set(text) -> set:
        words = split_words(text)
        return set(make_shingles(words, min(shingle_size, len(words))))

    shingle_sets = {doc_id: to_shingle_set(text) for doc_id, text in rows}
    components = {doc_id: {doc_id} for doc_id in shingle_sets}
    for (left_id, left_set), (right_id, right_set) in combinations(
        shingle_sets.items(), 2
    ):
        overlap = len(left_set & right_set)
        if (
            overlap
            and 100 * overlap
            >= threshold_pct * (len(left_set) + len(right_set) - overlap)
            and right_id not in components[left_id]
        ):
            components |= dict.fromkeys(
                merged := components[left_id] | components[right_id], merged
            )
    return [
        (
            doc_id,
            len(shingle_sets[doc_id]),
            min(components[doc_id]),
            doc_id == min(components[doc_id]),
        )
        for doc_id, _ in rows
    ]


def test_sample_components_match_brute_force(spark, larger_sample_dir):
    expected = brute_force_components(
        sample(larger_sample_dir, "documents", "doc_id", "text"), 3, 85
    )
    assert counted(near_duplicate_groups(spark, larger_sample_dir)) == counted(expected)


def test_handles_threshold_boundary_transitive_matches_and_edge_cases(spark):
    words = random_words("chain", 400)
    rows = [
        (1, words[:104]),
        (2, words[:84]),
        (3, words[300:]),
        (4, words[300:380]),
        *((20 - step, words[150 + 8 * step : 250 + 8 * step]) for step in range(6)),
        (30, "Two Words"),
        (31, " two\nwords "),
        (32, "words two"),
        (33, "É"),
        (34, "é"),
        *edge_case_rows(),
    ]
    actual = near_duplicates(documents(spark, rows)).collect()
    assert counted(actual) == counted(brute_force_components(rows, 5, 80))
    assert {row.doc_id: row.component_id for row in actual if not row.kept} == {
        2: 1,
        31: 30,
    } | dict.fromkeys(range(16, 21), 15)


def test_finds_all_matches_in_dense_clusters(cramped, monkeypatch):
    monkeypatch.setattr(operator, "_LINKS_PER_TASK", 150)
    monkeypatch.setattr(jaccard, "_BLOCK_ROWS", 50)
    monkeypatch.setattr(frames, "MOST_BROADCAST_ROWS", 0)
    rng = random.Random(0)
    template = random_words("template", 150)
    boilerplate = random_words("boilerplate", 100)
    variants = [
        replace_words(template, rng.sample(range(150), i % 7), i)[: 150 - i % 11]
        for i in range(400)
    ]
    boilerplate_texts = [
        boilerplate + random_words(i, 12 if i in (77, 150) else 14) for i in range(200)
    ]
    texts = variants + boilerplate_texts + [random_words("copied", 30)] * 300
    rows = list(enumerate(rng.sample(texts, len(texts))))
    assert counted(near_duplicates(documents(cramped, rows))) == counted(
        brute_force_components(rows, 5, 80)
    )


def test_shared_boilerplate_alone_produces_no_pairs(spark):
    shingles_df = spark.range(300).selectExpr(
        "id AS doc_id",
        "concat(sequence(-100L, -1L), sequence(id * 20, id * 20 + 14)) AS shingles",
    )
    index_df = jaccard.build_prefix_index(
        shingles_df, JaccardThreshold.of(0.8)
    ).selectExpr("*", "doc_id AS component")
    assert (
        index_df.count() > 0
        and jaccard.remaining_pairs(index_df, JaccardThreshold.of(0.8)).isEmpty()
    )


def test_lsh_forest_keeps_sparse_region_in_one_leaf_and_splits_dense_region(spark):
    paths = ["011", "111", "122", "133", "211", "212", "213", "221", "231", "311"]
    rows = [
        (doc_id, np.array([0, *map(int, path)], np.uint16).tobytes())
        for doc_id, path in enumerate(paths)
    ]
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "1")
    neighbours_df = LshForest(1, min_depth=1, max_depth=3, leaf_size=3).neighbours(
        session.createDataFrame(rows, "doc_id long, labels binary")
    )
    actual = {
        row.doc_id: (
            row.region is not None,
            dict(zip(row.neighbours, row.depths, strict=True)),
        )
        for row in neighbours_df.collect()
    }
    assert actual == {
        0: (True, {}),
        1: (False, {2: 1, 3: 1}),
        2: (False, {3: 1}),
        4: (True, {5: 2, 6: 2}),
        5: (True, {6: 2}),
        6: (True, {7: 1}),
        7: (True, {8: 1}),
        8: (True, {}),
        9: (True, {}),
    }


def test_minhash_collision_rate_matches_jaccard_similarity():
    shingles = np.random.default_rng(0).integers(
        2**64, size=(200, 100), dtype=np.uint64
    )
    left_labels, right_labels = (
        LshForest(10).labels(subset.ravel(), np.arange(201) * 90)
        for subset in (shingles[:, :90], shingles[:, 10:])
    )
    collisions = left_labels[:, :, 1:] == right_labels[:, :, 1:]
    assert collisions.mean() == pytest.approx(0.8, abs=0.01)
    assert collisions[:, :, :5].all(axis=2).mean() == pytest.approx(0.8**5, abs=0.03)
    assert (1 - 0.8**5) ** LshForest.for_similarity(0.8).trees < 1e-6


def test_deduplication_keeps_one_full_row_per_component(spark):
    words = random_words("kept", 200)
    expected_rows = [(1, words), (3, None), (4, None), (5, "twice"), (None, words)]
    docs = documents(
        spark, [*expected_rows, (2, replace_words(words, [50])), (5, "twice")]
    )
    assert counted(remove_near_duplicates(docs)) == counted(
        documents(spark, expected_rows)
    )
