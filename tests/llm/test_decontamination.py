from __future__ import annotations

import random

import numpy as np
import pytest
import regex

from tests.llm.corpora import (
    make_benchmark_df,
    counted,
    documents,
    replace_words,
    edge_case_rows,
    random_words,
    sample,
    make_shingles,
    to_text,
)
from wardhouse.llm.decontamination import (
    LeakSearchConfig,
    summarize_contamination,
    find_leaks,
    remove_contaminated,
)
from wardhouse.llm.queries import benchmark_contamination
from wardhouse.llm.simhash import HammingIndex

UNSPACED_SCRIPT_PATTERN = r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}]"


def brute_force_similarities(
    rows: list[tuple], items: list[tuple]
) -> dict[tuple, float]:
    """Return each document's similarity to each item it contains, using a sliding window at every offset."""

    def tokenize(text) -> list[str]:
        return regex.findall(
            rf"{UNSPACED_SCRIPT_PATTERN}|(?:(?!{UNSPACED_SCRIPT_PATTERN})[\p{{L}}\p{{N}}])+",
            (to_text(text) or "").lower(),
        )

    def total_weight(words) -> int:
        return sum(min(len(word.encode()), 12) for word in words)

    def matched_weight(words: list[str], other: list[str], size: int) -> int:
        other_shingles = set(make_shingles(other, size))
        starts = [
            start
            for start, shingle in enumerate(make_shingles(words, size))
            if shingle in other_shingles
        ]
        return total_weight(
            words[position]
            for position in {
                start + offset for start in starts for offset in range(size)
            }
        )

    similarities, items = {}, [
        (item_id, item, min(len(item), 5))
        for item_id, text in items
        if (item := tokenize(text))
    ]
    for doc_id, text in rows:
        words = tokenize(text)
        doc_shingles = {
            size: set(make_shingles(words, size))
            for size in {size for *_, size in items}
        }
        for item_id, item, size in items:
            if not doc_shingles[size].isdisjoint(make_shingles(item, size)):
                windows = (
                    words[max(start, 0) : start + len(item)]
                    for start in range(1 - len(item), len(words))
                )
                best = max(
                    min(overlap, matched_weight(item, window, size))
                    for window in windows
                    if (overlap := matched_weight(window, item, size))
                )
                if 5 * best >= 4 * total_weight(item):
                    similarities[doc_id, item_id] = best / total_weight(item)
    return similarities


def collect_similarities(leaks_df) -> dict[tuple, float]:
    return {(leak.doc_id, leak.item_id): leak.similarity for leak in leaks_df.collect()}


@pytest.mark.parametrize(
    ("bits", "radius", "blocks"),
    [(64, 0, 4), (64, 3, 4), (64, 11, 4), (64, 15, 8), (64, 20, 16), (128, 31, 8)],
)
def test_hamming_index_radius_search_is_exact(bits, radius, blocks):
    rng = np.random.default_rng(radius)
    indexed = rng.integers(2**64, size=(60, bits // 64), dtype=np.uint64)
    bit_flips = rng.permuted(
        np.arange(bits) < rng.integers(radius + 3, size=(3000, 1)), axis=1
    )
    queries = rng.choice(indexed, 3000) ^ np.packbits(bit_flips, axis=1).view(np.uint64)
    expected = np.nonzero(
        np.bitwise_count(queries[:, None] ^ indexed).sum(axis=2) <= radius
    )
    assert np.array_equal(
        HammingIndex(indexed, radius, blocks).within_radius(queries), expected
    )


def test_blocking_prunes_90_percent_of_index_for_random_queries():
    indexed, queries = np.random.default_rng(0).integers(
        2**64, size=(2, 300, 2), dtype=np.uint64
    )
    query_indices, _ = HammingIndex(
        indexed, LeakSearchConfig.radius, LeakSearchConfig.blocks
    ).entries(queries)
    assert len(query_indices) < 0.1 * len(indexed) * len(queries)


def test_sample_data_matches_brute_force(spark, larger_sample_dir):
    expected = brute_force_similarities(
        sample(larger_sample_dir, "documents", "doc_id", "text"),
        sample(larger_sample_dir, "benchmark", "item_id", "text"),
    )
    results = benchmark_contamination(spark, larger_sample_dir).collect()
    assert expected and {
        (row.doc_id, leak.item_id): leak.similarity
        for row in results
        for leak in row.leaks
    } == pytest.approx(expected)
    assert all(row.contaminated == bool(row.leaks) for row in results)


def test_finds_edited_and_truncated_items_across_multiple_passes(cramped):
    items = [(key, random_words(("item", key), 5 + 9 * key)) for key in range(12)]
    passages = [
        variant
        for _, words in items
        for variant in (
            words,
            words[2:],
            words[:-6],
            replace_words(words, [len(words) // 2]),
            words[::-1],
        )
    ]
    rows = [
        (key, random_words(key, key % 9) + passage + random_words(-key, 10))
        for key, passage in enumerate(passages)
    ]
    inputs = (documents(cramped, rows), make_benchmark_df(cramped, items))
    expected = brute_force_similarities(rows, items)
    assert collect_similarities(
        find_leaks(*inputs, LeakSearchConfig(pass_bytes=2000))
    ) == pytest.approx(expected)
    clean_df = remove_contaminated(*inputs, LeakSearchConfig(pass_bytes=2000))
    assert counted(clean_df) == counted(
        documents(cramped, [row for row in rows if row[0] not in dict(expected.keys())])
    )


def test_recall_of_perturbed_items_against_brute_force(spark, larger_sample_dir):
    rng = random.Random(0)
    items = sample(larger_sample_dir, "benchmark", "item_id", "text")
    perturbations = {
        "a word short, as a whole document": lambda words: words[:-1],
        "the middle word changed": lambda words: random_words(1, 20)
        + replace_words(words, [len(words) // 2])
        + random_words(2, 20),
        "a few words changed": lambda words: random_words(3, 9)
        + replace_words(words, rng.sample(range(len(words)), 3)),
        "a word inserted": lambda words: [
            *words[:9],
            "inserted",
            *words[9:],
            *random_words(4, 9),
        ],
        "cut to the threshold": lambda words: random_words(5, 20)
        + words[: len(words) * 5 // 6]
        + random_words(rng.random(), 20),
    }
    perturbed = [
        (kind, perturb(text.split()))
        for kind, perturb in perturbations.items()
        for _, text in items * 3
    ]
    rows = [(key, words) for key, (_, words) in enumerate(perturbed)]
    actual = collect_similarities(
        find_leaks(documents(spark, rows), make_benchmark_df(spark, items))
    )
    expected = brute_force_similarities(rows, items)
    assert all(
        0.8 <= similarity <= expected[pair] for pair, similarity in actual.items()
    )
    for kind in perturbations:
        expected_pairs = [pair for pair in expected if perturbed[pair[0]][0] == kind]
        print(f"{kind}: {len(actual.keys() & expected_pairs)} of {len(expected_pairs)}")
        assert len(actual.keys() & expected_pairs) >= 0.9 * len(expected_pairs) > 0
    assert {key for key, _ in actual} >= set(range(6 * len(items)))


def test_finds_short_items_and_items_in_unspaced_scripts(spark):
    items = [
        (1, "Who wrote these lines?"),
        (2, "长江是中国最长的河流吗？"),
        (3, "แม่น้ำสายใดยาวที่สุด"),
        (4, "Zugzwang"),
    ]
    rows = [
        (1, "She asked: who wrote these lines, and when?"),
        (2, "老师问：“长江是中国最长的河流吗”，没有人回答。"),
        (3, "เขาถามว่าแม่น้ำสายใดยาวที่สุดในโลก"),
        (4, "zugzwang"),
        (5, "长江是中国最长的河流"),
        (6, "who wrote these"),
        (7, "lines who wrote; 长江很长，zugzwangs"),
    ]
    actual = collect_similarities(
        find_leaks(documents(spark, rows).coalesce(1), make_benchmark_df(spark, items))
    )
    assert (
        actual
        == brute_force_similarities(rows, items)
        == {(1, 1): 1, (2, 2): 1, (3, 3): 1, (4, 4): 1, (5, 2): 10 / 11}
    )


def test_handles_reformatted_items_and_edge_cases(spark):
    question = "Which of the rivers is the longest, and where does it rise?"
    reformatted = "WHICH of the\nrivers is the longest — and where does it rise"
    items = make_benchmark_df(
        spark,
        [
            (1, question),
            (1, question),
            (2, None),
            (3, ""),
            (4, "?!"),
            (None, random_words("unnamed", 9)),
        ],
    )
    contaminated = [
        (1, f"Déjà \U0001d4b1: “{reformatted}”"),
        (2, [*random_words("long", 120_000), question]),
        (3, random_words("unnamed", 9)),
    ]
    clean = [
        (4, "Which of the rivers is the"),
        (5, "longest, and where does it rise?"),
        *edge_case_rows(),
    ]
    docs = documents(spark, contaminated + clean).coalesce(1)
    original_conf = spark.conf.getAll
    results = summarize_contamination(docs, items).collect()
    assert counted((row.doc_id, row.n_items) for row in results) == counted(
        (key, int(key in (1, 2, 3))) for key, _ in contaminated + clean
    )
    (leak,) = next(row.leaks for row in results if row.doc_id == 1)
    assert (contaminated[0][1][leak.start : leak.end], leak.similarity) == (
        reformatted,
        1,
    )
    docs_with_duplicate_ids = docs.union(
        documents(spark, [(4, question), (None, question)])
    )
    assert counted(remove_contaminated(docs_with_duplicate_ids, items)) == counted(
        documents(spark, clean)
    )
    assert (
        remove_contaminated(docs, make_benchmark_df(spark, [])).count()
        == remove_contaminated(docs, items.where("item_id > 1")).count()
        == docs.count()
    )
    assert spark.conf.getAll == original_conf
