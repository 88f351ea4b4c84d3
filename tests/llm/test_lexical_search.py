from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    make_benchmark_df,
    counted,
    documents,
    edge_case_rows,
    random_words,
    sample,
    split_terms,
)
from wardhouse.llm.lexical_search import Bm25Params, SearchIndex, term_counts
from wardhouse.llm.max_sketch import TopK, MaxSketch
from wardhouse.llm.queries import ranked_search


def brute_force_search(
    rows: list[tuple], items: list[tuple], k: int = 10
) -> list[tuple]:
    doc_stats = [
        (doc_id, Counter(terms), len(terms))
        for doc_id, text in rows
        if (terms := split_terms(text))
    ]
    num_docs = len(doc_stats)
    total_length = sum(length for *_, length in doc_stats)
    doc_freqs = Counter(term for _, term_freqs, _ in doc_stats for term in term_freqs)
    hits = []

    def bm25_score(terms: list[str], term_freqs: Counter, length: int) -> int:
        length_norm = 25 + 75 * length * num_docs // total_length
        return sum(
            math.floor(1000 * math.log((2 * num_docs + 2) / (2 * doc_freqs[term] + 1)))
            * (10**9 * term_freqs[term] // (1000 * term_freqs[term] + 8 * length_norm))
            for term in terms
            if term in term_freqs
        )

    for item_id, text in items:
        terms = split_terms(text)
        top_k = sorted(
            (-bm25_score(terms, *stats), doc_id)
            for doc_id, *stats in doc_stats
            if doc_id is not None
        )[:k]
        hits += [
            (item_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in enumerate(top_k, 1)
            if neg_score
        ]
    return hits


@pytest.mark.parametrize(
    ("sketch", "most_rescored"), [(MaxSketch(), 0.1), (MaxSketch(16, 1), 1)]
)
def test_sketch_gives_upper_bounds_and_limits_rescoring(
    larger_sample_dir, sketch, most_rescored
):
    counts, queries = (
        term_counts(
            pa.array(
                [
                    text
                    for (text,) in sample(larger_sample_dir, table, "text")
                    if split_terms(text)
                ]
            )
        )
        for table in ("documents", "benchmark")
    )
    vectors = Bm25Params().impacts(counts, len(counts), int(counts.values.sum()))
    sketches = sketch.fold(vectors)
    top_k = TopK(queries, sketch, 10)
    top_k.offer(np.arange(len(vectors)), vectors, sketches)
    query_indices, _, scores = top_k.found()
    for query in range(len(queries)):
        exact_scores = np.zeros(len(vectors), np.int64)
        for entry in range(*queries.offsets[query : query + 2]):
            term_mask = vectors.terms == queries.terms[entry]
            exact_scores[vectors.owners[term_mask]] += (
                queries.values[entry] * vectors.values[term_mask]
            )
        assert (top_k.bounds(query, sketches.T) >= exact_scores).all()
        assert (
            scores[query_indices == query].tolist()
            == sorted(exact_scores, reverse=True)[:10]
        )
    assert top_k.rescored <= most_rescored * len(queries) * len(vectors)


def test_sample_results_match_brute_force(spark, larger_sample_dir):
    rows = sample(larger_sample_dir, "documents", "doc_id", "text")
    expected = brute_force_search(
        rows, sample(larger_sample_dir, "benchmark", "item_id", "text")
    )
    assert counted(ranked_search(spark, larger_sample_dir)) == counted(expected)


def test_breaks_ties_between_duplicates_with_small_sketch_and_multiple_blocks(
    cramped, output
):
    rng = random.Random(3)
    vocab = random_words("few", 40)
    texts = [["the", *rng.choices(vocab, k=rng.randint(0, 30))] for _ in range(400)] + [
        ["the", *vocab[:6]]
    ] * 200
    rows = list(
        zip(rng.sample(range(-(10**12), 10**12), len(texts)), texts, strict=True)
    )
    rng.shuffle(rows)
    items = [
        *enumerate(rng.choices(vocab, k=size) for size in range(1, 12)),
        (20, vocab[:6]),
        (21, "the"),
    ]
    index = SearchIndex.build(documents(cramped, rows), output, sketch=MaxSketch(8, 3))
    hits_df = index.search(make_benchmark_df(cramped, items), 7, block_bytes=400)
    assert counted(hits_df) == counted(brute_force_search(rows, items, 7))


def test_reopened_index_handles_edge_case_documents_and_queries(spark, output):
    rows = [
        *edge_case_rows(),
        (1, "Ünïcode, CASE and 42"),
        (2, "ünïcode case-case"),
        (3, "?!"),
    ]
    items = [
        (1, "case CASE Ünïcode"),
        (1, "42"),
        (2, None),
        (3, "..."),
        (4, "unheard"),
        (5, random_words("nameless", 70)),
        (6, random_words("long", 120_000)),
        (7, "x" * 300_000),
        (None, random_words("repeated", 80)[:5]),
    ]
    SearchIndex.build(documents(spark, [(9, "an earlier case")]), output)
    SearchIndex.build(documents(spark, rows), output)
    index = SearchIndex.open(output)
    assert counted(
        index.search(make_benchmark_df(spark, items + items[:1]))
    ) == counted(brute_force_search(rows, items))
    assert (
        index.search(make_benchmark_df(spark, [])).collect()
        == index.search(make_benchmark_df(spark, items[2:4])).collect()
        == []
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " - ")]])
def test_index_without_terms_returns_no_hits(spark, output, rows):
    assert (
        SearchIndex.build(documents(spark, rows), output)
        .search(make_benchmark_df(spark, [(1, "word")]))
        .collect()
        == []
    )
