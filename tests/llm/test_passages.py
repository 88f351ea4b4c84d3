from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    counted,
    documents,
    replace_words,
    edge_case_rows,
    random_words,
    sample,
    make_shingles,
    to_text,
    split_words,
)
from wardhouse.llm.arrays import counts_to_offsets, concat_ranges
from wardhouse.llm.compact_windows import compact_windows
from wardhouse.llm.crowded_windows import DenseWindowSearch
from wardhouse.llm.jaccard import JaccardThreshold
from wardhouse.llm.passages import MatchConfig, remove_passages, find_repeated_passages
from wardhouse.llm.queries import deduplicated_passages


def find_repeated_words(rows: list[tuple], shingle_size: int) -> dict[int, set[int]]:
    """Return each document's word positions covered by a shingle that also occurs in an earlier document."""
    first_doc_by_shingle = {}
    repeated_positions = defaultdict(set)
    for doc_id, text in sorted(rows):
        for start, shingle in enumerate(make_shingles(split_words(text), shingle_size)):
            if first_doc_by_shingle.setdefault(shingle, doc_id) != doc_id:
                repeated_positions[doc_id].update(range(start, start + shingle_size))
    return repeated_positions


@settings(deadline=None)
@given(
    st.lists(st.lists(st.integers(0, 9), max_size=30), min_size=1, max_size=4),
    st.integers(1, 8),
)
def test_each_subsequence_maps_to_exactly_one_window_centred_on_its_minimum(
    texts, width
):
    values = np.array(sum(texts, []), np.uint64)
    counts = np.array([len(text) for text in texts])
    offsets = counts_to_offsets(counts)
    windows = compact_windows(
        values << 32,
        concat_ranges(0 * counts, counts),
        offsets[:-1],
        offsets[1:],
        width,
    )
    centres = sorted(
        (start, centre)
        for centre, first, end in windows.T
        for start in range(first, end)
    )
    assert [start for start, _ in centres] == concat_ranges(
        offsets[:-1], np.maximum(counts - width + 1, 0)
    ).tolist()
    assert all(
        0 <= centre - start < width
        and values[centre] == values[start : start + width].min()
        for start, centre in centres
    )


def test_finds_and_removes_known_passages(spark):
    source = random_words("source", 400)

    def make_padded_row(doc_id: int, passage: list[str]) -> tuple:
        return doc_id, random_words((doc_id, "before"), 30) + passage + random_words(
            (doc_id, "after"), 30
        )

    rows = [
        (1, source),
        make_padded_row(2, source[:50]),
        make_padded_row(3, source[100:149]),
        make_padded_row(4, replace_words(source[100:300], [60, 130])),
        make_padded_row(5, source[200:270] + ["inserted"] + source[270:340]),
        make_padded_row(6, replace_words(source[:200], range(0, 200, 12), "heavy")),
        (7, to_text(source).replace(" ", "\n").replace("a", "A")),
        (8, random_words("twice", 60) * 2),
        (9, ["la"] * 300),
        make_padded_row(10, ["la"] * 55),
        (11, random_words("twice", 60) * 2),
        (12, source[:60]),
        (12, source[60:]),
        *edge_case_rows(),
    ]
    docs = documents(spark, rows)
    passages_df = find_repeated_passages(docs).cache()
    assert sorted(map(tuple, passages_df.collect())) == [
        (2, 30, 80, 1),
        (4, 30, 230, 1),
        (5, 30, 171, 1),
        (7, 0, 400, 1),
        (10, 30, 85, 9),
        (11, 0, 120, 8),
    ]

    removed_counts = {2: 50, 4: 200, 5: 141, 10: 55}
    expected = [
        (
            (doc_id, to_text(make_padded_row(doc_id, [""])[1]), removed_counts[doc_id])
            if doc_id in removed_counts
            else (doc_id, to_text(text), 0)
        )
        for doc_id, text in rows
    ]
    expected[6], expected[10] = (7, "", 400), (11, "", 120)
    cleaned_df = remove_passages(docs, passages_df).drop("passages")
    assert counted(cleaned_df) == counted(
        (*row, row[0] in (1, 8, 9)) for row in expected
    )


def test_finds_verbatim_repeats_despite_many_earlier_partial_matches(cramped):
    rng = random.Random(0)
    lines = [random_words(("line", i), 26) for i in range(8)]
    notice = random_words("notice", 60)
    distractors = [
        random_words(i, 40) + lines[i % 8] + random_words(-i - 1, 40)
        for i in range(160)
    ]
    multiline_texts = [sum(rng.sample(lines, 3), []) for _ in range(40)]
    notice_texts = [random_words(("carrier", i), i % 7) + notice for i in range(100)]
    rows = list(enumerate(distractors + multiline_texts + notice_texts))
    actual = defaultdict(set)
    for doc_id, start, end, _ in find_repeated_passages(
        documents(cramped, rows), MatchConfig(similarity=1, sources=1)
    ).collect():
        actual[doc_id].update(range(start, end))
    assert actual == find_repeated_words(rows, 50)


def test_finds_source_of_edited_repeat_despite_many_earlier_partial_matches(cramped):
    source = random_words("source", 200)
    # Every source shingle occurs in at least 12 earlier documents, and no copy has 50 consecutive unchanged words.
    fragments = [source[max(start, 0) : start + 24] for start in range(-16, 200, 8)] * 6
    distractors = [
        random_words(i, 50) + fragment + random_words(-i - 1, 50)
        for i, fragment in enumerate(fragments)
    ]
    reworded = replace_words(source, range(30, 200, 45))
    with_insertion = (
        random_words("before", 9)
        + source[:40]
        + ["inserted"]
        + source[40:85]
        + random_words("after", 9)
    )
    rows = [
        *enumerate(distractors),
        (1000, source),
        (1001, reworded),
        (1001, reworded),
        (1002, with_insertion),
    ]
    rows.append((1003, replace_words(source, range(0, 200, 12), "heavy")))
    passages_df = find_repeated_passages(documents(cramped, rows))
    assert sorted(map(tuple, passages_df.collect())) == [
        (1001, 0, 200, 1000),
        (1002, 9, 95, 1000),
    ]


def test_recall_of_edited_repeats_in_dense_corpus_against_brute_force(spark):
    # Every text is built from common lines, so each of its shingles occurs in dozens of documents.
    rng = random.Random(4)
    lines = [random_words(("line", i), 16) for i in range(16)]
    texts = [sum(rng.sample(lines, 5), []) for _ in range(90)]
    texts += [
        replace_words(text, [rng.randrange(35, 45)], i)
        for i, text in enumerate(texts[30:])
    ]
    doc_shingles = [make_shingles(text, 5) for text in texts]
    windows = [
        (doc_id, pos, set(shingles[pos : pos + 46]))
        for doc_id, shingles in enumerate(doc_shingles)
        for pos in range(len(shingles) - 45)
    ]
    vocab = list(set().union(*doc_shingles))
    incidence = np.array(
        [[shingle in window for shingle in vocab] for *_, window in windows], np.float32
    )
    overlaps = incidence @ incidence.T
    sizes = incidence.sum(axis=1)
    doc_ids = np.array([doc_id for doc_id, *_ in windows])
    repeat_mask = (
        (9 * overlaps >= 4 * (sizes + sizes[:, None])) & (doc_ids < doc_ids[:, None])
    ).any(axis=1)
    # Passages are trimmed to the words present in their source, so represent each window by its middle word.
    expected = {
        (doc_id, pos + 25)
        for (doc_id, pos, _), is_repeat in zip(windows, repeat_mask, strict=True)
        if is_repeat
    }

    passages = find_repeated_passages(documents(spark, enumerate(texts))).collect()
    actual = {
        (doc_id, pos) for doc_id, start, end, _ in passages for pos in range(start, end)
    }
    print(f"{len(actual & expected)} of {len(expected)} windows")
    assert len(actual & expected) >= 0.9 * len(expected) > 1000
    assert {doc_id for doc_id, _ in actual} <= {doc_id for doc_id, _ in expected}


def test_dense_window_search_finds_all_brute_force_matches(cramped):
    # A tiny vocabulary makes every token frequent and repeated within subsequences, forcing several search rounds.
    rng = random.Random(1)
    vocab = random_words("few", 14)
    width = 8
    threshold = JaccardThreshold.of(0.7)
    texts = [rng.choices(vocab, k=16) for _ in range(200)]
    windows = [
        (
            doc_id,
            vocab.index(words[centre]),
            centre,
            max(centre - width + 1, 0),
            min(centre, 8) + 1,
        )
        for doc_id, words in enumerate(texts)
        for centre in (3, 11)
    ]
    centres = {(doc_id, centre) for doc_id, _, centre, _, _ in windows}

    def find_matching_spans(
        doc_id: int, first: int, end: int, source_id: int, shift: int
    ) -> list[tuple]:
        starts = range(max(first, -shift), min(end, 9 - shift))
        set_pairs = (
            (
                pos,
                {*texts[doc_id][pos:][:width]},
                {*texts[source_id][pos + shift :][:width]},
            )
            for pos in starts
        )
        return [
            (doc_id, pos, pos + width)
            for pos, a, b in set_pairs
            if threshold.is_reached(len(a & b), len(a), len(b))
        ]

    def get_covered_centres(spans: list[tuple]) -> set[tuple]:
        return centres & {
            (doc_id, pos) for doc_id, start, end in spans for pos in range(start, end)
        }

    def make_spans_df(spans: list[tuple]):
        return cramped.createDataFrame(spans, "doc_id long, start long, end long")

    def verify(pairs_df):
        candidates = pairs_df.select(
            "doc_id", "first", "end", "source_id", "shift"
        ).collect()
        return make_spans_df(
            [
                span
                for candidate in candidates
                for span in find_matching_spans(*candidate)
            ]
        )

    expected = [
        span
        for doc_id, minhash, centre, first, end in windows
        for source_id, source_hash, source_centre, _, _ in windows
        if source_id < doc_id and source_hash == minhash
        for span in find_matching_spans(
            doc_id, first, end, source_id, source_centre - centre
        )
    ]
    docs = documents(cramped, enumerate(texts)).select("doc_id", "text")
    dense_windows_df = cramped.createDataFrame(
        windows, "doc_id long, minhash long, centre int, first long, end long"
    )
    round_dfs = list(
        DenseWindowSearch(1, width, threshold).further_spans(
            docs, dense_windows_df, make_spans_df([]), verify
        )
    )
    assert len(round_dfs) > 1 and len(get_covered_centres(expected)) > 20
    assert get_covered_centres(
        [span for round_df in round_dfs for span in round_df.collect()]
    ) >= get_covered_centres(expected)


def test_removes_all_verbatim_repeats_from_sample_with_few_false_positives(
    spark, larger_sample_dir
):
    rows = sample(larger_sample_dir, "documents", "doc_id", "text")
    texts = dict(rows)
    verbatim_repeats = find_repeated_words(rows, 50)
    shingle_repeats = find_repeated_words(rows, 5)
    cleaned_rows = deduplicated_passages(spark, larger_sample_dir).collect()
    assert (
        sorted(row.doc_id for row in cleaned_rows) == sorted(texts) and verbatim_repeats
    )
    source_ids = {span.source_id for row in cleaned_rows for span in row.passages}
    for row in cleaned_rows:
        assert row.shares_passage == (row.has_repeats or row.doc_id in source_ids)
        text = texts[row.doc_id]
        removed = {
            pos
            for span in row.passages
            for pos in range(
                len(split_words(text[: span.start])), len(split_words(text[: span.end]))
            )
        }
        assert removed >= verbatim_repeats[row.doc_id] and len(
            removed - shingle_repeats[row.doc_id]
        ) <= 0.05 * len(removed)
        assert split_words(row.text) == [
            word for pos, word in enumerate(split_words(text)) if pos not in removed
        ]
        assert (row.has_repeats, row.removed_words) == (bool(removed), len(removed))
