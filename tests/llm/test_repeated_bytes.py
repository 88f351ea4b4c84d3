from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    counted,
    documents,
    replace_words,
    edge_case_rows,
    random_words,
    sample,
    to_text,
)
from wardhouse.llm.anchors import LINK_DTYPE, compute_anchors, links
from wardhouse.llm.queries import deduplicated_bytes
from wardhouse.llm.repeated_bytes import RepeatConfig, remove_spans, find_repeated_spans
from wardhouse.llm.suffix_array import (
    build_lcp_array,
    contains_substrings,
    build_suffix_array,
)

# A small alphabet, including the minimum and maximum byte values, produces long, overlapping repeats.
REPETITIVE_BYTES_STRATEGY = st.lists(
    st.sampled_from([b"\0", b"\0" * 9, b"a", b"ab" * 20, b"\xff"]), max_size=40
).map(b"".join)


def to_byte_array(data: bytes) -> np.ndarray:
    return np.frombuffer(data, np.uint8)


def brute_force_remove_repeats(rows: list[tuple], min_bytes: int) -> list[tuple]:
    """Return each row's id, size, removed byte count, maximal spans and kept bytes by indexing every substring."""
    contents = [(doc_id, (to_text(text) or "").encode()) for doc_id, text in rows]
    min_doc_ids = {}
    results = []
    for doc_id, content in sorted(row for row in contents if row[0] is not None):
        for offset in range(len(content) - min_bytes + 1):
            min_doc_ids.setdefault(content[offset : offset + min_bytes], doc_id)
    for doc_id, content in contents:
        removed_mask = bytearray(len(content))
        for offset in range(len(content) - min_bytes + 1):
            if (
                doc_id is not None
                and min_doc_ids[content[offset : offset + min_bytes]] < doc_id
            ):
                removed_mask[offset : offset + min_bytes] = b"\1" * min_bytes
        spans = tuple(run.span() for run in re.finditer(b"\1+", removed_mask))
        kept_bytes = bytes(
            byte
            for byte, is_removed in zip(content, removed_mask, strict=True)
            if not is_removed
        )
        results.append((doc_id, len(content), sum(removed_mask), spans, kept_bytes))
    return results


def collect_cleaned_rows(
    spark, rows: list[tuple], config: RepeatConfig = RepeatConfig()
) -> list[tuple]:
    docs = documents(spark, rows)
    cleaned_rows = remove_spans(docs, find_repeated_spans(docs, config)).collect()
    return [
        (*row[:3], tuple(map(tuple, row.spans)), bytes(row.kept))
        for row in cleaned_rows
    ]


@settings(deadline=None)
@given(REPETITIVE_BYTES_STRATEGY, st.integers(1, 300))
def test_suffix_and_lcp_arrays_match_brute_force(data, max_lcp):
    suffix_array = build_suffix_array(to_byte_array(data))
    assert suffix_array.tolist() == sorted(
        range(len(data)), key=lambda start: data[start:]
    )
    suffixes = [data[start:][:max_lcp] for start in suffix_array]
    expected = [
        max(
            size
            for size in range(len(suffix) + 1)
            if prev_suffix.startswith(suffix[:size])
        )
        for prev_suffix, suffix in zip([b"", *suffixes], suffixes, strict=False)
    ]
    assert (
        build_lcp_array(to_byte_array(data), suffix_array, max_lcp).tolist() == expected
    )


def test_suffix_array_is_sorted_for_large_repetitive_shard():
    letters = np.random.default_rng(0).integers(97, 100, 100_000, np.uint8)
    data = np.concatenate(
        [letters, np.zeros(40_000, np.uint8), letters[:50_000], letters[:50_000]]
    )
    suffix_array = build_suffix_array(data)
    ranks = np.full(len(data) + 1, -1)
    ranks[suffix_array] = np.arange(len(data))
    # A suffix array is correct if and only if it is sorted by (first byte, rank of the remaining suffix).
    assert (
        np.diff(data[suffix_array].astype(int) * len(ranks) + ranks[suffix_array + 1])
        > 0
    ).all()


@settings(deadline=None)
@given(REPETITIVE_BYTES_STRATEGY, REPETITIVE_BYTES_STRATEGY, st.integers(1, 12))
def test_binary_search_matches_naive_substring_search(data, query, length):
    data, query = data + b"z" * length, query + b"\0" * length
    suffix_array = build_suffix_array(to_byte_array(data))
    starts = np.arange(len(query) - length + 1)
    actual = contains_substrings(
        to_byte_array(data),
        suffix_array[suffix_array + length <= len(data)],
        to_byte_array(query),
        starts,
        length,
    )
    assert actual.tolist() == [
        query[start : start + length] in data for start in starts
    ]


@pytest.mark.parametrize(("length", "piece"), [(50, 32), (50, 50), (9, 3)])
def test_anchor_depends_only_on_its_own_substring(length, piece):
    data = np.random.default_rng(1).integers(0, 256, 70_000, np.uint8)
    anchors = compute_anchors(data, length, piece, 0)
    for start in (0, 1, 32_767, 32_768, len(data) - length):
        assert compute_anchors(
            data[start : start + length], length, piece, 0
        ).tolist() == [anchors[start]]
    assert len(np.unique(anchors)) == pytest.approx(
        2 * len(data) / (length - piece + 2), rel=0.05
    )


def test_shards_sharing_an_anchor_link_only_to_their_predecessor(spark):
    anchor_rows = [(shard, 0, 7) for shard in range(30)] + [
        (40, 0, 8),
        (41, 0, 8),
        (50, 0, 9),
        (50, 1, 9),
        (60, 0, 10),
    ]
    shards_df = spark.createDataFrame(anchor_rows, "shard long, part int, anchor long")
    link_rows = links(
        shards_df, lambda rows: rows["anchor"].to_numpy().astype("u8"), 2
    ).collect()
    link_by_shard = {
        row.shard: link
        for row in link_rows
        for link in np.frombuffer(row.links, LINK_DTYPE)
    }
    sources = {
        shard: None if link["is_first"] else link["source"]
        for shard, link in link_by_shard.items()
    }
    assert sources == {
        0: None,
        **{shard: shard - 1 for shard in range(1, 30)},
        40: None,
        41: 40,
    }
    assert {
        shard for shard, link in link_by_shard.items() if link["is_crowded"]
    } == set(range(30))


def test_finds_and_removes_known_repeats(spark):
    digits = "0123456789" * 5
    letters = "abcdefghij" * 5
    rows = [
        (1, f"{digits}{'é' * 30}"),
        (2, f"[{digits[:49]}]"),
        (3, f"<{digits}>"),
        (4, letters * 3),
        (5, f"{digits}{letters}-{letters}"),
        (6, f"!{'é' * 26}è"),
        (7, "k" * 25),
        (8, "l" * 25),
        (9, "k" * 25 + "l" * 25),
    ]
    docs = documents(spark, rows)
    cleaned_by_id = {
        row.doc_id: row
        for row in remove_spans(docs, find_repeated_spans(docs)).collect()
    }
    spans = {
        doc_id: list(map(tuple, row.spans))
        for doc_id, row in cleaned_by_id.items()
        if row.spans
    }
    assert spans == {3: [(1, 51)], 5: [(0, 100), (101, 151)], 6: [(1, 54)]}
    assert [cleaned_by_id[doc_id].text for doc_id in (3, 4, 5, 6)] == [
        "<>",
        letters * 3,
        "-",
        "!�",
    ]


@pytest.mark.parametrize(
    "repeats", [RepeatConfig(12, 4, 300), RepeatConfig(50, 32, 1500)]
)
def test_finds_all_repeats_across_many_small_shards(cramped, repeats):
    rng = random.Random(2)
    lines = [random_words(("line", i), i + 2) for i in range(14)]
    template = random_words("template", 60)
    texts = [
        sum(rng.choices(lines, k=rng.randint(1, 5)), random_words(i, i % 5))
        for i in range(120)
    ]
    texts += [template] * 40 + [
        replace_words(template, [rng.randrange(60)], i) for i in range(40)
    ]
    texts += [
        random_words("long", 900) * 2,
        random_words("long", 900)[300:],
        "z" * 4000,
        "z" * 60,
    ]
    rng.shuffle(texts)
    # Some ids have multiple texts whose combined size exceeds one shard.
    rows = [(rng.randrange(-70, 70), text) for text in texts]
    assert counted(collect_cleaned_rows(cramped, rows, repeats)) == counted(
        brute_force_remove_repeats(rows, repeats.min_bytes)
    )


def test_handles_edge_case_rows(spark):
    rows = [
        *edge_case_rows(),
        (1, random_words("nameless", 70)),
        (2, random_words("long", 120_000)[-40:]),
        (3, "x" * 50),
    ]
    assert counted(
        collect_cleaned_rows(spark, rows, RepeatConfig(shard_bytes=200_000))
    ) == counted(brute_force_remove_repeats(rows, 50))


def test_sample_results_match_brute_force(spark, larger_sample_dir):
    expected = brute_force_remove_repeats(
        sample(larger_sample_dir, "documents", "doc_id", "text"), 50
    )
    assert counted(deduplicated_bytes(spark, larger_sample_dir)) == counted(
        (*id_and_sizes, len(spans), hashlib.sha256(kept_bytes).hexdigest())
        for *id_and_sizes, spans, kept_bytes in expected
    )


def test_config_rejects_incompatible_sizes():
    with pytest.raises(ValueError, match="must fit"):
        RepeatConfig(min_bytes=20)
