from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import split_words
from wardhouse.llm.arrays import find_covered_intervals
from wardhouse.llm.tasks import slice_batches, rebatch_by_key
from wardhouse.llm.words import TokenizedTexts

TEXTS_STRATEGY = st.lists(
    st.none() | st.text("abAB É\x00\n\x1c\u00a0\U0001d4b1", max_size=40),
    min_size=1,
    max_size=6,
)


@settings(deadline=None)
@given(TEXTS_STRATEGY)
def test_word_hashes_and_character_spans_match_reference_split(texts):
    words = TokenizedTexts.between_spaces(
        pa.array(["cut off", *texts], pa.string())[1:]
    )
    expected = [word for text in texts for word in split_words(text)]
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]
    assert (
        len(set(zip(expected, words.hashes, strict=True)))
        == len(set(expected))
        == len(set(words.hashes))
    )
    word_indices = np.arange(len(expected))
    spans = zip(
        words.text_of(word_indices),
        *words.character_spans(word_indices, word_indices + 1),
        strict=True,
    )
    assert [
        split_words(texts[text_index][start:end]) for text_index, start, end in spans
    ] == [[word] for word in expected]


def test_without_punctuation_ignores_case_punctuation_and_typography():
    words = TokenizedTexts.without_punctuation(
        pa.array(["“Été”, d'or—42\u00a0x?", "été d or 42 X"])
    )
    assert words.counts.tolist() == [5, 5]
    assert words.hashes[:5].tolist() == words.hashes[5:].tolist()


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 30), st.integers(1, 8)), max_size=10),
    st.integers(1, 4),
)
def test_covered_intervals_match_brute_force_count(intervals, min_coverage):
    starts, lengths = np.array(intervals, np.int64).reshape(-1, 2).T
    covered = list(
        zip(
            *find_covered_intervals(starts, starts + lengths, min_coverage), strict=True
        )
    )
    expected = [
        position
        for position in range(40)
        if sum(0 <= position - start < length for start, length in intervals)
        >= min_coverage
    ]
    assert [
        position for interval in covered for position in range(*interval)
    ] == expected
    assert all(earlier[1] < later[0] for earlier, later in pairwise(covered))


def test_rebatching_preserves_rows_and_keeps_groups_together():
    input_batch = pa.record_batch(
        {
            "key": [1, 1, 1, 1, 1, 2, 3, 3],
            "text": ["abc", None, "", "x" * 50, "de", "f", "ghij", "k"],
        }
    )
    assert (
        pa.concat_batches(list(slice_batches([input_batch], "text", 4))) == input_batch
    )
    rebatched = rebatch_by_key(
        (input_batch.slice(start, 2) for start in range(0, 8, 2)), "key"
    )
    assert [batch["key"].to_pylist() for batch in rebatched] == [[1] * 5, [2], [3, 3]]
