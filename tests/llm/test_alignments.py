from __future__ import annotations

from itertools import groupby

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from wardhouse.llm.alignments import find_similar_spans
from wardhouse.llm.jaccard import JaccardThreshold

TOKEN_STRATEGY = st.integers(0, 12)
ROWS_STRATEGY = st.lists(
    st.lists(
        TOKEN_STRATEGY.map(lambda token: (token, token))
        | st.tuples(TOKEN_STRATEGY, TOKEN_STRATEGY),
        max_size=40,
    ),
    min_size=1,
)


@settings(deadline=None, max_examples=300)
@given(ROWS_STRATEGY, st.integers(1, 10), st.sampled_from([0.5, 0.8, 1]))
def test_similar_spans_match_brute_force(rows, width, similarity):
    expected = []
    for row_index, row in enumerate(rows):
        covered = set()
        for start in range(len(row) - width + 1):
            left, right = map(set, zip(*row[start : start + width], strict=True))
            if len(left & right) / len(left | right) >= similarity:
                covered.update(range(start, start + width))
        for is_covered, positions in groupby(range(len(row)), covered.__contains__):
            if is_covered:
                common = [
                    position
                    for position in positions
                    if row[position][0] in {right for _, right in row}
                ]
                expected.append((row_index, common[0], common[-1] + 1))

    left, right = np.array(sum(rows, []), np.uint32).reshape(-1, 2).T
    actual = find_similar_spans(
        left,
        right,
        np.array([len(row) for row in rows]),
        width,
        JaccardThreshold.of(similarity),
    )
    assert list(zip(*actual, strict=True)) == expected
