from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    make_benchmark_df,
    counted,
    documents,
    replace_words,
    edge_case_rows,
    random_words,
    to_text,
)
from tests.llm.test_decontamination import (
    brute_force_similarities,
    collect_similarities,
)
from wardhouse.llm.decontamination import (
    LeakSearchConfig,
    find_leaks,
    remove_contaminated,
)
from wardhouse.llm.leak_screen import LeakScreen

ITEMS = [
    (length, random_words(("item", length), length))
    for length in (2, 3, 4, 5, 6, 7, 8, 15, 16, 31, 40, 63, 64, 200)
]
ITEMS += [(1, ["zugzwang"])]
EDGE_CASE_ITEMS = [(-1, None), (-2, ""), (None, "?!"), ITEMS[0]]


def get_candidate_ids(screen: LeakScreen, rows: list[tuple]) -> set[int]:
    is_candidate = screen.is_suspect(
        pa.array([to_text(text) for _, text in rows], pa.string())
    )
    return {rows[index][0] for index in np.flatnonzero(is_candidate)}


@pytest.mark.parametrize("most_bytes", [0, 300, 1 << 20])
def test_screen_has_no_false_negatives_at_any_size(spark, most_bytes):
    rng = random.Random(0)

    def perturb(words: list[str]) -> list[str]:
        edited = replace_words(
            words, rng.sample(range(len(words)), rng.randint(0, len(words) // 8))
        )
        return edited[rng.randint(0, len(words) // 4) :]

    passages = [perturb(item) for _, item in ITEMS * 9]
    rows = [
        (key, random_words(key, key % 3) + passage + random_words(-key, key % 4))
        for key, passage in enumerate(passages)
    ]
    contaminated_ids = {key for key, _ in brute_force_similarities(rows, ITEMS)}
    screen = LeakScreen.of(
        make_benchmark_df(spark, ITEMS + EDGE_CASE_ITEMS), 5, 0.8, most_bytes
    )
    assert len(rows) / 2 < len(contaminated_ids) < len(
        rows
    ) and contaminated_ids <= get_candidate_ids(screen, rows)
    assert screen.cells.nbytes <= most_bytes + 8 * len(screen.bands)


def test_screen_does_not_flag_scattered_phrases_or_edge_case_texts(spark):
    item = dict(ITEMS)[40]
    scattered = [
        word
        for start in range(0, 40, 8)
        for word in item[start : start + 8] + random_words(start, 60)
    ]
    rows = [
        (1, scattered),
        (2, item[:20]),
        (3, item[20:]),
        (4, item),
        *edge_case_rows(),
    ]
    rows += [(key, random_words(key, 300)) for key in range(10, 200)]
    candidate_ids = get_candidate_ids(
        LeakScreen.of(make_benchmark_df(spark, ITEMS), 5, 0.8, 1 << 20), rows
    )
    assert (
        4 in candidate_ids
        and candidate_ids.isdisjoint({1, 2, 3, 9001, 9002, 9003})
        and len(candidate_ids) <= 3
    )
    for items in ([], EDGE_CASE_ITEMS[:3]):
        assert not get_candidate_ids(
            LeakScreen.of(make_benchmark_df(spark, items), 5, 0.8, 1 << 20), rows
        )


def test_corpus_is_not_rescanned_per_item_block(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    contaminated = [(key, random_words(key, 7) + item) for key, item in ITEMS] + [
        (None, ITEMS[3][1])
    ]
    clean = [(key, random_words(key, 50)) for key in range(40)] + edge_case_rows()
    docs = documents(spark, contaminated + clean).drop("a.b")
    docs = docs.mapInArrow(count_rows, docs.schema)
    items = make_benchmark_df(spark, ITEMS + EDGE_CASE_ITEMS)
    config = LeakSearchConfig(pass_bytes=1000)

    assert collect_similarities(
        find_leaks(docs, items, config)
    ) == brute_force_similarities(contaminated + clean, ITEMS)
    assert rows_read.value == len(contaminated + clean)
    assert counted(remove_contaminated(docs, items, config)) == counted(
        documents(spark, clean).drop("a.b")
    )
    assert rows_read.value == 3 * len(contaminated + clean)
