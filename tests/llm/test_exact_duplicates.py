from __future__ import annotations

import hashlib

import numpy as np
import pytest

from tests.llm.corpora import counted, documents, edge_case_rows, sample
from wardhouse.llm.cuckoo import CuckooFilter, FilterFullError
from wardhouse.llm.exact_duplicates import DigestIndex, find_exact_duplicates
from wardhouse.llm.queries import exact_duplicate_groups


def sha256_digest(text: str | None) -> str:
    return hashlib.sha256((text or "").encode()).hexdigest()


def hash_keys(texts: list[str]) -> np.ndarray:
    return np.array([int(sha256_digest(text)[:15], 16) for text in texts])


def brute_force_duplicate_groups(rows: list[tuple]) -> list[tuple]:
    groups = []
    for doc_id, text in rows:
        group_ids = [
            other_id
            for other_id, other_text in rows
            if (other_text or "") == (text or "")
        ]
        keep_id = max(
            (other_id for other_id in group_ids if other_id is not None), default=None
        )
        groups.append(
            (doc_id, keep_id, len(group_ids), doc_id == keep_id, sha256_digest(text))
        )
    return groups


def test_cuckoo_filter_has_no_false_negatives_and_few_false_positives():
    keys = np.arange(58_000)
    absent_keys = np.arange(-500_000, 0)
    cuckoo_filter = CuckooFilter(CuckooFilter.of(keys).to_bytes())
    assert len(cuckoo_filter.to_bytes()) == 2 * 65_536
    assert (
        cuckoo_filter.may_hold(keys).all()
        and cuckoo_filter.may_hold(absent_keys).mean() < 2e-4
    )
    cuckoo_filter.delete(keys[::2])
    assert (
        cuckoo_filter.may_hold(keys[1::2]).all()
        and cuckoo_filter.may_hold(keys[::2]).mean() < 3e-4
    )
    assert not any(cuckoo_filter.delete(keys[1::2]).to_bytes())
    with pytest.raises(KeyError):
        cuckoo_filter.delete(keys[:1])


@pytest.mark.parametrize("more", [4096 - 2000, 5000])
def test_cuckoo_filter_raises_on_overflow(more):
    with pytest.raises(FilterFullError):
        CuckooFilter.of(np.arange(2000)).insert(np.arange(-more, 0))


def test_sample_data_matches_brute_force(spark, larger_sample_dir):
    expected = brute_force_duplicate_groups(
        sample(larger_sample_dir, "documents", "doc_id", "text")
    )
    assert counted(exact_duplicate_groups(spark, larger_sample_dir)) == counted(
        expected
    )


def test_handles_edge_cases_and_large_duplicate_group(cramped):
    rows = [
        *edge_case_rows(),
        *((key, "copy") for key in range(8800, 9400) if key // 10 != 900),
        (1, "Copy"),
        (2, "copy "),
        (None, "copy"),
    ]
    assert counted(
        find_exact_duplicates(documents(cramped, rows)).drop("text")
    ) == counted(brute_force_duplicate_groups(rows))


def test_digest_index_handles_resizing_deletes_and_false_positives(spark, output):
    def get_filter(index: DigestIndex) -> CuckooFilter:
        return CuckooFilter(bytes(index.filters.first()["filter"]))

    first_batch = [(key, f"text {key % 12}") for key in range(14)]
    initial_index = DigestIndex.empty(spark, buckets=1).insert(
        documents(spark, first_batch)
    )
    absent_texts = [f"stranger {key}" for key in range(100_000)]
    false_positive = absent_texts[
        np.flatnonzero(get_filter(initial_index).may_hold(hash_keys(absent_texts)))[0]
    ]

    second_batch = [
        (20, false_positive),
        (21, "text 5"),
        *((key, f"text {key}") for key in range(100, 200)),
    ]
    resized_index = initial_index.insert(documents(spark, second_batch))
    assert len(get_filter(resized_index).to_bytes()) > len(
        get_filter(initial_index).to_bytes()
    )

    rows_to_delete = [
        (12, "text 0"),
        (7, "text 7"),
        (7, "text 7"),
        (99, "text 8"),
        (98, "never there"),
    ]
    resized_index.delete(documents(spark, rows_to_delete)).save(output)
    reloaded_index = DigestIndex.load(output)
    assert get_filter(reloaded_index).may_hold(
        hash_keys(["text 0", "text 7", "text 8", false_positive])
    ).tolist() == [True, False, True, True]

    third_batch = [(30, "text 7"), (-1, "text 0")]
    remaining_rows = [
        row
        for row in first_batch + second_batch + third_batch
        if row not in rows_to_delete
    ]
    assert counted(
        reloaded_index.insert(documents(spark, third_batch)).groups().drop("text")
    ) == counted(brute_force_duplicate_groups(remaining_rows))
