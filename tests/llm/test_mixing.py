from __future__ import annotations

from collections import Counter
from dataclasses import replace
from fractions import Fraction
from itertools import cycle

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    counted,
    documents,
    edge_case_rows,
    random_words,
    sample,
    to_text,
    split_words,
)
from wardhouse.llm.mixing import SourceMixer, weights_by_name
from wardhouse.llm.queries import TRAINING_MIX, source_mix


def reference_targets(sizes: Counter) -> dict:
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)),
            cycle([3, 1, 2]),
            strict=False,
        )
    )
    capped = {}
    while True:
        remaining_budget = Fraction(3, 2) * sizes.total() - sum(capped.values())
        uncapped_weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        shares = {
            source: remaining_budget * weight / sum(uncapped_weights.values())
            for source, weight in uncapped_weights.items()
        }
        if not (
            newly_capped := {
                source: 2 * sizes[source]
                for source in shares
                if shares[source] > 2 * sizes[source]
            }
        ):
            return capped | shares
        capped |= newly_capped


def assert_valid_plan(plan: list, rows: list[tuple]) -> None:
    assert counted((row.doc_id, row["size"], row.source) for row in plan) == counted(
        (doc_id, len(split_words(text)), source) for doc_id, text, source in rows
    )
    sizes, sampled_words = Counter(), Counter()
    for row in plan:
        sizes[row.source] += row["size"]
        sampled_words[row.source] += row.taken
    targets = reference_targets(sizes)
    for row in plan:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(float(targets[row.source])),
        )
        assert abs(sampled_words[row.source] - row.target) <= 0.5
        epochs = sampled_words[row.source] // max(row.source_size, 1)
        assert epochs * row["size"] <= row.taken <= min(epochs + 1, 2) * row["size"]
    assert (
        max(
            Counter(
                row.source for row in plan if row.taken % max(row["size"], 1)
            ).values(),
            default=0,
        )
        <= 1
    )


def skewed_rows() -> list[tuple]:
    sources = ["hot"] * 5 + ["Zed", "\uffff", "\U0001d4b1", "", None]
    rows = [
        (
            doc_id,
            " " + "\n ".join(random_words(doc_id, 1 + doc_id * 7 % 50)),
            sources[doc_id % 10],
        )
        for doc_id in range(600)
    ]
    edge_cases = [
        (*row, "odd") for row in edge_case_rows() if len(split_words(row[1])) < 1000
    ]
    return [
        *rows,
        *edge_cases,
        *[(700, "a b c d e f g", "copies")] * 900,
        (701, None, "silent"),
    ]


def test_sample_plan_meets_every_source_budget(spark, larger_sample_dir):
    assert_valid_plan(
        source_mix(spark, larger_sample_dir).collect(),
        sample(larger_sample_dir, "documents", "doc_id", "text", "source"),
    )


def test_mix_matches_plan_regardless_of_row_order(cramped):
    rows = skewed_rows()
    plan = TRAINING_MIX.plan(documents(cramped, rows)).collect()
    assert_valid_plan(plan, rows)

    docs = (
        documents(cramped, rows[::-1])
        .repartition(5)
        .withColumn("n_chars", F.length("text"))
    )
    mixed_df = TRAINING_MIX.apply(docs, {"n_chars": F.length})
    assert mixed_df.dtypes == docs.dtypes
    texts = {doc_id: text for doc_id, text, _ in rows}
    remaining_words = Counter()
    for row in plan:
        remaining_words[row.doc_id] += row.taken
    for row in mixed_df.collect():
        assert (
            texts[row.doc_id].startswith(row.text)
            and row.n_chars == len(row.text)
            and row["size"] == "clash"
        )
        remaining_words[row.doc_id] -= len(split_words(row.text))
    assert set(remaining_words.values()) == {0}


def test_seed_changes_selection_and_unweighted_source_is_excluded(spark):
    docs = documents(
        spark,
        [
            (doc_id, "two words", "named" if doc_id < 50 else "other")
            for doc_id in range(100)
        ],
    )
    base_mixer = SourceMixer(weights_by_name({"named": 1}), total=0.25)
    first_ids, second_ids = (
        {row.doc_id for row in mixer.plan(docs).where("taken > 0").collect()}
        for mixer in (base_mixer, replace(base_mixer, seed=1))
    )
    assert (
        len(first_ids) == len(second_ids) == 25
        and first_ids != second_ids
        and max(first_ids | second_ids) < 50
    )


def test_truncates_long_text_at_exact_word_and_caps_budget_at_max_epochs(spark):
    words = random_words("long", 120_000)
    docs = documents(spark, [(1, words)])
    assert SourceMixer(weights_by_name({None: 1}), total=0.75).apply(
        docs
    ).first().text == to_text(words[:90_000])
    assert (
        SourceMixer(weights_by_name({None: 1}), total=9, most_epochs=3)
        .plan(docs)
        .first()
        .taken
        == 360_000
    )
