from __future__ import annotations

from collections import Counter
from itertools import accumulate

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpora import counted, documents, edge_case_rows, sample, split_words
from tests.llm.test_decontamination import brute_force_similarities
from tests.llm.test_near_duplicates import brute_force_components
from wardhouse.llm import queries
from wardhouse.session import written


@pytest.fixture(scope="module")
def empty_corpus(sample_dir, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    for table in ("documents.parquet", "labels.parquet", "benchmark.parquet"):
        pq.write_table(
            pq.read_schema(f"{sample_dir}/{table}").empty_table(), corpus_dir / table
        )
    return str(corpus_dir)


def collect_stage_results(spark, docs, data_dir: str) -> list[list]:
    results, input_dtypes = [], docs.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = written(stage(spark, docs, data_dir))
        results.append(docs.collect())
    return results


def test_each_stage_processes_full_output_of_previous_stage(
    spark, larger_sample_dir, encode
):
    filtered, deduplicated, decontaminated, mixed, encoded = collect_stage_results(
        spark, queries.read(spark, larger_sample_dir, "documents"), larger_sample_dir
    )

    filtered_ids = {row.doc_id for row in filtered}
    confusion_matrix = Counter(
        (label, doc_id in filtered_ids)
        for doc_id, label in sample(larger_sample_dir, "labels", "doc_id", "quality")
    )
    assert (
        confusion_matrix[1, True] > 50 * confusion_matrix[1, False]
        and confusion_matrix[0, False] > 10 * confusion_matrix[0, True]
    )

    canonical_ids = {
        assignment[2]
        for assignment in brute_force_components([row[:2] for row in filtered], 5, 80)
    }
    assert len(deduplicated) < len(filtered) and counted(deduplicated) == counted(
        row for row in filtered if row.doc_id in canonical_ids
    )

    contaminated = dict(
        brute_force_similarities(
            [row[:2] for row in deduplicated],
            sample(larger_sample_dir, "benchmark", "item_id", "text"),
        ).keys()
    )
    assert contaminated and counted(decontaminated) == counted(
        row for row in deduplicated if row.doc_id not in contaminated
    )

    words_before, words_after = (
        sum(len(split_words(row.text)) for row in rows)
        for rows in (decontaminated, mixed)
    )
    assert words_after == pytest.approx(1.5 * words_before, abs=10) and {
        row.doc_id for row in mixed
    } <= {row.doc_id for row in decontaminated}

    assert counted((row.doc_id, row.n_tokens) for row in encoded) == counted(
        (row.doc_id, len(encode(row.text)) + 1) for row in mixed
    )
    encoded.sort(key=lambda row: (row.doc_id, row.start))
    assert [row.start for row in encoded] == list(
        accumulate((row.n_tokens for row in encoded[:-1]), initial=0)
    )


def test_interrupted_build_resumes_and_matches_full_run(
    spark, sample_dir, output, monkeypatch
):
    def interrupt(*_):
        raise InterruptedError

    def make_stages_failing_at(*names: str) -> list[tuple]:
        return [(name, interrupt if name in names else stage) for name, stage in stages]

    stages = corpus_pipeline.STAGES
    expected = counted(corpus_pipeline.run(spark, sample_dir))
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", make_stages_failing_at("decontamination")
    )
    with pytest.raises(InterruptedError):
        corpus_pipeline.build(sample_dir, output)
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", make_stages_failing_at("quality", "near_duplicates")
    )
    resumed_df = corpus_pipeline.build(sample_dir, output).documents()
    assert (
        counted(resumed_df.selectExpr("doc_id", "start", "n_tokens", "crc32(ids)"))
        == expected
    )
    with pytest.raises(ValueError, match="choose a new folder"):
        corpus_pipeline.build(f"{sample_dir}-other", output)


def test_every_stage_handles_edge_case_rows_and_extra_columns(spark, empty_corpus):
    row_counts = [
        len(rows)
        for rows in collect_stage_results(
            spark, documents(spark, edge_case_rows()), empty_corpus
        )
    ]
    assert row_counts[:3] == [9, 8, 8] and 5 < row_counts[3] == row_counts[4] <= 10


@pytest.mark.parametrize(
    "query",
    [
        corpus_pipeline.run,
        queries.quality_scores,
        queries.exact_duplicate_groups,
        queries.deduplicated_passages,
        queries.source_mix,
        queries.benchmark_contamination,
        queries.secret_spans,
        queries.deduplicated_bytes,
        queries.importance_sample,
        queries.ranked_search,
    ],
)
def test_empty_corpus_returns_no_rows(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []
