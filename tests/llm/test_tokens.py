from __future__ import annotations

import os
import zlib
from collections import Counter
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.corpora import (
    counted,
    documents,
    edge_case_rows,
    random_words,
    sample,
    to_text,
)
from wardhouse.llm.queries import token_rollups, token_shard_digests
from wardhouse.llm.token_counts import (
    TokenTotals,
    count_tokens,
    build_delete_changes,
    build_insert_changes,
    build_update_changes,
)
from wardhouse.llm.token_shards import TokenShards
from wardhouse.llm.tokenizing import Vocabulary
from wardhouse.llm.wavelet import WaveletMatrix
from wardhouse.sources.folder import Folder

TEXT_FRAGMENTS = [
    *"aB7é.,'\n\t\r\x1c\x85\u00a0\u1680\u2003\u2028\u205f\u3000\U0001d4b1",
    " ",
    "  ",
    "the",
    "'s",
    "...",
    "<|endoftext|>",
]


@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_per_word_encoding_matches_full_text_encoding(vocabulary, encode, texts):
    ids, offsets = vocabulary.encode(pa.array(texts, pa.string()))
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == list(
        map(encode, texts)
    )


def test_normalizing_tokenizer_falls_back_to_full_text_encoding():
    bpe_vocabulary = Vocabulary.from_file(
        Path(os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json"
    )
    texts = ["Some  Words, here.", " ", "", "again"]
    ids, offsets = bpe_vocabulary.encode(pa.array(texts))
    expected = Tokenizer.from_str(bpe_vocabulary.definition).encode_batch(
        texts, add_special_tokens=False
    )
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == [
        encoding.ids for encoding in expected
    ]


@pytest.mark.parametrize(
    ("length", "largest"),
    [(1, 0), (511, 1), (512, 5), (1024, 300), (3001, 50_256), (700, 2**32 - 1)],
)
def test_wavelet_matrix_queries_match_plain_array(length, largest):
    rng = np.random.default_rng(length)
    values = rng.choice(np.append(rng.integers(largest + 1, size=9), largest), length)
    matrix = WaveletMatrix(
        [plane.data for plane in WaveletMatrix.of(values).planes], length
    )
    assert (
        matrix.values().tolist()
        == matrix.access(np.arange(length)).tolist()
        == values.tolist()
    )
    query_values = np.array([*set(values), -1, 7, largest + 1, 2**40])
    assert matrix.count(query_values, length // 3).tolist() == [
        np.sum(values[length // 3 :] == value) for value in query_values
    ]
    for value in set(values.tolist()):
        expected = np.flatnonzero(values == value)
        assert (
            matrix.select(value, np.arange(len(expected))).tolist() == expected.tolist()
        )


def test_sample_shard_digests_match_reference_tokenizer(spark, sample_dir, encode):
    expected, start = [], 0
    for doc_id, text in sorted(sample(sample_dir, "documents", "doc_id", "text")):
        ids = np.array([*encode(text), 2], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert counted(token_shard_digests(spark, sample_dir)) == counted(expected)


def test_shards_support_read_slice_count_and_search_on_edge_cases(
    cramped, tmp_path, vocabulary, encode
):
    rows = [
        *edge_case_rows(),
        *((key, to_text(random_words(key, key % 40))) for key in range(200)),
    ]
    output = Folder(cramped, str(tmp_path))
    TokenShards.write(documents(cramped, rows[:1]), output, vocabulary, end_id=2)
    TokenShards.write(
        documents(cramped, rows), output, vocabulary, end_id=70_000, shard_tokens=2000
    )
    shards = TokenShards.open(output)
    files = list(Path(shards.edition.path).glob("shards/*.parquet"))
    assert len(files) > 5 and {pq.read_metadata(file).num_rows for file in files} == {1}

    sorted_rows = sorted(rows, key=lambda row: (row[0] is not None, row[0]))
    tokens = [
        (doc_id, *indexed_token)
        for doc_id, text in sorted_rows
        for indexed_token in enumerate([*encode(text), 70_000])
    ]
    tokens = [(position, *token) for position, token in enumerate(tokens)]
    stored_docs = sorted(shards.documents().collect(), key=lambda row: row.start)
    assert [
        (row.start + offset, row.doc_id, offset, token)
        for row in stored_docs
        for offset, token in enumerate(np.frombuffer(row.ids, "<u4").tolist())
    ] == tokens

    start = stored_docs[40].start + 3
    assert counted(shards.tokens_between(start, start + 6000)) == counted(
        tokens[start : start + 6000]
    )
    assert shards.tokens_between(len(tokens), len(tokens) + 9).isEmpty()
    frequencies = Counter(token[3] for token in tokens)
    query_ids = [70_000, tokens[0][3], 50_000, 999_999]
    assert dict(shards.counts(query_ids).collect()) == {
        token_id: frequencies[token_id] for token_id in query_ids
    }
    assert counted(shards.occurrences(70_000)) == counted(
        token for token in tokens if token[3] == 70_000
    )


def test_totals_reflect_inserts_deletes_and_updates(spark, output, vocabulary, encode):
    def make_counts_df(rows: list[tuple]):
        return count_tokens(documents(spark, rows), vocabulary)

    edge_cases = [(*row, None, None) for row in edge_case_rows()]
    web_doc = (1, "one two", "web", "en")
    book_doc = (2, "drei vier fünf", "books", "de")
    updated_doc = (2, "drei", "web", "de")
    deleted_doc = (3, "gone soon", "forum", None)
    totals = TokenTotals(output)
    assert totals.read().isEmpty() and totals.commit(
        "nothing", build_insert_changes(make_counts_df([]))
    )
    assert totals.commit(
        "first",
        build_insert_changes(
            make_counts_df([*edge_cases, web_doc, book_doc, deleted_doc])
        ),
    )
    assert totals.commit(
        "second/../é",
        build_delete_changes(make_counts_df([deleted_doc])).union(
            build_update_changes(
                make_counts_df([book_doc]), make_counts_df([updated_doc])
            )
        ),
    )
    assert totals.commit(
        "third",
        build_insert_changes(
            make_counts_df([web_doc]).withColumn("tokenizer_version", F.lit("next"))
        ),
    )
    assert not any(
        totals.commit(batch_id, build_insert_changes(make_counts_df([web_doc])))
        for batch_id in ("first", "third")
    )

    def compute_totals(rows: list[tuple]) -> tuple:
        return (
            len(rows),
            sum(len(encode(row[1])) for row in rows),
            sum(len((row[1] or "").encode()) for row in rows),
        )

    version = vocabulary.version
    expected_groups = {
        (None, None, version): edge_cases,
        ("web", "en", version): [web_doc],
        ("web", "de", version): [updated_doc],
        ("web", "en", "next"): [web_doc],
    }
    assert counted(totals.read()) == counted(
        (*key, *compute_totals(rows)) for key, rows in expected_groups.items()
    )
    rollups = counted(totals.rollups())
    assert (
        rollups["web", None, version, "source", *compute_totals([web_doc, updated_doc])]
        == 1
    )
    assert (
        rollups[
            None,
            None,
            version,
            "all",
            *compute_totals([*edge_cases, web_doc, updated_doc]),
        ]
        == 1
    )


@pytest.mark.parametrize("dies_at", ["receipts", "commits"])
def test_interrupted_commit_is_applied_exactly_once_on_retry(
    spark, output, monkeypatch, dies_at
):
    original_publish = Folder.publish_text

    def publish_or_fail(folder: Folder, name: str, text: str) -> None:
        if folder.path.endswith(dies_at):
            raise InterruptedError
        original_publish(folder, name, text)

    changes_df = build_insert_changes(
        spark.sql(
            "SELECT 'web' source, 'en' lang, 'v' tokenizer_version, 5 n_tokens, NULL n_bytes"
        )
    )
    totals = TokenTotals(output)
    totals.commit("first", changes_df)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "publish_text", publish_or_fail)
        totals.commit("second", changes_df)
    assert [
        totals.commit(batch_id, changes_df)
        for batch_id in ("first", "second", "second", "first")
    ] == [False, True, False, False]
    assert counted(totals.read()) == counted([("web", "en", "v", 2, 10, 0)])


def test_change_feed_totals_match_remaining_documents(
    spark, sample_dir, tmp_path, vocabulary, encode
):
    rows = sample(sample_dir, "documents", "doc_id", "text", "source", "lang")
    updated_rows = [
        (doc_id, text[:99], "elsewhere", None) for doc_id, text, *_ in rows[:40]
    ]
    history = [
        (1, "insert", rows),
        (2, "delete", rows[150:]),
        (None, "before", rows[:40]),
        (None, "after", updated_rows),
    ]
    for batch_id, change_type, changed_rows in history:
        change_columns = {
            "batch_id": F.lit(batch_id).cast("int"),
            "change": F.lit(change_type),
        }
        counts_df = count_tokens(
            documents(spark, changed_rows), vocabulary
        ).withColumns(change_columns)
        counts_df.write.parquet(str(tmp_path / "count_changes.parquet"), "append")

    expected = Counter()
    for _, text, source, lang in updated_rows + rows[40:150]:
        groups = (
            ("source and lang", source, lang),
            ("source", source, None),
            ("lang", None, lang),
            ("all", None, None),
        )
        expected.update(dict.fromkeys(groups, len(encode(text))))
    actual = token_rollups(spark, str(tmp_path)).collect()
    assert {
        (row.level, row.source, row.lang): row.n_tokens for row in actual
    } == expected

    totals = TokenTotals(Folder(spark, str(tmp_path / "totals")))
    assert [
        totals.follow(feed_df) for feed_df in (counts_df, counts_df, counts_df.limit(0))
    ] == [1, 0, 0]
    with pytest.raises(Exception, match="no such kind of change: upsert"):
        totals.follow(
            counts_df.withColumns({"batch_id": F.lit(7), "change": F.lit("upsert")})
        )
