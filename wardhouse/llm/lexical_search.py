"""BM25 ranked search over a persisted index of impact scores and their max-sketches.

The index has one row per document and no posting lists, so frequent terms cause no key skew and building it
requires no shuffle. Queries are broadcast in blocks. Each task keeps the top-k documents of its partition, and
only those are merged. Scores are integers, so they do not depend on summation order.

A term is a run of lowercased ASCII letters, digits and non-ASCII characters, identified by a 64-bit hash.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardhouse.functions.numbers import sum_columns
from wardhouse.llm.arrays import (
    counts_to_offsets,
    to_binary_array,
    is_run_start,
    unpack_binary,
)
from wardhouse.llm.items import iter_item_blocks, lent
from wardhouse.llm.max_sketch import MAX_IMPACT, TopK, MaxSketch, SparseVectors
from wardhouse.llm.tasks import (
    Columns,
    map_partitions,
    map_texts,
    low_footprint_settings,
    stage_to_storage,
)
from wardhouse.llm.words import TokenizedTexts
from wardhouse.operators.frames import create_literal_df, union_all
from wardhouse.sources.editions import get_latest_edition, new_edition
from wardhouse.sources.folder import Folder

_INDEX_SCHEMA = "doc_id long, terms binary, impacts binary, sketch binary"
_HITS_SCHEMA = "item_id long, rank int, doc_id long, score long"
_METADATA_FILE = "index.json"
# Per-task top-k results are first merged in this many salt buckets, so no single task receives all of a query's hits.
_HEATS = 256


@dataclass(frozen=True)
class Bm25Params:
    """BM25 parameters as scaled integers: term frequency saturation (k1) and length normalization (b)."""

    k1_tenths: int = 8
    b_percent: int = 75

    def __post_init__(self) -> None:
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(
                "k1 must not be negative, and b must lie between 0 and 100 percent"
            )

    def impacts(
        self, term_freqs: SparseVectors, n_documents: int, n_terms: int
    ) -> SparseVectors:
        """Convert each term frequency tf to tf / (tf + k1 * (1 - b + b * length / mean length)), in millionths."""
        lengths = np.diff(
            counts_to_offsets(term_freqs.values)[term_freqs.offsets]
        ).tolist()
        norms = [
            100
            - self.b_percent
            + self.b_percent * length * n_documents // max(n_terms, 1)
            for length in lengths
        ]
        damping = self.k1_tenths * np.array(norms, np.int64)[term_freqs.owners]
        impacts = (
            1000
            * MAX_IMPACT
            * term_freqs.values
            // (1000 * term_freqs.values + damping)
        )
        return replace(term_freqs, values=impacts.astype(np.int32))

    @staticmethod
    def weight(doc_freq: int, n_documents: int) -> int:
        """Return a term's inverse document frequency (IDF), in thousandths. The result is never negative."""
        return math.floor(1000 * math.log((2 * n_documents + 2) / (2 * doc_freq + 1)))


def term_counts(texts: pa.Array) -> SparseVectors:
    """Return the distinct terms of each text with their frequencies."""
    tokens = TokenizedTexts.alphanumeric(texts)
    terms = tokens.hashes.copy()
    for start, end in pairwise(tokens.offsets.tolist()):
        terms[start:end].sort()
    is_boundary = np.append(is_run_start(terms), True)
    is_boundary[tokens.offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return SparseVectors(
        terms[boundaries[:-1]],
        np.diff(boundaries),
        np.searchsorted(boundaries, tokens.offsets),
    )


@dataclass(frozen=True)
class SearchIndex:
    """A BM25 index whose ``rows`` hold the ``n_documents`` documents that contain at least one term."""

    rows: DataFrame
    n_documents: int
    sketch: MaxSketch

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        folder: Folder,
        bm25_params: Bm25Params = Bm25Params(),
        sketch: MaxSketch = MaxSketch(),
    ) -> SearchIndex:
        """Index all documents as a new edition of ``folder``. If the build fails, the previous edition stays current.

        Null texts and texts without terms are not indexed. Duplicate rows are counted and returned separately.
        Rows with a null id contribute to corpus statistics but are never returned. Empty input produces an
        empty index. Only the ``doc_id`` and ``text`` columns are read.
        """

        def compute_batch_stats(batch: pa.RecordBatch) -> Columns:
            counts = TokenizedTexts.alphanumeric(batch["text"]).counts
            return {"documents": [np.count_nonzero(counts)], "terms": [counts.sum()]}

        def index_batch(batch: pa.RecordBatch) -> Columns:
            vectors = bm25_params.impacts(
                term_counts(batch["text"]), n_documents, n_terms
            )
            return {
                "doc_id": batch["doc_id"],
                "terms": to_binary_array(vectors.terms, vectors.offsets),
                "impacts": to_binary_array(vectors.values, vectors.offsets),
                "sketch": to_binary_array(
                    sketch.fold(vectors), sketch.width * np.arange(len(vectors) + 1)
                ),
            }

        texts = docs.select(F.col("doc_id").cast("long"), "text")
        with new_edition(folder) as edition, low_footprint_settings(docs.sparkSession):
            batch_stats = map_texts(
                texts.select("text"), compute_batch_stats, "documents long, terms long"
            )
            n_documents, n_terms = (
                batch_stats.agg(*sum_columns(*batch_stats.columns)).fillna(0).first()
            )
            map_texts(texts, index_batch, _INDEX_SCHEMA).where(
                F.length("terms") > 0
            ).write.parquet((edition / "rows").path)
            edition.publish_text(
                _METADATA_FILE,
                json.dumps({"n_documents": n_documents, "sketch": asdict(sketch)}),
            )
        return cls.open(folder)

    @classmethod
    def open(cls, folder: Folder) -> SearchIndex:
        edition = get_latest_edition(folder)
        metadata = json.loads(edition.read_text(_METADATA_FILE))
        rows = folder.spark.read.schema(_INDEX_SCHEMA).parquet((edition / "rows").path)
        return cls(rows, metadata["n_documents"], MaxSketch(**metadata["sketch"]))

    def search(
        self, items: DataFrame, count: int = 10, block_bytes: int = 1 << 21
    ) -> DataFrame:
        """Return the exact top ``count`` documents per ``item_id``, with ``rank``, ``doc_id`` and a positive ``score``.

        An item's ``text`` is the query, and each term is weighted by its frequency in it. Ties are broken by
        lowest document id. Items with no indexed terms return no rows, and duplicate items are searched once.
        Distinct texts with the same or a null id are ranked separately. The index is scanned twice per block of items.
        """
        if count < 1:
            raise ValueError(
                f"a search returns 1 document or more for each item, not {count}"
            )
        block_hits = (
            self._best(ids, self._weighted(texts), count)
            for ids, texts in iter_item_blocks(items, block_bytes)
        )
        return union_all(
            [
                create_literal_df(self.rows.sparkSession, [], _HITS_SCHEMA).limit(0),
                *block_hits,
            ]
        )

    def _weighted(self, texts: pa.Array) -> SparseVectors:
        """Build IDF-weighted query vectors. Zero-weight terms are dropped, which tightens the score bounds."""
        queries = term_counts(texts)
        vocabulary, term_indices = np.unique(queries.terms, return_inverse=True)
        idfs = [
            doc_freq and Bm25Params.weight(doc_freq, self.n_documents)
            for doc_freq in self._holders(vocabulary).tolist()
        ]
        values = queries.values * np.array(idfs, np.int64)[term_indices]
        return SparseVectors(
            queries.terms[values > 0],
            values[values > 0],
            counts_to_offsets(values > 0)[queries.offsets],
        )

    def _holders(self, vocabulary: np.ndarray) -> np.ndarray:
        """Return the document frequency of each term. Each task emits one partial count per term it has seen."""

        def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            query_terms = pa.array(broadcast.value)
            counts = np.zeros(len(query_terms), np.int64)
            for batch in batches:
                term_indices = pc.index_in(
                    unpack_binary(batch["terms"], np.uint64)[0], query_terms
                ).drop_null()
                counts += np.bincount(
                    term_indices.to_numpy(), minlength=len(query_terms)
                )
            yield {"place": np.flatnonzero(counts), "holders": counts[counts > 0]}

        with lent(
            self.rows.sparkSession, vocabulary
        ) as broadcast, low_footprint_settings(self.rows.sparkSession):
            partial_counts = map_partitions(
                self.rows.select("terms"), count_doc_freqs, "place int, holders long"
            )
            term_indices, doc_freqs = (
                partial_counts.groupBy("place").sum("holders").toArrow().columns
            )
        counts = np.zeros(len(vocabulary), np.int64)
        counts[term_indices.to_numpy()] = doc_freqs.to_numpy()
        return counts

    def _best(
        self, item_ids: pa.Array, queries: SparseVectors, count: int
    ) -> DataFrame:
        sketch = self.sketch

        def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            ids, vectors = broadcast.value
            top_k = TopK(vectors, sketch, count)
            for batch in batches:
                documents = SparseVectors(
                    unpack_binary(batch["terms"], np.uint64)[0],
                    *unpack_binary(batch["impacts"], np.int32),
                )
                sketches = unpack_binary(batch["sketch"])[0].reshape(-1, sketch.width)
                top_k.offer(batch["doc_id"].to_numpy(), documents, sketches)
            query_indices, doc_ids, scores = top_k.found()
            yield {
                "query": query_indices,
                "item_id": ids.take(query_indices),
                "doc_id": doc_ids,
                "score": scores,
            }

        with lent(self.rows.sparkSession, (item_ids, queries)) as broadcast:
            ddl = "query int, item_id long, doc_id long, score long"
            hits = map_partitions(
                self.rows.where("doc_id IS NOT NULL"), search_partition, ddl
            )
            for partition_keys in (
                ["query", F.pmod(F.xxhash64("doc_id"), F.lit(_HEATS))],
                ["query"],
            ):
                rank = F.row_number().over(
                    Window.partitionBy(*partition_keys).orderBy(
                        F.desc("score"), "doc_id"
                    )
                )
                hits = hits.withColumn("rank", rank).where(F.col("rank") <= count)
            return stage_to_storage(hits.select("item_id", "rank", "doc_id", "score"))
