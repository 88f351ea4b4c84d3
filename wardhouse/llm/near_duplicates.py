"""Near-duplicate detection: LSH forest candidates, verified on full shingle sets and grouped into connected components."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardhouse.llm import jaccard
from wardhouse.llm.arrays import to_list_array, counts_to_offsets, to_binary_array
from wardhouse.llm.forest import LshForest
from wardhouse.llm.jaccard import JaccardThreshold
from wardhouse.llm.tasks import (
    Columns,
    semi_join_docs,
    map_partitions,
    map_texts,
    stage_to_storage,
    anti_join_docs,
)
from wardhouse.llm.words import TokenizedTexts
from wardhouse.operators.frames import match, union_all
from wardhouse.operators.graph import connected_components

_LINKS_PER_TASK = 1_000_000


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    forest: LshForest | None = None,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` flag.

    Two documents are linked if the Jaccard similarity of their word shingle sets is at least
    ``similarity``. The lowest id in each connected component is kept. Text is split on ASCII whitespace
    with A-Z lowercased, and a text with fewer than ``shingle_words`` words forms a single shingle.

    There are no false positives, as each link is verified on the full sets of 64-bit shingle hashes. The default
    false negative rate is one in a million at the threshold and lower above it, regardless of component size.

    Empty input produces empty output. Only the ``doc_id`` and ``text`` columns are read.
    Null or blank texts are never linked. Duplicate rows get the same result. A row with a null id
    only matches a document with an identical shingle set, and is otherwise kept with a null component.
    """
    threshold = JaccardThreshold.of(similarity)
    forest = forest or LshForest.for_similarity(similarity)
    texts = docs.select("doc_id", "text")
    signatures = stage_to_storage(_compute_signatures(texts, shingle_words, forest))
    valid_signatures = signatures.where("n_shingles > 0 AND doc_id IS NOT NULL")
    representatives = stage_to_storage(
        valid_signatures.groupBy("digest", "labels").agg(
            F.min("doc_id").alias("doc_id")
        )
    )

    neighbours = stage_to_storage(forest.neighbours(representatives))
    candidate_ids = neighbours.select(
        F.explode(F.array_append("neighbours", F.col("doc_id"))).alias("doc_id")
    )
    shingle_sets = stage_to_storage(
        _shingle_sets(
            semi_join_docs(texts, stage_to_storage(candidate_ids.distinct())),
            shingle_words,
        ).distinct()
    )
    components = _compute_components(
        stage_to_storage(
            jaccard.verify_pairs(_candidate_pairs(neighbours), shingle_sets, threshold)
        )
    )
    components = _resolve_dense_regions(components, neighbours, shingle_sets, threshold)

    digest_components = _with_component(representatives, components).select(
        "digest", "component"
    )
    component = F.coalesce("component", "doc_id")
    return match(
        signatures.drop("labels"), digest_components, ["digest"], "left"
    ).select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def remove_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Deduplicate ``docs`` to one unchanged row per component. Rows with a null id cannot be identified and are all kept."""
    assignments = near_duplicates(docs, shingle_words, similarity).where(
        "doc_id IS NOT NULL"
    )
    doc_status = assignments.groupBy("doc_id").agg(
        F.max("kept").alias("kept"), F.count("*").alias("copies")
    )
    duplicate_ids = stage_to_storage(doc_status.where("NOT kept OR copies > 1"))
    repeated_kept_ids = duplicate_ids.where("kept")
    if repeated_kept_ids.isEmpty():
        return anti_join_docs(docs, duplicate_ids)
    return anti_join_docs(docs, duplicate_ids).union(
        semi_join_docs(docs, repeated_kept_ids).dropDuplicates(["doc_id", "text"])
    )


def _compute_signatures(
    texts: DataFrame, shingle_words: int, forest: LshForest
) -> DataFrame:
    def compute_batch_signatures(batch: pa.RecordBatch) -> Columns:
        shingle_sets = TokenizedTexts.between_spaces(batch["text"]).shingle_sets(
            shingle_words
        )
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        labels = forest.labels(np.concatenate(shingle_sets), counts_to_offsets(sizes))
        return {
            "doc_id": batch["doc_id"],
            "n_shingles": sizes,
            "digest": [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets],
            "labels": to_binary_array(
                labels, np.arange(len(shingle_sets) + 1) * labels[0].size
            ),
        }

    return map_texts(
        texts,
        compute_batch_signatures,
        "doc_id long, n_shingles long, digest binary, labels binary",
    )


def _shingle_sets(texts: DataFrame, shingle_words: int) -> DataFrame:
    def compute_batch_shingles(batch: pa.RecordBatch) -> Columns:
        shingle_sets = TokenizedTexts.between_spaces(batch["text"]).shingle_sets(
            shingle_words
        )
        offsets = counts_to_offsets([len(shingles) for shingles in shingle_sets])
        return {
            "doc_id": batch["doc_id"],
            "shingles": to_list_array(
                np.concatenate(shingle_sets).view(np.int64), offsets
            ),
        }

    return map_texts(texts, compute_batch_shingles, "doc_id long, shingles array<long>")


def _candidate_pairs(neighbours: DataFrame) -> DataFrame:
    """Return all pairs from sparse regions and, from dense ones, each document's closest and lowest-id neighbour in any tree.

    Those two links already connect most of a dense region, and ``_resolve_dense_regions`` finds any they miss.
    """
    pairs = neighbours.select(
        "doc_id",
        "region",
        F.inline(F.arrays_zip("neighbours", "depths")).alias("other", "depth"),
    )
    pairs = pairs.withColumns(
        {"src": F.greatest("doc_id", "other"), "dst": F.least("doc_id", "other")}
    )
    best_neighbours = F.array(
        F.max(F.struct("depth", "dst"))["dst"], F.min("dst")
    ).alias("best")
    candidates = pairs.groupBy(
        "src", F.when(F.col("region").isNull(), F.col("dst"))
    ).agg(best_neighbours)
    return candidates.select("src", F.explode("best").alias("dst")).distinct()


def _resolve_dense_regions(
    components: DataFrame,
    neighbours: DataFrame,
    shingle_sets: DataFrame,
    threshold: JaccardThreshold,
) -> DataFrame:
    """Run an exact similarity search over the documents in dense regions that still span multiple components."""
    members = _with_component(
        neighbours.where("region IS NOT NULL").select("doc_id", "region"), components
    )
    split_regions = (
        members.groupBy("region")
        .agg((F.min("component") < F.max("component")).alias("divided"))
        .where("divided")
    )
    unresolved_ids = stage_to_storage(
        match(members, split_regions, ["region"], "semi").select("doc_id").distinct()
    )
    if unresolved_ids.isEmpty():
        return components
    prefix_index = stage_to_storage(
        jaccard.build_prefix_index(
            semi_join_docs(shingle_sets, unresolved_ids), threshold
        )
    )
    for find_pairs in (jaccard.pairs_with_hubs, jaccard.remaining_pairs):
        links = stage_to_storage(
            jaccard.verify_pairs(
                find_pairs(_with_component(prefix_index, components), threshold),
                shingle_sets,
                threshold,
            )
        )
        if not links.isEmpty():
            components = _compute_components(
                union_all([links, components.toDF("src", "dst")])
            )
    return components


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    return match(df, components, ["doc_id"], "left").withColumn(
        "component", F.coalesce("component", "doc_id")
    )


def _compute_components(links: DataFrame) -> DataFrame:
    """Return each linked ``doc_id`` with its ``component``. Partitions are first contracted to stars to save iterations."""
    n_partitions = max(1, math.ceil(links.count() / _LINKS_PER_TASK))
    star_edges = map_partitions(
        links.repartition(n_partitions), _contract_to_stars, "src long, dst long"
    )
    return stage_to_storage(
        connected_components(star_edges).toDF("doc_id", "component")
    )


def _contract_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    edge_batches = [
        np.stack([batch["src"].to_numpy(), batch["dst"].to_numpy()])
        for batch in batches
    ]
    nodes, edges = np.unique(
        np.hstack([np.empty((2, 0), np.int64), *edge_batches]), return_inverse=True
    )
    parents = np.arange(len(nodes))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(parents, edges.max(axis=0), edges.min(axis=0))
        while ((grandparents := parents[parents]) != parents).any():
            parents = grandparents
        edges = parents[edges]
    yield {"src": nodes, "dst": nodes[parents]}
