"""High-level queries over a corpus directory with ``documents``, ``labels``, ``benchmark`` and ``pages`` tables."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.llm import (
    decontamination,
    passages,
    quality,
    repeated_bytes,
    secret_scan,
)
from wardhouse.llm.exact_duplicates import find_exact_duplicates
from wardhouse.llm.importance import ImportanceResampler
from wardhouse.llm.lexical_search import SearchIndex
from wardhouse.llm.mixing import SourceMixer, round_robin_weights
from wardhouse.llm.near_duplicates import near_duplicates
from wardhouse.llm.token_counts import TokenTotals
from wardhouse.llm.token_shards import TokenShards
from wardhouse.llm.tokenizing import Vocabulary
from wardhouse.llm.urls import ALLOW, BLOCK, BlockList, UrlRule, classify_urls
from wardhouse.session import create_scratch_folder

EOS_TOKEN_ID = 2
TRAINING_MIX = SourceMixer(round_robin_weights([3, 1, 2]), total=1.5, most_epochs=2)
URL_RULES = (
    UrlRule(BLOCK, "net"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def is_held_out() -> Column:
    """Return a predicate for the 20% of documents held out to evaluate the classifier."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read(spark, data_dir, "labels").where(~is_held_out())


def compute_shard_digests(docs: DataFrame) -> DataFrame:
    """Write documents as token shards and read back each one's offset, token count and token id checksum."""
    shards = TokenShards.write(
        docs,
        create_scratch_folder(docs.sparkSession),
        Vocabulary.from_file(),
        EOS_TOKEN_ID,
    )
    return shards.documents().select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and predicted label, training without the held-out labels."""
    scores = quality.score_documents(
        read(spark, data_dir, "documents"), read_training_labels(spark, data_dir)
    )
    predicted = (F.col("score") >= quality.SCORE_THRESHOLD).cast("int")
    return scores.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, at 85% similarity of three-word shingles."""
    return near_duplicates(
        read(spark, data_dir, "documents"), shingle_words=3, similarity=0.85
    )


def token_rollups(
    spark: SparkSession, data_dir: str, change_feed: DataFrame | None = None
) -> DataFrame:
    """Token totals by source and language after a feed of counted changes, by default the table ``count_changes``."""
    totals = TokenTotals(create_scratch_folder(spark))
    totals.follow(
        read(spark, data_dir, "count_changes") if change_feed is None else change_feed
    )
    return totals.rollups()


def url_verdicts(
    spark: SparkSession, data_dir: str, blocked_urls: DataFrame | None = None
) -> DataFrame:
    """Classify each page using ``URL_RULES`` and a URL block list (default: the ``blocked_urls`` table)."""
    block_list = BlockList.of(
        read(spark, data_dir, "blocked_urls") if blocked_urls is None else blocked_urls
    )
    return classify_urls(read(spark, data_dir, "pages"), block_list, URL_RULES)


def token_shard_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's offset, token count and checksum, read back from newly written token shards."""
    return compute_shard_digests(read(spark, data_dir, "documents"))


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, marking the largest id in each group as kept."""
    groups = find_exact_duplicates(read(spark, data_dir, "documents"))
    return groups.select(
        "doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256")
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that also occur in an earlier document.

    ``shares_passage`` is also true for the earlier document, which keeps its copy of the passage.
    """
    docs = read(spark, data_dir, "documents")
    return passages.remove_passages(
        docs, passages.find_repeated_passages(docs)
    ).selectExpr(
        "doc_id",
        "removed_words > 0 AS has_repeats",
        "removed_words > 0 OR is_source AS shares_passage",
        "removed_words",
        "passages",
        "text",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words taken from each document for a training mix 1.5 times the corpus size."""
    return TRAINING_MIX.plan(read(spark, data_dir, "documents"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with the benchmark items it contains."""
    return decontamination.summarize_contamination(
        read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark")
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and digest of secrets matching known patterns, plus the spans of all secrets.

    A pattern's span covers the whole match, so the span of an assignment starts at the variable name.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        return F.array_join(
            F.transform(
                secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    patterns = [
        replace(pattern, whole_match=True) for pattern in secret_scan.SECRET_PATTERNS
    ]
    kinds = [pattern.kind for pattern in patterns]
    return secret_scan.find_secrets(
        read(spark, data_dir, "documents"), patterns
    ).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def deduplicated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings that occur in an earlier document; return removal counts and a digest of the remainder."""
    docs = read(spark, data_dir, "documents")
    return repeated_bytes.remove_spans(
        docs, repeated_bytes.find_repeated_spans(docs)
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def importance_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight relative to the benchmark, and its rank if it is in the 5% sample."""
    sampled = ImportanceResampler().draw(
        read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark")
    )
    return sampled.drop("n_words")


def ranked_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten documents for each benchmark item, ranked by BM25."""
    index = SearchIndex.build(
        read(spark, data_dir, "documents"), create_scratch_folder(spark)
    )
    return index.search(read(spark, data_dir, "benchmark"))
