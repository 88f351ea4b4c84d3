"""Build token shards from raw documents: quality filter, deduplicate, decontaminate, mix sources and tokenize.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus folder with the labels and
the benchmark. All but the last preserve the columns of ``docs``, whatever their names. Empty input gives empty output.

    spark-submit corpus_pipeline.py --input CORPUS --output FOLDER
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.llm.decontamination import remove_contaminated
from wardhouse.llm.near_duplicates import remove_near_duplicates
from wardhouse.llm.quality import filter_by_quality
from wardhouse.llm.queries import (
    EOS_TOKEN_ID,
    TRAINING_MIX,
    read,
    compute_shard_digests,
    read_training_labels,
)
from wardhouse.llm.tasks import low_footprint_settings, stage_to_storage
from wardhouse.llm.token_shards import TokenShards
from wardhouse.llm.tokenizing import Vocabulary
from wardhouse.session import build_session
from wardhouse.sources.editions import get_latest_edition, new_edition
from wardhouse.sources.folder import Folder

_INPUT_FILE = "input.txt"


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality classifier trained on the labelled documents.

    Null text is scored as empty text. Rows are scored independently, including duplicates and rows with a null id.
    """
    return filter_by_quality(docs, read_training_labels(spark, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each group of documents that share 80% of their five-word shingles.

    Null and empty texts never match and are kept, as are rows with a null id. Duplicate rows are kept once.
    """
    return remove_near_duplicates(docs, shingle_words=5, similarity=0.8)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain all or most of a benchmark item.

    Null and empty texts are kept. Rows are checked independently, including duplicates and rows with a null id.
    """
    return remove_contaminated(docs, read(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its word budget. Upsampled copies keep their ``doc_id``.

    Null and empty texts have no words and are dropped. Null is a separate source, and each duplicate row counts.
    """
    return TRAINING_MIX.apply(
        docs, {"n_chars": F.length} if "n_chars" in docs.columns else {}
    )


def write_token_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the shards, then read them back and return each document's position, length and checksum."""
    return compute_shard_digests(docs)


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
    ("token_shards", write_token_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet for the next to read."""
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stage_to_storage(stage(spark, docs, sf_dir))
    return docs


def build(sf_dir: str, output: Folder) -> TokenShards:
    """Like ``run``, but checkpoint each stage's documents or shards in a subfolder of ``output`` named after it.

    Completed stages are skipped, so an interrupted build resumes where it stopped.
    The input path is recorded in ``output``, and resuming with a different input raises ``ValueError``.
    """
    spark = output.spark
    input_path = Folder(output.spark, sf_dir).absolute()
    if not (output / _INPUT_FILE).exists():
        output.publish_text(_INPUT_FILE, input_path)
    if (recorded_path := output.read_text(_INPUT_FILE)) != input_path:
        raise ValueError(
            f"{output.path} holds a build of {recorded_path}; choose a new folder for {input_path}"
        )
    docs, (*text_stages, (last_name, _)) = read(spark, sf_dir, "documents"), STAGES
    for name, stage in text_stages:
        if not _is_complete(output / name):
            with new_edition(output / name) as edition, low_footprint_settings(spark):
                stage(spark, docs, sf_dir).write.parquet(edition.path)
        docs = spark.read.parquet(get_latest_edition(output / name).path)
    if not _is_complete(output / last_name):
        TokenShards.write(
            docs, output / last_name, Vocabulary.from_file(), EOS_TOKEN_ID
        )
    return TokenShards.open(output / last_name)


def _is_complete(stage_output: Folder) -> bool:
    return get_latest_edition(stage_output) != stage_output


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description="Clean, mix and encode a corpus.")
    parser.add_argument(
        "--input",
        required=True,
        help="folder with documents, labels and benchmark as Parquet",
    )
    parser.add_argument(
        "--output",
        required=True,
        help="a new folder, or that of a build to be continued",
    )
    given = parser.parse_args()
    build(given.input, Folder(build_session(), given.output))
