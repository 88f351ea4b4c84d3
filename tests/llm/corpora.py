"""Small synthetic corpora for tests. The words are random, and the malformed texts are intentional."""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Names that the operators use for their intermediate columns.
CONFLICTING_COLUMNS = (
    "size",
    "count",
    "score",
    "key",
    "digest",
    "place",
    "row",
    "cut",
    "chosen_id",
    "block",
    "token",
    "a.b",
)
CONFLICTING_COLUMNS += (
    "shard",
    "start",
    "content",
    "text_hash",
    "spans",
    "weight",
    "rank",
    "terms",
    "query",
)

_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "source": pa.string(),
        "lang": pa.string(),
    }
)


def random_words(seed: object, count: int) -> list[str]:
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices(ascii_lowercase + "éß", k=rng.randint(2, 9)))
        for _ in range(count)
    ]


def replace_words(
    words: list[str], positions: Iterable[int], seed: object = 0
) -> list[str]:
    """Return a copy of ``words`` with random replacements at the given positions."""
    replacements = dict(
        zip(positions, random_words(("edit", seed), len(words)), strict=False)
    )
    return [replacements.get(position, word) for position, word in enumerate(words)]


def edge_case_rows() -> list[tuple]:
    """Return rows with null, blank, very long and duplicate texts, plus extreme and null ids."""
    duplicate_row = (9005, " ".join(random_words("repeated", 80)))
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\x0b\x0c "),
        (-(2**63), " ".join(random_words("long", 120_000))),
        (2**63 - 1, "x" * 300_000),
        (9004, "\U0001d4b1\u00a0\u2003é\x00 ÀB\x1cC"),
        duplicate_row,
        duplicate_row,
        (None, " ".join(random_words("nameless", 70))),
    ]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text or word list, source, lang)`` rows, adding ``CONFLICTING_COLUMNS``."""
    records = (
        dict(zip(_SCHEMA.names, (doc_id, to_text(text), *rest), strict=False))
        for doc_id, text, *rest in rows
    )
    df = spark.createDataFrame(pa.Table.from_pylist(list(records), _SCHEMA))
    return df.withColumns({name: F.lit("clash") for name in CONFLICTING_COLUMNS})


def make_benchmark_df(spark: SparkSession, items: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from ``(item_id, text or word list)`` rows, adding columns with conflicting names."""
    return documents(spark, items).withColumns(
        {"item_id": F.col("doc_id"), "doc_id": F.lit("clash")}
    )


def to_text(text: str | list[str] | None) -> str | None:
    return " ".join(text) if isinstance(text, list) else text


def split_words(text: str | list[str] | None) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0d]+",
        (to_text(text) or "").translate(
            str.maketrans(ascii_uppercase, ascii_lowercase)
        ),
    )


def split_terms(text: str | list[str] | None) -> list[str]:
    return re.findall(r"[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", " ".join(split_words(text)))


def make_shingles(words: list[str], size: int) -> list[tuple[str, ...]]:
    return list(zip(*(words[offset:] for offset in range(size)), strict=False))


def sample(data_dir: str, table: str, *columns: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(
            f"{data_dir}/{table}.parquet", columns=list(columns)
        ).to_pylist()
    ]


def counted(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Return the rows as a multiset for order-insensitive comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
