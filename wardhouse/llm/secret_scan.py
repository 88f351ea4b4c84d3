"""Detect secrets in text by matching known patterns and testing all other long tokens for randomness.

Uses column expressions only. Spans are zero-based code point offsets with an exclusive end.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardhouse.llm.randomness import filter_random_tokens, with_p_values
from wardhouse.operators.frames import match, union_all
from wardhouse.session import written


@dataclass(frozen=True)
class SecretPattern:
    """A regex whose capture ``group``, which must end the match, is a secret if at least ``min_length`` characters long.

    The span covers the group. With ``whole_match`` it also includes the matched prefix, such as ``token = "``.
    """

    kind: str
    pattern: str
    min_length: int = 1
    group: int = 0
    whole_match: bool = False

    def matches(self, text: Column) -> Column:
        """Return each leftmost, non-overlapping match's ``token``, span ``width`` and ``advance`` past the previous match."""
        full_matches, tokens = (
            F.regexp_extract_all(text, F.lit(self.pattern), group)
            for group in (0, self.group)
        )
        segments = F.arrays_zip(
            F.split(text, self.pattern).alias("gap"),
            full_matches.alias("found"),
            tokens.alias("token"),
        )
        return F.when(
            text.rlike(self.pattern),
            F.transform(
                F.filter(segments, lambda segment: segment["found"].isNotNull()),
                lambda segment: F.struct(
                    segment["token"].alias("token"),
                    F.length(segment["found" if self.whole_match else "token"]).alias(
                        "width"
                    ),
                    (F.length(segment["gap"]) + F.length(segment["found"])).alias(
                        "advance"
                    ),
                ),
            ),
        )


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        12,
        2,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{14,}"),
    SecretPattern("hex", "[0-9a-f]{16,}"),
)
RANDOM_KIND = "random"

_DOCUMENT_KEY_COLUMNS = ["doc_id", "text_hash"]
# Parts of a token that may be keys themselves: a segment between separators, and the suffix after leading words.
_SEGMENT_REGEX = "[^/_-]+"
_AFTER_WORD_PREFIX_REGEX = "^(?:(?:[A-Z]+|[A-Z]?[a-z]*)[0-9]*[/_-])++(.+)"


def find_secrets(
    docs: DataFrame,
    patterns: Sequence[SecretPattern] = SECRET_PATTERNS,
    min_length: int = 20,
    false_discovery: float = 0.01,
) -> DataFrame:
    """Return each row's ``doc_id`` and ``secrets`` (``kind``, ``start``, ``end``), sorted by start and then by pattern.

    Every match of ``patterns`` is a secret. A candidate of at least ``min_length`` characters is reported
    as ``RANDOM_KIND`` if it passes the randomness tests and is not contained in another secret.
    Candidates are runs of base64 characters, their segments between ``/``, ``_`` and ``-``, and their
    suffixes after leading words, so a prefix or a path does not hide a key. ``false_discovery`` bounds the
    fraction of real keys among the candidates rejected by the tests, across the whole table.

    Null or empty text has no secrets. Every row gets the secrets of its own text, including duplicate rows
    and rows with a null id. Empty input produces empty output, and other columns are not read.
    """
    candidate_pattern = SecretPattern(
        RANDOM_KIND, f"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{{{min_length},}}"
    )
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    spans = written(_find_pattern_spans(texts, [*patterns, candidate_pattern]))

    is_known = F.col("shape") < len(patterns)
    max_known_end = F.max(F.when(is_known, F.col("end"))).over(
        Window.partitionBy(*_DOCUMENT_KEY_COLUMNS).orderBy("start")
    )
    all_spans = union_all(
        [
            spans,
            _extract_sub_candidates(spans.where(~is_known), min_length).withColumn(
                "shape", F.lit(len(patterns))
            ),
        ]
    )
    candidates = all_spans.withColumn("known_until", max_known_end).where(
        "known_until IS NULL OR known_until < end"
    )
    scored = written(
        with_p_values(candidates).withColumn("length", F.length("token")).drop("token")
    )
    secrets = union_all(
        [
            spans.where(is_known).drop("token"),
            _drop_nested_spans(filter_random_tokens(scored, false_discovery)),
        ]
    )

    kind = F.lit([*(pattern.kind for pattern in patterns), RANDOM_KIND])[F.col("shape")]
    secret = F.struct(kind.alias("kind"), "start", "end").alias("secret")
    sorted_secrets = F.sort_array(F.collect_list(F.struct("start", "shape", secret)))[
        "secret"
    ]
    joined = match(
        texts.drop("text"),
        secrets.groupBy(*_DOCUMENT_KEY_COLUMNS).agg(sorted_secrets.alias("secrets")),
        _DOCUMENT_KEY_COLUMNS,
        "left",
    )
    return joined.select("doc_id", F.coalesce("secrets", F.array()).alias("secrets"))


def redact_secrets(text: Column, secrets: Column, mask: str = "[SECRET]") -> Column:
    """Replace each of the ``secrets`` in ``text`` with ``mask``. Overlapping secrets share a single mask."""

    def redact_next(acc: Column, secret: Column) -> Column:
        preceding_text = F.substring(
            text,
            (acc["done"] + 1).cast("int"),
            (secret["start"] - acc["done"]).cast("int"),
        )
        redacted_chunk = F.when(
            secret["start"] >= acc["done"], F.concat(preceding_text, F.lit(mask))
        ).otherwise("")
        offset = F.greatest(acc["done"], secret["end"])
        return F.struct(
            F.concat(acc["text"], redacted_chunk).alias("text"), offset.alias("done")
        )

    def append_remainder(acc: Column) -> Column:
        return F.concat(acc["text"], F.substr(text, (acc["done"] + 1).cast("int")))

    return F.aggregate(
        secrets,
        F.struct(F.lit("").alias("text"), F.lit(0).cast("long").alias("done")),
        redact_next,
        append_remainder,
    )


def _find_pattern_spans(
    texts: DataFrame, patterns: Sequence[SecretPattern]
) -> DataFrame:
    """Return each pattern's tokens and spans in ``text``, keyed by the other columns. Only matches are shuffled."""
    keys = texts.drop("text").columns
    matches_by_pattern = F.posexplode(
        F.array(*(pattern.matches(F.col("text")) for pattern in patterns))
    ).alias("shape", "matches")
    matches = (
        texts.select(*keys, matches_by_pattern)
        .select(*keys, "shape", F.posexplode("matches").alias("turn", "match"))
        .select(*keys, "shape", "turn", "match.*")
        .distinct()
    )
    with_offsets = matches.withColumn(
        "end", F.sum("advance").over(Window.partitionBy(*keys, "shape").orderBy("turn"))
    )
    valid_matches = with_offsets.where(
        F.length("token")
        >= F.lit([pattern.min_length for pattern in patterns])[F.col("shape")]
    )
    return valid_matches.select(
        *keys, "shape", (F.col("end") - F.col("width")).alias("start"), "end", "token"
    )


def _extract_sub_candidates(candidates: DataFrame, min_length: int) -> DataFrame:
    """Return the distinct sub-candidates of tokens that contain a separator, with document-relative offsets."""
    delimited_tokens = candidates.where(F.col("token").rlike("[/_-]")).selectExpr(
        *_DOCUMENT_KEY_COLUMNS, "start AS origin", "token AS text"
    )
    parts = _find_pattern_spans(
        delimited_tokens,
        [
            SecretPattern(RANDOM_KIND, _SEGMENT_REGEX, min_length),
            SecretPattern(RANDOM_KIND, _AFTER_WORD_PREFIX_REGEX, min_length, 1),
        ],
    )
    return parts.selectExpr(
        *_DOCUMENT_KEY_COLUMNS,
        "origin + start AS start",
        "origin + end AS end",
        "token",
    ).distinct()


def _drop_nested_spans(spans: DataFrame) -> DataFrame:
    """Drop spans contained in another span. Candidates can be nested but never partially overlap."""
    preceding_window = (
        Window.partitionBy(*_DOCUMENT_KEY_COLUMNS)
        .orderBy("start", F.desc("end"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return spans.withColumn("reached", F.max("end").over(preceding_window)).where(
        "reached IS NULL OR reached < end"
    )
