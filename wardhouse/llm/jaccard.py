"""Exact Jaccard verification of shingle sets, and an exact similarity join for pairs missed in dense regions.

The join uses the prefix and positional filters of Xiao, Wang, Lin and Yu (2008). Each set is sorted rarest
shingle first. The overlap of two sets cannot exceed the number of shingles remaining in either one at their first
shared shingle, which prunes nearly all pairs of documents that only share a template or boilerplate.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardhouse.operators.frames import match

_BLOCK_ROWS = 4096


@dataclass(frozen=True)
class JaccardThreshold:
    """A minimum similarity stored as a fraction, so that boundary cases are decided with exact integer arithmetic."""

    part: int
    whole: int

    @classmethod
    def of(cls, similarity: float) -> JaccardThreshold:
        if not 0 < similarity <= 1:
            raise ValueError(
                f"a similarity must be above 0 and at most 1, not {similarity}"
            )
        return cls(*Fraction(similarity).limit_denominator(10_000).as_integer_ratio())

    def is_reached(self, overlap, size, other_size):
        """Return whether sets with these sizes and overlap meet the threshold. Accepts scalars, arrays or columns."""
        return (self.part + self.whole) * overlap >= self.part * (size + other_size)

    def largest_other(self, overlap, size):
        """Return the largest set size that meets the threshold against a set of ``size`` with the given overlap."""
        return (self.part + self.whole) * overlap // self.part - size


def verify_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, threshold: JaccardThreshold
) -> DataFrame:
    """Return the ``src``-``dst`` pairs whose full ``shingles`` sets meet the threshold."""
    for side in ("src", "dst"):
        pairs = match(
            pairs,
            shingle_sets.select(
                F.col("doc_id").alias(side), F.col("shingles").alias(f"{side}_set")
            ),
            [side],
        )
    set_cols = F.array_intersect("src_set", "dst_set"), "src_set", "dst_set"
    return pairs.where(threshold.is_reached(*map(_set_size, set_cols))).select(
        "src", "dst"
    )


def build_prefix_index(
    shingle_sets: DataFrame, threshold: JaccardThreshold
) -> DataFrame:
    """Return a row for each ``shingle`` that could be the first one a ``doc_id`` shares with a similar set.

    ``size`` is the size of the full set, and ``left`` is the number of shingles remaining, including this one.
    """
    members = shingle_sets.select(
        "doc_id",
        _set_size("shingles").alias("size"),
        F.explode("shingles").alias("shingle"),
    )
    shared_shingles = members.groupBy("shingle").count().where("count > 1")
    rarest_first = F.sort_array(F.collect_list(F.struct("count", "shingle")))[
        "shingle"
    ].alias("shared")
    ordered = (
        match(members, shared_shingles, ["shingle"])
        .groupBy("doc_id", "size")
        .agg(rarest_first)
    )
    min_overlap = F.expr(
        f"({threshold.part} * size + {threshold.whole - 1}) div {threshold.whole}"
    )
    prefix = F.slice(
        "shared",
        1,
        F.greatest(F.lit(0), F.size("shared") - min_overlap + 1).cast("int"),
    )
    exploded = ordered.select(
        "doc_id",
        "size",
        _set_size("shared").alias("n"),
        F.posexplode(prefix).alias("at", "shingle"),
    )
    return exploded.select(
        "shingle", "doc_id", "size", (F.col("n") - F.col("at")).alias("left")
    )


def pairs_with_hubs(entries: DataFrame, threshold: JaccardThreshold) -> DataFrame:
    """Pair each prefix index entry, given with its ``component``, with its shingle's hub (the likeliest match)."""
    return _candidate_pairs(
        match(entries, _select_hubs(entries, threshold), ["shingle"]), threshold
    )


def remaining_pairs(entries: DataFrame, threshold: JaccardThreshold) -> DataFrame:
    """Return all cross-component pairs that pass the prefix and positional filters.

    Only entries outside their hub's component probe for matches, so members of an already connected cluster
    are never joined to each other. Entries of a frequent shingle are salted into blocks of bounded size.
    """
    with_hubs = match(entries, _select_hubs(entries, threshold), ["shingle"])
    is_outside = F.col("component") != F.col("other.component")
    probe_side = with_hubs.where(
        is_outside
        & threshold.is_reached(F.col("left"), F.col("size"), F.col("least_size"))
    )
    probe_side = probe_side.select(
        *entries.columns,
        F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"),
    )
    index_side = with_hubs.select(
        "shingle",
        F.pmod(F.xxhash64("doc_id"), "blocks").alias("block"),
        _entry_struct().alias("other"),
    )
    return _candidate_pairs(
        probe_side.join(index_side, ["shingle", "block"]), threshold
    )


def _set_size(members: Column | str) -> Column:
    return F.size(members).cast("long")


def _entry_struct() -> Column:
    return F.struct("doc_id", "size", "left", "component")


def _select_hubs(entries: DataFrame, threshold: JaccardThreshold) -> DataFrame:
    slack = (threshold.part + threshold.whole) * F.col("left") - threshold.part * F.col(
        "size"
    )
    return entries.groupBy("shingle").agg(
        F.max_by(_entry_struct(), F.struct(slack, "doc_id")).alias("other"),
        F.min("size").alias("least_size"),
        F.ceil(F.count("*") / _BLOCK_ROWS).alias("blocks"),
    )


def _candidate_pairs(joined: DataFrame, threshold: JaccardThreshold) -> DataFrame:
    is_candidate = threshold.is_reached(
        F.least("left", "other.left"), F.col("size"), F.col("other.size")
    )
    candidates = joined.where(
        (F.col("component") != F.col("other.component")) & is_candidate
    )
    id_cols = ("doc_id", "other.doc_id")
    return candidates.select(
        F.greatest(*id_cols).alias("src"), F.least(*id_cols).alias("dst")
    ).distinct()
