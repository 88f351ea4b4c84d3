"""Mix sources to target weights with exact word counts, using only column expressions.

Each source contributes as many full epochs as fit its word budget. To fill the remainder, its documents
are sorted by a seeded hash and sampled until their cumulative word count reaches the budget. The sort is
range-partitioned, so the cumulative sum is distributed across tasks however large a source is.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardhouse.functions.numbers import zero_if_null
from wardhouse.operators.frames import materialize_lookup, match
from wardhouse.operators.ordered import OrderedGroups, number_rows, sum_of
from wardhouse.session import written

WeightFunction = Callable[[DataFrame], DataFrame]

_WHITESPACE_CHARS = r"\x20\x09-\x0D"


def word_count(text: Column) -> Column:
    """Count the words delimited by ASCII whitespace, returning 0 for null."""
    return zero_if_null(F.regexp_count(text, F.lit(f"[^{_WHITESPACE_CHARS}]+"))).cast(
        "long"
    )


def first_words(text: Column, count: Column) -> Column:
    """Truncate the text after its first ``count`` words."""
    words = F.split(
        text,
        F.lit(f"(?<=[^{_WHITESPACE_CHARS}])(?=[{_WHITESPACE_CHARS}])"),
        (count + 1).cast("int"),
    )
    return F.array_join(F.slice(words, 1, count.cast("int")), "")


def weights_by_name(
    weights: Mapping[str | None, float], default: float = 0
) -> WeightFunction:
    """Return a weight function that looks up each source's weight by name."""

    def add_weights(sources: DataFrame) -> DataFrame:
        weight_cases = (
            F.when(F.col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        return sources.withColumn(
            "weight", F.coalesce(*weight_cases, F.lit(float(default)))
        )

    return add_weights


def round_robin_weights(weights: Sequence[float]) -> WeightFunction:
    """Return a weight function that assigns ``weights`` round-robin to sources in code point order, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        numbered = number_rows(sources, [F.asc_nulls_last("source")], "turn", start=0)
        return numbered.withColumn(
            "weight", F.lit(list(map(float, weights)))[F.col("turn") % len(weights)]
        ).drop("turn")

    return add_weights


@dataclass(frozen=True)
class SourceMixer:
    """Split a budget of ``total`` times the corpus word count by ``weights``, capping each source at ``most_epochs``.

    A capped source's shortfall is redistributed to the others by weight. A null source is treated as a separate
    source, and a null text has zero words. Duplicate rows and rows with a null id each count as a document.
    The mix is deterministic for a given input and ``seed``.
    """

    weights: WeightFunction
    total: float = 1.0
    most_epochs: int = 1
    seed: int = 0

    def plan(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` and ``source``.

        Sizes are in words. A source's ``taken`` values, including repeats, sum to its rounded ``target``.
        Empty input produces empty output. Only the ``doc_id``, ``text`` and ``source`` columns are read.
        """
        sampled_words = F.col("epochs") * F.col("size") + F.col("extra")
        return self._placed(docs).select(
            "doc_id",
            "size",
            "source_size",
            "target",
            sampled_words.alias("taken"),
            "source",
        )

    def apply(
        self,
        docs: DataFrame,
        derived_columns: Mapping[str, Callable[[Column], Column]] | None = None,
    ) -> DataFrame:
        """Return the mix: each row of ``docs`` as often as it is sampled, with at most one truncated text per source.

        ``derived_columns`` lists columns computed from the text, which are recomputed for truncated rows. Rows
        without words are dropped. Texts are not shuffled: each row only compares its sort key to its source's cutoff.
        """
        # Duplicate rows share a sort key. At the cutoff, the first one's ``left`` is the word count to take from them all.
        cutoff = F.max(
            F.when(F.col("extra") > 0, F.struct("place", "left", "size"))
        ).alias("cut")
        cutoffs = materialize_lookup(
            self._placed(docs).groupBy("source", "epochs").agg(cutoff)
        )
        non_blank_docs = docs.where(F.col("text").rlike(f"[^{_WHITESPACE_CHARS}]"))
        keyed_docs = non_blank_docs.select(
            F.struct("*").alias("row"), "source", self._place().alias("place")
        )
        rows = match(keyed_docs, cutoffs, ["source"])

        def repeat_row(count: Column) -> Column:
            return F.inline(F.array_repeat("row", count.cast("int")))

        full_rows = rows.select(
            repeat_row(
                F.col("epochs")
                + F.when(F.col("place") < F.col("cut.place"), 1).otherwise(0)
            )
        )
        cutoff_rows = written(
            rows.where("place = cut.place")
            .groupBy("source", "cut")
            .agg(F.first("row").alias("row"))
        )
        truncated_text = first_words(
            F.col("row.text"), F.col("cut.left") % F.col("cut.size")
        )
        truncated_struct = F.col("row").withField("text", truncated_text)
        for name, derive in (derived_columns or {}).items():
            truncated_struct = truncated_struct.withField(
                name, derive(truncated_text).cast(docs.schema[name].dataType)
            )
        truncated_rows = cutoff_rows.where("cut.left % cut.size > 0").select(
            F.inline(F.array(truncated_struct))
        )
        return full_rows.union(
            cutoff_rows.select(repeat_row(F.expr("cut.left div cut.size")))
        ).union(truncated_rows)

    def _place(self) -> Column:
        """Return a pseudorandom sort key that only identical documents share."""
        return F.struct(
            F.xxhash64(F.lit(self.seed), "doc_id", "text").alias("key"), "doc_id"
        )

    def _placed(self, docs: DataFrame) -> DataFrame:
        """Return each row with its source's full ``epochs`` and the ``extra`` words it contributes beyond them."""
        sizes = written(
            docs.select(
                "source",
                self._place().alias("place"),
                word_count(F.col("text")).alias("size"),
            )
        )
        sources = written(
            self.weights(
                sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
            )
        )
        budgets = sources.withColumn("target", self._target(sources))
        budgets = budgets.withColumn("budget", F.round("target").cast("long"))
        budgets = budgets.withColumn(
            "epochs", F.expr("budget div greatest(source_size, 1)")
        )
        ordered = OrderedGroups.of(
            sizes, ["source"], ["place.key", "place.doc_id"]
        ).before(earlier=sum_of(F.col("size")))
        remaining = (
            F.col("budget") - F.col("epochs") * F.col("source_size") - F.col("earlier")
        )
        return match(ordered.rows, materialize_lookup(budgets), ["source"]).withColumns(
            {
                "doc_id": F.col("place.doc_id"),
                "left": remaining,
                "extra": F.greatest(F.lit(0), F.least("size", remaining)),
            }
        )

    def _target(self, sources: DataFrame) -> Column:
        """Compute targets by water-filling: raise the words per unit weight until uncapped sources cover the shortfall."""
        capacity = F.col("source_size") * self.most_epochs
        weight = F.col("weight")
        level = 0.0
        while True:
            is_capped = capacity <= weight * level
            corpus_words, capped_words, uncapped_weight = sources.agg(
                F.sum("source_size"),
                zero_if_null(F.sum(F.when(is_capped, capacity))),
                F.sum(F.when(~is_capped, weight)),
            ).first()
            if (
                not uncapped_weight
                or (
                    next_level := (self.total * corpus_words - capped_words)
                    / uncapped_weight
                )
                <= level
            ):
                return F.least(capacity.cast("double"), weight * level)
            level = next_level
