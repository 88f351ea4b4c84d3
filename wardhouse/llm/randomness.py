"""Statistical tests of whether strings are uniformly random over an encoding's alphabet. Uses column expressions only.

Randomly generated keys pass. Words, paths and identifiers have skewed symbol frequencies, long runs of
one character class, or ascending sequences, and fail at least one test.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardhouse.operators.frames import match


@dataclass(frozen=True)
class Encoding:
    """An alphabet split into character classes (``kinds``), with the regex (``shape``) used to detect it."""

    name: str
    shape: str
    kinds: tuple[str, ...]

    def described(self) -> Column:
        alphabet = "".join(self.kinds)
        class_probs = [len(char_class) / len(alphabet) for char_class in self.kinds]
        fields = {
            "name": self.name,
            "alphabet": alphabet,
            "kind_of": "".join(
                str(index) * len(char_class)
                for index, char_class in enumerate(self.kinds)
            ),
            "shares": class_probs,
            "two_alike": sum(prob**2 for prob in class_probs),
            "three_alike": sum(prob**3 for prob in class_probs),
        }
        return F.struct(*(F.lit(value).alias(name) for name, value in fields.items()))


# The first matching pattern is used. No encoding is letters-only, so a plain word is tested as base62 and fails.
ENCODINGS = (
    Encoding("decimal", "[0-9]+", (digits[:5], digits[5:])),
    Encoding("hex", "[0-9a-f]+", (digits, "abcdef")),
    Encoding("hex", "[0-9A-F]+", (digits, "ABCDEF")),
    Encoding(
        "base32",
        "(?=.*[2-7])[A-Z2-7]+",
        (ascii_uppercase[:13], ascii_uppercase[13:], "234567"),
    ),
    Encoding("base36", "(?=.*[0-9])[0-9a-z]+", (digits, ascii_lowercase)),
    Encoding("base36", "(?=.*[0-9])[0-9A-Z]+", (digits, ascii_uppercase)),
    Encoding("base62", "[0-9A-Za-z]+", (digits, ascii_uppercase, ascii_lowercase)),
    Encoding(
        "base64", "[A-Za-z0-9+/]+", (ascii_uppercase, ascii_lowercase, digits + "+/")
    ),
    Encoding(
        "base64url", "[A-Za-z0-9_-]+", (ascii_uppercase, ascii_lowercase, digits + "-_")
    ),
    Encoding(
        "base64 of both kinds",
        "[A-Za-z0-9+/_-]+",
        (ascii_uppercase, ascii_lowercase, digits + "+/-_"),
    ),
)
# Each test's z-score column, and whether the test is one- or two-tailed.
_TAILS_BY_TEST = {"symbols": 1, "kinds": 1, "runs": 2, "serial": 2}
P_VALUE_COLUMNS = tuple(f"p_{test}" for test in _TAILS_BY_TEST)

# Coefficients of the normal tail approximation in Abramowitz and Stegun, formula 26.2.17.
_TAIL_SCALE = 0.2316419
_TAIL_COEFFICIENTS = (0.319381530, -0.356563782, 1.781477937, -1.821255978, 1.330274429)
# P-values are rounded up to a log-scale grid, so each length bucket aggregates to a few hundred counts.
_STEPS_PER_DECADE, _DECADES = 20, 15


def with_p_values(df: DataFrame) -> DataFrame:
    """Add the ``encoding``, ``P_VALUE_COLUMNS`` and combined ``p_value`` for each ``token`` of four or more symbols.

    The tests are chi-squared on symbols and on character classes, a runs test on character classes, and the serial
    correlation of adjacent symbol values. They are not independent, so they are combined with a Bonferroni correction.
    """
    token = F.col("token")
    encoding = F.col("code")
    values = F.col("values")
    char_classes = F.col("kinds")
    n = F.length(token).cast("double")
    k = F.length(encoding["alphabet"]).cast("double")
    inferred_encoding = F.coalesce(
        *(
            F.when(token.rlike(rf"^{candidate.shape}\z"), candidate.described())
            for candidate in ENCODINGS
        )
    )
    decoded = (
        df.withColumn("code", inferred_encoding)
        .withColumn(
            "values",
            F.transform(
                F.split(token, ""),
                lambda symbol: F.instr(encoding["alphabet"], symbol) - 1,
            ),
        )
        .withColumn(
            "kinds",
            F.call_function(
                "translate", token, encoding["alphabet"], encoding["kind_of"]
            ),
        )
    )

    def chi_squared_term(text: Column, symbol: Column, prob: Column) -> Column:
        return (n - F.length(F.replace(text, symbol)) - n * prob) ** 2 / (n * prob)

    symbol_chi2 = _array_sum(
        F.transform(
            F.split(encoding["alphabet"], ""),
            lambda symbol: chi_squared_term(token, symbol, 1 / k),
        )
    )
    class_chi2 = _array_sum(
        F.transform(
            encoding["shares"],
            lambda prob, index: chi_squared_term(
                char_classes, index.cast("string"), prob
            ),
        )
    )

    same_class_pairs = F.regexp_count(char_classes, F.lit(r"(.)(?=\1)"))
    p_pair = encoding["two_alike"]
    p_triple = encoding["three_alike"]
    runs_z = (same_class_pairs - (n - 1) * p_pair) / F.sqrt(
        (n - 1) * p_pair * (1 - p_pair) + 2 * (n - 2) * (p_triple - p_pair**2)
    )

    mean, n_pairs = (k - 1) / 2, F.length(token) - 1
    adjacent_values = F.slice(values, 1, n_pairs), F.slice(values, 2, n_pairs)
    products = F.zip_with(
        *adjacent_values, lambda left, right: (left - mean) * (right - mean)
    )
    serial_z = _array_sum(products) / F.sqrt(n - 1) / ((k**2 - 1) / 12)

    z_scores_df = decoded.select(
        *df.columns,
        encoding["name"].alias("encoding"),
        _chi_squared_to_z_score(symbol_chi2, k - 1).alias("symbols"),
        _chi_squared_to_z_score(class_chi2, F.size(encoding["shares"]) - 1).alias(
            "kinds"
        ),
        F.abs(runs_z).alias("runs"),
        F.abs(serial_z).alias("serial"),
    )
    p_value_exprs = {
        f"p_{test}": n_tails * _normal_survival(F.col(test))
        for test, n_tails in _TAILS_BY_TEST.items()
    }
    p_values_df = z_scores_df.withColumns(p_value_exprs).drop(*_TAILS_BY_TEST)
    return p_values_df.withColumn(
        "p_value", F.least(F.lit(1.0), len(P_VALUE_COLUMNS) * F.least(*P_VALUE_COLUMNS))
    )


def filter_random_tokens(
    p_values_df: DataFrame, false_discovery_rate: float
) -> DataFrame:
    """Keep the rows not rejected as non-random by the Benjamini-Hochberg procedure. Requires ``length`` and ``p_value``.

    A discovery is a string rejected as non-random. Within each power-of-two length bucket, the expected
    fraction of discoveries that are actually random is at most ``false_discovery_rate``.
    Buckets are tested separately because the tests have far less power on short strings than on long ones.
    """
    neg_log_p = -F.log10(F.greatest("p_value", F.lit(10.0**-_DECADES)))
    binned = p_values_df.withColumns(
        {
            "band": F.floor(F.log2("length")),
            "step": F.floor(_STEPS_PER_DECADE * neg_log_p),
        }
    )
    bucket_window = Window.partitionBy("band")
    cumulative_fraction = F.sum("count").over(
        bucket_window.orderBy(F.desc("step"))
    ) / F.sum("count").over(bucket_window)
    is_discovery = (
        F.pow(10, -F.col("step") / _STEPS_PER_DECADE)
        <= false_discovery_rate * cumulative_fraction
    )
    histogram = (
        binned.groupBy("band", "step").count().withColumn("is_discovery", is_discovery)
    )
    # Safe to broadcast: lengths fit in 31 bits, so there are at most 31 buckets.
    cutoffs = F.broadcast(
        histogram.where("is_discovery").groupBy("band").agg(F.min("step").alias("cut"))
    )
    return (
        match(binned, cutoffs, ["band"], "left")
        .where("cut IS NULL OR step < cut")
        .select(*p_values_df.columns)
    )


def _array_sum(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0.0), lambda acc, x: acc + x)


def _chi_squared_to_z_score(chi_squared: Column, dof: Column) -> Column:
    """Convert a chi-squared statistic to a z-score using the Wilson-Hilferty cube-root approximation."""
    variance = 2 / (9 * dof)
    return (F.cbrt(chi_squared / dof) - 1 + variance) / F.sqrt(variance)


def _normal_survival(z_score: Column) -> Column:
    """Return the probability that a standard normal variable exceeds ``z_score``."""
    t = 1 / (1 + _TAIL_SCALE * F.abs(z_score))
    series = reduce(
        lambda acc, coefficient: (acc + coefficient) * t,
        reversed(_TAIL_COEFFICIENTS),
        F.lit(0.0),
    )
    tail = series * F.exp(-(z_score**2) / 2) / math.sqrt(2 * math.pi)
    return F.when(z_score >= 0, tail).otherwise(1 - tail)
