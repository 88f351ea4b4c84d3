"""Linear models over categorical features, and the diagnosis features of a visit."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardhouse.functions.numbers import sum_columns
from wardhouse.schema import SEVERITIES, SEVERITY_TIERS
from wardhouse.session import checkpoint, create_scratch_folder
from wardhouse.sources.tables import Hospital

CONDITION_FEATURES = (
    "disease_code",
    "severity_tier",
    "severity",
    "worst_tier",
    "worst_severity",
)

MAX_CATEGORIES = 50_000

_SOLVER_PARAMS = {"weightCol": "examples", "maxIter": 300, "tol": 1e-6}


def build_condition_features(hospital: Hospital) -> DataFrame:
    """Return ``CONDITION_FEATURES`` per visit: its first known diagnosis and its highest tier and severity."""

    def max_rank(column: str, ordered_values: Sequence[str]) -> Column:
        return F.max(F.array_position(F.lit(list(ordered_values)), F.col(column)))

    return (
        hospital.diagnosis.join(hospital.disease, "disease_code")
        .groupBy("visit_id")
        .agg(
            F.min_by(
                F.struct("disease_code", "severity_tier", "severity"), "entry_id"
            ).alias("first"),
            max_rank("severity_tier", SEVERITY_TIERS).alias("worst_tier"),
            max_rank("severity", SEVERITIES).alias("worst_severity"),
        )
        .select("visit_id", "first.*", "worst_tier", "worst_severity")
    )


def _to_feature_tokens(feature_cols: Sequence[str]) -> Column:
    """Convert feature values to an array of tokens such as ``severity=Mild``. Null is its own category."""
    return F.array(
        *(
            F.concat_ws("=", F.lit(name), F.col(name).cast("string"))
            for name in feature_cols
        )
    )


def _fit_encoder(
    weighted_df: DataFrame, most_values: int
) -> Callable[[DataFrame], DataFrame]:
    """Fit an encoder from ``levels`` to a ``features`` vector of at most ``2 * most_values`` dimensions."""
    counts = (
        weighted_df.select(F.explode("levels").alias("level"), "examples")
        .groupBy("level")
        .agg(*sum_columns("examples"))
    )
    top_levels = [
        row.level
        for row in counts.orderBy(F.desc("examples"), "level").take(most_values + 1)
    ]
    levels, vocabulary = F.col("levels"), top_levels[:most_values]
    if len(top_levels) > most_values:
        buckets = F.transform(
            levels,
            lambda level: F.format_string(
                "#%d", F.pmod(F.xxhash64(level), F.lit(most_values))
            ),
        )
        levels, vocabulary = F.concat(levels, buckets), [
            *vocabulary,
            *(f"#{bucket}" for bucket in range(most_values)),
        ]
    # The solver amplifies rounding errors, so sort the vocabulary, like the training rows, for reproducibility.
    vectorizer = CountVectorizerModel.from_vocabulary(
        sorted(vocabulary), inputCol="levels", outputCol="features"
    )
    return lambda df: vectorizer.transform(df.withColumn("levels", levels))


def chance(examples: int) -> Estimator:
    """Create a logistic regression whose L2 penalty shrinks categories with fewer than a few hundred examples."""
    return LogisticRegression(
        regParam=10 / examples, standardization=False, **_SOLVER_PARAMS
    )


def amount(examples: int) -> Estimator:
    """Create a ridge regression with the same penalty as ``chance``.

    A continuous label is more informative than a binary one, so roughly ten examples outweigh the penalty.
    """
    return LinearRegression(
        solver="auto", regParam=10 / examples, standardization=False, **_SOLVER_PARAMS
    )


def fit_predict(
    train_df: DataFrame,
    score_df: DataFrame,
    feature_cols: Sequence[str],
    estimator_factory: Callable[[int], Estimator],
    most_values: int = MAX_CATEGORIES,
) -> DataFrame:
    """Fit a model on the ``label`` column of ``train_df`` and add its ``prediction`` to ``score_df``.

    ``estimator_factory`` is ``chance`` for a binary label and ``amount`` for any other numeric label.
    Identical examples are aggregated into weighted rows, so the fit scales with the number of feature
    combinations, which levels off as the data grows. If the training set is empty or has a single
    label value, the prediction is a constant.

    The ``most_values`` most frequent categories get their own coefficient, and a category unseen in training
    is treated as average. If there are more categories, e.g. from free text in a coded column, each is also
    hashed into one of ``most_values`` buckets. This uses every example while keeping the model size bounded.
    """
    weighted_df = checkpoint(
        train_df.groupBy(*feature_cols, "label")
        .agg(F.count("*").alias("examples"))
        .select(_to_feature_tokens(feature_cols).alias("levels"), "label", "examples")
        .repartition("levels")
        .sortWithinPartitions("levels", "label")
    )
    num_examples, min_label, max_label = weighted_df.agg(
        F.sum("examples"), F.min("label"), F.max("label")
    ).first()
    if min_label == max_label:
        return score_df.withColumn("prediction", F.lit(min_label or 0.0))

    encode = _fit_encoder(weighted_df, most_values)
    model = estimator_factory(num_examples).fit(encode(weighted_df))
    encoded = encode(score_df.withColumn("levels", _to_feature_tokens(feature_cols)))
    if not isinstance(model, LogisticRegressionModel):
        return model.transform(encoded)
    # Save and reload to drop the training summary, which references the session and is not always serializable.
    path = (create_scratch_folder(score_df.sparkSession) / "model").path
    model.save(path)
    scored = LogisticRegressionModel.load(path).transform(encoded)
    return scored.withColumn("prediction", vector_to_array("probability")[1])
