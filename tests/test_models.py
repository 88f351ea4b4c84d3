"""Test that the models beat naive baselines on held-out data without label leakage."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, run_duckdb_sql
from tests.hospitals import SMALL_TABLES, make_hospital
from wardhouse.models import demand, factors, risk, segments
from wardhouse.models.queries import TRAINING_CUTOFF
from wardhouse.sources.tables import Hospital


@pytest.fixture(scope="module")
def hospital(spark, larger_sample_dir) -> Hospital:
    return Hospital.from_folder(spark, larger_sample_dir)


def roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_readmission_risk_beats_visit_type_baseline_and_is_calibrated(
    hospital, larger_sample_dir
):
    visits = run_duckdb_sql(
        f"""SELECT visit_id, avg((status = 'Readmitted')::INT) FILTER (greatest(visit_date, outcome_date) < '{TRAINING_CUTOFF}')
                                 OVER (PARTITION BY visit_type) AS guess
            FROM visit LEFT JOIN outcome USING (visit_id) QUALIFY visit_date >= '{TRAINING_CUTOFF}'""",
        larger_sample_dir,
    ).to_pandas()
    predictions = (
        risk.predict_readmission_risk(hospital, TRAINING_CUTOFF).toArrow().to_pandas()
    )
    assert sorted(predictions.visit_id) == sorted(visits.visit_id)
    assert predictions.risk.between(0, 1).all()

    labeled = predictions.merge(visits).dropna(subset="readmitted")
    labels = labeled.readmitted.astype(bool)
    baseline = labeled.guess.fillna(labels.mean())
    assert roc_auc(labeled.risk, labels) >= roc_auc(baseline, labels) + 0.02
    assert labeled.risk.mean() == pytest.approx(labels.mean(), abs=0.03)


def test_readmission_risk_ignores_outcomes_after_cutoff(hospital):
    modified_status = F.when(
        F.col("outcome_date") >= TRAINING_CUTOFF, "Readmitted"
    ).otherwise(F.col("status"))
    modified = hospital.replacing(
        outcome=hospital.outcome.withColumn("status", modified_status)
    )
    assert_same_rows(
        *(
            risk.predict_readmission_risk(tables, TRAINING_CUTOFF).drop("readmitted")
            for tables in (hospital, modified)
        )
    )


def test_length_of_stay_beats_median_baseline(hospital, larger_sample_dir):
    median, holdout_count = (
        run_duckdb_sql(
            f"""SELECT median(days) FILTER (discharge_date < '{TRAINING_CUTOFF}' AND days BETWEEN 0 AND 60),
                   count(*) FILTER (admit_date >= '{TRAINING_CUTOFF}')
            FROM (SELECT *, discharge_date - admit_date AS days FROM bed_allocation)""",
            larger_sample_dir,
        )
        .to_pandas()
        .iloc[0]
    )
    predictions = (
        risk.predict_length_of_stay(hospital, TRAINING_CUTOFF).toArrow().to_pandas()
    )
    assert len(predictions) == holdout_count and predictions.allocation_id.is_unique
    assert predictions.predicted_days.between(0, 60).all()
    valid = predictions[predictions.actual_days.between(0, 60)]
    mae = (valid.predicted_days - valid.actual_days).abs().mean()
    assert mae <= 0.92 * (valid.actual_days - median).abs().mean()


def test_length_of_stay_ignores_discharges_after_cutoff(hospital):
    masked_discharge_date = F.when(
        F.col("discharge_date") < TRAINING_CUTOFF, F.col("discharge_date")
    )
    modified = hospital.replacing(
        bed_allocation=hospital.bed_allocation.withColumn(
            "discharge_date", masked_discharge_date
        )
    )
    assert_same_rows(
        *(
            risk.predict_length_of_stay(tables, TRAINING_CUTOFF).drop("actual_days")
            for tables in (hospital, modified)
        )
    )


def test_forecast_beats_seasonal_naive_baseline_without_leakage(
    hospital, larger_sample_dir
):
    admissions_sql = (
        "SELECT ward_type, admit_date FROM bed_allocation JOIN ward USING (ward_id)"
    )
    daily_counts = (
        run_duckdb_sql(admissions_sql, larger_sample_dir).to_pandas().value_counts()
    )
    forecast_df = demand.forecast_admissions(hospital.ward, hospital.bed_allocation)
    result = forecast_df.toArrow().to_pandas()
    assert len(result) == 28 * result.ward_type.nunique()
    assert list(result.actual) == [
        daily_counts.get(key, 0)
        for key in zip(result.ward_type, result.day, strict=True)
    ]

    last_week = [day - pd.Timedelta(weeks=(day.day + 6) // 7) for day in result.day]
    baseline = np.array(
        [
            daily_counts.get(key, 0)
            for key in zip(result.ward_type, last_week, strict=True)
        ]
    )
    assert np.linalg.norm(result.forecast - result.actual) <= 0.95 * np.linalg.norm(
        baseline - result.actual
    )

    history_df = hospital.bed_allocation.where("admit_date < '2024-01-01'")
    assert_same_rows(
        demand.forecast_admissions(hospital.ward, history_df).drop("actual"),
        forecast_df.drop("actual"),
    )


def test_segments_are_compact_and_stable(hospital):
    result = segments.segment_patients(hospital).toArrow().to_pandas()
    log_usage = np.log1p(result[list(segments.USAGE_COLUMNS)])
    points = (log_usage - log_usage.mean()) / log_usage.std(ddof=0)
    centroids = points.groupby(result.segment).mean()
    distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assigned_distances = distances[np.arange(len(result)), result.segment - 1]
    assert len(result) == hospital.patient.count()
    assert (
        list(centroids.index) == [1, 2, 3, 4, 5]
        and centroids.sum(axis=1).is_monotonic_increasing
    )
    assert (assigned_distances == distances.min(axis=1)).mean() >= 0.97
    assert assigned_distances.sum() <= 0.25 * (points**2).to_numpy().sum()


@pytest.mark.parametrize("visits", [[0, 0], [0, 1, 1], [0] * 60 + [1, 30, 31, 32]])
def test_segment_count_matches_distinct_point_count(spark, visits):
    visit_patient_ids = [
        patient_id for patient_id, count in enumerate(visits) for _ in range(count)
    ]
    tables = {
        "patient": [
            (patient_id, "75+", "F", None, None) for patient_id in range(len(visits))
        ],
        "visit": [
            (visit_id, patient_id, 1, "2022-01-01", "OPD")
            for visit_id, patient_id in enumerate(visit_patient_ids)
        ],
    }
    actual = {
        (row.visits, row.segment)
        for row in segments.segment_patients(make_hospital(spark, tables)).collect()
    }
    assert actual == {
        (count, segment) for segment, count in enumerate(sorted(set(visits)), start=1)
    }


@pytest.mark.parametrize(
    "cutoff",
    [TRAINING_CUTOFF.replace(year=2021), TRAINING_CUTOFF.replace(year=2022, month=4)],
)
def test_models_predict_with_minimal_training_data(spark, cutoff):
    small_hospital = make_hospital(spark, SMALL_TABLES)
    risks = risk.predict_readmission_risk(small_hospital, cutoff).collect()
    stays = risk.predict_length_of_stay(small_hospital, cutoff).collect()
    assert risks and all(0 <= row.risk <= 1 for row in risks)
    assert stays and all(0 <= row.predicted_days <= 60 for row in stays)


def test_models_handle_dirty_data(spark, awkward_dir):
    dirty_hospital = Hospital.from_folder(spark, awkward_dir)
    assert all(
        0 <= row.risk <= 1
        for row in risk.predict_readmission_risk(
            dirty_hospital, TRAINING_CUTOFF
        ).collect()
    )
    assert all(
        0 <= row.predicted_days <= 60
        for row in risk.predict_length_of_stay(
            dirty_hospital, TRAINING_CUTOFF
        ).collect()
    )
    for stays_df in (
        dirty_hospital.bed_allocation,
        dirty_hospital.bed_allocation.limit(0),
    ):
        assert all(
            0 <= row.forecast < 10
            for row in demand.forecast_admissions(
                dirty_hospital.ward, stays_df
            ).collect()
        )


@pytest.mark.parametrize(("kind", "high"), [(factors.chance, 1), (factors.amount, 10)])
def test_learns_rarest_categories_of_high_cardinality_feature(spark, kind, high):
    values_df = spark.range(5200).selectExpr(
        "id AS value", f"double(id % 2 * {high}) AS label"
    )
    train_df = values_df.withColumn(
        "copy",
        F.explode(F.sequence(F.lit(1), F.when(F.col("value") < 2, 200).otherwise(250))),
    )
    max_error_df = factors.fit_predict(train_df, values_df, ["value"], kind).selectExpr(
        "max(abs(prediction - label))"
    )
    assert max_error_df.first()[0] < 0.15 * high


def test_categories_over_limit_share_coefficients_to_bound_model_size(spark):
    values_df = spark.range(400).selectExpr(
        "id AS value", "double(id % 2 * 10) AS label"
    )
    train_df = values_df.withColumn(
        "copy", F.explode(F.expr("sequence(1, if(value < 200, 900, 300))"))
    )
    predictions = factors.fit_predict(
        train_df, values_df, ["value"], factors.amount, most_values=200
    ).collect()
    errors = np.array(
        [
            abs(row.prediction - row.label)
            for row in sorted(predictions, key=lambda row: row.value)
        ]
    )
    assert {row.features.size for row in predictions} == {400}
    # Predicting the global mean would give an absolute error of 5.
    assert errors[:200].max() < 0.5 and errors[200:].mean() < 2.5


def test_kmeans_raises_when_clusters_remain_empty(spark, monkeypatch):
    monkeypatch.setattr(segments, "_MOST_STARTS", 2)
    identical_df = spark.range(3).select(
        F.lit(1).alias("count"), array_to_vector(F.array(F.lit(0.0))).alias("features")
    )
    with pytest.raises(RuntimeError, match="empty"):
        segments._fit_kmeans(identical_df, 2)
