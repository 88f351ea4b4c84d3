"""Segment patients by hospital usage."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardhouse.functions.hospital import stay_length
from wardhouse.functions.numbers import zero_if_null
from wardhouse.operators.frames import union_all
from wardhouse.session import checkpoint
from wardhouse.sources.tables import Hospital

USAGE_COLUMNS = ("visits", "stays", "bed_days")
_MOST_STARTS = 20


def compute_patient_usage(hospital: Hospital) -> DataFrame:
    """Count visits, stays and bed-days per known patient. Open and negative-length stays add no bed-days."""
    bed_days = F.greatest(stay_length(), F.lit(0)).alias("bed_days")
    usage_dfs = [
        hospital.patient.select("patient_id", F.lit(True).alias("known")),
        hospital.visit.select("patient_id", F.lit(1).alias("visits")),
        hospital.bed_allocation.select("patient_id", F.lit(1).alias("stays"), bed_days),
    ]
    totals = (zero_if_null(F.sum(name)).alias(name) for name in USAGE_COLUMNS)
    return (
        union_all(usage_dfs)
        .groupBy("patient_id")
        .agg(*totals, F.max("known").alias("known"))
        .where("known")
        .drop("known")
    )


def segment_patients(hospital: Hospital, num_segments: int = 5) -> DataFrame:
    """Return each patient's usage and ``segment``, numbered from 1 in ascending order of usage.

    K-means runs on log-transformed, standardized features. Patients with identical usage are aggregated
    into one weighted point, so each iteration processes only thousands of points regardless of patient count.
    """
    patients = checkpoint(compute_patient_usage(hospital))
    stats = (
        F.struct(F.avg(F.log1p(name)), F.stddev_pop(F.log1p(name)))
        for name in USAGE_COLUMNS
    )
    scaled = [
        (F.log1p(name) - mean) / stddev if stddev else F.lit(0.0)
        for name, (mean, stddev) in zip(
            USAGE_COLUMNS, patients.agg(*stats).first(), strict=True
        )
    ]
    features = array_to_vector(F.array(*scaled))
    points = checkpoint(patients.groupBy(*USAGE_COLUMNS).count()).withColumn(
        "features", features
    )
    num_clusters = min(num_segments, points.count())
    if num_clusters < 2:
        return patients.withColumn("segment", F.lit(1))

    model = _fit_kmeans(points, num_clusters)
    usage_scores = [centroid.sum() for centroid in model.clusterCenters()]
    clusters_by_usage = sorted(range(len(usage_scores)), key=usage_scores.__getitem__)
    segment = F.array_position(F.lit(clusters_by_usage), F.col("prediction")).cast(
        "int"
    )
    assigned = model.transform(patients.withColumn("features", features))
    return assigned.select(*patients.columns, segment.alias("segment"))


def _fit_kmeans(points: DataFrame, num_clusters: int) -> KMeansModel:
    """Fit k-means, retrying with a new seed in the rare case that a cluster is empty."""
    for attempt in range(_MOST_STARTS):
        kmeans = KMeans(
            k=num_clusters,
            weightCol="count",
            seed=attempt,
            initSteps=2 + attempt,
            maxIter=200,
        )
        model = kmeans.fit(points)
        if sum(size > 0 for size in model.summary.clusterSizes) == num_clusters:
            return model
    raise RuntimeError(
        f"k-means left one of {num_clusters} segments empty in each of {_MOST_STARTS} starts"
    )
