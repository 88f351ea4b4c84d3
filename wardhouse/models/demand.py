"""A forecast of daily admissions per ward type."""

from __future__ import annotations

import math
from datetime import timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardhouse.functions.dates import DEFAULT_CALENDAR, Period, explode_dates
from wardhouse.operators.frames import union_all
from wardhouse.session import checkpoint

_DAYS_PER_YEAR = 365.25
# Length of the trailing window used to estimate each ward type's current level.
_LEVEL_WINDOW_DAYS = 182


def _calendar_features(history: Period) -> Column:
    """Build a feature vector with a linear trend, two annual harmonics and one-hot encoded weekdays."""
    years = F.datediff("day", F.lit(history.end)) / _DAYS_PER_YEAR
    fourier_terms = (
        trig_fn(years * (2 * math.pi * harmonic))
        for harmonic in (1, 2)
        for trig_fn in (F.sin, F.cos)
    )
    weekday_dummies = (
        (F.weekday("day") == weekday).cast("double") for weekday in range(6)
    )
    return array_to_vector(F.array(years, *fourier_terms, *weekday_dummies))


def forecast_admissions(
    wards: DataFrame,
    stays: DataFrame,
    history: Period = DEFAULT_CALENDAR,
    horizon_days: int = 28,
) -> DataFrame:
    """Return forecast and actual daily admissions per ward type for the ``horizon_days`` after ``history``.

    A single model of trend, seasonality and weekday effects is fitted to network-wide totals, which are
    the least noisy, and then scaled to each ward type's recent level.
    """
    full_period = Period(history.start, history.end + timedelta(days=horizon_days))
    admissions = (
        stays.where(full_period.covers("admit_date"))
        .join(wards, "ward_id")
        .withColumn("day", F.col("admit_date"))
    )
    date_spine = (
        wards.select("ward_type")
        .distinct()
        .withColumn("day", explode_dates(full_period))
    )
    daily_counts = checkpoint(
        union_all([admissions, date_spine])
        .groupBy("ward_type", "day")
        .agg(F.count("allocation_id").alias("actual"))
    )
    if daily_counts.isEmpty():
        return daily_counts.select(
            "ward_type", "day", F.lit(0.0).alias("forecast"), "actual"
        )

    training_df = (
        daily_counts.where(history.covers("day"))
        .groupBy("day")
        .agg(F.log(F.sum("actual") + 0.5).alias("label"))
    )
    model = LinearRegression(solver="normal").fit(
        training_df.withColumn("features", _calendar_features(history))
    )
    predictions = model.transform(
        daily_counts.withColumn("features", _calendar_features(history))
    )

    is_recent = Period(
        history.end - timedelta(days=_LEVEL_WINDOW_DAYS - 1), history.end
    ).covers("day")
    ward_type_window = Window.partitionBy("ward_type")
    network_forecast = F.exp("prediction")
    scale_factor = F.sum(F.when(is_recent, F.col("actual"))).over(
        ward_type_window
    ) / F.sum(F.when(is_recent, network_forecast)).over(ward_type_window)
    forecasts = predictions.select(
        "ward_type",
        "day",
        (scale_factor * network_forecast).alias("forecast"),
        "actual",
    )
    return forecasts.where(F.col("day") > history.end)
