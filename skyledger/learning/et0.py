"""Hourly ET0 imputation for payloads that were collected without it."""

from __future__ import annotations

import datetime
import math

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.clock import local_day
from skyledger.functions.columns import clamp
from skyledger.learning.linear import TRAIN, feature_vector, linear_score, split_by_day
from skyledger.operators.quality import PLAUSIBLE_RANGE
from skyledger.schemas import CHARTED_MEASURES, ET0, HUMIDITY, RAIN, TEMPERATURE
from skyledger.session import checkpoint

# Physical upper bound on hourly ET0. Higher labels are data errors and would dominate a least-squares fit.
MAX_HOURLY_ET0_MM = 3.0


def _weather_features() -> dict[str, Column]:
    """Build the weather features. Readings are clamped to their plausible range to keep estimates finite."""
    temperature = clamp(TEMPERATURE, *PLAUSIBLE_RANGE[TEMPERATURE])
    dryness = 1 - clamp(HUMIDITY, *PLAUSIBLE_RANGE[HUMIDITY]) / 100
    # Tetens' formula for the saturation vapour pressure in kPa.
    saturation_pressure = 0.6108 * F.exp(17.27 * temperature / (temperature + 237.3))
    return {
        "temperature": temperature,
        "dryness": dryness,
        "vapour_deficit": saturation_pressure * dryness,
        "raining": F.when(F.col(RAIN) > 0, 1.0).otherwise(0.0),
    }


def _time_of_day_features() -> dict[str, Column]:
    """Build the first two daily harmonics as a proxy for solar radiation, which these payloads also lack."""
    angle = F.hour("record_time") * (math.tau / 24)
    return {
        f"{trig_fn.__name__}_{order}": trig_fn(angle * order)
        for order in (1, 2)
        for trig_fn in (F.sin, F.cos)
    }


def estimate_et0(
    best_hourly_df: DataFrame,
    test_from: datetime.date,
    max_label_mm: float = MAX_HOURLY_ET0_MM,
) -> DataFrame:
    """Return ``split``, ``et0_actual`` and ``et0_estimate`` for each hour that has temperature and humidity.

    The model is a ridge regression on weather features, time-of-day features and their interactions, solved
    with the normal equations in one pass over the training rows. Estimates are null if there are no training
    rows. Labels are clamped between 0 and ``max_label_mm``, which may be infinite.
    """
    weather_features = _weather_features()
    harmonics = _time_of_day_features()
    base_features = weather_features | harmonics
    features = [
        *map(F.col, base_features),
        *[
            F.col(name) * F.col(harmonic)
            for name in weather_features
            for harmonic in harmonics
        ],
    ]
    valid_df = best_hourly_df.dropna(subset=[TEMPERATURE, HUMIDITY]).select(
        "city", "record_time", *CHARTED_MEASURES
    )
    features_df = checkpoint(valid_df).withColumns(
        base_features
        | {"split": split_by_day(local_day(), F.col(ET0), test_from, "fill")}
    )

    train_df = features_df.filter(F.col("split") == TRAIN)
    estimate = F.lit(None).cast("double")
    if not train_df.isEmpty():
        examples_df = train_df.select(
            feature_vector(features), clamp(ET0, 0.0, max_label_mm).alias("label")
        )
        model = LinearRegression(solver="normal", regParam=1e-4).fit(examples_df)
        estimate = F.greatest(
            linear_score(features, model.coefficients, model.intercept), F.lit(0.0)
        )
    return features_df.select(
        "city",
        "record_time",
        "split",
        F.col(ET0).alias("et0_actual"),
        estimate.alias("et0_estimate"),
    )
