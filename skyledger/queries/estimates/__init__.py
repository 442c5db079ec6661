"""Queries for approximate aggregations, similarity search and ML models."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession

from skyledger.learning import analogs, anomalies, calibration, clusters, et0
from skyledger.operators import layers, sketches, versions
from skyledger.queries import open_inputs
from skyledger.schemas import AVG_TEMP, TEMPERATURE, TOTAL_RAIN

# Default train/test split: models are trained on days before this date and evaluated on the rest.
HOLDOUT_START_DATE = datetime.date(2025, 3, 22)


def measure_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate daily quantiles of each measure across all cities and versions."""
    return sketches.estimate_daily_quantiles(
        layers.build_hourly_history(open_inputs(spark, folder).payloads)
    )


def distinct_coverage_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the daily and cumulative counts of distinct city-hours ingested."""
    return sketches.estimate_distinct_coverage(
        layers.build_hourly_history(open_inputs(spark, folder).payloads, measures=())
    )


def analog_days_approx(spark: SparkSession, folder: str) -> DataFrame:
    """For each city's last forecast day, find the five earlier city-days with the most similar temperature profile."""
    hourly_df = versions.best_hourly(open_inputs(spark, folder).payloads, [TEMPERATURE])
    return analogs.find_analog_days(analogs.build_daily_profiles(hourly_df))


def et0_gap_model(
    spark: SparkSession, folder: str, test_from: datetime.date = HOLDOUT_START_DATE
) -> DataFrame:
    """Train an hourly ET0 model on temperature, humidity and rain, and impute missing ET0 values."""
    return et0.estimate_et0(
        versions.best_hourly(open_inputs(spark, folder).payloads), test_from
    )


def temperature_bias_correction(spark: SparkSession, folder: str) -> DataFrame:
    """Fit each city's temperature bias as a function of lead time and correct its current forecast."""
    return calibration.correct_temperature_bias(
        layers.build_daily_history(open_inputs(spark, folder).payloads, [AVG_TEMP])
    )


def rain_probability_model(
    spark: SparkSession, folder: str, test_from: datetime.date = HOLDOUT_START_DATE
) -> DataFrame:
    """Train on historical forecast versions to predict the probability of a wet day."""
    daily_df = layers.build_daily_history(
        open_inputs(spark, folder).payloads, [TOTAL_RAIN]
    )
    return calibration.predict_rain_probability(daily_df, test_from)


def city_weather_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster cities into four weather types by their typical temperature, rain, wind and ET0."""
    return clusters.cluster_cities(
        versions.best_daily(
            open_inputs(spark, folder).payloads, clusters.CLIMATE_METRICS
        )
    )


def payload_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each payload against its city's baseline to detect unit changes and spikes."""
    return anomalies.score_payloads(open_inputs(spark, folder).payloads)
