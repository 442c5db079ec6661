"""Queries for the hourly and daily models, and the latest version per city, city-day and city-hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import layers, versions
from skyledger.operators.lookup import label_cities
from skyledger.queries import open_inputs
from skyledger.schemas import (
    CHARTED_MEASURES,
    DAILY_CURRENT,
    DAILY_HISTORY,
    DAILY_METRICS,
    HOURLY_CURRENT,
    HOURLY_HISTORY,
)
from skyledger.sources.warehouse import Warehouse


def _read_model_table(model_df: DataFrame, name: str) -> DataFrame:
    model_df.createOrReplaceTempView(name)
    return model_df.sparkSession.table(name)


def silver_hourly_history(spark: SparkSession, folder: str) -> DataFrame:
    """Explode all payload versions into typed hourly rows. Registers a temp view of the same name."""
    return _read_model_table(
        layers.build_hourly_history(open_inputs(spark, folder).payloads), HOURLY_HISTORY
    )


def silver_hourly_current(spark: SparkSession, folder: str) -> DataFrame:
    """Return the hourly rows of each city's latest usable payload. Registers a temp view of the same name."""
    return _read_model_table(
        versions.hourly_current(open_inputs(spark, folder).payloads), HOURLY_CURRENT
    )


def gold_daily_history(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate each payload version into daily metrics. Registers a temp view of the same name."""
    return _read_model_table(
        layers.build_daily_history(open_inputs(spark, folder).payloads), DAILY_HISTORY
    )


def gold_daily_current(spark: SparkSession, folder: str) -> DataFrame:
    """Return the daily metrics of each city's latest usable payload. Registers a temp view of the same name."""
    return _read_model_table(
        versions.build_daily_current(open_inputs(spark, folder).payloads), DAILY_CURRENT
    )


def best_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest weather record for each city and day, including past days."""
    inputs = open_inputs(spark, folder)
    latest_df = versions.best_daily(inputs.payloads).select(
        *versions.CITY_DAY_KEYS, "bronze_record_id", *DAILY_METRICS
    )
    return label_cities(latest_df, inputs.labels)


def best_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest temperature, humidity, rain and ET0 for each city and hour."""
    inputs = open_inputs(spark, folder)
    latest_df = versions.best_hourly(inputs.payloads).select(
        *versions.CITY_HOUR_KEYS, "bronze_record_id", *CHARTED_MEASURES
    )
    return label_cities(latest_df, inputs.labels)


def ingestion_run_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Rank each city's usable versions from newest to oldest and flag the current one."""
    return versions.rank_versions(open_inputs(spark, folder).payloads)


def daily_version_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Write the validity interval of each daily version (SCD Type 2) to a table and return it."""
    intervals_df = versions.build_version_intervals(
        layers.build_daily_history(open_inputs(spark, folder).payloads)
    )
    return (
        Warehouse.scratch(spark, "intervals")
        .table("daily_version_intervals")
        .replace(intervals_df)
        .read()
    )
