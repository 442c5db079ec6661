"""Queries for forecast verification, water demand, time series alignment and regional weather."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import (
    layers,
    regional,
    timeline,
    verification,
    versions,
    water,
)
from skyledger.operators.neighbourhoods import (
    extract_city_positions,
    find_neighbourhoods,
)
from skyledger.queries import open_inputs
from skyledger.schemas import MAX_TEMP, RAIN, TEMPERATURE, TOTAL_RAIN


def extra_variable_series(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the hourly series that were requested but are not included in the models."""
    return timeline.extract_extra_series(open_inputs(spark, folder).payloads)


def hourly_utc_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """Align hourly data from cities in different time zones to UTC."""
    return timeline.align_to_utc(open_inputs(spark, folder).payloads)


def hourly_gap_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Build a continuous hourly temperature series per city, filling short gaps by linear interpolation."""
    return timeline.fill_gaps(
        versions.best_hourly(open_inputs(spark, folder).payloads, [TEMPERATURE])
    )


def forecast_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how much each forecast differs from the city's previous one over their overlapping hours."""
    return verification.forecast_revisions(open_inputs(spark, folder).payloads)


def lead_time_error(spark: SparkSession, folder: str) -> DataFrame:
    """Compute hourly forecast error by lead time."""
    return verification.lead_time_error(open_inputs(spark, folder).payloads)


def rain_forecast_skill(spark: SparkSession, folder: str) -> DataFrame:
    """Score how well earlier forecasts classified days as wet or dry, by lead time."""
    return verification.rain_forecast_skill(
        layers.build_daily_history(open_inputs(spark, folder).payloads, [TOTAL_RAIN])
    )


def forecast_spread(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the spread across all forecast versions for each city and day."""
    daily_df = layers.build_daily_history(
        open_inputs(spark, folder).payloads, [MAX_TEMP, TOTAL_RAIN]
    )
    return verification.forecast_spread(daily_df)


def latest_rules_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Show where the three definitions of "latest" give different rainfall for the same day."""
    return verification.compare_latest_rules(open_inputs(spark, folder).payloads)


def water_balance_rolling(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each city's daily, rolling seven-day and cumulative water balance (rain minus ET0)."""
    return water.compute_water_balance(
        versions.best_daily(open_inputs(spark, folder).payloads, water.WATER_METRICS)
    )


def high_demand_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Find each city's runs of consecutive days with high water demand."""
    return water.high_demand_spells(
        versions.best_daily(open_inputs(spark, folder).payloads, water.WATER_METRICS)
    )


def irrigation_schedule(spark: SparkSession, folder: str) -> DataFrame:
    """Compute irrigation dates and amounts from each city's running soil water deficit."""
    return water.irrigation_schedule(
        versions.best_daily(open_inputs(spark, folder).payloads, water.WATER_METRICS)
    )


def rain_events(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize each city's wet hours into rain events with total and peak precipitation."""
    return water.rain_events(
        versions.best_hourly(open_inputs(spark, folder).payloads, [RAIN])
    )


def neighbour_temperature_check(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each city's daily maximum temperature with the median of the cities within 50 km."""
    payloads = open_inputs(spark, folder).payloads
    neighbourhoods = find_neighbourhoods(extract_city_positions(payloads))
    return regional.compute_neighbour_deviation(
        versions.best_daily(payloads, [MAX_TEMP]), neighbourhoods
    )


def rain_systems(spark: SparkSession, folder: str) -> DataFrame:
    """Identify rain systems across neighbouring cities and consecutive days."""
    payloads = open_inputs(spark, folder).payloads
    neighbourhoods = find_neighbourhoods(extract_city_positions(payloads))
    return regional.rain_systems(
        versions.best_daily(payloads, [TOTAL_RAIN]), neighbourhoods
    )
