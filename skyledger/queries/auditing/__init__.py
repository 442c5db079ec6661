"""Data quality audits of stored data and forecast service responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import audits, layers, quality, versions
from skyledger.queries import open_inputs


def city_ingestion_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count each city's stored payloads and those that produced hourly data."""
    return audits.count_ingestions(open_inputs(spark, folder).payloads)


def duplicate_city_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate hours in each city's current forecast."""
    return quality.find_duplicate_hours(
        versions.hourly_current(open_inputs(spark, folder).payloads, measures=()),
        "city",
    )


def duplicate_run_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate hours within each payload."""
    hourly_df = layers.build_hourly_history(
        open_inputs(spark, folder).payloads, measures=()
    )
    return quality.find_duplicate_hours(hourly_df, "bronze_record_id")


def constraint_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Check each database dump against the raw layer's key, not-null and JSON constraints."""
    return quality.audit_constraints(
        open_inputs(spark, folder).legacy_payloads, per=["source_db"]
    )


def payload_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Track the series and units delivered each day, and how often a series was misaligned with the time axis."""
    return quality.detect_schema_drift(open_inputs(spark, folder).payloads)


def measure_quality_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile every city's measures for missing and physically implausible values."""
    return quality.profile_measures(
        layers.build_hourly_history(open_inputs(spark, folder).payloads)
    )


def ingestion_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find the date ranges in which no usable forecast was ingested for a city."""
    return audits.ingestion_gaps(open_inputs(spark, folder).payloads)


def redundant_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Find payloads that duplicate a forecast already stored for the same city."""
    return audits.redundant_payloads(open_inputs(spark, folder).payloads)
