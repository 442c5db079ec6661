"""Streaming queries that run until all available input has been processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.clock import local_day
from skyledger.operators.lookup import label_cities
from skyledger.operators.versions import CITY_DAY_KEYS
from skyledger.plans import ingest
from skyledger.queries import open_inputs
from skyledger.schemas import DAILY_CURRENT, DAILY_HISTORY, DAILY_METRICS, RAW
from skyledger.sources.warehouse import Warehouse
from skyledger.streaming import forecasts, monitors, responses


def stream_history_append(spark: SparkSession, folder: str) -> DataFrame:
    """Stream payloads into the hourly and daily history, and return the daily rows with their hourly row counts."""
    payload_stream = open_inputs(spark, folder).stream(RAW)
    hourly_df, daily_df = forecasts.append_history(
        payload_stream, Warehouse.scratch(spark, "history")
    )
    hour_counts_df = hourly_df.groupBy(
        F.col("bronze_record_id").alias("id"), local_day().alias("date")
    ).count()
    join_condition = (F.col("id") == F.col("bronze_record_id")) & F.col(
        "date"
    ).eqNullSafe(F.col("day"))
    return daily_df.join(hour_counts_df, join_condition, "left").select(
        *daily_df.columns, F.zeroifnull("count").alias("hours")
    )


def stream_current_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain each city's latest usable hourly forecast as payloads arrive."""
    return forecasts.track_current_forecast(
        open_inputs(spark, folder).stream(RAW), Warehouse.scratch(spark, "current")
    )


def stream_best_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally update the latest daily weather table as payloads arrive."""
    inputs = open_inputs(spark, folder)
    latest_df = forecasts.track_best_daily(
        inputs.stream(RAW), Warehouse.scratch(spark, "best-daily")
    )
    return label_cities(
        latest_df.select(*CITY_DAY_KEYS, "bronze_record_id", *DAILY_METRICS),
        inputs.labels,
    )


def stream_run_commit(spark: SparkSession, folder: str) -> DataFrame:
    """Commit each run once all of its cities have a valid response, and summarise the committed runs."""
    inputs = open_inputs(spark, folder)
    warehouse = Warehouse.scratch(spark, "run-commit")
    committed_df = responses.commit_runs(
        inputs.stream("api_responses"), inputs, warehouse
    )
    run_stats_df = committed_df.groupBy("run_id", "ingestion_time").agg(
        F.count("*").alias("payloads"),
        F.sum(F.length("raw_json")).alias("payload_chars"),
    )
    return run_stats_df.join(warehouse.read(responses.FINALIZED_RUNS), "run_id").select(
        "run_id",
        "registry_id",
        "ingestion_time",
        "payloads",
        "payload_chars",
        "completed_at",
    )


def stream_answers_to_models(spark: SparkSession, folder: str) -> DataFrame:
    """Stream complete runs into the seeded raw table and downstream models, and return the current daily rows."""
    inputs = open_inputs(spark, folder)
    warehouse = Warehouse.scratch(spark, "answers")
    ingest.adopt(inputs.payloads, warehouse)
    raw_df = responses.commit_runs(
        inputs.stream("api_responses"), inputs, warehouse, with_models=True
    )

    lineage_df = raw_df.select(
        F.col("id").alias("bronze_record_id"), F.isnotnull("run_id").alias("streamed")
    )
    # A struct join key is null-safe, so rows with a null day still match.
    join_key = F.struct(*CITY_DAY_KEYS).alias("city_day")
    version_counts_df = (
        warehouse.read(DAILY_HISTORY)
        .groupBy(join_key)
        .agg(F.count("*").alias("versions"))
    )
    current_df = (
        warehouse.read(DAILY_CURRENT)
        .select("*", join_key)
        .join(version_counts_df, "city_day")
    )
    return current_df.join(lineage_df, "bronze_record_id").select(
        *CITY_DAY_KEYS, "ingestion_time", "streamed", *DAILY_METRICS, "versions"
    )


def stream_fetch_health(spark: SparkSession, folder: str) -> DataFrame:
    """Monitor the API's error rate and latency in 15-minute windows."""
    response_stream = open_inputs(spark, folder).stream("api_responses")
    return responses.monitor_service(
        response_stream, Warehouse.scratch(spark, "health")
    )


def stream_quality_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Check incoming payloads for null and duplicate hours, per ingestion date."""
    return monitors.monitor_quality(
        open_inputs(spark, folder).stream(RAW), Warehouse.scratch(spark, "quality")
    )


def stream_demand_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Emit one high water demand alert per city and day, and retract it if a newer forecast no longer qualifies."""
    payload_stream = open_inputs(spark, folder).stream(RAW)
    return monitors.raise_demand_alerts(
        payload_stream, Warehouse.scratch(spark, "alerts")
    )
