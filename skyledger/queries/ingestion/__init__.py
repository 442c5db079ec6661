"""Ingestion queries: validate city registries and load API responses into the raw table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.clock import local_day
from skyledger.functions.payload import hour_count
from skyledger.operators import registry, runs, versions
from skyledger.operators.versions import CITY_DAY_KEYS
from skyledger.plans import daily_load, fetch, ingest
from skyledger.queries import open_inputs
from skyledger.schemas import (
    DAILY_CURRENT,
    DAILY_HISTORY,
    DAILY_METRICS,
    HOURLY_HISTORY,
    RAW,
)
from skyledger.sources import landing
from skyledger.sources.service import RecordedService
from skyledger.sources.warehouse import Warehouse
from skyledger.streaming import responses


def registry_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Validate each city registry and its settings, reporting the reason for any rejection."""
    return registry.validate_registries(open_inputs(spark, folder).registries)


def location_registry(spark: SparkSession, folder: str) -> DataFrame:
    """List the cities of valid registries in order, and persist the rejection reasons for invalid registries."""
    return ingest.load_valid_locations(
        open_inputs(spark, folder).registries, Warehouse.scratch(spark, "locations")
    )


def forecast_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Build the API request for each registered city, always including the required series."""
    return registry.build_forecast_requests(open_inputs(spark, folder).registries)


def fetch_run_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each run can be committed, its first failure, and whether a retry recovered it."""
    inputs = open_inputs(spark, folder)
    locations_df = registry.check_registries(inputs.registries).locations
    outcomes_df = runs.compute_run_outcomes(
        runs.with_cities(inputs.runs, locations_df), inputs.responses
    )
    return runs.with_recovered_flag(outcomes_df).drop(
        "run_date", "attempt", "started_at"
    )


def bronze_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Append every complete run to an empty raw table and return that table."""
    inputs = open_inputs(spark, folder)
    return ingest.ingest(
        inputs.registries,
        inputs.runs,
        inputs.responses,
        Warehouse.scratch(spark, "ingest"),
    )


def daily_load_end_to_end(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest, transform, test and publish each run date sequentially, and report the result per date."""
    return daily_load.run_daily_load(
        open_inputs(spark, folder),
        Warehouse.scratch(spark, "daily-load"),
        Warehouse.scratch(spark, "replica"),
    )


def response_files_load(spark: SparkSession, folder: str) -> DataFrame:
    """Write API responses to a landing folder, load them back, and return each call's validation result."""
    warehouse = Warehouse.scratch(spark, "landing")
    landing_folder = warehouse.folder.url("landing")
    landing.save_responses(open_inputs(spark, folder).responses, landing_folder)
    accepted_df, quarantined_df = responses.load_landing_folder(
        landing_folder, warehouse
    )
    return (
        accepted_df.withColumn("verdict", F.lit(runs.ACCEPTED))
        .unionByName(quarantined_df, allowMissingColumns=True)
        .select(
            *runs.CALL_KEYS, "verdict", F.length("body").alias("body_chars"), "hours"
        )
    )


def live_forecast_fetch(spark: SparkSession, folder: str) -> DataFrame:
    """Fetch every registered city from the recorded API, retry failed runs once, ingest, and report on each run."""
    inputs = open_inputs(spark, folder)
    warehouse = Warehouse.scratch(spark, "fetch")
    service = RecordedService(inputs.recordings)
    outcomes_df = fetch.fetch_and_ingest(
        inputs.registries, service, warehouse, retry_delay_seconds=0
    )
    count_aggs = F.count("*").alias("payloads"), F.sum(hour_count("raw_json")).alias(
        "hours"
    )
    counts_df = warehouse.read(RAW).groupBy("run_id").agg(*count_aggs)
    return (
        outcomes_df.drop("run_date", "started_at")
        .join(counts_df, "run_id", "left")
        .fillna(0, ["payloads", "hours"])
    )
