"""Table maintenance queries: migration, backfill, incremental loads and archiving."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.clock import to_wall_clock
from skyledger.functions.display import DISPLAY_TIMEZONE
from skyledger.functions.payload import hour_count
from skyledger.operators import layers, quality
from skyledger.operators.versions import CITY_DAY_KEYS
from skyledger.plans import archive, incremental, legacy
from skyledger.queries import open_inputs
from skyledger.schemas import RAW
from skyledger.sources.warehouse import Warehouse

# Default cutoff for queries that replay the raw table as an initial load followed by an incremental load.
INCREMENTAL_LOAD_CUTOFF = datetime.datetime(2025, 3, 20, tzinfo=datetime.UTC)


def _split_at_cutoff(
    payloads: DataFrame, cutoff: datetime.datetime
) -> tuple[DataFrame, DataFrame]:
    return payloads.filter(F.col("created_at") < cutoff), payloads.filter(
        F.col("created_at") >= cutoff
    )


def legacy_timestamp_migration(spark: SparkSession, folder: str) -> DataFrame:
    """Migrate legacy timezone-naive UTC timestamps to timezone-aware ones, atomically per source database."""
    warehouse = Warehouse.scratch(spark, "migration")
    migrated_df = legacy.migrate_timestamps(
        open_inputs(spark, folder).legacy_payloads, warehouse
    )
    local_time = to_wall_clock("ingestion_time", DISPLAY_TIMEZONE).alias(
        "ingestion_local"
    )
    return migrated_df.select(
        "source_db", *migrated_df.drop("source_db").columns, local_time
    )


def payload_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine legacy payloads that would break the raw or hourly layer and return each row's validation result."""
    warehouse = Warehouse.scratch(spark, "quarantine")
    valid_df, quarantined_df = legacy.quarantine_payloads(
        open_inputs(spark, folder).legacy_payloads, warehouse
    )
    return (
        valid_df.withColumns(
            {"verdict": F.lit(quality.OK), "hours": hour_count("raw_json")}
        )
        .unionByName(quarantined_df, allowMissingColumns=True)
        .select("source_db", "id", "city", "verdict", "hours")
    )


def legacy_backfill_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill valid legacy payloads into a copy of the raw table and report payload and day counts per city."""
    inputs = open_inputs(spark, folder)
    warehouse = Warehouse.scratch(spark, "backfill")
    max_existing_id = warehouse.table(RAW).replace(inputs.payloads).highest("id")
    merged_df = legacy.backfill(inputs.legacy_payloads, warehouse)

    payload_counts_df = merged_df.groupBy("city").agg(
        F.count_if(F.col("id") <= max_existing_id).alias("payloads_before"),
        F.count_if(F.col("id") > max_existing_id).alias("payloads_added"),
    )
    day_counts_df = (
        layers.build_daily_history(merged_df, metrics=())
        .groupBy(*CITY_DAY_KEYS)
        .agg((F.min("bronze_record_id") <= max_existing_id).alias("was_there"))
        .groupBy("city")
        .agg(
            F.count(F.when(F.col("was_there"), F.col("day"))).alias("days_before"),
            F.count("day").alias("days_after"),
            F.min("day").alias("first_day"),
        )
    )
    return payload_counts_df.join(day_counts_df, "city", "left").fillna(
        0, ["days_before", "days_after"]
    )


def best_daily_upsert(
    spark: SparkSession,
    folder: str,
    cutoff: datetime.datetime = INCREMENTAL_LOAD_CUTOFF,
) -> DataFrame:
    """Load the latest daily weather up to ``cutoff``, upsert later payloads, and report the merge action per row."""
    warehouse = Warehouse.scratch(spark, "upsert")
    batches = _split_at_cutoff(open_inputs(spark, folder).payloads, cutoff)
    before_df, after_df = (
        incremental.upsert_best_daily(batch_df, warehouse) for batch_df in batches
    )
    previous_ids_df = before_df.select(
        *CITY_DAY_KEYS, F.col("bronze_record_id").alias("earlier_id")
    )
    action = (
        F.when(F.isnull("earlier_id"), "inserted")
        .when(F.col("earlier_id") == F.col("bronze_record_id"), "kept")
        .otherwise("updated")
    )
    return after_df.join(previous_ids_df, list(CITY_DAY_KEYS), "left").select(
        *after_df.columns, action.alias("action")
    )


def history_incremental_refresh(
    spark: SparkSession,
    folder: str,
    cutoff: datetime.datetime = INCREMENTAL_LOAD_CUTOFF,
) -> DataFrame:
    """Load the hourly history by day up to ``cutoff``, append later payloads, and flag days whose row count changed."""
    warehouse = Warehouse.scratch(spark, "history")
    batches = _split_at_cutoff(open_inputs(spark, folder).payloads, cutoff)
    before_df, after_df = (
        incremental.append_hours_by_day(batch_df, warehouse) for batch_df in batches
    )
    is_after = F.isnotnull("bronze_record_id")
    return (
        after_df.select("day", "bronze_record_id")
        .unionByName(before_df.select("day"), allowMissingColumns=True)
        .groupBy("day")
        .agg(
            F.count_if(~is_after).alias("rows_before"),
            F.count_if(is_after).alias("rows_after"),
            F.count_distinct("bronze_record_id").alias("payloads"),
        )
        .withColumn("changed", F.col("rows_before") != F.col("rows_after"))
    )


def superseded_payload_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Split the raw table into payloads that are still served and an archive of superseded payloads."""
    return archive.archive_superseded(
        open_inputs(spark, folder).payloads, Warehouse.scratch(spark, "archive")
    )
