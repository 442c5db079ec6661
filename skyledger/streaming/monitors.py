"""Streaming jobs that maintain a daily data quality report and water-demand alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.clock import week_start
from skyledger.operators import layers, quality
from skyledger.operators.versions import CITY_DAY_KEYS, VERSION_COLUMNS, drop_null_days
from skyledger.operators.water import is_high_demand
from skyledger.plans.incremental import filter_new_payloads
from skyledger.schemas import TOTAL_ET0
from skyledger.session import checkpoint
from skyledger.sources.warehouse import BatchPosition, Warehouse
from skyledger.streaming.runner import StreamSource, run_stream

QUALITY_BY_DATE = "quality_by_date"
FAILING_PAYLOADS = "failing_payloads"
DEMAND_ALERTS = "demand_alerts"
# Payload IDs that each monitor has processed, used to deduplicate redelivered payloads.
TESTED_PAYLOADS = "tested_payloads"
ALERTED_PAYLOADS = "alerted_payloads"

_COUNT_COLUMNS = (
    "payloads",
    "empty_payloads",
    "hourly_rows",
    "null_times",
    "repeated_hours",
)


def monitor_quality(
    payloads: StreamSource, warehouse: Warehouse, interval: str | None = None
) -> DataFrame:
    """Count null and duplicate hours per ingestion date as payloads arrive, and return the report.

    Each payload that would block publishing is recorded once in ``failing_payloads``.
    """
    passes_checks = (F.col("null_times") == 0) & (F.col("repeated_hours") == 0)

    def process_batch(batch_df: DataFrame, batch: BatchPosition | None) -> None:
        report_table, failures_table, processed_table = tables = warehouse.snapshot(
            [QUALITY_BY_DATE, FAILING_PAYLOADS, TESTED_PAYLOADS]
        )
        if report_table.has(batch):
            return
        health_df = checkpoint(
            quality.compute_payload_health(
                filter_new_payloads(batch_df, processed_table)
            )
        )
        count_exprs = {
            "payloads": F.lit(1),
            "empty_payloads": (F.col("hourly_rows") == 0).cast("int"),
        }
        counts_df = health_df.withColumns(count_exprs).select(
            "ingestion_date", *_COUNT_COLUMNS
        )
        if report_table.exists:
            counts_df = counts_df.unionByName(report_table.read().drop("passed"))
        totals_df = counts_df.groupBy("ingestion_date").agg(
            *[F.sum(name).alias(name) for name in _COUNT_COLUMNS]
        )
        with warehouse.together(tables):
            failures_table.append(health_df.filter(~passes_checks), batch)
            processed_table.append(health_df.select("bronze_record_id"), batch)
            report_table.replace(totals_df.withColumn("passed", passes_checks), batch)

    run_stream(payloads, warehouse, "quality", process_batch, interval)
    return warehouse.read(QUALITY_BY_DATE)


def raise_demand_alerts(
    payloads: StreamSource, warehouse: Warehouse, interval: str | None = None
) -> DataFrame:
    """Maintain and return one alert per city and day with high water demand in any forecast version.

    An alert is ``active`` while the latest version shows high demand, and ``withdrawn`` otherwise.
    """

    def process_batch(batch_df: DataFrame, batch: BatchPosition | None) -> None:
        alerts_table = warehouse.table(DEMAND_ALERTS, partition_by="week")
        processed_table = warehouse.table(ALERTED_PAYLOADS)
        if alerts_table.has(batch):
            return
        new_payloads_df = filter_new_payloads(batch_df, processed_table)
        is_high = is_high_demand()
        version_states_df = drop_null_days(
            layers.build_daily_history(new_payloads_df, [TOTAL_ET0])
        ).select(
            *CITY_DAY_KEYS,
            week_start("day").alias("week"),
            F.when(is_high, F.struct(*VERSION_COLUMNS)).alias("first_high"),
            F.when(is_high, 1).otherwise(0).alias("high_versions"),
            F.when(is_high, F.col(TOTAL_ET0)).alias("peak_et0"),
            F.struct(*VERSION_COLUMNS, TOTAL_ET0).alias("latest"),
        )
        with warehouse.together([alerts_table, processed_table]):
            alerts_table.merge(
                _merge_alert_states(version_states_df), _merge_alert_states, batch
            )
            processed_table.append(
                new_payloads_df.select(F.col("id").alias("bronze_record_id")), batch
            )

    run_stream(payloads, warehouse, "demand_alerts", process_batch, interval)
    return read_demand_alerts(warehouse)


def _merge_alert_states(states: DataFrame) -> DataFrame:
    """Aggregate alert states into one row per city and day. The result is independent of merge order."""
    return states.groupBy(*CITY_DAY_KEYS, "week").agg(
        F.min("first_high").alias("first_high"),
        F.sum("high_versions").alias("high_versions"),
        F.max("peak_et0").alias("peak_et0"),
        F.max("latest").alias("latest"),
    )


def read_demand_alerts(warehouse: Warehouse) -> DataFrame:
    """Read the stored alerts with their current status.

    The underlying table also keeps state for days that never had high demand, so that a
    late-arriving high-demand version can be recognised as already withdrawn.
    """
    return (
        warehouse.read(DEMAND_ALERTS)
        .filter(F.col("high_versions") > 0)
        .withColumn(TOTAL_ET0, F.col("latest")[TOTAL_ET0])
        .select(
            *CITY_DAY_KEYS,
            F.col("first_high.bronze_record_id").alias("raised_by"),
            F.col("first_high.ingestion_time").alias("raised_at"),
            "high_versions",
            "peak_et0",
            F.col(TOTAL_ET0).alias("latest_et0"),
            F.when(is_high_demand(), "active").otherwise("withdrawn").alias("status"),
        )
    )
