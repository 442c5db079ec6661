"""End-to-end daily job: ingest, build models, run data quality checks, then publish."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger.plans.ingest import RunValidationResult, append_runs, validate_runs
from skyledger.plans.models import CheckReport, catch_up
from skyledger.plans.replica import Relations, publish_if_sound, size_of, sync_database
from skyledger.schemas import (
    DAILY_CURRENT,
    DAILY_HISTORY,
    HOURLY_CURRENT,
    HOURLY_HISTORY,
    RAW,
)
from skyledger.sources.database import SqlDatabase
from skyledger.sources.inputs import Inputs
from skyledger.sources.warehouse import Table, Warehouse

LOAD_LOG = "daily_loads"

_SIZE_COLUMNS = {
    RAW: "bronze_rows",
    HOURLY_HISTORY: "hourly_history_rows",
    HOURLY_CURRENT: "hourly_current_rows",
    DAILY_HISTORY: "daily_history_rows",
    DAILY_CURRENT: "daily_current_rows",
}
_LOG_SCHEMA = (
    "run_date date, runs_committed bigint, runs_failed bigint, "
    + "".join(f"{name} bigint, " for name in _SIZE_COLUMNS.values())
    + "failed_checks int, published boolean, replica_bronze_rows bigint"
)


def build_test_and_publish(
    warehouse: Warehouse,
    run_label: str,
    replica: Warehouse | None = None,
    database: SqlDatabase | None = None,
) -> tuple[Relations, CheckReport]:
    """Update and check the models after an ingest, and publish to the given targets only if all checks pass."""
    relations, high_water_mark = catch_up(warehouse)
    report = publish_if_sound(relations, warehouse, replica, run_label, high_water_mark)
    if database and report.passed:
        sync_database(relations, database)
    return relations, report


def run_daily_load(
    inputs: Inputs,
    warehouse: Warehouse,
    replica: Warehouse | None = None,
    database: SqlDatabase | None = None,
) -> DataFrame:
    """Load each pending run date, oldest first, and return the load log with one row per date.

    A failed run does not block other runs. A failed check leaves the replica unchanged but never rolls
    back the raw table. Each date's log row is written last and all earlier steps are idempotent, so an
    interrupted date is reprocessed on restart. Late-arriving runs or responses also trigger reprocessing;
    the log row then records the row counts at that time, including data from later dates.
    """
    runs = inputs.runs
    load_log = warehouse.table(LOAD_LOG, partition_by="run_date").create_if_absent(
        StructType.fromDDL(_LOG_SCHEMA)
    )
    validation = validate_runs(inputs.registries, runs, inputs.responses, warehouse)

    for run_date in _find_pending_dates(runs, validation, load_log):
        date_filter = F.col("run_date") == run_date
        append_runs(validation, warehouse, only=date_filter)
        relations, report = build_test_and_publish(
            warehouse, run_date.isoformat(), replica, database
        )

        failed_count = size_of(validation.failed.filter(date_filter))
        log_columns = {
            "run_date": F.lit(run_date),
            "runs_committed": F.col("runs") - failed_count,
            "runs_failed": failed_count,
            **{
                column: size_of(relations[name])
                for name, column in _SIZE_COLUMNS.items()
            },
            "failed_checks": F.lit(report.failed_checks),
            "published": F.lit(report.passed and bool(replica or database)),
            "replica_bronze_rows": F.zeroifnull(
                size_of(_read_published_payloads(replica))
            ),
        }
        log_entry = (
            runs.filter(date_filter)
            .agg(F.count("*").alias("runs"))
            .withColumns(log_columns)
            .drop("runs")
        )
        load_log.replace_partitions(log_entry, [run_date])
    return load_log.read()


def _read_published_payloads(replica: Warehouse | None) -> DataFrame | None:
    raw_table = replica.table(RAW) if replica else None
    return raw_table.read() if raw_table and raw_table.exists else None


def _find_pending_dates(
    runs: DataFrame, validation: RunValidationResult, load_log: Table
) -> list[datetime.date]:
    """Return dates whose run counts differ from the log, plus the latest date to pick up other jobs' appends."""
    run_outcomes = runs.join(
        validation.failed.select("run_id", "outcome"), "run_id", "left"
    )
    counts_df = run_outcomes.groupBy("run_date").agg(
        F.count_if(F.isnull("outcome")), F.count("outcome")
    )
    # Both DataFrames have one row per date, so they are safe to collect.
    current_counts = sorted(map(tuple, counts_df.collect()))
    logged_counts = set(
        map(
            tuple,
            load_log.read()
            .select("run_date", "runs_committed", "runs_failed")
            .collect(),
        )
    )
    return [
        row[0]
        for row in current_counts
        if row not in logged_counts or row == current_counts[-1]
    ]
