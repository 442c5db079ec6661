"""Fetch today's forecasts from the remote service."""

from __future__ import annotations

import datetime
import time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators import registry
from skyledger.operators.ordering import with_row_number
from skyledger.operators.runs import (
    BAD_CONFIG,
    COMMITTED,
    compute_run_outcomes,
    with_cities,
    with_recovered_flag,
)
from skyledger.plans.ingest import FAILED_RUNS, ingest, get_stored_runs_table
from skyledger.schemas import RUNS
from skyledger.session import checkpoint
from skyledger.sources.service import ForecastService, RecordedService
from skyledger.sources.warehouse import Warehouse

RUN_LOG = "fetch_runs"
RESPONSE_LOG = "api_responses"
RETRY_DELAY_SECONDS = 300.0


def fetch_and_ingest(
    registries: DataFrame,
    service: ForecastService | RecordedService,
    warehouse: Warehouse,
    retry_delay_seconds: float = RETRY_DELAY_SECONDS,
) -> DataFrame:
    """Start a run per registry, retry failures once, ingest the successful runs and return all outcomes.

    Runs and responses are logged in the warehouse before validation. Ingestion reads those logs,
    so it also picks up responses from an earlier call that was interrupted before ingesting them.
    """
    requests = checkpoint(registry.build_forecast_requests(registries))
    today = datetime.datetime.now(datetime.UTC).date()

    def run_attempt(attempt_number: int, registry_ids: DataFrame) -> DataFrame:
        run_log = warehouse.table(RUN_LOG)
        response_log = warehouse.table(RESPONSE_LOG)
        run_tables = (
            run_log,
            get_stored_runs_table(warehouse),
            warehouse.table(FAILED_RUNS),
        )
        metadata_columns = {
            "run_id": F.col("serial")
            + max(table.highest("run_id") for table in run_tables),
            "run_date": F.lit(today),
            "attempt": F.lit(attempt_number),
            "started_at": F.lit(datetime.datetime.now(datetime.UTC)),
        }
        runs = (
            with_row_number(
                registry_ids.select("registry_id"), [], ["registry_id"], "serial"
            )
            .withColumns(metadata_columns)
            .to(RUNS)
        )
        staged_runs = run_log.stage(runs)
        runs = run_log.append(staged_runs).read(staged_runs)
        staged_responses = response_log.stage(
            service.fetch(requests.join(runs, "registry_id"))
        )
        response_log.append(staged_responses)
        return checkpoint(
            compute_run_outcomes(
                with_cities(runs, requests), response_log.read(staged_responses)
            )
        )

    outcomes = run_attempt(1, registries)
    retryable_runs = outcomes.filter(~F.col("outcome").isin(COMMITTED, BAD_CONFIG))
    if not retryable_runs.isEmpty():
        time.sleep(retry_delay_seconds)
        outcomes = outcomes.union(run_attempt(2, retryable_runs))
    ingest(registries, warehouse.read(RUN_LOG), warehouse.read(RESPONSE_LOG), warehouse)
    return with_recovered_flag(outcomes)
