"""Append fetched forecasts to the raw table. Each run is atomic: all of its cities are written, or none."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from skyledger.operators import registry
from skyledger.operators.joins import join_lookup, filter_by_ids
from skyledger.operators.ordering import with_row_number
from skyledger.operators.runs import (
    BAD_CONFIG,
    CALL_KEYS,
    COMMITTED,
    NO_RESPONSE,
    build_expected_calls,
    compute_run_outcomes,
    with_cities,
)
from skyledger.schemas import INGESTED_PAYLOADS, PAYLOAD_COLUMNS, RAW
from skyledger.session import checkpoint
from skyledger.sources.warehouse import BatchPosition, Table, Warehouse

FAILED_RUNS = "failed_runs"
STORED_RUNS = "stored_runs"
REJECTED_REGISTRIES = "refused_registries"

_ADOPTED = "adopted"
_log = logging.getLogger(__name__)


class IdConflictError(ValueError):
    """Raised when payloads cannot keep their original ids because raw table ids must increase monotonically."""


def get_or_create_raw_table(warehouse: Warehouse) -> Table:
    """Return the raw table, creating it with its comments if it does not exist."""
    comment = "One forecast per city and run, as the service sent it. Rows are only ever added."
    return warehouse.table(RAW).create_if_absent(INGESTED_PAYLOADS, comment)


def get_stored_runs_table(warehouse: Warehouse) -> Table:
    """Return the table of ingested run ids, which lets loads avoid scanning the raw table for them."""
    stored_runs_table = warehouse.table(STORED_RUNS)
    if (
        not stored_runs_table.exists
        and (raw_table := warehouse.table(RAW)).paths
        and "run_id" in raw_table.schema.names
    ):
        stored_runs_table.append(raw_table.read().select("run_id").dropna().distinct())
    return stored_runs_table


def adopt(payloads: DataFrame, warehouse: Warehouse) -> Table:
    """Bootstrap the raw table from existing payloads, preserving ids, JSON and timestamps, with a null ``run_id``.

    Later calls append only ids above the previous high-water mark. To avoid silently dropping payloads,
    raise ``IdConflictError`` if new ids appear below the mark or other jobs have since assigned ids above it.
    """
    raw_table = get_or_create_raw_table(warehouse).widen(INGESTED_PAYLOADS)
    high_water_mark = raw_table.position(_ADOPTED)
    is_new = F.lit(True) if high_water_mark is None else F.col("id") > high_water_mark

    def get_id_stats(df: DataFrame) -> Row:
        return df.agg(F.count_if(~is_new), F.max(F.when(is_new, F.col("id")))).first()

    source_old_count, source_max_new_id = get_id_stats(payloads)
    target_old_count, target_max_new_id = (
        get_id_stats(raw_table.read()) if raw_table.paths else (0, None)
    )
    if source_old_count > target_old_count or None not in (
        source_max_new_id,
        target_max_new_id,
    ):
        raise IdConflictError(
            f"{RAW} has moved on from the ids of some payloads. Import those with a backfill."
        )
    if source_max_new_id is None:
        return raw_table
    new_payloads = payloads.filter(is_new).select(
        *PAYLOAD_COLUMNS, F.lit(None).cast("long").alias("run_id")
    )
    return raw_table.append(
        new_payloads.to(INGESTED_PAYLOADS), BatchPosition(_ADOPTED, source_max_new_id)
    )


@dataclass(frozen=True)
class RunValidationResult:
    """Validation outcomes and responses for the runs that are not in the raw table yet."""

    outcomes: DataFrame
    responses: DataFrame

    @property
    def failed(self) -> DataFrame:
        return self.outcomes.filter(F.col("outcome") != COMMITTED)


def load_valid_locations(registries: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Return the cities of valid registries and write rejected registries, with reasons, to ``refused_registries``."""
    locations, rejected_df = registry.check_registries(registries)
    warehouse.table(REJECTED_REGISTRIES).replace(rejected_df)
    _log.info(
        "Refused registries are listed in %s.",
        warehouse.folder.url(REJECTED_REGISTRIES),
    )
    return locations


def validate_runs(
    registries: DataFrame, runs: DataFrame, responses: DataFrame, warehouse: Warehouse
) -> RunValidationResult:
    """Validate registries and responses, and write the ``refused_registries`` and ``failed_runs`` reports.

    A failed run is revalidated once its missing response or registry is available, however late. It keeps
    the city list it was first validated against, so removing a city from a registry cannot make it pass.
    """
    failed_runs_table = warehouse.table(FAILED_RUNS)
    locations = load_valid_locations(registries, warehouse)
    runs = filter_new_runs(runs, warehouse)
    if failed_runs_table.exists:
        failed_runs = filter_new_runs(failed_runs_table.read(), warehouse)
        reconfigured_runs = failed_runs.filter(F.col("outcome") == BAD_CONFIG).join(
            locations, "registry_id", "left_semi"
        )
        new_runs = runs.join(failed_runs, "run_id", "left_anti").unionByName(
            reconfigured_runs.select(*runs.columns)
        )
        response_keys = responses.filter(F.isnotnull("http_status")).select(
            "run_id", F.col("city").alias("failed_city")
        )
        resumed_runs = failed_runs.filter(F.col("outcome") == NO_RESPONSE).join(
            response_keys, response_keys.columns, "left_semi"
        )
        pending_runs = checkpoint(
            with_cities(new_runs, locations).unionByName(
                resumed_runs.select(*runs.columns, "cities")
            )
        )
        responses = filter_by_ids(responses, "run_id", pending_runs.select("run_id"))
        outcomes = compute_run_outcomes(pending_runs, responses).unionByName(
            failed_runs.join(pending_runs, "run_id", "left_anti")
        )
    else:
        outcomes = compute_run_outcomes(with_cities(runs, locations), responses)
    validation = RunValidationResult(checkpoint(outcomes), responses)
    failed_runs_table.replace(validation.failed)
    return validation


def filter_new_runs(runs: DataFrame, warehouse: Warehouse) -> DataFrame:
    stored_runs_table = get_stored_runs_table(warehouse)
    return (
        runs.join(stored_runs_table.read(), "run_id", "left_anti")
        if stored_runs_table.paths
        else runs
    )


def append_runs(
    validation: RunValidationResult, warehouse: Warehouse, only: Column | None = None
) -> Table:
    """Append the valid runs that are not stored yet in a single commit, optionally filtered by ``only``.

    Ids continue from the highest stored id, ordered by start time, run id and position in the registry.
    """
    valid_runs = validation.outcomes.filter(F.col("outcome") == COMMITTED).filter(
        F.lit(True) if only is None else only
    )
    raw_table = get_or_create_raw_table(warehouse)
    stored_runs_table = get_stored_runs_table(warehouse)
    with warehouse.together([raw_table, stored_runs_table]):
        write_runs(
            filter_new_runs(valid_runs, warehouse),
            validation.responses,
            raw_table,
            stored_runs_table,
        )
    return raw_table


def write_runs(
    runs: DataFrame,
    responses: DataFrame,
    raw_table: Table,
    stored_runs_table: Table,
    batch: BatchPosition | None = None,
) -> None:
    """Append the payloads of complete runs to the raw table, and their run ids to ``stored_runs``."""
    calls = build_expected_calls(runs.select("run_id", "started_at", "cities"))
    raw_table.widen(INGESTED_PAYLOADS).append(
        build_payloads(calls, responses, raw_table.highest("id")).to(INGESTED_PAYLOADS),
        batch,
    )
    stored_runs_table.append(runs.select("run_id"), batch)


def build_payloads(calls: DataFrame, responses: DataFrame, last_id: int) -> DataFrame:
    """Build one payload per call, with an id above ``last_id`` and the response body as ``raw_json``.

    Both ``ingestion_time`` and ``created_at`` are set to the run's start time. Ids are assigned before
    joining the responses, so the bodies are shuffled only once.
    """
    numbered_calls = with_row_number(
        calls, [], ["started_at", "run_id", "ordinal"], "serial"
    )
    response_bodies = responses.select(
        *CALL_KEYS, F.col("body").alias("raw_json"), "received_at"
    )
    metadata_columns = {
        "id": F.col("serial") + last_id,
        "ingestion_time": F.col("started_at"),
        "created_at": F.col("started_at"),
    }
    return (
        join_lookup(response_bodies, numbered_calls, CALL_KEYS)
        .dropDuplicates(list(CALL_KEYS))
        .withColumns(metadata_columns)
    )


def ingest(
    registries: DataFrame, runs: DataFrame, responses: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Ingest every valid run that is not stored yet, and return the raw table."""
    return append_runs(
        validate_runs(registries, runs, responses, warehouse), warehouse
    ).read()
