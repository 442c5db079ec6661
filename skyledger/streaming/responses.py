"""Streaming jobs over the service's API responses, which may arrive out of order or more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.clock import utc_date
from skyledger.functions.payload import digest, hour_count
from skyledger.operators import registry
from skyledger.operators.joins import IdSet, join_lookup, filter_by_ids
from skyledger.operators.runs import (
    ACCEPTED,
    CALL_KEYS,
    build_expected_calls,
    compute_fetch_health,
    response_validation_status,
    with_cities,
)
from skyledger.plans.ingest import (
    get_or_create_raw_table,
    write_runs,
    get_stored_runs_table,
)
from skyledger.plans.models import catch_up
from skyledger.schemas import RAW, RESPONSES
from skyledger.session import checkpoint
from skyledger.sources import landing
from skyledger.sources.inputs import Inputs
from skyledger.sources.warehouse import (
    BatchPosition,
    Warehouse,
    collect_partition_values,
)
from skyledger.streaming.runner import run_stream

PENDING_RESPONSES = "waiting_answers"
FINALIZED_RUNS = "settled_runs"
SERVICE_CALLS = "service_calls"
SERVICE_HEALTH = "service_health"
ACCEPTED_RESPONSES = "accepted_answers"
QUARANTINED_RESPONSES = "quarantined_answers"
LOADED_RESPONSES = "loaded_answers"


def commit_runs(
    responses: DataFrame,
    inputs: Inputs,
    warehouse: Warehouse,
    interval: str | None = None,
    with_models: bool = False,
) -> DataFrame:
    """Append each run to the raw table atomically and exactly once, when every city has a valid response.

    Responses for incomplete runs are buffered in a table. A call has only one response, so an invalid one
    finalizes its run as failed and the run's pending responses are discarded. Each batch re-reads from
    ``inputs`` only the runs and registries it has responses for, so newly started runs are picked up.

    ``with_models`` updates the four models from the raw table after each batch, whichever job appended to it.
    Returns the raw table.
    """

    def apply_batch(batch_df: DataFrame, batch: BatchPosition | None) -> None:
        _commit_batch(batch_df, batch, inputs, warehouse)
        if with_models:
            catch_up(warehouse)

    run_stream(responses, warehouse, "run_commit", apply_batch, interval)
    return catch_up(warehouse)[0][RAW] if with_models else warehouse.read(RAW)


def _commit_batch(
    batch_df: DataFrame,
    batch: BatchPosition | None,
    inputs: Inputs,
    warehouse: Warehouse,
) -> None:
    raw_table = get_or_create_raw_table(warehouse)
    stored_runs_table = get_stored_runs_table(warehouse)
    finalized_table = warehouse.table(FINALIZED_RUNS)
    pending_table = warehouse.table(PENDING_RESPONSES)
    if pending_table.has(batch):
        return
    batch_run_ids = IdSet(batch_df.select("run_id").distinct())
    runs = batch_run_ids.keep(inputs.runs, "run_id").select(
        "run_id", "registry_id", "started_at"
    )
    for closed_runs_table in (stored_runs_table, finalized_table):
        if closed_runs_table.paths:
            runs = runs.join(
                batch_run_ids.keep(closed_runs_table.read(), "run_id").select("run_id"),
                "run_id",
                "left_anti",
            )
    registries = filter_by_ids(
        inputs.registries, "registry_id", runs.select("registry_id")
    )
    runs = with_cities(runs, registry.check_registries(registries).locations).filter(
        F.isnotnull("cities")
    )

    responses = new_responses = batch_df.select(*CALL_KEYS, "body", "received_at")
    statuses = batch_df.select(
        *CALL_KEYS, "received_at", response_validation_status().alias("verdict")
    )
    if pending_table.paths:
        pending_df = batch_run_ids.keep(pending_table.read(), "run_id")
        responses = new_responses.union(pending_df)
        statuses = statuses.union(
            pending_df.select(*CALL_KEYS, "received_at", F.lit(ACCEPTED))
        )
    run_states = checkpoint(
        _compute_run_states(
            build_expected_calls(runs).join(
                statuses.distinct(), list(CALL_KEYS), "left"
            )
        )
    )

    finalized_runs = run_states.filter(F.isnotnull("committed"))
    open_run_calls = build_expected_calls(
        run_states.filter(F.isnull("committed"))
    ).select(*CALL_KEYS)
    with warehouse.together(
        [raw_table, stored_runs_table, finalized_table, pending_table]
    ):
        write_runs(
            run_states.filter("committed"),
            responses,
            raw_table,
            stored_runs_table,
            batch,
        )
        finalized_table.append(
            finalized_runs.select("run_id", "registry_id", "committed", "completed_at"),
            batch,
        )
        pending_table.replace_keys(
            join_lookup(new_responses, open_run_calls, CALL_KEYS, "left_semi"),
            finalized_runs.select("run_id"),
            batch,
        )


def _compute_run_states(calls: DataFrame) -> DataFrame:
    """Compute ``committed`` per run: true if all calls were accepted, false if any was rejected, null while pending."""
    committed = F.when(~F.bool_and(F.col("verdict") == ACCEPTED), False).when(
        F.count("verdict") == F.count("*"), True
    )
    return calls.groupBy("run_id", "registry_id", "started_at").agg(
        committed.alias("committed"),
        F.max("received_at").alias("completed_at"),
        F.array_sort(F.collect_set(F.struct("ordinal", "city")))["city"].alias(
            "cities"
        ),
    )


def monitor_service(
    responses: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> DataFrame:
    """Maintain and return a table of the service's error rate and latency per 15-minute window.

    A redelivered response has the same timestamp as the original, so deduplication only scans the calls
    for that date. Only the date partitions affected by a batch are re-aggregated.
    """

    def apply_batch(batch_df: DataFrame, batch: BatchPosition | None) -> None:
        calls_table, health_table = (
            warehouse.table(name, partition_by="date")
            for name in (SERVICE_CALLS, SERVICE_HEALTH)
        )
        if health_table.has(batch):
            return
        derived_columns = {
            "verdict": response_validation_status(),
            "date": utc_date("received_at"),
        }
        validated_df = checkpoint(
            batch_df.withColumns(derived_columns).drop("http_status", "body").distinct()
        )
        dates = collect_partition_values(validated_df, "date")
        partition_filter = F.col("date").isin(dates)
        new_calls = (
            validated_df.join(
                calls_table.read().filter(partition_filter),
                list(CALL_KEYS),
                "left_anti",
            )
            if calls_table.exists
            else validated_df
        )
        calls_table.append(new_calls, batch)
        health_df = compute_fetch_health(
            calls_table.read().filter(partition_filter)
        ).withColumn("date", utc_date("period_start"))
        health_table.replace_partitions(health_df, dates, batch)

    run_stream(responses, warehouse, "service_health", apply_batch, interval)
    return warehouse.read(SERVICE_HEALTH).drop("date")


def load_landing_folder(
    folder: str, warehouse: Warehouse, interval: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Incrementally load new files, one row per call, and return the accepted and quarantined tables.

    Corrupt lines are also quarantined, with the line's text as the body. A redelivered response has the
    same timestamp as the original, so deduplication only scans the keys loaded for that date.
    """
    is_corrupt = (
        F.isnotnull(landing.CORRUPT_LINE_COLUMN) | F.isnull("run_id") | F.isnull("city")
    )
    line_text = F.coalesce(
        landing.CORRUPT_LINE_COLUMN, F.to_json(F.struct(*RESPONSES.names))
    )
    columns_by_table = {
        ACCEPTED_RESPONSES: [*RESPONSES.names, "hours"],
        QUARANTINED_RESPONSES: [*RESPONSES.names, "verdict"],
    }

    def apply_batch(batch_df: DataFrame, batch: BatchPosition | None) -> None:
        output_tables = warehouse.snapshot(list(columns_by_table))
        loaded_keys_table = warehouse.table(LOADED_RESPONSES, partition_by="date")
        if loaded_keys_table.has(batch):
            return
        responses = batch_df.select(
            *[F.when(~is_corrupt, F.col(name)).alias(name) for name in RESPONSES.names],
            F.when(is_corrupt, line_text).alias("line"),
        ).withColumns(
            {
                "key": F.struct(*CALL_KEYS, digest("line").alias("line")),
                "date": utc_date("received_at"),
            }
        )
        responses = checkpoint(responses.dropDuplicates(["key"]))
        if loaded_keys_table.paths:
            partition_filter = F.col("date").isin(
                collect_partition_values(responses, "date")
            ) | F.isnull("date")
            duplicate_keys = (
                loaded_keys_table.read()
                .filter(partition_filter)
                .join(responses, "key", "left_semi")
                .select("key")
            )
            responses = join_lookup(responses, duplicate_keys, ["key"], "left_anti")
        is_accepted = F.col("verdict") == ACCEPTED
        validated_df = responses.withColumns(
            {
                "verdict": F.when(
                    F.isnotnull("line"), landing.CORRUPT_LINE_COLUMN
                ).otherwise(response_validation_status()),
                "body": F.coalesce("line", "body"),
            }
        ).withColumn("hours", F.when(is_accepted, hour_count("body")))
        target_table = F.when(is_accepted, ACCEPTED_RESPONSES).otherwise(
            QUARANTINED_RESPONSES
        )
        staged = warehouse.stage_split(
            validated_df.drop("key", "date", "line"), target_table, columns_by_table
        )
        with warehouse.together([*output_tables, loaded_keys_table]):
            for table in output_tables:
                table.append(staged[table.name], batch)
            loaded_keys_table.append(responses.select("key", "date"), batch)

    run_stream(
        landing.stream_responses(warehouse.spark, folder),
        warehouse,
        "landing",
        apply_batch,
        interval,
    )
    return warehouse.read(ACCEPTED_RESPONSES), warehouse.read(QUARANTINED_RESPONSES)
