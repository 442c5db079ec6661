"""Remove payloads that fail data quality checks from the models so that the remaining data can be published."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators import quality
from skyledger.operators.joins import IdSet
from skyledger.operators.versions import get_current_versions
from skyledger.plans.models import HISTORY_CHECKS, WITHDRAWN, forget
from skyledger.schemas import MODELS
from skyledger.sources.warehouse import Warehouse, search_files_for_keys


def remove_invalid_payloads(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Remove every payload with a null or duplicate hour from the stored models, and return the models.

    These payloads stay in the raw table and are recorded with their reasons in ``withdrawn_payloads`` so
    that later builds exclude them. If a city's current payload is removed, it falls back to its latest
    remaining one. Only files containing withdrawn rows are rewritten, and all tables are committed together.
    """
    hourly_history, hourly_current, daily_history, daily_current = model_tables = (
        warehouse.snapshot(MODELS)
    )
    withdrawn_table = warehouse.table(WITHDRAWN)
    checks_table = warehouse.table(HISTORY_CHECKS)
    reason = F.concat_ws(
        ",",
        *[
            F.when(F.col(check) > 0, check)
            for check in ("null_times", "repeated_hours")
        ],
    )
    invalid_df = quality.compute_payload_counts(hourly_history.read()).filter(
        reason != ""
    )
    staged_withdrawals = withdrawn_table.stage(
        invalid_df.select(
            F.col("bronze_record_id").alias("id"), "city", reason.alias("reason")
        )
    )
    invalid_ids = withdrawn_table.read(staged_withdrawals).select(
        F.col("id").alias("bronze_record_id")
    )
    invalid_count, *id_range = invalid_ids.agg(
        F.count("*"), F.min("bronze_record_id"), F.max("bronze_record_id")
    ).first()
    if not invalid_count:
        withdrawn_table.create_if_absent(staged_withdrawals.schema)
        return warehouse.expose(MODELS)

    # Earlier withdrawals already removed older invalid payloads, so the id range filter usually skips most files.
    search_result = search_files_for_keys(
        model_tables, invalid_ids, within=F.col("bronze_record_id").between(*id_range)
    )
    with warehouse.together([*model_tables, withdrawn_table, checks_table]):
        withdrawn_table.append(staged_withdrawals)
        forget(checks_table)
        for history_table in (hourly_history, daily_history):
            history_table.replace_keys(
                history_table.read().limit(0), invalid_ids, searched=search_result
            )
        affected_cities = (
            daily_current.read()
            .join(invalid_ids, "bronze_record_id", "left_semi")
            .select("city")
        )
        replacement_ids = IdSet(
            get_current_versions(daily_history.read())
            .join(affected_cities, "city", "left_semi")
            .select("bronze_record_id")
        )
        for current_table, history_table in (
            (hourly_current, hourly_history),
            (daily_current, daily_history),
        ):
            current_table.replace_keys(
                replacement_ids.keep(history_table.read(), "bronze_record_id"),
                invalid_ids,
                searched=search_result,
            )
    return warehouse.expose(MODELS)
