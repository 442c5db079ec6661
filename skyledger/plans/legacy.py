"""Migrate raw tables from legacy databases, which stored timestamps in UTC without a time zone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.clock import utc_instant
from skyledger.functions.payload import digest
from skyledger.operators import quality
from skyledger.operators.joins import join_lookup
from skyledger.operators.ordering import with_row_number
from skyledger.plans.ingest import get_or_create_raw_table
from skyledger.session import checkpoint
from skyledger.sources.warehouse import Warehouse

MIGRATED = "migrated_payloads"
FAILED_MIGRATIONS = "failed_migrations"
CLEAN = "clean_payloads"
QUARANTINE = "quarantined_payloads"

TIME_COLUMNS = ("ingestion_time", "created_at")


def with_utc_timestamps(payloads: DataFrame) -> DataFrame:
    """Interpret ``timestamp_ntz`` time columns as UTC. Timezone-aware columns are left unchanged."""
    dtypes = dict(payloads.dtypes)
    return payloads.withColumns(
        {
            name: utc_instant(name)
            for name in TIME_COLUMNS
            if dtypes[name] == "timestamp_ntz"
        }
    )


def migrate_timestamps(legacy_payloads: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Convert timestamps to UTC instants, then write and return the migrated rows.

    A source database with any null timestamp is skipped entirely and recorded in ``failed_migrations``
    with its null counts.
    """
    failed_dbs = (
        legacy_payloads.filter(F.greatest(*map(F.isnull, TIME_COLUMNS)))
        .groupBy("source_db")
        .agg(
            *[F.count_if(F.isnull(name)).alias(f"null_{name}") for name in TIME_COLUMNS]
        )
    )
    failed_dbs = warehouse.table(FAILED_MIGRATIONS).replace(failed_dbs).read()
    valid_df = join_lookup(
        legacy_payloads, failed_dbs.select("source_db"), ["source_db"], "left_anti"
    ).select(*legacy_payloads.columns)
    return warehouse.table(MIGRATED).replace(with_utc_timestamps(valid_df)).read()


def quarantine_payloads(
    payloads: DataFrame, warehouse: Warehouse
) -> tuple[DataFrame, DataFrame]:
    """Split payloads into clean and quarantine tables in one pass, and return both.

    Payloads are written unchanged. Quarantined rows also get their validation status in ``verdict``.
    """
    staged = warehouse.stage_split(
        payloads.withColumn("verdict", quality.payload_validation_status()),
        F.when(F.col("verdict") == quality.OK, CLEAN).otherwise(QUARANTINE),
        {CLEAN: payloads.columns, QUARANTINE: [*payloads.columns, "verdict"]},
    )
    clean_df, quarantined_df = (
        warehouse.table(name).replace(staged[name]).read()
        for name in (CLEAN, QUARANTINE)
    )
    return clean_df, quarantined_df


def backfill(legacy_payloads: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Append the valid legacy payloads that are missing from the raw table, and return that table.

    Payloads are deduplicated by city, ingestion time and a digest of the raw JSON. They are compared
    only with stored rows within the legacy data's ingestion time range.
    """
    clean_df, _ = quarantine_payloads(legacy_payloads, warehouse)
    raw_table = get_or_create_raw_table(warehouse)
    raw_df = raw_table.read()
    dedup_keys = ["city", "ingestion_time", "digest"]

    candidates = with_utc_timestamps(clean_df).withColumn("digest", digest())
    candidate_keys = checkpoint(
        candidates.groupBy(*dedup_keys).agg(F.min("created_at").alias("created_at"))
    )
    time_range = candidate_keys.agg(
        F.min(F.unix_micros("ingestion_time")), F.max(F.unix_micros("ingestion_time"))
    ).first()
    min_time, max_time = (
        F.timestamp_micros(F.lit(micros).cast("long")) for micros in time_range
    )
    existing_df = raw_df.filter(
        F.col("ingestion_time").between(min_time, max_time)
    ).withColumn("digest", digest())
    new_keys = checkpoint(
        candidate_keys.join(existing_df.select(*dedup_keys), dedup_keys, "left_anti")
    )

    numbered_keys = with_row_number(
        new_keys, [], ["ingestion_time", "created_at", "city", "digest"], "serial"
    )
    new_payloads = (
        join_lookup(
            candidates.select(*dedup_keys, "raw_json"), numbered_keys, dedup_keys
        )
        .dropDuplicates(dedup_keys)
        .withColumns(
            {
                "id": F.col("serial") + raw_table.highest("id"),
                "run_id": F.lit(None).cast("long"),
            }
        )
    )
    return raw_table.append(new_payloads.to(raw_df.schema)).read()
