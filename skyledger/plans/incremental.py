"""Incrementally update the history and latest-version tables from new payloads.

These steps are idempotent and are shared by the scheduled batch jobs and the streaming jobs.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.clock import local_day, week_start
from skyledger.operators import layers, versions
from skyledger.operators.joins import filter_by_ids
from skyledger.session import checkpoint
from skyledger.sources.warehouse import (
    BatchPosition,
    Table,
    Warehouse,
    collect_partition_values,
)

HOURS_BY_DAY = "hourly_history_by_day"
BEST_DAILY = "best_daily"
CURRENT_FORECAST = "current_forecast"
CURRENT_VERSIONS = "current_versions"

NUM_CITY_BUCKETS = 32


def filter_new_payloads(payloads: DataFrame, history_table: Table) -> DataFrame:
    """Return the payloads that have no rows in the history table yet, deduplicated by id.

    Only the batch's id range is scanned. Ids are mostly increasing, so Parquet min/max statistics
    skip nearly all of the table. Usually no existing ids are found and the anti join is skipped.
    """
    min_id, max_id, duplicate_count = payloads.agg(
        F.min("id"), F.max("id"), F.count("id") - F.count_distinct("id")
    ).first()
    if duplicate_count:
        payloads = payloads.dropDuplicates(["id"])
    if not history_table.paths:
        return payloads
    existing_ids = (
        history_table.read()
        .select(F.col("bronze_record_id").alias("id"))
        .filter(F.col("id").between(min_id, max_id))
    )
    if existing_ids.isEmpty():
        return payloads
    return filter_by_ids(
        payloads,
        "id",
        payloads.select("id").join(existing_ids.distinct(), "id", "left_anti"),
    )


def append_hours_by_day(payloads: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Append the hourly rows of new payloads to the history partitioned by forecast ``day``, and return it.

    Existing files are never rewritten; new files are added to the affected partitions.
    """
    table = warehouse.table(HOURS_BY_DAY, partition_by="day")
    hourly_df = layers.build_hourly_history(
        filter_new_payloads(payloads, table)
    ).withColumn("day", local_day())
    return table.append(hourly_df).read()


def read_forecast_day(warehouse: Warehouse, day: datetime.date) -> DataFrame:
    """Read all versions of one day's hourly rows, scanning only that day's partition."""
    return warehouse.read(HOURS_BY_DAY).filter(F.col("day") == day).drop("day")


def upsert_best_daily(
    payloads: DataFrame, warehouse: Warehouse, batch: BatchPosition | None = None
) -> DataFrame:
    """Upsert payloads into the table of latest weather per city and day, and return that table.

    A row is replaced only by a newer payload, so late-arriving data cannot overwrite newer values.
    Only the week partitions covered by the payloads are rewritten.
    """
    table = warehouse.table(BEST_DAILY, partition_by="week")
    updates = versions.best_daily(payloads).withColumn("week", week_start("day"))
    return table.merge(updates, versions.newest_days, batch).read().drop("week")


def upsert_current_forecast(
    payloads: DataFrame,
    warehouse: Warehouse,
    batch: BatchPosition | None = None,
    buckets: int = NUM_CITY_BUCKETS,
) -> None:
    """Replace all stored hourly rows for each city that has a newer usable payload.

    Cities are hashed into ``buckets`` partitions; the count is fixed by the first call. Latest versions
    are resolved against a table with one row per city, and only the affected buckets are read.
    """
    hourly_table, versions_table = (
        warehouse.table(name, f"bucket_of_{buckets}")
        for name in (CURRENT_FORECAST, CURRENT_VERSIONS)
    )
    if hourly_table.has(batch):
        return
    bucket_col = hourly_table.partition_by
    bucket_expr = F.pmod(F.xxhash64("city"), int(bucket_col.rpartition("_")[2]))

    def read_buckets(table: Table, bucket_ids: list[int]) -> DataFrame:
        return table.read_partitions(set(map(str, bucket_ids)).__contains__)

    new_versions = checkpoint(
        versions.get_latest_records(
            layers.get_usable_versions(payloads), ["city"]
        ).withColumn(bucket_col, bucket_expr)
    )
    if versions_table.paths:
        stored_versions = read_buckets(
            versions_table, collect_partition_values(new_versions, bucket_col)
        ).withColumn("is_stored", F.lit(True))
        # Break ties in favour of the stored row, so a redelivered payload is a no-op.
        latest_versions = versions.get_latest_records(
            new_versions.unionByName(stored_versions, allowMissingColumns=True),
            ["city"],
            F.desc("is_stored"),
        )
        new_versions = checkpoint(
            latest_versions.filter(F.isnull("is_stored")).drop("is_stored")
        )

    affected_buckets = collect_partition_values(new_versions, bucket_col)
    new_payloads = filter_by_ids(
        payloads, "id", new_versions.select("bronze_record_id")
    ).dropDuplicates(["id"])
    with warehouse.together([hourly_table, versions_table]):
        for table, df in (
            (
                hourly_table,
                layers.build_hourly_history(new_payloads).withColumn(
                    bucket_col, bucket_expr
                ),
            ),
            (versions_table, new_versions),
        ):
            if table.paths:
                df = df.unionByName(
                    read_buckets(table, affected_buckets).join(
                        new_versions.select("city"), "city", "left_anti"
                    )
                )
            table.replace_partitions(df, affected_buckets, batch)


def read_current_forecast(warehouse: Warehouse) -> DataFrame:
    table = warehouse.table(CURRENT_FORECAST)
    return table.read().drop(table.partition_by)
