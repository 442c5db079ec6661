"""Streaming jobs that load payloads into the history, current forecast and latest daily weather tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from skyledger.operators import layers
from skyledger.plans import incremental
from skyledger.sources.warehouse import BatchPosition, Warehouse
from skyledger.streaming.runner import StreamSource, run_stream

STREAMED_HOURLY_HISTORY = "streamed_hourly_history"
STREAMED_DAILY_HISTORY = "streamed_daily_history"


def append_history(
    payloads: StreamSource, warehouse: Warehouse, interval: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Append each payload's rows exactly once to the hourly and daily history, and return both tables."""

    def process_batch(batch_df: DataFrame, batch: BatchPosition | None) -> None:
        hourly_table = warehouse.table(STREAMED_HOURLY_HISTORY)
        daily_table = warehouse.table(STREAMED_DAILY_HISTORY)
        if daily_table.has(batch):
            return
        staged_hourly = hourly_table.stage(
            layers.build_hourly_history(
                incremental.filter_new_payloads(batch_df, daily_table)
            )
        )
        staged_daily = daily_table.stage(
            layers.aggregate_daily(hourly_table.read(staged_hourly))
        )
        with warehouse.together([hourly_table, daily_table]):
            hourly_table.append(staged_hourly, batch)
            daily_table.append(staged_daily, batch)

    run_stream(payloads, warehouse, "history", process_batch, interval)
    return warehouse.read(STREAMED_HOURLY_HISTORY), warehouse.read(
        STREAMED_DAILY_HISTORY
    )


def track_current_forecast(
    payloads: StreamSource,
    warehouse: Warehouse,
    interval: str | None = None,
    buckets: int = incremental.NUM_CITY_BUCKETS,
) -> DataFrame:
    """Upsert the hourly rows of each city's latest usable payload, and return the resulting table."""

    def process_batch(batch_df: DataFrame, batch: BatchPosition | None) -> None:
        incremental.upsert_current_forecast(batch_df, warehouse, batch, buckets)

    run_stream(payloads, warehouse, "current_forecast", process_batch, interval)
    return incremental.read_current_forecast(warehouse)


def track_best_daily(
    payloads: StreamSource, warehouse: Warehouse, interval: str | None = None
) -> DataFrame:
    """Upsert the latest metrics per city and day, and return the resulting table."""

    def process_batch(batch_df: DataFrame, batch: BatchPosition | None) -> None:
        incremental.upsert_best_daily(batch_df, warehouse, batch)

    run_stream(payloads, warehouse, "best_daily", process_batch, interval)
    return warehouse.read(incremental.BEST_DAILY).drop("week")
