"""Run a stream into warehouse tables with exactly-once semantics.

Forecasts are accepted however late they arrive, so no watermark could ever expire state. The jobs
therefore keep their state in their partitioned output tables rather than on the executors, and a
batch reads back only the partitions it affects. Spark's checkpoint records which files make up
each batch, and each table records the last batch it applied, so replays are idempotent.

A new checkpoint restarts batch ids from zero, so it is treated as a new feed. It redelivers every
file, and the jobs skip rows they have already stored.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.schemas import PAYLOADS, RAW
from skyledger.sources.warehouse import BatchPosition, StagedFiles, Warehouse

StreamSource = DataFrame | Warehouse
"""A streaming DataFrame, or a warehouse whose raw table is read incrementally by id, whichever job appends to it."""

BatchHandler = Callable[[DataFrame, BatchPosition | None], object]


def run_stream(
    source: StreamSource,
    warehouse: Warehouse,
    name: str,
    apply_batch: BatchHandler,
    interval: str | None,
) -> None:
    """Call ``apply_batch`` on each micro-batch, resuming from the checkpoint stored in the warehouse.

    Without an ``interval``, process all available data and return. With one, such as ``"1 minute"``,
    run until stopped.
    """
    checkpoint_dir = f"streams/{name}"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = json.loads(warehouse.folder.read_text(f"{checkpoint_dir}/metadata"))[
            "id"
        ]
        apply_batch(batch_df, BatchPosition(f"{name}/{query_id}", batch_id))

    def poll_raw_table(*_: object) -> None:
        _apply_new_payloads(source, warehouse, f"followed/{name}", apply_batch)

    if isinstance(source, DataFrame):
        _run_streaming_query(
            source, process_batch, warehouse.folder.url(checkpoint_dir), interval
        )
        if not warehouse.folder.names(f"{checkpoint_dir}/commits"):
            # No file has arrived yet. Apply an empty batch so that the tables exist for readers.
            apply_batch(warehouse.spark.createDataFrame([], source.schema), None)
    elif interval:
        ticks = (
            warehouse.spark.readStream.format("rate-micro-batch")
            .option("rowsPerBatch", 1)
            .load()
        )
        _run_streaming_query(
            ticks,
            poll_raw_table,
            warehouse.folder.url(f"{checkpoint_dir}_ticks"),
            interval,
        )
    else:
        poll_raw_table()


def _run_streaming_query(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint_location: str,
    interval: str | None,
) -> None:
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    query = (
        stream_df.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", checkpoint_location)
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def _apply_new_payloads(
    source: Warehouse,
    warehouse: Warehouse,
    offset_table_name: str,
    apply_batch: BatchHandler,
) -> None:
    """Process raw rows above the last applied id, since a file stream would also read uncommitted and compacted files."""
    raw_table = source.table(RAW)
    offset_table = warehouse.table(offset_table_name)
    latest_position = BatchPosition(source.folder.url(RAW), raw_table.highest("id"))
    if not offset_table.has(latest_position):
        payloads = raw_table.read().to(PAYLOADS)
        last_applied_id = offset_table.position(latest_position.feed)
        apply_batch(
            (
                payloads
                if last_applied_id is None
                else payloads.filter(F.col("id") > last_applied_id)
            ),
            latest_position,
        )
        offset_table.replace(StagedFiles(PAYLOADS), latest_position)
