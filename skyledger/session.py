"""SparkSession configuration, checkpointing and concurrent job execution."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

SHARED_FOLDER_CONF_KEY = "spark.checkpoint.dir"
_SHUFFLE_PARTITIONS_CONF_KEY = "spark.sql.shuffle.partitions"

SQL_DEFAULTS = {
    # Inferred not-null filters are pushed down below JSON parsing, causing the JSON to be parsed again.
    "spark.sql.constraintPropagation.enabled": "false",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Payloads cost far more to process per megabyte than plain columns, so even small inputs
    # are worth splitting across all cores. Large inputs still follow maxPartitionBytes.
    "spark.sql.files.openCostInBytes": "1048576",
    # Payloads can reach 200 KB each, so the default batch size of 4,096 rows is too large.
    "spark.sql.parquet.columnarReaderBatchSize": "1024",
    # Sketches are grouped by day. By default, more than 128 days would trigger a sort of all hourly rows.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "512",
    # Unlike the default INT96, this type has min/max statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

_WRITE_CONF_OVERRIDES = {
    # Spark 4.1 can fail to plan a union of checkpointed DataFrames that have inferred constraints.
    "spark.sql.constraintPropagation.enabled": "false",
    # Shuffle files are not reused once the result is written, so delete them without waiting for garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}
_write_conf_lock = threading.Lock()
_active_writer_counts: Counter[SparkSession] = Counter()
_overridden_conf_keys: dict[SparkSession, list[str]] = {}


def apply_defaults(spark: SparkSession) -> SparkSession:
    """Apply ``SQL_DEFAULTS`` and default partition counts without overriding explicitly configured values."""
    num_cores = spark.sparkContext.defaultParallelism
    parallelism_conf = {
        # Payload compression ratios vary, so equal-sized splits cause task skew. Several splits per core balance it.
        "spark.sql.files.minPartitionNum": str(3 * num_cores),
        # A table spans many directories, and by default Spark launches one listing task per directory.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(num_cores),
    }
    if not is_local(spark):
        # Start with a high shuffle partition count; adaptive query execution (AQE) coalesces small partitions.
        parallelism_conf[_SHUFFLE_PARTITIONS_CONF_KEY] = str(max(200, 8 * num_cores))
    for key, value in (SQL_DEFAULTS | parallelism_conf).items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, ``spark-submit`` determines it."""
    builder = SparkSession.builder.appName("skyledger").config(
        map={
            "spark.ui.enabled": "false",
            "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
            # Jobs rerun the same plans for every date or batch and exceed the default codegen cache size of 100.
            "spark.sql.codegen.cache.maxEntries": "2000",
            # Capturing the Python call site of every column costs more than planning a small query.
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            **(settings or {}),
        }
    )
    if master:
        builder = builder.master(master)
    return apply_defaults(builder.getOrCreate())


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode, with all tasks in the driver process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def repartition_across_cores(df: DataFrame, key: str) -> DataFrame:
    """Repartition a small DataFrame by ``key`` across all cores ahead of a step that multiplies its rows.

    Without an explicit partition count, AQE would coalesce it into one partition based on its current size.
    """
    spark = df.sparkSession
    num_partitions = (
        spark.sparkContext.defaultParallelism
        if is_local(spark)
        else int(spark.conf.get(_SHUFFLE_PARTITIONS_CONF_KEY))
    )
    return df.repartition(num_partitions, key)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured by ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_CONF_KEY, None) or sc.getCheckpointDir()
    if not folder:
        if not is_local(spark):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_CONF_KEY} to a folder that all executors share."
            )
        folder = tempfile.mkdtemp(prefix="skyledger-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def storing(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply ``_WRITE_CONF_OVERRIDES`` for jobs that write to durable storage.

    The overrides are reference-counted: the last thread to exit restores the session's original config.
    """
    with _write_conf_lock:
        if not _active_writer_counts[spark]:
            _overridden_conf_keys[spark] = [
                key
                for key in _WRITE_CONF_OVERRIDES
                if spark.conf.get(key, None) is None
            ]
            for key in _overridden_conf_keys[spark]:
                spark.conf.set(key, _WRITE_CONF_OVERRIDES[key])
        _active_writer_counts[spark] += 1
    try:
        yield
    finally:
        with _write_conf_lock:
            _active_writer_counts[spark] -= 1
            if not _active_writer_counts[spark]:
                del _active_writer_counts[spark]
                for key in _overridden_conf_keys.pop(spark):
                    spark.conf.unset(key)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared folder so that the result survives executor loss."""
    get_shared_folder(df.sparkSession)
    with storing(df.sparkSession):
        # A DataFrame reads the config when it is created, so a new one is needed to pick up the overrides.
        return df.select("*").checkpoint()


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one Spark job per item concurrently so that straggler tasks do not leave the cluster idle.

    Waits for all jobs to finish before returning or raising.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
    return [future.result() for future in futures]
