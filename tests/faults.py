"""Fault injection helpers that simulate node failures during a job."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest import mock
from urllib.parse import unquote, urlsplit

import pytest
from pyspark.sql import SparkSession

from skyledger.sources.files import Folder


@contextmanager
def stop_before_commit(table: str, version: int) -> Iterator[None]:
    """Interrupt the enclosed job just before it commits the given table version, and assert that it fails."""
    original_create_text = Folder.create_text

    def failing_create_text(folder: Folder, relative_path: str, text: str) -> None:
        if folder.url(relative_path).endswith(f"/{table}/versions/{version:08d}.json"):
            raise InterruptedError("stopped by the test")
        original_create_text(folder, relative_path, text)

    with mock.patch.object(Folder, "create_text", failing_create_text), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield


@contextmanager
def unreadable(urls: Iterable[str]) -> Iterator[None]:
    """Temporarily corrupt the given test files so that any job that reads them fails."""
    original_contents = {
        path: path.read_bytes()
        for path in (Path(unquote(urlsplit(url).path)) for url in urls)
    }
    assert original_contents
    for path, content in original_contents.items():
        path.write_bytes(bytes(len(content)))
    try:
        yield
    finally:
        for path, content in original_contents.items():
            path.write_bytes(content)


def simulate_executor_loss(spark: SparkSession) -> None:
    """Drop all shuffle outputs and cached blocks, as Spark does when an executor is lost."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
        cached_rdd.unpersist(True)
