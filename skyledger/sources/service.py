"""Forecast API clients that send requests from the executors or replay recorded responses."""

from __future__ import annotations

import http.client
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from skyledger.schemas import RESPONSES

Transport = Callable[[str, float], tuple[int, bytes]]
"""Takes a URL and a timeout in seconds, and returns the status code and body or raises ``OSError``."""

_CALLS_PER_BATCH = 256


def http_transport() -> Transport:
    """Return a transport that sends a plain HTTP GET request."""

    def get(url: str, timeout: float) -> tuple[int, bytes]:
        try:
            with urllib.request.urlopen(url, timeout=timeout) as response:
                return response.status, response.read()
        except urllib.error.HTTPError as error:
            return error.code, error.read()

    return get


@dataclass(frozen=True)
class ForecastService:
    """Forecast API client that sends at most ``tasks * calls_per_task`` concurrent requests."""

    url: str
    timeout_seconds: float = 30.0
    tasks: int = 8
    calls_per_task: int = 4
    transport: Transport | None = None

    def request_url(self) -> Column:
        """Build the request URL for a row of ``registry.build_forecast_requests``."""
        query_params = {
            "latitude": F.col("latitude").cast("string"),
            "longitude": F.col("longitude").cast("string"),
            "hourly": F.col("hourly"),
            "timezone": F.col("time_zone"),
        }
        encoded_params = [
            F.concat(F.lit(f"{name}="), F.url_encode(value))
            for name, value in query_params.items()
        ]
        return F.concat(
            F.lit(self.url + ("&" if "?" in self.url else "?")),
            F.concat_ws("&", *encoded_params),
        )

    def fetch(self, requests: DataFrame) -> DataFrame:
        """Call the API once per request and return response log rows. ``requests`` must include ``run_id``.

        Failed requests also produce a row, with a null status if no response was received. Every
        action on the result calls the API again, so write it to storage before using it.
        """
        transport = self.transport or http_transport()
        timeout = self.timeout_seconds
        max_workers = self.calls_per_task
        response_schema = to_arrow_schema(RESPONSES)

        def fetch_url(url: str) -> tuple[int | None, str | None, int, int]:
            start_time = time.monotonic()
            try:
                status, content = transport(url, timeout)
                body = content.decode("utf-8-sig", errors="replace")
            except (OSError, http.client.HTTPException):
                status, body = None, None
            return (
                status,
                body,
                time.time_ns() // 1000,
                round((time.monotonic() - start_time) * 1000),
            )

        def fetch_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            with ThreadPoolExecutor(max_workers) as pool:
                for batch in batches:
                    # Responses are much larger than requests, so yield them in smaller chunks.
                    for offset in range(0, batch.num_rows, _CALLS_PER_BATCH):
                        chunk = batch.slice(offset, _CALLS_PER_BATCH)
                        response_columns = zip(
                            *pool.map(fetch_url, chunk["url"].to_pylist())
                        )
                        yield pa.record_batch(
                            [
                                chunk["run_id"],
                                chunk["city"],
                                *map(list, response_columns),
                            ],
                            schema=response_schema,
                        )

        urls_df = requests.select("run_id", "city", self.request_url().alias("url"))
        return urls_df.repartition(self.tasks, "run_id", "city").mapInArrow(
            fetch_partition, RESPONSES
        )


@dataclass(frozen=True)
class RecordedService:
    """Replays responses from a table of recordings, for offline reruns and dry runs."""

    recordings: DataFrame
    timeout_seconds: float = ForecastService.timeout_seconds

    def fetch(self, requests: DataFrame) -> DataFrame:
        """Like ``ForecastService.fetch``, but ``requests`` must also include the run's ``attempt`` and ``started_at``.

        Uses the latest recording for each request and attempt. If there is none, or it exceeded the
        timeout, the request is treated as timed out and has a null response.
        """
        join_keys = ["latitude", "longitude", "hourly", "time_zone", "attempt"]
        recency_rank = F.row_number().over(
            Window.partitionBy(*join_keys).orderBy(F.desc("recording_id"))
        )
        latest_df = self.recordings.withColumn("age", recency_rank).where("age = 1")
        timeout_ms = round(1000 * self.timeout_seconds)
        responses_df = requests.join(
            latest_df.where(F.zeroifnull("elapsed_ms") <= timeout_ms), join_keys, "left"
        )
        elapsed_ms = F.when(F.isnull("recording_id"), timeout_ms).otherwise(
            F.col("elapsed_ms")
        )
        received_at = F.timestamp_micros(
            F.unix_micros("started_at") + F.zeroifnull(elapsed_ms).cast("long") * 1000
        )
        return responses_df.withColumns(
            {"elapsed_ms": elapsed_ms, "received_at": received_at}
        ).to(RESPONSES)
