"""Readers for the input tables, each stored as a Parquet file or directory named ``<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.schemas import INPUT_TABLES

# Split larger backlogs into multiple micro-batches so that a failure only requires reprocessing one.
BYTES_PER_BATCH = 1 << 40


class Inputs:
    """Reads the input tables with their declared schemas, without schema inference."""

    def __init__(self, spark: SparkSession, input_dir: str):
        self.spark = spark
        self.folder = str(input_dir).rstrip("/")

    def read(self, table: str) -> DataFrame:
        return self.spark.read.schema(INPUT_TABLES[table]).parquet(
            f"{self.folder}/{table}.parquet"
        )

    def stream(self, table: str, files_per_batch: int | None = None) -> DataFrame:
        """Read the table as a file stream that also picks up files added later."""
        rate_limit = (
            {"maxFilesPerTrigger": files_per_batch}
            if files_per_batch
            else {"maxBytesPerTrigger": BYTES_PER_BATCH}
        )
        reader = self.spark.readStream.schema(INPUT_TABLES[table]).options(**rate_limit)
        # The file stream source rejects a single-file path, but accepts a glob that matches only that file.
        return reader.parquet(f"{self.folder}/{{{table}.parquet}}")

    @property
    def payloads(self) -> DataFrame:
        return self.read("bronze_payloads")

    @property
    def replica_payloads(self) -> DataFrame:
        return self.read("replica_payloads")

    @property
    def legacy_payloads(self) -> DataFrame:
        return self.read("legacy_payloads")

    @property
    def labels(self) -> DataFrame:
        return self.read("city_labels")

    @property
    def registries(self) -> DataFrame:
        return self.read("registry_configs")

    @property
    def runs(self) -> DataFrame:
        return self.read("fetch_runs")

    @property
    def responses(self) -> DataFrame:
        return self.read("api_responses")

    @property
    def requests(self) -> DataFrame:
        return self.read("dashboard_requests")

    @property
    def recordings(self) -> DataFrame:
        return self.read("service_recordings")
