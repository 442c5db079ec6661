"""Predefined queries. Each takes a Spark session and a folder of input tables, and returns a DataFrame.

Queries that write tables use a new warehouse under the cluster's shared folder and return the results
read back from it. To persist a warehouse across runs, call ``plans`` or ``streaming`` directly.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from skyledger.session import apply_defaults
from skyledger.sources.inputs import Inputs


def open_inputs(spark: SparkSession, folder: str) -> Inputs:
    """Open the input tables. Each query runs as a standalone job, so also apply any missing session defaults."""
    return Inputs(apply_defaults(spark), folder)
