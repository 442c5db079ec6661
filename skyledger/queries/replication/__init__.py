"""Queries for keeping the read replica in sync with the source."""

from __future__ import annotations

import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators import audits, versions
from skyledger.operators.versions import CITY_DAY_KEYS
from skyledger.plans import dashboard, withdrawal
from skyledger.queries import open_inputs
from skyledger.queries.maintenance import INCREMENTAL_LOAD_CUTOFF
from skyledger.schemas import (
    DAILY_CURRENT,
    DAILY_HISTORY,
    DAILY_METRICS,
    PUBLISHED_RELATIONS,
    RAW,
)
from skyledger.sources.database import configured_database
from skyledger.sources.warehouse import Warehouse


def replica_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the replica against the raw table and list missing, extra and changed rows."""
    inputs = open_inputs(spark, folder)
    return audits.reconcile(inputs.payloads, inputs.replica_payloads)
