"""Tests for building the models and publishing them to a folder, a catalog and a SQL database."""

from __future__ import annotations

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F
from skyledger.schemas import DAILY_CURRENT, DAILY_HISTORY, HOURLY_HISTORY
from skyledger.sources.database import RowCountMismatchError, configured_database
from tests.builders import forecast_json, hourly_times, payload, sorted_rows

PAYLOADS = [
    payload(1, "são 'x'", 1, forecast_json(hourly_times(1, [0, 24]), temp=[1.5, None])),
    payload(2, "são 'x'", 2, forecast_json(hourly_times(2, [0]), rain=[0.1])),
    payload(25, "b", 1, forecast_json(hourly_times(1, [5]))),
]


@pytest.fixture
def database(spark):
    with configured_database(spark) as embedded_db:
        yield embedded_db


def test_replace_table_preserves_existing_table_when_validation_fails(
    spark, database, monkeypatch
):
    database.replace_table("t", spark.range(3), primary_key=["id"])
    with pytest.raises(Py4JJavaError, match="duplicate key"):
        database.replace_table(
            "t", spark.range(2).union(spark.range(2)), primary_key=["id"]
        )
    with pytest.raises(Py4JJavaError, match="NULL value"):
        database.replace_table(
            "t", spark.range(2).select(F.nullifzero("id").alias("id")), not_null=["id"]
        )
    monkeypatch.setattr(database, "count", lambda name: 6)
    with pytest.raises(RowCountMismatchError):
        database.replace_table("t", spark.range(5))
    assert sorted_rows(database.read("t")) == [(0,), (1,), (2,)]
