"""Helpers for building small input tables and normalizing results for comparison."""

from __future__ import annotations

import datetime
import json
import uuid
from collections import Counter
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from skyledger.queries import plain_sql
from skyledger.schemas import ET0, HUMIDITY, INPUT_TABLES, RAIN, RAW, TEMPERATURE

CLUSTER_LIKE_CONF = {
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    # This zone has a DST gap from 00:00 to 01:00 on 9 March 2025.
    "spark.sql.session.timeZone": "America/Havana",
}

_MEASURE_ALIASES = {"temp": TEMPERATURE, "humidity": HUMIDITY, "rain": RAIN, "et0": ET0}


def march_date(day: int) -> datetime.date:
    return datetime.date(2025, 3, 1) + datetime.timedelta(days=day - 1)


def naive_timestamp(day: int, hour: float = 0) -> datetime.datetime:
    """Return a timezone-naive timestamp in March 2025."""
    return datetime.datetime(2025, 3, 1) + datetime.timedelta(days=day - 1, hours=hour)


def utc_timestamp(day: int, hour: float = 3) -> datetime.datetime:
    return naive_timestamp(day, hour).replace(tzinfo=datetime.UTC)


def hourly_times(day: int, offsets: Iterable[float]) -> list[str]:
    """Return ISO timestamps at the given hour offsets from the start of a day in March 2025."""
    return [f"{naive_timestamp(day, offset):%Y-%m-%dT%H:%M}" for offset in offsets]


def forecast_json(
    times: object, top_level_fields: dict | None = None, **series: object
) -> str:
    hourly = {
        _MEASURE_ALIASES.get(name, name): values for name, values in series.items()
    }
    return json.dumps({**(top_level_fields or {}), "hourly": {"time": times, **hourly}})


def payload(
    id_: int, city: str, day: int, body: str, stored_on: int | None = None
) -> tuple:
    return id_, city, body, utc_timestamp(day), utc_timestamp(stored_on or day)


def registry_row(registry_id: int, *cities: str) -> tuple:
    locations = {
        city: {"lat": -20 - index, "lon": -47.5} for index, city in enumerate(cities)
    }
    return registry_id, json.dumps(locations), "cloud_cover", "America/Sao_Paulo"


def run_row(run_id: int, registry_id: int, day: int, attempt: int = 1) -> tuple:
    return (
        run_id,
        registry_id,
        march_date(day),
        attempt,
        utc_timestamp(day, 2 + attempt),
    )


def response_row(
    run_id: int,
    city: str,
    body: str | None = "{}",
    status: int | None = 200,
    minute: float = 0,
) -> tuple:
    return run_id, city, status, body, utc_timestamp(1, 3 + minute / 60), 100


def make_arrow_table(name: str, rows: Sequence[tuple]) -> pa.Table:
    schema = to_arrow_schema(INPUT_TABLES[name])
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def make_df(spark: SparkSession, rows: Sequence[tuple], name: str = RAW) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows), INPUT_TABLES[name])


def append_input_rows(folder: Path, **tables: Sequence[tuple]) -> str:
    """Append one Parquet file to each of the named input tables."""
    for name, rows in tables.items():
        # Streams skip hidden files, so writing to one and renaming it never exposes a partial file.
        temp_path = folder / f"{name}.parquet" / ".incoming"
        temp_path.parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(make_arrow_table(name, rows), temp_path)
        temp_path.rename(temp_path.with_name(f"{uuid.uuid4().hex}.parquet"))
    return str(folder)


def run_reference_sql(name: str, folder: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in INPUT_TABLES:
            path = Path(folder) / f"{table}.parquet"
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table)
        return connection.sql(plain_sql.build_statement(name)).to_arrow_table()


def normalize_result(result: DataFrame | pa.Table) -> pa.Table:
    """Convert a result to an Arrow table with timezone-naive UTC timestamps."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = [
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    ]
    return pa.table(columns, table.column_names)


def sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Return the rows as sorted tuples, nulls first."""
    table = normalize_result(result.select(list(columns)) if columns else result)
    rows = zip(*[column.to_pylist() for column in table.columns])
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match exactly, counting duplicates and ignoring row order."""
    actual = normalize_result(actual)
    expected = normalize_result(expected)
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    actual_counts = Counter(sorted_rows(actual))
    expected_counts = Counter(sorted_rows(expected))
    assert (
        list(actual_counts - expected_counts)[:3],
        list(expected_counts - actual_counts)[:3],
    ) == ([], [])
