"""Tests for running jobs through the command-line interface."""

from __future__ import annotations

import pytest

from skyledger.cli import main
from skyledger.schemas import DAILY_CURRENT, DAILY_HISTORY, RAW
from skyledger.sources import service
from skyledger.sources.database import SqlDatabase, configured_database
from skyledger.streaming.forecasts import STREAMED_DAILY_HISTORY
from tests.builders import (
    append_input_rows,
    response_row,
    naive_timestamp,
    forecast_json,
    hourly_times,
    payload,
    registry_row,
    sorted_rows,
    run_row,
)


def test_ingest_build_publish_and_query(spark, replica, tmp_path):
    responses = [
        response_row(1, city, forecast_json(hourly_times(1, [0, 24]), rain=[1.5, 2]))
        for city in "ab"
    ]
    append_input_rows(
        tmp_path,
        registry_configs=[registry_row(1, "a", "b")],
        fetch_runs=[run_row(1, 1, 1)],
    )
    input_dir = append_input_rows(tmp_path, api_responses=responses)
    warehouse_args = ["--warehouse", str(tmp_path / "warehouse")]
    query = f"SELECT * FROM {DAILY_CURRENT} WHERE day >= :start AND array_contains(:cities, city)"

    assert main(["ingest", "--inputs", input_dir, *warehouse_args]) == 0
    assert main(["build-models", *warehouse_args]) == 0
    append_input_rows(
        tmp_path, registry_configs=[registry_row(2, "c")], fetch_runs=[run_row(2, 2, 2)]
    )
    append_input_rows(
        tmp_path,
        api_responses=[response_row(2, "c", forecast_json(hourly_times(2, [0])))],
    )
    assert main(["ingest", "--inputs", input_dir, *warehouse_args]) == 0
    assert main(["publish", *warehouse_args, "--replica", replica.folder.root]) == 0
    assert (
        main(
            [
                "sql",
                query,
                *warehouse_args,
                "--start",
                "2025-03-02",
                "--cities",
                "b",
                "--output",
                f"{input_dir}/out",
            ]
        )
        == 0
    )
    assert (replica.read(RAW).count(), replica.read(DAILY_CURRENT).count()) == (3, 5)
    assert sorted_rows(
        spark.read.parquet(f"{input_dir}/out"), "city", "total_precipitation"
    ) == [("b", 2.0)]


def test_commands_append_to_same_raw_table(spark, warehouse, tmp_path):
    input_dir = append_input_rows(
        tmp_path,
        bronze_payloads=[payload(50, "a", 2, forecast_json(hourly_times(2, [0])))],
        legacy_payloads=[
            (
                1,
                "old",
                "a",
                forecast_json(hourly_times(1, [0])),
                naive_timestamp(1),
                naive_timestamp(1),
            )
        ],
        registry_configs=[registry_row(1, "a")],
        fetch_runs=[run_row(1, 1, 3), run_row(2, 1, 4)],
        api_responses=[response_row(1, "a", forecast_json(hourly_times(3, [0])))],
    )

    def run_and_get_days(*commands: str) -> list[int]:
        for command in commands:
            assert (
                main(
                    [
                        *command.split(),
                        "--inputs",
                        input_dir,
                        "--warehouse",
                        warehouse.folder.root,
                    ]
                )
                == 0
            )
        return [day.day for (day,) in sorted_rows(warehouse.read(DAILY_HISTORY), "day")]

    def stream_and_get_days() -> list[int]:
        assert main(["stream", "history", "--warehouse", warehouse.folder.root]) == 0
        return [
            day.day
            for (day,) in sorted_rows(warehouse.read(STREAMED_DAILY_HISTORY), "day")
        ]

    assert (
        run_and_get_days("build-models", "ingest", "build-models")
        == stream_and_get_days()
        == [2, 3]
    )
    append_input_rows(
        tmp_path,
        api_responses=[response_row(2, "a", forecast_json(hourly_times(4, [0])))],
    )
    assert (
        run_and_get_days("backfill", "stream models", "ingest")
        == stream_and_get_days()
        == [1, 2, 3, 4]
    )
    assert sorted_rows(warehouse.read(RAW), "id", "run_id") == [
        (50, None),
        (51, 1),
        (52, None),
        (53, 2),
    ]


def test_live_load_writes_to_database_only_when_checks_pass(
    spark, tmp_path, monkeypatch
):
    input_dir = append_input_rows(
        tmp_path, registry_configs=[registry_row(1, "a", "b")]
    )

    def run_live_load(times: list[str | None], database: SqlDatabase) -> int:
        # Stub the forecast service with a synthetic response.
        body = forecast_json(times).encode()
        monkeypatch.setattr(
            service, "http_transport", lambda: lambda url, timeout: (200, body)
        )
        location_args = [
            "--inputs",
            input_dir,
            "--warehouse",
            f"{input_dir}/warehouse",
            "--database",
            database.url,
        ]
        return main(["live-load", *location_args, "--url", "https://service.invalid"])

    with configured_database(spark) as database:
        assert (run_live_load(hourly_times(1, [0]), database), database.count(RAW)) == (
            0,
            2,
        )
        assert (run_live_load([None], database), database.count(RAW)) == (1, 2)


def test_failed_check_sets_exit_status(spark, tmp_path, capsys):
    input_dir = append_input_rows(
        tmp_path, bronze_payloads=[payload(1, "a", 1, forecast_json([None]))]
    )
    warehouse_args = ["--warehouse", str(tmp_path / "warehouse")]
    assert main(["build-models", "--inputs", input_dir, *warehouse_args]) == 0
    assert main(["test", *warehouse_args]) == 1
    assert capsys.readouterr().out.count("false") == 4
    assert (main(["withdraw", *warehouse_args]), main(["test", *warehouse_args])) == (
        0,
        0,
    )


def test_queries_are_listed_and_run_by_name(spark, sample_tables, capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    assert main(["query", "last_ingestion", "--inputs", sample_tables]) == 0
    stdout = capsys.readouterr().out
    assert "irrigation_schedule" in stdout and "last_ingestion_text" in stdout
