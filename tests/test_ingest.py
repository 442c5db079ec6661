"""Tests for fetching, ingestion and the daily load job, using mocked API responses."""

from __future__ import annotations

import io
import urllib.error
from unittest import mock
from urllib.parse import parse_qsl, urlsplit

import pytest
from skyledger.plans import daily_load, fetch, ingest
from skyledger.schemas import (
    DAILY_HISTORY,
    HOURLY_CURRENT,
    HOURLY_HISTORY,
    MEASURES,
    RAW,
)
from skyledger.sources.inputs import Inputs
from skyledger.sources.service import ForecastService, http_transport
from tests.builders import (
    append_input_rows,
    response_row,
    assert_same_rows,
    forecast_json,
    make_df,
    hourly_times,
    march_date,
    payload,
    registry_row,
    sorted_rows,
    run_row,
)

REGISTRIES = [registry_row(1, "b", "a"), registry_row(2, "c"), (3, "{", "x", "GMT")]


def test_runs_are_appended_atomically_once_and_in_order(spark, warehouse):
    registries_df = make_df(spark, REGISTRIES, "registry_configs")
    runs_df = make_df(
        spark,
        [run_row(1, 1, 2), run_row(2, 2, 1), run_row(3, 1, 1), run_row(4, 3, 1)],
        "fetch_runs",
    )
    responses = [
        response_row(1, "a"),
        response_row(1, "b"),
        response_row(1, "b"),
        response_row(2, "c"),
        response_row(3, "a"),
    ]

    first_df = ingest.ingest(
        registries_df, runs_df, make_df(spark, responses, "api_responses"), warehouse
    )
    assert sorted_rows(first_df, "id", "run_id", "city") == [
        (1, 2, "c"),
        (2, 1, "b"),
        (3, 1, "a"),
    ]
    assert sorted_rows(warehouse.read(ingest.FAILED_RUNS), "run_id", "outcome") == [
        (3, "no_response"),
        (4, "bad_config"),
    ]
    assert sorted_rows(warehouse.read(ingest.REJECTED_REGISTRIES)) == [
        (3, "bad_json", None)
    ]

    second_df = ingest.ingest(
        registries_df,
        runs_df,
        make_df(spark, [*responses, response_row(3, "b")], "api_responses"),
        warehouse,
    )
    assert sorted_rows(second_df)[:3] == sorted_rows(first_df)
    assert sorted_rows(second_df, "id", "run_id", "city")[3:] == [
        (4, 3, "b"),
        (5, 3, "a"),
    ]
    assert warehouse.table(RAW).comment and all(
        field.metadata["comment"] for field in second_df.schema
    )


def test_removing_city_from_registry_does_not_commit_failed_runs(spark, warehouse):
    runs_df = make_df(spark, [run_row(1, 1, 1), run_row(2, 1, 9)], "fetch_runs")
    responses_df = make_df(
        spark,
        [response_row(1, "a"), response_row(2, "a"), response_row(2, "b", status=400)],
        "api_responses",
    )
    for cities in ("ab", "a"):
        raw_df = ingest.ingest(
            make_df(spark, [registry_row(1, *cities)], "registry_configs"),
            runs_df,
            responses_df,
            warehouse,
        )
    assert raw_df.count() == 0
    assert sorted_rows(warehouse.read(ingest.FAILED_RUNS), "run_id", "outcome") == [
        (1, "no_response"),
        (2, "http_error"),
    ]


def test_failed_run_is_retried_once(spark, warehouse, tmp_path):
    def fake_transport(url: str, timeout: float) -> tuple[int, bytes]:
        params = dict(parse_qsl(urlsplit(url).query))
        if params["latitude"] == "-21.0" and not (tmp_path / "timed out").exists():
            (tmp_path / "timed out").touch()
            raise TimeoutError
        return (
            (500, b"")
            if params["timezone"] == "Nowhere"
            else (200, f'["{url}", {timeout}]'.encode())
        )

    registries_df = make_df(
        spark, [*REGISTRIES, (4, REGISTRIES[1][1], "x", "Nowhere")], "registry_configs"
    )
    service = ForecastService(
        "https://service.invalid/v1?model=x",
        timeout_seconds=7,
        tasks=2,
        transport=fake_transport,
    )
    outcomes_df = fetch.fetch_and_ingest(
        registries_df, service, warehouse, retry_delay_seconds=0
    )

    assert sorted_rows(
        outcomes_df, "registry_id", "attempt", "outcome", "recovered"
    ) == [
        (1, 1, "no_response", True),
        (1, 2, "committed", False),
        (2, 1, "committed", False),
        (3, 1, "bad_config", False),
        (4, 1, "http_error", False),
        (4, 2, "http_error", False),
    ]
    json_by_city = dict(sorted_rows(warehouse.read(RAW), "city", "raw_json"))
    query = f"latitude=-21.0&longitude=-47.5&hourly=cloud_cover%2C{'%2C'.join(MEASURES)}&timezone=America%2FSao_Paulo"
    assert list(json_by_city) == ["a", "b", "c"]
    assert json_by_city["a"] == f'["https://service.invalid/v1?model=x&{query}", 7]'


def test_transport_returns_status_and_body_on_http_error():
    http_error = urllib.error.HTTPError(
        "https://service.invalid", 429, "busy", None, io.BytesIO(b"later")
    )
    with mock.patch("urllib.request.urlopen", side_effect=http_error) as mock_urlopen:
        assert http_transport()("https://service.invalid", 3) == (429, b"later")
    mock_urlopen.assert_called_once_with("https://service.invalid", timeout=3)


def test_transport_returns_response_on_success_and_raises_on_timeout():
    with mock.patch("urllib.request.urlopen") as mock_urlopen:
        mock_urlopen.return_value.__enter__.return_value = mock.Mock(
            status=200, read=lambda: b"{}"
        )
        assert http_transport()("https://service.invalid", 3) == (200, b"{}")
    with mock.patch("urllib.request.urlopen", side_effect=TimeoutError), pytest.raises(
        OSError
    ):
        http_transport()("https://service.invalid", 3)


def test_existing_raw_table_is_imported_idempotently_and_accepts_new_runs(
    spark, warehouse
):
    existing_rows = [payload(7, "c", 1, "{}"), payload(40, "c", 1, "[]")]
    for count in (1, 2, 2):
        ingest.adopt(make_df(spark, existing_rows[:count]), warehouse)
    fetch_logs = make_df(spark, [run_row(1, 2, 2)], "fetch_runs"), make_df(
        spark, [response_row(1, "c")], "api_responses"
    )
    ingest.ingest(
        make_df(spark, REGISTRIES, "registry_configs"), *fetch_logs, warehouse
    )
    raw_df = ingest.adopt(make_df(spark, existing_rows), warehouse).read()
    assert sorted_rows(raw_df, "id", "run_id") == [(7, None), (40, None), (41, 1)]
    assert_same_rows(
        raw_df.filter("run_id IS NULL").drop("run_id"), make_df(spark, existing_rows)
    )
    for id_ in (8, 41):
        with pytest.raises(ingest.IdConflictError):
            ingest.adopt(
                make_df(spark, [*existing_rows, payload(id_, "c", 3, "{}")]), warehouse
            )


def test_directly_copied_raw_table_accepts_new_runs(spark, warehouse):
    warehouse.table(RAW).replace(make_df(spark, [payload(7, "c", 1, "{}")]))
    fetch_logs = make_df(spark, [run_row(1, 2, 2)], "fetch_runs"), make_df(
        spark, [response_row(1, "c")], "api_responses"
    )
    raw_df = ingest.ingest(
        make_df(spark, REGISTRIES, "registry_configs"), *fetch_logs, warehouse
    )
    assert sorted_rows(raw_df, "id", "run_id") == [(7, None), (8, 1)]


def test_daily_load_ingests_late_retry_without_replica(spark, warehouse, tmp_path):
    input_dir = append_input_rows(
        tmp_path,
        registry_configs=REGISTRIES,
        fetch_runs=[run_row(1, 2, 1)],
        api_responses=[],
    )
    first_df = daily_load.run_daily_load(Inputs(spark, input_dir), warehouse)
    append_input_rows(
        tmp_path,
        fetch_runs=[run_row(2, 2, 1, 2)],
        api_responses=[response_row(2, "c", forecast_json(hourly_times(1, [0])))],
    )
    second_df = daily_load.run_daily_load(Inputs(spark, input_dir), warehouse)
    assert sorted_rows(first_df) == [(march_date(1), 0, 1, 0, 0, 0, 0, 0, 0, False, 0)]
    assert sorted_rows(second_df) == [(march_date(1), 1, 1, 1, 1, 1, 1, 1, 0, False, 0)]
