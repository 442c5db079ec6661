"""Each stream equals its batch form, whatever the order, the batch boundaries and the stops."""

from __future__ import annotations

import random
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from skyledger.plans import incremental, ingest
from skyledger.queries import streams
from skyledger.schemas import DAILY_CURRENT, DAILY_HISTORY, RAW
from skyledger.sources import landing
from skyledger.sources.inputs import Inputs
from skyledger.sources.warehouse import Warehouse
from skyledger.streaming import monitors, responses
from tests.builders import (
    append_input_rows,
    response_row,
    assert_same_rows,
    run_reference_sql,
    forecast_json,
    make_df,
    hourly_times,
    payload,
    registry_row,
    sorted_rows,
    run_row,
)
from tests.faults import stop_before_commit, unreadable
from tests.odd_tables import make_edge_case_tables


@pytest.fixture
def deliver_in_parts(spark, warehouse, tmp_path, monkeypatch):
    """Run a query three times in one warehouse as its shuffled input arrives, and stop it once mid-batch."""
    monkeypatch.setattr(Warehouse, "scratch", lambda *_: warehouse)

    def deliver(query, source: str, last_table: str) -> str:
        tables = make_edge_case_tables()
        rows = tables.pop(source)
        random.Random(4).shuffle(rows)
        again = rows[0::3] if source == "api_responses" else []

        folder = append_input_rows(
            tmp_path / "in puts", **tables, **{source: rows[0::3]}
        )
        query(spark, folder)
        append_input_rows(Path(folder), **{source: rows[1::3]})
        with stop_before_commit(last_table, 2):
            query(spark, folder)
        append_input_rows(Path(folder), **{source: rows[2::3] + again})
        assert_same_rows(
            query(spark, folder), run_reference_sql(query.__name__, folder)
        )
        return folder

    return deliver


def test_best_daily_prefers_newer_payloads_to_late_ones(deliver_in_parts):
    deliver_in_parts(streams.stream_best_daily, RAW, "best_daily")


def test_alerts_follow_the_order_of_versions(deliver_in_parts):
    deliver_in_parts(streams.stream_demand_alerts, RAW, monitors.DEMAND_ALERTS)


def test_a_call_that_is_delivered_again_counts_once(deliver_in_parts):
    deliver_in_parts(
        streams.stream_fetch_health, "api_responses", responses.SERVICE_HEALTH
    )


def test_runs_are_committed_once(warehouse, deliver_in_parts):
    deliver_in_parts(
        streams.stream_run_commit, "api_responses", responses.PENDING_RESPONSES
    )
    assert sorted_rows(warehouse.read(RAW), "id") == [(id_,) for id_ in range(1, 6)]


def test_an_incomplete_run_waits_for_its_last_answer(spark, warehouse, tmp_path):
    append_input_rows(
        tmp_path,
        registry_configs=[registry_row(1, "a", "b")],
        fetch_runs=[run_row(1, 1, 1)],
    )
    inputs = Inputs(spark, tmp_path)
    sizes = []
    for answers in (
        [response_row(1, "a"), response_row(1, "a"), response_row(1, "other")],
        [response_row(1, "b")],
    ):
        append_input_rows(tmp_path, api_responses=answers)
        stored = responses.commit_runs(
            inputs.stream("api_responses"), inputs, warehouse
        )
        sizes.append(
            (
                stored.count(),
                warehouse.read(responses.PENDING_RESPONSES).distinct().count(),
            )
        )
    assert sizes == [(0, 1), (2, 0)]


def test_the_models_catch_up_after_a_stop_behind_the_raw_table(
    spark, warehouse, tmp_path
):
    append_input_rows(
        tmp_path,
        registry_configs=[registry_row(1, "a")],
        fetch_runs=[run_row(1, 1, 1), run_row(2, 1, 2)],
    )
    inputs = Inputs(
        spark,
        append_input_rows(
            tmp_path,
            api_responses=[response_row(2, "a", forecast_json(hourly_times(2, [0])))],
        ),
    )
    with stop_before_commit(DAILY_CURRENT, 1):
        responses.commit_runs(
            inputs.stream("api_responses"), inputs, warehouse, with_models=True
        )
    assert (
        warehouse.read(RAW).count() == 1 and not warehouse.table(DAILY_HISTORY).exists
    )

    append_input_rows(
        tmp_path,
        api_responses=[response_row(1, "a", forecast_json(hourly_times(1, [0])))],
    )
    responses.commit_runs(
        inputs.stream("api_responses"), inputs, warehouse, with_models=True
    )
    assert sorted_rows(warehouse.read(DAILY_HISTORY), "bronze_record_id") == [
        (1,),
        (2,),
    ]
    assert sorted_rows(warehouse.read(DAILY_CURRENT), "bronze_record_id") == [(1,)]


def test_a_new_forecast_leaves_the_files_of_other_cities_unread(spark, warehouse):
    def upsert(day: int, cities: str) -> None:
        rows = [
            payload(
                100 * day + ord(city), city, day, forecast_json(hourly_times(day, [0]))
            )
            for city in cities
        ]
        incremental.upsert_current_forecast(
            make_df(spark, rows), warehouse, buckets=1000 * day
        )

    upsert(1, "abc")
    tables = map(
        warehouse.read, (incremental.CURRENT_FORECAST, incremental.CURRENT_VERSIONS)
    )
    others = [
        rows.filter("city <> 'a'").select("_metadata.file_path").collect()
        for rows in tables
    ]
    with unreadable(file for (file,) in others[0] + others[1]):
        upsert(2, "a")
    assert sorted_rows(
        incremental.read_current_forecast(warehouse), "bronze_record_id"
    ) == [(198,), (199,), (297,)]


def test_a_batch_of_answers_parses_only_its_own_registries(
    spark, warehouse, tmp_path, monkeypatch
):
    parsed = []
    check = responses.registry.check_registries
    monkeypatch.setattr(
        responses.registry,
        "check_registries",
        lambda rows: parsed.append(rows) or check(rows),
    )
    registries = [registry_row(id_, "a") for id_ in range(5)]
    runs = [run_row(10 + id_, id_, 1) for id_ in range(5)]
    append_input_rows(
        tmp_path,
        registry_configs=registries,
        fetch_runs=runs,
        api_responses=[response_row(11, "a"), response_row(13, "a")],
    )
    inputs = Inputs(spark, tmp_path)
    assert (
        responses.commit_runs(inputs.stream("api_responses"), inputs, warehouse).count()
        == 2
    )
    assert [sorted_rows(rows, "registry_id") for rows in parsed] == [[(1,), (3,)]]


def test_landing_files_of_a_new_date_leave_all_that_was_loaded_unread(
    spark, warehouse, tmp_path
):
    def load(*answers: tuple):
        landing.save_responses(
            make_df(spark, answers, "api_responses"), str(tmp_path / "landing")
        )
        return responses.load_landing_folder(str(tmp_path / "landing"), warehouse)

    earlier = [
        *load(response_row(1, "a"), response_row(1, "b", "")),
        warehouse.read(responses.LOADED_RESPONSES),
    ]
    with unreadable(file for rows in earlier for file in rows.inputFiles()):
        accepted, _ = load(response_row(2, "a", minute=24 * 60))
    assert sorted_rows(accepted, "run_id") == [(1,), (2,)]


def test_a_stream_without_files_still_has_its_table(spark, warehouse, tmp_path):
    (tmp_path / f"{RAW}.parquet").mkdir()
    assert (
        monitors.monitor_quality(Inputs(spark, tmp_path).stream(RAW), warehouse).count()
        == 0
    )


@pytest.mark.parametrize("of_files", [True, False])
def test_with_an_interval_a_stream_takes_up_new_payloads_until_it_is_stopped(
    spark, warehouse, tmp_path, of_files
):
    def wait_for(payloads: int) -> None:
        deadline = time.monotonic() + 90
        while warehouse.table(monitors.QUALITY_BY_DATE).version < payloads:
            assert time.monotonic() < deadline and not running.done()
            time.sleep(0.2)

    inputs = Inputs(
        spark, append_input_rows(tmp_path, bronze_payloads=[payload(1, "a", 1, "{}")])
    )
    ingest.adopt(inputs.payloads, warehouse)
    source = inputs.stream(RAW) if of_files else warehouse
    with ThreadPoolExecutor(1) as pool:
        running = pool.submit(monitors.monitor_quality, source, warehouse, "1 second")
        try:
            wait_for(1)
            append_input_rows(tmp_path, bronze_payloads=[payload(2, "a", 1, "{}")])
            ingest.adopt(inputs.payloads, warehouse)
            wait_for(2)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert sorted_rows(running.result(), "payloads") == [(2,)]


def test_landing_files_are_loaded_once_and_corrupt_lines_are_set_aside(
    spark, warehouse, tmp_path
):
    folder = tmp_path / "landing"
    body = '{\r\n "name": "são \U0001f327", "hourly": {"time": [1, 2]}}'
    answers = make_df(
        spark,
        [response_row(1, " a\n", body), response_row(1, "b", "")],
        "api_responses",
    )
    landing.save_responses(answers, str(folder))
    # A cut-off line, made up for the test.
    (folder / "torn.json").write_text('{"run_id": 2, "ci\n')
    responses.load_landing_folder(str(folder), warehouse)

    landing.save_responses(answers, str(folder))
    accepted, quarantined = responses.load_landing_folder(str(folder), warehouse)
    assert_same_rows(accepted.drop("hours"), answers.filter("city <> 'b'"))
    assert sorted_rows(quarantined, "verdict", "body") == [
        ("bad_body", ""),
        ("corrupt_line", '{"run_id": 2, "ci'),
    ]
