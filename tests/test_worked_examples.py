"""Tests of query boundary conditions against hand-computed expected results."""

from __future__ import annotations

import pytest

from skyledger.operators import reports
from skyledger.queries.catalog import QUERIES
from skyledger.schemas import AVG_TEMP, MAX_TEMP, RAIN, TEMPERATURE, TOTAL_RAIN, WIND
from tests.builders import (
    append_input_rows,
    naive_timestamp,
    forecast_json,
    hourly_times,
    utc_timestamp,
    march_date,
    payload,
    sorted_rows,
)


@pytest.fixture
def store(spark, tmp_path):
    """Provide a factory that writes payloads and requests, then returns a function that runs a query by name."""

    def write_inputs(*payloads: tuple, requests: tuple = ()):
        input_dir = append_input_rows(
            tmp_path,
            bronze_payloads=payloads,
            dashboard_requests=requests,
            city_labels=[("a", "A")],
        )
        return lambda name: QUERIES[name](spark, input_dir)

    return write_inputs


def forecast_payload(
    id_: int,
    city: str,
    ingestion_day: int,
    forecast_day: int,
    offsets: list[float],
    **series: list,
) -> tuple:
    return payload(
        id_,
        city,
        ingestion_day,
        forecast_json(hourly_times(forecast_day, offsets), **series),
    )


def daily_payload(city: str, days: list[int], **series: list) -> tuple:
    """Build the only payload for a city, with one hourly record on each given day."""
    return forecast_payload(
        ord(city), city, 1, 1, [24 * (day - 1) for day in days], **series
    )


def request(
    request_id: int, requested_at, cities: list, metric: str | None = None
) -> tuple:
    return (
        request_id,
        requested_at,
        cities,
        march_date(1),
        march_date(2),
        metric,
        None,
        None,
    )


def test_revisions_order_by_time_then_id_and_keep_last_value_of_duplicate_hour(store):
    run_query = store(
        forecast_payload(
            9, "a", 1, 1, [0, 1, 1, 2], temp=[10, 99, 20, None], rain=[0.1, 9, 0.2, 1]
        ),
        forecast_payload(
            3, "a", 2, 1, [0, 1, 2, 3], temp=[11, 17, 5, 5], rain=[0.3, 0.3]
        ),
        forecast_payload(4, "a", 2, 5, [0], temp=[1]),
        payload(5, "a", 3, "{}"),
    )
    assert sorted_rows(run_query("forecast_revisions")) == [
        ("a", 3, 9, 3, -1, 3, 0.3),
        ("a", 4, 3, 0, None, None, None),
    ]


def test_error_and_skill_include_only_hours_with_same_day_final_version(store):
    run_query = store(
        forecast_payload(
            1, "a", 1, 2, [0, 1, 24], temp=[11, 13, 50], rain=[0.5, 0.5, 9]
        ),
        forecast_payload(2, "a", 2, 2, [0, 1, 24], temp=[10, 20, 0], rain=[0.99]),
    )
    assert sorted_rows(run_query("lead_time_error")) == [
        (RAIN, 1, 1, -0.49, 0.49, 0.49),
        (TEMPERATURE, 1, 2, -3, 4, 5),
    ]
    assert sorted_rows(run_query("rain_forecast_skill")) == [(1, 0, 0, 1, 0, None, 1)]


def test_spread_interpolates_median_and_counts_exactly_1mm_as_wet(store):
    versions = [(20, 1), (21, 0.99), (26, None), (30, 0), (None, 4)]
    run_query = store(
        *[
            forecast_payload(id_, "a", 1, 2, [0], temp=[t], rain=[r])
            for id_, (t, r) in enumerate(versions)
        ]
    )
    assert sorted_rows(run_query("forecast_spread")) == [
        ("a", march_date(2), 5, 20, 23.5, 30, 0.5)
    ]


def test_single_newer_hour_supersedes_daily_record_but_not_other_hours(store):
    run_query = store(
        forecast_payload(1, "a", 1, 1, [0, 24, 25], rain=[1, 2, 3]),
        forecast_payload(2, "a", 2, 2, [1], rain=[0.5]),
    )
    assert sorted_rows(run_query("latest_rules_comparison")) == [
        ("a", march_date(1), 1, 1, None, 1, False, False),
        ("a", march_date(2), 0.5, 2.5, 0.5, 2, True, True),
    ]


def test_water_balance_window_looks_back_six_calendar_days(store):
    run_query = store(
        daily_payload("a", [1, 2, 7, 8], rain=[0.3, 5, 2, 0], et0=[0.1, None, 1, 4])
    )
    assert [row[2:] for row in sorted_rows(run_query("water_balance_rolling"))] == [
        (0.2, 0.2, 1, 0.2),
        (None, 0.2, 1, 0.2),
        (1, 1.2, 2, 1.2),
        (-4, -3, 2, -2.8),
    ]


def test_high_demand_spell_ends_at_exactly_5mm_or_missing_day(store):
    run_query = store(
        daily_payload("a", [1, 2, 3, 4, 6], et0=[5.1, 6, 5, 7, 8], rain=[1, None, 9])
    )
    assert [row[1:] for row in sorted_rows(run_query("high_demand_spells"))] == [
        (march_date(1), march_date(2), 2, 11.1, 6, 1),
        (march_date(4), march_date(4), 1, 7, 7, 0),
        (march_date(6), march_date(6), 1, 8, 8, 0),
    ]


def test_deficit_of_exactly_25mm_does_not_trigger_irrigation(store):
    run_query = store(
        daily_payload("a", [1, 2, 3, 9, 10], et0=[1, 24.9, 0.1, 0.1, None], rain=[7])
    )
    assert [row[2:] for row in sorted_rows(run_query("irrigation_schedule"))] == [
        (0, 0, 0),
        (24.9, 0, 0),
        (25, 0, 0),
        (0, 25.1, 1),
        (0, 0, 1),
    ]


def test_wet_hours_exactly_six_hours_apart_are_one_event(store):
    run_query = store(
        forecast_payload(1, "a", 1, 1, [20, 22, 26, 30, 33], rain=[2, 0, 2, -1, 0.1])
    )
    assert [row[1:] for row in sorted_rows(run_query("rain_events"))] == [
        (
            naive_timestamp(1, 20),
            naive_timestamp(2, 2),
            2,
            4,
            2,
            naive_timestamp(1, 20),
        ),
        (
            naive_timestamp(2, 9),
            naive_timestamp(2, 9),
            1,
            0.1,
            0.1,
            naive_timestamp(2, 9),
        ),
    ]


def test_gap_fill_interpolates_six_hour_gap_but_not_seven_hour_gap(store):
    run_query = store(
        forecast_payload(
            1, "a", 1, 1, [0, 2, 2.5, 6, 13, 14], temp=[10, None, 99, 13, 0, None]
        )
    )
    assert [row[2:] for row in sorted_rows(run_query("hourly_gap_fill"))] == [
        (10, "given"),
        *[(10 + hour / 2, "interpolated") for hour in range(1, 6)],
        (13, "given"),
        *[(None, "missing")] * 6,
        (0, "given"),
        (None, "missing"),
    ]


def test_utc_alignment_requires_integer_offset_of_at_most_one_day(store):
    offsets = {"a": -10800, "b": 19800, "c": 86400, "d": 86401, "e": 3600.0}
    json_by_city = {
        city: forecast_json(hourly_times(2, [0]), {"utc_offset_seconds": offset})
        for city, offset in offsets.items()
    }
    run_query = store(
        *[
            payload(ord(city), city, 1, raw_json)
            for city, raw_json in json_by_city.items()
        ]
    )
    assert sorted_rows(
        run_query("hourly_utc_alignment"), "city", "record_instant", "lead_hours"
    ) == [
        ("a", naive_timestamp(2, 3), 24),
        ("b", naive_timestamp(1, 18.5), 15.5),
        ("c", naive_timestamp(1, 0), -3),
        ("d", None, None),
        ("e", None, None),
    ]


def test_as_of_join_includes_payloads_stored_at_or_before_request_time(store):
    late_payload = payload(
        2, "a", 2, forecast_json(hourly_times(2, [0]), temp=[2]), stored_on=4
    )
    request_times = [
        utc_timestamp(1, 2.99),
        utc_timestamp(1),
        utc_timestamp(4, 2.99),
        utc_timestamp(4),
    ]
    requests = [
        request(request_id, requested_at, ["a", "a"])
        for request_id, requested_at in enumerate(request_times)
    ]
    run_query = store(
        forecast_payload(1, "a", 1, 2, [0], temp=[1]), late_payload, requests=requests
    )
    actual = sorted_rows(
        run_query("daily_as_of_request"), "request_id", AVG_TEMP, "superseded"
    )
    assert actual == [(1, 1, True), (2, 1, True), (3, 2, False)]


def test_lower_id_has_empty_validity_interval_on_timestamp_tie(store):
    run_query = store(
        forecast_payload(9, "a", 1, 3, [0]),
        forecast_payload(5, "a", 2, 3, [0]),
        forecast_payload(4, "a", 2, 3, [0]),
    )
    assert [row[2:7] for row in sorted_rows(run_query("daily_version_intervals"))] == [
        (4, 2, naive_timestamp(2, 3), naive_timestamp(2, 3), False),
        (5, 3, naive_timestamp(2, 3), None, True),
        (9, 1, naive_timestamp(1, 3), naive_timestamp(2, 3), False),
    ]


def test_empty_payload_does_not_fill_ingestion_gap_but_extends_date_range(store):
    empty_payloads = [payload(8, "a", 3, "{}"), payload(9, "never", 6, "{}")]
    run_query = store(
        forecast_payload(1, "a", 1, 1, [0]),
        forecast_payload(2, "a", 4, 4, [0]),
        *empty_payloads,
    )
    assert sorted_rows(run_query("ingestion_gaps")) == [
        ("a", march_date(2), march_date(3), 2, False),
        ("a", march_date(5), march_date(6), 2, True),
    ]


def test_redundancy_check_ignores_order_and_formatting_but_not_city_or_duplicate_hours(
    store,
):
    run_query = store(
        forecast_payload(7, "a", 1, 1, [0, 1], temp=[1, None]),
        forecast_payload(2, "a", 2, 1, [1, 0], temp=[None, "1.0"], uv=[5]),
        forecast_payload(3, "a", 2, 1, [0, 0, 1], temp=[1, 1]),
        forecast_payload(4, "A", 2, 1, [0, 1], temp=[1, None]),
    )
    assert sorted_rows(run_query("redundant_payloads")) == [("a", 2, 7, 2)]


def test_weekly_rollup_starts_on_monday_and_weights_city_days_equally(store):
    run_query = store(
        daily_payload("a", [2, 3], temp=[10, 20], rain=[0.1, 0.2]),
        daily_payload("b", [3], temp=[60]),
    )
    assert [row[:7] for row in sorted_rows(run_query("weekly_rollup"))] == [
        ("all", None, None, 3, 30, 60, 0.3),
        ("city", "a", None, 2, 15, 20, 0.3),
        ("city", "b", None, 1, 60, 60, 0),
        ("city_week", "a", march_date(-4), 1, 10, 10, 0.1),
        ("city_week", "a", march_date(3), 1, 20, 20, 0.2),
        ("city_week", "b", march_date(3), 1, 60, 60, 0),
        ("week", None, march_date(-4), 1, 10, 10, 0.1),
        ("week", None, march_date(3), 2, 40, 60, 0.2),
    ]


def test_rankings_round_to_six_decimals_but_top_cities_use_exact_values(store):
    max_temps = {"a": 20, "b": 20.0000004, "c": None, "d": 20.000001} | dict.fromkeys(
        "efghijklm", 0
    )
    requests = [
        request(1, utc_timestamp(2), list("dcba"), MAX_TEMP),
        request(2, utc_timestamp(2), ["a"], "MAX_TEMP"),
    ]
    run_query = store(
        *[
            daily_payload(city, [1], temp=[max_temp])
            for city, max_temp in max_temps.items()
        ],
        requests=requests,
    )

    def get_city_order(query_name: str) -> str:
        return "".join(
            city
            for _, city in sorted_rows(
                run_query(query_name).filter(f"metric = '{MAX_TEMP}'"),
                "city_rank",
                "city",
            )
        )

    assert (get_city_order("city_ranking"), get_city_order("all_cities_ranking")) == (
        "dabc",
        "dabefghijklmc",
    )
    assert get_city_order("daily_top_cities") == "dbaefghijk"
    report_rows = sorted_rows(
        run_query("ranking_report"), "city_rank", "city_label", "value_text"
    )
    assert (report_rows[1], report_rows[3], len(report_rows)) == (
        (2, "A", "20.0°C"),
        (4, "c", "—"),
        4,
    )


def test_dashboard_overview_charts_and_drill_down(store):
    series = {
        "temp": [9, 20, 21.5],
        "rain": [1, 0.1, 0.2],
        "humidity": [0, 40, 50],
        "et0": [7, 2],
        WIND: [3, 5, 7],
    }
    out_of_range_request = (
        2,
        utc_timestamp(2),
        ["a"],
        march_date(1),
        march_date(1),
        None,
        None,
        march_date(2),
    )
    run_query = store(
        forecast_payload(1, "a", 1, 1, [0, 29, 26], **series),
        requests=[request(1, utc_timestamp(2), [None, "a"]), out_of_range_request],
    )

    assert sorted_rows(run_query("overview_report"))[0] == (
        1,
        "02/03/2025",
        "20.8 °C",
        "1.3 mm",
        "2.0 mm/dia",
        "4.5 km/h",
    )
    assert sorted_rows(run_query("drill_down_report")) == [
        (1, "a", march_date(2), "20.0 °C", "21.5 °C", "0.3 mm", "45.0 %")
    ]
    rain_df = run_query("selection_series").filter(
        f"request_id = 1 AND metric = '{TOTAL_RAIN}'"
    )
    assert sorted_rows(rain_df, "point_number", "city_label", "metric_value") == [
        (1, "A", 1),
        (2, "A", 0.3),
    ]
    points = sorted_rows(run_query("selection_hourly_series"))
    assert len(points) == 8
    assert [row[4:] for row in points[:2]] == [
        (1, naive_timestamp(2, 2), None),
        (2, naive_timestamp(2, 5), 2),
    ]
    display_df = reports.to_display_table(
        run_query("hourly_report"), 1, reports.HOURLY_HEADERS
    )
    assert tuple(display_df.first()) == (
        naive_timestamp(2, 2),
        "21.5",
        "50",
        "0.20",
        "—",
    )
