"""Tests for the three latest-version rules and the dashboard metrics, using payloads small enough to verify by hand."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from skyledger.operators import (
    audits,
    layers,
    lookup,
    panels,
    reports,
    selections,
    summaries,
    versions,
    water,
)
from skyledger.schemas import CHARTED_METRICS, PERIOD_METRICS, TEMPERATURE
from tests.builders import (
    naive_timestamp,
    forecast_json,
    make_df,
    hourly_times,
    utc_timestamp,
    march_date,
    payload,
    sorted_rows,
)

PAYLOADS = [
    payload(
        1,
        "north",
        1,
        forecast_json(
            hourly_times(1, [0, 23, 24]), temp=[20, 30, 10], rain=[0.1, 0.2, 1]
        ),
    ),
    payload(
        2,
        "north",
        2,
        forecast_json(
            hourly_times(2, [1, 2, 24]),
            temp=[22, None, 19],
            rain=[2],
            et0=[2.5, 2.5, 5.1, 9],
        ),
    ),
    payload(3, "north", 3, forecast_json([])),
    payload(4, "south", 2, forecast_json(hourly_times(2, [0]), temp=[15], rain=[4])),
    payload(5, "south", 2, forecast_json(hourly_times(2, [0]), temp=[16], rain=[None])),
    payload(6, "south", 1, forecast_json(hourly_times(2, [0]), temp=[99], rain=[9])),
    payload(
        7,
        "west",
        2,
        forecast_json(hourly_times(3, [0, 0]), temp=["11", 13], rain=[1, 1]),
    ),
]


@pytest.fixture(scope="module")
def payloads(spark):
    return make_df(spark, PAYLOADS)


@pytest.fixture(scope="module")
def labels(spark):
    return make_df(spark, [("north", "North")], "city_labels")


@pytest.fixture(scope="module")
def requests(spark):
    row = (
        1,
        utc_timestamp(3),
        ["north", "south", "west", "east"],
        None,
        None,
        None,
        None,
        None,
    )
    return make_df(spark, [row], "dashboard_requests")


@pytest.fixture(scope="module")
def selected(payloads, labels, requests):
    return selections.select_days(
        requests, lookup.label_cities(versions.best_daily(payloads), labels)
    )


def test_current_payload_is_latest_with_hourly_data(payloads):
    assert sorted_rows(
        versions.build_daily_current(payloads), "bronze_record_id", "day"
    ) == [
        (2, march_date(2)),
        (2, march_date(3)),
        (5, march_date(2)),
        (7, march_date(3)),
    ]


def test_best_daily_takes_whole_day_from_latest_payload_including_nulls(payloads):
    best_daily_df = versions.best_daily(payloads).withColumn(
        "high", water.is_high_demand()
    )
    assert sorted_rows(
        best_daily_df, "city", "day", "bronze_record_id", *CHARTED_METRICS, "high"
    ) == [
        ("north", march_date(1), 1, 25, 30, 0.3, None, None),
        ("north", march_date(2), 2, 22, 22, 2, 5.0, False),
        ("north", march_date(3), 2, 19, 19, None, 5.1, True),
        ("south", march_date(2), 5, 16, 16, None, None, None),
        ("west", march_date(3), 7, 12, 13, 2, None, None),
    ]


def test_best_hourly_can_combine_payloads_within_a_day(payloads):
    kpis_df = summaries.compute_hourly_kpis(versions.best_hourly(payloads)).filter(
        F.col("day") > march_date(1)
    )
    assert sorted_rows(
        kpis_df, "city", "hours", "min_temp", "max_temp", "total_precipitation"
    ) == [
        ("north", 1, 19, 19, 0),
        ("north", 3, 10, 22, 3),
        ("south", 1, 16, 16, 0),
        ("west", 1, 13, 13, 1),
    ]


def test_last_ingestion_ignores_newer_empty_payload(payloads):
    for payloads_df in (payloads, payloads.filter("id <> 3")):
        assert (
            audits.last_ingestion(audits.get_recent_versions(payloads_df))
            .first()
            .last_ingestion_text
            == "02/03/2025 00:00"
        )


def test_period_totals_without_values_are_zero(selected):
    assert sorted_rows(
        panels.summarise_city_periods(selected), "city_label", *PERIOD_METRICS
    ) == [
        ("North", 22, 30, 2.3, 10.1, None),
        ("south", 16, 16, 0, 0, None),
        ("west", 12, 13, 2, 0, None),
    ]


def test_summary_report_uses_display_headers(selected):
    report_df = reports.format_summary_report(panels.summarise_city_periods(selected))
    display_df = reports.to_display_table(report_df, 1, reports.SUMMARY_HEADERS)
    assert display_df.columns[:2] == ["Cidade", "Temp. média (°C)"]
    assert tuple(display_df.first()) == ("North", "22.0", "30.0", "2.3", "10.1", "—")


def test_overview_uses_last_day_across_all_selected_cities(selected):
    assert sorted_rows(panels.compute_overview_kpis(selected)) == [
        (1, march_date(3), "03/03/2025", 15.5, 5.1, 4.3, None)
    ]


def test_city_cards_use_last_day_per_city(selected, requests):
    assert sorted_rows(
        panels.build_city_cards(selected, selections.explode_selected_cities(requests))
    ) == [
        (1, "east", None, None, None, None, None),
        (1, "north", 19, -3, 19, 2.3, 5.1),
        (1, "south", 16, None, 16, 0, None),
        (1, "west", 12, None, 13, 2, None),
    ]


def test_single_selection_is_sorted_in_chart_order(payloads, labels):
    daily_df = selections.get_daily_weather(
        layers.build_daily_history(payloads),
        labels,
        ["south", "north"],
        march_date(2),
        march_date(3),
    )
    assert [(row.day.day, row.city_label) for row in daily_df.collect()] == [
        (2, "North"),
        (2, "south"),
        (3, "North"),
    ]
    hourly_df = selections.get_hourly_weather(
        layers.build_hourly_history(payloads), labels, ["north"], march_date(2)
    )
    assert [
        (row.bronze_record_id, row[TEMPERATURE]) for row in hourly_df.collect()
    ] == [(1, 10), (2, 22), (2, None)]


def test_filter_cities_accepts_list_or_dataframe(payloads, labels):
    assert lookup.filter_cities(payloads, []).count() == 0
    assert sorted_rows(lookup.filter_cities(payloads, labels), "id") == [
        (1,),
        (2,),
        (3,),
    ]


def test_pruning_superseded_blocks_does_not_change_best_hourly(cluster_like):
    rng = random.Random(3)
    hour_blocks = [list(range(start, start + 24)) for start in (0, 24, 48, 5)] + [
        [1, 2, 30]
    ]
    rows, expected = [], {}
    for day, id_ in sorted((rng.randint(1, 4), id_) for id_ in range(60)):
        city, offsets = rng.choice("aaabc"), [
            offset for block in rng.choices(hour_blocks, k=3) for offset in block
        ]
        values = [rng.randint(0, 999) for _ in offsets]
        rows.append(
            payload(
                id_, city, day, forecast_json(hourly_times(1, offsets), temp=values)
            )
        )
        expected |= {
            (city, naive_timestamp(1, offset)): (id_, value)
            for offset, value in zip(offsets, values)
        }
    best_hourly_df = versions.best_hourly(
        make_df(cluster_like, rng.sample(rows, len(rows)))
    )
    assert sorted_rows(
        best_hourly_df, "city", "record_time", "bronze_record_id", TEMPERATURE
    ) == sorted((*key, *latest) for key, latest in expected.items())
