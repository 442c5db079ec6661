"""Test that table maintenance jobs are idempotent and leave unaffected data untouched."""

from __future__ import annotations

import pytest

from skyledger.operators import layers, versions
from skyledger.plans import archive, dashboard, incremental, legacy
from skyledger.schemas import RAW
from tests.builders import (
    assert_same_rows,
    forecast_json,
    make_df,
    hourly_times,
    utc_timestamp,
    march_date,
    payload,
    sorted_rows,
)
from tests.faults import stop_before_commit
from tests.odd_tables import make_edge_case_tables

FIRST_LOAD = [
    payload(5, "a", 3, forecast_json(hourly_times(3, [0, 24 * 7]), temp=[1, 2]))
]
SECOND_LOAD = [
    payload(
        9, "a", 1, forecast_json([*hourly_times(10, [0, 24]), None], temp=[3, 4, 5])
    ),
    payload(2, "b", 9, forecast_json(hourly_times(10, [0]), temp=[6])),
]


@pytest.fixture(scope="module")
def old_rows(spark):
    return make_df(spark, make_edge_case_tables()["legacy_payloads"], "legacy_payloads")


def test_upsert_preserves_newer_rows_and_unaffected_partitions(spark, warehouse):
    initial_df = incremental.upsert_best_daily(make_df(spark, FIRST_LOAD), warehouse)
    first_week_path = warehouse.table(incremental.BEST_DAILY).paths[0]
    with stop_before_commit(incremental.BEST_DAILY, 2):
        incremental.upsert_best_daily(make_df(spark, SECOND_LOAD), warehouse)
    assert_same_rows(warehouse.read(incremental.BEST_DAILY).drop("week"), initial_df)

    for _ in range(2):
        merged_df = incremental.upsert_best_daily(
            make_df(spark, SECOND_LOAD), warehouse
        )
        assert sorted_rows(merged_df, "city", "day", "avg_temp") == [
            ("a", march_date(3), 1),
            ("a", march_date(10), 2),
            ("a", march_date(11), 4),
            ("b", march_date(10), 6),
        ]
    assert first_week_path in warehouse.table(incremental.BEST_DAILY).paths


def test_overlapping_loads_are_deduplicated_without_rewriting_files(spark, warehouse):
    initial_files = set(
        incremental.append_hours_by_day(
            make_df(spark, FIRST_LOAD), warehouse
        ).inputFiles()
    )
    for batch in (FIRST_LOAD + SECOND_LOAD, SECOND_LOAD):
        stored_df = incremental.append_hours_by_day(make_df(spark, batch), warehouse)
    assert_same_rows(
        stored_df.drop("day"),
        layers.build_hourly_history(make_df(spark, FIRST_LOAD + SECOND_LOAD)),
    )
    assert initial_files < set(stored_df.inputFiles())
    assert sorted_rows(
        incremental.read_forecast_day(warehouse, march_date(10)), "bronze_record_id"
    ) == [(2,), (5,), (9,)]


def test_migration_reports_failed_databases_and_is_idempotent(old_rows, warehouse):
    migrated_df = legacy.migrate_timestamps(old_rows, warehouse)
    assert sorted_rows(warehouse.read(legacy.FAILED_MIGRATIONS)) == [("broken", 1, 0)]
    assert_same_rows(legacy.migrate_timestamps(migrated_df, warehouse), migrated_df)


def test_quarantine_splits_rows_without_loss_or_modification(old_rows, warehouse):
    clean_df, quarantined_df = legacy.quarantine_payloads(old_rows, warehouse)
    assert_same_rows(clean_df.union(quarantined_df.drop("verdict")), old_rows)


def test_backfill_assigns_new_ids_and_is_idempotent(spark, old_rows, warehouse):
    warehouse.table(RAW).replace(make_df(spark, FIRST_LOAD))
    merged_df = legacy.backfill(old_rows, warehouse)
    # Seven distinct valid payloads: four in "db", two more in "DB" and one in "broken".
    assert sorted_rows(merged_df, "id") == [(id_,) for id_ in range(5, 5 + 1 + 7)]
    assert sorted_rows(merged_df)[0] == sorted_rows(make_df(spark, FIRST_LOAD))[0]
    deduplicated_df = merged_df.filter("city = 'hub' AND raw_json LIKE '%surplus%'")
    assert sorted_rows(deduplicated_df, "created_at") == [
        (utc_timestamp(8, 0).replace(tzinfo=None),)
    ]
    assert_same_rows(legacy.backfill(old_rows, warehouse), merged_df)


def test_archiving_superseded_payloads_preserves_query_results(spark, warehouse):
    payloads_df = make_df(spark, make_edge_case_tables()[RAW])
    archive.archive_superseded(payloads_df, warehouse)
    live_df = warehouse.read(archive.LIVE_PAYLOADS)
    archived_df = warehouse.read(archive.ARCHIVED_PAYLOADS)
    assert archived_df.count() > 10
    assert_same_rows(live_df.union(archived_df), payloads_df)
    for transform in (
        versions.best_hourly,
        versions.best_daily,
        versions.hourly_current,
    ):
        assert_same_rows(transform(live_df), transform(payloads_df))


def test_dashboard_refresh_overwrites_panels(spark, warehouse):
    for request_id, city in enumerate("ab"):
        requests_df = make_df(
            spark,
            [(request_id, utc_timestamp(10), [city], None, None, None, None, None)],
            "dashboard_requests",
        )
        dashboard.refresh_dashboard(
            make_df(spark, FIRST_LOAD + SECOND_LOAD),
            make_df(spark, [], "city_labels"),
            requests_df,
            warehouse,
        )
    assert all(
        sorted_rows(warehouse.read(panel), "request_id") == [(1,)]
        for panel in dashboard.PANELS
    )
    assert sorted_rows(
        dashboard.read_panel(warehouse, "hourly_report", 1), "city", "temperature_text"
    ) == [("b", "6.0")]
