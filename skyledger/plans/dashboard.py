"""Compute and store every dashboard panel for all requests in one run."""

from __future__ import annotations

import datetime
from collections.abc import Mapping, Sequence
from functools import cache, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.clock import local_day
from skyledger.operators import (
    audits,
    layers,
    panels,
    reports,
    selections,
    summaries,
    versions,
)
from skyledger.operators.joins import bloom_prefilter
from skyledger.operators.lookup import label_cities
from skyledger.schemas import (
    CHARTED_MEASURES,
    DAILY_CURRENT,
    DAILY_HISTORY,
    DAILY_METRICS,
    HOURLY_HISTORY,
    MEASURES,
    PAYLOADS,
)
from skyledger.session import checkpoint, run_concurrently
from skyledger.sources.warehouse import Table, Warehouse

HOURLY_SERIES = "selection_hourly_series"
OVERVIEW = "overview_kpis"
# Maps each panel table, except the hourly series, to its row count column in the refresh report.
PANELS = {
    "selection_daily": "daily_rows",
    OVERVIEW: "overview_rows",
    "city_period_summary": "summary_rows",
    "city_ranking": "ranking_rows",
    "city_cards": "card_rows",
    "hourly_report": "hourly_rows",
}

_EPOCH = datetime.date(1970, 1, 1)


def build_daily_panel(selected_days: DataFrame) -> DataFrame:
    """Return the selected days with the row position and columns that the charts expect."""
    positioned_df = selections.with_chart_position(selected_days)
    return positioned_df.select(
        "request_id", "row_position", "city", "city_label", "day", *DAILY_METRICS
    )


def refresh_from_replica(
    replica: Warehouse, labels: DataFrame, requests: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Like ``refresh_dashboard``, but use a consistent replica snapshot so that only published data appears.

    Raw payloads are not read, and the history tables are pruned to the days covered by the requests.
    The panels are empty until the models are first published.
    """
    hourly_table, daily_table, current_table = replica.snapshot(
        [HOURLY_HISTORY, DAILY_HISTORY, DAILY_CURRENT]
    )
    if current_table.exists:
        periods = (
            selections.resolve_requests(requests)
            .filter("size(cities) > 0")
            .select("period_start", "period_end")
        )
        drill_downs = selections.get_valid_drill_downs(requests).select(
            *versions.CITY_DAY_KEYS
        )
        day_ranges = _collect_day_ranges(
            {HOURLY_HISTORY: drill_downs.select("day", "day"), DAILY_HISTORY: periods}
        )
        # Prefilter to the requested drill-downs to avoid ranking versions of unused hours.
        hourly_df = bloom_prefilter(
            _filter_day_ranges(hourly_table, day_ranges[HOURLY_HISTORY]).withColumn(
                "day", local_day()
            ),
            drill_downs,
        )
        daily_df = _filter_day_ranges(daily_table, day_ranges[DAILY_HISTORY])
        current_df = current_table.read()
    else:
        hourly_df = layers.build_hourly_history(
            replica.spark.createDataFrame([], PAYLOADS)
        )
        daily_df = current_df = layers.aggregate_daily(hourly_df)
    _write_panels(
        versions.newest_days(daily_df),
        selections.get_latest_stored_hours(hourly_df),
        labels,
        requests,
        warehouse,
    )
    return _build_refresh_report(requests, warehouse, audits.last_ingestion(current_df))


def refresh_dashboard(
    payloads: DataFrame, labels: DataFrame, requests: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Rebuild the panels, parsing the raw payloads once, and return each request's status and row counts.

    Each file is sorted by ``request_id`` to enable data skipping when reading a single request.
    All panels are staged first and then committed together.
    """
    blocks = versions.get_candidate_blocks(payloads, MEASURES)
    daily_df = checkpoint(
        versions.get_latest_days_from_blocks(blocks, MEASURES, DAILY_METRICS)
    )
    hourly_df = versions.get_latest_hours(
        blocks.drop(*set(MEASURES) - set(CHARTED_MEASURES)), CHARTED_MEASURES
    )
    _write_panels(
        versions.drop_null_days(daily_df), hourly_df, labels, requests, warehouse
    )
    return _build_refresh_report(requests, warehouse, audits.last_ingestion(daily_df))


def read_panel(warehouse: Warehouse, panel: str, request_id: int) -> DataFrame:
    """Read the rows of a stored panel for one request."""
    return warehouse.read(panel).filter(F.col("request_id") == request_id)


def _collect_day_ranges(
    periods: Mapping[str, DataFrame],
) -> dict[str, list[tuple[int, int]]]:
    """Collect each history table's (start, end) date ranges as pairs of epoch days, using a single query."""
    tagged_dfs = [
        df.toDF("start", "end").withColumn("history", F.lit(name))
        for name, df in periods.items()
    ]
    ranges_df = reduce(DataFrame.union, tagged_dfs).withColumns(
        {"start": F.unix_date("start"), "end": F.unix_date("end")}
    )
    # Safe to collect: there is at most one row per history table and start day.
    longest_ranges = ranges_df.groupBy("history", "start").max("end").collect()
    return {
        name: [
            (start, end)
            for table_name, start, end in longest_ranges
            if table_name == name
        ]
        for name in periods
    }


def _filter_day_ranges(
    history_table: Table, day_ranges: Sequence[tuple[int, int]]
) -> DataFrame:
    """Read a published history table, pruning partitions outside ``day_ranges`` if it is partitioned."""
    if not history_table.partition_by:
        return history_table.read()

    @cache
    def is_in_range(day: str) -> bool:
        try:
            epoch_day = (datetime.date.fromisoformat(day) - _EPOCH).days
        except ValueError:
            # Spark supports a wider date range than Python. Keep the partition and let the joins filter it.
            return True
        return any(start <= epoch_day <= end for start, end in day_ranges)

    return history_table.read_partitions(is_in_range)


def _write_panels(
    daily_df: DataFrame,
    hourly_df: DataFrame,
    labels: DataFrame,
    requests: DataFrame,
    warehouse: Warehouse,
) -> None:
    selected_days = checkpoint(
        selections.select_days(requests, label_cities(daily_df, labels))
    )
    # Checkpoint these because each is used by two panels.
    selected_hours = checkpoint(
        selections.select_hours(requests, label_cities(hourly_df, labels))
    )
    summary_df = checkpoint(panels.summarise_city_periods(selected_days))
    panel_dfs = {
        "selection_daily": build_daily_panel(selected_days),
        OVERVIEW: panels.compute_overview_kpis(selected_days),
        "city_period_summary": summary_df.drop("metric"),
        "city_ranking": panels.city_ranking(summary_df),
        "city_cards": panels.build_city_cards(
            selected_days, selections.explode_selected_cities(requests)
        ),
        "hourly_report": reports.hourly_report(selected_hours),
        HOURLY_SERIES: summaries.build_drill_down_series(selected_hours),
    }
    tables = [warehouse.table(name) for name in panel_dfs]
    staged_panels = run_concurrently(
        warehouse.spark,
        lambda table: table.stage(
            panel_dfs[table.name].sortWithinPartitions("request_id")
        ),
        tables,
    )
    with warehouse.together(tables):
        for table, staged_panel in zip(tables, staged_panels):
            table.replace(staged_panel)


def _build_refresh_report(
    requests: DataFrame, warehouse: Warehouse, freshness_df: DataFrame
) -> DataFrame:
    panel_dfs = [
        warehouse.read(name).select("request_id", F.lit(name).alias("panel"))
        for name in PANELS
    ]
    count_exprs = [F.count_if(F.col("panel") == name).alias(name) for name in PANELS]
    row_counts = (
        reduce(DataFrame.union, panel_dfs).groupBy("request_id").agg(*count_exprs)
    )
    status = (
        F.when(F.size("cities") == 0, "no_cities")
        .when(F.col("daily_rows") == 0, "no_data")
        .otherwise("ok")
    )
    return (
        selections.resolve_requests(requests)
        .join(row_counts, "request_id", "left")
        .fillna(0, list(PANELS))
        .withColumnsRenamed(PANELS)
        .select(
            "request_id",
            status.alias("status"),
            F.size("cities").alias("selected_cities"),
            "period_start",
            "period_end",
            *PANELS.values(),
            freshness_df.select("last_ingestion_text")
            .scalar()
            .alias("last_ingestion_text"),
        )
    )
