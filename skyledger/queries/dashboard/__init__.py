"""Dashboard queries: chart data for all cities and panels for each dashboard request."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import (
    audits,
    layers,
    panels,
    reports,
    selections,
    summaries,
    versions,
    water,
)
from skyledger.operators.lookup import label_cities
from skyledger.plans import dashboard
from skyledger.queries import open_inputs
from skyledger.schemas import (
    CHARTED_METRICS,
    DAILY_METRICS,
    HUMIDITY,
    PERIOD_METRICS,
    RAIN,
    TEMPERATURE,
    TOTAL_ET0,
)
from skyledger.sources.inputs import Inputs
from skyledger.sources.warehouse import Warehouse

_KPI_MEASURES = (TEMPERATURE, HUMIDITY, RAIN)


def _get_labelled_days(inputs: Inputs, metrics: Sequence[str]) -> DataFrame:
    daily_df = versions.best_daily(inputs.payloads, metrics).select(
        *versions.CITY_DAY_KEYS, *metrics
    )
    return label_cities(daily_df, inputs.labels)


def _selected(inputs: Inputs, metrics: Sequence[str]) -> DataFrame:
    return selections.select_days(
        inputs.requests, versions.best_daily(inputs.payloads, metrics)
    )


def _select_labelled_days(inputs: Inputs, metrics: Sequence[str]) -> DataFrame:
    return selections.select_days(inputs.requests, _get_labelled_days(inputs, metrics))


def _summary(inputs: Inputs) -> DataFrame:
    return panels.summarise_city_periods(_select_labelled_days(inputs, PERIOD_METRICS))


def last_ingestion(spark: SparkSession, folder: str) -> DataFrame:
    """Report data freshness as the ingestion time of the latest payload with at least one hourly record."""
    return audits.last_ingestion(
        audits.get_recent_versions(open_inputs(spark, folder).payloads)
    )


def daily_listing(spark: SparkSession, folder: str) -> DataFrame:
    """List the current daily forecasts for all cities in deterministic order, latest ingestion first."""
    return summaries.build_daily_listing(
        versions.build_daily_current(
            open_inputs(spark, folder).payloads, CHARTED_METRICS
        )
    )


def hourly_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Compute temperature range, rain and humidity per city and day from the latest version of each hour."""
    return summaries.compute_hourly_kpis(
        versions.best_hourly(open_inputs(spark, folder).payloads, _KPI_MEASURES)
    )


def daily_series(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily chart data for all cities in long format."""
    return summaries.build_daily_series(
        _get_labelled_days(open_inputs(spark, folder), CHARTED_METRICS)
    )


def hourly_series(spark: SparkSession, folder: str) -> DataFrame:
    """Return hourly chart data for all cities in long format."""
    inputs = open_inputs(spark, folder)
    return summaries.build_hourly_series(
        label_cities(versions.best_hourly(inputs.payloads), inputs.labels)
    )


def high_demand_days(spark: SparkSession, folder: str) -> DataFrame:
    """Flag days with high water demand (ET0 strictly above 5 mm)."""
    return _get_labelled_days(open_inputs(spark, folder), [TOTAL_ET0]).withColumn(
        "high_demand", water.is_high_demand()
    )


def all_cities_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all cities by each of the five period metrics over the full history."""
    inputs = open_inputs(spark, folder)
    daily_df = versions.best_daily(inputs.payloads, PERIOD_METRICS)
    return label_cities(summaries.all_cities_ranking(daily_df), inputs.labels)


def daily_top_cities(spark: SparkSession, folder: str) -> DataFrame:
    """List the top ten cities per day for each of temperature, rain and water demand."""
    inputs = open_inputs(spark, folder)
    daily_df = versions.best_daily(inputs.payloads, summaries.TOP_LIST_METRICS)
    return label_cities(summaries.daily_top_cities(daily_df), inputs.labels)


def weekly_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the latest daily weather by city and week, with subtotals."""
    return summaries.weekly_rollup(
        versions.best_daily(open_inputs(spark, folder).payloads, PERIOD_METRICS)
    )


def selection_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest daily weather for each request's cities and date range, in chart order."""
    return dashboard.build_daily_panel(
        _select_labelled_days(open_inputs(spark, folder), DAILY_METRICS)
    )


def selection_series(spark: SparkSession, folder: str) -> DataFrame:
    """Return each request's temperature, rain and ET0 chart data in long format."""
    selected_df = _select_labelled_days(
        open_inputs(spark, folder), CHARTED_METRICS
    ).drop("metric")
    return summaries.build_daily_series(selected_df, keys=["request_id", "city"])


def latest_day_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return each request's city rows for the latest day on which the request has data."""
    selected_df = _select_labelled_days(open_inputs(spark, folder), DAILY_METRICS)
    return panels.get_latest_day_rows(selected_df).drop("requested_at", "metric")


def overview_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the four overview KPIs for each request."""
    return panels.compute_overview_kpis(
        _selected(open_inputs(spark, folder), PERIOD_METRICS)
    )


def overview_report(spark: SparkSession, folder: str) -> DataFrame:
    """Format each request's overview KPIs with units."""
    return reports.overview_report(overview_kpis(spark, folder))


def city_period_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise each selected city over the request's date range."""
    return _summary(open_inputs(spark, folder)).drop("metric")


def city_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank each request's cities by the user-selected metric."""
    return panels.city_ranking(_summary(open_inputs(spark, folder)))


def ranking_report(spark: SparkSession, folder: str) -> DataFrame:
    """Format the bar labels of each request's ranking chart with value and unit."""
    return reports.ranking_report(city_ranking(spark, folder))


def summary_report(spark: SparkSession, folder: str) -> DataFrame:
    """Format each request's city summary as a display table."""
    return reports.format_summary_report(_summary(open_inputs(spark, folder)))


def city_cards(spark: SparkSession, folder: str) -> DataFrame:
    """Build a card for each selected city with its latest day, temperature change and total rain for the period."""
    inputs = open_inputs(spark, folder)
    return panels.build_city_cards(
        _selected(inputs, CHARTED_METRICS),
        selections.explode_selected_cities(inputs.requests),
    )


def card_report(spark: SparkSession, folder: str) -> DataFrame:
    """Format the city cards with units, a signed change and placeholders."""
    return reports.format_card_report(
        label_cities(city_cards(spark, folder), open_inputs(spark, folder).labels)
    )


def hourly_report(spark: SparkSession, folder: str) -> DataFrame:
    """Format the latest hourly records for each request's drill-down city and day as a table."""
    inputs = open_inputs(spark, folder)
    return reports.hourly_report(
        selections.select_hours(inputs.requests, versions.best_hourly(inputs.payloads))
    )


def selection_hourly_series(spark: SparkSession, folder: str) -> DataFrame:
    """Return each request's hourly temperature, humidity, rain and ET0 chart data in long format."""
    inputs = open_inputs(spark, folder)
    hourly_df = label_cities(versions.best_hourly(inputs.payloads), inputs.labels)
    return summaries.build_drill_down_series(
        selections.select_hours(inputs.requests, hourly_df)
    )


def drill_down_report(spark: SparkSession, folder: str) -> DataFrame:
    """Format the temperature range, rain and humidity of each request's drill-down with units."""
    inputs = open_inputs(spark, folder)
    hourly_df = selections.select_hours(
        inputs.requests, versions.best_hourly(inputs.payloads, _KPI_MEASURES)
    )
    return reports.drill_down_report(
        summaries.compute_hourly_kpis(hourly_df, keys=["request_id", "city"])
    )


def daily_as_of_request(spark: SparkSession, folder: str) -> DataFrame:
    """Return the daily forecasts as of each request's timestamp, flagging those that have since been superseded."""
    inputs = open_inputs(spark, folder)
    daily_df = layers.build_daily_history(
        inputs.payloads, CHARTED_METRICS, keep=["created_at"]
    )
    return selections.select_as_of_request(inputs.requests, daily_df)


def dashboard_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Materialise every panel for all requests and return a summary per request."""
    inputs = open_inputs(spark, folder)
    warehouse = Warehouse.scratch(spark, "dashboard")
    return dashboard.refresh_dashboard(
        inputs.payloads, inputs.labels, inputs.requests, warehouse
    )
