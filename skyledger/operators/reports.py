"""Format dashboard panel data as display text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.display import MISSING_VALUE_TEXT, format_change, format_metric
from skyledger.schemas import (
    AVG_TEMP,
    AVG_WIND,
    ET0,
    HUMIDITY,
    MAX_TEMP,
    RAIN,
    TEMPERATURE,
    TOTAL_ET0,
    TOTAL_RAIN,
)

# Unit labels displayed on the dashboard.
CELSIUS = "°C"
MILLIMETRES = "mm"
MILLIMETRES_PER_DAY = "mm/dia"
KILOMETRES_PER_HOUR = "km/h"
PERCENT = "%"

# Unit suffixes for the bar labels in the ranking chart.
BAR_SUFFIXES = {
    AVG_TEMP: "°C",
    MAX_TEMP: "°C",
    TOTAL_RAIN: " mm",
    TOTAL_ET0: " mm",
    AVG_WIND: " km/h",
}

# Column headers of the dashboard's two tables.
SUMMARY_HEADERS = {
    "city_label": "Cidade",
    "avg_temp_text": "Temp. média (°C)",
    "max_temp_text": "Temp. máxima (°C)",
    "precip_text": "Chuva acumulada (mm)",
    "et0_text": "ET₀ acumulada (mm)",
    "wind_text": "Vento médio (km/h)",
}
HOURLY_HEADERS = {
    "record_time": "Data/Hora",
    "temperature_text": "Temperatura (°C)",
    "humidity_text": "Umidade relativa (%)",
    "precip_text": "Precipitação (mm)",
    "et0_text": "ET₀ (mm/h)",
}


def _row_number_per_request(order_by: str) -> Column:
    return (
        F.row_number()
        .over(Window.partitionBy("request_id").orderBy(order_by))
        .alias("row_position")
    )


def overview_report(overview: DataFrame) -> DataFrame:
    """Format the four overview KPIs with their units."""
    return overview.select(
        "request_id",
        "last_day_text",
        format_metric("last_day_avg_temp", unit=CELSIUS).alias("avg_temp_text"),
        format_metric(TOTAL_RAIN, unit=MILLIMETRES).alias("precip_text"),
        format_metric("last_day_avg_et0", unit=MILLIMETRES_PER_DAY).alias("et0_text"),
        format_metric(AVG_WIND, unit=KILOMETRES_PER_HOUR).alias("wind_text"),
    )


def ranking_report(ranking: DataFrame) -> DataFrame:
    """Format the bar labels for each request's ranking chart."""
    metric_labels = [
        F.when(
            F.col("metric") == metric,
            F.concat(format_metric("metric_value"), F.lit(suffix)),
        )
        for metric, suffix in BAR_SUFFIXES.items()
    ]
    bar_label = F.when(F.isnull("metric_value"), MISSING_VALUE_TEXT).otherwise(
        F.coalesce(*metric_labels)
    )
    return ranking.select(
        "request_id", "metric", "city_rank", "city_label", bar_label.alias("value_text")
    )


def format_card_report(labelled_cards: DataFrame) -> DataFrame:
    """Format the city cards with units, a signed temperature change and placeholders for missing values."""
    return labelled_cards.select(
        "request_id",
        "city",
        "city_label",
        format_metric("avg_temp", unit=CELSIUS).alias("avg_temp_text"),
        format_change("avg_temp_delta", unit=CELSIUS).alias("delta_text"),
        format_metric("latest_max_temp", unit=CELSIUS).alias("max_temp_text"),
        format_metric("precip_total", unit=MILLIMETRES).alias("precip_text"),
        format_metric("et0_latest", unit=MILLIMETRES_PER_DAY).alias("et0_text"),
    )


def format_summary_report(summary: DataFrame) -> DataFrame:
    """Format each request's city summary table. Rows are numbered by city key, which is not in the output."""
    return summary.select(
        "request_id",
        _row_number_per_request("city"),
        "city_label",
        format_metric(AVG_TEMP).alias("avg_temp_text"),
        format_metric(MAX_TEMP).alias("max_temp_text"),
        format_metric(TOTAL_RAIN).alias("precip_text"),
        format_metric(TOTAL_ET0).alias("et0_text"),
        format_metric(AVG_WIND).alias("wind_text"),
    )


def hourly_report(selected_hours: DataFrame) -> DataFrame:
    """Format each request's hourly table, which covers one city and day."""
    return selected_hours.select(
        "request_id",
        _row_number_per_request("record_time"),
        "city",
        "record_time",
        format_metric(TEMPERATURE, 1).alias("temperature_text"),
        format_metric(HUMIDITY, 0).alias("humidity_text"),
        format_metric(RAIN, 2).alias("precip_text"),
        format_metric(ET0, 2).alias("et0_text"),
    )


def drill_down_report(kpis: DataFrame) -> DataFrame:
    """Format the four KPIs shown above each request's hourly table, with their units."""
    return kpis.select(
        "request_id",
        "city",
        "day",
        format_metric("min_temp", unit=CELSIUS).alias("min_temp_text"),
        format_metric(MAX_TEMP, unit=CELSIUS).alias("max_temp_text"),
        format_metric(TOTAL_RAIN, unit=MILLIMETRES).alias("precip_text"),
        format_metric("avg_humidity", unit=PERCENT).alias("humidity_text"),
    )


def to_display_table(
    report: DataFrame, request_id: int, headers: dict[str, str]
) -> DataFrame:
    """Return one request's sorted summary or hourly report, keeping and renaming the columns in ``headers``."""
    request_rows = report.filter(F.col("request_id") == request_id).orderBy(
        "row_position"
    )
    return request_rows.select(*headers).toDF(*headers.values())
