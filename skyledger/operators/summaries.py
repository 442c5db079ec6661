"""Build summaries, rankings and chart series from the latest weather records.

Inputs have one row per city and day, or per city and hour, so the date range bounds the row count per city.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.clock import local_day, week_start
from skyledger.functions.display import round_for_comparison
from skyledger.functions.exact import (
    exact_mean,
    exact_total,
    grand_total,
    mean_of_means,
)
from skyledger.operators.ordering import with_row_number
from skyledger.schemas import (
    AVG_TEMP,
    AVG_WIND,
    CHARTED_MEASURES,
    CHARTED_METRICS,
    HUMIDITY,
    MAX_TEMP,
    PERIOD_METRICS,
    RAIN,
    TEMPERATURE,
    TOTAL_ET0,
    TOTAL_RAIN,
)

TOP_LIST_METRICS = (MAX_TEMP, TOTAL_RAIN, TOTAL_ET0)


def period_aggregates(sum_func: Callable[[str], Column] = exact_total) -> list[Column]:
    """Return aggregate expressions over daily rows. Days are weighted equally, and a total with no values is 0."""
    return [
        mean_of_means(AVG_TEMP).alias(AVG_TEMP),
        F.max(MAX_TEMP).alias(MAX_TEMP),
        sum_func(TOTAL_RAIN).alias(TOTAL_RAIN),
        sum_func(TOTAL_ET0).alias(TOTAL_ET0),
        mean_of_means(AVG_WIND).alias(AVG_WIND),
    ]


def ranking_order() -> list[Column]:
    """Return the ranking sort order: ``metric_value`` descending with nulls last, then city to break ties."""
    return [round_for_comparison("metric_value").desc_nulls_last(), F.asc("city")]


def _unpivot_metrics(
    df: DataFrame, keys: Sequence[str], metrics: Sequence[str]
) -> DataFrame:
    return df.unpivot(list(keys), list(metrics), "metric", "metric_value")


def all_cities_ranking(latest_daily: DataFrame) -> DataFrame:
    """Rank all cities on each period metric over their full history."""
    city_metrics = _unpivot_metrics(
        latest_daily.groupBy("city").agg(*period_aggregates()), ["city"], PERIOD_METRICS
    )
    return with_row_number(
        city_metrics, ["metric"], ranking_order(), "city_rank"
    ).select("metric", "city_rank", "city", "metric_value")


def daily_top_cities(latest_daily: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's top cities by maximum temperature, rain and ET0. Each map task shuffles only its local top N."""
    rank = F.row_number().over(
        Window.partitionBy("day", "metric").orderBy(F.desc("metric_value"), "city")
    )
    return (
        _unpivot_metrics(latest_daily, ["day", "city"], TOP_LIST_METRICS)
        .filter(F.col("metric_value").isNotNull())
        .select("day", "metric", rank.alias("city_rank"), "city", "metric_value")
        .filter(F.col("city_rank") <= top_n)
    )


def weekly_rollup(latest_daily: DataFrame) -> DataFrame:
    """Aggregate period metrics per city and week, with subtotals per city and per week, and a grand total."""
    level = F.elt(
        F.grouping_id().cast("int") + 1,
        *map(F.lit, ("city_week", "city", "week", "all")),
    )
    return (
        latest_daily.withColumn("week_start", week_start("day"))
        .cube("city", "week_start")
        .agg(
            level.alias("level"),
            F.count("*").alias("city_days"),
            *period_aggregates(grand_total),
        )
        .select("level", "city", "week_start", "city_days", *PERIOD_METRICS)
    )


def build_daily_listing(daily: DataFrame) -> DataFrame:
    """Number daily rows globally by ingestion time descending, then day descending (nulls first), then city."""
    sort_order = [F.desc("ingestion_time"), F.desc_nulls_first("day"), F.asc("city")]
    columns = ["city", "ingestion_time", "day", *CHARTED_METRICS]
    return with_row_number(
        daily.select(*columns), [], sort_order, "row_position"
    ).select("row_position", *columns)


def compute_hourly_kpis(
    latest_hourly: DataFrame, keys: Sequence[str] = ("city",)
) -> DataFrame:
    """Compute each day's minimum and maximum temperature, total rain and mean humidity from the latest hourly records."""
    return latest_hourly.groupBy(*keys, local_day().alias("day")).agg(
        F.count("*").alias("hours"),
        F.min(TEMPERATURE).alias("min_temp"),
        F.max(TEMPERATURE).alias(MAX_TEMP),
        exact_total(RAIN).alias(TOTAL_RAIN),
        exact_mean(HUMIDITY).alias("avg_humidity"),
    )


def build_daily_series(
    labelled_daily: DataFrame,
    metrics: Sequence[str] = CHARTED_METRICS,
    keys: Sequence[str] = ("city",),
) -> DataFrame:
    """Unpivot daily chart data to long format. ``point_number`` numbers the days of each series from 1."""
    points = labelled_daily.withColumn(
        "point_number", F.row_number().over(Window.partitionBy(*keys).orderBy("day"))
    )
    return _unpivot_metrics(
        points, [*keys, "city_label", "day", "point_number"], metrics
    ).select(*keys, "city_label", "day", "metric", "metric_value", "point_number")


def build_hourly_series(
    labelled_hourly: DataFrame, measures: Sequence[str] = CHARTED_MEASURES
) -> DataFrame:
    """Unpivot hourly chart data to long format, keeping rows with null values."""
    return _unpivot_metrics(
        labelled_hourly, ["city", "city_label", "record_time"], measures
    )


def build_drill_down_series(selected_hours: DataFrame) -> DataFrame:
    """Unpivot each request's hourly chart data to long format. ``point_position`` numbers each series' hours from 1."""
    position = F.row_number().over(
        Window.partitionBy("request_id").orderBy("record_time")
    )
    keys = ["request_id", "city", "city_label"]
    points = selected_hours.withColumn("point_position", position)
    return _unpivot_metrics(
        points, [*keys, "point_position", "record_time"], CHARTED_MEASURES
    ).select(*keys, "metric", "point_position", "record_time", "metric_value")
