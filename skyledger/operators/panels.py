"""Compute the dashboard panel metrics for all requests in one batch.

``selected_df`` is the output of ``selections.select_days``. Window partitions stay small: each covers
either a request's cities, which fit in one input row, or one city's days, which the calendar bounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.display import format_date
from skyledger.functions.exact import (
    exact_mean,
    exact_total,
    mean_of_means,
    round_to_fixed_precision,
)
from skyledger.operators.summaries import ranking_order, period_aggregates
from skyledger.schemas import (
    AVG_TEMP,
    AVG_WIND,
    MAX_TEMP,
    PERIOD_METRICS,
    TOTAL_ET0,
    TOTAL_RAIN,
)


def get_latest_day_rows(selected_df: DataFrame) -> DataFrame:
    """Return the rows for each request's latest day with data. Cities whose data ends earlier are excluded."""
    recency_rank = F.rank().over(
        Window.partitionBy("request_id").orderBy(F.desc("day"))
    )
    return (
        selected_df.withColumn("recency", recency_rank)
        .filter(F.col("recency") == 1)
        .drop("recency")
    )


def compute_overview_kpis(selected_df: DataFrame) -> DataFrame:
    """Compute each request's KPIs: the last day's temperature and ET0, and the period's rain and wind."""
    daily_df = selected_df.groupBy("request_id", "day").agg(
        mean_of_means(AVG_TEMP).alias("temperature"),
        exact_mean(TOTAL_ET0).alias("et0"),
        exact_total(TOTAL_RAIN).alias("rain"),
        F.sum(AVG_WIND).alias("wind_sum"),
        F.count(AVG_WIND).alias("wind_count"),
    )
    return daily_df.groupBy("request_id").agg(
        F.max("day").alias("last_day"),
        format_date(F.max("day")).alias("last_day_text"),
        F.max_by("temperature", "day").alias("last_day_avg_temp"),
        F.max_by("et0", "day").alias("last_day_avg_et0"),
        exact_total("rain").alias(TOTAL_RAIN),
        round_to_fixed_precision(
            F.try_divide(F.sum("wind_sum"), F.sum("wind_count"))
        ).alias(AVG_WIND),
    )


def summarise_city_periods(selected_df: DataFrame) -> DataFrame:
    """Aggregate each selected city over the request's period, keeping the ``metric`` used for ranking."""
    return selected_df.groupBy("request_id", "metric", "city", "city_label").agg(
        F.count("*").alias("days"), *period_aggregates()
    )


def city_ranking(summary_df: DataFrame) -> DataFrame:
    """Rank each request's cities by its metric. A request with an unknown metric returns no rows."""
    metric_value = F.coalesce(
        *[F.when(F.col("metric") == name, F.col(name)) for name in PERIOD_METRICS]
    )
    rank = F.row_number().over(
        Window.partitionBy("request_id").orderBy(*ranking_order())
    )
    return (
        summary_df.filter(F.col("metric").isin(*PERIOD_METRICS))
        .withColumn("metric_value", metric_value)
        .select(
            "request_id",
            "metric",
            rank.alias("city_rank"),
            "city",
            "city_label",
            "metric_value",
        )
    )


def build_city_cards(selected_df: DataFrame, cities_df: DataFrame) -> DataFrame:
    """Return each city's latest metrics, temperature change since its previous day with data, and period rainfall.

    ``cities_df`` has one row per request and selected city. A city without data gets null metrics, but
    a request with no data at all is dropped. ``latest_max_temp`` is the last day's maximum, not the period's.
    """
    card_keys = ["request_id", "city"]
    temp_delta = round_to_fixed_precision(
        F.col(AVG_TEMP)
        - F.lag(AVG_TEMP).over(Window.partitionBy(*card_keys).orderBy("day"))
    )
    metrics_df = (
        selected_df.withColumn("change", temp_delta)
        .groupBy(*card_keys)
        .agg(
            F.max_by(AVG_TEMP, "day").alias("avg_temp"),
            F.max_by("change", "day").alias("avg_temp_delta"),
            F.max_by(MAX_TEMP, "day").alias("latest_max_temp"),
            exact_total(TOTAL_RAIN).alias("precip_total"),
            F.max_by(TOTAL_ET0, "day").alias("et0_latest"),
        )
    )
    cities_with_data = F.count("precip_total").over(Window.partitionBy("request_id"))
    return (
        cities_df.join(metrics_df.hint("merge"), card_keys, "left")
        .withColumn("cities_with_data", cities_with_data)
        .filter(F.col("cities_with_data") > 0)
        .drop("cities_with_data")
    )
