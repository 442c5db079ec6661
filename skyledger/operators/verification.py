"""Measure forecast revisions between versions and forecast accuracy by lead time.

No observations are available, so a day's *final* version is used as a proxy for ground truth.
This is its latest version, provided it was ingested on or after that day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.clock import SECONDS_PER_HOUR, lead_days, local_day
from skyledger.functions.columns import coalesce_empty_array, explode_if
from skyledger.functions.exact import (
    exact_difference,
    exact_mean,
    exact_midpoint,
    exact_sum,
    exact_mean_large,
    round_to_fixed_precision,
)
from skyledger.functions.payload import forecast_time
from skyledger.operators import layers
from skyledger.operators.joins import join_lookup
from skyledger.operators.ordering import with_row_number
from skyledger.operators.versions import (
    CITY_DAY_KEYS,
    VERSION_COLUMNS,
    get_candidate_blocks,
    get_current_versions,
    drop_null_days,
    newest_days,
    get_latest_days_from_blocks,
    latest_first_order,
    get_latest_hours,
)
from skyledger.schemas import (
    CHARTED_MEASURES,
    MAX_TEMP,
    RAIN,
    TEMPERATURE,
    TOTAL_RAIN,
    WET_DAY_THRESHOLD_MM,
)
from skyledger.session import checkpoint


def is_wet(rain_col: str = TOTAL_RAIN) -> Column:
    return F.col(rain_col) >= WET_DAY_THRESHOLD_MM


def with_final_value(daily: DataFrame, metric: str) -> DataFrame:
    """Return daily history rows with a positive lead time and non-null ``metric``, adding ``lead_days`` and ``final``.

    ``final`` is the metric's value in the day's final version, or null if there is no such version or
    value. ``daily`` is read twice, so it should be materialized.
    """
    daily = drop_null_days(daily).withColumn("lead_days", lead_days())
    final_values = (
        newest_days(daily)
        .filter(F.col("lead_days") <= 0)
        .select(*CITY_DAY_KEYS, F.col(metric).alias("final"))
    )
    forecasts = daily.filter((F.col("lead_days") >= 1) & F.isnotnull(metric))
    return join_lookup(forecasts, final_values, CITY_DAY_KEYS, "left")


def rain_forecast_skill(daily: DataFrame) -> DataFrame:
    """Compute the wet/dry day contingency table, detection rate and false alarm ratio per lead time."""
    forecast_wet = is_wet()
    final_wet = is_wet("final")
    counts = (
        with_final_value(checkpoint(daily), TOTAL_RAIN)
        .filter(F.isnotnull("final"))
        .groupBy("lead_days")
        .agg(
            F.count_if(forecast_wet & final_wet).alias("hits"),
            F.count_if(~forecast_wet & final_wet).alias("misses"),
            F.count_if(forecast_wet & ~final_wet).alias("false_alarms"),
            F.count_if(~forecast_wet & ~final_wet).alias("correct_dry"),
        )
    )
    return counts.withColumns(
        {
            "detection_rate": F.try_divide("hits", F.col("hits") + F.col("misses")),
            "false_alarm_ratio": F.try_divide(
                "false_alarms", F.col("hits") + F.col("false_alarms")
            ),
        }
    )


def lead_time_error(payloads: DataFrame) -> DataFrame:
    """Compute bias, mean absolute error and root mean squared error of hourly forecasts per measure and lead time.

    Payloads are parsed once. Forecasts are joined to the final values per city and day as arrays, and
    exploded into hourly rows only after the join.
    """
    blocks = (
        checkpoint(
            layers.build_hour_blocks(payloads, CHARTED_MEASURES).drop("created_at")
        )
        .withColumn("clocks", F.transform("times", forecast_time))
        .withColumn(
            "day", F.explode(F.array_distinct(F.col("clocks").cast("array<date>")))
        )
        .withColumn("lead_days", lead_days())
    )
    # A newer version never has a longer lead time, so positive lead times can be filtered out before deduplication.
    final_values = (
        get_latest_hours(blocks.filter(F.col("lead_days") <= 0), CHARTED_MEASURES)
        .filter(lead_days(local_day()) <= 0)
        .groupBy("city", local_day().alias("day"))
        .agg(F.collect_list(F.struct("record_time", *CHARTED_MEASURES)).alias("hours"))
        .withColumns(
            {
                f"final_{name}": F.col("hours")[name]
                for name in ("record_time", *CHARTED_MEASURES)
            }
        )
        .drop("hours")
    )
    pairs = (
        join_lookup(blocks.filter(F.col("lead_days") >= 1), final_values, CITY_DAY_KEYS)
        .select("*", F.posexplode(coalesce_empty_array("clocks")).alias("seat", "time"))
        .withColumn(
            "final_seat",
            F.array_position("final_record_time", F.col("time")).cast("int") - 1,
        )
    )

    def aggregate_errors(measure: str) -> Column:
        error = exact_difference(
            F.get(measure, "seat"), F.get(f"final_{measure}", "final_seat")
        )
        return F.struct(
            F.lit(measure).alias("measure"),
            F.count(error).alias("pairs"),
            exact_mean_large(error).alias("bias"),
            exact_mean_large(F.abs(error)).alias("mae"),
            round_to_fixed_precision(F.sqrt(F.avg(error * error))).alias("rmse"),
        )

    return (
        pairs.groupBy("lead_days")
        .agg(F.array(*map(aggregate_errors, CHARTED_MEASURES)).alias("scores"))
        .select("lead_days", F.inline("scores"))
        .filter(F.col("pairs") > 0)
        .select("measure", "lead_days", "pairs", "bias", "mae", "rmse")
    )


def forecast_spread(daily: DataFrame) -> DataFrame:
    """Compute the spread of maximum temperature and the share of wet forecasts across each city-day's versions.

    Versions are pre-aggregated by distinct temperature, so the exact median is computed from a small
    histogram regardless of the number of versions.
    """
    histogram = (
        drop_null_days(daily)
        .groupBy(*CITY_DAY_KEYS, MAX_TEMP)
        .agg(
            F.count("*").alias("versions"),
            F.count(MAX_TEMP).alias("weight"),
            F.count(TOTAL_RAIN).alias("with_rain"),
            F.count_if(is_wet()).alias("wet"),
        )
    )
    cumulative_window = Window.partitionBy(*CITY_DAY_KEYS).orderBy(MAX_TEMP)
    full_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    midpoint_offset = 2 * F.sum("weight").over(cumulative_window) - F.sum(
        "weight"
    ).over(full_window)
    lower_median = F.min(F.when(F.col("past_half") >= 0, F.col(MAX_TEMP)))
    upper_median = F.min(F.when(F.col("past_half") > 0, F.col(MAX_TEMP)))
    return (
        histogram.withColumn("past_half", midpoint_offset)
        .groupBy(*CITY_DAY_KEYS)
        .agg(
            F.sum("versions").alias("versions"),
            F.min(MAX_TEMP).alias("lowest_max_temp"),
            exact_midpoint(lower_median, upper_median).alias("median_max_temp"),
            F.max(MAX_TEMP).alias("highest_max_temp"),
            F.try_divide(F.sum("wet"), F.sum("with_rain")).alias("wet_share"),
        )
    )


def forecast_revisions(payloads: DataFrame) -> DataFrame:
    """Compute the changes between each forecast and the city's previous one over their overlapping hours.

    Consecutive versions are paired using only their keys, then joined by id to their series arrays.
    Each comparison is therefore a single row, and no hourly rows are shuffled.
    """
    measures = [TEMPERATURE, RAIN]
    # Reverse the times so that searching for a duplicate hour finds its last occurrence in the payload.
    arrays = F.struct(
        F.reverse(F.transform("times", forecast_time)).alias("times"), *measures
    )
    non_empty_arrays = explode_if(arrays, lambda x: F.array_size(x["times"]) > 0)
    series = checkpoint(
        layers.payload_series(payloads, measures).select(
            "city", *VERSION_COLUMNS, non_empty_arrays.alias("arrays")
        )
    )
    version_links = with_row_number(
        series.drop("arrays"),
        ["city"],
        latest_first_order(),
        "age",
        following={"previous_id": "bronze_record_id"},
    )
    times = F.col("arrays.times")
    one_hour = F.expr("INTERVAL 1 HOUR")
    is_regular = F.size(
        F.filter(times, lambda time, index: time == times[0] - one_hour * index)
    ) == F.size(times)
    series_by_id = series.select(
        "bronze_record_id", F.col("arrays").withField("is_regular", is_regular)
    ).hint("merge")
    pairs = version_links.join(
        series_by_id.toDF("previous_id", "old"), "previous_id"
    ).join(series_by_id.toDF("bronze_record_id", "new"), "bronze_record_id")

    def find_time_index(side: str) -> Column:
        # For a regular hourly series, compute the index from the time offset. Only irregular series need a search.
        side_times = F.col(f"{side}.times")
        time = F.col("time")
        computed_index = ((side_times[0] - time) / SECONDS_PER_HOUR).cast("int")
        searched_index = (F.nullifzero(F.array_position(side_times, time)) - 1).cast(
            "int"
        )
        return F.when(
            F.col(f"{side}.is_regular"),
            F.when(F.get(side_times, computed_index) == time, computed_index),
        ).otherwise(searched_index)

    def get_value(side: str, measure: str, index_col: str) -> Column:
        return F.get(
            f"{side}.{measure}", F.size(f"{side}.times") - 1 - F.col(index_col)
        )

    def compute_delta(measure: str) -> Column:
        return exact_difference(
            get_value("new", measure, "seat"), get_value("old", measure, "old_seat")
        )

    return (
        pairs.select("*", F.posexplode("new.times").alias("seat", "time"))
        .withColumn(
            "old_seat",
            F.when(find_time_index("new") == F.col("seat"), find_time_index("old")),
        )
        .groupBy("city", "bronze_record_id", "previous_id")
        .agg(
            F.count("old_seat").alias("shared_hours"),
            exact_mean(compute_delta(TEMPERATURE)).alias("mean_temp_change"),
            F.max(F.abs(compute_delta(TEMPERATURE))).alias("max_abs_temp_change"),
            exact_sum(compute_delta(RAIN)).alias("precipitation_change"),
        )
    )


def compare_latest_rules(payloads: DataFrame) -> DataFrame:
    """Compare each city-day's rain total under the three definitions of "latest": per city, per day and per hour."""
    blocks = get_candidate_blocks(payloads, [RAIN])
    daily = checkpoint(get_latest_days_from_blocks(blocks, [RAIN], [TOTAL_RAIN]))
    hourly_rule_totals = (
        get_latest_hours(blocks, [RAIN])
        .groupBy("city", local_day().alias("day"))
        .agg(
            exact_sum(RAIN).alias("hourly_rule_rain"),
            F.size(F.collect_set("bronze_record_id"))
            .cast("long")
            .alias("payloads_mixed"),
        )
    )
    current_versions = get_current_versions(daily).withColumnRenamed(
        "bronze_record_id", "current_id"
    )
    # The current payload is the city's latest, so it is also the latest for every day it covers.
    in_current = F.col("bronze_record_id") == F.col("current_id")
    return (
        daily.join(current_versions, "city")
        .join(hourly_rule_totals, list(CITY_DAY_KEYS))
        .select(
            *CITY_DAY_KEYS,
            F.col(TOTAL_RAIN).alias("daily_rule_rain"),
            "hourly_rule_rain",
            F.when(in_current, F.col(TOTAL_RAIN)).alias("current_rule_rain"),
            "payloads_mixed",
            in_current.alias("in_current"),
            (~F.col(TOTAL_RAIN).eqNullSafe(F.col("hourly_rule_rain"))).alias(
                "rules_differ"
            ),
        )
    )
