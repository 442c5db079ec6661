"""Time series operators for rainfall and water demand.

Inputs contain one version of each day or hour, so the row count per city is bounded by the date
range regardless of how often it was fetched. The window functions process these rows in order.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.exact import (
    FIXED_POINT_SCALE,
    exact_difference,
    exact_sum,
    exact_total,
    from_fixed_point,
    to_fixed_point,
)
from skyledger.schemas import HIGH_DEMAND_THRESHOLD_MM, RAIN, TOTAL_ET0, TOTAL_RAIN

WATER_METRICS = (TOTAL_RAIN, TOTAL_ET0)
IRRIGATION_TRIGGER_MM = 25.0
RAIN_EVENT_SESSION_GAP = "6 hours"


def is_high_demand(threshold: float = HIGH_DEMAND_THRESHOLD_MM) -> Column:
    """Return whether a day's ET0 is strictly above the threshold, or null if ET0 is null."""
    return F.col(TOTAL_ET0) > threshold


def with_spell_id(daily_df: DataFrame) -> DataFrame:
    """Add a ``spell`` column that identifies each run of consecutive days within a city."""
    # Gaps and islands: the day number minus the row number is constant across consecutive days.
    return daily_df.withColumn(
        "spell",
        F.unix_date("day")
        - F.row_number().over(Window.partitionBy("city").orderBy("day")),
    )


def high_demand_spells(
    best_daily: DataFrame, threshold: float = HIGH_DEMAND_THRESHOLD_MM
) -> DataFrame:
    """Return each city's runs of consecutive high-demand days, with their ET0 and rainfall totals."""
    return (
        with_spell_id(best_daily.filter(is_high_demand(threshold)))
        .groupBy("city", "spell")
        .agg(
            F.min("day").alias("start_day"),
            F.max("day").alias("end_day"),
            F.count("*").cast("int").alias("days"),
            exact_sum(TOTAL_ET0).alias("total_et0"),
            F.max(TOTAL_ET0).alias("peak_et0"),
            exact_total(TOTAL_RAIN).alias(TOTAL_RAIN),
        )
        .drop("spell")
    )


def compute_water_balance(best_daily: DataFrame) -> DataFrame:
    """Compute rain minus ET0 per city and day, with rolling seven-calendar-day and cumulative sums."""
    city_window = Window.partitionBy("city").orderBy("day_number")
    rolling_7d_window = city_window.rangeBetween(-6, Window.currentRow)
    return best_daily.withColumns(
        {
            "balance": exact_difference(TOTAL_RAIN, TOTAL_ET0),
            "day_number": F.unix_date("day"),
        }
    ).select(
        "city",
        "day",
        "balance",
        exact_sum("balance", over=rolling_7d_window).alias("balance_7d"),
        F.count("balance").over(rolling_7d_window).cast("int").alias("days_7d"),
        exact_sum("balance", over=city_window).alias("balance_to_date"),
    )


def rain_events(
    best_hourly: DataFrame, session_gap: str = RAIN_EVENT_SESSION_GAP
) -> DataFrame:
    """Group each city's wet hours into events. A gap longer than ``session_gap`` starts a new event."""
    rain = F.col(RAIN)
    return (
        best_hourly.filter(rain > 0)
        .groupBy("city", F.session_window("record_time", session_gap))
        .agg(
            F.min("record_time").alias("start_time"),
            F.max("record_time").alias("end_time"),
            F.count("*").alias("wet_hours"),
            exact_sum(rain).alias(TOTAL_RAIN),
            F.max(rain).alias("peak_precipitation"),
            F.min_by("record_time", F.struct(-rain, "record_time")).alias("peak_time"),
        )
        .drop("session_window")
    )


def irrigation_schedule(
    best_daily: DataFrame, trigger_mm: float = IRRIGATION_TRIGGER_MM
) -> DataFrame:
    """Accumulate each city's daily soil water deficit, irrigating and resetting it when it exceeds the trigger.

    The deficit is floored at 0, and null totals are treated as 0. Each day depends on whether the
    previous day was reset, which a window function cannot express. Instead, rows are sorted within
    partitions and processed in Arrow batches, keeping only the current city's running state.
    """
    scaled_trigger = round(trigger_mm * FIXED_POINT_SCALE)

    def accumulate_deficit(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        current_city = None
        deficit = 0.0
        irrigation_count = 0
        for batch in batches:
            water_needs, irrigation_counts = [], []
            for city, net_loss in zip(
                batch["city"].to_pylist(), batch["loss"].to_pylist()
            ):
                if city != current_city:
                    current_city = city
                    deficit = 0.0
                    irrigation_count = 0
                water_need = max(deficit + net_loss, 0.0)
                deficit = 0.0 if water_need > scaled_trigger else water_need
                irrigation_count += water_need > scaled_trigger
                water_needs.append(water_need)
                irrigation_counts.append(irrigation_count)
            columns = [
                batch["city"],
                batch["day"],
                pa.array(water_needs, pa.float64()),
                pa.array(irrigation_counts, pa.int32()),
            ]
            yield pa.record_batch(
                columns, ["city", "day", "need", "irrigations_to_date"]
            )

    net_loss = to_fixed_point(F.zeroifnull(TOTAL_ET0)) - to_fixed_point(
        F.zeroifnull(TOTAL_RAIN)
    )
    water_needs_df = (
        best_daily.select("city", "day", net_loss.alias("loss"))
        .repartition("city")
        .sortWithinPartitions("city", "day")
        .mapInArrow(
            accumulate_deficit,
            "city string, day date, need double, irrigations_to_date int",
        )
    )
    is_irrigated = F.col("need") > scaled_trigger
    return water_needs_df.select(
        "city",
        "day",
        F.when(is_irrigated, 0.0)
        .otherwise(from_fixed_point("need"))
        .alias("deficit_mm"),
        F.when(is_irrigated, from_fixed_point("need"))
        .otherwise(0.0)
        .alias("irrigation_mm"),
        "irrigations_to_date",
    )
