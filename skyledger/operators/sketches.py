"""Approximate statistics over the full hourly history, using mergeable sketches to avoid shuffling hourly rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.clock import local_day, utc_date
from skyledger.schemas import MEASURES

QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}

# These sizes keep quantile rank error within 0.15% and distinct count error within 2%, at 99% confidence.
QUANTILE_SKETCH_SIZE = 2048
DISTINCT_SKETCH_LG_K = 14


def estimate_daily_quantiles(hourly: DataFrame) -> DataFrame:
    """Return the exact value count and approximate ``QUANTILES`` per forecast day and measure."""

    def aggregate_distribution(measure: str) -> Column:
        return F.struct(
            F.lit(measure).alias("measure"),
            F.count(measure).alias("value_count"),
            F.kll_sketch_agg_double(measure, QUANTILE_SKETCH_SIZE).alias("sketch"),
        )

    estimates = {
        name: F.kll_sketch_get_quantile_double("sketch", F.lit(quantile))
        for name, quantile in QUANTILES.items()
    }
    return (
        hourly.filter(F.isnotnull("record_time"))
        .groupBy(local_day().alias("day"))
        .agg(F.array(*map(aggregate_distribution, MEASURES)).alias("distributions"))
        .select("day", F.inline("distributions"))
        .filter(F.col("value_count") > 0)
        .withColumns(estimates)
        .drop("sketch")
    )


def estimate_distinct_coverage(hourly: DataFrame) -> DataFrame:
    """Estimate the distinct cities and city-hours loaded per ingestion date, plus cumulative distinct city-hours."""

    def build_hll_sketch(*columns: str) -> Column:
        return F.hll_sketch_agg(F.xxhash64(*columns), DISTINCT_SKETCH_LG_K)

    daily_sketches = (
        hourly.filter(F.isnotnull("record_time"))
        .groupBy(utc_date("ingestion_time").alias("ingestion_date"))
        .agg(
            F.count("*").alias("hourly_rows"),
            build_hll_sketch("city").alias("cities"),
            build_hll_sketch("city", "record_time").alias("hours"),
        )
    )
    # The unpartitioned window is safe because it processes only one fixed-size sketch per date.
    cumulative_sketch = F.hll_union_agg("hours").over(Window.orderBy("ingestion_date"))
    return daily_sketches.withColumn("so_far", cumulative_sketch).select(
        "ingestion_date",
        "hourly_rows",
        F.hll_sketch_estimate("cities").alias("cities"),
        F.hll_sketch_estimate("hours").alias("city_hours"),
        F.hll_sketch_estimate("so_far").alias("city_hours_to_date"),
    )
