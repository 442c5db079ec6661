"""Transform raw payloads (bronze) into hourly rows (silver) and daily rows (gold), keeping every version."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger import schemas
from skyledger.functions.clock import local_day
from skyledger.functions.columns import coalesce_empty_array, explode_if
from skyledger.functions.exact import exact_mean, exact_sum
from skyledger.functions.payload import forecast_time, parse_hourly_arrays
from skyledger.schemas import DAILY_METRICS, MEASURES

# Maps each daily metric to its aggregate function and source hourly measure.
ROLLUPS = {
    schemas.AVG_TEMP: (exact_mean, schemas.TEMPERATURE),
    schemas.MAX_TEMP: (F.max, schemas.TEMPERATURE),
    schemas.TOTAL_RAIN: (exact_sum, schemas.RAIN),
    schemas.AVG_DEW_POINT: (exact_mean, schemas.DEW_POINT),
    schemas.AVG_RADIATION: (exact_mean, schemas.RADIATION),
    schemas.AVG_WIND: (exact_mean, schemas.WIND),
    schemas.AVG_VAPOUR_PRESSURE_DEFICIT: (exact_mean, schemas.VAPOUR_PRESSURE_DEFICIT),
    schemas.TOTAL_ET0: (exact_sum, schemas.ET0),
}

_BLOCK_HOURS = 24


def payload_series(
    payloads: DataFrame, measures: Sequence[str] = MEASURES, keep: Sequence[str] = ()
) -> DataFrame:
    """Parse each payload into one row of lineage columns, ``keep`` columns, ``times`` and an array per measure.

    The job fails if the time axis is not an array or one of ``measures`` has an unparseable value.
    """
    raise_error_sql = (
        "raise_error(format_string('Unreadable payload %d: %s', id, arrays.fault))"
    )
    return payloads.withColumn(
        "arrays", parse_hourly_arrays("raw_json", measures)
    ).selectExpr(
        "id AS bronze_record_id",
        "city",
        "ingestion_time",
        "created_at",
        *keep,
        f"if(arrays.fault IS NULL, arrays.times, {raise_error_sql}) AS times",
        *[f"arrays.series[{index}] AS `{name}`" for index, name in enumerate(measures)],
    )


def build_hour_blocks(
    payloads: DataFrame, measures: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Split the ``payload_series`` arrays into 24-element blocks (usually one day) starting at ``block_start``.

    Blocks hold the same values as hourly rows in 1/24 of the rows, which makes them cheaper to shuffle.
    """
    num_hours = F.array_size("times")
    block_starts = F.when(
        num_hours > 0, F.sequence(F.lit(1), num_hours, F.lit(_BLOCK_HOURS))
    )
    sliced_cols = {
        name: F.expr(f"slice(`{name}`, block_start, {_BLOCK_HOURS})")
        for name in ("times", *measures)
    }
    return (
        payload_series(payloads, measures, keep)
        .withColumn("block_start", F.explode(block_starts))
        .withColumns(sliced_cols)
    )


def explode_series(series_df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Explode ``times`` into one row per element, with its ``position``, ``record_time`` and measures.

    Only the time axis determines the row count: shorter series are null-padded and longer ones truncated.
    """
    passthrough_cols = [
        name for name in series_df.columns if name != "times" and name not in measures
    ]
    return series_df.select(
        "*", F.posexplode(coalesce_empty_array("times")).alias("position", "time_text")
    ).select(
        *passthrough_cols,
        "position",
        forecast_time(F.col("time_text")).alias("record_time"),
        # Adding zero normalizes the API's occasional -0.0 to 0.
        *[F.expr(f"get(`{name}`, position) + 0 AS `{name}`") for name in measures],
    )


def build_hourly_history(
    payloads: DataFrame, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Return a typed row for every version of every hour, in a single pass with no shuffle."""
    return explode_series(payload_series(payloads, measures), measures).drop("position")


def aggregate_daily(
    hourly: DataFrame, metrics: Sequence[str] = DAILY_METRICS, keep: Sequence[str] = ()
) -> DataFrame:
    """Aggregate to one row per payload and local day. Nulls are ignored, and a metric with no values is null.

    A payload's hourly rows are co-located, so only fully aggregated daily rows are shuffled.
    """
    agg_exprs = [
        agg_func(measure).alias(name)
        for name, (agg_func, measure) in ROLLUPS.items()
        if name in metrics
    ]
    return (
        hourly.withColumn("date", local_day())
        .groupBy("city", "bronze_record_id", "ingestion_time", *keep, "date")
        # A filter on a grouping key would be pushed down to the hourly rows and reparse every timestamp.
        .agg(F.max("date").alias("day"), *agg_exprs)
        .drop("date")
    )


def build_daily_history(
    payloads: DataFrame,
    metrics: Sequence[str] = DAILY_METRICS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return every version of every day, parsing only the series required by ``metrics``."""
    measures = list(dict.fromkeys(ROLLUPS[name][1] for name in metrics))
    return aggregate_daily(build_hourly_history(payloads, measures), metrics, keep)


def get_usable_versions(payloads: DataFrame) -> DataFrame:
    """Return the keys and ``hours`` count of each payload that produces at least one hourly row."""
    hour_count = explode_if(F.array_size("times").cast("long"), lambda count: count > 0)
    return payload_series(payloads, ()).select(
        "city", "bronze_record_id", "ingestion_time", hour_count.alias("hours")
    )
