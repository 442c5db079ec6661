"""Hourly time series operations: UTC alignment, gap filling and extraction of series not in the data models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.clock import (
    MICROS_PER_SECOND,
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    is_whole_hour,
    utc_instant,
    wall_clock_from_seconds,
    wall_clock_seconds,
)
from skyledger.functions.columns import coalesce_empty_array
from skyledger.functions.exact import FIXED_POINT_SCALE, to_fixed_point
from skyledger.functions.json_text import (
    parse_decimal,
    array_elements_as_strings,
    is_array,
    json_integer,
)
from skyledger.functions.payload import (
    forecast_time,
    get_member_value,
    extract_object_members,
    extract_top_level_fields,
)
from skyledger.operators.versions import best_hourly
from skyledger.schemas import MEASURES, RAIN, TEMPERATURE

MAX_INTERPOLATION_HOURS = 6
_HOURS_PER_CHUNK = 4096


def align_to_utc(payloads: DataFrame) -> DataFrame:
    """Return the latest hourly records with UTC timestamps, using each source payload's UTC offset.

    ``lead_hours`` is the time from ingestion to the forecast hour. Both it and ``record_instant``
    are null unless the offset is a whole number of seconds, at most one day in either direction.
    """
    offset = json_integer(
        extract_top_level_fields("raw_json", "utc_offset_seconds")["utc_offset_seconds"]
    )
    latest_hourly = best_hourly(
        payloads.withColumn("utc_offset", offset),
        [TEMPERATURE, RAIN],
        keep=["utc_offset"],
    )
    epoch_micros = F.when(
        F.col("utc_offset").between(-SECONDS_PER_DAY, SECONDS_PER_DAY),
        F.unix_micros(utc_instant("record_time"))
        - F.col("utc_offset") * MICROS_PER_SECOND,
    )
    lead_hours = (epoch_micros - F.unix_micros("ingestion_time")) / (
        SECONDS_PER_HOUR * MICROS_PER_SECOND
    )
    return latest_hourly.select(
        "city",
        "record_time",
        F.timestamp_micros(epoch_micros).alias("record_instant"),
        lead_hours.alias("lead_hours"),
        TEMPERATURE,
        RAIN,
    )


def fill_gaps(
    hourly: DataFrame,
    measure: str = TEMPERATURE,
    max_span_hours: int = MAX_INTERPOLATION_HOURS,
) -> DataFrame:
    """Return every whole hour from each city's first to its last, linearly interpolating short gaps.

    ``hourly`` must have one row per city and hour. Each known hour is exploded into the hours up to
    the next known one, which avoids building and joining a calendar table.
    """
    city_window = Window.partitionBy("city").orderBy("hour")
    hour = (wall_clock_seconds("record_time") / SECONDS_PER_HOUR).cast("long")
    is_endpoint = (
        F.lag("hour").over(city_window).isNull()
        | F.lead("hour").over(city_window).isNull()
    )
    anchors = (
        hourly.filter(is_whole_hour())
        .select("city", hour.alias("hour"), F.col(measure).alias("value"))
        .withColumn("at_either_end", is_endpoint)
        .filter(F.isnotnull("value") | F.col("at_either_end"))
        .withColumns(
            {
                "span": F.coalesce(
                    F.lead("hour").over(city_window) - F.col("hour"), F.lit(1)
                ),
                "next_value": F.lead("value").over(city_window),
            }
        )
    )
    span, step = F.col("span"), F.col("step")
    # A gap may span years, so generate its hours in chunks to limit the array size.
    hourly_grid = anchors.withColumn(
        "stretch", F.explode(F.sequence(F.lit(0), span - 1, F.lit(_HOURS_PER_CHUNK)))
    ).withColumn(
        "step",
        F.explode(
            F.sequence(
                "stretch", F.least(F.col("stretch") + _HOURS_PER_CHUNK, span) - 1
            )
        ),
    )

    interpolated = (
        to_fixed_point("value") * (span - step) + to_fixed_point("next_value") * step
    ) / (span * FIXED_POINT_SCALE)
    value = F.when(step == 0, F.col("value")).when(span <= max_span_hours, interpolated)
    return hourly_grid.select(
        "city",
        wall_clock_from_seconds((F.col("hour") + step) * SECONDS_PER_HOUR).alias(
            "record_time"
        ),
        value.alias(measure),
        F.when(value.isNull(), "missing")
        .when(step == 0, "given")
        .otherwise("interpolated")
        .alias("status"),
    )


def extract_extra_series(payloads: DataFrame) -> DataFrame:
    """Extract hourly arrays other than the eight ``MEASURES`` in long format. Their names are discovered at runtime."""

    def is_extra_series(member: Column) -> Column:
        return ~member["key"].isin("time", *MEASURES) & is_array(member["value"])

    series = (
        payloads.withColumns(
            {
                "bronze_record_id": F.col("id"),
                "members": extract_object_members("raw_json", "hourly")["hourly"],
            }
        )
        .select("*", F.inline(F.filter("members", is_extra_series)))
        .select(
            "bronze_record_id",
            "city",
            F.col("key").alias("variable"),
            array_elements_as_strings(F.col("value")).alias("texts"),
            array_elements_as_strings(
                get_member_value(F.col("members"), F.lit("time"))
            ).alias("times"),
        )
    )
    return series.select(
        "*",
        F.posexplode(coalesce_empty_array("times")).alias("hour_index", "time_text"),
    ).select(
        "bronze_record_id",
        "city",
        "variable",
        "hour_index",
        forecast_time(F.col("time_text")).alias("record_time"),
        (parse_decimal(F.get("texts", "hour_index")) + 0.0).alias("variable_value"),
    )
