"""Column names for measures and metrics, and schemas for all input tables."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

# Hourly series included in every request, using the forecast API's field names.
TEMPERATURE = "temperature_2m"
HUMIDITY = "relative_humidity_2m"
RAIN = "precipitation"
DEW_POINT = "dew_point_2m"
RADIATION = "shortwave_radiation"
WIND = "wind_speed_10m"
VAPOUR_PRESSURE_DEFICIT = "vapour_pressure_deficit"
ET0 = "et0_fao_evapotranspiration"

MEASURES = (
    TEMPERATURE,
    HUMIDITY,
    RAIN,
    DEW_POINT,
    RADIATION,
    WIND,
    VAPOUR_PRESSURE_DEFICIT,
    ET0,
)
CHARTED_MEASURES = (TEMPERATURE, HUMIDITY, RAIN, ET0)

AVG_TEMP = "avg_temp"
MAX_TEMP = "max_temp"
TOTAL_RAIN = "total_precipitation"
AVG_DEW_POINT = "avg_dew_point_2m"
AVG_RADIATION = "avg_shortwave_radiation"
AVG_WIND = "avg_wind_speed_10m"
AVG_VAPOUR_PRESSURE_DEFICIT = "avg_vapour_pressure_deficit"
TOTAL_ET0 = "total_et0_fao_evapotranspiration"

DAILY_METRICS = (
    AVG_TEMP,
    MAX_TEMP,
    TOTAL_RAIN,
    AVG_DEW_POINT,
    AVG_RADIATION,
    AVG_WIND,
    AVG_VAPOUR_PRESSURE_DEFICIT,
    TOTAL_ET0,
)
PERIOD_METRICS = (AVG_TEMP, MAX_TEMP, TOTAL_RAIN, TOTAL_ET0, AVG_WIND)
CHARTED_METRICS = (AVG_TEMP, MAX_TEMP, TOTAL_RAIN, TOTAL_ET0)

# Daily thresholds: rain for a wet day (inclusive) and ET0 for high water demand (exclusive).
WET_DAY_THRESHOLD_MM = 1.0
HIGH_DEMAND_THRESHOLD_MM = 5.0

# The raw table and its four downstream models, in publish order.
RAW = "bronze_payloads"
HOURLY_HISTORY = "silver_hourly_history"
HOURLY_CURRENT = "silver_hourly_current"
DAILY_HISTORY = "gold_daily_history"
DAILY_CURRENT = "gold_daily_current"

MODELS = (HOURLY_HISTORY, HOURLY_CURRENT, DAILY_HISTORY, DAILY_CURRENT)
PUBLISHED_RELATIONS = (RAW, *MODELS)


def _build_schema(*columns: tuple[str, DataType, str]) -> StructType:
    return StructType(
        [
            StructField(name, dtype, metadata={"comment": comment})
            for name, dtype, comment in columns
        ]
    )


PAYLOADS = _build_schema(
    (
        "id",
        LongType(),
        "Serial number; breaks ties between versions collected at the same time.",
    ),
    ("city", StringType(), "City key, compared as exact text."),
    (
        "raw_json",
        StringType(),
        "The service's answer, unchanged, with every series that was asked for.",
    ),
    ("ingestion_time", TimestampType(), "When the forecast was collected."),
    ("created_at", TimestampType(), "When the row was stored."),
)
PAYLOAD_COLUMNS = tuple(PAYLOADS.names)

INGESTED_PAYLOADS = StructType(
    [
        PAYLOADS["id"],
        *_build_schema(("run_id", LongType(), "The run that collected the row.")),
        *PAYLOADS.fields[1:],
    ]
)

LEGACY_PAYLOADS = _build_schema(
    ("id", LongType(), "Serial number within the old database."),
    ("source_db", StringType(), "The database that the row was dumped from."),
    ("city", StringType(), "City key."),
    ("raw_json", StringType(), "The payload, unchecked."),
    (
        "ingestion_time",
        TimestampNTZType(),
        "When it was collected, in UTC but without a zone.",
    ),
    (
        "created_at",
        TimestampNTZType(),
        "When it was stored, in UTC but without a zone.",
    ),
)

CITY_LABELS = _build_schema(
    ("city", StringType(), "City key."),
    ("city_label", StringType(), "Display name."),
)

REGISTRIES = _build_schema(
    ("registry_id", LongType(), "A list of cities that are fetched together."),
    ("cities_json", StringType(), "JSON object from city key to lat and lon."),
    ("hourly_params", StringType(), "Series to ask for, separated by commas."),
    ("time_zone", StringType(), "Zone in which the service is to give its hours."),
)

RUNS = _build_schema(
    ("run_id", LongType(), "One attempt to collect a registry."),
    ("registry_id", LongType(), "The registry."),
    ("run_date", DateType(), "The scheduled day."),
    ("attempt", IntegerType(), "1, or higher for a retry."),
    ("started_at", TimestampType(), "When the attempt began."),
)

RESPONSES = _build_schema(
    ("run_id", LongType(), "The run that made the call."),
    ("city", StringType(), "City key."),
    ("http_status", IntegerType(), "Null after a timeout."),
    ("body", StringType(), "The answer's text."),
    ("received_at", TimestampType(), "When the call ended."),
    ("elapsed_ms", IntegerType(), "How long it took."),
)

DASHBOARD_REQUESTS = _build_schema(
    ("request_id", LongType(), "One page view."),
    (
        "requested_at",
        TimestampType(),
        "When it was made; its UTC date is the reader's today.",
    ),
    ("cities", ArrayType(StringType()), "The chosen city keys."),
    ("start_date", DateType(), "First day of the period."),
    ("end_date", DateType(), "Last day of the period."),
    ("metric", StringType(), "The metric to rank cities by."),
    ("hourly_city", StringType(), "City of the drill-down."),
    ("hourly_day", DateType(), "Day of the drill-down."),
)

RECORDINGS = _build_schema(
    (
        "recording_id",
        LongType(),
        "Serial number; of several recordings of one call, the highest counts.",
    ),
    ("latitude", DoubleType(), "The latitude that was asked for."),
    ("longitude", DoubleType(), "The longitude that was asked for."),
    ("hourly", StringType(), "The series that were asked for, separated by commas."),
    ("time_zone", StringType(), "The zone that was asked for."),
    ("attempt", IntegerType(), "1, or higher for a retry."),
    ("http_status", IntegerType(), "Null after a timeout."),
    ("body", StringType(), "The answer's text."),
    ("elapsed_ms", IntegerType(), "How long the call took."),
)

INPUT_TABLES = {
    "bronze_payloads": PAYLOADS,
    "replica_payloads": PAYLOADS,
    "legacy_payloads": LEGACY_PAYLOADS,
    "city_labels": CITY_LABELS,
    "registry_configs": REGISTRIES,
    "fetch_runs": RUNS,
    "api_responses": RESPONSES,
    "dashboard_requests": DASHBOARD_REQUESTS,
    "service_recordings": RECORDINGS,
}
