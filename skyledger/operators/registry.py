"""Parse and validate city registries: hand-written JSON listing the cities to fetch, plus request settings."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.columns import let
from skyledger.functions.json_text import (
    ESCAPED_QUOTE_OR_BACKSLASH,
    parse_decimal,
    is_standard_json,
    parse_strict,
    strip,
)
from skyledger.schemas import MEASURES
from skyledger.session import checkpoint

OK = "ok"

_REJECTION_COLUMNS = ("registry_id", "verdict", "offending_city")


def _is_accepted() -> Column:
    return F.col("verdict") == OK


def _is_unset(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit("")) == ""


def _parse_json_entries(document: Column) -> Column:
    """Return a JSON object's key-value pairs in document order, including duplicate keys, or null for a non-object."""
    values = F.map_values(
        parse_strict(
            F.regexp_replace(document, ESCAPED_QUOTE_OR_BACKSLASH, "_"),
            "map<string,string>",
        )
    )
    return F.arrays_zip(
        F.json_object_keys(document).alias("city"), values.alias("place")
    )


def _parse_coordinates(location_json: Column) -> Column:
    return let(
        parse_strict(location_json, "lat string, lon string"),
        lambda raw_coords: F.struct(
            *[
                parse_decimal(strip(raw_coords[axis])).alias(axis)
                for axis in ("lat", "lon")
            ]
        ),
    )


def _validate_entries(registries: DataFrame) -> DataFrame:
    """Return one row per registry and distinct city key, with the registry's validation status in ``verdict``.

    A registry with no keys still produces one row. All steps reuse a single shuffle of the documents.
    """
    document = F.col("cities_json")
    parse_error = F.when(_is_unset("cities_json"), "missing_cities").when(
        ~is_standard_json(document), "bad_json"
    )
    entries_df = (
        registries.repartition("registry_id")
        .withColumn("unreadable", parse_error)
        .select(
            "*",
            F.posexplode_outer(
                F.when(F.isnull("unreadable"), _parse_json_entries(document))
            ).alias("seat", "member"),
        )
        .groupBy(
            "registry_id", "hourly_params", "time_zone", "unreadable", "member.city"
        )
        .agg(
            F.min("seat").alias("seat"), F.max_by("member.place", "seat").alias("place")
        )
        .withColumn("place", _parse_coordinates(F.col("place")))
    )
    ordered_window = Window.partitionBy("registry_id").orderBy("seat")
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    invalid_city = F.when(F.isnull("place.lat") | F.isnull("place.lon"), F.col("city"))
    validation_status = (
        F.when(F.isnotnull("unreadable"), F.col("unreadable"))
        .when(F.col("city_count") == 0, "not_object")
        .when(F.isnotnull("offending_city"), "bad_city")
        .when(_is_unset("hourly_params") | _is_unset("time_zone"), "missing_setting")
        .otherwise(OK)
    )
    return entries_df.withColumns(
        {
            "ordinal": F.row_number().over(ordered_window) - 1,
            "city_count": F.count("city").over(full_window).cast("int"),
            "offending_city": F.first(invalid_city, ignorenulls=True).over(full_window),
        }
    ).withColumn("verdict", validation_status)


def validate_registries(registries: DataFrame) -> DataFrame:
    """Return one row per registry with its first validation error, or ``ok`` and its city count.

    Coordinates may be quoted and are not range-checked. A duplicate key keeps its first position and
    its last value.
    """
    return (
        _validate_entries(registries)
        .filter(F.col("ordinal") == 0)
        .select(
            *_REJECTION_COLUMNS,
            F.when(_is_accepted(), F.col("city_count")).alias("city_count"),
        )
    )


class RegistryValidationResult(NamedTuple):
    locations: DataFrame
    """The cities of every valid registry, with their ``ordinal`` in the document and their coordinates."""
    refused: DataFrame
    """Rejected registries with the rejection reason. All their cities are excluded, even the valid ones."""


def check_registries(registries: DataFrame) -> RegistryValidationResult:
    """Validate the registries once and checkpoint the result, for jobs that reuse it."""
    entries_df = checkpoint(
        _validate_entries(registries).select(
            *_REJECTION_COLUMNS, "ordinal", "city", "place.*"
        )
    )
    return RegistryValidationResult(
        locations=entries_df.filter(_is_accepted()).drop("verdict", "offending_city"),
        refused=entries_df.filter(~_is_accepted() & (F.col("ordinal") == 0)).select(
            *_REJECTION_COLUMNS
        ),
    )


def requested_series(hourly_params: Column) -> Column:
    """Return a comma-separated list of the registry's series, followed by any required series it omits."""
    series_names = F.concat(
        F.transform(F.split(hourly_params, ","), strip), F.lit(list(MEASURES))
    )
    return F.array_join(F.array_distinct(F.array_remove(series_names, "")), ",")


def build_forecast_requests(registries: DataFrame) -> DataFrame:
    """Build the API request parameters for each city in every valid registry."""
    valid_df = _validate_entries(registries).filter(_is_accepted())
    return valid_df.select(
        "registry_id",
        "ordinal",
        "city",
        F.col("place.lat").alias("latitude"),
        F.col("place.lon").alias("longitude"),
        requested_series(F.col("hourly_params")).alias("hourly"),
        "time_zone",
    )
