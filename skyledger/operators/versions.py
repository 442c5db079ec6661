"""Deduplicate and rank forecast versions.

Payloads are ordered by ``ingestion_time``, then by id. The latest record is kept as is, and its
nulls are never filled from an older version. "Latest" has three definitions:

* **current**: one payload per city. Days it does not cover are dropped.
* **best daily**: one payload per city and day. Past days are retained.
* **best hourly**: one payload per city and hour. A day may combine several payloads.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.columns import ColumnOrName
from skyledger.functions.payload import hour_count
from skyledger.operators import layers
from skyledger.operators.joins import filter_by_ids
from skyledger.operators.ordering import with_row_number
from skyledger.schemas import CHARTED_MEASURES, DAILY_METRICS, MEASURES
from skyledger.session import checkpoint

VERSION_COLUMNS = ("ingestion_time", "bronze_record_id")
CITY_DAY_KEYS = ("city", "day")
CITY_HOUR_KEYS = ("city", "record_time")


def latest_first_order() -> list[Column]:
    return [F.desc(name) for name in VERSION_COLUMNS]


def get_latest_records(
    df: DataFrame, keys: Sequence[ColumnOrName], *tie_breakers: Column
) -> DataFrame:
    """Return the latest record for each key.

    Spark also applies the window group limit before the shuffle, so each map task emits one row
    per key regardless of the number of versions.
    """
    rank = F.row_number().over(
        Window.partitionBy(*keys).orderBy(*latest_first_order(), *tie_breakers)
    )
    return df.withColumn("_rank", rank).filter(F.col("_rank") == 1).drop("_rank")


def get_current_versions(versions: DataFrame) -> DataFrame:
    """Return ``city`` and ``bronze_record_id`` of each city's latest version, from any rows with city and version columns."""
    return versions.groupBy("city").agg(
        F.max(F.struct(*VERSION_COLUMNS))["bronze_record_id"].alias("bronze_record_id")
    )


def get_current_rows(history: DataFrame) -> DataFrame:
    """Return all hourly or daily history rows that belong to each city's latest version."""
    rank = F.rank().over(Window.partitionBy("city").orderBy(*latest_first_order()))
    return history.withColumn("_rank", rank).filter(F.col("_rank") == 1).drop("_rank")


def get_latest_payload_ids(payloads: DataFrame) -> DataFrame:
    """Return the id of each city's latest payload, without reading or validating its JSON."""
    return get_current_versions(
        payloads.withColumnRenamed("id", "bronze_record_id")
    ).select("bronze_record_id")


def get_current_payloads(payloads: DataFrame) -> DataFrame:
    """Return each city's latest payload that contains at least one hour.

    The latest payload per city is parsed first. Older payloads are parsed only as a fallback when it is empty.
    """
    latest = filter_by_ids(payloads, "id", get_latest_payload_ids(payloads))
    latest = checkpoint(latest.withColumn("_has_hours", hour_count("raw_json") > 0))
    valid_latest = latest.filter("_has_hours").drop("_has_hours")
    fallback_cities = latest.filter("NOT _has_hours").select("city")
    if not fallback_cities.count():
        return valid_latest
    fallbacks = filter_by_ids(
        payloads, "id", payloads.join(fallback_cities, "city", "left_semi").select("id")
    )
    valid_fallbacks = fallbacks.filter(hour_count("raw_json") > 0).withColumn(
        "bronze_record_id", F.col("id")
    )
    return valid_latest.union(
        checkpoint(
            get_latest_records(valid_fallbacks, ["city"]).select(*payloads.columns)
        )
    )


def hourly_current(
    payloads: DataFrame, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Build the hourly rows of each city's current payload. Other payloads are not exploded."""
    return layers.build_hourly_history(get_current_payloads(payloads), measures)


def build_daily_current(
    payloads: DataFrame, metrics: Sequence[str] = DAILY_METRICS
) -> DataFrame:
    """Build the daily rows of each city's current payload."""
    return layers.build_daily_history(get_current_payloads(payloads), metrics)


def drop_null_days(daily: DataFrame) -> DataFrame:
    """Drop daily rows with a null ``day``, which result from aggregating a payload's null timestamps."""
    return daily.filter(F.col("day").isNotNull())


def newest_days(daily: DataFrame) -> DataFrame:
    """Return the latest daily history row per city and day."""
    return get_latest_records(drop_null_days(daily), CITY_DAY_KEYS)


def mark_current(daily: DataFrame, daily_current: DataFrame) -> DataFrame:
    """Add ``is_current``, true if the row's city and day exist in ``daily_current``."""
    current_keys = daily_current.select(*CITY_DAY_KEYS, F.lit(True).alias("is_current"))
    return daily.join(current_keys, list(CITY_DAY_KEYS), "left").fillna(
        {"is_current": False}
    )


def best_daily(
    payloads: DataFrame, metrics: Sequence[str] = DAILY_METRICS
) -> DataFrame:
    """Return the latest metrics per city and day. A payload supersedes a whole day even if it covers only one hour."""
    return newest_days(layers.build_daily_history(payloads, metrics))


def best_hourly(
    payloads: DataFrame,
    measures: Sequence[str] = CHARTED_MEASURES,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return the latest values per city and hour. For duplicate hours within a payload, keep the last occurrence."""
    return get_latest_hours(
        layers.build_hour_blocks(payloads, measures, keep), measures
    )


def get_latest_hours(blocks: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Return the latest record per city and hour from the output of ``layers.build_hour_blocks``.

    When a city's blocks contain identical hours, as with overlapping daily runs, only the latest can
    contribute to the result, so the others are dropped before exploding. Irregular blocks are
    handled by the per-hour deduplication that follows.
    """
    # Sorting on the hash first distinguishes blocks without comparing their arrays.
    candidate_blocks = get_latest_records(
        blocks, [F.xxhash64("city", "times"), "city", "times"], F.desc("block_start")
    )
    hours = layers.explode_series(candidate_blocks, measures).filter(
        F.col("record_time").isNotNull()
    )
    latest_hours = get_latest_records(
        hours, CITY_HOUR_KEYS, F.desc("block_start"), F.desc("position")
    )
    return latest_hours.drop("block_start", "position", "created_at")


def get_candidate_blocks(payloads: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Parse the payloads once and checkpoint the hour blocks not superseded by a newer block with identical hours.

    A payload that is the latest for an hour, day or city keeps all the relevant blocks, so ``get_latest_hours``
    and ``get_latest_days_from_blocks`` return the same results from these blocks as from all payloads.
    """
    dedup_window = Window.partitionBy(
        F.xxhash64("city", "times"), "city", "times"
    ).orderBy(*latest_first_order())
    ranked = layers.build_hour_blocks(payloads, measures).withColumn(
        "_rank", F.rank().over(dedup_window)
    )
    return checkpoint(ranked.filter("_rank = 1").drop("_rank"))


def get_latest_days_from_blocks(
    blocks: DataFrame, measures: Sequence[str], metrics: Sequence[str]
) -> DataFrame:
    """Return the latest daily row per city and day from hour blocks. Null days are kept because their payload may be current."""
    return get_latest_records(
        layers.aggregate_daily(layers.explode_series(blocks, measures), metrics),
        CITY_DAY_KEYS,
    )


def rank_versions(payloads: DataFrame) -> DataFrame:
    """Rank each city's usable versions from latest to oldest, flagging the latest as current."""
    versions = checkpoint(layers.get_usable_versions(payloads))
    ranked = with_row_number(versions, ["city"], latest_first_order(), "version_rank")
    return ranked.withColumn("is_current", F.col("version_rank") == 1)


def build_version_intervals(daily: DataFrame) -> DataFrame:
    """Convert the daily history to an SCD Type 2 table with a validity interval for each version.

    ``valid_to`` is exclusive and null for the latest version. A version superseded by another with
    the same ``ingestion_time`` gets an empty interval.
    """
    numbered_versions = with_row_number(
        drop_null_days(daily),
        CITY_DAY_KEYS,
        VERSION_COLUMNS,
        "version_number",
        following={"valid_to": "ingestion_time"},
    )
    return numbered_versions.select(
        *CITY_DAY_KEYS,
        "bronze_record_id",
        "version_number",
        F.col("ingestion_time").alias("valid_from"),
        "valid_to",
        F.col("valid_to").isNull().alias("is_latest"),
        *DAILY_METRICS,
    )
