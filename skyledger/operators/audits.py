"""Data quality audits of the raw table: freshness, completeness, duplicates and replica reconciliation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.clock import SECONDS_PER_DAY, local_day, utc_date
from skyledger.functions.display import DISPLAY_TIMEZONE, format_timestamp
from skyledger.functions.payload import digest
from skyledger.operators import layers
from skyledger.operators.joins import join_lookup
from skyledger.operators.ordering import with_row_number
from skyledger.operators.versions import (
    CITY_DAY_KEYS,
    VERSION_COLUMNS,
    get_candidate_blocks,
    get_current_versions,
    latest_first_order,
    get_latest_hours,
)
from skyledger.schemas import MEASURES, PAYLOAD_COLUMNS
from skyledger.session import checkpoint

MISSING = "missing"
EXTRA = "extra"
CHANGED = "changed"
LIVE, ARCHIVE = "live", "archive"


def _has_hours() -> Column:
    return F.array_size("times") > 0


def count_ingestions(payloads: DataFrame) -> DataFrame:
    """Count each city's stored ``payloads`` and ``runs`` (payloads with hourly data), and rank cities by each count."""
    counts = (
        layers.payload_series(payloads, ())
        .groupBy("city")
        .agg(F.count("*").alias("payloads"), F.count_if(_has_hours()).alias("runs"))
    )
    for metric in ("payloads", "runs"):
        counts = with_row_number(
            counts, [], [F.desc(metric), "city"], f"{metric}_position"
        )
    return counts


def get_recent_versions(payloads: DataFrame) -> DataFrame:
    """Return usable versions, including the latest. Older payloads are parsed only if the last day's are all empty."""
    latest_epoch = payloads.agg(F.max(F.unix_seconds("ingestion_time"))).first()[0] or 0
    last_day = payloads.filter(
        F.col("ingestion_time")
        >= F.timestamp_seconds(F.lit(latest_epoch - SECONDS_PER_DAY))
    )
    recent = checkpoint(layers.get_usable_versions(last_day))
    return recent if recent.count() else layers.get_usable_versions(payloads)


def last_ingestion(served: DataFrame, timezone: str = DISPLAY_TIMEZONE) -> DataFrame:
    """Return one row with the latest ``ingestion_time`` of the served rows, as a timestamp and as display text."""
    return served.agg(F.max("ingestion_time").alias("last_ingestion_time")).withColumn(
        "last_ingestion_text", format_timestamp("last_ingestion_time", timezone)
    )


def ingestion_gaps(payloads: DataFrame) -> DataFrame:
    """Find the UTC date ranges in which a city has no usable forecast, after its first usable one.

    A gap is ``ongoing`` if it extends to the latest ingestion date across all payloads.
    """
    daily_coverage = checkpoint(
        layers.payload_series(payloads, ())
        .groupBy("city", utc_date("ingestion_time").alias("date"))
        .agg(F.bool_or(_has_hours()).alias("covered"))
    )
    next_date = F.lead("date").over(Window.partitionBy("city").orderBy("date"))
    return (
        daily_coverage.filter("covered")
        .withColumns(
            {
                "following": next_date,
                "last_date": daily_coverage.agg(F.max("date")).scalar(),
            }
        )
        .withColumn("gap_end", F.coalesce(F.date_sub("following", 1), "last_date"))
        .filter(F.col("gap_end") > F.col("date"))
        .select(
            "city",
            F.date_add("date", 1).alias("gap_start"),
            "gap_end",
            F.datediff("gap_end", "date").alias("missed_days"),
            F.isnull("following").alias("ongoing"),
        )
    )


def compute_content_fingerprints(hourly: DataFrame) -> DataFrame:
    """Compute a ``fingerprint`` of each payload's hourly values, independent of row order and formatting.

    Each row is hashed to 128 bits, and the four 32-bit words are summed per payload. Sums need
    neither a sort nor co-located rows, and unlike XOR they do not cancel out duplicate rows.
    """
    # xxhash64 skips nulls, so replace them with a NaN sentinel to preserve column positions.
    values = [
        "record_time",
        *[F.coalesce(name, F.lit(float("nan"))) for name in MEASURES],
    ]
    hashes = {
        "first": F.xxhash64(*values),
        "second": F.xxhash64(F.lit(1), *reversed(values)),
    }
    words = [
        word
        for name in hashes
        for word in (F.shiftright(name, 32), F.col(name).bitwiseAND(0xFFFFFFFF))
    ]
    return (
        hourly.withColumns(hashes)
        .groupBy("city", *VERSION_COLUMNS)
        .agg(F.concat_ws(" ", F.count("*"), *map(F.sum, words)).alias("fingerprint"))
    )


def redundant_payloads(payloads: DataFrame) -> DataFrame:
    """Find payloads whose hourly rows duplicate those of an older payload for the same city."""
    dedup_keys = ["city", "fingerprint"]
    fingerprints = checkpoint(
        compute_content_fingerprints(layers.build_hourly_history(payloads))
    )
    originals = (
        fingerprints.groupBy(*dedup_keys)
        .agg(
            F.min(F.struct(*VERSION_COLUMNS))["bronze_record_id"].alias("original_id"),
            F.count("*").alias("copies"),
        )
        .filter(F.col("copies") > 1)
    )
    return (
        join_lookup(fingerprints, originals, dedup_keys)
        .filter(F.col("bronze_record_id") != F.col("original_id"))
        .select("city", "bronze_record_id", "original_id", "copies")
    )


def reconcile(source: DataFrame, replica: DataFrame) -> DataFrame:
    """Return the ids that are missing, extra or changed in a replica of the raw table, with the changed columns."""
    compared_columns = [name for name in PAYLOAD_COLUMNS if name != "id"]

    def prepare_for_comparison(payloads: DataFrame, alias: str) -> DataFrame:
        return payloads.withColumn("raw_json", digest()).select(
            "id", F.struct(*compared_columns).alias(alias)
        )

    source_row = F.col("source")
    replica_row = F.col("replica")
    status = (
        F.when(replica_row.isNull(), MISSING)
        .when(source_row.isNull(), EXTRA)
        .otherwise(CHANGED)
    )
    changed_columns = F.concat_ws(
        ",",
        *[
            F.when(source_row[name] != replica_row[name], name)
            for name in compared_columns
        ],
    )
    return (
        prepare_for_comparison(source, "source")
        .join(prepare_for_comparison(replica, "replica"), "id", "full")
        .filter(~source_row.eqNullSafe(replica_row))
        .select(
            "id",
            F.coalesce(source_row["city"], replica_row["city"]).alias("city"),
            status.alias("status"),
            F.when(status == CHANGED, changed_columns).alias("changed_columns"),
        )
    )


def compute_payload_usage(payloads: DataFrame) -> DataFrame:
    """Count the hours and days for which each payload is the latest version, and flag whether it is current.

    A payload that is neither current nor the latest for any hour can be archived without affecting readers.
    """
    # A day's latest version is also the latest for one of its hours, so only those versions need to be ranked.
    is_latest_for_day = (
        F.row_number().over(
            Window.partitionBy(*CITY_DAY_KEYS).orderBy(*latest_first_order())
        )
        == 1
    )
    blocks = get_candidate_blocks(payloads, ())
    usage_counts = (
        get_latest_hours(blocks, ())
        .groupBy("city", local_day().alias("day"), *VERSION_COLUMNS)
        .count()
        .withColumn("wins_day", is_latest_for_day)
        .groupBy(F.col("bronze_record_id").alias("id"))
        .agg(
            F.sum("count").alias("hours_won"), F.count_if("wins_day").alias("days_won")
        )
    )
    current = get_current_versions(blocks).select(
        F.col("bronze_record_id").alias("id"), F.lit(True).alias("is_current")
    )
    return (
        payloads.select("id", "city")
        .join(usage_counts, "id", "left")
        .join(current, "id", "left")
        .fillna({"hours_won": 0, "days_won": 0, "is_current": False})
        .withColumn(
            "tier",
            F.when((F.col("hours_won") > 0) | F.col("is_current"), LIVE).otherwise(
                ARCHIVE
            ),
        )
    )
