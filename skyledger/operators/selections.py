"""Select the rows for each dashboard request. All requests are processed in one batch using joins.

Popular cities appear in a large share of requests, which skews the joins. Adding the week or day
to the join key reduces the skew, and the strategies in ``joins`` split any remaining hot keys across tasks.
"""

from __future__ import annotations

import datetime
from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.clock import local_day, utc_date, week_start
from skyledger.operators.joins import join_lookup, with_join_hint
from skyledger.operators.lookup import (
    filter_cities,
    filter_day,
    filter_period,
    label_cities,
)
from skyledger.operators.ordering import with_running_max
from skyledger.operators.versions import (
    CITY_DAY_KEYS,
    CITY_HOUR_KEYS,
    VERSION_COLUMNS,
    drop_null_days,
    get_latest_records,
    newest_days,
)
from skyledger.schemas import AVG_TEMP, CHARTED_MEASURES, CHARTED_METRICS
from skyledger.session import checkpoint, repartition_across_cores

DEFAULT_PERIOD_DAYS = 7
DEFAULT_METRIC = AVG_TEMP


def get_daily_weather(
    daily: DataFrame,
    labels: DataFrame,
    cities: Iterable[str],
    start: datetime.date,
    end: datetime.date,
) -> DataFrame:
    """Return the latest daily history records for the given cities and period, sorted by day and city."""
    latest_daily = newest_days(filter_period(filter_cities(daily, cities), start, end))
    return label_cities(latest_daily, labels).orderBy("day", "city")


def get_hourly_weather(
    hourly: DataFrame, labels: DataFrame, cities: Iterable[str], day: datetime.date
) -> DataFrame:
    """Return the latest hourly history records for the given cities and day, sorted by city and time."""
    return label_cities(
        get_latest_stored_hours(filter_day(filter_cities(hourly, cities), day)), labels
    ).orderBy(*CITY_HOUR_KEYS)


def get_latest_stored_hours(hourly: DataFrame) -> DataFrame:
    """Return the charted measures from the latest hourly history row per city and hour.

    Stored rows do not retain their position in the payload, so duplicate hours resolve to the row with the highest values.
    """
    return get_latest_records(
        hourly.select(*CITY_HOUR_KEYS, *VERSION_COLUMNS, *CHARTED_MEASURES),
        CITY_HOUR_KEYS,
        *map(F.desc, CHARTED_MEASURES),
    )


def resolve_requests(requests: DataFrame) -> DataFrame:
    """Apply defaults to each request and remove nulls and duplicates from its city list.

    The period defaults to the seven days ending on the UTC date of the request. The
    drill-down defaults to the first city and the period's last day.
    """
    request_date = utc_date("requested_at")
    cities = F.array_distinct(F.array_compact(F.coalesce("cities", F.array())))
    period_end = F.coalesce("end_date", request_date)
    return requests.select(
        "request_id",
        "requested_at",
        cities.alias("cities"),
        F.coalesce(
            "start_date", F.date_sub(request_date, DEFAULT_PERIOD_DAYS - 1)
        ).alias("period_start"),
        period_end.alias("period_end"),
        F.coalesce("metric", F.lit(DEFAULT_METRIC)).alias("metric"),
        F.coalesce("hourly_city", F.get(cities, 0)).alias("hourly_city"),
        F.coalesce("hourly_day", period_end).alias("hourly_day"),
    )


def explode_selected_cities(requests: DataFrame) -> DataFrame:
    """Return one row per request and selected city, including cities with no data."""
    return resolve_requests(requests).select(
        "request_id", F.explode("cities").alias("city")
    )


def select_days(requests: DataFrame, daily: DataFrame) -> DataFrame:
    """Return the rows of ``daily`` that match each request. ``daily`` must have one row per city and day.

    Adds the request's ``request_id``, ``requested_at`` and ``metric``. Each period is clamped to the
    available date range and split into weeks, so a request is never joined to a city's full history.
    """
    daily = checkpoint(daily)
    first_day, last_day = (
        F.lit(day).cast("date") for day in daily.agg(F.min("day"), F.max("day")).first()
    )
    start = F.greatest("period_start", first_day)
    end = F.least("period_end", last_day)
    weeks = F.when(
        first_day.isNotNull() & (start <= end),
        F.sequence(F.unix_date(week_start(start)), F.unix_date(end), F.lit(7)),
    )
    # If the daily data is small enough to broadcast, all downstream per-request steps reuse this partitioning.
    selections = resolve_requests(repartition_across_cores(requests, "request_id"))
    selections = selections.withColumn("week", F.explode(weeks)).withColumn(
        "city", F.explode("cities")
    )
    return (
        selections.join(
            with_join_hint(daily.withColumn("week", F.unix_date(week_start("day")))),
            ["city", "week"],
        )
        .filter(F.col("day").between(F.col("period_start"), F.col("period_end")))
        .select("request_id", "requested_at", "metric", *daily.columns)
    )


def get_valid_drill_downs(requests: DataFrame) -> DataFrame:
    """Return ``request_id``, ``city`` and ``day`` for each drill-down within its request's cities and period."""
    return (
        resolve_requests(requests)
        .filter(F.array_contains("cities", F.col("hourly_city")))
        .filter(F.col("hourly_day").between(F.col("period_start"), F.col("period_end")))
        .select(
            "request_id",
            F.col("hourly_city").alias("city"),
            F.col("hourly_day").alias("day"),
        )
    )


def select_hours(requests: DataFrame, hourly: DataFrame) -> DataFrame:
    """Return the rows of ``hourly`` that match each drill-down from ``get_valid_drill_downs``."""
    drill_downs = get_valid_drill_downs(requests)
    hours = hourly.withColumn("day", local_day())
    # Prefilter the lookup side to the requested city-days.
    requested_hours = hours.join(
        drill_downs.select(*CITY_DAY_KEYS).distinct(), list(CITY_DAY_KEYS), "left_semi"
    )
    return join_lookup(drill_downs, requested_hours, CITY_DAY_KEYS).select(
        "request_id", *hourly.columns
    )


def with_chart_position(selected_days: DataFrame) -> DataFrame:
    """Add ``row_position``, which numbers a request's rows by day and then city.

    A request may cover all cities over several years. Rows are numbered within each day and offset by
    the row count of earlier days, so no window partition holds more than one day of a request's rows.
    """
    cumulative_window = Window.partitionBy("request_id").orderBy("day")
    offsets = (
        selected_days.groupBy("request_id", "day")
        .count()
        .select(
            "request_id",
            "day",
            (F.sum("count").over(cumulative_window) - F.col("count")).alias("offset"),
        )
    )
    position_in_day = F.row_number().over(
        Window.partitionBy("request_id", "day").orderBy("city")
    )
    # The window reuses the join's partitioning.
    joined = selected_days.join(offsets.hint("merge"), ["request_id", "day"])
    return joined.withColumn("row_position", F.col("offset") + position_in_day).drop(
        "offset"
    )


def select_as_of_request(requests: DataFrame, daily: DataFrame) -> DataFrame:
    """Return the daily data as of each request's time, flagging rows that have since been ``superseded``.

    ``daily`` is the daily history with ``created_at``: a payload is only visible once it is stored.
    A direct join would produce every request-version pair for a popular city. Instead, this as-of join
    unions both into one timeline per city and day and takes the running maximum version at each request.
    """
    stored_versions = checkpoint(
        get_latest_records(drop_null_days(daily), [*CITY_DAY_KEYS, "created_at"])
    )
    latest_ids = newest_days(stored_versions).select(
        *CITY_DAY_KEYS, F.col("bronze_record_id").alias("latest_id")
    )
    reads = select_days(requests, latest_ids).select(
        *CITY_DAY_KEYS, F.col("requested_at").alias("moment"), "request_id", "latest_id"
    )
    writes = stored_versions.select(
        *CITY_DAY_KEYS,
        F.col("created_at").alias("moment"),
        F.struct(*VERSION_COLUMNS, *CHARTED_METRICS).alias("version"),
    )
    timeline = writes.unionByName(reads, allowMissingColumns=True)
    # Writes have a null request_id, so they sort before reads with the same timestamp.
    as_of = with_running_max(
        timeline,
        CITY_DAY_KEYS,
        ["moment", F.asc_nulls_first("request_id")],
        "version",
        "seen",
    )
    return as_of.filter(
        F.col("request_id").isNotNull() & F.col("seen").isNotNull()
    ).select(
        "request_id",
        *CITY_DAY_KEYS,
        *[
            F.col("seen")[name].alias(name)
            for name in ("bronze_record_id", *CHARTED_METRICS)
        ],
        (F.col("seen.bronze_record_id") != F.col("latest_id")).alias("superseded"),
    )
