"""Conversions between instants and wall-clock timestamps, independent of the session time zone.

Forecast hours are wall-clock timestamps (``timestamp_ntz``) and ingestion times are instants. A plain cast
between the two applies the session time zone, so these functions use epoch offsets instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.functions.columns import ColumnOrName, as_column

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400
MICROS_PER_SECOND = 1_000_000


def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def _wall_clock_from_micros(micros: Column) -> Column:
    return _epoch() + F.expr("INTERVAL '0.000001' SECOND") * micros


def wall_clock_seconds(wall_clock: ColumnOrName) -> Column:
    """Return whole seconds since the epoch in wall-clock time, treating every day as 24 hours."""
    return (as_column(wall_clock) - _epoch()).cast("long")


def wall_clock_from_seconds(seconds: Column) -> Column:
    return _wall_clock_from_micros(seconds.cast("long") * MICROS_PER_SECOND)


def utc_instant(wall_clock: ColumnOrName) -> Column:
    """Interpret a wall-clock timestamp as a UTC instant, with microsecond precision."""
    return F.timestamp_seconds((as_column(wall_clock) - _epoch()).cast("decimal(20,6)"))


def to_wall_clock(instant: ColumnOrName, timezone: str) -> Column:
    """Convert an instant to a wall-clock timestamp in ``timezone``."""
    return F.convert_timezone(
        F.lit("UTC"), F.lit(timezone), _wall_clock_from_micros(F.unix_micros(instant))
    )


def utc_date(instant: ColumnOrName) -> Column:
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(instant) / SECONDS_PER_DAY).cast("int")
    )


def local_day(wall_clock: ColumnOrName = "record_time") -> Column:
    return as_column(wall_clock).cast("date")


def week_start(day: ColumnOrName) -> Column:
    """Return the Monday on or before ``day``."""
    return F.date_sub(day, F.weekday(day))


def lead_days(day: ColumnOrName = "day") -> Column:
    """Return the forecast lead time in days: ``day`` minus the UTC date of ``ingestion_time``."""
    return F.datediff(day, utc_date("ingestion_time"))


def is_whole_hour(wall_clock: ColumnOrName = "record_time") -> Column:
    return (F.minute(wall_clock) == 0) & (F.extract(F.lit("SECOND"), wall_clock) == 0)
