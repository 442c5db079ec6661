"""Display formatting for metrics and dates, independent of the locale and session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.functions.clock import local_day, to_wall_clock
from skyledger.functions.columns import ColumnOrName

# The dashboard's placeholders, date format and time zone.
MISSING_VALUE_TEXT = "—"
NO_BASELINE_TEXT = "sem base comparativa"
DATE_FORMAT = "dd/MM/yyyy"
DISPLAY_TIMEZONE = "America/Sao_Paulo"

COMPARISON_DECIMALS = 6


def round_for_comparison(value: ColumnOrName) -> Column:
    """Round to six decimal places, the precision used for ranking and formatting metrics."""
    return F.round(value, COMPARISON_DECIMALS)


def _format_with_unit(value: ColumnOrName, decimals: int, unit: str) -> Column:
    # Given a pattern, format_number rounds the double's exact binary value half to even: 0.25 gives
    # 0.2 and 0.45 gives 0.5. Given a digit count, it would also add thousands separators.
    pattern = "0." + "0" * decimals if decimals else "0"
    formatted = F.call_function(
        "format_number", round_for_comparison(value), F.lit(pattern)
    )
    return F.concat(formatted, F.lit(f" {unit}")) if unit else formatted


def format_metric(value: ColumnOrName, decimals: int = 1, unit: str = "") -> Column:
    """Format a metric with its unit, or return a dash if it is null."""
    return F.coalesce(
        _format_with_unit(value, decimals, unit), F.lit(MISSING_VALUE_TEXT)
    )


def format_change(value: ColumnOrName, decimals: int = 1, unit: str = "") -> Column:
    """Format a delta with its unit. Increases get a plus sign even if they display as zero."""
    sign = F.when(round_for_comparison(value) > 0, "+").otherwise("")
    return F.coalesce(
        F.concat(sign, _format_with_unit(value, decimals, unit)),
        F.lit(NO_BASELINE_TEXT),
    )


def format_date(day: ColumnOrName) -> Column:
    return F.date_format(day, DATE_FORMAT)


def format_timestamp(instant: ColumnOrName, timezone: str = DISPLAY_TIMEZONE) -> Column:
    """Format an instant as date, hour and minute in ``timezone``, or return a dash if it is null."""
    # date_format would shift a wall-clock timestamp that falls in a DST gap of the session time zone.
    wall_clock = to_wall_clock(instant, timezone)
    time_of_day = F.format_string(
        " %02d:%02d", F.hour(wall_clock), F.minute(wall_clock)
    )
    return F.coalesce(
        F.concat(format_date(local_day(wall_clock)), time_of_day),
        F.lit(MISSING_VALUE_TEXT),
    )
