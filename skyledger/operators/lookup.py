"""Filter rows by city or day, and add display names."""

from __future__ import annotations

import datetime
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.clock import local_day


def filter_cities(df: DataFrame, cities: Iterable[str] | DataFrame) -> DataFrame:
    """Filter to the given cities. A list is pushed down to the Parquet scan; an empty list returns no rows."""
    if isinstance(cities, DataFrame):
        return df.join(cities.select("city"), "city", "left_semi").select(*df.columns)
    return df.filter(F.col("city").isin(list(cities)))


def filter_period(
    daily_df: DataFrame, start: datetime.date, end: datetime.date
) -> DataFrame:
    """Return the daily rows from ``start`` to ``end``, inclusive."""
    return daily_df.filter(F.col("day").between(start, end))


def filter_day(hourly_df: DataFrame, day: datetime.date) -> DataFrame:
    """Return the hourly rows for one local calendar day."""
    return hourly_df.filter(local_day() == F.lit(day))


def label_cities(df: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Add ``city_label`` after ``city``, falling back to the city key when there is no label.

    The label table grows with the number of cities, so the broadcast decision is left to Spark.
    """
    insert_index = df.columns.index("city") + 1
    label = F.coalesce("city_label", "city").alias("city_label")
    return df.join(labels_df, "city", "left").select(
        *df.columns[:insert_index], label, *df.columns[insert_index:]
    )
