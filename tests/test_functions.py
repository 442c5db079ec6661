"""Tests for exact aggregations, display formatting and time zone conversion."""

from __future__ import annotations

import datetime
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from skyledger.functions import clock, display, exact
from tests.builders import sorted_rows


@settings(max_examples=10)
@given(st.lists(st.decimals(-9999, 9999, places=4), min_size=1, max_size=40))
def test_sum_and_mean_match_decimal_arithmetic(spark, values):
    df = spark.createDataFrame(
        [(float(value),) for value in values] + [(None,)], "value double"
    )
    total, mean = df.agg(exact.exact_sum("value"), exact.exact_mean("value")).first()
    assert (total, mean) == (
        float(sum(values)),
        float(Fraction(sum(values)) / len(values)),
    )


@pytest.mark.parametrize("partitions", [1, 7])
def test_grand_total_stays_exact_beyond_double_precision(spark, partitions):
    df = spark.range(100_000, numPartitions=partitions).select(
        ((F.col("id") * 7919 + 1) / 10**6).alias("value")
    )
    expected_total = sum(Fraction(id_ * 7919 + 1, 10**6) for id_ in range(100_000))
    assert df.agg(exact.grand_total("value")).first()[0] == float(expected_total)
    extreme_df = spark.createDataFrame([(1e36,), (None,), (1.0,)], "value double")
    assert tuple(
        extreme_df.agg(
            exact.grand_total("value"), exact.exact_mean_large("value")
        ).first()
    ) == (1e36, 5e35)


def test_all_null_input_gives_null_sum_and_mean_but_zero_total(spark):
    df = spark.createDataFrame([(None,)], "value double")
    aggregated_df = df.agg(
        exact.exact_sum("value"), exact.exact_mean("value"), exact.exact_total("value")
    )
    assert tuple(aggregated_df.first()) == (None, None, 0.0)


@pytest.mark.parametrize("decimals", [0, 1, 2])
def test_format_metric_matches_python_formatting(spark, decimals):
    thousandths_df = spark.range(-20_000, 20_001).union(
        spark.range(1_234_500, 1_234_600)
    )
    formatted_df = thousandths_df.select(
        "id", display.format_metric(F.col("id") / 1000, decimals)
    )
    assert all(
        text == f"{float(Decimal(value) / 1000):.{decimals}f}"
        for value, text in sorted_rows(formatted_df)
    )


def test_changes_are_signed_and_nulls_get_placeholders(spark):
    df = spark.createDataFrame(
        list(enumerate([0.04, 0.0, -0.04, 4e-7, 0.2500004, None])),
        "seat int, value double",
    )
    formatted_df = df.select(
        "seat",
        display.format_change("value", unit="°C"),
        display.format_metric("value", unit="mm"),
    )
    assert [row[1:] for row in sorted_rows(formatted_df)] == [
        ("+0.0 °C", "0.0 mm"),
        ("0.0 °C", "0.0 mm"),
        ("-0.0 °C", "-0.0 mm"),
        ("0.0 °C", "0.0 mm"),
        ("+0.2 °C", "0.2 mm"),
        ("sem base comparativa", "—"),
    ]


@pytest.mark.parametrize(
    "zone", ["UTC", "America/Sao_Paulo", "America/Havana", "Pacific/Kiritimati"]
)
def test_timestamp_conversions_ignore_session_time_zone(spark, zone):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", zone)
    timestamp_strings = [
        "1969-12-31 23:59:59.999999",
        "2018-11-04 00:30:00",
        "2025-03-09 03:30:59",
    ]
    wall_clock = F.col("text").cast("timestamp_ntz")
    instant = clock.utc_instant(wall_clock)
    converted_df = session.createDataFrame(
        [(text,) for text in timestamp_strings], "text string"
    ).select(
        instant.alias("instant"),
        clock.utc_date(instant).alias("date"),
        display.format_timestamp(instant).alias("shown"),
    )
    timestamps = [datetime.datetime.fromisoformat(text) for text in timestamp_strings]
    expected_texts = ["31/12/1969 20:59", "03/11/2018 21:30", "09/03/2025 00:30"]
    assert sorted_rows(converted_df) == [
        (ts, ts.date(), text) for ts, text in zip(timestamps, expected_texts)
    ]
