"""Tests that publishing avoids redundant reads and recomputation. All payloads here are synthetic."""

from __future__ import annotations

import pytest
from skyledger.operators.joins import bloom_prefilter
from skyledger.schemas import DAILY_HISTORY, HOURLY_HISTORY
from tests.builders import (
    assert_same_rows,
    forecast_json,
    hourly_times,
    utc_timestamp,
    payload,
)

PAYLOAD_JSON = forecast_json(hourly_times(1, [0, 1, 24]), temp=[1, 2, 3])
OTHER_PAYLOAD_JSON = forecast_json(hourly_times(1, [1, 2]), temp=[10, 20])
EARLIER_PAYLOADS = [payload(7, "a", 1, PAYLOAD_JSON), payload(8, "b", 2, PAYLOAD_JSON)]
LATER_PAYLOADS = [
    payload(3, "a", 25, OTHER_PAYLOAD_JSON),
    payload(4, "b", 1, OTHER_PAYLOAD_JSON, stored_on=25),
    payload(5, "b", 25, "{}"),
]
EDGE_CASE_PAYLOADS = [
    (6, None, forecast_json([None, None]), None, None),
    (None, "c", PAYLOAD_JSON, utc_timestamp(26), utc_timestamp(26)),
    LATER_PAYLOADS[0],
]


def test_undersized_bloom_filter_does_not_drop_or_duplicate_matches(spark):
    df = spark.range(2000).selectExpr(
        "nullif(string(id % 1000), '0') AS city", "id % 2 AS day"
    )
    keys_df = df.filter("city IS NULL OR city LIKE '%7'")
    filtered_df = bloom_prefilter(df, keys_df, words=2)
    assert_same_rows(filtered_df.filter("city IS NULL OR city LIKE '%7'"), keys_df)
    assert filtered_df.count() < df.count()
    assert bloom_prefilter(df, keys_df.limit(0)).isEmpty()
