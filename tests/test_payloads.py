"""Test payload parsing against Python's JSON parser, using generated and often malformed input."""

from __future__ import annotations

import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException

from skyledger.functions.json_text import is_standard_json
from skyledger.functions.payload import parse_hourly_arrays, extract_object_members
from skyledger.operators import layers, quality, registry, timeline
from skyledger.schemas import RAIN, TEMPERATURE
from tests.builders import (
    naive_timestamp,
    forecast_json,
    make_df,
    hourly_times,
    payload,
    sorted_rows,
)

TIME_AXIS = hourly_times(1, range(2))

json_values = st.recursive(
    st.none() | st.booleans() | st.integers() | st.floats() | st.text(max_size=4),
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(st.text(max_size=2), children, max_size=3),
    max_leaves=6,
)
json_fragments = st.sampled_from(
    [*"{}[],:\"'\\ \n\t01-.e", '"a"', "null", "NaN", "/**/", '"end":1', "﻿", "\x00", ""]
)


@st.composite
def damaged_json(draw) -> str:
    text = json.dumps(draw(json_values))
    offset = draw(st.integers(0, len(text)))
    return (
        text[:offset] + draw(json_fragments) + text[offset + draw(st.integers(0, 1)) :]
    )


def is_valid_json(text: str) -> bool:
    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        json.loads(text, parse_constant=reject_constant)
    except ValueError:
        return False
    return True


def explode_hourly_rows(spark, raw_json: str) -> list[tuple]:
    return sorted_rows(
        layers.build_hourly_history(make_df(spark, [payload(1, "a", 1, raw_json)])),
        "record_time",
        TEMPERATURE,
        RAIN,
    )


@settings(max_examples=12)
@given(
    st.lists(
        damaged_json() | st.lists(json_fragments, max_size=6).map("".join),
        min_size=60,
        max_size=120,
    )
)
def test_is_standard_json_matches_strict_parser(spark, texts):
    validated_df = spark.createDataFrame(
        [(text,) for text in texts], "text string"
    ).select("text", is_standard_json("text"))
    assert dict(validated_df.collect()) == {text: is_valid_json(text) for text in texts}


def as_object(members: list[tuple[str, str]]) -> str:
    return "{" + ", ".join(f'"{key}": {value}' for key, value in members) + "}"


DUPLICATE_KEY_JSON = '{"a": 1, "a": 2}'
edge_case_cells = [
    '" 4.5"',
    '"1,5"',
    '""',
    '":"',
    '"[1]"',
    r'"\u005b1]"',
    "true",
    "[1]",
    '{"time": []}',
    DUPLICATE_KEY_JSON,
]
cells = st.sampled_from(["1", "-2.50", "3e-2", "null"] * 6 + edge_case_cells)
series_texts = st.one_of(
    cells, *[st.lists(cells, max_size=3).map(lambda texts: f"[{', '.join(texts)}]")] * 3
)
hourly_texts = st.lists(
    st.tuples(st.sampled_from(["time", "a", "b", "A"]), series_texts), max_size=6
).map(as_object)
payload_texts = st.lists(
    st.tuples(
        st.sampled_from(["hourly", "hourly", "time"]), hourly_texts | series_texts
    ),
    min_size=1,
    max_size=2,
).map(as_object)


def reference_parse(text: str) -> tuple:
    """Return the series names and either an error code or series a and b truncated to the time axis."""
    hourly = json.loads(text).get("hourly")
    hourly = hourly if isinstance(hourly, dict) else {}
    times = hourly.get("time", [])
    if not isinstance(times, list):
        return sorted(hourly), "time_not_array"
    truncated_series = [
        hourly[name][: len(times)] if isinstance(hourly.get(name), list) else []
        for name in "ab"
    ]
    try:
        return sorted(hourly), [
            [None if cell is None else float(str(cell)) for cell in series]
            for series in truncated_series
        ]
    except ValueError:
        return sorted(hourly), "bad_measure"


@settings(max_examples=25)
@given(st.lists(payload_texts, min_size=40, max_size=60))
def test_payload_parsing_matches_python_reference(spark, texts):
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    parsed_df = df.select(
        "text",
        extract_object_members("text", "hourly")["hourly"]["key"],
        parse_hourly_arrays("text", ["a", "b"]),
    )
    for text, names, arrays in parsed_df.collect():
        values = [
            (series or [])[: len(arrays.times or [])]
            for series in arrays.series or [[], []]
        ]
        assert (sorted(names or []), arrays.fault or values) == reference_parse(
            text
        ), text


def test_time_axis_determines_output_rows(spark):
    assert explode_hourly_rows(
        spark,
        forecast_json(
            [*TIME_AXIS, None], temp=[" 1.5"], rain=[0, None, 1e-3, "never read"]
        ),
    ) == [
        (None, None, 0.001),
        (naive_timestamp(1, 0), 1.5, 0.0),
        (naive_timestamp(1, 1), None, None),
    ]


def test_payloads_without_time_axis_produce_no_rows(spark):
    hourly_json = json.dumps({"time": TIME_AXIS})
    texts = [
        "{}",
        "[]",
        "7",
        f"[{forecast_json(TIME_AXIS)}]",
        json.dumps({"hourly": hourly_json}),
        f'{{"Hourly": {hourly_json}}}',
    ]
    texts += [
        f'{{"hourly": {hourly_json}, "hourly": {last_value}}}'
        for last_value in ("5", "null", "{}", json.dumps(hourly_json))
    ]
    assert (
        layers.build_hourly_history(
            make_df(spark, [payload(1, "a", 1, text) for text in texts])
        ).collect()
        == []
    )


@pytest.mark.parametrize("overridden", ["[9, 9]", '["n/a"]', "null", '{"a": 1}'])
def test_duplicate_keys_use_last_value(spark, overridden):
    members = f'"time": {overridden}, "{RAIN}": {overridden}, "time": ["{TIME_AXIS[0]}"], "{RAIN}": [2]'
    assert explode_hourly_rows(spark, f'{{"hourly": {{{members}}}}}') == [
        (naive_timestamp(1, 0), None, 2.0)
    ]


def test_duplicate_keys_use_last_value_for_unknown_series_and_units(spark):
    text = f'{{"hourly": {{"uv": 1, "time": ["{TIME_AXIS[0]}"], "uv": [3]}}, "hourly_units": {{"uv": "a", "uv": "b"}}}}'
    payloads_df = make_df(spark, [payload(1, "a", 1, text)])
    assert sorted_rows(
        timeline.extract_extra_series(payloads_df), "variable", "variable_value"
    ) == [("uv", 3.0)]
    assert sorted_rows(
        quality.detect_schema_drift(payloads_df), "unit", "payloads", "not_array"
    ) == [("b", 1, 0)]


def test_nested_object_with_duplicate_keys_is_treated_as_unparseable_value(spark):
    def make_payload_json(temperatures: str) -> str:
        members = f'"time": ["{TIME_AXIS[0]}"], "{TEMPERATURE}": {temperatures}, "uv:": [3, {DUPLICATE_KEY_JSON}], "odd": {DUPLICATE_KEY_JSON}'
        units = f'"uv:": "[x]", "odd": {DUPLICATE_KEY_JSON}, "text": 5'
        return (
            f'{{"hourly": {{{members}, "text": "[1]"}}, "hourly_units": {{{units}}}}}'
        )

    beyond_axis_json = make_payload_json(f"[7, {DUPLICATE_KEY_JSON}]")
    within_axis_json = make_payload_json(f"[{DUPLICATE_KEY_JSON}]")
    assert explode_hourly_rows(spark, beyond_axis_json) == [
        (naive_timestamp(1, 0), 7.0, None)
    ]
    payloads_df = make_df(
        spark,
        [payload(1, "a", 1, beyond_axis_json), payload(2, "a", 1, within_axis_json)],
    )
    assert sorted_rows(
        payloads_df.select("id", quality.payload_validation_status())
    ) == [(1, "ok"), (2, "bad_measure")]
    assert (
        sorted_rows(
            timeline.extract_extra_series(payloads_df), "variable", "variable_value"
        )
        == [("uv:", 3.0)] * 2
    )
    assert sorted_rows(
        quality.detect_schema_drift(payloads_df),
        "series",
        "unit",
        "payloads",
        "not_array",
        "too_long",
    ) == [
        ("odd", None, 2, 2, 0),
        (TEMPERATURE, None, 2, 0, 1),
        ("text", None, 2, 2, 0),
        ("uv:", "[x]", 2, 0, 2),
    ]


def test_duplicate_coordinate_keys_use_last_value(spark):
    registries_df = make_df(
        spark,
        [(1, '{"a": {"lat": "x", "lon": 2, "lat": 3}}', " ", "GMT")],
        "registry_configs",
    )
    assert sorted_rows(registry.check_registries(registries_df).locations) == [
        (1, 0, "a", 3.0, 2.0)
    ]


@pytest.mark.parametrize(
    ("text", "reason"),
    [
        (forecast_json(None), "time_not_array"),
        (forecast_json("[]"), "time_not_array"),
        (forecast_json(["2025-02-30T00:00"]), "bad_time"),
        (forecast_json([2025]), "bad_time"),
        (forecast_json(["    2025    "]), "bad_time"),
        (forecast_json(["   2025-03   "]), "bad_time"),
        (forecast_json(TIME_AXIS, temp=[1, "21,4"]), "bad_measure"),
        (forecast_json(TIME_AXIS, temp=["NaN"]), "bad_measure"),
        (forecast_json(TIME_AXIS, et0=[True]), "bad_measure"),
    ],
)
def test_unparseable_element_fails_job_even_without_ansi_mode(spark, text, reason):
    non_ansi_session = spark.newSession()
    non_ansi_session.conf.set("spark.sql.ansi.enabled", "false")
    with pytest.raises(SparkRuntimeException, match=reason):
        layers.build_hourly_history(
            make_df(non_ansi_session, [payload(1, "a", 1, text)])
        ).collect()


def test_extreme_values_preserve_magnitude(spark):
    payloads_df = make_df(
        spark,
        [
            payload(
                1,
                "a",
                1,
                forecast_json(
                    TIME_AXIS, temp=[9.97e36, 0.123456789012], rain=[1e15, 1]
                ),
            )
        ],
    )
    assert sorted_rows(layers.build_hourly_history(payloads_df), TEMPERATURE) == [
        (0.123456789012,),
        (9.97e36,),
    ]
    daily_row = layers.build_daily_history(payloads_df).first()
    assert (daily_row.max_temp, daily_row.total_precipitation) == (
        9.97e36,
        pytest.approx(1e15 + 1, rel=1e-15),
    )
