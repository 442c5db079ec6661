"""Build small input tables consisting mostly of edge cases. All data, including the corrupt text, is synthetic."""

from __future__ import annotations

import json
import random

from skyledger.schemas import ET0, MEASURES, PERIOD_METRICS, RAIN
from tests.builders import (
    response_row,
    naive_timestamp,
    forecast_json,
    hourly_times,
    utc_timestamp,
    march_date,
    payload,
    registry_row,
    run_row,
)

# Covers keys that differ only in case, whitespace or accent; two keys whose UTF-16 and code point orders
# differ; duplicate coordinates; both sides of the date line and of the pole; and invalid coordinates.
CITY_COORDINATES = {
    "hub": (-20.0, -47.0),
    "Hub": (-20.0, -47.0),
    "hub ": (-20.25, -47.125),
    "hüb": (-20.6, -47.0),
    "": (-20.1, -46.9),
    "～ east": (1.0, 179.9),
    "\U0001f327 west": (1.0, -180),
    "pole a": (89.9, 10),
    "pole b": (89.9, -170),
    "quoted": ("-20.0", -47.0),
    "off the globe": (-20.0, 313.0),
}


def _make_series(rng: random.Random, name: str, length: int) -> object:
    upper_bound = {RAIN: 40, ET0: 60}.get(name, 3000)
    values = [
        rng.randint(-upper_bound // 20, upper_bound) / 100
        for _ in range(max(0, length + rng.choice([0, 0, 0, 0, -5, 3])))
    ]
    if name == RAIN:
        values = [
            value if (i // 9 + length) % 3 == 0 else 0 for i, value in enumerate(values)
        ]
    values = [None if rng.random() < 0.1 else value for value in values]
    if rng.random() < 0.1:
        values = [value and f"{value}" for value in values]
    return rng.choices(
        [values, None, 7, "[1, 2]", {"a": 1}, [None] * length], [30, 1, 1, 1, 1, 1]
    )[0]


def _make_forecast(rng: random.Random, city: str, day: int) -> str:
    offsets = list(range(rng.choice([0, 0, 0, -24, 13]), rng.choice([72, 72, 96, 14])))
    if rng.random() < 0.3:
        offsets = rng.sample(offsets, max(1, len(offsets) // rng.choice([1, 2, 6])))
    times: list[str | None] = hourly_times(day, offsets)
    if day >= 20:
        times += rng.choice(
            [
                [],
                [times[0] + ":00"],
                [None],
                [None, None],
                hourly_times(day, [0.5, 0.5]),
            ]
        )
    series = {
        name: _make_series(rng, name, len(times))
        for name in (*MEASURES, "uv", "Time")
        if rng.random() < 0.9
    }
    top_level_fields = {
        "latitude": CITY_COORDINATES[city][0],
        "longitude": CITY_COORDINATES[city][1],
        "utc_offset_seconds": rng.choice(
            [-10800, 19800, 86400, 86401, -10800.0, "0", None]
        ),
        "hourly_units": rng.choice(
            [{RAIN: "mm", "uv": ""}, {RAIN: 5, "uv": None}, "mm"]
        ),
    }
    return forecast_json(times, top_level_fields, **series)


def _make_payloads(rng: random.Random) -> list[tuple]:
    runs = [
        (city, day)
        for city in CITY_COORDINATES
        for day in range(6, 24)
        if rng.random() < 0.55
    ]
    runs += [("hub", rng.randint(6, 23)) for _ in range(len(runs) // 2)]
    rows = [
        (city, day, _make_forecast(rng, city, day), day + rng.choice([0, 0, 0, 4]))
        for city, day in runs
    ]
    rows += [
        (city, day + 1, json.dumps(json.loads(text), indent=1), None)
        for city, day, text, _ in rows[::25]
    ]
    rows += [
        ("hub", 25, text, None)
        for text in (
            "{}",
            "[]",
            "5",
            "null",
            '{"hourly": 1}',
            '{"hourly": {"uv": [1]}}',
        )
    ]
    rows += [
        ("only empty", 9, forecast_json([], temp=[1]), None),
        ("pole a", 24, forecast_json([None, None], temp=[1, 2]), None),
        (
            "exact",
            9,
            forecast_json(
                hourly_times(9, range(20)),
                et0=[0.1, 0.4] * 10,
                rain=[0.1] * 10,
                temp=[0.1, 0.2],
            ),
            None,
        ),
        (
            "exact",
            9,
            forecast_json(hourly_times(10, [0]), temp=[0.15], et0=[5.000001]),
            None,
        ),
        (
            "exact",
            8,
            forecast_json(
                hourly_times(-400, [0, 6, 13]), temp=[-0.04, 1, 2], rain=[1, 1, 1]
            ),
            None,
        ),
    ]
    return [
        payload(payload_id, *row)
        for payload_id, row in zip(rng.sample(range(-50, 5_000_000), len(rows)), rows)
    ]


def _make_legacy_payloads(payloads: list[tuple]) -> list[tuple]:
    times = hourly_times(-5, range(2))
    texts = [
        forecast_json(times, temp=[1, " 2.5 ", "surplus is never read"]),
        *[
            forecast_json(times, rain=[invalid])
            for invalid in ("21,4", "NaN", "", True, [1])
        ],
        *[
            forecast_json([invalid], temp=["n/a"])
            for invalid in (
                "2025-02-30T00:00",
                "2025-02-20 10:00",
                "2025-02-20T24:00",
                "",
                5,
            )
        ],
        *[forecast_json(invalid) for invalid in (None, "[]", {})],
        *[
            "",
            "{",
            "{} x",
            "1,2",
            "[1,]",
            '{"a": NaN}',
            "{'a': 1}",
            '{"a": 1, "a": 2}',
            "[]",
            "{}",
            None,
        ],
    ]
    rows = [
        (i % 20, "db", "hub", text, naive_timestamp(9, 0.5), naive_timestamp(9, 1e-9))
        for i, text in enumerate(texts)
    ]
    _, city, text, collected_at, _ = payloads[0]
    return [
        *rows,
        rows[0],
        (1, "DB", "hub", texts[0], naive_timestamp(9, 0.5), naive_timestamp(8)),
        (2, "DB", "only legacy", texts[0], naive_timestamp(-5), naive_timestamp(-5)),
        (3, "DB", city, text, collected_at.replace(tzinfo=None), naive_timestamp(1)),
        (4, "DB", None, "{}", naive_timestamp(1), naive_timestamp(1)),
        (1, "broken", "hub", "{}", None, naive_timestamp(1)),
        (2, "broken", "hub", "{}", naive_timestamp(1), naive_timestamp(1)),
    ]


def _make_registries() -> list[tuple]:
    location_json = '{"lat": 1, "lon": 2}'
    documents = [
        *[
            None,
            "",
            " ",
            "{}",
            "[]",
            "5",
            f'{{"a": {location_json}',
            f'{{"a": {location_json}}} x',
            '{"a": {"lat": NaN, "lon": 2}}',
        ],
        f'{{"b": 5, "s\\u00e3o \\"x\\"": {{"lon": " -2e1 ", "lat": 999, "note": "}}"}}, "b": {location_json}}}',
        f'{{"a": {location_json}, "b": {json.dumps(location_json)}, "c": null}}',
        f'{{"a": {location_json}, "b": {location_json}, "a": [1, 2]}}',
        *[
            f'{{"": {{"lat": {invalid}, "lon": 2}}}}'
            for invalid in ("true", "null", '"1,5"', '"NaN"', "[1]")
        ],
    ]
    rows = [
        (10 + i, text, " rain ,\tprecipitation,,rain,Rain\n", " ")
        for i, text in enumerate(documents)
    ]
    valid_row = registry_row(1, "hub", "Hub", "hub ")
    return [
        valid_row,
        registry_row(2, "hub"),
        (3, valid_row[1], "", "GMT"),
        (4, valid_row[1], "x", None),
        *rows,
    ]


def _make_runs_and_responses(rng: random.Random) -> tuple[list[tuple], list[tuple]]:
    runs = [
        run_row(9, 1, 19),
        run_row(8, 1, 19, 2),
        run_row(7, 2, 19),
        run_row(6, 2, 19),
        run_row(5, 3, 18),
    ]
    runs += [
        run_row(4, 99, 19),
        run_row(11, 1, 20),
        run_row(12, 2, 20),
        run_row(13, 2, 20, 2),
        run_row(14, 1, 20, 2),
    ]
    valid_responses = [
        response_row(8, city, _make_forecast(rng, city, 19), minute=15)
        for city in ("hub ", "hub", "Hub")
    ]
    return runs, [
        *valid_responses,
        valid_responses[0],
        response_row(8, "stranger", "<html>\r\n \U0001f327", 500, minute=14.99),
        response_row(9, "hub"),
        response_row(9, "Hub", "{} {}"),
        response_row(9, "hub ", None, 400),
        response_row(7, "hub", "null", 399, minute=-200),
        response_row(6, "hub", "{}", None),
        response_row(5, "hub", '{"hourly": {"time": 5}}'),
        response_row(11, "hub"),
        response_row(11, "hub "),
        response_row(12, "hub", None),
        response_row(13, "hub", forecast_json([None, *hourly_times(20, [1, 1])])),
        response_row(14, "hub", ""),
        (*response_row(77, "hub", minute=3000)[:-1], None),
    ]


def _make_requests(rng: random.Random) -> list[tuple]:
    cities = [*CITY_COORDINATES, "hub", "hub", "exact", "only empty", "nowhere", None]

    def random_date_or_none():
        return rng.choice([None, march_date(rng.randint(5, 28))])

    rows = [
        (
            utc_timestamp(rng.randint(6, 27), rng.choice([0, 3, 23.9])),
            rng.choice(
                [
                    None,
                    [],
                    *[rng.choices(cities, k=size) for size in (1, 2, 4, 4, 9, 30)],
                ]
            ),
            rng.choice(
                [random_date_or_none(), random_date_or_none(), march_date(-9000)]
            ),
            rng.choice(
                [random_date_or_none(), random_date_or_none(), march_date(9000)]
            ),
            rng.choice([None, "AVG_TEMP", *PERIOD_METRICS]),
            rng.choice([None, None, "hub", "nowhere"]),
            random_date_or_none(),
        )
        for _ in range(120)
    ]
    rows += [(utc_timestamp(10), ["exact"], None, None, None, None, None)]
    rows += [
        (
            utc_timestamp(10),
            [None, "exact"],
            march_date(-400),
            march_date(-400),
            None,
            None,
            None,
        )
    ]
    return [(request_id, *row) for request_id, row in enumerate(rows)]


def _make_recordings() -> list[tuple]:
    series = ",".join(["cloud_cover", *MEASURES])
    calls = [
        (-20.0, 1, 500, "recorded again below", 5),
        (-20.0, 1, 200, forecast_json(hourly_times(34, [0, 1])), 30_000),
        (-21.0, 1, 200, "{}", 30_001),
        *[(latitude, 2, 200, "{}", None) for latitude in (-20.0, -21.0, -22.0)],
    ]
    return [
        (i, latitude, -47.5, series, "America/Sao_Paulo", *rest)
        for i, (latitude, *rest) in enumerate(calls)
    ]


def make_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    payloads = _make_payloads(rng)
    runs, responses = _make_runs_and_responses(rng)
    first, second = payloads[:2]
    stale_rows = [
        (first[0], "moved", first[2] + " ", *first[3:]),
        (*second[:4], utc_timestamp(1)),
        payload(-99, "gone", 1, "{}"),
    ]
    return {
        "bronze_payloads": payloads,
        "replica_payloads": stale_rows + payloads[2:30],
        "legacy_payloads": _make_legacy_payloads(payloads),
        "city_labels": [
            ("hub", "Shared"),
            ("Hub", "Shared"),
            ("", " padded "),
            ("nowhere", "Nowhere"),
        ],
        "registry_configs": _make_registries(),
        "fetch_runs": runs,
        "api_responses": responses,
        "dashboard_requests": _make_requests(rng),
        "service_recordings": _make_recordings(),
    }
