"""Test sketches against exact results, similarity search against brute force, and models on held-out data."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from skyledger.learning import analogs, anomalies, calibration, clusters, et0
from skyledger.operators import layers, sketches, versions
from skyledger.queries import estimates
from skyledger.schemas import MEASURES, WIND
from skyledger.sources.inputs import Inputs
from tests.builders import (
    assert_same_rows,
    run_reference_sql,
    forecast_json,
    make_df,
    hourly_times,
    march_date,
    payload,
    sorted_rows,
)


@pytest.fixture(scope="module")
def many_hours(spark):
    """Hourly data with far more values per day and distinct city-hours than the sketches can store exactly."""
    hour = F.make_dt_interval(hours=(F.xxhash64("id") % 24).cast("int"))
    return spark.range(300_000).select(
        (F.col("id") % 20_011).cast("string").alias("city"),
        F.timestamp_seconds(F.col("id") * 2).alias("ingestion_time"),
        F.when(
            F.col("id") % 99 != 0, F.expr("TIMESTAMP_NTZ '2025-03-02 00:00:00'") + hour
        ).alias("record_time"),
        *[
            F.when(F.col("id") % 10**i == 0, F.exp(F.randn(i))).alias(name)
            for i, name in enumerate(MEASURES)
        ],
    )


def test_quantiles_are_observed_values_within_half_percent_rank_error(many_hours):
    hourly_pdf = many_hours.toArrow().to_pandas().dropna(subset="record_time")
    quantile_rows = sketches.estimate_daily_quantiles(many_hours).collect()
    assert (
        len(quantile_rows)
        == (
            hourly_pdf.groupby(hourly_pdf.record_time.dt.date)[list(MEASURES)].count()
            > 0
        )
        .sum()
        .sum()
    )
    for row in quantile_rows:
        observed = (
            hourly_pdf[hourly_pdf.record_time.dt.date == row.day][row.measure]
            .dropna()
            .to_numpy()
        )
        assert row.value_count == len(observed)
        for name, quantile in sketches.QUANTILES.items():
            assert row[name] in observed
            assert (observed < row[name]).mean() <= quantile + 0.005 and (
                observed <= row[name]
            ).mean() >= quantile - 0.005


def test_distinct_counts_are_within_five_percent(many_hours):
    hourly_pdf = many_hours.toArrow().to_pandas().dropna(subset="record_time")
    dates = hourly_pdf.ingestion_time.dt.date
    coverage_rows = sketches.estimate_distinct_coverage(many_hours).collect()
    assert len(coverage_rows) == dates.nunique()
    for row in coverage_rows:
        daily_pdf, cumulative_pdf = (
            hourly_pdf[dates == row.ingestion_date],
            hourly_pdf[dates <= row.ingestion_date],
        )
        city_hour_counts = [
            len(pdf.drop_duplicates(["city", "record_time"]))
            for pdf in (daily_pdf, cumulative_pdf)
        ]
        assert row.hourly_rows == len(daily_pdf)
        assert list(row[2:]) == pytest.approx(
            [daily_pdf.city.nunique(), *city_hour_counts], rel=0.05
        )


def compute_analog_recall(profiles: dict, analog_rows: list) -> float:
    """Validate analogs against brute force and return the fraction within the true fifth-nearest distance."""
    keys = list(profiles)
    curves = np.array(list(profiles.values()))
    days = np.array([day for _, day in keys])
    hits = []
    for city, day in dict(sorted(keys)).items():
        exact_distances = np.sort(
            np.linalg.norm(curves[days < day] - profiles[city, day], axis=1)
        )[:5]
        rows = sorted(
            (row for row in analog_rows if row.city == city),
            key=lambda row: row.analog_rank,
        )
        analog_keys = [(row.analog_city, row.analog_day) for row in rows]
        distances = [
            math.dist(profiles[city, day], profiles[key]) for key in analog_keys
        ]
        assert [row.analog_rank for row in rows] == list(
            range(1, len(exact_distances) + 1)
        )
        assert len(set(analog_keys)) == len(analog_keys) and all(
            row.analog_day < row.day == day for row in rows
        )
        assert (
            [row.distance for row in rows]
            == pytest.approx(distances)
            == sorted(distances)
        )
        hits += [distance <= exact_distances[-1] + 1e-9 for distance in distances]
    return np.mean(hits)


def test_analog_recall_on_sample_data(spark, sample_tables):
    curves: dict = {}
    best_hourly = run_reference_sql("best_hourly", sample_tables)
    for city, time, value in sorted_rows(
        best_hourly, "city", "record_time", "temperature_2m"
    ):
        if value is not None and time.minute == time.second == 0:
            curves.setdefault((city, time.date()), []).append(value)
    profiles = {key: curve for key, curve in curves.items() if len(curve) == 24}
    assert (
        compute_analog_recall(
            profiles, estimates.analog_days_approx(spark, sample_tables).collect()
        )
        >= 0.9
    )


def test_analog_recall_with_noise_duplicates_and_early_targets(spark, monkeypatch):
    monkeypatch.setattr(analogs, "TILE_ROWS", 40)
    rng = np.random.default_rng(6)
    profiles = {
        (f"city {city}", march_date(day)): (
            [20.0] * 24 if city % 3 == 0 else rng.normal(20, 3, 24).tolist()
        )
        for city in range(400)
        for day in range(5, 13)
    }
    profiles |= {
        ("first", march_date(1)): [0.0] * 24,
        ("second", march_date(2)): [40.0] * 24,
        ("third", march_date(3)): [9.0] * 24,
    }
    profiles_df = spark.createDataFrame(
        [(*key, curve) for key, curve in profiles.items()], ["city", "day", "curve"]
    )
    assert (
        compute_analog_recall(profiles, analogs.find_analog_days(profiles_df).collect())
        >= 0.9
    )


def test_et0_model_beats_mean_baseline_on_test_split(spark, sample_tables):
    predictions = estimates.et0_gap_model(spark, sample_tables).toArrow().to_pandas()
    train = predictions[predictions.split == "train"]
    test = predictions[predictions.split == "test"]
    assert (
        min(len(train), len(test)) >= 1000
        and train.record_time.max() < test.record_time.min()
    )
    assert (
        np.isfinite(predictions.et0_estimate).all()
        and (predictions.et0_estimate >= 0).all()
    )
    assert (predictions.et0_actual.isna() == (predictions.split == "fill")).all()
    baseline_mae = (test.et0_actual - train.et0_actual.mean()).abs().mean()
    assert (test.et0_actual - test.et0_estimate).abs().mean() <= 0.4 * baseline_mae


def test_et0_model_ignores_held_out_labels_and_handles_outliers(spark):
    def predict_et0(held_out: float, test_from: int) -> list[float | None]:
        raw_json = forecast_json(
            hourly_times(1, [9, 30, 31]),
            temp=[20, 1e300, -237.3],
            humidity=[50, -5, 900],
            et0=[0.2, held_out],
        )
        best_hourly_df = versions.best_hourly(
            make_df(spark, [payload(1, "a", 1, raw_json)])
        )
        return [
            value
            for _, value in sorted_rows(
                et0.estimate_et0(best_hourly_df, march_date(test_from)),
                "record_time",
                "et0_estimate",
            )
        ]

    assert predict_et0(held_out=2.5, test_from=2) == pytest.approx([0.2] * 3)
    assert predict_et0(held_out=2.5, test_from=1) == [None] * 3


def test_rain_model_beats_base_rate_on_test_split(spark, sample_tables):
    predictions = (
        estimates.rain_probability_model(spark, sample_tables).toArrow().to_pandas()
    )
    train = predictions[predictions.split == "train"]
    test = predictions[predictions.split == "test"]
    assert (
        predictions.wet_probability.between(0, 1).all()
        and train.day.max() < test.day.min()
    )
    skill_pdf = run_reference_sql("rain_forecast_skill", sample_tables).to_pandas()
    assert (
        len(train) + len(test)
        == skill_pdf[["hits", "misses", "false_alarms", "correct_dry"]].sum().sum()
    )
    labels = test.final_wet.astype(float)
    assert ((test.wet_probability - labels) ** 2).mean() <= 0.7 * (
        (train.final_wet.mean() - labels) ** 2
    ).mean()


def test_rain_model_handles_all_wet_training_set(spark):
    rows = [
        payload(day, "a", day, forecast_json(hourly_times(2, [0, 24]), rain=[3, -1]))
        for day in (1, 2)
    ]
    predictions = calibration.predict_rain_probability(
        layers.build_daily_history(make_df(spark, rows)), march_date(9)
    ).collect()
    assert sorted(row.split for row in predictions) == ["score", "score", "train"]
    assert all(0.5 < row.wet_probability <= 1 for row in predictions)


def test_clusters_converge_with_low_inertia(spark, sample_tables):
    cities = estimates.city_weather_clusters(spark, sample_tables).toArrow().to_pandas()
    features = cities.filter(like="mean_").to_numpy()
    labels = cities.cluster_id.to_numpy()
    points = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(labels) == {0, 1, 2, 3}
    squared_distances = np.array(
        [
            ((points - points[labels == label].mean(axis=0)) ** 2).sum(axis=1)
            for label in range(4)
        ]
    )
    assert (squared_distances.argmin(axis=0) == labels).all()
    assert squared_distances.min(axis=0).sum() <= 0.7 * (points**2).sum()


def test_few_distinct_points_each_get_own_cluster(spark):
    rows = [("a", 20.0), ("b", 25.0), ("c", 20.0), ("d", None)]
    daily_df = spark.createDataFrame(
        [(*row, 0.1, 0.1, 0.1) for row in rows], ["city", *clusters.CLIMATE_METRICS]
    )
    assert sorted_rows(clusters.cluster_cities(daily_df), "city", "cluster_id") == [
        ("a", 0),
        ("b", 1),
        ("c", 0),
    ]


def test_flags_wind_unit_mismatches_with_few_false_positives(spark, sample_tables):
    unit = F.get_json_object("raw_json", f"$.hourly_units.{WIND}")
    mismatched_ids = {
        row.id
        for row in Inputs(spark, sample_tables).payloads.where(unit != "km/h").collect()
    }
    scores = estimates.payload_anomaly_scores(spark, sample_tables).collect()
    flagged_ids = {row.bronze_record_id for row in scores if row.is_anomaly}
    assert mismatched_ids <= flagged_ids and len(flagged_ids) <= 0.05 * len(scores)


def test_injected_faults_get_highest_anomaly_scores(spark):
    rng = random.Random(7)
    faults = {
        10: ("temperature_2m", lambda values: [value * 1.8 + 32 for value in values]),
        55: (WIND, lambda values: [value / 3.6 for value in values]),
        90: (
            "temperature_2m",
            lambda values: [value + 15 * (i == 30) for i, value in enumerate(values)],
        ),
        140: (WIND, lambda values: [values[0]] * len(values)),
    }
    rows = [
        payload(-1, "empty", 1, "{}"),
        payload(-2, "no values", 1, forecast_json(hourly_times(1, [0]))),
    ]
    for id_ in range(200):
        level = 10 + id_ % 10 + rng.gauss(0, 1)
        series = {
            name: [
                level + 4 * math.sin(hour * math.tau / 24) + rng.gauss(0, 0.3)
                for hour in range(48)
            ]
            for name in ("temperature_2m", WIND)
        }
        if id_ in faults:
            name, inject_fault = faults[id_]
            series[name] = inject_fault(series[name])
        rows.append(
            payload(
                id_,
                f"city {id_ % 10}",
                1 + id_ // 10,
                forecast_json(hourly_times(1, range(48)), **series),
            )
        )

    scores = anomalies.score_payloads(make_df(spark, rows)).collect()
    assert len(scores) == 201
    assert {row.bronze_record_id: row.measure for row in scores if row.is_anomaly} == {
        id_: name for id_, (name, _) in faults.items()
    }


def test_short_series_is_flagged_only_on_unit_mismatch(spark):
    rng = random.Random(8)

    def make_forecast(id_: int, city: int, offsets: range, convert=float) -> tuple:
        level = 10 + city + rng.gauss(0, 1)
        values = [
            convert(level + 8 * math.sin(hour * math.tau / 24) + rng.gauss(0, 0.3))
            for hour in offsets
        ]
        return payload(
            id_, f"city {city}", 1, forecast_json(hourly_times(1, offsets), temp=values)
        )

    rows = [make_forecast(-id_, id_ % 10, range(72)) for id_ in range(800)]
    for i, offsets in enumerate([range(1), range(3, 9), range(15, 21), range(23)]):
        rows.append(make_forecast(300 + i, i, offsets))
        rows.append(
            make_forecast(400 + i, i, offsets, lambda celsius: celsius + 273.15)
        )
        rows.append(
            make_forecast(500 + i, i + 5, offsets, lambda celsius: celsius * 1.8 + 32)
        )
    rows += [
        make_forecast(399, 11, range(6)),
        make_forecast(600, 12, range(6), lambda celsius: celsius + 273.15),
    ]
    flagged_df = anomalies.score_payloads(make_df(spark, rows)).where("is_anomaly")
    assert sorted_rows(flagged_df, "bronze_record_id") == sorted(
        (row[0],) for row in rows if row[0] >= 400
    )


def test_skew_handling_does_not_change_anomaly_scores(spark, monkeypatch):
    rng = random.Random(9)
    rows = []
    for id_ in range(40):
        times = [*hourly_times(1, range(id_ % 7, 8 + id_)), None]
        series = {
            name: [rng.choice([None, *range(20)]) for _ in times]
            for name in ("temp", WIND)
        }
        rows.append(
            payload(id_, f"city {min(id_ % 10, 3)}", 1, forecast_json(times, **series))
        )

    expected = anomalies.score_payloads(make_df(spark, rows)).toArrow()
    monkeypatch.setattr(anomalies, "CROWDED_PAYLOADS", 10)
    assert_same_rows(anomalies.score_payloads(make_df(spark, rows)), expected)


@pytest.mark.parametrize("copies", [1, 2])
def test_hourly_features_skip_gaps_and_aggregate_duplicate_versions(spark, copies):
    raw_json = forecast_json(
        [*hourly_times(1, [0, 1, 24, 25, 26]), None], temp=[1, 3, 5, 11, None, 7, 99]
    )
    features_df = anomalies.compute_hourly_features(
        make_df(spark, [payload(1, "a", 1, raw_json)] * copies)
    )
    (temperature,) = (
        features_df.where("measure = 0")
        .select("readings", *anomalies.FEATURES)
        .collect()
    )
    assert {
        hour: stats for hour, stats in enumerate(zip(*temperature)) if any(stats)
    } == {
        0: (2 * copies, 3, 5, 1, 4, 6),
        1: (2 * copies, 7, 11, 3, None, None),
        24: (copies, 7, 7, 7, None, None),
    }
