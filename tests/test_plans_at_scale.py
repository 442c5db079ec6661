"""Tests for physical plan properties that only affect jobs at scale."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.learning import anomalies
from skyledger.operators import layers, lookup, selections, verification, versions
from skyledger.queries.catalog import QUERIES
from skyledger.schemas import DASHBOARD_REQUESTS, MEASURES
from skyledger.session import checkpoint
from skyledger.sources.inputs import Inputs
from tests.builders import (
    assert_same_rows,
    forecast_json,
    make_df,
    hourly_times,
    utc_timestamp,
    march_date,
    payload,
    sorted_rows,
)
from tests.faults import simulate_executor_loss


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def session(spark):
    """Return a session that does not truncate plan strings."""
    verbose_session = spark.newSession()
    verbose_session.conf.set("spark.sql.maxMetadataStringLength", "100000")
    verbose_session.conf.set("spark.sql.debug.maxToStringFields", "1000")
    return verbose_session


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("silver_hourly_history", 0),
        ("gold_daily_history", 1),
        ("best_daily", 2),
        ("best_hourly", 2),
        ("duplicate_run_hours", 1),
        ("measure_quality_profile", 1),
        ("measure_quantiles_approx", 1),
        ("payload_schema_drift", 1),
        ("extra_variable_series", 0),
        ("constraint_audit", 2),
        ("forecast_spread", 3),
        ("hourly_gap_fill", 3),
        ("rain_events", 3),
    ],
)
def test_payloads_are_parsed_once_in_jvm(session, sample_tables, name, shuffles):
    plan = get_executed_plan(QUERIES[name](session, sample_tables))
    assert plan.count("StructField(_misfit") == 1
    assert plan.count("Exchange hashpartitioning") == shuffles
    assert not any(
        node in plan
        for node in ("Python", "Arrow", "Cartesian", "NestedLoop", "SinglePartition")
    )


def test_city_filter_is_pushed_down_and_unused_series_are_pruned(
    session, sample_tables
):
    best_daily_df = versions.best_daily(
        Inputs(session, sample_tables).payloads, ["total_precipitation"]
    )
    plan = get_executed_plan(lookup.filter_cities(best_daily_df, ["a", "b"]))
    assert "PushedFilters: [In(city, [a,b])]" in plan
    assert "temperature_2m" not in plan and "created_at" not in plan


def test_latest_version_is_partially_selected_before_shuffle(session, sample_tables):
    assert (
        get_executed_plan(
            versions.best_hourly(Inputs(session, sample_tables).payloads)
        ).count("1, Partial")
        == 2
    )


def test_current_payloads_are_not_shuffled(cluster_like, sample_tables):
    assert "hashpartitioning" not in get_executed_plan(
        versions.hourly_current(Inputs(cluster_like, sample_tables).payloads)
    )


def test_latest_payload_ids_do_not_read_raw_json(session, sample_tables):
    assert "raw_json" not in get_executed_plan(
        versions.get_latest_payload_ids(Inputs(session, sample_tables).payloads)
    )


def test_fallback_parses_older_payloads_to_any_depth_only_when_latest_is_empty(spark):
    valid_json = forecast_json(hourly_times(1, [0]))
    malformed_json = forecast_json("no array")
    rows = [
        payload(1, "deep", 1, valid_json),
        payload(2, "deep", 2, valid_json),
        payload(3, "never", 2, "{}"),
    ]
    rows += [payload(10 + day, "deep", day, "{}") for day in range(3, 53)]
    rows += [payload(4, "plain", 1, malformed_json), payload(5, "plain", 2, valid_json)]
    assert sorted_rows(versions.get_current_payloads(make_df(spark, rows)), "id") == [
        (2,),
        (5,),
    ]


@pytest.mark.parametrize(
    "name",
    [
        "lead_time_error",
        "latest_rules_comparison",
        "dashboard_refresh",
        "superseded_payload_archive",
    ],
)
def test_queries_with_multiple_version_selections_parse_payloads_once(
    session, sample_tables, monkeypatch, name
):
    parse_count = session.sparkContext.accumulator(0)
    original_parse = layers.payload_series
    counting_udf = F.udf(
        lambda text: parse_count.add(1) or text, "string"
    ).asNondeterministic()

    def parse_with_count(payloads: DataFrame, *args) -> DataFrame:
        return original_parse(
            payloads.withColumn("raw_json", counting_udf("raw_json")), *args
        )

    monkeypatch.setattr(layers, "payload_series", parse_with_count)
    QUERIES[name](session, sample_tables).toArrow()
    assert parse_count.value == Inputs(session, sample_tables).payloads.count()


def count_shuffled_rows(plan) -> int:
    records_written = plan.metrics().get("shuffleRecordsWritten")
    children = plan.children()
    child_total = sum(
        count_shuffled_rows(children.apply(i)) for i in range(children.size())
    )
    return child_total + (
        records_written.get().value() if records_written.isDefined() else 0
    )


def test_anomaly_scoring_shuffles_and_checkpoints_series_instead_of_hourly_rows(
    cluster_like, monkeypatch
):
    cluster_like.conf.set("spark.sql.adaptive.enabled", "false")
    checkpoint_counts, shuffle_counts = [], []

    def checkpoint_with_counts(df: DataFrame) -> DataFrame:
        checkpoint_counts.append(df.toArrow().num_rows)
        shuffle_counts.append(
            count_shuffled_rows(df._jdf.queryExecution().executedPlan())
        )
        return checkpoint(df)

    monkeypatch.setattr(anomalies, "checkpoint", checkpoint_with_counts)
    raw_json = forecast_json(
        hourly_times(1, range(48)), **{name: list(range(48)) for name in MEASURES}
    )
    rows = [payload(id_, f"city {id_ % 4}", 1, raw_json) for id_ in range(100)]
    assert anomalies.score_payloads(make_df(cluster_like, rows)).count() == len(rows)
    num_series = len(rows) * len(MEASURES)
    assert 0 < sum(shuffle_counts) <= 4 * num_series
    assert sum(checkpoint_counts) <= 3 * num_series


@pytest.fixture
def eager_to_split(cluster_like):
    cluster_like.conf.set("spark.sql.shuffle.partitions", "40")
    cluster_like.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    cluster_like.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    return cluster_like


def skewed_city_key():
    return F.when(F.col("id") % 3 == 0, "0").otherwise(F.col("id").cast("string"))


def has_skew_split(df: DataFrame) -> bool:
    df.toArrow()
    return "skew=true" in get_executed_plan(df)


def test_skew_join_splits_requests_for_hot_city(eager_to_split):
    null_columns = {
        field.name: F.lit(None).cast(field.dataType) for field in DASHBOARD_REQUESTS
    }
    overrides = {
        "request_id": F.xxhash64("id"),
        "requested_at": F.lit(utc_timestamp(4)),
        "cities": F.array(skewed_city_key()),
    }
    requests_df = eager_to_split.range(30_000).withColumns(null_columns | overrides)
    daily_df = eager_to_split.range(30_000).select(
        F.col("id").cast("string").alias("city"), F.lit(march_date(4)).alias("day")
    )
    assert has_skew_split(selections.select_days(requests_df, daily_df))


def test_skew_join_splits_versions_of_hot_city(eager_to_split):
    daily_df = eager_to_split.range(30_000).select(
        skewed_city_key().alias("city"),
        F.xxhash64("id").alias("bronze_record_id"),
        F.when(F.col("id") < 100, utc_timestamp(4))
        .otherwise(utc_timestamp(1))
        .alias("ingestion_time"),
        F.lit(march_date(4)).alias("day"),
        F.sqrt("id").alias("avg_temp"),
    )
    assert has_skew_split(verification.with_final_value(daily_df, "avg_temp"))


def test_results_do_not_depend_on_partitioning(spark, sample_tables):
    hourly_df = layers.build_hourly_history(Inputs(spark, sample_tables).payloads)
    repartitioned_daily_df = layers.aggregate_daily(
        hourly_df.repartition(7, "record_time")
    )
    assert set(repartitioned_daily_df.collect()) == set(
        layers.aggregate_daily(hourly_df).collect()
    )


@pytest.mark.parametrize(
    "name", ["ingestion_run_ranks", "daily_as_of_request", "rain_systems"]
)
def test_results_are_unchanged_after_executor_loss(cluster_like, sample_tables, name):
    result_df = QUERIES[name](cluster_like, sample_tables)
    expected = result_df.toArrow()
    simulate_executor_loss(cluster_like)
    assert_same_rows(result_df, expected)
