"""Validate fetch runs and API responses. A run is committed only if every city in its registry has a valid response."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.json_text import is_standard_json
from skyledger.operators.joins import join_lookup
from skyledger.session import checkpoint

ACCEPTED = "accepted"
NO_RESPONSE = "no_response"
HTTP_ERROR = "http_error"
BAD_BODY = "bad_body"
BAD_CONFIG = "bad_config"
COMMITTED = "committed"

CALL_KEYS = ("run_id", "city")
MIN_HTTP_ERROR_STATUS = 400
HEALTH_WINDOW_DURATION = "15 minutes"


def response_validation_status() -> Column:
    """Return the failure reason for a response log row, or ``accepted`` if it is valid."""
    return (
        F.when(F.isnull("http_status"), NO_RESPONSE)
        .when(F.col("http_status") >= MIN_HTTP_ERROR_STATUS, HTTP_ERROR)
        .when(is_standard_json("body"), ACCEPTED)
        .otherwise(BAD_BODY)
    )


def with_cities(runs: DataFrame, locations: DataFrame) -> DataFrame:
    """Add ``cities``, the ordered list of cities each run must fetch, or null if its registry has no locations."""
    ordered_cities = F.array_sort(F.collect_list(F.struct("ordinal", "city")))["city"]
    registry_cities = locations.groupBy("registry_id").agg(
        ordered_cities.alias("cities")
    )
    return runs.join(registry_cities.hint("merge"), "registry_id", "left").select(
        *runs.columns, "cities"
    )


def build_expected_calls(runs: DataFrame) -> DataFrame:
    """Explode ``cities`` into one row per run and city, with its ``ordinal``. A run with no cities keeps one row."""
    return runs.select(
        *runs.drop("cities").columns,
        F.posexplode_outer("cities").alias("ordinal", "city"),
    )


def compute_run_outcomes(runs: DataFrame, responses: DataFrame) -> DataFrame:
    """Add ``outcome``, the first ``failed_city`` and the ``cities_expected`` count to runs from ``with_cities``.

    Response bodies are validated map-side, so only their statuses are shuffled.
    """
    statuses = responses.select(
        *CALL_KEYS, response_validation_status().alias("verdict")
    ).distinct()
    call_status = F.when(F.isnull("city"), BAD_CONFIG).otherwise(
        F.coalesce("verdict", F.lit(NO_RESPONSE))
    )
    calls = (
        build_expected_calls(runs)
        .join(statuses, list(CALL_KEYS), "left")
        .withColumn("verdict", call_status)
    )
    ordered_calls = F.array_sort(F.collect_list(F.struct("ordinal", "city", "verdict")))
    first_failure = F.get(
        F.filter(ordered_calls, lambda call: call["verdict"] != ACCEPTED), 0
    )
    return calls.groupBy(*runs.drop("cities").columns).agg(
        F.coalesce(first_failure["verdict"], F.lit(COMMITTED)).alias("outcome"),
        first_failure["city"].alias("failed_city"),
        (F.max("ordinal") + 1).alias("cities_expected"),
        F.when(F.count("city") > 0, ordered_calls["city"]).alias("cities"),
    )


def with_recovered_flag(outcomes: DataFrame) -> DataFrame:
    """Add ``recovered``, true if the run failed but a later attempt for the same registry and day succeeded."""
    outcomes = checkpoint(outcomes.drop("cities"))
    succeeded = F.col("outcome") == COMMITTED
    last_successes = (
        outcomes.filter(succeeded)
        .groupBy("registry_id", "run_date")
        .agg(F.max("attempt").alias("saved_by"))
    )
    recovered = ~succeeded & (F.col("saved_by") > F.col("attempt")).eqNullSafe(True)
    joined = join_lookup(outcomes, last_successes, ["registry_id", "run_date"], "left")
    return joined.select(*outcomes.columns, recovered.alias("recovered"))


def compute_fetch_health(calls: DataFrame) -> DataFrame:
    """Aggregate failures and latency per 15-minute window. Expects one row per call with its ``verdict``."""
    status = F.col("verdict")
    return calls.groupBy(
        F.window("received_at", HEALTH_WINDOW_DURATION)["start"].alias("period_start")
    ).agg(
        F.count("*").alias("calls"),
        F.count_if(status == NO_RESPONSE).alias("timeouts"),
        F.count_if(status == HTTP_ERROR).alias("http_errors"),
        F.count_if(status == BAD_BODY).alias("bad_bodies"),
        (F.count_if(status != ACCEPTED) / F.count("*")).alias("failure_rate"),
        F.avg("elapsed_ms").alias("avg_elapsed_ms"),
        F.max("elapsed_ms").alias("max_elapsed_ms"),
    )
