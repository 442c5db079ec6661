"""Data-quality rules for the raw table and the models, and profiles of what the service delivers."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger import schemas
from skyledger.functions.clock import utc_date
from skyledger.functions.columns import let, coalesce_empty_array
from skyledger.functions.json_text import (
    array_elements_as_strings,
    has_element,
    is_array,
    is_standard_json,
    json_string,
)
from skyledger.functions.payload import (
    BAD_TIME,
    forecast_time,
    parse_hourly_arrays,
    is_service_time,
    get_member_value,
    extract_object_members,
)
from skyledger.operators import layers
from skyledger.operators.versions import get_current_rows
from skyledger.schemas import MEASURES, PAYLOAD_COLUMNS

OK = "ok"

_LINEAGE_KEYS = ("bronze_record_id", "city", "ingestion_time")
NOT_NULL_COLUMNS = {
    schemas.HOURLY_HISTORY: (*_LINEAGE_KEYS, "record_time"),
    schemas.HOURLY_CURRENT: (*_LINEAGE_KEYS, "record_time"),
    schemas.DAILY_HISTORY: (*_LINEAGE_KEYS, "day"),
    schemas.DAILY_CURRENT: (*_LINEAGE_KEYS, "day"),
}
HOURLY_UNIQUE_KEYS = {
    schemas.HOURLY_HISTORY: "bronze_record_id",
    schemas.HOURLY_CURRENT: "city",
}
_DUPLICATE_COUNT_SQL = "sum(size(filter(counters, copies -> copies > 1)))"

# Inclusive physical bounds of each measure, in the units that the service is asked for.
PLAUSIBLE_RANGE = dict.fromkeys(MEASURES, (0.0, float("inf"))) | {
    schemas.TEMPERATURE: (-90.0, 60.0),
    schemas.DEW_POINT: (-90.0, 60.0),
    schemas.HUMIDITY: (0.0, 100.0),
}


def _count_rows_per_hour(
    hourly: DataFrame, keys: Sequence[str], *figures: Column
) -> DataFrame:
    """Per ``keys`` and day, ``counters`` of its rows at each of the 24 hours from ``hour_zero`` on.

    Grouping by the time itself would shuffle every row, since nearly all are unique; this shuffles
    one in 24. Minutes and seconds stay in ``hour_zero``, so times off the hour remain distinct.
    """
    counters = F.array(*[F.expr(f"count_if(hour = {hour})") for hour in range(24)])
    return (
        hourly.withColumn("hour", F.zeroifnull(F.hour("record_time")))
        .groupBy(
            *keys, F.expr("record_time - hour * INTERVAL 1 HOUR").alias("hour_zero")
        )
        .agg(counters.alias("counters"), *figures)
    )


def find_duplicate_hours(hourly: DataFrame, key: str) -> DataFrame:
    """The pairs of ``key`` and ``record_time`` that occur more than once. Null times equal each other."""
    return (
        _count_rows_per_hour(hourly, [key])
        .filter(F.array_max("counters") > 1)
        .select(key, "hour_zero", F.posexplode("counters").alias("hour", "total_rows"))
        .filter(F.col("total_rows") > 1)
        .select(
            key,
            F.expr("hour_zero + hour * INTERVAL 1 HOUR").alias("record_time"),
            "total_rows",
        )
    )


def check_models(
    models: Mapping[str, DataFrame], with_sizes: bool = False
) -> DataFrame:
    """The 16 not-null and 2 uniqueness checks, one row each with its number of ``failures``. One pass per model.

    ``with_sizes`` adds ``model_rows``, the size of each check's model, counted in that same pass.
    """
    checks = _explode_check_results(
        [_check_model(name, models[name]) for name in NOT_NULL_COLUMNS], "model_rows"
    )
    return checks if with_sizes else checks.drop("model_rows")


def compute_payload_counts(hourly: DataFrame) -> DataFrame:
    """Per payload, its ``hours``, ``null_times``, ``repeated_hours`` and ``days``, the null day included."""
    null_times = F.zeroifnull(F.sum(F.when(F.isnull("hour_zero"), F.col("hours"))))
    return (
        _count_rows_per_hour(hourly, _LINEAGE_KEYS, F.count("*").alias("hours"))
        .groupBy(*_LINEAGE_KEYS)
        .agg(
            F.sum("hours").alias("hours"),
            null_times.alias("null_times"),
            F.expr(_DUPLICATE_COUNT_SQL).alias("repeated_hours"),
            (
                F.size(F.collect_set(F.to_date("hour_zero")))
                + F.least(null_times, F.lit(1))
            ).alias("days"),
        )
    )


def check_counts(counts: DataFrame) -> DataFrame:
    """What ``check_models`` finds in the four models of an hourly history, from its stored ``payload_counts``."""

    def check(model: str, payloads: DataFrame) -> DataFrame:
        key = HOURLY_UNIQUE_KEYS.get(model)
        time = NOT_NULL_COLUMNS[model][-1]
        nulls = {
            name: f"sum(if({name} IS NULL, {'hours' if key else 'days'}, 0))"
            for name in _LINEAGE_KEYS
        }
        nulls[time] = "sum(null_times)" if key else "count_if(null_times > 0)"
        return _aggregate_check_results(model, payloads, nulls, "sum(repeated_hours)")

    current = dict.fromkeys(
        (schemas.HOURLY_CURRENT, schemas.DAILY_CURRENT), get_current_rows(counts)
    )
    return _explode_check_results(
        [check(name, current.get(name, counts)) for name in NOT_NULL_COLUMNS]
    )


def _check_model(model: str, rows: DataFrame) -> DataFrame:
    nulls = {name: f"count_if({name} IS NULL)" for name in NOT_NULL_COLUMNS[model]}
    size = "count(*)"
    if key := HOURLY_UNIQUE_KEYS.get(model):
        rows = _count_rows_per_hour(
            rows,
            [key],
            *[F.expr(count).alias(f"null_{name}") for name, count in nulls.items()],
        )
        nulls = {name: f"sum(null_{name})" for name in nulls}
        size = "zeroifnull(sum(aggregate(counters, 0L, (total, copies) -> total + copies)))"
    return _aggregate_check_results(
        model, rows, nulls, _DUPLICATE_COUNT_SQL, f"{size} AS model_rows"
    )


def _aggregate_check_results(
    model: str, rows: DataFrame, nulls: Mapping[str, str], repeats: str, *figures: str
) -> DataFrame:
    unique = (
        {f"{HOURLY_UNIQUE_KEYS[model]},record_time": repeats}
        if model in HOURLY_UNIQUE_KEYS
        else {}
    )
    results = [
        f"('{model}', '{check_name}', '{columns}', zeroifnull({failures}))"
        for check_name, checks in (("not_null", nulls), ("unique", unique))
        for columns, failures in checks.items()
    ]
    return rows.selectExpr(f"array({', '.join(results)}) AS results", *figures)


def _explode_check_results(results: Sequence[DataFrame], *keep: str) -> DataFrame:
    each = "inline(results) AS (model, check_name, column_name, failures)"
    return (
        reduce(DataFrame.union, results)
        .selectExpr(each, *keep)
        .withColumn("passed", F.col("failures") == 0)
    )


def audit_constraints(
    rows: DataFrame,
    per: Sequence[str] = (),
    key: str = "id",
    not_null: Sequence[str] = PAYLOAD_COLUMNS,
    json_column: str | None = "raw_json",
) -> DataFrame:
    """Check the raw layer's not-null, unique-key and valid-JSON rules, for each group of ``per``.

    One scan reduces each row to flags. Only those are shuffled, by key, so a large group is spread out.
    """
    broken = {f"not_null_{name}": F.isnull(name) for name in not_null}
    if json_column:
        broken["valid_json"] = F.isnotnull(json_column) & ~is_standard_json(json_column)
    per_key = rows.groupBy(*per, key).agg(
        F.count("*").alias("copies"),
        *[F.count_if(flag).alias(name) for name, flag in broken.items()],
    )
    failures = {name: F.sum(name) for name in broken} | {
        f"unique_{key}": F.count_if(F.col("copies") > 1)
    }
    counts = {"rows_checked": F.sum("copies"), **failures}
    return (
        per_key.groupBy(*per)
        .agg(*[F.zeroifnull(count).alias(name) for name, count in counts.items()])
        .unpivot([*per, "rows_checked"], list(failures), "check_name", "failures")
        .select(
            *per,
            "check_name",
            "rows_checked",
            "failures",
            (F.col("failures") == 0).alias("passed"),
        )
    )


def payload_validation_status() -> Column:
    """The first rule of the raw or the hourly layer that a payload row breaks, or ``ok``."""

    def by_content(arrays: Column) -> Column:
        has_bad_time = F.exists(arrays["times"], lambda text: ~is_service_time(text))
        return F.when(has_bad_time, BAD_TIME).otherwise(
            F.coalesce(arrays["fault"], F.lit(OK))
        )

    return (
        F.when(F.greatest(*map(F.isnull, PAYLOAD_COLUMNS)), "missing_field")
        .when(~is_standard_json("raw_json"), "bad_json")
        .otherwise(let(parse_hourly_arrays("raw_json", MEASURES), by_content))
    )


def compute_payload_health(payloads: DataFrame) -> DataFrame:
    """Per payload, its ``hourly_rows``, ``null_times`` and ``repeated_hours``. No shuffle."""

    def repeats(times: Column) -> Column:
        # In a sorted array, a repeated value is one that equals its predecessor.
        again = F.filter(
            times,
            lambda time, index: (index > 0) & time.eqNullSafe(F.get(times, index - 1)),
        )
        return F.size(F.array_distinct(again))

    times = coalesce_empty_array("times")
    return layers.payload_series(payloads, ()).select(
        "bronze_record_id",
        "city",
        utc_date("ingestion_time").alias("ingestion_date"),
        F.size(times).alias("hourly_rows"),
        F.size(F.filter(times, lambda text: text.isNull())).alias("null_times"),
        let(F.sort_array(F.transform(times, forecast_time)), repeats).alias(
            "repeated_hours"
        ),
    )


def profile_measures(hourly: DataFrame) -> DataFrame:
    """Per city and measure, how many values are missing or physically implausible, and their extremes."""

    def profile(measure: str) -> Column:
        return F.struct(
            F.lit(measure).alias("measure"),
            F.count("*").alias("total_rows"),
            F.count_if(F.isnull(measure)).alias("null_values"),
            F.count_if(~F.col(measure).between(*PLAUSIBLE_RANGE[measure])).alias(
                "implausible"
            ),
            F.min(measure).alias("min_value"),
            F.max(measure).alias("max_value"),
        )

    profiles = hourly.groupBy("city").agg(
        F.array(*map(profile, MEASURES)).alias("profiles")
    )
    return profiles.select("city", F.inline("profiles"))


def detect_schema_drift(payloads: DataFrame) -> DataFrame:
    """Per ingestion date, the series and units delivered, and how often a series missed the time axis."""

    def describe(member: Column) -> Column:
        hours, value = F.col("hours"), member["value"]
        mismatch = (
            F.when(~is_array(value), "not_array")
            .when(has_element(value, hours), "too_long")
            .when(
                (hours > 0) & ~has_element(value, F.greatest(hours - 1, F.lit(0))),
                "too_short",
            )
        )
        unit = json_string(get_member_value(F.col("hourly_units"), member["key"]))
        return F.struct(
            member["key"].alias("series"),
            unit.alias("unit"),
            mismatch.alias("mismatch"),
        )

    hours = F.size(
        coalesce_empty_array(
            array_elements_as_strings(get_member_value(F.col("hourly"), F.lit("time")))
        )
    )
    others = F.filter("hourly", lambda member: member["key"] != "time")
    series = (
        # Passing through generators keeps these from being evaluated again for every member.
        payloads.select(
            "ingestion_time",
            F.inline(
                F.array(extract_object_members("raw_json", "hourly", "hourly_units"))
            ),
        )
        .withColumn("hours", F.explode(F.array(hours)))
        .select(
            utc_date("ingestion_time").alias("ingestion_date"),
            F.inline(F.transform(others, describe)),
        )
    )
    return series.groupBy("ingestion_date", "series", "unit").agg(
        F.col("series").isin(*MEASURES).alias("modelled"),
        F.count("*").alias("payloads"),
        *[
            F.count_if(F.col("mismatch") == kind).alias(kind)
            for kind in ("not_array", "too_short", "too_long")
        ],
    )
