"""Anomaly scoring of payloads against per-city forecast baselines.

The rule-based checks only detect nulls and duplicates. A unit change shifts a series' level (mean) and
swing (mean hourly change), a spike shows up in its peak, trough or jump (max hourly change), and a stuck
series has zero swing. Baselines are computed per hour of day, so a series of any length is compared only
against the hours it covers.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.columns import ColumnOrName, let
from skyledger.functions.payload import forecast_time
from skyledger.operators import layers
from skyledger.operators.joins import IdSet, with_join_hint
from skyledger.operators.versions import VERSION_COLUMNS
from skyledger.schemas import DEW_POINT, HUMIDITY, MEASURES, TEMPERATURE
from skyledger.session import checkpoint

ANOMALY_THRESHOLD = 4.0

# Number of other payloads at which the city baseline and the global baseline have equal weight.
HALF_WEIGHT_PAYLOADS = 2

# Cities with more payloads than this are treated as skewed and use approximate medians, to bound task size.
CROWDED_PAYLOADS = 2000

FEATURES = ("level", "peak", "trough", "swing", "jump")

_NORMAL_RANGE_QUANTILES = [0.025, 0.975]
_MIN_RANGE_WIDTH = 0.05
_QUANTILE_ACCURACY = 1000
# Number of readings at which sampling noise affects a feature as much as real weather variation.
_NOISY_READINGS = 12
# The other measures have a true zero and faults tend to be multiplicative, so they are compared on a log scale.
_LINEAR_MEASURES = (TEMPERATURE, DEW_POINT, HUMIDITY)
# Readings with a null timestamp go in an extra bucket after hours 0-23.
_UNKNOWN_HOUR = 24
_SERIES_KEYS = ["city", *VERSION_COLUMNS, "measure"]
_CITY_MEASURE_KEYS = ["city", "measure"]


def compute_hourly_features(payloads: DataFrame) -> DataFrame:
    """Compute the ``readings`` count and ``FEATURES`` per usable payload and ``measure``, as arrays indexed by hour."""
    feature_cols = [
        F.transform("values", agg_fn)
        for agg_fn in (_array_mean, F.array_max, F.array_min)
    ]
    feature_cols += [
        F.transform("steps", agg_fn) for agg_fn in (_array_mean, F.array_max)
    ]
    return _merge_readings_by_series(payloads).select(
        *_SERIES_KEYS,
        F.transform("values", F.size).alias("readings"),
        *[col.alias(name) for name, col in zip(FEATURES, feature_cols)],
    )


def score_payloads(
    payloads: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Return each usable payload's ``anomaly_score`` and its most anomalous ``measure`` and ``feature``.

    A feature's deviation from its baseline is divided by the 2.5th or 97.5th percentile deviation,
    depending on its sign, so a score of 1 marks the boundary of the normal range. Medians and quantiles
    keep that range robust to outliers. The more payloads a city has, the more weight its own baseline
    gets relative to the global baseline. A payload with no values scores 0.
    """
    hourly = checkpoint(compute_hourly_features(payloads))
    compared_df = checkpoint(
        _compute_deviations(
            hourly, checkpoint(_compute_city_baselines(hourly, payloads))
        )
    )
    deviations_df = compared_df.select(*_SERIES_KEYS, "weight", F.inline("compared"))

    def normal_range(deviation: Column) -> Column:
        return F.percentile_approx(
            deviation, _NORMAL_RANGE_QUANTILES, _QUANTILE_ACCURACY
        )

    def blend(city_value: Column, global_value: Column) -> Column:
        return (
            F.col("weight") * F.zeroifnull(city_value)
            + (1 - F.col("weight")) * global_value
        )

    # Small enough to broadcast: one row per measure and feature.
    ranges_df = deviations_df.groupBy("measure", "feature").agg(
        normal_range(F.when(F.col("weight") > 0, F.col("own"))).alias("own_range"),
        normal_range(F.col("overall")).alias("overall_range"),
    )
    deviation = blend(F.col("own"), F.col("overall"))
    lower, upper = (
        blend(F.col("own_range")[i], F.col("overall_range")[i]) for i in (0, 1)
    )
    score = F.abs(deviation) / F.greatest(
        F.when(deviation < 0, -lower).otherwise(upper), F.lit(_MIN_RANGE_WIDTH)
    )
    worst = F.max(
        F.when(score.isNotNull(), F.struct(score.alias("score"), "measure", "feature"))
    ).alias("worst")
    return (
        deviations_df.join(F.broadcast(ranges_df), ["measure", "feature"])
        .groupBy("bronze_record_id", "city", "ingestion_time")
        .agg(worst)
        .withColumns(
            {
                "anomaly_score": F.zeroifnull("worst.score"),
                "measure": F.get(F.lit(list(MEASURES)), "worst.measure"),
                "feature": F.col("worst.feature"),
                "is_anomaly": F.zeroifnull("worst.score") > threshold,
            }
        )
        .drop("worst")
    )


def _readings_by_hour(payloads: DataFrame) -> DataFrame:
    """Bucket ``values`` and ``steps`` (absolute change to the next value) by hour, per usable payload and measure."""

    def build_time_axis(times: Column) -> Column:
        next_times = F.slice(times, 2, F.size(times))
        is_hourly = F.zip_with(
            times,
            next_times,
            lambda ts, next_ts: next_ts - ts == F.expr("INTERVAL 1 HOUR"),
        )
        hours = F.transform(
            times, lambda ts: F.coalesce(F.hour(ts), F.lit(_UNKNOWN_HOUR))
        )
        return F.struct(hours.alias("hours"), is_hourly.alias("is_hourly"))

    def group_indices_by_hour(indices: Column) -> Column:
        return _build_hourly_array(
            lambda hour: F.filter(indices, lambda i: F.get("axis.hours", i) == hour)
        )

    def abs_diff(i: Column) -> Column:
        # Ignore differences across gaps in the series, since they do not indicate a fault.
        return F.when(
            F.get("is_hourly", i), F.abs(F.get("series", i + 1) - F.get("series", i))
        )

    def collect_by_hour(value_fn: Callable[[Column], Column]) -> Column:
        return F.transform(
            "seats", lambda indices: F.array_compact(F.transform(indices, value_fn))
        )

    # A payload with no timestamps produces no rows. A payload that is only missing a series still gets a row for it.
    series = F.when(F.array_size("times") > 0, F.array(*MEASURES))
    return (
        layers.payload_series(payloads)
        .withColumn("axis", let(F.transform("times", forecast_time), build_time_axis))
        .withColumn(
            "seats", let(F.transform("times", lambda _, i: i), group_indices_by_hour)
        )
        .select(
            "city",
            *VERSION_COLUMNS,
            "seats",
            "axis.is_hourly",
            F.posexplode(series).alias("measure", "series"),
        )
        .select(
            *_SERIES_KEYS,
            collect_by_hour(lambda i: F.get("series", i)).alias("values"),
            collect_by_hour(abs_diff).alias("steps"),
        )
    )


def _merge_readings_by_series(payloads: DataFrame) -> DataFrame:
    """Return ``_readings_by_hour`` merged to one row per series. Only duplicated versions are shuffled."""

    def merge_arrays(name: str) -> Column:
        arrays = F.collect_list(name)
        return _build_hourly_array(
            lambda hour: F.flatten(F.transform(arrays, lambda arr: arr[hour]))
        ).alias(name)

    keyed_df = payloads.withColumn("key", F.xxhash64("city", "ingestion_time", "id"))
    duplicate_keys = _find_hot_keys(keyed_df, 1)
    merged_df = (
        _readings_by_hour(duplicate_keys.keep(keyed_df, "key"))
        .groupBy(*_SERIES_KEYS)
        .agg(merge_arrays("values"), merge_arrays("steps"))
    )
    return _readings_by_hour(duplicate_keys.drop(keyed_df, "key")).union(merged_df)


def _compute_city_baselines(hourly: DataFrame, payloads: DataFrame) -> DataFrame:
    """Compute the ``samples`` count and the medians of ``FEATURES`` by hour of day, per city and measure."""
    key = F.xxhash64("city")
    hot_keys = _find_hot_keys(payloads.withColumn("key", key), CROWDED_PAYLOADS)
    keyed_df = hourly.withColumn("key", key)
    # Repartition before aggregating: a city's payloads are spread across files, and a partial sketch of a few values
    # is larger than the values themselves. Range partitioning co-locates rows but still splits a skewed city across tasks.
    unskewed_df = hot_keys.drop(keyed_df, "key").repartition(*_CITY_MEASURE_KEYS)
    skewed_df = hot_keys.keep(keyed_df, "key").repartitionByRange(
        *_CITY_MEASURE_KEYS, *VERSION_COLUMNS
    )
    return _exact_medians(unskewed_df, _CITY_MEASURE_KEYS).union(
        _approx_medians(skewed_df, _CITY_MEASURE_KEYS)
    )


def _find_hot_keys(rows: DataFrame, max_count: int) -> IdSet:
    return IdSet(
        rows.groupBy("key").count().filter(F.col("count") > max_count).select("key")
    )


def _exact_medians(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the ``samples`` count and lower medians of ``FEATURES`` by hour, for groups of bounded size."""

    def aggregate_by_hour(name: str, agg_fn: Callable[[Column], Column]) -> Column:
        arrays = F.collect_list(name)
        return _build_hourly_array(
            lambda hour: agg_fn(
                F.array_compact(F.transform(arrays, lambda arr: arr[hour]))
            )
        )

    def median(values: Column) -> Column:
        return let(
            F.sort_array(values),
            lambda ordered: F.get(ordered, F.shiftright(F.size(ordered) - 1, 1)),
        )

    medians = [aggregate_by_hour(name, median).alias(name) for name in FEATURES]
    return rows.groupBy(*keys).agg(
        aggregate_by_hour("level", F.size).cast("array<long>").alias("samples"),
        *medians,
    )


def _approx_medians(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Approximate ``_exact_medians`` for groups of any size, with relative rank error ``1 / _QUANTILE_ACCURACY``."""
    medians = [
        F.percentile_approx(f"figures.{name}", 0.5, _QUANTILE_ACCURACY).alias(name)
        for name in FEATURES
    ]
    return (
        rows.select(
            *keys, F.posexplode(F.arrays_zip(*FEATURES)).alias("hour", "figures")
        )
        .groupBy(*keys, "hour")
        .agg(F.count("figures.level").alias("samples"), *medians)
        .groupBy(*keys)
        .agg(
            F.sort_array(F.collect_list(F.struct("hour", "samples", *FEATURES))).alias(
                "hours"
            )
        )
        .select(
            *keys,
            *[F.col("hours")[name].alias(name) for name in ("samples", *FEATURES)],
        )
    )


def _compute_deviations(hourly: DataFrame, city_baselines_df: DataFrame) -> DataFrame:
    """Compute each series' feature deviations from the city (``own``) and global (``overall``) baselines."""

    def non_null_hours(name: str) -> Column:
        return F.array_compact(
            F.transform(name, lambda value, hour: F.when(value.isNotNull(), hour))
        )

    # Small enough to broadcast: one row per measure.
    global_baselines_df = _approx_medians(city_baselines_df, ["measure"]).select(
        "measure", F.struct(*FEATURES).alias("overall")
    )
    # Reduce each series to its summary features and covered hours before joining to the baselines.
    series_df = hourly.withColumns(
        {"hours": non_null_hours("level"), "step_hours": non_null_hours("swing")}
    ).select(
        *_SERIES_KEYS,
        "hours",
        "step_hours",
        _array_sum("readings").alias("readings"),
        _series_features("").alias("seen"),
    )

    num_other_payloads = (
        F.array_min(F.transform("hours", lambda hour: F.get("samples", hour))) - 1
    )
    evidence = F.col("others") ** 2
    shrinkage_factor = F.sqrt(F.col("readings") / (F.col("readings") + _NOISY_READINGS))
    deviations = [
        F.struct(
            F.lit(name).alias("feature"),
            *[
                (
                    shrinkage_factor * (F.col("seen")[name] - F.col(baseline)[name])
                ).alias(baseline)
                for baseline in ("own", "overall")
            ],
        )
        for name in FEATURES
    ]
    return (
        series_df.join(with_join_hint(city_baselines_df), _CITY_MEASURE_KEYS)
        .join(F.broadcast(global_baselines_df), "measure")
        .withColumns(
            {
                "others": num_other_payloads,
                "own": _series_features(""),
                "overall": _series_features("overall."),
            }
        )
        .withColumns(
            {
                "weight": evidence / (evidence + HALF_WEIGHT_PAYLOADS**2),
                "compared": F.array(*deviations),
            }
        )
        .select(*_SERIES_KEYS, "weight", "compared")
    )


def _series_features(prefix: str) -> Column:
    """Aggregate the hourly ``FEATURES`` of a series or baseline over the hours that the series covers."""

    def select_hours(name: str, hours_col: str) -> Column:
        return F.transform(hours_col, lambda hour: F.get(prefix + name, hour))

    level, peak, trough = (select_hours(name, "hours") for name in FEATURES[:3])
    swing, jump = (select_hours(name, "step_hours") for name in FEATURES[3:])
    is_linear = F.col("measure").isin(*map(MEASURES.index, _LINEAR_MEASURES))
    value_stats = _array_mean(level), F.array_max(peak), F.array_min(trough)
    feature_cols = [
        F.when(is_linear, stat).otherwise(F.asinh(stat)) for stat in value_stats
    ]
    feature_cols += [F.asinh(_array_mean(swing)), F.array_max(jump)]
    return F.struct(*[col.alias(name) for name, col in zip(FEATURES, feature_cols)])


def _build_hourly_array(value_fn: Callable[[Column], Column]) -> Column:
    return F.transform(F.sequence(F.lit(0), F.lit(_UNKNOWN_HOUR)), value_fn)


def _array_sum(values: ColumnOrName) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def _array_mean(values: Column) -> Column:
    return F.try_divide(_array_sum(values), F.size(values))
