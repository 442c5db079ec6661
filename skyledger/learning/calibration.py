"""Forecast calibration based on the errors of past forecast versions."""

from __future__ import annotations

import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.clock import lead_days
from skyledger.functions.columns import clamp
from skyledger.functions.exact import round_to_fixed_precision
from skyledger.learning.linear import TRAIN, feature_vector, linear_score, split_by_day
from skyledger.operators.verification import is_wet, with_final_value
from skyledger.operators.versions import CITY_DAY_KEYS, get_current_rows
from skyledger.schemas import AVG_TEMP, TOTAL_RAIN, WET_DAY_THRESHOLD_MM
from skyledger.session import checkpoint

# Feature caps: higher forecast rain or a longer lead time adds no information about the probability of a wet day.
MAX_RAIN_MM = 100.0
MAX_LEAD_DAYS = 16


def correct_temperature_bias(daily_df: DataFrame) -> DataFrame:
    """Correct each city's current mean temperature forecasts for its historical bias at that lead time.

    ``bias_per_day`` is the least-squares slope of error against lead time, with no intercept. The slope
    is a ratio of two sums, so a single aggregation fits all cities.
    """
    daily_df = checkpoint(daily_df)
    lead = F.col("lead_days").cast("double")
    slopes_df = (
        with_final_value(daily_df, AVG_TEMP)
        .filter(F.isnotnull("final"))
        .groupBy("city")
        .agg(
            F.count("*").alias("training_pairs"),
            (
                F.sum(lead * (F.col(AVG_TEMP) - F.col("final"))) / F.sum(lead * lead)
            ).alias("slope"),
        )
    )
    corrected = F.when(
        lead >= 1, round_to_fixed_precision(F.col(AVG_TEMP) - F.col("slope") * lead)
    ).otherwise(F.col(AVG_TEMP))
    return (
        get_current_rows(daily_df)
        .dropna(subset=["day", AVG_TEMP])
        .withColumn("lead_days", lead_days())
        .join(slopes_df, "city", "left")
        .fillna({"training_pairs": 0, "slope": 0.0})
        .select(
            *CITY_DAY_KEYS,
            "lead_days",
            AVG_TEMP,
            "training_pairs",
            round_to_fixed_precision("slope").alias("bias_per_day"),
            corrected.alias("corrected_avg_temp"),
        )
    )


def _rain_features() -> list[Column]:
    rain, log_lead = F.col("rain"), F.log("lead")
    base_features = [
        F.log1p(rain),
        (rain > 0).cast("double"),
        (rain >= WET_DAY_THRESHOLD_MM).cast("double"),
    ]
    return [
        *base_features,
        log_lead,
        *[feature * log_lead for feature in base_features],
    ]


def predict_rain_probability(
    daily_df: DataFrame,
    test_from: datetime.date,
    max_rain_mm: float = MAX_RAIN_MM,
    max_lead_days: int = MAX_LEAD_DAYS,
) -> DataFrame:
    """Predict, for each forecast of a future day, the probability that the day's final version is wet.

    The model is a logistic regression on forecast rain and lead time, capped at ``max_rain_mm`` and
    ``max_lead_days``. Rain is rounded down to 0.1 mm and identical examples are aggregated into weights,
    so with the defaults the solver iterates over at most 32,032 rows regardless of history length.
    The probability is null if there are no training rows.
    """
    final_wet = is_wet("final")
    forecasts_df = with_final_value(checkpoint(daily_df), TOTAL_RAIN).withColumns(
        {
            "final_wet": final_wet,
            "split": split_by_day(F.col("day"), final_wet, test_from, "score"),
            "rain": F.floor(clamp(TOTAL_RAIN, 0.0, max_rain_mm) * 10) / 10,
            "lead": F.least("lead_days", F.lit(max_lead_days)),
        }
    )
    counts_df = checkpoint(
        forecasts_df.filter(F.col("split") == TRAIN)
        .groupBy("rain", "lead", "final_wet")
        .count()
    )

    features = _rain_features()
    probability = F.lit(None).cast("double")
    if num_train_rows := counts_df.agg(F.sum("count")).first()[0]:
        examples_df = counts_df.select(
            feature_vector(features),
            F.col("final_wet").cast("double").alias("label"),
            "count",
        )
        # Regularisation limits overfitting on small training sets and weakens as the number of examples grows.
        estimator = LogisticRegression(
            family="binomial", weightCol="count", regParam=10 / num_train_rows, tol=1e-4
        )
        model = estimator.fit(examples_df)
        probability = 1 / (
            1 + F.exp(-linear_score(features, model.coefficients, model.intercept))
        )
    return forecasts_df.select(
        *CITY_DAY_KEYS,
        "bronze_record_id",
        "lead_days",
        "split",
        "final_wet",
        probability.alias("wet_probability"),
    )
