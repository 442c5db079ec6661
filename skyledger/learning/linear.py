"""Helpers for training and scoring Spark ML linear models with column expressions."""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column
from pyspark.sql import functions as F

TRAIN, TEST = "train", "test"


def split_by_day(
    day: Column, label: Column, test_from: datetime.date, unlabelled_split: str
) -> Column:
    """Assign labelled rows to ``train`` before ``test_from`` and to ``test`` otherwise, to prevent temporal leakage."""
    return (
        F.when(label.isNull(), unlabelled_split)
        .when(day < F.lit(test_from), TRAIN)
        .otherwise(TEST)
    )


def feature_vector(features: Sequence[Column]) -> Column:
    return array_to_vector(F.array(*features).cast("array<double>")).alias("features")


def linear_score(
    features: Sequence[Column], coefficients: Sequence[float], intercept: float
) -> Column:
    """Express a fitted model as column arithmetic, which supports codegen and avoids building a vector per row."""
    return sum(
        (feature * float(weight) for feature, weight in zip(features, coefficients)),
        F.lit(float(intercept)),
    )
