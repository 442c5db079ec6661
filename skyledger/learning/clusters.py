"""K-means clustering of cities by climate."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.exact import exact_mean, mean_of_means
from skyledger.schemas import AVG_TEMP, AVG_WIND, TOTAL_ET0, TOTAL_RAIN
from skyledger.session import checkpoint, run_concurrently

CLIMATE_METRICS = (AVG_TEMP, TOTAL_RAIN, AVG_WIND, TOTAL_ET0)
DEFAULT_NUM_CLUSTERS = 4

_FEATURE_COLUMNS = ("mean_temp", "mean_rain", "mean_wind", "mean_et0")
_INIT_MODES = ("k-means||", "k-means||", "k-means||", "random")
_MAX_ATTEMPTS = 5


def cluster_cities(
    best_daily_df: DataFrame, num_clusters: int = DEFAULT_NUM_CLUSTERS, seed: int = 1
) -> DataFrame:
    """Return each city's mean temperature, rain, wind and ET0, and the ``cluster_id`` that k-means assigns from them.

    Features are standardised so that they have equal weight. Cities with a null feature are dropped.
    """
    cities_df = checkpoint(
        best_daily_df.groupBy("city")
        .agg(
            mean_of_means(AVG_TEMP),
            exact_mean(TOTAL_RAIN),
            mean_of_means(AVG_WIND),
            exact_mean(TOTAL_ET0),
        )
        .toDF("city", *_FEATURE_COLUMNS)
        .dropna()
    )
    points_df = cities_df.withColumn("point", _standardise_features(cities_df))
    # Sort so that a given seed picks the same initial centroids regardless of input order.
    distinct_df = checkpoint(points_df.groupBy("point").count().orderBy("point"))

    first_points = sorted(row.point for row in distinct_df.take(num_clusters + 1))
    if len(first_points) <= num_clusters:
        cluster_id = (
            F.array_position(
                F.lit(first_points).cast("array<array<double>>"), F.col("point")
            )
            - 1
        )
        return points_df.select(
            *cities_df.columns, cluster_id.cast("int").alias("cluster_id")
        )

    features = array_to_vector(F.col("point"))
    model = _fit_best_kmeans(
        distinct_df.withColumn("features", features), num_clusters, seed
    )
    return model.transform(points_df.withColumn("features", features)).select(
        *cities_df.columns, "cluster_id"
    )


def _standardise_features(cities_df: DataFrame) -> Column:
    moments = cities_df.agg(
        *[F.array(F.avg(name), F.stddev_pop(name)) for name in _FEATURE_COLUMNS]
    ).first()
    return F.array(
        *[
            (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
            for name, (mean, stddev) in zip(_FEATURE_COLUMNS, moments)
        ]
    )


def _fit_best_kmeans(points_df: DataFrame, num_clusters: int, seed: int) -> KMeansModel:
    """Return the lowest-cost model with no empty cluster from several runs. One run often wastes a cluster on an outlier."""
    params = {
        "k": num_clusters,
        "maxIter": 200,
        "weightCol": "count",
        "predictionCol": "cluster_id",
    }
    for attempt in range(_MAX_ATTEMPTS):
        init_configs = enumerate(_INIT_MODES, start=seed + attempt * len(_INIT_MODES))
        estimators = [
            KMeans(initMode=mode, seed=run_seed, **params)
            for run_seed, mode in init_configs
        ]
        models = run_concurrently(
            points_df.sparkSession,
            lambda estimator: estimator.fit(points_df),
            estimators,
        )
        if valid_models := [
            model
            for model in models
            if sum(size > 0 for size in model.summary.clusterSizes) == num_clusters
        ]:
            return min(valid_models, key=lambda model: model.summary.trainingCost)
    raise RuntimeError("k-means left a cluster empty from every start.")
