"""Risk classes: currencies clustered by their drift, volatility and frequency of large moves."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count_if,
    lit,
    stddev_pop,
    stddev_samp,
    when,
)

from ratehouse.operators.series import MIN_OBSERVATIONS, compute_clean_returns
from ratehouse.schemas import STAGE_RATES
from ratehouse.settings import LARGE_MOVE
from ratehouse.sources.datasets import read_table
from ratehouse.sources.scratch import materialize

RISK_FEATURES = ("drift", "volatility", "large_share")

# k-means can converge to a poor local optimum. Try up to this many seeds until the clusters explain half the variance.
_MAX_STARTS = 10


def build_risk_profiles(returns: DataFrame) -> DataFrame:
    """Compute the risk features of each currency with at least `MIN_OBSERVATIONS` returns."""
    profiles = returns.groupBy("char_code").agg(
        avg("log_return").alias("drift"),
        stddev_samp("log_return").alias("volatility"),
        (count_if(F.abs("log_return") >= float(LARGE_MOVE)) / F.count("*")).alias(
            "large_share"
        ),
        F.count("*").alias("returns"),
    )
    return profiles.filter(col("returns") >= MIN_OBSERVATIONS).drop("returns")


def assign_risk_clusters(profiles: DataFrame, classes: int = 5) -> DataFrame:
    """Add a `cluster` column using k-means on standardised features, numbered from 1 by ascending volatility."""
    profiles = materialize(profiles)
    means = [avg(name) for name in RISK_FEATURES]
    stddevs = [
        when(F.min(name) < F.max(name), stddev_pop(name)) for name in RISK_FEATURES
    ]
    count, means, stddevs = profiles.agg(
        F.count("*"), array(*means), array(*stddevs)
    ).first()
    z_scores = [
        (col(name) - mean) / stddev
        for name, mean, stddev in zip(RISK_FEATURES, means, stddevs)
        if stddev
    ]
    if not z_scores:
        return profiles.withColumn("cluster", lit(1))

    features = profiles.withColumn("features", array_to_vector(array(*z_scores)))
    predictions = _fit_kmeans(
        features, classes, total_variance=count * len(z_scores)
    ).transform(features)
    volatilities = dict(predictions.groupBy("prediction").avg("volatility").collect())
    labels_by_volatility = lit(
        sorted(volatilities, key=lambda label: (volatilities[label], label))
    )
    cluster_id = array_position(labels_by_volatility, col("prediction")).cast("int")
    return predictions.select(*profiles.columns, cluster_id.alias("cluster"))


def cluster_currencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the currencies in the stage table into five risk classes."""
    return assign_risk_clusters(
        build_risk_profiles(
            compute_clean_returns(read_table(spark, data_dir, STAGE_RATES))
        )
    )


def _fit_kmeans(
    features: DataFrame, classes: int, total_variance: float
) -> KMeansModel:
    for seed in range(_MAX_STARTS):
        model = KMeans(
            k=classes, seed=seed, initSteps=2 + seed, maxIter=300, tol=1e-3
        ).fit(features)
        cost = model.summary.trainingCost
        # Allow empty clusters only when every distinct point already has its own cluster.
        num_empty_clusters = (
            classes - sum(size > 0 for size in model.summary.clusterSizes)
            if cost > 1e-20
            else 0
        )
        if not num_empty_clusters and cost <= total_variance / 2:
            return model
    raise RuntimeError(
        f"in {_MAX_STARTS} starts, no {classes} classes explained half of the variance"
    )
