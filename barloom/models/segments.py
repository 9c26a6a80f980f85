"""K-means clustering of symbols by return, volatility and liquidity."""

from __future__ import annotations

import logging

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.analytics.closes import compute_daily_returns
from barloom.functions.measures import is_non_negative
from barloom.sources.scratch import materialize

FEATURES = ("mean_return", "volatility", "log_volume")

log = logging.getLogger(__name__)


def compute_symbol_features(
    bars: DataFrame, trading_days: DataFrame, min_days: int = 30
) -> DataFrame:
    """Compute `FEATURES` for each symbol with at least `min_days` daily returns."""
    return_stats = (
        compute_daily_returns(bars, trading_days)
        .groupBy("symbol")
        .agg(
            F.count("*").alias("days"),
            F.avg("daily_return").alias("mean_return"),
            F.stddev_samp("daily_return").alias("volatility"),
        )
    )
    volumes = (
        bars.where(is_non_negative("volume"))
        .groupBy("symbol")
        .agg(F.log1p(F.avg("volume")).alias("log_volume"))
    )
    eligible_symbols = return_stats.where(F.col("days") >= min_days).drop("days")
    return eligible_symbols.join(volumes, "symbol", "left").fillna(0.0, ["log_volume"])


def segment_symbols(
    bars: DataFrame,
    trading_days: DataFrame,
    num_clusters: int = 5,
    seed: int = 7,
    max_iterations: int = 30,
) -> DataFrame:
    """Return each symbol's features and `cluster`. Features are standardised before clustering to weight them equally."""
    features = materialize(compute_symbol_features(bars, trading_days))
    moments = (F.struct(F.avg(name), F.stddev_pop(name)) for name in FEATURES)
    num_symbols, *feature_stats = features.agg(F.count("*"), *moments).first()
    if num_symbols == 0:
        return features.withColumn("cluster", F.lit(0))
    standardised = [
        (F.col(name) - mean) / (stddev or 1.0)
        for name, (mean, stddev) in zip(FEATURES, feature_stats)
    ]
    points = features.withColumn("features", array_to_vector(F.array(*standardised)))
    model = KMeans(
        k=num_clusters,
        seed=seed,
        maxIter=max_iterations,
        tol=0.01,
        predictionCol="cluster",
    ).fit(points)
    if model.summary.numIter >= max_iterations:
        log.warning(
            "the segments were still moving after %d iterations", max_iterations
        )
    return model.transform(points).drop("features")
