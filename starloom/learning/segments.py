"""Cluster rows by long-tailed features, such as customer order volume."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_segments(
    df: DataFrame, feature_columns: Sequence[str], num_segments: int, seed: int = 1
) -> DataFrame:
    """Add a zero-based ``segment`` using k-means on log-transformed, standardised features.

    Negative values are clipped to 0. The log transform stops a few very large customers from
    dominating the clusters. ``df`` is scanned several times, so it should be read from storage.
    """
    if df.isEmpty():
        return df.withColumn("segment", F.lit(0))
    log_features = (
        F.log1p(F.greatest(F.col(name).cast("double"), F.lit(0.0)))
        for name in feature_columns
    )
    vectors = df.withColumn("_logs", array_to_vector(F.array(*log_features)))
    scaler = StandardScaler(inputCol="_logs", outputCol="_point", withMean=True)
    scaled = scaler.fit(vectors).transform(vectors)
    kmeans = KMeans(
        featuresCol="_point",
        predictionCol="segment",
        k=num_segments,
        seed=seed,
        maxIter=60,
        tol=5e-3,
    )
    return kmeans.fit(scaled).transform(scaled).select(*df.columns, "segment")
