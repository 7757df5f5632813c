"""Cluster buyers by recency, frequency and monetary value (RFM)."""

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, get, lit, log1p, stddev_pop

from tillroll.functions.money import usd
from tillroll.operators.frames import summarize_columns
from tillroll.operators.star import Star
from tillroll.reports.customers import buyer_measures

_RFM_COLUMNS = ("recency_days", "orders", "revenue_usd")


def customer_segments(star: Star, num_segments: int = 5, seed: int = 1) -> DataFrame:
    """Return the RFM measures and zero-based k-means `segment` of each buyer with positive revenue.

    Features are log-transformed and standardized, so that a few trade buyers do not dominate the
    clusters and dollars do not outweigh days. Zero-variance features are dropped.
    Segments are numbered by ascending spend, so that labels are comparable across runs.
    """
    paying_buyers = buyer_measures(star).filter(col("revenue_cents") > 0)
    buyers = paying_buyers.withColumn("revenue_usd", usd("revenue_cents")).select(
        "customer_key", *_RFM_COLUMNS
    )
    moments = summarize_columns(
        buyers, _RFM_COLUMNS, lambda name: [avg(log1p(name)), stddev_pop(log1p(name))]
    )
    scaled_features = [
        (log1p(name) - mean) / stddev
        for name, mean, stddev in moments.collect()
        if stddev
    ]
    if not scaled_features:
        return buyers.withColumn("segment", lit(0))
    features_df = buyers.withColumn(
        "features", array_to_vector(array(*scaled_features))
    )
    model = KMeans(
        k=num_segments, seed=seed, maxIter=30, tol=0.005, predictionCol="segment"
    ).fit(features_df)
    spend_ranks = np.argsort(
        np.argsort([centroid[-1] for centroid in model.clusterCenters()])
    ).tolist()
    return (
        model.transform(features_df)
        .withColumn("segment", get(lit(spend_ranks), "segment"))
        .drop("features")
    )
