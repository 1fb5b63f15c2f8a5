"""Cluster buyers by recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    expm1,
    greatest,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from tillhouse.models.common import ModelResult
from tillhouse.reports.customers import rfm_measures

_RFM_COLUMNS = ("recency_days", "total_orders", "total_spent")


def segment_buyers(facts: DataFrame, count: int, seed: int = 1) -> ModelResult:
    """Return each buyer's RFM measures and zero-based k-means `segment`, and report segment sizes and centroids.

    The measures are log-transformed, so that a few very large accounts don't dominate the clustering,
    and then standardized. Centroids are reported in the original units.
    """
    rfm_df = rfm_measures(facts)
    log_columns = {name: log1p(greatest(col(name), lit(0))) for name in _RFM_COLUMNS}
    stats = rfm_df.agg(
        *(struct(avg(column), stddev_pop(column)) for column in log_columns.values())
    ).first()
    scaled_columns = [
        (column - mean) / stddev
        for column, (mean, stddev) in zip(log_columns.values(), stats)
        if stddev
    ]
    if scaled_columns:
        features_df = rfm_df.withColumn(
            "features", array_to_vector(array(*scaled_columns))
        )
        model = KMeans(k=count, seed=seed, tol=1e-2, predictionCol="segment").fit(
            features_df
        )
        segmented_df = model.transform(features_df).drop("features")
    else:
        segmented_df = rfm_df.withColumn("segment", lit(0))
    centroids = segmented_df.groupBy("segment").agg(
        struct(
            F.count("*").alias("size"),
            *(expm1(avg(column)).alias(name) for name, column in log_columns.items()),
        )
    )
    return ModelResult(
        segmented_df,
        {
            f"segment_{label}": centroid.asDict()
            for label, centroid in sorted(centroids.collect())
        },
    )
