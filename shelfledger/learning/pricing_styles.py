"""Cluster products by pricing behaviour: stable, occasionally promoted, nearly always on sale."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    count,
    count_if,
    lit,
    try_divide,
)

from shelfledger.analytics.history import with_previous_observation
from shelfledger.sources.scratch import materialize

NUM_CLUSTERS = 4
MIN_OBSERVED_DAYS = 10

_FEATURE_COLUMNS = ("sale_share", "change_share", "below_share")
_RESTARTS = 3


def compute_pricing_features(daily_df: DataFrame) -> DataFrame:
    """Compute each product's share of days on sale, with a price change, and below its median."""
    day_count = count("*")
    change_count = count_if(col("price") != col("previous_price"))
    median = (
        F.median("price").over(Window.partitionBy("product_key")).cast("decimal(11,3)")
    )
    return (
        with_previous_observation(daily_df)
        .withColumn("median_price", median)
        .groupBy("product_key")
        .agg(
            day_count.alias("days"),
            (count_if("is_on_sale") / day_count).alias("sale_share"),
            try_divide(change_count, day_count - 1).alias("change_share"),
            (count_if(col("price") < col("median_price")) / day_count).alias(
                "below_share"
            ),
        )
        .filter(col("days") >= MIN_OBSERVED_DAYS)
        .drop("days")
    )


def cluster_styles(daily_df: DataFrame) -> DataFrame:
    """Return each product's features and k-means ``cluster``, numbered by ascending sale share."""
    features_df = materialize(compute_pricing_features(daily_df))
    if features_df.isEmpty():
        return features_df.withColumn("cluster", lit(0))
    vectors_df = features_df.select(
        array_to_vector(array(*_FEATURE_COLUMNS)).alias("features")
    )
    k_means = KMeans(k=NUM_CLUSTERS, initSteps=3, maxIter=200)
    models = (k_means.setSeed(seed).fit(vectors_df) for seed in range(_RESTARTS))
    best_model = min(models, key=lambda model: model.summary.trainingCost)

    def squared_distance(centroid: list[float]) -> Column:
        return sum(
            (col(name) - coord) ** 2
            for name, coord in zip(_FEATURE_COLUMNS, centroid, strict=True)
        )

    distances = array(
        *map(squared_distance, sorted(c.tolist() for c in best_model.clusterCenters()))
    )
    cluster_index = array_position(distances, array_min(distances)) - 1
    return features_df.withColumn("cluster", cluster_index.cast("int"))
