"""Cluster shops by their buyer ratings."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopgauge.operators.ratings import compute_shop_ratings
from shopgauge.session import map_concurrently, materialize

# `accord` is excluded because it is never collected for some segments.
_FEATURE_COLUMNS = ("fast", "quality", "attitude")


def cluster_shops_by_ratings(
    order_reviews: DataFrame, num_clusters: int = 4, num_restarts: int = 3
) -> DataFrame:
    """Return each shop's mean scores and k-means `cluster`, using the lowest-cost restart."""
    shops = materialize(
        compute_shop_ratings(order_reviews)
        .select("shop_id", *_FEATURE_COLUMNS)
        .dropna()
    )
    if shops.isEmpty():
        return shops.selectExpr("*", "0 AS cluster")
    features_df = shops.withColumn(
        "features", array_to_vector(F.array(*_FEATURE_COLUMNS))
    )

    def fit(seed: int) -> KMeansModel:
        return KMeans(k=num_clusters, seed=seed, tol=1e-3, predictionCol="cluster").fit(
            features_df
        )

    models = map_concurrently(shops.sparkSession, fit, range(num_restarts))
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(features_df).drop("features")
