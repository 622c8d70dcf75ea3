"""Cluster cars into classes by power, weight and engine displacement using k-means."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.session import run_concurrently
from pitwall.sources.scratch import materialize

_FEATURE_COLUMNS = ["bhp", "curb_weight", "displacement"]


def cluster_cars(
    cars: DataFrame, engines: DataFrame, num_clusters: int = 6, num_inits: int = 3
) -> DataFrame:
    """Assign each car a class, numbered by ascending power, and compute its distance to the class centroid.

    The three features are log-transformed and standardized. K-means can converge to a poor local
    optimum, so the lowest-cost model from `num_inits` initializations is used.
    """
    valid_cars = cars.join(engines, "id_engine").filter(
        " AND ".join(f"{c} > 0" for c in _FEATURE_COLUMNS)
    )
    log_features = valid_cars.selectExpr(
        "id_car", *(f"ln({c}) AS {c}" for c in _FEATURE_COLUMNS)
    )
    scaled_features = materialize(_standardize(log_features))
    clustered = materialize(_with_cluster(scaled_features, num_clusters, num_inits))

    cluster_stats = clustered.groupBy("cluster").agg(
        F.count("*").alias("size"), *map(F.avg, _FEATURE_COLUMNS)
    )
    clusters_by_power = sorted(cluster_stats.collect(), key=lambda row: tuple(row[2:]))
    stats_by_cluster = {
        row.cluster: (class_id, *row[1:])
        for class_id, row in enumerate(clusters_by_power, start=1)
    }
    empty_stats = (0, 0, *[0.0] * len(_FEATURE_COLUMNS))
    class_id, class_size, *centroid = (
        F.lit(list(values))[F.col("cluster")]
        for values in zip(
            *(
                stats_by_cluster.get(cluster, empty_stats)
                for cluster in range(num_clusters)
            )
        )
    )
    distance = F.sqrt(
        sum((F.col(c) - mean) ** 2 for c, mean in zip(_FEATURE_COLUMNS, centroid))
    )
    return clustered.select(
        "id_car",
        class_id.alias("car_class"),
        class_size.cast("bigint").alias("class_size"),
        distance.alias("distance"),
    )


def _standardize(df: DataFrame) -> DataFrame:
    """Scale each feature to zero mean and unit variance. Constant features are set to 0."""
    stats_exprs = [
        f"struct(avg({c}), if(min({c}) < max({c}), stddev_pop({c}), NULL))"
        for c in _FEATURE_COLUMNS
    ]
    return df.withColumns(
        {
            feature: (F.col(feature) - mean) / stddev if stddev else F.lit(0.0)
            for feature, (mean, stddev) in zip(
                _FEATURE_COLUMNS, df.selectExpr(*stats_exprs).first()
            )
        }
    )


def _with_cluster(df: DataFrame, num_clusters: int, num_inits: int) -> DataFrame:
    if df.isEmpty():
        return df.withColumn("cluster", F.lit(0))
    vectors = VectorAssembler(
        inputCols=_FEATURE_COLUMNS, outputCol="features"
    ).transform(df)
    estimators = [
        KMeans(k=num_clusters, seed=seed, maxIter=60, tol=5e-3, predictionCol="cluster")
        for seed in range(num_inits)
    ]
    models = run_concurrently(
        df.sparkSession, lambda estimator: estimator.fit(vectors), estimators
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(vectors).drop("features")
