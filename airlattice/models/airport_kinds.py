"""K-means clustering of airports by traffic profile."""

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    log,
    stddev_pop,
    zeroifnull,
)

from airlattice.schemas import ORIGIN
from airlattice.workspace import checkpoint_frame, checkpoint_with_metrics

_SUMMER_QUARTER = 3
_MEAN_COLUMNS = ("mean_miles", "mean_log_fare", "summer_share")
# A standard deviation below this is floating-point summation noise, which standardization would amplify.
_CONSTANT_FEATURE_TOLERANCE = 1e-9


def airport_profiles(markets: DataFrame) -> DataFrame:
    """Compute the market count, mean miles, mean log fare and summer share for each origin airport.

    Only markets with a positive fare and positive miles are included.
    """
    return (
        markets.where(
            isnotnull(ORIGIN) & (col("mktfare") > 0) & (col("mktmilesflown") > 0)
        )
        .groupBy(col(ORIGIN).alias("airport_id"))
        .agg(
            count("*").alias("markets"),
            avg("mktmilesflown").alias("mean_miles"),
            avg(log("mktfare")).alias("mean_log_fare"),
            (count_if(col("quarter") == _SUMMER_QUARTER) / count("*")).alias(
                "summer_share"
            ),
        )
    )


def cluster_airports(
    profiles: DataFrame, num_clusters: int = 5, num_runs: int = 4
) -> DataFrame:
    """Add `cluster_id` to the `airport_profiles` output, using the best of `num_runs` k-means fits on standardized features."""
    features = {"volume": log("markets")} | {name: col(name) for name in _MEAN_COLUMNS}
    profiles, stats = checkpoint_with_metrics(
        profiles.sortWithinPartitions("airport_id"),
        **{f"{name}_mean": avg(feature) for name, feature in features.items()},
        **{
            f"{name}_spread": zeroifnull(stddev_pop(feature))
            for name, feature in features.items()
        },
    )
    z_scores = {
        f"{name}_score": (feature - stats[f"{name}_mean"]) / stats[f"{name}_spread"]
        for name, feature in features.items()
        if stats[f"{name}_spread"] > _CONSTANT_FEATURE_TOLERANCE
    }
    if not z_scores:
        return profiles.withColumn("cluster_id", lit(0))
    features_df = checkpoint_frame(
        VectorAssembler(inputCols=list(z_scores), outputCol="features").transform(
            profiles.withColumns(z_scores)
        )
    )

    @inheritable_thread_target(profiles.sparkSession)
    def fit(seed: int) -> KMeansModel:
        return KMeans(
            k=num_clusters, seed=seed, initSteps=num_clusters, maxIter=300, tol=0.01
        ).fit(features_df)

    def score_model(model: KMeansModel) -> tuple[int, float]:
        return (
            sum(size > 0 for size in model.summary.clusterSizes),
            -model.summary.trainingCost,
        )

    with ThreadPoolExecutor(num_runs) as pool:
        best_model = max(pool.map(fit, range(num_runs)), key=score_model)
    return best_model.transform(features_df).select(
        *profiles.columns, col("prediction").alias("cluster_id")
    )
