"""Cluster principals by catalog usage, so guidance can be tailored to each cluster."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, count, expr, lit

from metaferry.runtime import run_in_parallel, materialize
from metaferry.sources.inputs import Inputs
from metaferry.sources.workspace import Workspace

# Each share is the fraction of a principal's calls that meet the condition.
SHARE_CONDITIONS = {
    "write_share": "is_write",
    "template_share": "resource_type = 'TAG_TEMPLATE'",
    "group_share": "resource_type = 'ENTRY_GROUP'",
    "entry_share": "resource_type = 'ENTRY'",
    "tag_share": "resource_type = 'TAG'",
}

# K-means can converge to a poor local optimum, so fit with several seeds and keep the best model.
_KMEANS_RESTARTS = 4


def cluster_principals(workspace: Workspace, clusters: int = 5) -> DataFrame:
    """Assign each principal to a usage cluster, and write each cluster's centroid and size."""
    assignments_df = assign_clusters(
        materialize(build_usage_profiles(Inputs(workspace).calls)), clusters
    )
    centroids_df = assignments_df.groupBy("cluster_id").agg(
        count("*").alias("principal_count"),
        *(avg(share).alias(share) for share in SHARE_CONDITIONS),
    )
    workspace.write("principal_clusters", centroids_df)
    return assignments_df


def build_usage_profiles(calls_df: DataFrame) -> DataFrame:
    """Compute each principal's call count, write share and share of calls per resource type."""
    shares = [
        expr(f"count_if({condition}) / count(*) AS {name}")
        for name, condition in SHARE_CONDITIONS.items()
    ]
    return (
        calls_df.where("principal IS NOT NULL")
        .groupBy("principal")
        .agg(count("*").alias("call_count"), *shares)
    )


def assign_clusters(profiles_df: DataFrame, clusters: int) -> DataFrame:
    """Add ``cluster_id`` by running k-means on the share columns, weighting principals equally."""
    features = array_to_vector(array(*SHARE_CONDITIONS))
    # Low-volume users often have identical profiles, so fit on distinct ones weighted by count.
    distinct_df = materialize(profiles_df.groupBy(*SHARE_CONDITIONS).count())
    k = min(clusters, distinct_df.count())
    if k < 2:
        return profiles_df.withColumn("cluster_id", lit(0))
    training_df = distinct_df.select(features.alias("features"), "count")

    def fit(seed: int) -> KMeansModel:
        # Initialization may add as few as one centroid per step, and the fit needs all k.
        kmeans = KMeans(k=k, initSteps=k, seed=seed, tol=1e-3, weightCol="count")
        return kmeans.setPredictionCol("cluster_id").fit(training_df)

    models = run_in_parallel(
        profiles_df.sparkSession,
        *(partial(fit, seed) for seed in range(_KMEANS_RESTARTS)),
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(profiles_df.withColumn("features", features)).drop(
        "features"
    )
