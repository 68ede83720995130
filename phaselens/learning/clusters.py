"""Unsupervised clustering of jobs by I/O behaviour."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from phaselens.learning.convergence import warn_unconverged
from phaselens.learning.features import (
    mean_vector,
    compute_pattern_mixes,
    squared_distance,
)
from phaselens.operators.joins import lookup_join
from phaselens.operators.staging import materialize, materialize_with_metrics

_JOBS_PER_PARTITION = 250_000
_MIN_PARTITIONS = 4
_MAX_ITERATIONS = 500


def cluster_jobs(phases: DataFrame, k: int = 8, seed: int = 0) -> DataFrame:
    """Cluster jobs by pattern mix using k-means. `distance` is the squared distance to the cluster centroid."""
    mixes, n_jobs = materialize_with_metrics(compute_pattern_mixes(phases), "count(*)")
    if not n_jobs:
        return mixes.selectExpr("job_id", "0 AS cluster", "0D AS distance")

    # Initial centroids are sampled by position, so reproducibility requires deterministic partitioning and row order.
    n_partitions = max(_MIN_PARTITIONS, n_jobs // _JOBS_PER_PARTITION)
    partitioned = mixes.repartition(n_partitions, "job_id").sortWithinPartitions(
        "job_id"
    )
    points = materialize(
        partitioned.withColumn("features", array_to_vector(col("mix")))
    )
    model = KMeans(
        k=k,
        seed=seed,
        maxIter=_MAX_ITERATIONS,
        tol=1e-3,
        solver="row",
        predictionCol="cluster",
    ).fit(points)
    if model.summary.numIter >= _MAX_ITERATIONS:
        warn_unconverged("k-means", _MAX_ITERATIONS)

    assignments = model.transform(points)
    centroids = assignments.groupBy("cluster").agg(mean_vector("mix").alias("centre"))
    with_centroids = lookup_join(assignments, centroids, ["cluster"], table_rows=k)
    return with_centroids.select(
        "job_id", "cluster", squared_distance("mix", "centre").alias("distance")
    )
