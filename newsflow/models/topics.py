"""Topic clustering with k-means on the L2-normalized stored embeddings."""

from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsflow.functions.vectors import is_nonzero_vector, l2_norm, normalize_vector
from newsflow.plans.staging import materialize
from newsflow.rules import CATEGORIES, EMBEDDING_SIZE


@dataclass(frozen=True)
class Topics:
    """Cluster assignments and centroids.

    ``members`` is ``(id, cluster, distance)``, with squared distances; ``centres`` is ``(cluster, centre)``.
    """

    members: DataFrame
    centres: DataFrame


def find_topics(
    articles: DataFrame,
    embedding_size: int = EMBEDDING_SIZE,
    num_clusters: int = len(CATEGORIES),
    num_runs: int = 2,
) -> Topics:
    """Cluster the articles with a nonzero embedding, keeping the best of ``num_runs`` seeded k-means runs."""
    embedded = articles.filter(is_nonzero_vector(F.col("embedding"), embedding_size))
    points = materialize(
        embedded.select(
            "id",
            array_to_vector(normalize_vector(F.col("embedding"))).alias("features"),
        )
    )
    assigned = _assign_clusters(points, num_clusters, num_runs)
    mean = vector_to_array(Summarizer.mean(F.col("features")))
    centroids = materialize(assigned.groupBy("cluster").agg(mean.alias("centre")))
    # One row per cluster, so the centroids are safe to broadcast.
    members = assigned.join(F.broadcast(centroids), "cluster")
    offset = F.zip_with(
        vector_to_array(F.col("features")), "centre", lambda x, centroid: x - centroid
    )
    return Topics(
        members.select("id", "cluster", (l2_norm(offset) ** 2).alias("distance")),
        centroids,
    )


def _assign_clusters(points: DataFrame, num_clusters: int, num_runs: int) -> DataFrame:
    effective_k = (
        points.select(F.xxhash64(vector_to_array(F.col("features"))))
        .distinct()
        .limit(num_clusters)
        .count()
    )
    if effective_k < 2:
        return points.withColumn("cluster", F.lit(0))
    # KMeans fails if initialization finds fewer than k distinct points, which can happen with the default initSteps=2.
    kmeans = KMeans(
        k=effective_k, predictionCol="cluster", initSteps=8, maxIter=30, tol=1e-3
    )
    models = [kmeans.setSeed(seed).fit(points) for seed in range(num_runs)]
    return min(models, key=lambda model: model.summary.trainingCost).transform(points)
