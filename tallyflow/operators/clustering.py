"""K-means with verified convergence: no cluster is empty and rows are assigned to their nearest centroid."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    expr,
    lit,
    struct,
)

from tallyflow.storage import checkpoint

Centroids = list[list[float]]

_MAX_REFINEMENT_ITERATIONS = 100


def assign_clusters(
    df: DataFrame, vector_col: str, k: int, tolerance: float = 0.005, seed: int = 1
) -> DataFrame:
    """Add a zero-based `cluster_no` and the `distance` from `vector_col` to that cluster's centroid.

    MLlib provides the initial centroids. It stops once they barely move and may return fewer than `k`, so missing
    centroids are added and all are refined until the fraction of rows closer to another centroid is at most
    `tolerance`. Fewer than `k` clusters are used only if there are fewer distinct vectors.
    """
    df = checkpoint(df)
    if df.isEmpty():
        return df.withColumns({"cluster_no": lit(0), "distance": lit(0.0)})
    points = df.select(vector_col)
    model = KMeans(k=k, seed=seed, maxIter=30, tol=1e-4).fit(
        points.select(array_to_vector(vector_col).alias("features"))
    )
    centroids = [centroid.tolist() for centroid in model.clusterCenters()]

    for _ in range(_MAX_REFINEMENT_ITERATIONS):
        centroids = _add_missing_centroids(points, vector_col, centroids, k)
        cluster_index = _nearest_centroid_index(
            _centroid_distances(vector_col, centroids)
        )
        new_centroids = _compute_centroids(
            points, vector_col, cluster_index, len(centroids[0])
        )
        if len(new_centroids) == len(centroids):
            distances = _centroid_distances(vector_col, new_centroids)
            misassigned_ratio = points.agg(
                avg((distances[cluster_index] > array_min(distances)).cast("double"))
            ).first()[0]
            if misassigned_ratio <= tolerance:
                return df.withColumns(
                    {"cluster_no": cluster_index, "distance": distances[cluster_index]}
                )
        centroids = new_centroids
    raise RuntimeError(
        f"the clusters did not settle in {_MAX_REFINEMENT_ITERATIONS} refinements"
    )


def _centroid_distances(
    vector_col: str, centroids: Sequence[Sequence[float]]
) -> Column:
    def squared_distance_sql(centroid: Sequence[float]) -> str:
        return " + ".join(
            f"power(`{vector_col}`[{i}] - {value!r}D, 2)"
            for i, value in enumerate(centroid)
        )

    return expr(
        f"array({', '.join(f'sqrt({squared_distance_sql(centroid)})' for centroid in centroids)})"
    )


def _nearest_centroid_index(distances: Column) -> Column:
    return (array_position(distances, array_min(distances)) - 1).cast("int")


def _compute_centroids(
    points: DataFrame, vector_col: str, cluster_index: Column, dimensions: int
) -> Centroids:
    """Return the mean of each non-empty cluster, ordered by cluster index."""
    mean = array(*(avg(col(vector_col)[i]) for i in range(dimensions)))
    return [
        centroid
        for _, centroid in sorted(points.groupBy(cluster_index).agg(mean).collect())
    ]


def _add_missing_centroids(
    points: DataFrame, vector_col: str, centroids: Centroids, k: int
) -> Centroids:
    """Add centroids by farthest-point selection until there are `k` or no distinct points remain."""
    while len(centroids) < k:
        distance, point = points.agg(
            F.max(
                struct(
                    array_min(_centroid_distances(vector_col, centroids)), vector_col
                )
            )
        ).first()[0]
        if distance < 1e-12:
            break
        centroids = [*centroids, point]
    return centroids
