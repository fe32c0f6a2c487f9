"""K-means clustering of symbol shapes.

MLlib's k-means initialization depends on partitioning, and it may leave clusters empty. This
implementation depends only on the shapes and never returns an empty cluster. Each iteration is
one scan in which a task emits at most one row per cluster and batch.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, struct
from pyspark.sql.types import ArrayType

from barscreen.models.shapes import to_matrix, pick_shapes
from barscreen.schemas import DOUBLE, INT, LONG, TEXT, schema_of
from barscreen.session import checkpoint
from barscreen.sources.versions import empty_dataframe

_POINT_TYPE = ArrayType(DOUBLE)
ASSIGNMENT_SCHEMA = schema_of(symbol=TEXT, cluster=INT, distance=DOUBLE)
CENTROID_SCHEMA = schema_of(cluster=INT, size=LONG, centre=_POINT_TYPE)
_CLUSTER_STATS_SCHEMA = schema_of(
    cluster=INT,
    size=LONG,
    total=_POINT_TYPE,
    cost=DOUBLE,
    worst=DOUBLE,
    outlier=_POINT_TYPE,
)


class Clustering(NamedTuple):
    """Each symbol's cluster and distance to its centroid, and each cluster's centroid."""

    members: DataFrame
    centres: DataFrame


class _KMeansState(NamedTuple):
    """Cluster sizes, means and inertia (``spread``) after assigning the points to ``seeds``."""

    seeds: np.ndarray
    sizes: np.ndarray
    means: np.ndarray
    spread: float


def cluster_shapes(
    shapes: DataFrame,
    num_clusters: int = 8,
    tolerance: float = 0.005,
    max_iterations: int = 500,
) -> Clustering:
    """Group the shapes into ``num_clusters`` clusters, capped at the number of distinct shapes.

    Converges once reassigning every shape to its nearest centroid would reduce the inertia (sum
    of squared distances) by less than the relative ``tolerance``.
    """
    spark = shapes.sparkSession
    shapes = checkpoint(shapes)
    centroids = pick_shapes(shapes, num_clusters)
    state = None
    if not len(centroids):
        return Clustering(
            empty_dataframe(spark, ASSIGNMENT_SCHEMA),
            empty_dataframe(spark, CENTROID_SCHEMA),
        )
    for _ in range(max_iterations):
        stats = _collect_cluster_stats(shapes, centroids)
        cost = sum(row.cost for row in stats)
        if state and cost >= (1 - tolerance) * state.spread:
            return _build_clustering(shapes, state)
        if len(stats) < len(centroids):
            centroids = _reseed_empty_cluster(centroids, stats)
            state = None
            continue
        sizes = np.array([row.size for row in stats])
        means = np.array([row.total for row in stats]) / sizes[:, None]
        inertia = cost - sizes @ ((means - centroids) ** 2).sum(axis=1)
        centroids, state = means, _KMeansState(centroids, sizes, means, inertia)
    raise RuntimeError(f"the clusters did not settle in {max_iterations} passes")


def _assign_to_centroids(
    points: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's nearest centroid and squared distance, identical for equal points."""
    sq_distances = np.stack(
        [((points - centroid) ** 2).sum(axis=1) for centroid in centroids]
    )
    return sq_distances.argmin(axis=0).astype(np.int32), sq_distances.min(axis=0)


def _collect_cluster_stats(shapes: DataFrame, centroids: np.ndarray) -> list[Row]:
    """Collect the size, vector sum, cost and farthest point of each non-empty cluster."""

    def aggregate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = to_matrix(batch["shape"])
            labels, costs = _assign_to_centroids(points, centroids)
            cluster_ids, sizes = np.unique(labels, return_counts=True)
            groups = [
                np.flatnonzero(labels == cluster_id) for cluster_id in cluster_ids
            ]
            farthest = [indices[costs[indices].argmax()] for indices in groups]
            totals = [points[indices].sum(axis=0) for indices in groups]
            cost = [costs[indices].sum() for indices in groups]
            columns = [
                cluster_ids,
                sizes,
                totals,
                cost,
                costs[farthest],
                list(points[farthest]),
            ]
            yield pa.record_batch(columns, names=_CLUSTER_STATS_SCHEMA.names)

    vector_sum = array(*[F.sum(col("total")[dim]) for dim in range(centroids.shape[1])])
    stats = (
        shapes.select("shape")
        .mapInArrow(aggregate_batches, _CLUSTER_STATS_SCHEMA)
        .groupBy("cluster")
        .agg(
            F.sum("size").alias("size"),
            vector_sum.alias("total"),
            F.sum("cost").alias("cost"),
            F.max(struct("worst", "outlier")).alias("farthest"),
        )
    )
    return sorted(stats.collect(), key=lambda row: row.cluster)


def _reseed_empty_cluster(centroids: np.ndarray, stats: list[Row]) -> np.ndarray:
    """Reseed one empty cluster with the point farthest from its assigned centroid."""
    empty_cluster = min(set(range(len(centroids))) - {row.cluster for row in stats})
    new_centroids = centroids.copy()
    new_centroids[empty_cluster] = max(row.farthest for row in stats).outlier
    return new_centroids


def _build_clustering(shapes: DataFrame, state: _KMeansState) -> Clustering:
    seeds, sizes, means, _ = state

    def assign_clusters(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = to_matrix(batch["shape"])
            labels, _ = _assign_to_centroids(points, seeds)
            distance = np.linalg.norm(points - means[labels], axis=1)
            yield pa.record_batch(
                [batch["symbol"], labels, distance], names=ASSIGNMENT_SCHEMA.names
            )

    centroids = pa.table(
        [np.arange(len(seeds)), sizes, list(means)], names=CENTROID_SCHEMA.names
    )
    return Clustering(
        shapes.mapInArrow(assign_clusters, ASSIGNMENT_SCHEMA),
        shapes.sparkSession.createDataFrame(centroids, CENTROID_SCHEMA),
    )
