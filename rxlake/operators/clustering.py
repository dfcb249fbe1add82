"""Deterministic k-means clustering over the full dataset.

MLlib's initialization depends on the input partitioning, so points are first deduplicated, weighted
by row count, then partitioned and sorted by value alone.
"""

import math
from collections.abc import Sequence
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxlake.operators.frames import cached, observe_counts, summarize
from rxlake.session import run_concurrently
from rxlake.storage.scratch import materialize

NUM_RESTARTS = 3
POINTS_PER_TASK = 1_000_000

Centroids = list[list[float]]


def with_clusters(
    rows: DataFrame, features: Sequence[str], num_clusters: int, name: str
) -> DataFrame:
    """Add a zero-based cluster ID using the best of NUM_RESTARTS k-means runs on standardized SQL expressions.

    No cluster is empty unless there are fewer distinct points than clusters. IDs are assigned in
    ascending order of each centroid's last feature. ``rows`` is scanned three times.
    """
    point_sql = f"array({', '.join(_z_score_expressions(rows, features))})"
    points, observation = observe_counts(
        summarize(rows, [F.expr(f"{point_sql} AS point")], weight="count(*)"),
        points="count(*)",
    )
    points = materialize(points)
    point_count = observation.get["points"]
    if not point_count:
        return rows.withColumn(name, F.lit(0))
    centroids = _reseed_empty_clusters(
        points, _fit(points, point_count, num_clusters), min(num_clusters, point_count)
    )
    return rows.withColumn(
        name,
        F.expr(
            f"{_nearest_centroid_sql(point_sql, sorted(centroids, key=lambda c: c[::-1]))}.number"
        ),
    )


def _z_score_expressions(rows: DataFrame, features: Sequence[str]) -> list[str]:
    """Build z-score SQL, rounding mean and stddev to nine significant digits to mask summation-order differences."""
    feature_stats = rows.selectExpr(
        *(
            f"array(avg({sql}), IF(min({sql}) < max({sql}), stddev_pop({sql}), NULL))"
            for sql in features
        )
    ).first()
    return [
        f"(({sql}) - double({mean:.8e})) / double({stddev:.8e})" if stddev else "0D"
        for sql, (mean, stddev) in zip(features, feature_stats)
    ]


def _fit(points: DataFrame, point_count: int, num_clusters: int) -> Centroids:
    sorted_points = points.repartition(
        math.ceil(point_count / POINTS_PER_TASK), "point"
    ).sortWithinPartitions("point")
    with cached(
        sorted_points.select(array_to_vector("point").alias("features"), "weight")
    ) as vectors:
        estimators = (
            KMeans(k=num_clusters, weightCol="weight", maxIter=50, tol=0.005, seed=seed)
            for seed in range(NUM_RESTARTS)
        )
        models = run_concurrently(
            points.sparkSession,
            *(partial(estimator.fit, vectors) for estimator in estimators),
        )
    best_model = min(
        models, key=lambda model: float(f"{model.summary.trainingCost:.8e}")
    )
    return [centroid.round(9).tolist() for centroid in best_model.clusterCenters()]


def _reseed_empty_clusters(
    points: DataFrame, centroids: Centroids, num_clusters: int
) -> Centroids:
    """Reseed missing or empty clusters with the points farthest from their assigned centroids."""
    while True:
        assignments = points.selectExpr(
            "point", f"inline(array({_nearest_centroid_sql('point', centroids)}))"
        )
        nonempty_clusters = summarize(
            assignments, ["number"], farthest="max(struct(distance, point))"
        ).collect()
        centroids = [
            centroids[cluster_id] for cluster_id, _ in sorted(nonempty_clusters)
        ]
        if len(centroids) == num_clusters:
            return centroids
        centroids.append(max(cluster.farthest for cluster in nonempty_clusters).point)


def _nearest_centroid_sql(point_sql: str, centroids: Centroids) -> str:
    def build_distance_struct(cluster_id: int, centroid: list[float]) -> str:
        distance_sql = " + ".join(
            f"pow({point_sql}[{axis}] - ({value!r}D), 2)"
            for axis, value in enumerate(centroid)
        )
        return f"named_struct('distance', {distance_sql}, 'number', {cluster_id})"

    return f"array_min(array({', '.join(build_distance_struct(*indexed_centroid) for indexed_centroid in enumerate(centroids))}))"
