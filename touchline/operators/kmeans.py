"""K-means over weighted points.

Behavioural counts contain many duplicates, so a few points carry nearly all of the weight. MLlib uses a single
unweighted initialisation, which often converges to a poor local optimum on such data. This module samples many weighted
k-means++ initialisations from all points and refines them in parallel, one Spark job per step, pruning the runs with
the highest cost.
"""

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    array_position,
    coalesce,
    col,
    lit,
    log,
    max_by,
    posexplode,
    shiftrightunsigned,
    transform,
    xxhash64,
    zip_with,
)

from touchline.functions.frames import nested_literal

MAX_ITERATIONS = 300

_NUM_INITS = 24

Centroids = list[list[float]]


def nearest_centroid(point: Column, centroids: Centroids) -> Column:
    """Return the zero-based index of the centroid nearest to ``point``."""
    return _argmin(
        _squared_distances(point, nested_literal(centroids, "array<array<double>>"))
    )


def fit_centroids(
    points: DataFrame, k: int, max_passes: int = MAX_ITERATIONS
) -> Centroids:
    """Fit up to ``k`` centroids to distinct rows of ``point`` (an array of doubles) and a positive ``weight``.

    Raises ``RuntimeError`` if the centroids have not converged after ``max_passes`` iterations.
    """
    k = min(k, points.count())
    if not k:
        return []
    runs: list[Centroids] = [[] for _ in range(_NUM_INITS)]
    for _ in range(max_passes):
        while min(map(len, runs)) < k:
            runs = [
                [*centroids, sampled][:k]
                for centroids, sampled in zip(runs, _sample_centroids(points, runs))
            ]
        updated = _update_centroids(points, runs)
        if (
            len(runs) == 1
            and len(updated[0]) == k
            and np.allclose(updated, runs, rtol=0, atol=1e-9)
        ):
            return runs[0]
        runs = updated[: math.ceil(len(updated) / 2)]
    raise RuntimeError(f"the centres have not converged after {max_passes} passes")


def _squared_distances(point: Column, centroids: Column) -> Column:
    def squared_distance(centroid: Column) -> Column:
        return aggregate(
            zip_with(point, centroid, lambda x, y: x - y),
            lit(0.0),
            lambda acc, d: acc + d * d,
        )

    return transform(centroids, squared_distance)


def _argmin(distances: Column) -> Column:
    return (array_position(distances, array_min(distances)) - 1).cast("int")


def _distances_per_attempt(points: DataFrame, runs: list[Centroids]) -> DataFrame:
    """Return one row per point and run (``attempt``), with the squared ``distances`` to that run's centroids."""
    exploded_runs = posexplode(
        nested_literal(runs, "array<array<array<double>>>")
    ).alias("attempt", "centres")
    distances = _squared_distances(col("point"), col("centres"))
    return points.select("point", "weight", exploded_runs).withColumn(
        "distances", distances
    )


def _sample_centroids(points: DataFrame, runs: list[Centroids]) -> Centroids:
    """Sample one point per run by weighted reservoir sampling.

    A point's probability is proportional to its weight times its squared distance to the nearest centroid.
    """
    sampling_weight = col("weight") * coalesce(array_min("distances"), lit(1.0))
    uniform = (
        shiftrightunsigned(xxhash64("attempt", "centres", "point"), 12) + 0.5
    ) / 2.0**52
    sampled = (
        _distances_per_attempt(points, runs)
        .groupBy("attempt")
        .agg(max_by("point", sampling_weight / -log(uniform)))
    )
    return [point for _, point in sorted(sampled.collect())]


def _update_centroids(points: DataFrame, runs: list[Centroids]) -> list[Centroids]:
    """Move each centroid to its cluster's weighted mean and return the runs in ascending order of cost.

    Centroids of empty clusters are dropped.
    """
    point = col("point")
    weight = col("weight")
    dims = range(len(runs[0][0]))
    means = [F.sum(weight * point[dim]) / F.sum(weight) for dim in dims]
    explained_ss = F.sum(weight) * sum(mean * mean for mean in means)
    clusters = _distances_per_attempt(points, runs).groupBy(
        "attempt", _argmin(col("distances"))
    )
    updated = [[] for _ in runs]
    scores = np.zeros(len(runs))
    for run_id, _, score, *mean in sorted(clusters.agg(explained_ss, *means).collect()):
        updated[run_id].append(mean)
        scores[run_id] += score
    return [updated[run_id] for run_id in np.argsort(-scores, kind="stable")]
