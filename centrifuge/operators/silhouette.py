"""Silhouettes under squared Euclidean distance, without comparing pairs of points.

The mean squared distance from a point to a cluster is its squared distance to the
cluster's mean plus the cluster's variance, so one small row per cluster is enough.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from centrifuge.plans.kernel import point_matrix


def cluster_moments(points: DataFrame, labels: list[str], width: int) -> dict[str, list]:
    """For each label column, its clusters' ``(id, size, mean, variance)``; one pass for all columns."""
    tagged = points.select("features", F.explode(F.array(*(
        F.struct(F.lit(name).alias("labels"), F.col(name).alias("cluster_id")) for name in labels))).alias("t"))
    value = lambda j: F.col("features")[j]
    rows = tagged.groupBy("t.labels", "t.cluster_id").agg(
        F.count("*").alias("size"), F.array(*(F.avg(value(j)) for j in range(width))).alias("mean"),
        sum((F.var_pop(value(j)) for j in range(width)), F.lit(0.0)).alias("variance")).collect()
    found = {name: [] for name in labels}
    for r in rows:
        found[r["labels"]].append((r["cluster_id"], r["size"], r["mean"], r["variance"]))
    return found


def silhouette(features: Column, label: Column, clusters: list) -> Column:
    """Each point's silhouette, given the moments of all clusters.

    It is 0 for the only point of a cluster, when there is one cluster, and when
    both distances are 0.
    """
    clusters = sorted(clusters, key=lambda c: c[0])
    ids = np.array([c[0] for c in clusters])
    sizes = np.array([c[1] for c in clusters], dtype=float)
    means = np.array([c[2] for c in clusters], dtype=float)
    variances = np.array([c[3] for c in clusters], dtype=float)

    def measured(vectors: pa.Array, labels: pa.Array) -> pa.Array:
        if len(vectors) == 0 or len(ids) < 2:
            return pa.array(np.zeros(len(vectors)))
        x = point_matrix(vectors)
        distance = np.stack([((x - mean) ** 2).sum(axis=1) + variance for mean, variance in zip(means, variances)], axis=1)
        own = np.searchsorted(ids, labels.to_numpy(zero_copy_only=False))
        rows = np.arange(len(x))
        # A point is no partner of its own, so the mean is taken over one point less.
        a = distance[rows, own] * sizes[own] / np.maximum(sizes[own] - 1, 1)
        distance[rows, own] = np.inf
        b = distance.min(axis=1)
        most = np.maximum(a, b)
        defined = (sizes[own] > 1) & (most > 0)
        return pa.array(np.where(defined, (b - a) / np.where(most > 0, most, 1), 0.0))

    measured.__annotations__ = {"vectors": pa.Array, "labels": pa.Array, "return": pa.Array}
    return F.arrow_udf(measured, "double")(features, label)
