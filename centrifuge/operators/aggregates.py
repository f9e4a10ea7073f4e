"""Cluster aggregates over assigned points, in DataFrame form.

These are the building blocks of one Lloyd pass written as ordinary
aggregations (partial per task, then final by ``cluster_id``).  The fitting
loop uses the equivalent Arrow kernel; these forms serve single passes and
reports and keep the loop honest in tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from centrifuge.functions.distances import squared_distance


def cluster_sizes(assigned: DataFrame) -> DataFrame:
    """``(cluster_id, size)``: points per cluster."""
    return assigned.groupBy("cluster_id").agg(F.count("*").alias("size"))


def cluster_sums(assigned: DataFrame, dim: int, features_col: str = "features") -> DataFrame:
    """``(cluster_id, size, total)``: count and element-wise sum per cluster."""
    sums = [F.sum(F.col(features_col)[j]).alias(f"_s{j}") for j in range(dim)]
    return (assigned.groupBy("cluster_id").agg(F.count("*").alias("size"), *sums)
            .select("cluster_id", "size", F.array(*[F.col(f"_s{j}") for j in range(dim)]).alias("total")))


def cluster_means(assigned: DataFrame, dim: int, features_col: str = "features") -> DataFrame:
    """``(cluster_id, size, centroid)``: element-wise mean per cluster (sum over count)."""
    sums = cluster_sums(assigned, dim, features_col)
    return sums.select("cluster_id", "size",
                       F.transform("total", lambda s: s / F.col("size")).alias("centroid"))


def resolve_empty_clusters(old: DataFrame, new: DataFrame, policy: str = "keep") -> DataFrame:
    """Centroids after a pass: ``keep`` gives an empty cluster its old centroid, ``drop`` removes it.

    ``old`` is ``(cluster_id, centroid)``; ``new`` is ``(cluster_id, size, centroid)``
    for clusters that received points.
    """
    if policy == "keep":
        return (old.alias("o").join(new.alias("n"), "cluster_id", "left")
                .select("cluster_id", F.coalesce(F.col("n.size"), F.lit(0)).alias("size"),
                        F.coalesce(F.col("n.centroid"), F.col("o.centroid")).alias("centroid")))
    if policy == "drop":
        return new.select("cluster_id", "size", "centroid")
    raise ValueError(f"unknown empty-cluster policy {policy!r}")


def centroid_shift(old: DataFrame, new: DataFrame) -> DataFrame:
    """``(cluster_id, sq_shift)``: squared movement of each id present in both sets."""
    return (old.select("cluster_id", F.col("centroid").alias("_old"))
            .join(new.select("cluster_id", F.col("centroid").alias("_new")), "cluster_id", "inner")
            .select("cluster_id", squared_distance("_old", "_new").alias("sq_shift")))


def convergence_check(shifts: DataFrame, k: int, dim: int, tol: float = 1e-3) -> DataFrame:
    """One row: ``total_shift``, ``threshold = tol^2 * k * dim`` and ``converged`` (strictly below)."""
    threshold = tol ** 2 * k * dim
    return (shifts.agg(F.coalesce(F.sum("sq_shift"), F.lit(0.0)).alias("total_shift"))
            .withColumn("threshold", F.lit(threshold))
            .withColumn("converged", F.col("total_shift") < F.col("threshold")))


def wcss(assigned: DataFrame) -> DataFrame:
    """One row: ``n_points`` and ``wcss``, the summed squared distance to the assigned centroid."""
    return assigned.agg(F.count("*").alias("n_points"),
                        F.coalesce(F.sum("sq_distance"), F.lit(0.0)).alias("wcss"))


def variance_threshold(points: DataFrame, dim: int, tol: float = 1e-4, features_col: str = "features") -> DataFrame:
    """One row: ``mean_variance`` of the ``dim`` coordinates (population) and ``threshold = tol * mean``."""
    variances = [F.var_pop(F.col(features_col)[j]) for j in range(dim)]
    row = points.agg(F.array(*variances).alias("_v"))
    mean = F.aggregate("_v", F.lit(0.0), lambda s, v: s + v) / F.lit(float(dim))
    return row.select(mean.alias("mean_variance")).withColumn("threshold", F.lit(tol) * F.col("mean_variance"))
