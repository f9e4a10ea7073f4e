"""Nearest-centroid assignment against a small, collected set of centroids.

The centroids (k x d numbers, bounded by the model, not by the data) travel with
the tasks, so assignment is a narrow map over the points: no join, no shuffle,
and the points never move.  Labels come from the function that the fitting loop
uses, so they agree with a fit's sizes for every width and number of clusters.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from centrifuge.functions.distances import squared_distance_to
from centrifuge.plans.kernel import nearest, point_matrix


def centroid_list(centroids) -> list[tuple[int, list[float]]]:
    """Normalise centroids to ``[(cluster_id, vector), ...]`` sorted by id.

    Accepts pairs, a k x d array (ids 0..k-1) or a small DataFrame with
    ``cluster_id`` and ``centroid`` columns.
    """
    if isinstance(centroids, DataFrame):
        pairs = [(int(r["cluster_id"]), list(r["centroid"])) for r in centroids.select("cluster_id", "centroid").collect()]
    elif hasattr(centroids, "shape"):
        pairs = [(i, [float(v) for v in row]) for i, row in enumerate(centroids)]
    else:
        pairs = [(int(i), [float(v) for v in c]) for i, c in centroids]
    if not pairs:
        raise ValueError("no centroids to assign to")
    return sorted(pairs, key=lambda p: p[0])


def _candidates(features: Column, pairs: Sequence[tuple[int, list[float]]]) -> Column:
    return F.array(*[
        F.struct(squared_distance_to(features, c).alias("sq_distance"), F.lit(int(i)).alias("cluster_id"))
        for i, c in pairs
    ])


def nearest_struct(features: Column, centroids) -> Column:
    """Struct ``(sq_distance, cluster_id)`` of the nearest centroid; lowest id wins ties.

    Points may be wider than the centroids, whose leading features are then compared.
    Null, ragged, too narrow and non-finite points raise.
    """
    pairs = centroid_list(centroids)
    ids = np.array([i for i, _ in pairs], dtype=np.int32)
    rows = np.array([c for _, c in pairs], dtype=np.float64)

    def label(vectors: pa.Array) -> pa.Array:
        x = point_matrix(vectors) if len(vectors) else np.zeros(rows.shape)[:0]
        if x.shape[1] < rows.shape[1]:
            raise ValueError("points have fewer features than the centroids")
        position, distance = nearest(x, rows)
        return pa.StructArray.from_arrays([pa.array(distance), pa.array(ids[position])], ["sq_distance", "cluster_id"])

    label.__annotations__ = {"vectors": pa.Array, "return": pa.Array}
    return F.arrow_udf(label, "sq_distance double, cluster_id int")(features)


def assign_nearest(points: DataFrame, centroids, features_col: str = "features",
                   cluster_col: str = "cluster_id", distance_col: str = "sq_distance") -> DataFrame:
    """Add the nearest centroid's id and the squared distance to it."""
    best = nearest_struct(F.col(features_col).cast("array<double>"), centroids)
    return (points.withColumn("_nearest", best)
            .withColumn(cluster_col, F.col("_nearest.cluster_id"))
            .withColumn(distance_col, F.col("_nearest.sq_distance"))
            .drop("_nearest"))


def two_nearest(points: DataFrame, centroids, features_col: str = "features") -> DataFrame:
    """Add ``best_id, best, second_id, second``: the two closest centroids.

    Equal distances count separately and the lower id comes first on a tie.
    """
    pairs = centroid_list(centroids)
    if len(pairs) < 2:
        raise ValueError("two nearest centroids need at least two centroids")
    ranked = F.array_sort(_candidates(F.col(features_col), pairs))
    return (points.withColumn("_ranked", ranked)
            .withColumn("best_id", F.col("_ranked")[0]["cluster_id"])
            .withColumn("best", F.col("_ranked")[0]["sq_distance"])
            .withColumn("second_id", F.col("_ranked")[1]["cluster_id"])
            .withColumn("second", F.col("_ranked")[1]["sq_distance"])
            .drop("_ranked"))


def distance_table(points: DataFrame, centroids, id_col: str, features_col: str = "features") -> DataFrame:
    """One row per (point, centroid): squared Euclidean, Euclidean and Manhattan distance.

    The k rows per point come from exploding a k-element array built next to
    the point, so the table is produced without a join.
    """
    pairs = centroid_list(centroids)
    f = F.col(features_col)
    entries = []
    for i, c in pairs:
        lit = F.array(*[F.lit(float(v)) for v in c])
        l1 = F.aggregate(F.zip_with(f, lit, lambda x, y: F.abs(x - y)), F.lit(0.0), lambda s, v: s + v)
        entries.append(F.struct(F.lit(int(i)).alias("cluster_id"), squared_distance_to(f, c).alias("sq_distance"),
                                l1.alias("l1_distance")))
    return (points.select(F.col(id_col), F.explode(F.array(*entries)).alias("_d"))
            .select(id_col, "_d.cluster_id", "_d.sq_distance",
                    F.sqrt("_d.sq_distance").alias("l2_distance"), "_d.l1_distance"))
