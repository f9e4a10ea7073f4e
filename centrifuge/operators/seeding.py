"""Deterministic seeding and centroid numbering."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def first_k_seeds(points: DataFrame, k: int, order_by: list[str] | str = "id", features_col: str = "features",
                  keep: list[str] | None = None) -> DataFrame:
    """The first k points in ``order_by`` order, numbered 0..k-1 as ``cluster_id``.

    Planned as a per-task top-k followed by one merge (no full sort).  Equal
    points are kept, so two seeds may be equal.  Fewer than k points is an error.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    order = [order_by] if isinstance(order_by, str) else list(order_by)
    keep = keep or []
    top = points.select(*order, features_col, *[c for c in keep if c not in order]).orderBy(*order).limit(k)
    rows = top.collect()
    if len(rows) < k:
        raise ValueError(f"fewer than k={k} points to seed from (found {len(rows)})")
    spark = points.sparkSession
    numbered = spark.createDataFrame(rows, top.schema)
    rank = F.row_number().over(Window.orderBy(*order)) - 1
    return numbered.select(rank.cast("int").alias("cluster_id"), *[c for c in numbered.columns if c != features_col],
                           F.col(features_col).alias("centroid"))


def ordered_centroids(centroids: DataFrame, renumber: bool = False) -> DataFrame:
    """Centroids sorted by id; with ``renumber`` ids become 0..m-1 in that order."""
    if not renumber:
        return centroids.orderBy("cluster_id")
    rank = F.row_number().over(Window.orderBy("cluster_id")) - 1
    return centroids.withColumn("cluster_id", rank.cast("int")).orderBy("cluster_id")
