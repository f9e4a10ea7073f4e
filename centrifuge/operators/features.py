"""Point selections and displays."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def cluster_members(assigned: DataFrame, cluster_id: int) -> DataFrame:
    """The points of one cluster, as rows."""
    return assigned.filter(F.col("cluster_id") == cluster_id)


def preview(df: DataFrame, n: int = 5, order_by: str = "id") -> DataFrame:
    """The n leading rows in ``order_by`` order (a per-task top-n, then one merge)."""
    return df.orderBy(order_by).limit(n)


def scatter_table(assigned: DataFrame, centroids: list[tuple[int, list[float]]], id_col: str, x: int = 0, y: int = 1,
                  names: dict[int, str] | None = None, features_col: str = "features") -> DataFrame:
    """Points and centroids on two chosen axes with a display name per cluster.

    ``kind`` is ``point`` (``id`` = the point id) or ``centroid`` (``id`` = the
    cluster id); ``name`` is null for clusters the map does not name.
    """
    names = names or {}
    spark = assigned.sparkSession
    name_map = F.create_map(*[v for i, n in names.items() for v in (F.lit(int(i)), F.lit(str(n)))]) if names else None
    pts = assigned.select(F.lit("point").alias("kind"), F.col(id_col).cast("bigint").alias("id"),
                          F.col("cluster_id").cast("int").alias("cluster_id"),
                          F.col(features_col)[x].alias("x"), F.col(features_col)[y].alias("y"))
    cents = spark.createDataFrame([("centroid", int(i), int(i), float(c[x]), float(c[y])) for i, c in centroids],
                                  "kind string, id bigint, cluster_id int, x double, y double")
    both = pts.unionByName(cents)
    name = F.try_element_at(name_map, F.col("cluster_id")) if name_map is not None else F.lit(None).cast("string")
    return both.select("kind", "id", "cluster_id", name.alias("name"), "x", "y")
