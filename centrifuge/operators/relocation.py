"""The empty-cluster relocation rule as one DataFrame pass."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def relocate_empty_clusters(assigned: DataFrame, old: list[tuple[int, list[float]]], id_col: str,
                            features_col: str = "features") -> DataFrame:
    """Refill clusters that received no points with the points farthest from their centroid.

    ``assigned`` carries ``cluster_id`` and ``sq_distance`` against ``old``.
    The m points farthest from their assigned centroid (ties: lower id first)
    become, farthest first, the only members of the m empty ids in ascending
    order and leave their former clusters.  Returns one row per old id:
    ``cluster_id, size, centroid`` (mean of members; an id left without
    members keeps its old centroid) and ``relocated``.
    """
    spark = assigned.sparkSession
    sizes = {r["cluster_id"]: r["size"] for r in assigned.groupBy("cluster_id").agg(F.count("*").alias("size")).collect()}
    empty = sorted(i for i, _ in old if sizes.get(i, 0) == 0)
    moves = []
    if empty:
        far = (assigned.orderBy(F.desc("sq_distance"), F.asc(id_col)).limit(len(empty))
               .select(id_col).collect())
        moves = [(r[id_col], target) for r, target in zip(far, empty)]
    move_map = F.create_map(*[v for pid, t in moves for v in (F.lit(pid), F.lit(int(t)))]) if moves else None
    new_id = F.coalesce(F.try_element_at(move_map, F.col(id_col)), F.col("cluster_id")) if move_map is not None else F.col("cluster_id")
    dim = len(old[0][1])
    moved = assigned.withColumn("cluster_id", new_id)
    sums = [F.sum(F.col(features_col)[j]).alias(f"_s{j}") for j in range(dim)]
    agg = moved.groupBy("cluster_id").agg(F.count("*").alias("size"), *sums).select(
        "cluster_id", "size", F.array(*[F.col(f"_s{j}") / F.col("size") for j in range(dim)]).alias("_mean"))
    olds = spark.createDataFrame([(int(i), [float(v) for v in c]) for i, c in old], "cluster_id int, _old array<double>")
    targets = [int(t) for _, t in moves]
    return (olds.join(agg, "cluster_id", "left")
            .select("cluster_id", F.coalesce(F.col("size"), F.lit(0)).cast("bigint").alias("size"),
                    F.coalesce(F.col("_mean"), F.col("_old")).alias("centroid"),
                    F.col("cluster_id").isin(targets).alias("relocated") if targets else F.lit(False).alias("relocated")))
