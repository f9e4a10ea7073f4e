"""Jobs over ``vector_points``: typed 16-feature points."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from centrifuge.operators.assignment import assign_nearest
from centrifuge.operators.codebooks import encode, fit_codebooks
from centrifuge.plans.lloyd import FitSpec, fit, fit_many
from centrifuge.session import fresh_output_dir
from centrifuge.sources.tables import VECTOR_DIM, leading_dimensions, table, valid_vector_points as _valid, vector_point_rejects

ID = "point_id"


def points(spark: SparkSession, base: str) -> DataFrame:
    return _valid(table(spark, base, "vector_points"))


def _quarantine(spark: SparkSession, base: str, folder: str | None) -> None:
    vector_point_rejects(table(spark, base, "vector_points")).write.mode("error").parquet(
        folder or fresh_output_dir(spark, "vector-point-rejects"))


def valid_vector_points(spark: SparkSession, base: str, quarantine_dir: str | None = None) -> DataFrame:
    """Points with exactly sixteen finite features; invalid ones are quarantined with a reason."""
    _quarantine(spark, base, quarantine_dir)
    return points(spark, base)


def leading_dimensions_vector_points(spark: SparkSession, base: str, dim: int = 8) -> DataFrame:
    """Valid points cut to their first ``dim`` features."""
    return leading_dimensions(points(spark, base), dim, VECTOR_DIM).select(ID, "features")


def fit_vector_points(spark: SparkSession, base: str, k: int = 10, max_iter: int = 30,
                      quarantine_dir: str | None = None) -> DataFrame:
    """Ten-cluster fit of the valid points, with the total WCSS on every row."""
    _quarantine(spark, base, quarantine_dir)
    result = fit(points(spark, base), k, max_iter=max_iter, id_col=ID)
    return result.centroids_frame(spark).withColumn("wcss", F.lit(result.wcss))


def elbow_vector_points(spark: SparkSession, base: str, ks=range(1, 11), max_iter: int = 30) -> DataFrame:
    """Independent first-k fits for k = 1..10, sharing each pass over the points."""
    results = fit_many(points(spark, base), [FitSpec(k=k, max_iter=max_iter) for k in ks], id_col=ID)
    rows = [(int(r.spec.k), r.wcss, int(r.iterations), bool(r.converged)) for r in results]
    return spark.createDataFrame(rows, "k int, wcss double, iterations int, converged boolean")


def cluster_label_contingency_vector_points(spark: SparkSession, base: str) -> DataFrame:
    """Points per (cluster, label) of the ten-cluster fit; a null label is its own value."""
    pts = points(spark, base)
    result = fit(pts, 10, id_col=ID)
    return assign_nearest(pts, result.centroid_pairs()).groupBy("cluster_id", "label").agg(F.count("*").alias("points"))


def compress_vector_points(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Every point as four codes of 0..15, one per block of four features, with the squared error of that.

    The codebooks (``block``, ``code``, ``centroid``) are written to the new folder ``out``.
    """
    pts = points(spark, base)
    codebooks = fit_codebooks(pts, ID, blocks=4, width=VECTOR_DIM // 4)
    entries = [(b, code, centroid) for b, book in enumerate(codebooks) for code, centroid in book.centroid_pairs()]
    (spark.createDataFrame(entries, "block int, code int, centroid array<double>").coalesce(1)
     .write.parquet(out or fresh_output_dir(spark, "vector-codebooks")))
    return encode(pts, ID, codebooks)
