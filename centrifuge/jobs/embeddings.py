"""Jobs over the shared ``embeddings`` table (64-dimensional float vectors).

Points are the rows whose embedding has exactly 64 non-null finite values,
widened exactly to double and ordered by ``vec_id``.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from centrifuge.functions.distances import squared_distance_to
from centrifuge.operators.aggregates import (
    centroid_shift,
    cluster_means,
    cluster_sums,
    resolve_empty_clusters,
    variance_threshold,
    wcss,
)
from centrifuge.operators.assignment import assign_nearest, distance_table, two_nearest
from centrifuge.operators.relocation import relocate_empty_clusters
from centrifuge.operators.seeding import first_k_seeds
from centrifuge.plans.evaluate import evaluate_sets
from centrifuge.plans.lloyd import FitSpec, fit, fit_many
from centrifuge.sources.tables import EMBEDDING_DIM, embedding_points, table

ID = "vec_id"


def points(spark: SparkSession, base: str) -> DataFrame:
    """Valid embedding points ``(vec_id, features, label)``."""
    return embedding_points(table(spark, base, "embeddings"))


def _fit(spark, base, k=4, max_iter=30, stop="absolute", empty="keep"):
    return fit(points(spark, base), k, max_iter=max_iter, stop=stop, empty=empty, id_col=ID)


def fit_embeddings(spark: SparkSession, base: str, k: int = 4, max_iter: int = 30) -> DataFrame:
    """Four-cluster fit, first-k seeds, absolute rule, cap 30: centroids, sizes, iterations, converged."""
    return _fit(spark, base, k, max_iter).centroids_frame(spark)


def fit_embeddings_variance_rule(spark: SparkSession, base: str, k: int = 4, max_iter: int = 100) -> DataFrame:
    """The same fit under the variance-relative rule (cap 100, empty clusters relocated)."""
    return _fit(spark, base, k, max_iter, stop="variance", empty="relocate").centroids_frame(spark)


def elbow_embeddings(spark: SparkSession, base: str, ks=range(1, 11), max_iter: int = 100) -> DataFrame:
    """Independent first-k fits for every k (absolute rule, cap 100), sharing each pass: k, wcss, iterations, converged."""
    results = fit_many(points(spark, base), [FitSpec(k=k, max_iter=max_iter) for k in ks], id_col=ID)
    rows = [(int(r.spec.k), r.wcss, int(r.iterations), bool(r.converged)) for r in results]
    return spark.createDataFrame(rows, "k int, wcss double, iterations int, converged boolean")


def iteration_history_embeddings(spark: SparkSession, base: str, k: int = 4, max_iter: int = 30) -> DataFrame:
    """Centroids, sizes and movements at every iteration of the four-cluster fit."""
    return _fit(spark, base, k, max_iter).history_frame(spark)


def wcss_by_iteration_embeddings(spark: SparkSession, base: str, k: int = 4, max_iter: int = 30) -> DataFrame:
    """WCSS against each iteration's centroids and the points whose nearest centroid changed."""
    pts = points(spark, base).persist()
    try:
        result = fit(pts, k, max_iter=max_iter, id_col=ID)
        scored = evaluate_sets(pts, [(s.ids, s.centroids) for s in result.history], compare_previous=True)
    finally:
        pts.unpersist()
    rows = [(int(s.iteration), e["wcss"], e["changed"]) for s, e in zip(result.history, scored)]
    return spark.createDataFrame(rows, "iteration int, wcss double, changed bigint")


def stop_rule_comparison_embeddings(spark: SparkSession, base: str, k: int = 4) -> DataFrame:
    """Absolute (cap 30) and variance (cap 100, relocation) fits side by side, and the points they label differently."""
    pts = points(spark, base).persist()
    try:
        absolute, variance = fit_many(pts, [FitSpec(k=k, max_iter=30),
                                            FitSpec(k=k, max_iter=100, stop="variance", empty="relocate")], id_col=ID)
        a = assign_nearest(pts, absolute.centroid_pairs(), cluster_col="_a", distance_col="_da")
        both = assign_nearest(a, variance.centroid_pairs(), cluster_col="_b", distance_col="_db")
        moved = both.filter(F.col("_a") != F.col("_b")).count()
    finally:
        pts.unpersist()
    rows = [("absolute", int(absolute.iterations), bool(absolute.converged), absolute.wcss, int(moved)),
            ("variance", int(variance.iterations), bool(variance.converged), variance.wcss, int(moved))]
    return spark.createDataFrame(rows, "rule string, iterations int, converged boolean, wcss double, moved bigint")


def _duplicated_seed_init(pts: DataFrame, k: int = 4) -> np.ndarray:
    seeds = first_k_seeds(pts, k, ID).orderBy("cluster_id").collect()
    vectors = [list(r["centroid"]) for r in seeds]
    return np.array(vectors + [vectors[0]], dtype=np.float64)


def empty_cluster_policies_embeddings(spark: SparkSession, base: str, max_iter: int = 30) -> DataFrame:
    """A fit whose fifth seed repeats the first, under keep, drop and relocate: clusters left, iterations, wcss."""
    pts = points(spark, base).persist()
    try:
        init = _duplicated_seed_init(pts)
        policies = ["keep", "drop", "relocate"]
        results = fit_many(pts, [FitSpec(k=len(init), max_iter=max_iter, empty=p, init=init) for p in policies],
                           id_col=ID)
    finally:
        pts.unpersist()
    rows = [(p, len(r.ids), int(r.iterations), bool(r.converged), r.wcss) for p, r in zip(policies, results)]
    return spark.createDataFrame(rows, "policy string, clusters int, iterations int, converged boolean, wcss double")


def _seed_pairs(pts: DataFrame, k: int) -> list[tuple[int, list[float]]]:
    return [(int(r["cluster_id"]), list(r["centroid"])) for r in first_k_seeds(pts, k, ID).collect()]


def assign_to_seed_centroids(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """Every point with its nearest of the first k points and the squared distance to it."""
    pts = points(spark, base)
    return assign_nearest(pts, _seed_pairs(pts, k)).select(ID, "cluster_id", "sq_distance")


def point_centroid_distances(spark: SparkSession, base: str, k: int = 4) -> DataFrame:
    """The point-to-seed distance table in squared Euclidean, Euclidean and Manhattan metrics."""
    pts = points(spark, base)
    return distance_table(pts, _seed_pairs(pts, k), ID)


def lloyd_step_embeddings(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """One assign-and-update pass from the seeds: size, new centroid, movement, total and convergence."""
    pts = points(spark, base)
    seeds = _seed_pairs(pts, k)
    old = spark.createDataFrame(seeds, "cluster_id int, centroid array<double>")
    assigned = assign_nearest(pts, seeds)
    new = resolve_empty_clusters(old, cluster_means(assigned, EMBEDDING_DIM), "keep")
    shifts = centroid_shift(old, new)
    threshold = 1e-3 ** 2 * k * EMBEDDING_DIM
    step = new.join(shifts, "cluster_id", "inner")
    # k rows: the window over all of them is a one-task step on a tiny frame.
    total = F.sum("sq_shift").over(Window.partitionBy())
    return step.select("cluster_id", F.col("size").cast("bigint").alias("size"), "centroid", "sq_shift",
                       total.alias("total_shift")).withColumn("converged", F.col("total_shift") < F.lit(threshold))


def cluster_sums_seed_assignment(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """Per-cluster size and element-wise coordinate sum after assignment to the seeds."""
    pts = points(spark, base)
    return cluster_sums(assign_nearest(pts, _seed_pairs(pts, k)), EMBEDDING_DIM)


def wcss_seed_centroids(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """Number of points and WCSS against the seed centroids."""
    pts = points(spark, base)
    return wcss(assign_nearest(pts, _seed_pairs(pts, k)))


def variance_threshold_embeddings(spark: SparkSession, base: str, tol: float = 1e-4) -> DataFrame:
    """Mean population variance of the 64 coordinates and ``tol`` times it."""
    return variance_threshold(points(spark, base), EMBEDDING_DIM, tol)


def relocate_empty_clusters_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """One pass from five seeds (the fifth repeats the first) with the relocation rule applied."""
    pts = points(spark, base)
    seeds = _seed_pairs(pts, 4)
    seeds = seeds + [(4, seeds[0][1])]
    return relocate_empty_clusters(assign_nearest(pts, seeds), seeds, ID)


def cluster_members_embeddings(spark: SparkSession, base: str, cluster_id: int = 2) -> DataFrame:
    """The points of one cluster of the four-cluster fit: vec_id, label, squared distance."""
    pts = points(spark, base)
    result = fit(pts, 4, id_col=ID)
    assigned = assign_nearest(pts, result.centroid_pairs())
    return assigned.filter(F.col("cluster_id") == cluster_id).select(ID, "label", "sq_distance")


def ambiguous_assignments_embeddings(spark: SparkSession, base: str, eps: float = 1e-3) -> DataFrame:
    """Points whose two closest final centroids are within ``eps`` in squared distance."""
    pts = points(spark, base)
    result = fit(pts, 4, id_col=ID)
    ranked = two_nearest(pts, result.centroid_pairs())
    return (ranked.withColumn("gap", F.col("second") - F.col("best")).filter(F.col("gap") < eps)
            .select(ID, "best_id", "second_id", "best", "second", "gap"))


def final_pass_label_changes(spark: SparkSession, base: str) -> DataFrame:
    """Points labelled differently by the last pass's centroids and by the final centroids."""
    pts = points(spark, base)
    result = fit(pts, 4, id_col=ID)
    last, final = result.history[-2], result.history[-1]
    before = assign_nearest(pts, list(zip(last.ids.tolist(), last.centroids.tolist())), cluster_col="last_pass_cluster",
                            distance_col="_d0")
    after = assign_nearest(before, list(zip(final.ids.tolist(), final.centroids.tolist())), cluster_col="final_cluster",
                           distance_col="_d1")
    return after.filter(F.col("last_pass_cluster") != F.col("final_cluster")).select(ID, "last_pass_cluster", "final_cluster")


def approx_distance_quantiles_embeddings(spark: SparkSession, base: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of squared distance per cluster (rank error 1/accuracy)."""
    pts = points(spark, base)
    result = fit(pts, 4, id_col=ID)
    assigned = assign_nearest(pts, result.centroid_pairs())
    q = F.percentile_approx("sq_distance", [0.5, 0.9, 0.99], accuracy)
    return (assigned.groupBy("cluster_id").agg(F.count("*").alias("n"), q.alias("_q"))
            .select("cluster_id", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


def centroid_separation_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """Squared and Euclidean distance between every pair of final centroids a < b."""
    result = fit(points(spark, base), 4, id_col=ID)
    pairs = result.centroid_pairs()
    cents = spark.createDataFrame(pairs, "a int, centroid array<double>")
    others = F.array(*[F.struct(F.lit(i).alias("b"), squared_distance_to(F.col("centroid"), c).alias("sq_distance"))
                       for i, c in pairs])
    return (cents.select("a", F.explode(others).alias("o"))
            .filter(F.col("a") < F.col("o.b"))
            .select("a", "o.b", "o.sq_distance", F.sqrt("o.sq_distance").alias("l2_distance")))


def fit_predict_leading_features_embeddings(spark: SparkSession, base: str, k: int = 4, dim: int = 40) -> DataFrame:
    """Fit on the first ``dim`` features without a cap, then label every point over the same features."""
    pts = points(spark, base)
    result = fit(pts, k, dim=dim, max_iter=None, id_col=ID)
    return assign_nearest(pts, result.centroid_pairs()).select(ID, "cluster_id", "sq_distance")
