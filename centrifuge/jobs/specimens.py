"""Jobs over ``specimens``: the wide measurement table of the notebook workflow.

Points are one per distinct specimen_id (rows loaded twice count once), with
no null among the chosen measures, ordered by specimen_id.  The notebook's
fits use the variance-relative stopping rule, relocation of empty clusters
and a cap of 100 iterations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from centrifuge.functions.numbers import trim_ws
from centrifuge.operators.assignment import assign_nearest, nearest_struct
from centrifuge.operators.features import scatter_table
from centrifuge.operators.silhouette import cluster_moments, silhouette
from centrifuge.plans.group_fits import fit_groups
from centrifuge.plans.lloyd import FitSpec, fit, fit_many
from centrifuge.session import fresh_output_dir
from centrifuge.sources.tables import SPECIMEN_MEASURES, specimen_vectors, table

ID = "specimen_id"
NOTEBOOK = {"max_iter": 100, "stop": "variance", "empty": "relocate"}


def points(spark: SparkSession, base: str, cols: list[str] | None = None) -> DataFrame:
    return specimen_vectors(table(spark, base, "specimens"), cols)


def specimen_feature_vectors(spark: SparkSession, base: str, cols: list[str] | None = None) -> DataFrame:
    """``(specimen_id, features, label)`` from the chosen measure columns, species as label."""
    return points(spark, base, cols).select(ID, "features", "label")


def elbow_sweep_specimens(spark: SparkSession, base: str, ks=range(1, 11)) -> DataFrame:
    """The notebook's elbow curve: independent fits for k = 1..10 sharing each pass."""
    results = fit_many(points(spark, base), [FitSpec(k=k, **NOTEBOOK) for k in ks], id_col=ID)
    rows = [(int(r.spec.k), r.wcss, int(r.iterations), bool(r.converged)) for r in results]
    return spark.createDataFrame(rows, "k int, wcss double, iterations int, converged boolean")


def choose_k_specimens(spark: SparkSession, base: str, ks=range(2, 11), out: str | None = None) -> DataFrame:
    """The mean silhouette of the fit for each k; the highest (the smallest k on ties) is chosen.

    Each specimen's cluster under the chosen k is written to the new folder ``out``.
    """
    pts = points(spark, base).select(ID, "features").persist()
    try:
        results = fit_many(pts, [FitSpec(k=k, **NOTEBOOK) for k in ks], id_col=ID)
        names = [f"k{k}" for k in ks]
        labelled = pts.select("*", *(nearest_struct(F.col("features"), r.centroid_pairs())["cluster_id"].alias(name)
                                     for name, r in zip(names, results))).persist()
        try:
            moments = cluster_moments(labelled, names, len(SPECIMEN_MEASURES))
            means = labelled.agg(*(F.avg(silhouette(F.col("features"), F.col(name), moments[name])).alias(name) for name in names)).first()
            best = max(ks, key=lambda k: (means[f"k{k}"], -k))
            labelled.select(ID, F.col(f"k{best}").alias("cluster_id")).write.parquet(out or fresh_output_dir(spark, "specimen-clusters"))
        finally:
            labelled.unpersist()
    finally:
        pts.unpersist()
    rows = [(k, len(moments[f"k{k}"]), means[f"k{k}"], k == best) for k in ks]
    return spark.createDataFrame(rows, "k int, clusters int, silhouette double, chosen boolean")


def notebook_fit(spark: SparkSession, base: str, k: int = 4):
    pts = points(spark, base)
    result = fit(pts, k, id_col=ID, **NOTEBOOK)
    return result, assign_nearest(pts, result.centroid_pairs())


def fit_predict_specimens(spark: SparkSession, base: str, k: int = 4) -> DataFrame:
    """The notebook's final fit: every specimen with its cluster and squared distance."""
    _, labelled = notebook_fit(spark, base, k)
    return labelled.select(ID, "cluster_id", "sq_distance")


def specimen_scatter_data(spark: SparkSession, base: str, x: int = 0, y: int = 1,
                          names: dict[int, str] | None = None) -> DataFrame:
    """Points and final centroids on two measures, with a display name per cluster."""
    result, labelled = notebook_fit(spark, base)
    return scatter_table(labelled, result.centroid_pairs(), ID, x, y, names)


def specimen_centroid_report(spark: SparkSession, base: str) -> DataFrame:
    """Initial and final centroid of each cluster of the four-cluster fit, side by side."""
    result = fit(points(spark, base), 4, id_col=ID, **NOTEBOOK)
    seeds = result.seeds
    final = dict(result.centroid_pairs())
    rows = [(int(i), [float(v) for v in c], final.get(int(i))) for i, c in zip(seeds.ids, seeds.centroids)]
    return spark.createDataFrame(rows, "cluster_id int, initial array<double>, final array<double>")


def _species(c):
    return F.lower(trim_ws(c))


def cluster_species_contingency(spark: SparkSession, base: str) -> DataFrame:
    """Specimens per (cluster, normalised species); null species is its own value."""
    _, labelled = notebook_fit(spark, base)
    return (labelled.groupBy("cluster_id", _species(F.col("label")).alias("species"))
            .agg(F.count("*").alias("specimens")))


def majority(contingency: DataFrame, key: str, value: str, count: str) -> DataFrame:
    """Per ``key``: the ``value`` with the largest ``count`` (ties: smallest value), its count and the total."""
    rank = F.row_number().over(Window.partitionBy(key).orderBy(F.desc(count), F.asc(value)))
    totals = contingency.groupBy(key).agg(F.sum(count).alias("members"))
    best = contingency.withColumn("_r", rank).filter("_r = 1").select(key, value, F.col(count).alias("majority_count"))
    return best.join(totals, key, "inner")


def cluster_purity_specimens(spark: SparkSession, base: str) -> DataFrame:
    """Each cluster's majority species, its member count and the share carrying it, plus overall purity."""
    table_ = cluster_species_contingency(spark, base).filter(F.col("species").isNotNull())
    best = majority(table_, "cluster_id", "species", "specimens")
    # One row per cluster: the overall figure is a window over k rows.
    everything = Window.partitionBy()
    return best.select(
        "cluster_id", F.col("species").alias("majority_species"), F.col("members").cast("bigint"),
        (F.col("majority_count") / F.col("members")).alias("purity"),
        (F.sum("majority_count").over(everything) / F.sum("members").over(everything)).alias("overall_purity"))


def species_by_cluster_holdout(spark: SparkSession, base: str, cutoff: str = "2026-07-01T00:00:00Z",
                               k: int = 4) -> DataFrame:
    """Fit on specimens measured before ``cutoff``, name clusters by majority species, predict the rest."""
    pts = points(spark, base).withColumn("species", _species(F.col("label")))
    before = F.col("measured_at") < F.to_timestamp(F.lit(cutoff))
    train, test = pts.filter(before), pts.filter(~before)
    result = fit(train, k, id_col=ID, **NOTEBOOK)
    cents = result.centroid_pairs()
    votes = (assign_nearest(train, cents).filter(F.col("species").isNotNull())
             .groupBy("cluster_id", "species").agg(F.count("*").alias("n")))
    names = majority(votes, "cluster_id", "species", "n").select("cluster_id", F.col("species").alias("predicted_species"))
    scored = assign_nearest(test, cents).join(F.broadcast(names), "cluster_id", "left")
    return scored.select(ID, "cluster_id", "predicted_species", F.col("species").alias("actual_species"),
                         F.when(F.col("species").isNull(), F.lit(None).cast("boolean"))
                         .otherwise(F.coalesce(F.col("predicted_species") == F.col("species"), F.lit(False)))
                         .alias("correct"))


def holdout_accuracy_by_species(spark: SparkSession, base: str) -> DataFrame:
    """Per actual species among held-out specimens: test points, correct predictions, accuracy."""
    scored = species_by_cluster_holdout(spark, base).filter(F.col("actual_species").isNotNull())
    return (scored.groupBy("actual_species")
            .agg(F.count("*").alias("test_points"), F.sum(F.col("correct").cast("int")).cast("bigint").alias("correct_points"))
            .withColumn("accuracy", F.col("correct_points") / F.col("test_points")))


def fit_per_site_specimens(spark: SparkSession, base: str, k: int = 3, max_iter: int = 30) -> DataFrame:
    """A separate three-cluster fit for every site with at least ``k`` specimens."""
    models = fit_groups(points(spark, base), FitSpec(k=k, max_iter=max_iter), group_col="site", id_col=ID)
    return models.select("*", F.inline("clusters")).select("site", "cluster_id", "centroid", "size", "iterations", "converged")
