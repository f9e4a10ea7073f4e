"""Jobs over ``dataset_lines``: labelled comma-separated lines of several datasets whose widths nobody states."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from centrifuge.functions.numbers import field_problem, is_blank, trim_ws
from centrifuge.jobs.specimens import NOTEBOOK
from centrifuge.plans.group_fits import assign_to_models, fit_groups
from centrifuge.plans.lloyd import FitSpec
from centrifuge.session import fresh_output_dir
from centrifuge.sources.landed import distinct_lines
from centrifuge.sources.tables import table


def usual_widths(lines: DataFrame) -> DataFrame:
    """Each dataset's most frequent number of features, the smaller one on ties: ``(dataset, width)``."""
    counts = lines.where("n_features >= 1").groupBy("dataset", "n_features").count()
    return counts.groupBy("dataset").agg(F.max_by("n_features", F.struct("count", -F.col("n_features"))).alias("width"))


def classified_lines(lines: DataFrame) -> DataFrame:
    """``(line_id, dataset, width, label, features, reason)`` of every distinct line that is not blank.

    The last field is the label.  ``reason`` is null for valid points; otherwise it is
    ``field_count`` or the problem of the first bad field, and ``features`` is null.
    """
    fields = F.split("value", ",", -1)
    split = (distinct_lines(lines.select("line_id", "dataset", "value")).where(~is_blank(F.col("value")))
             .select("line_id", "dataset", fields.alias("fields"), (F.size(fields) - 1).alias("n_features")))
    texts = F.transform(F.slice("fields", 1, F.col("n_features")), trim_ws)
    problems = F.filter(F.transform("texts", field_problem), lambda p: p.isNotNull())
    reason = F.when(F.col("n_features") == F.col("width"), F.get("problems", F.lit(0))).otherwise("field_count")
    judged = (split.join(usual_widths(split), "dataset", "left").withColumn("texts", texts).withColumn("problems", problems)
              .withColumn("reason", F.when(F.col("width").isNull(), "field_count").otherwise(reason)))
    return judged.select("line_id", "dataset", "width", F.element_at("fields", -1).alias("label"),
                         F.when(F.col("reason").isNull(), F.transform("texts", lambda t: t.try_cast("double"))).alias("features"),
                         "reason")


def dataset_models(lines: DataFrame, folder: str, k: int) -> DataFrame:
    """A fit with relocation of empty clusters for every dataset with at least ``k`` valid points, kept in the new ``folder``."""
    valid = lines.where("reason is null").select("line_id", "dataset", "features")
    fit_groups(valid, FitSpec(k=k, **NOTEBOOK), group_col="dataset", id_col="line_id").write.parquet(folder)
    return lines.sparkSession.read.parquet(folder)


def fit_text_datasets(spark: SparkSession, base: str, k: int = 4, out: str | None = None) -> DataFrame:
    """Cluster every dataset on its own and report its final clusters.

    Datasets with fewer than ``k`` valid points are not fitted.  The new folder ``out`` receives
    ``rejects`` (``line_id``, ``reason``), ``models`` and ``labels`` (``line_id``, ``label``, ``cluster_id``; null
    where nothing was fitted).
    """
    out = out or fresh_output_dir(spark, "text-datasets")
    lines = classified_lines(table(spark, base, "dataset_lines")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        lines.where("reason is not null").select("line_id", "reason").write.parquet(f"{out}/rejects")
        lines.groupBy("dataset", "width").agg(F.count("reason").alias("rejected")).write.parquet(f"{out}/profile")
        models = dataset_models(lines, f"{out}/models", k)
        labelled = assign_to_models(lines.where("reason is null"), models, "dataset")
        labelled.select("line_id", "label", "cluster_id").write.parquet(f"{out}/labels")
    finally:
        lines.unpersist()
    clusters = models.join(spark.read.parquet(f"{out}/profile"), "dataset").select("*", F.inline("clusters"))
    return clusters.select("dataset", "cluster_id", "width", "centroid", "size", "rejected", "iterations", "converged")


def cluster_names(lines: DataFrame, models: DataFrame) -> DataFrame:
    """``models`` with ``names``, a map from cluster to the most frequent label of its points.

    Labels are trimmed and empty ones do not count; on ties the first in code-point order wins.
    """
    label = trim_ws(F.col("label"))
    votes = (assign_to_models(lines.where("reason is null").select("dataset", "features", label.alias("name")), models, "dataset")
             .where("cluster_id is not null and name != ''").groupBy("dataset", "cluster_id", "name").count())
    best = votes.groupBy("dataset", "cluster_id").agg(F.min(F.struct(-F.col("count"), "name")).alias("best"))
    names = best.groupBy("dataset").agg(F.map_from_entries(F.collect_list(F.struct("cluster_id", "best.name"))).alias("names"))
    return models.join(names, "dataset", "left")


def label_unlabeled_lines(spark: SparkSession, base: str, k: int = 4, out: str | None = None) -> DataFrame:
    """Name unlabelled points after the nearest cluster of their dataset's labelled points.

    Returns the valid lines with their cluster, the distance to it and its name.  The new folder
    ``out`` receives ``models`` and ``rejects``: ``line_id`` and why a line is not valid (``no_model`` for
    datasets without a fit, ``field_count``, or the first bad field's problem).
    """
    out = out or fresh_output_dir(spark, "unlabeled-lines")
    lines = classified_lines(table(spark, base, "dataset_lines")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        cluster_names(lines, dataset_models(lines, f"{out}/fits", k)).write.parquet(f"{out}/models")
    finally:
        lines.unpersist()
    texts = F.transform(F.split("value", " ", -1), trim_ws)
    plain = distinct_lines(table(spark, base, "unlabeled_lines").select("line_id", "dataset", "value")).where(~is_blank(F.col("value")))
    parsed = plain.select("line_id", "dataset", texts.alias("texts")).select(
        "line_id", "dataset", F.transform("texts", lambda t: t.try_cast("double")).alias("features"),
        F.filter(F.transform("texts", field_problem), lambda p: p.isNotNull()).alias("problems"))
    placed = assign_to_models(parsed, spark.read.parquet(f"{out}/models"), "dataset")
    width = F.size(F.get("clusters", F.lit(0))["centroid"])
    reason = (F.when(F.col("clusters").isNull(), "no_model").when(F.size("features") != width, "field_count")
              .otherwise(F.get("problems", F.lit(0))))
    placed.select("line_id", "dataset", "cluster_id", "sq_distance", F.element_at("names", F.col("cluster_id")).alias("label"),
                  reason.alias("reason")).write.parquet(f"{out}/lines")
    placed = spark.read.parquet(f"{out}/lines")
    placed.where("reason is not null").select("line_id", "reason").write.parquet(f"{out}/rejects")
    return placed.where("reason is null").drop("reason")
