"""Jobs over ``point_lines``: labelled comma-separated lines as landed in text files.

A line delivered twice (same ``line_id``) counts once.  Lines blank after
trimming are skipped.  A valid line splits at every comma into exactly five
fields whose first four, trimmed, are finite decimal numbers; the fifth,
untouched, is the label.  Ordering by ``line_id`` is file order.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from centrifuge.operators.assignment import assign_nearest
from centrifuge.operators.seeding import first_k_seeds
from centrifuge.plans.lloyd import FitSpec, fit, fit_many
from centrifuge.session import BackgroundWrites, fresh_output_dir
from centrifuge.sources.landed import (
    classify_labeled,
    distinct_lines,
    infer_positional_types,
    labeled_points,
    labeled_rejects,
    positional_fields,
    read_landed,
    typed_positional_table,
)
from centrifuge.sources.parts import complete_parts, strangers
from centrifuge.sources.snapshots import snapshot_folder, write_centroids_tuples, write_local_centroids_tsv

ID = "line_id"
DIM = 4


def _lines(spark: SparkSession, base: str, columns: list[str] | None = None) -> DataFrame:
    return read_landed(spark, f"{base.rstrip('/')}/point_lines.parquet", columns)


def points(spark: SparkSession, base: str, extra: list[str] | None = None) -> DataFrame:
    """Valid landed points ``(line_id, features, label)``, one per line_id."""
    return labeled_points(_lines(spark, base), extra=extra)


def rejects(spark: SparkSession, base: str) -> DataFrame:
    """Non-blank landed lines that are not points: line_id, file_name, line_no, value, reason."""
    return labeled_rejects(_lines(spark, base))


def quarantine(rejected: DataFrame, folder: str) -> str:
    """Write rejected lines to a new quarantine table (Parquet) and return its folder.

    An existing folder is an error: the job never replaces data it did not write.
    """
    rejected.write.mode("error").parquet(folder)
    return folder


def parse_labeled_lines(spark: SparkSession, base: str, quarantine_dir: str | None = None) -> DataFrame:
    """Valid points of the landed lines; rejected lines go to a quarantine table."""
    quarantine(rejects(spark, base), quarantine_dir or fresh_output_dir(spark, "labeled-line-rejects"))
    return points(spark, base)


def labeled_line_rejects(spark: SparkSession, base: str) -> DataFrame:
    """The quarantine: non-blank invalid lines with the reason (field_count, not_a_number, not_finite)."""
    return rejects(spark, base)


def first_k_seeds_point_lines(spark: SparkSession, base: str, k: int = 12) -> DataFrame:
    """The first k valid points in line_id order, numbered 0..k-1."""
    return first_k_seeds(points(spark, base), k, ID).select("cluster_id", ID, "centroid")


def label_counts_point_lines(spark: SparkSession, base: str) -> DataFrame:
    """Valid points per label exactly as written, with each label's share of all valid points."""
    # One row per label, kept for the total and for the caller's read.
    counts = points(spark, base).groupBy("label").agg(F.count("*").alias("points")).persist()
    # Distinct labels grow with junk in the data, so the total is one
    # aggregate row read back as a literal, not a window over every label.
    total = counts.agg(F.sum("points")).first()[0] or 0
    return counts.withColumn("share", F.col("points") / F.lit(float(total)) if total else F.lit(None).cast("double"))


def repeated_points_point_lines(spark: SparkSession, base: str) -> DataFrame:
    """Feature vectors held by two or more valid points: occurrences and the first line_id."""
    return (points(spark, base).groupBy("features")
            .agg(F.count("*").alias("occurrences"), F.min(ID).alias("first_line_id"))
            .filter(F.col("occurrences") >= 2))


def line_width_profile(spark: SparkSession, base: str) -> DataFrame:
    """Lines and valid lines per field count (blank lines under 0), one line per line_id."""
    parsed = classify_labeled(distinct_lines(_lines(spark, base, [ID, "value"])))
    valid = F.when(~F.col("blank") & F.col("reason").isNull(), 1).otherwise(0)
    return (parsed.groupBy(F.col("n_fields").cast("int").alias("n_fields"))
            .agg(F.count("*").alias("lines"), F.sum(valid).cast("bigint").alias("valid_lines")))


def headerless_table(spark: SparkSession, base: str) -> DataFrame:
    """The landed lines as a headerless positional table ``_c0.._c4`` with inferred types."""
    fields = _positional(spark, base)
    types = {r["name"]: r["type"] for r in infer_positional_types(fields).collect()}
    return typed_positional_table(fields, types)


def _positional(spark, base):
    from centrifuge.functions.numbers import is_blank

    lines = distinct_lines(_lines(spark, base, [ID, "value"])).filter(~is_blank(F.col("value")))
    return positional_fields(lines).drop(ID)


def read_headerless_csv_columns(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Type inferred for each positional column (double or string) and its non-null count.

    The table itself, with these columns and types, is written to the new folder ``out``.
    """
    headerless_table(spark, base).write.parquet(out or fresh_output_dir(spark, "headerless-table"))
    return infer_positional_types(_positional(spark, base))


def late_lines_report(spark: SparkSession, base: str, delay_hours: float = 24.0) -> DataFrame:
    """Lines that arrived more than ``delay`` after the first line of their file, with the lateness in hours."""
    lines = distinct_lines(_lines(spark, base, [ID, "file_name", "loaded_at"]))
    starts = lines.groupBy("file_name").agg(F.min("loaded_at").alias("file_start"))
    hours = (F.unix_micros("loaded_at") - F.unix_micros("file_start")) / F.lit(3_600_000_000.0)
    return (lines.join(starts, "file_name", "inner")
            .withColumn("lateness_hours", hours)
            .filter(F.col("lateness_hours") > F.lit(float(delay_hours)))
            .select(ID, "file_name", "loaded_at", "lateness_hours"))


# --- the capped program and the per-iteration program ----------------------------------------


def text_fit(spark: SparkSession, base: str, k: int = 4, max_iter: int | None = 30):
    """Fit of the landed points (first-k seeds, absolute rule) and the points used."""
    pts = points(spark, base)
    return fit(pts, k, max_iter=max_iter, id_col=ID), pts


def _quarantine_and_fit(spark: SparkSession, base: str, folder: str, spec: FitSpec, on_snapshot=None):
    """Write the rejected lines and fit the valid ones; the landed lines are read and parsed once for both."""
    parsed = classify_labeled(distinct_lines(_lines(spark, base, [ID, "file_name", "line_no", "value"]))).select(
        ID, "features", "reason", F.when(F.col("reason").isNotNull(), F.struct("file_name", "line_no", "value")).alias("line"))
    parsed = parsed.persist()
    try:
        quarantine(parsed.filter(F.col("reason").isNotNull()).select(ID, "line.*", "reason"), folder)
        return fit_many(parsed.filter(F.col("features").isNotNull()), [spec], id_col=ID, on_snapshot=on_snapshot)[0]
    finally:
        parsed.unpersist()


def text_fit_tuple_output(spark: SparkSession, base: str, k: int = 4, max_iter: int = 30,
                          out_dir: str | None = None) -> DataFrame:
    """The capped program end to end: quarantine rejects, fit, write ``(id,[c1,...])`` text when converged.

    Each run adds a part to ``centroids`` and ``quarantine`` in ``out_dir``; ``latest_tuple_text`` reads the
    newest, so a run replaces what the one before it wrote.  A folder that holds anything else is an error.
    """
    out_dir = out_dir or fresh_output_dir(spark, "text-fit")
    others = strangers(spark, out_dir, ("centroids", "quarantine"))
    if others:
        raise ValueError(f"the output folder holds files of others: {others[0]}")
    part = f"part={time.time_ns()}"
    result = _quarantine_and_fit(spark, base, f"{out_dir}/quarantine/{part}", FitSpec(k=k, max_iter=max_iter))
    frame = result.centroids_frame(spark)
    if result.converged:
        write_centroids_tuples(frame, f"{out_dir}/centroids/{part}", mode="error")
    return frame


def latest_tuple_text(spark: SparkSession, out_dir: str) -> DataFrame:
    """The centroid lines that the last converged run of :func:`text_fit_tuple_output` wrote to ``out_dir``."""
    return spark.read.text(complete_parts(spark, f"{out_dir}/centroids")[-1])


def snapshot_fit_history(spark: SparkSession, base: str, k: int = 4, out: str | None = None) -> DataFrame:
    """The per-iteration program: no cap, each iteration written to ``<out>_m_<i>`` as it is produced."""
    root = fresh_output_dir(spark, "snapshot-fit")
    out = out or root + "/model"

    with BackgroundWrites() as writes:
        def write(_, snap):
            pairs = list(zip(snap.ids.tolist(), snap.centroids.tolist()))

            def task():
                write_local_centroids_tsv(spark, pairs, snapshot_folder(out, snap.iteration))

            if snap.iteration == 0:
                task()  # the seeds are on disk before the first pass starts
            else:
                writes.submit(task)

        result = _quarantine_and_fit(spark, base, root + "/quarantine", FitSpec(k=k, max_iter=None), on_snapshot=write)
    return result.history_frame(spark)


def _assigned(spark, base, k=4):
    result, pts = text_fit(spark, base, k)
    return assign_nearest(pts, result.centroid_pairs()), result


def cluster_profile_point_lines(spark: SparkSession, base: str) -> DataFrame:
    """Per cluster of the landed-line fit: size, element-wise mean/min/max and distance spread."""
    assigned, _ = _assigned(spark, base)
    aggs = []
    for j in range(DIM):
        x = F.col("features")[j]
        aggs += [F.avg(x).alias(f"_mean{j}"), F.min(x).alias(f"_min{j}"), F.max(x).alias(f"_max{j}")]
    agg = assigned.groupBy("cluster_id").agg(
        F.count("*").alias("size"), *aggs,
        F.avg("sq_distance").alias("mean_sq_distance"), F.max("sq_distance").alias("max_sq_distance"))
    return agg.select(
        "cluster_id", "size",
        F.array(*[F.col(f"_mean{j}") for j in range(DIM)]).alias("mean"),
        F.array(*[F.col(f"_min{j}") for j in range(DIM)]).alias("min"),
        F.array(*[F.col(f"_max{j}") for j in range(DIM)]).alias("max"),
        "mean_sq_distance", "max_sq_distance", F.sqrt("mean_sq_distance").alias("rms_distance"))


def farthest_points_per_cluster(spark: SparkSession, base: str, n: int = 5) -> DataFrame:
    """The n points farthest from their centroid in each cluster (ties: smaller line_id)."""
    assigned, _ = _assigned(spark, base)
    # row_number with a rank filter is planned with a per-task group limit before
    # the shuffle, so a large cluster sends at most n rows per task.
    rank = F.row_number().over(Window.partitionBy("cluster_id").orderBy(F.desc("sq_distance"), F.asc(ID)))
    return (assigned.withColumn("rank", rank).filter(F.col("rank") <= n)
            .select("cluster_id", F.col("rank").cast("int"), ID, "sq_distance", "label"))


def distance_outliers_point_lines(spark: SparkSession, base: str, factor: float = 3.0) -> DataFrame:
    """Points whose squared distance exceeds factor^2 times their cluster's mean squared distance."""
    assigned, _ = _assigned(spark, base)
    means = assigned.groupBy("cluster_id").agg(F.avg("sq_distance").alias("_mean"))
    # One row per cluster: a broadcast of k rows, whatever the number of points.
    joined = assigned.join(F.broadcast(means), "cluster_id", "inner")
    return (joined.filter(F.col("sq_distance") > F.lit(factor * factor) * F.col("_mean"))
            .select(ID, "cluster_id", "sq_distance", (F.col("sq_distance") / F.col("_mean")).alias("ratio")))


def approx_distinct_labels_per_cluster(spark: SparkSession, base: str, rsd: float = 0.01) -> DataFrame:
    """Exact size and HyperLogLog++ estimate of distinct labels per cluster (relative error ``rsd``)."""
    assigned, _ = _assigned(spark, base)
    return assigned.groupBy("cluster_id").agg(F.count("*").alias("size"),
                                              F.approx_count_distinct("label", rsd).alias("distinct_labels"))


def incremental_refit_new_lines(spark: SparkSession, base: str, cutoff: str = "2026-06-01T00:00:00Z",
                                k: int = 4, max_iter: int = 30) -> DataFrame:
    """Fit on lines loaded before ``cutoff``, then continue from those centroids on all lines."""
    pts = points(spark, base, extra=["loaded_at"])
    early = pts.filter(F.col("loaded_at") < F.to_timestamp(F.lit(cutoff)))
    first = fit(early, k, max_iter=max_iter, id_col=ID)
    second = fit_many(pts, [FitSpec(k=k, max_iter=max_iter, init=first.centroids, init_ids=list(first.ids))],
                      id_col=ID)[0]
    return second.centroids_frame(spark)
