"""Jobs over stored centroid snapshots (``centroid_files``) and the run requests (``fit_runs``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from centrifuge.functions.distances import squared_distance
from centrifuge.session import fresh_output_dir, resolve, run_concurrently
from centrifuge.sources.parts import add_part, read_latest_rows
from centrifuge.sources.snapshots import (
    SNAPSHOT_KEY,
    latest_complete,
    parse_snapshot_text,
    parse_snapshots,
    renumber,
    snapshot_line,
    tuple_line,
)
from centrifuge.sources.tables import table


def run_snapshots(spark: SparkSession, base: str) -> DataFrame:
    """Every stored snapshot row with its completeness flag."""
    return parse_snapshots(table(spark, base, "centroid_files"), table(spark, base, "fit_runs"))


def parse_centroid_snapshots(spark: SparkSession, base: str) -> DataFrame:
    """One row per (run, iteration, cluster id): centroid, dim and the snapshot's completeness."""
    return run_snapshots(spark, base)


def centroid_text_round_trip(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Write every snapshot as tab-separated text (one folder per snapshot) and read all of it back."""
    folder = folder or fresh_output_dir(spark, "snapshot-text")
    snaps = run_snapshots(spark, base)
    lines = snaps.select(*SNAPSHOT_KEY, snapshot_line(F.col("cluster_id"), F.col("centroid")).alias("value"))
    # partitionBy writes one folder per (run_id, iteration) in a single job.
    lines.write.mode("error").partitionBy(*SNAPSHOT_KEY).text(folder)
    read = spark.read.text(folder)
    parsed = parse_snapshot_text(read, SNAPSHOT_KEY)
    return parsed.select(F.col("run_id").cast("bigint"), F.col("iteration").cast("int"), "cluster_id", "centroid")


def centroid_tuple_text(spark: SparkSession, base: str, out_root: str | None = None) -> DataFrame:
    """Each run's latest complete snapshot as ``(id,[c1,...,cd])`` lines, written under the run's out_path."""
    out_root = out_root or fresh_output_dir(spark, "tuple-text")
    latest = latest_complete(run_snapshots(spark, base))
    lines = latest.select("run_id", "cluster_id", tuple_line(F.col("cluster_id"), F.col("centroid")).alias("line"))
    # k lines per run: keep them for the per-run writes below.
    lines = lines.persist()
    runs = table(spark, base, "fit_runs").select("run_id", "out_path")
    targets = lines.select("run_id").distinct().join(runs, "run_id", "inner").collect()
    def write(run_id, target):
        (lines.filter(F.col("run_id") == run_id).orderBy("cluster_id").coalesce(1).select("line")
         .write.mode("error").text(target))

    run_concurrently(lambda r=r: write(r["run_id"], resolve(out_root, r["out_path"])) for r in targets)
    return lines


def latest_complete_snapshot_per_run(spark: SparkSession, base: str) -> DataFrame:
    """Per stored run: k, last iteration written, last complete iteration and whether it was cut off."""
    files = table(spark, base, "centroid_files")
    last = files.groupBy("run_id").agg(F.max("iteration").alias("last_iteration"))
    complete = (run_snapshots(spark, base).filter("complete").groupBy("run_id")
                .agg(F.max("iteration").alias("last_complete")))
    runs = table(spark, base, "fit_runs").select("run_id", "k")
    return (last.join(complete, "run_id", "left").join(runs, "run_id", "left")
            .select("run_id", "k", "last_iteration", "last_complete",
                    (F.col("last_complete").isNull() | (F.col("last_iteration") > F.col("last_complete"))).alias("cut_off")))


def snapshots_to_partitioned_table(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Snapshots as a Parquet table partitioned by run and iteration; snapshots written again count once."""
    folder = folder or fresh_output_dir(spark, "snapshot-table")
    snaps = run_snapshots(spark, base).select("run_id", "iteration", "cluster_id", "centroid", "complete")
    add_part(snaps, folder, SNAPSHOT_KEY)
    schema = "run_id bigint, iteration int, cluster_id int, centroid array<double>, complete boolean"
    return read_latest_rows(spark, folder, schema, SNAPSHOT_KEY).select("run_id", "iteration", "cluster_id", "centroid", "complete")


def _consecutive(spark: SparkSession, base: str):
    snaps = run_snapshots(spark, base)
    prev = snaps.filter("complete").select("run_id", (F.col("iteration") + 1).alias("iteration"), "cluster_id",
                                           F.col("centroid").alias("previous"))
    return snaps, prev


def snapshot_convergence_audit(spark: SparkSession, base: str) -> DataFrame:
    """Total squared movement between consecutive complete snapshots and whether the absolute rule held."""
    snaps, prev = _consecutive(spark, base)
    cur = snaps.filter("complete").select("run_id", "iteration", "cluster_id", "centroid", "dim")
    moved = (cur.join(prev, ["run_id", "iteration", "cluster_id"], "inner")
             .groupBy("run_id", "iteration")
             .agg(F.sum(squared_distance("previous", "centroid")).alias("total_shift"), F.max("dim").alias("_d")))
    runs = table(spark, base, "fit_runs").select("run_id", "k", F.col("dim").alias("_rd"), "tol")
    tol = F.coalesce(F.col("tol"), F.lit(1e-3))
    threshold = tol * tol * F.col("k") * F.coalesce(F.col("_rd"), F.col("_d"))
    return (moved.join(runs, "run_id", "inner")
            .select("run_id", "iteration", "total_shift", threshold.cast("double").alias("threshold"))
            .withColumn("converged", F.col("total_shift") < F.col("threshold")))


def fill_missing_snapshot_clusters(spark: SparkSession, base: str, policy: str = "keep") -> DataFrame:
    """For snapshots after a complete one: each earlier id's centroid, carried over when missing (keep) or absent (drop)."""
    if policy not in ("keep", "drop"):
        raise ValueError("policy must be keep or drop")
    snaps, prev = _consecutive(spark, base)
    present = snaps.select("run_id", "iteration").distinct()
    cur = snaps.select("run_id", "iteration", "cluster_id", "centroid")
    rows = (prev.join(present, ["run_id", "iteration"], "inner")
            .join(cur, ["run_id", "iteration", "cluster_id"], "left")
            .select("run_id", "iteration", "cluster_id",
                    F.coalesce(F.col("centroid"), F.col("previous")).alias("centroid"),
                    F.col("centroid").isNull().alias("carried")))
    return rows if policy == "keep" else rows.filter(~F.col("carried"))


def renumber_snapshot_centroids(spark: SparkSession, base: str) -> DataFrame:
    """Each snapshot's centroids sorted by id and renumbered 0..m-1."""
    return renumber(run_snapshots(spark, base))


def publish_snapshot_centroids(spark: SparkSession, base: str, model_table: str | None = None) -> DataFrame:
    """Upsert each run's latest complete snapshot into a model table keyed by (run_id, cluster_id).

    A run's rows are those of the newest part of the table that names it, so this batch
    replaces exactly its own runs (with the ids they no longer have), leaves every other
    run as it was, and a rerun gives the same table.
    """
    model_table = model_table or fresh_output_dir(spark, "model-table")
    latest = latest_complete(run_snapshots(spark, base))
    runs = table(spark, base, "fit_runs").select("run_id", "submitted_at")
    batch = latest.join(runs, "run_id", "inner").select("run_id", "cluster_id", "iteration", "centroid", "submitted_at")
    add_part(batch, model_table, ("run_id",))
    schema = "run_id bigint, cluster_id int, iteration int, centroid array<double>, submitted_at timestamp"
    return read_latest_rows(spark, model_table, schema, ["run_id"]).select("run_id", "cluster_id", "iteration", "centroid", "submitted_at")
