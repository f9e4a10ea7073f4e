"""Streaming jobs over ``point_lines`` as a landing area, run until the available files are consumed.

The model is the highest complete snapshot of the latest submitted ``point_lines``
run with k = 4 and dim = 4.  Every call uses a new folder for output and
checkpoints; pass the ``root`` of an earlier call to go on with its stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from centrifuge.jobs.snapshot_jobs import latest_complete, run_snapshots
from centrifuge.session import fresh_output_dir
from centrifuge.sources.parts import read_batches
from centrifuge.sources.tables import table
from centrifuge.streaming import scoring


def landing_source(base: str) -> str:
    """The landed-lines table as a stream source (a glob naming its Parquet data)."""
    return f"{base.rstrip('/')}/point_lines[.]parquet"


def stream_model_choice(spark: SparkSession, base: str, k: int = 4, dim: int = 4) -> DataFrame:
    """The stored model that the streams score with: ``run_id, iteration, cluster_id, centroid``.

    It is the highest complete snapshot of the candidate run submitted last (the highest run_id on a tie).
    """
    runs = table(spark, base, "fit_runs").filter((F.col("input_table") == "point_lines") & (F.col("k") == k) & (F.col("dim") == dim))
    stored = latest_complete(run_snapshots(spark, base)).join(runs.select("run_id", "submitted_at"), "run_id")
    chosen = stored.select("run_id", "submitted_at").orderBy(F.desc("submitted_at"), F.desc("run_id")).limit(1).select("run_id")
    return stored.join(F.broadcast(chosen), "run_id", "left_semi").select("run_id", "iteration", "cluster_id", "centroid")


def published_model(spark: SparkSession, base: str, k: int = 4, dim: int = 4) -> list[tuple[int, list[float]]]:
    """The centroids of ``stream_model_choice``, sorted by id."""
    rows = stream_model_choice(spark, base, k, dim).collect()
    if not rows:
        raise ValueError(f"no complete snapshot of a point_lines run with k={k} and dim={dim}")
    return sorted((int(r["cluster_id"]), list(r["centroid"])) for r in rows)


def _folders(spark, name, root):
    root = root or fresh_output_dir(spark, name)
    return root, f"{root}/checkpoint"


def stream_assign_point_lines(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Score each distinct valid line against the published model as it lands; rejects are quarantined."""
    scoring.use_rocksdb_state(spark)
    root, ckpt = _folders(spark, "stream-assign", root)
    q = scoring.start_scoring(spark, landing_source(base), published_model(spark, base), root + "/scored", ckpt,
                              quarantine_dir=root + "/quarantine")
    q.awaitTermination()
    return read_batches(spark, root + "/scored", scoring.SCORED_SCHEMA).select("line_id", "cluster_id", "sq_distance", "loaded_at")


def stream_daily_cluster_counts(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Running points and summed squared distance per UTC load day and cluster."""
    scoring.use_rocksdb_state(spark)
    root, ckpt = _folders(spark, "stream-daily", root)
    q = scoring.start_daily_counts(spark, landing_source(base), published_model(spark, base), root + "/counts", ckpt)
    q.awaitTermination()
    return scoring.latest_version(spark, root + "/counts", scoring.DAILY_SCHEMA).select("load_day", "cluster_id", "points", "sum_sq_distance")


def stream_rejects_by_file(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Per landed file: distinct lines, blank, rejected and valid."""
    scoring.use_rocksdb_state(spark)
    root, ckpt = _folders(spark, "stream-rejects", root)
    q = scoring.start_rejects_by_file(spark, landing_source(base), root + "/counts", ckpt)
    q.awaitTermination()
    return scoring.latest_version(spark, root + "/counts", scoring.FILES_SCHEMA).select("file_name", "lines", "blank", "rejected", "valid")


def online_centroid_updates(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Every model version of the online update: centroids after each micro-batch of landed points."""
    scoring.use_rocksdb_state(spark)
    root, ckpt = _folders(spark, "stream-online", root)
    q = scoring.start_online_updates(spark, landing_source(base), published_model(spark, base), root + "/model", ckpt)
    q.awaitTermination()
    return read_batches(spark, root + "/model", scoring.MODEL_SCHEMA).select("batch_id", "cluster_id", "centroid", "points_seen")
