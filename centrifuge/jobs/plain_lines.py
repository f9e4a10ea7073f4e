"""Jobs over ``plain_lines``: unlabelled space-separated points (``x y z``).

Lines are split at every single space, as the original program intends: a
tab is not a separator and two spaces in a row make an empty token.  A valid
line has exactly three finite decimal numbers.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from centrifuge.jobs.snapshot_jobs import run_snapshots
from centrifuge.operators.assignment import assign_nearest
from centrifuge.operators.features import preview
from centrifuge.plans.lloyd import fit_from_centroids
from centrifuge.session import fresh_output_dir
from centrifuge.sources.landed import unlabeled_invalid_count, unlabeled_points
from centrifuge.sources.snapshots import latest_complete
from centrifuge.sources.tables import table

ID = "line_id"
log = logging.getLogger(__name__)


def _lines(spark: SparkSession, base: str) -> DataFrame:
    return table(spark, base, "plain_lines").select(ID, "value")


def points(spark: SparkSession, base: str) -> DataFrame:
    """Valid unlabelled points ``(line_id, features)``."""
    return unlabeled_points(_lines(spark, base))


def parse_unlabeled_lines(spark: SparkSession, base: str, report: dict | None = None) -> DataFrame:
    """Valid points; the number of invalid non-blank lines is logged and stored in ``report``."""
    invalid = unlabeled_invalid_count(_lines(spark, base))
    log.info("plain lines: %d invalid non-blank lines", invalid)
    if report is not None:
        report["invalid_lines"] = invalid
    return points(spark, base)


def plain_lines_preview(spark: SparkSession, base: str, n: int = 5) -> DataFrame:
    """The n valid points with the smallest line_id, the parsed points persisted for reuse."""
    pts = points(spark, base).persist()
    return preview(pts, n, ID)


def _run(spark: SparkSession, base: str, k: int = 10, dim: int = 3):
    runs = table(spark, base, "fit_runs")
    chosen = (runs.filter((F.col("input_table") == "plain_lines") & (F.col("k") == k) & (F.col("dim") == dim))
              .orderBy("run_id").select("run_id").first())
    if chosen is None:
        raise ValueError(f"no plain_lines run with k={k} and dim={dim}")
    return chosen["run_id"]


def _snapshot_centroids(spark, base, run_id, iteration=None):
    snaps = run_snapshots(spark, base).filter(F.col("run_id") == run_id)
    rows = (latest_complete(snaps) if iteration is None else snaps.filter(F.col("iteration") == iteration)).collect()
    return sorted((int(r["cluster_id"]), list(r["centroid"])) for r in rows)


def assign_plain_lines_to_snapshot(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Label every point with its nearest centroid of the run's latest complete snapshot;
    the labels are also written partitioned by cluster_id."""
    cents = _snapshot_centroids(spark, base, _run(spark, base))
    labels = assign_nearest(points(spark, base), cents).select(ID, "cluster_id", "sq_distance")
    labels.write.mode("error").partitionBy("cluster_id").parquet(out_dir or fresh_output_dir(spark, "plain-labels"))
    return labels


def fit_plain_lines_from_snapshot_seeds(spark: SparkSession, base: str, max_iter: int = 30) -> DataFrame:
    """Fit starting from the run's iteration-0 snapshot instead of first-k seeds."""
    seeds = _snapshot_centroids(spark, base, _run(spark, base), iteration=0)
    if not seeds:
        raise ValueError("the run has no iteration-0 snapshot")
    result = fit_from_centroids(points(spark, base), [c for _, c in seeds], init_ids=[i for i, _ in seeds],
                                max_iter=max_iter, id_col=ID)
    return result.centroids_frame(spark)
