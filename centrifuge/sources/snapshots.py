"""Centroid snapshot files: ``cluster_id<TAB>c1,...,cd`` lines, one folder per iteration.

Reading: blank lines are skipped and trailing white space (spaces, carriage
returns) is ignored; identical lines of one snapshot count once, and an id
with two different centroids in one snapshot is left out.  A snapshot is
*complete* when it holds exactly one centroid for each id 0..k-1, each of
``dim`` finite numbers (``dim`` unknown: all of one length).

Writing: coordinates in shortest round-trip text, so a write followed by a
read gives back the same doubles bit for bit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from centrifuge.functions.numbers import WHITE_SPACE, is_blank
from centrifuge.functions.text import format_vector, shortest_double
from centrifuge.session import run_concurrently

SNAPSHOT_KEY = ["run_id", "iteration"]


def _finite_vector(c: Column) -> Column:
    return F.forall(c, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))))


def parse_snapshot_text(lines: DataFrame, key: list[str], value_col: str = "value") -> DataFrame:
    """Parse snapshot lines into ``key + (cluster_id, centroid)``, one row per id.

    Lines that are blank or do not start with an integer id and a tab are
    skipped.  Coordinates that are not numbers become nulls (never finite).
    """
    stripped = F.rtrim(F.col(value_col), F.lit(WHITE_SPACE))
    parts = F.split(stripped, "\t", -1)
    id_text = F.try_element_at(parts, F.lit(1))
    coords = F.split(F.try_element_at(parts, F.lit(2)), ",", -1)
    parsed = (lines.filter(~is_blank(F.col(value_col)))
              .select(*key,
                      F.when((F.size(parts) == 2) & id_text.rlike(r"^[+-]?[0-9]+$"), id_text.try_cast("int")).alias("cluster_id"),
                      F.transform(coords, lambda x: x.try_cast("double")).alias("centroid"))
              .filter(F.col("cluster_id").isNotNull())
              .dropDuplicates(key + ["cluster_id", "centroid"]))
    grouped = parsed.groupBy(*key, "cluster_id").agg(F.count("*").alias("_n"), F.first("centroid").alias("centroid"))
    return grouped.filter(F.col("_n") == 1).drop("_n")


def parse_snapshots(centroid_files: DataFrame, fit_runs: DataFrame) -> DataFrame:
    """All stored snapshots: ``run_id, iteration, cluster_id, centroid, dim, complete``."""
    rows = parse_snapshot_text(centroid_files.select(*SNAPSHOT_KEY, "value"), SNAPSHOT_KEY)
    rows = rows.withColumn("dim", F.size("centroid"))
    runs = fit_runs.select("run_id", F.col("k").alias("_k"), F.col("dim").alias("_dim"))
    per_snapshot = (rows.groupBy(*SNAPSHOT_KEY)
                    .agg(F.count("*").alias("_ids"), F.min("cluster_id").alias("_lo"), F.max("cluster_id").alias("_hi"),
                         F.min("dim").alias("_dmin"), F.max("dim").alias("_dmax"),
                         F.bool_and(_finite_vector(F.col("centroid"))).alias("_finite"))
                    .join(runs, "run_id", "left"))
    complete = (F.col("_k").isNotNull() & (F.col("_ids") == F.col("_k")) & (F.col("_lo") == 0)
                & (F.col("_hi") == F.col("_k") - 1) & F.col("_finite")
                & F.when(F.col("_dim").isNull(), F.col("_dmin") == F.col("_dmax"))
                .otherwise((F.col("_dmin") == F.col("_dim")) & (F.col("_dmax") == F.col("_dim"))))
    flags = per_snapshot.select(*SNAPSHOT_KEY, F.coalesce(complete, F.lit(False)).alias("complete"))
    return rows.join(flags, SNAPSHOT_KEY, "inner").select("run_id", "iteration", "cluster_id", "centroid", "dim", "complete")


def latest_complete(snapshots: DataFrame) -> DataFrame:
    """Rows of each run's highest complete iteration."""
    best = (snapshots.filter("complete").groupBy("run_id").agg(F.max("iteration").alias("iteration")))
    return snapshots.join(best, ["run_id", "iteration"], "inner")


def renumber(snapshots: DataFrame) -> DataFrame:
    """Sort each snapshot's centroids by id and number them 0..m-1 (``new_id``)."""
    from pyspark.sql import Window

    rank = F.row_number().over(Window.partitionBy(*SNAPSHOT_KEY).orderBy("cluster_id")) - 1
    return snapshots.select("run_id", "iteration", F.col("cluster_id").alias("old_id"),
                            rank.cast("int").alias("new_id"), "centroid")


# --- text form -----------------------------------------------------------------------------


def snapshot_line(cluster_id: Column, centroid: Column) -> Column:
    """``cluster_id<TAB>c1,...,cd`` with shortest round-trip coordinates."""
    return F.concat(cluster_id.cast("string"), F.lit("\t"), format_vector(centroid))


def tuple_line(cluster_id: Column, centroid: Column) -> Column:
    """``(cluster_id,[c1,...,cd])`` with shortest round-trip coordinates and no spaces."""
    return F.concat(F.lit("("), cluster_id.cast("string"), F.lit(",["), format_vector(centroid), F.lit("])"))


def write_centroids_tsv(centroids: DataFrame, path: str, mode: str = "error") -> None:
    """Write ``cluster_id<TAB>c1,...`` lines, in id order, to the text folder ``path``."""
    (centroids.select("cluster_id", snapshot_line(F.col("cluster_id"), F.col("centroid")).alias("value"))
     .orderBy("cluster_id").coalesce(1).select("value").write.mode(mode).text(path))


def write_centroids_tuples(centroids: DataFrame, path: str, mode: str = "error") -> None:
    """Write ``(id,[c1,...])`` lines, in id order, to the text folder ``path``."""
    (centroids.select("cluster_id", tuple_line(F.col("cluster_id"), F.col("centroid")).alias("value"))
     .orderBy("cluster_id").coalesce(1).select("value").write.mode(mode).text(path))


def tsv_text(cluster_id: int, centroid) -> str:
    """One snapshot line, ``cluster_id<TAB>c1,...,cd``, for a centroid held by the driver."""
    return f"{int(cluster_id)}\t" + ",".join(shortest_double(float(v)) for v in centroid)


def write_local_centroids_tsv(spark: SparkSession, pairs, path: str, mode: str = "error") -> None:
    """Write centroids the driver already holds (k lines) as one snapshot text file.

    The lines are formatted here, so the write is a JVM-only job with no
    Python worker behind it.
    """
    lines = [(tsv_text(i, c),) for i, c in sorted(pairs, key=lambda p: p[0])]
    spark.createDataFrame(lines, "value string").coalesce(1).write.mode(mode).text(path)


def read_centroids(spark: SparkSession, path: str) -> DataFrame:
    """Read every part file of a snapshot folder: ``(cluster_id, centroid)``."""
    lines = spark.read.text(path).withColumn("_one", F.lit(0))
    return parse_snapshot_text(lines, ["_one"]).drop("_one")


def snapshot_folder(out: str, iteration: int) -> str:
    """The folder of one iteration's snapshot: ``<out>_m_<iteration>``."""
    return f"{out}_m_{iteration}"


def write_snapshots(history: DataFrame, out: str, iterations: list[int] | None = None, mode: str = "error") -> list[str]:
    """Write each iteration of a history table to its own ``<out>_m_<i>`` folder."""
    if iterations is None:
        iterations = sorted(r["iteration"] for r in history.select("iteration").distinct().collect())
    written = [snapshot_folder(out, i) for i in iterations]
    run_concurrently(lambda i=i, folder=folder: write_centroids_tsv(history.filter(F.col("iteration") == i), folder, mode)
                     for i, folder in zip(iterations, written))
    return written
