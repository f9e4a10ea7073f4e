"""Jobs driven by the run requests in ``fit_runs``.

A run names its input table, k, the leading ``dim`` features, an iteration
cap, a stopping rule with its tolerance and an empty-cluster policy.  Runs are
validated first; accepted runs over the same input are fitted together, every
pass shared by all of them.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from centrifuge.functions.numbers import trim_ws
from centrifuge.jobs import embeddings, landed_lines, plain_lines, vector_points
from centrifuge.jobs.snapshot_jobs import run_snapshots
from centrifuge.plans.kernel import STAT_CHANGED, KernelModel, partial_statistics
from centrifuge.plans.lloyd import FitSpec, fit_many
from centrifuge.session import BackgroundWrites, fresh_output_dir, path_exists, resolve, run_concurrently
from centrifuge.sources.snapshots import (
    SNAPSHOT_KEY,
    parse_snapshot_text,
    parse_snapshots,
    snapshot_folder,
    write_local_centroids_tsv,
)
from centrifuge.sources.tables import SPECIMEN_MEASURES, specimen_vectors, table

INPUT_WIDTH = {"point_lines": 4, "plain_lines": 3, "vector_points": 16, "embeddings": 64}
INPUT_ID = {"point_lines": "line_id", "plain_lines": "line_id", "vector_points": "point_id",
            "specimens": "specimen_id", "embeddings": "vec_id"}


def _norm(c):
    return F.lower(trim_ws(c))


def validate_requests(fit_runs: DataFrame) -> DataFrame:
    """Add ``valid``, ``stop_rule_norm``, ``empty_policy_norm``, ``cols`` and ``reason`` to run requests."""
    cols = F.when(F.col("feature_cols").isNull(), F.array(*[F.lit(c) for c in SPECIMEN_MEASURES])).otherwise(
        F.transform(F.split("feature_cols", ","), lambda x: trim_ws(x)))
    runs = fit_runs.withColumn("cols", cols)
    width = (F.when(F.col("input_table") == "specimens", F.size("cols"))
             .otherwise(F.create_map(*[v for t, w in INPUT_WIDTH.items() for v in (F.lit(t), F.lit(w))])[F.col("input_table")]))
    measures = F.array(*[F.lit(c) for c in SPECIMEN_MEASURES])
    checks = [
        (~F.col("input_table").isin(*INPUT_ID.keys()), "unknown input_table"),
        (F.col("k").isNull() | (F.col("k") < 1), "k must be at least 1"),
        (~_norm(F.col("stop_rule")).isin("absolute", "variance"), "unknown stop_rule"),
        (~_norm(F.col("empty_policy")).isin("keep", "drop", "relocate"), "unknown empty_policy"),
        (F.col("dim").isNotNull() & ((F.col("dim") < 1) | (F.col("dim") > width)), "dim outside 1..input width"),
        (F.col("max_iter").isNotNull() & (F.col("max_iter") < 1), "max_iter must be at least 1"),
        (F.col("tol").isNotNull() & ~(F.col("tol") > 0), "tol must be positive"),
        ((F.col("input_table") == "specimens")
         & ~F.forall("cols", lambda c: F.array_contains(measures, c)), "feature_cols must name measure columns"),
    ]
    reason = F.lit(None).cast("string")
    for failed, text in reversed(checks):
        reason = F.when(F.coalesce(failed, F.lit(True)), F.lit(text)).otherwise(reason)
    return (runs.withColumn("reason", reason)
            .withColumn("valid", F.col("reason").isNull())
            .withColumn("stop_rule_norm", _norm(F.col("stop_rule")))
            .withColumn("empty_policy_norm", _norm(F.col("empty_policy"))))


def validate_fit_requests(spark: SparkSession, base: str) -> DataFrame:
    """One row per run request: valid, the normalised stop rule and the first failed check."""
    return validate_requests(table(spark, base, "fit_runs")).select("run_id", "valid", "stop_rule_norm", "reason")


def input_points(spark: SparkSession, base: str, input_table: str, cols: list[str] | None = None) -> DataFrame:
    """The points of one input table, with the id column of that table."""
    if input_table == "point_lines":
        return landed_lines.points(spark, base)
    if input_table == "plain_lines":
        return plain_lines.points(spark, base)
    if input_table == "vector_points":
        return vector_points.points(spark, base)
    if input_table == "specimens":
        return specimen_vectors(table(spark, base, "specimens"), cols)
    if input_table == "embeddings":
        return embeddings.points(spark, base)
    raise ValueError(f"unknown input table {input_table!r}")


def _spec(r, init=None, init_ids=None, max_iter=None) -> FitSpec:
    return FitSpec(k=int(r["k"]), max_iter=max_iter if init is not None else r["max_iter"],
                   stop=r["stop_rule_norm"], tol=r["tol"], empty=r["empty_policy_norm"], dim=r["dim"],
                   init=init, init_ids=init_ids, name=int(r["run_id"]))


def run_configured_fits(spark: SparkSession, base: str, out_root: str | None = None) -> DataFrame:
    """Validate every request and fit each accepted run; final centroids go to the run's out_path.

    ``out_path`` is resolved under ``out_root`` (default: a new folder for this run).
    """
    out_root = out_root or fresh_output_dir(spark, "runs")
    runs = validate_requests(table(spark, base, "fit_runs")).collect()
    outcome = {}
    accepted: dict[tuple, list] = {}
    for r in runs:
        if not r["valid"]:
            outcome[r["run_id"]] = ("rejected", r["reason"], None, None, None, None)
        else:
            key = (r["input_table"], tuple(r["cols"]) if r["input_table"] == "specimens" else None)
            accepted.setdefault(key, []).append(r)
    for (input_table, cols), group in accepted.items():
        pts = input_points(spark, base, input_table, list(cols) if cols else None).persist()
        try:
            n = pts.count()
            ready = []
            for r in group:
                if n < r["k"]:
                    outcome[r["run_id"]] = ("rejected", f"input has fewer than k={r['k']} points", None, None, None, None)
                else:
                    ready.append(r)
            results = fit_many(pts, [_spec(r) for r in ready], id_col=INPUT_ID[input_table]) if ready else []
        finally:
            pts.unpersist()
        writes = []
        for r, res in zip(ready, results):
            outcome[r["run_id"]] = ("ok", None, res.n_points, res.iterations, res.converged, res.wcss)
            pairs, target = res.centroid_pairs(), resolve(out_root, r["out_path"])
            writes.append(lambda pairs=pairs, target=target: write_local_centroids_tsv(spark, pairs, target, "error"))
        run_concurrently(writes)
    rows = [(int(rid), *vals) for rid, vals in outcome.items()]
    return spark.createDataFrame(
        rows, "run_id bigint, status string, reason string, n_points bigint, iterations int, converged boolean, wcss double")


def _written_snapshots(spark: SparkSession, out: str) -> DataFrame | None:
    """Snapshots this job wrote earlier under ``<out>_m_<i>``, as (run-less) snapshot rows."""
    try:
        lines = spark.read.text(f"{out}_m_*")
    except AnalysisException:
        return None
    it = F.regexp_extract(F.col("_metadata.file_path"), r"_m_([0-9]+)/[^/]*$", 1).cast("int")
    return parse_snapshot_text(lines.withColumn("iteration", it), ["iteration"])


def _newest_snapshots(spark: SparkSession, base: str, outputs: dict[int, str]) -> dict[int, dict[int, dict[int, list[float]]]]:
    """The two newest complete snapshots of each run over point_lines: {run: {iteration: {id: centroid}}}.

    ``outputs`` names where each run's own new snapshots lie; these win over stored ones of the same iteration.
    """
    stored = run_snapshots(spark, base).filter(F.col("run_id").isin(list(outputs)))
    found = stored.select(*SNAPSHOT_KEY, "cluster_id", "centroid", F.lit(0).alias("own"))
    for run, out in outputs.items():
        written = _written_snapshots(spark, out)
        if written is not None:
            found = found.unionByName(written.withColumns({"run_id": F.lit(run), "own": F.lit(1)}))
    width = F.coalesce("dim", F.lit(INPUT_WIDTH["point_lines"]))
    found = found.join(table(spark, base, "fit_runs").select("run_id", "k", width.alias("width")).distinct(), "run_id")
    usable = (F.col("cluster_id").between(0, F.col("k") - 1) & (F.size("centroid") == F.col("width"))
              & F.forall("centroid", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    whole = (found.groupBy(*SNAPSHOT_KEY, "own", "k").agg(F.count("*").alias("n"), F.bool_and(usable).alias("usable"))
             .filter((F.col("n") == F.col("k")) & F.col("usable")).groupBy(*SNAPSHOT_KEY).agg(F.max("own").alias("own")))
    newest = whole.withColumn("place", F.row_number().over(Window.partitionBy("run_id").orderBy(F.desc("iteration")))).filter("place <= 2")
    snapshots: dict[int, dict] = {}
    for row in found.join(newest, [*SNAPSHOT_KEY, "own"]).collect():
        snapshots.setdefault(row["run_id"], {}).setdefault(row["iteration"], {})[row["cluster_id"]] = row["centroid"]
    return snapshots


def _snapshot_writer(spark: SparkSession, writes: BackgroundWrites, resumed: list[tuple[str, int]]):
    """A callback that stores each new iteration of a fit, given every fit's ``(out, iteration resumed from)``."""
    def on_snapshot(index, snap):
        if snap.iteration == 0:
            return
        out, j = resumed[index]
        pairs = list(zip(snap.ids.tolist(), snap.centroids.tolist()))
        folder = snapshot_folder(out, j + snap.iteration)
        # A complete snapshot stays untouched; one that an earlier attempt left half-written is completed.
        if not path_exists(spark, f"{folder}/_SUCCESS"):
            writes.submit(lambda: write_local_centroids_tsv(spark, pairs, folder, mode="append"))

    return on_snapshot


def resume_fit_from_snapshot(spark: SparkSession, base: str, out_root: str | None = None) -> DataFrame:
    """Continue stopped point_lines runs from their latest complete snapshot, writing new snapshots onward.

    Every resumable run continues in the same shared loop over the points;
    each new iteration is written to ``<out_path>_m_<i>`` under ``out_root`` as it
    is produced.  Snapshots found there count as the runs' own, so pass the folder
    of an earlier call to go on where it stopped; the default is a new folder.
    """
    out_root = out_root or fresh_output_dir(spark, "resumed-runs")
    runs = [r for r in validate_requests(table(spark, base, "fit_runs")).collect()
            if r["valid"] and r["input_table"] == "point_lines"]
    snapshots = _newest_snapshots(spark, base, {r["run_id"]: resolve(out_root, r["out_path"]) for r in runs})
    pts = landed_lines.points(spark, base).persist()
    rows = []
    try:
        resumable = []
        for r in runs:
            out = resolve(out_root, r["out_path"])
            k, dim = int(r["k"]), r["dim"] or INPUT_WIDTH["point_lines"]
            snaps = snapshots.get(r["run_id"])
            if not snaps:
                continue
            j = max(snaps)
            if r["max_iter"] is not None and j >= r["max_iter"]:
                continue
            if j - 1 in snaps and _already_stopped(pts, r, snaps[j - 1], snaps[j], k, dim):
                continue
            ids = sorted(snaps[j])
            remaining = None if r["max_iter"] is None else int(r["max_iter"]) - j
            resumable.append((r, out, j, _spec(r, init=[snaps[j][i] for i in ids], init_ids=ids, max_iter=remaining)))
        if not resumable:
            return spark.createDataFrame([], RESUMED_SCHEMA)
        with BackgroundWrites() as writes:
            store = _snapshot_writer(spark, writes, [(out, j) for _, out, j, _ in resumable])
            results = fit_many(pts, [spec for *_, spec in resumable], id_col="line_id", on_snapshot=store)
        for (r, _, j, _), res in zip(resumable, results):
            for snap in res.history[1:]:
                for i, c in zip(snap.ids, snap.centroids):
                    rows.append((int(r["run_id"]), j + snap.iteration, int(i), [float(v) for v in c], j))
    finally:
        pts.unpersist()
    return spark.createDataFrame(rows, RESUMED_SCHEMA)


def _last_snapshots(spark: SparkSession, base: str, runs: list) -> dict[int, dict[int, dict[int, list[float]]]]:
    """Each run's latest complete snapshot and, where complete, the two before it: {run: {iteration: {id: centroid}}}."""
    lines = [table(spark, base, name).select(*SNAPSHOT_KEY, "value") for name in ("centroid_files", "stopped_snapshots")]
    complete = (parse_snapshots(lines[0].unionByName(lines[1]), table(spark, base, "fit_runs"))
                .filter("complete").filter(F.col("run_id").isin([r["run_id"] for r in runs])))
    last = complete.groupBy("run_id").agg(F.max("iteration").alias("last"))
    found: dict[int, dict] = {}
    for row in complete.join(last, "run_id").filter("iteration >= last - 2").orderBy(*SNAPSHOT_KEY, "cluster_id").collect():
        found.setdefault(row["run_id"], {}).setdefault(row["iteration"], {})[row["cluster_id"]] = row["centroid"]
    return found


def _ids_and_centroids(snapshot: dict[int, list[float]]):
    return np.array(list(snapshot)), np.array(list(snapshot.values()))


def _runs_with_moving_points(points: DataFrame, snapshots: dict[int, dict]) -> set[int]:
    """Runs whose last pass labelled some point unlike the pass before, or where that cannot be told."""
    models, compared, unknown = [], [], set()
    for run, stored in snapshots.items():
        j = max(stored)
        if j - 1 in stored and j - 2 in stored:
            ids, centroids = _ids_and_centroids(stored[j - 1])
            # Models go by position: run ids can exceed an int.
            compared.append(run)
            models.append(KernelModel(len(models), None, centroids.shape[1], ids, centroids, *_ids_and_centroids(stored[j - 2]), with_sums=False))
        else:
            unknown.add(run)
    if not models:
        return unknown
    changed = partial_statistics(points, models).filter((F.col("stat") == STAT_CHANGED) & (F.col("value") > 0))
    return unknown | {compared[r["model"]] for r in changed.collect()}


def resume_fit_variance_runs(spark: SparkSession, base: str, out_root: str | None = None) -> DataFrame:
    """Continue stopped runs of the variance rule, over any input, from their latest complete snapshots.

    A run that had already stopped by either condition of the rule, or reached its cap,
    has no rows.  ``moved`` counts the points that changed cluster in a pass; it is null
    in the first new pass when the snapshot before the latest one is missing.  Every new
    iteration is written to ``<out_path>_m_<i>`` under ``out_root`` (default: a new folder).
    """
    out_root = out_root or fresh_output_dir(spark, "resumed-variance-runs")
    runs = [r for r in validate_requests(table(spark, base, "fit_runs")).collect()
            if r["valid"] and r["stop_rule_norm"] == "variance"]
    snapshots = _last_snapshots(spark, base, runs)
    by_input: dict[tuple, list] = {}
    for r in runs:
        if r["run_id"] in snapshots and (r["max_iter"] is None or max(snapshots[r["run_id"]]) < r["max_iter"]):
            by_input.setdefault((r["input_table"], tuple(r["cols"]) if r["input_table"] == "specimens" else None), []).append(r)
    rows = []
    for (input_table, cols), group in by_input.items():
        pts = input_points(spark, base, input_table, list(cols) if cols else None).persist()
        try:
            n = pts.count()
            moving = _runs_with_moving_points(pts, {r["run_id"]: snapshots[r["run_id"]] for r in group if n >= r["k"]})
            resumed, specs = [], []
            for r in group:
                stored = snapshots[r["run_id"]]
                j = max(stored)
                ids, centroids = _ids_and_centroids(stored[j])
                before = stored.get(j - 1)
                if r["run_id"] not in moving or (before and _already_stopped(pts, r, before, stored[j], len(ids), centroids.shape[1])):
                    continue
                spec = _spec(r, init=centroids, init_ids=ids, max_iter=None if r["max_iter"] is None else r["max_iter"] - j)
                spec.before = _ids_and_centroids(before) if before else None
                specs.append(spec)
                resumed.append((resolve(out_root, r["out_path"]), j))
            if not specs:
                continue
            with BackgroundWrites() as writes:
                results = fit_many(pts, specs, id_col=INPUT_ID[input_table], on_snapshot=_snapshot_writer(spark, writes, resumed))
        finally:
            pts.unpersist()
        for (_, j), result in zip(resumed, results):
            for snap in result.history[1:]:
                moved = None if snap.iteration == 1 and result.spec.before is None else snap.changed
                rows += [(result.spec.name, j + snap.iteration, i, c, moved, j) for i, c in zip(snap.ids.tolist(), snap.centroids.tolist())]
    return spark.createDataFrame(rows, "run_id bigint, iteration int, cluster_id int, centroid array<double>, moved bigint, resumed_from int")


RESUMED_SCHEMA = "run_id bigint, iteration int, cluster_id int, centroid array<double>, resumed_from int"


def _already_stopped(pts: DataFrame, r, before: dict, after: dict, k: int, dim: int) -> bool:
    total = sum(sum((a - b) ** 2 for a, b in zip(before[i], after[i])) for i in before if i in after)
    tol = r["tol"]
    if r["stop_rule_norm"] == "absolute":
        tol = 1e-3 if tol is None else tol
        return total < tol * tol * k * dim
    tol = 1e-4 if tol is None else tol
    variances = pts.select(*[F.var_pop(F.col("features")[j]).alias(f"v{j}") for j in range(dim)]).first()
    return total <= tol * sum(variances[f"v{j}"] for j in range(dim)) / dim
