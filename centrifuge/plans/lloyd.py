"""Lloyd iteration for one or many models sharing a scan of the points.

Points are a DataFrame with an orderable id, an ``array<double>`` feature
vector of one width and, optionally, a group column.  Each :class:`FitSpec`
describes one fit: k, the leading ``dim`` features it uses, the group of
points it covers (``None``: all of them), the iteration cap, the stopping
rule and the empty-cluster policy.  All unfinished fits share each pass over
the points: one Spark job per iteration computes partial sums for every model
(:mod:`centrifuge.plans.kernel`), and the driver only ever holds centroids.

Semantics, per fit:

* Seeds are the first k points in id order (or given centroids), numbered
  0..k-1.  Duplicate seeds are kept.  Fewer than k points is an error.
* A pass assigns every point to the nearest centroid by squared Euclidean
  distance, the lowest id winning ties, then moves each centroid to the mean
  of its points.
* A cluster without points keeps its centroid (``keep``), disappears for good
  with the other ids unchanged (``drop``), or is refilled (``relocate``): the m
  points farthest from their assigned centroid (ties: lower id first) become,
  farthest first, the centroids of the m empty ids in ascending order and
  leave their former clusters' sums.
* ``absolute``: stop after the first pass whose summed squared centroid
  movement is strictly below ``tol^2 * k * dim`` (tol 0.001, k as requested).
  ``variance``: stop when the movement is at most ``tol`` (1e-4) times the mean
  population variance of the features, or when no point changed cluster from
  the previous pass.  Movement is summed over ids present before and after.
* At least one pass always runs; ``max_iter`` caps the passes (None: no cap).
* Sizes and WCSS are measured against the final centroids in one more pass.
"""

from __future__ import annotations

from contextlib import contextmanager
from dataclasses import dataclass, field

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from centrifuge.plans.kernel import (
    STAT_CHANGED,
    STAT_COUNT,
    STAT_SQ_DISTANCE,
    KernelModel,
    farthest_candidates,
    partial_rows_bound,
    partial_statistics,
    point_blocks,
    task_partials,
)

STOP_RULES = ("absolute", "variance")
EMPTY_POLICIES = ("keep", "drop", "relocate")
DEFAULT_TOL = {"absolute": 1e-3, "variance": 1e-4}

# Upper bound on centroid coordinates held by one shared pass; more models
# than fit are processed in successive batches of models.
PASS_VALUE_BUDGET = 4_000_000
# Up to this many per-task partial rows a pass is summed on the driver
# (one stage); beyond it Spark aggregates them first.
DIRECT_PARTIAL_ROWS = 200_000
# Numbers per Arrow batch handed to the kernel (rows = this / feature width).
ARROW_BATCH_VALUES = 800_000
# Bytes per Arrow batch; a batch of stored blocks has few rows, but large ones.
ARROW_BATCH_BYTES = 32 << 20


@dataclass
class FitSpec:
    """Settings of one fit.

    A fit that goes on from stored centroids may name those ``before`` them, as
    ``(ids, centroids)``; its first pass then counts the points that change cluster.
    """

    k: int
    max_iter: int | None = 30
    stop: str = "absolute"
    tol: float | None = None
    empty: str = "keep"
    dim: int | None = None
    group: object = None
    init: np.ndarray | None = None
    init_ids: list[int] | None = None
    before: tuple | None = None
    name: object = None

    def validate(self) -> None:
        if self.k is None or self.k < 1:
            raise ValueError(f"k must be at least 1, got {self.k}")
        if self.stop not in STOP_RULES:
            raise ValueError(f"unknown stopping rule {self.stop!r}")
        if self.empty not in EMPTY_POLICIES:
            raise ValueError(f"unknown empty-cluster policy {self.empty!r}")
        if self.max_iter is not None and self.max_iter < 1:
            raise ValueError("max_iter must be at least 1 or None")
        if self.tol is not None and not self.tol > 0:
            raise ValueError("tol must be positive")
        if self.dim is not None and self.dim < 1:
            raise ValueError("dim must be at least 1")


@dataclass
class Snapshot:
    """Centroids after one pass (iteration 0: the seeds)."""

    iteration: int
    ids: np.ndarray
    centroids: np.ndarray
    sizes: np.ndarray | None = None
    shifts: np.ndarray | None = None
    total_shift: float | None = None
    changed: int | None = None


@dataclass
class FitResult:
    """Outcome of one fit: final centroids, history, sizes and WCSS."""

    spec: FitSpec
    dim: int
    threshold: float
    iterations: int
    converged: bool
    history: list[Snapshot]
    sizes: np.ndarray = field(default_factory=lambda: np.zeros(0))
    cluster_sq_distance: np.ndarray = field(default_factory=lambda: np.zeros(0))

    @property
    def ids(self) -> np.ndarray:
        return self.history[-1].ids

    @property
    def centroids(self) -> np.ndarray:
        return self.history[-1].centroids

    @property
    def seeds(self) -> Snapshot:
        return self.history[0]

    @property
    def wcss(self) -> float:
        return float(self.cluster_sq_distance.sum())

    @property
    def n_points(self) -> int:
        return int(self.sizes.sum())

    def centroid_pairs(self) -> list[tuple[int, list[float]]]:
        return [(int(i), [float(v) for v in c]) for i, c in zip(self.ids, self.centroids)]

    def centroids_frame(self, spark: SparkSession) -> DataFrame:
        """One row per final cluster: cluster_id, centroid, size, iterations, converged."""
        rows = [
            (int(i), [float(v) for v in c], int(s), int(self.iterations), bool(self.converged))
            for i, c, s in zip(self.ids, self.centroids, self.sizes)
        ]
        return spark.createDataFrame(rows, RESULT_SCHEMA)

    def history_frame(self, spark: SparkSession) -> DataFrame:
        """One row per iteration and cluster: iteration, cluster_id, centroid, size, sq_shift."""
        rows = []
        for snap in self.history:
            for pos, (i, c) in enumerate(zip(snap.ids, snap.centroids)):
                rows.append((
                    int(snap.iteration), int(i), [float(v) for v in c],
                    None if snap.sizes is None else int(snap.sizes[pos]),
                    None if snap.shifts is None else float(snap.shifts[pos]),
                ))
        return spark.createDataFrame(rows, HISTORY_SCHEMA)


RESULT_SCHEMA = T.StructType([
    T.StructField("cluster_id", T.IntegerType()),
    T.StructField("centroid", T.ArrayType(T.DoubleType())),
    T.StructField("size", T.LongType()),
    T.StructField("iterations", T.IntegerType()),
    T.StructField("converged", T.BooleanType()),
])

HISTORY_SCHEMA = T.StructType([
    T.StructField("iteration", T.IntegerType()),
    T.StructField("cluster_id", T.IntegerType()),
    T.StructField("centroid", T.ArrayType(T.DoubleType())),
    T.StructField("size", T.LongType()),
    T.StructField("sq_shift", T.DoubleType()),
])


class _State:
    def __init__(self, index: int, spec: FitSpec, dim: int, ids: np.ndarray, centroids: np.ndarray):
        self.index = index
        self.spec = spec
        self.dim = dim
        self.ids = np.asarray(ids, dtype=np.int64)
        self.centroids = np.asarray(centroids, dtype=np.float64)
        self.prev_ids, self.prev_centroids = (None, None) if spec.before is None else map(np.asarray, spec.before)
        self.history = [Snapshot(0, self.ids.copy(), self.centroids.copy())]
        self.iterations = 0
        self.done = False
        self.converged = False
        self.threshold = 0.0
        self.tol = spec.tol if spec.tol is not None else DEFAULT_TOL[spec.stop]


def _cached(points: DataFrame, columns: list[str]) -> tuple[DataFrame, DataFrame]:
    """``columns`` of the points read from a new cache, and the cached frame to release.

    The cache compresses plain columns only, so the fields of a struct are stored
    apart: the id of a text line repeats the path of its file.
    """
    stored, read = [], []
    for name in columns:
        kind = points.schema[name].dataType
        if isinstance(kind, T.StructType):
            fields = {f.name: f"{name}_{i}_{f.name}" for i, f in enumerate(kind)}
            stored += [F.col(name)[field].alias(flat) for field, flat in fields.items()]
            read.append(F.struct(*(F.col(flat).alias(field) for field, flat in fields.items())).alias(name))
        else:
            stored.append(F.col(name))
            read.append(F.col(name))
    cache = points.select(*stored).persist(StorageLevel.MEMORY_AND_DISK)
    return cache.select(*read), cache


def _persisted(points: DataFrame, needed: list[str]) -> tuple[DataFrame, list[DataFrame]]:
    """Cache the points for the loop, spread over at least every core; also returns what to release.

    The input is computed once, into the caller's cache or a new one, and only a
    cached frame is asked for its partitions.  If they are fewer than the cores,
    as with a table of one small file, a copy spread from the cache is used.
    """
    owned = []
    columns = list(dict.fromkeys(needed))
    if points.storageLevel == StorageLevel.NONE:
        # Only the columns the loop reads reach the scan and the cache.
        points, cache = _cached(points, columns)
        owned.append(cache)
    cores = points.sparkSession.sparkContext.defaultParallelism
    if points.rdd.getNumPartitions() < cores:
        points, cache = _cached(points.select(*columns).repartition(cores), columns)
        owned.append(cache)
    return points, owned


@contextmanager
def _arrow_batches(spark: SparkSession, width: int):
    """Hand the kernel Arrow batches of about ARROW_BATCH_VALUES numbers, and of ARROW_BATCH_BYTES at most."""
    settings = {"spark.sql.execution.arrow.maxRecordsPerBatch": max(10_000, ARROW_BATCH_VALUES // max(width, 1)),
                "spark.sql.execution.arrow.maxBytesPerBatch": ARROW_BATCH_BYTES}
    before = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def _pass_input(points: DataFrame, features_col: str, group_col: str | None):
    """What every pass reads: the cached points or, where no group column tells them apart, blocks of them."""
    if group_col is not None:
        yield points
        return
    blocks = point_blocks(points, features_col).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield blocks
    finally:
        blocks.unpersist()


def _collect_stats(points, states, features_col, group_col, with_prev):
    models = []
    for s in states:
        models.append(KernelModel(
            s.index, s.spec.group, s.dim, s.ids, s.centroids,
            prev_ids=s.prev_ids if with_prev(s) else None,
            prev_centroids=s.prev_centroids if with_prev(s) else None,
        ))
    # Few partials are added up here, one stage per pass instead of two.  Both ways add the
    # values of a key in ascending order, so the sums are the same.
    few = partial_rows_bound(points, models) <= DIRECT_PARTIAL_ROWS
    rows = (task_partials if few else partial_statistics)(points, models, features_col, group_col).toArrow()
    model, cluster, stat, value = (rows[name].to_numpy() for name in ("model", "cluster_id", "stat", "value"))
    order = np.lexsort((value, model))
    model, cluster, stat, value = model[order], cluster[order], stat[order], value[order]
    return {s.index: _Statistics(s, *(x[slice(*np.searchsorted(model, [s.index, s.index + 1]))] for x in (cluster, stat, value)))
            for s in states}


class _Statistics:
    """What one pass found for a model: counts, squared distances and sums by position of the cluster, and points that moved."""

    def __init__(self, state: _State, cluster: np.ndarray, stat: np.ndarray, value: np.ndarray):
        k, dim = len(state.ids), state.dim
        by_id = np.argsort(state.ids)
        own = stat != STAT_CHANGED
        position = np.zeros(len(cluster), dtype=np.int64)
        position[own] = by_id[np.searchsorted(state.ids[by_id], cluster[own])]

        def total(rows, key, size):
            return np.bincount(key[rows], weights=value[rows], minlength=size)

        self.counts = total(stat == STAT_COUNT, position, k)
        self.sq_distances = total(stat == STAT_SQ_DISTANCE, position, k)
        self.sums = total(stat >= 0, position * dim + stat, k * dim).reshape(k, dim)
        self.changed = int(round(value[~own].sum()))


def _seed(points: DataFrame, states_specs, id_col, features_col, group_col, order_cols):
    """First-k seeds for every spec without initial centroids: {group: [vectors in order]}."""
    need: dict[object, int] = {}
    for spec in states_specs:
        if spec.init is None:
            need[spec.group] = max(need.get(spec.group, 0), spec.k)
    if not need:
        return {}
    order = [F.col(c).asc() for c in order_cols]
    seeds: dict[object, list] = {}
    if group_col is None:
        rows = points.select(features_col, *order_cols).orderBy(*order).limit(need[None]).collect()
        seeds[None] = [list(r[features_col]) for r in rows]
        return seeds
    max_k = max(need.values())
    # row_number with a rank filter plans a partial per-task group limit before
    # the shuffle, so a hot group sends at most max_k rows per task.
    rank = F.row_number().over(Window.partitionBy(group_col).orderBy(*order))
    # The groups are those of one batch of models, whose number the pass budget bounds.
    groups = points.sparkSession.createDataFrame([(g,) for g in need], T.StructType([points.schema[group_col]]))
    wanted = points.join(F.broadcast(groups), group_col, "left_semi")
    rows = (wanted.select(group_col, features_col, *order_cols).withColumn("_rank", rank)
            .filter(F.col("_rank") <= max_k).select(group_col, features_col, "_rank").collect())
    for r in sorted(rows, key=lambda r: r["_rank"]):
        seeds.setdefault(r[group_col], []).append(list(r[features_col]))
    return seeds


def _variances(points: DataFrame, groups, width: int, features_col: str, group_col: str | None):
    """Population variance of each coordinate, per group: {group: np.array(width)}."""
    aggs = [F.var_pop(F.col(features_col)[j]).alias(f"v{j}") for j in range(width)]
    if group_col is None:
        row = points.agg(*aggs).first()
        return {None: np.array([row[f"v{j}"] for j in range(width)], dtype=np.float64)}
    rows = points.filter(F.col(group_col).isin(list(groups))).groupBy(group_col).agg(*aggs).collect()
    return {r[group_col]: np.array([r[f"v{j}"] for j in range(width)], dtype=np.float64) for r in rows}


def fit_many(points: DataFrame, specs: list[FitSpec], *, id_col: str = "id", features_col: str = "features",
             group_col: str | None = None, order_cols: list[str] | None = None,
             skip_small_groups: bool = False, on_snapshot=None) -> list[FitResult | None]:
    """Run every fit in ``specs`` over ``points``, sharing each pass.

    Returns one :class:`FitResult` per spec, in order.  With
    ``skip_small_groups`` a grouped fit whose group has fewer than k points
    yields ``None`` instead of raising.  ``on_snapshot(spec_index, snapshot)``
    is called with the seeds before the first pass and after every pass.
    """
    for spec in specs:
        spec.validate()
        if (spec.group is None) != (group_col is None):
            raise ValueError("with a group column every spec names its group, and without one none does")
    order_cols = order_cols or [id_col]
    needed = [id_col, features_col, *order_cols] + ([group_col] if group_col else [])
    points, owned = _persisted(points, needed)
    try:
        results: list[FitResult | None] = [None] * len(specs)
        batch, budget = [], 0
        for index, spec in enumerate(specs):
            cost = spec.k * (spec.dim or 64)
            if batch and budget + cost > PASS_VALUE_BUDGET:
                _fit_batch(points, batch, results, id_col, features_col, group_col, order_cols, skip_small_groups,
                           on_snapshot)
                batch, budget = [], 0
            batch.append((index, spec))
            budget += cost
        if batch:
            _fit_batch(points, batch, results, id_col, features_col, group_col, order_cols, skip_small_groups,
                           on_snapshot)
        return results
    finally:
        for frame in owned:
            frame.unpersist()


def _fit_batch(points, batch, results, id_col, features_col, group_col, order_cols, skip_small_groups,
                           on_snapshot):
    seeds = _seed(points, [s for _, s in batch], id_col, features_col, group_col, order_cols)
    states: list[_State] = []
    for index, spec in batch:
        if spec.init is not None:
            init = np.asarray(spec.init, dtype=np.float64)
            if init.ndim != 2 or init.shape[0] != spec.k:
                raise ValueError("initial centroids must be a k x dim array")
            ids = np.asarray(spec.init_ids if spec.init_ids is not None else range(spec.k), dtype=np.int64)
            dim = spec.dim or init.shape[1]
            states.append(_State(index, spec, dim, ids, init[:, :dim]))
            continue
        vectors = seeds.get(spec.group, [])
        if len(vectors) < spec.k:
            if skip_small_groups and spec.group is not None:
                continue
            raise ValueError(f"fewer than k={spec.k} points to seed from (found {len(vectors)})")
        width = len(vectors[0])
        dim = spec.dim or width
        if dim > width:
            raise ValueError(f"dim {dim} exceeds the feature width {width}")
        init = np.array([v[:dim] for v in vectors[: spec.k]], dtype=np.float64)
        states.append(_State(index, spec, dim, np.arange(spec.k), init))
    if not states:
        return
    if on_snapshot is not None:
        for s in states:
            on_snapshot(s.index, s.history[0])
    variance_states = [s for s in states if s.spec.stop == "variance"]
    if variance_states:
        width = max(s.dim for s in variance_states)
        variances = _variances(points, {s.spec.group for s in variance_states}, width, features_col, group_col)
    for s in states:
        if s.spec.stop == "absolute":
            s.threshold = s.tol ** 2 * s.spec.k * s.dim
        else:
            s.threshold = s.tol * float(np.mean(variances[s.spec.group][: s.dim]))

    with _arrow_batches(points.sparkSession, max(s.dim for s in states)), _pass_input(points, features_col, group_col) as scan:
        while True:
            active = [s for s in states if not s.done]
            if not active:
                break
            stats = _collect_stats(scan, active, features_col, group_col,
                                   lambda s: s.spec.stop == "variance" and s.prev_centroids is not None)
            relocations = []
            updates = {}
            for s in active:
                counts, sums = stats[s.index].counts, stats[s.index].sums
                changed = stats[s.index].changed if s.prev_centroids is not None else int(round(counts.sum()))
                updates[s.index] = (counts, sums, changed)
                empty = [int(i) for i, c in zip(s.ids, counts) if c == 0]
                if empty and s.spec.empty == "relocate":
                    relocations.append((s, empty))
            if relocations:
                _relocate(points, relocations, updates, id_col, features_col, group_col)
            for s in active:
                counts, sums, changed = updates[s.index]
                keep_mask = np.ones(len(s.ids), dtype=bool)
                new = s.centroids.copy()
                for pos in range(len(s.ids)):
                    if counts[pos] > 0:
                        new[pos] = sums[pos] / counts[pos]
                    elif s.spec.empty == "drop":
                        keep_mask[pos] = False
                shifts_all = ((new - s.centroids) ** 2).sum(axis=1)
                total = float(shifts_all[keep_mask].sum())
                compared = s.prev_centroids is not None
                s.prev_ids, s.prev_centroids = s.ids, s.centroids
                s.ids = s.ids[keep_mask]
                s.centroids = new[keep_mask]
                s.iterations += 1
                s.history.append(Snapshot(s.iterations, s.ids.copy(), s.centroids.copy(),
                                          counts[keep_mask].astype(np.int64), shifts_all[keep_mask], total, changed))
                if on_snapshot is not None:
                    on_snapshot(s.index, s.history[-1])
                if s.spec.stop == "absolute":
                    stop = total < s.threshold
                else:
                    stop = total <= s.threshold or (compared and changed == 0)
                if stop:
                    s.done, s.converged = True, True
                elif s.spec.max_iter is not None and s.iterations >= s.spec.max_iter:
                    s.done = True
        final = _collect_stats(scan, states, features_col, group_col, lambda s: False)
        for s in states:
            sizes = final[s.index].counts.astype(np.int64)
            results[s.index] = FitResult(s.spec, s.dim, s.threshold, s.iterations, s.converged, s.history, sizes, final[s.index].sq_distances)


def _relocate(points, relocations, updates, id_col, features_col, group_col):
    models = [KernelModel(s.index, s.spec.group, s.dim, s.ids, s.centroids, with_sums=False, take=len(empty))
              for s, empty in relocations]
    rows = farthest_candidates(points, models, id_col, features_col, group_col).collect()
    by_model: dict[int, list] = {}
    for r in rows:
        by_model.setdefault(r["model"], []).append(r)
    for s, empty in relocations:
        found = sorted(by_model.get(s.index, []), key=lambda r: (-r["sq_distance"], r["point_id"]))
        counts, sums, changed = updates[s.index]
        position = {int(i): p for p, i in enumerate(s.ids)}
        for target, r in zip(sorted(empty), found):
            vec = np.array(r["features"], dtype=np.float64)
            src = position[int(r["cluster_id"])]
            counts[src] -= 1
            sums[src] -= vec
            dst = position[target]
            counts[dst] = 1
            sums[dst] = vec


def fit(points: DataFrame, k: int, *, max_iter: int | None = 30, stop: str = "absolute", tol: float | None = None,
        empty: str = "keep", dim: int | None = None, id_col: str = "id", features_col: str = "features",
        order_cols: list[str] | None = None) -> FitResult:
    """Fit one model seeded with the first k points in id order."""
    spec = FitSpec(k=k, max_iter=max_iter, stop=stop, tol=tol, empty=empty, dim=dim)
    return fit_many(points, [spec], id_col=id_col, features_col=features_col, order_cols=order_cols)[0]


def fit_from_centroids(points: DataFrame, init, *, init_ids=None, max_iter: int | None = 30, stop: str = "absolute",
                       tol: float | None = None, empty: str = "keep", id_col: str = "id",
                       features_col: str = "features") -> FitResult:
    """Fit one model starting from given centroids (a k x dim array)."""
    init = np.asarray(init, dtype=np.float64)
    spec = FitSpec(k=init.shape[0], max_iter=max_iter, stop=stop, tol=tol, empty=empty, init=init, init_ids=init_ids)
    return fit_many(points, [spec], id_col=id_col, features_col=features_col)[0]


def fit_predict(points: DataFrame, k: int, **options) -> tuple[FitResult, DataFrame]:
    """Fit, then label every point with its nearest final centroid."""
    from centrifuge.operators.assignment import assign_nearest

    result = fit(points, k, **options)
    return result, assign_nearest(points, result.centroid_pairs(), features_col=options.get("features_col", "features"))
