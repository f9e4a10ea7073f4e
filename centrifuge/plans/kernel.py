"""Per-partition partial statistics for many Lloyd models in one scan.

Each task receives the current centroids of every active model, assigns the
rows of its partition to their nearest centroid with NumPy and returns only
partial statistics: per cluster the point count, the element-wise coordinate
sum and the summed squared distance, plus the number of points whose nearest
centroid changed since the previous centroids.  Spark then sums the partials
by ``(model, cluster_id, stat)``.  Only ``partitions x clusters x dim`` numbers
are shuffled, whatever the number of points, and a hot cluster or hot group
never lands in one task.

Distances are folded coordinate by coordinate from 0.0 (``acc + (x - c)^2``),
the same order of operations as the Catalyst expressions in
:mod:`centrifuge.functions.distances`, so both forms pick the same centroid.
A point goes to the lowest cluster id among equal distances.

Points come as rows with a feature vector each or, for loops that pass over them
many times, as :func:`point_blocks`, which spare every pass the handling of
single rows.

The task function is a closure that imports only NumPy and PyArrow, so
Python workers need nothing from this package on their path.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

STAT_COUNT = -1
STAT_SQ_DISTANCE = -2
STAT_CHANGED = -3

PARTIALS_SCHEMA = "model int, cluster_id int, stat int, value double"
BLOCKS_SCHEMA = "`{name}` struct<width: int, numbers: binary>"
CANDIDATES_SCHEMA = "model int, point_id {id_type}, sq_distance double, cluster_id int, features array<double>"

# Centroid payloads above this many bytes travel as a broadcast variable
# instead of inside every task's closure.
CLOSURE_PAYLOAD_LIMIT = 1 << 20
# Points whose distances are computed at a time, so that the work stays in the processor's cache.
BLOCK_ROWS = 8192
# Numbers in one stored block of points.
BLOCK_VALUES = 800_000


@dataclass
class KernelModel:
    """One model as seen by the tasks: which points it takes and its centroids."""

    model: int
    group: object
    dim: int
    ids: np.ndarray
    centroids: np.ndarray
    prev_ids: np.ndarray | None = None
    prev_centroids: np.ndarray | None = None
    with_sums: bool = True
    take: int = 0

    def payload(self):
        return (
            int(self.model),
            self.group,
            int(self.dim),
            np.asarray(self.ids, dtype=np.int64),
            np.ascontiguousarray(self.centroids, dtype=np.float64),
            None if self.prev_ids is None else np.asarray(self.prev_ids, dtype=np.int64),
            None if self.prev_centroids is None else np.ascontiguousarray(self.prev_centroids, dtype=np.float64),
            bool(self.with_sums),
            int(self.take),
        )


def _ship(points: DataFrame, payload):
    """Return a zero-argument loader for the payload inside tasks."""
    size = sum(m[4].nbytes + (0 if m[6] is None else m[6].nbytes) for m in payload)
    if size > CLOSURE_PAYLOAD_LIMIT:
        try:
            handle = points.sparkSession.sparkContext.broadcast(payload)
            return lambda: handle.value
        except Exception:  # sessions without a SparkContext (Spark Connect) ship the closure
            pass
    return lambda: payload


def point_matrix(vectors) -> np.ndarray:
    """An Arrow column of feature vectors as a matrix; null, ragged and non-finite points raise."""
    import pyarrow.compute as pc

    widths = pc.list_value_length(vectors)
    if vectors.null_count or len(pc.unique(widths)) > 1:
        raise ValueError("feature vectors must be non-null and of equal length")
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64, copy=False)
    if not np.isfinite(flat).all():
        raise ValueError("feature vectors must hold finite numbers only")
    # Column by column, as distances and sums read it.
    return np.asfortranarray(flat.reshape(len(vectors), -1))


def point_blocks(points: DataFrame, features_col: str = "features") -> DataFrame:
    """The points of each partition as matrices of many rows, stored column by column in ``features_col``.

    Null, ragged and non-finite points raise.
    """
    def run(batches):
        import numpy as np
        import pyarrow as pa

        def block(parts):
            x = np.concatenate(parts)
            matrix = pa.StructArray.from_arrays([pa.array([x.shape[1]], pa.int32()), pa.array([x.tobytes("F")], pa.binary())],
                                                names=["width", "numbers"])
            return pa.RecordBatch.from_arrays([matrix], names=[features_col])

        held, count = [], 0
        for batch in batches:
            if batch.num_rows == 0:
                continue
            x = point_matrix(batch.column(0))
            size = max(1, BLOCK_VALUES // max(1, x.shape[1]))
            for start in range(0, len(x), size):
                part = x[start:start + size]
                if held and count + len(part) > size:
                    yield block(held)
                    held, count = [], 0
                held.append(part)
                count += len(part)
        if held:
            yield block(held)

    return points.select(features_col).mapInArrow(run, BLOCKS_SCHEMA.format(name=features_col))


def matrices(column):
    """The points in an Arrow column of feature vectors or of blocks, as matrices."""
    import pyarrow as pa

    if not pa.types.is_struct(column.type):
        yield point_matrix(column)
        return
    for width, numbers in zip(column.field(0).to_pylist(), column.field(1)):
        yield np.frombuffer(numbers.as_buffer(), dtype=np.float64).reshape((-1, width), order="F")


def nearest(x: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Position of each row's nearest centroid (the first on ties) and the squared distance to it."""
    best = np.full(len(x), np.inf)
    label = np.zeros(len(x), dtype=np.int64)
    for start in range(0, len(x), BLOCK_ROWS):
        block = x[start:start + BLOCK_ROWS]
        diff, acc = np.empty(len(block)), np.empty(len(block))
        near, at = best[start:start + BLOCK_ROWS], label[start:start + BLOCK_ROWS]
        for c, row in enumerate(centroids):
            acc.fill(0.0)
            for j, value in enumerate(row):
                np.subtract(block[:, j], value, out=diff)
                np.multiply(diff, diff, out=diff)
                np.add(acc, diff, out=acc)
            better = acc < near
            np.copyto(near, acc, where=better)
            np.copyto(at, c, where=better)
    return label, best


def _task_function(load, grouped: bool, mode: str):
    def run(batches):
        import numpy as np
        import pyarrow as pa
        import pyarrow.compute as pc

        models = load()
        by_group = {}
        for m in models:
            by_group.setdefault(m[1], []).append(m)
        partial = {}
        candidates = {}
        for batch, x_all in ((batch, x) for batch in batches if batch.num_rows for x in matrices(batch.column(0))):
            point_ids = batch.column(2).to_numpy(zero_copy_only=False) if mode == "candidates" else None
            if grouped:
                encoded = batch.column(1).dictionary_encode()
                codes = pc.fill_null(encoded.indices, -1).to_numpy(zero_copy_only=False)
                order = np.argsort(codes, kind="stable")
                keys = encoded.dictionary.to_pylist()
                bounds = np.searchsorted(codes[order], np.arange(len(keys) + 1))
                parts = [(by_group[key], order[bounds[code]:bounds[code + 1]]) for code, key in enumerate(keys) if key in by_group]
            else:
                parts = [(by_group.get(None, []), None)]
            for group_models, rows in parts:
                x_group = x_all if rows is None else np.asfortranarray(x_all[rows])
                for model, _, dim, ids, centroids, prev_ids, prev_centroids, with_sums, take in group_models:
                    x = x_group[:, :dim]
                    label, best = nearest(x, centroids)
                    if mode == "candidates":
                        pid = point_ids if rows is None else point_ids[rows]
                        order = np.lexsort((np.unique(pid, return_inverse=True)[1], -best))[:take]
                        found = candidates.setdefault(model, [])
                        for i in order:
                            found.append((pid[i], float(best[i]), int(ids[label[i]]), x[i].tolist()))
                        found.sort(key=lambda row: (-row[1], row[0]))
                        del found[take:]
                        continue
                    k = centroids.shape[0]
                    acc = partial.get(model)
                    if acc is None:
                        acc = [np.zeros(k), np.zeros((k, dim)) if with_sums else None, np.zeros(k), 0.0, ids]
                        partial[model] = acc
                    acc[0] += np.bincount(label, minlength=k)
                    acc[2] += np.bincount(label, weights=best, minlength=k)
                    if with_sums:
                        for j in range(dim):
                            acc[1][:, j] += np.bincount(label, weights=x[:, j], minlength=k)
                    if prev_centroids is not None:
                        prev_label, _ = nearest(x, prev_centroids)
                        acc[3] += float(np.count_nonzero(prev_ids[prev_label] != ids[label]))
        if mode == "candidates":
            cols = ([], [], [], [], [])
            for model, found in candidates.items():
                for pid, dist, cid, vec in found:
                    cols[0].append(model)
                    cols[1].append(pid)
                    cols[2].append(dist)
                    cols[3].append(cid)
                    cols[4].append(vec)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(cols[0], pa.int32()),
                    pa.array(cols[1]),
                    pa.array(cols[2], pa.float64()),
                    pa.array(cols[3], pa.int32()),
                    pa.array(cols[4], pa.list_(pa.float64())),
                ],
                names=["model", "point_id", "sq_distance", "cluster_id", "features"],
            )
            return
        models_out, clusters_out, stats_out, values_out = [], [], [], []
        for model, (counts, sums, sq, changed, ids) in partial.items():
            k = counts.shape[0]
            models_out.append(np.full(k, model))
            clusters_out.append(ids)
            stats_out.append(np.full(k, -1))
            values_out.append(counts)
            models_out.append(np.full(k, model))
            clusters_out.append(ids)
            stats_out.append(np.full(k, -2))
            values_out.append(sq)
            models_out.append(np.array([model]))
            clusters_out.append(np.array([-1]))
            stats_out.append(np.array([-3]))
            values_out.append(np.array([changed]))
            if sums is not None:
                dim = sums.shape[1]
                models_out.append(np.full(k * dim, model))
                clusters_out.append(np.repeat(ids, dim))
                stats_out.append(np.tile(np.arange(dim), k))
                values_out.append(sums.reshape(-1))
        if not models_out:
            return
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(np.concatenate(models_out).astype(np.int32)),
                pa.array(np.concatenate(clusters_out).astype(np.int32)),
                pa.array(np.concatenate(stats_out).astype(np.int32)),
                pa.array(np.concatenate(values_out).astype(np.float64)),
            ],
            names=["model", "cluster_id", "stat", "value"],
        )

    return run


def task_partials(points: DataFrame, models: list[KernelModel], features_col: str = "features",
                  group_col: str | None = None) -> DataFrame:
    """Per-task partial statistics: ``(model, cluster_id, stat, value)``, several rows per key."""
    payload = [m.payload() for m in models]
    load = _ship(points, payload)
    grouped = group_col is not None
    cols = [F.col(features_col), F.col(group_col) if grouped else F.lit(None).cast("string")]
    return points.select(*cols).mapInArrow(_task_function(load, grouped, "stats"), PARTIALS_SCHEMA)


def partial_statistics(points: DataFrame, models: list[KernelModel], features_col: str = "features",
                       group_col: str | None = None) -> DataFrame:
    """Per ``(model, cluster_id, stat)`` totals over all points, as a small DataFrame.

    ``stat`` is a coordinate index for sums, :data:`STAT_COUNT`,
    :data:`STAT_SQ_DISTANCE`, or :data:`STAT_CHANGED` (cluster_id -1).
    """
    partials = task_partials(points, models, features_col, group_col)
    # One value per task and key, added in ascending order so that a rerun gives the same bits.
    total = F.aggregate(F.array_sort(F.collect_list("value")), F.lit(0.0), lambda done, value: done + value)
    return partials.groupBy("model", "cluster_id", "stat").agg(total.alias("value"))


def partial_rows_bound(points: DataFrame, models: list[KernelModel]) -> int:
    """Upper bound on the per-task partial rows one pass produces."""
    per_task = sum(len(m.ids) * (m.dim + 2) + 1 for m in models)
    return points.rdd.getNumPartitions() * per_task


def _orderable_id(points: DataFrame, id_col: str):
    """Integral ids as bigint; ids of lines in text files, which are structs, as text that sorts like them."""
    kind = points.schema[id_col].dataType
    if not isinstance(kind, T.StructType):
        return F.col(id_col) if isinstance(kind, T.StringType) else F.col(id_col).cast("bigint")
    parts = [F.col(id_col)[f.name].cast("string") for f in kind]
    return F.concat_ws(":", *(p if isinstance(f.dataType, T.StringType) else F.lpad(p, 20, "0") for p, f in zip(parts, kind)))


def farthest_candidates(points: DataFrame, models: list[KernelModel], id_col: str, features_col: str = "features",
                        group_col: str | None = None) -> DataFrame:
    """For each model, its ``take`` points farthest from their nearest centroid.

    Every task keeps its own top ``take`` per model (farthest first, lower id
    first on ties); the final cut is a window over those few rows.
    """
    from pyspark.sql import Window

    payload = [m.payload() for m in models]
    load = _ship(points, payload)
    grouped = group_col is not None
    cols = [F.col(features_col), F.col(group_col) if grouped else F.lit(None).cast("string"),
            _orderable_id(points, id_col).alias("point_id")]
    source = points.select(*cols)
    schema = CANDIDATES_SCHEMA.format(id_type=source.schema["point_id"].dataType.simpleString())
    found = source.mapInArrow(_task_function(load, grouped, "candidates"), schema)
    takes = F.create_map(*[x for m in models for x in (F.lit(int(m.model)), F.lit(int(m.take)))])
    rank = F.row_number().over(Window.partitionBy("model").orderBy(F.desc("sq_distance"), F.asc("point_id")))
    most = max(m.take for m in models)  # a literal limit is applied per task, before the shuffle
    return found.withColumn("rank", rank).filter(F.col("rank") <= most).filter(F.col("rank") <= takes[F.col("model")])
