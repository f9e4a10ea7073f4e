"""A separate fit for every group of points, for any number of groups.

The points of an ordinary group travel to one task, in order, and the whole Lloyd loop runs
there, so neither centroids nor settings pass through the driver.  A group with very many
points would not fit into a task; such groups are few, and share the distributed loop of
:mod:`centrifuge.plans.lloyd`.  Models are rows, and labelling joins them to their points.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from centrifuge.functions.distances import squared_distance
from centrifuge.plans.kernel import nearest, point_matrix
from centrifuge.plans.lloyd import DEFAULT_TOL, FitSpec, fit_many

#: Groups with more points than this are fitted by the distributed loop.
LARGEST_LOCAL_GROUP = 500_000
_MODEL = "clusters array<struct<cluster_id: int, centroid: array<double>, size: bigint>>, iterations int, converged boolean"


def fit_in_memory(x: np.ndarray, spec: FitSpec) -> tuple[np.ndarray, np.ndarray, np.ndarray, int, bool]:
    """The fit of one group whose points ``x`` are in order: ids, centroids, sizes, passes and whether it converged."""
    ids, centroids, before = np.arange(spec.k), np.array(x[:spec.k]), None
    tol = spec.tol or DEFAULT_TOL[spec.stop]
    threshold = tol ** 2 * x.shape[1] * spec.k if spec.stop == "absolute" else tol * float(x.var(axis=0).mean())
    passes, stopped = 0, False
    while not stopped and (spec.max_iter is None or passes < spec.max_iter):
        at, distance = nearest(x, centroids)
        counts = np.bincount(at, minlength=len(ids)).astype(np.float64)
        sums = np.stack([np.bincount(at, weights=column, minlength=len(ids)) for column in x.T], axis=1)
        empty = np.flatnonzero(counts == 0)
        if len(empty) and spec.empty == "relocate":
            for target, far in zip(empty, np.argsort(-distance, kind="stable")):
                counts[at[far]] -= 1
                sums[at[far]] -= x[far]
                counts[target], sums[target] = 1, x[far]
        moved = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centroids)
        kept = (counts > 0) | (spec.empty != "drop")
        shift = float(((moved - centroids) ** 2).sum(axis=1)[kept].sum())
        same = before is not None and bool((before == ids[at]).all())
        stopped = shift < threshold if spec.stop == "absolute" else shift <= threshold or same
        before, ids, centroids = ids[at], ids[kept], moved[kept]
        passes += 1
    sizes = np.bincount(nearest(x, centroids)[0], minlength=len(ids))
    return ids, centroids, sizes, passes, stopped


def _local_fits(points: DataFrame, spec: FitSpec, group_col: str, id_col: str, features_col: str) -> DataFrame:
    """One shuffle brings every group's points to one task, ordered by id."""
    kind = T.StructType([T.StructField(group_col, points.schema[group_col].dataType)])
    schema = T.StructType([*kind.fields, *T.StructType.fromDDL(_MODEL).fields])
    clusters = pa.list_(pa.struct([("cluster_id", pa.int32()), ("centroid", pa.list_(pa.float64())), ("size", pa.int64())]))

    def fitted(groups, parts):
        rows = [fit_in_memory(point_matrix(pa.concat_arrays(part)), spec) for part in parts]
        models = [[{"cluster_id": int(i), "centroid": c.tolist(), "size": int(n)} for i, c, n in zip(ids, centroids, sizes)]
                  for ids, centroids, sizes, _, _ in rows]
        return pa.RecordBatch.from_arrays(
            [pa.concat_arrays(groups), pa.array(models, clusters), pa.array([row[3] for row in rows], pa.int32()),
             pa.array([row[4] for row in rows], pa.bool_())], schema.names)

    def run(batches):
        here, groups, parts = None, [], []
        for batch in batches:
            codes = batch.column(0).dictionary_encode().indices.to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(codes)) + 1), len(codes)]
            for first, last in zip(cuts, cuts[1:]):
                group, part = batch.column(0).slice(first, 1), batch.column(1).slice(first, last - first)
                if groups and group.equals(here):
                    parts[-1].append(part)
                    continue
                if len(groups) >= 1000:
                    yield fitted(groups, parts)
                    groups, parts = [], []
                here = group
                groups.append(group)
                parts.append([part])
        if groups:
            yield fitted(groups, parts)

    # Fitting takes far longer than its input suggests, so the number of tasks is set and not left to the size of the rows.
    tasks = int(points.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = points.select(group_col, features_col, id_col).repartition(tasks, group_col).sortWithinPartitions(group_col, id_col)
    return ordered.select(group_col, features_col).mapInArrow(run, schema)


def fit_groups(points: DataFrame, spec: FitSpec, group_col: str, id_col: str = "id", features_col: str = "features") -> DataFrame:
    """Fit every group with at least ``spec.k`` points on its own: ``(group, clusters, iterations, converged)``.

    ``clusters`` lists each final cluster's id, centroid and size.  Groups may differ in width; the
    points of one group may not.  Seeds are a group's first k points by id.  Points without a group
    take no part.  ``spec`` holds for all groups; its own group and initial centroids are not used.
    """
    spec.validate()
    spark = points.sparkSession
    points = points.where(F.col(group_col).isNotNull())
    counts = points.groupBy(group_col).agg(F.count("*").alias("points"), F.max(F.size(features_col)).alias("width"))
    large = counts.where(F.col("points") > max(LARGEST_LOCAL_GROUP, spec.k)).collect()
    small = counts.where(F.col("points").between(spec.k, LARGEST_LOCAL_GROUP)).select(group_col)
    if not large:
        return _local_fits(points.join(small, group_col, "left_semi"), spec, group_col, id_col, features_col)
    rows = []
    for width in sorted({row["width"] for row in large}):
        names = [row[group_col] for row in large if row["width"] == width]
        specs = [FitSpec(k=spec.k, max_iter=spec.max_iter, stop=spec.stop, tol=spec.tol, empty=spec.empty, dim=width, group=name) for name in names]
        chosen = F.broadcast(spark.createDataFrame([(name,) for name in names], T.StructType([points.schema[group_col]])))
        own = points.join(chosen, group_col, "left_semi")
        for name, result in zip(names, fit_many(own, specs, id_col=id_col, features_col=features_col, group_col=group_col)):
            clusters = [(i, centroid, int(size)) for (i, centroid), size in zip(result.centroid_pairs(), result.sizes)]
            rows.append((name, clusters, result.iterations, result.converged))
    few = F.broadcast(spark.createDataFrame([(row[group_col],) for row in large], T.StructType([points.schema[group_col]])))
    others = points.join(few, group_col, "left_anti").join(small, group_col, "left_semi")
    local = _local_fits(others, spec, group_col, id_col, features_col)
    return local.union(spark.createDataFrame(rows, local.schema))


def assign_to_models(points: DataFrame, models: DataFrame, group_col: str, features_col: str = "features") -> DataFrame:
    """Add ``cluster_id``, ``sq_distance`` and all columns of ``models`` to the points; null where a group has no model.

    The nearest centroid wins, the lowest id on ties.  The few models of very large groups travel
    to their points; the others meet them by group.
    """
    size = F.aggregate("clusters", F.lit(0).cast("bigint"), lambda total, c: total + c["size"])
    large = F.broadcast(models.where(size > LARGEST_LOCAL_GROUP))
    joined = points.join(large, group_col).unionByName(
        points.join(large, group_col, "left_anti").join(models.where(size <= LARGEST_LOCAL_GROUP), group_col, "left"))
    distances = F.transform("clusters", lambda c: F.struct(squared_distance(features_col, c["centroid"]).alias("d"), c["cluster_id"].alias("i")))
    return (joined.withColumn("_nearest", F.array_min(distances))
            .withColumns({"cluster_id": F.col("_nearest.i"), "sq_distance": F.col("_nearest.d")}).drop("_nearest"))
