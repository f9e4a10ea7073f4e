"""The code paths taken at scale give the same fits as the small-input paths.

Thresholds are lowered so that test-sized inputs take them: partials summed
by Spark instead of on the driver, centroids shipped as a broadcast variable,
models fitted in several batches.
"""

import numpy as np
import pytest
from pyspark.sql import types as T

from centrifuge.plans import kernel, lloyd
from centrifuge.plans.lloyd import FitSpec, fit_many
from tests.conftest import points_frame


def _points(spark):
    rng = np.random.default_rng(7)
    centers = rng.normal(scale=8, size=(5, 3))
    x = centers[rng.integers(0, 5, 600)] + rng.normal(size=(600, 3))
    return points_frame(spark, x.tolist()).repartition(6)


SPECS = [FitSpec(k=k, max_iter=40) for k in (2, 3, 5)] + [FitSpec(k=4, max_iter=60, stop="variance", empty="relocate")]


def _fits(spark):
    return fit_many(_points(spark), [FitSpec(**{**s.__dict__}) for s in SPECS])


@pytest.fixture(scope="module")
def baseline(spark):
    return _fits(spark)


def _same(a, b):
    for x, y in zip(a, b):
        assert x.iterations == y.iterations and x.converged == y.converged
        assert x.ids.tolist() == y.ids.tolist()
        assert np.allclose(x.centroids, y.centroids, rtol=1e-12, atol=1e-12)
        assert x.sizes.tolist() == y.sizes.tolist()


def test_partials_summed_by_spark(spark, baseline, monkeypatch):
    monkeypatch.setattr(lloyd, "DIRECT_PARTIAL_ROWS", 0)
    _same(_fits(spark), baseline)


def test_centroids_as_broadcast(spark, baseline, monkeypatch):
    monkeypatch.setattr(kernel, "CLOSURE_PAYLOAD_LIMIT", 0)
    _same(_fits(spark), baseline)


def test_models_in_batches(spark, baseline, monkeypatch):
    monkeypatch.setattr(lloyd, "PASS_VALUE_BUDGET", 1)
    _same(_fits(spark), baseline)


def test_inputs_cached_by_the_caller_in_one_partition(spark, baseline):
    points = _points(spark).coalesce(1).persist()
    try:
        _same(fit_many(points, [FitSpec(**{**s.__dict__}) for s in SPECS]), baseline)
    finally:
        points.unpersist()


def test_passes_read_blocks_of_points(spark, baseline, monkeypatch):
    monkeypatch.setattr(kernel, "BLOCK_VALUES", 60, raising=False)
    read, collect = [], lloyd._collect_stats

    def counted(scan, *args):
        read.append(scan.count())
        return collect(scan, *args)

    monkeypatch.setattr(lloyd, "_collect_stats", counted)
    _same(_fits(spark), baseline)
    assert 6 <= max(read) <= 60  # 600 points


def test_struct_ids_are_cached_field_by_field(spark):
    rows = [((f, p), [float(10 * f + p)]) for f in range(2) for p in range(3)]
    points = spark.createDataFrame(rows, "id struct<file: int, pos: int>, features array<double>")
    view, cache = lloyd._cached(points, ["id", "features"])
    try:
        assert not any(isinstance(f.dataType, T.StructType) for f in cache.schema)
        assert view.dtypes == points.dtypes
        assert [(tuple(r["id"]), r["features"]) for r in view.orderBy("id").collect()] == rows
    finally:
        cache.unpersist()
