"""The Lloyd engine on small exact inputs, against a NumPy loop, and its invariants."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from centrifuge.operators.assignment import assign_nearest, distance_table, two_nearest
from centrifuge.plans.lloyd import FitSpec, fit, fit_from_centroids, fit_many
from tests.conftest import points_frame
from tests.reference_lloyd import lloyd

BLOBS = [(0, 0), (3, 0), (0, 3), (9, 9), (12, 9), (9, 12)]


def test_blobs_history(spark):
    r = fit(points_frame(spark, BLOBS), 2)
    assert r.iterations == 3 and r.converged
    assert [s.total_shift for s in r.history[1:]] == [86.0625, 10.5625, 0.0]
    assert r.history[1].centroids.tolist() == [[0, 1.5], [8.25, 7.5]]
    assert r.centroids.tolist() == [[1, 1], [10, 10]]
    assert r.sizes.tolist() == [3, 3] and r.wcss == 24


@pytest.mark.parametrize("options,centroids,iterations,wcss", [
    ({"k": 1}, [[5.5, 5.5]], 2, 267),
    ({"k": 3}, [[1, 1], [10, 10], [4.5, 7.5]], 3, 24),
    ({"k": 2, "max_iter": 1}, [[0, 1.5], [8.25, 7.5]], 1, 55.6875),
])
def test_blobs_edge_cases(spark, options, centroids, iterations, wcss):
    k = options.pop("k")
    r = fit(points_frame(spark, BLOBS), k, **options)
    assert r.centroids.tolist() == centroids and r.iterations == iterations and r.wcss == pytest.approx(wcss)
    if "max_iter" in options:
        assert not r.converged


def test_stopping_rules_and_scale(spark):
    small = points_frame(spark, [(a * 1e-5, b * 1e-5) for a, b in BLOBS])
    absolute = fit(small, 2)
    assert absolute.iterations == 1 and absolute.wcss == pytest.approx(5.56875e-9)
    variance = fit(small, 2, stop="variance")
    assert variance.iterations == 3
    assert np.allclose(variance.centroids, [[1e-5, 1e-5], [1e-4, 1e-4]])
    assert variance.threshold == pytest.approx(0.002225 * 1e-10)


def test_tie_goes_to_lowest_id(spark):
    r = fit(points_frame(spark, [0, 2, 1]), 2)
    assert r.centroids.ravel().tolist() == [0.5, 2] and r.iterations == 2 and r.wcss == 0.5


@pytest.mark.parametrize("policy,ids,centroids,iterations,wcss", [
    ("keep", [0, 1, 2], [4, 1, 11], 3, 2),
    ("drop", [0, 2], [2, 11], 2, 8),
    ("relocate", [0, 1, 2], [1, 4, 11], 2, 2),
])
def test_duplicate_seeds_policies(spark, policy, ids, centroids, iterations, wcss):
    r = fit(points_frame(spark, [1, 1, 10, 4, 12]), 3, empty=policy)
    assert r.ids.tolist() == ids and r.centroids.ravel().tolist() == centroids
    assert r.iterations == iterations and r.wcss == wcss


def test_no_distance_ceiling(spark):
    r = fit(points_frame(spark, [0, 6e9]), 1)
    assert r.centroids.ravel().tolist() == [3e9] and r.iterations == 2 and r.wcss == pytest.approx(1.8e19)


def test_fewer_points_than_k_fails(spark):
    with pytest.raises(ValueError):
        fit(points_frame(spark, [1, 2]), 3)
    with pytest.raises(ValueError):
        fit(points_frame(spark, [1, 2]), 0)


def test_seeds_follow_id_not_partitions(spark):
    pts = points_frame(spark, [[float(i), float(i % 7)] for i in range(200)]).repartition(7)
    r = fit(pts, 3, max_iter=1)
    assert r.seeds.centroids.tolist() == [[0, 0], [1, 1], [2, 2]]


def _random_points(seed, n=300, d=3, groups=4):
    rng = np.random.default_rng(seed)
    centers = rng.normal(scale=10, size=(groups, d))
    return centers[rng.integers(0, groups, n)] + rng.normal(size=(n, d))


@pytest.mark.parametrize("seed", [1, 2])
@pytest.mark.parametrize("stop,empty", [("absolute", "keep"), ("variance", "keep"), ("absolute", "drop")])
def test_agrees_with_numpy_loop(spark, seed, stop, empty):
    x = _random_points(seed)
    expected = lloyd(x, 5, max_iter=50, stop=stop, empty=empty, tol=1e-3 if stop == "absolute" else 1e-4)
    got = fit(points_frame(spark, x.tolist()).repartition(5), 5, max_iter=50, stop=stop, empty=empty)
    assert got.iterations == expected["iterations"] and got.converged == expected["converged"]
    assert got.ids.tolist() == expected["ids"]
    assert np.allclose(got.centroids, expected["centroids"], rtol=1e-9, atol=1e-12)
    assert got.sizes.tolist() == expected["sizes"].tolist()
    assert got.wcss == pytest.approx(expected["wcss"], rel=1e-9)


def test_shared_pass_equals_separate_fits(spark):
    pts = points_frame(spark, _random_points(3).tolist()).persist()
    together = fit_many(pts, [FitSpec(k=k, max_iter=40) for k in range(1, 6)])
    for k, r in zip(range(1, 6), together):
        alone = fit(pts, k, max_iter=40)
        assert r.iterations == alone.iterations and np.allclose(r.centroids, alone.centroids)
    pts.unpersist()


def test_grouped_fits_equal_fits_per_group(spark):
    x = _random_points(4, n=400)
    rows = [(i, x[i].tolist(), "hot" if i % 3 else f"g{i % 2}") for i in range(len(x))]
    pts = spark.createDataFrame(rows, "id bigint, features array<double>, g string")
    groups = ["hot", "g0", "g1"]
    results = fit_many(pts, [FitSpec(k=3, group=g) for g in groups], group_col="g")
    for g, r in zip(groups, results):
        alone = fit(pts.filter(F.col("g") == g).drop("g"), 3)
        assert r.iterations == alone.iterations and np.allclose(r.centroids, alone.centroids)
        assert r.sizes.tolist() == alone.sizes.tolist()


def test_small_groups_are_skipped(spark):
    rows = [(0, [1.0], "a"), (1, [2.0], "a"), (2, [3.0], "b"), (3, [4.0], "b"), (4, [9.0], "b")]
    pts = spark.createDataFrame(rows, "id bigint, features array<double>, g string")
    a, b = fit_many(pts, [FitSpec(k=3, group="a"), FitSpec(k=3, group="b")], group_col="g", skip_small_groups=True)
    assert a is None and b is not None and b.n_points == 3


def test_from_given_centroids_and_history(spark):
    r = fit_from_centroids(points_frame(spark, BLOBS), [[0, 0], [3, 0]])
    h = r.history_frame(spark).orderBy("iteration", "cluster_id").collect()
    assert h[0]["size"] is None and h[0]["sq_shift"] is None
    assert [row["size"] for row in h if row["iteration"] == 1] == [2, 4]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(-50, 50), st.integers(-50, 50)), min_size=4, max_size=40),
       st.integers(1, 4))
def test_properties(spark, values, k):
    pts = points_frame(spark, [list(v) for v in values])
    r = fit(pts, k, max_iter=20)
    assert r.n_points == len(values)
    wcss = []
    for snap in r.history:
        d = np.stack([((np.array(values, float) - c) ** 2).sum(axis=1) for c in snap.centroids], axis=1)
        wcss.append(d.min(axis=1).sum())
    assert all(b <= a + 1e-9 for a, b in zip(wcss[1:], wcss[2:]))
    if k == 1:
        assert np.allclose(r.centroids[0], np.mean(np.array(values, float), axis=0))


def test_expression_and_kernel_assign_alike(spark):
    x = _random_points(5, n=500, d=6)
    pts = points_frame(spark, x.tolist())
    r = fit(pts, 4)
    labels = {row["id"]: row["cluster_id"] for row in assign_nearest(pts, r.centroid_pairs()).collect()}
    assert np.bincount(list(labels.values()), minlength=4).tolist() == r.sizes.tolist()


def test_distance_metrics(spark):
    pts = points_frame(spark, [(12, 9)])
    row = distance_table(pts, [(0, [0.0, 0.0])], "id").first()
    assert (row["sq_distance"], row["l2_distance"], row["l1_distance"]) == (225, 15, 21)
    ranked = two_nearest(pts, [(0, [12.0, 9.0]), (1, [12.0, 9.0]), (2, [0.0, 0.0])]).first()
    assert (ranked["best_id"], ranked["second_id"], ranked["best"], ranked["second"]) == (0, 1, 0, 0)
