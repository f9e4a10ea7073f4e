"""Separate fits for many groups: in a task, in the distributed loop, and for real customers."""

import random

import pytest
from pyspark.sql import functions as F

from centrifuge.jobs.orders import order_levels_by_customer
from centrifuge.plans import group_fits
from centrifuge.plans.lloyd import FitSpec, fit_many


def grouped_points(spark, groups, seed=1):
    """Whole numbers, so that sums are exact in any order; some groups repeat points, one is too small."""
    rng = random.Random(seed)
    rows = [(i, f"g{rng.randrange(groups)}", [float(rng.randrange(30)), float(rng.randrange(4))]) for i in range(groups * 14)]
    rows += [(10_000 + i, "same", [5.0, 5.0]) for i in range(6)] + [(20_000, "small", [1.0, 1.0]), (20_001, None, [1.0, 1.0])]
    return spark.createDataFrame(rows, "id bigint, grp string, features array<double>")


@pytest.mark.parametrize("settings", [{}, {"stop": "variance", "empty": "relocate", "max_iter": 100}, {"empty": "drop"}])
def test_local_and_distributed_fits_agree(spark, monkeypatch, settings):
    points = grouped_points(spark, 25).cache()
    found = {}
    for most in (500_000, 14, 2):
        monkeypatch.setattr(group_fits, "LARGEST_LOCAL_GROUP", most)
        models = group_fits.fit_groups(points, FitSpec(k=3, **settings), "grp").collect()
        found[most] = {r.grp: ([(c.cluster_id, c.centroid, c.size) for c in r.clusters], r.iterations, r.converged) for r in models}
    assert found[500_000] == found[14] == found[2] and len(found[2]) == 26 and "small" not in found[2]
    names = sorted(found[2])
    shared = fit_many(points.where("grp is not null"), [FitSpec(k=3, group=name, **settings) for name in names], group_col="grp")
    for name, fitted in zip(names, shared):
        clusters = [(i, c, int(n)) for (i, c), n in zip(fitted.centroid_pairs(), fitted.sizes)]
        assert found[2][name] == (clusters, fitted.iterations, fitted.converged)


def test_many_groups_and_a_hot_one(spark, monkeypatch):
    """A third of all points is in one group; every group's sizes add up."""
    monkeypatch.setattr(group_fits, "LARGEST_LOCAL_GROUP", 1000)
    points = spark.range(60_000).select(
        "id", F.when(F.col("id") % 3 == 0, F.lit(-1)).otherwise(F.floor(F.col("id") / 12)).alias("grp"),
        F.array((F.col("id") * 7919 % 101).cast("double")).alias("features"))
    models = group_fits.fit_groups(points, FitSpec(k=2), "grp").cache()
    sizes = {r.grp: r.n for r in models.selectExpr("grp", "aggregate(clusters, 0L, (s, c) -> s + c.size) as n").collect()}
    assert sizes[-1] == 20_000 and len(sizes) == 5001 and sum(sizes.values()) == 60_000
    labelled = group_fits.assign_to_models(points, models, "grp")
    counted = labelled.groupBy("grp", "cluster_id").count().collect()
    clusters = {(r.grp, c.cluster_id): c.size for r in models.collect() for c in r.clusters if c.size}
    assert {(r.grp, r.cluster_id): r["count"] for r in counted} == clusters


def plain_levels(prices):
    """Three clusters of one customer's prices, pass by pass."""
    near = lambda p, cs: min(range(3), key=lambda i: ((p - cs[i]) ** 2, i))
    centroids = prices[:3]
    for _ in range(30):
        members = [[p for p in prices if near(p, centroids) == i] for i in range(3)]
        moved = [sum(m) / len(m) if m else c for m, c in zip(members, centroids)]
        shift = sum((a - b) ** 2 for a, b in zip(moved, centroids))
        centroids = moved
        if shift < 0.001 ** 2 * 3:
            break
    labels = [near(p, centroids) for p in prices]
    used = sorted({centroids[i] for i in labels})
    return [(used.index(centroids[i]) + 1, centroids[i]) for i in labels]


def test_order_levels_equal_plain_clustering(spark, tmp_path):
    rng = random.Random(7)
    orders = [(n, rng.choice((None, *range(12), 12, 12, 12)), rng.choice((None, float("nan"), 5.0, *(float(rng.randrange(9000)) for _ in range(20)))))
              for n in range(400)] + [(1000 + n, 77, 9.0) for n in range(4)] + [(2000, 78, 1.0), (2001, 78, 2.0)]
    rng.shuffle(orders)
    spark.createDataFrame(orders, "o_orderkey bigint, o_custkey bigint, o_totalprice double").write.parquet(f"{tmp_path}/orders.parquet")
    expected = {}
    for customer in range(79):
        own = sorted((n, price) for n, c, price in orders if c == customer and price is not None and price == price)
        if len(own) >= 3:
            expected |= {n: (customer, *level) for (n, _), level in zip(own, plain_levels([p for _, p in own]))}
    found = {r.o_orderkey: (r.o_custkey, r.level, r.typical_price) for r in order_levels_by_customer(spark, str(tmp_path)).collect()}
    assert found.keys() == expected.keys()
    assert all(found[n][:2] == expected[n][:2] and found[n][2] == pytest.approx(expected[n][2]) for n in expected)
