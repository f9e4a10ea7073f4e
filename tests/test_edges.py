"""Bad points, text of any width, and jobs that are run again or find nothing to do."""

import os
import subprocess
import sys

import numpy as np
import pytest
from pyspark.errors import PySparkException

from centrifuge.functions.numbers import is_decimal
from centrifuge.jobs import embeddings, landed_lines, orders, runs
from centrifuge.operators.assignment import assign_nearest
from centrifuge.plans.lloyd import FitSpec, fit, fit_many, fit_predict
from centrifuge.sources import landed
from centrifuge.streaming import jobs as streams
from pyspark.sql import functions as F


@pytest.mark.parametrize("bad", ["array(1.0D)", "cast(null as array<double>)", "array(1.0D, null)", "array(1.0D, double('NaN'))",
                                 "array(1.0D, double('Infinity'))"])
def test_bad_points_raise(spark, bad):
    points = spark.range(8).selectExpr("id", f"if(id = 5, {bad}, array(double(id), 1.0D)) as features")
    with pytest.raises(PySparkException):
        assign_nearest(points, [(0, [0.0, 0.0])]).collect()
    with pytest.raises(PySparkException):
        fit(points, 2)


@pytest.mark.parametrize("dim", [8, 40, 64])
def test_labels_agree_with_sizes_for_leading_features(spark, data_root, dim):
    points = embeddings.points(spark, os.path.join(data_root, "sf0.001"))
    result, labels = fit_predict(points, 4, dim=dim, id_col="vec_id")
    counts = {r["cluster_id"]: r["count"] for r in labels.groupBy("cluster_id").count().collect()}
    assert [counts.get(i, 0) for i in result.ids.tolist()] == result.sizes.tolist()


def test_a_large_model_can_label(spark):
    centroids = np.arange(1_200_000, dtype=float).reshape(-1, 4)
    points = spark.range(3).selectExpr("id", "transform(sequence(0, 3), j -> double(id * 400 + j)) as features")
    assert [r["cluster_id"] for r in assign_nearest(points, centroids).orderBy("id").collect()] == [0, 100, 200]


def test_many_groups_and_a_hot_one(spark):
    points = spark.range(9000).selectExpr("id", "if(id < 3000, 0, id div 3) as site", "array(double(id * 7 % 101), double(id % 13)) as features")
    groups = [0, *range(1000, 3000, 97)]
    results = fit_many(points, [FitSpec(k=2, group=g) for g in groups], group_col="site")
    for group, result in list(zip(groups, results))[:4]:
        alone = fit(points.where(F.col("site") == group), 2)
        assert result.sizes.tolist() == alone.sizes.tolist() and np.allclose(result.centroids, alone.centroids)


def test_text_of_unstated_width_with_relocation(spark, tmp_path):
    lines = ["x,y,label", *["1.0,1.0,a"] * 3, "9.0,9.0,b", "5.0,1.0,c", "1.0,b", ""]
    (tmp_path / "points.csv").write_text("\n".join(lines))
    points = landed.read_labeled_points(spark, str(tmp_path))
    result, labels = fit_predict(points, 3, empty="relocate")
    assert points.count() == 5 and sorted(result.sizes.tolist()) == [1, 1, 3] and labels.count() == 5
    assert landed.read_labeled_rejects(spark, str(tmp_path)).count() == 2


def test_numbers_end_where_the_text_ends(spark):
    row = spark.range(1).select(is_decimal(F.lit("3\n")).alias("a"), is_decimal(F.lit("3\r")).alias("b"), is_decimal(F.lit("3")).alias("c")).first()
    assert tuple(row) == (False, False, True)


def test_inf_is_text_in_a_headerless_table(spark):
    table = spark.createDataFrame([("nan", "inf"), ("-infinity", "1"), (" -NaN ", "1")], "_c0 string, _c1 string")
    types = {r["name"]: r["type"] for r in landed.infer_positional_types(table, 2).collect()}
    assert types == {"_c0": "double", "_c1": "string"}
    assert [str(r["_c0"]) for r in landed.typed_positional_table(table, types).collect()] == ["nan", "-inf", "nan"]


def test_files_of_any_width_load_completely(spark, tmp_path):
    (tmp_path / "plain.txt").write_text("1 2 3 4\n5 6 7 8\n\n9 9\n")
    (tmp_path / "wide.csv").write_text("1,2,3,4,5,6,a\n1,2\n")
    points = landed.read_unlabeled_points(spark, str(tmp_path / "plain.txt")).orderBy("id").collect()
    assert [r["features"] for r in points] == [[1.0, 2.0, 3.0, 4.0], [5.0, 6.0, 7.0, 8.0]]
    table = landed.read_csv_table(spark, str(tmp_path / "wide.csv")).drop("id").collect()
    assert list(map(tuple, table)) == [(1.0, 2.0, 3.0, 4.0, 5.0, 6.0, "a"), (1.0, 2.0, None, None, None, None, None)]


def test_a_second_run_replaces_the_first_and_strangers_stop_it(spark, tmp_path):
    lines = [(i, "f", i, f"{i % 5},{i % 7},1,2,x", None) for i in range(40)]
    spark.createDataFrame(lines, landed.LANDED_SCHEMA).write.parquet(str(tmp_path / "point_lines.parquet"))
    out = tmp_path / "out"
    for k in (3, 2):
        landed_lines.text_fit_tuple_output(spark, str(tmp_path), k=k, out_dir=str(out))
        assert landed_lines.latest_tuple_text(spark, str(out)).count() == k
    for stranger in (out / "notes.txt", out / "centroids" / "old"):
        stranger.write_text("mine")
        files = sorted(map(str, out.rglob("*")))
        with pytest.raises(ValueError, match=stranger.name):
            landed_lines.text_fit_tuple_output(spark, str(tmp_path), k=2, out_dir=str(out))
        assert sorted(map(str, out.rglob("*"))) == files
        stranger.unlink()


def test_resuming_does_not_depend_on_earlier_calls(spark, data_root, tmp_path):
    base = os.path.join(data_root, "sf0.001")
    first = runs.resume_fit_from_snapshot(spark, base, str(tmp_path))
    rows = sorted(map(tuple, first.select("run_id", "iteration", "cluster_id").collect()))
    again = runs.resume_fit_from_snapshot(spark, base)
    assert rows and sorted(map(tuple, again.select("run_id", "iteration", "cluster_id").collect())) == rows


def test_stream_without_valid_lines(spark, data_root, tmp_path):
    base = os.path.join(data_root, "sf0.001")
    for name in ("fit_runs", "centroid_files"):
        spark.read.parquet(f"{base}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    spark.read.parquet(f"{base}/point_lines.parquet").limit(3).withColumn("value", F.lit("no point")).write.parquet(f"{tmp_path}/point_lines.parquet")
    assert streams.stream_assign_point_lines(spark, str(tmp_path), f"{tmp_path}/out").count() == 0


def test_the_latest_run_scores_streams(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    chosen = streams.stream_model_choice(spark, base).collect()
    requests = spark.read.parquet(f"{base}/fit_runs.parquet").where("input_table = 'point_lines' and k = 4 and dim = 4")
    stored = {r.run_id for r in spark.read.parquet(f"{base}/centroid_files.parquet").select("run_id").distinct().collect()}
    latest = max((r.submitted_at, r.run_id) for r in requests.collect() if r.run_id in stored)
    assert {r.run_id for r in chosen} == {latest[1]} and sorted(r.cluster_id for r in chosen) == [0, 1, 2, 3]


def test_customer_features_and_segments(spark, tmp_path):
    frames = {
        "customer": ([(i,) for i in range(1, 8)], "c_custkey bigint"),
        "orders": ([(10, 1, 100.0, "2024-01-01"), (11, 1, 50.0, "2024-01-11"), (12, 2, 10.0, "2024-01-06"), (13, 9, 5.0, "2025-01-01"),
                    (14, 3, None, "2024-01-02"), (15, 3, float("nan"), "2024-01-02"), (16, 4, 1.0, "2024-01-01"), (17, 5, 2.0, "2024-01-01"),
                    (18, 6, 3.0, "2024-01-01")], "o_orderkey bigint, o_custkey bigint, o_totalprice double, o_orderdate string"),
        "lineitem": ([(10, "R"), (10, "R"), (11, "N"), (11, None), (12, "r")], "l_orderkey bigint, l_returnflag string"),
    }
    for name, (rows, schema) in frames.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    found = {r.c_custkey: r for r in orders.segment_customers(spark, str(tmp_path), out=f"{tmp_path}/profile").collect()}
    assert sorted(found) == [1, 2, 4, 5, 6] and tuple(found[1])[2:] == (2, 150.0, 0, 0.5) and tuple(found[2])[2:] == (1, 10.0, 5, 0.0)
    assert sum(r.customers for r in spark.read.parquet(f"{tmp_path}/profile").collect()) == 5


def test_a_local_session_needs_no_checkpoint_folder():
    """In a process of its own, since the other tests' session has one."""
    program = """
from pyspark.sql import SparkSession
from centrifuge.session import checkpoint_dir, fresh_output_dir
spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").getOrCreate()
spark.range(3).write.parquet(fresh_output_dir(spark, "numbers"))
assert checkpoint_dir(spark) == checkpoint_dir(spark) and spark.range(3).checkpoint().count() == 3
"""
    subprocess.run([sys.executable, "-c", program], check=True, cwd=os.path.dirname(os.path.dirname(landed_lines.__file__)) + "/..")
