"""Codebooks, silhouettes and datasets of unstated width, against small cases worked out in full."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from centrifuge.jobs import specimens, text_datasets, vector_points
from centrifuge.operators.silhouette import cluster_moments, silhouette


def test_codes_are_the_nearest_entries(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.001"
    books = str(tmp_path / "books")
    rows = vector_points.compress_vector_points(spark, folder, out=books).collect()
    entries = np.zeros((4, 16, 4))
    for r in spark.read.parquet(books).collect():
        entries[r["block"], r["code"]] = r["centroid"]
    vectors = {r["point_id"]: np.array(r["features"]) for r in vector_points.points(spark, folder).collect()}
    assert len(rows) == len(vectors)
    for r in rows:
        distances = ((entries - vectors[r["point_id"]].reshape(4, 1, 4)) ** 2).sum(axis=2)
        assert r["codes"] == distances.argmin(axis=1).tolist()
        assert r["sq_error"] == pytest.approx(distances.min(axis=1).sum())


def test_silhouette_equals_all_pairs(spark):
    rng = np.random.default_rng(5)
    x, label = rng.normal(size=(40, 3)), rng.integers(0, 3, 40) * 2
    x, label = np.vstack([x, x[:2], [[9, 9, 9]]]), np.append(label, [label[0], label[1], 7])
    frame = spark.createDataFrame([(i, v.tolist(), int(c)) for i, (v, c) in enumerate(zip(x, label))],
                                  "id int, features array<double>, label int")
    clusters = cluster_moments(frame, ["label"], 3)["label"]
    got = {r["id"]: r["s"] for r in frame.select("id", silhouette(F.col("features"), F.col("label"), clusters).alias("s")).collect()}
    distance = ((x[:, None] - x[None]) ** 2).sum(axis=2)
    for i in range(len(x)):
        own = (label == label[i]) & (np.arange(len(x)) != i)
        b = min(distance[i, label == c].mean() for c in set(label) - {label[i]})
        expected = (b - distance[i, own].mean()) / max(b, distance[i, own].mean()) if own.any() else 0
        assert got[i] == pytest.approx(expected)


def test_the_best_number_of_clusters_is_chosen(spark, data_root, tmp_path):
    rows = specimens.choose_k_specimens(spark, f"{data_root}/sf0.001", out=str(tmp_path / "out")).collect()
    best = max(rows, key=lambda r: (r["silhouette"], -r["k"]))
    assert [r["k"] for r in rows if r["chosen"]] == [best["k"]]
    written = spark.read.parquet(str(tmp_path / "out"))
    assert written.count() == specimens.points(spark, f"{data_root}/sf0.001").count()
    assert written.select("cluster_id").distinct().count() == best["clusters"]


def test_datasets_of_different_widths(spark, tmp_path):
    pairs = ["0,0,a", "0, 1 ,a", "10,0,b", "10,1,b", "0,50,c", "1e1,50,7", "x,1,a", "1,2,3,a", "  ", "nan,1,b"]
    lines = [("pairs", v) for v in pairs] + [("single", f"{v},s") for v in (1, 2, 30, 40, 41)]
    lines += [("tie", "1,2,a"), ("tie", "1,a"), ("words", "only"), (" pairs", "5,a")]
    rows = [(i, d, v) for i, (d, v) in enumerate(lines)]
    spark.createDataFrame(rows + rows[:3], "line_id bigint, dataset string, value string").write.parquet(str(tmp_path / "dataset_lines.parquet"))
    result = text_datasets.fit_text_datasets(spark, str(tmp_path), out=str(tmp_path / "out")).collect()
    found = {(r["dataset"], r["cluster_id"]): r for r in result}
    assert sorted(found) == [(d, i) for d in ("pairs", "single") for i in range(4)]
    assert {(r["dataset"], r["width"], r["rejected"]) for r in result} == {("pairs", 2, 3), ("single", 1, 0)}
    assert sum(r["size"] for r in result) == 11
    assert [found["single", i]["centroid"] for i in range(4)] == [[1.0], [2.0], [30.0], [40.5]]
    rejects = {r["line_id"]: r["reason"] for r in spark.read.parquet(str(tmp_path / "out/rejects")).collect()}
    assert rejects == {6: "not_a_number", 7: "field_count", 9: "not_finite", 15: "field_count", 17: "field_count"}
    labels = {r["line_id"]: (r["label"], r["cluster_id"]) for r in spark.read.parquet(str(tmp_path / "out/labels")).collect()}
    assert labels[5][0] == "7" and labels[14] == ("s", 3) and labels[16] == ("a", None) and len(labels) == 13
