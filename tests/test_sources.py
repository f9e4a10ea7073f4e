"""Parsing and writing rules on small rows built here, including odd ones."""

import datetime

import pytest
from pyspark.sql import functions as F

from centrifuge.functions.text import format_double, shortest_double
from centrifuge.jobs.orders import lineitem_text_lines
from centrifuge.sources.landed import (
    classify_labeled,
    classify_unlabeled,
    infer_positional_types,
    labeled_points,
    labeled_rejects,
    positional_fields,
    read_csv_table,
    read_labeled_points,
    read_unlabeled_points,
)
from centrifuge.sources.snapshots import parse_snapshots, read_centroids, write_centroids_tsv, write_centroids_tuples
from centrifuge.sources.tables import leading_dimensions, valid_vector_points, vector_point_rejects

T0 = datetime.datetime(2026, 3, 1)


def lines(spark, values):
    rows = [(i + 1, "f.csv", i + 1, v, T0) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "line_id bigint, file_name string, line_no int, value string, loaded_at timestamp")


def test_labeled_lines(spark):
    values = ["1,2,3,4,a", "1e3, 1.5 ,+2,.5,b", "1,2,3,4,", "   ", "\t", "x,y,z,w,label", "1,,3,4,a",
              "1,2,NaN,4,a", "1,2,3,-inf,a", "1,2,3,1e999,a", "1,2,3,a", "1,2,3,4,5,a", "1.2.3,2,3,4,a",
              "1,2,3,4, Mixed Case\r", "n/a,NaN,3,4,a"]
    df = lines(spark, values)
    got = {r["line_id"]: (r["features"], r["label"]) for r in labeled_points(df).collect()}
    assert got[1] == ([1.0, 2.0, 3.0, 4.0], "a")
    assert got[2] == ([1000.0, 1.5, 2.0, 0.5], "b")
    assert got[3] == ([1.0, 2.0, 3.0, 4.0], "")
    assert got[14] == ([1.0, 2.0, 3.0, 4.0], " Mixed Case\r")
    reasons = {r["line_id"]: r["reason"] for r in labeled_rejects(df).collect()}
    assert reasons == {6: "not_a_number", 7: "not_a_number", 8: "not_finite", 9: "not_finite", 10: "not_finite",
                       11: "field_count", 12: "field_count", 13: "not_a_number", 15: "not_a_number"}
    assert len(got) + len(reasons) + 2 == len(values)


def test_duplicate_deliveries_count_once(spark):
    df = lines(spark, ["1,2,3,4,a", "5,6,7,8,b"]).unionByName(lines(spark, ["1,2,3,4,a"]))
    assert labeled_points(df).count() == 2


def test_unlabeled_lines(spark):
    values = ["1 2 3", " 1 2 3", "1  2 3", "1\t2\t3", "1,5 2 3", "x 2 3", "1 2", "1 2 3 4", "", "-1e2 +.5 3.0"]
    df = lines(spark, values)
    parsed = {r["line_id"]: r for r in classify_unlabeled(df).collect()}
    valid = {i for i, r in parsed.items() if r["features"] is not None}
    assert valid == {1, 10}
    assert parsed[10]["features"] == [-100.0, 0.5, 3.0]
    assert parsed[9]["blank"] and parsed[9]["reason"] is None


def test_headerless_types(spark):
    df = lines(spark, ["1,2,3,4,a", "NaN,2,,4,b", "Infinity,x,3,4,c", "1,2,3"])
    fields = positional_fields(df)
    prof = {r["name"]: (r["type"], r["non_null"]) for r in infer_positional_types(fields).collect()}
    assert prof == {"_c0": ("double", 4), "_c1": ("string", 4), "_c2": ("double", 3), "_c3": ("double", 3),
                    "_c4": ("string", 3)}


def test_text_files_keep_order_across_files(spark, tmp_path):
    # two files: a small one with rows 0-19 and a larger one with 20-2999
    a, b = tmp_path / "in" / "a.csv", tmp_path / "in" / "b.csv"
    a.parent.mkdir()
    a.write_text("".join(f"{i},{i},x\n" for i in range(20)))
    b.write_text("\n".join(f"{i},{i},x" for i in range(20, 3000)) + "\n\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        pts = read_labeled_points(spark, str(tmp_path / "in"), n_fields=3)
        first = [r["features"][0] for r in pts.orderBy("id").limit(3).collect()]
        assert first == [0.0, 1.0, 2.0] and pts.count() == 3000
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    (tmp_path / "plain").mkdir()
    (tmp_path / "plain" / "p.txt").write_text("1 2\n3 4\n\n5  6\n")
    assert [r["features"] for r in read_unlabeled_points(spark, str(tmp_path / "plain"), 2).orderBy("id").collect()] \
        == [[1.0, 2.0], [3.0, 4.0]]
    table = read_csv_table(spark, str(tmp_path / "in"), 3)
    assert dict(table.dtypes) == {"id": "struct<file:string,start:bigint,pos:bigint>", "_c0": "double",
                                  "_c1": "double", "_c2": "string"}


@pytest.mark.parametrize("x", [1 / 3, 1e-4, 1e7, -7.5e9, 0.0, 0.001, 9999999.0, 1e23, 5e-324, 123.25, 2.5e-300])
def test_shortest_text_round_trips(x):
    text = shortest_double(x)
    assert float(text) == x
    assert ("E" in text) == (not (1e-3 <= abs(x) < 1e7) and x != 0)


def test_number_columns_as_text(spark):
    values = [0.5, 0.0, -0.0, 0.5, 1e-4, float("nan"), 1e7]
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, x double").coalesce(1)
    assert [r["t"] for r in rows.select("i", format_double("x").alias("t")).orderBy("i").collect()] \
        == ["0.5", "0.0", "-0.0", "0.5", "1.0E-4", "NaN", "1.0E7"]


def test_order_lines_are_sorted_before_they_become_text(spark):
    rows = [(2, 1, 5.0, 1e7, 0.0, 0.05, "A,B"), (1, 2, 3.0, 0.1, 0.1, 0.0, None), (1, 1, 4.0, 2.5, 0.0, 0.0, "N")]
    lines = lineitem_text_lines(spark.createDataFrame(
        rows, "l_orderkey long, l_linenumber int, l_quantity double, l_extendedprice double, l_discount double, l_tax double, l_returnflag string"))
    assert [r["value"] for r in lines.collect()] == ["4.0,2.5,0.0,0.0,N", "3.0,0.1,0.1,0.0,", "5.0,1.0E7,0.0,0.05,A B"]
    plan = lines._jdf.queryExecution().executedPlan().toString()
    assert plan.index("ArrowEvalPython") < plan.index("rangepartitioning")  # the sort would write each text twice


def test_centroid_text_formats(spark, tmp_path):
    cents = spark.createDataFrame([(0, [1 / 3, 1e-4, 1e7]), (1, [-0.5, 2.0, 6e9])], "cluster_id int, centroid array<double>")
    write_centroids_tuples(cents, str(tmp_path / "t"))
    text = "".join(p.read_text() for p in sorted((tmp_path / "t").glob("part-*")))
    assert text.splitlines() == ["(0,[0.3333333333333333,1.0E-4,1.0E7])", "(1,[-0.5,2.0,6.0E9])"]
    write_centroids_tsv(cents, str(tmp_path / "s"))
    back = sorted((r["cluster_id"], r["centroid"]) for r in read_centroids(spark, str(tmp_path / "s")).collect())
    assert back == [(0, [1 / 3, 1e-4, 1e7]), (1, [-0.5, 2.0, 6e9])]


def test_snapshot_rules(spark):
    # made-up snapshot lines: a repeat, a conflict, trailing white space, a blank line and a cut-off snapshot
    rows = [(1, 0, "0\t1.0,2.0"), (1, 0, "1\t3.0,4.0  \r"), (1, 0, "1\t3.0,4.0"), (1, 0, "  "),
            (1, 1, "0\t1.0,2.0"), (1, 1, "0\t1.5,2.0"), (1, 1, "1\t3.0,4.0"),
            (1, 2, "0\t1.0,2.0"), (2, 0, "0\t1.0,NaN")]
    files = spark.createDataFrame([(r, i, f"m_{i}", n, v) for n, (r, i, v) in enumerate(rows)],
                                  "run_id bigint, iteration int, file_name string, line_no int, value string")
    runs = spark.createDataFrame([(1, 2, 2), (2, 1, None)], "run_id bigint, k int, dim int")
    got = {(r["run_id"], r["iteration"], r["cluster_id"]): r["complete"] for r in parse_snapshots(files, runs).collect()}
    assert got == {(1, 0, 0): True, (1, 0, 1): True, (1, 1, 1): False, (1, 2, 0): False, (2, 0, 0): False}


def test_vector_validation(spark):
    # made-up typed points: null, short, null element, NaN, infinite, scaled but finite
    good = [float(i) for i in range(16)]
    rows = [(1, good), (2, None), (3, good[:15]), (4, good[:15] + [None]), (5, good[:15] + [float("nan")]),
            (6, good[:15] + [float("inf")]), (7, good[:15] + [1e7])]
    df = spark.createDataFrame([(i, f, None) for i, f in rows], "point_id bigint, features array<double>, label string")
    assert sorted(r["point_id"] for r in valid_vector_points(df).collect()) == [1, 7]
    assert {r["point_id"]: r["reason"] for r in vector_point_rejects(df).collect()} == {
        2: "null_features", 3: "wrong_width", 4: "null_element", 5: "nan", 6: "infinite"}
    with pytest.raises(ValueError):
        leading_dimensions(valid_vector_points(df), 17, 16)
    assert leading_dimensions(valid_vector_points(df), 2, 16).first()["features"] == [0.0, 1.0]
