"""Jobs over small tables whose results are worked out by hand."""

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from centrifuge.jobs import embeddings, landed_lines, plain_lines, snapshot_jobs, specimens, vector_points
from centrifuge.streaming import jobs as streams

RUNS = ("run_id bigint, input_table string, in_path string, out_path string, k int, dim int, max_iter int, stop_rule string, "
        "tol double, empty_policy string, feature_cols string, submitted_at timestamp")
SPECIMENS = ("specimen_id bigint, site string, measured_at timestamp, outer_len double, outer_wid double, inner_len double, "
             "inner_wid double, species string")


def day(month, number, hour=0):
    return datetime(2026, month, number, hour, tzinfo=timezone.utc)


def rows(frame, *columns):
    return sorted((tuple(r) for r in frame.select(*columns or frame.columns).collect()), key=repr)


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    """A folder of made-up tables: two stored runs, landed lines with faults, specimens, typed points and embeddings."""
    folder = str(tmp_path_factory.mktemp("worked"))

    def store(name, data, schema):
        spark.createDataFrame(data, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")

    store("fit_runs", [
        (1, "point_lines", "a", "models/one", 2, 2, None, "absolute", None, "keep", None, day(3, 1)),
        (2, "plain_lines", "a", "models/two", 10, 3, None, "absolute", 1.0, "keep", None, day(3, 2)),
        (3, "point_lines", "a", "models/three", 4, 4, None, "absolute", None, "keep", None, day(3, 3)),
    ], RUNS)
    snapshots = {
        (1, 0): ["0\t0.0,0.0", "1\t4.0,0.0"],
        (1, 1): ["0\t1.0,0.0", "1\t4.0,2.0  \r", "", "1\t4.0,2.0"],
        (1, 2): ["1\t4.0,2.0001"],
        (2, 0): [f"{i}\t{i}.0,0.0,0.0" for i in range(10)],
        (3, 0): [f"{i}\t{10 * i}.0,0.0,0.0,1.0E-4" for i in range(4)],
    }
    store("centroid_files", [(run, i, f"models/run-{run}_m_{i}/part-r-00000", n, line)
                             for (run, i), lines in snapshots.items() for n, line in enumerate(lines, 1)],
          "run_id bigint, iteration int, file_name string, line_no int, value string")
    lines = ["a,b,c,d,label", "0,0,0,0,red", "0.0,0,0,0,blue", "10,0,0,0,red", " ", "20,0,0,0,", "30, 0,0,0,red", "1,2,3,red", "1,NaN,3,4,red",
             "12,0,0,0,red"]
    landed = [(n, "f1" if n < 8 else "f2", n, line, day(3, 1)) for n, line in enumerate(lines, 1)]
    landed[-1] = (*landed[-1][:4], day(3, 2, 6))
    landed[2] = (*landed[2][:4], day(3, 2))
    store("point_lines", [*landed, landed[3]], "line_id bigint, file_name string, line_no int, value string, loaded_at timestamp")
    store("plain_lines", [(1, "f", 1, "x y z"), (2, "f", 2, "4.4 0 0"), (3, "f", 3, "1  2"), (4, "f", 4, "0.5 0 0"), (5, "f", 5, "1\t2 3 4"),
                          (6, "f", 6, ""), (7, "f", 7, "99 0 0")], "line_id bigint, file_name string, line_no int, value string")
    # Four groups of training specimens and five later ones; the fourth group has no species.
    training = [(4 * g + i + 1, "s", day(5, 1), 100.0 * g + (i == 3), 0.0, 0.0, 0.0, [" Alba", "alba ", "Rubra", None][i] if g < 3 else None)
                for i in range(4) for g in range(4)]
    first = {1: 0, 5: 1, 9: 2, 13: 3}
    training = [(first.get(r[0], r[0] + 10), *r[1:]) for r in training]
    later = [(50, "s", day(7, 1), 1.0, 0.0, 0.0, 0.0, "ALBA"), (51, "s", day(7, 2), 101.0, 0.0, 0.0, 0.0, "rubra"),
             (52, "s", day(7, 2), 199.0, 0.0, 0.0, 0.0, None), (53, "s", day(7, 2), 300.0, 0.0, 0.0, 0.0, "alba"),
             (54, "s", day(7, 2), None, 0.0, 0.0, 0.0, "alba")]
    store("specimens", [*training, *later, later[0]], SPECIMENS)
    wide = lambda x: [float(x)] + [0.0] * 15
    store("vector_points", [(1, wide(1), "a"), (2, None, "a"), (3, wide(2)[:15], None), (4, wide("nan"), "b"), (5, wide(5), None)],
          "point_id bigint, features array<double>, label string")
    store("embeddings", [(i, [float(x)] + [0.0] * 63, 0) for i, x in enumerate([0, 10, 20, 30, 1, 13])],
          "vec_id bigint, embedding array<float>, label int")
    return folder


def test_snapshots_between_iterations(spark, base):
    audit = rows(snapshot_jobs.snapshot_convergence_audit(spark, base))
    assert audit == [(1, 1, 5.0, pytest.approx(4e-6), False)]
    filled = rows(snapshot_jobs.fill_missing_snapshot_clusters(spark, base))
    assert filled == [(1, 1, 0, [1.0, 0.0], False), (1, 1, 1, [4.0, 2.0], False), (1, 2, 0, [1.0, 0.0], True), (1, 2, 1, [4.0, 2.0001], False)]
    assert rows(snapshot_jobs.fill_missing_snapshot_clusters(spark, base, "drop")) == [r for r in filled if not r[4]]
    renumbered = snapshot_jobs.renumber_snapshot_centroids(spark, base).where("run_id = 1 and iteration = 2")
    assert rows(renumbered, "old_id", "new_id") == [(1, 0)]


def test_latest_snapshots_and_their_text(spark, base):
    assert rows(snapshot_jobs.latest_complete_snapshot_per_run(spark, base)) == [(1, 2, 2, 1, True), (2, 10, 0, 0, False), (3, 4, 0, 0, False)]
    text = snapshot_jobs.centroid_tuple_text(spark, base).where("run_id <> 2")
    assert rows(text, "line") == [("(0,[0.0,0.0,0.0,1.0E-4])",), ("(0,[1.0,0.0])",), ("(1,[10.0,0.0,0.0,1.0E-4])",), ("(1,[4.0,2.0])",),
                                  ("(2,[20.0,0.0,0.0,1.0E-4])",), ("(3,[30.0,0.0,0.0,1.0E-4])",)]
    back = snapshot_jobs.centroid_text_round_trip(spark, base).where("run_id = 1")
    assert rows(back) == [(1, 0, 0, [0.0, 0.0]), (1, 0, 1, [4.0, 0.0]), (1, 1, 0, [1.0, 0.0]), (1, 1, 1, [4.0, 2.0]), (1, 2, 1, [4.0, 2.0001])]


def test_published_runs_replace_only_themselves(spark, base, tmp_path):
    model_table, other = str(tmp_path / "models"), str(tmp_path / "other")
    snapshot_jobs.publish_snapshot_centroids(spark, base, model_table)
    for name in ("fit_runs", "centroid_files"):
        kept = spark.read.parquet(f"{base}/{name}.parquet").where("run_id = 1")
        kept = kept.withColumn("k", F.lit(1)) if name == "fit_runs" else kept.where("iteration = 0 and value like '0%'")
        kept.write.parquet(f"{other}/{name}.parquet")
    merged = snapshot_jobs.publish_snapshot_centroids(spark, other, model_table)
    assert rows(merged.where("run_id = 1"), "cluster_id", "iteration", "centroid") == [(0, 0, [0.0, 0.0])]
    assert merged.groupBy("run_id").count().orderBy("run_id").collect() == [(1, 1), (2, 10), (3, 4)]


def test_plain_lines(spark, base):
    assert rows(plain_lines.plain_lines_preview(spark, base, 2)) == [(2, [4.4, 0.0, 0.0]), (4, [0.5, 0.0, 0.0])]
    labels = rows(plain_lines.assign_plain_lines_to_snapshot(spark, base))
    assert labels == [(2, 4, pytest.approx(0.16)), (4, 0, 0.25), (7, 9, 8100.0)]
    fitted = rows(plain_lines.fit_plain_lines_from_snapshot_seeds(spark, base), "cluster_id", "centroid", "size")
    assert fitted[0] == (0, [0.5, 0.0, 0.0], 1) and fitted[4] == (4, [4.4, 0.0, 0.0], 1)
    assert fitted[5] == (5, [5.0, 0.0, 0.0], 0) and fitted[9] == (9, [99.0, 0.0, 0.0], 1)


def test_landed_lines(spark, base):
    assert rows(landed_lines.line_width_profile(spark, base)) == [(0, 1, 0), (4, 1, 0), (5, 8, 6)]
    late = rows(landed_lines.late_lines_report(spark, base), "line_id", "file_name", "lateness_hours")
    assert late == [(10, "f2", 30.0)]
    assert rows(landed_lines.repeated_points_point_lines(spark, base)) == [([0.0] * 4, 2, 2)]
    assert rows(landed_lines.labeled_line_rejects(spark, base), "line_id", "reason") == [(1, "not_a_number"), (8, "field_count"), (9, "not_finite")]
    assert rows(landed_lines.first_k_seeds_point_lines(spark, base, 2)) == [(0, 2, [0.0] * 4), (1, 3, [0.0] * 4)]
    columns = rows(landed_lines.read_headerless_csv_columns(spark, base))
    assert columns == [("_c0", 0, "string", 9), ("_c1", 1, "string", 9), ("_c2", 2, "string", 9), ("_c3", 3, "string", 9), ("_c4", 4, "string", 7)]


def test_text_fit_and_refit_after_new_lines(spark, base, tmp_path):
    # Seeds 0, 0, 10 and 20: the second one stays empty, and 30 joins 20.
    fitted = rows(landed_lines.text_fit_tuple_output(spark, base, out_dir=str(tmp_path / "fit")), "cluster_id", "centroid", "size")
    expected = [(0, [0.0] * 4, 2), (1, [0.0] * 4, 0), (2, [11.0, 0.0, 0.0, 0.0], 2), (3, [25.0, 0.0, 0.0, 0.0], 2)]
    assert fitted == expected
    assert rows(spark.read.parquet(str(tmp_path / "fit/quarantine")), "line_id") == [(1,), (8,), (9,)]
    # On 1 March only 0, 10, 20 and 30 had landed, each the seed of its own cluster.
    refit = landed_lines.incremental_refit_new_lines(spark, base, cutoff="2026-03-01T12:00:00Z")
    assert rows(refit, "cluster_id", "centroid", "size") == [(0, [0.0] * 4, 2), (1, [11.0, 0.0, 0.0, 0.0], 2), (2, [20.0, 0.0, 0.0, 0.0], 1),
                                                             (3, [30.0, 0.0, 0.0, 0.0], 1)]


def test_species_of_later_specimens(spark, base):
    found = rows(specimens.species_by_cluster_holdout(spark, base))
    assert found == [(50, 0, "alba", "alba", True), (51, 1, "alba", "rubra", False), (52, 2, "alba", None, None), (53, 3, None, "alba", False)]
    assert specimens.specimen_feature_vectors(spark, base).count() == 20
    report = rows(specimens.specimen_centroid_report(spark, base), "cluster_id", "initial")
    assert report == [(g, [100.0 * g, 0.0, 0.0, 0.0]) for g in range(4)]


def test_typed_points(spark, base):
    assert [(r.point_id, r.features[0]) for r in vector_points.valid_vector_points(spark, base).orderBy("point_id").collect()] == [(1, 1.0), (5, 5.0)]
    assert {len(r.features) for r in vector_points.leading_dimensions_vector_points(spark, base, 3).collect()} == {3}


def test_one_pass_over_embeddings(spark, base):
    # Seeds 0, 10, 20 and 30; 1 goes to the first and 13 to the second.
    labels = rows(embeddings.assign_to_seed_centroids(spark, base, 4), "vec_id", "cluster_id", "sq_distance")
    assert labels == [(0, 0, 0.0), (1, 1, 0.0), (2, 2, 0.0), (3, 3, 0.0), (4, 0, 1.0), (5, 1, 9.0)]
    assert [tuple(r) for r in embeddings.wcss_seed_centroids(spark, base, 4).collect()][0][-1] == 10.0
    step = {r.cluster_id: r for r in embeddings.lloyd_step_embeddings(spark, base, 4).collect()}
    assert [step[i].centroid[0] for i in range(4)] == [0.5, 11.5, 20.0, 30.0]
    distances = embeddings.point_centroid_distances(spark, base).where("vec_id = 5 and cluster_id = 2").first()
    assert sorted(distances)[-1] == 49.0 and list(distances).count(7.0) == 2
    # The first coordinates 0, 10, 20, 30, 1 and 13 have the variance 986 / 9; the other 63 do not vary.
    assert min(embeddings.variance_threshold_embeddings(spark, base).first()) == pytest.approx(1e-4 * 986 / 9 / 64)


def test_fits_of_embeddings(spark, base):
    # The clusters settle at 0.5 (0 and 1), 11.5 (10 and 13), 20 and 30.
    fitted = embeddings.fit_embeddings_variance_rule(spark, base).orderBy("cluster_id").collect()
    assert [(r.centroid[0], r["size"]) for r in fitted] == [(0.5, 2), (11.5, 2), (20.0, 1), (30.0, 1)]
    assert rows(embeddings.centroid_separation_embeddings(spark, base), "a", "b", "l2_distance") == [
        (0, 1, 11.0), (0, 2, 19.5), (0, 3, 29.5), (1, 2, 8.5), (1, 3, 18.5), (2, 3, 10.0)]
    assert rows(embeddings.elbow_embeddings(spark, base, (1, 4)), "k", "wcss") == [(1, pytest.approx(986 / 1.5)), (4, 5.0)]
    sums = embeddings.cluster_sums_seed_assignment(spark, base, 4).orderBy("cluster_id").collect()
    assert [(r["size"], r.total[0], r.total[1]) for r in sums] == [(2, 1.0, 0.0), (2, 23.0, 0.0), (1, 20.0, 0.0), (1, 30.0, 0.0)]


def test_outliers_of_landed_lines(spark, base):
    # Both points of a cluster lie at the cluster's mean distance, so only a factor below 1 reports them.
    assert landed_lines.distance_outliers_point_lines(spark, base).count() == 0
    assert rows(landed_lines.distance_outliers_point_lines(spark, base, 0.5)) == [(10, 2, 1.0, 1.0), (4, 2, 1.0, 1.0), (6, 3, 25.0, 1.0), (7, 3, 25.0, 1.0)]


def test_streams_count_every_line_once_across_a_restart(spark, base, tmp_path):
    landing = tmp_path / "tables"
    lines = spark.read.parquet(f"{base}/point_lines.parquet")
    for name in ("fit_runs", "centroid_files"):
        spark.read.parquet(f"{base}/{name}.parquet").write.parquet(f"{landing}/{name}.parquet")
    scored = []
    for landed in (lines.where("line_id <= 4"), lines.where("line_id >= 3")):
        landed.write.mode("append").parquet(f"{landing}/point_lines.parquet")
        scored.append(rows(streams.stream_assign_point_lines(spark, str(landing), str(tmp_path / "out")), "line_id", "cluster_id"))
    assert scored == [[(2, 0), (3, 0), (4, 1)], [(10, 1), (2, 0), (3, 0), (4, 1), (6, 2), (7, 3)]]
