"""Laws of the jobs whose results SQL does not state, on the small and odd tables."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from centrifuge.jobs import embeddings, landed_lines, orders, plain_lines, runs, snapshot_jobs, specimens, vector_points
from centrifuge.operators.assignment import assign_nearest
from centrifuge.plans.lloyd import fit
from centrifuge.streaming import jobs as streams
from centrifuge.streaming import scoring


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


def test_fit_embeddings_fixture(spark, small):
    rows = embeddings.fit_embeddings(spark, small).orderBy("cluster_id").collect()
    assert [r["size"] for r in rows] == [93, 140, 140, 127] and rows[0]["iterations"] == 13


def test_history_ends_at_the_fit(spark, small):
    fit_rows = {r["cluster_id"]: r["centroid"] for r in embeddings.fit_embeddings(spark, small).collect()}
    hist = embeddings.iteration_history_embeddings(spark, small)
    last = hist.agg(F.max("iteration")).first()[0]
    assert {r["cluster_id"]: r["centroid"] for r in hist.filter(F.col("iteration") == last).collect()} == fit_rows
    wcss = [r["wcss"] for r in embeddings.wcss_by_iteration_embeddings(spark, small).orderBy("iteration").collect()]
    assert all(b <= a + 1e-9 for a, b in zip(wcss, wcss[1:]))


def test_members_and_changes(spark, small):
    sizes = {r["cluster_id"]: r["size"] for r in embeddings.fit_embeddings(spark, small).collect()}
    assert embeddings.cluster_members_embeddings(spark, small).count() == sizes[2]
    for r in embeddings.ambiguous_assignments_embeddings(spark, small).collect():
        assert r["gap"] < 1e-3 and r["best"] <= r["second"]
    changes = embeddings.final_pass_label_changes(spark, small).collect()
    assert all(r["last_pass_cluster"] != r["final_cluster"] for r in changes)


def test_policies_and_rules(spark, small):
    policies = {r["policy"]: r for r in embeddings.empty_cluster_policies_embeddings(spark, small).collect()}
    assert policies["keep"]["clusters"] == 5 and policies["drop"]["clusters"] == 4
    relocated = embeddings.relocate_empty_clusters_embeddings(spark, small).collect()
    assert sum(r["size"] for r in relocated) == embeddings.points(spark, small).count()
    assert [r["relocated"] for r in sorted(relocated, key=lambda r: r["cluster_id"])][4]
    rules = embeddings.stop_rule_comparison_embeddings(spark, small).collect()
    assert len({r["moved"] for r in rules}) == 1


def test_quantiles_within_rank_error(spark, small):
    pts = embeddings.points(spark, small)
    result = fit(pts, 4, id_col="vec_id")
    dists = {}
    for r in assign_nearest(pts, result.centroid_pairs()).collect():
        dists.setdefault(r["cluster_id"], []).append(r["sq_distance"])
    for row in embeddings.approx_distance_quantiles_embeddings(spark, small).collect():
        d = sorted(dists[row["cluster_id"]])
        n = len(d)
        assert row["n"] == n
        for q, got in ((0.5, row["p50"]), (0.9, row["p90"]), (0.99, row["p99"])):
            exact_rank = int(np.ceil(q * n))
            assert got in d and abs(d.index(got) + 1 - exact_rank) <= 0.01 * n + 1


def test_landed_line_laws(spark, small):
    distinct = landed_lines._lines(spark, small).select("line_id").distinct().count()
    valid = landed_lines.points(spark, small).count()
    rejected = landed_lines.labeled_line_rejects(spark, small).count()
    blank = [r for r in landed_lines.line_width_profile(spark, small).collect() if r["n_fields"] == 0]
    assert valid + rejected + (blank[0]["lines"] if blank else 0) == distinct
    profile = landed_lines.cluster_profile_point_lines(spark, small).collect()
    assert sum(r["size"] for r in profile) == valid
    for r in landed_lines.farthest_points_per_cluster(spark, small).collect():
        assert 1 <= r["rank"] <= 5
    exact = landed_lines._assigned(spark, small)[0].groupBy("cluster_id").agg(F.countDistinct("label").alias("n")).collect()
    approx = {r["cluster_id"]: r["distinct_labels"] for r in landed_lines.approx_distinct_labels_per_cluster(spark, small).collect()}
    for r in exact:
        assert abs(approx[r["cluster_id"]] - r["n"]) <= 0.05 * r["n"] + 1


def test_text_program_writes(spark, small, tmp_path):
    frame = landed_lines.text_fit_tuple_output(spark, small, out_dir=str(tmp_path / "out"))
    rows = frame.collect()
    if rows[0]["converged"]:
        text = "".join(p.read_text() for p in sorted((tmp_path / "out" / "centroids").glob("part=*/part-*")))
        assert len(text.splitlines()) == 4 and text.startswith("(0,[")
    assert (tmp_path / "out" / "quarantine").exists()
    hist = landed_lines.snapshot_fit_history(spark, small, out=str(tmp_path / "model"))
    last = hist.agg(F.max("iteration")).first()[0]
    for i in range(last + 1):
        assert (tmp_path / f"model_m_{i}").exists()


def test_round_trip_and_publish(spark, small, tmp_path):
    rows = sorted((r["cluster_id"], r["size"]) for r in orders.lineitem_text_round_trip_fit(
        spark, small, folder=str(tmp_path / "text")).collect())
    assert rows == sorted((r["cluster_id"], r["size"]) for r in orders.fit_lineitem_measures(spark, small).collect())
    table = str(tmp_path / "models")
    first = sorted(map(tuple, snapshot_jobs.publish_snapshot_centroids(spark, small, table).collect()))
    again = sorted(map(tuple, snapshot_jobs.publish_snapshot_centroids(spark, small, table).collect()))
    assert first == again
    folder = str(tmp_path / "snaps")
    one = snapshot_jobs.snapshots_to_partitioned_table(spark, small, folder).count()
    assert snapshot_jobs.snapshots_to_partitioned_table(spark, small, folder).count() == one


def test_run_requests(spark, small, tmp_path):
    checked = {r["run_id"]: r for r in runs.validate_fit_requests(spark, small).collect()}
    results = {r["run_id"]: r for r in runs.run_configured_fits(spark, small, out_root=str(tmp_path)).collect()}
    assert set(results) == set(checked)
    for rid, r in results.items():
        if r["status"] == "ok":
            assert checked[rid]["valid"] and r["n_points"] > 0 and r["iterations"] >= 1
        else:
            assert r["reason"] and r["n_points"] is None
    resumed = runs.resume_fit_from_snapshot(spark, small, out_root=str(tmp_path / "resume"))
    keys = [(r["run_id"], r["iteration"], r["cluster_id"]) for r in resumed.collect()]
    assert len(keys) == len(set(keys))
    assert all(r["iteration"] > r["resumed_from"] for r in resumed.collect())
    def snapshot_files():
        return {str(p.relative_to(tmp_path)): p.stat().st_mtime_ns
                for p in (tmp_path / "resume").rglob("part-*")}

    written = snapshot_files()
    assert len(written) == len({(k, i) for k, i, _ in keys})
    again = runs.resume_fit_from_snapshot(spark, small, out_root=str(tmp_path / "resume"))
    again.count()
    # a rerun leaves every snapshot written before exactly as it was and adds no copy of it
    assert {k: v for k, v in snapshot_files().items() if k in written} == written
    again_keys = {(r["run_id"], r["iteration"]) for r in again.collect()}
    first_keys = {(k, i) for k, i, _ in keys}
    assert len(snapshot_files()) == len(first_keys | again_keys)


def test_specimen_laws(spark, small):
    labelled = specimens.fit_predict_specimens(spark, small)
    n = specimens.points(spark, small).count()
    assert labelled.count() == n
    elbow = {r["k"]: r["wcss"] for r in specimens.elbow_sweep_specimens(spark, small, ks=[4]).collect()}
    assert labelled.agg(F.sum("sq_distance")).first()[0] == pytest.approx(elbow[4], rel=1e-9)
    table = specimens.cluster_species_contingency(spark, small)
    assert table.agg(F.sum("specimens")).first()[0] == n
    for r in specimens.cluster_purity_specimens(spark, small).collect():
        assert 0 < r["purity"] <= 1
    scatter = specimens.specimen_scatter_data(spark, small, names={0: "first"})
    assert scatter.filter("kind = 'centroid'").count() == 4
    assert scatter.filter("kind = 'centroid' AND id = 0").first()["name"] == "first"
    acc = specimens.holdout_accuracy_by_species(spark, small).collect()
    assert all(0 <= r["accuracy"] <= 1 for r in acc)


def test_per_site_fits_equal_single_fits(spark, small):
    rows = specimens.fit_per_site_specimens(spark, small).collect()
    site = max({r["site"] for r in rows}, key=lambda s: sum(x["size"] for x in rows if x["site"] == s))
    alone = fit(specimens.points(spark, small).filter(F.col("site") == site), 3, id_col="specimen_id")
    mine = sorted((r["cluster_id"], r["centroid"]) for r in rows if r["site"] == site)
    assert np.allclose([c for _, c in mine], alone.centroids)


def test_streams_match_batch(spark, small, tmp_path):
    scored = {r["line_id"]: r["cluster_id"] for r in streams.stream_assign_point_lines(spark, small).collect()}
    model = streams.published_model(spark, small)
    batch = {r["line_id"]: r["cluster_id"] for r in assign_nearest(landed_lines.points(spark, small), model).collect()}
    assert scored == batch
    counts = streams.stream_rejects_by_file(spark, small).collect()
    assert all(r["lines"] == r["blank"] + r["rejected"] + r["valid"] for r in counts)
    assert sum(r["valid"] for r in counts) == len(batch)
    daily = streams.stream_daily_cluster_counts(spark, small)
    assert daily.agg(F.sum("points")).first()[0] == len(batch)
    # a restart on the same checkpoint adds nothing: the source is already consumed
    out, ckpt = str(tmp_path / "scored"), str(tmp_path / "ckpt")
    for _ in range(2):
        scoring.start_scoring(spark, streams.landing_source(small), model, out, ckpt).awaitTermination()
    assert spark.read.parquet(out).count() == len(batch)
    versions = streams.online_centroid_updates(spark, small)
    assert versions.select("cluster_id").distinct().count() == len(model)


@pytest.mark.parametrize("job", [
    landed_lines.parse_labeled_lines, landed_lines.text_fit_tuple_output, landed_lines.label_counts_point_lines,
    plain_lines.parse_unlabeled_lines, vector_points.fit_vector_points, specimens.fit_predict_specimens,
    snapshot_jobs.parse_centroid_snapshots, embeddings.fit_embeddings, runs.validate_fit_requests,
])
def test_odd_tables(spark, odd, job):
    job(spark, odd).collect()
