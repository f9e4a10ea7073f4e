"""A stopped run that goes on from stored snapshots ends like one that was never stopped."""

import numpy as np
import pytest

from centrifuge.jobs import runs
from centrifuge.plans.lloyd import fit
from centrifuge.sources.snapshots import tsv_text


def test_resumed_runs_end_like_whole_ones(spark, data_root, tmp_path):
    x = np.random.default_rng(3).normal(size=(300, 16))
    points = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "point_id bigint, features array<double>")
    whole = fit(points, 4, max_iter=100, stop="variance", empty="relocate", id_col="point_id")
    last = whole.iterations
    assert last > 5
    # Which iterations each run has stored; the fourth run had finished, the fifth reached its cap.
    first, second, third, fourth, fifth = (7_300_000_000 + i for i in range(5))
    stored = {first: [0, 1, 2, 3], second: [3], third: [0], fourth: [last - 2, last - 1, last], fifth: [2, 3]}
    lines = [(run, i, f"run{run}/{i}", n, tsv_text(c, row)) for run, iterations in stored.items() for i in iterations
             for n, (c, row) in enumerate(zip(whole.history[i].ids, whole.history[i].centroids))]
    schema = "run_id bigint, iteration int, file_name string, line_no int, value string"
    folder = str(tmp_path)
    spark.createDataFrame(lines[:8], schema).write.parquet(f"{folder}/centroid_files.parquet")
    spark.createDataFrame(lines[8:], schema).write.parquet(f"{folder}/stopped_snapshots.parquet")
    kinds = spark.read.parquet(f"{data_root}/sf0.001/fit_runs.parquet")
    common = {"input_table": "vector_points", "k": 4, "stop_rule": " Variance", "empty_policy": "relocate"}
    requests = [common | {"run_id": run, "out_path": f"run{run}", "max_iter": 3 if run == fifth else 100} for run in stored]
    example = kinds.filter("submitted_at is not null").first().asDict()
    fixed = {name: example[name] for name in ("in_path", "submitted_at")}
    rows = [tuple((fixed | r).get(name) for name in kinds.columns) for r in requests]
    spark.createDataFrame(rows, kinds.schema).write.parquet(f"{folder}/fit_runs.parquet")
    points.selectExpr("point_id", "features", "'a' as label").write.parquet(f"{folder}/vector_points.parquet")

    found = runs.resume_fit_variance_runs(spark, folder, out_root=f"{folder}/out").collect()
    assert {r["run_id"] for r in found} == {first, second, third}
    for run in (first, second, third):
        start = max(stored[run])
        own = {(r["iteration"], r["cluster_id"]): r for r in found if r["run_id"] == run}
        assert sorted(own) == [(i, c) for i in range(start + 1, last + 1) for c in range(4)]
        for (i, c), r in own.items():
            assert r["centroid"] == pytest.approx(whole.history[i].centroids[c].tolist()) and r["resumed_from"] == start
            assert r["moved"] == (None if i == start + 1 and run != first else whole.history[i].changed)
        assert all((tmp_path / f"out/run{run}_m_{i}/_SUCCESS").exists() for i in range(start + 1, last + 1))
