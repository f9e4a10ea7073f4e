"""Naming unlabelled lines after clusters of labelled ones. All lines are made up for the test."""

from centrifuge.jobs.text_datasets import label_unlabeled_lines


def test_lines_take_the_name_of_their_nearest_cluster(spark, tmp_path):
    labelled = []
    for near, names in ((0, ("low", " low", "mid", "")), (10, ("b", "a", "", "")), (20, ("", "", " ", "")), (30, ("high",) * 4)):
        labelled += [("two", f"{near + 0.1 * i},{near},{name}") for i, name in enumerate(names)]
    # The first four points seed the clusters, so one of each place comes first.
    labelled = labelled[::4] + [line for i, line in enumerate(labelled) if i % 4]
    labelled += [("one", f"{x},c") for x in (1, 2, 3, 4)] + [("few", "1,c"), ("two", "1,2,3,low"), ("two", "x,1,low"), ("two", "  ")]
    asked = [("two", "1 1"), ("two", "9e0 +9"), ("two", "19 20"), ("two", "99 99\r"), ("one", "3.4"), ("two", "   "),
             ("two", "1  1"), ("two", "1 1 "), ("two", "1 x"), ("two", "NaN 1"), ("few", "1"), ("other", "1"), ("two", "1")]
    schema = "line_id bigint, dataset string, value string"
    for name, lines in (("dataset_lines", labelled), ("unlabeled_lines", asked)):
        rows = [(i, *line) for i, line in enumerate(lines)]
        spark.createDataFrame(rows + rows[:3], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    found = {r.line_id: r for r in label_unlabeled_lines(spark, str(tmp_path), out=f"{tmp_path}/out").collect()}
    assert {i: r.label for i, r in found.items()} == {0: "low", 1: "a", 2: None, 3: "high", 4: "c"}
    assert found[4].cluster_id == 2 and abs(found[4].sq_distance - 0.16) < 1e-9
    rejects = {r.line_id: r.reason for r in spark.read.parquet(f"{tmp_path}/out/rejects").collect()}
    assert rejects == {6: "field_count", 7: "field_count", 8: "not_a_number", 9: "not_finite", 10: "no_model", 11: "no_model", 12: "field_count"}
