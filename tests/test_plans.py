"""Physical plans keep the properties that matter at scale."""

import os

from pyspark.sql import functions as F

from centrifuge.jobs import embeddings, landed_lines, specimens
from centrifuge.operators.assignment import assign_nearest


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    text = plan(landed_lines.points(spark, base))
    assert "ReadSchema: struct<line_id:bigint,value:string>" in text
    text = plan(embeddings.points(spark, base).select("vec_id", "features"))
    assert "ReadSchema: struct<vec_id:bigint,embedding:array<float>>" in text


def test_assignment_is_a_narrow_map(spark, data_root):
    pts = embeddings.points(spark, os.path.join(data_root, "sf0.01"))
    text = plan(assign_nearest(pts, [(0, [0.0] * 64), (1, [1.0] * 64)]))
    assert "Exchange" not in text and "Join" not in text


def test_seeding_and_top_k_limit_per_task(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    pts = embeddings.points(spark, base)
    assert "TakeOrderedAndProject" in plan(pts.orderBy("vec_id").limit(4))
    assigned = assign_nearest(pts, [(0, [0.0] * 64), (1, [1.0] * 64)])
    from pyspark.sql import Window

    rank = F.row_number().over(Window.partitionBy("cluster_id").orderBy(F.desc("sq_distance"), "vec_id"))
    assert "WindowGroupLimit" in plan(assigned.withColumn("r", rank).filter("r <= 5"))


def test_filters_reach_the_scan(spark, data_root):
    text = plan(specimens.points(spark, os.path.join(data_root, "sf0.01")))
    assert "PushedFilters: [IsNotNull(outer_len), IsNotNull(outer_wid), IsNotNull(inner_len), IsNotNull(inner_wid)]" in text
