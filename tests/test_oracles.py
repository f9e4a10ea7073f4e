"""Every job that ships reference SQL returns what the SQL returns (DuckDB over the same tables, sf0.01)."""

import os

import duckdb
import pytest

from centrifuge.jobs import embeddings, landed_lines, orders, plain_lines, runs, snapshot_jobs, specimens, vector_points
from centrifuge.jobs.oracles import oracle_queries
from centrifuge.streaming import jobs as streams
from tests.compare import same_rows

MODULES = [embeddings, landed_lines, orders, plain_lines, runs, snapshot_jobs, specimens, vector_points, streams]
TABLES = ["point_lines", "plain_lines", "vector_points", "specimens", "fit_runs", "centroid_files", "embeddings",
          "lineitem", "part"]


def job(name):
    for module in MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise LookupError(name)


@pytest.fixture(scope="module")
def duck(data_root):
    con = duckdb.connect()
    base = os.path.join(data_root, "sf0.01")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{base}/{t}.parquet'")
    return con


@pytest.mark.parametrize("name", sorted(oracle_queries()))
def test_job_matches_reference_sql(name, spark, duck, data_root):
    result = job(name)(spark, os.path.join(data_root, "sf0.01"))
    expected = duck.sql(oracle_queries()[name])
    assert expected.columns == result.columns, (expected.columns, result.columns)
    same_rows(result.collect(), expected.fetchall(), result.columns, rel=1e-7, abs_tol=1e-9)
