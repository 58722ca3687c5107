"""Each deterministic job against its DuckDB statement, on the test tables
(the regular sf0.01 tables and the small copy with nulls and repeats)."""

from __future__ import annotations

import os

import duckdb
import pytest

from laborlens import jobs
from laborlens.oracle import oracle_queries
from tests.compare import assert_same_rows

TABLES = ("person_records", "county_sheet_rows", "wage_sheet_rows", "cost_index_rows",
          "price_index_rows", "state_codes", "weighted_persons")

# Jobs whose statement is checked here; the streaming ones are checked with
# their landing step elsewhere.
CHECKED = sorted(n for n in oracle_queries() if hasattr(jobs, n))

TOLERANCE = {"rate_density": 1e-6}


def _duck(data_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} missing")
    return path


@pytest.mark.parametrize("name", CHECKED)
def test_job_matches_statement(spark, data_dir, name):
    df = getattr(jobs, name)(spark, data_dir)
    actual = [tuple(r) for r in df.collect()]
    con = _duck(data_dir)
    cur = con.execute(oracle_queries()[name])
    cols = [d[0] for d in cur.description]
    expected = cur.fetchall()
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], name
    assert_same_rows(actual, expected, TOLERANCE.get(name, 1e-9), name)
