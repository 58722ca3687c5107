"""Physical plan checks: dimension joins are broadcast, scans read only the
columns they need with filters pushed down, year filters prune partitions,
and no Python runs inside the relational jobs."""

from __future__ import annotations

import io
import os
from contextlib import redirect_stdout

import pytest

from laborlens import jobs
from laborlens.plans import persons
from laborlens.sources.person_files import ingest_to_table


@pytest.fixture(scope="module")
def data_dir(data_root):
    return os.path.join(data_root, "sf0.01")


def plan(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas",
                "FlatMapGroupsInPandas")


@pytest.mark.parametrize("name", ["integrate_labor_wages", "state_labor_with_codes",
                                  "decode_person_labels", "state_status_counts"])
def test_dimension_joins_are_broadcast(spark, data_dir, name):
    fn = jobs._integrated_rows if name == "integrate_labor_wages" else getattr(jobs, name)
    p = plan(fn(spark, data_dir))
    assert "BroadcastHashJoin" in p
    assert "SortMergeJoin" not in p


def test_person_scan_is_pruned_and_filtered(spark, data_dir):
    p = plan(jobs.state_person_profile_exact(spark, data_dir))
    scan = [line for line in p.splitlines() if "ReadSchema" in line][0]
    for unused in ("pincp", "socp", "puma", "arrived_at", "source_file"):
        assert unused not in scan
    assert "IsNotNull(st)" in p and "IsNotNull(esr)" in p


@pytest.mark.parametrize("name", ["state_person_profile_exact", "person_missing_counts",
                                  "wage_rate_scatter", "macro_indicators", "county_labor_clean",
                                  "age_histogram_by_status", "cost_index_long"])
def test_no_python_in_relational_jobs(spark, data_dir, name):
    p = plan(getattr(jobs, name)(spark, data_dir))
    assert not any(node in p for node in PYTHON_NODES)


def test_year_filter_prunes_partitions(spark, data_dir, tmp_dir):
    records = spark.read.parquet(f"{data_dir}/person_records.parquet")
    table = ingest_to_table(spark, records, os.path.join(tmp_dir, "persons"))["table"]
    p = plan(table.filter("year = 2019").select("st"))
    assert "PartitionFilters: [isnotnull(year" in p and "(year" in p and "= 2019)" in p
    assert table.filter("year = 2019").count() == records.filter("year = 2019").count()
    assert set(persons.PERSON_COLUMNS) <= set(table.columns)


def test_exact_size_sample_is_a_top_k(spark, data_dir):
    p = plan(jobs.wage_sample_rows(spark, data_dir, seed=3))
    assert "TakeOrderedAndProject" in p
    assert "Sort [" not in p
