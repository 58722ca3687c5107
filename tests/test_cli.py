"""The command-line entry point lists the jobs and writes a job's result."""

from __future__ import annotations

import os

from laborlens.__main__ import job_names, main


def test_lists_jobs(capsys):
    assert main(["--list"]) == 0
    out = capsys.readouterr().out.split()
    assert "state_labor_totals" in out and out == job_names()


def test_writes_result(spark, data_root, tmp_dir):
    out = os.path.join(tmp_dir, "rates")
    assert main(["county_counts_by_year", os.path.join(data_root, "sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).count() == 9
