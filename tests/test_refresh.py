"""The full refresh on the small test tables: every step's row count equals
its job's own output, and a rerun replaces rather than appends."""

from __future__ import annotations

import os

import pytest

from laborlens import jobs
from laborlens.plans.refresh import STEPS, refresh_all


def test_refresh_counts_and_rerun(spark, data_root, tmp_dir):
    data_dir = os.path.join(data_root, "sf0.001")
    out = os.path.join(tmp_dir, "refresh")
    first = {r.table_name: r.rows for r in refresh_all(spark, data_dir, out).collect()}
    assert list(first) == list(STEPS)
    for name in ("county_labor_clean", "state_labor_totals", "integrate_labor_wages",
                 "clean_persons", "macro_indicators"):
        assert first[name] == getattr(jobs, name)(spark, data_dir).count(), name
    with pytest.raises(Exception, match="county_labor_clean|ingest_person_files"):
        refresh_all(spark, data_dir, out)
    again = {r.table_name: r.rows for r in refresh_all(spark, data_dir, out, replace=True).collect()}
    assert again == first
