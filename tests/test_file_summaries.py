"""Reports merged from what is kept per input file.  Person rows are made up."""

from __future__ import annotations

import math
import os
import random

import pytest

from laborlens import jobs
from laborlens.plans import persons

SCHEMA = "source_file string, year int, st int, agep int, schl int, esr int, socp string, dis int, wagp bigint, wkw int"


def records(spark, seed, n):
    rng = random.Random(seed)

    def maybe(value, gap=0.1):
        return None if rng.random() < gap else value

    return spark.createDataFrame(
        [(f"pums/{y}/a.csv", y, maybe(rng.choice((1, 6, 6))), maybe(rng.randrange(90)), maybe(rng.randrange(1, 25)), maybe(rng.randrange(1, 7)),
          maybe("11101x"), maybe(rng.choice((1, 2))), maybe(rng.randrange(10**6), 0.3), None) for y in rng.choices((2019, 2020, 2021), k=n)], SCHEMA)


def close(found, expected):
    found, expected = (sorted((tuple(r) for r in rows), key=str) for rows in (found, expected))
    assert len(found) == len(expected)
    for one, other in zip(found, expected):
        assert all(a == b or math.isclose(a, b, rel_tol=1e-9) for a, b in zip(one, other)), (one, other)


@pytest.fixture
def read_rows(spark):
    """Rows read by person scans while a function runs."""
    def count(act):
        seen = spark.sparkContext.accumulator(0)
        original = persons.typed_columns

        def counted(rows):
            seen.add(rows.count())
            return original(rows)

        persons.typed_columns = counted
        try:
            return act(), seen.value
        finally:
            persons.typed_columns = original
    return count


def test_only_new_files_are_read(spark, tmp_dir, read_rows):
    table = os.path.join(tmp_dir, "person_records.parquet")
    records(spark, 1, 3000).coalesce(2).write.parquet(table)
    kept = spark.read.parquet(table).filter("year <> 2020").count()
    for job in (jobs.person_stage_profile, jobs.state_person_profile):
        assert read_rows(lambda job=job: job(spark, tmp_dir).collect())[1] == kept
        assert read_rows(lambda job=job: job(spark, tmp_dir).collect())[1] == 0
    more = records(spark, 2, 200)
    more.coalesce(1).write.mode("append").parquet(table)
    profile, seen = read_rows(lambda: jobs.person_stage_profile(spark, tmp_dir).collect())
    assert seen == more.filter("year <> 2020").count()
    features, seen = read_rows(lambda: jobs.state_person_profile(spark, tmp_dir).collect())
    assert seen == more.filter("year <> 2020").count()

    loaded = persons.ingest(spark.read.parquet(table))
    cleaned = persons.clean(loaded)
    close([(r.stage, r.column_name, r.missing, r.total) for r in profile], persons.missing_counts(loaded).collect())
    close([r[1:2] + r[4:] for r in profile if r.stage == "cleaned" and r.column_name != "socp"], persons.describe(cleaned).collect())
    close([r[1:2] + r[4:] for r in profile if r.stage == "loaded" and r.column_name != "socp"], persons.describe(loaded).collect())
    # Groups this small fit into their sketches, so even the medians are exact.
    close(features, persons.state_profile(cleaned, exact=True).collect())


def test_changed_and_removed_files_no_longer_count(spark, tmp_dir):
    table = os.path.join(tmp_dir, "person_records.parquet")
    for seed, n in ((1, 300), (2, 40)):
        records(spark, seed, n).write.mode("overwrite").parquet(table)
        total = {r.total for r in jobs.person_stage_profile(spark, tmp_dir).filter("stage = 'loaded'").collect()}
        assert total == {spark.read.parquet(table).filter("year <> 2020").count()}


def test_profile_of_an_empty_table(spark):
    found = persons.stage_profile(persons.ingest(records(spark, 1, 3).limit(0))).collect()
    assert len(found) == 42 and {(r.missing, r.total, r.mean) for r in found} == {(0, 0, None)}


def test_sketched_medians_stay_within_their_rank_error(spark):
    rows = spark.range(400_000).selectExpr(
        "2019 AS year", "1 AS st", "CAST(id % 90 AS int) AS agep", "20 AS schl", "1 AS dis", "1 AS esr", "(id * 7919) % 400000 AS wagp",
        "id % 7 AS part")
    found = persons.profile_from_sketches(persons.profile_sums(rows, ["part"])).first()
    assert abs(found.acs_median_wage - 200_000) <= 400 and found.acs_median_age == 44
