"""Person files: yearly CSVs with drifting headers, the year-partitioned
table and its reports, and the one-year text export.  Rows are made up."""

from __future__ import annotations

import os

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from laborlens import jobs
from laborlens.sources import person_files
from laborlens.sources.tables import in_one_task, pack, unpack


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as f:
        f.write(text)


def test_header_drift_and_year_discovery(spark, tmp_dir):
    root = os.path.join(tmp_dir, "pums")
    _write(f"{root}/2019/psam_pusa.csv", "ST,AGEP\n1,30\n")
    _write(f"{root}/2019/psam_pusb.csv", "AGEP,ST,WKW\n40,2,1\n")
    _write(f"{root}/notes/readme.txt", "not a person file\n")
    os.makedirs(f"{root}/2021", exist_ok=True)
    manifest = person_files.file_manifest(spark, root)
    assert sorted(r.year for r in manifest.collect()) == [2019, 2019]
    loaded = person_files.parse_csvs(spark, person_files.inspect_csvs(spark, manifest))
    got = sorted((r.st, r.agep, r.wkw, r.year) for r in loaded.collect())
    assert got == [(1, 30, None, 2019), (2, 40, 1, 2019)]
    assert person_files.file_manifest(spark, os.path.join(tmp_dir, "missing")).count() == 0


def test_year_selection_and_folder_coverage(spark, tmp_dir):
    root = os.path.join(tmp_dir, "pums")
    for year, n in ((2019, 2), (2020, 2)):
        for part in "ab"[:n]:
            _write(f"{root}/{year}/psam_pus{part}.csv", "ST,AGEP\n1,30\n")
    os.makedirs(f"{root}/2021", exist_ok=True)
    _write(f"{root}/notes/readme.txt", "x\n")
    kept = person_files.select_years(person_files.file_manifest(spark, root))
    assert sorted({r.year for r in kept.collect()}) == [2019]
    cov = {r.year: r for r in person_files.folder_coverage(spark, root).collect()}
    assert {y: (r.file_count, r.loaded) for y, r in cov.items() if y} == {
        2019: (2, True), 2020: (2, False), 2021: (0, False)}
    assert cov[None].file_count == 4


def _records(spark):
    rows = [("pums/2019/a.csv", 2019, 6, 30, " 15113X ", None),
            ("pums/2019/a.csv", 2019, 6, 30, " 15113X ", None),
            ("pums/2020/a.csv", 2020, 1, 40, None, 3),
            ("pums/2021/b.csv", 2021, None, 50, "11101x", 2)]
    return spark.createDataFrame(rows, "source_file string, year int, st int, agep int, "
                                       "socp string, wkw int")


def test_ingest_writes_table_and_reports(spark, tmp_dir):
    out = person_files.ingest_to_table(spark, _records(spark), os.path.join(tmp_dir, "persons"))
    table = out["table"]
    assert table.count() == 3
    assert sorted(r.year for r in table.collect()) == [2019, 2019, 2021]
    cov = {r.year: r for r in out["coverage"].collect()}
    assert cov[2020].loaded is False and cov[None].row_count == 4 and cov[None].file_count == 3
    rejects = {(r.source_file, r.missing_column) for r in out["file_rejects"].collect()}
    assert ("pums/2019/a.csv", "wkw") in rejects and ("pums/2021/b.csv", "st") in rejects
    stored = spark.read.parquet(os.path.join(tmp_dir, "persons", "file_rejects"))
    assert {(r.source_file, r.missing_column) for r in stored.collect()} == rejects
    # A rerun into the same folder is refused unless replacing is asked for,
    # and then it replaces the table rather than appending to it.
    with pytest.raises(Exception):
        person_files.ingest_to_table(spark, _records(spark), os.path.join(tmp_dir, "persons"))
    again = person_files.ingest_to_table(spark, _records(spark), os.path.join(tmp_dir, "persons"),
                                         mode="overwrite")
    assert again["table"].count() == 3


def test_subset_keeps_text_as_written(spark, tmp_dir):
    out = person_files.subset_to_csv(spark, _records(spark), 2019, os.path.join(tmp_dir, "subset"))
    rows = out["table"].collect()
    assert [r.socp for r in rows] == [" 15113X ", " 15113X "]
    assert all(r.wkw is None and r.year == "2019" for r in rows)
    assert "msp" in out["missing"] and "yrnat" in out["missing"]
    files = [f for f in os.listdir(os.path.join(tmp_dir, "subset", "csv")) if f.endswith(".csv")]
    assert len(files) == 1


def test_a_rerun_replaces_the_current_table(spark, tmp_dir):
    _records(spark).write.parquet(os.path.join(tmp_dir, "person_records.parquet"))
    assert jobs.current_version(spark, tmp_dir, "persons") is None
    first = jobs.ingest_person_files(spark, tmp_dir)
    before = jobs.current_version(spark, tmp_dir, "persons")
    jobs.ingest_person_files(spark, tmp_dir)
    current = jobs.current_version(spark, tmp_dir, "persons")
    assert current != before
    assert spark.read.parquet(f"{current}/table").count() == first.count() == 3


def test_the_exported_year_is_split_among_tasks(spark, tmp_dir):
    # Made-up rows: empty and missing text, quotes, and in the second year a line break.
    rows = spark.range(20_000).selectExpr(
        "'pums/x.csv' AS source_file", "cast(2018 + id % 2 AS int) AS year", "cast(id AS int) AS agep",
        "CASE id % 5 WHEN 0 THEN '' WHEN 1 THEN ' 1\"5, ' WHEN 2 THEN NULL WHEN 3 THEN if(id % 2 = 1, 'a\\nb\\r', '#') ELSE '\"' END AS socp")
    wanted = {y: sorted((str(r.agep), r.socp or "", r.socp is None) for r in rows.filter(f"year = {y}").collect()) for y in (2018, 2019)}
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        for year, shared in ((2018, True), (2019, False)):
            table = person_files.subset_to_csv(spark, rows, year, f"{tmp_dir}/{year}")["table"]
            assert sorted((r.agep, r.socp or "", r.socp is None) for r in table.collect()) == wanted[year]
            assert (table.select(F.spark_partition_id()).distinct().count() > 1) == shared
            assert len([f for f in os.listdir(f"{tmp_dir}/{year}/csv") if f.endswith(".csv")]) == 1
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_rows_of_a_single_file_travel_packed(spark):
    rows = spark.range(0, 100_000, 1, 4).selectExpr("cast(id % 90 AS string) AS age", "cast(id % 7 AS string) AS kind", "nullif(id % 3, 0) AS n")
    packed = in_one_task(rows)
    assert packed.schema == rows.schema and packed.select(F.spark_partition_id()).distinct().count() == 1
    assert packed.exceptAll(rows).count() == 0 and packed.count() == 100_000
    assert in_one_task(rows.limit(0)).count() == 0
    table = pa.table({"age": [str(k % 90) for k in range(10_000)]})
    assert unpack(pack(table)).equals(table) and len(pack(table)) < table.nbytes / 4
