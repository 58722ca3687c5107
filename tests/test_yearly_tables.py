"""Tables written by year."""

from pyspark.sql import DataFrameWriter

from laborlens.sources.person_files import ingest_to_table
from laborlens.sources.tables import OPEN_FILES, write_by_year


def test_years_are_written_without_sorting_a_tasks_rows(spark, tmp_path, monkeypatch):
    seen, before, write = [], spark.conf.get(OPEN_FILES), DataFrameWriter.parquet

    def watched(writer, *args, **options):
        seen.append(int(spark.conf.get(OPEN_FILES)))
        return write(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", watched)
    # More years than a task keeps files open for, and rows without a year.
    rows = spark.range(600).selectExpr("id", "cast(nullif(id % 60, 0) as int) as year").coalesce(1)
    write_by_year(rows, f"{tmp_path}/table")
    assert seen[0] > 0 and spark.conf.get(OPEN_FILES) == before
    stored = spark.read.schema("id bigint, year int").parquet(f"{tmp_path}/table")
    assert sorted(map(str, stored.collect())) == sorted(map(str, rows.collect()))


def test_person_files_are_ingested_without_sorting(spark, tmp_path, monkeypatch):
    open_files, write = {}, DataFrameWriter.parquet

    def watched(writer, path, *args, **options):
        open_files[path.rsplit("/", 1)[-1]] = int(spark.conf.get(OPEN_FILES))
        return write(writer, path, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", watched)
    rows = spark.range(90).selectExpr("'pums/x.csv' AS source_file", "cast(2015 + id % 9 AS int) AS year", "cast(id AS int) AS agep")
    table = ingest_to_table(spark, rows, f"{tmp_path}/persons")["table"]
    assert open_files["table"] >= 8 and table.count() == 80
