"""Texts and numbers that must come through reading and cleaning unchanged."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from laborlens.functions.columns import strip, to_int
from laborlens.plans import persons
from laborlens.sources import person_files
from laborlens.sources.tables import read_csv, write_csv


def test_csv_keeps_null_empty_text_and_quotes_apart(spark, tmp_dir):
    rows = [(1, None), (2, ""), (3, '""'), (4, " x ")]
    write_csv(spark.createDataFrame(rows, "i int, t string"), f"{tmp_dir}/csv")
    assert sorted(map(tuple, read_csv(spark, f"{tmp_dir}/csv", "i int, t string").collect())) == rows


def test_integers_out_of_range_are_null(spark):
    row = spark.range(1).select(to_int(F.lit("3000000000"), "int"), to_int(F.lit(" 12.0 "), "int")).first()
    assert tuple(row) == (None, 12)


def test_no_break_spaces_are_trimmed(spark):
    assert spark.range(1).select(strip(F.lit("\u00a0A_MEAN \u00a0"))).first()[0] == "A_MEAN"


def test_one_bad_cell_does_not_stop_a_load(spark):
    rows = spark.createDataFrame([("N.A.", "6"), ("40", "1")], "agep string, st string")
    assert sorted((r.st, r.agep) for r in persons.ingest(rows.withColumn("year", F.lit(2019))).collect()) == [
        (1, 40), (6, None)]


def test_unreachable_root_is_an_error_and_a_missing_one_is_empty(spark, tmp_dir):
    assert person_files.file_manifest(spark, f"{tmp_dir}/none").count() == 0
    with pytest.raises((PySparkException, Exception), match="(?i)scheme|filesystem"):
        person_files.file_manifest(spark, "nosuchfs://host/root").count()
