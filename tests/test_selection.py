"""Model selection, factor importance and forecasts on small made-up tables."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from laborlens.config import materialize
from laborlens.operators import model as ml
from laborlens.operators import sampling
from laborlens.operators.sampling import shuffled_places, spread_rows
from laborlens.plans import modeling

NUMERIC = ["year", "wage", "constant"]


@pytest.fixture(scope="module")
def rows(spark):
    data = [(2015 + k % 6, f"{k % 7:02}", f"occ{k % 3}", (k * 37 % 100) / 10, 1.0, f"r{k}") for k in range(420)]
    table = spark.createDataFrame(data, "year int, state_fips string, occ_code string, wage double, constant double, row_id string")
    return materialize(table.withColumn("label", F.col("wage") + F.col("year") % 3).repartition(4))


@pytest.mark.parametrize("bucket_rows", [7, 100_000])
def test_places_are_a_random_order_without_gaps(spark, rows, bucket_rows):
    placed = shuffled_places(rows, ["row_id"], 1, ["state_fips"], bucket_rows).collect()
    for state in {r.state_fips for r in placed}:
        own = sorted((r.place, int(r.row_id[1:])) for r in placed if r.state_fips == state)
        assert [place for place, _ in own] == list(range(60))
        assert [k for _, k in own] != sorted(k for _, k in own)


class Echo:
    """A model that predicts the wage and stores what it was shown."""

    def transform(self, df):
        self.shown = df
        return df.withColumn("prediction", F.col("wage"))


def test_training_rows_are_dealt_by_number_not_by_file_size(rows):
    for table in (rows, rows.coalesce(1)):
        sizes = spread_rows(table, 50).groupBy(F.spark_partition_id()).count().collect()
        assert len(sizes) == 9 and max(r["count"] for r in sizes) <= 60


def test_tasks_get_fewer_rows_the_more_categories_there_are(spark, monkeypatch):
    monkeypatch.setattr(sampling, "TASK_NUMBERS", 100_000)
    rows = spark.range(1000).selectExpr("id", "cast(id AS string) AS many", "cast(id % 3 AS string) AS few")
    many, few = (spread_rows(rows, categories=[c]).groupBy(F.spark_partition_id()).count().collect() for c in ("many", "few"))
    assert len(few) == 1 and len(many) >= 9 and max(r["count"] for r in many) <= 120


def test_very_many_categories_do_not_give_a_task_for_every_few_rows(spark, monkeypatch):
    monkeypatch.setattr(sampling, "TASK_NUMBERS", 10_000)
    rows = spark.range(10_000).selectExpr("cast(id AS string) AS many")
    assert 60 <= spread_rows(rows, categories=["many"]).rdd.getNumPartitions() <= 70


def test_training_deals_rows_by_their_categories(spark, monkeypatch):
    monkeypatch.setattr(sampling, "TASK_NUMBERS", 100_000)
    monkeypatch.setattr(ml, "fit_gbt", lambda train, numeric: None)
    monkeypatch.setattr(ml, "score", lambda model, test: test)
    rows = spark.range(1000).selectExpr("id AS row_id", "cast(id AS string) AS occ_code", "'01' AS state_fips", "2019 AS year")
    _, _, table = modeling.train_and_score(rows, [])
    sizes = table.groupBy(F.spark_partition_id()).count().collect()
    table.unpersist()
    assert len(sizes) >= 9 and max(r["count"] for r in sizes) <= 120
