"""Properties checked against brute-force versions on generated rows:
ranks, splits, samples and histograms, including ties and NULLs."""

from __future__ import annotations

import math
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from laborlens.operators import stats
from laborlens.operators.sampling import hash_split, sample_rows


def _values(n, seed, distinct):
    rnd = random.Random(seed)
    return [None if rnd.random() < 0.05 else float(rnd.randrange(distinct)) for _ in range(n)]


@pytest.mark.parametrize("distinct", [1, 7, 5000])
def test_average_ranks_match_pandas(spark, distinct):
    vals = _values(3000, distinct, distinct)
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "id long, v double")
    got = {r.id: r.r for r in stats.average_ranks(df, "v", "r").collect()}
    expected = pd.Series(vals, dtype="float64").rank(method="average")
    for i, v in enumerate(vals):
        if v is None:
            assert got[i] is None
        else:
            assert got[i] == pytest.approx(expected[i])


def test_spearman_matches_pandas(spark):
    rnd = random.Random(3)
    xs = [float(rnd.randrange(20)) for _ in range(500)]
    ys = [x * 0.5 + rnd.randrange(10) for x in xs]
    df = spark.createDataFrame(list(zip(xs, ys)), "x double, y double").repartition(7)
    r = stats.correlations(df, "x", "y").collect()[0]
    frame = pd.DataFrame({"x": xs, "y": ys})
    assert r.pearson == pytest.approx(frame.x.corr(frame.y), abs=1e-9)
    ranks = frame.rank(method="average")
    assert r.spearman == pytest.approx(ranks.x.corr(ranks.y), abs=1e-9)


def test_hash_split_is_complete_disjoint_and_partition_free(spark):
    df = spark.range(20000).withColumnRenamed("id", "row_id")
    a = hash_split(df, ["row_id"]).collect()
    b = hash_split(df.repartition(13), ["row_id"]).collect()
    assert len(a) == 20000
    assert {r.row_id: r.split for r in a} == {r.row_id: r.split for r in b}
    test = sum(1 for r in a if r.split == "test")
    assert abs(test - 4000) <= 4 * (0.16 * 20000) ** 0.5 + 2


def test_grouped_split_keeps_groups_whole(spark):
    df = spark.range(5000).select((F.col("id") % 97).alias("g"), F.col("id"))
    out = hash_split(df, ["g"]).groupBy("g").agg(F.countDistinct("split").alias("k")).collect()
    assert all(r.k == 1 for r in out)


def test_sample_rows_exact_size(spark):
    df = spark.range(100)
    assert sample_rows(df, 15, seed=1).count() == 15
    assert sample_rows(spark.range(4), 15).count() == 4


def test_histogram_counts_sum_to_rows(spark):
    vals = [v for v in _values(2000, 11, 300) if v is not None]
    df = spark.createDataFrame([(v, "a" if v < 150 else "b") for v in vals], "v double, g string")
    h = stats.histogram(df, "v", 30, by="g")
    per = {r.g: r.c for r in h.groupBy("g").agg(F.sum("count").alias("c")).collect()}
    assert per["a"] + per["b"] == len(vals)
    assert h.count() == 60


def test_ranks_with_extreme_outlier(spark):
    vals = [float(i % 500) for i in range(4000)] + [1e12, -1e12]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "id long, v double")
    got = {r.id: r.r for r in stats.average_ranks(df, "v", "r").collect()}
    expected = pd.Series(vals).rank(method="average")
    assert all(got[i] == pytest.approx(expected[i]) for i in range(len(vals)))


def test_pearson_far_from_zero(spark):
    df = spark.range(1000).select((1e9 + F.col("id") % 10).alias("x"), (F.col("id") % 10).alias("y"))
    row = stats.correlations(df, "x", "y").first()
    assert row["pearson"] == pytest.approx(1.0) and row["spearman"] == pytest.approx(1.0)


def test_medians_of_nulls_only(spark):
    df = spark.createDataFrame([(1, None), (1, None)], "g int, v double")
    assert stats.lower_medians(df, ["g"], "v", "m").collect() == []


def test_sample_does_not_depend_on_partitioning(spark):
    from laborlens.operators.sampling import sample_fraction
    df = spark.range(5000)
    drawn = [sorted(r.id for r in sample_fraction(df.repartition(n), ["id"], 0.1).collect()) for n in (1, 7)]
    assert drawn[0] == drawn[1] and 400 < len(drawn[0]) < 600


def test_sample_of_a_split_keeps_its_fraction(spark):
    from laborlens.operators.sampling import hash_unit, sample_fraction
    held_out = spark.range(20000).filter(hash_unit(42, "id") >= 0.8)
    assert 300 < sample_fraction(held_out, ["id"], 0.1, 42).count() < 500


def test_statistics_do_not_depend_on_partitioning(spark):
    rnd = random.Random(5)
    rows = [(rnd.choice("abc"), float(rnd.randrange(60)), float(rnd.randrange(1000)))
            for _ in range(3000)]
    df = spark.createDataFrame(rows, "g string, x double, y double")
    results = []
    for frame in (df.coalesce(1), df.repartition(11), df.repartition(5, "g")):
        results.append((
            sorted(tuple(r) for r in stats.box_stats(frame, "x", "g").collect()),
            sorted(tuple(r) for r in stats.histogram(frame, "x", 20, by="g").collect()),
            [tuple(r) for r in stats.correlations(frame, "x", "y").collect()],
            sorted(tuple(r) for r in stats.gaussian_kde(frame, "x", 50).collect()),
        ))
    first = results[0]
    for other in results[1:]:
        for a, b in zip(first, other):
            assert len(a) == len(b)
            for ra, rb in zip(a, b):
                assert all(u == pytest.approx(v) for u, v in zip(ra, rb))


def test_lower_medians_match_brute_force_with_hot_group(spark):
    rnd = random.Random(9)
    rows = []
    for i in range(6000):
        g = "hot" if i % 3 == 0 else f"g{i % 7}"
        v = None if i % 97 == 0 else float(rnd.randrange(3000) if g == "hot" else rnd.randrange(40))
        rows.append((g, v))
    rows.append(("single", 5.0))
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: r.med for r in stats.lower_medians(df, ["g"], "v", "med").collect()}
    frame = pd.DataFrame(rows, columns=["g", "v"]).dropna()
    for g, part in frame.groupby("g"):
        s = sorted(part.v)
        assert got[g] == s[math.ceil(len(s) / 2) - 1], g
