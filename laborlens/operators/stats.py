"""Distributed statistics: correlations, exact ranks, histograms, kernel
density and box-plot summaries.

Each statistic first reduces the rows to counts per distinct value (a
partially aggregated group-by), so repeated values, and one value holding a
third of all rows, cost nothing extra after the map side.  Order statistics
are then taken over the distinct values with their counts.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from laborlens.config import materialize

RANK_BUCKETS = 1024


def pearson_expr(x: str, y: str) -> Column:
    """Population covariance over the product of population deviations;
    NULL when either column is constant or there are fewer than two rows."""
    den = F.stddev_pop(F.col(x)) * F.stddev_pop(F.col(y))
    r = F.try_divide(F.covar_pop(F.col(x), F.col(y)), F.when(den > 0, den))
    return F.when(F.count(F.lit(1)) >= 2, r)


def value_counts(df: DataFrame, col: str, by: Sequence[str] = ()) -> DataFrame:
    """Rows per distinct non-NULL value (and group): ``(*by, value, n)``."""
    return (df.filter(F.col(col).isNotNull())
            .groupBy(*by, F.col(col).alias("value"))
            .agg(F.count(F.lit(1)).alias("n")))


def rank_table(counts: DataFrame, out: str) -> DataFrame:
    """Average rank of each distinct value from ``(value, n)`` counts.

    The distinct values are cut into up to ``RANK_BUCKETS`` buckets at their
    approximate quantiles, so every bucket holds a similar share of them
    whatever the distribution.  Bucket totals (one number per bucket) give
    each bucket's offset, and a window inside each bucket gives the running
    count: no task ever sorts all values.  Ties share the mean of their
    positions.
    """
    probs = [i / RANK_BUCKETS for i in range(1, RANK_BUCKETS)]
    cuts = sorted(set(counts.approxQuantile("value", probs, 1.0 / (4 * RANK_BUCKETS))))
    splits = [float("-inf")] + [c for c in cuts if math.isfinite(c)] + [float("inf")]
    splits = sorted(set(splits))
    bucketed = Bucketizer(splits=splits, inputCol="value", outputCol="b").transform(
        counts.withColumn("value", F.col("value").cast("double")))
    bucketed = bucketed.withColumn("bucket", F.col("b").cast("int")).drop("b")
    totals = dict(bucketed.groupBy("bucket").agg(F.sum("n").alias("t")).collect())
    running, offsets = 0, []
    for b in range(len(splits) - 1):
        offsets.append(running)
        running += totals.get(b, 0)
    offset = F.array(*[F.lit(o) for o in offsets])[F.col("bucket")]
    within = Window.partitionBy("bucket").orderBy("value")
    before = offset + F.sum("n").over(within) - F.col("n")
    return bucketed.select("value", (before + (F.col("n") + 1) / 2.0).alias(out))


def average_ranks(df: DataFrame, col: str, out: str) -> DataFrame:
    """Add ``out``: the 1-based rank of ``col``, ties sharing the mean of
    their positions (NULL where ``col`` is NULL)."""
    counts = value_counts(df, col)
    ranks = rank_table(counts, out).withColumnRenamed("value", col)
    ranks = ranks.withColumn(col, F.col(col).cast(df.schema[col].dataType))
    return df.join(ranks, col, "left")


def correlations(df: DataFrame, x: str, y: str) -> DataFrame:
    """One row: ``n``, Pearson and Spearman (average ranks) of two columns
    over rows where both are present.

    The rows are reduced to distinct (x, y) pairs with their counts and
    written once to the checkpoint folder; ranks of each column come from
    its distinct values, and both correlations are weighted sums over the
    pairs.
    """
    pairs = materialize(
        df.filter(F.col(x).isNotNull() & F.col(y).isNotNull())
        .groupBy(F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y"))
        .agg(F.count(F.lit(1)).alias("n")))
    if pairs.isEmpty():
        return pairs.sparkSession.createDataFrame(
            [(0, None, None)], "n bigint, pearson double, spearman double")
    rx = rank_table(pairs.groupBy(F.col("x").alias("value")).agg(F.sum("n").alias("n")),
                    "rx").withColumnRenamed("value", "x")
    ry = rank_table(pairs.groupBy(F.col("y").alias("value")).agg(F.sum("n").alias("n")),
                    "ry").withColumnRenamed("value", "y")
    # Sums of squares are taken around the means: far from zero they would lose all digits.
    means = pairs.agg(*(F.sum(F.col("n") * F.col(c)) / F.sum("n") for c in ("x", "y"))).first()
    ranked = (pairs.join(rx, "x").join(ry, "y")
              .withColumns({"x": F.col("x") - means[0], "y": F.col("y") - means[1]}))
    return ranked.agg(F.sum("n").alias("n"),
                      weighted_pearson("x", "y", "n").alias("pearson"),
                      weighted_pearson("rx", "ry", "n").alias("spearman"))


def weighted_pearson(x: str, y: str, w: str) -> Column:
    """Pearson over rows repeated ``w`` times; NULL when a side is constant
    or fewer than two rows are represented."""
    n = F.sum(F.col(w))
    mx = F.sum(F.col(w) * F.col(x)) / n
    my = F.sum(F.col(w) * F.col(y)) / n
    sxx = F.sum(F.col(w) * F.col(x) * F.col(x)) / n - mx * mx
    syy = F.sum(F.col(w) * F.col(y) * F.col(y)) / n - my * my
    sxy = F.sum(F.col(w) * F.col(x) * F.col(y)) / n - mx * my
    den = F.sqrt(F.greatest(sxx, F.lit(0.0)) * F.greatest(syy, F.lit(0.0)))
    r = F.try_divide(sxy, F.when(den > 0, den))
    varies = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return F.when((n >= 2) & varies, F.least(F.lit(1.0), F.greatest(F.lit(-1.0), r)))


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson for every ordered pair of columns, from one aggregation."""
    aggs = [pearson_expr(a, b).alias(f"{i}_{j}")
            for i, a in enumerate(columns) for j, b in enumerate(columns)]
    wide = df.agg(*aggs)
    entries = [F.struct(F.lit(a).alias("column_a"), F.lit(b).alias("column_b"),
                        F.col(f"{i}_{j}").alias("pearson"))
               for i, a in enumerate(columns) for j, b in enumerate(columns)]
    return wide.select(F.inline(F.array(*entries)))


def histogram(df: DataFrame, col: str, bins: int, by: str | None = None,
              count_name: str = "count") -> DataFrame:
    """Equal-width counts from the minimum to the maximum, last bin closed.

    The bounds are shared by all groups.  Every (group present, bin) pair is
    returned, empty bins with count 0; a constant column has one bin.
    """
    keys = [by] if by else []
    counts = materialize(value_counts(df, col, keys))
    bounds = counts.agg(F.min("value").alias("lo"), F.max("value").alias("hi")).first()
    lo, hi = bounds["lo"], bounds["hi"]
    if lo is None:
        lo = hi = 0.0
    lo, hi = float(lo), float(hi)
    width = (hi - lo) / bins
    nbins = bins if width > 0 else 1
    if width > 0:
        b = F.least(F.floor((F.col("value") - F.lit(lo)) / F.lit(width)), F.lit(bins - 1))
    else:
        b = F.lit(0)
    binned = (counts.groupBy(*keys, b.cast("int").alias("bin"))
              .agg(F.sum("n").alias(count_name)))
    groups = counts.select(*keys).distinct() if keys else counts.sparkSession.range(1).select()
    grid = groups.select(*keys, F.explode(F.sequence(F.lit(0), F.lit(nbins - 1))).alias("bin"))
    out = grid.join(binned, [*keys, "bin"], "left")
    return out.select(
        *keys, "bin",
        (F.lit(lo) + F.col("bin") * F.lit(width)).alias("lower"),
        (F.lit(lo) + (F.col("bin") + 1) * F.lit(width)).alias("upper"),
        F.coalesce(F.col(count_name), F.lit(0)).cast("long").alias(count_name))


def gaussian_kde(df: DataFrame, col: str, points: int = 200,
                 bandwidth: float | None = None) -> DataFrame:
    """Gaussian kernel density on ``points`` evenly spaced positions from the
    minimum to the maximum.

    The bandwidth defaults to Scott's rule, the sample deviation times
    n^(-1/5); a NULL or zero bandwidth gives NULL densities.  Each distinct value
    adds its weighted kernel to the fixed grid of ``points`` positions, and
    the contributions are summed per grid point.
    """
    counts = materialize(value_counts(df, col))
    s = counts.agg(F.sum("n").alias("n"),
                   (F.sum(F.col("n") * F.col("value")) / F.sum("n")).alias("mean"),
                   F.min("value").alias("lo"), F.max("value").alias("hi")).first()
    n = s["n"] or 0
    lo, hi = s["lo"], s["hi"]
    spark = counts.sparkSession
    step = (float(hi) - float(lo)) / (points - 1) if lo is not None else 0.0
    grid = spark.range(points).select(
        F.col("id").cast("int").alias("point"),
        (F.lit(lo).cast("double") + F.col("id") * F.lit(step)).alias("x"))
    sd = None
    if n >= 2:
        var = counts.agg((F.sum(F.col("n") * (F.col("value") - F.lit(s["mean"])) ** 2)
                          / F.lit(n - 1)).alias("v")).first()["v"]
        sd = math.sqrt(var) if var is not None and var > 0 else 0.0
    h = bandwidth if bandwidth is not None else (sd * n ** (-0.2) if sd else None)
    if not h or n == 0:
        return grid.withColumn("density", F.lit(None).cast("double"))
    norm = 1.0 / (n * h * math.sqrt(2 * math.pi))
    contrib = counts.select(
        F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"),
        F.col("value"), F.col("n"))
    xk = F.lit(float(lo)) + F.col("point") * F.lit(step)
    z = (xk - F.col("value")) / F.lit(h)
    sums = (contrib.groupBy("point")
            .agg(F.sum(F.col("n") * F.exp(-0.5 * z * z)).alias("s")))
    return (grid.join(sums, "point", "left")
            .select("point", "x", (F.col("s") * F.lit(norm)).alias("density")))


def box_stats(df: DataFrame, col: str, by: str) -> DataFrame:
    """Quartiles by linear interpolation, 1.5 IQR whiskers and outlier counts
    per group, computed from counts per distinct value.

    Returns ``by``, ``n_values``, ``q1``, ``median``, ``q3``, ``whisker_low``,
    ``whisker_high`` and ``outlier_count``.
    """
    counts = materialize(value_counts(df, col, [by]))
    quart = counts.groupBy(by).agg(
        F.sum("n").alias("n_values"),
        F.percentile(F.col("value").cast("double"), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)),
                     F.col("n")).alias("q"))
    quart = materialize(quart.select(by, "n_values", F.col("q")[0].alias("q1"),
                                     F.col("q")[1].alias("median"), F.col("q")[2].alias("q3")))
    iqr = F.col("q3") - F.col("q1")
    low_fence = F.col("q1") - 1.5 * iqr
    high_fence = F.col("q3") + 1.5 * iqr
    v = F.col("value").cast("double")
    whiskers = counts.join(quart, by).groupBy(by).agg(
        F.min(F.when(v >= low_fence, v)).alias("whisker_low"),
        F.max(F.when(v <= high_fence, v)).alias("whisker_high"),
        F.sum(F.when((v < low_fence) | (v > high_fence), F.col("n")).otherwise(0))
        .alias("outlier_count"))
    return whiskers.join(quart, by).select(
        by, "n_values", "q1", "median", "q3", "whisker_low", "whisker_high",
        F.col("outlier_count").cast("long").alias("outlier_count"))


def lower_medians(df: DataFrame, keys: Sequence[str], col: str, out: str) -> DataFrame:
    """Exact lower median of ``col`` per group: the smallest value ``v`` with
    at least half of the group's non-NULL values ``<= v``.  Returns
    ``(*keys, out)``.

    No group's values are held in one buffer.  Values are counted per group
    and cut into buckets at approximate quantiles of all distinct values;
    running bucket totals per group (at most ``RANK_BUCKETS`` rows each) find
    the bucket holding the median, and only that bucket's distinct values
    are ordered to find it, so a group holding a third of all rows is still
    split into many small pieces.
    """
    keys = list(keys)
    counts = materialize(value_counts(df, col, keys)
                         .withColumn("value", F.col("value").cast("double")))
    probs = [i / RANK_BUCKETS for i in range(1, RANK_BUCKETS)]
    cuts = sorted(set(counts.approxQuantile("value", probs, 1.0 / (4 * RANK_BUCKETS))))
    splits = sorted({float("-inf"), 0.0, float("inf")} | {c for c in cuts if math.isfinite(c)})
    counts = (Bucketizer(splits=splits, inputCol="value", outputCol="b").transform(counts)
              .withColumn("bucket", F.col("b").cast("int")).drop("b"))
    per_bucket = counts.groupBy(*keys, "bucket").agg(F.sum("n").alias("bn"))
    in_group = Window.partitionBy(*keys)
    running = Window.partitionBy(*keys).orderBy("bucket")
    per_bucket = (per_bucket
                  .withColumn("cum", F.sum("bn").over(running))
                  .withColumn("target", F.ceil(F.sum("bn").over(in_group) / 2.0)))
    hit = (per_bucket.filter(F.col("cum") >= F.col("target"))
           .groupBy(*keys)
           .agg(F.min_by(F.struct(F.col("bucket"), (F.col("cum") - F.col("bn")).alias("before"),
                                  F.col("target")), F.col("bucket")).alias("h"))
           .select(*keys, F.col("h.bucket").alias("bucket"), "h.before", "h.target"))
    within = Window.partitionBy(*keys).orderBy("value")
    candidates = (counts.join(hit, keys + ["bucket"])
                  .withColumn("reached", F.col("before") + F.sum("n").over(within)))
    return (candidates.filter(F.col("reached") >= F.col("target"))
            .groupBy(*keys).agg(F.min("value").alias(out)))
