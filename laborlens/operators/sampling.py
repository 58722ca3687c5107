"""Seeded sampling and splitting.

``hash_unit`` maps a stable row key and a seed to a uniform number in
[0, 1).  A split or sample driven by it does not depend on how the data
happens to be partitioned, so reruns on a resized cluster pick the same rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_UNIT = float(1 << 53)


def hash_unit(seed: int, *keys: str | Column) -> Column:
    """A uniform value in [0, 1) derived from ``keys`` and ``seed``."""
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    h = F.xxhash64(F.lit(int(seed)), *cols)
    return F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(_UNIT)


def hash_split(df: DataFrame, keys: Sequence[str], weights: Sequence[float] = (0.8, 0.2),
               seed: int = 42, labels: Sequence[str] = ("train", "test"),
               out: str = "split") -> DataFrame:
    """Label every row with one side of a weighted split by key hash.

    Rows with equal keys land on the same side: pass a row key for a row
    split, or a group key such as (year, state) to hold out whole groups.
    """
    total = float(sum(weights))
    u = hash_unit(seed, *keys)
    expr = None
    edge = 0.0
    for w, label in zip(weights[:-1], labels[:-1]):
        edge += w / total
        expr = F.when(u < edge, F.lit(label)) if expr is None else expr.when(u < edge, F.lit(label))
    expr = F.lit(labels[-1]) if expr is None else expr.otherwise(F.lit(labels[-1]))
    return df.withColumn(out, expr)


#: Numbers in the feature vectors of one task's rows.  Boosted trees keep every one of them, zeros too.
TASK_NUMBERS = 10_000_000

#: Of ``n`` rows, a task gets at least this many times the square root of ``n``.  For every split of a tree, one task
#: gathers figures of all features from each task, so with ever more tasks it would read ever more.
LEAST_ROWS = 1.5


def spread_rows(df: DataFrame, rows_per_task: int = 20_000, count: int | None = None,
                categories: Sequence[str] = ()) -> DataFrame:
    """The rows dealt evenly to so many tasks that each gets about ``rows_per_task``, whatever the size of
    their files.  Pass ``count`` where the number of rows is known.  For models, which read wide rows again and again.

    Each value of ``categories`` will be a feature of its own, so the more there are, the fewer rows a task gets,
    down to ``LEAST_ROWS``.
    """
    if categories:
        count, *values = df.agg(F.count(F.lit(1)), *(F.approx_count_distinct(c) for c in categories)).first()
        fewest = math.ceil(LEAST_ROWS * math.sqrt(count))
        rows_per_task = max(1, fewest, min(rows_per_task, TASK_NUMBERS // (len(df.columns) + sum(values))))
    count = df.count() if count is None else count
    return df.repartition(max(1, -(-count // rows_per_task)))


def sample_fraction(df: DataFrame, keys: Sequence[str | Column], fraction: float = 0.1,
                    seed: int = 42) -> DataFrame:
    """Bernoulli sample without replacement: each row is kept with ``fraction``, by a hash of the
    seed and the ``keys`` that name it, so the same rows are drawn however the input is split."""
    # The mark keeps the draw apart from a split by the same seed and keys.
    return df.filter(hash_unit(seed, F.lit("sample"), *keys) < fraction)


def sample_rows(df: DataFrame, k: int = 15, seed: int | None = None) -> DataFrame:
    """Exactly ``min(k, n)`` rows drawn without replacement.

    Spark plans this as a per-partition top-k on a random key followed by one
    merge of at most ``k`` rows per partition.
    """
    key = F.rand(seed) if seed is not None else F.rand()
    return df.orderBy(key).limit(k)


def shuffled_places(df: DataFrame, keys: Sequence[str], seed: int = 42, by: Sequence[str] = (),
                    bucket_rows: int = 100_000) -> DataFrame:
    """Number the rows from 0 in random order, without gaps, as ``place``; each group of ``by`` on
    its own.  ``keys`` name a row within its group.

    Rows go to buckets of about ``bucket_rows`` by a hash.  Only the buckets' sizes are added up in
    order, and each bucket is sorted by itself.
    """
    buckets = -(-df.count() // bucket_rows)
    unit = hash_unit(seed, *keys, *by)
    drawn = df.withColumns({"_unit": unit, "_bucket": F.floor(unit * buckets)})
    sizes = drawn.groupBy(*by, "_bucket").agg(F.count(F.lit(1)).alias("_size"))
    before = F.sum("_size").over(Window.partitionBy(*by).orderBy("_bucket")) - F.col("_size")
    starts = sizes.select(*by, "_bucket", before.alias("_start"))
    within = Window.partitionBy(*by, "_bucket").orderBy("_unit", *keys)
    return (drawn.join(starts, [*by, "_bucket"])
            .withColumn("place", F.col("_start") + F.row_number().over(within) - 1)
            .drop("_unit", "_bucket", "_start"))
