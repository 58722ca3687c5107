"""Aggregates kept per input file, so that a new file is the only one read.

A store holds what a summarizing function returned for each file of a Parquet table.  An
update summarizes the files that the store lacks or that have changed since, and reports are
then merged from the store.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laborlens.config import file_listing, has_files

FILE_KEYS = ["file_path", "length", "modified"]


def with_file_keys(rows: DataFrame) -> DataFrame:
    """Add what identifies a version of the file that each row comes from."""
    return rows.select("*", F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_size").alias("length"),
                       F.col("_metadata.file_modification_time").alias("modified"))


def summarize_files(spark: SparkSession, table: str, store: str, summarize: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The summaries of all current files of ``table``, after adding missing ones to ``store``.

    ``summarize`` gets rows with FILE_KEYS and groups by them.  Each update appends one run; of a
    file that two runs at the same time have summarized, one counts.
    """
    files = file_listing(spark, [table])
    known = spark.read.parquet(store).select(FILE_KEYS).distinct() if has_files(spark, store) else None
    if known is None:
        new = summarize(with_file_keys(spark.read.parquet(table)))
    else:
        paths = [r["path"] for r in files.join(known, FILE_KEYS, "left_anti").select("path").collect()]
        new = summarize(with_file_keys(spark.read.parquet(*paths))) if paths else None
    if new is not None:
        new.withColumn("run", F.lit(uuid.uuid4().hex)).write.mode("append").parquet(store)
    stored = spark.read.parquet(store)
    runs = stored.join(files.select(FILE_KEYS), FILE_KEYS, "left_semi").groupBy(FILE_KEYS).agg(F.min("run").alias("run"))
    return stored.join(runs, [*FILE_KEYS, "run"], "left_semi")
