"""Tables that a job writes between its steps, in the session's shared folder."""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laborlens.config import new_run_dir


CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

#: The folder that ``saved`` made for each table it returned.
_FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write the rows once to a fresh shared folder and read them from there.

    Later steps then start from the files, so a lost executor never forces the
    steps before them to run again, and the shuffle files of the write can go at once.
    """
    spark, path = df.sparkSession, new_run_dir(df.sparkSession, name)
    before = spark.conf.get(CLEANUP)
    spark.conf.set(CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(CLEANUP, before)
    table = spark.read.schema(df.schema).parquet(path)
    _FOLDERS[table] = path
    return table


def release(*tables: DataFrame) -> None:
    """Remove the files of tables that ``saved`` returned and that no later step reads."""
    for table in tables:
        path = table.sparkSession._jvm.org.apache.hadoop.fs.Path(_FOLDERS.pop(table))
        path.getFileSystem(table.sparkSession._jsc.hadoopConfiguration()).delete(path, True)


def row_hash() -> Column:
    """A key of a document row's id and text, by which a later step finds the row again."""
    return F.xxhash64("doc_id", "text")


def keep_rows(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The documents whose ``doc_id`` and ``row_hash`` are in ``kept``; of rows that repeat an id and a text, one.

    Rows meet by their hash alone, so that the texts are moved once for both steps.
    """
    key = "_row_hash"
    ids = kept.groupBy(F.col("row_hash").alias("_kept_hash")).agg(F.collect_set(F.struct("doc_id")).alias("_kept_ids")).hint("merge")
    found = docs.withColumn(key, row_hash()).join(ids, F.col(key) == F.col("_kept_hash"))
    return found.filter(F.array_contains("_kept_ids", F.struct("doc_id"))).dropDuplicates([key, "doc_id"]).select(*docs.columns)
