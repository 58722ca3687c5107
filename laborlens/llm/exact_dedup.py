"""Exact duplicates found by a stream with durable keyed state.

Texts are equal when they are identical without blanks (space and the control
characters 9 to 13).  Each document enters the stream as a fingerprint: the
SHA-256 digest of its text without blanks, its id and its length.  The stream
keeps one state entry per digest in RocksDB, on the executors' disks and in the
query's checkpoint, and never expires it: how many documents had the digest, and
the locator of the one that stays, which has the most characters and then the
smallest id.  The locator is the row's arrival and its number there.

With a ``state_dir`` the state outlives a run.  Later calls with the same folder, one at a
time, compare their documents with all earlier ones, and the texts are kept beside the
state for that.  A call returns its own documents only; one that is longer than its earlier
copies takes their place.

Digests alone don't decide: wherever a digest was hit more than once, the full
texts are compared, and documents whose texts differ in spite of equal digests
are grouped by text.

Null text counts as empty; all empty texts are equal.  A null id ranks after all
others.  Rows that repeat an id are separate documents.  An empty table gives an
empty result.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from laborlens.config import new_run_dir
from laborlens.llm.storage import row_hash, saved

ROCKSDB = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "200",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def without_blanks(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", "")


def _keeper() -> Column:
    """Longest text first, then the smallest id; nulls last."""
    return F.min(F.struct((-F.col("n_chars")).alias("order"), F.col("doc_id").isNull().alias("no_id"),
                          F.col("doc_id"), F.col("arrival"), F.col("row_id")))


def _groups(rows: DataFrame, *keys: str) -> DataFrame:
    return rows.groupBy(*keys).agg(_keeper().alias("keeper"), F.count(F.lit(1)).alias("group_size"))


def update_state(spark: SparkSession, arrivals: str, state_dir: str, out_dir: str, schema) -> None:
    """Stream all new fingerprint files of ``arrivals`` into the keyed state; the
    changed entries are appended to ``out_dir`` with their batch's number."""
    stream = _groups(spark.readStream.schema(schema).parquet(arrivals), "digest")

    def publish(batch: DataFrame, number: int) -> None:
        batch.withColumn("batch", F.lit(number).cast("long")).write.mode("append").parquet(out_dir)

    before = {k: spark.conf.get(k, None) for k in ROCKSDB}
    for key, value in ROCKSDB.items():
        spark.conf.set(key, value)
    try:
        (stream.writeStream.outputMode("update").option("checkpointLocation", state_dir)
         .trigger(availableNow=True).foreachBatch(publish).start().awaitTermination())
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def colliding_digests(texts: DataFrame) -> DataFrame:
    """Digests that were hit by documents whose bytes differ; normally none."""
    return (texts.groupBy("digest").agg(F.min("body").alias("first"), F.max("body").alias("last"))
            .filter(F.col("first") != F.col("last")).select("digest"))


def find_exact_copies(docs: DataFrame, digest: Callable[[Column], Column] = sha256, state_dir: str | None = None) -> DataFrame:
    """One row per document: ``doc_id``, ``keep_id``, ``group_size``, ``kept``,
    ``text_sha256`` and ``row_hash``.  ``docs`` needs ``doc_id`` and ``text``; other columns are
    ignored."""
    spark = docs.sparkSession
    work_dir, arrival = state_dir or new_run_dir(spark, "exact_dedup"), time.time_ns()
    texts = docs.select("doc_id", row_hash().alias("row_hash"), F.char_length(F.coalesce("text", F.lit(""))).alias("n_chars"),
                        without_blanks(F.col("text")).alias("body"))
    texts = texts.withColumn("digest", digest(F.col("body")))
    prints = texts.select("doc_id", "row_hash", "n_chars", "digest", sha256(F.col("body")).alias("text_sha256"),
                          F.monotonically_increasing_id().alias("row_id"), *(["body"] if state_dir else []))
    prints.write.parquet(f"{work_dir}/arrivals/arrival={arrival}")
    schema = StructType([*prints.schema, StructField("arrival", LongType())])
    arrived = spark.read.schema(schema).parquet(f"{work_dir}/arrivals")
    update_state(spark, f"{work_dir}/arrivals", f"{work_dir}/state", f"{work_dir}/entries", schema)
    # From a written table, Spark can split the join where many documents have one text.
    groups = saved(read_state(spark, f"{work_dir}/entries"), "text_groups")

    rows = arrived.filter(F.col("arrival") == arrival)
    if state_dir:
        texts = arrived.join(rows.select("digest").distinct(), "digest", "left_semi")
    collided = saved(colliding_digests(texts), "colliding_digests")
    if not collided.isEmpty():
        rows = rows.join(collided, "digest", "left_anti")
        apart = texts.join(collided, "digest", "left_semi")
        if not state_dir:
            apart = saved(apart.withColumns({
                "text_sha256": sha256(F.col("body")), "arrival": F.lit(arrival), "row_id": F.monotonically_increasing_id()}), "colliding_texts")
        by_text = apart.filter(F.col("arrival") == arrival).join(_groups(apart, "body"), "body")
        return _result(rows.join(groups, "digest")).unionByName(_result(by_text))
    return _result(rows.join(groups, "digest"))


def read_state(spark: SparkSession, out_dir: str) -> DataFrame:
    """The newest published entry of each digest; none before the first batch."""
    entry = ("digest string, keeper struct<order:int,no_id:boolean,doc_id:bigint,arrival:bigint,row_id:bigint>,"
             " group_size bigint, batch bigint")
    spark.createDataFrame([], entry).write.mode("append").parquet(out_dir)
    return (spark.read.schema(entry).parquet(out_dir).groupBy("digest")
            .agg(F.max_by(F.struct("keeper", "group_size"), "batch").alias("last"))
            .select("digest", "last.*"))


def _result(grouped: DataFrame) -> DataFrame:
    return grouped.select(
        "doc_id", F.col("keeper.doc_id").alias("keep_id"), "group_size",
        ((F.col("arrival") == F.col("keeper.arrival")) & (F.col("row_id") == F.col("keeper.row_id"))).alias("kept"), "text_sha256", "row_hash")
