"""Person rows ingested as they land, with exactly-once progress.

Landed person files are read as a file stream in arrival order.  Two jobs
consume it:

* ``ingest_stream`` appends kept-year rows to the year-partitioned person
  table through the Parquet file sink, whose commit log and the checkpoint
  make a restarted job neither repeat nor skip a file;
* ``status_count_stream`` keeps person counts per (year, state, status) in
  checkpointed state and appends the counts that changed in each
  micro-batch, tagged with the batch id; the newest row per key is the
  current count (``read_status_counts``).

Rows arriving months after their file carry their survey year, so they
land in their own year; no watermark drops them.  The count state is keyed
by year, state and status only, so it stays small however many rows flow
through.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from laborlens.plans import persons

COUNT_COLUMNS = ["year", "st", "esr", "persons"]


def person_stream(spark: SparkSession, landing_dir: str, schema: StructType,
                  files_per_batch: int = 4) -> DataFrame:
    """Landed person files as a stream, oldest files first."""
    return (spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", files_per_batch)
            .parquet(landing_dir))


def ingest_stream(spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_dir: str,
                  schema: StructType, skip_years: Iterable[int] = persons.DEFAULT_SKIP_YEARS,
                  files_per_batch: int = 4, available_now: bool = True):
    """Append landed rows of kept years to ``table_dir`` (partitioned by year).

    With ``available_now`` the job processes everything landed so far and
    stops; otherwise it keeps running.  Returns the streaming query.
    """
    rows = persons.ingest(person_stream(spark, landing_dir, schema, files_per_batch),
                          skip_years)
    writer = (rows.writeStream.format("parquet").outputMode("append")
              .partitionBy("year").option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start(table_dir)
    if available_now:
        query.awaitTermination()
    return query


def read_ingested(spark: SparkSession, table_dir: str) -> DataFrame:
    """The streamed person table, through the sink's commit log."""
    return spark.read.schema(persons.PERSON_SCHEMA).parquet(table_dir)


def status_counts(rows: DataFrame, skip_years: Iterable[int] = persons.DEFAULT_SKIP_YEARS) -> DataFrame:
    """Cleaned-person counts per (year, st, esr); works on a batch or a stream."""
    kept = persons.ingest(rows, skip_years)
    kept = kept.filter(persons.usable(kept))
    return kept.groupBy("year", "st", "esr").agg(F.count(F.lit(1)).alias("persons"))


def status_count_stream(spark: SparkSession, landing_dir: str, out_dir: str,
                        checkpoint_dir: str, schema: StructType,
                        skip_years: Iterable[int] = persons.DEFAULT_SKIP_YEARS,
                        files_per_batch: int = 4, available_now: bool = True):
    """Maintain counts per (year, st, esr) while rows land.

    Counts live in the checkpointed aggregation state.  Each micro-batch
    appends the keys whose counts changed, with their new totals and the
    batch id, to ``out_dir``; nothing is ever rewritten.  A batch replayed
    after a failure appends the same totals under the same id, so reading
    the newest row per key stays exact across restarts.
    """
    counts = status_counts(person_stream(spark, landing_dir, schema, files_per_batch),
                           skip_years)

    def publish(batch: DataFrame, batch_id: int) -> None:
        (batch.select(*COUNT_COLUMNS, F.lit(batch_id).cast("long").alias("batch_id"))
         .write.mode("append").parquet(out_dir))

    writer = (counts.writeStream.outputMode("update").foreachBatch(publish)
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def read_status_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current counts: the newest published total of each (year, st, esr);
    empty until the first micro-batch has published."""
    schema = "year int, st int, esr int, persons bigint, batch_id bigint"
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(out_dir)
    if not path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
        return spark.createDataFrame([], schema).select(*COUNT_COLUMNS)
    updates = spark.read.schema(schema).parquet(out_dir)
    return (updates.groupBy("year", "st", "esr")
            .agg(F.max_by("persons", "batch_id").alias("persons"))
            .select(*COUNT_COLUMNS))
