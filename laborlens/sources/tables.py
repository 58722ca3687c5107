"""Writers for the tables the pipelines produce.

Writes run in parallel by default: a single output file is only produced on
request, and then only the final write runs in one task (``repartition(1)``
keeps the upstream work spread out, unlike ``coalesce(1)``).  Rows of a single
CSV travel to that task packed, as there may be very many.  Writers never
replace existing output unless the caller asks for ``mode="overwrite"``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Stands for empty text while a CSV is read, so that it differs from NULL and from two quotes.
EMPTY_MARK = "\u0001empty\u0001"

OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"

# CSV options that keep text exactly as written: no trimming, NULL as an
# empty field, and an empty string quoted.
CSV_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "escape": '"',
    "multiLine": "true",
}


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists",
                  single_file: bool = False) -> None:
    """Write Snappy Parquet (``mode="overwrite"`` replaces earlier output)."""
    if single_file:
        df = df.repartition(1)
    df.write.mode(mode).option("compression", "snappy").parquet(path)


@contextmanager
def files_kept_open(spark: SparkSession) -> Iterator[None]:
    """Tables written meanwhile by the values of a column keep a file open for each value.

    Else a task would sort all its rows by that column first, which takes far more memory than
    the encoded files.
    """
    before = spark.conf.get(OPEN_FILES)
    spark.conf.set(OPEN_FILES, "40")
    try:
        yield
    finally:
        spark.conf.set(OPEN_FILES, before)


def write_by_year(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write one Parquet folder per distinct year (``year=<y>``)."""
    with files_kept_open(df.sparkSession):
        df.write.mode(mode).partitionBy("year").parquet(path)


def pack(rows: pa.Table) -> bytes:
    """Rows encoded by column and compressed, to a fraction of what they take in a shuffle."""
    out = pa.BufferOutputStream()
    pq.write_table(rows, out, compression="zstd")
    return out.getvalue().to_pybytes()


def unpack(packed: bytes) -> pa.Table:
    return pq.read_table(pa.BufferReader(packed))


def in_one_task(df: DataFrame) -> DataFrame:
    """The rows in one partition, to which they travel packed."""
    def packs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_pydict({"packed": [pack(pa.Table.from_batches([batch]))]})

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for packed in batch.column("packed"):
                yield from unpack(packed.as_py()).to_batches()

    return df.mapInArrow(packs, "packed binary").repartition(1).mapInArrow(rows, df.schema)


def write_csv(df: DataFrame, path: str, single_file: bool = False,
              mode: str = "errorifexists") -> None:
    """Write CSV with a header row, keeping text exactly as written."""
    if single_file:
        df = in_one_task(df)
    df.write.mode(mode).options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | None = None,
             infer: bool = False, line_breaks: bool = True) -> DataFrame:
    """Read header CSV written by ``write_csv``: every column text unless a
    schema is given or ``infer`` is set.  Without ``line_breaks`` inside cells,
    several tasks can share a file."""
    reader = (spark.read.options(**CSV_OPTIONS).option("emptyValue", EMPTY_MARK)
              .option("multiLine", str(line_breaks).lower()))
    if schema is not None:
        reader = reader.schema(schema)
    elif infer:
        reader = reader.option("inferSchema", "true")
    return restore_empty(reader.csv(path))


def restore_empty(df: DataFrame) -> DataFrame:
    """Empty text where a reader put EMPTY_MARK."""
    texts = [c for c, kind in df.dtypes if kind == "string"]
    return df.withColumns({c: F.when(F.col(c) == EMPTY_MARK, "").otherwise(F.col(c)) for c in texts})
