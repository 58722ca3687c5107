"""Session-level settings: where tables, checkpoints and models are written.

Every location comes from the session so that a cluster can point all of them
at shared storage.  ``spark.checkpoint.dir`` is read from the session; only a
local session without one gets a private scratch folder.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

OUTPUT_DIR_KEY = "spark.laborlens.outputDir"
CHECKPOINT_KEY = "spark.checkpoint.dir"



def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    if value:
        return value
    value = spark.sparkContext.getConf().get(key, None)
    return value or None


_LOCAL_ROOTS: dict[str, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    A local session without the setting gets a fresh scratch folder; a cluster
    session without it is an error, because a machine-local folder is not
    visible to other executors.
    """
    sc = spark.sparkContext
    root = _conf(spark, CHECKPOINT_KEY) or _LOCAL_ROOTS.get(sc.applicationId)
    if root is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage")
        root = tempfile.mkdtemp(prefix="laborlens-ckpt-")
        _LOCAL_ROOTS[sc.applicationId] = root
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs write their tables (``spark.laborlens.outputDir``,
    else a ``laborlens`` folder beside the checkpoints)."""
    root = _conf(spark, OUTPUT_DIR_KEY)
    if root is None:
        root = checkpoint_root(spark) + "/laborlens"
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, so that a rerun never disturbs the
    files a still-open DataFrame of an earlier run is reading."""
    return f"{output_root(spark)}/runs/{name}-{uuid.uuid4().hex[:12]}"


def has_files(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(where)


def file_listing(spark: SparkSession, paths: list[str]) -> DataFrame:
    """All files that hold data below ``paths``: ``path``, by which it can be read, ``file_path`` as
    rows' file metadata spells it, ``length`` and ``modified``.  Spark lists them; none is opened."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    return files.select("path", F.col("_metadata.file_path").alias("file_path"), "length",
                        F.col("_metadata.file_modification_time").alias("modified"))


def input_fingerprint(spark: SparkSession, data_dir: str, tables) -> str:
    """A digest of the input tables' files (path, length, modification time); it
    changes whenever an input does.  The files are digested by Spark, so the
    driver's work doesn't grow with their number."""
    paths = [f"{data_dir.rstrip('/')}/{table}.parquet" for table in sorted(tables)]
    found = [path for path in paths if has_files(spark, path)]
    digest = None
    if found:
        each = F.xxhash64("file_path", "length", "modified").cast("decimal(20,0)")
        digest = file_listing(spark, found).agg(F.count(F.lit(1)), F.sum(each)).first()
    return hashlib.md5(repr((len(paths) - len(found), digest and tuple(digest))).encode()).hexdigest()[:16]


def model_dir(spark: SparkSession, data_dir: str, name: str, tables=()) -> str:
    """Folder holding the saved versions of a model trained on ``data_dir``;
    with ``tables`` the folder is keyed by their fingerprint, so versions
    trained on other or older inputs are never picked up."""
    key = (input_fingerprint(spark, data_dir, tables) if tables
           else hashlib.md5(os.path.abspath(data_dir).encode()).hexdigest()[:16])
    return f"{output_root(spark)}/models/{key}/{name}"


def published_dir(spark: SparkSession, data_dir: str, name: str) -> str:
    """Folder of the versions of a table that reruns over ``data_dir`` replace.

    A run writes a version of its own, and the newest complete one is the
    current table (``latest_version_dir``).  Readers of an earlier version
    keep their files.
    """
    return f"{output_root(spark)}/tables/{hashlib.md5(data_dir.rstrip('/').encode()).hexdigest()[:16]}/{name}"


def new_version_dir(base: str) -> str:
    """A fresh, time-ordered version folder under ``base``."""
    return f"{base}/v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def latest_version_dir(spark: SparkSession, base: str, marker: str | None = None) -> str | None:
    """The newest version folder under ``base`` (that holds ``marker``, a
    relative path written last, when given), or None when there is none."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(base)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return None
    names = sorted((st.getPath().getName() for st in fs.listStatus(path)
                    if st.isDirectory() and st.getPath().getName().startswith("v")), reverse=True)
    for name in names:
        if marker is None or fs.exists(jvm.org.apache.hadoop.fs.Path(f"{base}/{name}/{marker}")):
            return f"{base}/{name}"
    return None


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of a table that several passes will read.

    The rows are written once to the shared checkpoint folder; later passes
    read them from there, and a lost executor never forces the upstream
    stages to rerun.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the input tables stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
