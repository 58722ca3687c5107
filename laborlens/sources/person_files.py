"""Person files in and out: yearly CSV folders, the year-partitioned person
table and its reports, and the one-year text export.

Raw survey files live as ``<root>/<year>/<file>.csv``.  Their headers differ
between years (reordered or missing columns), so one scan first learns every
file's header and whether it can be read to its end.  Files with equal headers
are then parsed together, and the results are stacked by column name.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laborlens.config import file_listing
from laborlens.plans import persons
from laborlens.sources.tables import (
    CSV_OPTIONS,
    read_csv,
    write_by_year,
    write_csv,
    write_parquet,
)

log = logging.getLogger("laborlens.person_files")

PERSON_FILE_PATTERN = r"/([0-9]+)/(psam_pus[ab]|ss[^/]*pus[ab])\.csv$"
PERSON_DDL = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in persons.PERSON_SCHEMA)
BYTE_ORDER_MARK = 3  # bytes that Spark leaves out at the beginning of a file


def file_manifest(spark: SparkSession, root: str,
                  pattern: str = PERSON_FILE_PATTERN) -> DataFrame:
    """Files under ``root`` whose path matches ``pattern``: ``(path, file_path, length, year)``.

    A missing root gives an empty manifest; one that can't be read is an error.  Spark doesn't list
    empty files; ``folder_coverage`` does.  Only file metadata is read.
    """
    try:
        files = file_listing(spark, [root]).drop("modified")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], "path string, file_path string, length long, year int")
    return (files.filter(F.col("path").rlike(pattern))
            .withColumn("year", F.regexp_extract("path", pattern, 1).cast("int")))


def select_years(manifest: DataFrame,
                 skip_years: Iterable[int] = persons.DEFAULT_SKIP_YEARS) -> DataFrame:
    """Manifest rows whose folder is a year and not a skipped one."""
    skip = list(skip_years)
    kept = manifest.filter(F.col("year").isNotNull())
    return kept.filter(~F.col("year").isin(skip)) if skip else kept


def folder_coverage(spark: SparkSession, root: str,
                    pattern: str = PERSON_FILE_PATTERN,
                    skip_years: Iterable[int] = persons.DEFAULT_SKIP_YEARS) -> DataFrame:
    """Per year folder under ``root``: person files found, their sorted names
    and whether the year is loaded, plus a total row (year NULL).

    Empty year folders are listed too, which a file listing cannot show, so
    the folder tree is read through the Hadoop file system (directory
    metadata only, no file contents).
    """
    skip = set(skip_years)
    jvm = spark.sparkContext._jvm
    base = jvm.org.apache.hadoop.fs.Path(root)
    fs = base.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    rows = []
    if fs.exists(base):
        for folder in fs.listStatus(base):
            name = folder.getPath().getName()
            if not (folder.isDirectory() and re.fullmatch(r"[0-9]{4}", name)):
                continue
            files = sorted(f.getPath().getName() for f in fs.listStatus(folder.getPath())
                           if f.isFile() and re.search(pattern, f"/{name}/{f.getPath().getName()}"))
            year = int(name)
            rows.append((year, len(files), files, bool(files) and year not in skip))
    rows.sort(key=lambda r: r[0])
    rows.append((None, sum(r[1] for r in rows), None, None))
    return spark.createDataFrame(
        rows, "year int, file_count bigint, file_names array<string>, loaded boolean")


def inspect_csvs(spark: SparkSession, manifest: DataFrame) -> DataFrame:
    """The manifest's files with ``columns`` (the header's names in lower case), ``multi_line``
    (a quoted cell holds a line break) and ``problem``, which is NULL for files that can be loaded.

    One scan reads all files as plain lines and passes over errors.  A file whose lines don't
    add up to its length is damaged or can't be read.
    """
    paths = [r["path"] for r in manifest.select("path").collect()]
    if not paths:
        return manifest.select("*", F.array().cast("array<string>").alias("columns"), F.lit(False).alias("multi_line"),
                               F.lit(None).cast("string").alias("problem"))
    # With this separator a line keeps its carriage return, so that lengths add up.
    lines = (spark.read.options(lineSep="\n", ignoreCorruptFiles="true", ignoreMissingFiles="true").text(paths)
             .select("value", "_metadata.file_path",
                     F.struct(F.col("_metadata.file_block_start"), F.monotonically_increasing_id()).alias("place")))
    open_quote = F.when((F.char_length("value") - F.char_length(F.replace("value", F.lit('"'), F.lit("")))) % 2 == 1, True)
    # collect_set lets Spark aggregate by hash; for min_by alone it would sort all lines.
    found = lines.groupBy("file_path").agg(
        F.min_by("value", "place").alias("header"), F.collect_set(open_quote).alias("open_quotes"),
        F.sum(F.octet_length("value") + 1).alias("read"))
    whole = F.col("read") + BYTE_ORDER_MARK >= F.col("length")
    names = F.transform(F.split(F.lower("header"), ","), lambda n: F.regexp_replace(n, r'^[\s"\x{FEFF}]+|[\s"]+$', ""))
    return manifest.join(found, "file_path", "left").select(
        *manifest.columns, names.alias("columns"), (F.size("open_quotes") > 0).alias("multi_line"),
        F.when(F.col("read").isNull(), "unreadable")
        .when(~whole, F.format_string("damaged after %d of %d bytes", "read", "length")).alias("problem"))


def parse_csvs(spark: SparkSession, files: DataFrame) -> DataFrame:
    """The rows of inspected files: ``source_file``, ``year`` (the folder's name) and the survey
    columns, typed and matched by name.  An absent column, an empty cell and text in a number
    column are NULL.

    Each distinct header is one scan with its own schema.  Only files with line breaks inside
    cells are read as a whole; all others can be split among tasks.
    """
    groups = (files.filter(F.col("problem").isNull()).groupBy("columns", "multi_line")
              .agg(F.sort_array(F.collect_list("path")).alias("paths")).collect())
    stacked = spark.createDataFrame([], f"source_file string, {PERSON_DDL}")
    for group in groups:
        names = group["columns"]
        # Cells are named by position, as a header may repeat a name.
        schema = ", ".join(f"c{k} string" for k in range(len(names)))
        cells = (spark.read.options(**CSV_OPTIONS | {"emptyValue": "", "multiLine": str(group["multi_line"]).lower()})
                 .schema(schema).csv(group["paths"]))
        texts = [F.nullif(F.col(f"c{names.index(c)}"), F.lit("")).alias(c) for c in persons.PERSON_COLUMNS if c in names]
        path = F.col("_metadata.file_path")
        rows = cells.select(path.alias("source_file"), F.regexp_extract(path, PERSON_FILE_PATTERN, 1).alias("year"), *texts)
        stacked = stacked.unionByName(rows.select("source_file", *persons.typed_columns(rows)))
    return stacked


def load_csv_folder(spark: SparkSession, root: str, out_dir: str,
                    skip_years: Iterable[int] = persons.DEFAULT_SKIP_YEARS, mode: str = "errorifexists") -> dict:
    """Load the person files below ``root`` into ``<out_dir>/table``, Parquet by year.

    ``<out_dir>/files``, written last, reports every file of the kept years: its ``rows``, the
    wanted ``missing_columns`` and its ``problem``.  A file with a problem gives no rows and
    doesn't keep the others from being loaded.  The number of Spark jobs doesn't depend on the
    number of files.  Stored rows name their ``source_file``; the returned table leaves it out.
    """
    inspected = f"{out_dir}/inspected"
    write_parquet(inspect_csvs(spark, select_years(file_manifest(spark, root), skip_years)), inspected, mode)
    files = spark.read.parquet(inspected)
    write_by_year(parse_csvs(spark, files), f"{out_dir}/table", mode)
    stored = spark.read.schema(f"source_file string, {PERSON_DDL}").parquet(f"{out_dir}/table")

    counts = stored.groupBy(F.col("source_file").alias("file_path")).agg(F.count(F.lit(1)).alias("rows"))
    wanted = F.array(*map(F.lit, persons.PERSON_COLUMNS))
    report = files.join(counts, "file_path", "left").select(
        F.col("file_path").alias("source_file"), "year", F.coalesce("rows", F.lit(0)).alias("rows"),
        F.when(F.col("problem").isNull(), F.array_except(wanted, "columns")).alias("missing_columns"), "problem")
    write_parquet(report, f"{out_dir}/files", mode)
    report = spark.read.parquet(f"{out_dir}/files")
    totals = report.agg(F.count(F.lit(1)), F.sum("rows"), F.count("problem"), F.count_if(F.size("missing_columns") > 0)).first()
    log.info("person files: %s, rows %s, not loaded %s, with missing columns %s; see %s/files", *totals, out_dir)
    return {"table": stored.select(*persons.PERSON_SCHEMA.names), "files": report}


def ingest_to_table(spark: SparkSession, records: DataFrame, out_dir: str,
                    skip_years: Iterable[int] = persons.DEFAULT_SKIP_YEARS,
                    mode: str = "errorifexists") -> dict:
    """Write kept years' person rows to ``<out_dir>/table`` partitioned by
    year (``mode="overwrite"`` replaces earlier output) and the coverage report to
    ``<out_dir>/coverage``, which is written last.

    The input is scanned twice: once for the table and once for per-file
    statistics (``<out_dir>/file_stats``, one row per input file and year),
    from which both reports derive without touching the rows again.
    ``<out_dir>/file_rejects`` names the wanted columns that each file lacks.
    Returns the written tables read back.
    """
    skip = list(skip_years)
    table = f"{out_dir}/table"
    write_by_year(persons.ingest(records, skip), table, mode)
    write_parquet(persons.file_stats(records), f"{out_dir}/file_stats", mode)
    stats = spark.read.parquet(f"{out_dir}/file_stats")
    write_parquet(persons.rejects_from_stats(stats), f"{out_dir}/file_rejects", mode)
    write_parquet(persons.coverage_from_stats(stats, skip), f"{out_dir}/coverage", mode)
    return {"table": spark.read.schema(persons.PERSON_SCHEMA).parquet(table),
            "coverage": spark.read.parquet(f"{out_dir}/coverage"),
            "file_stats": stats,
            "file_rejects": spark.read.parquet(f"{out_dir}/file_rejects")}


def clean_to_table(spark: SparkSession, loaded: DataFrame, out_dir: str,
                   mode: str = "errorifexists") -> dict:
    """Clean the loaded person table into ``<out_dir>/table`` (a folder apart
    from the input), with missing-value counts and summary statistics of
    both stages written beside it (``stage_profile``, one scan)."""
    table = f"{out_dir}/table"
    write_by_year(persons.clean(loaded), table, mode)
    write_parquet(persons.stage_profile(loaded), f"{out_dir}/stage_profile", mode)
    return {"table": spark.read.schema(persons.PERSON_SCHEMA).parquet(table),
            "stage_profile": spark.read.parquet(f"{out_dir}/stage_profile")}


def subset_to_csv(spark: SparkSession, records: DataFrame, year: int, out_dir: str,
                  wanted: Iterable[str] = persons.SUBSET_COLUMNS,
                  mode: str = "errorifexists", single_file: bool = True) -> dict:
    """Export one year's wanted columns as header CSV of text.

    Wanted columns the input lacks are logged and left out.  With
    ``single_file`` (the default, for tools that want one file) only the
    final write runs as one task and the scan stays parallel; for a very
    large year pass ``single_file=False`` to write parallel parts.  The
    returned table is read by many tasks unless a cell has a line break.
    """
    df, missing = persons.subset_year(records, year, tuple(wanted))
    if missing:
        log.warning("person subset %s: wanted columns missing: %s", year, ", ".join(missing))
    path = f"{out_dir}/csv"
    write_csv(df, path, single_file=single_file, mode=mode)
    schema = ", ".join(f"{c} string" for c in df.columns)
    texts = [c for c, kind in records.dtypes if kind == "string" and c in df.columns]
    line_breaks = df.agg(F.bool_or(F.concat_ws("", *texts).rlike(r"[\r\n]"))).first()[0]
    return {"table": read_csv(spark, path, schema=schema, line_breaks=bool(line_breaks)), "missing": missing}
