"""The streaming person jobs give the batch results across stops and
restarts, with repeated and late rows.  Person rows here are made up."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from laborlens.plans import persons
from laborlens.streaming import persons as stream
from tests.compare import assert_same_rows

SCHEMA = ("source_file string, year int, arrived_at timestamp, st int, puma int, agep int, "
          "sex int, rac1p int, hisp int, mar int, cit int, nativity int, schl int, esr int, "
          "socp string, occp int, wagp bigint, pincp bigint, wkw int, dout int, dis int, "
          "dear int, deye int")


def _records(spark):
    rows = []
    base = dt.datetime(2020, 10, 1)
    for i in range(300):
        year = 2018 + i % 4
        late = i % 37 == 0
        arrived = base + dt.timedelta(days=(year - 2018) * 365 + (200 if late else i % 30))
        st = None if i % 23 == 0 else 1 + i % 9
        esr = None if i % 19 == 0 else 1 + i % 6
        rows.append((f"pums/{year}/psam_pusa.csv", year, arrived, st, 100, 20 + i % 60, 1, 1, 1, 1,
                     1, 1, 16 + i % 8, esr, "11101X", 10, 1000 * i, 1000 * i, None, 2, 2, 2, 2))
    rows += rows[:25]
    return spark.createDataFrame(rows, SCHEMA)


def _land(records, landing, years):
    for y in years:
        (records.filter(F.year("arrived_at") == y).repartition(1)
         .write.mode("append").parquet(landing))


def test_ingest_and_counts_survive_restart(spark, tmp_dir):
    records = _records(spark)
    landing = os.path.join(tmp_dir, "landing")
    arrival_years = sorted(r[0] for r in records.select(F.year("arrived_at")).distinct().collect())
    half = len(arrival_years) // 2
    for wave in (arrival_years[:half], arrival_years[half:]):
        _land(records, landing, wave)
        stream.ingest_stream(spark, landing, os.path.join(tmp_dir, "table"),
                             os.path.join(tmp_dir, "ckpt_ingest"), records.schema, files_per_batch=1)
        stream.status_count_stream(spark, landing, os.path.join(tmp_dir, "counts"),
                                   os.path.join(tmp_dir, "ckpt_counts"), records.schema,
                                   files_per_batch=1)
    # A restart with nothing new landed must not repeat any file.
    stream.ingest_stream(spark, landing, os.path.join(tmp_dir, "table"),
                         os.path.join(tmp_dir, "ckpt_ingest"), records.schema)

    got = stream.read_ingested(spark, os.path.join(tmp_dir, "table"))
    expected = persons.ingest(records)
    assert_same_rows([tuple(r) for r in got.select(*expected.columns).collect()],
                     [tuple(r) for r in expected.collect()], label="ingest")
    counts = stream.read_status_counts(spark, os.path.join(tmp_dir, "counts"))
    assert_same_rows([tuple(r) for r in counts.collect()],
                     [tuple(r) for r in stream.status_counts(records).collect()], label="counts")


def test_counts_are_empty_before_the_first_batch(spark, tmp_dir):
    counts = stream.read_status_counts(spark, os.path.join(tmp_dir, "nothing_yet"))
    assert counts.count() == 0 and counts.columns == stream.COUNT_COLUMNS
