"""Loading a folder of yearly person CSVs.  All files are made up."""

import os
import struct
import zlib

import pytest

from laborlens.sources.person_files import load_csv_folder


def write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", newline="", encoding="utf-8") as f:
        f.write(text)


def damage(path, at):
    """Give the file a checksum file, as Hadoop writes them, that a block disagrees with."""
    with open(path, "rb") as f:
        data = f.read()
    sums = [zlib.crc32(data[k:k + 512]) for k in range(0, len(data), 512)]
    sums[at // 512] ^= 1
    with open(os.path.join(os.path.dirname(path), f".{os.path.basename(path)}.crc"), "wb") as f:
        f.write(b"crc\0" + struct.pack(f">i{len(sums)}I", 512, *sums))


@pytest.fixture
def root(tmp_path):
    root = f"{tmp_path}/pums +1%"
    write(f"{root}/2018/ss18pusa.csv", 'ST,AGEP,SOCP\n1,30," 15\n1,2""x """\n1,030,\n2,x,""\n')
    write(f"{root}/2019/psam_pusa.csv", "﻿AGEP,ST,WKW,ST\r\n40,2,1,9\r\n41,3,,9\r\n")
    write(f"{root}/2019/psam_pusb.csv", "AGEP,ST,WKW,ST\n50,4,1.5,9")
    write(f"{root}/2020/psam_pusa.csv", "ST\n5\n")
    write(f"{root}/2021/psam_pusa.csv", "")
    write(f"{root}/2021/psam_husa.csv", "ST\n6\n")
    write(f"{root}/new/psam_pusa.csv", "ST\n7\n")
    return root


def rows(found):
    return sorted((r.year, r.st, r.agep, r.socp or "", r.wkw or 0) for r in found["table"].collect())


GOOD = [(2018, 1, 30, "", 0), (2018, 1, 30, ' 15\n1,2"x "', 0), (2018, 2, None, "", 0),
        (2019, 2, 40, "", 1), (2019, 3, 41, "", 0), (2019, 4, 50, "", 0)]


def test_headers_line_breaks_and_bad_cells(spark, root, tmp_dir):
    found = load_csv_folder(spark, root, f"{tmp_dir}/out")
    assert sorted(rows(found), key=str) == sorted(GOOD, key=str)
    assert found["table"].filter("socp = ''").isEmpty()
    files = {(r.year, r.source_file.rsplit("/", 1)[1]): r for r in found["files"].collect()}
    assert {name: (r.rows, r.problem) for name, r in files.items()} == {
        (2018, "ss18pusa.csv"): (3, None), (2019, "psam_pusa.csv"): (2, None), (2019, "psam_pusb.csv"): (1, None)}
    missing = files[2019, "psam_pusa.csv"].missing_columns
    assert len(missing) == 17 and "socp" in missing and "wkw" not in missing


def test_a_damaged_file_is_reported_and_the_rest_loaded(spark, root, tmp_dir):
    long = f"{root}/2022/psam_pusb.csv"
    write(long, "ST,AGEP\n" + "1,2\n" * 50_000)
    damage(long, 150_000)
    gone = f"{root}/2022/psam_pusa.csv"
    write(gone, "ST,AGEP\n1,2\n")
    damage(gone, 0)
    found = load_csv_folder(spark, root, f"{tmp_dir}/out")
    assert sorted(rows(found), key=str) == sorted(GOOD, key=str)
    problems = {r.source_file.rsplit("/", 1)[1]: r.problem for r in found["files"].filter("year = 2022").collect()}
    assert problems["psam_pusa.csv"] == "unreadable" and problems["psam_pusb.csv"].startswith("damaged after")


def test_a_folder_without_person_files(spark, tmp_dir):
    found = load_csv_folder(spark, f"{tmp_dir}/none", f"{tmp_dir}/out")
    assert found["table"].count() == found["files"].count() == 0


def test_jobs_do_not_grow_with_files(spark, tmp_dir):
    def jobs(files):
        for k in range(files):
            write(f"{tmp_dir}/{files}/2015/ss{k:02}pusa.csv", "ST,AGEP\n1,2\n")
        spark.sparkContext.setJobGroup(f"load-{files}", "")
        try:
            assert load_csv_folder(spark, f"{tmp_dir}/{files}", f"{tmp_dir}/out{files}")["table"].count() == files
        finally:
            spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"load-{files}"))

    assert jobs(30) <= jobs(2) + 2
