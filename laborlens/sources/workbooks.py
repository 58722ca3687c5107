"""Excel workbooks (``.xlsx``) to grid tables ``(path, row_no, cells)``.

Spark has no Excel source, so workbooks are listed with the ``binaryFile``
source and decoded on the executors, one workbook per task, by a small
Arrow-batched decoder: the first sheet is found through the workbook's
relationships, its XML is streamed row by row, shared and inline strings are
resolved, and every sheet row from the first to the last non-empty one is
emitted with its cells as text (missing cells and rows as NULL).  The grids
then go through the same pipelines as any other grid table.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from decimal import Decimal, InvalidOperation
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

GRID_SCHEMA = "path string, row_no int, cells array<string>"

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"
_PLAIN_NUMBER = re.compile(r"^-?[0-9]+(\.[0-9]+)?$")
_BATCH_ROWS = 10_000


def _column_index(ref: str) -> int:
    n = 0
    for ch in ref:
        if not ch.isalpha():
            break
        n = n * 26 + (ord(ch.upper()) - 64)
    return n - 1


def _text(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{_MAIN}t"))


def _number_text(v: str) -> str:
    if _PLAIN_NUMBER.match(v):
        return v
    try:
        d = Decimal(v)
    except InvalidOperation:
        return v
    s = format(d, "f")
    return s.rstrip("0").rstrip(".") if "." in s else s


def _first_sheet(z: zipfile.ZipFile) -> str:
    book = ElementTree.fromstring(z.read("xl/workbook.xml"))
    sheet = book.find(f"{_MAIN}sheets/{_MAIN}sheet")
    rid = sheet.get(f"{_REL}id")
    rels = ElementTree.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.iter(f"{_PKG_REL}Relationship"):
        if rel.get("Id") == rid:
            target = rel.get("Target")
            return target.lstrip("/") if target.startswith("/") else posixpath.join("xl", target)
    raise ValueError("first sheet not found in workbook relationships")


def sheet_rows(content: bytes) -> Iterator[tuple[int, list]]:
    """Yield ``(row_no, cells)`` for the first sheet of an ``.xlsx`` file."""
    z = zipfile.ZipFile(io.BytesIO(content))
    shared: list[str] = []
    if "xl/sharedStrings.xml" in z.namelist():
        for _, el in ElementTree.iterparse(z.open("xl/sharedStrings.xml")):
            if el.tag == f"{_MAIN}si":
                shared.append(_text(el))
                el.clear()
    rows: dict[int, dict[int, str]] = {}
    width = 0
    next_row = 0
    for _, el in ElementTree.iterparse(z.open(_first_sheet(z))):
        if el.tag != f"{_MAIN}row":
            continue
        r = int(el.get("r")) - 1 if el.get("r") else next_row
        next_row = r + 1
        cells: dict[int, str] = {}
        next_col = 0
        for c in el.iter(f"{_MAIN}c"):
            col = _column_index(c.get("r")) if c.get("r") else next_col
            next_col = col + 1
            kind = c.get("t", "n")
            v = c.find(f"{_MAIN}v")
            if kind == "s" and v is not None:
                value = shared[int(v.text)]
            elif kind == "inlineStr":
                node = c.find(f"{_MAIN}is")
                value = _text(node) if node is not None else None
            elif v is None or v.text is None:
                value = None
            elif kind == "b":
                value = "TRUE" if v.text == "1" else "FALSE"
            elif kind == "n":
                value = _number_text(v.text)
            else:
                value = v.text
            if value is not None:
                cells[col] = value
                width = max(width, col + 1)
        if cells:
            rows[r] = cells
        el.clear()
    last = max(rows) if rows else -1
    for r in range(last + 1):
        cells = rows.get(r, {})
        yield r, [cells.get(i) for i in range(width)]


def _decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            out = []
            for row_no, cells in sheet_rows(bytes(content)):
                out.append((path, row_no, cells))
                if len(out) >= _BATCH_ROWS:
                    yield pd.DataFrame(out, columns=["path", "row_no", "cells"])
                    out = []
            if out:
                yield pd.DataFrame(out, columns=["path", "row_no", "cells"])


def read_workbooks(spark: SparkSession, root: str, pattern: str = r"\.xlsx$",
                   relative: bool = True) -> DataFrame:
    """Grid table of every workbook under ``root`` whose path matches ``pattern``.

    With ``relative`` the ``path`` column is the path below ``root``.  Each
    workbook is decoded by one task; files are limited to 2 GB by the
    ``binaryFile`` source.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .load(root).filter(F.col("path").rlike(pattern)).select("path", "content"))
    grid = files.mapInPandas(_decode, GRID_SCHEMA)
    if relative:
        prefix = r"^.*?" + re.escape(root.rstrip("/").split(":", 1)[-1].lstrip("/")) + "/"
        grid = grid.withColumn("path", F.regexp_replace("path", prefix, ""))
    return grid
