"""Spreadsheet grids stored as tables of ``(path, row_no, cells)``.

A workbook's first sheet is kept as one row per sheet row, with the cell texts
in an array.  Layout facts (where the header is, how many footer rows there
are, which position holds which column) are computed per workbook into a
small table with one row per path, which is then broadcast to the data rows:
no workbook is ever gathered into a single task.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laborlens.functions.columns import strip

GRID_COLUMNS = ("path", "row_no", "cells")


def is_blank_row(cells: Column | str = "cells") -> Column:
    """True when every cell of the row is NULL."""
    c = F.col(cells) if isinstance(cells, str) else cells
    return ~F.exists(c, lambda x: x.isNotNull())


def header_cells(grid: DataFrame, header_row: int | None = None,
                 layout: DataFrame | None = None) -> DataFrame:
    """The header cells of each workbook as ``(path, pos, header)``.

    The header is either the fixed sheet row ``header_row`` or, per workbook,
    the ``header_row`` column of ``layout``.  NULL header cells are left out.
    """
    if layout is None:
        rows = grid.filter(F.col("row_no") == header_row)
    else:
        rows = (grid.join(layout.select("path", "header_row"), "path")
                .filter(F.col("row_no") == F.col("header_row")))
    return (rows.select("path", F.posexplode("cells").alias("pos", "header"))
            .filter(F.col("header").isNotNull()))


def column_positions(headers: DataFrame, wanted: Mapping[str, str],
                     key: Callable[[Column], Column] = strip) -> DataFrame:
    """Per workbook, the leftmost position of each wanted column.

    ``wanted`` maps an output name to the canonical header text; ``key``
    normalizes the sheet's header text before comparing.  The result has a
    ``<name>_pos`` column per wanted name, NULL when the header is absent.
    """
    k = key(F.col("header"))
    aggs = [F.min(F.when(k == F.lit(text), F.col("pos"))).alias(f"{name}_pos")
            for name, text in wanted.items()]
    return headers.groupBy("path").agg(*aggs)


def sheet_extent(grid: DataFrame) -> DataFrame:
    """Per workbook, its last sheet row: ``(path, last_row)``."""
    return grid.groupBy("path").agg(F.max("row_no").alias("last_row"))


def sheet_records(grid: DataFrame, header_row: int, wanted: Mapping[str, str],
                  key: Callable[[Column], Column] = strip,
                  skip_footer: int = 0) -> DataFrame:
    """Turn grids into records: promote a fixed header row, drop ``skip_footer``
    trailing rows per workbook, and pick each wanted column by header text.

    Returns ``path``, ``row_no``, ``cells`` and one string column per wanted
    name (NULL when the workbook lacks that header).
    """
    layout = (sheet_extent(grid)
              .join(column_positions(header_cells(grid, header_row), wanted, key),
                    "path", "left"))
    data = (grid.join(layout, "path")
            .filter((F.col("row_no") > header_row)
                    & (F.col("row_no") <= F.col("last_row") - skip_footer)))
    picked = [F.get(F.col("cells"), F.col(f"{name}_pos")).alias(name)
              for name in wanted]
    return data.select("path", "row_no", "cells", *picked)
