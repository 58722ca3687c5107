"""Occupational wage workbooks to a clean wage table.

Headers drift between years in case, spacing, spelling and order, so every
column is found by its canonical name.  Suppressed values (``*``, ``#``,
``**``, ``nan``) become NULL, the national total rows go, and only rows of
allow-listed state areas stay.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laborlens.codes import LEGACY_EXCLUDED_STATES
from laborlens.functions.columns import header_key, pad_code, strip, to_number, year_from_name
from laborlens.sources.grids import header_cells, sheet_records

WAGE_HEADER_ROW = 0
WAGE_FOOTER_ROWS = 4

# Output column -> canonical header (after trimming, upper-casing and the
# OCC CODE / OCC TITLE / NAICS TITLE renames).
WAGE_HEADERS = {
    "area": "AREA",
    "area_title": "AREA_TITLE",
    "naics": "NAICS",
    "naics_title": "NAICS_TITLE",
    "occ_code": "OCC_CODE",
    "occ_title": "OCC_TITLE",
    "tot_emp": "TOT_EMP",
    "a_mean": "A_MEAN",
    "a_median": "A_MEDIAN",
    "a_pct10": "A_PCT10",
    "a_pct90": "A_PCT90",
}

WAGE_COLUMNS = ["year", "area", "area_title", "naics", "naics_title", "occ_code",
                "occ_title", "tot_emp", "a_mean", "a_median", "a_pct10", "a_pct90",
                "state_fips"]
NUMERIC_WAGE_COLUMNS = ("tot_emp", "a_mean", "a_median", "a_pct10", "a_pct90")
NATIONAL_TITLE = "U.S."


def wage_header_map(grid: DataFrame) -> DataFrame:
    """Each non-NULL header cell of every wage workbook with its canonical name."""
    return (header_cells(grid, WAGE_HEADER_ROW)
            .select("path", F.col("pos").cast("int").alias("position"),
                    F.col("header").alias("raw_header"),
                    header_key("header").alias("canonical"),
                    year_from_name("path").alias("year")))


def wage_rows(grid: DataFrame) -> DataFrame:
    """Typed wage rows of every area, with ``row_id`` naming the sheet row.

    National total rows (area title ``U.S.``) are removed; NULL titles stay.
    """
    rows = sheet_records(grid, WAGE_HEADER_ROW, WAGE_HEADERS, key=header_key,
                         skip_footer=WAGE_FOOTER_ROWS)
    title = strip("area_title")
    rows = rows.filter(~title.eqNullSafe(F.lit(NATIONAL_TITLE)))
    return rows.select(
        year_from_name("path").alias("year"),
        F.col("area"),
        title.alias("area_title"),
        F.col("naics"), F.col("naics_title"),
        F.col("occ_code"), F.col("occ_title"),
        *[to_number(c).alias(c) for c in NUMERIC_WAGE_COLUMNS],
        pad_code("area", 2).alias("state_fips"),
        F.xxhash64("path", "row_no").alias("row_id"),
    )


def allowed_states(state_codes: DataFrame,
                   excluded: Iterable[str] = LEGACY_EXCLUDED_STATES) -> list[str]:
    """Two-digit codes of the state code table minus ``excluded``.

    The code table is a fixed dimension of about fifty rows, so its codes are
    read once into a literal list.
    """
    excluded = set(excluded)
    codes = [r[0] for r in state_codes.select("state_fips").distinct().collect()]
    return sorted(c for c in codes if c is not None and c not in excluded)


def occupation_wages(grid: DataFrame, allowed: Iterable[str]) -> DataFrame:
    """Clean wage rows of allow-listed states (keeps the internal ``row_id``)."""
    return wage_rows(grid).filter(F.col("state_fips").isin(list(allowed)))
