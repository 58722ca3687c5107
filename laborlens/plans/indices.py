"""Cost-index and consumer-price workbooks to yearly macro indicators.

The cost-index workbook is wide: one row per series and one column per
quarter.  It is reshaped to one row per series and period by pairing each
data row with its workbook's period headers (a small per-workbook list), then
reduced to year-end values.  The price workbooks have a floating header row
and columns found by keyword; the first row of each target category gives
its relative importance and annual change.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laborlens.codes import PRICE_CATEGORIES, WAGE_SERIES_ID
from laborlens.functions.columns import (
    clean_text, period_quarter, period_year, real_growth, strip, to_number,
)

COST_HEADER_ROW = 3
YEAR_END_QUARTER = "Qtr4"
PRICE_HEADER_PREFIX = "indent"

# Keywords that identify each price-sheet column in its normalized header.
PRICE_COLUMN_KEYWORDS = {
    "category": ("expenditure", "category"),
    "importance": ("relative", "importance"),
    "change": ("unadjusted percent change",),
}


# ---------------------------------------------------------------- cost index

def cost_index_long(grid: DataFrame, header_row: int = COST_HEADER_ROW) -> DataFrame:
    """One row per (series row, period column): ``series_id``,
    ``period_label``, ``year``, ``quarter``, ``value`` (NULL when not a number).

    Period columns are the header cells after the first that are not NULL;
    NULL-headed filler columns are ignored.
    """
    periods = (grid.filter(F.col("row_no") == header_row)
               .select("path", F.posexplode("cells").alias("pos", "label"))
               .filter((F.col("pos") > 0) & F.col("label").isNotNull())
               .groupBy("path")
               .agg(F.collect_list(F.struct("pos", "label")).alias("periods")))
    data = (grid.filter(F.col("row_no") > header_row).join(periods, "path")
            .select("row_no", "cells", F.inline("periods")))
    return data.select(
        strip(F.get(F.col("cells"), 0)).alias("series_id"),
        F.col("label").alias("period_label"),
        period_year("label").alias("year"),
        period_quarter("label").alias("quarter"),
        to_number(F.get(F.col("cells"), F.col("pos"))).alias("value"),
    )


def year_end_values(long: DataFrame, quarter: str = YEAR_END_QUARTER) -> DataFrame:
    """Mean of each series' ``quarter`` numbers per year: ``(series_id, year, q4_value)``."""
    return (long.filter((F.col("quarter") == quarter) & F.col("value").isNotNull()
                        & F.col("year").isNotNull())
            .groupBy("series_id", "year")
            .agg(F.avg("value").alias("q4_value")))


def wage_growth(long: DataFrame, series_id: str = WAGE_SERIES_ID) -> DataFrame:
    """Yearly wage growth: the year-end value of one series, ``(year, eci_pct_change)``."""
    return (year_end_values(long.filter(F.col("series_id") == series_id))
            .select("year", F.col("q4_value").alias("eci_pct_change")))


# ---------------------------------------------------------------- prices

def price_layout(grid: DataFrame) -> DataFrame:
    """Per workbook: ``path``, ``year``, ``header_row`` and the 0-based
    category, importance and change columns (NULL where not found)."""
    first = clean_text(F.get(F.col("cells"), 0), fold=True)
    header_rows = grid.groupBy("path").agg(
        F.min(F.when(first.startswith(PRICE_HEADER_PREFIX), F.col("row_no")))
        .alias("header_row"))
    cells = (grid.join(header_rows.filter(F.col("header_row").isNotNull()), "path")
             .filter(F.col("row_no") == F.col("header_row"))
             .select("path", F.posexplode("cells").alias("pos", "header"))
             .withColumn("header", clean_text("header", fold=True)))
    aggs = []
    for name, words in PRICE_COLUMN_KEYWORDS.items():
        hit = None
        for w in words:
            cond = F.col("header").contains(w)
            hit = cond if hit is None else hit & cond
        aggs.append(F.min(F.when(hit, F.col("pos"))).cast("int").alias(f"{name}_col"))
    positions = cells.groupBy("path").agg(*aggs)
    name = F.regexp_extract("path", r"([^/]*)$", 1)
    return (header_rows.join(positions, "path", "left")
            .select("path",
                    F.regexp_extract(name, r"([0-9]{4})[0-9]{2}", 1).try_cast("int").alias("year"),
                    F.col("header_row").cast("int").alias("header_row"),
                    "category_col", "importance_col", "change_col"))


def category_inflation(grid: DataFrame,
                       categories: Iterable[str] = tuple(PRICE_CATEGORIES)) -> DataFrame:
    """Relative importance and annual change of each target category per year.

    Workbooks without a header row or one of the three columns are skipped.
    Within a workbook the first row (lowest ``row_no``) whose trimmed
    category equals a target is taken; an absent target gives no row.
    """
    layout = price_layout(grid).filter(
        F.col("header_row").isNotNull() & F.col("category_col").isNotNull()
        & F.col("importance_col").isNotNull() & F.col("change_col").isNotNull())
    rows = (grid.join(layout, "path")
            .filter(F.col("row_no") > F.col("header_row"))
            .select("path", "year", "row_no",
                    strip(F.get(F.col("cells"), F.col("category_col"))).alias("category"),
                    to_number(F.get(F.col("cells"), F.col("importance_col")))
                    .alias("relative_importance"),
                    to_number(F.get(F.col("cells"), F.col("change_col")))
                    .alias("annual_inflation_pct"))
            .filter(F.col("category").isin(list(categories))))
    first = rows.groupBy("path", "year", "category").agg(
        F.min_by(F.struct("relative_importance", "annual_inflation_pct"),
                 F.col("row_no")).alias("v"))
    return first.select("year", "category", "v.relative_importance",
                        "v.annual_inflation_pct")


def inflation_wide(inflation: DataFrame) -> DataFrame:
    """One row per year, one column per target category (annual change)."""
    wide = (inflation.groupBy("year")
            .pivot("category", list(PRICE_CATEGORIES))
            .agg(F.avg("annual_inflation_pct")))
    return wide.select("year", *[F.col(f"`{label}`").alias(name)
                                 for label, name in PRICE_CATEGORIES.items()])


def macro_indicators(growth: DataFrame, inflation: DataFrame) -> DataFrame:
    """Wage growth, all-items inflation and their difference, per year in both."""
    all_items = (inflation.filter(F.col("category") == "All items")
                 .select("year", F.col("annual_inflation_pct").alias("cpi_inflation_pct")))
    joined = growth.join(all_items, "year", "inner")
    return joined.select(
        "year", "eci_pct_change", "cpi_inflation_pct",
        real_growth("eci_pct_change", "cpi_inflation_pct").alias("real_wage_growth"))
