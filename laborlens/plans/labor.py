"""County labor-force workbooks to county and state tables.

Each yearly workbook has a title row, a header row, one row per county and a
four-row footer.  Values are typed once, county figures are summed per state
and year, and the state rate is a ratio of those sums (never a mean of
county rates, which would weigh small counties like large ones).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laborlens.functions.columns import county_key, pad_code, rate, to_int, to_number
from laborlens.sources.grids import is_blank_row, sheet_records

COUNTY_HEADER_ROW = 1
COUNTY_FOOTER_ROWS = 4

# Output column -> header text of the county workbook (compared trimmed).
COUNTY_HEADERS = {
    "laus_code": "LAUS Code",
    "state_fips": "State FIPS Code",
    "county_fips": "County FIPS Code",
    "county_name": "County Name/State Abbreviation",
    "year": "Year",
    "labor_force": "Labor Force",
    "employed": "Employed",
    "unemployed": "Unemployed",
    "unemployment_rate": "Unemployment Rate (%)",
}

COUNTY_COLUMNS = ["laus_code", "state_fips", "county_fips", "fips", "county_name",
                  "year", "labor_force", "employed", "unemployed", "unemployment_rate"]
STATE_COLUMNS = ["year", "state_fips", "total_labor_force", "total_employed",
                 "total_unemployed", "state_unemployment_rate"]


def county_labor(grid: DataFrame) -> DataFrame:
    """Typed county rows, one per kept data row (repeated counties stay)."""
    rows = sheet_records(grid, COUNTY_HEADER_ROW, COUNTY_HEADERS,
                         skip_footer=COUNTY_FOOTER_ROWS)
    rows = rows.filter(~is_blank_row("cells"))
    state = pad_code("state_fips", 2)
    county = pad_code("county_fips", 3)
    typed = rows.select(
        F.col("laus_code"),
        state.alias("state_fips"),
        county.alias("county_fips"),
        county_key(state, county).alias("fips"),
        F.col("county_name"),
        to_int("year", "int").alias("year"),
        to_int("labor_force").alias("labor_force"),
        to_int("employed").alias("employed"),
        to_int("unemployed").alias("unemployed"),
        to_number("unemployment_rate").alias("unemployment_rate"),
    )
    return typed.filter(F.col("year").isNotNull() & F.col("labor_force").isNotNull())


def state_totals(counties: DataFrame) -> DataFrame:
    """Sum county figures per (year, state_fips); an all-NULL sum is 0.

    The rate is ``100 * unemployed / labor force`` of the sums, NULL when the
    labor force is 0.  Partial aggregation runs before the shuffle, so a
    state with a third of all counties costs no more than any other.
    """
    sums = counties.groupBy("year", "state_fips").agg(
        F.coalesce(F.sum("labor_force"), F.lit(0)).alias("total_labor_force"),
        F.coalesce(F.sum("employed"), F.lit(0)).alias("total_employed"),
        F.coalesce(F.sum("unemployed"), F.lit(0)).alias("total_unemployed"),
    )
    return sums.withColumn(
        "state_unemployment_rate", rate("total_unemployed", "total_labor_force"),
    ).select(*STATE_COLUMNS)


def county_counts(counties: DataFrame) -> DataFrame:
    """Rows and distinct counties per year, to check a year's file is whole."""
    return counties.groupBy("year").agg(
        F.count(F.lit(1)).alias("county_rows"),
        F.countDistinct("fips").alias("distinct_counties"),
    )


def with_state_codes(states: DataFrame, state_codes: DataFrame) -> DataFrame:
    """Attach abbreviation and name by two-digit state code (left join)."""
    codes = state_codes.select("state_fips", "abbr", "name").dropDuplicates(["state_fips"])
    return states.join(codes, "state_fips", "left").select(*STATE_COLUMNS, "abbr", "name")

