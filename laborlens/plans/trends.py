"""Comparisons over time and between groups: where unemployment is worst, how
rates and purchasing power move, and what education and occupation change.

A figure is compared with the calendar year before only; gaps are never bridged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from laborlens.functions.columns import pad_code, rate, real_growth, survey_group

SUMMARY_CODE = r"^[0-9]{2}-0000$"


def _year_before(value: str, *series: str) -> Column:
    """The series' value in the calendar year before a row's, or NULL."""
    return F.max(value).over(Window.partitionBy(*series).orderBy("year").rangeBetween(-1, -1))


def _all_items(inflation: DataFrame) -> DataFrame:
    return (inflation.filter(F.col("category") == "All items").groupBy("year")
            .agg(F.avg("annual_inflation_pct").alias("cpi_inflation_pct")))


def _in_labor_force(cleaned: DataFrame) -> DataFrame:
    return cleaned.filter(F.col("esr").between(1, 5))


def highest_unemployment(counties: DataFrame, year: int | None = None, n: int = 10) -> DataFrame:
    """The ``n`` counties with the highest rate in ``year`` (the newest by default),
    worst first and equal rates by county key.  Rows equal in all columns count once."""
    chosen = (counties.filter(F.col("year") == year) if year is not None
              else counties.join(counties.agg(F.max("year").alias("year")), "year"))
    used = chosen.filter("fips IS NOT NULL AND unemployed IS NOT NULL AND labor_force > 0").distinct()
    worst = (used.groupBy("year", "fips")
             .agg(F.min("county_name").alias("county_name"),
                  rate(F.sum("unemployed"), F.sum("labor_force")).alias("unemployment_rate"))
             .orderBy(F.desc("unemployment_rate"), "fips").limit(n))
    place = F.row_number().over(Window.orderBy(F.desc("unemployment_rate"), "fips"))
    return worst.select(place.alias("rank"), "year", "fips", "county_name", "unemployment_rate")


def state_rate_trend(states: DataFrame, macro: DataFrame) -> DataFrame:
    """Each state's rate and its change, beside national real wage growth and its change."""
    growth = F.col("real_wage_growth")
    national = (macro.select(F.inline(F.array(
        F.struct("year", growth.alias("now"), F.lit(None).cast("double").alias("before")),
        F.struct((F.col("year") + 1).alias("year"), F.lit(None).cast("double").alias("now"), growth.alias("before")))))
        .groupBy("year").agg(F.avg("now").alias("real_wage_growth"), F.avg("before").alias("before")))
    change = F.when(F.col("state_fips").isNotNull(),
                    F.col("state_unemployment_rate") - _year_before("state_unemployment_rate", "state_fips"))
    return states.withColumn("rate_change", change).join(national, "year", "left").select(
        "year", "state_fips", "state_unemployment_rate", "rate_change", "real_wage_growth",
        (growth - F.col("before")).alias("real_wage_growth_change"))


def real_wage_growth(wages: DataFrame, inflation: DataFrame) -> DataFrame:
    """Yearly growth of each state's and occupation's median wage less inflation."""
    keys = ["year", "state_fips", "occ_code"]
    yearly = (wages.filter("year IS NOT NULL AND occ_code IS NOT NULL AND a_median IS NOT NULL")
              .groupBy(*keys).agg(F.avg("a_median").alias("a_median"))
              .withColumn("earlier", _year_before("a_median", "state_fips", "occ_code"))
              .filter("earlier > 0"))
    grown = yearly.withColumn("nominal_growth_pct", rate(F.col("a_median") - F.col("earlier"), "earlier"))
    return grown.join(_all_items(inflation), "year", "left").select(
        *keys, "a_median", "nominal_growth_pct", "cpi_inflation_pct",
        real_growth("nominal_growth_pct", "cpi_inflation_pct").alias("real_wage_growth"))


def occupation_group_outcomes(cleaned: DataFrame, wages: DataFrame) -> DataFrame:
    """Unemployment of each major occupation group's people beside the group's wage,
    which comes from its summary row in the wage table."""
    people = (_in_labor_force(cleaned).withColumn("major_group", survey_group("socp")).filter("major_group != ''")
              .groupBy("year", "st", "major_group")
              .agg(F.count(F.lit(1)).alias("labor_force"), F.count_if(F.col("esr") == 3).alias("unemployed"))
              .withColumn("state_fips", pad_code(F.col("st").cast("string"), 2)))
    paid = (wages.filter(F.col("occ_code").rlike(SUMMARY_CODE))
            .groupBy("year", "state_fips", F.substring("occ_code", 1, 2).alias("major_group"))
            .agg(F.avg("a_median").alias("a_median")))
    keys = ["year", "state_fips", "major_group"]
    return people.join(paid, keys, "left").select(
        *keys, "labor_force", "unemployed", rate("unemployed", "labor_force").alias("unemployment_rate"), "a_median")


def education_gap(cleaned: DataFrame) -> DataFrame:
    """Unemployment and exact lower median wage of people with and without a bachelor's
    degree.  A group without people has count 0 and neither rate nor wage."""
    figures = []
    for name, member in (("degree", "schl >= 21"), ("other", "schl < 21")):
        persons = F.count_if(F.expr(member))
        figures += [persons.alias(f"persons_{name}"),
                    rate(F.count_if(F.expr(f"{member} AND esr = 3")), persons).alias(f"rate_{name}"),
                    F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY IF({member}, wagp, NULL))")
                    .cast("bigint").alias(f"wage_{name}")]
    found = _in_labor_force(cleaned).groupBy("year", "st").agg(*figures)
    return found.select(
        "year", pad_code(F.col("st").cast("string"), 2).alias("state_fips"), "persons_degree", "persons_other",
        "rate_degree", "rate_other", (F.col("rate_other") - F.col("rate_degree")).alias("rate_gap"),
        "wage_degree", "wage_other", (F.col("wage_degree") - F.col("wage_other")).alias("wage_gap"))
