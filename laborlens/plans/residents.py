"""Figures for all residents, from the survey extract that has household numbers and weights.

A person is known by ``serialno`` and ``sporder``; rows that share both are copies and count
once.  Each person stands for ``pwgtp`` residents.  The replicate weights ``repwgts`` repeat
the weighting as if other households had been drawn, so the spread of a figure over them
gives its standard error.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laborlens.config import materialize
from laborlens.functions.columns import pad_code, rate, strip
from laborlens.plans.persons import DEFAULT_SKIP_YEARS

PERSON_KEY = ["serialno", "sporder"]
REPLICATES = 80
#: The survey's factor for the squared differences of its replicates.
REPLICATE_FACTOR = 4 / REPLICATES

#: What the survey says of a person's occupation, and what a wage is looked up by.
JOB_KEY = ["year", "st", "socp"]
WAGE_KEY = ["year", "state_fips", "is_group", "code"]


def _kept_years(rows: DataFrame, skip_years: Iterable[int]) -> DataFrame:
    return rows.filter(~F.col("year").isin(list(skip_years)))


def weighted_estimates(rows: DataFrame, skip_years: Iterable[int] = DEFAULT_SKIP_YEARS) -> DataFrame:
    """Population, mean wage, unemployment and education gap of each state and year, with
    standard errors.

    People without state, education or employment status are left out; a missing wage is 0.
    A figure whose weights add up to 0 is NULL, and its error is NULL if the figure is missing
    under any weighting.  People are added up per weighting before the shuffle, so a large state
    sends no more rows than a small one.
    """
    people = (_kept_years(rows, skip_years).filter("st IS NOT NULL AND schl IS NOT NULL AND esr IS NOT NULL")
              .select(*PERSON_KEY, "year", "st", "schl", "esr", "wagp", "pwgtp", "repwgts").dropDuplicates(PERSON_KEY))
    # Weighting 0 is the person weight itself.
    weighted = people.select(
        "year", "st", F.coalesce("wagp", F.lit(0)).cast("double").alias("wage"),
        F.col("esr").between(1, 5).alias("in_force"), (F.col("esr") == 3).alias("jobless"),
        (F.col("schl") >= 21).alias("degree"),
        F.posexplode(F.concat(F.array("pwgtp"), "repwgts")).alias("weighting", "weight"))

    def residents(condition: str):
        return F.sum(F.when(F.expr(condition), F.col("weight")).otherwise(0))

    sums = weighted.groupBy("year", "st", "weighting").agg(
        F.sum("weight").alias("population"), F.sum(F.col("weight") * F.col("wage")).alias("wages"),
        residents("in_force AND degree").alias("force_degree"), residents("jobless AND degree").alias("jobless_degree"),
        residents("in_force AND NOT degree").alias("force_other"), residents("jobless AND NOT degree").alias("jobless_other"))
    measures = {
        "population": F.col("population").cast("double"),
        "mean_wage": F.try_divide("wages", "population"),
        "unemployment_rate": rate(F.col("jobless_degree") + F.col("jobless_other"),
                                  F.col("force_degree") + F.col("force_other")),
        "rate_degree": rate("jobless_degree", "force_degree"),
        "rate_other": rate("jobless_other", "force_other"),
    }
    measures["rate_gap"] = measures["rate_other"] - measures["rate_degree"]
    figures = sums.select("year", "st", "weighting", F.inline(F.array(*[
        F.struct(F.lit(name).alias("measure"), value.alias("value")) for name, value in measures.items()])))
    found = figures.groupBy("year", "st", "measure").agg(
        F.max(F.when(F.col("weighting") == 0, F.col("value"))).alias("estimate"),
        F.collect_list(F.when(F.col("weighting") > 0, F.col("value"))).alias("replicates"))
    squares = F.aggregate("replicates", F.lit(0.0), lambda total, value: total + F.pow(value - F.col("estimate"), 2))
    return found.select(
        "year", pad_code(F.col("st").cast("string"), 2).alias("state_fips"), "measure", "estimate",
        F.when(F.size("replicates") == REPLICATES, F.sqrt(REPLICATE_FACTOR * squares)).alias("standard_error"))


def _masks(jobs: DataFrame) -> list[str]:
    """Which of the six digits are masked in the codes of ``jobs``, such as ``....XX``: at most 64 texts."""
    masks = jobs.filter(F.col("code").rlike("^[0-9X]{6}$")).select(F.translate("code", "0123456789", "." * 10).alias("mask"))
    return [r["mask"] for r in masks.distinct().collect()]


def _wage_code(is_group: bool, code: Column) -> Column:
    return F.struct(F.lit(is_group).alias("is_group"), code.alias("code"))


def _mean_wages(wages: DataFrame, masks: Iterable[str]) -> DataFrame:
    """Mean wage of all wage rows that a survey code fits, by year and state: codes of occupations
    with their digits masked in each way of ``masks``, and the two digits of major groups.

    The wage table doesn't grow with the survey, so its codes are spelled out and people are matched
    by equality.  A last digit 0 marks a summary code, which a masked last digit doesn't mean.
    """
    def masked(mask: str) -> Column:
        code = F.concat(*(F.lit("X") if m == "X" else F.substring("digits", place, 1) for place, m in enumerate(mask, 1)))
        return F.when(F.substring("digits", 6, 1) != "0", code) if mask.endswith("X") else code

    full = F.col("digits").rlike("^[0-9]{6}$")
    group = F.when(F.col("occ_code").rlike("^[0-9]{2}-0000$"), F.substring("occ_code", 1, 2))
    codes = [*(F.when(full, masked(mask)) for mask in masks), F.when(~full, F.col("digits"))]
    entries = F.array(*(_wage_code(False, code) for code in codes), _wage_code(True, group))
    return (wages.withColumn("digits", F.upper(F.regexp_replace("occ_code", "-", "")))
            .select("year", "state_fips", "a_median", F.inline(entries)).filter("code IS NOT NULL")
            .groupBy(*WAGE_KEY).agg(F.avg("a_median").alias("mean")))


def occupation_wages_of_people(rows: DataFrame, wages: DataFrame,
                               skip_years: Iterable[int] = DEFAULT_SKIP_YEARS) -> DataFrame:
    """Every employed person with the official median wage of their occupation in their state and year.

    ``match`` says whether the wage is that of the ``occupation``, of its major ``group``, or missing.
    Wages are looked up once for each occupation that occurs in a state and year, and people then
    join that small table: Spark sends it to all tasks if its measured size allows, and else splits
    states and occupations with very many people.
    """
    employed = _kept_years(rows, skip_years).filter("esr IN (1, 2)").select(
        *PERSON_KEY, "year", "st", "schl", "socp", "wagp")
    # Stored, as the masks in it are needed before the wages can be spelled out.
    jobs = materialize(employed.select(*JOB_KEY).distinct().select(
        *JOB_KEY, pad_code(F.col("st").cast("string"), 2).alias("state_fips"), F.upper(strip("socp")).alias("code")))
    paid = wages.filter("occ_code IS NOT NULL AND a_median IS NOT NULL")
    sought = F.array(_wage_code(False, F.col("code")), _wage_code(True, F.regexp_extract("code", "^[0-9]{2}", 0)))
    # Stored too, so that Spark knows the size of this table before it would shuffle people for the join.
    found = materialize(jobs.select(*JOB_KEY, "state_fips", F.inline(sought)).join(_mean_wages(paid, _masks(jobs)), WAGE_KEY)
                        .select(*JOB_KEY, "is_group", "mean"))
    known = found.groupBy(*JOB_KEY).agg(F.min("is_group").alias("is_group"), F.min_by("mean", "is_group").alias("occupation_wage"))
    return employed.dropDuplicates(PERSON_KEY).join(known, JOB_KEY, "left").select(
        *PERSON_KEY, "year", "st", "schl", "socp", "wagp",
        F.when(F.col("is_group"), "group").when(~F.col("is_group"), "occupation").alias("match"), "occupation_wage")
