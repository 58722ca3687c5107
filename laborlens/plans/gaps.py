"""How incomes are spread within a state, and what lies behind its unemployment gap to the nation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from laborlens.config import materialize
from laborlens.functions.columns import pad_code, rate, survey_group

#: Incomes are ordered within ranges of this many dollars, so no task orders a whole state.
INCOME_RANGE = 4096


def income_inequality(cleaned: DataFrame, states: DataFrame) -> DataFrame:
    """Gini coefficient and the top tenth's share of personal income by state and year, beside the
    state's official unemployment rate.

    Equal incomes are counted first.  The people below an income are those in lower ranges plus
    those below it in its own range.  Both figures are NULL unless a state's incomes add up to
    more than 0; negative incomes may lift them above their usual limits.
    """
    state = ["year", "st"]
    incomes = materialize(cleaned.groupBy(*state, F.col("pincp").alias("income")).agg(F.count(F.lit(1)).alias("n"))
                          .withColumn("range", F.floor(F.col("income") / INCOME_RANGE)))
    earlier = (Window.unboundedPreceding, -1)
    ranges = (incomes.groupBy(*state, "range").agg(F.sum("n").alias("in_range"))
              .withColumn("in_lower", F.sum("in_range").over(Window.partitionBy(*state).orderBy("range").rowsBetween(*earlier)))
              .withColumn("persons", F.sum("in_range").over(Window.partitionBy(*state))))
    in_own = F.sum("n").over(Window.partitionBy(*state, "range").orderBy("income").rowsBetween(*earlier))
    placed = (incomes.join(ranges, [*state, "range"])
              .withColumn("below", F.coalesce("in_lower", F.lit(0)) + F.coalesce(in_own, F.lit(0)))
              .withColumn("above", F.col("persons") - F.col("below") - F.col("n")))
    in_top = F.greatest(F.lit(0), F.least("n", F.ceil(F.col("persons") / 10) - F.col("above")))
    income = F.col("income").cast("double")
    # Over all pairs, an income is added once for each lower one and taken off for each higher one.
    found = placed.groupBy(*state).agg(
        F.sum("n").alias("persons"), F.sum(F.col("income") * F.col("n")).alias("total_income"),
        F.sum(income * F.col("n") * (F.col("below") - F.col("above"))).alias("differences"),
        F.sum(income * in_top).alias("top_income"))
    total = F.when(F.col("total_income") > 0, F.col("total_income").cast("double"))
    return (found.withColumn("state_fips", pad_code(F.col("st").cast("string"), 2))
            .join(states.select("year", "state_fips", "state_unemployment_rate"), ["year", "state_fips"], "left")
            .select("year", "state_fips", "persons", "total_income",
                    (F.col("differences") / (F.col("persons") * total)).alias("gini"),
                    rate("top_income", total).alias("top_tenth_share"), "state_unemployment_rate"))


def unemployment_gap(cleaned: DataFrame) -> DataFrame:
    """Each state's unemployment gap to the nation, split by education, occupation and age.

    ``mix_effect`` is what the make-up of the state's labor force explains, ``rate_effect`` what
    other odds within equal groups explain; they add up to ``gap``.  People without a value form a
    group.  Where a state has nobody of a group, the nation's rate is taken for it.
    """
    factors = F.array(*[F.struct(F.lit(name).alias("factor"), value.cast("string").alias("value")) for name, value in (
        ("education", F.col("schl")), ("occupation", survey_group("socp")), ("age", F.col("agep")))])
    counts = (cleaned.filter(F.col("esr").between(1, 5))
              .select("year", "st", (F.col("esr") == 3).cast("long").alias("jobless"), F.inline(factors))
              .groupBy("year", "st", "factor", "value")
              .agg(F.count(F.lit(1)).alias("n"), F.sum("jobless").alias("jobless")))

    def over(name: str, *keys: str) -> dict[str, Column]:
        """People and their unemployed added up over ``keys``."""
        window = Window.partitionBy(*keys)
        return {f"{name}_n": F.sum("n").over(window), f"{name}_jobless": F.sum("jobless").over(window)}

    sized = counts.withColumns({**over("group", "year", "factor", "value"), **over("state", "year", "factor", "st"),
                                **over("nation", "year", "factor")})
    state_share, nation_share = F.col("n") / F.col("state_n"), F.col("group_n") / F.col("nation_n")
    state_rate, nation_rate = rate("jobless", "n"), rate("group_jobless", "group_n")
    found = sized.groupBy("year", "st", "factor").agg(
        F.first(rate("state_jobless", "state_n")).alias("state"), F.first(rate("nation_jobless", "nation_n")).alias("nation"),
        F.sum((state_share - nation_share) * (state_rate + nation_rate) / 2).alias("mix"),
        F.sum((state_rate - nation_rate) * (state_share + nation_share) / 2).alias("rate_effect"),
        F.sum(nation_share * nation_rate).alias("shared"))
    # Groups that a state lacks add minus their part of the nation's rate: all of it less the shared groups' part.
    return found.select("year", pad_code(F.col("st").cast("string"), 2).alias("state_fips"), "factor",
                        (F.col("state") - F.col("nation")).alias("gap"),
                        (F.col("mix") - (F.col("nation") - F.col("shared"))).alias("mix_effect"), "rate_effect")
