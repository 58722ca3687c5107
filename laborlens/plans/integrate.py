"""State labor totals joined to occupational wages.

The labor side has one row per state and year.  The join is a plain one: Spark
broadcasts that side by its size in bytes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


INTEGRATED_COLUMNS = ["year", "state_fips", "total_labor_force", "total_employed",
                      "total_unemployed", "state_unemployment_rate", "occ_code",
                      "occ_title", "tot_emp", "a_mean", "a_median", "a_pct10", "a_pct90"]
ALL_OCCUPATIONS = "00-0000"


def integrate(state_labor: DataFrame, wages: DataFrame) -> DataFrame:
    """One row per wage row with a state-year labor match, all-occupation
    totals removed (NULL codes stay).  Keeps ``row_id`` when ``wages`` has it."""
    joined = wages.join(state_labor, ["year", "state_fips"], "inner")
    joined = joined.filter(~F.col("occ_code").eqNullSafe(F.lit(ALL_OCCUPATIONS)))
    extra = ["row_id"] if "row_id" in wages.columns else []
    return joined.select(*INTEGRATED_COLUMNS, *extra)
