"""The model input and the unemployment-rate models.

The feature table is the integrated occupation rows, left-joined to the
yearly macro indicators and the state-year person profile (both bounded by
years times states, so broadcast), with 17 features median-filled.  Rows
carry a ``row_id`` naming their wage-sheet row; splits hash it, so a split
does not change with partitioning.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laborlens.operators import model as ml
from laborlens.operators.sampling import hash_split, spread_rows
from laborlens.plans.persons import PROFILE_FEATURES

log = logging.getLogger("laborlens.modeling")

LABOR_FEATURES = ["total_labor_force", "total_employed", "total_unemployed"]
WAGE_FEATURES = ["tot_emp", "a_mean", "a_median", "a_pct10", "a_pct90"]
MACRO_FEATURES = ["eci_pct_change", "cpi_inflation_pct", "real_wage_growth"]
PERSON_FEATURES = list(PROFILE_FEATURES)
IMPUTED_FEATURES = WAGE_FEATURES + MACRO_FEATURES + PERSON_FEATURES
NUMERIC_FEATURES = ["year"] + LABOR_FEATURES + IMPUTED_FEATURES
FEATURE_TABLE_COLUMNS = ["year", "state_fips", "occ_code", "label"] + LABOR_FEATURES + IMPUTED_FEATURES
PREDICTION_COLUMNS = ["year", "state_fips", "occ_code", "label", "prediction", "residual"]

# Feature sets of the three model variants.
FULL_FEATURES = NUMERIC_FEATURES
NO_PERSON_FEATURES = ["year"] + LABOR_FEATURES + WAGE_FEATURES + MACRO_FEATURES
NO_LABOR_FEATURES = ["year"] + IMPUTED_FEATURES

SPLIT_SEED = 42
SPLIT_WEIGHTS = (0.8, 0.2)


class JoinCounts:
    """Row counts observed before and after each feature join.

    The counts are gathered by the first action that computes the joined
    table (no extra pass) and read with ``report()`` afterwards.
    """

    NAMES = ("integrated", "after_macro_join", "after_profile_join")

    def __init__(self):
        from pyspark.sql import Observation

        self.observations = [Observation(f"feature_rows_{n}") for n in self.NAMES]

    def observe(self, df: DataFrame, step: int) -> DataFrame:
        return df.observe(self.observations[step], F.count(F.lit(1)).alias("rows"))

    def report(self) -> dict[str, int]:
        counts = {n: o.get.get("rows") for n, o in zip(self.NAMES, self.observations)}
        log.info("feature table rows: %s", counts)
        return counts


def joined_features(integrated: DataFrame, macro: DataFrame, profile: DataFrame,
                    counts: JoinCounts | None = None) -> DataFrame:
    """Integrated rows with label, macro and person features, before filling.

    Both joins are left joins on unique keys, so the row count never
    changes; pass ``counts`` to observe it before and after each join.
    """
    counts = counts or JoinCounts()
    base = counts.observe(integrated, 0)
    m = macro.select("year", *MACRO_FEATURES)
    with_macro = counts.observe(base.join(m, "year", "left"), 1)
    p = profile.select("year", "state_fips", *PERSON_FEATURES)
    joined = counts.observe(with_macro.join(p, ["year", "state_fips"], "left"), 2)
    extra = ["row_id"] if "row_id" in integrated.columns else []
    return joined.select(
        "year", "state_fips", "occ_code",
        F.col("state_unemployment_rate").cast("double").alias("label"),
        *[F.col(c).cast("double").alias(c) for c in LABOR_FEATURES + IMPUTED_FEATURES],
        *extra)


def feature_table(integrated: DataFrame, macro: DataFrame, profile: DataFrame) -> DataFrame:
    """The model input with medians filled (raises on an all-missing feature)."""
    counts = JoinCounts()
    joined = joined_features(integrated, macro, profile, counts)
    filled = ml.impute_medians(joined, IMPUTED_FEATURES)
    counts.report()
    return filled


def split(features: DataFrame, by_group: bool = False, seed: int = SPLIT_SEED) -> DataFrame:
    """Add ``split`` = train/test, 80/20, by row or by whole state-year."""
    keys = ["year", "state_fips"] if by_group else ["row_id"]
    return hash_split(features, keys, SPLIT_WEIGHTS, seed)


def train_and_score(features: DataFrame, numeric: list[str], by_group: bool = False):
    """Fit the boosted trees on the training side and score the test side.

    Returns ``(model, test_predictions, split_table)``.
    """
    table = split(spread_rows(features, categories=ml.CATEGORY_COLUMNS), by_group).cache()
    train = table.filter(F.col("split") == "train")
    test = table.filter(F.col("split") == "test")
    model = ml.fit_gbt(train, numeric)
    pred = ml.score(model, test)
    return model, pred, table


def prediction_columns(pred: DataFrame, keep_id: bool = False) -> DataFrame:
    extra = ["row_id"] if keep_id and "row_id" in pred.columns else []
    return pred.select(*PREDICTION_COLUMNS, *extra)


def training_report(table: DataFrame, predictions: DataFrame, by_group: bool) -> DataFrame:
    """One row: train and test rows, test R-squared and MAE, and (grouped
    split) the sorted held-out ``year:state`` pairs."""
    m = ml.regression_metrics(predictions).first()
    test = F.col("split") == "test"
    pair = F.concat_ws(":", F.col("year").cast("string"), F.col("state_fips"))
    held = (F.sort_array(F.collect_set(F.when(test, pair))) if by_group
            else F.array().cast("array<string>"))
    return table.agg(F.count_if(F.col("split") == "train").alias("train_rows"),
                     F.count_if(test).alias("test_rows"),
                     F.lit(m["r2"]).cast("double").alias("r2"),
                     F.lit(m["mae"]).cast("double").alias("mae"),
                     held.alias("held_out"))
