"""Rebuild every table from the raw inputs, in dependency order.

Each step writes its table under ``out_dir/<table>`` and later steps read
their inputs back from those files, so each
stage starts from stored data: a lost executor costs at most the stage it
was running, never the chain of stages before it.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from laborlens.config import read_table
from laborlens.operators import model as ml
from laborlens.plans import indices, labor, modeling, persons, wages
from laborlens.plans.integrate import integrate
from laborlens.sources.tables import write_by_year, write_csv, write_parquet, read_csv

log = logging.getLogger("laborlens.refresh")

STEPS = ("ingest_person_files", "clean_persons", "county_labor_clean", "state_labor_totals",
         "occupation_wages_clean", "wage_growth_yearly", "category_inflation",
         "macro_indicators", "integrate_labor_wages", "state_person_profile_exact",
         "model_feature_table", "train_unemployment_model", "model_metrics")


class StepFailed(RuntimeError):
    """A refresh step failed; ``step`` names it."""

    def __init__(self, step: str, cause: BaseException):
        super().__init__(f"refresh step '{step}' failed: {cause}")
        self.step = step


def refresh_all(spark: SparkSession, data_dir: str, out_dir: str,
                replace: bool = False) -> DataFrame:
    """Run every step; return ``(table_name, rows)`` for each written table.

    A rerun into the same ``out_dir`` needs ``replace=True``, which replaces
    each earlier table as its step writes it (never appending to it);
    without it an existing table stops the run at its step.
    """
    mode = "overwrite" if replace else "errorifexists"
    def path(name: str) -> str:
        return f"{out_dir}/{name}"

    def parquet(name: str) -> DataFrame:
        return spark.read.parquet(path(name))

    wage_schema = ", ".join(
        f"{c} {'int' if c == 'year' else 'double' if c in wages.NUMERIC_WAGE_COLUMNS else 'string'}"
        for c in wages.WAGE_COLUMNS + ["row_id"]).replace("row_id string", "row_id bigint")
    inflation_schema = ("year int, category string, relative_importance double, "
                        "annual_inflation_pct double")

    def ingest() -> DataFrame:
        write_by_year(persons.ingest(read_table(spark, data_dir, "person_records")),
                      path("ingest_person_files"), mode)
        return parquet("ingest_person_files")

    def clean() -> DataFrame:
        write_by_year(persons.clean(parquet("ingest_person_files")), path("clean_persons"), mode)
        return parquet("clean_persons")

    def counties() -> DataFrame:
        write_parquet(labor.county_labor(read_table(spark, data_dir, "county_sheet_rows")),
                      path("county_labor_clean"), mode)
        return parquet("county_labor_clean")

    def states() -> DataFrame:
        write_parquet(labor.state_totals(parquet("county_labor_clean")), path("state_labor_totals"), mode)
        return parquet("state_labor_totals")

    def wage_table() -> DataFrame:
        codes = read_table(spark, data_dir, "state_codes")
        rows = wages.occupation_wages(read_table(spark, data_dir, "wage_sheet_rows"),
                                      wages.allowed_states(codes))
        write_csv(rows.select(*wages.WAGE_COLUMNS, "row_id"), path("occupation_wages_clean"), mode=mode)
        return read_csv(spark, path("occupation_wages_clean"), schema=wage_schema)

    def growth() -> DataFrame:
        long = indices.cost_index_long(read_table(spark, data_dir, "cost_index_rows"))
        write_parquet(indices.wage_growth(long), path("wage_growth_yearly"), mode)
        return parquet("wage_growth_yearly")

    def inflation() -> DataFrame:
        write_csv(indices.category_inflation(read_table(spark, data_dir, "price_index_rows")),
                  path("category_inflation"), mode=mode)
        return read_csv(spark, path("category_inflation"), schema=inflation_schema)

    def macro() -> DataFrame:
        inf = read_csv(spark, path("category_inflation"), schema=inflation_schema)
        write_parquet(indices.macro_indicators(parquet("wage_growth_yearly"), inf),
                      path("macro_indicators"), mode)
        return parquet("macro_indicators")

    def integrated() -> DataFrame:
        w = read_csv(spark, path("occupation_wages_clean"), schema=wage_schema)
        write_parquet(integrate(parquet("state_labor_totals"), w), path("integrate_labor_wages"), mode)
        return parquet("integrate_labor_wages")

    def profile() -> DataFrame:
        write_parquet(persons.state_profile(parquet("clean_persons"), exact=True),
                      path("state_person_profile_exact"), mode)
        return parquet("state_person_profile_exact")

    def features() -> DataFrame:
        table = modeling.feature_table(parquet("integrate_labor_wages"),
                                       parquet("macro_indicators"),
                                       parquet("state_person_profile_exact"))
        write_parquet(table, path("model_feature_table"), mode)
        return parquet("model_feature_table")

    def train() -> DataFrame:
        model, pred, table = modeling.train_and_score(parquet("model_feature_table"),
                                                      modeling.FULL_FEATURES)
        writer = model.write().overwrite() if replace else model.write()
        writer.save(path("models/unemployment_model"))
        write_parquet(modeling.prediction_columns(pred, keep_id=True),
                      path("train_unemployment_model"), mode)
        table.unpersist()
        return parquet("train_unemployment_model")

    def metrics() -> DataFrame:
        write_parquet(ml.regression_metrics(parquet("train_unemployment_model")),
                      path("model_metrics"), mode)
        return parquet("model_metrics")

    runners: dict[str, Callable[[], DataFrame]] = {
        "ingest_person_files": ingest, "clean_persons": clean,
        "county_labor_clean": counties, "state_labor_totals": states,
        "occupation_wages_clean": wage_table, "wage_growth_yearly": growth,
        "category_inflation": inflation, "macro_indicators": macro,
        "integrate_labor_wages": integrated, "state_person_profile_exact": profile,
        "model_feature_table": features, "train_unemployment_model": train,
        "model_metrics": metrics,
    }
    report = []
    for step in STEPS:
        try:
            rows = runners[step]().count()
        except Exception as e:
            raise StepFailed(step, e) from e
        log.info("refresh: wrote %s (%d rows)", step, rows)
        report.append((step, rows))
    return spark.createDataFrame(report, "table_name string, rows bigint")
