"""Runnable jobs: one function per published table, each taking the session
and the folder that holds the input tables (``<data_dir>/<table>.parquet``).

Jobs that the study persists write their table under the session's output
folder (see ``laborlens.config``) and return it read back from there, so the
returned DataFrame starts from stored files rather than a long lineage.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laborlens.config import (
    latest_version_dir, materialize, model_dir, new_run_dir, new_version_dir, published_dir, read_table,
)
from laborlens.operators import model as ml
from laborlens.operators.sampling import sample_fraction, sample_rows
from laborlens.plans import (
    analysis, forecast, gaps, indices, labor, modeling, persons, refresh, rejects, residents, risk, selection, trends, wages,
)
from laborlens.plans.integrate import INTEGRATED_COLUMNS, integrate
from laborlens.sources import person_files as person_ingest
from laborlens.sources.file_summaries import FILE_KEYS, summarize_files
from laborlens.sources.tables import read_csv, write_csv, write_parquet

log = logging.getLogger("laborlens.jobs")

UNEMPLOYMENT_MODEL = "unemployment_model"
GROUPED_MODEL = "grouped_split_model"


def _persist_parquet(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    path = new_run_dir(spark, name)
    write_parquet(df, path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------- counties

def _county_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return labor.county_labor(read_table(spark, data_dir, "county_sheet_rows"))


def _state_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return labor.state_totals(_county_rows(spark, data_dir))


def county_labor_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed county labor-force table from the yearly county workbooks."""
    return _persist_parquet(spark, _county_rows(spark, data_dir), "county_labor")


def state_labor_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """State totals and unemployment rate per year, from county sums."""
    return _persist_parquet(spark, _state_rows(spark, data_dir), "state_labor")


def county_counts_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """County rows and distinct counties per year (file completeness check)."""
    return labor.county_counts(_county_rows(spark, data_dir))


def state_labor_with_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """State totals labelled with state abbreviation and name."""
    return labor.with_state_codes(_state_rows(spark, data_dir),
                                  read_table(spark, data_dir, "state_codes"))


# ---------------------------------------------------------------- wages

def _wage_rows(spark: SparkSession, data_dir: str, all_states: bool = False) -> DataFrame:
    codes = read_table(spark, data_dir, "state_codes")
    excluded = () if all_states else wages.LEGACY_EXCLUDED_STATES
    allowed = wages.allowed_states(codes, excluded)
    return wages.occupation_wages(read_table(spark, data_dir, "wage_sheet_rows"), allowed)


def occupation_wages_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean occupational wages of allow-listed states, written as CSV."""
    df = _wage_rows(spark, data_dir).select(*wages.WAGE_COLUMNS)
    path = new_run_dir(spark, "occupation_wages")
    write_csv(df, path)
    schema = ", ".join(
        f"{c} {'int' if c == 'year' else 'double' if c in wages.NUMERIC_WAGE_COLUMNS else 'string'}"
        for c in wages.WAGE_COLUMNS)
    return read_csv(spark, path, schema=schema)


def wage_sheet_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each wage workbook's header maps to canonical column names."""
    return wages.wage_header_map(read_table(spark, data_dir, "wage_sheet_rows"))


# ---------------------------------------------------------------- integration

def _integrated_rows(spark: SparkSession, data_dir: str, all_states: bool = False) -> DataFrame:
    return integrate(_state_rows(spark, data_dir), _wage_rows(spark, data_dir, all_states))


def integrate_labor_wages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occupation wage rows carrying their state's labor totals and rate."""
    df = _integrated_rows(spark, data_dir).select(*INTEGRATED_COLUMNS)
    return _persist_parquet(spark, df, "integrated")


def integrate_all_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """The integration with every state code allowed."""
    return _integrated_rows(spark, data_dir, all_states=True).select(*INTEGRATED_COLUMNS)

# ---------------------------------------------------------------- cost and price indices

def _cost_long(spark: SparkSession, data_dir: str) -> DataFrame:
    return indices.cost_index_long(read_table(spark, data_dir, "cost_index_rows"))


def _wage_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return indices.wage_growth(_cost_long(spark, data_dir))


def _inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    return indices.category_inflation(read_table(spark, data_dir, "price_index_rows"))


def _macro(spark: SparkSession, data_dir: str) -> DataFrame:
    return indices.macro_indicators(_wage_growth(spark, data_dir), _inflation(spark, data_dir))


def cost_index_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cost-index series reshaped to one row per period."""
    return _cost_long(spark, data_dir)


def series_year_end_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cost-index series' mean fourth-quarter value per year."""
    return indices.year_end_values(_cost_long(spark, data_dir))


def wage_growth_yearly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly wage growth of the wage series, written as Parquet."""
    return _persist_parquet(spark, _wage_growth(spark, data_dir), "wage_growth")


def price_sheet_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Header row and key columns located in each consumer-price workbook."""
    return indices.price_layout(read_table(spark, data_dir, "price_index_rows"))


def category_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance and annual inflation of the target categories, as CSV."""
    df = _inflation(spark, data_dir)
    path = new_run_dir(spark, "category_inflation")
    write_csv(df, path)
    return read_csv(spark, path, schema="year int, category string, "
                    "relative_importance double, annual_inflation_pct double")


def inflation_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category inflation with one column per target category."""
    return indices.inflation_wide(_inflation(spark, data_dir))


def macro_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wage growth, all-items inflation and real wage growth per year."""
    return _persist_parquet(spark, _macro(spark, data_dir), "macro")


# ---------------------------------------------------------------- persons

def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "person_records")


def _loaded(spark: SparkSession, data_dir: str) -> DataFrame:
    return persons.ingest(_records(spark, data_dir))


def _cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    return persons.clean(_loaded(spark, data_dir))


def _person_file_sums(spark: SparkSession, data_dir: str, name: str,
                      summarize: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """What ``summarize`` gives for each file of the person records, kept years only."""
    def typed(rows: DataFrame) -> DataFrame:
        kept = rows.filter(~F.col("year").isin(*persons.DEFAULT_SKIP_YEARS))
        return summarize(kept.select(*FILE_KEYS, *persons.typed_columns(kept)))

    return summarize_files(spark, f"{data_dir.rstrip('/')}/person_records.parquet",
                           published_dir(spark, data_dir, name), typed)


def ingest_person_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """All kept years' person rows, written as Parquet partitioned by year,
    with the file report and coverage report written beside it.  A rerun
    replaces the table that ``current_version(..., "persons")`` names."""
    return person_ingest.ingest_to_table(
        spark, _records(spark, data_dir),
        new_version_dir(published_dir(spark, data_dir, "persons")))["table"]


def load_person_csvs(spark: SparkSession, root: str) -> DataFrame:
    """The raw yearly person CSVs below ``root`` as one typed table, written as
    Parquet by year with a report of every file beside it.  A rerun replaces
    the table that ``current_version(..., "person_csvs")`` names."""
    return person_ingest.load_csv_folder(
        spark, root, new_version_dir(published_dir(spark, root, "person_csvs")))["table"]


# What each published table writes last.
LAST_WRITTEN = {"persons": "coverage/_SUCCESS", "person_csvs": "files/_SUCCESS", "refresh": "summary/_SUCCESS"}


def current_version(spark: SparkSession, data_dir: str, name: str) -> str | None:
    """The folder of the newest complete run of ``ingest_person_files`` ("persons"),
    ``load_person_csvs`` ("person_csvs") or ``refresh_all`` ("refresh"), or None
    before the first."""
    return latest_version_dir(spark, published_dir(spark, data_dir, name), LAST_WRITTEN[name])


def clean_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned person rows, written to their own folder."""
    return person_ingest.clean_to_table(
        spark, _loaded(spark, data_dir), new_run_dir(spark, "persons_clean"))["table"]


def person_missing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column before and after cleaning."""
    return persons.missing_counts(_loaded(spark, data_dir))


def person_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of each numeric person column after cleaning."""
    return persons.describe(_cleaned(spark, data_dir))


def person_retention_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loaded and kept person rows per year."""
    return persons.retention_by_year(_loaded(spark, data_dir))


def person_coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Person files, rows and load status per year folder, plus a total."""
    return persons.coverage_report(_records(spark, data_dir))


def person_file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct person input files with folder, name, year and rows."""
    return persons.file_manifest(_records(spark, data_dir))


def person_file_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wanted survey columns each person file lacks."""
    return persons.file_rejects(_records(spark, data_dir))


def subset_person_year(spark: SparkSession, data_dir: str, year: int = 2019) -> DataFrame:
    """One survey year's chosen person columns as one header CSV of text."""
    return person_ingest.subset_to_csv(
        spark, _records(spark, data_dir), year, new_run_dir(spark, f"persons_{year}_subset"))["table"]


def state_person_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """State-year person features with approximate medians, merged from what
    is kept of each input file; only new files are read."""
    return persons.profile_from_sketches(_person_file_sums(
        spark, data_dir, "person_profile_sums", lambda rows: persons.profile_sums(persons.clean(rows), FILE_KEYS)))


def state_person_profile_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """State-year person features with exact lower medians."""
    return persons.state_profile(_cleaned(spark, data_dir), exact=True)


def person_wage_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quantiles of age, wage and total income."""
    return persons.quantiles(_cleaned(spark, data_dir))


def sample_persons_fraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """A seeded 10% Bernoulli sample of cleaned persons."""
    records = _records(spark, data_dir)
    place = [records["_metadata.file_name"], records["_metadata.row_index"]]
    return persons.clean(persons.ingest(sample_fraction(records, place, 0.1, 42)))


def decode_person_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned persons with state name and employment-status label."""
    return analysis.decode_labels(_cleaned(spark, data_dir), read_table(spark, data_dir, "state_codes"))


def status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned persons per employment status."""
    return analysis.status_counts(_cleaned(spark, data_dir))


def state_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned persons per state name and status label."""
    return analysis.state_status_counts(_cleaned(spark, data_dir),
                                        read_table(spark, data_dir, "state_codes"))


def age_histogram_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age distribution per employment status on 50 shared bins."""
    return analysis.age_histogram_by_status(_cleaned(spark, data_dir))


def age_box_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age box statistics per employment status."""
    return analysis.age_box_by_status(_cleaned(spark, data_dir))


# ---------------------------------------------------------------- wage analysis

def wage_rate_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear and rank correlation of state unemployment rate and median wage."""
    return analysis.wage_rate_correlation(_integrated_rows(spark, data_dir))


def wage_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson matrix of rate, median wage, mean wage and labor force."""
    return analysis.wage_correlation_matrix(_integrated_rows(spark, data_dir))


def rate_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """State unemployment rates over occupation rows in 30 bins."""
    return analysis.rate_histogram(_integrated_rows(spark, data_dir))


def rate_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kernel density of state unemployment rates on 200 points."""
    return analysis.rate_density(_integrated_rows(spark, data_dir))


def wage_rate_scatter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median wage and unemployment-rate pairs for the scatter chart."""
    return analysis.wage_rate_scatter(_integrated_rows(spark, data_dir))


def major_group_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integrated rows per major occupation group, ranked."""
    return analysis.major_group_frequencies(_integrated_rows(spark, data_dir))


def top_major_group_wage_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median-wage box statistics of the ten largest major groups."""
    return analysis.top_major_group_wage_boxes(_integrated_rows(spark, data_dir))


def wage_sample_rows(spark: SparkSession, data_dir: str, seed: int | None = None) -> DataFrame:
    """Fifteen random cleaned wage rows for inspection."""
    return sample_rows(_wage_rows(spark, data_dir).select(*wages.WAGE_COLUMNS), 15, seed)


# ---------------------------------------------------------------- trends and group comparisons

def highest_unemployment_counties(spark: SparkSession, data_dir: str, year: int | None = None,
                                  n: int = 10) -> DataFrame:
    """The counties with the highest unemployment rate of a year, worst first."""
    return trends.highest_unemployment(_county_rows(spark, data_dir), year, n)


def state_rate_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each state's rate from year to year beside national real wage growth."""
    return trends.state_rate_trend(_state_rows(spark, data_dir), _macro(spark, data_dir))


def occupation_real_wage_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which occupations gained or lost purchasing power in each state."""
    return trends.real_wage_growth(_wage_rows(spark, data_dir), _inflation(spark, data_dir))


def occupation_group_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unemployment and wage of each major occupation group, by state and year."""
    return trends.occupation_group_outcomes(_cleaned(spark, data_dir), _wage_rows(spark, data_dir))


def education_gap_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unemployment and wages with and without a bachelor's degree."""
    return trends.education_gap(_cleaned(spark, data_dir))


def income_inequality_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """How unequally income is spread in each state, beside its unemployment rate."""
    return gaps.income_inequality(_cleaned(spark, data_dir), _state_rows(spark, data_dir))


def unemployment_gap_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who lives in a state, or worse odds: what explains its unemployment gap."""
    return gaps.unemployment_gap(_cleaned(spark, data_dir))


def weighted_state_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """State figures for all residents, with the survey's standard errors."""
    return residents.weighted_estimates(read_table(spark, data_dir, "weighted_persons"))


def person_occupation_wages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each employed respondent beside the official wage of their occupation."""
    return residents.occupation_wages_of_people(
        read_table(spark, data_dir, "weighted_persons"), _wage_rows(spark, data_dir, all_states=True))


def person_unemployment_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest year's labor force with each person's risk of unemployment, learned
    from earlier years.  The model, the risks and a report are stored as one version."""
    rows = risk.risk_rows(_cleaned(spark, data_dir))
    newest, people, share = risk.newest_and_share(rows)
    version = new_version_dir(model_dir(spark, data_dir, "unemployment_risk", ("person_records",)))
    risk.fit_risk(rows.filter(F.col("year") < newest), people).write().save(f"{version}/model")
    scored = risk.score_risk(PipelineModel.load(f"{version}/model"), rows.filter(F.col("year") == newest))
    write_parquet(scored, f"{version}/predictions")
    found = spark.read.parquet(f"{version}/predictions")
    write_parquet(risk.log_losses(found, share), f"{version}/report")
    r = spark.read.parquet(f"{version}/report").first()
    log.info("risk of unemployment in %s: log loss %s, always giving the earlier share %s; saved at %s",
             newest, r["log_loss"], r["log_loss_of_share"], version)
    return found


# ---------------------------------------------------------------- model

def _joined_features(spark: SparkSession, data_dir: str,
                     counts: modeling.JoinCounts | None = None) -> DataFrame:
    profile = persons.state_profile(_cleaned(spark, data_dir), exact=True)
    return modeling.joined_features(_integrated_rows(spark, data_dir), _macro(spark, data_dir),
                                    profile, counts)


def _kept_dir(spark: SparkSession, data_dir: str) -> str:
    """Folder of the model input and the models kept for the present input files.

    To name it, all these files are listed, so a job asks once and passes it on.
    """
    return model_dir(spark, data_dir, "", MODEL_INPUTS).rstrip("/")


def _feature_rows(spark: SparkSession, data_dir: str, kept: str | None = None) -> DataFrame:
    """The filled model input with ``row_id``, built once per version of the
    input files, so that scoring sees the values a model was trained on."""
    base = f"{kept or _kept_dir(spark, data_dir)}/model_input"
    version = latest_version_dir(spark, base, "_SUCCESS")
    if version is None:
        version = new_version_dir(base)
        counts = modeling.JoinCounts()
        joined = _persist_parquet(spark, _joined_features(spark, data_dir, counts), "joined_features")
        counts.report()
        write_parquet(ml.impute_medians(joined, modeling.IMPUTED_FEATURES), version)
    return spark.read.parquet(version)


def model_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model input: label, 20 filled numeric features and the categories."""
    return _feature_rows(spark, data_dir).select(*modeling.FEATURE_TABLE_COLUMNS)


def impute_feature_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """The median used to fill each imputed feature and how many it filled."""
    fills = materialize(ml.median_fills(_joined_features(spark, data_dir), modeling.IMPUTED_FEATURES))
    for row in fills.filter("fill_value IS NULL").collect():
        log.error("feature column %s has no value to take a median of", row["column_name"])
    return fills


def encode_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency-ordered indexes of the state and occupation categories."""
    return ml.category_index(_integrated_rows(spark, data_dir))


def assemble_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model input with its assembled feature vector as an array."""
    rows = _feature_rows(spark, data_dir)
    assembled = ml.assemble_features(rows, modeling.FULL_FEATURES)
    return ml.features_as_array(assembled.select("year", "state_fips", "occ_code", "label",
                                                 "features"))


def random_split_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every model row tagged train or test (80/20, seed 42)."""
    return modeling.split(_feature_rows(spark, data_dir)).select(
        *modeling.FEATURE_TABLE_COLUMNS, "split")


MODEL_INPUTS = ("county_sheet_rows", "wage_sheet_rows", "cost_index_rows", "price_index_rows",
                "person_records", "state_codes")
DONE_MARKER = "report/_SUCCESS"


def _train(spark: SparkSession, data_dir: str, numeric: list[str], by_group: bool,
           name: str, kept: str | None = None) -> DataFrame:
    """Fit, score the held-out side, and store a new model version.

    Each version folder (keyed by the inputs' fingerprint) holds ``model``,
    ``predictions`` (with ``row_id``) and ``report``: train and test row
    counts, test R-squared and MAE, and for a grouped split the held-out
    (year, state) pairs.  The report is written last and marks the version
    complete.
    """
    kept = kept or _kept_dir(spark, data_dir)
    version = new_version_dir(f"{kept}/{name}")
    features = _feature_rows(spark, data_dir, kept)
    model, pred, table = modeling.train_and_score(features, numeric, by_group)
    model.write().save(f"{version}/model")
    write_parquet(modeling.prediction_columns(pred, keep_id=True), f"{version}/predictions")
    out = spark.read.parquet(f"{version}/predictions")
    write_parquet(modeling.training_report(table, out, by_group), f"{version}/report")
    table.unpersist()
    r = spark.read.parquet(f"{version}/report").first()
    log.info("%s: train rows %s, test rows %s, test r2 %s, test mae %s%s", name, r["train_rows"],
             r["test_rows"], r["r2"], r["mae"],
             f", held-out state-years {len(r['held_out'])}" if by_group else "")
    return out


def _latest_model_version(spark: SparkSession, data_dir: str, kept: str, numeric: list[str] = modeling.FULL_FEATURES,
                          by_group: bool = False, name: str = UNEMPLOYMENT_MODEL) -> str:
    """Newest complete version of a model among the ``kept`` ones, training
    one first when there is none."""
    version = latest_version_dir(spark, f"{kept}/{name}", DONE_MARKER)
    if version is None:
        _train(spark, data_dir, numeric, by_group, name, kept)
        version = latest_version_dir(spark, f"{kept}/{name}", DONE_MARKER)
    return version


def train_unemployment_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted trees on all features; held-out predictions and residuals."""
    return _train(spark, data_dir, modeling.FULL_FEATURES, False,
                  UNEMPLOYMENT_MODEL).select(*modeling.PREDICTION_COLUMNS)


def train_model_without_person_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same model without the nine person features."""
    return _train(spark, data_dir, modeling.NO_PERSON_FEATURES, False,
                  "no_person_model").select(*modeling.PREDICTION_COLUMNS)


def train_model_grouped_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model with whole state-years held out and labor totals removed."""
    return _train(spark, data_dir, modeling.NO_LABOR_FEATURES, True,
                  GROUPED_MODEL).select(*modeling.PREDICTION_COLUMNS)


def select_unemployment_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Models and settings compared on state-years they never saw.  The best
    one is trained on all rows and saved beside the comparison."""
    kept = _kept_dir(spark, data_dir)
    version = new_version_dir(f"{kept}/selected_model")
    features = _feature_rows(spark, data_dir, kept)
    write_parquet(selection.cross_validate(features, modeling.NO_LABOR_FEATURES), f"{version}/candidates", single_file=True)
    compared = spark.read.parquet(f"{version}/candidates")
    best = compared.filter("chosen").first()
    chosen = selection.Candidate(best["family"], best["depth"], best["iterations"], best["step"])
    selection.fit_candidate(features, modeling.NO_LABOR_FEATURES, chosen).write().save(f"{version}/model")
    log.info("selected %s with mae %s; saved at %s/model", chosen, best["mae"], version)
    return compared


def factor_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the grouped-split model relies on when it predicts unseen state-years."""
    numeric = modeling.NO_LABOR_FEATURES
    kept = _kept_dir(spark, data_dir)
    version = _latest_model_version(spark, data_dir, kept, numeric, True, GROUPED_MODEL)
    test = modeling.split(_feature_rows(spark, data_dir, kept), by_group=True).filter("split = 'test'")
    return selection.factor_importance(
        PipelineModel.load(f"{version}/model"), test, [*numeric, *ml.CATEGORY_COLUMNS],
        spark.read.parquet(f"{version}/report").first()["mae"])


def forecast_state_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each state's rate in the coming year, and in the newest known one as a test."""
    figures = materialize(forecast.yearly_figures(
        _state_rows(spark, data_dir), _macro(spark, data_dir), persons.state_profile(_cleaned(spark, data_dir))))
    found = _persist_parquet(spark, forecast.forecast_states(figures), "state_rate_forecasts")
    for r in forecast.forecast_errors(found).collect():
        log.info("forecast of %s: mean absolute error %s, repeating the last rate %s", r["year"], r["mae"], r["mae_repeating"])
    return found


def score_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the saved unemployment model to every model row."""
    kept = _kept_dir(spark, data_dir)
    model = PipelineModel.load(f"{_latest_model_version(spark, data_dir, kept)}/model")
    return ml.score(model, _feature_rows(spark, data_dir, kept)).select(*modeling.PREDICTION_COLUMNS)


def _predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out predictions of the newest unemployment model for these inputs."""
    kept = _kept_dir(spark, data_dir)
    return spark.read.parquet(f"{_latest_model_version(spark, data_dir, kept)}/predictions")


def model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """R-squared and mean absolute error on the held-out rows."""
    return ml.regression_metrics(_predictions(spark, data_dir))


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores against the published comparison run and the targets."""
    return ml.compare_to_baseline(model_metrics(spark, data_dir))


def label_prediction_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """About a tenth of held-out (label, prediction) pairs."""
    return sample_fraction(_predictions(spark, data_dir), ["row_id"], 0.1, 42).select("label", "prediction")


def residual_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """About a tenth of held-out (prediction, residual) pairs."""
    return sample_fraction(_predictions(spark, data_dir), ["row_id"], 0.1, 42).select("prediction", "residual")


def prediction_axis_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest label or prediction, the shared axis limit of the fit chart."""
    return _predictions(spark, data_dir).agg(
        F.greatest(F.max("label"), F.max("prediction")).alias("axis_max"))


# ---------------------------------------------------------------- coverage and rejects

def years_present(spark: SparkSession, data_dir: str) -> DataFrame:
    """Years each cleaned dataset covers, with its rows per year."""
    parts = [
        ("persons", _cleaned(spark, data_dir)),
        ("county", _county_rows(spark, data_dir)),
        ("wages", _wage_rows(spark, data_dir)),
        ("wage_growth", _wage_growth(spark, data_dir)),
        ("inflation", _inflation(spark, data_dir)),
    ]
    out = None
    for name, df in parts:
        counts = (df.filter(F.col("year").isNotNull()).groupBy("year")
                  .agg(F.count(F.lit(1)).alias("rows"))
                  .select(F.lit(name).alias("dataset"), "year", "rows"))
        out = counts if out is None else out.unionByName(counts)
    return out


def workbook_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Workbooks whose header or a required column is missing, with the reason."""
    return rejects.workbook_rejects(*[read_table(spark, data_dir, t) for t in (
        "county_sheet_rows", "wage_sheet_rows", "cost_index_rows", "price_index_rows")])


def refresh_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild every table from the raw inputs; one row per written table.  A
    rerun replaces the tables that ``current_version(..., "refresh")`` names."""
    version = new_version_dir(published_dir(spark, data_dir, "refresh"))
    summary = refresh.refresh_all(spark, data_dir, version)
    write_parquet(summary, f"{version}/summary")
    return spark.read.parquet(f"{version}/summary")


# ---------------------------------------------------------------- added person reports

def person_stage_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values and summary statistics of every person column for the
    loaded and the cleaned stage, merged from what is kept of each input file;
    only new files are read."""
    return persons.profile_from_sums(_person_file_sums(
        spark, data_dir, "person_column_sums", lambda rows: persons.column_sums(rows, FILE_KEYS)))


def person_file_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and non-NULL values per survey column for each person file and year."""
    return persons.file_stats(_records(spark, data_dir))
