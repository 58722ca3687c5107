"""Small hand-checked cases for the cleaning rules, aggregates, statistics
and model steps.  All inputs are built here; values are made up."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from laborlens.codes import LEGACY_WAGE_STATES
from laborlens.functions.columns import header_key, pad_code, period_quarter, period_year, to_number
from laborlens.operators import model as ml
from laborlens.operators import stats
from laborlens.plans import indices, labor, persons, wages
from laborlens.plans.integrate import integrate

GRID = "path string, row_no int, cells array<string>"

COUNTY_HEADER = ["LAUS Code", "State FIPS Code", "County FIPS Code",
                 "County Name/State Abbreviation", "Year", None, "Labor Force ", "Employed",
                 "Unemployed", "Unemployment Rate (%)"]
FOOTER = [["note"] + [None] * 9] * 4


def county_grid(spark, rows, path="lau/laucnty15.xlsx"):
    sheet = [["title"] + [None] * 9, COUNTY_HEADER] + rows + FOOTER
    return spark.createDataFrame([(path, i, r) for i, r in enumerate(sheet)], GRID)


def county_row(state, lf, un, year="2015", county="1"):
    emp = None if lf is None else lf
    return ["CN01", state, county, "Some County, XX", year, None, lf, emp, un, "1.0"]


def test_ratio_of_sums(spark):
    g = county_grid(spark, [county_row("1", "1000", "50"), county_row("1.0", "3000", "90", county="3"),
                            county_row("01", "N.A.", "7", county="5")])
    out = labor.state_totals(labor.county_labor(g)).collect()
    assert len(out) == 1
    r = out[0]
    assert (r.state_fips, r.total_labor_force, r.total_unemployed) == ("01", 4000, 140)
    assert r.state_unemployment_rate == pytest.approx(3.5)


def test_empty_sums_and_zero_labor_force(spark):
    g = county_grid(spark, [county_row("1", "100", None), county_row("2", "0", "0"),
                            [None] * 10])
    rows = {r.state_fips: r for r in labor.state_totals(labor.county_labor(g)).collect()}
    assert rows["01"].total_unemployed == 0 and rows["01"].state_unemployment_rate == 0.0
    assert rows["02"].state_unemployment_rate is None


def test_footer_rows_are_dropped_and_blank_rows_skipped(spark):
    g = county_grid(spark, [county_row("1", "10", "1"), [None] * 10, county_row("2", "20", "2")])
    assert labor.county_labor(g).count() == 2


def test_padding_never_truncates(spark):
    df = spark.createDataFrame([("1",), ("10",), ("10180",), ("23",), ("6.0",), (None,)], "a string")
    got = [r[0] for r in df.select(pad_code("a", 2)).collect()]
    assert got == ["01", "10", "10180", "23", "06", None]
    assert [c for c in got[:4] if c in LEGACY_WAGE_STATES] == ["01", "10"]


def test_suppressed_values_become_null(spark):
    df = spark.createDataFrame([(v,) for v in ["52000", "#", "*", "**", "nan", "1,000", "1d",
                                               " -0.4 ", None]], "v string")
    got = [r[0] for r in df.select(to_number("v")).collect()]
    assert got == [52000.0, None, None, None, None, None, None, -0.4, None]


def test_header_key_folds_variants(spark):
    df = spark.createDataFrame([("occ code",), ("OCC_TITLE",), (" naics title ",), ("A_MEAN ",)], "h string")
    assert [r[0] for r in df.select(header_key("h")).collect()] == [
        "OCC_CODE", "OCC_TITLE", "NAICS_TITLE", "A_MEAN"]


def wage_grid(spark, rows, header=None, path="oews/all_data_M_2019.xlsx"):
    header = header or ["AREA", "AREA_TITLE", "NAICS", "naics title", "occ code", "OCC_TITLE",
                        "TOT_EMP", "A_MEDIAN", "A_MEAN ", "A_PCT10", "A_PCT90"]
    sheet = [header] + rows + [["foot"] + [None] * 10] * 4
    return spark.createDataFrame([(path, i, r) for i, r in enumerate(sheet)], GRID)


def test_wage_cleaning_excludes_totals_and_national_rows(spark):
    rows = [["1", "A", "000000", "x", "00-0000", "All", "10", "*", "100", "1", "2"],
            ["1", "A", "000000", "x", "11-1011", "Chief", "5", "52000", "60000", "1", "2"],
            ["1", "A", "000000", "x", None, "Unknown", "5", "#", "1,000", "1", "2"],
            ["99", " U.S. ", "000000", "x", "11-1011", "Chief", "5", "1", "1", "1", "2"],
            ["23", "B", "000000", "x", "11-1011", "Chief", "5", "1", "1", "1", "2"],
            ["10180", "Metro", "000000", "x", "11-1011", "Chief", "5", "1", "1", "1", "2"]]
    w = wages.occupation_wages(wage_grid(spark, rows), LEGACY_WAGE_STATES)
    got = sorted(((r.state_fips, r.occ_code, r.a_median, r.a_mean) for r in w.collect()),
                 key=str)
    assert got == sorted([("01", "00-0000", None, 100.0), ("01", "11-1011", 52000.0, 60000.0),
                          ("01", None, None, None)], key=str)
    assert all(r.year == 2019 for r in w.collect())
    labor_rows = spark.createDataFrame([(2019, "01", 10, 9, 1, 10.0)],
                                       "year int, state_fips string, total_labor_force bigint, "
                                       "total_employed bigint, total_unemployed bigint, "
                                       "state_unemployment_rate double")
    joined = integrate(labor_rows, w).collect()
    assert sorted(r.occ_code or "" for r in joined) == ["", "11-1011"]


def test_period_labels(spark):
    df = spark.createDataFrame([("Qtr4\n2018",), ("Annual",), ("Qtr1 2020 (p)",)], "l string")
    got = df.select(period_year("l"), period_quarter("l")).collect()
    assert [tuple(r) for r in got] == [(2018, "Qtr4"), (None, None), (2020, "Qtr1")]


def test_year_end_value(spark):
    sheet = [["meta"], ["meta"], [None],
             ["Series ID", "Qtr3\n2021", None, "Qtr4\n2021", "Qtr4\n2022", None],
             ["CIU1010000000000A", "3.7", None, "4.0", "-", None],
             ["OTHER", "1.0", None, "2.0", "3.0", None]]
    g = spark.createDataFrame([("eci/x.xlsx", i, r) for i, r in enumerate(sheet)], GRID)
    long = indices.cost_index_long(g)
    assert long.count() == 6
    assert [tuple(r) for r in indices.wage_growth(long).collect()] == [(2021, 4.0)]


def price_grid(spark):
    sheet = [["Title"], [None], ["[base]"],
             ["Indent Level", "Expenditure\ncategory", "Relative\nimportance",
              "Unadjusted percent change\nDec. 2020-\nDec. 2021",
              "Unadjusted percent change\nNov. 2021-\nDec. 2021"],
             ["0", " All items ", "100.0", "7.8", "0.3"],
             ["0", "All items", "100.0", "9.9", "0.1"],
             ["1", "Shelter(2)", "30.0", "4.0", "0.2"],
             ["1", "Food", "15.0", "-", "0.2"]]
    return spark.createDataFrame([("cpi/cpiw_202112.xlsx", i, r) for i, r in enumerate(sheet)], GRID)


def test_floating_header_and_first_match(spark):
    g = price_grid(spark)
    layout = indices.price_layout(g).collect()[0]
    assert (layout.year, layout.header_row, layout.category_col, layout.importance_col,
            layout.change_col) == (2021, 3, 1, 2, 3)
    got = {r.category: r for r in indices.category_inflation(g).collect()}
    assert set(got) == {"All items", "Food"}
    assert got["All items"].annual_inflation_pct == 7.8
    assert got["Food"].annual_inflation_pct is None


def test_real_growth(spark):
    growth = spark.createDataFrame([(2021, 4.0)], "year int, eci_pct_change double")
    infl = spark.createDataFrame([(2021, "All items", 100.0, 7.8), (2022, "All items", 100.0, 6.3)],
                                 "year int, category string, relative_importance double, "
                                 "annual_inflation_pct double")
    got = indices.macro_indicators(growth, infl).collect()
    assert len(got) == 1 and got[0].year == 2021
    assert got[0].real_wage_growth == pytest.approx(-3.8)


def test_state_profile(spark):
    rows = [(20, 16, 2, 1, 30000), (30, 21, 2, 3, None), (40, 22, 1, 6, 0), (50, 20, 2, 4, 50000)]
    records = spark.createDataFrame(
        [("p/2019/a.csv", 2019, 1, a, s, d, e, w) for a, s, d, e, w in rows],
        "source_file string, year int, st int, agep int, schl int, dis int, esr int, wagp bigint")
    cleaned = persons.clean(persons.ingest(records))
    for exact in (True, False):
        r = persons.state_profile(cleaned, exact=exact).collect()[0]
        assert r.state_fips == "01" and r.acs_population == 4
        assert r.acs_mean_age == 35 and r.acs_median_age == 30
        assert r.acs_share_bach_plus == 0.5 and r.acs_share_disabled == 0.25
        assert r.acs_labor_force_rate == 0.75 and r.acs_unemp_rate_pums == 0.25
        assert r.acs_mean_wage == 20000 and r.acs_median_wage == 0


def test_tied_ranks(spark):
    df = spark.createDataFrame(list(zip([1.0, 2.0, 2.0, 4.0, 9.0], [10.0, 30.0, 20.0, 20.0, 50.0])),
                               "x double, y double")
    r = stats.correlations(df, "x", "y").collect()[0]
    assert r.n == 5
    assert r.pearson == pytest.approx(0.883458, abs=1e-6)
    assert r.spearman == pytest.approx(0.763158, abs=1e-6)


def test_constant_column_has_no_correlation(spark):
    df = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0)], "x double, y double")
    r = stats.correlations(df, "x", "y").collect()[0]
    assert r.pearson is None and r.spearman is None


def test_histogram(spark):
    df = spark.createDataFrame([(0.0,), (2.0,), (5.0,), (10.0,)], "v double")
    got = [r["count"] for r in stats.histogram(df, "v", 5).orderBy("bin").collect()]
    assert got == [1, 1, 1, 0, 1]
    const = spark.createDataFrame([(3.0,), (3.0,)], "v double")
    assert [tuple(r) for r in stats.histogram(const, "v", 5).collect()] == [(0, 3.0, 3.0, 2)]


def test_density_fixed_bandwidth(spark):
    df = spark.createDataFrame([(v,) for v in [1.0, 2.0, 2.0, 4.0, 9.0]], "v double")
    got = {r.x: r.density for r in stats.gaussian_kde(df, "v", points=9, bandwidth=2.0).collect()}
    assert got[3.0] == pytest.approx(0.130260, abs=1e-6)


def test_box(spark):
    df = spark.createDataFrame([("g", float(v)) for v in [1, 2, 3, 4, 100]], "k string, v double")
    r = stats.box_stats(df, "v", "k").collect()[0]
    assert (r.q1, r.median, r.q3) == (2.0, 3.0, 4.0)
    assert (r.whisker_low, r.whisker_high, r.outlier_count) == (1.0, 4.0, 1)


def test_encoding(spark):
    train = spark.createDataFrame([("b", 1.0), ("b", 1.0), ("c", 1.0), ("a", 1.0)], "cat string, x double")
    apply = spark.createDataFrame([("b", 1.0), ("a", 1.0), ("c", 1.0), ("z", 1.0), (None, 1.0)],
                                  "cat string, x double")
    from pyspark.ml import Pipeline
    model = Pipeline(stages=ml.feature_stages(["x"], ["cat"])).fit(train)
    out = model.transform(apply).select("cat_idx", "cat_vec").collect()
    assert [r.cat_idx for r in out] == [0.0, 1.0, 2.0, 3.0, 3.0]
    assert all(r.cat_vec.size == 3 for r in out)
    assert [r.cat_vec.numNonzeros() for r in out] == [1, 1, 1, 0, 0]
    idx = {r.value: (r.idx, r.width) for r in ml.category_index(train, ["cat"]).collect()}
    assert idx == {"b": (0, 3), "a": (1, 3), "c": (2, 3)}


def test_metrics_and_comparison(spark):
    pred = spark.createDataFrame(list(zip([3.0, 4.0, 5.0, 8.0], [2.5, 4.0, 6.0, 7.5])),
                                 "label double, prediction double")
    m = ml.regression_metrics(pred).collect()[0]
    assert m.n == 4 and m.r2 == pytest.approx(0.892857, abs=1e-6) and m.mae == pytest.approx(0.5)
    pub = spark.createDataFrame([(0.9453, 0.2968)], "r2 double, mae double")
    c = ml.compare_to_baseline(pub).collect()[0]
    assert c.r2_change == pytest.approx(0.0272) and c.mae_change == pytest.approx(-0.0916)
    assert c.mae_gain_pct == pytest.approx(23.58, abs=0.005) and c.meets_targets is False
    flat = spark.createDataFrame([(2.0, 1.0), (2.0, 3.0)], "label double, prediction double")
    assert ml.regression_metrics(flat).collect()[0].r2 is None


def test_missing_feature_is_named(spark):
    df = spark.createDataFrame([(1.0, None), (2.0, None)], "a double, b double")
    with pytest.raises(ml.MissingFeatureError, match="b"):
        ml.impute_medians(df, ["a", "b"])
    filled = ml.impute_medians(df.withColumn("b", F.lit(5.0)), ["a", "b"]).collect()
    assert all(r.b == 5.0 for r in filled)
    assert not math.isnan(filled[0].a)


def test_feature_joins_keep_row_count(spark):
    from laborlens.plans import modeling
    integrated = spark.createDataFrame(
        [(2019, "01", 10, 9, 1, 10.0, "11-1011", "t", 5.0, 1.0, 2.0, 1.0, 3.0, 7),
         (2019, "01", 10, 9, 1, 10.0, "11-1011", "t", None, 1.0, 2.0, 1.0, 3.0, 8),
         (2021, "02", 10, 9, 1, 10.0, None, "t", 6.0, 1.0, 2.0, 1.0, 3.0, 9)],
        "year int, state_fips string, total_labor_force bigint, total_employed bigint, "
        "total_unemployed bigint, state_unemployment_rate double, occ_code string, "
        "occ_title string, tot_emp double, a_mean double, a_median double, a_pct10 double, "
        "a_pct90 double, row_id long")
    macro = spark.createDataFrame([(2019, 3.0, 2.0, 1.0)],
                                  "year int, eci_pct_change double, cpi_inflation_pct double, "
                                  "real_wage_growth double")
    profile = spark.createDataFrame(
        [(2019, "01", 5, 40.0, 40.0, 0.5, 0.1, 0.6, 0.05, 1000.0, 900.0)],
        "year int, state_fips string, acs_population bigint, acs_mean_age double, "
        "acs_median_age double, acs_share_bach_plus double, acs_share_disabled double, "
        "acs_labor_force_rate double, acs_unemp_rate_pums double, acs_mean_wage double, "
        "acs_median_wage double")
    counts = modeling.JoinCounts()
    joined = modeling.joined_features(integrated, macro, profile, counts)
    filled = ml.impute_medians(joined, modeling.IMPUTED_FEATURES)
    assert counts.report() == {"integrated": 3, "after_macro_join": 3, "after_profile_join": 3}
    rows = filled.collect()
    assert len(rows) == 3 and all(r.acs_population == 5.0 and r.eci_pct_change == 3.0 for r in rows)
    assert sorted(r.tot_emp for r in rows) == [5.0, 5.0, 6.0]


def test_only_one_trailing_zero_fraction_is_dropped(spark):
    df = spark.createDataFrame([("1.0",), ("1.00",), (" 7 ",), ("",)], "a string")
    assert [r[0] for r in df.select(pad_code("a", 2)).collect()] == ["01", "1.00", "07", None]


def test_input_fingerprint_tracks_inputs(spark, tmp_dir):
    import os
    from laborlens.config import input_fingerprint
    data = os.path.join(tmp_dir, "data")
    spark.range(5).write.parquet(os.path.join(data, "a.parquet"))
    first = input_fingerprint(spark, data, ["a", "b"])
    assert first == input_fingerprint(spark, data, ["b", "a"])
    spark.range(7).write.mode("append").parquet(os.path.join(data, "a.parquet"))
    assert input_fingerprint(spark, data, ["a", "b"]) != first


def test_profile_medians_by_counts_equal_percentile(spark):
    rows = [(2019 + 2 * (i % 2), 1 + i % 3, 20 + (i * 7) % 60, 16 + i % 8, 1 + i % 2, 1 + i % 6,
             (i * 137) % 5000) for i in range(400)]
    records = spark.createDataFrame(
        [("p/x.csv",) + r for r in rows],
        "source_file string, year int, st int, agep int, schl int, dis int, esr int, wagp bigint")
    cleaned = persons.clean(persons.ingest(records))
    a = sorted(tuple(r) for r in persons.state_profile(cleaned, exact=True).collect())
    b = sorted(tuple(r) for r in persons.state_profile(cleaned, exact=True,
                                                       median_method="counts").collect())
    assert len(a) == len(b) == 6
    for x, y in zip(a, b):
        assert x[:2] == y[:2] and all(u == pytest.approx(v) for u, v in zip(x[2:], y[2:]))
