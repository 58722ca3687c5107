"""Small hand-worked cases of comparisons over time and between groups; values are made up."""

from __future__ import annotations

from laborlens.plans import trends


def test_worst_counties_use_sums_and_break_ties_by_key(spark):
    rows = [(2021, "01001", "A", 100, 10), (2021, "01001", "A", 100, 10), (2021, "01001", "A", 300, 10),
            (2021, "01003", "B", 200, 10), (2021, "01005", "C", 0, 5), (2021, None, "D", 10, 9),
            (2021, "01007", "E", 100, None), (2021, "01009", "F", 100, 1), (2020, "01011", "G", 10, 9)]
    counties = spark.createDataFrame(rows, "year int, fips string, county_name string, labor_force long, unemployed long")
    assert [tuple(r) for r in trends.highest_unemployment(counties, n=2).collect()] == [
        (1, 2021, "01001", "A", 5.0), (2, 2021, "01003", "B", 5.0)]
    assert trends.highest_unemployment(counties, year=2020).first()["fips"] == "01011"
    assert trends.highest_unemployment(counties.limit(0)).count() == 0


def test_rate_changes_never_bridge_a_gap(spark):
    states = spark.createDataFrame([(2016, "01", 4.0), (2017, "01", 5.0), (2019, "01", 7.0), (2019, "02", None)],
                                   "year int, state_fips string, state_unemployment_rate double")
    macro = spark.createDataFrame([(2017, 1.0), (2018, 0.5), (2019, 2.0)], "year int, real_wage_growth double")
    found = {(r[0], r[1]): tuple(r[3:]) for r in trends.state_rate_trend(states, macro).collect()}
    assert found == {(2016, "01"): (None, None, None), (2017, "01"): (1.0, 1.0, None),
                     (2019, "01"): (None, 2.0, 1.5), (2019, "02"): (None, 2.0, 1.5)}


def test_real_wage_growth_needs_a_wage_in_the_year_before(spark):
    wages = spark.createDataFrame(
        [(2018, "01", "11-0000", 90.0), (2018, "01", "11-0000", 110.0), (2019, "01", "11-0000", 110.0),
         (2021, "01", "11-0000", 120.0), (2018, "01", "13-0000", 0.0), (2019, "01", "13-0000", 5.0)],
        "year int, state_fips string, occ_code string, a_median double")
    inflation = spark.createDataFrame([(2019, "All items", 2.0), (2019, "Food", 9.0)],
                                      "year int, category string, annual_inflation_pct double")
    assert [tuple(r) for r in trends.real_wage_growth(wages, inflation).collect()] == [
        (2019, "01", "11-0000", 110.0, 10.0, 2.0, 8.0)]


PERSONS = "year int, st int, schl int, esr int, socp string, wagp long"


def test_occupation_groups_keep_people_without_a_wage_row(spark):
    persons = spark.createDataFrame(
        [(2019, 1, 20, 1, " 11-1021", 5), (2019, 1, 20, 3, "113031", 5), (2019, 1, 20, 6, "113031", 5),
         (2019, 1, 20, 3, "Unknown", 5), (2019, 72, 20, 3, "1X1", 5), (2019, 72, 20, 3, "15", 5)], PERSONS)
    wages = spark.createDataFrame(
        [(2019, "01", "11-0000", 10.0), (2019, "01", "11-0000", 20.0), (2019, "01", "11-0000", None),
         (2019, "01", "11-1021", 99.0)], "year int, state_fips string, occ_code string, a_median double")
    assert {tuple(r) for r in trends.occupation_group_outcomes(persons, wages).collect()} == {
        (2019, "01", "11", 2, 1, 50.0, 15.0), (2019, "72", "15", 1, 1, 100.0, None)}


def test_education_gap_takes_lower_medians(spark):
    persons = spark.createDataFrame(
        [(2019, 1, 21, 1, "", 10), (2019, 1, 24, 3, "", 40), (2019, 1, 20, 1, "", 7), (2019, 1, 20, 6, "", 999),
         (2019, 2, 16, 3, "", 0)], PERSONS)
    assert {tuple(r) for r in trends.education_gap(persons).collect()} == {
        (2019, "01", 2, 1, 50.0, 0.0, -50.0, 10, 7, 3), (2019, "02", 0, 1, None, 100.0, None, None, 0, None)}
