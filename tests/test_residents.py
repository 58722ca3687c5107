"""Weighted figures and occupation wages of people; all rows are made up."""

from __future__ import annotations

import pytest

from laborlens.plans import residents

PERSON = ("serialno long, sporder int, year int, st int, schl int, esr int, socp string, wagp long, "
          "pwgtp int, repwgts array<int>")


def test_errors_follow_the_spread_of_the_replicates(spark):
    even, shifted = [10] * 80, [20] * 20 + [10] * 60
    rows = [(1, 1, 2019, 1, 21, 1, None, 100, 10, shifted), (1, 1, 2019, 1, 21, 1, None, 100, 10, shifted),
            (1, 2, 2019, 1, 16, 3, None, None, 10, even), (2, 1, 2020, 1, 16, 3, None, 5, 10, even),
            (3, 1, 2019, 1, None, 3, None, 5, 10, even), (4, 1, 2019, 99, 16, 6, None, 7, 10, [0] + [10] * 79)]
    found = {(r[1], r[2]): (r[3], r[4]) for r in residents.weighted_estimates(spark.createDataFrame(rows, PERSON)).collect()}
    assert len(found) == 12
    assert found["01", "population"] == (20.0, pytest.approx((4 / 80 * 20 * 10 ** 2) ** 0.5))
    assert found["01", "mean_wage"] == (50.0, pytest.approx((4 / 80 * 20 * (200 / 3 - 50) ** 2) ** 0.5))
    assert found["01", "unemployment_rate"][0] == 50.0
    assert found["01", "rate_gap"] == (100.0, 0.0)
    # Under the first replicate nobody is left in state 99, so its mean wage has no error.
    assert found["99", "mean_wage"] == (7.0, None)
    assert found["99", "unemployment_rate"] == (None, None)


def test_people_get_the_wage_of_their_code_or_group(spark):
    codes = {1: "111021", 2: " 11102x", 3: "1110XX", 4: "119999", 5: "11102", 6: "Unknown", 7: None, 8: "1X1021",
             9: "11101X", 10: "13-1011"}
    rows = [(n, 1, 2019, 1, 16, 1, code, 0, 1, []) for n, code in codes.items()]
    rows += [rows[0], (11, 1, 2019, 2, 16, 2, "111021", 0, 1, []), (12, 1, 2019, None, 16, 2, "111021", 0, 1, []),
             (13, 1, 2019, 1, 16, 3, "111021", 0, 1, [])]
    wages = spark.createDataFrame(
        [(2019, "01", "11-1021", 10.0), (2019, "01", "11-1021", 20.0), (2019, "01", "11-1022", 30.0), (2019, "01", "11-1010", 99.0),
         (2019, "01", "11-0000", 50.0), (2019, "01", "11-9999", None), (2019, "01", None, 1.0), (2018, "01", "13-0000", 7.0)],
        "year int, state_fips string, occ_code string, a_median double")
    found = residents.occupation_wages_of_people(spark.createDataFrame(rows, PERSON), wages)
    assert {r["serialno"]: (r["match"], r["occupation_wage"]) for r in found.collect()} == {
        1: ("occupation", 15.0), 2: ("occupation", 20.0), 3: ("occupation", 20.0), 4: ("group", 50.0), 5: ("group", 50.0),
        6: (None, None), 7: (None, None), 8: ("occupation", 15.0), 9: ("group", 50.0), 10: (None, None),
        11: (None, None), 12: (None, None)}
    assert found.count() == 12


WAGES = "year int, state_fips string, occ_code string, a_median double"


def test_wages_are_spelled_out_only_as_the_survey_masks_them(spark):
    jobs = spark.createDataFrame([("111021",), ("29102X",), ("Unknown",), ("11102",), (None,)], "code string")
    masks = residents._masks(jobs)
    assert sorted(masks) == ["......", ".....X"]
    wages = spark.createDataFrame([(2019, "01", "11-1021", 10.0), (2019, "01", "11-1020", 20.0), (2019, "01", "11-0000", 50.0),
                                   (2019, "01", "1102A", 5.0)], WAGES)
    assert {(r["is_group"], r["code"]): r["mean"] for r in residents._mean_wages(wages, masks).collect()} == {
        (False, "111021"): 10.0, (False, "11102X"): 10.0, (False, "111020"): 20.0, (False, "110000"): 50.0, (False, "1102A"): 5.0,
        (True, "11"): 50.0}


def test_people_without_any_full_code_keep_their_group(spark):
    rows = [(1, 1, 2019, 1, 16, 1, "11", 0, 1, []), (2, 1, 2019, 1, 16, 1, None, 0, 1, []), (3, 1, 2019, 1, 16, 1, "", 0, 1, []),
            (4, 1, 2019, 1, 16, 1, " 1102a", 0, 1, [])]
    wages = spark.createDataFrame([(2019, "01", "11-0000", 50.0), (2019, "01", "1102A", 5.0)], WAGES)
    found = residents.occupation_wages_of_people(spark.createDataFrame(rows, PERSON), wages)
    assert {r["serialno"]: (r["match"], r["occupation_wage"]) for r in found.collect()} == {
        1: ("group", 50.0), 2: (None, None), 3: (None, None), 4: ("occupation", 5.0)}


def test_people_join_wages_that_were_looked_up_before(spark):
    rows = [(1, 1, 2019, 1, 16, 1, "111021", 0, 1, []), (1, 1, 2019, 1, 16, 1, "111021", 0, 1, [])]
    wages = spark.createDataFrame([(2019, "01", "11-1021", 10.0)], WAGES)
    found = residents.occupation_wages_of_people(spark.createDataFrame(rows, PERSON), wages)
    plan = found._jdf.queryExecution().sparkPlan().toString()
    # The lookup's own joins are over, so its size can decide how people are joined.
    assert sum("Join" in line for line in plan.splitlines()) == 1
    assert [(r["match"], r["occupation_wage"]) for r in found.collect()] == [("occupation", 10.0)]
