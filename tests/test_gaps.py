"""Laws of income inequality, unemployment gaps and personal risks; all rows are made up."""

from __future__ import annotations

import random

import pytest

from laborlens.plans import gaps

STATES = "year int, state_fips string, state_unemployment_rate double"


def spread(spark, incomes: dict[int, list[int]]) -> dict[str, tuple]:
    people = spark.createDataFrame([(2019, st, value) for st, values in incomes.items() for value in values],
                                   "year int, st int, pincp long")
    found = gaps.income_inequality(people, spark.createDataFrame([(2019, "01", 4.0)], STATES))
    return {r["state_fips"]: (r["persons"], r["gini"], r["top_tenth_share"], r["state_unemployment_rate"]) for r in found.collect()}


def test_gini_agrees_with_all_pairs(spark):
    draw = random.Random(3)
    values = [draw.choice([0, -500, draw.randrange(100_000), 20_000]) for _ in range(95)]
    found = spread(spark, {1: values, 2: [7 * v for v in values] * 2, 3: [5, 5, 5], 4: [0, 0], 5: [-9, 3]})
    pairs = sum(abs(x - y) for x in values for y in values) / (2 * len(values) * sum(values))
    top = 100 * sum(sorted(values)[-10:]) / sum(values)
    assert found["01"] == (95, pytest.approx(pairs), pytest.approx(top), 4.0)
    assert found["02"][1] == pytest.approx(pairs)
    assert found["03"] == (3, 0.0, pytest.approx(100 / 3), None)
    assert found["04"] == (2, None, None, None) and found["05"] == (2, None, None, None)


def test_effects_add_up_to_the_gap(spark):
    draw = random.Random(5)
    rows = [(2018 + draw.randrange(2), draw.choice([1, 1, 1, 2, 99]), draw.choice([16, 21, 24]), draw.choice([1, 1, 3, 6]),
             draw.choice(["11-1021", "13", "Unknown"]), draw.choice([None, 30, 40])) for _ in range(300)]
    rows.append((2019, 5, 16, 1, "47", 30))
    found = gaps.unemployment_gap(spark.createDataFrame(rows, "year int, st int, schl int, esr int, socp string, agep int")).collect()
    assert len(found) == 3 * len({r[:2] for r in rows if r[3] < 6})
    for r in found:
        assert r["mix_effect"] + r["rate_effect"] == pytest.approx(r["gap"], abs=1e-9)


PEOPLE = "year int, st int, agep int, sex int, mar int, cit int, nativity int, schl int, dis int, esr int, socp string"


def people(draw: random.Random, n: int, year: int) -> list[tuple]:
    """People of whom exactly those with an even age are unemployed."""
    ages = [draw.choice([None, *range(20, 40)]) for _ in range(n)]
    return [(year, draw.randrange(5), age, draw.choice([1, 2, None]), 1, 1, 1, draw.choice([16, 21]), 2,
             3 if age and age % 2 == 0 else 1, draw.choice(["11-1021", "broken", "Unknown"])) for age in ages]
