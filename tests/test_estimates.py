"""Adjusted rates, resampled ranges and sliding counts against plain calculations on made-up rows."""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from pretrial_analytics import RunConfig, jobs
from pretrial_analytics.operators import rate_factors
from pretrial_analytics.operators.rates import poisson_coefficients
from pretrial_analytics.plans.trends import persons_in_last_year, summary_with_ranges

FACTORS = ["status", "year"]


def test_rates_reach_the_minimum(spark):
    draw = np.random.default_rng(2)
    rows = [(str(s) if (s := int(draw.integers(0, 4))) else None, str(draw.integers(2018, 2021)), int(draw.random() < 0.2 + s / 10), int(draw.integers(1, 900))) for _ in range(500)]
    frame = spark.createDataFrame(rows, "status string, year string, event long, days long")
    found = {(r.factor, r.level): r for r in rate_factors(frame, FACTORS, "event", "days").collect()}
    for factor, k in (("status", 0), ("year", 1)):
        levels = {r[k] for r in rows}
        assert np.prod([found[factor, level].rate_factor for level in levels]) == pytest.approx(1, abs=1e-9)
        for level in levels:
            own = [r for r in rows if r[k] == level]
            assert found[factor, level].cases == len(own) and found[factor, level].events == sum(r[2] for r in own)
    assert len(found) == len({r[0] for r in rows}) + len({r[1] for r in rows})

    # Every slope of the stated sum is 0 there. The intercept follows from the events' total.
    def factor_of(r: tuple) -> float:
        return found["status", r[0]].rate_factor * found["year", r[1]].rate_factor

    base = sum(r[2] for r in rows) / sum(r[3] * factor_of(r) for r in rows)
    for (factor, level), row in found.items():
        own = [r for r in rows if r[FACTORS.index(factor)] == level]
        slope = sum(r[3] * base * factor_of(r) - r[2] for r in own) + np.log(row.rate_factor)
        assert slope == pytest.approx(0, abs=1e-7)


def test_rates_of_one_level_are_plain_rates(spark):
    frame = spark.createDataFrame([("a", "x", 1, 10), ("a", "x", 0, 30)], "status string, year string, event long, days long")
    assert {r.rate_factor for r in rate_factors(frame, FACTORS, "event", "days").collect()} == {1.0}
    assert rate_factors(frame.where("event = 0"), FACTORS, "event", "days").collect() == []
    assert rate_factors(frame.where("false"), FACTORS, "event", "days").collect() == []
    assert np.exp(poisson_coefficients(np.ones((1, 1)), np.array([3.0]), np.array([60.0])))[0] == pytest.approx(0.05)


@pytest.fixture(scope="module")
def arrests(spark):
    draw = np.random.default_rng(4)
    rows = []
    for k in range(900):
        person = None if k % 50 == 0 else f"p{int(draw.integers(0, 300) ** 2 / 300)}"
        day = date(2018, 1, 1) + timedelta(int(draw.integers(0, 1300)) // 5 * 5)
        liberty = int(day.year != 2019 and draw.random() < 0.3)
        rows += [(f"a{k}", person, order, day, liberty) for order in (1, 1, 2)[: 1 + k % 3]]
    rows += [("b1", "p0", 2, date(2020, 2, 2), 1)]
    return spark.createDataFrame(rows, "arrest_id string, person_id string, charge_order int, offense_date date, at_liberty int")


def test_sliding_persons_match_counting_each_day(arrests):
    config = RunConfig(as_of=date(2020, 3, 1))
    found = persons_in_last_year(arrests, config).collect()
    counted = {(r.arrest_id, r.person_id or r.arrest_id, r.offense_date) for r in arrests.where("charge_order = 1").collect()}
    assert [r.day for r in found] == [date(2018, 12, 31) + timedelta(k) for k in range(len(found))] and found[-1].day == config.as_of
    for row in found[::7]:
        persons = [p for _, p, day in counted if timedelta(0) <= row.day - day <= timedelta(364)]
        assert (row.persons, row.repeat_persons) == (len(set(persons)), len({p for p in persons if persons.count(p) > 1}))
    none = persons_in_last_year(arrests.where("false"), config).collect()
    assert len(none) == len(found) and not any(r.persons or r.repeat_persons for r in none)


def test_sliding_persons_agree_with_whole_years(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    yearly = {r.offense_year: r.persons for r in jobs.yearly_arrests(spark, folder).collect()}
    daily = {r.day: r.persons for r in jobs.persons_in_last_year(spark, folder).collect()}
    assert [daily[date(y, 12, 31)] for y in (2018, 2019)] == [yearly[2018], yearly[2019]]


def test_ranges_match_plain_resampling(arrests):
    found = {r.year: r for r in summary_with_ranges(arrests, RunConfig()).collect()}
    assert summary_with_ranges(arrests.repartition(5, F.rand()), RunConfig()).collect() == [found[y] for y in sorted(found)]
    rows = {(r.arrest_id, r.person_id or r.arrest_id, r.offense_date.year, r.at_liberty) for r in arrests.where("charge_order = 1").collect()}
    assert set(found) == {"2018", "2020", "2021 to date", "Total"}  # 2019 has no arrest at liberty
    persons = sorted({r[1] for r in rows})
    times = np.random.default_rng(9).poisson(1, (20_000, len(persons)))
    sums = {}
    for year in (2018, 2020, 2021):
        own = np.array([[sum(r[1] == p and r[2] == year and r[3] >= free for r in rows) for free in (0, 1)] for p in persons])
        sums[year] = times @ np.hstack([own, own > 0]), np.hstack([own, own > 0]).sum(axis=0)
    labels = {"2018": [2018], "2020": [2020], "2021 to date": [2021], "Total": [2018, 2020, 2021]}
    for label, years in labels.items():
        drawn, real = (sum(sums[y][k] for y in years) for k in (0, 1))
        for kind, (whole, part) in {"arrest": (0, 1), "person": (2, 3)}.items():
            low, high = found[label][f"{kind}_low"], found[label][f"{kind}_high"]
            share = drawn[:, part] / drawn[:, whole]
            assert found[label][f"{kind}_share"] == pytest.approx(real[part] / real[whole])
            assert np.mean(share < low) <= 0.04 and np.mean(share <= low) >= 0.01
            assert np.mean(share > high) <= 0.04 and np.mean(share >= high) >= 0.01


def test_range_covers_the_true_share_mostly(spark):
    covered = 0
    for seed in range(6):
        draw = np.random.default_rng(seed)
        rows = [(f"a{k}", f"p{k // 2}", 1, date(2019, 5, 5), int(draw.random() < 0.3)) for k in range(400)]
        frame = spark.createDataFrame(rows, "arrest_id string, person_id string, charge_order int, offense_date date, at_liberty int")
        total = summary_with_ranges(frame, RunConfig()).where("year = 'Total'").first()
        covered += total.arrest_low <= 0.3 <= total.arrest_high
    assert covered >= 4
