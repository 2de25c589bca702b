"""The hand-worked case end to end: tables and every report."""

from __future__ import annotations

from datetime import date

import pytest

from pretrial_analytics import Analysis
from pretrial_analytics.plans import audits as Q
from pretrial_analytics.plans import outcomes as O
from pretrial_analytics.plans import reports as P
from tests.golden import golden_sources


@pytest.fixture(scope="module")
def run(spark):
    return Analysis(golden_sources(spark))


def _set(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_violent_arrests(run):
    got = _set(
        run.violent_arrests,
        ["arrest_id", "charge_order", "at_liberty", "open_cases", "out_on_bail", "pending_category"],
    )
    assert got == [
        ("a01", 1, 1, 1, 0, "Misdemeanor"),
        ("a03", 1, 1, 1, 0, "Violent Felony"),
        ("a04", 1, 1, 2, 1, "Violent Felony"),
        ("a05", 2, 1, 2, 1, None),
        ("a06", 1, 1, 1, 1, "Violent Felony"),
        ("a07", 1, 0, 0, 0, None),
        ("a08", 1, 0, 0, 0, None),
        ("a09", 1, 0, 0, 0, None),
    ]


def test_liberty_cases(run):
    cols = [
        "case_id", "violent_arrests", "focus_arrests", "charge_list", "has_burglary", "bail_band",
        "convictions", "felony_convictions", "misdemeanor_convictions", "violation_convictions",
    ]
    assert _set(run.liberty_cases, cols) == [
        (1, 4, 4, "PL 1200502 / PL 1402502 / PL 1601001 / PL 265031B", 1, "No Bail Set", 2, 1, 1, 0),
        (2, 3, 2, "PL 1200502 / PL 1601001 / PL 265031B", 0, "1001-2500", 2, 1, 1, 0),
        (3, 0, 0, None, 0, "No Bail Set", 1, 0, 0, 1),
    ]


def test_citywide_summary(run):
    rows = [tuple(r) for r in P.citywide_summary(run.violent_arrests, run.liberty_cases, run.config).collect()]
    assert rows == [
        ("2019", 3, 3, "100.00%", 1, 1, "100.00%", 2),
        ("2020", 3, 1, "33.33%", 3, 1, "33.33%", 1),
        ("Total", 6, 4, "66.67%", 4, 2, "50.00%", 3),
    ]


def test_borough_summary_equals_its_one_year(run):
    rows = [tuple(r) for r in P.borough_summary(run.violent_arrests, run.liberty_cases, run.config).collect()]
    assert rows == [
        ("2019", 3, 3, "100.00%", 1, 1, "100.00%", 2),
        ("Total", 3, 3, "100.00%", 1, 1, "100.00%", 2),
    ]


def test_zero_filled_summary_keeps_2021(run):
    rows = P.citywide_summary_zero_filled(run.violent_arrests, run.liberty_cases, run.config).collect()
    assert [tuple(r) for r in rows if r["year"] == "2021 to date"] == [
        ("2021 to date", 1, 0, "0.00%", 1, 0, "0.00%", 0)
    ]
    assert rows[-1]["arrests"] == 7


def test_release_status_mix(run):
    rows = [tuple(r) for r in P.release_status_mix(run.liberty_cases, run.config).collect()]
    assert rows == [
        ("2019", "Bail", 1, 1, "50.00%"),
        ("2019", "ROR", 3, 1, "50.00%"),
        ("2020", "ROR", 3, 1, "100.00%"),
    ]


def test_pending_category_mix(run):
    rows = [tuple(r) for r in P.pending_category_mix(run.violent_arrests, run.config).collect()]
    assert rows == [
        ("2019", "Violent Felony", 2, "66.67%"),
        ("2019", "Misdemeanor", 1, "33.33%"),
        ("2020", "Violent Felony", 1, "100.00%"),
        ("Total", "-", 4, "-"),
    ]


def test_top_pending_charges(run):
    rows = [tuple(r) for r in P.top_pending_charges(run.violent_arrests, run.config).collect()]
    assert rows == [
        ("2019", 1, "PL 265.03(1)(b) - Weapon (Violent Felony)", 2, "66.67%"),
        ("2019", 2, "PL 155.25 - Larceny (Misdemeanor)", 1, "33.33%"),
        ("2020", 1, "PL 265.03(1)(b) - Weapon (Violent Felony)", 1, "100.00%"),
    ]


def test_arrests_per_person_counts_p1_twice(run):
    rows = [tuple(r) for r in P.arrests_per_person(run.liberty_cases).collect()]
    assert rows == [(0, 1, "33.33%"), (2, 1, "33.33%"), (4, 1, "33.33%")]
    dist = [tuple(r) for r in P.arrest_distribution(run.liberty_cases).collect()]
    assert [(a, b) for a, b, _ in dist] == [(0, 1), (2, 1), (4, 1)]
    assert all(abs(p - 100 / 3) < 1e-9 for _, _, p in dist)


def test_top_repeat_charges_ties(run):
    rows = [tuple(r) for r in P.top_repeat_charges(run.violent_arrests, run.liberty_cases, run.config).collect()]
    assert sorted(rows) == sorted([
        ("2019", 2, "PL 1200502 - Assault (Felony)", 1, "33.33%"),
        ("2019", 2, "PL 1402502 - Burglary (Felony)", 1, "33.33%"),
        ("2019", 2, "PL 1601001 - Robbery (Felony)", 1, "33.33%"),
        ("2020", 1, "PL 1601001 - Robbery (Felony)", 1, "100.00%"),
    ])


def test_repeat_detail_and_its_reports(run):
    assert _set(run.repeat_detail, run.repeat_detail.columns) == [
        ("p1", "Alert A", 2, 1, 1, 0, 1),
        ("p1", "Alert B", 2, 1, 1, 0, 1),
    ]
    assert [tuple(r) for r in P.alert_counts(run.repeat_detail).collect()] == [("Alert A", 1), ("Alert B", 1)]
    assert [tuple(r) for r in P.average_convictions(run.repeat_detail).collect()] == [(2.0, 1.0, 1.0, 0.0)]
    assert [tuple(r) for r in P.gun_case_distribution(run.repeat_detail).collect()] == [(1, 1)]


def test_audit_finds_slot_two_only_arrest(run):
    assert [r["arrest_id"] for r in P.audit_missing_pending(run.violent_arrests).collect()] == ["a05"]


def test_arraignment_day_counts_only_for_pending_category(run):
    pairs = {(r["arrest_id"], r["case_id"]): r["strict"] for r in run.pairs.collect()}
    assert pairs[("a03", 2)] == 0
    assert pairs[("a03", 1)] == 1
    assert ("a07", 3) in pairs and pairs[("a07", 3)] == 0


def test_first_arrests_after_release(run):
    cases = O.pending_cases(run.liberty_cases, run.config)
    rows = sorted(map(tuple, O.rearrest_curve(cases).collect()))
    # Case 1 has its first arrest after 22 days, while case 3 is still pending; case 2 after 92.
    assert rows == [("Bail", 92, 1, 1, 1.0), ("ROR", 22, 2, 1, 0.5)]
    groups = O.rearrest_by_charge_group(cases, run.violent_arrests, run.sources.case_summary, run.sources.charge_catalog)
    assert [tuple(r) for r in groups.collect()] == [(None, "Felony", 3, 2, "66.67%", 5)]


def test_days_at_liberty_per_month(run):
    months = {r.month: tuple(r)[1:] for r in O.monthly_liberty_rate(O.pending_cases(run.liberty_cases, run.config), run.violent_arrests, run.config).collect()}
    assert len(months) == 44 and months[date(2018, 1, 1)] == (0, 0, 0, None)
    assert months[date(2019, 2, 1)] == (1, 28, 1, 100_000 / 28)
    assert months[date(2019, 7, 1)] == (1, 31, 0, 0.0)  # two cases of one person
    assert months[date(2020, 2, 1)] == (2, 29 + 28, 0, 0.0)  # p2's time begins after the arraignment day
    assert months[date(2021, 8, 1)] == (1, 1, 0, 0.0)


def test_boroughs_of_both_arrests(run, spark):
    started = spark.createDataFrame([(1, "m "), (2, None)], "case_id long, arrest_borough string")
    rows = {tuple(r) for r in O.borough_flow(run.violent_arrests, started).collect()}
    assert rows == {("M", "M", 1, "100.00%"), (None, "M", 2, "66.67%"), (None, "K", 1, "33.33%")}


def test_arrests_left_after_each_rule(run):
    funnel = Q.arrest_funnel(run.sources.arrest_feed, run.sources.arrest_current, run.violent_rows, run.violent_arrests, run.config)
    assert [r.arrests for r in funnel.orderBy("stage").collect()] == [12, 12, 11, 11, 10, 9, 8, 7, 4]


def test_code_without_a_catalog_variant(run):
    found = Q.unmatched_charge_codes(run.feed_keys, run.charge_slots(), run.sources.charge_catalog, run.sources.charge_modifiers)
    assert [tuple(r) for r in found.collect()] == [("PL 1553001", 0, 0, 0, 0, "PL 155.30(1)", 0, 1)]
