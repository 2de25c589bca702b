"""Calendar blocks against brute force, and the growth of the facts built on them."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from pretrial_analytics import RunConfig
from pretrial_analytics.operators import blocks_of_day, blocks_of_span
from pretrial_analytics.plans import cases as C
from pretrial_analytics.plans import liberty as L
from pretrial_analytics.plans import reports as P
from pretrial_analytics.schemas import ARRAIGNMENTS, CASE_SUMMARY, CHARGE_CATALOG, DERIVED, DISPOSITIONS

DAY = date(2018, 1, 1)
ARRESTS = "arrest_id string, person_id string, offense_date date, offense_ts timestamp_ntz, borough string, has_top int, codes array<string>"
SPANS = (
    "case_id long, person_id string, start_date date, end_date date, release_status string, bail_amount double, "
    "category string, class_order int, score int, top_mod_id long"
)


def test_span_blocks_cover_each_day_of_the_span_once(spark):
    spans = [(DAY + timedelta(a), DAY + timedelta(a + n)) for a in (0, 1, 6, 31, 1000) for n in (-1, 0, 1, 2, 7, 63, 900)]
    spans += [(date(1969, 12, 30), date(1970, 1, 3)), (date(2018, 5, 1), date(9999, 12, 31))]
    days = [(DAY + timedelta(n),) for n in range(-3, 2000, 7)] + [(d,) for span in spans for d in span]
    left = spark.createDataFrame(spans, "first date, last date").distinct()
    right = spark.createDataFrame(days, "day date").distinct()
    met = (
        left.withColumn("block", F.explode(blocks_of_span(F.col("first"), F.col("last"))))
        .join(right.withColumn("block", F.explode(blocks_of_day(F.col("day")))), on="block")
        .select("first", "last", "day")
    )
    want = {(a, b, d) for a, b in spans for (d,) in days if a <= d <= b}
    rows = [tuple(r) for r in met.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == want


def _hot_person(n_arrests: int, n_cases: int):
    """One person with many arrests and cases, made up for the test."""
    arrests = []
    for i in range(n_arrests):
        day = DAY + timedelta(i * 37 % 1200)
        at = None if i % 11 == 0 else datetime(day.year, day.month, day.day, 12)
        arrests.append((f"a{i}", "p", day, at, "MK"[i % 2], i % 3 and 1, [f"C{i % 5}", f"D{i % 7}"]))
    cases = []
    for i in range(n_cases):
        start = DAY + timedelta(i * 53 % 1200)
        status, bail = ("Bail", None) if i % 50 == 0 else ("ROR", 1.0)
        cases.append((i, "p", start, start + timedelta(i * 7 % 90 - 2), status, bail, "Misdemeanor", i % 4, None, i % 9))
    return arrests, cases


def test_facts_equal_those_of_all_pairs(spark):
    arrests, cases = _hot_person(300, 200)
    arrests.append(("none", None, DAY, datetime(2018, 1, 1), "M", 1, ["C1"]))
    a, s = spark.createDataFrame(arrests, ARRESTS), spark.createDataFrame(cases, SPANS)
    catalog = spark.createDataFrame([(i, f"PL {i}", None) for i in range(9)], "mod_id long, charge_clean string, description string")
    config = RunConfig()

    found = {r.arrest_id: r for r in L.arrest_facts(a, s, catalog, config).collect()}
    assert len(found) == len(arrests)
    for arrest_id, person, day, at, _, top, _ in arrests:
        near = [c for c in cases if c[1] == person and c[2] <= day <= c[3]]
        strict = [c for c in near if c[2] < day and at]
        best = min(near, key=lambda c: (-c[7], c[0])) if strict and top else None
        row = found[arrest_id]
        assert (row.at_liberty, row.open_cases) == (int(bool(strict)), len(strict))
        assert row.out_on_bail == int(any(c[4] == "Bail" for c in strict))
        assert row.pending_case_id == (best and best[0])
        assert row.pending_charge == (best and f"PL {best[9]}")

    counts = {r.case_id: tuple(r)[1:] for r in L.case_facts(a, s, config).collect()}
    for case in cases:
        during = [x for x in arrests if x[1] == "p" and x[3] and case[2] < x[2] <= case[3]]
        codes = " / ".join(sorted({c for x in during for c in x[6]}))
        want = (len(during), sum(x[4] == "M" for x in during), codes, min(x[2] for x in during)) if during else None
        assert counts.get(case[0]) == want


def test_a_hot_person_never_meets_in_pairs(spark):
    """10,000 arrests and 10,000 cases of one person make up to 10**8 pairs; the
    rows that meet in the joins stay a small multiple of the input."""
    arrests, cases = _hot_person(10_000, 10_000)
    a, s = spark.createDataFrame(arrests, ARRESTS), spark.createDataFrame(cases, SPANS)
    days = a.select("person_id", "offense_date").distinct()
    by_day = days.withColumn("block", F.explode(blocks_of_day(F.col("offense_date"))))
    by_span = s.select("person_id", "start_date", "end_date").distinct().withColumn(
        "block", F.explode(blocks_of_span(F.date_add("start_date", 1), F.col("end_date")))
    )
    per_block = by_span.select("person_id", "block").distinct()
    assert by_day.join(per_block, ["person_id", "block"]).count() < 20_000
    assert by_span.join(by_day.select("person_id", "block").distinct(), ["person_id", "block"]).count() < 10 * 20_000


@pytest.mark.parametrize("report", [P.yearly_at_liberty, P.citywide_summary, P.citywide_summary_zero_filled, P.borough_summaries_all])
def test_yearly_reports_never_broadcast_blocks(spark, tmp_path, report):
    """A table that is small as stored can have blocks for gigabytes, which the driver would have to hold."""
    tables = []
    for name in ("violent_arrests", "liberty_cases"):
        spark.createDataFrame([], DERIVED[name]).write.parquet(f"{tmp_path}/{name}")
        tables.append(spark.read.schema(DERIVED[name]).parquet(f"{tmp_path}/{name}"))
    plan = report(*tables, RunConfig())._jdf.queryExecution().sparkPlan().toString()
    joins = [line for line in plan.splitlines() if "Join [" in line and "block#" in line]
    assert joins and all("SortMergeJoin" in line for line in joins)


@pytest.mark.parametrize("step", ["arraignments", "closing dates", "spans"])
def test_building_cases_never_broadcasts_records_that_grow_with_them(spark, tmp_path, step):
    """Millions of closing dates take few megabytes as stored and hundreds in the driver."""

    def stored(name, schema):
        spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/{name}")
        return spark.read.schema(schema).parquet(f"{tmp_path}/{name}")

    cases, arraigned = stored("cases", CASE_SUMMARY), stored("arraignments", ARRAIGNMENTS)
    core = C.case_core(cases, arraigned, stored("catalog", CHARGE_CATALOG))
    closing = C.closing_dispositions(stored("dispositions", DISPOSITIONS))
    frame, key = {
        "arraignments": (core, "arraignment_id#"),
        "closing dates": (C.with_closing_dates(core, closing), "case_id#"),
        "spans": (C.case_spans(core, closing, RunConfig()), "case_id#"),
    }[step]
    plan = frame._jdf.queryExecution().sparkPlan().toString()
    joins = [line for line in plan.splitlines() if f"Join [{key}" in line]
    assert joins and all("SortMergeJoin" in line for line in joins)


def test_charge_lists_of_many_codes_stay_small_until_the_end(spark):
    """Blocks and cases carry sets of codes as bits; as lists of texts they would outgrow the tables."""
    arrests, cases = _hot_person(400, 20)
    arrests = [(*a[:6], [f"PL {i * 7 % 150:03}", f"PL {i % 150:03}"]) for i, a in enumerate(arrests)]
    cases = [(*c[:3], c[2] + timedelta(400), *c[4:]) for c in cases]
    facts = L.case_facts(spark.createDataFrame(arrests, ARRESTS), spark.createDataFrame(cases, SPANS), RunConfig())
    found = {r.case_id: r.charge_list for r in facts.collect()}
    for case in cases:
        during = {code for a in arrests if a[3] and case[2] < a[2] <= case[3] for code in a[6]}
        assert found.get(case[0]) == (" / ".join(sorted(during)) or None)
    assert "collect_list(codes" not in facts._jdf.queryExecution().optimizedPlan().toString()
