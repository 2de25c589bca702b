"""Operators against brute-force versions on small made-up inputs."""

from __future__ import annotations

import random
from datetime import date, timedelta

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pretrial_analytics.operators import intervals, joins
from pretrial_analytics.operators import (
    append_totals,
    average_rank,
    distinct_histogram,
    entity_means,
    hot_key_salts,
    interval_join,
    profile_columns,
    salted_left_join,
    salted_semi_join,
    top_n_with_ties,
)
from pretrial_analytics.operators.intervals import _split_hot_groups
from pretrial_analytics.plans import liberty
from pretrial_analytics.plans.liberty import next_pending_charge

ORIGIN, UNTIL = date(2018, 1, 1), date(2021, 8, 1)

day = st.integers(min_value=-400, max_value=2000).map(lambda n: ORIGIN + timedelta(days=n))
key = st.sampled_from(["hot", "a", "b", None])


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    events=st.lists(st.tuples(key, day), max_size=25),
    intervals=st.lists(st.tuples(key, st.one_of(st.none(), day), st.one_of(st.none(), day)), max_size=12),
    width=st.sampled_from([1, 7, 30, 400]),
)
def test_interval_join_matches_brute_force(spark, events, intervals, width):
    ev = spark.createDataFrame([(i, k, d) for i, (k, d) in enumerate(events)], "eid int, k string, d date")
    iv = spark.createDataFrame([(j, k, s, e) for j, (k, s, e) in enumerate(intervals)],
                               "iid int, k string, s date, e date")
    got = sorted((r["eid"], r["iid"]) for r in
                 interval_join(ev, iv, "k", "d", "s", "e", ORIGIN, UNTIL, width).collect())
    want = sorted(
        (i, j)
        for i, (k1, d) in enumerate(events)
        for j, (k2, s, e) in enumerate(intervals)
        if k1 is not None and k1 == k2 and d is not None and s is not None and e is not None and s <= d <= e
    )
    assert got == want


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    events=st.lists(st.tuples(key, day), max_size=40),
    intervals=st.lists(st.tuples(key, st.one_of(st.none(), day), st.one_of(st.none(), day)), max_size=12),
    hot_rows=st.sampled_from([1, 2, 5]),
)
def test_salted_interval_join_matches_brute_force(spark, events, intervals, hot_rows):
    # Events repeat exactly, so equal rows share a salt and must still pair once each.
    events = events + events[:5]
    ev = spark.createDataFrame([(i % 30, k, d) for i, (k, d) in enumerate(events)], "eid int, k string, d date")
    iv = spark.createDataFrame([(j, k, s, e) for j, (k, s, e) in enumerate(intervals)],
                               "iid int, k string, s date, e date")
    got = sorted((r["eid"], r["iid"]) for r in
                 interval_join(ev, iv, "k", "d", "s", "e", ORIGIN, UNTIL, 30, hot_rows).collect())
    want = sorted(
        (i % 30, j)
        for i, (k1, d) in enumerate(events)
        for j, (k2, s, e) in enumerate(intervals)
        if k1 is not None and k1 == k2 and d is not None and s is not None and e is not None and s <= d <= e
    )
    assert got == want


def test_hot_groups_are_spread_over_salts(spark):
    ev = spark.createDataFrame([(i, "hot", date(2019, 3, 1)) for i in range(200)], "eid int, k string, d date")
    iv = spark.createDataFrame([(1, "hot", date(2019, 1, 1), date(2019, 6, 1))], "iid int, k string, s date, e date")
    plan = interval_join(ev, iv, "k", "d", "s", "e", ORIGIN, UNTIL, 30, 10)
    assert plan.count() == 200
    salted_ev, _ = _split_hot_groups(ev, iv, ["k"], 10, intervals.EVENT_SALT)
    assert salted_ev.select(intervals.EVENT_SALT).distinct().count() == 20


def test_interval_join_keeps_far_future_ends_cheap(spark):
    ev = spark.createDataFrame([(1, "p", date(2030, 1, 1)), (2, "p", date(2019, 1, 1))], "eid int, k string, d date")
    iv = spark.createDataFrame([(1, "p", date(2018, 6, 1), date(2099, 1, 1))], "iid int, k string, s date, e date")
    out = interval_join(ev, iv, "k", "d", "s", "e", ORIGIN, UNTIL, 30)
    assert sorted(r["eid"] for r in out.collect()) == [1, 2]


def test_average_rank_and_cut(spark):
    counts = [9, 7, 7, 7, 3, 3, 3, 1]
    df = spark.createDataFrame([(2019, f"l{i}", c) for i, c in enumerate(counts)], "y int, label string, n long")
    kept = top_n_with_ties(df, ["y"], [F.col("n").desc()], 5)
    ranked = kept.withColumn("rank", average_rank(kept, ["y"], "n"))
    got = sorted((r["n"], r["rank"]) for r in ranked.collect())
    assert sorted(got, key=lambda t: -t[0]) == [(9, 1), (7, 3), (7, 3), (7, 3), (3, 6), (3, 6), (3, 6)]


def test_cut_on_text_differs_from_cut_on_count(spark):
    counts = [40, 25, 9, 8, 7, 6, 5]
    total = sum(counts)
    rows = [(2019, c, f"{10000 * c / total / 100:.2f}%") for c in counts]
    df = spark.createDataFrame(rows, "y int, n long, pct string")
    by_count = top_n_with_ties(df, ["y"], [F.col("n").desc()], 5)
    by_text = top_n_with_ties(df, ["y"], [F.col("pct").desc()], 5)
    assert sorted(r["n"] for r in by_count.collect()) == [7, 8, 9, 25, 40]
    assert sorted(r["n"] for r in by_text.collect()) == [5, 6, 7, 8, 9]


def test_distinct_histogram_null_rules(spark):
    df = spark.createDataFrame([(1, "p1"), (1, None), (1, None), (2, "p2")], "b int, p string")
    as_r = {r["b"]: r["n"] for r in distinct_histogram(df, ["b"], "p", "n", null_is_value=True).collect()}
    as_sql = {r["b"]: r["n"] for r in distinct_histogram(df, ["b"], "p", "n").collect()}
    assert as_r == {1: 2, 2: 1}
    assert as_sql == {1: 1, 2: 1}


def test_entity_means_round_half_to_even(spark):
    df = spark.createDataFrame([("a", 2, 3), ("b", 3, 4), ("b", 3, 4)], "p string, x long, y long")
    assert [tuple(r) for r in entity_means(df, ["x", "y"], ["mx", "my"]).collect()] == [(2.0, 4.0)]
    empty = df.filter(F.lit(False))
    assert entity_means(empty, ["x"], ["mx"]).collect() == []


def test_append_totals(spark):
    df = spark.createDataFrame([("2019", "a", 2), ("2020", "b", 3)], "year string, cat string, n long")
    rows = [tuple(r) for r in append_totals(df, "year", "Total", ["n"], {"cat": "-"}).collect()]
    assert rows[-1] == ("Total", "-", 5)


def test_profile_matches_numpy(spark):
    rng = random.Random(7)
    values = [rng.choice([None, *range(10)]) for _ in range(200)]
    days = [date(2019, 1, 1) + timedelta(days=rng.randrange(900)) for _ in range(200)]
    df = spark.createDataFrame(list(zip(values, days, ["t"] * 200, strict=True)), "v int, d date, s string")
    prof = {r["column_name"]: r for r in profile_columns(df, ["v"], ["d"], ["s"]).collect()}
    present = np.array([v for v in values if v is not None], dtype=float)
    q1, med, q3 = np.percentile(present, [25, 50, 75])
    row = prof["v"]
    assert (row["min"], row["max"], row["missing"]) == (present.min(), present.max(), values.count(None))
    assert abs(row["q1"] - q1) < 1e-9 and abs(row["median"] - med) < 1e-9 and abs(row["q3"] - q3) < 1e-9
    assert abs(row["mean"] - present.mean()) < 1e-9
    epoch = np.array([(d - date(1970, 1, 1)).days for d in days], dtype=float)
    assert abs(prof["d"]["median"] - np.median(epoch)) < 1e-9
    assert prof["s"]["rows"] == 200 and prof["s"]["min"] is None


@pytest.mark.parametrize("hot_rows", [None, 1, 20, 10_000])
def test_salted_joins_equal_plain_joins(spark, hot_rows):
    rng = random.Random(3)
    facts = spark.createDataFrame(
        [(i, rng.choice(["hot"] * 8 + ["a", "b", None])) for i in range(300)], "id int, k string"
    )
    lookup = spark.createDataFrame([("hot", 1), ("a", 2), ("z", 3)], "k string, v int")
    semi = sorted(r["id"] for r in salted_semi_join(facts, lookup, "k", ["id"], 8, hot_rows=hot_rows).collect())
    assert semi == sorted(r["id"] for r in facts.join(lookup, "k", "left_semi").collect())
    anti = sorted(r["id"] for r in salted_semi_join(facts, lookup, "k", ["id"], 8, "left_anti", hot_rows).collect())
    assert anti == sorted(r["id"] for r in facts.join(lookup, "k", "left_anti").collect())
    left = sorted((r["id"], r["v"]) for r in salted_left_join(facts, lookup, "k", ["id"], 8, hot_rows).collect())
    assert left == sorted((r["id"], r["v"]) for r in facts.join(lookup, "k", "left").collect())


def test_only_hot_keys_are_copied(spark):
    facts = spark.createDataFrame([(i, "hot" if i < 90 else f"k{i}") for i in range(100)], "id int, k string")
    hot = {r["k"]: r[joins.SALTS] for r in hot_key_salts(facts, ["k"], 10).collect()}
    assert hot == {"hot": 9}
    keys = spark.createDataFrame([("hot",), ("k95",)], "k string")
    copies = joins.replicated(keys, hot_key_salts(facts, ["k"], 10), ["k"])
    assert sorted((r["k"], r[joins.SALT]) for r in copies.collect()) == [
        *(("hot", salt) for salt in range(9)), ("k95", 0)
    ]


def test_groups_with_many_intervals_are_split_too(spark):
    day = date(2019, 3, 1)
    events = spark.createDataFrame([("p", k, day) for k in range(3)], "person_id string, event int, point date")
    cases = spark.createDataFrame([("p", k, day, day) for k in range(700)], "person_id string, case_id int, start date, end date")
    spread, copies = _split_hot_groups(cases, events, ["person_id"], 50, "salt")
    sizes = [r["count"] for r in spread.groupBy("salt").count().collect()]
    assert len(sizes) == 14 and max(sizes) < 100 and copies.count() == 3 * 14
    met = interval_join(events, cases, "person_id", "point", "start", "end", day, day, 7, hot_rows=2)
    assert met.select("event", "case_id").distinct().count() == met.count() == 2100


def test_next_charge_crosses_the_pieces_of_an_arrest(spark, monkeypatch):
    monkeypatch.setattr(liberty, "_CASE_RANGE", 3)
    rows = [(f"a{k % 2}", k, 100 + k, [None, 1, 2][k % 3], [None, 5, 7, 7][k // 2 % 4]) for k in range(60)]
    pairs = spark.createDataFrame(rows, "arrest_id string, case_id long, top_mod_id long, class_order int, score int")
    last = 10**9
    order = sorted(rows, key=lambda r: (r[0], last if r[3] is None else -r[3], last if r[4] is None else r[4], r[1]))
    want = {(r[0], r[1], n[2] if n and n[0] == r[0] else None) for r, n in zip(order, [*order[1:], None], strict=True)}
    assert {tuple(r) for r in next_pending_charge(pairs).collect()} == want
