"""Groups and sequences against plain versions on made-up arrests."""

from __future__ import annotations

from datetime import date, timedelta
from itertools import product

import numpy as np
from pyspark.sql import functions as F

from pretrial_analytics.operators import connected_components
from pretrial_analytics.plans.patterns import arrested_together, charge_sequences

ELIGIBLE = "arrest_id string, person_id string, officer_id string, borough string, arrest_date date, offense_date date"
SPANS = "case_id long, person_id string, start_date date, end_date date"
DAY = date(2019, 5, 1)


def test_components_of_chains_stars_and_loops(spark):
    links = [(f"c{k:03}", f"c{k + 1:03}") for k in range(70)] + [("s0", f"t{k}") for k in range(40)]
    links += [("x", "y"), ("y", "z"), ("z", "x"), ("x", "y"), ("w", "w"), (None, "x"), ("v", None), ("b2", "a9"), ("b2", "c0")]
    found = dict(connected_components(spark.createDataFrame(links, "a string, b string"), "a", "b").collect())
    lowest = {f"c{k:03}": "c000" for k in range(71)} | {f"t{k}": "s0" for k in range(40)} | {"s0": "s0", "x": "x", "y": "x", "z": "x"}
    assert found == lowest | {"b2": "a9", "a9": "a9", "c0": "a9"}
    assert connected_components(spark.createDataFrame([], "a string, b string"), "a", "b").count() == 0


def test_persons_arrested_together(spark):
    rows = [
        ("1", "p1", "o1", "K", DAY, DAY), ("2", "p2", "o1", "K", DAY, DAY),  # one event
        ("3", "p2", "o2", "M", DAY, DAY), ("4", "p3", "o2", "M", DAY, DAY), ("4", "p3", "o2", "M", DAY, DAY),  # links p3 through p2
        ("5", "p3", "o3", "M", DAY, DAY + timedelta(9)), ("6", "p3", "o3", "M", DAY, DAY),  # one person alone
        ("7", "p4", "o1", "M", DAY, DAY), ("8", "p5", "o1", "Q", DAY, DAY),  # another borough
        ("9", "p6", None, "K", DAY, DAY), ("10", "p7", None, "K", DAY, DAY), ("11", "p6", "o4", "", DAY, DAY), ("12", "p7", "o4", "", DAY, DAY),
        ("13", None, "o5", "K", DAY, DAY), ("14", "p8", "o5", "K", DAY, DAY),
        ("15", "p9", "o6", "K", DAY, DAY), ("16", "p91", "o6", "K", DAY, DAY),
    ]
    spans = [
        (1, "p1", DAY, DAY + timedelta(5)),  # begins on the day
        (2, "p2", DAY - timedelta(1), DAY), (3, "p2", DAY - timedelta(9), DAY + timedelta(30)),
        (4, "p3", DAY + timedelta(3), DAY + timedelta(20)),  # pending only when p3 was alone
        (5, "p91", DAY - timedelta(5), DAY - timedelta(1)),
    ]
    found = arrested_together(spark.createDataFrame(rows, ELIGIBLE), spark.createDataFrame(spans, SPANS))
    assert sorted(map(tuple, found.collect())) == [("p1", 3, 4, 1), ("p9", 2, 2, 0)]


def test_sequences_match_trying_every_order(spark):
    draw = np.random.default_rng(6)
    codes = ["A", "B", "C", "D"]
    rows = [(f"p{p}", codes[int(draw.integers(0, 4)) % (1 + p % 4)], 1, DAY + timedelta(int(draw.integers(0, 6)))) for p in range(40) for _ in range(p % 6)]
    rows += rows[:9] + [(None, "A", 1, DAY), ("p1", "D", 2, DAY)]
    frame = spark.createDataFrame(rows, "person_id string, charge_code string, charge_order int, offense_date date")
    persons: dict[str, list] = {}
    for person, code, order, day in rows:
        if person and order == 1:
            persons.setdefault(person, []).append((day, code))

    def occurs(sequence: tuple, arrests: list) -> bool:
        last = date.min
        for wanted in sequence:
            last = min((day for day, code in arrests if code == wanted and day > last), default=None)
            if last is None:
                return False
        return True

    want = {}
    for length in range(2, 6):
        for sequence in product(codes, repeat=length):
            count = sum(occurs(sequence, arrests) for arrests in persons.values())
            if count >= 4:
                want[sequence] = (count, count / len(persons))
    found = charge_sequences(frame, least_persons=4, least_share=0.1)
    assert {tuple(r.charges): (r.persons, r.share) for r in found.collect()} == want
    assert max(map(len, want)) > 2
    assert charge_sequences(frame.where("false")).count() == 0
    assert charge_sequences(frame.where(F.col("person_id") == "p1")).count() == 0
