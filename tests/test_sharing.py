"""Shared groups keep their laws: enough persons, disjoint ranges, none wider than needed."""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
import pytest

from pretrial_analytics import jobs
from pretrial_analytics.plans.sharing import shareable_cases


def checked(cases: set[tuple], groups: list, least: int) -> None:
    """``cases``: case, status, person, date, bail, convictions, re-arrested."""
    for status in {c[1] for c in cases}:
        own = [c for c in cases if c[1] == status]
        published = [g for g in groups if g.release_status == status]
        if len({c[2] for c in own}) < least:
            assert not published
            continue
        assert sum(g.cases for g in published) == len(own)
        held = {g: [] for g in published}
        for case in own:
            (fits,) = [g for g in published if all(g[k] <= v <= g[k + 1] for k, v in zip((1, 3, 5), case[3:6], strict=True))]
            held[fits].append(case)
        for group, members in held.items():
            assert group.cases == len(members) and group.persons == len({c[2] for c in members}) >= least
            assert group.rearrested_cases == sum(c[6] for c in members)
            for k, at in enumerate((1, 3, 5), start=3):
                values = {c[k] for c in members}
                assert (group[at], group[at + 1]) == (min(values), max(values))
                for bound in values:
                    sides = ({c[2] for c in members if c[k] <= bound}, {c[2] for c in members if c[k] > bound})
                    assert min(map(len, sides)) < least


def test_groups_of_made_up_cases(spark):
    draw = np.random.default_rng(8)
    rows = []
    for k in range(700):
        person = None if k % 9 == 0 else "hot" if k % 3 == 0 else f"p{int(draw.integers(0, 250))}"
        status = ["ROR", "Bail", "Parole"][0 if k % 3 else 1 + (k % 60 == 0)]
        rows.append((k, status, person, date(2019, 1, 1) + timedelta(int(draw.integers(0, 40))), int(draw.integers(0, 4)) * 500 or None, int(draw.integers(0, 3)), int(draw.integers(0, 3))))
    frame = spark.createDataFrame(
        rows + rows[:50], "case_id long, release_status string, person_id string, arraign_date date, bail_amount int, convictions long, violent_arrests long"
    )
    frame = frame.withColumn("bail_amount", frame.bail_amount.cast("decimal(12,2)"))
    cases = {(*r[:2], r[2] or "", r[3], r[4] or 0, r[5], r[6] > 0) for r in rows}
    groups = shareable_cases(frame, 7).collect()
    assert len(groups) > 10
    checked(cases, groups, 7)
    assert shareable_cases(frame.where("false")).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_groups_of_the_stored_cases(spark, data_dir, folder):
    stored = jobs.liberty_cases(spark, f"{data_dir}/{folder}").collect()
    cases = {(r.case_id, r.release_status, r.person_id or "", r.arraign_date, r.bail_amount or 0, r.convictions, r.violent_arrests > 0) for r in stored}
    checked(cases, jobs.shareable_cases(spark, f"{data_dir}/{folder}").collect(), 10)
