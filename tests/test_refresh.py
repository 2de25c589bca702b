"""Refreshed tables equal a full build; compared builds show what changed."""

from __future__ import annotations

import dataclasses

import pytest
from pyspark.sql import functions as F

from pretrial_analytics import Analysis, refresh
from pretrial_analytics.operators import table_differences
from pretrial_analytics.refresh import StoredParts
from tests.golden import golden_sources
from tests.reference import normalized

TABLES = ("violent_arrests", "liberty_cases", "repeat_detail")


def rows(tables, name: str) -> list[tuple]:
    return normalized(getattr(tables, name).collect(), False)


def test_refreshed_tables_equal_a_full_build(spark, tmp_path, monkeypatch):
    old = golden_sources(spark)
    # One arrest moves to another person, one loses its person, a case closes earlier, and alerts go.
    moved = F.when(F.col("arrest_id") == "a03", "p2").when(F.col("arrest_id") == "a09", None).otherwise(F.col("person_id"))
    new = dataclasses.replace(
        old,
        arrest_feed=old.arrest_feed.withColumn("person_id", moved),
        dispositions=old.dispositions.withColumn("dispo_date", F.when(F.col("case_id") == 1, F.lit("2019-05-01").cast("date")).otherwise(F.col("dispo_date"))),
        alert_links=old.alert_links.where("level_id = 1"),
    )
    stored = StoredParts(Analysis(old), str(tmp_path))
    assert stored.refresh()
    before = {name: rows(stored.tables(), name) for name in TABLES}
    assert before == {name: rows(Analysis(old), name) for name in TABLES} and before["repeat_detail"]

    def stop(*_):
        raise InterruptedError

    stored = StoredParts(Analysis(new), str(tmp_path))
    with monkeypatch.context() as patch:
        patch.setattr(refresh, "write_text", stop)
        with pytest.raises(InterruptedError):
            stored.refresh()
    assert {name: rows(stored.tables(), name) for name in TABLES} == before

    assert stored.refresh()
    assert {name: rows(stored.tables(), name) for name in TABLES} == {name: rows(Analysis(new), name) for name in TABLES}
    state = stored.state()
    assert StoredParts(Analysis(new), str(tmp_path)).refresh() == [] and stored.state() == state


def test_only_parts_of_changed_persons_are_written(spark, tmp_path):
    old = golden_sources(spark)
    stored = StoredParts(Analysis(old), str(tmp_path))
    every = stored.refresh()
    (first,) = stored.state()["builds"]
    changed = dataclasses.replace(old, arrest_feed=old.arrest_feed.where("arrest_id <> 'a08'"))  # of no known person
    stored = StoredParts(Analysis(changed), str(tmp_path))
    written = stored.refresh()
    assert len(written) == 1 and sorted(stored.state()["builds"][first] + written) == every
    assert "a08" not in {r.arrest_id for r in stored.tables().violent_arrests.collect()}


OLD = [("a", 1, "x", 1.5), ("a", 1, "y", 1.5), ("b", 1, None, None), ("c", 2, "x", 2.0), (None, 1, "n", 1.0), ("d", 1, "x", 1.0), ("d", 1, "x", 1.0)]
NEW = [("a", 1, "y", 1.5), ("a", 1, "z", 1.5), ("b", 1, "q", None), ("e", 2, "x", 2.0), (None, 1, "m", 1.0), ("d", 1, "x", 1.0)]


def test_differences_by_key_and_column(spark):
    old, new = (spark.createDataFrame(part, "id string, slot int, code string, size double") for part in (OLD, NEW))
    found = {tuple(map(repr, r)) for r in table_differences(old, new, ["id", "slot"]).collect()}
    want = [
        ("a", 1, "changed", "code", ["x", "y"], ["y", "z"]),
        ("b", 1, "changed", "code", [], ["q"]),
        (None, 1, "changed", "code", ["n"], ["m"]),
        ("c", 2, "removed", None, None, None),
        ("e", 2, "added", None, None, None),
    ]
    assert found == {tuple(map(repr, r)) for r in want}
    swap = {"added": "removed", "removed": "added", "changed": "changed"}
    back = {tuple(map(repr, r)) for r in table_differences(new, old, ["id", "slot"]).collect()}
    assert back == {tuple(map(repr, (*r[:2], swap[r[2]], r[3], r[5], r[4]))) for r in want}
    assert table_differences(old, old.union(old), ["id", "slot"]).count() == 0
