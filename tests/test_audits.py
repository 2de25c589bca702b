"""Each planted fault is listed once, and clean tables have none."""

from __future__ import annotations

from datetime import date

from pyspark.sql import functions as F

from pretrial_analytics import Analysis, Sources
from pretrial_analytics.plans.audits import unusable_records
from pretrial_analytics.plans.cases import case_intervals
from tests.golden import golden_sources


def audit(sources: Sources) -> list[tuple]:
    run = Analysis(sources)
    return sorted(map(tuple, unusable_records(sources, case_intervals(run.released_cases, run.config)).collect()))


def test_planted_faults_are_listed_once(spark):
    clean = golden_sources(spark)
    feed = clean.arrest_feed.withColumn("person_id", F.coalesce("person_id", F.lit("p4")))
    frames = {**clean.__dict__, "arrest_feed": feed}
    assert audit(Sources.from_frames(frames)) == []

    def more(name: str, row: dict, times: int = 2):
        table = frames[name]
        extra = table.limit(1).withColumns({c: F.lit(v).cast(table.schema[c].dataType) for c, v in row.items()})
        for _ in range(times):
            table = table.unionByName(extra)
        frames[name] = table

    more("arrest_feed", {"arrest_id": "x1", "source_file": "x1.xml"})
    more("arrest_feed", {"arrest_id": "x2", "source_file": "x2.xml", "offense_date": "2019-02-30"})
    more("arrest_feed", {"arrest_id": "x3", "source_file": "x3.xml", "offense_date": None})  # not current
    more("arrest_current", {"arrest_id": "x2", "last_source_file": "x2.xml"}, 1)
    more("arrest_current", {"arrest_id": "x4", "last_source_file": "lost.xml"}, 1)
    more("case_summary", {"case_id": 50, "person_id": "  ", "arraignment_id": None, "top_mod_id": 999}, 1)
    more("case_summary", {"case_id": 51, "arraignment_id": 77, "top_mod_id": None}, 1)
    more("arraignments", {"arraignment_id": 60, "arraign_date": None}, 1)
    more("dispositions", {"case_id": 52})
    more("dispositions", {"case_id": 2, "event_order": 1, "interim_type": None, "dispo_date": date(2019, 1, 2)})
    more("alert_links", {"level_id": 9})
    assert audit(Sources.from_frames(frames)) == sorted([
        ("arrest_feed", "x1.xml", "no current record"),
        ("arrest_feed", "x2.xml", "bad offense date"),
        ("arrest_feed", "x3.xml", "no current record"),
        ("arrest_current", "x4", "version missing"),
        ("case_summary", "50", "no person"),
        ("case_summary", "50", "no arraignment"),
        ("case_summary", "50", "no top charge"),
        ("case_summary", "51", "no arraignment"),
        ("case_summary", "51", "no top charge"),
        ("case_summary", "2", "ends before start"),
        ("arraignments", "60", "no case"),
        ("arraignments", "60", "no date"),
        ("dispositions", "52", "no case"),
        ("alert_links", "9", "unknown level"),
    ])
