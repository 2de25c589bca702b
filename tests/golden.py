"""A small hand-worked case: three persons, twelve arrests, four cases.

Every row is made up for the test. Expected values were worked out by hand
from the rules of the analysis, not produced by running it.
"""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import SparkSession

from pretrial_analytics.schemas import SOURCES
from pretrial_analytics.sources import Sources

# mod_id, charge_clean, charge_code, description, category, is_vfo, is_office_violent, is_attempt
CATALOG = [
    (1, "PL 160.10(1)", "PL1601001", "Robbery", "Felony", 1, 1, 0),
    (2, "PL 140.25(2)", "PL1402502", "Burglary", "Felony", 1, 0, 0),
    (3, "PL 120.05(2)", "PL1200502", "Assault", "Felony", 0, 1, 0),
    (4, "PL 110/120.05(2)", "PL1200502", "Attempted assault", "Felony", 0, 1, 1),
    (5, "PL 265.03(1)(b)", "PL265031B", "Weapon", "Felony", 1, 0, 0),
    (6, "PL 155.25", "PL1552500", "Larceny", "Misdemeanor", 0, 0, 0),
]

# arrest_id, person_id, offense_date, borough, code_t, attempt_t, code_2, seal_code
ARRESTS = [
    ("a01", "p1", "2019-02-01", "M", "PL 1601001", 0, None, None),
    ("a02", "p1", "2019-02-01", "M", "PL 1601001", 0, None, None),
    ("a03", "p1", "2019-03-01", "M", "PL 1402502", 0, None, None),
    ("a04", "p1", "2019-12-31", "M", "PL 1200502", 0, None, None),
    ("a05", "p1", "2019-06-01", "M", "PL 1553001", 0, "PL 265031B", None),
    ("a06", "p1", "2020-05-01", "K", "PL 1601001", 0, None, None),
    ("a07", "p2", "2020-02-01", "M", "PL 1601001", 0, None, None),
    ("a08", None, "2020-03-01", "M", "PL 1601001", 0, None, None),
    ("a09", "p3", "2021-01-05", "K", "PL 1601001", 0, None, None),
    ("a10", "p2", "2020-03-01", "M", "PL 1200502", 1, None, None),
    ("a11", "p2", "2020-03-02", "M", "PL 1601001", 0, None, "V"),
    ("a12", "p2", "2017-12-31", "M", "PL 1601001", 0, None, None),
]

# case_id, person_id, top_mod_id, top_category, arraign_date, release_status, bail, dispo_date, interim_type
CASES = [
    (1, "p1", 6, "Misdemeanor", date(2019, 1, 10), "ROR", None, date(2019, 12, 31), None),
    (2, "p1", 5, "Felony", date(2019, 3, 1), "Bail", Decimal("2500"), date(2019, 4, 1), "Partial Conviction"),
    (3, "p2", 6, "Misdemeanor", date(2020, 2, 1), "ROR", Decimal("1"), date(2020, 6, 30), None),
    (4, "p3", 1, "Felony", date(2020, 1, 1), "Remand", None, None, None),
]

CONVICTIONS = [
    ("p1", 1, "Misdemeanor"),
    ("p1", 90, "Felony"),
    ("p2", 3, "Misdemeanor"),
    ("p2", 91, "Violation/Infraction"),
]


def _rows(spark: SparkSession, name: str, rows: list[tuple]):
    return spark.createDataFrame(rows, SOURCES[name])


def golden_sources(spark: SparkSession) -> Sources:
    feed, current = [], []
    for arrest_id, person, day, borough, code_t, attempt_t, code_2, seal in ARRESTS:
        source_file = f"{arrest_id}.xml"
        slots = [code_t, "F", attempt_t, code_2, "F" if code_2 else None, 0 if code_2 else None]
        slots += [None] * 9
        feed.append(
            (source_file, person, arrest_id, "officer-1", day, "12:00:00", day, "12:00:00", borough, seal, *slots)
        )
        current.append((arrest_id, source_file, "F", datetime(2021, 7, 1)))
    catalog = [
        (m, clean, code, text, cat, None, vfo, ov, 1, datetime(2019, 1, 1), 1, m)
        for m, clean, code, text, cat, vfo, ov, _ in CATALOG
    ]
    modifiers = [(m, attempt, 0, 0, 0) for m, *_, attempt in CATALOG]
    summary = [(c, p, c, mod, "Felony", cat, arraign) for c, p, mod, cat, arraign, *_ in CASES]
    arraignments = [(c, arraign, status, bail, 1) for c, _, _, _, arraign, status, bail, _, _ in CASES]
    dispositions = [
        (c, 1, interim, "Disposed", dispo) for c, *_, dispo, interim in CASES if dispo is not None
    ]
    frames = {
        "arrest_feed": _rows(spark, "arrest_feed", feed),
        "arrest_current": _rows(spark, "arrest_current", current),
        "charge_catalog": _rows(spark, "charge_catalog", catalog),
        "charge_modifiers": _rows(spark, "charge_modifiers", modifiers),
        "case_summary": _rows(spark, "case_summary", summary),
        "arraignments": _rows(spark, "arraignments", arraignments),
        "dispositions": _rows(spark, "dispositions", dispositions),
        "convictions": _rows(spark, "convictions", CONVICTIONS),
        "alert_links": _rows(spark, "alert_links", [("p1", 1), ("p1", 2)]),
        "alert_levels": _rows(spark, "alert_levels", [(1, "Alert A"), (2, "Alert B")]),
    }
    return Sources.from_frames(frames)
