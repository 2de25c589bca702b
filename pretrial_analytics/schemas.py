"""Declared schemas of the source tables and of the three derived tables.

Sources are always read with these schemas, never inferred, so that a feed
file with a drifting type fails loudly instead of changing results.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING, INT, BIGINT, DATE = StringType(), IntegerType(), LongType(), DateType()
TIMESTAMP_NTZ, MONEY = TimestampNTZType(), DecimalType(12, 2)


def _struct(*columns: tuple[str, DataType]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in columns])


_SLOTS = ("t", "2", "3", "4", "5")

ARREST_FEED = _struct(
    ("source_file", STRING),
    ("person_id", STRING),
    ("arrest_id", STRING),
    ("officer_id", STRING),
    ("offense_date", STRING),
    ("offense_time", STRING),
    ("arrest_date", STRING),
    ("arrest_time", STRING),
    ("borough", STRING),
    ("seal_code", STRING),
    *[
        column
        for s in _SLOTS
        for column in ((f"code_{s}", STRING), (f"class_{s}", STRING), (f"attempt_{s}", INT))
    ],
)
ARREST_CURRENT = _struct(
    ("arrest_id", STRING),
    ("last_source_file", STRING),
    ("top_class", STRING),
    ("last_update", TIMESTAMP_NTZ),
)
CHARGE_CATALOG = _struct(
    ("mod_id", BIGINT),
    ("charge_clean", STRING),
    ("charge_code", STRING),
    ("description", STRING),
    ("category", STRING),
    ("major_group", STRING),
    ("is_vfo", INT),
    ("is_office_violent", INT),
    ("is_active", INT),
    ("last_updated", TIMESTAMP_NTZ),
    ("class_order", INT),
    ("score", INT),
)
CHARGE_MODIFIERS = _struct(
    ("mod_id", BIGINT),
    ("is_attempt", INT),
    ("is_smo", INT),
    ("is_terror", INT),
    ("is_hate", INT),
)
CASE_SUMMARY = _struct(
    ("case_id", BIGINT),
    ("person_id", STRING),
    ("arraignment_id", BIGINT),
    ("top_mod_id", BIGINT),
    ("case_type", STRING),
    ("top_category", STRING),
    ("arrest_date", DATE),
)
ARRAIGNMENTS = _struct(
    ("arraignment_id", BIGINT),
    ("arraign_date", DATE),
    ("release_status", STRING),
    ("bail_amount", MONEY),
    ("survived", INT),
)
DISPOSITIONS = _struct(
    ("case_id", BIGINT),
    ("event_order", INT),
    ("interim_type", STRING),
    ("disposition", STRING),
    ("dispo_date", DATE),
)
CASE_ARRESTS = _struct(("case_id", BIGINT), ("arrest_borough", STRING))
CONVICTIONS = _struct(("person_id", STRING), ("case_id", BIGINT), ("top_category", STRING))
ALERT_LINKS = _struct(("person_id", STRING), ("level_id", INT))
ALERT_LEVELS = _struct(("level_id", INT), ("alert", STRING))

SOURCES: dict[str, StructType] = {
    "arrest_feed": ARREST_FEED,
    "arrest_current": ARREST_CURRENT,
    "charge_catalog": CHARGE_CATALOG,
    "charge_modifiers": CHARGE_MODIFIERS,
    "case_summary": CASE_SUMMARY,
    "case_arrests": CASE_ARRESTS,
    "arraignments": ARRAIGNMENTS,
    "dispositions": DISPOSITIONS,
    "convictions": CONVICTIONS,
    "alert_links": ALERT_LINKS,
    "alert_levels": ALERT_LEVELS,
}

VIOLENT_ARRESTS = _struct(
    ("arrest_id", STRING),
    ("person_id", STRING),
    ("charge_order", INT),
    ("charge_code", STRING),
    ("offense_date", DATE),
    ("borough", STRING),
    ("is_vfo", INT),
    ("is_office_violent", INT),
    ("description", STRING),
    ("category", STRING),
    ("at_liberty", INT),
    ("open_cases", BIGINT),
    ("out_on_bail", INT),
    ("pending_category", STRING),
    ("pending_charge", STRING),
    ("pending_text", STRING),
    ("pending_case_id", BIGINT),
)
# Columns of the published violent_arrests table; the stored table adds the
# pending case's charge, text and id.
VIOLENT_ARRESTS_COLUMNS = [f.name for f in VIOLENT_ARRESTS.fields][:-3]
LIBERTY_CASES = _struct(
    ("case_id", BIGINT),
    ("person_id", STRING),
    ("arraign_date", DATE),
    ("dispo_date", DATE),
    ("release_status", STRING),
    ("bail_amount", MONEY),
    ("bail_band", STRING),
    ("category", STRING),
    ("violent_arrests", BIGINT),
    ("focus_arrests", BIGINT),
    ("charge_list", STRING),
    ("has_burglary", INT),
    ("convictions", BIGINT),
    ("felony_convictions", BIGINT),
    ("misdemeanor_convictions", BIGINT),
    ("violation_convictions", BIGINT),
    ("first_arrest", DATE),
    ("top_mod_id", BIGINT),
)
# Columns of the published liberty_cases table; the stored table adds the day of
# the first violent arrest during the case and the case's top charge.
LIBERTY_CASES_COLUMNS = [f.name for f in LIBERTY_CASES.fields][:-2]
REPEAT_DETAIL = _struct(
    ("person_id", STRING),
    ("alert", STRING),
    ("convictions", BIGINT),
    ("felony_convictions", BIGINT),
    ("misdemeanor_convictions", BIGINT),
    ("violation_convictions", BIGINT),
    ("gun_cases", BIGINT),
)

DERIVED: dict[str, StructType] = {
    "violent_arrests": VIOLENT_ARRESTS,
    "liberty_cases": LIBERTY_CASES,
    "repeat_detail": REPEAT_DETAIL,
}
