"""The repeat cohort: persons arrested again and again during one released
case, with their alert labels, conviction history and gun cases."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pretrial_analytics.config import RunConfig
from pretrial_analytics.functions import squish
from pretrial_analytics.operators import salted_semi_join

HISTORY_COLUMNS = [
    "convictions",
    "felony_convictions",
    "misdemeanor_convictions",
    "violation_convictions",
]


def cohort_persons(liberty_cases: DataFrame, config: RunConfig) -> DataFrame:
    """Non-NULL persons with at least ``repeat_threshold`` focus-borough
    violent arrests during a single released case."""
    return (
        liberty_cases.filter(
            (F.col("focus_arrests") >= F.lit(config.repeat_threshold))
            & F.col("person_id").isNotNull()
        )
        .select("person_id")
        .distinct()
    )


def repeat_cohort_arrests(violent_arrests: DataFrame, persons: DataFrame, config: RunConfig) -> DataFrame:
    """Violent arrest rows of cohort persons, every borough and charge slot.

    The person filter is salted on the arrest id: one person id may carry a
    large share of all arrests.
    """
    return salted_semi_join(
        violent_arrests,
        persons,
        on="person_id",
        salt_from=["arrest_id"],
        buckets=config.salt_buckets,
        hot_rows=config.hot_key_rows,
    )


def attach_alerts(
    persons: DataFrame, alert_links: DataFrame, alert_levels: DataFrame, config: RunConfig
) -> DataFrame:
    """Cohort persons with each alert label linked to them; persons without a
    known label drop out, repeated links give one row. ``alert_levels`` is a
    fixed list of labels. The person filter is
    salted like the other person joins."""
    # Repeated links collapse map-side first, leaving a person one row per level.
    links = alert_links.select(squish(F.col("person_id")).alias("person_id"), "level_id").distinct()
    cohort_links = salted_semi_join(
        links,
        persons,
        on="person_id",
        salt_from=["level_id"],
        buckets=config.salt_buckets,
        hot_rows=config.hot_key_rows,
    )
    return (
        cohort_links.join(alert_levels, on="level_id", how="inner")
        .select("person_id", "level_id", "alert")
        .distinct()
    )


def gun_cases(
    persons: DataFrame, case_summary: DataFrame, catalog: DataFrame, config: RunConfig
) -> DataFrame:
    """Per cohort person, distinct cases (released or not) with an arrest
    since ``start`` whose top charge's printed statute contains
    ``gun_pattern``. Only persons with such a case get a row."""
    gun_charges = catalog.filter(F.col("charge_clean").contains(config.gun_pattern)).select(
        F.col("mod_id").alias("top_mod_id")
    )
    cases = (
        case_summary.filter(F.col("arrest_date") >= F.lit(config.start.replace(month=1, day=1)))
        .select(squish(F.col("person_id")).alias("person_id"), "case_id", "top_mod_id")
        .join(gun_charges, on="top_mod_id", how="left_semi")
    )
    cohort_cases = salted_semi_join(
        cases,
        persons,
        on="person_id",
        salt_from=["case_id"],
        buckets=config.salt_buckets,
        hot_rows=config.hot_key_rows,
    )
    return cohort_cases.groupBy("person_id").agg(
        F.count_distinct("case_id").cast("long").alias("gun_cases")
    )


def repeat_detail(
    alerts: DataFrame, history: DataFrame, guns: DataFrame
) -> DataFrame:
    """One row per cohort person and alert label, with conviction counts and
    gun cases (0 when none)."""
    labelled = alerts.select("person_id", "alert").distinct()
    out = labelled.join(history, on="person_id", how="left").join(guns, on="person_id", how="left")
    return out.select(
        "person_id",
        "alert",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in HISTORY_COLUMNS],
        F.coalesce(F.col("gun_cases"), F.lit(0)).cast("long").alias("gun_cases"),
    )
