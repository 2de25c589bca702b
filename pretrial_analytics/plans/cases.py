"""Court cases: assembly, release, pending intervals, bail bands and the
conviction history of released persons."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pretrial_analytics.config import (
    BAIL_BANDS,
    BAIL_OVER_FROM,
    BAIL_OVER_LABEL,
    NO_BAIL_LABEL,
    RunConfig,
)
from pretrial_analytics.functions import squish, strip
from pretrial_analytics.operators import salted_semi_join

PARTIAL_CONVICTION = "Partial Conviction"
CONVICTION_CLASSES = {
    "felony_convictions": "Felony",
    "misdemeanor_convictions": "Misdemeanor",
    "violation_convictions": "Violation/Infraction",
}

CASE_COLUMNS = [
    "case_id",
    "person_id",
    "arraign_date",
    "release_status",
    "bail_amount",
    "survived",
    "dispo_date",
    "top_mod_id",
    "top_category",
    "is_vfo",
    "class_order",
    "score",
    "charge_clean",
    "description",
]

# What arrests are paired with: the pending interval of a case and what ranks it.
SPAN_COLUMNS = [
    "case_id",
    "person_id",
    "start_date",
    "end_date",
    "release_status",
    "bail_amount",
    "category",
    "class_order",
    "score",
    "top_mod_id",
]


def normalized_person_ids(case_summary: DataFrame) -> DataFrame:
    """Case person ids trimmed, with inner white space collapsed and blank as NULL."""
    return case_summary.select(
        "case_id",
        F.col("person_id").alias("raw_person_id"),
        squish(F.col("person_id")).alias("person_id"),
    )


def closing_dispositions(dispositions: DataFrame) -> DataFrame:
    """The first disposition event of each case unless it is a partial
    conviction; later events are never used. Repeated rows give one row."""
    return (
        dispositions.filter(
            (F.col("event_order") == F.lit(1))
            & ~F.col("interim_type").eqNullSafe(F.lit(PARTIAL_CONVICTION))
        )
        .select("case_id", "dispo_date", "disposition")
        .distinct()
    )


def refined_category(top_category: Column, is_vfo: Column) -> Column:
    """Felony split into violent and non-violent by the top charge's flag;
    other categories, and a felony with no flag, pass through."""
    felony = top_category == F.lit("Felony")
    return (
        F.when(felony & (is_vfo == F.lit(1)), F.lit("Violent Felony"))
        .when(felony & (is_vfo == F.lit(0)), F.lit("Non-Violent Felony"))
        .otherwise(top_category)
    )


def case_core(case_summary: DataFrame, arraignments: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row per case that has an arraignment and a known top charge.

    Keys are unique on every side, so the joins never add rows. ``catalog``
    is the fixed-size charge catalog; arraignments grow with the cases and
    are never broadcast.
    """
    cases = case_summary.select(
        "case_id",
        squish(F.col("person_id")).alias("person_id"),
        "arraignment_id",
        "top_mod_id",
        "top_category",
    )
    arraigned = arraignments.select(
        "arraignment_id",
        "arraign_date",
        strip(F.col("release_status")).alias("release_status"),
        "bail_amount",
        "survived",
    )
    charges = catalog.select(
        F.col("mod_id").alias("top_mod_id"),
        "is_vfo",
        "class_order",
        "score",
        "charge_clean",
        "description",
    )
    return (
        cases.join(arraigned.hint("merge"), on="arraignment_id", how="inner")
        .join(charges, on="top_mod_id", how="inner")
        .withColumn("category", refined_category(F.col("top_category"), F.col("is_vfo")))
        .drop("arraignment_id")
    )


def with_closing_dates(core: DataFrame, closing: DataFrame) -> DataFrame:
    """One row per case and distinct closing date; NULL when none.

    Closing dates grow with the cases but are small as stored, so they are never broadcast.
    """
    dates = closing.select("case_id", "dispo_date").distinct()
    return core.join(dates.hint("merge"), on="case_id", how="left")


def canonical_status(status: Column, statuses: tuple[str, ...]) -> Column:
    """The canonical spelling of a release status, ignoring case and
    surrounding spaces; NULL for statuses outside ``statuses``."""
    key = F.lower(strip(status))
    out = None
    for s in statuses:
        out = (F.when if out is None else out.when)(key == F.lit(s.lower()), F.lit(s))
    return out


def released_core(core: DataFrame, config: RunConfig) -> DataFrame:
    """Cases arraigned since ``start`` whose defendant survived arraignment
    (NULL kept) and left under one of the release statuses."""
    status = canonical_status(F.col("release_status"), config.release_statuses)
    return (
        core.withColumn("release_status", status)
        .filter(
            (F.col("arraign_date") >= F.lit(config.start))
            & ~F.col("survived").eqNullSafe(F.lit(0))
            & F.col("release_status").isNotNull()
        )
    )


def case_spans(released: DataFrame, closing: DataFrame, config: RunConfig) -> DataFrame:
    """One pending interval per released case: arraignment to its latest
    closing date, or to ``as_of`` while the case is open.

    A case's rows share one start, so the union of its intervals is the
    interval to the latest end; pairing arrests with it gives each
    (arrest, case) pair once, with no de-duplication. The closing dates are
    never broadcast, as in ``with_closing_dates``.
    """
    ends = closing.groupBy("case_id").agg(
        F.max(F.coalesce(F.col("dispo_date"), F.lit(config.as_of))).alias("end_date")
    )
    return released.join(ends.hint("merge"), on="case_id", how="left").withColumns(
        {
            "start_date": F.col("arraign_date"),
            "end_date": F.coalesce(F.col("end_date"), F.lit(config.as_of)),
        }
    )


def case_intervals(released_cases: DataFrame, config: RunConfig) -> DataFrame:
    """Pending interval of each released case row; open cases run to ``as_of``."""
    return released_cases.select(
        "case_id",
        "person_id",
        F.col("arraign_date").alias("start_date"),
        F.coalesce(F.col("dispo_date"), F.lit(config.as_of)).alias("end_date"),
        F.col("dispo_date").isNull().cast("int").alias("open"),
    ).distinct()


def bail_band(amount: Column) -> Column:
    """Inclusive dollar band of a bail amount; NULL, amounts under 2 and
    amounts between two bands read as no bail set."""
    out = None
    for label, lo, hi in BAIL_BANDS:
        cond = (amount >= F.lit(lo)) & (amount <= F.lit(hi))
        out = (F.when if out is None else out.when)(cond, F.lit(label))
    return out.when(amount > F.lit(BAIL_OVER_FROM), F.lit(BAIL_OVER_LABEL)).otherwise(
        F.lit(NO_BAIL_LABEL)
    )


def person_cases(released: DataFrame) -> DataFrame:
    """Per person with released cases: their number and the lowest case id."""
    return (
        released.filter(F.col("person_id").isNotNull())
        .groupBy("person_id")
        .agg(
            F.count_distinct("case_id").cast("long").alias("released_cases"),
            F.min("case_id").alias("only_case"),
        )
    )


def person_convictions(convictions: DataFrame) -> DataFrame:
    """Distinct (person, case, category) convictions with squished person ids."""
    return (
        convictions.select(squish(F.col("person_id")).alias("person_id"), "case_id", "top_category")
        .filter(F.col("person_id").isNotNull())
        .distinct()
    )


def other_case_rows(convictions: DataFrame, persons: DataFrame) -> DataFrame:
    """Convictions on a case other than the person's released case.

    A conviction needs some released case of the same person with a
    different id, so it is excluded only when its case is the person's sole
    released case. That is an equi-join on (person, case) against the
    persons with exactly one released case, with no theta join and no pairs.
    Persons without released cases are not removed here.
    """
    sole = persons.filter(F.col("released_cases") == F.lit(1)).select(
        "person_id", F.col("only_case").alias("case_id")
    )
    return convictions.join(sole, on=["person_id", "case_id"], how="left_anti")


def other_case_convictions(
    convictions: DataFrame, persons: DataFrame, buckets: int, hot_rows: int | None = None
) -> DataFrame:
    """Convictions of released persons on a case other than a released case
    of theirs. The person filter is salted, since one person id can carry a
    large share of all convictions."""
    return salted_semi_join(
        other_case_rows(convictions, persons),
        persons,
        on="person_id",
        salt_from=["case_id"],
        buckets=buckets,
        hot_rows=hot_rows,
    )


def conviction_counts(other_rows: DataFrame) -> DataFrame:
    """Per person: distinct convicted cases, in total and by class.

    Rows are first reduced to one per (person, case) with class flags, a
    step keyed on both columns that spreads even the hottest person, then
    counted per person with map-side partial counts.
    """
    per_case = other_rows.groupBy("person_id", "case_id").agg(
        *[
            F.max((F.col("top_category") == F.lit(cat)).cast("int")).alias(name)
            for name, cat in CONVICTION_CLASSES.items()
        ]
    )
    return per_case.groupBy("person_id").agg(
        F.count(F.lit(1)).cast("long").alias("convictions"),
        *[F.coalesce(F.sum(name), F.lit(0)).cast("long").alias(name) for name in CONVICTION_CLASSES],
    )


def conviction_history(counts: DataFrame, persons: DataFrame) -> DataFrame:
    """Conviction counts of persons with released cases (one row per person
    on both sides, so the join is free of hot keys)."""
    return counts.join(persons.select("person_id"), on="person_id", how="left_semi")
