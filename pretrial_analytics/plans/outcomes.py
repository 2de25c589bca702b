"""What happens while released cases are pending: time at liberty, the time to a
violent arrest, and which cases and boroughs such arrests belong to.

All of it is computed from intervals and calendar blocks; no arrest is paired
with every case of its person.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pretrial_analytics.config import RunConfig
from pretrial_analytics.functions import clean_upper, percent_text
from pretrial_analytics.operators import blocks_of_day, blocks_of_span, rate_factors

SPAN = ["person_id", "start_date", "end_date"]


def pending_cases(liberty_cases: DataFrame, config: RunConfig) -> DataFrame:
    """Rows of ``liberty_cases`` as one row per released case, pending from its
    arraignment to its latest closing date, or to ``as_of`` while it is open."""
    facts = ["person_id", "release_status", "category", "top_mod_id", "violent_arrests", "first_arrest"]
    return liberty_cases.groupBy("case_id", *facts, F.col("arraign_date").alias("start_date")).agg(
        F.max(F.coalesce(F.col("dispo_date"), F.lit(config.as_of))).alias("end_date")
    )


def rearrest_by_charge_group(
    spans: DataFrame,
    violent_arrests: DataFrame,
    case_summary: DataFrame,
    catalog: DataFrame,
) -> DataFrame:
    """Released cases, those with a violent arrest while pending, their share and
    the distinct arrests, per major charge group and type of the pending case.

    An arrest during several cases of one row counts once in it. For this, each
    person's blocks of days list the rows that have a case pending in them, and
    the arrest days look up their blocks.
    """
    group = ["major_group", "case_type"]
    cases = (
        spans.select("case_id", *SPAN, "top_mod_id", "violent_arrests")
        .join(case_summary.select("case_id", "case_type"), on="case_id", how="left")
        .join(catalog.select(F.col("mod_id").alias("top_mod_id"), "major_group"), on="top_mod_id", how="left")
    )
    counts = cases.groupBy(*group).agg(
        F.count_distinct("case_id").alias("cases"),
        F.count_distinct(F.when(F.col("violent_arrests") > 0, F.col("case_id"))).alias("rearrested_cases"),
        F.lit(0).cast("long").alias("arrests"),
    )
    pending = (
        cases.filter(F.col("violent_arrests") > 0).select(*SPAN, *group).distinct()
        .select(
            "person_id",
            *group,
            F.explode(blocks_of_span(F.date_add("start_date", 1), F.col("end_date"))).alias("block"),
        )
        .distinct()
    )
    days = (
        violent_arrests.filter(F.col("at_liberty") == 1)
        .groupBy("person_id", "offense_date")
        .agg(F.count_distinct("arrest_id").alias("arrests"))
    )
    none = F.lit(0).cast("long")
    during = (
        days.withColumn("block", F.explode(blocks_of_day(F.col("offense_date"))))
        .join(pending, on=["person_id", "block"], how="inner")
        .select("person_id", "offense_date", "arrests", *group)
        .distinct()
        .groupBy(*group)
        .agg(none.alias("cases"), none.alias("rearrested_cases"), F.sum("arrests").alias("arrests"))
    )
    total = counts.unionByName(during).groupBy(*group).agg(
        *[F.sum(c).cast("long").alias(c) for c in ("cases", "rearrested_cases", "arrests")]
    )
    return total.select(
        *group,
        "cases",
        "rearrested_cases",
        percent_text(F.col("rearrested_cases"), F.col("cases")).alias("pct"),
        "arrests",
    )


def _first_arrests(spans: DataFrame) -> DataFrame:
    """Released cases with the ``day`` on which they leave observation, counted from
    arraignment: that of the first violent arrest (``event`` 1), else the closing day."""
    return spans.select(
        "release_status",
        "category",
        F.year("start_date").cast("string").alias("year"),
        F.date_diff(F.coalesce("first_arrest", "end_date"), F.col("start_date")).alias("day"),
        F.col("first_arrest").isNotNull().cast("long").alias("event"),
    )


def adjusted_rearrest_rates(spans: DataFrame) -> DataFrame:
    """How much each release status, case category and arraignment year multiplies the
    daily rate of a first violent arrest while the others are held equal.

    Cases observed for less than a day are left out.
    """
    observed = _first_arrests(spans).filter(F.col("day") >= 1)
    return rate_factors(observed, ["release_status", "category", "year"], event="event", exposure="day")


def rearrest_curve(spans: DataFrame) -> DataFrame:
    """Kaplan-Meier estimate, per release status, of the share of released cases
    with a violent arrest within each number of days from arraignment.

    A case leaves the cases at risk with its first arrest or when it closes. The
    windows run over one row per status and number of days.
    """
    per_day = _first_arrests(spans).groupBy("release_status", "day").agg(F.sum("event").alias("events"), F.count(F.lit(1)).alias("cases"))
    status = Window.partitionBy("release_status")
    at_risk = F.sum("cases").over(status.orderBy(F.col("day").desc()))
    left = F.product(F.lit(1.0) - F.col("events") / F.col("at_risk")).over(status.orderBy("day"))
    return (
        per_day.withColumn("at_risk", at_risk)
        .withColumn("rearrest_share", F.lit(1.0) - left)
        .filter(F.col("events") > 0)
        .select("release_status", "day", "at_risk", "events", "rearrest_share")
    )


def monthly_liberty_rate(spans: DataFrame, violent_arrests: DataFrame, config: RunConfig) -> DataFrame:
    """Per month from ``start`` to ``as_of``: persons at liberty on a pending
    case, their days at liberty, the violent top-charge arrests in that time and
    their number per 100,000 days.

    Days that several cases of a person cover count once: each interval adds only
    the days after the latest end among the person's earlier ones. A person has at
    most one interval per first day by then.
    """
    start, as_of = F.lit(config.start), F.lit(config.as_of)
    first_day = F.greatest(F.date_add("start_date", 1), start)
    spells = (
        spans.filter(F.col("person_id").isNotNull())
        .select("person_id", first_day.alias("first"), F.least("end_date", as_of).alias("last"))
        .filter(F.col("first") <= F.col("last"))
        .groupBy("person_id", "first")
        .agg(F.max("last").alias("last"))
    )
    earlier = Window.partitionBy("person_id").orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    new_days = spells.withColumn("seen", F.max("last").over(earlier)).select(
        "person_id", F.greatest(F.col("first"), F.date_add("seen", 1)).alias("first"), "last"
    ).filter(F.col("first") <= F.col("last"))

    def months(first, last):
        return F.explode(F.sequence(F.trunc(first, "month"), F.trunc(last, "month"), F.expr("interval 1 month")))

    in_month = F.date_diff(F.least(F.last_day("month"), F.col("last")), F.greatest("month", "first")) + F.lit(1)
    exposure = (
        new_days.withColumn("month", months(F.col("first"), F.col("last")))
        .groupBy("month")
        .agg(F.count_distinct("person_id").alias("persons"), F.sum(in_month).alias("person_days"))
    )
    arrests = (
        violent_arrests.filter((F.col("charge_order") == 1) & (F.col("at_liberty") == 1))
        .filter(F.col("offense_date").between(start, as_of))
        .groupBy(F.trunc("offense_date", "month").alias("month"))
        .agg(F.count_distinct("arrest_id").alias("arrests"))
    )
    every = spans.sparkSession.range(1).select(months(start, as_of).alias("month"))
    counted = every.join(exposure, on="month", how="left").join(arrests, on="month", how="left").select(
        "month", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("persons", "person_days", "arrests")]
    )
    rate = F.try_divide(F.lit(100000.0) * F.col("arrests"), F.col("person_days"))
    return counted.withColumn("rate", rate).orderBy("month")


def borough_flow(violent_arrests: DataFrame, case_arrests: DataFrame) -> DataFrame:
    """At-liberty violent top-charge arrests by the borough of the arrest that
    started the most serious pending case and the borough of the new arrest, with
    the share within the former. An unknown borough is a value of its own."""
    arrests = (
        violent_arrests.filter((F.col("charge_order") == 1) & (F.col("at_liberty") == 1))
        .select("arrest_id", F.col("pending_case_id").alias("case_id"), F.col("borough").alias("arrest_borough"))
        .distinct()
    )
    borough = clean_upper(F.col("arrest_borough"))
    started = case_arrests.select("case_id", F.when(borough != "", borough).alias("case_borough"))
    counts = arrests.join(started, on="case_id", how="left").groupBy("case_borough", "arrest_borough").agg(
        F.count(F.lit(1)).alias("arrests")
    )
    whole = F.sum("arrests").over(Window.partitionBy("case_borough"))
    return counts.withColumn("pct", percent_text(F.col("arrests"), whole))
