"""Report tables computed from the three published tables.

Each report takes ``violent_arrests``, ``liberty_cases`` and/or
``repeat_detail`` frames (freshly built or read back from storage) and
returns a small aggregate. Distinct counts aggregate map-side first; the
windows that compute shares and ranks run only on those aggregates, whose
size is bounded by years x labels.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pretrial_analytics.config import BAND_ORDER, RunConfig
from pretrial_analytics.functions import charge_label, percent_text, year_label
from pretrial_analytics.operators import (
    append_totals,
    average_rank,
    distinct_histogram,
    entity_means,
    profile_columns,
    salted_semi_join,
    group_total,
    sort_rows,
    top_n_with_ties,
)
from pretrial_analytics.plans.cohort import HISTORY_COLUMNS, cohort_persons
from pretrial_analytics.plans.liberty import days_at_liberty, yearly_cases

SUMMARY_COLUMNS = [
    "year",
    "arrests",
    "liberty_arrests",
    "liberty_arrest_pct",
    "persons",
    "liberty_persons",
    "liberty_person_pct",
    "cases",
]
TOTAL = "Total"


def _person(col_person: str = "person_id", col_arrest: str = "arrest_id") -> Column:
    """A person for counting: an arrest without person id is its own person."""
    return F.coalesce(F.col(col_person), F.col(col_arrest))


def _top_charges(violent_arrests: DataFrame) -> DataFrame:
    return violent_arrests.filter(F.col("charge_order") == F.lit(1)).withColumn(
        "offense_year", F.year("offense_date")
    )


def _year_order(year_col: str = "offense_year") -> Column:
    return F.coalesce(F.col(year_col), F.lit(10**6))


# -- yearly counts -----------------------------------------------------------


def yearly_arrests(violent_arrests: DataFrame) -> DataFrame:
    """Per offense year: distinct violent top-charge arrests and persons."""
    return _top_charges(violent_arrests).groupBy("offense_year").agg(
        F.count_distinct("arrest_id").cast("long").alias("arrests"),
        F.count_distinct(_person()).cast("long").alias("persons"),
    )


def yearly_at_liberty(
    violent_arrests: DataFrame, liberty_cases: DataFrame, config: RunConfig
) -> DataFrame:
    """Per offense year: distinct at-liberty arrests, their persons, and the
    released cases (with violent arrests) that they fell in."""
    return _at_liberty_counts(_at_liberty_top(violent_arrests), liberty_cases, [], config).select(
        "offense_year",
        F.col("liberty_arrests").alias("arrests"),
        F.col("liberty_persons").alias("persons"),
        "cases",
    )


def _at_liberty_counts(
    at_liberty: DataFrame, liberty_cases: DataFrame, by: list[str], config: RunConfig
) -> DataFrame:
    """Per offense year and the columns ``by``: the arrests of ``at_liberty``,
    their persons, and the released cases they fell in. An at-liberty arrest
    has such a case by definition, so the arrests need no join to be counted."""
    keys = [*by, "offense_year"]
    counts = at_liberty.groupBy(*keys).agg(
        F.count_distinct("arrest_id").cast("long").alias("liberty_arrests"),
        F.count_distinct(_person()).cast("long").alias("liberty_persons"),
    )
    return counts.join(yearly_cases(at_liberty, liberty_cases, by, config), on=keys, how="inner")


def yearly_summary(
    violent_arrests: DataFrame,
    liberty_cases: DataFrame,
    config: RunConfig,
    boroughs: Sequence[str] | None = None,
    by_borough: bool = False,
    zero_fill: bool = False,
) -> DataFrame:
    """Per offense year: violent arrests, those made at liberty, persons and
    associated cases, with shares and a total row.

    ``boroughs`` limits the arrests on both sides; the case condition
    (a released case with violent arrests anywhere) is unchanged. With
    ``by_borough`` each borough gets its own block and total, all computed
    in one pass. Years without any at-liberty arrest are dropped unless
    ``zero_fill``. Totals are sums of the yearly counts, so a person seen
    in two years counts twice.
    """
    by = ["borough"] if by_borough else []
    keys = [*by, "offense_year"]
    scope = _top_charges(violent_arrests)
    if boroughs is not None:
        scope = scope.filter(F.col("borough").isin(*boroughs))
    everyone = scope.groupBy(*keys).agg(
        F.count_distinct("arrest_id").cast("long").alias("arrests"),
        F.count_distinct(_person()).cast("long").alias("persons"),
    )
    at_liberty = _at_liberty_counts(scope.filter(F.col("at_liberty") == 1), liberty_cases, by, config)
    counts = ["arrests", "liberty_arrests", "persons", "liberty_persons", "cases"]
    joined = everyone.join(at_liberty, on=keys, how="left" if zero_fill else "inner").select(
        *keys, *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts]
    )
    yearly = joined.withColumns(
        {"year": year_label(F.col("offense_year"), config.as_of), "_order": _year_order()}
    )
    totals = joined.groupBy(*by).agg(*[F.sum(c).alias(c) for c in counts])
    if by_borough:  # one without a year in the report still has its total
        every = F.explode(F.array(*[F.lit(b) for b in boroughs or config.boroughs]))
        totals = joined.sparkSession.range(1).select(every.alias("borough")).join(totals, on="borough", how="left")
    totals = totals.select(*by, *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts]).withColumns({"year": F.lit(TOTAL), "_order": F.lit(10**7)})
    rows = yearly.drop("offense_year").unionByName(totals)
    out = rows.withColumns(
        {
            "liberty_arrest_pct": percent_text(F.col("liberty_arrests"), F.col("arrests")),
            "liberty_person_pct": percent_text(F.col("liberty_persons"), F.col("persons")),
        }
    )
    return out.orderBy(*by, "_order").select(*by, *SUMMARY_COLUMNS)


def citywide_summary(violent_arrests: DataFrame, liberty_cases: DataFrame, config: RunConfig) -> DataFrame:
    """Yearly at-liberty summary over all boroughs."""
    return yearly_summary(violent_arrests, liberty_cases, config)


def citywide_summary_zero_filled(
    violent_arrests: DataFrame, liberty_cases: DataFrame, config: RunConfig
) -> DataFrame:
    """Yearly summary that keeps years with no at-liberty arrest, as zeros."""
    return yearly_summary(violent_arrests, liberty_cases, config, zero_fill=True)


def borough_summary(violent_arrests: DataFrame, liberty_cases: DataFrame, config: RunConfig) -> DataFrame:
    """Yearly summary of arrests in the focus borough."""
    return yearly_summary(violent_arrests, liberty_cases, config, boroughs=[config.focus_borough])


def borough_summaries_all(
    violent_arrests: DataFrame, liberty_cases: DataFrame, config: RunConfig
) -> DataFrame:
    """The borough summary of every borough, in one pass over the arrests."""
    return yearly_summary(
        violent_arrests, liberty_cases, config, boroughs=list(config.boroughs), by_borough=True
    )


# -- mixes and shares --------------------------------------------------------


def release_status_mix(liberty_cases: DataFrame, config: RunConfig) -> DataFrame:
    """Per arraignment year: released cases by release status, with the
    status's display rank and its share of the year."""
    counts = liberty_cases.groupBy(
        F.year("arraign_date").alias("arraign_year"), "release_status"
    ).agg(F.count_distinct("case_id").cast("long").alias("cases"))
    statuses = F.array(*[F.lit(s) for s in config.release_statuses])
    out = counts.select(
        "arraign_year",
        year_label(F.col("arraign_year"), config.as_of).alias("year"),
        "release_status",
        F.array_position(statuses, F.col("release_status")).cast("int").alias("status_rank"),
        "cases",
        percent_text(F.col("cases"), group_total("cases", ["arraign_year"])).alias("pct"),
    )
    return out.orderBy(_year_order("arraign_year"), "status_rank").drop("arraign_year")


def pending_category_mix(violent_arrests: DataFrame, config: RunConfig) -> DataFrame:
    """Per offense year: at-liberty violent arrests by the refined category of
    their most serious pending case, with shares and a total row."""
    scope = _top_charges(violent_arrests).filter(F.col("at_liberty") == F.lit(1))
    levels = list(config.category_order)
    category = F.when(F.col("pending_category").isin(*levels), F.col("pending_category"))
    counts = scope.groupBy("offense_year", category.alias("category")).agg(
        F.count_distinct("arrest_id").cast("long").alias("arrests")
    )
    rank = F.array_position(F.array(*[F.lit(c) for c in levels]), F.col("category"))
    rows = counts.select(
        _year_order().alias("_order"),
        F.when(rank > 0, rank).otherwise(F.lit(len(levels) + 1)).alias("_rank"),
        year_label(F.col("offense_year"), config.as_of).alias("year"),
        "category",
        "arrests",
        percent_text(F.col("arrests"), group_total("arrests", ["offense_year"])).alias("pct"),
    )
    with_total = append_totals(
        rows, "year", TOTAL, ["arrests"], {"category": "-", "pct": "-", "_order": 10**7, "_rank": 0}
    )
    return with_total.orderBy("_order", "_rank").drop("_order", "_rank")


def arrests_per_person(liberty_cases: DataFrame) -> DataFrame:
    """Released cases bucketed by their focus-borough violent arrests:
    distinct persons per bucket (NULL counted as one person) and share."""
    hist = distinct_histogram(liberty_cases, ["focus_arrests"], "person_id", "persons", null_is_value=True)
    return hist.select(
        "focus_arrests", "persons", percent_text(F.col("persons"), group_total("persons", [])).alias("pct")
    ).orderBy("focus_arrests")


def arrest_distribution(liberty_cases: DataFrame) -> DataFrame:
    """Persons per number of focus-borough violent arrests on a released
    case (NULL persons not counted), as an unrounded percentage."""
    hist = distinct_histogram(liberty_cases, ["focus_arrests"], "person_id", "persons")
    share = F.try_divide(F.col("persons").cast("double") * F.lit(100.0), group_total("persons", []))
    return hist.select("focus_arrests", "persons", share.alias("pct")).orderBy("focus_arrests")


# -- top charges -------------------------------------------------------------


def top_labels(
    scope: DataFrame, label: Column, config: RunConfig, by_pct_text: bool = False
) -> DataFrame:
    """Per offense year, the ``top_n`` labels by distinct arrests, ties kept.

    The share is taken over all labels of the year before the cut; the
    rank is computed after it, tied rows sharing the truncated mean of their
    positions. With ``by_pct_text`` the cut ranks the share's text instead
    of the count, compared by code point, which puts ``9.00%`` above
    ``25.00%``.
    """
    counts = scope.groupBy("offense_year", label.alias("label")).agg(
        F.count_distinct("arrest_id").cast("long").alias("arrests")
    )
    counts = counts.withColumn(
        "pct", percent_text(F.col("arrests"), group_total("arrests", ["offense_year"]))
    )
    cut_on = F.col("pct").desc() if by_pct_text else F.col("arrests").desc()
    kept = top_n_with_ties(counts, ["offense_year"], [cut_on], config.top_n)
    ranked = kept.withColumn("rank", average_rank(kept, ["offense_year"], "arrests"))
    return ranked.orderBy(_year_order(), "rank", "label").select(
        year_label(F.col("offense_year"), config.as_of).alias("year"), "rank", "label", "arrests", "pct"
    )


def charge_labels(pending: DataFrame) -> DataFrame:
    """``code - text (category)`` of each arrest's most serious pending case."""
    return pending.select(
        "arrest_id",
        charge_label(F.col("pending_charge"), F.col("pending_text"), F.col("pending_category")).alias(
            "label"
        ),
    )


def _at_liberty_top(violent_arrests: DataFrame) -> DataFrame:
    return _top_charges(violent_arrests).filter(F.col("at_liberty") == F.lit(1))


def top_pending_charges(violent_arrests: DataFrame, config: RunConfig, by_pct_text: bool = False) -> DataFrame:
    """Most frequent pending charges of at-liberty violent arrests per year.

    ``violent_arrests`` must carry ``pending_charge`` and ``pending_text``
    (the stored table does).
    """
    label = charge_label(F.col("pending_charge"), F.col("pending_text"), F.col("pending_category"))
    return top_labels(_at_liberty_top(violent_arrests), label, config, by_pct_text)


def top_repeat_charges(violent_arrests: DataFrame, liberty_cases: DataFrame, config: RunConfig) -> DataFrame:
    """Most frequent own top charges of at-liberty arrests of the repeat
    cohort, any borough, per year."""
    cohort = cohort_persons(liberty_cases, config)
    scope = salted_semi_join(
        _at_liberty_top(violent_arrests),
        cohort,
        on="person_id",
        salt_from=["arrest_id"],
        buckets=config.salt_buckets,
        hot_rows=config.hot_key_rows,
    )
    label = charge_label(F.col("charge_code"), F.col("description"), F.col("category"))
    return top_labels(scope, label, config)


# -- the repeat cohort -------------------------------------------------------


def alert_counts(repeat_detail: DataFrame) -> DataFrame:
    """Repeat-cohort persons per alert label, most persons first."""
    counts = distinct_histogram(repeat_detail, ["alert"], "person_id", "persons")
    return sort_rows(counts, [("persons", True), ("alert", False)])


def average_convictions(repeat_detail: DataFrame) -> DataFrame:
    """Mean conviction counts over distinct cohort persons with an alert,
    rounded half to even; no row when there is no such person."""
    return entity_means(
        repeat_detail.select("person_id", *HISTORY_COLUMNS),
        HISTORY_COLUMNS,
        [f"avg_{c}" for c in HISTORY_COLUMNS],
    )


def gun_case_distribution(repeat_detail: DataFrame) -> DataFrame:
    """Repeat-cohort persons per number of gun cases."""
    counts = distinct_histogram(repeat_detail, ["gun_cases"], "person_id", "persons")
    return counts.orderBy("gun_cases")


# -- inspection ---------------------------------------------------------------


def audit_missing_pending(violent_arrests: DataFrame) -> DataFrame:
    """At-liberty violent charge rows without a pending category; arrests
    whose only violent charge is in a lower slot land here."""
    return violent_arrests.filter(
        (F.col("at_liberty") == F.lit(1)) & F.col("pending_category").isNull()
    ).select("arrest_id", "person_id", "charge_order", "charge_code", "offense_date")


PROFILE_NUMERIC = ["charge_order", "is_vfo", "is_office_violent", "at_liberty", "open_cases", "out_on_bail"]
PROFILE_DATES = ["offense_date"]
PROFILE_TEXT = ["arrest_id", "person_id", "charge_code", "borough", "description", "category", "pending_category"]


def profile_at_liberty(violent_arrests: DataFrame) -> DataFrame:
    """Column profile of at-liberty violent top-charge arrests."""
    return profile_columns(
        _at_liberty_top(violent_arrests), PROFILE_NUMERIC, PROFILE_DATES, PROFILE_TEXT
    )


def case_dump_sorted(liberty_cases: DataFrame) -> DataFrame:
    """Released cases, most violent arrests during the case first."""
    return sort_rows(
        liberty_cases.select("case_id", "person_id", "violent_arrests", "focus_arrests", "charge_list"),
        [("violent_arrests", True), ("focus_arrests", True), ("case_id", False)],
    )



# -- outcomes of release -------------------------------------------------------


def _rearrest_shares(
    liberty_cases: DataFrame, by: str, rank_name: str, order: Sequence[str], config: RunConfig
) -> DataFrame:
    """Per arraignment year and value of ``by``: released cases, those with
    at least one violent arrest of the person while the case was pending,
    their share, and the violent arrests summed over the cases (an arrest during
    three pending cases counts three times); ``rank_name``
    is the value's position in ``order``, NULL for values outside it, which
    sort last. A case with several closing dates is counted once."""
    cases = liberty_cases.select(
        "case_id", F.year("arraign_date").alias("arraign_year"), by, "violent_arrests"
    ).distinct()
    counts = cases.groupBy("arraign_year", by).agg(
        F.count(F.lit(1)).cast("long").alias("cases"),
        F.count_if(F.col("violent_arrests") > 0).cast("long").alias("rearrested_cases"),
        F.coalesce(F.sum("violent_arrests"), F.lit(0)).cast("long").alias("arrests_over_cases"),
    )
    position = F.array_position(F.array(*[F.lit(v) for v in order]), F.col(by))
    return counts.select(
        "arraign_year",
        year_label(F.col("arraign_year"), config.as_of).alias("year"),
        by,
        F.when(position > 0, position).cast("int").alias(rank_name),
        "cases",
        "rearrested_cases",
        percent_text(F.col("rearrested_cases"), F.col("cases")).alias("rearrested_pct"),
        "arrests_over_cases",
    ).orderBy(
        _year_order("arraign_year"), F.col(rank_name).asc_nulls_last(), F.col(by).asc_nulls_last()
    ).drop("arraign_year")


def released_case_outcomes(liberty_cases: DataFrame, config: RunConfig) -> DataFrame:
    """Per arraignment year and release status: released cases, those with
    at least one violent arrest of the person while the case was pending,
    their share, and the violent arrests summed over the cases."""
    return _rearrest_shares(liberty_cases, "release_status", "status_rank", config.release_statuses, config)


def days_to_rearrest(violent_arrests: DataFrame, liberty_cases: DataFrame, config: RunConfig) -> DataFrame:
    """Days from arraignment to each violent top-charge arrest made at
    liberty on the case, per offense year and release status: pairs, minimum,
    exact quartiles, mean and maximum.

    Only pairs after the arraignment day count, as for the at-liberty flag.
    The statistics weigh each number of days by its pairs, so their memory is
    bounded by the span of days, not by the number of pairs.
    """
    days = days_at_liberty(_at_liberty_top(violent_arrests), liberty_cases, config).select(
        F.year("offense_date").alias("offense_year"),
        "release_status",
        F.date_diff("offense_date", "start_date").alias("days"),
        "pairs",
    )
    quarters = F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))
    stats = days.groupBy("offense_year", "release_status").agg(
        F.sum("pairs").cast("long").alias("pairs"),
        F.min("days").cast("int").alias("min_days"),
        F.percentile(F.col("days").cast("double"), quarters, F.col("pairs")).alias("_q"),
        (F.sum(F.col("days") * F.col("pairs")) / F.sum("pairs")).alias("mean_days"),
        F.max("days").cast("int").alias("max_days"),
    )
    statuses = F.array(*[F.lit(s) for s in config.release_statuses])
    return stats.select(
        "offense_year",
        year_label(F.col("offense_year"), config.as_of).alias("year"),
        "release_status",
        F.array_position(statuses, F.col("release_status")).cast("int").alias("status_rank"),
        "pairs",
        "min_days",
        F.col("_q")[0].alias("q1_days"),
        F.col("_q")[1].alias("median_days"),
        F.col("_q")[2].alias("q3_days"),
        "mean_days",
        "max_days",
    ).orderBy(_year_order(), "status_rank").drop("offense_year")


def rearrest_by_bail_band(liberty_cases: DataFrame, config: RunConfig) -> DataFrame:
    """The share of released cases with a violent arrest while pending, per
    arraignment year and bail band. Cases released without bail fall in the
    no-bail band, so each year compares the bail levels with release without
    bail."""
    return _rearrest_shares(liberty_cases, "bail_band", "band_rank", BAND_ORDER, config)


def rearrest_by_category(liberty_cases: DataFrame, config: RunConfig) -> DataFrame:
    """The share of released cases with a violent arrest while pending, per
    arraignment year and refined category of the case (violent felony,
    non-violent felony, misdemeanor, ...); a category outside the known list,
    or none, has no rank and is listed last."""
    return _rearrest_shares(liberty_cases, "category", "category_rank", config.category_order, config)


__all__ = [
    "alert_counts",
    "arrest_distribution",
    "arrests_per_person",
    "audit_missing_pending",
    "average_convictions",
    "borough_summaries_all",
    "borough_summary",
    "case_dump_sorted",
    "charge_labels",
    "citywide_summary",
    "citywide_summary_zero_filled",
    "days_to_rearrest",
    "gun_case_distribution",
    "pending_category_mix",
    "profile_at_liberty",
    "rearrest_by_bail_band",
    "rearrest_by_category",
    "release_status_mix",
    "released_case_outcomes",
    "top_labels",
    "top_pending_charges",
    "top_repeat_charges",
    "yearly_arrests",
    "yearly_at_liberty",
    "yearly_summary",
]
