"""Entry points: one function per published query.

Each takes a ``SparkSession`` and the folder holding the source tables as
Parquet, and returns a lazy ``DataFrame``. Jobs whose result depends on the
run's parameters also take a ``RunConfig``. The three table jobs
(``violent_arrests``, ``liberty_cases``, ``repeat_detail``) build their
table anew under the session's checkpoint directory, make it the one that
reports read, and return it as read back. Reports read the stored tables that
were built from the current source files with the same parameters, and build
those that are missing. ``report_run`` builds everything and publishes the report files
in one run.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pretrial_analytics.analysis import Analysis, Tables
from pretrial_analytics.config import RunConfig
from pretrial_analytics.plans import arrests as A
from pretrial_analytics.plans import audits as Q
from pretrial_analytics.plans import cases as C
from pretrial_analytics.plans import catalog as K
from pretrial_analytics.plans import cohort as R
from pretrial_analytics.plans import liberty as L
from pretrial_analytics.plans import outcomes as O
from pretrial_analytics.plans import patterns as N
from pretrial_analytics.plans import reports as P
from pretrial_analytics.plans import sharing as S
from pretrial_analytics.plans import trends as T
from pretrial_analytics.schemas import LIBERTY_CASES_COLUMNS, VIOLENT_ARRESTS_COLUMNS
from pretrial_analytics.sources import Sources, read_source, table_root, write_report


def _run(spark: SparkSession, source_dir: str, config: RunConfig | None = None) -> Analysis:
    return Analysis.load(spark, source_dir, config)


def _tables(spark: SparkSession, source_dir: str, config: RunConfig | None = None) -> Tables:
    """The published tables of ``source_dir``: read back when they are
    stored and were built from the current source files, else built."""
    return _run(spark, source_dir, config).tables(table_root(spark, source_dir))


# -- arrests -----------------------------------------------------------------


def current_feed_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """The feed version each arrest's current record names, once per file."""
    return A.current_feed_rows(
        read_source(spark, "arrest_feed", source_dir), read_source(spark, "arrest_current", source_dir)
    )


def event_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parsed dates, years and timestamps of every current version."""
    return A.event_times(
        read_source(spark, "arrest_feed", source_dir), read_source(spark, "arrest_current", source_dir)
    )


def eligible_arrests(spark: SparkSession, source_dir: str, config: RunConfig | None = None) -> DataFrame:
    """Current felony arrests since the start date without a sealing code."""
    return _run(spark, source_dir, config).eligible


def charge_slot_rows(spark: SparkSession, source_dir: str, config: RunConfig | None = None) -> DataFrame:
    """One row per filled charge slot of each eligible arrest."""
    return _run(spark, source_dir, config).charge_slots(False)


def charge_slot_rows_null_attempt_zero(spark: SparkSession, source_dir: str, config: RunConfig | None = None) -> DataFrame:
    """Charge slots, reading a missing attempt flag as 0."""
    return _run(spark, source_dir, config).charge_slots(True)


def modifier_flags(spark: SparkSession, source_dir: str, config: RunConfig | None = None) -> DataFrame:
    """Sexual-motivation, hate and terror flags of each charge."""
    return _run(spark, source_dir, config).flagged_slots.select(
        "arrest_id", "charge_order", "charge_code", "is_smo", "is_hate", "is_terror"
    )


def felony_penal_codes(spark: SparkSession, source_dir: str, config: RunConfig | None = None) -> DataFrame:
    """Distinct penal-law felony codes with modifier flags."""
    return _run(spark, source_dir, config).felony_codes


def feed_statute_keys(spark: SparkSession, source_dir: str, config: RunConfig | None = None) -> DataFrame:
    """Statute keys of the distinct felony feed codes."""
    return _run(spark, source_dir, config).feed_keys


def catalog_statute_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Statute keys of every catalog variant."""
    return K.catalog_statute_keys(read_source(spark, "charge_catalog", source_dir))


def violent_catalog(spark: SparkSession, source_dir: str, config: RunConfig | None = None) -> DataFrame:
    """Violent felony variants of the catalog, with the assault override."""
    return _run(spark, source_dir, config).violent_catalog


def match_charges(spark: SparkSession, source_dir: str, config: RunConfig | None = None) -> DataFrame:
    """Felony feed codes matched to violent catalog variants."""
    return _run(spark, source_dir, config).matches


def violent_charge_rows(spark: SparkSession, source_dir: str, config: RunConfig | None = None) -> DataFrame:
    """Charges of eligible arrests that match a violent variant."""
    return _run(spark, source_dir, config).violent_rows


def duplicate_arrest_groups(spark: SparkSession, source_dir: str, config: RunConfig | None = None) -> DataFrame:
    """Events booked under several arrest ids."""
    return _run(spark, source_dir, config).duplicate_groups


def drop_duplicate_arrests(spark: SparkSession, source_dir: str, config: RunConfig | None = None) -> DataFrame:
    """Violent charges without the twins of duplicate bookings."""
    return _run(spark, source_dir, config).kept_rows


def describe_charges(spark: SparkSession, source_dir: str, config: RunConfig | None = None) -> DataFrame:
    """Violent charges with catalog description and category, as stored in
    violent_arrests (one row per kept charge row)."""
    return _tables(spark, source_dir, config).violent_arrests.select(
        "arrest_id", "charge_order", "charge_code", "description", "category"
    )


# -- cases -------------------------------------------------------------------


def normalized_person_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Case person ids made joinable across tables."""
    return C.normalized_person_ids(read_source(spark, "case_summary", source_dir))


def closing_dispositions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each case's closing disposition."""
    return C.closing_dispositions(read_source(spark, "dispositions", source_dir))


def assemble_cases(spark: SparkSession, source_dir: str, config: RunConfig | None = None) -> DataFrame:
    """Cases with arraignment, closing date and top charge."""
    return _run(spark, source_dir, config).assembled_cases


def released_cases(spark: SparkSession, source_dir: str, config: RunConfig | None = None) -> DataFrame:
    """Cases whose defendant left arraignment at liberty since the start date."""
    return _run(spark, source_dir, config).released_cases.select(*C.CASE_COLUMNS)


def case_intervals(spark: SparkSession, source_dir: str, config: RunConfig | None = None) -> DataFrame:
    """Pending interval of each released case."""
    run = _run(spark, source_dir, config)
    return C.case_intervals(run.released_cases, run.config)


def refine_category(spark: SparkSession, source_dir: str, config: RunConfig | None = None) -> DataFrame:
    """Refined category of every assembled case."""
    return _run(spark, source_dir, config).assembled_cases.select(
        "case_id", C.refined_category(F.col("top_category"), F.col("is_vfo")).alias("category")
    )


def bail_bands(spark: SparkSession, source_dir: str, config: RunConfig | None = None) -> DataFrame:
    """Bail band of each released case."""
    cases = _run(spark, source_dir, config).released_cases
    return cases.select("case_id", "bail_amount", C.bail_band(F.col("bail_amount")).alias("bail_band"))


def other_case_convictions(spark: SparkSession, source_dir: str, config: RunConfig | None = None) -> DataFrame:
    """Convictions of released persons on a case other than their released case."""
    return _run(spark, source_dir, config).other_case_convictions()


def conviction_history(spark: SparkSession, source_dir: str, config: RunConfig | None = None) -> DataFrame:
    """Other-case conviction counts of released persons with at least one."""
    return _run(spark, source_dir, config).conviction_history.select("person_id", *R.HISTORY_COLUMNS)


# -- arrests during cases ----------------------------------------------------


def arrest_case_pairs(spark: SparkSession, source_dir: str, config: RunConfig | None = None) -> DataFrame:
    """Violent arrests paired with the released cases pending on the offense date."""
    return _run(spark, source_dir, config).pairs.select("arrest_id", "case_id", "strict")


def _per_arrest(
    spark: SparkSession, source_dir: str, cols: list[str], config: RunConfig | None = None
) -> DataFrame:
    """Per-arrest facts as stored in violent_arrests (one value per arrest)."""
    return _tables(spark, source_dir, config).violent_arrests.select("arrest_id", *cols).distinct()


def flag_at_liberty(spark: SparkSession, source_dir: str, config: RunConfig | None = None) -> DataFrame:
    """At-liberty and out-on-bail flags of each violent arrest."""
    return _per_arrest(spark, source_dir, ["at_liberty", "out_on_bail"], config)


def open_cases(spark: SparkSession, source_dir: str, config: RunConfig | None = None) -> DataFrame:
    """Released cases pending on each violent arrest's offense date."""
    return _per_arrest(spark, source_dir, ["open_cases"], config)


def _pending(spark: SparkSession, source_dir: str, config: RunConfig | None = None) -> DataFrame:
    """The most serious pending case per arrest, as stored in violent_arrests."""
    return (
        _tables(spark, source_dir, config)
        .violent_arrests.filter(F.col("pending_case_id").isNotNull())
        .select("arrest_id", "pending_case_id", "pending_category", "pending_charge", "pending_text")
        .distinct()
    )


def most_serious_pending(spark: SparkSession, source_dir: str, config: RunConfig | None = None) -> DataFrame:
    """The most serious pending case of at-liberty arrests with a violent top charge."""
    return _pending(spark, source_dir, config)


def next_pending_charge(spark: SparkSession, source_dir: str, config: RunConfig | None = None) -> DataFrame:
    """The next pending case's top charge, by seriousness, for each pair."""
    return L.next_pending_charge(_run(spark, source_dir, config).pairs)


def charge_labels(spark: SparkSession, source_dir: str, config: RunConfig | None = None) -> DataFrame:
    """Printed label of each arrest's most serious pending charge."""
    return P.charge_labels(_pending(spark, source_dir, config))


def _per_case(
    spark: SparkSession, source_dir: str, cols: list[str], config: RunConfig | None = None
) -> DataFrame:
    """Per-case facts as stored in liberty_cases (one value per case)."""
    return _tables(spark, source_dir, config).liberty_cases.select("case_id", *cols).distinct()


def arrests_per_case(spark: SparkSession, source_dir: str, config: RunConfig | None = None) -> DataFrame:
    """Violent arrests during each released case, citywide and in the focus borough."""
    return _per_case(spark, source_dir, ["violent_arrests", "focus_arrests"], config)


def charge_list(spark: SparkSession, source_dir: str, config: RunConfig | None = None) -> DataFrame:
    """Distinct violent codes of arrests during each released case."""
    return _per_case(spark, source_dir, ["charge_list"], config)


def burglary_flag(spark: SparkSession, source_dir: str, config: RunConfig | None = None) -> DataFrame:
    """Released cases whose charge list holds a burglary 2nd code."""
    return _per_case(spark, source_dir, ["has_burglary"], config)


# -- published tables --------------------------------------------------------


def _store(spark: SparkSession, source_dir: str, name: str, config: RunConfig | None = None) -> DataFrame:
    return _run(spark, source_dir, config).store(name, table_root(spark, source_dir))


def violent_arrests(spark: SparkSession, source_dir: str, config: RunConfig | None = None) -> DataFrame:
    """Build and store the violent_arrests table; returns its published columns."""
    return _store(spark, source_dir, "violent_arrests", config).select(*VIOLENT_ARRESTS_COLUMNS)


def liberty_cases(spark: SparkSession, source_dir: str, config: RunConfig | None = None) -> DataFrame:
    """Build and store the liberty_cases table; returns its published columns."""
    return _store(spark, source_dir, "liberty_cases", config).select(*LIBERTY_CASES_COLUMNS)


def repeat_detail(spark: SparkSession, source_dir: str, config: RunConfig | None = None) -> DataFrame:
    """Build and store the repeat_detail table."""
    return _store(spark, source_dir, "repeat_detail", config)


# -- the repeat cohort -------------------------------------------------------


def repeat_cohort_arrests(spark: SparkSession, source_dir: str, config: RunConfig | None = None) -> DataFrame:
    """Violent arrests of persons arrested four times in the focus borough during one case."""
    run = _tables(spark, source_dir, config)
    cohort = R.cohort_persons(run.liberty_cases, run.config)
    return R.repeat_cohort_arrests(run.violent_arrests, cohort, run.config).select(*VIOLENT_ARRESTS_COLUMNS)


def _cohort(spark: SparkSession, source_dir: str, config: RunConfig | None = None) -> tuple[Analysis, DataFrame]:
    """The run over ``source_dir`` and its repeat cohort, taken from the
    stored liberty_cases table (built first when it is not current)."""
    run = _run(spark, source_dir, config)
    tables = run.tables(table_root(spark, source_dir))
    return run, R.cohort_persons(tables.liberty_cases, run.config)


def attach_alerts(spark: SparkSession, source_dir: str, config: RunConfig | None = None) -> DataFrame:
    """Alert labels of each repeat-cohort person."""
    run, cohort = _cohort(spark, source_dir, config)
    return R.attach_alerts(cohort, run.sources.alert_links, run.sources.alert_levels, run.config)


def gun_cases(spark: SparkSession, source_dir: str, config: RunConfig | None = None) -> DataFrame:
    """Gun cases since the start date of each repeat-cohort person."""
    run, cohort = _cohort(spark, source_dir, config)
    return R.gun_cases(cohort, run.sources.case_summary, run.sources.charge_catalog, run.config)


# -- reports -----------------------------------------------------------------


def yearly_arrests(spark: SparkSession, source_dir: str, config: RunConfig | None = None) -> DataFrame:
    """Violent top-charge arrests and persons per offense year."""
    return P.yearly_arrests(_tables(spark, source_dir, config).violent_arrests)


def yearly_at_liberty(spark: SparkSession, source_dir: str, config: RunConfig | None = None) -> DataFrame:
    """At-liberty arrests, persons and cases per offense year."""
    run = _tables(spark, source_dir, config)
    return P.yearly_at_liberty(run.violent_arrests, run.liberty_cases, run.config)


def citywide_summary(spark: SparkSession, source_dir: str, config: RunConfig | None = None) -> DataFrame:
    """The yearly at-liberty summary with shares and a total row."""
    run = _tables(spark, source_dir, config)
    return P.citywide_summary(run.violent_arrests, run.liberty_cases, run.config)


def citywide_summary_zero_filled(spark: SparkSession, source_dir: str, config: RunConfig | None = None) -> DataFrame:
    """The yearly summary keeping years without at-liberty arrests."""
    run = _tables(spark, source_dir, config)
    return P.citywide_summary_zero_filled(run.violent_arrests, run.liberty_cases, run.config)


def borough_summary(spark: SparkSession, source_dir: str, config: RunConfig | None = None) -> DataFrame:
    """The yearly summary of the focus borough."""
    run = _tables(spark, source_dir, config)
    return P.borough_summary(run.violent_arrests, run.liberty_cases, run.config)


def borough_summaries_all(spark: SparkSession, source_dir: str, config: RunConfig | None = None) -> DataFrame:
    """The yearly summary of every borough."""
    run = _tables(spark, source_dir, config)
    return P.borough_summaries_all(run.violent_arrests, run.liberty_cases, run.config)


def audit_missing_pending(spark: SparkSession, source_dir: str, config: RunConfig | None = None) -> DataFrame:
    """At-liberty violent charges without a pending category."""
    return P.audit_missing_pending(_tables(spark, source_dir, config).violent_arrests)


def profile_at_liberty(spark: SparkSession, source_dir: str, config: RunConfig | None = None) -> DataFrame:
    """Column profile of at-liberty violent top-charge arrests."""
    return P.profile_at_liberty(_tables(spark, source_dir, config).violent_arrests)


def case_dump_sorted(spark: SparkSession, source_dir: str, config: RunConfig | None = None) -> DataFrame:
    """Released cases, most violent arrests first."""
    return P.case_dump_sorted(_tables(spark, source_dir, config).liberty_cases)


def release_status_mix(spark: SparkSession, source_dir: str, config: RunConfig | None = None) -> DataFrame:
    """Released cases by release status per arraignment year."""
    run = _tables(spark, source_dir, config)
    return P.release_status_mix(run.liberty_cases, run.config)


def pending_category_mix(spark: SparkSession, source_dir: str, config: RunConfig | None = None) -> DataFrame:
    """At-liberty arrests by pending category per offense year."""
    run = _tables(spark, source_dir, config)
    return P.pending_category_mix(run.violent_arrests, run.config)


def top_pending_charges(spark: SparkSession, source_dir: str, config: RunConfig | None = None) -> DataFrame:
    """The five most frequent pending charges per year, ties kept."""
    run = _tables(spark, source_dir, config)
    return P.top_pending_charges(run.violent_arrests, run.config)


def top_pending_charges_text_order(spark: SparkSession, source_dir: str, config: RunConfig | None = None) -> DataFrame:
    """Top pending charges cut on the share's text, as the original report did."""
    run = _tables(spark, source_dir, config)
    return P.top_pending_charges(run.violent_arrests, run.config, by_pct_text=True)


def arrests_per_person(spark: SparkSession, source_dir: str, config: RunConfig | None = None) -> DataFrame:
    """Persons per number of focus-borough arrests on one released case."""
    return P.arrests_per_person(_tables(spark, source_dir, config).liberty_cases)


def arrest_distribution(spark: SparkSession, source_dir: str, config: RunConfig | None = None) -> DataFrame:
    """The same distribution as an unrounded percentage, NULL persons not counted."""
    return P.arrest_distribution(_tables(spark, source_dir, config).liberty_cases)


def top_repeat_charges(spark: SparkSession, source_dir: str, config: RunConfig | None = None) -> DataFrame:
    """The five most frequent own top charges of the repeat cohort per year."""
    run = _tables(spark, source_dir, config)
    return P.top_repeat_charges(run.violent_arrests, run.liberty_cases, run.config)


def alert_counts(spark: SparkSession, source_dir: str, config: RunConfig | None = None) -> DataFrame:
    """Repeat-cohort persons per alert label."""
    return P.alert_counts(_tables(spark, source_dir, config).repeat_detail)


def average_convictions(spark: SparkSession, source_dir: str, config: RunConfig | None = None) -> DataFrame:
    """Mean conviction counts of the repeat cohort."""
    return P.average_convictions(_tables(spark, source_dir, config).repeat_detail)


def gun_case_distribution(spark: SparkSession, source_dir: str, config: RunConfig | None = None) -> DataFrame:
    """Repeat-cohort persons per number of gun cases."""
    return P.gun_case_distribution(_tables(spark, source_dir, config).repeat_detail)


def released_case_outcomes(spark: SparkSession, source_dir: str, config: RunConfig | None = None) -> DataFrame:
    """Share of released cases with a violent arrest during the case, per year and status."""
    run = _tables(spark, source_dir, config)
    return P.released_case_outcomes(run.liberty_cases, run.config)


def days_to_rearrest(spark: SparkSession, source_dir: str, config: RunConfig | None = None) -> DataFrame:
    """Days from arraignment to the at-liberty violent arrest, per year and status."""
    run = _tables(spark, source_dir, config)
    return P.days_to_rearrest(run.violent_arrests, run.liberty_cases, run.config)


def rearrest_by_bail_band(spark: SparkSession, source_dir: str, config: RunConfig | None = None) -> DataFrame:
    """Share of released cases with a violent arrest during the case, per year and bail band."""
    run = _tables(spark, source_dir, config)
    return P.rearrest_by_bail_band(run.liberty_cases, run.config)


def rearrest_by_category(spark: SparkSession, source_dir: str, config: RunConfig | None = None) -> DataFrame:
    """Share of released cases with a violent arrest during the case, per year and case category."""
    run = _tables(spark, source_dir, config)
    return P.rearrest_by_category(run.liberty_cases, run.config)


def rearrest_by_charge_group(spark: SparkSession, source_dir: str, config: RunConfig | None = None) -> DataFrame:
    """Released cases and violent arrests during them, per major charge group and case type."""
    run = _tables(spark, source_dir, config)
    return O.rearrest_by_charge_group(
        O.pending_cases(run.liberty_cases, run.config),
        run.violent_arrests,
        read_source(spark, "case_summary", source_dir),
        read_source(spark, "charge_catalog", source_dir),
    )


def rearrest_curve(spark: SparkSession, source_dir: str, config: RunConfig | None = None) -> DataFrame:
    """Estimated share of released cases with a violent arrest within each number of days."""
    run = _tables(spark, source_dir, config)
    return O.rearrest_curve(O.pending_cases(run.liberty_cases, run.config))


def adjusted_rearrest_rates(spark: SparkSession, source_dir: str, config: RunConfig | None = None) -> DataFrame:
    """Rates of a first violent arrest between release statuses, category and year held equal."""
    run = _tables(spark, source_dir, config)
    return O.adjusted_rearrest_rates(O.pending_cases(run.liberty_cases, run.config))


def monthly_liberty_rate(spark: SparkSession, source_dir: str, config: RunConfig | None = None) -> DataFrame:
    """Violent arrests per day at liberty on a pending case, per month."""
    run = _tables(spark, source_dir, config)
    return O.monthly_liberty_rate(O.pending_cases(run.liberty_cases, run.config), run.violent_arrests, run.config)


def persons_in_last_year(spark: SparkSession, source_dir: str, config: RunConfig | None = None) -> DataFrame:
    """Per day, persons with one or several violent arrests in the year up to it."""
    run = _tables(spark, source_dir, config)
    return T.persons_in_last_year(run.violent_arrests, run.config)


def summary_with_ranges(spark: SparkSession, source_dir: str, config: RunConfig | None = None) -> DataFrame:
    """Yearly at-liberty shares of arrests and persons, with their uncertainty."""
    run = _tables(spark, source_dir, config)
    return T.summary_with_ranges(run.violent_arrests, run.config)


def arrested_together(spark: SparkSession, source_dir: str, config: RunConfig | None = None) -> DataFrame:
    """Groups of persons arrested together, and how many of them had a case pending."""
    run = _run(spark, source_dir, config)
    return N.arrested_together(run.eligible, run.case_spans)


def charge_sequences(spark: SparkSession, source_dir: str, config: RunConfig | None = None) -> DataFrame:
    """Orders in which violent charges frequently follow each other across a person's arrests."""
    return N.charge_sequences(_tables(spark, source_dir, config).violent_arrests)


def shareable_cases(spark: SparkSession, source_dir: str, config: RunConfig | None = None) -> DataFrame:
    """Released cases and their re-arrests in groups of at least ten persons, with ranges of values."""
    return S.shareable_cases(_tables(spark, source_dir, config).liberty_cases)


def borough_flow(spark: SparkSession, source_dir: str, config: RunConfig | None = None) -> DataFrame:
    """At-liberty arrests by the boroughs of the pending case and of the new arrest."""
    return O.borough_flow(
        _tables(spark, source_dir, config).violent_arrests, read_source(spark, "case_arrests", source_dir)
    )


# -- audits ------------------------------------------------------------------


def arrest_funnel(spark: SparkSession, source_dir: str, config: RunConfig | None = None) -> DataFrame:
    """Arrests left after each selection rule."""
    run = _run(spark, source_dir, config)
    tables = _tables(spark, source_dir, config)
    return Q.arrest_funnel(
        run.sources.arrest_feed, run.sources.arrest_current, run.violent_rows, tables.violent_arrests, run.config
    )


def unmatched_charge_codes(spark: SparkSession, source_dir: str, config: RunConfig | None = None) -> DataFrame:
    """Felony codes of the feed that no catalog variant matches."""
    run = _run(spark, source_dir, config)
    return Q.unmatched_charge_codes(
        run.feed_keys, run.charge_slots(), run.sources.charge_catalog, run.sources.charge_modifiers
    )


def unusable_records(spark: SparkSession, source_dir: str, config: RunConfig | None = None) -> DataFrame:
    """Source records that the joins and date rules lose, with their problem."""
    run = _run(spark, source_dir, config)
    return Q.unusable_records(run.sources, C.case_intervals(run.released_cases, run.config))


# -- publishing --------------------------------------------------------------


# Reports that list rows rather than aggregate them; they grow with the data
# and are written by all their partitions.
ROW_LISTINGS = frozenset({"audit_missing_pending"})


def report_tables(tables: Tables) -> dict[str, DataFrame]:
    """Every report table of a run, keyed by name."""
    va, lc, rd, cfg = tables.violent_arrests, tables.liberty_cases, tables.repeat_detail, tables.config
    return {
        "citywide_summary": P.citywide_summary(va, lc, cfg),
        "borough_summary": P.borough_summary(va, lc, cfg),
        "borough_summaries_all": P.borough_summaries_all(va, lc, cfg),
        "release_status_mix": P.release_status_mix(lc, cfg),
        "pending_category_mix": P.pending_category_mix(va, cfg),
        "top_pending_charges": P.top_pending_charges(va, cfg),
        "arrests_per_person": P.arrests_per_person(lc),
        "top_repeat_charges": P.top_repeat_charges(va, lc, cfg),
        "alert_counts": P.alert_counts(rd),
        "average_convictions": P.average_convictions(rd),
        "gun_case_distribution": P.gun_case_distribution(rd),
        "arrest_distribution": P.arrest_distribution(lc),
        "audit_missing_pending": P.audit_missing_pending(va),
        "profile_at_liberty": P.profile_at_liberty(va),
        "released_case_outcomes": P.released_case_outcomes(lc, cfg),
        "days_to_rearrest": P.days_to_rearrest(va, lc, cfg),
        "rearrest_by_bail_band": P.rearrest_by_bail_band(lc, cfg),
        "rearrest_by_category": P.rearrest_by_category(lc, cfg),
    }


def publish_reports(
    tables: Tables, output_dir: str, fmt: str = "parquet", parallel_jobs: int = 8
) -> DataFrame:
    """Write every report table under ``output_dir/<name>`` in ``fmt``,
    replacing older output, and return a manifest of what was written.

    The reports are independent small jobs over the stored tables, so up to
    ``parallel_jobs`` of them are submitted at once and share the cluster;
    the manifest lists them in a fixed order.
    """
    spark = tables.violent_arrests.sparkSession

    def publish(item: tuple[str, DataFrame]) -> tuple[str, str, str, int]:
        name, df = item
        path = write_report(
            df, f"{output_dir.rstrip('/')}/{name}", fmt, single_file=name not in ROW_LISTINGS
        )
        written = spark.read.format(fmt).option("header", "true").load(path) if fmt == "csv" else (
            spark.read.parquet(path)
        )
        return name, path, fmt, written.count()

    reports = list(report_tables(tables).items())
    with ThreadPoolExecutor(max_workers=max(1, min(parallel_jobs, len(reports)))) as pool:
        rows = list(pool.map(publish, reports))
    return spark.createDataFrame(rows, "report string, path string, format string, rows long")


def export_report_files(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    fmt: str = "parquet",
    config: RunConfig | None = None,
) -> DataFrame:
    """Publish every report table as files, from the stored tables when they
    are current, else after building them."""
    root = table_root(spark, source_dir)
    return publish_reports(_tables(spark, source_dir, config), output_dir or f"{root}/reports", fmt)


def report_run(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    fmt: str = "parquet",
    config: RunConfig | None = None,
) -> DataFrame:
    """The whole analysis in one run: build and store the three tables
    (always, replacing earlier ones), then compute every report from the
    stored tables and publish it."""
    run = Analysis(Sources.load(spark, source_dir), config)
    root = table_root(spark, source_dir)
    tables = run.materialize(root)
    return publish_reports(tables, output_dir or f"{root}/reports", fmt)
