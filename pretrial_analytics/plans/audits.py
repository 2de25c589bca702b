"""Audits of the selection: what each rule removes, and charges that it cannot class."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pretrial_analytics.config import RunConfig
from pretrial_analytics.functions import parse_iso_date, squish, strip
from pretrial_analytics.plans.arrests import FLAG_KEYS, current_versions, with_modifier_flags
from pretrial_analytics.plans.catalog import catalog_statute_keys
from pretrial_analytics.sources import Sources

STEPS = (
    "feed",
    "current",
    "period",
    "felony",
    "unsealed",
    "violent",
    "deduplicated",
    "violent top charge",
    "at liberty",
)


def arrest_funnel(
    feed: DataFrame,
    current: DataFrame,
    violent_rows: DataFrame,
    violent_arrests: DataFrame,
    config: RunConfig,
) -> DataFrame:
    """Arrests left after each selection rule, from the raw feed to the arrests
    made at liberty, and how many the rule removed.

    Each arrest is reduced to the last step that it reaches, so one pass with
    partial maxima counts every step.
    """
    in_period = F.coalesce(parse_iso_date(F.col("offense_date")) >= F.lit(config.start), F.lit(False))
    felony = F.coalesce(F.col("top_class") == "F", F.lit(False))
    sealed = F.coalesce(strip(F.col("seal_code")).isin(*config.sealed_codes), F.lit(False))
    version_step = (
        F.when(~in_period, F.lit(2)).when(~felony, F.lit(3)).when(sealed, F.lit(4)).otherwise(F.lit(5))
    )
    top = F.col("charge_order") == 1
    kept_step = F.when(top & (F.col("at_liberty") == 1), F.lit(9)).when(top, F.lit(8)).otherwise(F.lit(7))
    reached = (
        feed.select("arrest_id", F.lit(1).alias("step"))
        .unionByName(current_versions(feed, current).select("arrest_id", version_step.alias("step")))
        .unionByName(violent_rows.select("arrest_id", F.lit(6).alias("step")))
        .unionByName(violent_arrests.select("arrest_id", kept_step.alias("step")))
        .groupBy("arrest_id")
        .agg(F.max("step").alias("step"))
    )
    counts = reached.groupBy("step").agg(F.count(F.lit(1)).alias("ended"))
    names = F.posexplode(F.array(*[F.lit(name) for name in STEPS])).alias("position", "name")
    steps = feed.sparkSession.range(1).select(names).select((F.col("position") + 1).alias("step"), "name")
    order = Window.orderBy("step")  # nine rows
    later = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    arrests = F.sum(F.coalesce("ended", F.lit(0))).over(later).cast("long")
    return (
        steps.join(counts, on="step", how="left")
        .withColumn("arrests", arrests)
        .select(
            F.col("step").alias("stage"),
            "name",
            "arrests",
            (F.lag("arrests").over(order) - F.col("arrests")).alias("removed"),
        )
    )


def unmatched_charge_codes(
    feed_keys: DataFrame, slots: DataFrame, catalog: DataFrame, modifiers: DataFrame
) -> DataFrame:
    """Felony penal-law codes that no catalog variant matches on statute key and
    modifier flags, with the arrests that carry them.

    ``key_known`` tells codes whose statute the catalog has with other flags from
    codes whose statute it lacks.
    """
    keys = catalog_statute_keys(catalog)
    variants = keys.join(modifiers, on="mod_id", how="inner").select("statute_key", *FLAG_KEYS)
    known = keys.select("statute_key").filter(F.col("statute_key").isNotNull()).distinct().withColumn("key_known", F.lit(1))
    carried = (
        with_modifier_flags(slots.filter(F.col("charge_class") == "F"))
        .groupBy("charge_code", *FLAG_KEYS)
        .agg(F.count_distinct("arrest_id").alias("arrests"))
    )
    return (
        feed_keys.join(variants, on=["statute_key", *FLAG_KEYS], how="left_anti")
        .join(known, on="statute_key", how="left")
        .join(carried, on=["charge_code", *FLAG_KEYS], how="inner")
        .select("charge_code", *FLAG_KEYS, "statute_key", F.coalesce("key_known", F.lit(0)).alias("key_known"), "arrests")
    )


# Copies of a short list's keys, which let the rows that name one key spread over tasks.
_KEY_COPIES = 64


def _keys(table: DataFrame, column: str, kind: str, copies: int = 1) -> DataFrame:
    """The known values of one kind of key, in a form that all kinds share."""
    parts = F.explode(F.sequence(F.lit(0), F.lit(copies - 1)))
    key = F.col(column).cast("string")
    return table.select(F.lit(kind).alias("kind"), key.alias("key")).filter(key.isNotNull()).distinct().select("kind", "key", parts.alias("part"))


def _named(table: DataFrame, source: str, record: str, column: str, kind: str, problem: str, copies: int = 1) -> DataFrame:
    """Records of ``table`` with the key that they name; ``problem`` is theirs if the key is unknown."""
    return table.select(
        F.lit(kind).alias("kind"),
        F.col(column).cast("string").alias("key"),
        F.pmod(F.xxhash64(record), F.lit(copies)).cast("int").alias("part"),
        *_problem(source, record, problem),
    )


def _problem(source: str, record: str, problem: str) -> list:
    return [F.lit(source).alias("source_table"), F.col(record).cast("string").alias("record_id"), F.lit(problem).alias("problem")]


def unusable_records(sources: Sources, intervals: DataFrame) -> DataFrame:
    """Source records that joins and date rules lose without a word, each with its problem.

    References between tables are all checked in one join: every record goes in with the
    kind and value of the key it names, and comes out when no table has that key. Records
    that are faulty by themselves are added by plain filters. A record that is repeated is
    listed once per problem.
    """
    feed, current, cases = sources.arrest_feed, sources.arrest_current, sources.case_summary
    references = [
        _named(feed, "arrest_feed", "source_file", "arrest_id", "arrest", "no current record"),
        _named(current, "arrest_current", "arrest_id", "last_source_file", "file", "version missing"),
        _named(cases, "case_summary", "case_id", "arraignment_id", "arraignment", "no arraignment"),
        _named(cases, "case_summary", "case_id", "top_mod_id", "charge", "no top charge", _KEY_COPIES),
        _named(sources.arraignments, "arraignments", "arraignment_id", "arraignment_id", "arraigned", "no case"),
        _named(sources.dispositions, "dispositions", "case_id", "case_id", "case", "no case"),
        _named(sources.alert_links.select("level_id").distinct(), "alert_links", "level_id", "level_id", "level", "unknown level"),
    ]
    known = [
        _keys(current, "arrest_id", "arrest"),
        _keys(feed, "source_file", "file"),
        _keys(sources.arraignments, "arraignment_id", "arraignment"),
        _keys(sources.charge_catalog, "mod_id", "charge", _KEY_COPIES),
        _keys(cases, "arraignment_id", "arraigned"),
        _keys(cases, "case_id", "case"),
        _keys(sources.alert_levels, "level_id", "level"),
    ]
    found = ["source_table", "record_id", "problem"]
    dangling = _all(references).join(_all(known), on=["kind", "key", "part"], how="left_anti").select(*found)
    undated = feed.filter(parse_iso_date(F.col("offense_date")).isNull()).join(
        current.select(F.col("last_source_file").alias("source_file")), on="source_file", how="left_semi"
    )
    faulty = [
        undated.select(*_problem("arrest_feed", "source_file", "bad offense date")),
        cases.filter(squish(F.col("person_id")).isNull()).select(*_problem("case_summary", "case_id", "no person")),
        intervals.filter("end_date < start_date").select(*_problem("case_summary", "case_id", "ends before start")),
        sources.arraignments.filter("arraign_date is null").select(*_problem("arraignments", "arraignment_id", "no date")),
    ]
    return _all([dangling, *faulty]).distinct()


def _all(frames: list[DataFrame]) -> DataFrame:
    whole = frames[0]
    for frame in frames[1:]:
        whole = whole.unionByName(frame)
    return whole
