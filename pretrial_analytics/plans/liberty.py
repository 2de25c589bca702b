"""Arrests made while a released case was pending, and what they add to
both sides: at-liberty flags and the most serious pending case per arrest,
arrest counts and charge lists per case.

The facts are aggregates over calendar blocks: arrests are first reduced to
one row per person and day, cases to one per person and interval, and neither
side is paired with the other. Only the listings of pairs
(``arrest_case_pairs`` and ``next_pending_charge``) build pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pretrial_analytics.config import RunConfig
from pretrial_analytics.operators import blocks_of_day, blocks_of_span, interval_join

_LAST = 2**31 - 1  # sorts after every real value of an int sort key
_CODE_BITS = 64  # charge codes that one number can hold as a set
_CASE_RANGE = 1 << 16  # case ids that one window of next_pending_charge spans


def pairing_arrests(violent_rows: DataFrame, eligible: DataFrame) -> DataFrame:
    """One row per violent arrest with what the pairing needs: person,
    offense date and time, borough, whether its top charge is violent, and
    its distinct violent codes (at most one per charge slot)."""
    per_arrest = violent_rows.groupBy("arrest_id").agg(
        F.max((F.col("charge_order") == F.lit(1)).cast("int")).alias("has_top"),
        F.array_sort(F.collect_set("charge_code")).alias("codes"),
    )
    attrs = eligible.select("arrest_id", "person_id", "offense_date", "offense_ts", "borough")
    return per_arrest.join(attrs, on="arrest_id", how="inner")


def arrest_case_pairs(arrests: DataFrame, spans: DataFrame, config: RunConfig) -> DataFrame:
    """Every (arrest, released case) of one person with the offense date in
    the case's pending interval, both ends included.

    ``strict`` marks the pairs that count as at liberty: the offense falls
    after the arraignment day and its time is known. The keys that order a
    person's cases ride along for ``next_pending_charge``. A person id
    shared by many rows pairs them all; the time bins of the interval join
    keep such a key from landing in one task, and a bin still holding more
    than ``hot_key_rows`` arrests or cases is split over salted tasks.
    """
    case_side = spans.select(
        "case_id",
        "person_id",
        "start_date",
        "end_date",
        "class_order",
        "score",
        "top_mod_id",
    )
    pairs = interval_join(
        arrests.select("arrest_id", "person_id", "offense_date", "offense_ts"),
        case_side,
        key="person_id",
        point="offense_date",
        start="start_date",
        end="end_date",
        origin=config.start,
        until=config.as_of,
        bin_days=config.bin_days,
        hot_rows=config.hot_key_rows,
    )
    strict = (F.col("offense_date") > F.col("start_date")) & F.col("offense_ts").isNotNull()
    return pairs.withColumn("strict", strict.cast("int"))


def _category_rank(category: Column, order: tuple[str, ...]) -> Column:
    rank = F.lit(len(order) + 1)
    for i, name in reversed(list(enumerate(order, start=1))):
        rank = F.when(category == F.lit(name), F.lit(i)).otherwise(rank)
    return rank


def seriousness_key(config: RunConfig) -> Column:
    """Sort key of a pending case, most serious first: refined category in
    ``category_order`` (others last), class order descending, score
    ascending (NULLs last in both), then case id."""
    return F.struct(
        _category_rank(F.col("category"), config.category_order).alias("k_category"),
        F.coalesce(-F.col("class_order"), F.lit(_LAST)).alias("k_class"),
        F.coalesce(F.col("score"), F.lit(_LAST)).alias("k_score"),
        F.col("case_id").alias("k_case"),
    )


def _closed(spans: DataFrame) -> DataFrame:
    """Spans of a known person that hold at least one day."""
    return spans.filter(F.col("person_id").isNotNull() & (F.col("start_date") <= F.col("end_date")))


def _pending_by_day(days: DataFrame, spans: DataFrame, config: RunConfig) -> DataFrame:
    """Per person and day of ``days``: the released cases pending, whether one
    carries bail, and the most serious one.

    Bail counts when the amount exceeds 1 or the status is exactly Bail. The
    arraignment day counts for the most serious case alone, so it enters as a
    block of its own with no case to count.
    """
    bail = (F.col("bail_amount") > F.lit(1)) | (F.col("release_status") == F.lit("Bail"))
    best = F.struct(seriousness_key(config).alias("key"), "case_id", "category", "top_mod_id")
    closed = _closed(spans)
    by_span = (
        closed.groupBy("person_id", "start_date", "end_date")
        .agg(
            F.count(F.lit(1)).alias("cases"),
            F.coalesce(F.max(bail.cast("int")), F.lit(0)).alias("bail"),
            F.min(best).alias("best"),
        )
        .join(days.select("person_id").distinct(), on="person_id", how="left_semi")
    )
    first_day = by_span.select(
        "person_id",
        F.element_at(blocks_of_day(F.col("start_date")), 1).alias("block"),
        F.lit(0).cast("long").alias("cases"),
        F.lit(0).alias("bail"),
        "best",
    )
    later_days = by_span.select(
        "person_id",
        F.explode(blocks_of_span(F.date_add("start_date", 1), F.col("end_date"))).alias("block"),
        "cases",
        "bail",
        "best",
    )
    combined = [F.sum("cases").alias("cases"), F.max("bail").alias("bail"), F.min("best").alias("best")]
    per_block = first_day.unionByName(later_days).groupBy("person_id", "block").agg(*combined)
    return (
        days.join(closed.select("person_id").distinct(), on="person_id", how="left_semi")
        .withColumn("block", F.explode(blocks_of_day(F.col("offense_date"))))
        .join(per_block.hint("merge"), on=["person_id", "block"], how="inner")
        .groupBy("person_id", "offense_date")
        .agg(*combined)
    )


def arrest_facts(arrests: DataFrame, spans: DataFrame, catalog: DataFrame, config: RunConfig) -> DataFrame:
    """Every violent arrest with its person, date and borough, its at-liberty
    and bail flags, the number of open cases, and, for an at-liberty arrest
    with a violent top charge, the most serious pending case.

    An arrest without a known offense time never counts as at liberty.
    """
    timed = arrests.filter(F.col("offense_ts").isNotNull())
    days = timed.filter(F.col("person_id").isNotNull()).select("person_id", "offense_date").distinct()
    known = F.col("offense_ts").isNotNull()
    facts = arrests.join(_pending_by_day(days, spans, config), on=["person_id", "offense_date"], how="left").select(
        "arrest_id",
        "person_id",
        "offense_date",
        "borough",
        F.when(known, F.col("cases")).otherwise(F.lit(0)).alias("cases"),
        F.when(known, F.col("bail")).otherwise(F.lit(0)).alias("bail"),
        F.when(known & (F.col("cases") > 0) & (F.col("has_top") == 1), F.col("best")).alias("best"),
    )
    charges = catalog.select(
        F.col("mod_id").alias("top_mod_id"),
        F.col("charge_clean").alias("pending_charge"),
        F.col("description").alias("pending_text"),
    )
    open_cases = F.coalesce(F.col("cases"), F.lit(0)).cast("long")
    return (
        facts.withColumn("top_mod_id", F.col("best.top_mod_id"))
        .join(charges, on="top_mod_id", how="left")
        .select(
            "arrest_id",
            "person_id",
            "offense_date",
            "borough",
            (open_cases > 0).cast("int").alias("at_liberty"),
            F.coalesce(F.col("bail"), F.lit(0)).alias("out_on_bail"),
            open_cases.alias("open_cases"),
            F.col("best.category").alias("pending_category"),
            "pending_charge",
            "pending_text",
            F.col("best.case_id").alias("pending_case_id"),
        )
    )


def next_pending_charge(pairs: DataFrame) -> DataFrame:
    """For each pair, the top charge of the arrest's next pending case when
    cases are ordered by class order descending, score ascending and case id
    (NULLs last); NULL for the last case.

    An arrest's cases are cut into pieces of one class order, one score and a range of
    case ids. The next case is mostly in the same piece; for the last of a piece it is the
    first of the next piece. So the cases of one arrest are never sorted in one task, only
    its pieces are.
    """
    piece = ["arrest_id", "by_class", "by_score", "id_range"]
    cut = pairs.select(
        "arrest_id",
        "case_id",
        "top_mod_id",
        F.coalesce(-F.col("class_order"), F.lit(_LAST)).alias("by_class"),
        F.coalesce(F.col("score"), F.lit(_LAST)).alias("by_score"),
        F.floor(F.col("case_id") / F.lit(_CASE_RANGE)).alias("id_range"),
    )
    firsts = cut.groupBy(*piece).agg(F.min_by("top_mod_id", "case_id").alias("first_mod_id"))
    pieces = Window.partitionBy("arrest_id").orderBy(*piece[1:])
    following = firsts.select(*piece, F.lead("first_mod_id").over(pieces).alias("following_mod_id"))
    within = Window.partitionBy(*piece).orderBy("case_id")
    is_last = F.lead("case_id").over(within).isNull()
    return (
        cut.withColumns({"next_mod_id": F.lead("top_mod_id").over(within), "is_last": is_last})
        .join(following, on=piece, how="inner")
        .select("arrest_id", "case_id", F.when(F.col("is_last"), F.col("following_mod_id")).otherwise(F.col("next_mod_id")).alias("next_mod_id"))
    )


def case_facts(arrests: DataFrame, spans: DataFrame, config: RunConfig, codes: DataFrame | None = None) -> DataFrame:
    """Per released case with violent arrests of its person after the
    arraignment day and until it closes: their number, citywide and in the
    focus borough, the day of the first, and their distinct violent codes, sorted,
    joined by `` / `` and cut to ``charge_list_max_chars``.

    An arrest's first code stands for the arrest in the counts, so arrests and
    codes are reduced to person and day in one aggregate. Sets of codes are kept as
    bits of a number, one row per 64 codes, since a person with many arrests has many
    blocks and cases with nearly all codes. The catalog bounds the number of codes.
    ``codes`` has every ``code`` of the arrests, where they are at hand.
    """
    if codes is None:
        codes = arrests.select(F.explode("codes").alias("code"))
    names = codes.agg(F.array_sort(F.collect_set("code")).alias("names"))
    bits = names.select(F.posexplode("names").alias("number", "code")).select(
        "code",
        F.floor(F.col("number") / F.lit(_CODE_BITS)).cast("int").alias("code_group"),
        F.call_function("shiftleft", F.lit(1).cast("long"), F.col("number") % F.lit(_CODE_BITS)).alias("bit"),
    )
    closed = _closed(spans)
    timed = arrests.filter(F.col("offense_ts").isNotNull() & F.col("person_id").isNotNull())
    arrest = (F.coalesce(F.col("pos"), F.lit(0)) == F.lit(0)).cast("long")
    group = F.coalesce(F.col("code_group"), F.lit(0)).alias("code_group")
    per_day = (
        timed.select("person_id", "offense_date", "borough", F.posexplode_outer("codes").alias("pos", "code"))
        .join(F.broadcast(bits), on="code", how="left")
        .groupBy("person_id", "offense_date", group)
        .agg(
            F.sum(arrest).alias("violent_arrests"),
            F.sum(F.when(F.col("borough") == F.lit(config.focus_borough), arrest).otherwise(F.lit(0))).alias("focus_arrests"),
            F.bit_or(F.coalesce(F.col("bit"), F.lit(0).cast("long"))).alias("bits"),
        )
        .withColumn("first_arrest", F.col("offense_date"))
        .join(closed.select("person_id").distinct(), on="person_id", how="left_semi")
    )
    counts = [
        F.sum("violent_arrests").alias("violent_arrests"),
        F.sum("focus_arrests").alias("focus_arrests"),
        F.min("first_arrest").alias("first_arrest"),
    ]
    per_block = (
        per_day.withColumn("block", F.explode(blocks_of_day(F.col("offense_date"))))
        .groupBy("person_id", "block", "code_group")
        .agg(*counts, F.bit_or("bits").alias("bits"))
    )
    span = ["person_id", "start_date", "end_date"]
    per_span = (
        closed.select(*span).distinct()
        .join(timed.select("person_id").distinct(), on="person_id", how="left_semi")
        .withColumn("block", F.explode(blocks_of_span(F.date_add("start_date", 1), F.col("end_date"))))
        .join(per_block.hint("merge"), on=["person_id", "block"], how="inner")
        .groupBy(*span, "code_group")
        .agg(*counts, F.bit_or("bits").alias("bits"))
        .groupBy(*span)
        .agg(*counts, F.array_sort(F.collect_list(F.struct("code_group", "bits"))).alias("found"))
    )

    def named(found: Column) -> Column:
        of_group = F.slice("names", found["code_group"] * F.lit(_CODE_BITS) + F.lit(1), F.lit(_CODE_BITS))
        return F.filter(of_group, lambda _, place: F.getbit(found["bits"], place) == F.lit(1))

    listed = per_span.withColumn("names", names.scalar()).withColumn("codes", F.flatten(F.transform("found", named)))
    return spans.select("case_id", *span).join(listed, on=span, how="inner").select(
        "case_id",
        "violent_arrests",
        "focus_arrests",
        F.when(F.size("codes") > 0, F.substring(F.array_join("codes", " / "), 1, config.charge_list_max_chars)).alias("charge_list"),
        "first_arrest",
    )


def burglary_flag(charge_list: Column, pattern: str) -> Column:
    """1 when the (cut) charge list contains ``pattern``, else 0."""
    return F.coalesce(charge_list.contains(pattern).cast("int"), F.lit(0))


def rearrest_cases(cases: DataFrame, config: RunConfig) -> DataFrame:
    """Rows of ``liberty_cases`` with violent arrests as one pending interval
    per case, which runs to its latest closing date."""
    return (
        cases.filter(F.col("person_id").isNotNull() & (F.col("violent_arrests") > F.lit(0)))
        .groupBy("case_id", "person_id", "release_status", F.col("arraign_date").alias("start_date"))
        .agg(F.max(F.coalesce(F.col("dispo_date"), F.lit(config.as_of))).alias("end_date"))
    )


def yearly_cases(arrests: DataFrame, cases: DataFrame, by: list[str], config: RunConfig) -> DataFrame:
    """Per offense year (and the columns ``by`` of the arrests): released cases
    with violent arrests in whose pending interval one of ``arrests`` falls,
    both ends included.

    ``arrests`` are at-liberty rows of ``violent_arrests``. Each case interval is
    cut into calendar years, and each part looks for an arrest in its blocks. The
    blocks are many times larger than the tables they come from, so neither side is
    ever broadcast.
    """
    days = arrests.filter(F.col("person_id").isNotNull()).select("person_id", *by, "offense_date").distinct()
    seen = days.select("person_id", *by, F.explode(blocks_of_day(F.col("offense_date"))).alias("block")).distinct()
    span = ["person_id", "start_date", "end_date"]
    spans = _closed(rearrest_cases(cases, config)).groupBy(*span).agg(F.count(F.lit(1)).alias("cases"))
    years = F.explode(F.sequence(F.year("start_date"), F.year("end_date")))
    first = F.greatest(F.col("start_date"), F.make_date("offense_year", F.lit(1), F.lit(1)))
    last = F.least(F.col("end_date"), F.make_date("offense_year", F.lit(12), F.lit(31)))
    hits = (
        spans.withColumn("offense_year", years)
        .withColumn("block", F.explode(blocks_of_span(first, last)))
        .join(seen.hint("merge"), on=["person_id", "block"], how="inner")
        .select(*span, "cases", *by, "offense_year")
        .distinct()
    )
    return hits.groupBy(*by, "offense_year").agg(F.sum("cases").cast("long").alias("cases"))


def days_at_liberty(arrests: DataFrame, cases: DataFrame, config: RunConfig) -> DataFrame:
    """Per offense date, arraignment date and release status: how many pairs of
    an at-liberty arrest and a case pending since an earlier day there are.

    Arrests of a person on one day, and cases of a person with one interval and
    status, meet once with their numbers, so a person's work is bounded by the
    days of the analysis, whatever the number of their arrests and cases.
    """
    per_day = arrests.groupBy("person_id", "offense_date").agg(F.count_distinct("arrest_id").alias("arrests"))
    spans = rearrest_cases(cases, config).groupBy("person_id", "start_date", "end_date", "release_status").agg(
        F.count(F.lit(1)).alias("cases")
    )
    met = interval_join(
        per_day,
        spans,
        key="person_id",
        point="offense_date",
        start="start_date",
        end="end_date",
        origin=config.start,
        until=config.as_of,
        bin_days=config.bin_days,
        hot_rows=config.hot_key_rows,
    )
    return (
        met.filter(F.col("offense_date") > F.col("start_date"))
        .groupBy("offense_date", "start_date", "release_status")
        .agg(F.sum(F.col("arrests") * F.col("cases")).cast("long").alias("pairs"))
    )
