"""From the raw arrest feed to deduplicated violent charges.

The feed delivers every version of an arrest record as a wide row with five
charge slots. These steps keep the version each arrest's current record
names, keep eligible felony arrests, turn slots into charge rows, find the
charges that match a violent catalog variant, and remove arrests booked
twice for one event.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pretrial_analytics.config import RunConfig
from pretrial_analytics.functions import (
    clean_code,
    clean_upper,
    feed_statute_key,
    modifier_flag,
    parse_iso_date,
    parse_timestamp,
    squish,
    strip,
)

SLOTS = ("t", "2", "3", "4", "5")
MODIFIER_LETTERS = {"is_smo": "X", "is_hate": "H", "is_terror": "T"}
FLAG_KEYS = ["is_attempt", "is_smo", "is_hate", "is_terror"]
DUPLICATE_KEYS = ["person_id", "offense_ts", "arrest_ts", "borough", "officer_id"]


def current_versions(feed: DataFrame, current: DataFrame) -> DataFrame:
    """Feed rows whose file is the one an arrest's current record names.

    The file name is the only key. Repeated copies of a file give one row,
    and ``top_class`` (trimmed, upper case) comes from the current record;
    should several current records name one file, the lowest class is kept.
    The feed is shuffled once, on the file name: copies are removed within
    those partitions and the join reuses them, so the feed never crosses
    the network twice.

    A file name identifies one version, and rows sharing it are copies of
    each other, so copies are removed on the file name alone. The
    de-duplication key is then one column, and the scan reads only the
    columns the caller keeps.
    """
    named = (
        current.select(
            F.col("last_source_file").alias("source_file"),
            clean_upper(F.col("top_class")).alias("top_class"),
        )
        .groupBy("source_file")
        .agg(F.min("top_class").alias("top_class"))
    )
    versions = feed.repartition("source_file").dropDuplicates(["source_file"])
    return versions.join(named, on="source_file", how="inner")


def current_feed_rows(feed: DataFrame, current: DataFrame) -> DataFrame:
    """The current version of each arrest, with cleaned person id and borough."""
    return current_versions(feed, current).select(
        "source_file",
        "arrest_id",
        squish(F.col("person_id")).alias("person_id"),
        clean_upper(F.col("borough")).alias("borough"),
        "seal_code",
        "top_class",
    )


def with_event_times(df: DataFrame) -> DataFrame:
    """Adds parsed offense and arrest dates, years and timestamps.

    Dates must read ``yyyy-MM-dd`` and times ``HH:mm:ss``; anything else,
    including impossible dates, becomes NULL instead of failing the run.
    """
    return df.withColumns(
        {
            "offense_date": parse_iso_date(F.col("offense_date_text")),
            "arrest_date": parse_iso_date(F.col("arrest_date_text")),
            "offense_ts": parse_timestamp(F.col("offense_date_text"), F.col("offense_time")),
            "arrest_ts": parse_timestamp(F.col("arrest_date_text"), F.col("arrest_time")),
        }
    ).withColumns(
        {
            "offense_year": F.year("offense_date"),
            "arrest_year": F.year("arrest_date"),
        }
    )


def event_times(feed: DataFrame, current: DataFrame) -> DataFrame:
    """Parsed dates and timestamps of every current version."""
    versions = current_versions(feed, current).withColumnsRenamed(
        {"offense_date": "offense_date_text", "arrest_date": "arrest_date_text"}
    )
    return with_event_times(versions).select(
        "source_file",
        "offense_date",
        "offense_year",
        "offense_ts",
        "arrest_date",
        "arrest_year",
        "arrest_ts",
    )


def eligible_versions(feed: DataFrame, current: DataFrame, config: RunConfig) -> DataFrame:
    """Current versions of felony arrests with an offense since ``start`` and
    no sealing code, with parsed times and cleaned ids; slot columns are kept.

    The date and seal tests run on the feed before the shuffle, so only
    eligible rows cross the network. Dates that parse sort like their texts, so the
    start date is also compared as text, a test that Parquet files can skip rows by.
    """
    offense_date = parse_iso_date(F.col("offense_date"))
    seal = strip(F.col("seal_code"))
    feed_ok = feed.filter(
        (F.col("offense_date") >= F.lit(config.start.isoformat()))
        & (offense_date >= F.lit(config.start))
        & ~F.coalesce(seal.isin(*config.sealed_codes), F.lit(False))
    )
    versions = current_versions(feed_ok, current).filter(F.col("top_class") == F.lit("F"))
    versions = versions.withColumnsRenamed(
        {"offense_date": "offense_date_text", "arrest_date": "arrest_date_text"}
    )
    return with_event_times(versions).withColumns(
        {
            "person_id": squish(F.col("person_id")),
            "officer_id": squish(F.col("officer_id")),
            "borough": clean_upper(F.col("borough")),
        }
    )


ELIGIBLE_COLUMNS = [
    "arrest_id",
    "person_id",
    "officer_id",
    "borough",
    "offense_date",
    "offense_ts",
    "arrest_date",
    "arrest_ts",
    "offense_year",
]

# Charge slot columns, read by ``charge_slots``.
SLOT_COLUMNS = [f"{part}_{s}" for s in SLOTS for part in ("code", "class", "attempt")]


def charge_slots(eligible: DataFrame, null_attempt_as_zero: bool = False) -> DataFrame:
    """One row per filled charge slot of each eligible arrest.

    Slot ``t`` is charge order 1 and slots 2 to 5 follow. A slot whose code,
    class or attempt flag is missing gives no row (an empty code counts as
    missing); with ``null_attempt_as_zero`` a missing attempt flag reads as 0
    instead. The unpivot is a single ``inline`` over an array of structs, a
    narrow step with no shuffle.
    """
    slots = []
    for order, s in enumerate(SLOTS, start=1):
        attempt = F.col(f"attempt_{s}")
        if null_attempt_as_zero:
            attempt = F.coalesce(attempt, F.lit(0))
        slots.append(
            F.struct(
                F.lit(order).alias("charge_order"),
                clean_code(F.col(f"code_{s}")).alias("charge_code"),
                clean_upper(F.col(f"class_{s}")).alias("charge_class"),
                attempt.cast("int").alias("is_attempt"),
            )
        )
    return eligible.select("arrest_id", F.inline(F.array(*slots))).filter(
        F.col("charge_code").isNotNull()
        & F.col("charge_class").isNotNull()
        & F.col("is_attempt").isNotNull()
    )


def with_modifier_flags(slots: DataFrame) -> DataFrame:
    """Adds sexual-motivation, hate and terror flags from the code's last letter."""
    return slots.withColumns(
        {name: modifier_flag(F.col("charge_code"), letter) for name, letter in MODIFIER_LETTERS.items()}
    )


def felony_penal_codes(flagged_slots: DataFrame) -> DataFrame:
    """Distinct penal-law felony codes with their modifier flags.

    String work later runs on these few distinct codes, not on every charge.
    """
    return (
        flagged_slots.filter(
            F.col("charge_code").startswith("PL") & (F.col("charge_class") == F.lit("F"))
        )
        .select("charge_code", *FLAG_KEYS)
        .distinct()
    )


def feed_statute_keys(codes: DataFrame) -> DataFrame:
    """Adds the statute key to distinct felony feed codes."""
    return codes.withColumn("statute_key", feed_statute_key(F.col("charge_code")))


def match_charges(feed_keys: DataFrame, violent: DataFrame) -> DataFrame:
    """Feed codes matched to violent catalog variants on statute key and the
    four modifier flags; one row per distinct pair of code and violence flags.

    ``violent`` is a subset of the fixed-size catalog.
    """
    return (
        feed_keys.join(violent.drop("mod_id"), on=["statute_key", *FLAG_KEYS], how="inner")
        .select("charge_code", *FLAG_KEYS, "is_vfo", "is_office_violent")
        .distinct()
    )


def violent_charge_rows(flagged_slots: DataFrame, matches: DataFrame) -> DataFrame:
    """Charges that match a violent variant, with both violence flags.

    The match is on code, attempt, sexual-motivation and terror flags only;
    neither the hate flag nor the slot's class is compared, so a non-felony
    slot with a matching code is kept. The rows are shuffled once, by ``arrest_id``, and the
    de-duplication reuses that partitioning.
    """
    joined = flagged_slots.join(
        matches.drop("is_hate"), on=["charge_code", "is_attempt", "is_smo", "is_terror"], how="inner"
    )
    return (
        joined.select(
            "arrest_id", "charge_order", "charge_code", "is_attempt", "is_vfo", "is_office_violent"
        )
        .repartition("arrest_id")
        .distinct()
    )


def duplicate_arrest_groups(eligible: DataFrame, violent_rows: DataFrame) -> DataFrame:
    """Events booked under several arrest ids.

    Arrests with a violent charge are grouped by person, offense time, arrest
    time, borough and officer; an arrest with a NULL in any of them is in no
    group. Groups with more than one arrest id are returned with the lowest
    id as ``keep_id``. The grouping aggregates map-side first, so one very
    large group costs no more than a small one.
    """
    arrests = (
        eligible.select("arrest_id", *DUPLICATE_KEYS)
        .join(violent_rows.select("arrest_id"), on="arrest_id", how="left_semi")
        .dropna(subset=DUPLICATE_KEYS)
    )
    return (
        arrests.groupBy(*DUPLICATE_KEYS)
        .agg(
            F.min("arrest_id").alias("keep_id"),
            F.count_distinct("arrest_id").cast("long").alias("arrest_ids"),
        )
        .filter(F.col("arrest_ids") > 1)
    )


def drop_duplicate_arrests(
    eligible: DataFrame, violent_rows: DataFrame, groups: DataFrame
) -> DataFrame:
    """Violent charge rows less every row of an arrest that lost its group.

    A kept arrest keeps only its own charges; the removed twin's charges are
    dropped with it. Applying the step again changes nothing.
    """
    losers = (
        eligible.select("arrest_id", *DUPLICATE_KEYS)
        .dropna(subset=DUPLICATE_KEYS)
        .join(groups.select(*DUPLICATE_KEYS, "keep_id"), on=DUPLICATE_KEYS, how="inner")
        .filter(F.col("arrest_id") > F.col("keep_id"))
        .select("arrest_id")
    )
    return violent_rows.join(losers, on="arrest_id", how="left_anti")


def charge_descriptions(catalog: DataFrame) -> DataFrame:
    """Description and category per feed-style code (``PL`` + space + code).

    When catalog variants share a code, the one with the lowest ``mod_id``
    supplies both. One row per code: the lookup can never add rows.
    """
    return (
        catalog.select(
            F.replace(F.col("charge_code"), F.lit("PL"), F.lit("PL ")).alias("charge_code"),
            "mod_id",
            F.struct("description", "category").alias("_text"),
        )
        .groupBy("charge_code")
        .agg(F.min_by("_text", "mod_id").alias("_text"))
        .select("charge_code", "_text.description", "_text.category")
    )


def describe_charges(rows: DataFrame, descriptions: DataFrame) -> DataFrame:
    """Attach description and category by code; no match leaves both NULL."""
    return rows.join(descriptions, on="charge_code", how="left")
