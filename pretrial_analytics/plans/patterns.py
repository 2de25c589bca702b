"""What arrests have in common across persons: groups arrested together, and the orders
in which charges follow each other."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pretrial_analytics.operators import blocks_of_day, blocks_of_span, connected_components
from pretrial_analytics.sources.sinks import checkpoint_root

EVENT = ["officer_id", "borough", "arrest_date"]


def arrested_together(eligible: DataFrame, spans: DataFrame) -> DataFrame:
    """Groups of persons whom one officer arrested in one borough on one day, directly or
    through others, with their joint arrests and the persons who had a case pending then.

    Within an event, every person is linked to the one with the smallest id, which connects
    the same persons as all pairs would. ``spans`` has a pending interval per released case.
    """
    arrests = eligible.select("arrest_id", "person_id", *EVENT, "offense_date").dropna(subset=["person_id", *EVENT]).filter("trim(borough) <> ''")
    events = arrests.groupBy(*EVENT).agg(F.min("person_id").alias("first_person"), F.max("person_id").alias("last_person"))
    joint = arrests.join(events.filter("first_person < last_person"), on=EVENT, how="inner")
    groups = connected_components(joint, "person_id", "first_person").select(F.col("node").alias("person_id"), F.col("component").alias("group_id"))

    days = joint.select("person_id", "offense_date").distinct().withColumn("block", F.explode(blocks_of_day(F.col("offense_date"))))
    pending = spans.select("person_id", "start_date", "end_date").distinct().select(
        "person_id", F.explode(blocks_of_span(F.date_add("start_date", 1), F.col("end_date"))).alias("block")
    )
    at_liberty = days.join(pending.distinct(), on=["person_id", "block"], how="left_semi").select("person_id").distinct()

    per_person = joint.groupBy("person_id").agg(F.count_distinct("arrest_id").alias("arrests"))
    return (
        groups.join(per_person, on="person_id")
        .join(at_liberty.withColumn("pending", F.lit(1)), on="person_id", how="left")
        .groupBy("group_id")
        .agg(F.count(F.lit(1)).alias("persons"), F.sum("arrests").alias("arrests"), F.count("pending").alias("pending_persons"))
    )


def charge_sequences(violent_arrests: DataFrame, least_persons: int = 5, least_share: float = 0.0005) -> DataFrame:
    """Orders of two or more top charges that occur for many persons, each on a later day
    than the one before; others may lie between.

    Sequences grow by one charge at a time, from those frequent so far: a person who has a
    sequence has every part of it. Of each person and sequence only the earliest day on
    which it is complete goes on, so the rows of a person are bounded by the frequent
    sequences and the charges, whatever the number of arrests.
    """
    checkpoint_root(violent_arrests.sparkSession)
    arrests = violent_arrests.filter((F.col("charge_order") == 1) & F.col("person_id").isNotNull())
    days = arrests.groupBy("person_id", "charge_code").agg(F.array_sort(F.collect_set("offense_date")).alias("days")).checkpoint()
    everyone = days.select("person_id").distinct().count()
    enough = max(least_persons, least_share * everyone)

    def frequent(found: DataFrame) -> DataFrame:
        counts = found.groupBy("charges").agg(F.count(F.lit(1)).alias("persons"))
        return counts.filter(F.col("persons") >= enough)

    reached = days.select("person_id", F.array("charge_code").alias("charges"), F.element_at("days", 1).alias("day"))
    kept = frequent(reached).checkpoint()
    codes = kept.select(F.element_at("charges", 1).alias("charge_code"))
    days = days.join(codes, on="charge_code", how="left_semi")
    lengths = []
    while kept.count():
        lengths.append(kept)
        longer = reached.join(kept.select("charges"), on="charges", how="left_semi").join(days, on="person_id")
        later = F.filter("days", lambda day: day > F.col("day"))
        longer = longer.select("person_id", F.concat("charges", F.array("charge_code")).alias("charges"), F.array_min(later).alias("day"))
        reached = longer.filter(F.col("day").isNotNull()).checkpoint()
        kept = frequent(reached).checkpoint()
    whole = kept
    for sequences in lengths[1:]:
        whole = whole.unionByName(sequences)
    return whole.select("charges", "persons", (F.col("persons") / F.lit(everyone)).alias("share"))
