"""How the number of arrested persons moves from day to day, and how certain the yearly shares are."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import timedelta

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pretrial_analytics.config import RunConfig
from pretrial_analytics.functions import year_label

#: Days that an arrest counts for, its own included.
YEAR = 365


def _top_charge_arrests(violent_arrests: DataFrame) -> DataFrame:
    """Each violent top-charge arrest once; one without a person is a person of its own."""
    person = F.struct(F.col("person_id").alias("id"), F.when(F.col("person_id").isNull(), F.col("arrest_id")).alias("unknown"))
    return violent_arrests.filter(F.col("charge_order") == 1).select("arrest_id", person.alias("person"), "offense_date", "at_liberty").distinct()


def persons_in_last_year(violent_arrests: DataFrame, config: RunConfig) -> DataFrame:
    """Per day, persons with a violent top-charge arrest on it or in the 364 days before,
    and those with two or more.

    The days run from the first with a full year since ``start`` behind it to ``as_of``. An
    arrest day of a person counts until their next one takes over, at most for a year, so a
    person enters and leaves the count a few times, whatever the number of days reported.
    """
    first_day, last_day = config.start + timedelta(days=YEAR - 1), config.as_of
    days = _top_charge_arrests(violent_arrests).groupBy("person", "offense_date").agg(F.count(F.lit(1)).alias("arrests"))
    person = Window.partitionBy("person").orderBy("offense_date")
    next_day = F.lead("offense_date").over(person)
    # The arrest before the latest one: the same day's, if there are two.
    second = F.when(F.col("arrests") > 1, F.col("offense_date")).otherwise(F.lag("offense_date").over(person))
    reaches = days.select("offense_date", next_day.alias("next_day"), second.alias("second"))

    def change(latest: str, name: str) -> DataFrame:
        begin = F.greatest(F.col("offense_date"), F.lit(first_day))
        until = F.least(F.date_add(latest, YEAR), F.col("next_day"))
        held = reaches.filter(F.col(latest).isNotNull()).select(begin.alias("begin"), until.alias("until")).filter("begin < until")
        steps = [F.struct(F.col(day).alias("day"), F.lit(step).alias(name)) for day, step in (("begin", 1), ("until", -1))]
        return held.select(F.inline(F.array(*steps)))

    changes = change("offense_date", "persons").unionByName(change("second", "repeat_persons"), allowMissingColumns=True)
    per_day = changes.groupBy("day").agg(F.sum("persons").alias("persons"), F.sum("repeat_persons").alias("repeat_persons"))
    calendar = violent_arrests.sparkSession.range(1).select(F.explode(F.sequence(F.lit(first_day), F.lit(last_day))).alias("day"))
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)  # a row per day
    return calendar.join(per_day, on="day", how="left").select(
        "day", *[F.coalesce(F.sum(c).over(so_far), F.lit(0)).cast("long").alias(c) for c in ("persons", "repeat_persons")]
    )


def summary_with_ranges(violent_arrests: DataFrame, config: RunConfig, resamples: int = 4000, tail: float = 0.025) -> DataFrame:
    """Yearly shares of violent arrests, and of their persons, at liberty on a pending case,
    each with the range that the middle 95 percent of resamples fall in.

    A resample takes each person, with all their arrests, as often as a Poisson draw with
    mean 1 says. Persons with the same numbers of arrests in every year are drawn together:
    their draws add up to one Poisson draw whose mean is the number of such persons. So the
    work grows with the different records, not with the persons. The draws are seeded by the
    record, and repeat on any machine and partitioning.

    Years without an arrest at liberty have no row. Totals add up the years, so a person of
    two years counts twice.
    """
    counts = ["arrests", "liberty_arrests", "persons", "liberty_persons"]
    liberty = (F.col("at_liberty") == 1).cast("long")
    per_person = _top_charge_arrests(violent_arrests).groupBy("person", F.year("offense_date").alias("year")).agg(
        F.count(F.lit(1)).alias("arrests"), F.sum(liberty).alias("liberty_arrests")
    )
    record = F.array_sort(F.collect_list(F.struct("year", "arrests", "liberty_arrests")))
    records = per_person.groupBy("person").agg(record.alias("record")).groupBy("record").agg(F.count(F.lit(1)).alias("held_by"))
    named = records.select(F.xxhash64("record").alias("seed"), "held_by", F.inline("record"))

    def drawn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Sums per year and resample; number 0 is the sample as it is."""
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for row in batch.itertuples():
                times = np.random.default_rng(row.seed % 2**64).poisson(row.held_by, resamples)
                each = np.array([row.arrests, row.liberty_arrests, 1, row.liberty_arrests > 0], np.int64)
                sums.setdefault(row.year, np.zeros((resamples + 1, 4), np.int64))
                sums[row.year] += np.append(row.held_by, times)[:, None] * each
        for year, total in sums.items():
            yield pd.DataFrame(total, columns=counts).assign(year=year, resample=range(resamples + 1))

    added = [F.sum(c).alias(c) for c in counts]
    sums = named.mapInPandas(
        drawn, "arrests long, liberty_arrests long, persons long, liberty_persons long, year int, resample int"
    ).groupBy("year", "resample").agg(*added)
    reported = sums.filter((F.col("resample") == 0) & (F.col("liberty_arrests") > 0)).select("year")
    yearly = sums.join(reported, on="year", how="left_semi")
    rows = yearly.withColumn("label", year_label(F.col("year"), config.as_of)).drop("year").unionByName(
        yearly.groupBy("resample").agg(*added).withColumn("label", F.lit("Total"))
    )
    shares = rows.select(
        F.col("label").alias("year"),
        "resample",
        F.try_divide("liberty_arrests", "arrests").alias("arrest"),
        F.try_divide("liberty_persons", "persons").alias("person"),
    )

    def columns(share: str) -> list:
        drawn_share = f"case when resample > 0 then {share} end"
        return [
            F.max(F.when(F.col("resample") == 0, F.col(share))).alias(f"{share}_share"),
            F.expr(f"percentile_disc({tail}) within group (order by {drawn_share})").alias(f"{share}_low"),
            F.expr(f"percentile_disc({tail}) within group (order by {drawn_share} desc)").alias(f"{share}_high"),
        ]

    return shares.groupBy("year").agg(*columns("arrest"), *columns("person")).orderBy("year")
