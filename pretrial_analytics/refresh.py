"""Stored tables that follow their sources without being rebuilt as a whole.

Everything in the three published tables depends on the records of one person (or of one
arrest or case without a known person), and on lists such as the charge catalog. A refresh
therefore condenses the prepared records of each person to a hash, compares it with that
of the last refresh, and rebuilds the persons whose hash has changed, wherever the change
came from. Tables are cut into parts by person. Parts without a changed person stay as
they are; the others are written anew, to a new folder.

What belongs to the current state is listed in one small file that is replaced at the end.
A refresh that stops before leaves the tables as they were.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType

from pretrial_analytics.analysis import Analysis, Tables
from pretrial_analytics.plans import cohort as R
from pretrial_analytics.schemas import DERIVED
from pretrial_analytics.sources.files import read_text, write_text

PART = "_part"
_DIGEST = ["records", "hash_sum", "hash_xor"]


def _unit(record: str) -> Column:
    """What a record is rebuilt with: its person, or the record alone if that is unknown."""
    return F.coalesce(F.concat(F.lit("person "), "person_id"), F.concat_ws(" ", F.lit(record), F.col(record).cast("string")))


def _all(frames: list[DataFrame]) -> DataFrame:
    whole = frames[0]
    for frame in frames[1:]:
        whole = whole.unionByName(frame)
    return whole


def record_digests(run: Analysis) -> DataFrame:
    """Per unit, a digest of all prepared records that its rows in the tables follow from."""
    arrests = run.kept_rows.join(run.eligible, on="arrest_id").join(run.descriptions, on="charge_code", how="left")
    persons = run.person_cases.select("person_id")
    records = {
        "arrest_id": [arrests],
        "case_id": [
            run.released_cases,
            run.convictions.join(persons, on="person_id", how="left_semi"),
            R.gun_cases(persons, run.sources.case_summary, run.sources.charge_catalog, run.config).withColumn("case_id", F.lit(None)),
            R.attach_alerts(persons, run.sources.alert_links, run.sources.alert_levels, run.config).withColumn("case_id", F.lit(None)),
        ],
    }
    hashed = [
        frame.select(_unit(record).alias("unit"), F.xxhash64(F.lit(k), *sorted(frame.columns)).alias("hash"))
        for record, frames in records.items()
        for k, frame in enumerate(frames)
    ]
    total = F.sum(F.col("hash").cast("decimal(38,0)"))
    return _all(hashed).groupBy("unit").agg(F.count(F.lit(1)).alias("records"), total.alias("hash_sum"), F.bit_xor("hash").alias("hash_xor"))


def _only(run: Analysis, units: DataFrame) -> Analysis:
    """The same run over the records of ``units`` alone."""

    def kept(frame: DataFrame, record: str) -> DataFrame:
        return frame.withColumn("unit", _unit(record)).join(units, on="unit", how="left_semi").drop("unit")

    part = Analysis(run.sources, run.config)
    eligible = kept(run.eligible, "arrest_id")
    part.__dict__ |= {
        "eligible": eligible,
        "kept_rows": run.kept_rows.join(eligible.select("arrest_id"), on="arrest_id", how="left_semi"),
        "released_core": kept(run.released_core, "case_id"),
        "convictions": kept(run.convictions, "case_id"),
    }
    return part


class StoredParts:
    """The published tables in a folder of their own, cut into ``parts`` by person."""

    def __init__(self, run: Analysis, location: str, parts: int = 64):
        self.run = run
        self.spark = run.sources.arrest_feed.sparkSession
        self.location = location.rstrip("/")
        self.parts = parts
        tag = hashlib.sha1(repr((run.config, parts, [s.simpleString() for s in DERIVED.values()])).encode()).hexdigest()
        self.state_file = f"{self.location}/state-{tag}.json"

    def state(self) -> dict | None:
        """The current state: the digests' folder, and which parts each build holds."""
        text = read_text(self.spark, self.state_file)
        return json.loads(text) if text else None

    def table(self, name: str, parts: list[int] | None = None) -> DataFrame:
        """Rows of a table as last refreshed, of the given parts or of all."""
        schema = StructType([*DERIVED[name].fields]).add(PART, IntegerType())
        found = self.spark.createDataFrame([], schema)
        for build, held in (self.state() or {"builds": {}})["builds"].items():
            wanted = [p for p in held if parts is None or p in parts]
            if wanted:
                found = found.unionByName(self.spark.read.schema(schema).parquet(f"{build}/{name}").filter(F.col(PART).isin(wanted)))
        return found.drop(PART)

    def tables(self) -> Tables:
        return Tables(self.table, self.run.config)

    def _part(self, unit: Column) -> Column:
        return F.pmod(F.xxhash64(unit), F.lit(self.parts)).cast("int")

    def refresh(self) -> list[int]:
        """Bring the tables up to date with the run's sources; returns the parts written.

        The first refresh builds them. One without changes in the sources writes no table.
        """
        state = self.state()
        build = f"{self.location}/builds/{uuid.uuid4().hex}"
        record_digests(self.run).write.parquet(f"{build}/digests")
        digests = self.spark.read.parquet(f"{build}/digests")
        before = self.spark.read.schema(digests.schema).parquet(state["digests"]) if state else digests.limit(0)
        same = digests.join(before, on=["unit", *_DIGEST], how="inner").select("unit")
        changed = digests.select("unit").union(before.select("unit")).distinct().join(same, on="unit", how="left_anti").checkpoint()
        touched = sorted(r[0] for r in changed.select(self._part(F.col("unit"))).distinct().collect())
        if not touched:
            return []

        news = _only(self.run, changed)
        sources: dict[str, tuple[Callable[[], DataFrame], str]] = {
            "violent_arrests": (lambda: news.violent_arrests, "arrest_id"),
            "liberty_cases": (lambda: news.liberty_cases, "case_id"),
            "repeat_detail": (lambda: news.repeat_detail, "person_id"),
        }
        for name, (rebuilt, record) in sources.items():
            stays = self.table(name, touched).withColumn("unit", _unit(record)).join(changed, on="unit", how="left_anti")
            rows = stays.unionByName(rebuilt().withColumn("unit", _unit(record)))
            placed = rows.withColumn(PART, self._part(F.col("unit"))).drop("unit")
            # Rebalancing gives each part few files, and a part with a very frequent person several tasks.
            placed.hint("rebalance", PART).write.partitionBy(PART).parquet(f"{build}/{name}")

        builds = {path: [p for p in held if p not in touched] for path, held in (state or {"builds": {}})["builds"].items()}
        builds = {path: held for path, held in builds.items() if held} | {build: touched}
        write_text(self.spark, self.state_file, json.dumps({"digests": f"{build}/digests", "builds": builds}))
        return touched


__all__ = ["StoredParts", "record_digests"]
