"""One analysis run: the sources, the parameters, and every intermediate
frame, each built once and shared.

All frames are lazy. Asking for ``violent_arrests`` and ``liberty_cases``
from the same run yields plans that share the same subtrees, which Spark can
reuse within a query. ``materialize``
writes the three published tables and returns a run whose tables are read
back from the files, which cuts the lineage for the reports.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable
from dataclasses import fields
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pretrial_analytics.config import RunConfig
from pretrial_analytics.operators import salted_left_join
from pretrial_analytics.plans import arrests as A
from pretrial_analytics.plans import cases as C
from pretrial_analytics.plans import catalog as K
from pretrial_analytics.plans import cohort as R
from pretrial_analytics.plans import liberty as L
from pretrial_analytics.schemas import DERIVED, VIOLENT_ARRESTS
from pretrial_analytics.sources import Sources, materialize
from pretrial_analytics.sources.files import read_text, sizes_and_mtimes, write_text
from pretrial_analytics.sources.sinks import checkpoint_root, table_root


class Analysis:
    """Frames of one run over ``sources`` with ``config``."""

    def __init__(self, sources: Sources, config: RunConfig | None = None, cut_lineage: bool = True):
        self.sources = sources
        self.config = config or RunConfig()
        self.cut_lineage = cut_lineage

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        location: str,
        config: RunConfig | None = None,
        cut_lineage: bool = True,
    ) -> Analysis:
        return cls(Sources.load(spark, location), config, cut_lineage)

    def _cut(self, df: DataFrame) -> DataFrame:
        """Checkpoint a frame that several later steps read.

        The rows are written once to the session's checkpoint directory (a
        shared folder on a cluster) and later plans start from them: the
        feed is scanned once, each shared shuffle runs once, and a lost
        executor costs a re-read instead of a recomputation.
        """
        if not self.cut_lineage:
            return df
        checkpoint_root(df.sparkSession)
        return df.checkpoint(eager=True)

    # -- arrests ---------------------------------------------------------
    @cached_property
    def eligible_full(self) -> DataFrame:
        """Eligible arrests with their charge slots: the columns every later
        step reads, and no more, are stored at the cut."""
        versions = A.eligible_versions(self.sources.arrest_feed, self.sources.arrest_current, self.config)
        return self._cut(versions.select(*A.ELIGIBLE_COLUMNS, *A.SLOT_COLUMNS))

    @cached_property
    def eligible(self) -> DataFrame:
        return self.eligible_full.select(*A.ELIGIBLE_COLUMNS)

    def charge_slots(self, null_attempt_as_zero: bool | None = None) -> DataFrame:
        zero = self.config.null_attempt_as_zero if null_attempt_as_zero is None else null_attempt_as_zero
        return A.charge_slots(self.eligible_full, zero)

    @cached_property
    def flagged_slots(self) -> DataFrame:
        return A.with_modifier_flags(self.charge_slots())

    @cached_property
    def felony_codes(self) -> DataFrame:
        return A.felony_penal_codes(self.flagged_slots)

    @cached_property
    def feed_keys(self) -> DataFrame:
        return A.feed_statute_keys(self.felony_codes)

    @cached_property
    def violent_catalog(self) -> DataFrame:
        return K.violent_catalog(
            self.sources.charge_catalog, self.sources.charge_modifiers, self.config
        )

    @cached_property
    def matches(self) -> DataFrame:
        return A.match_charges(self.feed_keys, self.violent_catalog)

    @cached_property
    def violent_rows(self) -> DataFrame:
        return self._cut(A.violent_charge_rows(self.flagged_slots, self.matches))

    @cached_property
    def duplicate_groups(self) -> DataFrame:
        return A.duplicate_arrest_groups(self.eligible, self.violent_rows)

    @cached_property
    def kept_rows(self) -> DataFrame:
        return self._cut(
            A.drop_duplicate_arrests(self.eligible, self.violent_rows, self.duplicate_groups)
        )

    @cached_property
    def descriptions(self) -> DataFrame:
        return A.charge_descriptions(self.sources.charge_catalog)

    # -- cases -----------------------------------------------------------
    @cached_property
    def closing(self) -> DataFrame:
        return C.closing_dispositions(self.sources.dispositions)

    @cached_property
    def case_core(self) -> DataFrame:
        return C.case_core(self.sources.case_summary, self.sources.arraignments, self.sources.charge_catalog)

    @cached_property
    def assembled_cases(self) -> DataFrame:
        return C.with_closing_dates(self.case_core, self.closing).select(*C.CASE_COLUMNS)

    @cached_property
    def released_core(self) -> DataFrame:
        return self._cut(C.released_core(self.case_core, self.config))

    @cached_property
    def released_cases(self) -> DataFrame:
        return C.with_closing_dates(self.released_core, self.closing)

    @cached_property
    def case_spans(self) -> DataFrame:
        """Pending intervals with what pairing needs of their cases, stored since every fact reads them."""
        spans = C.case_spans(self.released_core, self.closing, self.config)
        return self._cut(spans.select(*C.SPAN_COLUMNS))

    @cached_property
    def person_cases(self) -> DataFrame:
        return C.person_cases(self.released_core)

    @cached_property
    def convictions(self) -> DataFrame:
        return C.person_convictions(self.sources.convictions)

    @cached_property
    def conviction_counts(self) -> DataFrame:
        """Other-case conviction counts for every convicted person; only the
        persons with released cases are ever looked up."""
        return C.conviction_counts(C.other_case_rows(self.convictions, self.person_cases))

    @cached_property
    def conviction_history(self) -> DataFrame:
        return C.conviction_history(self.conviction_counts, self.person_cases)

    def other_case_convictions(self) -> DataFrame:
        cfg = self.config
        return C.other_case_convictions(self.convictions, self.person_cases, cfg.salt_buckets, cfg.hot_key_rows)

    # -- arrests during cases --------------------------------------------
    @cached_property
    def pairing_arrests(self) -> DataFrame:
        return self._cut(L.pairing_arrests(self.kept_rows, self.eligible))

    @cached_property
    def pairs(self) -> DataFrame:
        return self._cut(L.arrest_case_pairs(self.pairing_arrests, self.case_spans, self.config))

    @cached_property
    def arrest_facts(self) -> DataFrame:
        return L.arrest_facts(self.pairing_arrests, self.case_spans, self.sources.charge_catalog, self.config)

    @cached_property
    def case_facts(self) -> DataFrame:
        codes = self.kept_rows.select(F.col("charge_code").alias("code"))
        return L.case_facts(self.pairing_arrests, self.case_spans, self.config, codes)

    # -- published tables ------------------------------------------------
    @cached_property
    def violent_arrests(self) -> DataFrame:
        """Deduplicated violent charges with the facts of their arrest, as
        stored: the published columns plus the charge, text and id of the
        most serious pending case, which the pending-charge reports need."""
        return self._cut(self._violent_arrest_rows())

    def _violent_arrest_rows(self) -> DataFrame:
        """The plan of ``violent_arrests``, not yet cut.

        Charge rows and arrest facts are both keyed by ``arrest_id``.
        """
        rows = self.kept_rows.join(self.arrest_facts, on="arrest_id", how="inner").join(
            self.descriptions, on="charge_code", how="left"
        )
        return rows.select(*VIOLENT_ARRESTS.fieldNames())

    @cached_property
    def liberty_cases(self) -> DataFrame:
        """Released cases with arrests during the case, charge list, bail
        band, refined category and the person's conviction history."""
        return self._cut(self._liberty_case_rows())

    def _liberty_case_rows(self) -> DataFrame:
        """The plan of ``liberty_cases``, not yet cut.

        Per-case facts join on ``case_id``; the history joins on the person,
        salted, because one person id can hold many cases.
        """
        cfg = self.config
        # Only persons with released cases are replicated by the salted join.
        history = self.conviction_history
        cases = self.released_cases.join(self.case_facts, on="case_id", how="left")
        cases = salted_left_join(cases, history, "person_id", ["case_id"], cfg.salt_buckets, cfg.hot_key_rows)
        return cases.select(
            "case_id",
            "person_id",
            "arraign_date",
            "dispo_date",
            "release_status",
            "bail_amount",
            C.bail_band(F.col("bail_amount")).alias("bail_band"),
            "category",
            F.coalesce(F.col("violent_arrests"), F.lit(0)).cast("long").alias("violent_arrests"),
            F.coalesce(F.col("focus_arrests"), F.lit(0)).cast("long").alias("focus_arrests"),
            "charge_list",
            L.burglary_flag(F.col("charge_list"), cfg.burglary_pattern).alias("has_burglary"),
            *[
                F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                for c in R.HISTORY_COLUMNS
            ],
            "first_arrest",
            "top_mod_id",
        )

    @cached_property
    def cohort(self) -> DataFrame:
        return R.cohort_persons(self.liberty_cases, self.config)

    @cached_property
    def alerts(self) -> DataFrame:
        return R.attach_alerts(self.cohort, self.sources.alert_links, self.sources.alert_levels, self.config)

    @cached_property
    def gun_cases(self) -> DataFrame:
        return R.gun_cases(self.cohort, self.sources.case_summary, self.sources.charge_catalog, self.config)

    @cached_property
    def repeat_detail(self) -> DataFrame:
        history = (
            self.liberty_cases.select("person_id", *R.HISTORY_COLUMNS).distinct()
            .join(self.cohort, on="person_id", how="left_semi")
        )
        return R.repeat_detail(self.alerts, history, self.gun_cases)

    # -- materialisation -------------------------------------------------
    def materialize(self, location: str | None = None) -> Tables:
        """Write the three published tables to a new folder under ``location``
        (by default one under the session's checkpoint directory) and return
        them read back from the files.

        Earlier builds stay, so frames planned on them still run. The new tables
        become the current ones for their inputs and parameters when pointers to
        them are written, last; a stopped build is never read.
        """
        root = location or table_root(self._spark, _source_tag(self.sources))
        mark = self.fingerprint()
        build = f"{root}/builds/{uuid.uuid4().hex}"
        for name in DERIVED:
            self.__dict__[name] = self._write(name, build)
        for name in DERIVED if mark else ():
            write_text(self._spark, f"{root}/current/{mark}/{name}", f"{build}/{name}")
        return Tables(lambda name: getattr(self, name), self.config)

    @property
    def _spark(self) -> SparkSession:
        return self.sources.arrest_feed.sparkSession

    def _write(self, name: str, build: str) -> DataFrame:
        """One published table, written under ``build`` and read back. Each table is
        written once: the ones built from it read the stored copy."""
        plans = {"violent_arrests": self._violent_arrest_rows, "liberty_cases": self._liberty_case_rows}
        return materialize(plans[name]() if name in plans else getattr(self, name), name, build)

    def fingerprint(self) -> str | None:
        """Identity of the inputs: every source file with its size and
        modification time, the parameters and the stored tables' schemas.
        None for in-memory sources."""
        entries = []
        for f in fields(self.sources):
            files = getattr(self.sources, f.name).inputFiles()
            if not files:
                return None
            stats = sizes_and_mtimes(self._spark, files)
            entries += [(f.name, path, *stats[path]) for path in sorted(files)]
        layout = [schema.simpleString() for schema in DERIVED.values()]
        return hashlib.sha1(repr((entries, self.config, layout)).encode()).hexdigest()

    def tables(self, location: str | None = None) -> Tables:
        """The three published tables, each reused from ``location`` when it was
        built from the same source files with the same parameters, else built and
        stored there when it is first asked for."""
        root = location or table_root(self._spark, _source_tag(self.sources))
        mark = self.fingerprint()

        def current(name: str) -> DataFrame:
            path = mark and read_text(self._spark, f"{root}/current/{mark}/{name}")
            return self._spark.read.schema(DERIVED[name]).parquet(path) if path else self.store(name, root)

        return Tables(current, self.config)

    def store(self, name: str, location: str) -> DataFrame:
        """Build one published table anew under ``location`` and make it the current one.

        ``repeat_detail`` is built from the current ``liberty_cases``.
        """
        mark = self.fingerprint()
        if name == "repeat_detail":
            self.__dict__["liberty_cases"] = self.tables(location).liberty_cases
        build = f"{location.rstrip('/')}/builds/{uuid.uuid4().hex}"
        self.__dict__[name] = self._write(name, build)
        if mark:
            write_text(self._spark, f"{location.rstrip('/')}/current/{mark}/{name}", f"{build}/{name}")
        return self.__dict__[name]


def _source_tag(sources: Sources) -> str:
    files = sources.arrest_feed.inputFiles()
    return files[0].rsplit("/", 1)[0] if files else "in-memory"


class Tables:
    """The three published tables of a run; ``read`` gives one by its name, once."""

    def __init__(self, read: Callable[[str], DataFrame], config: RunConfig):
        self._read = read
        self.config = config

    @cached_property
    def violent_arrests(self) -> DataFrame:
        return self._read("violent_arrests")

    @cached_property
    def liberty_cases(self) -> DataFrame:
        return self._read("liberty_cases")

    @cached_property
    def repeat_detail(self) -> DataFrame:
        return self._read("repeat_detail")


__all__ = ["Analysis", "Tables"]
