"""Stored tables are reused only for the same source files and parameters."""

from __future__ import annotations

import shutil
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from pretrial_analytics import Analysis, RunConfig, analysis, jobs
from pretrial_analytics.functions.dates import parse_iso_date
from pretrial_analytics.plans.catalog import violent_catalog
from pretrial_analytics.plans.reports import borough_summaries_all
from pretrial_analytics.sources import table_root
from pretrial_analytics.sources.files import size_and_mtime, sizes_and_mtimes


@pytest.fixture
def folder(data_dir, tmp_path) -> str:
    """A copy of the source tables that can be changed."""
    for path in Path(data_dir, "sf0.001").iterdir():
        shutil.copyfile(path, tmp_path / path.name)
    return str(tmp_path)


def rows(frame) -> list[tuple]:
    return sorted(map(tuple, frame.collect()))


def test_reports_rebuild_when_a_source_changes(spark, folder):
    first = rows(jobs.alert_counts(spark, folder))
    assert first and rows(jobs.alert_counts(spark, folder)) == first
    links = pq.read_table(f"{folder}/alert_links.parquet")
    pq.write_table(links.slice(0, 0), f"{folder}/alert_links.parquet")
    assert jobs.alert_counts(spark, folder).collect() == []


def test_other_parameters_leave_earlier_results_and_planned_frames(spark, folder):
    first = rows(jobs.arrests_per_person(spark, folder))
    planned = jobs.arrests_per_person(spark, folder)
    other = RunConfig(focus_borough="K")
    jobs.report_run(spark, folder, f"{folder}/reports", config=other).collect()
    jobs.violent_arrests(spark, folder).count()
    assert rows(planned) == first == rows(jobs.arrests_per_person(spark, folder))


def test_a_stopped_build_is_not_read(spark, folder, monkeypatch):
    class Stop(Exception):
        pass

    def stop(self):
        raise Stop

    with monkeypatch.context() as patch:
        patch.setattr(Analysis, "_liberty_case_rows", stop)
        with pytest.raises(Stop):
            jobs.alert_counts(spark, folder)
    assert jobs.alert_counts(spark, folder).collect()


def test_every_borough_has_a_total(spark, folder):
    run = Analysis.load(spark, folder)
    arrests = run.violent_arrests.where("borough = 'K'")
    totals = borough_summaries_all(arrests, run.liberty_cases, run.config).where("year = 'Total'").collect()
    assert [r.borough for r in totals] == sorted(run.config.boroughs)
    assert all(r.arrests == 0 for r in totals if r.borough != "K")


def test_catalog_cutoff_ignores_the_session_time_zone(spark):
    config = RunConfig()
    row = (1, "PL 160.10(1)", "Felony", 1, 1, 0, datetime(2018, 1, 8))
    catalog = spark.createDataFrame(
        [row], "mod_id long, charge_clean string, category string, is_vfo int, is_office_violent int, is_active int, last_updated timestamp_ntz"
    )
    modifiers = spark.createDataFrame([(1, 0, 0, 0, 0)], "mod_id long, is_attempt int, is_smo int, is_terror int, is_hate int")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for name in ("America/New_York", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", name)
            assert violent_catalog(catalog, modifiers, config).count() == 0
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_a_date_with_a_line_feed_is_no_date(spark):
    texts = spark.createDataFrame([("2019-02-03",), ("2019-02-03\n",)], "t string")
    assert [r[0] for r in texts.select(parse_iso_date(texts.t)).collect()] == [date(2019, 2, 3), None]


def test_folder_listing_matches_file_status(spark, tmp_path):
    folder = str(tmp_path / "a folder")
    spark.range(50).repartition(3).write.parquet(folder)
    files = spark.read.parquet(folder).inputFiles()
    listed = sizes_and_mtimes(spark, files)
    assert len(files) == 3 and set(listed) == set(files)
    assert all(listed[p] == size_and_mtime(spark, p) for p in files)


def test_lone_file_status(spark, data_dir):
    files = spark.read.parquet(f"{data_dir}/sf0.001/alert_levels.parquet").inputFiles()
    assert sizes_and_mtimes(spark, files) == {files[0]: size_and_mtime(spark, files[0])}


def test_reports_take_run_parameters(spark, folder):
    config = RunConfig(focus_borough="K", as_of=date(2020, 7, 1))
    run = Analysis.load(spark, folder, config)
    want = borough_summaries_all(run.violent_arrests, run.liberty_cases, config).where("borough = 'K'").drop("borough")
    found = rows(jobs.borough_summary(spark, folder, config))
    assert found == rows(want) and "2020 to date" in {r[0] for r in found}
    assert found != rows(jobs.borough_summary(spark, folder))


def test_reports_read_the_table_that_its_job_built(spark, folder, monkeypatch):
    before = rows(jobs.yearly_arrests(spark, folder))
    with monkeypatch.context() as patch:  # a build that can be told apart: one borough is left out
        whole = Analysis._violent_arrest_rows
        patch.setattr(Analysis, "_violent_arrest_rows", lambda self: whole(self).where("borough <> 'K'"))
        kept = jobs.violent_arrests(spark, folder).count()
    after = jobs.yearly_arrests(spark, folder)
    assert rows(after) != before
    assert Analysis.load(spark, folder).tables(table_root(spark, folder)).violent_arrests.count() == kept


def test_a_stopped_table_job_changes_nothing(spark, folder, monkeypatch):
    before = rows(jobs.yearly_arrests(spark, folder))

    def stopped(df, name, location):  # some files are written, then the job ends
        df.limit(3).write.parquet(f"{location}/{name}")
        raise InterruptedError

    with monkeypatch.context() as patch:
        patch.setattr(analysis, "materialize", stopped)
        for job in (jobs.violent_arrests, jobs.report_run):
            with pytest.raises(InterruptedError):
                job(spark, folder)
    assert rows(jobs.yearly_arrests(spark, folder)) == before


def test_stored_facts_spare_reports_the_feed(spark, folder):
    for job in (jobs.rearrest_curve, jobs.rearrest_by_charge_group, jobs.adjusted_rearrest_rates):
        job(spark, folder).collect()
        assert not any("arrest_feed" in path for path in job(spark, folder).inputFiles())


def test_what_arrests_are_paired_with_is_computed_once(spark, folder):
    """Each table reads arrests and pending intervals several times, so both are read from stored rows."""
    run = Analysis.load(spark, folder)
    for frame in (run.pairing_arrests, run.case_spans):
        plan = frame._jdf.queryExecution().optimizedPlan().toString()
        assert "LogicalRDD" in plan and "Join" not in plan
