"""Physical plans: no Python in the hot path, no quadratic joins, and scans
that read only what they need."""

from __future__ import annotations

import pytest

from pretrial_analytics import Analysis, jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")
QUADRATIC = ("CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    ["violent_arrests", "liberty_cases", "arrest_case_pairs", "citywide_summary", "top_repeat_charges",
     "repeat_detail", "other_case_convictions", "profile_at_liberty", "borough_summaries_all"],
)
def test_no_python_and_no_quadratic_join(spark, data_dir, name):
    plan = _plan(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
    assert not any(node in plan for node in PYTHON_NODES), plan
    assert not any(node in plan for node in QUADRATIC), plan


def test_scans_prune_columns_and_push_filters(spark, data_dir):
    df = jobs.closing_dispositions(spark, f"{data_dir}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(event_order), EqualTo(event_order,1)" in plan
    assert "ReadSchema: struct<case_id:bigint,event_order:int,interim_type:string,disposition:string,dispo_date:date>" in plan
    cases = jobs.normalized_person_ids(spark, f"{data_dir}/sf0.001")
    assert "ReadSchema: struct<case_id:bigint,person_id:string>" in _plan(cases)


def test_build_plans_have_no_python_and_no_quadratic_join(spark, data_dir):
    run = Analysis.load(spark, f"{data_dir}/sf0.001", cut_lineage=False)
    for df in (run.violent_arrests, run.liberty_cases, run.repeat_detail):
        plan = _plan(df)
        assert not any(node in plan for node in PYTHON_NODES), plan
        assert not any(node in plan for node in QUADRATIC), plan


def test_feed_scan_reads_only_the_kept_columns(spark, data_dir):
    plan = _plan(jobs.current_feed_rows(spark, f"{data_dir}/sf0.001"))
    assert "ReadSchema: struct<source_file:string,person_id:string,arrest_id:string,borough:string,seal_code:string>" in plan
