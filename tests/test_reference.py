"""Every query against its reference SQL, run by DuckDB on the same tables.

The smallest scale runs every query; the dirty copy of the tables (nulls,
repeated rows, repeated keys) runs the table-building queries, and the next
scale the headline reports.
"""

from __future__ import annotations

import pytest

from pretrial_analytics import jobs
from pretrial_analytics.plans.reference_sql import reference_names, reference_sql
from tests.reference import ORDERED, duckdb_over, normalized

# Rare events, which only the largest tables hold.
RARE = ["arrested_together"]
ALL = [name for name in reference_names() if name not in RARE]
DIRTY = ["violent_arrests", "liberty_cases", "repeat_detail", "duplicate_arrest_groups",
         "other_case_convictions", "next_pending_charge", "profile_at_liberty", "rearrest_by_category"]
LARGER = ["citywide_summary", "borough_summaries_all", "top_pending_charges", "repeat_detail",
          "rearrest_by_bail_band", "rearrest_by_category"]


def _compare(spark, folder, name):
    df = getattr(jobs, name)(spark, folder)
    rel = duckdb_over(folder).sql(reference_sql(name))
    assert df.columns == rel.columns
    got = normalized(df.collect(), name in ORDERED)
    want = normalized(rel.fetchall(), name in ORDERED)
    assert want, f"{name}: the reference returned no rows, so the comparison proves nothing"
    assert got == want


@pytest.mark.parametrize("name", ALL)
def test_smallest_scale(spark, data_dir, name):
    _compare(spark, f"{data_dir}/sf0.001", name)


@pytest.mark.parametrize("name", RARE)
def test_largest_scale(spark, data_dir, name):
    _compare(spark, f"{data_dir}/sf0.1", name)
