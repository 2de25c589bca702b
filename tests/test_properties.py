"""Laws of the analysis that hold on any input."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pretrial_analytics import Analysis, RunConfig
from pretrial_analytics.plans import arrests as A
from tests.reference import normalized


@pytest.fixture(scope="module")
def run(spark, data_dir):
    return Analysis.load(spark, f"{data_dir}/odd")


def test_dedup_is_idempotent(run):
    once = run.kept_rows
    twice = A.drop_duplicate_arrests(run.eligible, once, A.duplicate_arrest_groups(run.eligible, once))
    assert normalized(once.collect(), False) == normalized(twice.collect(), False)


def test_enrichment_keeps_the_row_count(run):
    assert run.violent_arrests.count() == run.kept_rows.count()
    assert run.liberty_cases.count() == run.released_cases.count()


def test_at_liberty_exactly_when_cases_are_open(run):
    bad = run.violent_arrests.filter((F.col("at_liberty") == 1) != (F.col("open_cases") > 0))
    assert bad.count() == 0
    assert run.violent_arrests.filter(F.col("at_liberty") == 1).count() > 0


def test_counts_are_consistent(run):
    lc = run.liberty_cases
    assert lc.filter(F.col("focus_arrests") > F.col("violent_arrests")).count() == 0
    parts = F.col("felony_convictions") + F.col("misdemeanor_convictions") + F.col("violation_convictions")
    assert lc.filter(parts > F.col("convictions")).count() == 0


def test_shares_sum_to_one_hundred(spark, data_dir):
    from pretrial_analytics import jobs

    rows = jobs.arrest_distribution(spark, f"{data_dir}/sf0.001").collect()
    assert abs(sum(r["pct"] for r in rows) - 100.0) < 1e-9


def test_result_does_not_depend_on_partitioning(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        # A threshold of 1 or 2 rows makes nearly every person a hot key.
        for parts, hot in (("3", 0), ("17", 1), ("5", 2)):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            config = RunConfig(salt_buckets=int(parts), interval_bin_days=int(parts), hot_key_rows=hot)
            run = Analysis.load(spark, folder, config)
            results.append(
                [normalized(t.collect(), False) for t in (run.violent_arrests, run.liberty_cases, run.repeat_detail)]
            )
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1] == results[2]


def test_reordered_input_gives_the_same_table(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    plain = Analysis.load(spark, folder)
    shuffled_sources = plain.sources.__class__(
        **{
            name: getattr(plain.sources, name).orderBy(F.rand(11))
            for name in plain.sources.__dataclass_fields__
        }
    )
    shuffled = Analysis(shuffled_sources)
    assert normalized(plain.liberty_cases.collect(), False) == normalized(shuffled.liberty_cases.collect(), False)
