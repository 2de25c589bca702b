"""Column functions on edge inputs."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import functions as F

from pretrial_analytics.config import RELEASE_STATUSES
from pretrial_analytics.functions import (
    catalog_statute_key,
    charge_label,
    clean_code,
    feed_statute_key,
    modifier_flag,
    parse_iso_date,
    parse_timestamp,
    percent_text,
    squish,
    year_label,
)
from pretrial_analytics.plans.cases import bail_band, canonical_status, refined_category


def _one_col(spark, values, schema, expr):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr(F.col(df.columns[0]))).collect()]


def test_feed_statute_keys(spark):
    codes = ["PL 160101", "PL 1601001", "PL 1200512", "PL 265031B", "PL 1600500", "PL 1200520", "PL 265031_"]
    assert _one_col(spark, codes, "c string", feed_statute_key) == [
        "PL 160.10(1)", "PL 160.10(1)", "PL 120.05(12)", "PL 265.03(1)", "PL 160.05", "PL 120.05",
        "PL 265.03",  # an underscore is not a letter
    ]


def test_catalog_statute_keys(spark):
    cleans = ["PL 120.05(12)", "PL 110/265.03(1)(b)", "PL 120.05(3-a)", "PL 160.10(1)"]
    assert _one_col(spark, cleans, "c string", catalog_statute_key) == [
        "PL 120.05(12)", "PL 265.03(1)", "PL 120.05", "PL 160.10(1)",
    ]


def test_modifier_flags_and_code_cleaning(spark):
    df = spark.createDataFrame([("pl 1601001x  ",), ("  ",), (None,), ("PL 2650311H",)], "c string")
    codes = df.select(clean_code(F.col("c")).alias("c"))
    rows = codes.select("c", modifier_flag(F.col("c"), "X"), modifier_flag(F.col("c"), "H")).collect()
    assert [tuple(r) for r in rows] == [
        ("PL 1601001X", 1, 0), (None, 0, 0), (None, 0, 0), ("PL 2650311H", 0, 1),
    ]


def test_squish_is_idempotent_and_blank_is_null(spark):
    # Made-up ids with stray white space, as the feeds deliver them.
    values = ["  00100147R ", "0010\t0147R", "a  b  c", "", "   ", None]
    once = _one_col(spark, values, "v string", squish)
    assert once == ["00100147R", "0010 0147R", "a b c", None, None, None]
    assert _one_col(spark, once, "v string", squish) == once


def test_dates_and_times(spark):
    df = spark.createDataFrame(
        [("2019-02-03", "12:30:00"), ("2019-02-30", "12:00:00"), ("01/09/2016", "12:00:00"),
         ("N/A", None), ("2019-2-3", "12:00:00"), ("2019-02-03", "25:00:00"), ("0000-00-00", "00:00:00")],
        "d string, t string",
    )
    rows = df.select(parse_iso_date(F.col("d")), parse_timestamp(F.col("d"), F.col("t"))).collect()
    assert [tuple(r) for r in rows] == [
        (date(2019, 2, 3), datetime(2019, 2, 3, 12, 30)),
        (None, None), (None, None), (None, None), (None, None),
        (date(2019, 2, 3), None),
        (None, None),
    ]


def test_percent_text_rounds_half_to_even(spark):
    df = spark.createDataFrame([(1, 3), (1, 8), (1, 20000), (3, 20000), (0, 5), (1, 0)], "a long, b long")
    got = [r[0] for r in df.select(percent_text(F.col("a"), F.col("b"))).collect()]
    assert got == ["33.33%", "12.50%", "0.00%", "0.02%", "0.00%", None]


def test_labels_print_missing_parts_as_na(spark):
    df = spark.createDataFrame([("PL 160.10(1)", "Robbery", "Violent Felony"), ("X", None, None)], "a string, b string, c string")
    got = [r[0] for r in df.select(charge_label(F.col("a"), F.col("b"), F.col("c"))).collect()]
    assert got == ["PL 160.10(1) - Robbery (Violent Felony)", "X - NA (NA)"]
    years = _one_col(spark, [2019, 2021, None], "y int", lambda c: year_label(c, date(2021, 8, 1)))
    assert years == ["2019", "2021 to date", None]


def test_bail_bands_edges(spark):
    amounts = [None, Decimal("1"), Decimal("2"), Decimal("500"), Decimal("500.50"), Decimal("1000.01"),
               Decimal("10000"), Decimal("10000.01")]
    got = _one_col(spark, amounts, "a decimal(12,2)", bail_band)
    assert got == ["No Bail Set", "No Bail Set", "2-500", "2-500", "No Bail Set", "No Bail Set",
                   "7501-10000", "Over 10000"]


def test_status_and_category(spark):
    got = _one_col(spark, ["ror", "Bail ", " Bail With Curfew", "Remand", None], "s string",
                   lambda c: canonical_status(c, RELEASE_STATUSES))
    assert got == ["ROR", "Bail", "Bail With Curfew", None, None]
    df = spark.createDataFrame([("Felony", 1), ("Felony", 0), ("Felony", None), ("Misdemeanor", 1), (None, 1)],
                               "c string, v int")
    got = [r[0] for r in df.select(refined_category(F.col("c"), F.col("v"))).collect()]
    assert got == ["Violent Felony", "Non-Violent Felony", "Felony", "Misdemeanor", None]
