"""Join helpers that stay safe at scale: salted joins that spread hot keys over several tasks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SALT = "_salt"
SALTS = "_salts"


def hot_key_salts(facts: DataFrame, on: Sequence[str], hot_rows: int) -> DataFrame:
    """The hot values of the key columns ``on`` in ``facts``, each with its
    number of salts.

    A value is hot when more than ``hot_rows`` rows carry it; it gets one
    salt per ``hot_rows`` rows, so every task's share stays below that
    whatever the table's size. Counting runs with map-side partial counts.
    """
    counts = facts.groupBy(*on).agg(F.count(F.lit(1)).alias("_rows"))
    hot = counts.filter(F.col("_rows") > F.lit(hot_rows))
    for c in on:
        hot = hot.filter(F.col(c).isNotNull())
    return hot.select(*on, F.ceil(F.col("_rows") / F.lit(hot_rows)).cast("int").alias(SALTS))


def with_salt(facts: DataFrame, hot: DataFrame, on: Sequence[str], salt_from: Sequence[str]) -> DataFrame:
    """``facts`` with a ``SALT`` column: a hash of ``salt_from`` modulo the
    salts of a hot key, 0 for every other row. The hash makes the salt of a
    row the same on every re-run."""
    n = F.coalesce(F.col(SALTS), F.lit(1))
    return (
        facts.join(hot, on=list(on), how="left")
        .withColumn(SALT, F.pmod(F.xxhash64(*[F.col(c) for c in salt_from]), n).cast("int"))
        .drop(SALTS)
    )


def replicated(lookup: DataFrame, hot: DataFrame, on: Sequence[str]) -> DataFrame:
    """``lookup`` with a ``SALT`` column: one copy per salt of a hot key,
    a single copy with salt 0 for every other row."""
    n = F.coalesce(F.col(SALTS), F.lit(1))
    return (
        lookup.join(hot, on=list(on), how="left")
        .withColumn(SALT, F.explode(F.sequence(F.lit(0), n - F.lit(1))))
        .drop(SALTS)
    )


def _salted_sides(
    facts: DataFrame,
    lookup: DataFrame,
    on: str,
    salt_from: Sequence[str],
    buckets: int,
    hot_rows: int | None,
) -> tuple[DataFrame, DataFrame]:
    buckets = max(1, int(buckets))
    if not hot_rows:
        salted = facts.withColumn(
            SALT, F.pmod(F.xxhash64(*[F.col(c) for c in salt_from]), F.lit(buckets)).cast("int")
        )
        copies = lookup.withColumn(SALT, F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))))
        return salted, copies
    hot = hot_key_salts(facts, [on], int(hot_rows))
    return with_salt(facts, hot, [on], salt_from), replicated(lookup, hot, [on])


def salted_semi_join(
    facts: DataFrame,
    keys: DataFrame,
    on: str,
    salt_from: Sequence[str],
    buckets: int,
    how: str = "left_semi",
    hot_rows: int | None = None,
) -> DataFrame:
    """Semi (or anti) join of ``facts`` to the distinct values of ``keys[on]``,
    with the key salted so that one very frequent value is spread over many
    tasks instead of landing in one.

    Each fact row gets a salt from a hash of ``salt_from``; each key is
    copied once per salt. With ``hot_rows`` set, only keys carried by more
    than ``hot_rows`` fact rows are salted and copied, once per ``hot_rows``
    rows; with None or 0 every key gets ``buckets`` salts. Rows with a NULL key never match.
    """
    distinct_keys = keys.select(on).filter(F.col(on).isNotNull()).distinct()
    salted_facts, salted_keys = _salted_sides(facts, distinct_keys, on, salt_from, buckets, hot_rows)
    return salted_facts.join(salted_keys, on=[on, SALT], how=how).drop(SALT)


def salted_left_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: str,
    salt_from: Sequence[str],
    buckets: int,
    hot_rows: int | None = None,
) -> DataFrame:
    """Left join of ``facts`` to ``lookup`` (one row per ``on`` value), with
    the key salted so that a very frequent value is spread over many tasks. Lookup rows are copied once per salt of their key
    (only hot keys with ``hot_rows`` set, see ``salted_semi_join``); rows
    of ``facts`` with a NULL key keep NULL lookup columns."""
    present = lookup.filter(F.col(on).isNotNull())
    salted, copies = _salted_sides(facts, present, on, salt_from, buckets, hot_rows)
    return salted.join(copies, on=[on, SALT], how="left").drop(SALT)
