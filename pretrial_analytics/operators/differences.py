"""Comparison of two versions of a table by key and column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DIFFERENCE = "change string, column_name string, old_values array<string>, new_values array<string>"


def table_differences(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """What changed from ``old`` to ``new``, which have the same columns.

    A key that only one of them has gives one row, ``added`` or ``removed``. For other keys,
    each column whose distinct values differ gives a ``changed`` row with both sets of
    values as sorted texts. NULLs are no values, and repeated rows do not matter. NULL in a
    key column equals NULL.

    Rows found on both sides drop out in the first step, so only keys with a difference are
    looked at column by column.
    """
    keys = list(keys)
    others = [c for c in old.columns if c not in keys]
    sides = old.withColumn("_side", F.lit(1)).unionByName(new.withColumn("_side", F.lit(2)))
    rows = sides.groupBy(*old.columns).agg(F.bit_or("_side").alias("_side"))
    # NULLs in keys are compared as values, through the struct.
    rows = rows.withColumn("_key", F.to_json(F.struct(*keys), {"ignoreNullFields": "false"}))
    differing = rows.filter("_side <> 3").select("_key").distinct()

    def values(column: str, side: int):
        held = F.when(F.col("_side").bitwiseAND(side) > 0, F.col(column).cast("string"))
        return F.array_sort(F.collect_set(held))

    seen = rows.join(differing, on="_key", how="left_semi").groupBy(*keys).agg(
        F.bit_or("_side").alias("_side"), *[values(c, side).alias(f"{c} {side}") for c in others for side in (1, 2)]
    )
    lone = F.when(F.col("_side") == 1, "removed").when(F.col("_side") == 2, "added")
    nothing = F.lit(None)
    whole = F.struct(lone.alias("change"), nothing.alias("column_name"), nothing.alias("old_values"), nothing.alias("new_values"))
    columns = [
        F.struct(F.lit("changed").alias("change"), F.lit(c).alias("column_name"), F.col(f"`{c} 1`").alias("old_values"), F.col(f"`{c} 2`").alias("new_values"))
        for c in others
    ]
    entry = f"array<struct<{', '.join(f.replace(' ', ':', 1) for f in DIFFERENCE.split(', '))}>>"
    changed = F.filter(F.array(*columns).cast(entry), lambda c: c["old_values"] != c["new_values"])
    return seen.select(*keys, F.inline(F.when(lone.isNull(), changed).otherwise(F.array(whole).cast(entry))))
