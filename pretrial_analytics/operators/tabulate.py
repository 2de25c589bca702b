"""Tabulation operators for report tables: distinct counts, shares, totals,
ranks and column profiles.

They run on aggregates whose size is bounded by the number of report cells
(years x labels), except ``distinct_histogram`` and ``profile_columns``,
which aggregate whole tables with partial (map-side) aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def distinct_histogram(
    df: DataFrame,
    by: Sequence[str],
    entity: str,
    name: str,
    null_is_value: bool = False,
) -> DataFrame:
    """Number of distinct ``entity`` values per value of ``by``.

    SQL's distinct count skips NULL; with ``null_is_value`` a NULL entity
    counts as one more value, as R's ``n_distinct`` does.
    """
    count = F.count_distinct(F.col(entity))
    if null_is_value:
        count = count + F.max(F.col(entity).isNull().cast("long"))
    return df.groupBy(*by).agg(count.cast("long").alias(name))


def group_total(value: str, group: Sequence[str]) -> Column:
    """Sum of ``value`` over the rows of its ``group`` (all rows when the
    group is empty), as a window column.

    Only for small, already aggregated frames (one row per report cell):
    the window gathers each group in one task.
    """
    return F.sum(value).over(Window.partitionBy(*group) if group else Window.partitionBy(F.lit(0)))


def append_totals(
    df: DataFrame,
    label_col: str,
    label: str,
    sum_cols: Sequence[str],
    fill: dict[str, object] | None = None,
) -> DataFrame:
    """Add one row labelled ``label`` holding the sums of ``sum_cols``.

    Other columns of the total row take their value from ``fill`` (NULL if
    absent). Sums of distinct counts are sums: a person in two years counts
    twice, which is what the reports show.
    """
    fill = fill or {}
    sums = df.agg(*[F.sum(c).alias(c) for c in sum_cols])
    total_cols = []
    for field in df.schema:
        if field.name == label_col:
            total_cols.append(F.lit(label).cast(field.dataType).alias(field.name))
        elif field.name in sum_cols:
            total_cols.append(F.coalesce(F.col(field.name), F.lit(0)).cast(field.dataType).alias(field.name))
        else:
            total_cols.append(F.lit(fill.get(field.name)).cast(field.dataType).alias(field.name))
    return df.unionByName(sums.select(*total_cols))


def top_n_with_ties(df: DataFrame, group: Sequence[str], order: Sequence[Column], n: int) -> DataFrame:
    """Rows whose rank within ``group`` under ``order`` is at most ``n``.

    Ties share the lowest rank, so a tie at the cut keeps every tied row.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn("_rank", F.rank().over(w)).filter(F.col("_rank") <= n).drop("_rank")


def average_rank(df: DataFrame, group: Sequence[str], value: str) -> Column:
    """Descending rank of ``value`` within ``group`` where tied rows get the
    mean of their positions, truncated: 9, 7, 7, 7 rank as 1, 3, 3, 3."""
    w = Window.partitionBy(*group).orderBy(F.col(value).desc())
    ties = F.count(F.lit(1)).over(Window.partitionBy(*group, value))
    return F.floor(F.rank().over(w) + (ties - F.lit(1)) / F.lit(2)).cast("int")


def entity_means(df: DataFrame, cols: Sequence[str], names: Sequence[str]) -> DataFrame:
    """Means of ``cols`` over the distinct rows of ``df``, rounded half to even
    to whole numbers. No row when ``df`` is empty."""
    distinct_rows = df.distinct()
    out = distinct_rows.agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.bround(F.avg(F.col(c).cast("double")), 0).alias(nm) for c, nm in zip(cols, names, strict=True)],
    )
    return out.filter(F.col("_n") > 0).drop("_n")


def sort_rows(df: DataFrame, keys: Sequence[tuple[str, bool]]) -> DataFrame:
    """Sort on ``(column, descending)`` keys with NULLs last in either direction."""
    return df.orderBy(
        *[F.col(c).desc_nulls_last() if desc else F.col(c).asc_nulls_last() for c, desc in keys]
    )


def profile_columns(
    df: DataFrame, numeric: Sequence[str], dates: Sequence[str], text: Sequence[str]
) -> DataFrame:
    """One profile row per column: min, quartiles, median, mean, max and NULL
    count of numeric and date columns (dates as days since 1970-01-01), and
    the row count of text columns.

    Quartiles are exact, interpolating linearly between order statistics.
    Every column is unpivoted into (column, value) pairs and profiled by one
    grouped aggregation, so the table is scanned once; text columns enter
    with no value and only their row count is kept.
    """
    values = [
        F.struct(F.lit(c).alias("column_name"), F.lit(False).alias("is_text"), F.col(c).cast("double").alias("v"))
        for c in numeric
    ]
    values += [
        F.struct(F.lit(c).alias("column_name"), F.lit(False).alias("is_text"), F.unix_date(F.col(c)).cast("double").alias("v"))
        for c in dates
    ]
    values += [
        F.struct(F.lit(c).alias("column_name"), F.lit(True).alias("is_text"), F.lit(None).cast("double").alias("v"))
        for c in text
    ]
    long = df.select(F.inline(F.array(*values)))
    quart = F.percentile(F.col("v"), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    stats = long.groupBy("column_name", "is_text").agg(
        F.min("v").alias("min"),
        quart.alias("_q"),
        F.avg("v").alias("mean"),
        F.max("v").alias("max"),
        F.count_if(F.col("v").isNull()).cast("long").alias("missing"),
        F.count(F.lit(1)).cast("long").alias("_rows"),
    )
    numeric_only = ~F.col("is_text")
    return stats.select(
        "column_name",
        "min",
        F.col("_q")[0].alias("q1"),
        F.col("_q")[1].alias("median"),
        F.col("_q")[2].alias("q3"),
        "mean",
        "max",
        F.when(numeric_only, F.col("missing")).alias("missing"),
        F.when(F.col("is_text"), F.col("_rows")).alias("rows"),
    )
