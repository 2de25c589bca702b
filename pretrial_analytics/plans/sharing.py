"""Release outcomes that can be passed on without telling anyone's case."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pretrial_analytics.sources.sinks import checkpoint_root

VALUES = ("arraigned", "bail", "convictions")
_CELL = ["release_status", "cell"]


def _splits(cases: DataFrame, least_persons: int) -> DataFrame:
    """Per cell that can be split, the value and the bound that part its persons most evenly.

    Persons on each side of every possible bound follow from the smallest and largest value
    of each person, added up over the cell's different values.
    """
    reach = cases.groupBy(*_CELL, "person").agg(*[f(v).alias(f"{f.__name__}_{v}") for f in (F.min, F.max) for v in VALUES])
    number = "decimal(20,2)"
    ends = [
        F.struct(F.lit(k).alias("axis"), F.col(f"{side}_{v}").cast(number).alias("bound"), F.lit(side == "min").cast("int").alias("begin"), F.lit(side == "max").cast("int").alias("end"))
        for k, v in enumerate(VALUES)
        for side in ("min", "max")
    ]
    per_bound = reach.select(*_CELL, F.inline(F.array(*ends))).groupBy(*_CELL, "axis", "bound").agg(F.sum("begin").alias("begin"), F.sum("end").alias("end"))
    axis = Window.partitionBy(*_CELL, "axis")
    so_far = axis.orderBy("bound").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sides = per_bound.select(
        *_CELL, "axis", "bound", F.sum("begin").over(so_far).alias("up_to"), (F.sum("end").over(axis) - F.sum("end").over(so_far)).alias("above")
    )
    evenness = F.struct(F.least("up_to", "above"), -F.col("axis"), -F.col("bound"))
    return sides.filter(F.least("up_to", "above") >= least_persons).groupBy(*_CELL).agg(F.max_by(F.struct("axis", "bound"), evenness).alias("split"))


def shareable_cases(liberty_cases: DataFrame, least_persons: int = 10) -> DataFrame:
    """Released cases in groups of at least ``least_persons`` persons of one release status,
    with the ranges of their values and how many led to a violent arrest.

    All cases of a status start as one cell. Every cell that leaves enough persons on both
    sides of some value is split there, and so are its parts, all cells at once in each
    round. The ranges of two groups therefore never share a case, and none can be narrowed.
    Cases without a person count as one person's. A status with too few persons is left out.
    """
    checkpoint_root(liberty_cases.sparkSession)
    found = liberty_cases.select(
        "case_id",
        "release_status",
        F.coalesce("person_id", F.lit("")).alias("person"),
        F.unix_date("arraign_date").alias("arraigned"),
        F.coalesce("bail_amount", F.lit(0).cast("decimal(12,2)")).alias("bail"),
        "convictions",
        (F.col("violent_arrests") > 0).cast("long").alias("rearrested"),
    )
    cases = found.distinct().withColumn("cell", F.lit("")).checkpoint()
    finished = []
    while not (splits := _splits(cases, least_persons).checkpoint()).isEmpty():
        finished.append(cases.join(splits, on=_CELL, how="left_anti"))
        value = F.element_at(F.array(*[F.col(v).cast("decimal(20,2)") for v in VALUES]), F.col("split.axis") + 1)
        side = F.when(value > F.col("split.bound"), "+").otherwise("-")
        cases = cases.join(splits, on=_CELL, how="inner").withColumn("cell", F.concat("cell", side)).drop("split").checkpoint()
    for part in finished:
        cases = cases.unionByName(part)
    groups = cases.groupBy(*_CELL).agg(
        F.date_from_unix_date(F.min("arraigned")).alias("arraigned_from"),
        F.date_from_unix_date(F.max("arraigned")).alias("arraigned_to"),
        *[f(v).alias(f"{v}_{end}") for v in VALUES[1:] for f, end in ((F.min, "from"), (F.max, "to"))],
        F.count(F.lit(1)).alias("cases"),
        F.count_distinct("person").alias("persons"),
        F.sum("rearrested").alias("rearrested_cases"),
    )
    return groups.filter(F.col("persons") >= least_persons).drop("cell")
