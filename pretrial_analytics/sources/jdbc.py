"""Reading a whole table from a relational database in parallel key ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str,
    num_partitions: int,
    properties: dict[str, str] | None = None,
    bounds: tuple[int, int] | None = None,
) -> DataFrame:
    """Load ``table`` through JDBC, split into ``num_partitions`` ranges of a key.

    Spark turns the bounds into one ``WHERE`` range per partition; the first
    and last ranges are open-ended and NULL keys fall into the first, so every
    row is read exactly once whatever the bounds. When ``bounds`` is omitted
    they are read from the database with one ``MIN``/``MAX`` query.
    """
    props = dict(properties or {})
    if bounds is None:
        probe = (
            spark.read.format("jdbc")
            .options(url=url, **props)
            .option(
                "query",
                f"SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi FROM {table}",
            )
            .load()
            .first()
        )
        lo, hi = (probe[0], probe[1]) if probe is not None else (None, None)
        bounds = (int(lo) if lo is not None else 0, int(hi) if hi is not None else 0)
    lo, hi = bounds
    if hi <= lo:
        hi = lo + 1
    return (
        spark.read.format("jdbc")
        .options(url=url, dbtable=table, **props)
        .option("partitionColumn", partition_column)
        .option("lowerBound", str(lo))
        .option("upperBound", str(hi))
        .option("numPartitions", str(max(1, num_partitions)))
        .load()
    )
