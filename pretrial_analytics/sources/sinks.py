"""Materialised tables and published report files.

Derived tables are written as Parquet and read back, which cuts the lineage:
later jobs start from the files instead of re-running the feed. Locations
default to the shared folder that the cluster names in
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's ``spark.checkpoint.dir``.

    When it is unset and Spark runs in local mode, a fresh folder is created
    and set for the session; on a cluster the setting is required.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    root = tempfile.mkdtemp(prefix="pretrial-checkpoints-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def table_root(spark: SparkSession, source_location: str) -> str:
    """Folder for the derived tables built from ``source_location``.

    Each source folder gets its own subfolder, so runs over different inputs
    never overwrite each other.
    """
    tag = hashlib.sha1(source_location.rstrip("/").encode()).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/pretrial_tables/{tag}"


def materialize(df: DataFrame, name: str, location: str) -> DataFrame:
    """Replace table ``name`` under ``location`` with ``df`` and read it back.

    The write is a whole-table overwrite committed by Spark's output
    committer, and every input of ``df`` is deterministic, so re-running
    after a stopped or failed attempt yields the same table.
    """
    path = f"{location.rstrip('/')}/{name}"
    df.write.mode("overwrite").parquet(path)
    spark = df.sparkSession
    return spark.read.schema(df.schema).parquet(path)


def write_report(df: DataFrame, path: str, fmt: str = "parquet", single_file: bool = True) -> str:
    """Publish ``df`` at ``path`` as Parquet or CSV, replacing older output.

    Aggregated reports are small, so by default each is written as a single
    file (in its row order). A report that lists rows and so grows with the
    data passes ``single_file=False`` and is written by all its partitions.
    Returns the path written.
    """
    fmt = fmt.lower()
    if fmt not in ("parquet", "csv"):
        raise ValueError(f"unsupported report format: {fmt}")
    writer = (df.coalesce(1) if single_file else df).write.mode("overwrite")
    if fmt == "csv":
        writer = writer.option("header", "true")
    writer.format(fmt).save(path)
    return path
