"""Scans of the source tables, always with their declared schemas."""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession

from pretrial_analytics.schemas import SOURCES


def read_source(spark: SparkSession, name: str, location: str) -> DataFrame:
    """Scan source table ``name`` stored as Parquet under ``location``.

    ``location`` is a folder holding ``<name>.parquet``. The declared schema
    is imposed, so Catalyst can prune columns and push filters into the scan.
    """
    schema = SOURCES[name]
    return spark.read.schema(schema).parquet(f"{location.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class Sources:
    """The ten source tables that the published tables are built from."""

    arrest_feed: DataFrame
    arrest_current: DataFrame
    charge_catalog: DataFrame
    charge_modifiers: DataFrame
    case_summary: DataFrame
    arraignments: DataFrame
    dispositions: DataFrame
    convictions: DataFrame
    alert_links: DataFrame
    alert_levels: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> Sources:
        """All ten tables from one folder of Parquet files."""
        return cls(**{f.name: read_source(spark, f.name, location) for f in fields(cls)})

    @classmethod
    def from_frames(cls, frames: dict[str, DataFrame]) -> Sources:
        """Sources from DataFrames, each cast to its declared schema."""
        out = {}
        for f in fields(cls):
            schema = SOURCES[f.name]
            df = frames[f.name]
            out[f.name] = df.select([df[c.name].cast(c.dataType).alias(c.name) for c in schema])
        return cls(**out)
