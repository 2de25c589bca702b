"""Intermediate tables on the storage that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from pretrial_analytics.sources.sinks import checkpoint_root


def new_folder(df: DataFrame, name: str) -> str:
    """A path for a new table in the session's checkpoint folder."""
    return f"{checkpoint_root(df.sparkSession)}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame) -> DataFrame:
    """The same rows, written once; a lost executor costs no recomputation."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()
