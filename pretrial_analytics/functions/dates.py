"""Parsing of the feed's text dates and times, and year labels of reports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
CLOCK_TIME = r"^[0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def parse_iso_date(text: Column) -> Column:
    """``yyyy-MM-dd`` text as a date; other forms and impossible dates give NULL.

    The pattern test comes first because a plain cast would also accept
    forms such as ``2019-2-3`` or a trailing time.
    """
    return F.when(text.rlike(ISO_DATE), text.try_cast("date"))


def parse_timestamp(date_text: Column, time_text: Column) -> Column:
    """Date text plus ``HH:mm:ss`` text as a zone-less timestamp, or NULL."""
    valid = date_text.rlike(ISO_DATE) & time_text.rlike(CLOCK_TIME)
    return F.when(valid, F.concat(date_text, F.lit(" "), time_text).try_cast("timestamp_ntz"))


def year_label(year: Column, as_of: date) -> Column:
    """A year as text; the run's own year is marked as unfinished."""
    return (
        F.when(year == F.lit(as_of.year), F.lit(f"{as_of.year} to date"))
        .otherwise(year.cast("string"))
    )
