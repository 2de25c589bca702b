"""Arrests during pending cases, computed with Spark.

The library reshapes a wide arrest feed into charge rows, matches statute
codes to a charge catalog, removes duplicate bookings, pairs each violent
arrest with the released court cases of the same person that were pending
on the offense date, and summarises the result in yearly report tables.
Every step is a DataFrame transformation built from Spark's own functions.
"""

from pretrial_analytics.analysis import Analysis, Tables
from pretrial_analytics.config import RunConfig
from pretrial_analytics.sources import Sources

__all__ = ["Analysis", "RunConfig", "Sources", "Tables"]
