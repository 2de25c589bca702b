"""Column expressions built from Spark's own functions.

Each helper takes and returns ``Column`` objects, so the work stays inside
whole-stage code generation; nothing here runs Python per row.
"""

from pretrial_analytics.functions.dates import parse_iso_date, parse_timestamp, year_label
from pretrial_analytics.functions.formatting import charge_label, percent_text
from pretrial_analytics.functions.statutes import (
    catalog_statute_key,
    feed_statute_key,
    modifier_flag,
)
from pretrial_analytics.functions.text import blank_as_null, clean_code, clean_upper, squish, strip

__all__ = [
    "blank_as_null",
    "catalog_statute_key",
    "charge_label",
    "clean_code",
    "clean_upper",
    "feed_statute_key",
    "modifier_flag",
    "parse_iso_date",
    "parse_timestamp",
    "percent_text",
    "squish",
    "strip",
    "year_label",
]
