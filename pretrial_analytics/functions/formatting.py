"""Formatting of shares and labels for the published report tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def percent_text(part: Column, whole: Column) -> Column:
    """``part / whole`` as text with two decimals and a percent sign.

    ``10000 * part / whole`` is rounded half to even to a whole number of
    hundredths of a percent before printing, so 1/3 prints ``33.33%``.
    NULL when ``whole`` is zero or NULL.
    """
    hundredths = F.bround(F.try_divide(part.cast("double") * F.lit(10000.0), whole), 0)
    return F.when(
        hundredths.isNotNull(), F.format_string("%.2f%%", hundredths / F.lit(100.0))
    )


def charge_label(code: Column, text: Column, category: Column) -> Column:
    """``code - text (category)``, printing a missing part as ``NA``."""
    na = F.lit("NA")
    return F.concat(
        F.coalesce(code, na),
        F.lit(" - "),
        F.coalesce(text, na),
        F.lit(" ("),
        F.coalesce(category, na),
        F.lit(")"),
    )
