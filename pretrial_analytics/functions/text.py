"""Text clean-up of identifiers and codes as they arrive from the feeds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Any run of Unicode white space, matched by the JVM regex engine.
_WHITE_RUN = r"(?U)\s+"
_EDGE_WHITE = r"(?U)^\s+|\s+$"


def blank_as_null(col: Column) -> Column:
    """NULL for an empty string, the value otherwise."""
    return F.when(col != F.lit(""), col)


def squish(col: Column) -> Column:
    """Trim, collapse inner white space to one space, and read blank as NULL.

    Idempotent: squishing a squished value returns it unchanged.
    """
    return blank_as_null(F.trim(F.regexp_replace(col, _WHITE_RUN, " ")))


def strip(col: Column) -> Column:
    """Remove leading and trailing white space (any Unicode space)."""
    return F.regexp_replace(col, _EDGE_WHITE, "")


def clean_upper(col: Column) -> Column:
    """Strip surrounding white space and upper-case (boroughs, classes)."""
    return F.upper(strip(col))


def clean_code(col: Column) -> Column:
    """Statute code as compared: trailing spaces removed, upper case, blank as NULL.

    Inner spaces are kept, because they are part of the code (``PL 1601001``).
    """
    return blank_as_null(F.upper(F.rtrim(col)))
