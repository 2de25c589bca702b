"""Statute keys that let feed charge codes meet catalog charge variants.

The feed sends compact codes such as ``PL 1601001``; the catalog prints
statutes such as ``PL 160.10(1)(a)``. Both are reduced to a common key of
article, section and first subsection, ``PL 160.10(1)``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def feed_statute_key(code: Column) -> Column:
    """Statute key of a right-trimmed, upper-case penal-law feed code.

    The body is the code without ``PL ``. The key is ``PL `` + body[1:3] + ``.``
    + body[4:5], followed by a subsection for the first matching rule
    (lengths are of the whole code):

    * length 9 ending in 1-9: the last character;
    * length 10 ending in 0 then 1-9: the last character;
    * length 10 ending in 1 then 0-9: the last two characters;
    * length 10 ending in 1-9 then a letter: body character 6.
    """
    body = F.replace(code, F.lit("PL "), F.lit(""))
    base = F.concat(
        F.lit("PL "), F.substring(body, 1, 3), F.lit("."), F.substring(body, 4, 2)
    )
    length = F.length(code)
    last1 = F.right(code, F.lit(1))
    last2 = F.right(code, F.lit(2))
    subsection = (
        F.when((length == 9) & last1.rlike("^[1-9]$"), last1)
        .when((length == 10) & last2.rlike("^0[1-9]$"), last1)
        .when((length == 10) & last2.rlike("^1[0-9]$"), last2)
        .when((length == 10) & last2.rlike("^[1-9][A-Za-z]$"), F.substring(body, 6, 1))
    )
    return F.when(
        subsection.isNotNull(), F.concat(base, F.lit("("), subsection, F.lit(")"))
    ).otherwise(base)


def catalog_statute_key(charge_clean: Column) -> Column:
    """Statute key of a catalog variant's printed statute.

    The attempt marker ``110/`` is removed first. A two-digit subsection
    closing at character 13 keeps 13 characters, a one-digit subsection
    closing at character 12 keeps 12, and anything else keeps the 9
    characters of article and section.
    """
    s = F.replace(charge_clean, F.lit("110/"), F.lit(""))
    c11, c12, c13 = F.substring(s, 11, 1), F.substring(s, 12, 1), F.substring(s, 13, 1)
    return (
        F.when(
            c11.rlike("^[1-9]$") & c12.rlike("^[0-9]$") & (c13 == F.lit(")")),
            F.left(s, F.lit(13)),
        )
        .when(c11.rlike("^[1-9]$") & (c12 == F.lit(")")), F.left(s, F.lit(12)))
        .otherwise(F.left(s, F.lit(9)))
    )


def modifier_flag(code: Column, letter: str) -> Column:
    """1 when the code ends with ``letter`` (X, H or T), else 0."""
    return F.coalesce(code.endswith(letter).cast("int"), F.lit(0))
