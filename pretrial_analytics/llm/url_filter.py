"""Judge web addresses by a list of sites and by the words they are made of.

A rule for a site settles every address that it fits. Other addresses are searched for
unwanted terms with an Aho-Corasick automaton, which finds all terms in one pass over
the address. One strict term rejects it, and so do several different soft ones, which
are harmless alone. A term counts only as a whole word: "window" holds no "win".
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from typing import NamedTuple

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"


class SiteRule(NamedTuple):
    """Fits ``host`` and all its subdomains where the path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


#: One of these words in an address marks it as unwanted: pornography, gambling, drug sales, pirated software.
STRICT_TERMS = (
    "porn", "porno", "pornos", "xxx", "xvideos", "hentai", "milf", "blowjob", "camgirl", "camgirls", "escorts", "nudes",
    "casino", "casinos", "kasino", "sportsbook", "viagra", "cialis", "levitra", "warez", "keygen",
)
#: Words that mark an address only together with another one of them.
SOFT_TERMS = (
    "adult", "adults", "x", "xx", "sex", "sexy", "nude", "naked", "erotic", "fetish", "escort", "webcam", "webcams", "girls", "dating",
    "bet", "bets", "betting", "poker", "slots", "jackpot", "roulette", "lottery", "bingo", "win", "winner", "bonus",
    "cheap", "discount", "free", "pill", "pills", "pharmacy", "meds", "drugs", "replica",
    "ad", "ads", "adserver", "banner", "track", "tracker", "tracking", "click", "clicks", "popup", "affiliate",
    "spam", "farm", "seo", "backlink", "backlinks", "crack", "torrent", "torrents", "loan", "loans", "payday", "crypto",
)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of an address; both empty without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + F.lit(3), F.length(url)))
    rest = F.coalesce(rest, F.lit(""))
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    path = F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def fitting_rule(host: Column, path: Column, rules: Collection[SiteRule]) -> Column:
    """Name and verdict of the longest rule that fits, as a struct; null when none does.

    Of rules of one length, the first given wins.
    """
    found = F.lit(None)
    for rule in sorted(rules, key=lambda r: len(r.name)):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found.cast("struct<name:string,verdict:string>")


def count_terms(address: Column, strict: Collection[str] = STRICT_TERMS, soft: Collection[str] = SOFT_TERMS) -> Column:
    """How many different strict and soft terms stand in ``address`` as whole words.

    Case is ignored. Letters and digits next to a term make it part of a longer word.
    """
    weights = {term.lower(): True for term in soft} | {term.lower(): False for term in strict}

    @F.pandas_udf("strict int, soft int")
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        terms = ahocorasick.Automaton()
        for term in weights:
            terms.add_word(term, term)
        terms.make_automaton()
        for batch in batches:
            rows = []
            for text in batch.fillna("").str.lower():
                found = {
                    term
                    for last, term in (terms.iter(text) if len(terms) else ())
                    if not text[last + 1 : last + 2].isalnum() and not text[max(last - len(term), 0) : last - len(term) + 1].isalnum()
                }
                is_soft = sum(weights[term] for term in found)
                rows.append((len(found) - is_soft, is_soft))
            yield pd.DataFrame(rows, columns=["strict", "soft"], dtype="int32")

    return counted(address)


def judge_urls(
    pages: DataFrame,
    rules: Collection[SiteRule] = (),
    strict: Collection[str] = STRICT_TERMS,
    soft: Collection[str] = SOFT_TERMS,
    soft_limit: int = 2,
) -> DataFrame:
    """Verdict on the ``url`` of every row of ``pages``, which also has a ``page_id``.

    Returns page_id, host, path, the name of the site ``rule`` that fits best (or null),
    ``strict_terms`` and ``soft_terms`` (different ones found in host and path) and the
    ``verdict``: the rule's, else block for a strict term or ``soft_limit`` soft ones, else
    allow. A null url, or one without ``://``, has an empty host and path and is allowed.
    Repeated rows each get their verdict; other columns are ignored.
    """
    host, path = host_and_path(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    judged = parts.withColumn("terms", count_terms(F.concat("host", "path"), strict, soft)).withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules))
    unwanted = (F.col("terms.strict") > 0) | (F.col("terms.soft") >= soft_limit)
    return judged.select(
        "page_id",
        "host",
        "path",
        F.col("rule.name").alias("rule"),
        F.coalesce("rule.verdict", F.when(unwanted, BLOCK).otherwise(ALLOW)).alias("verdict"),
        F.col("terms.strict").alias("strict_terms"),
        F.col("terms.soft").alias("soft_terms"),
    )
