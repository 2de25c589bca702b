"""Personal data in texts, with fixed patterns and a weakly supervised classifier.

Emails, IP addresses, card and phone numbers follow fixed patterns and checks. Other
account names, keys and passwords have no fixed form, so no labelled spans exist to
learn them from. Several labelers (patterns, word lists and the word before) vote on
every candidate or abstain. Expectation-maximisation estimates from all votes how
reliable each labeler is, and the resulting probabilities train a logistic regression
on the candidate's form, which decides. A value assigned to a secret's name, as in
``password: correcthorse``, needs no such evidence: it is taken unless it is a call in
program code. Only for web addresses the classifier decides then, too.

All work on texts is in DataFrame functions. Only counts of vote and form
combinations, whose number is fixed by the labelers and not by the data, reach the
program that fits the two models.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EMAIL, IP, CARD, PHONE, ACCOUNT = KINDS = ("email", "ip", "card", "phone", "account")

#: Words that name a secret or an account, in the candidate or just before it.
SECRET_WORDS = ("password", "passwd", "pwd", "secret", "token", "apikey", "api_key", "login")
CONTEXT_WORDS = ("password", "passwd", "key", "token", "secret", "login", "account", "user", "id")
#: Known beginnings of issued keys.
KEY_PREFIXES = ("AKIA", "ASIA", "ghp_", "xoxb-", "sk_live_", "AIza")

_NAMES = f"(?:{'|'.join((*SECRET_WORDS, 'username', 'account'))})[\"']?"
#: The name of a secret up to the sign before its value. "user:" also opens turns of a dialogue, so it takes "=".
ASSIGNED = rf"(?i:{_NAMES}[ \t]*+(?::=|=>|[=:])(?![=:>])|(?:password|passwd|pwd)[ \t]++is(?=[ \t])|user[\"']?[ \t]*+=(?![=>]))"
_CALL = r"^(?:\S*[=:])?[A-Za-z_][A-Za-z_.]*\("

#: A match starts where a run of its characters does, or where the last match ended,
#: and takes whole runs at once, so long texts cost no repeated attempts.
PATTERNS = {
    EMAIL: r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    IP: r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    CARD: r"(?<![0-9])[0-9](?:[\x20-]?[0-9]){12,}+",
    PHONE: r"\+[0-9][\x20().0-9-]+[0-9]",
    # Long words with a digit, unless they name the secret that follows; and what is assigned to a secret's name.
    # Looking at the first letter of the names spares most places in a text the search for them.
    ACCOUNT: rf"(?<!\S)(?=[^\s0-9]*+[0-9])(?!\S*(?i:{_NAMES})(?:[=:]++(?!\S)|[ \t]++[=:]))\S{{8,}}+"
    rf"|(?=[AaLlPpSsTtUu]){ASSIGNED}[ \t]*+(?:\"[^\"\n]{{4,}}+\"|'[^'\n]{{4,}}+'|\S{{4,}}+)",
}
_BYTE_PARTS = r"^0*(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])(?:\.0*(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])){3}$"

SPAN = "struct<start:int,end:int,value:string,before:string>"
#: Arrays are built and texts cut in blocks of so many spans.
BLOCK = 256


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def _blocks(items: Column) -> Column:
    """``items``, which must be computed already, in pieces of ``BLOCK``, in order; the last may be empty."""
    return F.transform(F.sequence(F.lit(0), F.floor(F.size(items) / BLOCK).cast("int")), lambda k: F.slice(items, k * BLOCK + 1, BLOCK))


def _running(items: Column, number: Callable[[Column], Column], combine: Callable[[Column, Column], Column]) -> Column:
    """Each item's ``number`` (none negative) combined with all before it, by a sum or a maximum.

    ``items`` must be computed already, as every block reads them. Arrays grow by being
    copied, so blocks are combined by themselves first, then carry on from each other.
    """

    def last(items: Column) -> Column:
        return F.coalesce(F.get(items, F.size(items) - 1), F.lit(0))

    def grown(own: Column, number: Callable[[Column], Column]) -> Column:
        return F.aggregate(own, F.array().cast("array<int>"), lambda done, x: F.concat(done, F.array(combine(last(done), number(x)))))

    def carried(blocks: Column) -> Column:
        before = F.slice(F.concat(F.array(F.lit(0)), grown(blocks, last)), 1, F.size(blocks))
        return F.flatten(F.zip_with(blocks, before, lambda block, start: F.transform(block, lambda x: combine(start, x))))

    return F.when(F.size(items) <= BLOCK, grown(items, number)).otherwise(_let(F.transform(_blocks(items), lambda block: grown(block, number)), carried))


def pattern_spans(text: Column, pattern: str) -> Column:
    """All matches of ``pattern``: start and end in characters, the match, and up to 16 characters before."""

    def located(found: Column) -> Column:
        gaps = F.slice(F.split(text, pattern, -1), 1, F.size(found))
        return _let(F.zip_with(found, gaps, lambda value, gap: F.struct(value.alias("value"), gap.alias("gap"))), placed)

    def placed(pairs: Column) -> Column:
        ends = _running(pairs, lambda p: F.length(p["gap"]) + F.length(p["value"]), operator.add)

        def span(pair: Column, end: Column) -> Column:
            start, before = end - F.length(pair["value"]), F.substring(pair["gap"], -16, 16)
            return F.struct(start.alias("start"), end.alias("end"), pair["value"].alias("value"), before.alias("before")).cast(SPAN)

        return F.zip_with(pairs, ends, span)

    return _let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda found: F.when(F.size(found) > 0, located(found)).otherwise(F.array().cast(f"array<{SPAN}>")))


def apart_from(spans: Column, others: Column) -> Column:
    """Those of ``spans`` that overlap none of ``others``; ``spans`` are in order and apart from each other.

    A span is apart if as many of the others end by its start as begin before its end.
    All starts and ends are sorted once, so that both counts are running sums.
    """
    other_end, start, end, other_start = range(4)  # the order of those at one place

    def marks(items: Column, place: str, kind: int) -> Column:
        return F.transform(items, lambda s: F.struct(s[place].alias("at"), F.lit(kind).alias("kind")))

    def counts(sorted_marks: Column, counted: int, wanted: int) -> Column:
        sums = _running(sorted_marks, lambda m: (m["kind"] == counted).cast("int"), operator.add)
        both = F.zip_with(sorted_marks, sums, lambda m, n: F.struct(m["kind"].alias("kind"), n.alias("n")))
        return F.transform(F.filter(both, lambda b: b["kind"] == wanted), lambda b: b["n"])

    def kept(sorted_marks: Column) -> Column:
        is_apart = F.zip_with(counts(sorted_marks, other_end, start), counts(sorted_marks, other_start, end), lambda ended, begun: ended == begun)
        both = F.zip_with(spans, is_apart, lambda s, a: F.struct(s.alias("span"), a.alias("apart")))
        return F.transform(F.filter(both, lambda b: b["apart"]), lambda b: b["span"])

    all_marks = F.concat(marks(others, "end", other_end), marks(spans, "start", start), marks(spans, "end", end), marks(others, "start", other_start))
    return F.when((F.size(spans) == 0) | (F.size(others) == 0), spans).otherwise(_let(F.sort_array(all_marks), kept))


def _named(spans: Column, kind: str) -> Column:
    return F.transform(spans, lambda s: F.struct(F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))


def fixed_spans(text: Column) -> Column:
    """Emails, IP addresses, card and phone numbers as an array of (kind, start, end)."""

    def digits(span: Column) -> Column:
        return F.regexp_replace(span["value"], "[^0-9]", "")

    checks = {
        EMAIL: lambda s: F.lit(True),
        IP: lambda s: s["value"].rlike(_BYTE_PARTS),
        CARD: lambda s: (F.length(digits(s)) <= 19) & F.call_function("luhn_check", digits(s)),
        PHONE: lambda s: F.length(digits(s)).between(9, 15),
    }
    none = F.array().cast(f"array<{SPAN}>")
    found = []
    for kind, check in checks.items():
        spans = pattern_spans(text, PATTERNS[kind])
        if kind in (EMAIL, PHONE):  # most texts lack the sign and need no search
            spans = F.when(F.contains(text, F.lit("@" if kind == EMAIL else "+")), spans).otherwise(none)
        found.append(_named(F.filter(spans, check), kind))
    return F.concat(*found)


def candidates(text: Column) -> Column:
    """Words that may be accounts, keys or passwords; a name set apart from its value by blanks counts as before it."""

    def value_only(span: Column) -> Column:
        name = F.regexp_extract(span["value"], rf"^{ASSIGNED}[ \t]*+", 0)
        lead = F.when(name.rlike(r"[ \t]"), name).otherwise("")
        value = F.substring(span["value"], F.length(lead) + 1, F.length(span["value"]))
        before = F.substring(F.concat(span["before"], lead), -16, 16)
        return F.struct((span["start"] + F.length(lead)).alias("start"), span["end"].alias("end"), value.alias("value"), before.alias("before")).cast(SPAN)

    return F.transform(pattern_spans(text, PATTERNS[ACCOUNT]), value_only)


def named(span: Column) -> Column:
    """Whether the candidate is assigned to the name of a secret or an account."""
    return span["before"].rlike(rf"{ASSIGNED}[ \t]*$") | span["before"].rlike(r"(?i)(?:password|passwd|pwd)[ \t]+is[ \t]+$") | span["value"].rlike(ASSIGNED)


def votes(span: Column) -> Column:
    """Each labeler's vote on a candidate: 1 for personal, -1 against, 0 for none."""
    value, before = span["value"], F.lower(span["before"])

    def any_of(column: Column, words: tuple[str, ...], pattern: str) -> Column:
        return column.rlike(pattern.format("|".join(words)))

    numbers = F.length(F.regexp_replace(value, "[^0-9]", ""))
    return F.array(
        F.when(value.rlike(r"(?:^|[=:])[\"']?(?:[A-Z0-9]{16,}|[0-9a-f]{16,})[\"']?$") & value.rlike("[A-Za-z]"), 1).when(value.rlike("^[0-9.,:/-]+$"), -1).otherwise(0),
        F.when(any_of(F.lower(value), SECRET_WORDS, "(?:{})[\"']?[=:]"), 1).when(any_of(value, KEY_PREFIXES, "(?:^|[=:])[\"']?(?:{})"), 1).otherwise(0),
        F.when(any_of(before, CONTEXT_WORDS, r"(?:\b|_)(?:{})[\"']?(?: is)?\s*(?:[:=]\s*|\s)$"), 1).otherwise(0),
        F.when(value.rlike("://|@") | value.rlike(_CALL) | value.rlike(r"[,.;!?)]{2,}$"), -1).otherwise(0),
        F.when(named(span) & (numbers < 4), 0).when(numbers * 5 < F.length(value), -1).when((numbers >= 4) & value.rlike("[A-Za-z]"), 1).otherwise(0),
    )


def form(span: Column) -> Column:
    """Yes-or-no features of a candidate for the classifier."""
    value = span["value"]
    return F.array(
        value.rlike("[A-Za-z]"), value.rlike("[=:]"), value.rlike("@|://"), F.length(value) >= 16, F.length(value) >= 40,
        value.rlike("[0-9][A-Za-z]+[0-9]"), value.rlike("^[A-Z0-9]+$"), value.rlike("[0-9]{5}"), value.rlike("[^\\x00-\\x7F]"), value.rlike("[,.;!?)]$"),
        named(span),
    )


def _posteriors(counts: dict[tuple[int, ...], int], rounds: int = 50) -> dict[tuple[int, ...], float]:
    """Probability that a candidate with these votes is personal, by expectation-maximisation."""
    chance = {v: 1 / (1 + math.exp(-2 * sum(v))) for v in counts}
    labelers = range(len(next(iter(counts), ())))
    for _ in range(rounds):
        mass = [sum(n * (p if y else 1 - p) for (v, n), p in zip(counts.items(), chance.values(), strict=True)) for y in (0, 1)]
        rate = [
            [{vote: (1 + sum(n * (chance[v] if y else 1 - chance[v]) for v, n in counts.items() if v[k] == vote)) / (3 + mass[y]) for vote in (-1, 0, 1)} for k in labelers]
            for y in (0, 1)
        ]
        for v in counts:
            odds = math.log((mass[1] + 1) / (mass[0] + 1)) + sum(math.log(rate[1][k][v[k]] / rate[0][k][v[k]]) for k in labelers)
            chance[v] = 1 / (1 + math.exp(-max(-500.0, min(500.0, odds))))
    return chance


def train_classifier(docs: DataFrame, rounds: int = 300) -> list[float]:
    """Weights of the form features and an intercept, learned from all candidates of ``docs``.

    Without candidates, the weights are zero and the intercept rules everything out.
    """
    spans = docs.select(F.explode(candidates(F.coalesce(F.col("text").cast("string"), F.lit("")))).alias("span"))
    rows = spans.groupBy(votes(F.col("span")).alias("votes"), form(F.col("span")).alias("form")).count().collect()
    by_votes: dict[tuple[int, ...], int] = {}
    for row in rows:
        by_votes[tuple(row["votes"])] = by_votes.get(tuple(row["votes"]), 0) + row["count"]
    chance = _posteriors(by_votes)
    total = sum(by_votes.values())
    width = len(rows[0]["form"]) if rows else 11
    weights = [0.0] * width + [-1.0]
    examples = [([float(x) for x in r["form"]] + [1.0], r["count"] / total, chance[tuple(r["votes"])]) for r in sorted(rows, key=lambda r: (r["form"], r["votes"]))]
    for _ in range(rounds if rows else 0):
        slope = [1e-4 * w for w in weights]
        for features, share, target in examples:
            off = share * (1 / (1 + math.exp(-sum(w * x for w, x in zip(weights, features, strict=True)))) - target)
            slope = [s + off * x for s, x in zip(slope, features, strict=True)]
        weights = [w - 2.0 * s for w, s in zip(weights, slope, strict=True)]
    return weights


def account_spans(text: Column, fixed: Column, weights: list[float]) -> Column:
    """The accounts beside the ``fixed`` spans: those named as such, and those that the classifier finds."""

    def accepted(span: Column) -> Column:
        features = form(span)
        score = sum((F.when(features[k], w).otherwise(0.0) for k, w in enumerate(weights[:-1])), F.lit(weights[-1]))
        return F.when(named(span) & ~F.contains(span["value"], F.lit("://")), ~span["value"].rlike(_CALL)).otherwise(score > 0)

    return _let(_named(F.filter(candidates(text), accepted), ACCOUNT), lambda spans: apart_from(spans, fixed))


def with_spans(docs: DataFrame, name: str, weights: list[float]) -> DataFrame:
    """``docs`` with all spans of ``text`` as column ``name``, the fixed ones first.

    The columns are made one after the other, as a single nested expression would be too deep to resolve.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.withColumn(name, fixed_spans(text)).withColumn(name, F.concat(name, account_spans(text, F.col(name), weights)))


def find_personal_data(docs: DataFrame, weights: list[float] | None = None) -> DataFrame:
    """doc_id and ``spans`` (kind, start, end in characters; end excluded) of each row of ``docs``.

    Spans are listed by kind, then start. Spans of different kinds may overlap, but an
    account never overlaps another kind. Null and empty texts have no spans; other
    columns are ignored. Without ``weights``, the classifier is trained on ``docs``.
    """
    weights = weights or train_classifier(docs)
    return with_spans(docs.select(F.col("doc_id").cast("long"), "text"), "spans", weights).drop("text")


def replace_spans(text: Column, spans: Column) -> Column:
    """``text`` with each of ``spans`` replaced by its kind in brackets; overlapping ones become one, named for the first."""

    def replaced(spans: Column) -> Column:
        # Each span that begins after all before it have ended closes a gap, which stays.
        ends = F.concat(F.array(F.lit(0)), _running(spans, lambda s: s["end"], F.greatest))
        gaps = F.zip_with(spans, F.slice(ends, 1, F.size(spans)), lambda s, end: F.struct(end.alias("from"), s["start"].alias("to"), s["kind"].alias("kind")))
        parts = F.flatten(_let(F.filter(gaps, lambda g: g["to"] >= g["from"]), lambda apart: F.transform(_blocks(apart), block_parts)))
        return F.concat(F.array_join(parts, ""), F.substring(text, F.array_max(F.transform(spans, lambda s: s["end"])) + 1, F.length(text)))

    def block_parts(gaps: Column) -> Column:
        # Finding a place in a text takes time in proportion to it, so a block's gaps are cut from the block's own part.
        first = F.get(gaps, F.lit(0))["from"]
        part = F.substring(text, first + 1, F.get(gaps, F.size(gaps) - 1)["to"] - first)

        def kept(own: Column) -> Column:
            return F.transform(gaps, lambda g: F.concat(F.substring(own, g["from"] - first + 1, g["to"] - g["from"]), F.lit("["), g["kind"], F.lit("]")))

        return _let(part, kept)

    in_order = F.sort_array(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    return F.when(F.size(spans) > 0, _let(in_order, replaced)).otherwise(text)


def mask_personal_data(docs: DataFrame, weights: list[float] | None = None) -> DataFrame:
    """``docs`` with each span of personal data in ``text`` replaced by its kind in brackets.

    Overlapping spans become one, named for the first. All rows and other columns stay.
    """
    weights = weights or train_classifier(docs)
    spans = max(docs.columns, key=len) + "_spans"  # longer than any name in use
    return with_spans(docs, spans, weights).withColumn("text", replace_spans(F.col("text"), F.col(spans))).drop(spans)
