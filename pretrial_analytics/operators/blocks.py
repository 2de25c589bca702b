"""Calendar blocks: aggregate over all events of an interval, or over all
intervals around an event, without pairing events with intervals.

Days are grouped into blocks of 1, 2, 4, ... days. A day lies in one block of
each size, and any interval is a union of a few disjoint blocks (about twice
the logarithm of its length). Values are therefore aggregated per key and
block on one side, and each row of the other side combines the few blocks it
meets. The work grows with the rows of both sides, never with their product.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Block sizes run to 2**11 days; longer intervals take several of the largest.
LEVELS = 12


def _block(level: int, index: Column) -> Column:
    return F.struct(F.lit(level).alias("level"), index.cast("int").alias("index"))


def blocks_of_day(day: Column) -> Column:
    """The blocks that hold ``day``, one of each size, as an array."""
    number = F.unix_date(day)
    return F.array(*[_block(level, F.shiftright(number, level)) for level in range(LEVELS)])


def blocks_of_span(first: Column, last: Column) -> Column:
    """Disjoint blocks that make up the days ``first`` to ``last``, both
    included, as an array; empty when ``last`` is before ``first``."""
    begin, stop = F.unix_date(first), F.unix_date(last) + F.lit(1)
    found = []
    for level in range(LEVELS - 1):
        # Whole blocks of this size from low up to high; only one at either
        # edge can be left over by the next larger size.
        low, high = F.shiftright(begin + F.lit(2**level - 1), level), F.shiftright(stop, level)
        found.append(F.when((low < high) & (low.bitwiseAND(F.lit(1)) == 1), _block(level, low)))
        found.append(F.when((low < high) & (high.bitwiseAND(F.lit(1)) == 1), _block(level, high - F.lit(1))))
    top = LEVELS - 1
    low, high = F.shiftright(begin + F.lit(2**top - 1), top), F.shiftright(stop, top)
    largest = F.when(low < high, F.sequence(low, high - F.lit(1))).otherwise(F.array().cast("array<int>"))
    return F.concat(
        F.array_compact(F.array(*found)), F.transform(largest, lambda index: _block(top, index))
    )
