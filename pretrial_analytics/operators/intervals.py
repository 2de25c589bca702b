"""Join of point events to the intervals of the same key that contain them.

Spark has no native range join. A plain equi-join on the key with a range
filter compares every event of a key with every interval of that key, which
is quadratic for a hot key such as a placeholder person id. Here both sides
are also keyed by a time bin: an event falls in one bin, an interval is
replicated into every bin it overlaps, and the equi-join runs on
(key, bin). A hot key is thereby spread over many shuffle partitions and
each event meets only the intervals near it in time. The exact range test
runs after the join.

Bins are clamped to a fixed window ``[origin, origin + max_bin * width)``:
events and intervals outside it share the edge bins, so no pair is lost,
and a far-future end date cannot make an interval explode into many bins.

A key can be so hot that even one of its bins is too much for a task. With
``hot_rows`` set, a (key, bin) group holding more events or more intervals
than that is split further. The larger side's rows are spread over several
salts by a hash of the row, one salt per ``hot_rows`` rows, and the other
side's are copied once per salt. A group that is large on both sides is split
on both.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pretrial_analytics.operators.joins import SALT, hot_key_salts, replicated, with_salt

BIN = "_interval_bin"
EVENT_SALT, INTERVAL_SALT = "_event_salt", "_interval_salt"


def _bin(day: Column, origin: date, width: int, max_bin: int) -> Column:
    raw = F.floor((F.unix_date(day) - F.lit((origin - date(1970, 1, 1)).days)) / F.lit(width))
    return F.least(F.greatest(raw, F.lit(0)), F.lit(max_bin)).cast("int")


def interval_join(
    events: DataFrame,
    intervals: DataFrame,
    key: str,
    point: str,
    start: str,
    end: str,
    origin: date,
    until: date,
    bin_days: int,
    hot_rows: int = 0,
) -> DataFrame:
    """Rows of ``events`` paired with every row of ``intervals`` such that the
    keys are equal and non-NULL and ``start <= point <= end``.

    Both bounds are inclusive; callers derive stricter tests from the output.
    Intervals with a NULL bound or an end before their start match nothing.
    ``origin`` and ``until`` set the clamp window of the time bins and
    ``bin_days`` their width; ``hot_rows`` (0 for off) splits hot groups. They change the cost, never the result.
    The output has the key once, then the other columns of both sides.

    ``events`` can be a stream. Its rows can't be counted ahead, so only groups
    with many intervals are split then.
    """
    width = max(1, int(bin_days))
    max_bin = max(0, (until - origin).days // width + 1)
    ev = events.filter(F.col(key).isNotNull() & F.col(point).isNotNull()).withColumn(
        BIN, _bin(F.col(point), origin, width, max_bin)
    )
    iv = (
        intervals.filter(
            F.col(key).isNotNull()
            & F.col(start).isNotNull()
            & F.col(end).isNotNull()
            & (F.col(start) <= F.col(end))
        )
        .withColumn(
            BIN,
            F.explode(
                F.sequence(_bin(F.col(start), origin, width, max_bin),
                           _bin(F.col(end), origin, width, max_bin))
            ),
        )
    )
    on = [key, BIN]
    if hot_rows > 0:
        iv, ev = _split_hot_groups(iv, ev, [key, BIN], int(hot_rows), INTERVAL_SALT)
        on.append(INTERVAL_SALT)
        if not events.isStreaming:
            ev, iv = _split_hot_groups(ev, iv, on, int(hot_rows), EVENT_SALT)
            on.append(EVENT_SALT)
    joined = ev.join(iv, on=on, how="inner")
    return joined.filter(
        (F.col(start) <= F.col(point)) & (F.col(point) <= F.col(end))
    ).drop(BIN, INTERVAL_SALT, EVENT_SALT)


def _split_hot_groups(
    many: DataFrame, few: DataFrame, on: list[str], hot_rows: int, salt: str
) -> tuple[DataFrame, DataFrame]:
    """Both sides with a column ``salt``: 0 everywhere except in groups with over
    ``hot_rows`` rows of ``many``. Those rows get one of several salts by a hash of
    the whole row, and the rows of ``few`` are copied to each of them."""
    hot = hot_key_salts(many, on, hot_rows)
    spread = with_salt(many, hot, on, many.columns)
    return spread.withColumnRenamed(SALT, salt), replicated(few, hot, on).withColumnRenamed(SALT, salt)
