"""Groups of rows that one task compares: split when large, read whole when small."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows of a group that are compared in one piece; a larger group is cut into chunks.
CHUNK_ROWS = 8192


def split_groups(rows: DataFrame, keys: list[str], spread_by: str, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Deal ``rows`` so that each group of ``keys`` arrives together and sorted.

    A group of over ``chunk_rows`` rows is cut into chunks by a hash of
    ``spread_by``, and each pair of chunks becomes a group of its own, so that all
    pairs of rows still meet while no task gets the whole group. The added columns:
    ``chunk`` of a row, and the pair ``chunk_a`` <= ``chunk_b`` it is dealt to.
    """
    sizes = rows.groupBy(*keys).count().where(F.col("count") > chunk_rows)
    sizes = sizes.select(*[F.col(k).alias(f"large_{k}") for k in keys], F.ceil(F.col("count") / chunk_rows).cast("int").alias("chunks"))
    same = [rows[k] == sizes[f"large_{k}"] for k in keys]
    dealt = rows.join(sizes, same, "left").withColumn("chunks", F.coalesce("chunks", F.lit(1)))
    dealt = dealt.withColumn("chunk", F.pmod(F.xxhash64(spread_by), "chunks").cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
    dealt = dealt.select(*rows.columns, "chunk", F.least("chunk", "other").alias("chunk_a"), F.greatest("chunk", "other").alias("chunk_b"))
    together = [*keys, "chunk_a", "chunk_b"]
    return dealt.repartition(*together).sortWithinPartitions(*together)


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of complete groups from batches sorted by ``keys``, and where each group starts.

    The second array has one entry more than groups.
    """
    held: list[pa.RecordBatch] = []
    last = None

    def table() -> tuple[pa.Table, np.ndarray]:
        rows = pa.Table.from_batches(held).combine_chunks()
        new = np.zeros(len(rows), bool)
        new[0] = True
        for key in keys:
            values = rows[key].to_numpy()
            new[1:] |= values[1:] != values[:-1]
        return rows, np.append(np.flatnonzero(new), len(rows))

    for batch in batches:
        if not len(batch):
            continue
        columns = [batch[key].to_numpy(zero_copy_only=False) for key in keys]
        final = tuple(c[-1] for c in columns)
        # Rows of the batch's last group wait for the next batch.
        differs = np.zeros(len(batch), bool)
        for column, value in zip(columns, final, strict=True):
            differs |= column != value
        start = int(np.flatnonzero(differs)[-1]) + 1 if differs.any() else 0
        if start or (held and last != final):
            if start:
                held.append(batch.slice(0, start))
            yield table()
            held = []
        held.append(batch.slice(start))
        last = final
    if held:
        yield table()


class Forest:
    """Links that connect rows without cycles, found from many redundant pairs."""

    def __init__(self, size: int):
        self.root = np.arange(size)
        self.found: list[np.ndarray] = []

    def _roots(self, rows: np.ndarray) -> np.ndarray:
        roots = self.root[rows]
        while True:
            above = self.root[roots]
            if np.array_equal(above, roots):
                return roots
            roots = above

    def join(self, a: np.ndarray, b: np.ndarray) -> None:
        """Connect a[i] with b[i]; pairs that are connected already leave no link."""
        while True:
            low, high = self._roots(a), self._roots(b)
            low, high = np.minimum(low, high), np.maximum(low, high)
            apart = np.flatnonzero(low != high)
            if not len(apart):
                return
            # Each root joins one lower root at a time, so no cycle can arise.
            joined, first = np.unique(high[apart], return_index=True)
            pick = apart[first]
            self.root[joined] = low[pick]
            self.found.append(np.stack([a[pick], b[pick]], axis=1))

    def links(self) -> np.ndarray:
        """The links so far, as pairs of row numbers."""
        return np.concatenate(self.found) if self.found else np.zeros((0, 2), np.int64)
