"""Benchmark passages in training texts, found despite replaced words.

Spaced seeds hash a few words at fixed distances and ignore those between, so a
replaced word spoils only the seeds that look at it. The seeds of training texts
are looked up among those of the benchmark, and each hit is verified: along its
alignment, enough words of a window must agree. The benchmark is taken in blocks of
bounded size, so it may outgrow the memory of a task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pretrial_analytics.llm.textbytes import PLAIN_WORDS, mix, prefix_hashes, span_hashes, text_bytes, text_slices, word_bounds

#: Distances of the words that each seed looks at; each spans at most ten words.
MASKS = ((0, 1, 3, 4, 6, 9), (0, 2, 3, 5, 7, 8), (0, 1, 2, 5, 6, 8), (0, 1, 2, 3, 4, 5))
#: Items shorter than a window are found by a run of words that agrees in any case: n words
#: of which n // 5 may differ hold one of n // (n // 5 + 1) words.
SHORT_RUNS = (1, 2, 3, 4)
#: A passage counts when this share of a window of so many aligned words agrees.
WINDOW_WORDS = 13
AGREEMENT = 0.8
#: Bytes of benchmark text that are searched for at once.
BLOCK_BYTES = 8 << 20

PASSAGES = "doc_id long, item_id long, start_word long, n_words long, n_equal long"


def word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each lower-cased word without punctuation, and each text's first word."""
    data, offsets = text_bytes(column)
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(column) + 1, np.int64)
    plain = PLAIN_WORDS[data]
    starts, ends, first = word_bounds(plain != 32, offsets)
    return span_hashes(prefix_hashes(plain), starts, ends), first


def seeds(words: np.ndarray, first: np.ndarray, mask: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
    """The seed hash at each word where the mask fits in the text, and that word."""
    span = mask[-1] + 1
    if len(words) < span:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.full(len(words) - span + 1, sum(1 << k for k in mask), np.uint64)
    for k in mask:
        total *= np.uint64(0x9E3779B97F4A7C15)
        total += words[k : len(words) - span + 1 + k]
    text_end = np.repeat(first[1:], np.diff(first))
    at = np.flatnonzero(np.arange(len(total)) + span <= text_end[: len(total)])
    return mix(total[at]), at


@dataclass(frozen=True)
class SeedIndex:
    """The seeds of a block of benchmark items, sorted by hash."""

    item_ids: list[int | None]
    words: np.ndarray
    first: np.ndarray
    hashes: np.ndarray
    places: np.ndarray
    likely: np.ndarray  # whether any seed has these lowest 20 bits
    masks: list[tuple[int, ...]]  # those that texts are searched with

    @classmethod
    def of(cls, items: pa.Table) -> SeedIndex:
        text = items["text"].combine_chunks() if len(items) else pa.array([], pa.string())
        words, first = word_hashes(text if isinstance(text, pa.Array) else text.chunk(0))
        found = [seeds(words, first, mask) for mask in MASKS]
        masks = list(MASKS)
        length = np.repeat(np.diff(first), np.diff(first))
        for run in SHORT_RUNS:
            hashed, at = seeds(words, first, tuple(range(run)))
            own = (length[at] < WINDOW_WORDS) & (length[at] // (length[at] // 5 + 1) == run)
            if own.any():
                found.append((hashed[own], at[own]))
                masks.append(tuple(range(run)))
        hashes, places = (np.concatenate(x) for x in zip(*found, strict=True))
        order = np.argsort(hashes, kind="stable")
        likely = np.zeros(1 << 20, bool)
        likely[hashes & np.uint64(0xFFFFF)] = True
        return cls(items["item_id"].to_pylist(), words, first, hashes[order], places[order], likely, masks)

    def passages(self, column: pa.Array) -> dict[tuple[int, int], tuple[int, int, int]]:
        """The best passage of each text and item that share one.

        Keys are the text's row and the item's, values the equal words, the length and
        the first word in the text.
        """
        words, first = word_hashes(column)
        aligned = [np.zeros((0, 3), np.int64)]
        for mask in self.masks:
            hashes, at = seeds(words, first, mask)
            hit = np.flatnonzero(self.likely[hashes & np.uint64(0xFFFFF)])
            low, high = (np.searchsorted(self.hashes, hashes[hit], side) for side in ("left", "right"))
            n = high - low
            # Repetitive texts can have many places for each seed; take so many hits at a time.
            for group in np.split(np.arange(len(hit)), np.flatnonzero(np.diff(np.cumsum(n) // 500_000)) + 1):
                k = n[group]
                place = self.places[np.repeat(low[group] - np.cumsum(k) + k, k) + np.arange(k.sum())]
                here = np.repeat(at[hit[group]], k)
                text = np.searchsorted(first, here, "right") - 1
                item = np.searchsorted(self.first, place, "right") - 1
                aligned.append(np.unique(np.stack([text, item, here - place], axis=1), axis=0))
        best: dict[tuple[int, int], tuple[int, int, int]] = {}
        for text, item, shift in np.unique(np.concatenate(aligned), axis=0).tolist():
            start = max(self.first[item] + shift, first[text])
            end = min(self.first[item + 1] + shift, first[text + 1])
            window = min(WINDOW_WORDS, int(self.first[item + 1] - self.first[item]))
            if end - start < window:
                continue
            equal = np.concatenate([[0], np.cumsum(words[start:end] == self.words[start - shift : end - shift])])
            good = np.flatnonzero(equal[window:] - equal[:-window] >= AGREEMENT * window)
            if len(good):
                a, b = int(good[0]), int(good[-1]) + window
                found = (int(equal[b] - equal[a]), b - a, int(start + a - first[text]))
                best[text, item] = max(best.get((text, item), found), found)
        return best


def benchmark_blocks(benchmark: DataFrame, block_bytes: int = BLOCK_BYTES) -> Iterator[SeedIndex]:
    """Seed indexes of the benchmark's items, of about ``block_bytes`` of text each."""
    items = benchmark.selectExpr("cast(item_id as long) item_id", "cast(text as string) text").dropna(subset=["text"])
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // block_bytes)
    for k in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k)
        yield SeedIndex.of(own.toArrow())


def benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The benchmark passages in ``docs``: a row for each text and item that share one.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text; other columns are
    ignored. Words are compared in lower case and without punctuation. A passage is
    an aligned stretch in which windows of 13 words (or the whole item, if shorter)
    agree in 80 % of the words; ``start_word`` is its first word in the text,
    ``n_words`` its length and ``n_equal`` the words that agree. Null and empty texts
    match nothing. Items under five words must agree in all words. Passages of items
    without an id have a null item_id. Repeated rows are reported one by one.
    """
    rows = docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text")
    found = docs.sparkSession.createDataFrame([], PASSAGES)
    names = found.columns
    for index in benchmark_blocks(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def searched(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in text_slices(batch, "text"):
                    best, ids = shared.value.passages(part["text"]), part["doc_id"].to_pylist()
                    rows = [(ids[t], shared.value.item_ids[i], start, n, equal) for (t, i), (equal, n, start) in best.items()]
                    columns = zip(*rows, strict=True) if rows else [[]] * len(names)
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)

        found = found.unionByName(rows.mapInArrow(searched, PASSAGES))
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` without a benchmark passage, with all their columns."""
    for index in benchmark_blocks(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def kept(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in text_slices(batch, "text"):
                    clean = np.ones(len(part), bool)
                    clean[[text for text, _ in shared.value.passages(part["text"])]] = False
                    yield part.filter(pa.array(clean))

        docs = docs.mapInArrow(kept, docs.schema)
    return docs
