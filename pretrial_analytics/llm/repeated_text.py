"""Remove long passages that occur more than once in a corpus, byte for byte.

A string of 200 bytes holds an anchor: the 50 bytes in it whose hash is smallest.
Equal strings have equal anchors, so only surroundings of anchors that occur again
can repeat. Surroundings that are equal as a whole are settled by counting. The
others meet in tasks by anchor, where their suffixes are sorted in two stages:
suffixes smaller than their successors are sorted directly, the rest follow from
these by one scan over the buckets of first bytes. Neighbours in that order with a
common prefix of 200 bytes are repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pretrial_analytics.llm.groups import whole_groups
from pretrial_analytics.llm.shared_storage import stored
from pretrial_analytics.llm.textbytes import mix, prefix_hashes, span_hashes, text_bytes, text_slices

LENGTH = 200
ANCHOR = 50
#: Surroundings of one anchor that a task sorts; those of more frequent ones are counted string by string.
SORTED_SURROUNDINGS = 20_000


def anchors(column: pa.Array, length: int = LENGTH) -> tuple[np.ndarray, ...]:
    """Anchors of all strings of ``length`` bytes: text, anchor hash, hash and bounds of the surroundings.

    The surroundings are all strings that have this anchor. Equal strings have it at the same
    place, so each meets its equals in the surroundings of one anchor.
    """
    data, offsets = text_bytes(column)
    if len(data) < length:
        none = np.zeros(0, np.int64)
        return none, none, none, none, none
    sums = prefix_hashes(data)
    at = np.arange(len(data) - ANCHOR + 1)
    place_bits = max(28, len(data).bit_length())
    low = np.uint64((1 << place_bits) - 1)
    smallest = span_hashes(sums, at, at + ANCHOR) & ~low | at.astype(np.uint64)
    reach, choices = 1, length - ANCHOR + 1
    while reach < choices:
        hop = min(reach, choices - reach)
        smallest = np.minimum(smallest[:-hop], smallest[hop:])
        reach += hop
    text_end = np.repeat(offsets[1:], np.diff(offsets))
    starts = np.flatnonzero(np.arange(len(smallest)) + length <= text_end[: len(smallest)])
    found = (smallest & low)[starts].astype(np.int64)
    # Neighbouring strings mostly choose the same anchor.
    first = np.flatnonzero(np.append(True, found[1:] != found[:-1])) if len(found) else np.zeros(0, np.int64)
    start, end = starts[first], starts[np.append(first[1:], len(found))[: len(first)] - 1] + length
    found = found[first]
    text = np.searchsorted(offsets, found, "right") - 1
    around = mix(span_hashes(sums, start, end) + (found - start).astype(np.uint64))
    return text, span_hashes(sums, found, found + ANCHOR).view(np.int64), around.view(np.int64), start - offsets[text], end - offsets[text]


def two_stage_order(codes: np.ndarray, wanted: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` positions (a mask) sorted by the codes that follow, to a depth of ``length``.

    Code 0 ends each string. Also returns the eight codes from each position as one
    number. ``codes`` ends with ``length`` zeros and a one.
    """
    eight = np.zeros(len(codes), np.uint64)
    for k in range(8):
        eight[: len(codes) - 7] |= codes[k : len(codes) - 7 + k].astype(np.uint64) << np.uint64(56 - 8 * k)
    # A suffix is smaller than its successor if the next other code is larger.
    change = np.flatnonzero(codes[1:] != codes[:-1])
    smaller = np.repeat(codes[change + 1] > codes[change], np.diff(change, prepend=-1))
    smaller = np.append(smaller, np.zeros(len(codes) - len(smaller), bool))
    sorted_too = wanted.copy()
    last = np.flatnonzero(wanted[:-1] & ~wanted[1:])
    while len(last := last[~smaller[last]]):  # each larger one follows from the next, so that is needed
        last = last + 1
        sorted_too[last] = True

    # Stage one: sort the smaller ones by eight codes, then ties by the next eight, and so on.
    direct = np.flatnonzero(sorted_too & smaller)
    group, tied = np.zeros(len(direct), np.int64), np.arange(len(direct))
    alike = np.zeros(len(codes), np.uint64)  # hash of the whole depth: those equal in it need no order
    full = direct[direct + length <= len(codes)]
    alike[full] = span_hashes(prefix_hashes(codes), full, full + length)
    for depth in range(0, length, 8):
        if not len(tied):
            break
        key = eight[np.minimum(direct[tied] + depth, len(codes) - 1)]
        order = np.lexsort((key, group[tied]))
        key, own = key[order], group[tied][order]
        direct[tied] = direct[tied][order]
        new = np.append(True, (key[1:] != key[:-1]) | (own[1:] != own[:-1]))
        group[tied] = tied[np.flatnonzero(new)][np.cumsum(new) - 1]
        whole = alike[direct[tied]]
        differs = np.bincount(np.cumsum(new) - 1, np.append(False, whole[1:] != whole[:-1]) & ~new)
        tied = tied[differs[np.cumsum(new) - 1] > 0]

    # Stage two: scan the buckets of first codes; each suffix places the larger one before it.
    follows = np.append(False, (sorted_too & ~smaller)[:-1])
    placed: list[list[np.ndarray]] = [[] for _ in range(256)]

    def place_before(suffixes: np.ndarray) -> None:
        before = suffixes[follows[suffixes]] - 1
        first = codes[before]
        for code in np.unique(first).tolist():
            placed[code].append(before[first == code])

    result = []
    for code, own in enumerate(np.split(direct, np.searchsorted(codes[direct], np.arange(1, 256)))):
        for suffixes in placed[code]:  # grows while runs of one code are placed
            place_before(suffixes)
        place_before(own)
        result += [*placed[code], own]
    order = np.concatenate(result)
    return order[wanted[order]], eight


def repeated_ranges(column: pa.Array, doc_ids: np.ndarray, begins: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which of the surroundings hold repeats, and the range of text that these cover.

    ``begins`` is where each of the surroundings starts in its document. A string that
    two surroundings of one document share at one place is no repeat.
    """
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    codes = np.insert(np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] + np.uint8(1), offsets[1:] - offsets[0], 0)
    codes = np.concatenate([codes, np.zeros(length, np.uint8), np.ones(1, np.uint8)])
    firsts = offsets[:-1] - offsets[0] + np.arange(len(column))
    edges = np.zeros(len(codes) + 1, np.int64)
    edges[firsts] += 1
    edges[firsts + np.diff(offsets) - length + 1] -= 1
    order, eight = two_stage_order(codes, np.cumsum(edges[:-1]) > 0, length)

    # Common prefixes of neighbours, as far as ``length``.
    same = np.arange(1, len(order))
    for depth in [*range(0, length - 8, 8), length - 8]:
        same = same[eight[order[same] + depth] == eight[order[same - 1] + depth]]
    around = np.searchsorted(firsts, order, "right") - 1
    place = begins[around] + order - firsts[around]
    new = np.ones(len(order), bool)
    new[same] = False
    run = np.cumsum(new) - 1
    other = same[(doc_ids[around[same]] != doc_ids[around[same - 1]]) | (place[same] != place[same - 1])]
    repeated = np.zeros(len(order), bool)
    repeated[other] = True
    repeated = np.sort(order[np.bincount(run, repeated, minlength=1)[run] > 0]) if len(order) else order
    owner = np.searchsorted(firsts, repeated, "right") - 1
    found, first = np.unique(owner, return_index=True)
    last = np.append(first[1:], len(owner))[: len(found)] - 1
    start = begins[found] + repeated[first] - firsts[found]
    return found, start, begins[found] + repeated[last] - firsts[found] + length


def _identified(docs: DataFrame) -> DataFrame:
    """Ids and texts; the two joins that need them share one shuffle of these.

    The new names make Spark plan both alike, so that it finds the shuffle to be the same.
    """
    return docs.selectExpr("cast(doc_id as long) id", "cast(text as string) whole_text").where("id is not null")


def repeated_spans(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Byte ranges (doc_id, start, end) that strings of ``length`` bytes found elsewhere cover.

    ``docs`` has doc_id and text. Ranges may overlap.
    """
    texts = docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text").where(F.col("doc_id").isNotNull() & (F.octet_length("text") >= length))

    def anchored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                text, anchor, around, start, end = anchors(part["text"], length)
                columns = [pa.array(anchor, pa.int64()), pa.array(around, pa.int64()), part["doc_id"].take(pa.array(text)), pa.array(start, pa.int32()), pa.array(end, pa.int32())]
                yield pa.RecordBatch.from_arrays(columns, ["anchor", "around", "doc_id", "start", "end"])

    every = texts.mapInArrow(anchored, "anchor long, around long, doc_id long, start int, end int")
    # Counts are stored before they are joined: Spark splits a hot key only if both sides come from shuffles.
    again = stored(every.groupBy("anchor").count().where("count > 1").select("anchor"))
    every = stored(every.join(again, "anchor"))
    kinds = every.groupBy("anchor", "around").agg(F.count("*").alias("times"), F.min("doc_id").alias("first_doc"))
    different = kinds.groupBy("anchor").agg(F.count("*").alias("different"))
    kinds = stored(kinds.join(different, "anchor").where("times > 1 or different > 1"))
    every = stored(every.join(kinds, ["anchor", "around"]).drop("around"))
    whole = every.where("times > 1").select("doc_id", "start", "end")

    # One of each kind meets the others of its anchor.
    one_each = every.where("different > 1 and (times = 1 or doc_id = first_doc)")
    around = one_each.join(_identified(docs), F.col("doc_id") == F.col("id")).select(
        "anchor", "doc_id", "start", "different", F.substring(F.col("whole_text").cast("binary"), F.col("start") + 1, F.col("end") - F.col("start")).alias("bytes")
    )

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, _ in whole_groups(batches, ["anchor"]):
            doc_ids = table["doc_id"].to_numpy()
            found, start, end = repeated_ranges(table["bytes"].combine_chunks(), doc_ids, table["start"].to_numpy().astype(np.int64), length)
            yield pa.RecordBatch.from_arrays([pa.array(doc_ids[found]), pa.array(start, pa.int32()), pa.array(end, pa.int32())], ["doc_id", "start", "end"])

    few = around.where(F.col("different") <= SORTED_SURROUNDINGS).drop("different")
    sorted_spans = few.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(compared, "doc_id long, start int, end int")

    # An anchor of very many texts would fill a task: there each string is counted by itself.
    many = around.where(F.col("different") > SORTED_SURROUNDINGS)
    strings = many.select("anchor", "doc_id", "start", "bytes", F.explode(F.sequence(F.lit(0), F.octet_length("bytes") - length)).alias("k"))
    strings = strings.select(F.md5(F.substring("bytes", F.col("k") + 1, F.lit(length))).alias("string"), "doc_id", (F.col("start") + F.col("k")).alias("start"))
    places = strings.groupBy("string").agg(*[f(c).alias(f"{f.__name__}_{c}") for f in (F.min, F.max) for c in ("doc_id", "start")])
    twice = places.where("min_doc_id <> max_doc_id or min_start <> max_start").select("string")
    counted = strings.join(twice, "string").select("doc_id", "start", (F.col("start") + length).alias("end"))
    return whole.unionByName(sorted_spans).unionByName(counted)


def remove_repeated_text(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Each row of ``docs`` without the bytes that repeated strings of ``length`` bytes cover.

    ``docs`` has doc_id and text; other columns are ignored. A byte goes if a string
    that covers it also starts anywhere else in the corpus, the same text included.
    Returns doc_id, ``n_bytes`` of the text, ``n_removed``, ``n_spans`` (removed runs)
    and ``kept``, the remaining bytes, which can cut a character in two. Null texts
    count as empty. Rows without a doc_id are left whole and compared with nothing;
    rows that share a doc_id lose the ranges found in any of them.
    """
    spans = repeated_spans(docs, length).groupBy("doc_id").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    texts = _identified(docs).join(spans, F.col("id") == F.col("doc_id"), "left").select(F.col("id").alias("doc_id"), F.col("whole_text").alias("text"), "spans")
    unnamed = docs.where("doc_id is null").selectExpr("cast(null as long) doc_id", "cast(text as string) text", "cast(null as array<struct<start:int,end:int>>) spans")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                data, offsets = text_bytes(part["text"])
                spans = part["spans"]
                row = np.repeat(np.arange(len(part)), spans.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
                edges = np.zeros(len(data) + 1, np.int64)
                for name, step in (("start", 1), ("end", -1)):
                    at = spans.flatten().field(name).to_numpy(zero_copy_only=False)
                    np.add.at(edges, np.minimum(offsets[row] + at, offsets[row + 1]), step)
                gone = np.cumsum(edges[:-1]) > 0
                first = gone.copy()
                first[1:] &= ~gone[:-1]
                inner = offsets[:-1][offsets[:-1] < len(data)]
                first[inner] = gone[inner]
                removed, runs = (np.append(0, np.cumsum(x))[offsets] for x in (gone, first))
                left = data[~gone]
                ends = offsets - removed
                kept = [left[a:b].tobytes() for a, b in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True)]
                columns = [part["doc_id"], pa.array(np.diff(offsets)), pa.array(np.diff(removed)), pa.array(np.diff(runs)), pa.array(kept, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return texts.unionByName(unnamed).mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
