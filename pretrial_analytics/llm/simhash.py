"""Near-duplicate texts by SimHash, comparing fingerprints exactly, tile by tile.

Fingerprints that differ in few bits have nearly equal population counts, also in
every part. A tile holds the fingerprints whose half has the same bit count in
each of its eight nibbles. With at most three bits apart, one half differs in at
most one bit, so the two lie in one tile or in tiles whose counts differ by one in
one nibble. All other pairs of tiles are skipped. Within a tile, fingerprints are
ordered by their total count and compared block by block by exclusive-or and bit
counting; blocks whose counts differ beyond the radius are skipped.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pretrial_analytics.llm.components import connected_components
from pretrial_analytics.llm.groups import Forest, split_groups, whole_groups
from pretrial_analytics.llm.shared_storage import stored

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42

BLOCK = 512


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text: a bit is set if over half the shingles' hashes have it."""
    tokens = (text or "").encode().lower().split()
    if not tokens:
        return 0
    if len(tokens) < words:
        shingles = [b" ".join(tokens)]
    else:
        shingles = map(b" ".join, zip(*(tokens[k:] for k in range(words)), strict=False))
    digests = b"".join(map(partial(xxhash.xxh64_digest, seed=SEED), shingles))
    bits = np.unpackbits(np.frombuffer(digests, np.uint8).reshape(-1, 8), axis=1)
    return int.from_bytes(np.packbits(2 * bits.sum(axis=0, dtype=np.int64) > len(bits)).tobytes(), "big")


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id and fingerprint (as a signed 64-bit integer) of each row of ``docs``."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((fingerprint(t.as_py(), words) for t in batch["text"]), np.uint64, len(batch))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    return docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text").mapInArrow(hashed, "doc_id long, fingerprint long")


def links_in_tile(prints: np.ndarray, chunks: np.ndarray | None, max_bits: int) -> np.ndarray:
    """Pairs of row numbers that connect all fingerprints within ``max_bits``, without cycles.

    With ``chunks``, only rows of different chunks are compared.
    """
    counts = np.bitwise_count(prints).astype(np.int16)
    order = np.argsort(counts, kind="stable")
    prints, counts = prints[order], counts[order]
    forest = Forest(len(prints))
    for a in range(0, len(prints), BLOCK):
        rows = prints[a : a + BLOCK, None]
        for b in range(a, len(prints), BLOCK):
            if counts[b] - counts[min(a + BLOCK, len(prints)) - 1] > max_bits:
                break
            near = np.bitwise_count(rows ^ prints[b : b + BLOCK]) <= max_bits
            if chunks is not None:
                near &= chunks[order[a : a + BLOCK], None] != chunks[order[b : b + BLOCK]]
            if a == b:
                near = np.triu(near, 1)
            x, y = np.nonzero(near)
            if len(x):
                forest.join(x + a, y + b)
    return order[forest.links()]


def near_duplicate_links(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) between the keys of ``distinct`` (key, fingerprint) that connect near ones."""
    if not 0 <= max_bits <= 3:
        raise ValueError("tiles of halves serve up to three differing bits")
    nibbles = [F.bit_count(F.shiftrightunsigned("fingerprint", 4 * i).bitwiseAND(F.lit(15).cast("long"))) for i in range(16)]
    places = []
    for half in (0, 1):
        own = sum((nibbles[8 * half + i] * 5**i for i in range(8)), F.lit(half * 5**8))
        places += [own] + [F.when(nibbles[8 * half + i] < 4, own + 5**i) for i in range(8)]
    rows = distinct.select("key", "fingerprint", F.explode(F.array_compact(F.array(*[p.cast("int") for p in places]))).alias("tile"))

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches, ["tile", "chunk_a", "chunk_b"]):
            keys, prints = table["key"].to_numpy(), table["fingerprint"].to_numpy().view(np.uint64)
            chunk, split = table["chunk"].to_numpy(), table["chunk_a"].to_numpy() != table["chunk_b"].to_numpy()
            pairs = [np.zeros((0, 2), np.int64)]
            for a, b in zip(bounds[:-1], bounds[1:], strict=True):
                if b - a > 1:
                    pairs.append(a + links_in_tile(prints[a:b], chunk[a:b] if split[a] else None, max_bits))
            pairs = np.concatenate(pairs)
            yield pa.RecordBatch.from_arrays([pa.array(keys[pairs[:, 0]]), pa.array(keys[pairs[:, 1]])], ["a", "b"])

    tiles = split_groups(rows, ["tile"], "key")
    return tiles.mapInArrow(linked, "a long, b long")


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Fingerprint and near-duplicate group of each row of ``docs``.

    ``docs`` has doc_id and text; other columns are ignored. Texts link when their
    fingerprints differ in at most ``max_bits`` bits, and a group is what links
    reach: ``component_id`` is its smallest doc_id. Null and wordless texts share
    fingerprint zero and link like others. Rows without a doc_id get a fingerprint,
    and the group of the rows that share it, or null if none of those has an id.
    """
    prints = stored(fingerprints(docs, words))
    distinct = stored(prints.where("doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").alias("key")))
    # A repeated doc_id can stand for several fingerprints; its links then run through it.
    groups = connected_components(near_duplicate_links(distinct, max_bits))
    named = distinct.join(groups, distinct.key == groups.node, "left")
    named = named.select("fingerprint", F.coalesce("component", "key").alias("component_id"))
    return prints.join(named, "fingerprint", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
