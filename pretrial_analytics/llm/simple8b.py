"""Files of token ids in 64-bit words that each hold as many ids as fit.

Format. A word's top 4 bits are its selector, the other 60 hold ids of equal
width, the first one lowest:

    selector   1   2   3   4   5   6   7   8   9  10  11  12  13  14
    ids       60  30  20  15  12  10   8   7   6   5   4   3   2   1
    bits       1   2   3   4   5   6   7   8  10  12  15  20  30  60

Selector 0 is an escape: the whole next word is one id of up to 64 bits. Each
document starts on a new word. A block is a row of a Parquet dataset: its
documents' ids, their token counts, the first word of each, the words, and the
number of ids before it in its file. The offsets let a reader decode one document,
or all words of a selector at once.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pretrial_analytics.llm.textbytes import text_slices
from pretrial_analytics.llm.wordtokens import share_tokenizer, with_end_ids, word_encoder

COUNTS = np.array([1, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = np.array([64, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])

BLOCKS = "part int, first long, tokens long, doc_ids array<long>, doc_tokens array<int>, doc_words array<int>, words binary"
DOCUMENTS = "doc_id long, start long, n_tokens long, ids_crc32 long"


def encode_words(ids: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pack consecutive documents; returns the words and the first word of each document.

    Each word takes the most ids that fit in it and belong to its document.
    """
    ids = ids.astype(np.uint64)
    left = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(ids))
    bits = np.frexp(ids.astype(float))[1].astype(np.uint8)
    selector = np.where(bits > 60, 0, 14).astype(np.int8)
    # The widest of the next n ids, for growing n, settles where n ids fit.
    reach = 1
    for s in range(13, 0, -1):
        count = int(COUNTS[s])
        if count > len(ids):
            break
        while hop := min(count - reach, reach):
            bits = np.maximum(bits[:-hop], bits[hop:])
            reach += hop
        fits = np.flatnonzero(bits <= WIDTHS[s])
        selector[fits[left[fits] >= count]] = s
    # From each word's first id to the next word's; documents end where a word does.
    jump, at, firsts = COUNTS[selector].tolist(), 0, []
    while at < len(jump):
        firsts.append(at)
        at += jump[at]
    firsts = np.array(firsts, np.int64)
    chosen = selector[firsts]
    place = np.arange(len(firsts)) + np.cumsum(chosen == 0) - (chosen == 0)  # an escape takes two words
    words = np.zeros(len(firsts) + int((chosen == 0).sum()), np.uint64)
    for s in np.unique(chosen).tolist():
        where, own = place[chosen == s], firsts[chosen == s]
        if s == 0:
            words[where + 1] = ids[own]
            continue
        packed = np.full(len(own), s << 60, np.uint64)
        for k in range(int(COUNTS[s])):
            packed |= ids[own + k] << np.uint64(k * int(WIDTHS[s]))
        words[where] = packed
    return words, np.append(place, len(words))[np.searchsorted(firsts, offsets[:-1])]


def decode_words(words: np.ndarray) -> np.ndarray:
    """All ids of ``words``, which start with the first word of a document."""
    selector = (words >> np.uint64(60)).astype(np.int64)
    if not selector.all():  # a word after an escape is an id and has no selector
        raw, at = np.zeros(len(words), bool), 0
        for at in np.flatnonzero(selector == 0).tolist():
            if not raw[at]:
                raw[at + 1] = True
        ids_of_raw, words, selector = words[raw], words[~raw], selector[~raw]
    counts = COUNTS[selector]
    starts = np.cumsum(counts) - counts
    ids = np.empty(int(counts.sum()), np.uint64)
    for s in np.unique(selector).tolist():
        where = selector == s
        if s == 0:
            ids[starts[where]] = ids_of_raw
            continue
        own, at, mask = words[where], starts[where], np.uint64((1 << int(WIDTHS[s])) - 1)
        for k in range(int(COUNTS[s])):
            ids[at + k] = (own >> np.uint64(k * int(WIDTHS[s]))) & mask
    return ids


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = 2) -> None:
    """Encode every whole text of ``docs`` and write the ids at ``path`` by rising doc_id.

    ``docs`` has doc_id and text; other columns are ignored. A null text counts
    as empty and has the end id alone. Rows without a doc_id come first; repeated
    rows are all written. Files are committed by Spark, so a repeated task leaves
    no second copy.
    """
    shared = share_tokenizer(docs.sparkSession, tokenizer_path)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, written = word_encoder(shared.value), TaskContext.get().partitionId(), 0
        schema = pa.schema([("part", pa.int32()), ("first", pa.int64()), ("tokens", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("doc_tokens", pa.list_(pa.int32())), ("doc_words", pa.list_(pa.int32())), ("words", pa.binary())])
        for batch in batches:
            for piece in text_slices(batch, "text"):
                tokens = with_end_ids(encoder.encode(piece["text"]), end_id)
                words, first = encode_words(tokens.ids, tokens.offsets)
                row = {"part": part, "first": written, "tokens": len(tokens.ids), "doc_ids": piece["doc_id"].to_pylist(), "doc_tokens": np.diff(tokens.offsets), "doc_words": first, "words": words.astype("<u8").tobytes()}
                yield pa.RecordBatch.from_pylist([row], schema)
                written += len(tokens.ids)

    rows = docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text")
    rows = rows.repartitionByRange(F.col("doc_id")).sortWithinPartitions("doc_id")
    rows.mapInArrow(blocks, BLOCKS).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Decode the files at ``path``: each document's place in the stream, count and checksum.

    ``start`` is the number of ids of all documents before it. The checksum is the
    CRC-32 of the ids as little-endian 32-bit integers.
    """
    blocks = spark.read.schema(BLOCKS).parquet(path)
    # One total a file; each block adds the totals of the files before its own.
    totals = {r.part: r.tokens for r in blocks.groupBy("part").agg(F.sum("tokens").alias("tokens")).collect()}
    parts = sorted(totals)
    before = dict(zip(parts, accumulate([0, *(totals[p] for p in parts[:-1])]), strict=False))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = decode_words(np.frombuffer(row["words"], "<u8")).astype("<u4")
                counts = np.array(row["doc_tokens"], np.int64)
                ends = np.cumsum(counts)
                crc = [zlib.crc32(ids[e - n : e]) for e, n in zip(ends.tolist(), counts.tolist(), strict=True)]
                start = before[row["part"]] + row["first"] + ends - counts
                yield pa.RecordBatch.from_arrays([pa.array(row["doc_ids"], pa.int64()), pa.array(start), pa.array(counts), pa.array(crc, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return blocks.mapInArrow(documents, DOCUMENTS)
