"""Importance resampling: keep the raw texts that look most like a target collection.

Two bag-of-n-grams models, one of the target and one of the raw texts, count
words, punctuation and pairs of them in hashed buckets. A text's log weight is the
log of the ratio of its probabilities under the two. Adding Gumbel noise and taking
the largest keys samples texts without replacement in proportion to the ratios.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pretrial_analytics.llm.shared_storage import stored
from pretrial_analytics.llm.textbytes import WHITE_SPACE, mix, prefix_hashes, span_hashes, text_bytes, text_slices, word_bounds

BUCKETS = 10_000
KEEP_SHARE = 0.8
SEED = 1

#: White space 0, punctuation 1, letters and digits 2; other bytes count as letters.
_KIND = np.full(256, 2, np.uint8)
_KIND[:128] = [0 if WHITE_SPACE[b] else 2 if chr(b).isalnum() else 1 for b in range(128)]


def ngram_buckets(column: pa.Array, buckets: int = BUCKETS) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of each word and each pair of neighbouring words, and the text it is from."""
    data, offsets = text_bytes(column)
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    starts, ends, first = word_bounds(_KIND[data], offsets)
    words = span_hashes(prefix_hashes(data), starts, ends)
    text = np.repeat(np.arange(len(column)), np.diff(first))
    inside = np.flatnonzero(text[1:] == text[:-1])
    pairs = mix(words[inside] * np.uint64(3) + words[inside + 1])
    found = np.concatenate([words, pairs]) % np.uint64(buckets)
    return found.astype(np.int64), np.concatenate([text, text[inside]])


def bucket_counts(docs: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """Occurrences of each bucket in all texts of ``docs``, summed in the tasks first."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for part in text_slices(batch, "text"):
                total += np.bincount(ngram_buckets(part["text"], buckets)[0], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    found = docs.select(F.col("text").cast("string")).mapInArrow(counted, "bucket long, n long")
    total = np.zeros(buckets, np.int64)
    for row in found.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        total[row.bucket] = row.n
    return total


def kth_largest(rows: DataFrame, column: str, k: int, bins: int = 1000, few: int = 10_000) -> float:
    """The k-th largest value of a column without sorting it, by counting in ever finer bins."""
    low, high = rows.agg(F.min(column), F.max(column)).first()
    while True:
        inside = rows.where(F.col(column).between(low, high))
        width = (high - low) / bins
        if width <= 0 or low + width == low:
            return high
        place = F.least(F.floor((F.col(column) - low) / width), F.lit(bins - 1))
        counts = inside.groupBy(place.alias("bin")).agg(F.count("*").alias("n"), F.min(column).alias("low"), F.max(column).alias("high"))
        for row in sorted(counts.collect(), key=lambda r: -r.bin):
            if k <= row.n:
                break
            k -= row.n
        low, high = row.low, row.high
        if row.n <= few:
            values = rows.where(F.col(column).between(low, high)).select(column).collect()
            return sorted((v[0] for v in values), reverse=True)[k - 1]


def importance_resample(raw: DataFrame, target: DataFrame, keep_share: float = KEEP_SHARE, buckets: int = BUCKETS, seed: int = SEED) -> DataFrame:
    """Sample ``keep_share`` of ``raw`` in proportion to its likeness to ``target``.

    ``raw`` has doc_id and text, ``target`` has text; other columns are ignored.
    Returns doc_id, log_weight and sample_key of the sampled rows. Null and empty
    texts have weight one (log weight 0). The noise depends on doc_id and ``seed``
    alone, so a run can be repeated, and repeated rows are kept or left together;
    rows tied at the last key are all kept. An empty ``raw`` gives no rows; an
    empty ``target`` leaves an even distribution to resemble.
    """
    counts = [bucket_counts(target, buckets), bucket_counts(raw, buckets)]
    target_log, raw_log = (np.log((c + 1) / (c.sum() + buckets)) for c in counts)
    ratio = raw.sparkSession.sparkContext.broadcast(target_log - raw_log)

    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                found, text = ngram_buckets(part["text"], buckets)
                weight = np.bincount(text, ratio.value[found], minlength=len(part))
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(weight.astype(float))], ["doc_id", "log_weight"])

    rows = raw.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text").mapInArrow(weighed, "doc_id long, log_weight double")
    even = (F.xxhash64("doc_id", F.lit(seed)).bitwiseAND(F.lit((1 << 52) - 1)) + 0.5) / float(1 << 52)
    rows = stored(rows.withColumn("sample_key", F.col("log_weight") - F.log(-F.log(even))))
    size = rows.count()
    if not size:
        return rows
    return rows.where(F.col("sample_key") >= kth_largest(rows, "sample_key", max(1, math.ceil(size * keep_share))))
