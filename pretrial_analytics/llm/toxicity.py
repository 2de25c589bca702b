"""Toxic texts, found by a linear model over character n-grams.

Each text is the set of its hashed n-grams. An n-gram's feature value is the log of
the ratio of its frequencies in toxic and other texts (naive Bayes), and a logistic
regression learns a weight for each. N-grams that say little get no weight, so
scoring looks up a table for each n-gram and adds up the few that count.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pretrial_analytics.llm.textbytes import text_bytes, text_slices

LENGTHS = (3, 4, 5)
TABLE_BITS = 20
#: The model is fitted on at most this many labelled texts, picked by a hash of their id.
SAMPLE_TEXTS = 4000
#: N-grams with a weight, those that tell most, of those in at least so many labelled texts.
FEATURES = 4096
LEAST_TEXTS = 5

_LOWER = np.arange(256, dtype=np.uint32)
_LOWER[65:91] += 32


@dataclass(frozen=True)
class ToxicityModel:
    """Weight of each hashed n-gram, zero for most, and the intercept."""

    weights: np.ndarray
    intercept: float

    def score(self, column: pa.Array) -> np.ndarray:
        """Probability that each text is toxic; null and empty texts have the intercept's."""
        text, gram = distinct_ngrams(column, self.weights != 0)
        total = np.bincount(text, self.weights[gram], minlength=len(column)) + self.intercept
        return 1 / (1 + np.exp(-np.clip(total, -500, 500)))


def distinct_ngrams(column: pa.Array, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The text and table place of each distinct n-gram of each text, if ``wanted``."""
    data, offsets = text_bytes(column)
    codes = _LOWER[data] + np.uint32(1)
    found = [np.zeros(0, np.int64)]
    for n in LENGTHS:
        if len(codes) < n:
            continue
        total = np.full(len(codes) - n + 1, n, np.uint32)
        for k in range(n):
            total *= np.uint32(0x01000193)
            total ^= codes[k : len(codes) - n + 1 + k]
        total *= np.uint32(0x9E3779B1)
        total >>= np.uint32(32 - TABLE_BITS)
        at = np.arange(len(total)) if wanted is None else np.flatnonzero(wanted[total])
        text = np.searchsorted(offsets, at, "right") - 1
        inside = at + n <= offsets[text + 1]
        found.append(text[inside] << TABLE_BITS | total[at[inside]])
    both = np.unique(np.concatenate(found))
    return both >> TABLE_BITS, both & ((1 << TABLE_BITS) - 1)


def fit(texts: pa.Table, features: int = FEATURES, least_texts: int = LEAST_TEXTS, penalty: float = 1.0, rounds: int = 150) -> ToxicityModel:
    """Fit a model to a table of text and toxic (0 or 1); without both classes it is constant.

    At most ``features`` n-grams get a weight, and none that fewer than ``least_texts`` texts hold.
    """
    toxic = texts["toxic"].to_numpy() == 1
    size = 1 << TABLE_BITS
    prior = (toxic.sum() + 0.5) / (len(toxic) + 1)
    model = ToxicityModel(np.zeros(size), float(np.log(prior / (1 - prior))))
    if not 0 < toxic.sum() < len(toxic):
        return model
    parts = [p for batch in texts.to_batches() for p in text_slices(batch, "text", 1 << 18)]  # small, to spare memory
    seen = np.zeros((2, size))
    for part in parts:
        text, gram = distinct_ngrams(part["text"])
        label = part["toxic"].to_numpy(zero_copy_only=False) == 1
        for k in (0, 1):
            seen[k] += np.bincount(gram[label[text] == bool(k)], minlength=size)
    # Rates among toxic and other texts; half a text is added to each.
    rates = [(seen[k] + 0.5) / ((toxic == bool(k)).sum() + 1) for k in (0, 1)]
    ratio = np.log(rates[1] / rates[0])
    told = np.abs(ratio) * np.sqrt(seen.sum(axis=0) * (seen.sum(axis=0) >= least_texts))
    chosen = np.argsort(-told, kind="stable")[:features]
    chosen = chosen[told[chosen] > 0]
    place = np.full(size, -1)
    place[chosen] = np.arange(len(chosen))
    rows, columns, before = [], [], 0
    for part in parts:
        text, gram = distinct_ngrams(part["text"], place >= 0)
        rows.append((text + before).astype(np.int32))
        columns.append(place[gram].astype(np.min_scalar_type(features)))
        before += len(part)
    row, column = np.concatenate(rows), np.concatenate(columns)
    del rows, columns
    ratio = ratio[chosen]
    weight, moment, spread = np.zeros(len(chosen) + 1), np.zeros(len(chosen) + 1), np.zeros(len(chosen) + 1)
    weight[-1] = model.intercept
    for step in range(1, rounds + 1):  # full-batch steps, each coordinate scaled by its own past
        total = np.bincount(row, (weight[:-1] * ratio)[column], minlength=len(toxic)) + weight[-1]
        off = 1 / (1 + np.exp(-np.clip(total, -500, 500))) - toxic
        slope = np.bincount(column, off[row], minlength=len(chosen)) * ratio + penalty * weight[:-1]
        slope = np.append(slope, off.sum()) / len(toxic)
        moment = 0.9 * moment + 0.1 * slope
        spread = 0.99 * spread + 0.01 * slope**2
        weight -= 0.05 * moment / (1 - 0.9**step) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    weights = np.zeros(size)
    weights[chosen] = weight[:-1] * ratio
    return ToxicityModel(weights, float(weight[-1]))


def train(docs: DataFrame, labels: DataFrame, sample_texts: int = SAMPLE_TEXTS, features: int = FEATURES, least_texts: int = LEAST_TEXTS) -> ToxicityModel:
    """Fit a model to the labelled texts of ``docs``, at most ``sample_texts`` of them.

    ``labels`` has doc_id and toxic; rows where either is null are left out. Only the
    bounded sample of whole texts is sent to where the model is fitted. ``features`` and
    ``least_texts`` bound the n-grams that get a weight, as in ``fit``.
    """
    known = labels.selectExpr("cast(doc_id as long) labelled_id", "cast(toxic as int) toxic").dropna().dropDuplicates(["labelled_id"])
    sample = known.orderBy(F.xxhash64("labelled_id"), "labelled_id").limit(sample_texts)
    texts = docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text")
    chosen = texts.join(F.broadcast(sample), F.col("doc_id") == F.col("labelled_id")).orderBy("doc_id").select("text", "toxic")
    return fit(chosen.toArrow(), features, least_texts)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id and the model's ``score`` (0 to 1) of every whole text; other columns are ignored."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(shared.value.score(part["text"]))], ["doc_id", "score"])

    rows = docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text")
    return rows.mapInArrow(scored, "doc_id long, score double")


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose text scores below ``threshold``, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                yield part.filter(pa.array(shared.value.score(part["text"]) < threshold))

    return docs.mapInArrow(kept, docs.schema)
