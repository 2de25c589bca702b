"""Token ids of whole texts, encoding each distinct word once.

A tokenizer that drops white space and never joins a letter with punctuation
gives a text the ids of its words and punctuation marks in a row. So each
distinct part goes through the tokenizers library once, and the ids of repeated
ones are copied.
"""

from __future__ import annotations

import hashlib
import os
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession

from pretrial_analytics.llm.textbytes import WHITE_SPACE, text_bytes

#: Words that a Python worker remembers; beyond it the memory starts anew.
REMEMBERED_WORDS = 1_000_000

#: Words that are encoded at once; the tokenizer's results take far more memory than their ids.
ENCODED_AT_ONCE = 4096

#: Texts on which a tokenizer must give the ids of the parts between the bars.
_PROBES = ["one| |two|,| |(|three|)", "|don't|\r\n|it's|!| |x|42|%| |été|,| |a", "a|:| |b|...|c|-|dés|?"]

_PUNCTUATION = b'!"#$%&()*+,-./:;=?@[]^_`{}~'


@dataclass
class Tokens:
    """Ids of consecutive texts: text i has ids[offsets[i]:offsets[i + 1]].

    ``starts`` and ``ends`` are character positions in the text, if asked for.
    """

    ids: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray | None = None
    ends: np.ndarray | None = None


def _letters(data: np.ndarray) -> np.ndarray:
    """Which bytes belong to a letter of ASCII or Latin-1; other letters may be missed."""
    letter = _ASCII_LETTER[data]
    lead = np.flatnonzero(data[:-1] == 0xC3)
    lead = lead[(data[lead + 1] != 0x97) & (data[lead + 1] != 0xB7)]  # the signs for times and divided by
    letter[lead] = letter[lead + 1] = True
    return letter


_ASCII_LETTER = np.zeros(256, bool)
_ASCII_LETTER[[*range(65, 91), *range(97, 123)]] = True


class WordEncoder:
    """Encodes Arrow string columns with a tokenizer that drops white space."""

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        for text in _PROBES:
            parts = [self.tokenizer.encode(part, add_special_tokens=False).ids for part in text.split("|")]
            if self.tokenizer.encode(text.replace("|", ""), add_special_tokens=False).ids != sum(parts, []):
                raise ValueError("this tokenizer does not encode words and punctuation one by one")
        self.special = "".join(t.content for t in self.tokenizer.get_added_tokens_decoder().values())
        self.cases_alike = self.tokenizer.encode("ÉTÉ Word").ids == self.tokenizer.encode("été word").ids
        self.mark = np.zeros(256, bool)  # what may be cut off a letter; not what a special token contains
        self.mark[[b for b in _PUNCTUATION if chr(b) not in self.special]] = True
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.first, self.count = np.zeros(1 << 16, np.int32), np.zeros(1 << 16, np.int32)
        self.columns = np.zeros((3 if self.offsets else 1, 1 << 18), np.uint32)  # ids; starts and ends, if asked for
        self.used = 0

    def _learn(self, words: list[str]) -> None:
        encode = self.tokenizer.encode_batch if self.offsets else self.tokenizer.encode_batch_fast  # without positions
        encoded = encode(words, add_special_tokens=False)
        counts = np.fromiter((len(e) for e in encoded), np.int64, len(words))
        size, held = int(counts.sum()), len(self.known)
        if self.used + size > self.columns.shape[1]:
            self.columns = np.concatenate([self.columns, np.zeros((len(self.columns), self.used // 2 + size), np.uint32)], axis=1)
        if held + len(words) > len(self.first):
            self.first = np.concatenate([self.first, np.zeros(held // 2 + len(words), np.int32)])
            self.count = np.concatenate([self.count, np.zeros(held // 2 + len(words), np.int32)])
        new = self.columns[:, self.used : self.used + size]
        new[0] = np.fromiter((i for e in encoded for i in e.ids), np.uint32, size)
        if self.offsets:
            spans = np.fromiter((x for e in encoded for span in e.offsets for x in span), np.uint32, 2 * size)
            new[1], new[2] = spans[::2], spans[1::2]
        self.first[held : held + len(words)] = self.used + np.cumsum(counts) - counts
        self.count[held : held + len(words)] = counts
        self.known.update(zip(words, range(held, held + len(words)), strict=True))
        self.used += size

    offsets = False

    def encode(self, column: pa.Array, offsets: bool = False) -> Tokens:
        """Ids of each text of ``column`` (null: none), as encoding it whole gives."""
        if offsets and not self.offsets:
            self.offsets = True
            self._forget()
        data, rows = text_bytes(column)
        if not len(data):
            empty = np.zeros(0, np.int64)
            return Tokens(empty.astype(np.uint32), np.zeros(len(rows), np.int64), empty, empty)
        blank, letter, mark = WHITE_SPACE[data], _letters(data), self.mark[data]
        cut = np.ones(len(data) + 1, bool)
        cut[1:-1] = (blank[1:] != blank[:-1]) | (letter[1:] & mark[:-1]) | (mark[1:] & letter[:-1])
        cut[rows] = True
        bounds = np.flatnonzero(cut).astype(np.int32)
        parts = pa.StringArray.from_buffers(len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(np.ascontiguousarray(data)))
        parts = parts.dictionary_encode()
        distinct = parts.dictionary.to_pylist()
        if self.cases_alike:  # but for letters whose lower case depends on its place or is longer
            distinct = [w.lower() if w.isalpha() and "Σ" not in w and "İ" not in w else w for w in distinct]
        if len(self.known) + len(distinct) > REMEMBERED_WORDS:
            self._forget()
        known = self.known
        new = [w for w in dict.fromkeys(distinct) if w not in known]
        for start in range(0, len(new), ENCODED_AT_ONCE):
            self._learn(new[start : start + ENCODED_AT_ONCE])
        entry = np.fromiter((known[w] for w in distinct), np.int64, len(distinct))[parts.indices.to_numpy()]
        counts = self.count[entry]
        ends = np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])
        take = np.repeat(self.first[entry] - ends[:-1], counts) + np.arange(ends[-1])
        out = Tokens(self.columns[0, take], ends[np.searchsorted(bounds, rows)])
        if offsets:
            characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
            row = np.searchsorted(rows, bounds[:-1], "right") - 1
            at = np.repeat(characters[bounds[:-1]] - characters[rows[row]], counts)
            out.starts, out.ends = at + self.columns[1, take], at + self.columns[2, take]
        return out


_ENCODERS: dict[str, WordEncoder] = {}


def share_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Send a tokenizer file (a few megabytes, whatever the corpus) to the executors."""
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))


def word_encoder(definition: str) -> WordEncoder:
    """The encoder of this Python worker; it and its words outlive a task."""
    key = hashlib.sha256(definition.encode()).hexdigest()
    if key not in _ENCODERS:
        _ENCODERS[key] = WordEncoder(definition)
    return _ENCODERS[key]


def with_end_ids(tokens: Tokens, end_id: int) -> Tokens:
    """The same ids with ``end_id`` after each text."""
    texts = len(tokens.offsets) - 1
    return Tokens(np.insert(tokens.ids, tokens.offsets[1:], end_id), tokens.offsets + np.arange(texts + 1))
