"""Token counts of the sections of documents, from one encoding of each document.

Encoding sections one by one gives other tokens than the model sees, and costs an
encoding each. Here a document is encoded once, whole, and each token is given to
the section that holds its first character. So a token that crosses a boundary
counts for the section in which it starts, and the counts of a document's sections
add up to its length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pretrial_analytics.llm.textbytes import text_bytes, text_slices
from pretrial_analytics.llm.wordtokens import share_tokenizer, word_encoder

SECTIONS = "doc_id long, section int, start_char long, end_char long, n_tokens long, n_crossing long"


def section_spans(data: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut texts into sentences: after a full stop, question or exclamation mark, or line feed.

    Returns the text of each section, and its start and end in characters. A text
    has at least one section, which is empty if the text is.
    """
    characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    closes = np.isin(data, np.frombuffer(b".?!\n", np.uint8))
    closes[:-1] &= ~closes[1:]  # a run of marks closes one sentence
    cuts = np.flatnonzero(closes) + 1
    cuts = cuts[~np.isin(cuts, rows)]
    starts = np.concatenate([rows[:-1], cuts])
    text = np.concatenate([np.arange(len(rows) - 1), np.searchsorted(rows, cuts, "right") - 1])
    order = np.lexsort((starts, text))
    text, starts = text[order], starts[order]
    ends = np.append(starts[1:], len(data))
    last = np.append(text[1:] != text[:-1], True)[: len(text)]
    ends[last] = rows[1:]
    base = characters[rows[text]]
    return text, characters[starts] - base, characters[ends] - base


def count_section_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Count the tokens of every sentence-like section of each document.

    ``docs`` has doc_id and text; other columns are ignored. Returns a row per
    section: its number, its span in characters, the tokens that start in it, and
    how many of those end in a later section. A null or empty text has one empty
    section. Repeated rows are counted one by one.
    """
    shared = share_tokenizer(docs.sparkSession, tokenizer_path)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(shared.value)
        for batch in batches:
            for part in text_slices(batch, "text"):
                tokens = encoder.encode(part["text"], offsets=True)
                text, start, end = section_spans(*text_bytes(part["text"]))
                # Texts one after another on one axis, so one search serves them all.
                width = int(end.max(initial=0)) + 1
                owner = np.repeat(np.arange(len(part)), np.diff(tokens.offsets))
                section = np.searchsorted(text * width + start, owner * width + tokens.starts, "right") - 1
                crossing = tokens.ends > end[section]
                number = np.arange(len(text)) - np.searchsorted(text, text)
                columns = [part["doc_id"].take(pa.array(text)), pa.array(number, pa.int32()), pa.array(start), pa.array(end)]
                columns += [pa.array(np.bincount(x, minlength=len(text))) for x in (section, section[crossing])]
                yield pa.RecordBatch.from_arrays(columns, [field.split()[0] for field in SECTIONS.split(", ")])

    return docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text").mapInArrow(counted, SECTIONS)
