"""Pack token sequences into training windows by multiway number differencing.

Each task packs the documents it reads, a block at a time, so no row is
shuffled and no task holds more than a block. Within a block, documents are cut
into pieces, and the Karmarkar-Karp method deals the pieces to a number of
windows: every piece starts as a partial partition with one filled window, and
the two partial partitions with the largest imbalance are merged again and
again, fullest window onto emptiest, until one is left. If its fullest window
exceeds the capacity, the block gets more windows. Tiny pieces are dealt together, and
a very long document fills windows of its own first, so that neither makes the partial
partitions many or large.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from pretrial_analytics.llm.textbytes import text_slices
from pretrial_analytics.llm.wordtokens import share_tokenizer, with_end_ids, word_encoder

CAPACITY = 4096
#: Pieces are at most this long; shorter ones leave less padding and cut more documents.
PIECE_TOKENS = 1024
#: Tokens that are packed together; a longer document makes a block of its own.
BLOCK_TOKENS = 1_000_000
#: Neighbouring pieces shorter than this are dealt as one, up to about this length.
SMALL_TOKENS = 64
#: A document fills whole windows by itself beyond this many.
OWN_WINDOWS = 64

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def balanced_windows(sizes: np.ndarray, windows: int) -> np.ndarray:
    """The window of each size, with near-equal sums, by largest differencing.

    Ties are broken by the order of the sizes, so equal input packs alike.
    """
    if windows <= 1 or not len(sizes):
        return np.zeros(len(sizes), np.int64)
    # A partial partition holds its window sums in falling order, less the smallest.
    # Its node says which window of each half went to which of its own windows.
    nodes: list[tuple | None] = [None] * len(sizes)
    heap = []
    for item, size in enumerate(sizes.tolist()):
        sums = np.zeros(windows, np.int64)
        sums[0] = size
        heap.append((-size, item, sums))
    heapq.heapify(heap)
    while len(heap) > 1:
        _, left, a = heapq.heappop(heap)
        _, right, b = heapq.heappop(heap)
        sums = a + b[::-1]
        order = np.argsort(-sums, kind="stable")
        sums = sums[order]
        sums -= sums[-1]
        nodes.append((left, right, order.astype(np.int32)))
        heapq.heappush(heap, (-int(sums[0]), len(nodes) - 1, sums))
    found = np.zeros(len(sizes), np.int64)
    open_nodes = [(heap[0][1], np.arange(windows))]
    while open_nodes:
        node, window = open_nodes.pop()
        if nodes[node] is None:
            found[node] = window[0]
            continue
        left, right, order = nodes[node]
        own = np.empty(windows, np.int64)
        own[order] = window
        open_nodes += [(left, own), (right, own[::-1])]
    return found


def pack(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """The window of each size, none over ``capacity``, in as few as differencing finds."""
    windows = max(1, -(-int(sizes.sum()) // capacity))
    while True:
        found = balanced_windows(sizes, windows)
        if not len(sizes) or np.bincount(found, sizes).max() <= capacity:
            return found
        windows += max(1, windows // 200)


def cut_pieces(lengths: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut each document into near-equal pieces: their document, start and length."""
    pieces = -(-lengths // longest)
    doc = np.repeat(np.arange(len(lengths)), pieces)
    k = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    start = k * lengths[doc] // pieces[doc]
    return doc, start, (k + 1) * lengths[doc] // pieces[doc] - start


def dealt_together(lengths: np.ndarray) -> np.ndarray:
    """A number for each piece; small neighbours share one, all others have their own."""
    small = lengths < SMALL_TOKENS
    reached = np.cumsum(np.where(small, lengths, SMALL_TOKENS)) // SMALL_TOKENS
    return np.unique(2 * reached + small, return_inverse=True)[1]


def _packed(doc_ids: list, lengths: list[np.ndarray], ids: list[np.ndarray], first: int, capacity: int, longest: int) -> tuple[pa.RecordBatch, int]:
    """The pieces of one block, whose windows are numbered from ``first`` on."""
    tokens, every = np.concatenate(lengths), np.concatenate(ids).astype("<u4")
    alone = np.maximum(tokens // capacity - OWN_WINDOWS, 0)  # windows that a document fills by itself
    doc, start, length = cut_pieces(tokens - alone * capacity, longest)
    item = dealt_together(length)
    window = pack(np.bincount(item, length).astype(np.int64), capacity)[item]
    own = np.repeat(np.arange(len(tokens)), alone)
    own_start = (np.arange(len(own)) - np.repeat(np.cumsum(alone) - alone, alone)) * capacity
    start = np.concatenate([start + (alone * capacity)[doc], own_start])
    doc, length = np.concatenate([doc, own]), np.concatenate([length, np.full(len(own), capacity)])
    window = np.concatenate([window, window.max() + 1 + np.arange(len(own))])
    order = np.argsort(window, kind="stable")
    offset = np.empty(len(doc), np.int64)
    run = np.cumsum(length[order]) - length[order]
    starts = np.searchsorted(window[order], np.arange(int(window.max()) + 1))
    offset[order] = run - run[starts][window[order]]
    at = (np.cumsum(tokens) - tokens)[doc] + start
    crc = [zlib.crc32(every[a : a + n]) for a, n in zip(at.tolist(), length.tolist(), strict=True)]
    columns = [pa.array(doc_ids, pa.int64()).take(pa.array(doc)), start, length, crc, tokens[doc], first + window, offset]
    names = [field.split()[0] for field in PIECES.split(", ")]
    batch = pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c, pa.int64()) for c in columns], names)
    return batch, first + int(window.max()) + 1


def pack_documents(
    docs: DataFrame, tokenizer_path: str, end_id: int = 2, capacity: int = CAPACITY,
    piece_tokens: int = PIECE_TOKENS, block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Pack the tokens of all documents into windows of at most ``capacity`` ids.

    ``docs`` has doc_id and text; other columns are ignored. Each row is encoded
    whole and gets ``end_id`` after it, so a null or empty text has one token.
    Repeated rows and rows without an id are packed like any other. Returns a
    row per piece: its document, start there, length, the checksum of its ids
    (little-endian, 32 bits), the document's length, and its window and offset in
    it. Each token lies in one piece. Windows of different tasks never share a
    number. An empty table gives no rows.
    """
    shared = share_tokenizer(docs.sparkSession, tokenizer_path)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(shared.value)
        number = TaskContext.get().partitionId() << 40
        doc_ids, lengths, ids, held = [], [], [], 0
        for batch in batches:
            for part in text_slices(batch, "text"):
                tokens = with_end_ids(encoder.encode(part["text"]), end_id)
                doc_ids += part["doc_id"].to_pylist()
                lengths.append(np.diff(tokens.offsets))
                ids.append(tokens.ids)
                held += len(tokens.ids)
                if held >= block_tokens:
                    done, number = _packed(doc_ids, lengths, ids, number, capacity, piece_tokens)
                    yield done
                    doc_ids, lengths, ids, held = [], [], [], 0
        if held:
            yield _packed(doc_ids, lengths, ids, number, capacity, piece_tokens)[0]

    return docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text").mapInArrow(blocks, PIECES)
