"""Pack tokenised documents into training sequences of equal length with next to no padding.

A document's tokens fill whole sequences first.  What is left of each document
goes into shared ones by multiway differencing (Karmarkar and Karp): every
remainder starts as a partition of its own, and the two partitions with the
largest imbalance are merged again and again, full windows of one against
empty windows of the other, until one nearly even partition is left.  The
number of windows rises until they hold all tokens.  A window that still
exceeds its capacity gives its overhang to windows with room, so that a group
of windows is padded by less than one sequence.

Every task packs what it reads, group by group: nothing is shuffled, and
memory doesn't depend on the number of documents.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from funnelcast.llm.bpe import CompiledCodec, codec, tokenizer_json
from funnelcast.llm.words import slices

#: Windows that are balanced together.
GROUP = 128
SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, token_ids binary"


class Piece(NamedTuple):
    """A run of a document's tokens."""

    doc_id: int | None
    start: int
    tokens: np.ndarray
    doc_tokens: int

    def cut(self, at: int) -> tuple[Piece, Piece]:
        return self._replace(tokens=self.tokens[:at]), self._replace(start=self.start + at, tokens=self.tokens[at:])


def differencing(sizes: list[int], k: int) -> list[list[int]]:
    """Deal items out to ``k`` windows with nearly equal sums; gives the items of each window."""
    heap = []
    for i, size in enumerate(sizes):
        sums = np.zeros(k, dtype=np.int64)
        sums[0] = size
        heap.append((-size, i, sums))
    heapq.heapify(heap)
    merges: list[tuple[int, int, np.ndarray]] = []
    while len(heap) > 1:
        _, a, left = heapq.heappop(heap)
        _, b, right = heapq.heappop(heap)
        sums = left + right[::-1]
        order = np.argsort(-sums, kind="stable")
        merges.append((a, b, order))
        sums = sums[order]
        heapq.heappush(heap, (int(sums[-1] - sums[0]), len(sizes) + len(merges) - 1, sums))
    windows: list[list[int]] = [[] for _ in range(k)]
    todo = [(heap[0][1], np.arange(k))] if heap else []
    while todo:  # from the last merge back to the items
        node, place = todo.pop()
        if node < len(sizes):
            windows[place[0]].append(node)
            continue
        a, b, order = merges[node - len(sizes)]
        before = np.empty_like(place)
        before[order] = place
        todo += [(a, before), (b, before[::-1])]
    return windows


def balanced(pieces: list[Piece], capacity: int) -> Iterator[list[Piece]]:
    """Windows of at most ``capacity`` tokens that hold all the pieces."""
    sizes = [len(p.tokens) for p in pieces]
    k = -(-sum(sizes) // capacity)
    over: list[Piece] = []
    windows = []
    for items in differencing(sizes, k) if k else []:
        window, room = [], capacity
        for piece in sorted((pieces[i] for i in items), key=lambda p: -len(p.tokens)):
            if len(piece.tokens) > room:
                piece, rest = piece.cut(room)
                over.append(rest)
            if len(piece.tokens):
                window.append(piece)
            room -= len(piece.tokens)
        windows.append((room, window))
    for room, window in sorted(windows, key=lambda w: w[0]):
        while room and over:
            piece = over.pop()
            if len(piece.tokens) > room:
                piece, rest = piece.cut(room)
                over.append(rest)
            window.append(piece)
            room -= len(piece.tokens)
        yield window


def sequences(docs: Iterable[tuple[int | None, np.ndarray]], capacity: int) -> Iterator[list[Piece]]:
    """Pack documents in the order they come; each result is one sequence."""
    waiting: list[Piece] = []
    held = 0
    for doc_id, tokens in docs:
        whole = Piece(doc_id, 0, tokens, len(tokens))
        while len(whole.tokens) >= capacity:
            full, whole = whole.cut(capacity)
            yield [full]
        if len(whole.tokens):
            waiting.append(whole._replace(tokens=whole.tokens.copy()))
            held += len(whole.tokens)
        if held >= GROUP * capacity:
            yield from balanced(waiting, capacity)
            waiting, held = [], 0
    yield from balanced(waiting, capacity)


def pack(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", capacity: int = 1024, end_id: int = 0, tokenizer: str | None = None) -> DataFrame:
    """Encode documents, end each with ``end_id``, and pack them into sequences of at most ``capacity`` tokens.

    One row per piece: ``doc_id``, ``start`` (the document's tokens before
    it), ``length``, ``doc_tokens`` (with the end token), ``sequence_id``,
    ``offset`` (within the sequence, without gaps) and ``token_ids``
    (little-endian 32-bit ids).  Every token lies in exactly one piece.  A
    document without text has only its end token; no documents give no rows.
    Repeated and null ids are packed like any other; further columns are ignored.
    """
    source = docs.sparkSession.sparkContext.broadcast(tokenizer_json(tokenizer))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = codec(source.value, CompiledCodec)
        sequence = TaskContext.get().partitionId() << 40
        rows: list[tuple] = []

        def encoded() -> Iterator[tuple[int | None, np.ndarray]]:
            for batch in slices(batches, "text"):
                ids, bounds = bpe.encode(batch.column(1))
                ended = np.insert(ids, bounds[1:], end_id)
                bounds = bounds + np.arange(len(bounds))
                for i, key in enumerate(batch.column(0).to_pylist()):
                    yield key, ended[bounds[i] : bounds[i + 1]]

        for window in sequences(encoded(), capacity):
            offset = 0
            for p in window:
                rows.append((p.doc_id, p.start, len(p.tokens), p.doc_tokens, sequence, offset, p.tokens.astype("<u4").tobytes()))
                offset += len(p.tokens)
            sequence += 1
            if len(rows) >= 4096:
                yield _batch(rows)
                rows = []
        if rows:
            yield _batch(rows)

    return docs.select(docs[doc_id].cast("long").alias("doc_id"), docs[text].alias("text")).mapInArrow(run, SCHEMA)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    names = [x.split()[0] for x in SCHEMA.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, pa.binary() if n == "token_ids" else pa.int64()) for n, c in zip(names, zip(*rows, strict=True), strict=True)], names=names)
