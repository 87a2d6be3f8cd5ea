"""Remove passages of many words that stand in an earlier document.

Two documents share a passage of 13 words exactly if one of their windows of 13
words is the same.  Hashing every window would be the safe but costly way to
find out.  Instead, windows of 7 words are hashed only at positions 0, 1 and 3
modulo 7: these form a difference cover, so wherever two equal passages begin,
some position within their first 7 words is covered in both, and they share
the short window there.  Only passages around a recurring anchor are then
extended to the full window and compared.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from funnelcast.llm import recurring
from funnelcast.llm.words import Words, row_of, sequence_hashes, window_starts

PERIOD = 7
COVER = (0, 1, 3)

COUNTS = (np.uint32, np.uint16)
FIRSTS = (np.uint64, np.int64)


def _anchors(words: Words, hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the short windows, and which of them lie at covered positions within one document."""
    at = np.arange(max(0, len(hashes) - size + 1))
    place = at - np.repeat(words.bounds[:-1], words.counts)[: len(at)]
    return sequence_hashes(hashes, size), window_starts(words.bounds, size) & np.isin(place % PERIOD, COVER)


def _least(hashes: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes in order, with the smallest id of each."""
    order = np.argsort(hashes)
    hashes, ids = hashes[order], ids[order]
    first = recurring.run_starts(hashes)
    return hashes[first], np.minimum.reduceat(ids, first) if len(first) else ids


def _ids(table: pa.Table) -> np.ndarray:
    return table["doc_id"].fill_null(np.iinfo(np.int64).max).to_numpy()


def drop_shared_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", window: int = 13, keep: Sequence[str] = ()) -> DataFrame:
    """Remove each word that a window of ``window`` words covers which also starts in a document with a smaller id.

    Returns ``doc_id``, ``text``, ``n_words`` (before), ``n_removed`` and the columns to ``keep``.
    Windows are judged on the input, and repeats within a document stay.  What
    is left on both sides of a removed passage is joined by a space; a document
    that loses no word keeps its text as it is.  Null texts become empty.  Ids
    should be unique: rows with the same id keep what only they share, and a
    row without an id counts as the last one.
    """
    size = window - PERIOD + 1
    if size < 1:
        raise ValueError(f"a window has at least {PERIOD} words")
    more = {f"kept_{i}": c for i, c in enumerate(keep)}
    blocked, bits = recurring.in_blocks(docs, doc_id, text, **more)

    def anchors(key: tuple, table: pa.Table) -> pa.Table:
        words = Words(table["text"])
        short, covered = _anchors(words, words.hashes(), size)
        short, row = short[covered], row_of(words.bounds)[: len(short)][covered]
        order = np.argsort(short)
        short, row = short[order], row[order]
        first = recurring.run_starts(short)
        # A repeat within one document doesn't count.
        several = np.minimum.reduceat(row, first) < np.maximum.reduceat(row, first) if len(first) else first
        return recurring.packed(key[0].as_py(), short[first], (1 + several).astype(np.uint16), bits, short=True)

    def windows(key: tuple, table: pa.Table, known: pa.Table) -> pa.Table:
        words = Words(table["text"])
        hashes = words.hashes()
        short, covered = _anchors(words, hashes, size)
        found, value = recurring.answers(known, COUNTS, short=True)
        hit = np.flatnonzero(covered)
        hit = hit[recurring.looked_up(recurring.short_keys(short[hit], bits), found, value, 0) > 0]
        full = sequence_hashes(hashes, window)
        open_ = np.zeros(len(full), dtype=bool)
        for j in range(PERIOD):
            at = hit - j
            open_[at[(at >= 0) & (at < len(full))]] = True
        open_ &= window_starts(words.bounds, window)
        row = row_of(words.bounds)[: len(full)]
        return recurring.packed(key[0].as_py(), *_least(full[open_], _ids(table)[row[open_]]), bits, short=False)

    def cut(table: pa.Table, known: pa.Table) -> pa.Table:
        words = Words(table["text"])
        full, ids = sequence_hashes(words.hashes(), window), _ids(table)
        at = np.flatnonzero(window_starts(words.bounds, window))
        own = ids[row_of(words.bounds)[at]]
        full = full[at]
        here, first = _least(full, own)
        before = np.minimum(recurring.looked_up(full, here, first, 0), recurring.looked_up(full, *recurring.answers(known, FIRSTS, short=False), np.iinfo(np.int64).max))
        edge = np.zeros(len(words.start) + 1, dtype=np.int64)
        starts = at[before < own]
        np.add.at(edge, starts, 1)
        np.add.at(edge, starts + window, -1)
        stays = np.cumsum(edge)[:-1] == 0
        raw = words.data.tobytes()
        turns = np.flatnonzero(np.diff(stays.astype(np.int8), prepend=0) != 0)
        texts = []
        for i, (a, b) in enumerate(pairwise(words.bounds.tolist())):
            if stays[a:b].all():
                texts.append(raw[words.offsets[i] : words.offsets[i + 1]].decode())
                continue
            cuts = [a, *turns[slice(*np.searchsorted(turns, (a + 1, b)))].tolist(), b]
            runs = [raw[words.start[x] : words.end[y - 1]] for x, y in pairwise(cuts) if stays[x]]
            texts.append(b" ".join(runs).decode())
        gone = np.concatenate([[0], np.cumsum(~stays)])[words.bounds]
        counted = {"n_words": pa.array(words.counts, pa.int64()), "n_removed": pa.array(np.diff(gone), pa.int64())}
        return pa.table({"doc_id": table["doc_id"], "text": pa.array(texts, pa.string()), **counted, **{name: table[name] for name in more}})

    by_block, narrow = blocked.groupBy("block"), blocked.select("block", "doc_id", "text").groupBy("block")
    again = recurring.combined(narrow.applyInArrow(anchors, recurring.SENT), COUNTS, np.add, lambda total, own: total > 1)
    full = narrow.cogroup(again.groupBy("block")).applyInArrow(windows, recurring.SENT)
    earlier = recurring.combined(full, FIRSTS, np.minimum, lambda first, own: first < own)
    kinds = "".join(f", {name} {docs.schema[c].dataType.simpleString()}" for name, c in more.items())
    done = by_block.cogroup(earlier.groupBy("block")).applyInArrow(cut, f"doc_id long, text string, n_words long, n_removed long{kinds}")
    return done.withColumnsRenamed(more)
