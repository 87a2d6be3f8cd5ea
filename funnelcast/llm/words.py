"""Words of whole Arrow text columns as NumPy arrays: spans, 64-bit hashes, and hashes of word sequences.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return.  Everything here works on a whole column at once, so
a task spends a few nanoseconds per byte and never loops over words in Python.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLANKS = b" \t\n\x0b\x0c\r"
#: Words above this many bytes are hashed one by one with a library hash.
LONG_WORD = 512

_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[list(BLANKS)] = False
_IS_LETTER = np.isin(np.arange(256), [*range(65, 91), *range(97, 123), *range(128, 256)])
_AS_IS = np.arange(256, dtype=np.uint8)
_LOWER = _AS_IS.copy()
_LOWER[65:91] += 32
_ODD = np.random.default_rng(20240229).integers(0, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result (a bijection)."""
    h = h ^ (h >> np.uint64(32))
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    return h


def text_bytes(column: pa.ChunkedArray | pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the ``n + 1`` offsets of its rows; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.cast(pa.large_string()).combine_chunks()
        if isinstance(column, pa.ChunkedArray):
            column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], pa.large_string())
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, dtype=np.uint8)[offsets[0] : offsets[-1]] if data is not None else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of ``data``, taken eight bytes at a time."""
    padded = np.zeros(len(data) + 8, dtype=np.uint8)
    padded[:-8] = data
    eights = np.ndarray(len(data) + 1, dtype="<u8", buffer=padded, strides=(1,))
    length = end - start
    out = mixed(length.astype(np.uint64) * _ODD[0])
    left = np.flatnonzero(length <= LONG_WORD)
    at = 0
    while len(left):
        rest = length[left] - at
        spare = (8 * np.maximum(8 - rest, 0)).astype(np.uint64)
        piece = np.where(rest > 0, (eights[start[left] + at] << spare) >> spare, np.uint64(0))
        out[left] = mixed((out[left] ^ piece) * _ODD[1])
        at += 8
        left = left[rest > 8]
    for i in np.flatnonzero(length > LONG_WORD):
        digest = hashlib.blake2b(padded[start[i] : end[i]].tobytes(), digest_size=8).digest()
        out[i] = int.from_bytes(digest, "little")
    return out


class Words:
    """Words of a text column, in order.

    ``start`` and ``end`` are byte positions in ``data``; the words of row
    ``i`` are ``bounds[i]`` up to ``bounds[i + 1]``, and its bytes are
    ``offsets[i]`` up to ``offsets[i + 1]``.
    """

    def __init__(self, column: pa.ChunkedArray | pa.Array, lower: bool = False, letters: bool = False, made_of: np.ndarray | None = None):
        """``lower`` makes A-Z count as a-z; ``letters`` also ends words at ASCII characters other than letters.

        ``made_of`` says for each of the 256 bytes whether it belongs to words, where neither rule fits.
        """
        self.data, self.offsets = text_bytes(column)
        if made_of is None:
            made_of = _IS_LETTER if letters else _IS_WORD
        inside = made_of[self.data]
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        cuts = self.offsets[1:-1]
        cuts = cuts[(cuts > 0) & (cuts < len(self.data))]
        first[cuts] = inside[cuts]
        last[cuts - 1] = inside[cuts - 1]
        self.start, self.end = np.flatnonzero(first), np.flatnonzero(last) + 1
        self.bounds = np.searchsorted(self.start, self.offsets)
        self.lower = lower

    @property
    def counts(self) -> np.ndarray:
        """Number of words of each row."""
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        return span_hashes((_LOWER if self.lower else _AS_IS)[self.data], self.start, self.end)


def sequence_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of the ``n`` consecutive word hashes from each position; ``len(words) - n + 1`` values."""
    size = max(0, len(words) - n + 1)
    out = np.zeros(size, dtype=np.uint64)
    for j in range(n):
        out += words[j : j + size] * _ODD[2 + j]
    return mixed(out)


def window_starts(bounds: np.ndarray, n: int) -> np.ndarray:
    """For each position where ``n`` words can start, whether they lie in one row."""
    size = max(0, int(bounds[-1]) - n + 1)
    inside = np.ones(size, dtype=bool)
    for j in range(1, n):  # a row that starts at b cuts the windows from b - n + 1 to b - 1
        at = bounds[1:-1] - j
        inside[at[(at >= 0) & (at < size)]] = False
    return inside


def ranges(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """All positions from each start on, ``size`` of them, one range after the other."""
    return np.repeat(start - (np.cumsum(size) - size), size) + np.arange(int(size.sum()))


def row_of(bounds: np.ndarray) -> np.ndarray:
    """The row of each word."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def slices(batches: Iterable[pa.RecordBatch], text: str, most: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``most`` bytes of text, or one row; bounds a worker's memory."""
    for batch in batches:
        size = pc.fill_null(pc.binary_length(batch.column(batch.schema.get_field_index(text))), 0)
        total = np.cumsum(size.to_numpy(zero_copy_only=False).astype(np.int64))
        at = 0
        while at < batch.num_rows:
            done = total[at - 1] if at else 0
            upto = max(at + 1, int(np.searchsorted(total, done + most, side="right")))
            yield batch.slice(at, upto - at)
            at = upto
